"""Token alignment against a plain version that looks at every byte; texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from debtlens.llm import token_alignment as T
from tests.llm.odd_rows import documents, empty_documents, odd_documents

TEXTS = {
    1: "The quick brown fox, the lazy dog.",
    2: "the quick  brown   fox \n\n jumped",
    3: "Überraschung 数据 🎉 naïve",
    4: " starts with a space and ends with one ",
    5: "a▁b is not given back unchanged",
    6: "<|endoftext|> and <s> are plain text",
    7: "-" * 333 + "=" * 50,
    8: None,
    9: "",
    10: "The quick brown fox, the lazy dog.",
}


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def encoded(paths, text):
    """Ids and their bytes, straight from the two libraries; the bytes of A come from its vocabulary letters."""
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    letters = {letter: byte for byte, letter in T.byte_letters().items()}
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    whole = (" " + text).encode()
    return (a, b) if text and all(b"".join(t for _, t in side) == whole for side in (a, b)) else ([], [])


def plain_groups(a, b):
    def ends(side):
        return np.cumsum([len(t) for _, t in side]).tolist()

    shared, groups = set(ends(a)) & set(ends(b)), []
    for side, ids in enumerate((a, b)):
        at = 0
        for (token, _), end in zip(ids, ends(ids), strict=True):
            if side == 0 and at == len(groups):
                groups.append(([], []))
            groups[at][side].append(token)
            at += end in shared
    return groups


def expected(paths, texts):
    groups = {i: plain_groups(*encoded(paths, t or "")) for i, t in texts.items()}
    links = {i: Counter((x, y) for a, b in g for x in a for y in b) for i, g in groups.items()}
    counts = Counter(pair for own in links.values() for pair in own)
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    for i, g in groups.items():
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        best = sum(n for pair, n in links[i].items() if counts[pair] == highest[pair[0]])
        total = sum(n * counts[pair] for pair, n in links[i].items())
        sizes = [sum(len(pair[side]) for pair in g) for side in (0, 1)]
        digest = sha256(written.encode()).hexdigest() if g else ""
        yield (i, *sizes, len(g), sum(links[i].values()), best, total, digest)


@pytest.mark.parametrize("broadcast", [T.BROADCAST_PAIRS, 0])
def test_equals_plain_alignment(spark, paths, monkeypatch, broadcast):
    monkeypatch.setattr(T, "BROADCAST_PAIRS", broadcast)
    found = [tuple(r) for r in T.aligned_tokens(documents(spark, TEXTS, n_a="mine"), *paths).collect()]
    want = sorted(expected(paths, TEXTS))
    assert sorted(found) == want
    assert {r[0] for r in want if r[1] == 0} == {5, 8, 9}


def test_tokens_of_both_libraries_agree(paths):
    encode, _ = T.byte_level_encoder(paths[0])
    tokenizer = Tokenizer.from_file(paths[0])
    tokenizer.encode_special_tokens = True
    texts = [" ".join(f"w{chr(c)}{chr(c + 1)} {chr(c)}9" for c in range(start, start + 500)) for start in range(33, 50_000, 500)]
    assert [encode(t) for t in texts] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_odd_rows(spark, paths):
    table = odd_documents(spark)
    rows = T.aligned_tokens(table, *paths).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == [1, 2, 3, 4, 4, 5, 6, 7, 8]
    repeated = [r for r in rows if r.doc_id in (4, 5)]
    assert len({r[1:] for r in repeated}) == 1 and repeated[0].count_sum == 3 * repeated[0].n_links
    assert T.aligned_tokens(empty_documents(spark), *paths).count() == 0
    assert T.aligned_tokens(table.filter(F.col("text").isNull()), *paths).collect()[0][1:] == (0, 0, 0, 0, 0, 0, "")
