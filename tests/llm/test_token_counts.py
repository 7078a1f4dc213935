"""Token counts against the tokenizer library."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from debtlens.llm import token_counts as T
from tests.llm.odd_rows import documents, empty_documents, odd_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", " ", "  ", "\n", "\t", "'s", "é", "1", ".", " the", " ", "\x1c", "\x85", "\U00016e40", "😀", "<|endoftext|>"]


def library_count(text: str) -> int:
    return len(Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids)


def test_counts_equal_the_library_on_any_mix_of_pieces():
    tokenizer, count, rng = Tokenizer.from_file(FILE), T.token_counter(FILE), random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 10)))
        assert count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_whole_tokens_are_single_tokens():
    tokenizer = Tokenizer.from_file(FILE)
    whole = sorted(T.whole_tokens(tokenizer))
    assert len(whole) > 40_000
    assert all(len(e.ids) == 1 for e in tokenizer.encode_batch(whole[::50], add_special_tokens=False))


def test_odd_rows(spark):
    rows = T.token_counts(odd_documents(spark), FILE).collect()
    texts = {r.doc_id: r.text or "" for r in odd_documents(spark).collect()}
    assert len(rows) == 9
    for row in rows:
        assert (row.n_bytes, row.n_tokens) == (len(texts[row.doc_id].encode()), library_count(texts[row.doc_id]))
        assert row.over_limit == (row.n_tokens > 512)
    assert T.token_counts(empty_documents(spark), FILE).count() == 0


def test_limit_is_exclusive(spark):
    counts = T.token_counts(documents(spark, {1: " the" * 3, 2: " the" * 4}), FILE, limit=3).collect()
    assert {r.doc_id: r.over_limit for r in counts} == {1: False, 2: True}
