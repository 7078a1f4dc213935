"""Packing keeps every token, in as few sequences as a brute-force bound allows."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from debtlens.llm import packing as P
from tests.llm.odd_rows import documents, empty_documents, odd_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(text: str) -> list[int]:
    return Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids


def test_ids_equal_the_library():
    tokenizer, encode, rng = Tokenizer.from_file(FILE), P.text_encoder(FILE), random.Random(3)
    parts = ["a", " ", "\n", "'s", "É", "12", ".", " The", "THE", "<|EndOfText|>", "Σ", "\x85", "😀", "<|endoftext|>", "́", "İ", "ß"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 10)))
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_sequences_give_the_documents_back(spark):
    table = odd_documents(spark)
    packed = P.packed(P.token_pieces(table, FILE, length=64), length=64).cache()
    for row in packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("p")).collect():
        place = 0
        for part in row.p:
            assert part.offset == place
            place += part.length
        assert place <= 64
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    for doc_id, text in texts.items():
        if doc_id == 4:  # this row is there twice
            continue
        pieces = packed.filter(F.col("doc_id") == doc_id).orderBy("piece").collect()
        ids = [i for piece in pieces for i in np.frombuffer(piece.ids, "<u4").tolist()]
        assert ids == [*library_ids(text), 0]
        assert [p.start for p in pieces] == [64 * k for k in range(len(pieces))]
        assert all(p.length == 64 for p in pieces[:-1])
    totals = P.sequences(packed).agg(F.sum("n_tokens"), F.sum(F.octet_length("ids"))).first()
    assert totals[1] == 4 * totals[0]


def test_local_search_dissolves_bins():
    sizes = [6, 4, 5, 5, 3, 7, 6, 4, 2, 8]
    scattered = [[0], [1, 2], [3], [4], [5], [6], [7], [8], [9]]
    bins = P.improve(scattered, sizes, 10)
    assert sorted(i for b in bins for i in b) == list(range(10))
    assert all(sum(sizes[i] for i in b) <= 10 for b in bins)
    assert len(bins) == 5


def test_packing_comes_close_to_the_bound():
    rng = random.Random(1)
    sizes = [rng.randint(1, 700) for _ in range(4000)]
    bins = P.improve(P.best_fit(sizes, 2048), sizes, 2048)
    assert len(bins) <= -(-sum(sizes) // 2048) + 1


def test_no_exchange_with_any_bin_is_left():
    """Most items are longer than a third of a bin, so the bin that has the fitting one may be any."""
    rng = random.Random(5)
    sizes = [rng.randint(300, 1100) for _ in range(600)]
    packed = P.best_fit(sizes, 2048)
    bins = P.improve([list(b) for b in packed], sizes, 2048)
    assert sorted(i for b in bins for i in b) == list(range(600)) and len(bins) <= len(packed)
    fill = [sum(sizes[i] for i in b) for b in bins]
    assert max(fill) <= 2048
    for a, taker in enumerate(bins):
        for b, giver in enumerate(bins):
            if fill[b] >= fill[a]:
                continue
            gives = [sizes[i] for i in giver] + [sizes[i] + sizes[j] for i in giver for j in giver if i < j]
            assert not any(0 < give - back <= 2048 - fill[a] for give in gives for back in [0, *(sizes[i] for i in taker)])


def test_empty_and_single(spark):
    assert P.packed(P.token_pieces(empty_documents(spark), FILE)).count() == 0
    row = P.packed(P.token_pieces(documents(spark, {9: None}), FILE)).first()
    assert (row.doc_id, row.piece, row.start, row.length, row.offset) == (9, 0, 0, 1, 0)
