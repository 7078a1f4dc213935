"""Shared passages against planted ones and brute-force alignment."""

from __future__ import annotations

import random

from debtlens.llm import shared_passages as P
from tests.llm.odd_rows import documents, empty_documents, odd_documents


def some_words(n: int, rng: random.Random) -> list[str]:
    return [f"w{rng.randrange(10**7)}" for _ in range(n)]


def test_planted_passages_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(6)
    exact, fuzzy = some_words(55, rng), some_words(120, rng)
    texts, expected = {}, {}
    for i in range(6):
        before = rng.randrange(80)
        passage = list(exact if i < 3 else fuzzy)
        if i >= 3:
            for at in range(15 + i, 120, 25):
                passage[at] = f"changed{i}"
        texts[i] = " ".join(some_words(before, rng) + passage + some_words(40, rng))
        expected[i] = (before, len(passage))
    texts[6] = " ".join(some_words(300, rng))
    texts[7] = " ".join(some_words(100, rng) + exact[:30] + some_words(100, rng))  # too short a part
    found = P.shared_passages(documents(spark, texts, seed=1, witness=2)).collect()
    assert {r.doc_id for r in found} == set(expected)
    for row in found:
        start, length = expected[row.doc_id]
        assert abs(row.start_word - start) <= 3 and abs(row.n_words - length) <= 3
        assert row.doc_id not in row.witnesses
    assert {r.doc_id: (r.start_word, r.n_words) for r in found if r.doc_id < 3} == {i: expected[i] for i in range(3)}


def test_passages_in_another_order(spark):
    rng = random.Random(10)
    first, second, moved = (some_words(n, rng) for n in (200, 200, 60))
    texts = {
        1: " ".join(first + some_words(40, rng) + moved + some_words(40, rng) + second),
        2: " ".join(moved + some_words(40, rng) + first + some_words(140, rng) + second),
    }
    found = P.shared_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.start_word, r.n_words) for r in found} == {
        (1, 0, 200), (1, 240, 60), (1, 340, 200), (2, 0, 60), (2, 100, 200), (2, 440, 200)
    }


def test_passage_whose_phrases_are_common(spark):
    rng = random.Random(11)
    passage = some_words(56, rng)
    texts = {i: " ".join(some_words(40, rng) + passage[i : i + 5] + some_words(40, rng)) for i in range(52)}
    texts |= {i: " ".join(some_words(40, rng) + passage + some_words(40, rng)) for i in (900, 901)}
    found = P.shared_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.start_word, r.n_words, tuple(r.witnesses)) for r in found} == {(900, 40, 56, (901,)), (901, 40, 56, (900,))}


def plain_best(matches: list[tuple[int, int]]) -> float:
    scores: list[float] = []
    matches = sorted(matches)
    for i, (x, y) in enumerate(matches):
        joined = [scores[j] - P.GAP_COST * (x - u + y - v) for j, (u, v) in enumerate(matches[:i]) if u < x and v < y]
        scores.append(P.SEED_WORDS + max([0.0, *joined]))
    return max(scores)


def chain_score(chain: list[tuple[int, int]]) -> float:
    gaps = sum(x - u + y - v for (u, v), (x, y) in zip(chain, chain[1:], strict=False))
    return P.SEED_WORDS * len(chain) - P.GAP_COST * gaps


def test_chains_are_optimal():
    rng = random.Random(7)
    for _ in range(300):
        matches = list({(rng.randrange(60), rng.randrange(60)) for _ in range(rng.randint(1, 25))})
        chain = P.best_chain(matches)
        assert all(a < c and b < d for (a, b), (c, d) in zip(chain, chain[1:], strict=False))
        assert abs(chain_score(chain) - plain_best(matches)) < 1e-6


def plain_common(a: list[bytes], b: list[bytes]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
    return row[-1]


def test_alignment_equals_the_textbook_table():
    rng = random.Random(8)
    for _ in range(500):
        a, b = ([bytes([rng.randrange(97, 101)]) for _ in range(rng.randint(0, 20))] for _ in range(2))
        assert P.common_words(a, b) == plain_common(a, b)


def test_odd_rows(spark):
    assert P.shared_passages(odd_documents(spark)).count() == 0
    assert P.shared_passages(empty_documents(spark)).count() == 0
    rng = random.Random(9)
    text = " ".join(some_words(20_000, rng))
    found = P.shared_passages(documents(spark, {1: text, 2: text})).collect()
    assert {(r.doc_id, r.start_word, r.n_words, tuple(r.witnesses)) for r in found} == {(1, 0, 20_000, (2,)), (2, 0, 20_000, (1,))}
