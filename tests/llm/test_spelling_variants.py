"""Spelling variants against a comparison of all pairs; the words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from debtlens.llm import spelling_variants as S
from tests.llm.odd_rows import empty_documents, odd_documents


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def expected(words: list[str], ratio: int) -> set[tuple]:
    n = {w: k for w, k in Counter(words).items() if len(w) >= 7 and k >= 2}
    near = {w: sorted((v for v in n if one_edit_apart(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= ratio * n[w] else None for w, v in near.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("task_words", [S.TASK_WORDS, 40])
def test_equals_all_pairs(spark, task_words):
    """Also when groups are so large that they are indexed in parts."""
    rng = random.Random(7)
    stems = ["".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([1, 2, 30, 400])
        for _ in range(6):
            at, letter = rng.randrange(len(stem)), rng.choice("abéz")
            words += [stem[:at] + letter * rng.randint(0, 2) + stem[at + 1 :]] * rng.randint(1, 9)
    words += ["x" * 300] * 3 + ["x" * 299] * 30
    table = spark.createDataFrame([(w,) for w in words] + [(None,)], "word string")
    found = S.spelling_variants(table, ratio=3, task_words=task_words).collect()
    assert len(found) == len({r.word for r in found})
    assert {tuple(r) for r in found} == expected(words, 3)
    assert any(r.form and r.root != r.form for r in found)


def test_letter_runs(spark):
    table = spark.createDataFrame([("Ab1cÉd, xāy",), (None,), ("",)], "text string")
    assert [r[0] for r in table.select(S.letter_runs(F.col("text"))).collect()] == [["ab", "cÉd", "x", "y"], None, []]


def test_odd_rows(spark):
    words = odd_documents(spark).select("*", F.explode(S.letter_runs(F.col("text"))).alias("word")).withColumn("n", F.lit("mine"))
    assert S.spelling_variants(words).count() == 0  # the one long word occurs once
    assert [r.n for r in S.spelling_variants(words.unionAll(words)).collect()] == [2]
    none = empty_documents(spark).select(F.explode(S.letter_runs(F.col("text"))).alias("word"))
    assert S.spelling_variants(none).count() == 0
