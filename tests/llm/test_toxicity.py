"""Toxicity scores on held-out documents; words and labels are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np

from debtlens.llm import toxicity as T
from tests.llm.odd_rows import documents, empty_documents, odd_documents


def labelled(spark, n=600):
    """Documents are toxic if they hold both of two words; each alone is harmless."""
    rng = random.Random(2)
    texts, labels = {}, []
    for i in range(n):
        kind = rng.randrange(4)
        words = [f"filler{rng.randrange(300)}" for _ in range(30)] + ["blorp"] * (kind in (1, 3)) + ["zindle"] * (kind in (2, 3))
        rng.shuffle(words)
        texts[i] = " ".join(words)
        labels.append((i, int(kind == 3)))
    return documents(spark, texts, toxic=1), spark.createDataFrame(labels, "doc_id long, toxic int"), dict(labels)


def test_pairs_of_terms_are_learned(spark):
    table, labels, truth = labelled(spark)
    scores = {r.doc_id: r for r in T.toxicity_scores(table, T.fit_toxicity(table, labels)).collect()}
    held = [r for r in scores.values() if r.held_out]
    assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 3 == 1}
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.95 * len(held)


def test_machine_beats_any_sum_of_weights():
    documents, labels = [[], [0], [1], [0, 1]] * 50, [1, 0, 0, 1] * 50
    bias, weights, vectors = T.fit_machine(documents, labels, 2, epochs=300, toxic_weight=1.0)
    margin = lambda d: bias + weights[d].sum() + (float(vectors[0] @ vectors[1]) if len(d) == 2 else 0)
    assert [margin(np.array(d, int)) > 0 for d in documents[:4]] == [True, False, False, True]


def test_odd_rows(spark):
    table, labels, _ = labelled(spark, 90)
    model = T.fit_toxicity(table, labels.unionAll(spark.createDataFrame([(None, 1), (5, None), (10**6, 1)], labels.schema)))
    rows = T.toxicity_scores(odd_documents(spark), model).collect()
    assert len(rows) == 9 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= T.TOXIC_SCORE) for r in rows)
    assert T.toxicity_scores(empty_documents(spark), model).count() == 0
    blank = T.fit_toxicity(table, labels.limit(0))
    assert {r.score for r in T.toxicity_scores(odd_documents(spark), blank).collect()} == {0.5}
    assert T.without_toxic(odd_documents(spark), blank).count() == 9
