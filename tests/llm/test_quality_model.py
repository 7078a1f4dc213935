"""Quality scores on held-out documents; texts and labels are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np

from debtlens.llm import quality_model as Q
from tests.llm.odd_rows import documents, empty_documents, odd_documents


def labelled(spark, n=400):
    """Good texts are made of syllables; poor ones carry signs, shout, or say each word several times."""
    rng = random.Random(3)
    texts, labels = {}, []
    for i in range(n):
        words = ["".join(rng.choices(["ta", "ri", "mo", "len", "su"], k=rng.randint(1, 4))) for _ in range(40)]
        kind = rng.randrange(6)
        if kind == 0:
            words = [w + rng.choice(["$$", "##"]) for w in words]
        elif kind == 1:
            words = [w.upper() for w in words]
        elif kind == 2:
            words = [w for w in words[:10] for _ in range(4)]
        texts[i] = " ".join(words)
        labels.append((i, int(kind > 2)))
    return documents(spark, texts, quality=0), spark.createDataFrame(labels, "doc_id long, quality int"), dict(labels)


def test_held_out_documents_are_told_apart(spark):
    table, labels, truth = labelled(spark)
    rows = Q.quality_scores(table, Q.fit_quality(table, labels)).collect()
    held = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 4 == 2}
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.95 * len(held)


def test_score_is_the_softmax_of_the_mean_vector():
    """The score by remembered word weights equals the model written out."""
    rng = np.random.default_rng(0)
    model = Q.Model(rng.normal(size=(Q.BUCKETS + 1, 3)), rng.normal(size=(3, 2)), rng.normal(size=2))
    for text in ["", "one", "one one two", "Ünï " * 7 + "x" * 500]:
        buckets, shares = Q.text_features(text)
        out = np.array(shares) @ model.vectors[buckets] @ model.layer + model.bias if buckets else model.bias
        assert np.isclose(model.score(text), np.exp(out[1]) / np.exp(out).sum())


def test_labels_of_held_out_documents_play_no_part(spark):
    table, labels, _ = labelled(spark, 80)
    turned = labels.withColumn("quality", Q.F.when(Q.held_out(), 1 - Q.F.col("quality")).otherwise(Q.F.col("quality")))
    scores = [Q.quality_scores(table, Q.fit_quality(table, given)).collect() for given in (labels, turned)]
    assert scores[0] == scores[1]


def test_odd_rows(spark):
    table, labels, _ = labelled(spark, 80)
    model = Q.fit_quality(table, labels.unionAll(spark.createDataFrame([(None, 1), (5, None), (10**6, 1)], labels.schema)))
    rows = Q.quality_scores(odd_documents(spark), model).collect()
    assert len(rows) == 9 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= Q.GOOD_SCORE) for r in rows)
    assert Q.quality_scores(empty_documents(spark), model).count() == 0
    blank = Q.fit_quality(table, labels.limit(0))
    assert all(abs(r.score - 0.5) < 0.1 for r in Q.quality_scores(odd_documents(spark), blank).collect())
