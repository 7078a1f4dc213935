"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single terms. A factorization machine
also gives each term a short vector, and every pair of terms in a text adds the
product of their vectors, so that it can learn that an insult weighs more beside
the mention of a group, or less in a harmless context.

Terms are a text's words and their beginnings, hashed into a fixed number of
buckets. The model is fitted on a bounded sample of labelled documents and on
the buckets most clearly tied to the label; every text is then scored whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.llm.texts import Remembered, keep_texts, measure_texts

#: Most labelled documents used for fitting; those with the smallest hash of their doc_id are taken.
FITTED_DOCUMENTS = 20_000
#: Most term buckets in the model, and how clearly (log-likelihood ratio) a bucket must be tied to the label.
MODEL_TERMS = 3_000
LEAST_EVIDENCE = 10.0
BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS
#: Lengths of the beginnings of longer words that are terms besides the word itself.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Documents scored at least this are taken as toxic.
TOXIC_SCORE = 0.7

LETTERS = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> tuple[int, ...]:
    """The buckets of a word: of its runs of letters in lower case, and of the beginnings of longer ones."""
    terms = set()
    for run in LETTERS.findall(word.lower()):
        terms.update(["=" + run, *(run[:n] for n in BEGINNINGS if len(run) > n)])
    return tuple(sorted({xxhash.xxh3_64_intdigest(t) >> (64 - BUCKET_BITS) for t in terms}))


def text_terms(words: Iterable[tuple[int, ...]]) -> set[int]:
    """The terms of a text, given the buckets of its distinct words.

    A bucket that several words share adds a second term, so that a text full of
    related words differs from one that holds a single one of them.
    """
    once: set[int] = set()
    again = {t + BUCKETS for word in words for t in word if t in once or once.add(t)}
    return once | again


@dataclass(frozen=True)
class Model:
    """A factorization machine: the row of each term, a bias, weights and one vector per row."""

    rows: dict[int, int]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    @cached_property
    def known(self) -> Remembered:
        """The buckets of each word that the model knows."""
        buckets = {term % BUCKETS for term in self.rows}
        return Remembered(lambda word: tuple(t for t in word_terms(word) if t in buckets))

    def score(self, text: str) -> float:
        """The score of a whole text, between 0 and 1."""
        terms = text_terms(map(self.known.__getitem__, set(text.split())))
        rows = sorted(self.rows[t] for t in terms if t in self.rows)
        vectors = self.vectors[rows]
        pairs = 0.5 * float((vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[rows].sum() + pairs, -30, 30))))


def fit_machine(
    documents: list[list[int]],
    labels: list[int],
    terms: int,
    factors: int = 4,
    epochs: int = 40,
    rate: float = 0.2,
    decay: float = 1e-4,
    toxic_weight: float = 4.0,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors fitted to documents given as lists of term rows, by adaptive gradient steps.

    Toxic documents are rarer, and so weigh ``toxic_weight`` times as much.
    """
    random = np.random.default_rng(1)
    weights, vectors = np.zeros(terms), random.normal(0, 0.05, (terms, factors))
    steps_w, steps_v, bias, steps_b = np.full(terms, 1e-2), np.full((terms, factors), 1e-2), 0.0, 1e-2
    sizes, labels = np.array([len(d) for d in documents], np.int64), np.array(labels, float)
    starts, flat = np.concatenate([[0], np.cumsum(sizes)]), np.array([t for d in documents for t in d], np.int64)
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(documents)), -(-len(documents) // 256) or 1):
            owner = np.repeat(np.arange(len(batch)), sizes[batch])
            rows = np.concatenate([flat[starts[d] : starts[d + 1]] for d in batch]) if len(batch) else flat[:0]
            total, squares = np.zeros((len(batch), factors)), np.zeros((len(batch), factors))
            np.add.at(total, owner, vectors[rows])
            np.add.at(squares, owner, vectors[rows] ** 2)
            margin = bias + np.bincount(owner, weights[rows], len(batch)) + 0.5 * (total**2 - squares).sum(axis=1)
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]
            error *= np.where(labels[batch] > 0, toxic_weight, 1.0)
            grad_w, grad_v = np.bincount(rows, error[owner], terms), np.zeros((terms, factors))
            np.add.at(grad_v, rows, error[owner, None] * (total[owner] - vectors[rows]))
            used = np.unique(rows)
            grad_w, grad_v = grad_w[used] + decay * weights[used], grad_v[used] + decay * vectors[used]
            steps_w[used] += grad_w**2
            steps_v[used] += grad_v**2
            weights[used] -= rate * grad_w / np.sqrt(steps_w[used])
            vectors[used] -= rate * 0.25 * grad_v / np.sqrt(steps_v[used])
            steps_b += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(steps_b)
    return float(bias), weights, vectors


def held_out() -> F.Column:
    """Whether a document is kept out of fitting: crc32 of its doc_id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> Model:
    """A model of ``labels.toxic`` (0 or 1), fitted on a bounded sample of documents that aren't held out.

    Null labels are left out. Without any labelled document every text scores one half.
    """
    sample = labels.filter("toxic is not null and doc_id is not null").filter(~held_out())
    sample = sample.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_DOCUMENTS).collect()
    spark = documents.sparkSession
    chosen = spark.createDataFrame(sample, "doc_id long, toxic int")

    def terms_of(text: str) -> tuple[list[int]]:
        return (sorted(text_terms(map(buckets.__getitem__, set(text.split())))),)

    buckets = Remembered(word_terms, 100_000)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id")
    terms = measure_texts(texts, "doc_id", "text", terms_of, "terms array<int>")
    # Kept as one list per document, which takes a fraction of the memory of a row per term.
    listed = terms.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "terms").persist()
    terms = listed.select("doc_id", "toxic", F.explode("terms").alias("term"))

    toxic_documents = sum(row.toxic for row in sample)
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("k"), F.count(F.lit(1)).alias("n")).filter("n > 2")
    clearest = counts.withColumn("evidence", _evidence(toxic_documents, len(sample))).filter(F.col("evidence") >= LEAST_EVIDENCE)
    clearest = clearest.orderBy(F.desc("evidence"), "term").limit(MODEL_TERMS).collect()
    rows = {row.term: i for i, row in enumerate(clearest)}
    used = spark.createDataFrame([(t,) for t in rows], "term int")
    used = terms.join(F.broadcast(used), "term").groupBy("doc_id").agg(F.collect_set("term").alias("terms")).collect()
    listed.unpersist()
    found = {row.doc_id: sorted(rows[t] for t in row.terms) for row in used}
    fitted = fit_machine([found.get(r.doc_id, []) for r in sample], [r.toxic for r in sample], len(rows))
    return Model(rows, *fitted)


def _evidence(toxic: int, documents: int) -> F.Column:
    """Log-likelihood ratio of a term found in n documents, k of them toxic, against the share of toxic ones overall."""
    share = min(max(toxic / max(documents, 1), 1e-6), 1 - 1e-6)
    parts = [(F.col("k"), share), (F.col("n") - F.col("k"), 1 - share)]
    return 2 * sum(F.when(c > 0, c * F.log(c / (F.col("n") * expected))).otherwise(0.0) for c, expected in parts)


def toxicity_scores(documents: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is likelier toxic), predicted (1 if toxic, else 0).

    Null and empty texts get the score of a text without known terms. Repeated
    rows are each scored; an empty table gives an empty result; columns other
    than doc_id and text play no part.
    """
    scored = measure_texts(documents, "doc_id", "text", lambda text: (model.score(text),), "score double")
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def without_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The documents whose text isn't predicted toxic, with all their columns."""
    return keep_texts(documents, "text", lambda text: model.score(text) < TOXIC_SCORE)
