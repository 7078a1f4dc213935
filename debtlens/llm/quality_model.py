"""Quality scores from learned embeddings of words and their parts.

Every word has several features: the word itself and its character n-grams, all
hashed into a fixed number of buckets, so that words never seen before still
share features with known ones. Each bucket has a learned vector. A document is
the mean of its words' vectors, from which a softmax layer tells good texts from
poor ones. Vectors and layer are fitted together by gradient steps on a bounded
sample of labelled documents; every text is then scored whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from operator import eq
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.llm.texts import Remembered, measure_texts

#: Most labelled documents used for fitting; those with the smallest hash of their doc_id are taken.
FITTED_DOCUMENTS = 4_000
#: Buckets that features are hashed into, besides the first one; a power of two.
BUCKETS = 1 << 16
#: Lengths of the character n-grams, taken from a word with its ends marked.
GRAMS = (2, 3, 4)
#: Characters of a longer word that its n-grams are taken from, half at either end.
LONGEST_WORD = 40
#: The bucket of the word pair "the same word again", whatever the word.
REPEATED = 0
#: Documents scored at least this are taken as good.
GOOD_SCORE = 0.7


def word_features(word: str) -> list[int]:
    """The buckets of a word and of its character n-grams, 1 to ``BUCKETS``."""
    marked = f"<{word}>"
    if len(marked) > LONGEST_WORD:
        marked = marked[: LONGEST_WORD // 2] + marked[-LONGEST_WORD // 2 :]
    grams = [marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1)]
    return [1 + crc32(g.encode("utf-8", "replace")) % BUCKETS for g in [f"={word}", *grams]]


def text_features(text: str) -> tuple[list[int], list[float]]:
    """The buckets of a text and their shares, which add up to one; every word counts the same.

    A word that follows itself adds a feature of its own. Words are runs of anything but white space.
    """
    words = text.split()
    shares: Counter[int] = Counter()
    for word, times in Counter(words).items():
        features = word_features(word)
        for bucket in features:
            shares[bucket] += times / len(features)
    shares[REPEATED] += sum(map(eq, words, words[1:]))
    total = sum(shares.values()) or 1.0
    found = sorted(b for b, share in shares.items() if share)
    return found, [shares[b] / total for b in found]


@dataclass(frozen=True)
class Model:
    """The vector of each bucket and the softmax layer over (poor, good)."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    @cached_property
    def _weights(self) -> list[float]:
        """What each bucket adds to the margin of good over poor: the layer is linear in the mean vector."""
        return (self.vectors @ (self.layer[:, 1] - self.layer[:, 0])).tolist()

    @cached_property
    def _words(self) -> Remembered:
        def weigh(word: str) -> float:
            features = word_features(word)
            return sum(map(self._weights.__getitem__, features)) / len(features)

        return Remembered(weigh)

    def score(self, text: str) -> float:
        """How likely a whole text is good, between 0 and 1."""
        words = text.split()
        repeated = sum(map(eq, words, words[1:]))
        total = sum(map(self._words.__getitem__, words)) + repeated * self._weights[REPEATED]
        margin = total / (len(words) + repeated or 1) + float(self.bias[1] - self.bias[0])
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit_model(
    documents: Iterable[tuple[np.ndarray, np.ndarray]],
    labels: Iterable[int],
    size: int = 8,
    epochs: int = 6,
    rate: float = 0.3,
    poor_weight: float = 2.0,
) -> Model:
    """A model fitted to documents given as buckets and shares, by adaptive stochastic gradient steps.

    Poor documents (label 0) are rarer, and so weigh ``poor_weight`` times as much.
    """
    documents, labels, random = list(documents), np.array(list(labels), np.int64), np.random.default_rng(1)
    vectors = random.normal(0, 0.1, (BUCKETS + 1, size)).astype(np.float32)
    layer, bias = random.normal(0, 0.1, (size, 2)), np.zeros(2)
    seen_vectors, seen_layer, seen_bias = np.full(BUCKETS + 1, 1e-8), np.full((size, 2), 1e-4), np.full(2, 1e-2)
    for _ in range(epochs if documents else 0):
        for batch in np.array_split(random.permutation(len(documents)), -(-len(documents) // 64)):
            buckets = np.concatenate([documents[d][0] for d in batch])
            shares = np.concatenate([documents[d][1] for d in batch])
            owner = np.repeat(np.arange(len(batch)), [len(documents[d][0]) for d in batch])
            parts = vectors[buckets] * shares[:, None]
            mean = np.stack([np.bincount(owner, parts[:, k], len(batch)) for k in range(size)], axis=1)
            margins = mean @ layer + bias
            chances = np.exp(margins - margins.max(axis=1, keepdims=True))
            error = chances / chances.sum(axis=1, keepdims=True) - np.eye(2)[labels[batch]]
            error *= np.where(labels[batch] == 0, poor_weight, 1.0)[:, None] / len(batch)
            back = (error @ layer.T)[owner] * shares[:, None]
            used, place = np.unique(buckets, return_inverse=True)
            steps = np.stack([np.bincount(place, back[:, k], len(used)) for k in range(size)], axis=1)
            seen_vectors[used] += (steps**2).mean(axis=1)
            vectors[used] -= rate * steps / np.sqrt(seen_vectors[used])[:, None]
            for values, seen, step in ((layer, seen_layer, mean.T @ error), (bias, seen_bias, error.sum(axis=0))):
                seen += step**2
                values -= rate * step / np.sqrt(seen)
    return Model(vectors, layer, bias)


def held_out() -> F.Column:
    """Whether a document is kept out of fitting: crc32 of its doc_id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame) -> Model:
    """A model of ``labels.quality`` (1 good, 0 poor), fitted on a bounded sample of documents that aren't held out.

    Null labels are left out. Without any labelled document every text scores about one half.
    """
    sample = labels.filter("quality in (0, 1) and doc_id is not null").filter(~held_out())
    sample = sample.select("doc_id", F.col("quality").cast("int").alias("quality")).dropDuplicates(["doc_id"])
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_DOCUMENTS).collect()
    quality = {row.doc_id: row.quality for row in sample}
    chosen = documents.sparkSession.createDataFrame([(i,) for i in quality], "doc_id long")
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    features = measure_texts(texts, "doc_id", "text", text_features, "buckets array<int>, shares array<float>").toArrow()
    features = features.sort_by("doc_id")
    rows = zip(*(features.column(c) for c in ("buckets", "shares")), strict=True)
    pairs = ((b.values.to_numpy(), s.values.to_numpy()) for b, s in rows)
    return fit_model(pairs, map(quality.__getitem__, features.column("doc_id").to_pylist()))


def quality_scores(documents: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is likelier good), predicted (1 if good, else 0).

    Null, empty and blank texts get the score of a text without words. Repeated
    rows are each scored; an empty table gives an empty result; columns other
    than doc_id and text play no part.
    """
    scored = measure_texts(documents, "doc_id", "text", lambda text: (model.score(text),), "score double")
    predicted = (F.col("score") >= GOOD_SCORE).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
