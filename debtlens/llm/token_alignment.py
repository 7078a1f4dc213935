"""Align the tokens of two tokenizers, and count across the corpus which ones stand for each other.

Both tokenizers encode each whole text. Where both have a token that starts with
a space at the same byte, the text is cut, mostly between words. The same few
words return again and again, so the alignment of each such window is remembered
by its token ids.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256
from itertools import product

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from debtlens.llm.texts import Remembered, measure_texts
from debtlens.llm.token_counts import PIECES, byte_letters
from debtlens.session import stored

#: Pairs of ids with their counts that are sent to every executor at most, some 50 bytes each; more are joined by a shuffle.
BROADCAST_PAIRS = 4_000_000
#: Stands between the ids of the two tokenizers in a window.
BETWEEN = -1
#: The space mark of the piece tokenizer.
MARK = "▁"


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """A function that encodes a text by the byte-level tokenizer file at ``path``, and the bytes of each id.

    Special strings in a text are plain text.
    """
    letters = {letter: byte for byte, letter in byte_letters().items()}
    vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items()}
    encoding = tiktoken.Encoding("byte-level", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        token_bytes[i] = token
    return encoding.encode_ordinary, token_bytes


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The same for a piece tokenizer, which puts a space before the text."""
    pieces = SentencePieceProcessor(model_file=path)

    def piece_bytes(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if pieces.is_byte(i) else piece.replace(MARK, " ").encode()

    return pieces.encode, [piece_bytes(i) for i in range(pieces.get_piece_size())]


class Aligner:
    """Aligns the token ids of two tokenizers, given the bytes of each id."""

    def __init__(self, first: list[bytes], second: list[bytes]) -> None:
        self.token_bytes = first, second
        self.sizes = [list(map(len, side)) for side in self.token_bytes]
        self.lengths = [np.array(sizes, np.int64) for sizes in self.sizes]
        self.spaced = [np.array([t[:1] == b" " for t in side]) for side in self.token_bytes]
        self.windows = Remembered(self._window, 400_000)

    def _window(self, ids: bytes) -> tuple[str, bytes] | None:
        """Groups of a window, written out, and the keys of the id pairs they link, each followed by how often it is linked.

        A window is the ids of the first tokenizer, ``BETWEEN``, and those of the
        second. None if the two sides stand for different bytes.
        """
        tokens, (a_sizes, b_sizes), written, links = array("i", ids), self.sizes, [], []
        j = first_b = tokens.index(BETWEEN) + 1
        sides = zip(self.token_bytes, (tokens[: j - 1], tokens[j:]), strict=True)
        if len({b"".join(map(token_bytes.__getitem__, side)) for token_bytes, side in sides}) > 1:
            return None
        first_a = ahead = 0  # bytes by which the first tokenizer's tokens so far reach beyond the second's
        for i in range(first_b - 1):
            ahead += a_sizes[tokens[i]]
            while ahead > 0:
                ahead -= b_sizes[tokens[j]]
                j += 1
            if ahead:
                continue
            if i == first_a and j == first_b + 1:
                x, y = tokens[i], tokens[first_b]
                written.append(f"{x}|{y}")
                links += (x << 32 | y, 1)
            else:
                left, right = tokens[first_a : i + 1], tokens[first_b:j]
                written.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
                for (x, n), (y, m) in product(Counter(left).items(), Counter(right).items()):
                    links += (x << 32 | y, n * m)
            first_a, first_b = i + 1, j
        return ";".join(written), array("q", links).tobytes()

    def align(self, a: list[int], b: list[int]) -> tuple[str, np.ndarray, np.ndarray] | None:
        """The groups of a text's tokens, the linked id pairs and how often each is linked.

        None if the two sides stand for different bytes.
        """
        ids = [np.array(side, np.int32) for side in (a, b)]
        starts = [np.cumsum(n[i]) - n[i] for n, i in zip(self.lengths, ids, strict=True)]
        marked = [at[spaced[i]] for at, spaced, i in zip(starts, self.spaced, ids, strict=True)]
        anchors = np.intersect1d(*marked, assume_unique=True)
        anchors = anchors[anchors > 0]
        a_cuts, b_cuts = (np.concatenate([[0], np.searchsorted(at, anchors), [len(at)]]) for at in starts)
        # Both sides of each window one after the other, so that a window is one slice.
        order = np.arange(len(anchors) + 1)
        cuts = a_cuts + b_cuts + np.arange(len(a_cuts))
        both = np.full(cuts[-1], BETWEEN, np.int32)
        both[np.arange(len(a)) + np.repeat(b_cuts[:-1] + order, np.diff(a_cuts))] = ids[0]
        both[np.arange(len(b)) + np.repeat(a_cuts[1:] + order + 1, np.diff(b_cuts))] = ids[1]
        raw, cuts = both.tobytes(), (4 * cuts).tolist()
        windows = list(map(self.windows.__getitem__, map(raw.__getitem__, map(slice, cuts, cuts[1:]))))
        if None in windows:
            return None
        written, pairs = zip(*windows, strict=True)
        pairs = np.frombuffer(b"".join(pairs), np.int64)
        links, times = pairs[::2], pairs[1::2]
        if times.max() == 1:
            return ";".join(written), *np.unique(links, return_counts=True)
        links, place = np.unique(links, return_inverse=True)
        return ";".join(written), links, np.bincount(place, times).astype(np.int64)


@lru_cache(maxsize=2)
def text_aligner(first_path: str, second_path: str) -> Callable[[str], tuple]:
    """A function that encodes a text both ways and aligns the tokens."""
    (encode_a, a_bytes), (encode_b, b_bytes) = byte_level_encoder(first_path), piece_encoder(second_path)
    aligner = Aligner(a_bytes, b_bytes)

    def measure(text: str) -> tuple[int, int, int, int, str, list, list]:
        a, b = (encode_a(" " + text), encode_b(text)) if text else ([], [])  # byte-level tokens always give the text back
        found = aligner.align(a, b) if text else None
        if not found:
            return 0, 0, 0, 0, "", [], []
        groups, links, times = found
        return len(a), len(b), groups.count("|"), int(times.sum()), sha256(groups.encode()).hexdigest(), links, times

    return measure


def pair_counts(links: DataFrame) -> DataFrame:
    """link, n, best: in how many rows each id pair of the arrays ``links`` occurs, and whether its first id has no better one."""
    counts = links.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    of_first = Window.partitionBy(F.shiftright("link", 32))  # at most as many rows as the second tokenizer has ids
    return counts.select("link", "n", (F.col("n") == F.max("n").over(of_first)).alias("best"))


def aligned_tokens(documents: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    Texts are encoded whole, with a space before them, by the byte-level
    tokenizer at ``first_path`` (A) and the piece tokenizer at ``second_path`` (B).
    Bytes at which tokens of both end cut them into ``n_groups`` groups; every A
    token of a group is linked with every B token of it. An id pair counts once
    for each document that links it; ``count_sum`` adds these counts up over the
    links, ``n_best`` is the number of links that no other partner of the A id
    beats. ``groups_sha256`` is the digest of the groups, written ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer doesn't give back unchanged,
    have no tokens: zeros and an empty digest. Repeated rows are documents of their own; an
    empty table gives an empty result; columns other than doc_id and text are ignored.
    """

    def measure(text: str) -> tuple:
        return text_aligner(first_path, second_path)(text)

    fields = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>, times array<long>"
    measured = measure_texts(documents, "doc_id", "text", measure, fields)
    table = stored(measured.withColumn("row", F.monotonically_increasing_id()), "alignments")
    counts = stored(pair_counts(table), "pairs")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = table.select("row", F.explode(F.arrays_zip("links", "times")).alias("l"))
    links = links.select("row", F.col("l.links").alias("link"), F.col("l.times").alias("times")).join(counts, "link")
    best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")
    sums = links.groupBy("row").agg(best, F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    found = table.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256").join(sums, "row", "left")
    zeros = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *zeros, "groups_sha256")
