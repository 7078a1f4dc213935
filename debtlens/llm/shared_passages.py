"""Passages that recur in other documents, also with small changes.

1. Each text is reduced to seeds: of every run of neighbouring word windows the
   one with the smallest hash. Equal stretches of text choose equal seeds.
2. A seed found in several documents ties each of them to one witness, the
   smallest such document (for that one itself: the largest). Pairs of close
   seeds are tied in the same way: a single seed may be an ordinary phrase that
   leads to a smaller document without the passage, a pair is long enough to
   be aligned by itself. So the number of matches stays that of the seeds,
   however common a passage is.
3. A document's matches with a witness are chained: in both texts they must
   follow one another, and skipped words cost. A Fenwick tree finds the best
   chain in n log n steps.
4. Chained stretches are extended and aligned word by word with the witness.
   Aligned stretches that touch are joined, and long ones are reported.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.llm.near_duplicates import mixed
from debtlens.llm.texts import Remembered, measure_texts
from debtlens.session import stored

#: Words in a seed, and the number of neighbouring windows of which one is a seed.
SEED_WORDS, SEED_RUN = 5, 16
#: What a skipped word costs in a chain, and the longest gap a stretch may have.
GAP_COST, LONGEST_GAP = 0.1, 24
#: Words up to which a stretch may be extended at either end.
MARGIN = 24
#: The shortest stretch that is aligned, in words; longer passages may consist of several.
STRETCH_WORDS = 12

_word_hashes = Remembered(xxhash.xxh3_64_intdigest, 100_000)


def seeds(text: str) -> tuple[list[int], list[int]]:
    """The hashes of a text's seeds and the numbers of their first words.

    Words are runs of anything but ASCII white space with A-Z lower-cased. Any
    ``SEED_RUN + SEED_WORDS - 1`` words hold a seed; a text too short for a seed has none.
    """
    words = text.encode().lower().split()
    n = len(words) - SEED_WORDS + 1
    if n < 1:
        return [], []
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    windows = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        windows = mixed(windows + hashes[i : n + i])
    runs = np.lib.stride_tricks.sliding_window_view(windows, min(SEED_RUN, n))
    chosen = np.unique(np.arange(len(runs)) + runs.argmin(axis=1))
    # Where one window repeats, every run would choose its own copy; one copy in each run's length is enough.
    fresh = np.append(True, windows[chosen[1:]] != windows[chosen[:-1]])
    since = (chosen - np.maximum.accumulate(np.where(fresh, chosen, 0))) // SEED_RUN
    chosen = chosen[fresh | np.append(True, since[1:] != since[:-1])]
    return windows[chosen].view(np.int64).tolist(), chosen.tolist()


def seeds_and_pairs(text: str) -> tuple[list[int], list[int], list[int]]:
    """Keys of a text's seeds and of its seed pairs, with the first words of their first and last seed.

    A seed is paired with the next one that makes a stretch of at least
    ``STRETCH_WORDS`` words with it. Pairs overlap, so they cover a text from its
    first to its last seed.
    """
    hashes, places = seeds(text)
    at, keys = np.array(places, np.int64), np.array(hashes, np.int64).view(np.uint64)
    partner = np.searchsorted(at, at + (STRETCH_WORDS - SEED_WORDS))
    paired = partner < len(at)
    partner = partner[paired]
    pairs = mixed(mixed(keys[paired]) + keys[partner])
    return hashes + pairs.view(np.int64).tolist(), places + at[paired].tolist(), places + at[partner].tolist()


def best_chain(matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The chain of matches (x, y), ascending in both, with the most matched words less the cost of gaps.

    A predecessor's score only has to be compared with its own place added, so
    the best one below y is a maximum over a prefix, which a Fenwick tree keeps.
    """
    heights = sorted({y for _, y in matches})
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(heights) + 1)
    scores, before = [], []
    order = sorted(range(len(matches)), key=lambda i: (matches[i][0], -matches[i][1]))
    for i in order:
        x, y = matches[i]
        rank = at = bisect_left(heights, y)
        best = (float("-inf"), -1)
        while at:
            best = max(best, tree[at])
            at &= at - 1
        joined = best[0] - GAP_COST * (x + y)
        scores.append(SEED_WORDS + max(joined, 0.0))
        before.append(best[1] if joined > 0 else -1)
        entry, at = (scores[-1] + GAP_COST * (x + y), len(scores) - 1), rank + 1
        while at < len(tree):
            tree[at] = max(tree[at], entry)
            at += at & -at
    at, chain = max(range(len(scores)), key=scores.__getitem__), []
    while at >= 0:
        chain.append(matches[order[at]])
        at = before[at]
    return chain[::-1]


def neighbourhoods(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """The matches, ascending, in groups; two that follow one another without a long gap are in one group."""
    group = list(range(len(matches)))

    def first(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i, (x, y) in enumerate(matches):
        j = i - 1
        while j >= 0 and x - matches[j][0] <= LONGEST_GAP + SEED_WORDS:
            if matches[j][0] < x and 0 < y - matches[j][1] <= LONGEST_GAP + SEED_WORDS:
                group[first(i)] = first(j)
            j -= 1
    found: dict[int, list[tuple[int, int]]] = {}
    for i, match in enumerate(matches):
        found.setdefault(first(i), []).append(match)
    return list(found.values())


def stretches(matches: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Chained stretches (start, end, witness start, witness end) without long gaps, until no two matches chain.

    What lies in a gap between two stretches may belong to a passage that the
    witness has elsewhere, so only matches inside a stretch are used up.
    """
    found = []
    for left in neighbourhoods(sorted(set(matches))):
        while len(left) > 1:
            chain = best_chain(left)
            if len(chain) == 1:  # then no two of the matches left follow one another
                break
            parts = [[chain[0]]]
            for last, match in zip(chain, chain[1:], strict=False):
                if max(match[0] - last[0], match[1] - last[1]) > LONGEST_GAP + SEED_WORDS:
                    parts.append([])
                parts[-1].append(match)
            parts = [part for part in parts if len(part) > 1] or parts
            used, inside = {match for part in parts for match in part}, set()
            for part in parts:
                (x, y), (u, v) = part[0], part[-1]
                if u + SEED_WORDS - x >= STRETCH_WORDS:
                    found.append((x, u + SEED_WORDS, y, v + SEED_WORDS))
                    inside.update(range(x, u + 1))
            left = [m for m in left if m not in used and m[0] not in inside]
    return found


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """How many words an alignment of two word lists can match, all of one list's places held in one integer."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every = free = (1 << len(a)) - 1
    for word in b:
        hit = free & places.get(word, 0)
        free = (free + hit | free - hit) & every
    return len(a) - free.bit_count()


def extension(a: list[bytes], b: list[bytes]) -> int:
    """By how many words two lists continue alike; a differing word takes back one that agrees."""
    best = length = score = 0
    for i, (x, y) in enumerate(zip(a, b, strict=False), 1):
        score += 1 if x == y else -1
        if score > best:
            best, length = score, i
    return length


def aligned(own: tuple[list[bytes], int, int], other: tuple[list[bytes], int, int], percent: int) -> tuple[int, int] | None:
    """Words by which a stretch grows to the left and right if enough of it aligns with the witness, else None.

    Each side is its words with margins, and the number of margin words on the left and on the right.
    """
    (a, a_left, a_right), (b, b_left, b_right) = own, other
    left = extension(a[:a_left][::-1], b[:b_left][::-1])
    right = extension(a[len(a) - a_right :], b[len(b) - b_right :])
    a = a[a_left - left : len(a) - a_right + right]
    b = b[b_left - left : len(b) - b_right + right]
    return (left, right) if a == b or 100 * common_words(a, b) >= percent * max(len(a), len(b)) else None


def shared_passages(documents: DataFrame, least_words: int = 50, percent: int = 80) -> DataFrame:
    """Per passage of a document that recurs elsewhere: doc_id, start_word, n_words, witnesses.

    Passages have at least ``least_words`` words, counted from word 0 on; at
    least ``percent`` per cent of each aligned stretch agree. ``witnesses`` lists
    documents that hold parts of the passage. Null and short texts have no
    passages. Rows that repeat a doc_id count as one document; rows without
    doc_id are left out; an empty table gives an empty result; columns other than
    doc_id and text are ignored.
    """
    documents = documents.filter("doc_id is not null").select("doc_id", "text")
    fields = "seeds array<long>, places array<int>, ends array<int>"
    found = stored(measure_texts(documents, "doc_id", "text", seeds_and_pairs, fields), "seeds")
    places = found.select("doc_id", F.explode(F.arrays_zip("seeds", "places", "ends")).alias("s"))
    places = places.select("doc_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("at"), F.col("s.ends").alias("last"))
    ends = [f(F.struct("doc_id", "at", "last")).alias(name) for f, name in ((F.min, "low"), (F.max, "high"))]
    # Stored, so that the join below is planned on its own and a very common seed's rows can be split over tasks.
    shared = stored(places.groupBy("seed").agg(*ends).filter("low.doc_id <> high.doc_id"), "shared")
    witness = F.when(F.col("doc_id") == F.col("low.doc_id"), F.col("high")).otherwise(F.col("low"))
    matches = places.join(shared, "seed").select("doc_id", "at", "last", witness.alias("w"))
    witness = [F.col("w.doc_id").alias("witness"), F.col("w.at").alias("witness_at"), F.col("w.last").alias("witness_last")]
    matches = matches.select("doc_id", "at", "last", *witness)

    def chain(group: pa.Table) -> pa.Table:
        doc_id, rows = group.column("doc_id")[0].as_py(), {}
        sides = ("witness", "at", "witness_at", "last", "witness_last")
        for witness, x, y, u, v in zip(*(group.column(c).to_pylist() for c in sides), strict=True):
            rows.setdefault(witness, []).extend(((x, y), (u, v)))
        cuts = []
        for witness, pairs in rows.items():
            for x, u, y, v in stretches(pairs):
                part = {"doc_id": doc_id, "witness": witness, "start": x, "end": u}
                cuts += [part | {"owner": doc_id, "from": x, "to": u}, part | {"owner": witness, "from": y, "to": v}]
        return pa.Table.from_pylist(cuts, schema=cut_schema)

    columns = ("doc_id", "witness", "start", "end", "owner", "from", "to")
    cut_schema = pa.schema([(c, pa.int64()) for c in columns])
    cuts = matches.groupBy("doc_id").applyInArrow(chain, ", ".join(f"`{c}` long" for c in columns))
    texts = documents.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "owner")
    cuts = cuts.join(texts, "owner").select(*columns, "text")

    def cut(batches):  # the words of each stretch with its margins
        for batch in batches:
            words, last = [], None
            rows = {c: batch.column(c).to_pylist() for c in ("owner", "from", "to")}
            parts = []
            for i, (owner, start, end) in enumerate(zip(*rows.values(), strict=True)):
                if owner != last:
                    words, last = batch.column("text")[i].as_py().encode().lower().split(), owner
                left, right = min(MARGIN, start), min(MARGIN, len(words) - end)
                parts.append({"words": b" ".join(words[start - left : end + right]), "left": left, "right": right})
            parts = pa.RecordBatch.from_pylist(parts, schema=part_schema)
            yield pa.RecordBatch.from_arrays(batch.columns[:5] + parts.columns, [*columns[:5], *part_schema.names])

    part_schema = pa.schema([("words", pa.binary()), ("left", pa.int64()), ("right", pa.int64())])
    parts = ", ".join(f"`{c}` long" for c in columns[:5]) + ", words binary, `left` long, `right` long"

    def align(group: pa.Table) -> pa.Table:
        doc_id, sides = group.column("doc_id")[0].as_py(), {}
        for row in group.select(["witness", "start", "end", "owner", "words", "left", "right"]).to_pylist():
            side = (row["words"].split(b" "), row["left"], row["right"])
            sides.setdefault((row["start"], row["end"], row["witness"]), {})[row["owner"] == doc_id] = side
        passages: list[list] = []
        grown = []
        for (start, end, witness), pair in sides.items():
            more = aligned(pair[True], pair[False], percent)
            if more:
                grown.append((start - more[0], end + more[1], witness))
        for start, end, witness in sorted(grown):
            if passages and start <= passages[-1][1]:
                passages[-1][1] = max(passages[-1][1], end)
                passages[-1][2].add(witness)
            else:
                passages.append([start, end, {witness}])
        rows = [
            {"doc_id": doc_id, "start_word": start, "n_words": end - start, "witnesses": sorted(witnesses)}
            for start, end, witnesses in passages
            if end - start >= least_words
        ]
        return pa.Table.from_pylist(rows, schema=passage_schema)

    passage_schema = pa.schema(
        [("doc_id", pa.int64()), ("start_word", pa.int64()), ("n_words", pa.int64()), ("witnesses", pa.list_(pa.int64()))]
    )
    cuts = cuts.mapInArrow(cut, parts)
    return cuts.groupBy("doc_id").applyInArrow(align, "doc_id long, start_word long, n_words long, witnesses array<long>")
