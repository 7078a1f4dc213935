"""Groups of near-identical documents, found with b-bit MinHash and confirmed exactly.

1. Each text becomes the set of its word shingles. Documents with equal sets
   are one class, so copies are compared once however many there are.
2. A class is signed by the minima of many hash functions. Bands of minima
   bring candidates together; of each minimum only two bits are kept, packed so
   that a count of differing bits estimates the similarity, corrected for bits
   that agree by chance.
3. All candidates that share the smallest document of a band form one group.
   Every pair of a group is estimated, and pairs that may be similar enough are
   confirmed on the full sets. Large groups are cut into blocks, and each pair
   of blocks is a task of its own. Only links that tie a task's documents
   together leave it, not all pairs.
4. Links are joined to connected components.

A pair that shares 80% of its shingles has no band in common with a probability
of one in twenty million; more similar pairs have even less often.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.llm.components import connected_components
from debtlens.llm.texts import Remembered, measure_texts
from debtlens.session import stored

HASHES, BANDS, BAND_ROWS = 128, 32, 4
#: Pairs estimated this far below the least similarity are not confirmed: about six standard deviations.
ESTIMATE_SLACK = 0.25
#: Documents in a block of a large group.
BLOCK_ROWS = 160
#: Parts into which the documents of a group are dealt when they learn its number of blocks.
SALTS = 32
#: Shingles compared at once inside a task.
SLICE = 4096

_random = np.random.Generator(np.random.PCG64(7))
MULTIPLIERS = _random.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, HASHES, dtype=np.uint64)
_word_hashes = Remembered(xxhash.xxh3_64_intdigest, 100_000)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str, width: int = 3) -> np.ndarray:
    """The distinct hashes of a text's shingles, sorted.

    Words are runs of anything but ASCII white space with A-Z lower-cased. A
    text with fewer words than a shingle is one shingle; one without words none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        found = mixed(found + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(found)


def signature(found: np.ndarray) -> tuple[list[int], list[int]]:
    """The band keys of a set of shingles, and two bits of each minimum packed into two planes of bits."""
    minima = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), SLICE):
        minima = np.minimum(minima, (found[start : start + SLICE, None] * MULTIPLIERS + OFFSETS).min(axis=0))
    bands = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        bands = mixed(bands + minima[i : BANDS * BAND_ROWS : BAND_ROWS])
    planes = [np.packbits((minima >> np.uint64(bit)).astype(np.uint8) & 1).view(np.int64) for bit in (0, 1)]
    return bands.view(np.int64).tolist(), np.concatenate(planes).tolist()


def estimated_similarity(planes: np.ndarray) -> np.ndarray:
    """The estimated similarity of every pair of rows; two bits agree by chance in a quarter of all cases."""
    planes, half = planes.view(np.uint64), planes.shape[1] // 2
    differing = np.zeros((len(planes), len(planes)), np.int32)
    for i in range(half):
        low, high = planes[:, i], planes[:, i + half]
        differing += np.bitwise_count((low[:, None] ^ low) | (high[:, None] ^ high))
    return (1 - differing / HASHES - 0.25) / 0.75


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of sets has in common."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    columns, owners = (np.cumsum(common) - 1)[columns[common[columns]]], owners[common[columns]]
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(common.sum()), SLICE):
        here = slice(*np.searchsorted(columns, [start, start + SLICE]))
        present = np.zeros((len(sets), SLICE), np.float32)
        present[owners[here], columns[here] - start] = 1
        shared += (present @ present.T).astype(np.int64)
    return shared


def tied_rows(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it can reach."""
    first = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, first, len(first)).min(axis=1)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def confirmed_links(ids: np.ndarray, planes: np.ndarray, texts: list[str], percent: int, width: int) -> np.ndarray:
    """Pairs (smallest document, other document) that tie together what is linked among some documents."""
    order = np.argsort(ids, kind="stable")
    ids, planes = ids[order], planes[order]
    likely = estimated_similarity(planes) >= percent / 100 - ESTIMATE_SLACK
    np.fill_diagonal(likely, False)
    rows = np.flatnonzero(likely.any(axis=1))
    if not len(rows):
        return np.empty((0, 2), np.int64)
    sets = [shingles(texts[order[i]], width) for i in rows]
    shared, sizes = shared_shingles(sets), np.array([len(s) for s in sets])
    linked = (100 * shared >= percent * (sizes[:, None] + sizes - shared)) & likely[np.ix_(rows, rows)]
    first = tied_rows(linked)
    others = np.flatnonzero(first != np.arange(len(rows)))
    return np.stack([ids[rows[first[others]]], ids[rows[others]]], axis=1)


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest linked doc_id), kept (whether that is its own).

    Two documents are linked if they share at least ``percent`` per cent of
    their distinct ``width``-word shingles; links carry over. Null, empty and
    blank texts have no shingles and are linked with nothing. Rows that repeat a
    doc_id stay rows of their own and share one verdict; a null doc_id has a
    null component and is kept. An empty table gives an empty result; columns
    other than doc_id and text are ignored.
    """

    def measure(text: str) -> tuple[int, bytes | None, list[int] | None, list[int] | None]:
        found = shingles(text, width)
        return len(found), xxhash.xxh3_128_digest(found.tobytes()), *signature(found)

    fields = "n_shingles long, set_key binary, bands array<long>, planes array<long>"
    signed = stored(measure_texts(documents, "doc_id", "text", measure, fields), "signatures")

    classes = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key")
    classes = stored(classes.agg(F.min(F.struct("doc_id", "bands", "planes")).alias("c")).select("set_key", "c.*"), "classes")
    links = _links(classes.drop("set_key"), documents, percent, width)
    groups = connected_components(links)
    named = classes.select("set_key", "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left")
    named = named.select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    found = signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    found = found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def block_counts(members: DataFrame) -> DataFrame:
    """The number of blocks of each group (head, doc_id) that has several, once per salt: head, blocks, salt.

    The copies keep a large group's documents from meeting in one task when they
    learn that number. Groups of one block, which are nearly all, need no copies.
    """
    counts = members.groupBy("head").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")).filter("blocks > 1")
    return counts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def _links(classes: DataFrame, documents: DataFrame, percent: int, width: int) -> DataFrame:
    """Links (a, b) between the documents that stand for their classes."""
    # What was exploded isn't broadcast: Spark's size estimates leave out how often a row was copied.
    bands = classes.select("doc_id", F.explode("bands").alias("band")).hint("merge")
    heads = bands.groupBy("band").agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = stored(bands.join(heads, "band").select("head", "doc_id").distinct(), "candidates")

    # A group of k > 1 blocks is compared as all pairs of blocks; each document goes to the k - 1 pairs of its block.
    salted = members.withColumn("salt", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SALTS)).cast("int"))
    placed = salted.join(block_counts(members).hint("merge"), ["head", "salt"], "left")
    placed = placed.withColumn("k", F.coalesce("blocks", F.lit(1)))
    placed = placed.select("head", "doc_id", "k", F.pmod(F.xxhash64("doc_id"), F.col("k")).alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("k") - 1, F.lit(0)))).alias("other")
    placed = placed.select("head", "doc_id", "k", "block", other).filter("k = 1 or other <> block")
    pair = F.struct("head", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    places = placed.select("doc_id", pair.alias("g"))

    texts = documents.select("doc_id", "text").join(classes.select("doc_id", "planes"), "doc_id")
    rows = texts.join(places.hint("merge"), "doc_id").select("g", "doc_id", "planes", "text")

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        _, first = np.unique(ids, return_index=True)  # rows that repeat a doc_id count once
        planes = np.array([group.column("planes")[int(i)].as_py() for i in first], np.int64)
        texts = [group.column("text")[int(i)].as_py() for i in first]
        links = confirmed_links(ids[first], planes, texts, percent, width)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return rows.groupBy("g").applyInArrow(compare, "a long, b long")


def without_near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """The documents with one of each group of near duplicates left, with all their columns."""
    dropped = near_duplicates(documents, percent, width).filter(~F.col("kept"))
    dropped = dropped.select(F.col("doc_id").alias("dropped_id")).distinct()
    return documents.join(dropped, documents["doc_id"] == dropped["dropped_id"], "left_anti")
