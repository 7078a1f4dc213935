"""Group the spelling variants of a corpus's words.

Rare words that differ from a frequent one by a single letter are mostly typing
errors or old spellings. Whatever the one edit is, it leaves the first or the
second half of a word intact. So words that share a half meet in one task, where
an index over them is searched for that half exactly and for the other half with
one error.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.llm.suffix_index import WordIndex
from debtlens.session import stored

#: Entries that one task indexes; words that share a half beyond that number are indexed in several parts.
TASK_WORDS = 50_000
#: Words searched at once.
SEARCHED_WORDS = 5_000


def letter_runs(text: Column) -> Column:
    """The longest runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) of a text, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit("([A-Za-zÀ-ÿ]+)"), F.lit(1))
    return F.transform(runs, lambda run: F.translate(run, ascii_uppercase, ascii_lowercase))


def word_counts(occurrences: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """word, n: how often each word of a column ``word`` occurs; short, rare and null words are left out."""
    words = occurrences.select("word").filter(F.char_length("word") >= least_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count)


def _halves(words: DataFrame) -> DataFrame:
    """Every word with the halves under which it is searched or may be found: word, n, left, half, asked.

    A word one letter shorter or longer is cut elsewhere, so each word also has
    the halves that a neighbour of those lengths would ask for.
    """
    length = F.char_length("word")

    def sides(left: bool) -> Column:
        def size_of(letters: Column) -> Column:
            return F.floor((letters + (0 if left else 1)) / 2)

        sizes = F.array_distinct(F.array(size_of(length), size_of(length - 1), size_of(length + 1)))
        return F.transform(
            sizes,
            lambda size: F.struct(
                F.lit(left).alias("left"),
                F.substring("word", F.lit(1) if left else length - size + 1, size).alias("half"),
                (size == size_of(length)).alias("asked"),
            ),
        )

    return words.select("word", "n", F.explode(F.concat(sides(True), sides(False))).alias("h")).select("word", "n", "h.*")


def _nearest(group: pa.Table) -> pa.Table:
    """Per asked word of a group: the number of near words with its half, and the most frequent of them."""
    word, n, left, asked, held = (group.column(c).to_numpy() for c in ("word", "n", "left", "asked", "held"))
    words, place = np.unique(word[held].astype(str), return_index=True)
    counts, rows = n[held][place], []
    index = WordIndex(words.tolist()) if len(words) else None
    for side in (True, False):
        wanted = np.flatnonzero(asked & (left == side)) if index else []
        for start in range(0, len(wanted), SEARCHED_WORDS):
            some = word[wanted[start : start + SEARCHED_WORDS]].tolist()
            split = [len(w) // 2 for w in some]
            query, found = index.near(some, np.array(split), side)
            if not side:  # words that share the first half too were found by it
                new = [not words[f].startswith(some[q][: split[q]]) for q, f in zip(query.tolist(), found.tolist(), strict=True)]
                query, found = query[np.array(new, bool)], found[np.array(new, bool)]
            order = np.lexsort((found, -counts[found], query))
            query, found = query[order], found[order]
            query, first, times = np.unique(query, return_index=True, return_counts=True)
            best = found[first]
            rows.append(([some[q] for q in query], times, counts[best], words[best].tolist()))
    columns = [[x for row in rows for x in row[i]] for i in range(4)]
    types = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame, task_words: int = TASK_WORDS) -> DataFrame:
    """word, n, n_near, near, near_n: how many words are one edit away, and the most frequent of them.

    ``words`` holds distinct words and their counts n. Ties go to the word that
    is smallest in code-point order; without near words, n_near is 0 and the last two are null.
    """
    halves = _halves(words)
    large = halves.groupBy("left", "half").agg(F.ceil(F.count(F.lit(1)) / task_words).alias("parts")).filter("parts > 1")
    tasks = -(-4 * words.count() // task_words) or 1
    halves = halves.join(large, ["left", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), "parts")
    # A word is indexed in one part of a large group and searched in all of them.
    part = F.when(F.col("asked"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(own))
    halves = halves.select("*", F.explode(part).alias("part")).withColumn("held", F.col("part") == own)
    halves = halves.withColumn("task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("left", "half"), F.lit(tasks))))
    halves = halves.withColumn("large", F.when(F.col("parts") > 1, F.struct("left", "half")))
    rows = halves.select("task", "large", "part", "word", "n", "left", "asked", "held")
    found = rows.groupBy("task", "large", "part").applyInArrow(_nearest, "word string, n_near long, form_n long, form string")

    best = F.struct((-F.col("form_n")).alias("order"), F.col("form").alias("near"))
    found = found.select("word", F.lit(None).cast("long").alias("n"), "n_near", best.alias("best"))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    merged = alone.unionAll(found).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return merged.select("word", "n", "n_near", "best.near", (-F.col("best.order")).alias("near_n"))


def spelling_variants(
    occurrences: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10, task_words: int = TASK_WORDS
) -> DataFrame:
    """Per distinct word: word, form, root, n, n_near, form_n.

    ``occurrences`` has a row for each time a word occurs, in a column ``word``
    (see ``letter_runs``); null words and other columns are ignored. Words of
    fewer than ``least_length`` letters or ``least_count`` occurrences are left
    out. ``form`` is the most frequent word one edit away, if it occurs at least
    ``ratio`` times as often; ``root`` follows forms to the last. An empty table gives an
    empty result.
    """
    words = stored(word_counts(occurrences, least_length, least_count), "words")
    near = near_words(words, task_words)
    common = F.col("near_n") >= ratio * F.col("n")
    forms = [F.when(common, F.col(a)).alias(b) for a, b in (("near", "form"), ("near_n", "form_n"))]
    table = stored(near.select("word", *forms, "n", "n_near"), "forms")

    # Each round doubles the steps followed; a step multiplies the count, so there are few.
    roots = table.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        further = roots.join(onward, "root", "left")
        roots = stored(further.select("word", F.coalesce("further", "root").alias("root")), "roots")
    found = table.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
