"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units are replaced by typed
placeholders, so "Ana has 3 apples" and "Tom has 7 apples" read the same.
Windows of template words are joined by hash. Among windows that line up, each
benchmark value must then stand for one document value and the other way round;
texts that merely share a sentence pattern fill it at random and fail. Windows
with hardly any other word, and items shorter than a window, must agree word for
word.

Everything is expressed in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a window, and how many of them may be placeholders; beyond that the words themselves must be equal.
WINDOW = 8
MOST_PLACEHOLDERS = 3
#: Windows that must line up, or all of an item that has fewer: 13 words in common have that many.
LEAST_WINDOWS = 6
#: Benchmark windows that are sent to every executor at most, some 100 bytes each; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000

UNITS = (
    "mm cm km kg mg ml lb oz ft mph inch inches foot feet yard yards mile miles metre metres meter meters "
    "kilometre kilometres kilometer kilometers gram grams kilogram kilograms pound pounds ounce ounces litre litres "
    "liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees"
).split()
NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"


def marked_words(text: Column) -> Column:
    """The words of a text in lower case; numbers and names keep their value after a mark.

    A name is a capitalised word that doesn't begin a sentence.
    """
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"[.,](?<=\d.)(?=\d)", "")
    text = F.regexp_replace(text, r"\d+", f"{NUMBER}$0")
    text = F.regexp_replace(text, r"\p{Lu}(?<=[^.!?:\s]\s.)\p{Ll}+", f"{NAME}$0")
    return F.array_remove(F.split(F.lower(text), rf"[^\p{{L}}\p{{N}}{NUMBER}{NAME}]+"), "")


def template(words: Column) -> Column:
    """Marked words with each number, name and unit replaced by its placeholder."""

    def placeholder(word: Column) -> Column:
        marked = F.when(word.startswith(NUMBER), NUMBER).when(word.startswith(NAME), NAME)
        return marked.when(word.isin(UNITS), UNIT).otherwise(word)

    return F.transform(words, placeholder)


def plain(words: Column) -> Column:
    """Marked words without their marks."""
    return F.transform(words, lambda word: F.translate(word, NUMBER + NAME, ""))


def _joined(a: Column, b: Column) -> Column:
    """The code of two stretches of words one after the other; its last four bits count their placeholders."""
    return F.xxhash64(a, b).bitwiseAND(F.lit(-16)) + a.bitwiseAND(F.lit(15)) + b.bitwiseAND(F.lit(15))


def template_windows(texts: DataFrame) -> DataFrame:
    """All windows of a table with the columns id and words: id, words, at (from 1) and hash of the window's template.

    Each word has a code; codes of neighbouring stretches are joined until they
    span a window, so a window costs no more than three such steps.
    """

    def code(word: Column) -> Column:
        return F.xxhash64(word).bitwiseAND(F.lit(-16)) + word.isin(NUMBER, NAME, UNIT).cast("long")

    texts = texts.filter(F.size("words") >= WINDOW)
    texts = texts.select("id", "words", F.transform(template(F.col("words")), code).alias("codes"))
    for span in (1, 2, 4):
        texts = texts.withColumn("codes", F.zip_with("codes", F.slice("codes", span + 1, F.size("codes")), _joined))
    windows = texts.select("id", "words", F.posexplode(F.slice("codes", 1, F.size("codes") - (WINDOW - 1))).alias("at", "code"))
    windows = windows.withColumn("at", F.col("at") + 1)
    exact = F.xxhash64(F.slice("words", F.col("at"), WINDOW))
    few = F.col("code").bitwiseAND(F.lit(15)) <= MOST_PLACEHOLDERS
    return windows.select("id", "words", "at", F.when(few, F.col("code")).otherwise(exact).alias("hash"))


def word_windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Windows of the given lengths, compared word for word: id, words, at (from 1) and hash."""

    def of_length(n: int) -> Column:
        places = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - (n - 1)))
        hashed = F.transform(places, lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice("plain", at, n)).alias("hash")))
        return F.coalesce(hashed, F.array().cast("array<struct<at:int,hash:bigint>>"))

    texts = texts.withColumn("plain", plain(F.col("words")))
    windows = texts.select("id", "words", F.explode(F.concat(*map(of_length, lengths))).alias("w"))
    return windows.select("id", "words", "w.at", "w.hash")


def leaked_items(documents: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """Per document and benchmark item in it: doc_id, item_id, n_windows, n_slots, n_changed, at_word.

    ``n_windows`` template windows line up, the first at word ``at_word`` (from
    1). Of ``n_slots`` distinct values in placeholders ``n_changed`` differ from
    the benchmark's. Items under 13 words are also looked for word for word, as one
    window, and those under eight only so; those under ``least_words`` words are left out, as one-word answers
    are in most documents. Null and empty texts match nothing, on either side.
    Repeated rows give one result; rows without doc_id or item_id are left out;
    empty tables give an empty result; other columns are ignored.
    """
    items = benchmark.filter("item_id is not null").select(F.col("item_id").alias("id"), marked_words(F.col("text")).alias("words"))
    items = items.filter(F.size("words") >= max(least_words, 1)).distinct()
    short = items.filter(F.size("words") < WINDOW + LEAST_WINDOWS - 1)
    lengths = sorted(row[0] for row in short.select(F.size("words")).distinct().collect())
    windows = template_windows(items).select(
        F.col("id").alias("item_id"),
        F.col("at").alias("item_at"),
        "hash",
        F.slice("words", F.col("at"), WINDOW).alias("item_words"),
        F.least(F.size("words") - (WINDOW - 1), F.lit(LEAST_WINDOWS)).alias("needed"),
    )
    if lengths:
        whole = F.xxhash64(plain(F.col("words"))).alias("hash")
        windows = windows.unionAll(short.select("id", F.lit(1), whole, F.array().cast("array<string>"), F.lit(1)))
    items = windows
    if items.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)

    texts = documents.filter("doc_id is not null").select(F.col("doc_id").alias("id"), marked_words(F.col("text")).alias("words"))
    found = template_windows(texts).join(items, "hash")
    if lengths:
        found = found.unionByName(word_windows(texts, lengths).join(items.filter(F.size("item_words") == 0), "hash"))
    pairs = F.arrays_zip("item_words", F.slice("words", F.col("at"), WINDOW).alias("doc_words"))
    pairs = F.transform(pairs, lambda p: F.struct(p["item_words"].alias("item"), p["doc_words"].alias("doc")))
    slots = F.filter(pairs, lambda p: p["item"].startswith(NUMBER) | p["item"].startswith(NAME) | p["item"].isin(UNITS))
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    found = found.select(F.col("id").alias("doc_id"), "item_id", "needed", "at", shift, slots.alias("slots"))

    aligned = found.groupBy("doc_id", "item_id", "shift").agg(
        F.count_distinct("at").alias("n_windows"),
        F.min("at").alias("at_word"),
        F.min("needed").alias("needed"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
    )
    one_to_one = (F.size("slots") == F.size(F.array_distinct("slots.item"))) & (
        F.size("slots") == F.size(F.array_distinct("slots.doc"))
    )
    changed = F.size(F.filter("slots", lambda p: p["item"] != p["doc"]))
    aligned = aligned.filter(one_to_one & (F.col("n_windows") >= F.col("needed")))
    best = F.max(F.struct("n_windows", -F.col("at_word"), F.size("slots").alias("n_slots"), changed.alias("n_changed"), "at_word"))
    found = aligned.groupBy("doc_id", "item_id").agg(best.alias("b"))
    return found.select("doc_id", "item_id", "b.n_windows", "b.n_slots", "b.n_changed", "b.at_word")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns."""
    leaked = leaked_items(documents, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return documents.join(leaked, documents["doc_id"] == leaked["leaked_id"], "left_anti")
