"""Small document tables with awkward rows; all texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict[int, str | None], **more: object) -> DataFrame:
    """A document table with the given texts by doc_id; ``more`` adds constant columns."""
    from pyspark.sql import functions as F

    rows = [(i, t, None if i % 2 else "en", None, None if t is None else len(t)) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit(value) for name, value in more.items()})


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty, blank, repeated and very long texts, a repeated row, and columns whose names operators use too."""
    words = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
    texts = {1: None, 2: "", 3: " \n\t ", 4: "one two", 5: "one two", 6: words, 7: "same " * 400, 8: "é" * 5000}
    table = documents(spark, texts, kept="mine", score="mine", task="mine", length="mine", findings="mine", ids="mine")
    return table.unionAll(table.filter("doc_id = 4"))


def empty_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
