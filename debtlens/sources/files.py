"""Readers for landed source files, and capture stamping.

Forms arrive as UTF-8 CSV files with a header; debts as files that each hold
one JSON array of flat objects. Both are read with explicit all-text schemas
(no inference), so every value stays exactly as delivered, and the file name
becomes ``source_file``. A JSON array file cannot be split, so one file is one
task; parallelism comes from the number of files. The ``scan_mixed`` readers also take forms
with columns in another order, and debts with one object per line, which are
split however large a file is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from debtlens.sources.tables import DEBT_FIELDS, FORM_FIELDS

FORM_FILE_SCHEMA = StructType([StructField(n, StringType()) for n in FORM_FIELDS])
DEBT_FILE_SCHEMA = StructType([StructField(n, StringType()) for n in DEBT_FIELDS])


#: How form files are written. An unquoted empty field and a field missing at the end of a line are NULL, and ""
#: is empty text; a header in another order is an error, not wrong data.
FORM_FILE_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0001",
    "mode": "PERMISSIVE",
}


#: Holds the text of a line with fewer fields than its header.
SHORT_LINE = "short_line"


def read_form_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Rows of form CSV files: source_file and five text fields; missing values are NULL."""
    df = spark.read.schema(FORM_FILE_SCHEMA).options(**FORM_FILE_OPTIONS).csv(list(paths))
    return df.select(F.col("_metadata.file_name").alias("source_file"), *FORM_FIELDS)


def scan_form_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Rows of form CSV files as ``read_form_files`` gives them, with missing values as empty text."""
    return read_form_files(spark, paths).fillna("", list(FORM_FIELDS))


def scan_debt_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Objects of debt JSON-array files: source_file and seven text fields; null or missing keys give NULL.

    A malformed file fails the read.
    """
    df = spark.read.schema(DEBT_FILE_SCHEMA).option("multiLine", True).option("mode", "FAILFAST").json(list(paths))
    return df.select(F.col("_metadata.file_name").alias("source_file"), *DEBT_FIELDS)


def first_records(spark: SparkSession, paths: Sequence[str], separator: str) -> dict[str, str]:
    """The text before the first ``separator`` of each file that isn't empty, by path.

    The files are scanned by tasks; the driver holds one short text per file.
    """
    text = spark.read.option("lineSep", separator).text(list(paths))
    text = text.filter("_metadata.file_block_start = 0")
    text = text.select("value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("at"))
    first = text.groupBy("path").agg(F.min_by("value", "at").alias("value"))
    return {row.path: row.value for row in first.collect()}


def _union(parts: list[DataFrame], spark: SparkSession, fields: Sequence[str]) -> DataFrame:
    """All parts as source_file and the text columns ``fields``; without parts, an empty table."""
    schema = StructType([StructField(n, StringType()) for n in ("source_file", *fields)])
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def scan_mixed_form_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Rows of form CSV files whose columns come in any order: source_file and five text fields, placed by header name.

    A field missing at the end of a line is NULL, an empty field, quoted or not,
    is empty text. A header that doesn't name the five fields is an error.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path, header in first_records(spark, paths, "\n").items():
        names = tuple(name.strip().strip('"') for name in header.lstrip("\ufeff").split(","))
        if sorted(names) != sorted(FORM_FIELDS):
            raise ValueError(f"{path} has the header {header!r}, expected the fields {', '.join(FORM_FIELDS)}")
        layouts.setdefault(names, []).append(path)

    def read(names: tuple[str, ...], files: list[str]) -> DataFrame:
        schema = StructType([StructField(n, StringType()) for n in (*names, SHORT_LINE)])
        rows = spark.read.schema(schema).options(**FORM_FILE_OPTIONS | {"enforceSchema": True}, columnNameOfCorruptRecord=SHORT_LINE)
        # A line with fewer fields comes with its text; outside of quotes, every comma starts another field.
        present = F.size(F.split(F.regexp_replace(SHORT_LINE, '"[^"]*+"', ""), ","))
        fields = [
            F.when(F.col(SHORT_LINE).isNull() | (present > i), F.coalesce(n, F.lit(""))).alias(n) for i, n in enumerate(names)
        ]
        return rows.csv(files).select(F.col("_metadata.file_name").alias("source_file"), *fields)

    return _union([read(*layout) for layout in layouts.items()], spark, FORM_FIELDS).select("source_file", *FORM_FIELDS)


def scan_mixed_debt_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Objects of debt JSON files, whether a file holds one array or one object per line.

    The layout is told by what stands before a file's first object. Files with
    an object per line are split over several tasks. Null and missing keys give
    NULL; a malformed file or line fails the read.
    """
    arrays, lines = [], []
    for path, start in first_records(spark, paths, "{").items():
        (arrays if start.lstrip("\ufeff \t\r\n").startswith("[") else lines).append(path)
    parts = [scan_debt_files(spark, arrays)] if arrays else []
    if lines:
        objects = spark.read.schema(DEBT_FILE_SCHEMA).option("mode", "FAILFAST").json(lines)
        parts.append(objects.select(F.col("_metadata.file_name").alias("source_file"), *DEBT_FIELDS))
    return _union(parts, spark, DEBT_FIELDS)


def stamp_capture(rows: DataFrame, file_batches: DataFrame, captured_at: str) -> DataFrame:
    """Tag rows with their file's batch label and a capture time.

    ``file_batches`` maps file_name to batch (one row per file); ``captured_at``
    is one UTC ISO-8601 instant from the caller's clock. Existing columns named
    batch or captured_at are replaced.
    """
    batches = file_batches.select(F.col("file_name").alias("__file"), F.col("batch").alias("__batch"))
    base = rows.drop("batch", "captured_at")
    joined = base.join(batches, base["source_file"] == batches["__file"], "left")
    return joined.select(*base.columns, F.col("__batch").alias("batch"), F.lit(captured_at).alias("captured_at"))


def file_batches(landed: DataFrame, kind: str) -> DataFrame:
    """One (file_name, batch) row per landed file of ``kind``; a re-landed file counts once."""
    return landed.filter(F.col("kind") == kind).groupBy("file_name").agg(F.min("batch").alias("batch"))
