"""Readers for the raw tables kept as Parquet, one file or folder per table.

Raw forms and debts are all text, exactly as delivered; the explicit schemas
keep them so even if a writer typed a column, and let the scan prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

FORM_FIELDS = ("person_id", "period", "department", "net_income", "basic_expense")
DEBT_FIELDS = ("debt_id", "person_id", "creditor", "creditor_type", "balance", "instalment", "instalment_count")

RAW_FORMS_SCHEMA = StructType([StructField(n, StringType()) for n in ("source_file", *FORM_FIELDS)])
RAW_DEBTS_SCHEMA = StructType([StructField(n, StringType()) for n in ("source_file", *DEBT_FIELDS)])
LANDED_FILES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("kind", StringType()),
        StructField("batch", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def raw_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Income form lines: source_file plus five text fields."""
    return _read_text_table(spark, folder, "income_forms", RAW_FORMS_SCHEMA)


def raw_debts(spark: SparkSession, folder: str) -> DataFrame:
    """Debt objects: source_file plus seven text fields."""
    return _read_text_table(spark, folder, "debt_records", RAW_DEBTS_SCHEMA)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Log of file arrivals: file_name, kind, batch, landed_at."""
    return read_table(spark, folder, "landed_files").select(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in LANDED_FILES_SCHEMA.fields)
    )


def _read_text_table(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    df = read_table(spark, folder, name)
    return df.select(*(F.col(f.name).cast("string").alias(f.name) for f in schema.fields))
