"""Publishing raw and derived tables for readers.

A published table is a versioned table read at its latest version: a new load
commits a new version only after its rows are fully written, so a reader sees
the old table or the complete new one, never part of it, and a failed load
leaves the old table readable and no stray folder behind. Raw tables accept
text columns only, so a typed value can never sneak past the staging rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NullType, StringType

from debtlens.sources.snapshots import Clock, VersionedTable, utc_now


def require_text(df: DataFrame) -> None:
    """Raise TypeError unless every column is text (or all NULL)."""
    bad = [f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if not isinstance(f.dataType, (StringType, NullType))]
    if bad:
        raise TypeError(f"raw tables accept text columns only; got {', '.join(bad)}")


def publish(
    spark: SparkSession, df: DataFrame, root: str, name: str, clock: Clock = utc_now, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the published table ``name`` under ``root`` with ``df`` and return it read back.

    Readers of one value of the columns ``partition_by`` don't scan the others.

    The result is also registered as the session view ``name``.
    """
    table = VersionedTable(spark, f"{root.rstrip('/')}/{name}", clock)
    table.overwrite(df, partition_by=partition_by)
    current = table.read().select(*df.columns)
    current.createOrReplaceTempView(name)
    return current


def publish_raw(spark: SparkSession, df: DataFrame, root: str, name: str, clock: Clock = utc_now) -> DataFrame:
    """Publish a raw table after checking that all its columns are text."""
    require_text(df)
    return publish(spark, df, root, name, clock)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current rows of a published table."""
    return VersionedTable(spark, f"{root.rstrip('/')}/{name}").read()
