"""Session and workspace helpers.

``workspace`` gives each run its own folder for versioned and published
tables. On a cluster it lives under the shared folder named by
``spark.checkpoint.dir``; only a local session without that setting gets a
fresh local temporary folder, which then also becomes its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows with whole texts that Spark passes to a Python worker at once.
TEXT_BATCH_ROWS = 1000


def local_session(app: str = "debtlens", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small runs: AQE on, UI off, UTC clock."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="debtlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def workspace(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run's tables under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/debtlens/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table written as Parquet to the checkpoint folder and read back, which cuts its lineage."""
    path = workspace(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = TEXT_BATCH_ROWS) -> Iterator[None]:
    """Pass at most ``rows`` rows at once to Python functions that run inside this block.

    Each running task holds a batch both in the executor and in its Python worker,
    so Spark's default of 10,000 rows takes a lot of memory where rows hold whole texts.
    """
    before = spark.conf.get(BATCH_KEY)
    if not 0 < int(before) <= rows:
        spark.conf.set(BATCH_KEY, rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_KEY, before)
