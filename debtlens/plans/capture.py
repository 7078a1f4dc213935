"""Capture landed files into versioned raw tables, publish them, and replay.

A capture run commits, for forms, one overwrite version with every landed form
file; for debts, an overwrite with the first delivery round followed by one
append per later round, in round-label order. A rerun adds versions, never rows
to a version. Replay republishes the current versions without reading any file
or committing any version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtlens.sources import files
from debtlens.sources.publish import publish_raw
from debtlens.sources.snapshots import Clock, VersionedTable, iso_utc, utc_now

FORMS = "forms"
DEBTS = "debts"
RAW_FORMS_VIEW = "raw_forms"
RAW_DEBTS_VIEW = "raw_debts"


class Store:
    """Folder layout of one deployment: versioned raw tables and published tables."""

    def __init__(self, spark: SparkSession, root: str, clock: Clock = utc_now):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clock = clock

    def raw(self, table: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/raw/{table}", self.clock)

    @property
    def published(self) -> str:
        return f"{self.root}/published"


def debt_rounds(landed: DataFrame) -> list[str]:
    """Distinct delivery rounds of debt files, in label order (a short list)."""
    rows = landed.filter(F.col("kind") == DEBTS).select("batch").distinct().collect()
    return sorted(r["batch"] for r in rows)


def _names(landed: DataFrame, kind: str, batch: str | None = None) -> list[str]:
    """File names of one kind (and round): the listing a file source needs anyway."""
    sel = files.file_batches(landed, kind)
    if batch is not None:
        sel = sel.filter(F.col("batch") == batch)
    return sorted(r["file_name"] for r in sel.select("file_name").collect())


def capture_rounds(
    store: Store,
    forms: DataFrame,
    form_batches: DataFrame,
    debts_of_round: Callable[[str], DataFrame],
    debt_batches: DataFrame,
    rounds: list[str],
    publish: bool = True,
) -> DataFrame:
    """Commit forms and each debt round as versions, publish the current raw tables,
    and return (table_name, version, mode, row_count) for the versions committed."""
    forms_table, debts_table = store.raw(FORMS), store.raw(DEBTS)
    committed: list[tuple[str, int]] = []
    stamp_time = iso_utc(store.clock())
    committed.append((FORMS, forms_table.overwrite(files.stamp_capture(forms, form_batches, stamp_time))))
    stamped = [files.stamp_capture(debts_of_round(r), debt_batches, iso_utc(store.clock())) for r in rounds]
    committed += [(DEBTS, version) for version in debts_table.overwrite_and_append(stamped)]
    if publish:
        publish_raw(store.spark, forms_table.read(), store.published, RAW_FORMS_VIEW, store.clock)
        publish_raw(store.spark, debts_table.read(), store.published, RAW_DEBTS_VIEW, store.clock)
    return committed_versions(store, committed)


def committed_versions(store: Store, committed: list[tuple[str, int]]) -> DataFrame:
    """History rows (table_name, version, mode, row_count) of the given versions."""
    parts = []
    for table in (FORMS, DEBTS):
        versions = [v for t, v in committed if t == table]
        if not versions:
            continue
        hist = store.raw(table).history().filter(F.col("version").isin(versions))
        parts.append(hist.select(F.lit(table).alias("table_name"), "version", "mode", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def capture_files(store: Store, landing_dir: str, landed: DataFrame, publish: bool = True) -> DataFrame:
    """Capture the landed files in ``landing_dir``: each debt round reads only its own files."""
    spark = store.spark
    base = landing_dir.rstrip("/")
    form_paths = [f"{base}/{n}" for n in _names(landed, FORMS)]
    forms = files.read_form_files(spark, form_paths)

    def debts_of_round(r: str) -> DataFrame:
        return files.scan_debt_files(spark, [f"{base}/{n}" for n in _names(landed, DEBTS, r)])

    return capture_rounds(
        store,
        forms,
        files.file_batches(landed, FORMS),
        debts_of_round,
        files.file_batches(landed, DEBTS),
        debt_rounds(landed),
        publish,
    )


def capture_tables(store: Store, forms: DataFrame, debts: DataFrame, landed: DataFrame, publish: bool = True) -> DataFrame:
    """Capture raw rows already held in tables, splitting debts into rounds by their file's batch."""
    debt_batches = files.file_batches(landed, DEBTS)
    round_files = debt_batches.select(F.col("file_name").alias("source_file"), F.col("batch").alias("__round"))
    with_round = debts.join(round_files, "source_file", "left")

    def debts_of_round(r: str) -> DataFrame:
        return with_round.filter(F.col("__round") == r).drop("__round")

    return capture_rounds(
        store, forms, files.file_batches(landed, FORMS), debts_of_round, debt_batches, debt_rounds(landed), publish
    )


def replay_from_snapshot(store: Store) -> tuple[DataFrame, DataFrame]:
    """Republish raw forms and debts from their current versions; reads no source file
    and commits no raw version. Returns the republished (forms, debts)."""
    forms = publish_raw(store.spark, store.raw(FORMS).read(), store.published, RAW_FORMS_VIEW, store.clock)
    debts = publish_raw(store.spark, store.raw(DEBTS).read(), store.published, RAW_DEBTS_VIEW, store.clock)
    return forms, debts


def withdraw_round(store: Store, landed: DataFrame, round: str | None = None) -> DataFrame:
    """Take a delivery round (by default the first) out of the current debts; returns the current raw debts.

    A new version hides the round's rows; nothing is written again, and earlier
    versions stay as they were. A round that was never delivered is an error and
    commits nothing.
    """
    rounds = debt_rounds(landed)
    round = round or min(rounds, default=None)
    if round not in rounds:
        raise ValueError(f"debt round {round!r} was never delivered; there are {', '.join(rounds) or 'none'}")
    debts = store.raw(DEBTS)
    debts.replace(debts.read().limit(0), "batch", round)
    return publish_raw(store.spark, debts.read(), store.published, RAW_DEBTS_VIEW, store.clock)
