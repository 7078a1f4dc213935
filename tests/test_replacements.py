"""Replacing one month of the stored summary, and withdrawing a debt round."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from debtlens.operators.facts import SUMMARY_COLUMNS
from debtlens.operators.layers import Layers
from debtlens.plans import capture, jobs
from debtlens.sources import tables
from debtlens.sources.files import file_batches
from debtlens.sources.snapshots import VersionedTable
from tests.helpers import assert_same_rows, rows_of

DAY = "2026-08-01"


def files_below(folder):
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names}


def test_failed_refresh_leaves_the_old_month(spark, scratch):
    table = VersionedTable(spark, scratch)
    table.overwrite(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int"))
    failing = table.read().withColumn("v", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing, "k", "a")
    assert sorted(r.v for r in table.read().collect()) == [1, 2, 3]
    table.replace(spark.createDataFrame([("a", 7), ("b", 8)], "k string, v int"), "k", "a")
    table.append(spark.createDataFrame([("a", 9)], "k string, v int"))
    assert sorted(r.v for r in table.read().collect()) == [2, 3, 7, 9]
    assert sorted(r.v for r in table.read(0).collect()) == [1, 2, 3]


def test_withdrawn_round_readmits_debts_it_had_blocked(spark, odd_dir, scratch):
    forms, debts, landed = (f(spark, odd_dir) for f in (tables.raw_forms, tables.raw_debts, tables.landed_files))
    rounds = capture.debt_rounds(landed)
    batches = file_batches(landed, "debts").filter(F.col("batch") != rounds[0])
    others = debts.join(batches.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
    assert_same_rows(rows_of(jobs.withdraw_round(spark, odd_dir)), rows_of(Layers(forms, others).settlement_summary))

    store = capture.Store(spark, scratch)
    capture.capture_tables(store, forms, debts, landed, publish=False)
    versions = store.raw("debts").current_version()
    with pytest.raises(ValueError, match="never delivered"):
        capture.withdraw_round(store, landed, "b99")
    assert store.raw("debts").current_version() == versions
    assert capture.withdraw_round(store, landed, rounds[-1]).filter(F.col("batch") == rounds[-1]).isEmpty()
    assert store.raw("debts").read(versions).count() == debts.count()
