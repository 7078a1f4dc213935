"""Plan shape: the summary runs without Python, reads only needed columns, and
time travel reads only the folders of the versions asked for."""

from __future__ import annotations

import re

from debtlens.operators.facts import filter_period
from debtlens.plans import jobs
from debtlens.sources import tables
from debtlens.sources.snapshots import VersionedTable


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_has_no_python_evaluation(spark, small_dir):
    plan = _plan(jobs.settlement_summary(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_report_scans_prune_columns(spark, small_dir):
    plan = _plan(jobs.monthly_report(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas
    # The report never needs creditor names or instalment counts, so no scan reads them.
    for schema in schemas:
        assert "instalment_count" not in schema
        assert "creditor:" not in schema


def test_as_of_reads_only_its_version_chain(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    for i in range(3):
        t.append(spark.createDataFrame([(str(i),)], "k string"))
    first = t.commits()[0].location
    files = t.read(0).inputFiles()
    assert files and all(f"/{first}/" in f for f in files)
    assert len(t.read(2).inputFiles()) > len(files)
