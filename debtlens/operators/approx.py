"""Bounded-error aggregates for dashboards over very large groups.

Sketches keep a fixed-size state per group, so a group of any size is
summarised without gathering its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.operators.facts import SUMMARY_KEYS

# Size of the distinct-count sketch (HLL, 2^14 buckets): about 0.8% relative
# standard error on large groups; small groups are kept as exact coupon lists.
DISTINCT_LG_K = 14
# Accuracy of the quantile sketch: rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def people_sketches(proposals: DataFrame) -> DataFrame:
    """A mergeable distinct-people sketch per summary group (fixed size per group)."""
    return proposals.groupBy(*SUMMARY_KEYS).agg(F.hll_sketch_agg("person_id", DISTINCT_LG_K).alias("sketch"))


def approx_people_per_group(proposals: DataFrame) -> DataFrame:
    """Estimated distinct people per summary group.

    Sketches merge, so per-partition or per-round sketches can be combined
    with ``hll_union_agg`` without revisiting the rows.
    """
    return people_sketches(proposals).select(
        *SUMMARY_KEYS, F.hll_sketch_estimate("sketch").cast("double").alias("people_estimate")
    )


def commitment_percentiles(person_month: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of commitment per department and month."""
    known = person_month.filter(F.col("commitment_pct").isNotNull())
    q = F.percentile_approx("commitment_pct", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        known.groupBy("department", "period")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "department",
            "period",
            "rows",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def top_creditors(admitted: DataFrame, share: float = 0.05) -> DataFrame:
    """Creditors holding at least ``share`` of the admitted debts with a named creditor.

    Counts are exact: with map-side combine the shuffle carries one row per
    creditor per task, which is already as small as a frequency sketch, and
    exact counts are within any error bound a sketch would give.
    """
    named = admitted.filter(F.col("creditor").isNotNull())
    counts = named.groupBy("creditor").agg(F.count(F.lit(1)).alias("debts_estimate"))
    total = counts.agg(F.sum("debts_estimate")).scalar()
    return counts.filter(F.col("debts_estimate") >= total * F.lit(share))
