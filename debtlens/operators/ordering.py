"""Order-dependent sums within groups of any size, spread over many tasks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.session import stored


def same_group(left: DataFrame, right: DataFrame, keys: dict[str, str]) -> Column:
    """Join condition: the columns of ``keys`` are equal, NULL with NULL."""
    return reduce(Column.__and__, (left[a].eqNullSafe(right[b]) for a, b in keys.items()))


def running_total(table: DataFrame, groups: Sequence[str], order: Sequence[Column], amount: str) -> DataFrame:
    """The table with ``before``: the sum of ``amount`` over the earlier rows of each row's group.

    A window over a group would sort all its rows in one task. Here the table is
    dealt out by ranges of group and order, so a large group is spread over
    several parts; each part is summed on its own and then shifted by the totals of the
    group's earlier parts. Rows equal in ``order`` may come in any order.
    """
    parts = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = table.repartitionByRange(parts, *(F.col(g) for g in groups), *order).withColumn("part", F.spark_partition_id())
    dealt = stored(dealt, "ordered")
    earlier_rows = Window.partitionBy("part", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = dealt.withColumn("before", F.coalesce(F.sum(amount).over(earlier_rows), F.lit(0)))

    earlier_parts = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("part", *groups).agg(F.sum(amount).alias("sum"))
    sums = sums.select(F.sum("sum").over(earlier_parts).alias("earlier"), *(F.col(c).alias(f"{c}__") for c in ("part", *groups)))
    sums = sums.filter("earlier is not null")  # only groups that go on from one part to the next
    shifted = within.join(sums, same_group(within, sums, {c: f"{c}__" for c in ("part", *groups)}), "left")
    before = (F.col("before") + F.coalesce("earlier", F.lit(0))).alias("before")
    return shifted.select(*table.columns, before)


def weighted_medians(values: DataFrame, groups: Sequence[str], value: str, times: str) -> DataFrame:
    """Exact medians: the group columns and ``median``, for an even number of rows the mean of the middle two.

    ``values`` holds each distinct ``value`` of a group and how many ``times`` it occurs.
    """
    ranked = running_total(values, groups, [F.col(value)], times)
    totals = values.groupBy(*groups).agg(F.sum(times).alias("total"))
    totals = totals.select("total", *(F.col(g).alias(f"{g}__") for g in groups))
    ranked = ranked.join(totals, same_group(ranked, totals, {g: f"{g}__" for g in groups}))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("before") <= rank) & (rank < F.col("before") + F.col(times)), F.col(value)))

    middle = (at(F.floor((F.col("total") - 1) / 2)) + at(F.floor(F.col("total") / 2))) / 2
    return ranked.groupBy(*groups).agg(middle.alias("median"))
