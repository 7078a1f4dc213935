"""Monthly offers to creditors in whole cents that add up to what a person can pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.operators.facts import PERSON_MONTH_KEYS
from debtlens.operators.ordering import running_total
from debtlens.session import stored

OFFER_COLUMNS = ("debt_id", "person_id", "period", "department", "creditor", "balance", "instalment", "offer")
#: Rows of a person-month that one task ranks at most; larger ones are spread over several.
LARGEST_MONTH = 100_000


def _cents(amount: Column, digits: int) -> Column:
    return (amount * 100).cast(f"decimal({digits},0)")


def _ranked(shares: DataFrame, order: list[Column]) -> DataFrame:
    """Shares with ``before``, the rows before each in its person-month, and ``lost_sum``, what the month's debts lost."""
    month = Window.partitionBy(*PERSON_MONTH_KEYS)
    return shares.withColumns({"before": F.row_number().over(month.orderBy(*order)) - 1, "lost_sum": F.sum("lost").over(month)})


def _ranked_in_parts(shares: DataFrame, order: list[Column]) -> DataFrame:
    """As ``_ranked``, for person-months of any size, at the cost of moving each row several times."""
    sums = shares.groupBy(*PERSON_MONTH_KEYS).agg(F.sum("lost").alias("lost_sum"))
    ranked = running_total(shares.withColumn("one", F.lit(1)), PERSON_MONTH_KEYS, order, "one").drop("one")
    return ranked.join(sums, list(PERSON_MONTH_KEYS)).select(*shares.columns, "before", "lost_sum")


def payable_offers(proposals: DataFrame, largest_month: int = LARGEST_MONTH) -> DataFrame:
    """Debt proposals with ``offer``, the monthly payment offered on each debt, in whole cents.

    The offers of a person-month add up to exactly min(capacity, total debt).
    Each debt first gets its share by balance, cut to whole cents; the cents left
    over go one each to the debts that lost most, ties to the smaller debt id.
    Products are exact: 19 and 18 digits fit a decimal of 38. ``proposals`` are
    read more than once and so should be stored.
    """
    payable = _cents(F.least("capacity", "total_debt"), 19)
    shares = proposals.select(
        *OFFER_COLUMNS[:-1], (payable * _cents(F.col("balance"), 18)).alias("product"), _cents(F.col("total_debt"), 28).alias("total")
    )
    shares = shares.withColumn("cents", F.expr("product div total"))
    shares = shares.withColumn("lost", F.expr("product % total").cast("decimal(38,0)")).drop("product")
    order = [F.desc("lost"), F.col("debt_id")]

    large = proposals.groupBy(*PERSON_MONTH_KEYS).count().filter(F.col("count") > largest_month)
    large = F.broadcast(stored(large.select(*PERSON_MONTH_KEYS), "large-months"))
    ranked = _ranked(shares.join(large, list(PERSON_MONTH_KEYS), "left_anti"), order)
    if not large.isEmpty():
        in_parts = _ranked_in_parts(shares.join(large, list(PERSON_MONTH_KEYS), "left_semi"), order)
        ranked = ranked.unionByName(in_parts)
    # What all debts lost adds up to whole cents.
    offered = F.col("cents") + F.when(F.col("before") * F.col("total") < F.col("lost_sum"), 1).otherwise(0)
    offer = (offered.cast("decimal(18,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(18,2)")
    return ranked.withColumn("offer", offer).select(*OFFER_COLUMNS)
