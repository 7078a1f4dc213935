"""Indicator and consumption layers: debt facts, person-month indicators,
per-debt proposals and the settlement summary.

Debts and forms meet on the person. A person with many debts and many forms has
their product as facts, so indicators and the summary are computed from sums:
debts are added up per person and creditor type, forms per person-month, and
only these few rows are joined.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.functions.indicators import (
    allocate_proposal,
    commitment_band,
    commitment_pct,
    payment_capacity,
    protected_income,
)
from debtlens.policy import DEFAULT_POLICY, Policy

#: Sums of amounts.
TOTAL = "decimal(28,2)"
PERSON_MONTH_KEYS = ("person_id", "period", "department")
SUMMARY_KEYS = ("period", "department", "band", "creditor_type")
FACT_COLUMNS = (
    "debt_id",
    "person_id",
    "period",
    "department",
    "creditor",
    "creditor_type",
    "balance",
    "instalment",
    "net_income",
    "basic_expense",
)
SUMMARY_COLUMNS = (
    *SUMMARY_KEYS,
    "people",
    "total_balance",
    "current_instalment_total",
    "proposed_instalment_total",
    "mean_commitment_pct",
)


def debt_facts(admitted: DataFrame, forms: DataFrame) -> DataFrame:
    """Each admitted debt joined to every valid form of the same person (not the same period).

    A person with k valid forms has each debt k times; admitted debts without a
    valid form, and forms without admitted debts, give no rows.
    """
    debts = admitted.select("debt_id", "person_id", "creditor", "creditor_type", "balance", "instalment")
    person_forms = forms.select("person_id", "period", "department", "net_income", "basic_expense")
    return debts.join(person_forms, "person_id").select(*FACT_COLUMNS)


def person_month_sums(admitted: DataFrame, forms: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The person-month table with ``forms``, the number of valid forms behind a row, and ``by_type``.

    ``by_type`` holds the person's debts per creditor type: their number, balance
    and instalments, each counted once. A person-month with several forms holds
    every debt that often, so its totals are those sums times the forms.
    """
    sums = F.struct("creditor_type", "debts", "balance", "instalment")
    by_type = admitted.groupBy("person_id", "creditor_type").agg(
        F.count(F.lit(1)).alias("debts"), F.sum("balance").alias("balance"), F.sum("instalment").alias("instalment")
    )
    persons = by_type.groupBy("person_id").agg(
        F.collect_list(sums).alias("by_type"), F.sum("balance").alias("balance"), F.sum("instalment").alias("instalment")
    )
    months = forms.groupBy(*PERSON_MONTH_KEYS).agg(
        F.max("net_income").alias("net_income"), F.max("basic_expense").alias("basic_expense"), F.count(F.lit(1)).alias("forms")
    )
    pct = commitment_pct(F.col("current_instalment"), F.col("net_income"))
    return (
        months.join(persons, "person_id")
        .withColumn("total_debt", (F.col("balance") * F.col("forms")).cast(TOTAL))
        .withColumn("current_instalment", (F.col("instalment") * F.col("forms")).cast(TOTAL))
        .select(
            *PERSON_MONTH_KEYS,
            "net_income",
            "basic_expense",
            "total_debt",
            "current_instalment",
            protected_income(F.col("basic_expense"), policy).alias("protected_income"),
            payment_capacity(F.col("net_income"), F.col("basic_expense"), policy).alias("capacity"),
            pct.alias("commitment_pct"),
            commitment_band(pct, policy).alias("band"),
            "forms",
            "by_type",
        )
    )


def person_month(sums: DataFrame) -> DataFrame:
    """Income, debt totals, protected income, capacity, commitment and band per person-month.

    A NULL department is its own group.
    """
    return sums.drop("forms", "by_type")


def debt_proposals(admitted: DataFrame, forms: DataFrame, months: DataFrame) -> DataFrame:
    """Fact rows with their person-month indicators and the allocated instalment.

    Each person's payable amount, min(capacity, total debt), is shared across
    their debts in proportion to balance. The indicators are attached to the
    forms, which are few, before the debts join once. Forms with a NULL
    department match no person-month row and drop out.
    """
    indicators = months.select(*PERSON_MONTH_KEYS, "total_debt", "capacity", "commitment_pct", "band")
    with_indicators = forms.join(indicators, list(PERSON_MONTH_KEYS)).drop("source_file")
    joined = admitted.drop("source_file", "instalment_count").join(with_indicators, "person_id")
    allocated = allocate_proposal(F.col("capacity"), F.col("total_debt"), F.col("balance"))
    return joined.select(
        *FACT_COLUMNS, "total_debt", "capacity", "commitment_pct", "band", allocated.alias("allocated_instalment")
    )


def summary_parts(sums: DataFrame, *kept: str | Column) -> DataFrame:
    """What each person-month adds to each summary group: one row per creditor type of the person.

    Columns: person_id, the summary keys, debt_rows, total_balance,
    current_instalment_total, proposed and commitment (its sum over debt rows),
    and ``kept``, which may refer to the type's sums as ``t``.
    """
    parts = sums.filter(F.col("department").isNotNull()).select("*", F.explode("by_type").alias("t"))
    balance = (F.col("t.balance") * F.col("forms")).cast(TOTAL)
    rows = F.col("t.debts") * F.col("forms")
    return parts.select(
        "person_id",
        "period",
        "department",
        "band",
        F.col("t.creditor_type").alias("creditor_type"),
        rows.alias("debt_rows"),
        balance.alias("total_balance"),
        (F.col("t.instalment") * F.col("forms")).cast(TOTAL).alias("current_instalment_total"),
        allocate_proposal(F.col("capacity"), F.col("total_debt"), balance).alias("proposed"),
        (F.col("commitment_pct") * rows).alias("commitment"),
        *kept,
    )


def _measures(people: Column) -> list[Column]:
    """The measures of the settlement summary over ``summary_parts``."""
    return [
        people.alias("people"),
        F.sum("total_balance").cast(TOTAL).alias("total_balance"),
        F.sum("current_instalment_total").cast(TOTAL).alias("current_instalment_total"),
        F.sum("proposed").alias("proposed_instalment_total"),
        F.try_divide(F.sum("commitment"), F.sum("debt_rows").cast("double")).alias("mean_commitment_pct"),
    ]


def settlement_summary(sums: DataFrame) -> DataFrame:
    """People, debt, current and proposed instalments and mean commitment per
    period, department, band and creditor type.

    A person has one row in each group they reach, so people are rows; the mean
    commitment is over debt rows, so people with more debts weigh more.
    """
    return summary_parts(sums).groupBy(*SUMMARY_KEYS).agg(*_measures(F.count(F.lit(1))))


def summary_totals(sums: DataFrame) -> DataFrame:
    """The settlement summary with all its subtotals per month.

    A NULL department, band or creditor type means "all". People can't be added
    up, since one person may have debts of several types and forms of several
    departments. A person has the same types in each of them, so a total counts
    the person's first row of the month or band, and the first type there.
    """
    period, *others = SUMMARY_KEYS
    sets = [[period, *some] for n in range(len(others) + 1) for some in combinations(others, n)]
    month = Window.partitionBy("person_id", period)
    ranked = sums.filter(F.col("department").isNotNull()).select(
        "*",
        (F.row_number().over(month.orderBy("band", "department")) == 1).alias("first_of_month"),
        (F.row_number().over(Window.partitionBy("person_id", period, "band").orderBy("department")) == 1).alias("first_of_band"),
    )
    first_type = (F.col("t.creditor_type") == F.col("by_type")[0]["creditor_type"]).alias("first_type")

    def people(counted: Column) -> Column:
        return F.when(F.grouping("creditor_type") == 0, F.count_if(counted)).otherwise(F.count_if(counted & F.col("first_type")))

    every = (
        F.when(F.grouping("department") == 0, people(F.lit(True)))
        .when(F.grouping("band") == 0, people(F.col("first_of_band")))
        .otherwise(people(F.col("first_of_month")))
    )
    parts = summary_parts(ranked, "first_of_month", "first_of_band", first_type)
    return parts.groupingSets(sets, *SUMMARY_KEYS).agg(*_measures(every)).select(*SUMMARY_COLUMNS)


def as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def filter_period(summary: DataFrame, day: str | dt.date) -> DataFrame:
    """Summary rows of one exact reference date; other days of the month are other periods."""
    return summary.filter(F.col("period") == F.lit(as_date(day)))


def monthly_report(summary: DataFrame, day: str | dt.date) -> DataFrame:
    """The summary of one reference date, ordered by department, band label and creditor type."""
    return filter_period(summary, day).select(*SUMMARY_COLUMNS).orderBy("department", "band", "creditor_type")
