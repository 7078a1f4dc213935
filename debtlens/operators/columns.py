"""Lookup tables of each normaliser: one row per distinct raw value and its cleaned form.

They let a data team see exactly how every spelling in the data is read. The
distinct step is a map-side pre-aggregated ``groupBy``, so a value repeated in
a third of the rows costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.normalize import (
    clean_id,
    clean_label,
    fold_category,
    fold_department,
    parse_int32,
    parse_money,
    parse_period,
)
from debtlens.policy import DEFAULT_POLICY, Policy


def _distinct_values(*columns: DataFrame, name: str) -> DataFrame:
    values = None
    for df in columns:
        one = df.select(F.col(df.columns[0]).alias(name))
        values = one if values is None else values.unionAll(one)
    return values.distinct()


def normalize_ids(raw_forms: DataFrame, raw_debts: DataFrame) -> DataFrame:
    """Every distinct raw debt or person id and its cleaned id."""
    raw = _distinct_values(
        raw_debts.select("debt_id"), raw_debts.select("person_id"), raw_forms.select("person_id"), name="raw_id"
    )
    return raw.select("raw_id", clean_id("raw_id").alias("id"))


def normalize_labels(raw_debts: DataFrame) -> DataFrame:
    """Every distinct raw creditor name and its trimmed form."""
    raw = _distinct_values(raw_debts.select("creditor"), name="raw_creditor")
    return raw.select("raw_creditor", clean_label("raw_creditor").alias("creditor"))


def normalize_money(raw_forms: DataFrame, raw_debts: DataFrame) -> DataFrame:
    """Every distinct raw money text among balances, instalments, incomes and expenses."""
    raw = _distinct_values(
        raw_debts.select("balance"),
        raw_debts.select("instalment"),
        raw_forms.select("net_income"),
        raw_forms.select("basic_expense"),
        name="raw_text",
    )
    return raw.select("raw_text", parse_money("raw_text").alias("amount"))


def normalize_dates(raw_forms: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every distinct raw reference period and its date."""
    raw = _distinct_values(raw_forms.select("period"), name="raw_period")
    return raw.select("raw_period", parse_period("raw_period", policy).alias("period"))


def normalize_department(raw_forms: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every distinct raw department and its folded spelling."""
    raw = _distinct_values(raw_forms.select("department"), name="raw_department")
    return raw.select("raw_department", fold_department("raw_department", policy).alias("department"))


def normalize_category(raw_debts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every distinct raw creditor type and its folded category."""
    raw = _distinct_values(raw_debts.select("creditor_type"), name="raw_creditor_type")
    return raw.select("raw_creditor_type", fold_category("raw_creditor_type", policy).alias("creditor_type"))


def normalize_integers(raw_debts: DataFrame) -> DataFrame:
    """Every distinct raw instalment count and its 32-bit integer."""
    raw = _distinct_values(raw_debts.select("instalment_count"), name="raw_instalment_count")
    return raw.select("raw_instalment_count", parse_int32("raw_instalment_count").alias("instalment_count"))
