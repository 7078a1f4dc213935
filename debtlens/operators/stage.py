"""Prepared layer: typed and cleaned rows, validity flags, quarantine and admission.

Each table has one ordered list of (reason, failure predicate) rules. The same
list drives the validity flag and the quarantine reason, so they cannot drift.
Debts add the repeated-id rule, which quarantines every copy of an id but is
left out of the flag: a row can be valid in itself and still be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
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

STAGED_FORM_COLUMNS = ("source_file", "person_id", "period", "department", "net_income", "basic_expense")
STAGED_DEBT_COLUMNS = (
    "source_file",
    "debt_id",
    "person_id",
    "creditor",
    "creditor_type",
    "balance",
    "instalment",
    "instalment_count",
)


def type_forms(raw_forms: DataFrame, policy: Policy = DEFAULT_POLICY, *kept: str | Column) -> DataFrame:
    """Typed form columns, one row per raw line, and the raw columns ``kept``."""
    return raw_forms.select(
        F.col("source_file"),
        clean_id("person_id").alias("person_id"),
        parse_period("period", policy).alias("period"),
        fold_department("department", policy).alias("department"),
        parse_money("net_income").alias("net_income"),
        parse_money("basic_expense").alias("basic_expense"),
        *kept,
    )


def type_debts(raw_debts: DataFrame, policy: Policy = DEFAULT_POLICY, *kept: str | Column) -> DataFrame:
    """Typed debt columns, one row per raw object, before the id count, and the raw columns ``kept``."""
    return raw_debts.select(
        F.col("source_file"),
        clean_id("debt_id").alias("debt_id"),
        clean_id("person_id").alias("person_id"),
        clean_label("creditor").alias("creditor"),
        fold_category("creditor_type", policy).alias("creditor_type"),
        parse_money("balance").alias("balance"),
        parse_money("instalment").alias("instalment"),
        parse_int32("instalment_count").alias("instalment_count"),
        *kept,
    )


def form_rules(policy: Policy = DEFAULT_POLICY) -> list[tuple[str, Column]]:
    """Ordered (reason, pass) rules of a staged form.

    A rule passes when its predicate is true; false or unknown is a failure,
    and the first failing rule names the quarantine reason.
    """
    missing_id, bad_period, bad_income, bad_expense = policy.form_reasons
    return [
        (missing_id, F.col("person_id").isNotNull()),
        (bad_period, F.col("period").isNotNull()),
        (bad_income, F.col("net_income") > 0),
        (bad_expense, F.col("basic_expense") >= 0),
    ]


def debt_rules(policy: Policy = DEFAULT_POLICY, with_repeats: bool = True) -> list[tuple[str, Column]]:
    """Ordered (reason, pass) rules of a staged debt; see ``form_rules``."""
    missing_id, missing_person, repeated, bad_balance, bad_instalment, bad_type = policy.debt_reasons
    rules = [
        (missing_id, F.col("debt_id").isNotNull()),
        (missing_person, F.col("person_id").isNotNull()),
        (repeated, F.col("debt_id").isNull() | (F.col("id_occurrences") <= 1)),
        (bad_balance, F.col("balance") > 0),
        (bad_instalment, F.col("instalment") >= 0),
        (bad_type, F.col("creditor_type").isin(*policy.creditor_types)),
    ]
    return rules if with_repeats else [r for r in rules if r[0] != repeated]


def _all_pass(rules: list[tuple[str, Column]]) -> Column:
    """True when every rule passes; each column is referenced once, so each
    parsed value is computed once per row."""
    out = F.lit(True)
    for _, passes in rules:
        out = out & passes
    return F.coalesce(out, F.lit(False))


def first_reason(rules: list[tuple[str, Column]]) -> Column:
    """The reason of the first rule that does not pass, or NULL when all pass."""
    out = F.lit(None).cast("string")
    for reason, passes in reversed(rules):
        out = F.when(~F.coalesce(passes, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def stage_forms(raw_forms: DataFrame, policy: Policy = DEFAULT_POLICY, *kept: str | Column) -> DataFrame:
    """Every raw form line typed and cleaned, with ``is_valid``; no row is dropped.

    Raw columns ``kept``, such as batch and captured_at, trace a row to its delivery.
    """
    typed = type_forms(raw_forms, policy, *kept)
    return typed.withColumn("is_valid", _all_pass(form_rules(policy)))


def count_debt_ids(typed_debts: DataFrame) -> DataFrame:
    """Rows per cleaned debt id over the whole table; all NULL ids form one group."""
    return typed_debts.groupBy("debt_id").agg(F.count(F.lit(1)).alias("id_occurrences"))


def stage_debts(raw_debts: DataFrame, policy: Policy = DEFAULT_POLICY, *kept: str | Column) -> DataFrame:
    """Every raw debt object typed and cleaned, with ``id_occurrences``, ``is_valid`` and the raw columns ``kept``.

    The id count is pre-aggregated on the map side, instead of a window that would
    buffer all rows of an id in one task. Only ids that occur more than once, which
    are few, are joined back (NULL-safe, so blank ids form one group). Adaptive
    execution splits the join where one id has very many rows.
    """
    typed = type_debts(raw_debts, policy, *kept)
    valid = _all_pass(debt_rules(policy, with_repeats=False)).alias("is_valid")
    repeated = count_debt_ids(typed).filter("id_occurrences > 1").select(F.col("debt_id").alias("repeated_id"), "id_occurrences")
    counted = typed.select("*", valid).join(repeated, typed["debt_id"].eqNullSafe(F.col("repeated_id")), "left")
    occurrences = F.coalesce("id_occurrences", F.lit(1)).cast("long").alias("id_occurrences")
    return counted.select(*STAGED_DEBT_COLUMNS, occurrences, "is_valid", *typed.columns[len(STAGED_DEBT_COLUMNS) :])


def valid_forms(staged_forms: DataFrame) -> DataFrame:
    """Valid forms, without deduplication."""
    return staged_forms.filter(F.col("is_valid")).select(*STAGED_FORM_COLUMNS)


def admitted_rule() -> Column:
    """Valid and the only row of its id.

    Written as one comparison of the id count with the row's flag, which the
    optimiser can't take apart: it stays above the id-count join, and the flag isn't
    pushed below it, where the money parsers would run a second time.
    """
    return F.col("id_occurrences") == F.when(F.col("is_valid"), F.lit(1))


def quarantined_rule() -> Column:
    """Invalid, or one of several rows of its id (see ``admitted_rule``)."""
    return F.coalesce(~F.col("is_valid") | (F.col("id_occurrences") > 1), F.lit(True))


def admit_debts(staged_debts: DataFrame) -> DataFrame:
    """Valid debts whose cleaned id occurs exactly once."""
    return staged_debts.filter(admitted_rule()).select(*STAGED_DEBT_COLUMNS)


def quarantine_forms(staged_forms: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every invalid form with the first reason it fails."""
    return staged_forms.filter(~F.col("is_valid")).withColumn("reason", first_reason(form_rules(policy)))


def quarantine_debts(staged_debts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every invalid debt and every copy of a repeated id, with the first failing reason."""
    return staged_debts.filter(quarantined_rule()).withColumn("reason", first_reason(debt_rules(policy)))
