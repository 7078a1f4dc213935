"""Everything wrong with each rejected row, with its source text, so that the sender can correct it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.operators.stage import debt_rules, form_rules, quarantine_debts, quarantine_forms, stage_debts, stage_forms
from debtlens.policy import DEFAULT_POLICY, Policy
from debtlens.session import stored
from debtlens.sources.files import file_batches, stamp_capture
from debtlens.sources.tables import DEBT_FIELDS, FORM_FIELDS

#: The source field that each quarantine rule judges, in the order of the rules.
FORM_RULE_FIELDS = ("person_id", "period", "net_income", "basic_expense")
DEBT_RULE_FIELDS = ("debt_id", "person_id", "debt_id", "balance", "instalment", "creditor_type")


def _requests(rejected: DataFrame, kind: str, rules: list[tuple[str, Column]], fields: tuple[str, ...]) -> DataFrame:
    """One row per rejected row and rule that it fails."""
    wrong = [
        F.when(~F.coalesce(passes, F.lit(False)), F.struct(F.lit(reason).alias("reason"), F.col(f"raw.{field}").alias("value")))
        for (reason, passes), field in zip(rules, fields, strict=True)
    ]
    rows = rejected.withColumnRenamed("reason", "first").select("*", F.explode(F.array_compact(F.array(*wrong))).alias("wrong"))

    def of_debt(field: str) -> Column:
        return (F.col(f"raw.{field}") if kind == "debts" else F.lit(None).cast("string")).alias(field)

    return rows.select(
        F.lit(kind).alias("kind"),
        *("source_file", "batch", "captured_at"),
        of_debt("debt_id"),
        F.col("raw.person_id").alias("person_id"),
        of_debt("creditor"),
        F.col("wrong.reason").alias("reason"),
        (F.col("wrong.reason") == F.col("first")).alias("is_first"),
        F.col("wrong.value").alias("raw_value"),
    )


def correction_requests(
    raw_forms: DataFrame, raw_debts: DataFrame, landed: DataFrame, captured_at: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Per rejected form or debt and reason: where it came from, its source text, and the text that the reason judges.

    All rules are tested, not only up to the first failure; ``is_first`` marks
    the reason that the quarantine reports. The staged and the rejected rows are
    stored with their source text, delivery batch and capture time.
    """
    traced = ("batch", "captured_at")
    forms = stamp_capture(raw_forms, file_batches(landed, "forms"), captured_at)
    forms = stored(stage_forms(forms, policy, F.struct(*FORM_FIELDS).alias("raw"), *traced), "staged-forms")
    debts = stamp_capture(raw_debts, file_batches(landed, "debts"), captured_at)
    debts = stored(stage_debts(debts, policy, F.struct(*DEBT_FIELDS).alias("raw"), *traced), "staged-debts")
    forms, debts = stored(quarantine_forms(forms, policy), "rejected-forms"), stored(quarantine_debts(debts, policy), "rejected-debts")
    return _requests(forms, "forms", form_rules(policy), FORM_RULE_FIELDS).unionAll(
        _requests(debts, "debts", debt_rules(policy), DEBT_RULE_FIELDS)
    )
