"""Monitoring views over the indicator layers and the raw deliveries.

Each is one grouped aggregation with map-side combine; windows, where used,
run over the already aggregated (small) result, never over raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.functions.normalize import clean_id
from debtlens.operators.facts import PERSON_MONTH_KEYS, as_date
from debtlens.operators.stage import admitted_rule, debt_rules, first_reason
from debtlens.policy import DEFAULT_POLICY, Policy
from debtlens.session import stored

BIG_MONEY = "decimal(38,2)"


def band_distribution(person_month: DataFrame) -> DataFrame:
    """People per commitment band in each month and their share of the month."""
    counts = person_month.groupBy("period", "band").agg(F.count(F.lit(1)).alias("people"))
    month_total = F.sum("people").over(Window.partitionBy("period"))
    return counts.select("period", "band", "people", (F.col("people") / month_total).cast("double").alias("share"))


def capacity_overview(person_month: DataFrame) -> DataFrame:
    """Per month: people assessed, with no capacity, whose capacity covers all debt, and the proposal."""
    payable = F.least(F.col("capacity"), F.col("total_debt"))
    return person_month.groupBy("period").agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("capacity") == 0).alias("zero_capacity"),
        F.count_if(F.col("capacity") > F.col("total_debt")).alias("capacity_above_debt"),
        F.sum(payable).cast(BIG_MONEY).alias("proposed_total"),
        F.sum("total_debt").cast(BIG_MONEY).alias("debt_total"),
    )


def settlement_horizon(person_month: DataFrame) -> DataFrame:
    """Months each person-month needs to settle all debt paying the proposal monthly.

    The ceiling is taken in whole cents kept as decimals, so it is exact for any
    amount; a person with no capacity never settles (NULL).
    """
    payment = F.least(F.col("capacity"), F.col("total_debt")).cast("decimal(28,2)")
    months = F.when(F.col("pay_cents") > 0, F.expr("(debt_cents + pay_cents - 1) div pay_cents"))
    return (
        person_month.select(*PERSON_MONTH_KEYS, "total_debt", "capacity", payment.alias("monthly_payment"))
        .withColumn("debt_cents", (F.col("total_debt") * 100).cast("decimal(31,0)"))
        .withColumn("pay_cents", (F.col("monthly_payment") * 100).cast("decimal(31,0)"))
        .withColumn("months_to_settle", months.cast("long"))
        .drop("debt_cents", "pay_cents")
    )


def person_debt_profile(facts: DataFrame) -> DataFrame:
    """Per person-month: debts, distinct creditor types, and the largest debt's share of the total."""
    return facts.groupBy(*PERSON_MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("debts"),
        F.count_distinct("creditor_type").alias("creditor_types"),
        F.try_divide(F.max("balance").cast("double"), F.sum("balance").cast("double")).alias("largest_share"),
    )


def department_trend(person_month: DataFrame) -> DataFrame:
    """Month-by-month debt, capacity and commitment per department, with the change in debt."""
    monthly = person_month.groupBy("department", "period").agg(
        F.count(F.lit(1)).alias("people"),
        F.sum("total_debt").cast(BIG_MONEY).alias("total_debt"),
        F.sum("capacity").cast(BIG_MONEY).alias("total_capacity"),
        F.avg("commitment_pct").alias("mean_commitment_pct"),
    )
    previous = F.lag("total_debt").over(Window.partitionBy("department").orderBy("period"))
    return monthly.withColumn("debt_change", (F.col("total_debt") - previous).cast(BIG_MONEY))


def payment_plan_projection(person_month: DataFrame, day: str | dt.date, months: int = 24) -> DataFrame:
    """Debt left per department after each of the next ``months`` months of paying the proposal.

    remaining after m months = max(0, total debt - m * min(capacity, total debt)),
    the closed form of paying the proposal every month.
    """
    current = person_month.filter((F.col("period") == F.lit(as_date(day))) & F.col("department").isNotNull())
    payment = F.least(F.col("capacity"), F.col("total_debt"))
    projected = current.select(
        "department", "total_debt", payment.alias("payment"), F.explode(F.sequence(F.lit(1), F.lit(months))).alias("month_offset")
    ).withColumn(
        "remaining",
        F.greatest(F.col("total_debt") - F.col("month_offset") * F.col("payment"), F.lit(0)).cast(BIG_MONEY),
    )
    return projected.groupBy("department", "month_offset").agg(
        F.count_if(F.col("remaining") > 0).alias("people_in_debt"),
        F.sum("remaining").cast(BIG_MONEY).alias("remaining_total"),
    ).select("department", F.col("month_offset").cast("int"), "people_in_debt", "remaining_total")


def creditor_exposure(admitted: DataFrame) -> DataFrame:
    """Admitted debt, instalments and debtors per creditor."""
    return admitted.groupBy("creditor").agg(
        F.count(F.lit(1)).alias("debts"),
        F.count_distinct("person_id").alias("people"),
        F.sum("balance").alias("total_balance"),
        F.sum("instalment").alias("total_instalment"),
        F.count_distinct("creditor_type").alias("creditor_types"),
    )


def quarantine_reason_counts(form_quarantine: DataFrame, debt_quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per table and reason."""
    forms = form_quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("forms").alias("source"), "reason", "rows"
    )
    debts = debt_quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("debts").alias("source"), "reason", "rows"
    )
    return forms.unionByName(debts)


# Output column of each debt quarantine reason, in the policy's reason order.
REASON_COLUMNS = (
    "missing_debt_id",
    "missing_person_id",
    "duplicated_id",
    "bad_balance",
    "bad_instalment",
    "bad_creditor_type",
)


def batch_quality_profile(staged_debts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per debt file: rows received, admitted, and quarantined by reason, in one pass."""
    rules = debt_rules(policy)
    reason = first_reason(rules)
    tagged = staged_debts.select("source_file", F.when(admitted_rule(), F.lit(None)).otherwise(reason).alias("reason"))
    return tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason").isNull()).alias("admitted"),
        *(F.count_if(F.col("reason") == F.lit(code)).alias(name) for (code, _), name in zip(rules, REASON_COLUMNS, strict=True)),
    )


def duplicate_debt_ids(raw_debts: DataFrame) -> DataFrame:
    """Cleaned debt ids reported more than once, with how many files they span."""
    ids = raw_debts.select(clean_id("debt_id").alias("debt_id"), "source_file").filter(F.col("debt_id").isNotNull())
    return (
        ids.groupBy("debt_id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("source_file").alias("files"))
        .filter(F.col("occurrences") > 1)
    )


def repeated_debt_objects(raw_debts: DataFrame) -> DataFrame:
    """Raw debt rows received two or more times, identical in every column (NULL equal to NULL).

    Most rows are unique. They are told apart by a hash, which takes a fraction of
    the memory of whole rows; only rows that share theirs are compared in full.
    """
    hashed = raw_debts.withColumn("__hash", F.xxhash64(*raw_debts.columns))
    shared = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("__hash")
    # Stored, so that Spark knows how few they are when it plans the join.
    rows = hashed.join(stored(shared, "shared-hashes"), "__hash", "left_semi").groupBy(*raw_debts.columns)
    return rows.agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def repeated_forms(valid_forms: DataFrame) -> DataFrame:
    """People with more than one valid form: how many, over how many periods, and whether a period repeats."""
    per_period = valid_forms.groupBy("person_id", "period").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_period.groupBy("person_id")
        .agg(
            F.sum("n").alias("forms"),
            F.count("period").alias("periods"),
            (F.max("n") >= 2).alias("same_period"),
        )
        .filter(F.col("forms") >= 2)
    )


def file_capture_audit(landed: DataFrame, raw_debts: DataFrame, raw_forms: DataFrame) -> DataFrame:
    """Per landed file: kind, batch, landings, first and last arrival, and rows delivered."""
    files = landed.groupBy("file_name").agg(
        F.min("kind").alias("kind"),
        F.min("batch").alias("batch"),
        F.count(F.lit(1)).alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    delivered = (
        raw_debts.groupBy(F.col("source_file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("kind", F.lit("debts"))
        .unionByName(
            raw_forms.groupBy(F.col("source_file").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("kind", F.lit("forms"))
        )
    )
    return files.join(delivered, ["file_name", "kind"], "left").select(
        "file_name",
        "kind",
        "batch",
        "landings",
        "first_landed_at",
        "last_landed_at",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def late_batches(landed: DataFrame) -> DataFrame:
    """Debt files that first landed after some file of a later round had landed."""
    files = (
        landed.filter(F.col("kind") == "debts")
        .groupBy("file_name")
        .agg(F.min("batch").alias("batch"), F.min("landed_at").alias("first_landed_at"))
    )
    # One row per round, so this window runs over the number of rounds only.
    rounds = files.groupBy("batch").agg(F.min("first_landed_at").alias("round_first"))
    later = Window.orderBy(F.col("batch").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rounds = rounds.select("batch", F.min("round_first").over(later).alias("later_landed_at"))
    return (
        files.join(rounds, "batch")
        .filter(F.col("first_landed_at") > F.col("later_landed_at"))
        .select("file_name", "batch", "first_landed_at", "later_landed_at")
    )


def late_forms(valid_forms: DataFrame, landed: DataFrame) -> DataFrame:
    """Valid forms that arrived in a later month's file than the month they report."""
    months = (
        landed.filter(F.col("kind") == "forms")
        .groupBy(F.col("file_name").alias("source_file"))
        .agg(F.min("batch").alias("landing_month"))
    )
    landing = F.to_date(F.concat(F.col("landing_month"), F.lit("-01")), "yyyy-MM-dd")
    months_late = (F.year(landing) * 12 + F.month(landing)) - (F.year("period") * 12 + F.month("period"))
    return (
        valid_forms.join(months, "source_file")
        .withColumn("months_late", months_late.cast("int"))
        .filter(F.col("months_late") >= 1)
        .select("person_id", "period", "department", "source_file", "landing_month", "months_late")
    )


def band_transitions(person_month: DataFrame) -> DataFrame:
    """People moving between commitment bands from their previous reported month.

    For each person and department, a month's band is compared with the band of
    the same person's latest earlier month (NULL for their first month). The
    window runs per person and department, whose size is the number of months
    a person reports, so no group grows with the data.
    """
    previous = F.lag("band").over(Window.partitionBy("person_id", "department").orderBy("period"))
    moves = person_month.select("period", "department", previous.alias("previous_band"), "band")
    return moves.groupBy("period", "department", "previous_band", "band").agg(F.count(F.lit(1)).alias("people"))


def creditor_month_trend(facts: DataFrame) -> DataFrame:
    """Per month and creditor: fact debts, debtors, balances and the creditor's share of the month's debt.

    Follows the dominant creditor's weight over time. The share window runs
    over the aggregated rows of one month, never over raw rows.
    """
    monthly = facts.groupBy("period", "creditor").agg(
        F.count(F.lit(1)).alias("debts"),
        F.count_distinct("person_id").alias("people"),
        F.sum("balance").alias("total_balance"),
        F.sum("instalment").alias("total_instalment"),
    )
    month_total = F.sum("total_balance").over(Window.partitionBy("period"))
    share = F.try_divide(F.col("total_balance").cast("double"), month_total.cast("double"))
    return monthly.withColumn("balance_share", share)


def quarantine_by_round(debt_quarantine: DataFrame, landed: DataFrame) -> DataFrame:
    """Quarantined debt rows per delivery round, creditor and reason, to send each creditor its rejects."""
    rounds = (
        landed.filter(F.col("kind") == "debts")
        .groupBy(F.col("file_name").alias("source_file"))
        .agg(F.min("batch").alias("batch"))
    )
    return (
        debt_quarantine.join(rounds, "source_file", "left")
        .groupBy("batch", "creditor", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def person_history(person_month: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each person-month with the person's previous month in the same department and the band move.

    band_change is 'new' for a person's first month there, else 'up', 'down' or
    'same' by band order (higher is more committed). The window runs per person
    and department, so its size is the number of months a person reports.
    """
    w = Window.partitionBy("person_id", "department").orderBy("period")
    order = F.array(*(F.lit(b) for b in policy.band_labels))
    rank = F.array_position(order, F.col("band"))
    prev_rank = F.lag(rank).over(w)
    change = (
        F.when(prev_rank.isNull(), F.lit("new"))
        .when(rank > prev_rank, F.lit("up"))
        .when(rank < prev_rank, F.lit("down"))
        .otherwise(F.lit("same"))
    )
    return person_month.select(
        "person_id",
        "department",
        "period",
        "band",
        "commitment_pct",
        F.lag("period").over(w).alias("previous_period"),
        F.lag("band").over(w).alias("previous_band"),
        change.alias("band_change"),
    )


def explain_orphans(orphans: DataFrame, valid_forms: DataFrame, form_quarantine: DataFrame) -> DataFrame:
    """Why each admitted debt without a valid form has none.

    ``cause`` is 'other_spelling' if a valid form's person id differs only in case
    or white space (``form_person_id`` names it, the smallest if there are
    several), 'invalid_form' if the person's forms were all rejected, else 'no_form'.
    """

    def bare(person_id: str) -> Column:
        return F.nullif(F.lower(F.regexp_replace(person_id, r"(?U)\s+", "")), F.lit(""))

    spelled = valid_forms.groupBy(bare("person_id").alias("bare_id")).agg(F.min("person_id").alias("form_person_id"))
    rejected = form_quarantine.select("person_id").dropna().distinct().withColumn("rejected", F.lit(True))
    found = orphans.withColumn("bare_id", bare("person_id")).join(spelled, "bare_id", "left").join(rejected, "person_id", "left")
    cause = F.when(F.col("form_person_id").isNotNull(), "other_spelling").when(F.col("rejected"), "invalid_form")
    return found.select("debt_id", "person_id", "creditor", "balance", cause.otherwise("no_form").alias("cause"), "form_person_id")
