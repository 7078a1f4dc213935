"""One function per job, each taking (spark, folder) and returning a DataFrame.

``folder`` holds the raw tables as Parquet (``income_forms``,
``debt_records``, ``landed_files``). Jobs are lazy: nothing runs until the
caller writes or collects the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtlens.operators import approx, checks, columns, corrections, facts, incomes, offers, profiles, resolution, stage, summaries
from debtlens.operators.layers import Layers
from debtlens.operators.stage import admitted_rule, quarantined_rule
from debtlens.plans import capture
from debtlens.plans.layers import refresh_month as refresh
from debtlens.policy import DEFAULT_POLICY, Policy
from debtlens.session import stored, workspace
from debtlens.sources import tables
from debtlens.sources.files import file_batches, stamp_capture
from debtlens.sources.publish import publish
from debtlens.sources.snapshots import VersionedTable, iso_utc, utc_now


def layers(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> Layers:
    """The derived tables over the raw forms and debts that ``folder`` holds now."""
    return Layers(tables.raw_forms(spark, folder), tables.raw_debts(spark, folder), policy)


# Normalisation lookups ------------------------------------------------------


def normalize_ids(spark: SparkSession, folder: str) -> DataFrame:
    return columns.normalize_ids(tables.raw_forms(spark, folder), tables.raw_debts(spark, folder))


def normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    return columns.normalize_labels(tables.raw_debts(spark, folder))


def normalize_money(spark: SparkSession, folder: str) -> DataFrame:
    return columns.normalize_money(tables.raw_forms(spark, folder), tables.raw_debts(spark, folder))


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    return columns.normalize_dates(tables.raw_forms(spark, folder))


def normalize_department(spark: SparkSession, folder: str) -> DataFrame:
    return columns.normalize_department(tables.raw_forms(spark, folder))


def normalize_category(spark: SparkSession, folder: str) -> DataFrame:
    return columns.normalize_category(tables.raw_debts(spark, folder))


def normalize_integers(spark: SparkSession, folder: str) -> DataFrame:
    return columns.normalize_integers(tables.raw_debts(spark, folder))


# Prepared layer ---------------------------------------------------------------


def stage_forms(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).staged_forms


def stage_debts(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).staged_debts


def valid_forms(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).valid_forms


def admit_debts(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).admitted_debts


def quarantine_forms(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).form_quarantine


def quarantine_debts(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).debt_quarantine


def orphan_debts(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).orphan_debts


def duplicate_debt_ids(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.duplicate_debt_ids(tables.raw_debts(spark, folder))


def repeated_debt_objects(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.repeated_debt_objects(tables.raw_debts(spark, folder))


def repeated_forms(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.repeated_forms(layers(spark, folder).valid_forms)


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return profiles.quarantine_reason_counts(lay.form_quarantine, lay.debt_quarantine)


def batch_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.batch_quality_profile(layers(spark, folder).staged_debts)


def correction_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Everything wrong with each rejected form and debt, to send back to whoever delivered it."""
    raw = tables.raw_forms(spark, folder), tables.raw_debts(spark, folder), tables.landed_files(spark, folder)
    return corrections.correction_requests(*raw, iso_utc(utc_now()))


def implausible_incomes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid forms whose income is far out of line, such as yearly pay typed as monthly."""
    return incomes.implausible_incomes(stored(layers(spark, folder).valid_forms, "valid-forms"))


# Indicators and summary ----------------------------------------------------------


def debt_facts(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).debt_facts


def person_month(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).person_month


def debt_proposals(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).debt_proposals


def payable_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's proposal as monthly offers per debt, in whole cents that add up exactly."""
    return offers.payable_offers(stored(layers(spark, folder).debt_proposals, "proposals"))


def settlement_summary(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).settlement_summary


def refresh_month(spark: SparkSession, folder: str, day: str = "2026-08-01", cutoff: str = "2026-08") -> DataFrame:
    """The stored summary of all forms landed up to month ``cutoff``, with one date brought up to date by the later ones."""
    forms, debts = tables.raw_forms(spark, folder), tables.raw_debts(spark, folder)
    landed = file_batches(tables.landed_files(spark, folder), "forms").filter(F.col("batch") <= cutoff)
    early = forms.join(landed.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
    summary = VersionedTable(spark, workspace(spark, "summary"))
    summary.overwrite(Layers(early, debts).settlement_summary, partition_by=["period"])
    refresh(summary, forms, debts, day)
    return summary.read().select(*facts.SUMMARY_COLUMNS)


def withdraw_round(spark: SparkSession, folder: str, round: str | None = None) -> DataFrame:
    """The settlement summary after a debt round (by default the first) was captured and withdrawn again."""
    store = capture.Store(spark, workspace(spark, "withdrawal"))
    forms, landed = tables.raw_forms(spark, folder), tables.landed_files(spark, folder)
    capture.capture_tables(store, forms, tables.raw_debts(spark, folder), landed, publish=False)
    return Layers(forms, capture.withdraw_round(store, landed, round)).settlement_summary


def filter_period(spark: SparkSession, folder: str, day: str = DEFAULT_POLICY.report_day) -> DataFrame:
    return facts.filter_period(layers(spark, folder).settlement_summary, day)


def monthly_report(spark: SparkSession, folder: str, day: str = DEFAULT_POLICY.report_day) -> DataFrame:
    return layers(spark, folder).report(day)


def band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.band_distribution(layers(spark, folder).person_month)


def capacity_overview(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.capacity_overview(layers(spark, folder).person_month)


def settlement_horizon(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.settlement_horizon(layers(spark, folder).person_month)


def person_debt_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.person_debt_profile(layers(spark, folder).debt_facts)


def department_trend(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.department_trend(layers(spark, folder).person_month)


def payment_plan_projection(
    spark: SparkSession, folder: str, day: str = DEFAULT_POLICY.report_day, months: int = 24
) -> DataFrame:
    return profiles.payment_plan_projection(layers(spark, folder).person_month, day, months)


def creditor_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.creditor_exposure(layers(spark, folder).admitted_debts)


def approx_people_per_group(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_people_per_group(layers(spark, folder).debt_proposals)


def commitment_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.commitment_percentiles(layers(spark, folder).person_month)


def top_creditors_sketch(spark: SparkSession, folder: str) -> DataFrame:
    return approx.top_creditors(layers(spark, folder).admitted_debts)


# Deliveries -------------------------------------------------------------------------


def file_capture_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.file_capture_audit(
        tables.landed_files(spark, folder), tables.raw_debts(spark, folder), tables.raw_forms(spark, folder)
    )


def late_batches(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.late_batches(tables.landed_files(spark, folder))


def late_forms(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.late_forms(layers(spark, folder).valid_forms, tables.landed_files(spark, folder))


# Data checks ----------------------------------------------------------------------------


def _with_sums(lay: Layers) -> Layers:
    """The layers with the person-month sums stored, from which several checked tables follow."""
    return lay.materialized(("staged_debts", "person_month_sums"), lambda name, df: stored(df, name))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    lay = _with_sums(layers(spark, folder))
    return checks.check_not_null({n: lay.table(n) for n in ("debt_facts", "person_month", "settlement_summary")})


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return checks.check_unique(lay.debt_facts, lay.person_month)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    lay = _with_sums(layers(spark, folder))
    return checks.check_accepted_values(lay.debt_facts, lay.person_month, lay.settlement_summary)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return checks.check_relationships(lay.debt_facts, lay.staged_forms)


def check_allocation_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_allocation_bounds(layers(spark, folder).debt_proposals)


def check_quarantine_disjoint(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return checks.check_quarantine_disjoint(lay.debt_facts, lay.debt_quarantine)


GATE_TABLES = (
    "staged_forms",
    "debt_quarantine",
    "debt_facts",
    "person_month",
    "debt_proposals",
    "settlement_summary",
)


def gate_tables(lay: Layers) -> dict[str, DataFrame]:
    """The tables the sixteen checks read, each computed once."""
    # Only tables that are costly to rebuild and read by several checks are
    # stored; the others are cheap to derive from them again.
    kept = lay.materialized(("staged_debts", "debt_facts", "person_month_sums", "debt_proposals"), lambda name, df: stored(df, name))
    return {n: kept.table(n) for n in GATE_TABLES}


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    return checks.gate_failures(spark, gate_tables(layers(spark, folder)))


def union_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Violation rows of every row-returning check, labelled and concatenated."""
    lay = layers(spark, folder)
    t = gate_tables(lay)
    fx_, pm = t["debt_facts"], t["person_month"]
    return checks.union_failures(
        [
            ("unique", checks.check_unique(fx_, pm)),
            ("accepted_values", checks.check_accepted_values(fx_, pm, t["settlement_summary"])),
            ("relationships", checks.check_relationships(fx_, t["staged_forms"])),
            ("allocation_bounds", checks.check_allocation_bounds(t["debt_proposals"])),
            ("quarantine_disjoint", checks.check_quarantine_disjoint(fx_, t["debt_quarantine"])),
            ("conversions", checks.check_conversions(spark)),
        ]
    )


def conservation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Staged = quarantined + admitted, and admitted = orphans + distinct fact debts."""
    lay = layers(spark, folder).materialized(("staged_debts",), lambda name, df: stored(df, name))
    counts = lay.staged_debts.agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(quarantined_rule()).alias("quarantined"),
        F.count_if(admitted_rule()).alias("admitted"),
    )
    orphans = lay.orphan_debts.agg(F.count(F.lit(1))).scalar()
    fact_debts = lay.debt_facts.agg(F.count_distinct("debt_id")).scalar()
    out = counts.select("staged", "quarantined", "admitted", orphans.alias("orphans"), fact_debts.alias("fact_debts"))
    balanced = (F.col("staged") == F.col("quarantined") + F.col("admitted")) & (
        F.col("admitted") == F.col("orphans") + F.col("fact_debts")
    )
    return out.withColumn("balanced", balanced)


# Versioned storage and publishing -------------------------------------------------------


def marker_rows(debts: DataFrame, marker: str = DEFAULT_POLICY.marker_debt_id) -> DataFrame:
    """All raw debt rows, and those whose raw debt id equals ``marker`` exactly."""
    return debts.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("debt_id") == F.lit(marker)).alias("marker_rows"))


def marker_count(spark: SparkSession, folder: str) -> DataFrame:
    return marker_rows(tables.raw_debts(spark, folder))


def publish_raw(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the raw debts as the current raw debts table and read it back."""
    from debtlens.sources.publish import publish_raw as publish_text

    target = root or workspace(spark, "published")
    debts = tables.read_table(spark, folder, "debt_records").select(*tables.RAW_DEBTS_SCHEMA.names)
    return publish_text(spark, debts, target, "raw_debts")


def materialize_layers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the eight derived tables and return (table_name, row_count)."""
    from debtlens.plans import layers as layer_plan

    target = root or workspace(spark, "layers")
    written = layer_plan.materialize_layers(spark, tables.raw_forms(spark, folder), tables.raw_debts(spark, folder), target)
    return layer_plan.layer_counts(spark, written)


def incremental_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The settlement summary after folding the last debt round into the summary of the earlier rounds."""
    from debtlens.plans import capture as cap
    from debtlens.plans import incremental as inc
    from debtlens.sources import files as src

    landed = tables.landed_files(spark, folder)
    rounds = cap.debt_rounds(landed)
    round_of = src.file_batches(landed, "debts").select(F.col("file_name").alias("source_file"), F.col("batch").alias("__r"))
    debts = tables.raw_debts(spark, folder).join(round_of, "source_file", "left")
    forms = tables.raw_forms(spark, folder)
    last = rounds[-1]
    earlier = debts.filter(F.col("__r") != F.lit(last)).drop("__r")
    new = debts.filter(F.col("__r") == F.lit(last)).drop("__r")
    start = stored(inc.layers_state(Layers(forms, earlier)), "state")
    return inc.state_summary(inc.fold_in(start, earlier, new, forms, forms.limit(0)))


def band_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.band_transitions(layers(spark, folder).person_month)


def creditor_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.creditor_month_trend(layers(spark, folder).debt_facts)


def quarantine_by_round(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.quarantine_by_round(layers(spark, folder).debt_quarantine, tables.landed_files(spark, folder))


def person_history(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.person_history(layers(spark, folder).person_month)


def summary_totals(spark: SparkSession, folder: str) -> DataFrame:
    return facts.summary_totals(layers(spark, folder).person_month_sums)


def explain_orphans(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return profiles.explain_orphans(lay.orphan_debts, lay.valid_forms, lay.form_quarantine)


# Decisions about the summary ----------------------------------------------------------


def compare_protection_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What each possible rule for protected income would mean for people's proposals."""
    return summaries.compare_protection_rules(layers(spark, folder).person_month)


def publishable_summary(spark: SparkSession, folder: str, least: int = 5) -> DataFrame:
    """The settlement summary for the public, without figures that give away a few people's debts."""
    lay = layers(spark, folder).materialized(("person_month_sums", "settlement_summary"), lambda name, df: stored(df, name))
    return summaries.publishable_summary(lay.person_month_sums, lay.settlement_summary, least)


def explain_summary_change(spark: SparkSession, folder: str) -> DataFrame:
    """Why the settlement summary changed with the latest debt round."""
    landed = tables.landed_files(spark, folder)
    last = max(capture.debt_rounds(landed), default=None)
    rounds = file_batches(landed, "debts").select(F.col("file_name").alias("source_file"), "batch")
    debts = tables.raw_debts(spark, folder).join(rounds, "source_file", "left")
    changes = summaries.debt_changes(debts, F.coalesce(F.col("batch") == F.lit(last), F.lit(False)))
    forms = stored(layers(spark, folder).valid_forms, "valid-forms")
    return summaries.explain_summary_change(stored(changes, "debt-changes"), forms)


def trace_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the settlement summary with the delivered files behind it."""
    landed, now, origin = tables.landed_files(spark, folder), iso_utc(utc_now()), ("batch", "captured_at")
    forms = stamp_capture(tables.raw_forms(spark, folder), file_batches(landed, "forms"), now)
    forms = stored(stage.stage_forms(forms, DEFAULT_POLICY, *origin), "staged-forms")
    debts = stamp_capture(tables.raw_debts(spark, folder), file_batches(landed, "debts"), now)
    debts = stored(stage.stage_debts(debts, DEFAULT_POLICY, *origin), "staged-debts")
    return summaries.trace_summary(debts.filter(admitted_rule()), forms.filter("is_valid"))


def resolve_forms(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Decide which form counts per person and month, and rebuild the summary from these.

    Publishes resolved_forms, conflicting_forms (none of them chosen) and
    resolved_summary under ``root``, and returns the first.
    """
    target = root or workspace(spark, "resolved")
    lay = layers(spark, folder)
    forms = stored(resolution.dated_forms(lay.valid_forms, tables.landed_files(spark, folder)), "dated-forms")
    outcomes = stored(resolution.resolve_forms(forms), "outcomes")
    resolved = publish(spark, outcomes.drop("arrived"), target, "resolved_forms")
    publish(spark, resolution.conflicting_forms(forms, outcomes), target, "conflicting_forms")
    kept = facts.person_month_sums(lay.admitted_debts, resolved.filter("outcome = 'kept'"))
    publish(spark, facts.settlement_summary(kept), target, "resolved_summary", partition_by=("period",))
    return resolved


def creditor_register(spark: SparkSession, folder: str) -> DataFrame:
    """The many spellings of each creditor under one name."""
    return resolution.creditor_register(layers(spark, folder).admitted_debts)
