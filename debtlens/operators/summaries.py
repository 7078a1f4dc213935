"""Questions about the settlement summary: other rules, publication, changes and origins.

Like the summary itself, these work on debts added up per person and on
person-months, never on the product of a person's debts and forms.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.functions.indicators import allocate_proposal
from debtlens.operators.facts import PERSON_MONTH_KEYS, SUMMARY_KEYS, TOTAL, person_month_sums, summary_parts
from debtlens.operators.stage import debt_rules, first_reason, type_debts
from debtlens.policy import DEFAULT_POLICY, Policy
from debtlens.session import stored

MONEY = "decimal(18,2)"
#: Floors of protected income that managers may choose from.
FLOORS = (Decimal("800.00"), Decimal("1200.00"), Decimal("1600.00"))
GROUP = ("period", "department")


def compare_protection_rules(person_month: DataFrame, floors: Sequence[Decimal] = FLOORS, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each rule for protected income means per month and department.

    'declared' protects the greater of the declared expense and the floor,
    'floor_only' just the floor. ``pays_more`` and ``pays_less`` count people whose
    proposal is higher or lower than under the policy's present rule.
    """

    def capacity(protected: Column) -> Column:
        return F.greatest(F.col("net_income") - protected, F.lit(0).cast("decimal(19,2)"))

    def rule(name: str, floor: Decimal) -> Column:
        amount = F.lit(floor).cast(MONEY)
        protected = F.greatest("basic_expense", amount) if name == "declared" else amount
        return F.struct(F.lit(name).alias("rule"), amount.alias("floor"), capacity(protected).alias("capacity"))

    rules = F.explode(F.array(*(rule(name, floor) for name in ("declared", "floor_only") for floor in floors)))
    today = F.least(capacity(F.greatest("basic_expense", F.lit(policy.floor).cast(MONEY))), "total_debt")
    tried = person_month.select(*GROUP, "total_debt", today.alias("today"), rules.alias("r")).select("*", "r.*")
    tried = tried.withColumn("proposal", F.least("capacity", "total_debt"))
    return tried.groupBy(*GROUP, "rule", "floor").agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("capacity") == 0).alias("no_capacity"),
        F.sum("proposal").cast("decimal(38,2)").alias("proposed_total"),
        F.count_if(F.col("proposal") > F.col("today")).alias("pays_more"),
        F.count_if(F.col("proposal") < F.col("today")).alias("pays_less"),
    )


def publishable_summary(sums: DataFrame, summary: DataFrame, least: int = 5) -> DataFrame:
    """The summary with rows hidden that would give away the debts of fewer than ``least`` people.

    ``sums`` are the person-month sums behind ``summary``; both are read more than
    once and so should be stored. If the hidden rows of a department's month
    cover too few people together, its total would still give them away, so its
    smallest other row is hidden too. The total itself is left out where the
    whole department has too few people.
    """
    few = F.col("people") < least
    # A person has one band per month and department, so people in hidden rows differ by creditor type only.
    hidden = summary.filter(few).select(*SUMMARY_KEYS)
    covered = summary_parts(sums).join(hidden, list(SUMMARY_KEYS), "left_semi")
    covered = covered.groupBy(*GROUP).agg(F.count_distinct("person_id").alias("covered"))
    everyone = sums.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("everyone"))
    rows = summary.join(everyone, list(GROUP)).join(covered, list(GROUP), "left")

    # A group has at most one row per band and creditor type.
    group = Window.partitionBy(*GROUP)
    place = F.row_number().over(group.orderBy(few, "people", "band", "creditor_type"))
    also = (F.col("covered") < least) & (place == 1)
    is_hidden = few | F.coalesce(also, F.lit(False))
    balance = F.when(F.col("everyone") >= least, F.sum("total_balance").over(group)).cast("decimal(38,2)")
    rows = rows.withColumns({"is_hidden": is_hidden, "department_balance": balance})
    measures = [c for c in summary.columns if c not in SUMMARY_KEYS]
    shown = [F.when(~F.col("is_hidden"), F.col(c)).alias(c) for c in measures]
    return rows.select(*SUMMARY_KEYS, *shown, "department_balance", "is_hidden")


def debt_changes(raw_debts: DataFrame, is_new: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Debts admitted before or after the rows marked ``is_new`` arrived, with ``change``: kept, new or withdrawn.

    An id that comes again withdraws its debt. One aggregation by id tells all
    three: only an id's single row, or its single earlier row, can be admitted.
    """
    typed = type_debts(raw_debts, policy, is_new.alias("is_new"))
    valid = first_reason(debt_rules(policy, with_repeats=False)).isNull()
    row = F.struct("person_id", "creditor_type", "balance", "instalment", valid.alias("is_valid"))
    ids = typed.select("debt_id", "is_new", row.alias("row")).filter(F.col("debt_id").isNotNull()).groupBy("debt_id")
    ids = ids.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("is_new")).alias("earlier"),
        F.coalesce(F.max(F.when(~F.col("is_new"), F.col("row"))), F.max("row")).alias("row"),
    )
    change = F.when(F.col("earlier") == 1, F.when(F.col("n") == 1, "kept").otherwise("withdrawn"))
    change = change.when((F.col("earlier") == 0) & (F.col("n") == 1), "new")
    return ids.withColumn("change", change).filter("change is not null and row.is_valid").select("debt_id", "row.*", "change")


def explain_summary_change(changes: DataFrame, forms: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Why each row of the summary changed: debts and amounts before and after, per cause.

    ``changes`` comes from ``debt_changes`` and, like the valid ``forms``, should be
    stored. A debt whose person changed band leaves one row ('band_left') and
    enters another ('band_entered'). All causes of a row add up to its amounts
    before and after.
    """
    forms = forms.filter(F.col("department").isNotNull())

    def months(debts: DataFrame, side: str) -> DataFrame:
        sums = person_month_sums(debts, forms, policy)
        return sums.select(*PERSON_MONTH_KEYS, "forms", F.struct("band", "capacity", "total_debt").alias(side))

    before, after = months(changes.filter("change <> 'new'"), "b"), months(changes.filter("change <> 'withdrawn'"), "a")
    both = before.join(after, [*PERSON_MONTH_KEYS, "forms"], "full")
    debts = changes.groupBy("person_id", "creditor_type", "change").agg(
        F.count(F.lit(1)).alias("debts"), F.sum("balance").alias("balance")
    )
    rows = both.join(debts, "person_id").withColumn("debts", F.col("debts") * F.col("forms"))
    rows = rows.withColumn("balance", (F.col("balance") * F.col("forms")).cast(TOTAL))

    def cause(name: str, band: str, in_before: bool, in_after: bool) -> Column:
        def side(present: bool, at: str, suffix: str) -> list[Column]:
            share = allocate_proposal(F.col(f"{at}.capacity"), F.col(f"{at}.total_debt"), F.col("balance"))
            return [
                (F.col("balance") if present else F.lit(0).cast(TOTAL)).alias(f"balance_{suffix}"),
                (share if present else F.lit(0.0)).alias(f"proposed_{suffix}"),
            ]

        sides = side(in_before, "b", "before") + side(in_after, "a", "after")
        return F.struct(F.lit(name).alias("cause"), F.col(f"{band}.band").alias("band"), *sides)

    moved = F.array(cause("band_left", "b", True, False), cause("band_entered", "a", False, True))
    causes = (
        F.when(F.col("change") == "new", F.array(cause("new_debt", "a", False, True)))
        .when(F.col("change") == "withdrawn", F.array(cause("withdrawn_debt", "b", True, False)))
        .when(F.col("b.band") == F.col("a.band"), F.array(cause("kept", "a", True, True)))
        .otherwise(moved)
    )
    rows = rows.select("period", "department", "creditor_type", "debts", F.explode(causes).alias("c")).select("*", "c.*")
    return rows.groupBy(*SUMMARY_KEYS, "cause").agg(
        F.sum("debts").alias("debts"),
        F.sum("balance_before").cast(TOTAL).alias("balance_before"),
        F.sum("balance_after").cast(TOTAL).alias("balance_after"),
        F.sum("proposed_before").alias("proposed_before"),
        F.sum("proposed_after").alias("proposed_after"),
    )


def trace_summary(admitted: DataFrame, forms: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The delivered files behind each row of the summary, with what each contributes.

    Admitted debts and valid forms carry source_file, batch and captured_at. A
    row of kind 'debts' tells what the debts of one file add, a row of kind
    'forms' what the forms of one file add; either kind adds up to the summary.
    """
    origin = ("source_file", "batch", "captured_at")
    forms = forms.filter(F.col("department").isNotNull())
    sums = stored(person_month_sums(admitted, forms, policy), "person-months")

    by_file = admitted.groupBy("person_id", "creditor_type", *origin).agg(
        F.count(F.lit(1)).alias("debts"), F.sum("balance").alias("balance")
    )
    from_debts = sums.select(*PERSON_MONTH_KEYS, "band", "forms").join(by_file, "person_id")
    by_file = forms.groupBy(*PERSON_MONTH_KEYS, *origin).agg(F.count(F.lit(1)).alias("forms"))
    from_forms = sums.drop("forms").join(by_file, list(PERSON_MONTH_KEYS)).select("*", F.explode("by_type").alias("t"))
    from_forms = from_forms.select("*", "t.creditor_type", "t.debts", "t.balance")

    columns = ("person_id", *SUMMARY_KEYS, *origin, "debts", "balance", "forms")
    kinds = [rows.select(F.lit(kind).alias("kind"), *columns) for kind, rows in (("debts", from_debts), ("forms", from_forms))]
    # A person has one row per file and summary row, so people are rows.
    return (
        kinds[0]
        .unionAll(kinds[1])
        .groupBy(*SUMMARY_KEYS, "kind", *origin)
        .agg(
            F.sum(F.col("debts") * F.col("forms")).alias("debts"),
            F.count(F.lit(1)).alias("people"),
            F.sum((F.col("balance") * F.col("forms")).cast(TOTAL)).cast(TOTAL).alias("total_balance"),
        )
    )
