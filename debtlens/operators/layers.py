"""The whole chain of derived tables, built lazily from the two raw tables.

``Layers`` wires the operators together once so every query reuses the same
definitions: raw forms and debts -> staged -> valid/admitted and quarantined ->
facts, person-month, proposals and summary. Nothing runs until an action.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from debtlens.operators import facts as fx
from debtlens.operators import stage
from debtlens.policy import DEFAULT_POLICY, Policy


class Layers:
    """Derived tables of one pair of raw forms and raw debts."""

    def __init__(self, raw_forms: DataFrame | None, raw_debts: DataFrame | None, policy: Policy = DEFAULT_POLICY):
        self.raw_forms = raw_forms
        self.raw_debts = raw_debts
        self.policy = policy

    @cached_property
    def staged_forms(self) -> DataFrame:
        return stage.stage_forms(self.raw_forms, self.policy)

    @cached_property
    def staged_debts(self) -> DataFrame:
        return stage.stage_debts(self.raw_debts, self.policy)

    @cached_property
    def valid_forms(self) -> DataFrame:
        return stage.valid_forms(self.staged_forms)

    @cached_property
    def admitted_debts(self) -> DataFrame:
        return stage.admit_debts(self.staged_debts)

    @cached_property
    def form_quarantine(self) -> DataFrame:
        return stage.quarantine_forms(self.staged_forms, self.policy)

    @cached_property
    def debt_quarantine(self) -> DataFrame:
        return stage.quarantine_debts(self.staged_debts, self.policy)

    @cached_property
    def debt_facts(self) -> DataFrame:
        return fx.debt_facts(self.admitted_debts, self.valid_forms)

    @cached_property
    def orphan_debts(self) -> DataFrame:
        """Admitted debts whose person has no valid form: in neither facts nor quarantine."""
        persons = self.valid_forms.select("person_id").distinct()
        return self.admitted_debts.join(persons, on="person_id", how="left_anti").select(*stage.STAGED_DEBT_COLUMNS)

    @cached_property
    def person_month_sums(self) -> DataFrame:
        return fx.person_month_sums(self.admitted_debts, self.valid_forms, self.policy)

    @cached_property
    def person_month(self) -> DataFrame:
        return fx.person_month(self.person_month_sums)

    @cached_property
    def debt_proposals(self) -> DataFrame:
        return fx.debt_proposals(self.admitted_debts, self.valid_forms, self.person_month)

    @cached_property
    def settlement_summary(self) -> DataFrame:
        return fx.settlement_summary(self.person_month_sums)

    def materialized(self, names: tuple[str, ...], store: Callable[[str, DataFrame], DataFrame]) -> Layers:
        """A copy whose tables ``names`` are stored, in the order given, by ``store(name, df)``.

        Each table is built from the already stored tables before it, so a
        table is computed once and later ones read it back instead of
        recomputing their inputs from the raw rows.
        """
        out = Layers(self.raw_forms, self.raw_debts, self.policy)
        for name in names:
            out.__dict__[name] = store(name, getattr(out, name))
        return out

    def report(self, day: str | None = None) -> DataFrame:
        return fx.monthly_report(self.settlement_summary, day or self.policy.report_day)

    def table(self, name: str) -> DataFrame:
        """A derived table by its stored name."""
        return getattr(self, name)


