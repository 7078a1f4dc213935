"""Financial indicators of a person-month and the per-debt proposal.

Ratios are computed in double precision, multiplying before dividing, so large
decimal products cannot overflow; money stays in exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from debtlens.policy import DEFAULT_POLICY, Policy


def protected_income(basic_expense: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """The larger of the declared basic expense and the protected floor."""
    return F.greatest(basic_expense, F.lit(policy.floor).cast("decimal(18,2)"))


def payment_capacity(net_income: Column, basic_expense: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Income left after the protected income, never below zero."""
    spare = net_income - protected_income(basic_expense, policy)
    return F.greatest(spare, F.lit(0).cast("decimal(19,2)")).cast("decimal(19,2)")


def commitment_pct(current_instalment: Column, net_income: Column) -> Column:
    """Share of income already paid in instalments, in percent; NULL on zero income."""
    return F.try_divide(F.lit(100.0) * current_instalment.cast("double"), net_income.cast("double"))


def commitment_band(pct: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Band label of a commitment percentage; inclusive upper bounds, unknown in the top band."""
    out = F.lit(policy.top_band)
    for bound, label in reversed(policy.bands):
        out = F.when(pct <= F.lit(bound), F.lit(label)).otherwise(out)
    return out


def allocate_proposal(capacity: Column, total_debt: Column, balance: Column) -> Column:
    """One debt's share of the proposal: min(capacity, total debt) split by balance."""
    payable = F.least(capacity, total_debt).cast("double")
    return F.try_divide(payable * balance.cast("double"), total_debt.cast("double"))
