"""Find incomes that are far out of line with the rest of their department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.operators.ordering import same_group, weighted_medians

#: Scales a median deviation to a standard deviation of normally distributed values.
NORMAL_SCALE = 0.6745


def implausible_incomes(forms: DataFrame, limit: float = 3.5) -> DataFrame:
    """Valid forms whose income lies further from the department's median than ``limit`` robust deviations.

    Incomes are compared by their logarithm, since yearly pay typed as monthly
    is a factor of twelve. ``times_typical`` is how many times the department's
    median income the form states. A NULL department is a group of its own;
    departments where at least half of the incomes are equal give no rows.
    Incomes are counted per distinct value first, so the medians cost little more
    for a department that holds most rows.
    """
    incomes = forms.groupBy("department", "net_income").agg(F.count(F.lit(1)).alias("times"))
    incomes = incomes.select("department", "times", F.ln(F.col("net_income").cast("double")).alias("x"))
    typical = weighted_medians(incomes, ["department"], "x", "times").withColumnsRenamed({"department": "typical_of", "median": "m"})
    apart = incomes.join(typical, same_group(incomes, typical, {"department": "typical_of"}))
    apart = apart.select("department", "times", F.abs(F.col("x") - F.col("m")).alias("apart"))
    spread = weighted_medians(apart, ["department"], "apart", "times").withColumnsRenamed({"department": "spread_of", "median": "d"})
    groups = typical.join(spread.filter("d > 0"), same_group(typical, spread, {"typical_of": "spread_of"})).select("typical_of", "m", "d")

    away = F.ln(F.col("net_income").cast("double")) - F.col("m")
    scored = forms.join(groups, same_group(forms, groups, {"department": "typical_of"}))
    scored = scored.select(
        *("source_file", "person_id", "period", "department", "net_income"),
        F.exp(away).alias("times_typical"),
        (F.lit(NORMAL_SCALE) * away / F.col("d")).alias("score"),
    )
    return scored.filter(F.abs("score") > limit)
