"""debtlens: a PySpark batch and streaming engine for debt-affordability analysis.

Raw monthly income forms and creditor debt records arrive as text files. The
library captures them into versioned tables, cleans and validates every column
with built-in Spark expressions, quarantines bad or repeated rows with a reason,
measures each person's payment capacity and income commitment, shares a proposed
instalment across their debts, and publishes a checked monthly summary.
"""

from debtlens.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
