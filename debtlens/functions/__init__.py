"""Column-level building blocks: each function maps Columns to a Column.

They are plain Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from debtlens.functions.indicators import (
    allocate_proposal,
    commitment_band,
    commitment_pct,
    payment_capacity,
    protected_income,
)
from debtlens.functions.normalize import (
    clean_id,
    clean_label,
    fold_category,
    fold_department,
    parse_int32,
    parse_money,
    parse_period,
)

__all__ = [
    "allocate_proposal",
    "clean_id",
    "clean_label",
    "commitment_band",
    "commitment_pct",
    "fold_category",
    "fold_department",
    "parse_int32",
    "parse_money",
    "parse_period",
    "payment_capacity",
    "protected_income",
]
