"""Tolerant parsers for the text columns of raw forms and debts.

Bad text becomes NULL, never zero, so a later validity rule can quarantine the
row with a reason. Trimming removes U+0020 spaces only: tabs and no-break
spaces are data and stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from debtlens.policy import DEFAULT_POLICY, Policy

MONEY = "decimal(18,2)"

# Shape of a period for each accepted pattern: zero-padded fields, ten characters.
_PERIOD_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
    "yyyy/MM/dd": r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_spaces(c: Column) -> Column:
    return F.trim(c, F.lit(" "))


def clean_id(c: Column | str) -> Column:
    """Identifier: trimmed; blank or NULL becomes NULL; case kept."""
    return F.nullif(_trim_spaces(_col(c)), F.lit(""))


def clean_label(c: Column | str) -> Column:
    """Free-text label such as a creditor name: trimmed only, blank stays blank."""
    return _trim_spaces(_col(c))


def fold_department(c: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Department: trimmed, upper-cased, and stripped of the policy's accented capitals."""
    return F.translate(F.upper(_trim_spaces(_col(c))), policy.accent_from, policy.accent_to)


def fold_category(c: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Creditor category: trimmed, lower-cased, and known aliases mapped onto their category."""
    lowered = F.lower(_trim_spaces(_col(c)))
    out = lowered
    for alias, target in reversed(policy.creditor_type_aliases):
        out = F.when(lowered == F.lit(alias), F.lit(target)).otherwise(out)
    return out


def parse_int32(c: Column | str) -> Column:
    """Optional '-' and digits that fit a signed 32-bit integer, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("int"))


def parse_money(c: Column | str) -> Column:
    """Brazilian (1.234,56) or dot-decimal (1234.56) money text as decimal(18,2).

    'R$' and spaces are dropped. When a comma is present the dots are thousands
    separators and the comma is the decimal point; otherwise a dot is the
    decimal point. Digits past the second decimal are cut, not rounded.
    """
    bare = F.replace(F.replace(_col(c), F.lit("R$"), F.lit("")), F.lit(" "), F.lit(""))
    dotted = F.when(
        bare.contains(","),
        F.replace(F.replace(bare, F.lit("."), F.lit("")), F.lit(","), F.lit(".")),
    ).otherwise(bare)
    # One pass: the whole text must be digits with an optional decimal part;
    # group 1 keeps at most two decimals. No match gives '', which casts to NULL.
    cut = F.regexp_extract(dotted, r"^(-?[0-9]+(?:\.[0-9]{1,2})?)[0-9]*\z", 1)
    return cut.try_cast(MONEY)


def parse_period(c: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Reference period in the first accepted format that fits exactly, else NULL.

    The text is not trimmed, every field must be zero-padded, and the date must
    exist in the calendar. The day is kept: the 15th is not folded to the 1st.
    """
    c = _col(c)
    parsed = []
    for fmt in policy.period_formats:
        shape = _PERIOD_SHAPES.get(fmt)
        attempt = F.try_to_date(c, fmt)
        parsed.append(F.when(c.rlike(shape), attempt) if shape else attempt)
    return F.coalesce(*parsed)
