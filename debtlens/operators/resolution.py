"""Decide between several versions of the same thing: forms of one month, spellings of one creditor."""

from __future__ import annotations

import unicodedata
from hashlib import blake2b

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from debtlens.session import stored

FORM_VALUES = ("department", "net_income", "basic_expense")
#: Stands for the arrival of a file without a landing, before all others.
NEVER = -(1 << 62)


def dated_forms(valid_forms: DataFrame, landed: DataFrame) -> DataFrame:
    """Valid forms with ``arrived``, when their file first landed, in microseconds."""
    first = landed.groupBy(F.col("file_name").alias("source_file")).agg(F.min(F.unix_micros("landed_at")).alias("arrived"))
    return valid_forms.join(first, "source_file", "left").withColumn("arrived", F.coalesce("arrived", F.lit(NEVER)))


def resolve_forms(forms: DataFrame) -> DataFrame:
    """Which values count per person and month, judged by the forms that arrived last.

    If these agree, the outcome is 'kept', else 'conflict' and no value is chosen.
    ``forms`` come from ``dated_forms``; the result also has ``arrived``. One
    aggregation finds the greatest and the least values of the last arrival.
    """
    values = [F.col(c) for c in FORM_VALUES]
    found = forms.groupBy("person_id", "period").agg(
        F.max(F.struct("arrived", *values)).alias("high"),
        F.min(F.struct((-F.col("arrived")).alias("before"), *values)).alias("low"),
        F.count(F.lit(1)).alias("forms"),
    )
    agree = F.lit(True)
    for c in FORM_VALUES:
        agree = agree & F.col(f"high.{c}").eqNullSafe(F.col(f"low.{c}"))
    found = found.withColumn("outcome", F.when(agree, "kept").otherwise("conflict"))
    chosen = [F.when(F.col("outcome") == "kept", F.col(f"high.{c}")).alias(c) for c in FORM_VALUES]
    return found.select("person_id", "period", "outcome", *chosen, "forms", F.col("high.arrived").alias("arrived"))


def conflicting_forms(forms: DataFrame, resolved: DataFrame) -> DataFrame:
    """The forms that arrived last and contradict one another."""
    conflicts = resolved.filter("outcome = 'conflict'").select("person_id", "period", "arrived")
    return forms.join(conflicts, ["person_id", "period", "arrived"], "left_semi").drop("arrived")


def name_words(name: str) -> list[str]:
    """A name's words without case, accents and punctuation."""
    plain = regex.sub(r"\p{M}+", "", unicodedata.normalize("NFD", name.lower()))
    return regex.findall(r"[\p{L}\p{Nd}]+", plain)


def _beginnings(name: str) -> list[bytes]:
    """A key for each run of words that begins a name; the last one stands for the whole name."""
    digest, keys = blake2b(digest_size=16), []
    for word in name_words(name):
        digest.update(f"{word} ".encode())
        keys.append(digest.digest())
    return keys


@F.pandas_udf(ArrayType(BinaryType()))
def beginnings(names: pd.Series) -> pd.Series:
    return names.map(_beginnings)


def creditor_register(admitted: DataFrame) -> DataFrame:
    """Each spelling of a creditor with the name it is registered under.

    Spellings with the same words are one name. A name that continues another,
    such as a bank followed by its branch, belongs to the most common name that
    begins it. Debts are added up per spelling first, so only distinct spellings
    reach Python and the joins. They are stored: Spark would otherwise move the
    filter on names below that sum, into Python for every debt.
    """
    spellings = admitted.filter(F.col("creditor").isNotNull()).groupBy("creditor")
    spellings = spellings.agg(F.count(F.lit(1)).alias("debts"), F.sum("balance").cast("decimal(28,2)").alias("total_balance"))
    keyed = stored(spellings, "spellings").withColumn("keys", beginnings("creditor")).withColumn("name", F.try_element_at("keys", F.lit(-1)))
    names = keyed.filter(F.col("name").isNotNull()).groupBy("name").agg(
        F.sum("debts").alias("rows"),
        F.min(F.struct((-F.col("debts")).alias("order"), "creditor")).alias("top"),
        F.any_value("keys").alias("keys"),
    )
    starts = names.select("name", F.posexplode("keys").alias("words", "start"))
    known = names.select(F.col("name").alias("start"), "rows", F.col("top.creditor").alias("register_name"))
    best = F.max_by("register_name", F.struct("rows", -F.col("words")))
    register = starts.join(known, "start").groupBy("name").agg(best.alias("register_name"))
    return keyed.join(register, "name", "left").select("creditor", "register_name", "debts", "total_balance")
