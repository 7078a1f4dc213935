"""Offers, implausible incomes and correction requests against plain versions, row by row."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from statistics import median

import pytest
from pyspark.sql import functions as F

from debtlens.operators import offers
from debtlens.operators.incomes import implausible_incomes
from debtlens.operators.ordering import running_total
from debtlens.plans import jobs
from tests.helpers import assert_same_rows, rows_of


def plain_offers(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["person_id"], r["period"], r["department"]].append(r)
    for group in groups.values():
        payable = int(min(group[0]["capacity"], group[0]["total_debt"]) * 100)
        exact = [Fraction(payable) * int(r["balance"] * 100) / int(r["total_debt"] * 100) for r in group]
        cents = [math.floor(e) for e in exact]
        order = sorted(range(len(group)), key=lambda i: (cents[i] - exact[i], group[i]["debt_id"]))
        for i in order[: payable - sum(cents)]:
            cents[i] += 1
        for r, c in zip(group, cents, strict=True):
            yield tuple(r[c_] for c_ in offers.OFFER_COLUMNS[:-1]) + (Decimal(c) / 100,)


def test_offers_of_the_tables(spark, odd_dir):
    proposals = jobs.debt_proposals(spark, odd_dir).collect()
    found = rows_of(jobs.payable_offers(spark, odd_dir))
    assert found and Counter(found) == Counter(plain_offers(proposals))


def test_offers_with_ties_copies_and_very_large_amounts(spark):
    schema = "debt_id string, person_id string, period string, department string, creditor string, balance decimal(18,2), "
    schema += "instalment decimal(18,2), total_debt decimal(28,2), capacity decimal(19,2)"

    def person(name, capacity, balances):
        total = sum(map(Decimal, balances))
        return [(f"d{i}", name, "m", "x", None, Decimal(b), None, total, Decimal(capacity)) for i, b in enumerate(balances)]

    rows = person("a", "100.00", ["30", "30", "30"]) + person("b", "10.00", ["30", "30", "30"]) * 1 + person("c", "0", ["5"])
    rows += person("d", "9999999999999999.99", ["9999999999999999.98", "9999999999999999.99", "0.01"])
    rows += person("e", "7.77", [f"{i % 9 + 1}.0{i % 7}" for i in range(500)])
    table = spark.createDataFrame(rows, schema)
    assert Counter(rows_of(offers.payable_offers(table))) == Counter(plain_offers(table.collect()))


def test_offers_of_large_person_months_are_ranked_in_parts_and_others_are_not(spark, monkeypatch):
    rows = [
        (f"d{i:03d}", name, "m", "x", None, Decimal(i % 9 + 1), None, Decimal(total), Decimal("7.77"))
        for name, n in (("many", 90), ("few", 9))
        for total in [sum(i % 9 + 1 for i in range(n))]
        for i in range(n)
    ]
    schema = "debt_id string, person_id string, period string, department string, creditor string, balance decimal(18,2), "
    table = spark.createDataFrame(rows, schema + "instalment decimal(18,2), total_debt decimal(28,2), capacity decimal(19,2)")
    in_parts = []

    def watched(shares, *args):
        in_parts.extend(shares.select("person_id").distinct().collect())
        return running_total(shares, *args)

    monkeypatch.setattr(offers, "running_total", watched)
    assert Counter(rows_of(offers.payable_offers(table, 50))) == Counter(plain_offers(table.collect()))
    assert in_parts == [("many",)]


def test_running_total_of_a_group_spread_over_parts(spark):
    table = spark.range(3000).select((F.col("id") % 10 == 0).alias("g"), F.col("id").alias("x"), (F.col("id") % 3).alias("n"))
    table = table.withColumn("g", F.when(F.col("g"), "small"))
    found = running_total(table, ["g"], [F.desc("x")], "n").collect()
    sums = Counter()
    for r in sorted(found, key=lambda r: -r.x):
        assert r.before == sums[r.g]
        sums[r.g] += r.n
    assert len(found) == 3000


def plain_incomes(forms, limit=3.5):
    groups = defaultdict(list)
    for r in forms:
        groups[r.department].append(r)
    for group in groups.values():
        xs = [math.log(r.net_income) for r in group]
        m = median(xs)
        d = median(abs(x - m) for x in xs)
        for r, x in zip(group, xs, strict=True):
            if d and abs(0.6745 * (x - m) / d) > limit:
                yield (r.source_file, r.person_id, r.period, r.department, r.net_income, math.exp(x - m), 0.6745 * (x - m) / d)


def test_implausible_incomes_of_the_tables(spark, odd_dir):
    found = rows_of(jobs.implausible_incomes(spark, odd_dir))
    assert found
    assert_same_rows(found, list(plain_incomes(jobs.valid_forms(spark, odd_dir).collect())))


def test_incomes_with_one_department_holding_most_rows(spark):
    income = F.when(F.col("id") % 97 == 0, 60_000).otherwise(3000 + F.col("id") % 1000).cast("decimal(18,2)")
    department = F.when(F.col("id") % 50 > 3, "LARGE").when(F.col("id") % 50 == 1, "").when(F.col("id") % 50 == 2, "ONE")
    forms = spark.range(5000).select(
        *(F.lit(None).cast("string").alias(c) for c in ("source_file", "person_id", "period")),
        department.alias("department"),
        F.when(department == "ONE", 1).otherwise(income).cast("decimal(18,2)").alias("net_income"),
    )
    found = rows_of(implausible_incomes(forms))
    assert {r[3] for r in found} == {"LARGE", "", None}
    assert_same_rows(found, list(plain_incomes(forms.collect())))


@pytest.fixture(scope="module")
def requests(spark, odd_dir):
    return jobs.correction_requests(spark, odd_dir).collect()


def test_first_reasons_match_the_quarantines(spark, odd_dir, requests):
    for kind, quarantine in (("forms", jobs.quarantine_forms), ("debts", jobs.quarantine_debts)):
        rejected = Counter((r.source_file, r.reason) for r in quarantine(spark, odd_dir).collect())
        assert Counter((r.source_file, r.reason) for r in requests if r.kind == kind and r.is_first) == rejected


def test_requests_hold_every_reason_and_its_source_text(spark, odd_dir, requests):
    """Each failing value, staged by itself, is one the reason describes."""
    staged = jobs.stage_debts(spark, odd_dir).filter("not coalesce(balance > 0, false)").count()
    assert sum(r.reason == "saldo_invalido" for r in requests) == staged
    raw = Counter(r.balance for r in jobs.tables.raw_debts(spark, odd_dir).collect())
    told = Counter(r.raw_value for r in requests if r.reason == "saldo_invalido")
    assert told and all(raw[value] >= n for value, n in told.items())
    assert all(r.debt_id and r.debt_id.strip() for r in requests if r.reason == "divida_id_duplicado")
    assert all(r.batch and r.captured_at for r in requests)
    assert all(r.debt_id is None and r.creditor is None for r in requests if r.kind == "forms")
