"""Rules, publication, changes and origins of the summary, and resolved forms and creditors, against plain versions."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from debtlens.operators import resolution, summaries
from debtlens.operators.facts import SUMMARY_KEYS
from debtlens.operators.layers import Layers
from debtlens.plans import jobs
from debtlens.sources.publish import read_published
from tests.helpers import assert_same_rows, rows_of

ZERO = Decimal("0.00")


@pytest.fixture(scope="module")
def proposals(spark, odd_dir):
    return jobs.debt_proposals(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def summary(spark, odd_dir):
    return {tuple(r[:4]): r for r in jobs.settlement_summary(spark, odd_dir).collect()}


def key_of(r) -> tuple:
    return tuple(r[c] for c in SUMMARY_KEYS)


def test_protection_rules(spark, odd_dir):
    expected = defaultdict(lambda: [0, 0, ZERO, 0, 0])
    for r in jobs.person_month(spark, odd_dir).collect():
        today = min(max(r.net_income - max(r.basic_expense, Decimal(1200)), ZERO), r.total_debt)
        for floor in summaries.FLOORS:
            for rule, protected in (("declared", max(r.basic_expense, floor)), ("floor_only", floor)):
                capacity = max(r.net_income - protected, ZERO)
                offer = min(capacity, r.total_debt)
                row = expected[r.period, r.department, rule, floor]
                for i, n in enumerate((1, capacity == 0, offer, offer > today, offer < today)):
                    row[i] += n
    found = rows_of(jobs.compare_protection_rules(spark, odd_dir))
    assert found and Counter(found) == Counter((*k, *v) for k, v in expected.items())
    assert all(r[7:] == (0, 0) for r in found if r[2:4] == ("declared", Decimal("1200.00")))


def plain_publishable(rows, proposals, least):
    people, groups = defaultdict(set), defaultdict(list)
    for r in proposals:
        people[key_of(r)].add(r.person_id)
    for key in rows:
        groups[key[:2]].append(key)
    for keys in groups.values():
        hidden = {k for k in keys if len(people[k]) < least}
        covered = set().union(*(people[k] for k in hidden))
        left = sorted((k for k in keys if k not in hidden), key=lambda k: (len(people[k]), k[2:]))
        if 0 < len(covered) < least:
            hidden |= set(left[:1])
        everyone = set().union(*(people[k] for k in keys))
        total = sum(rows[k].total_balance for k in keys) if len(everyone) >= least else None
        for k in keys:
            yield (*k, *([None] * 5 if k in hidden else rows[k][4:]), total, k in hidden)


@pytest.mark.parametrize("least", [1, 5, 12, 40])
def test_publishable_summary(spark, odd_dir, summary, proposals, least):
    found = rows_of(jobs.publishable_summary(spark, odd_dir, least))
    assert_same_rows(found, list(plain_publishable(summary, proposals, least)))


def test_causes_of_a_changed_summary(spark, odd_dir, proposals):
    landed = jobs.tables.landed_files(spark, odd_dir).filter("kind = 'debts'").collect()
    last = max(r.batch for r in landed)
    files = [r.file_name for r in landed if r.batch == last]
    forms, debts = jobs.tables.raw_forms(spark, odd_dir), jobs.tables.raw_debts(spark, odd_dir)
    earlier = Layers(forms, debts.filter(~F.col("source_file").isin(files))).debt_proposals.collect()

    def sides(rows):
        found = defaultdict(list)
        for r in rows:
            found[r.debt_id, r.person_id, r.period, r.department].append(r)
        return found

    before, after, expected = sides(earlier), sides(proposals), defaultdict(lambda: [0, ZERO, ZERO, 0.0, 0.0])

    def add(name, old, new):
        row = expected[(*key_of((old or new)[0]), name)]
        row[0] += len(old or new)
        for i, rows in ((1, old), (2, new)):
            row[i] += sum(r.balance for r in rows)
            row[i + 2] += sum(r.allocated_instalment for r in rows)

    for key in before.keys() | after.keys():
        old, new = before.get(key, []), after.get(key, [])
        if not old or not new:
            add("withdrawn_debt" if old else "new_debt", old, new)
        elif old[0].band == new[0].band:
            add("kept", old, new)
        else:
            add("band_left", old, [])
            add("band_entered", [], new)
    found = rows_of(jobs.explain_summary_change(spark, odd_dir))
    assert {"new_debt", "kept"} <= {r[4] for r in found}
    assert_same_rows(found, [(*k, *v) for k, v in expected.items()])


def test_changes_of_single_debts(spark):
    """Ids that come once, come again, come twice at once, or are invalid the first time."""
    rows = [("kept", "1", 0), ("new", "1", 1), ("again", "1", 0), ("again", "1", 1), ("twice", "1", 0), ("twice", "1", 0)]
    rows += [("both", "1", 1), ("both", "1", 1), ("bad", "x", 0), ("bad", "1", 1), (" ", "1", 0), (None, "1", 1)]
    table = spark.createDataFrame(rows, "debt_id string, balance string, late int").select(
        "*", *(F.lit(v).alias(c) for c, v in {"source_file": "f", "person_id": "p", "creditor": "c"}.items()),
        F.lit("banco").alias("creditor_type"), F.lit("1").alias("instalment"), F.lit("1").alias("instalment_count"),
    )
    found = summaries.debt_changes(table, F.col("late") == 1).collect()
    assert {(r.debt_id, r.change) for r in found} == {("kept", "kept"), ("new", "new"), ("again", "withdrawn")}


def test_files_behind_the_summary(spark, odd_dir, summary):
    facts = jobs.admit_debts(spark, odd_dir).withColumnRenamed("source_file", "debt_file")
    forms = jobs.valid_forms(spark, odd_dir).withColumnRenamed("source_file", "form_file")
    months = jobs.person_month(spark, odd_dir).select("person_id", "period", "department", "band")
    rows = facts.join(forms, "person_id").join(months, ["person_id", "period", "department"]).collect()
    batches = {r.file_name: r.batch for r in jobs.tables.landed_files(spark, odd_dir).collect()}
    expected = defaultdict(lambda: [0, set(), ZERO])
    for r in rows:
        for kind, file in (("debts", r.debt_file), ("forms", r.form_file)):
            row = expected[(*key_of(r), kind, file, batches.get(file))]
            row[0], row[2] = row[0] + 1, row[2] + r.balance
            row[1].add(r.person_id)
    found = jobs.trace_summary(spark, odd_dir)
    assert found.filter("captured_at is null").isEmpty()
    found = rows_of(found.drop("captured_at"))
    assert found and Counter(found) == Counter((*k, n, len(people), total) for k, (n, people, total) in expected.items())
    for kind in ("debts", "forms"):
        totals = Counter()
        for r in found:
            totals[r[:4]] += r[9] if r[4] == kind else 0
        assert totals == {k: r.total_balance for k, r in summary.items()}


def test_resolved_forms(spark, odd_dir, scratch):
    arrived = {}
    for r in jobs.tables.landed_files(spark, odd_dir).collect():
        arrived[r.file_name] = min(r.landed_at.timestamp(), arrived.get(r.file_name, float("inf")))
    groups = defaultdict(list)
    for r in jobs.valid_forms(spark, odd_dir).collect():
        groups[r.person_id, r.period].append((arrived.get(r.source_file, float("-inf")), tuple(r[3:6])))
    expected, conflicts = [], 0
    for key, forms in groups.items():
        latest = [values for at, values in forms if at == max(forms, key=lambda f: f[0])[0]]
        kept = len(set(latest)) == 1
        conflicts += 0 if kept else len(latest)
        expected.append((*key, "kept" if kept else "conflict", *(latest[0] if kept else [None] * 3), len(forms)))
    found = jobs.resolve_forms(spark, odd_dir, scratch)
    assert Counter(rows_of(found)) == Counter(expected)
    assert read_published(spark, scratch, "conflicting_forms").count() == conflicts
    kept = found.filter("outcome = 'kept' and department is not null")
    debts = jobs.admit_debts(spark, odd_dir).join(kept, "person_id").agg(F.sum("balance")).first()[0]
    assert read_published(spark, scratch, "resolved_summary").agg(F.sum("total_balance")).first()[0] == debts


def test_forms_that_arrive_together_or_never(spark):
    forms = [("p", "a", 1), ("p", "b", 2), ("q", "b", 1), ("q", "c", 2), ("r", "lost", 1), ("r", "a", 2), ("s", "lost", 3), ("s", "lost", 3)]
    forms = spark.createDataFrame(forms, "person_id string, source_file string, net_income int")
    forms = forms.select("*", *(F.lit(None).cast("string").alias(c) for c in ("period", "department")), F.lit(0).alias("basic_expense"))
    landed = spark.sql(
        "select file_name, timestamp(at) landed_at from values ('a', '2026-01-01'), ('b', '2026-02-01'), "
        "('c', '2026-02-01'), ('a', '2026-09-01') t(file_name, at)"
    )
    found = resolution.resolve_forms(resolution.dated_forms(forms, landed)).collect()
    assert {(r.person_id, r.outcome, r.net_income, r.forms) for r in found} == {
        ("p", "kept", 2, 2), ("q", "conflict", None, 2), ("r", "kept", 2, 2), ("s", "kept", 3, 2),
    }


def plain_register(debts):
    rows, names = Counter(debts), defaultdict(list)

    def words(name):
        plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] != "M")
        return tuple("".join(c if c.isalpha() or c.isdecimal() else " " for c in plain).split())

    for name in rows:
        names[words(name)].append(name)
    for name in rows:
        starts = [words(name)[:n] for n in range(1, len(words(name)) + 1)]
        known = [s for s in starts if s in names]
        best = max(known, key=lambda s: (sum(rows[n] for n in names[s]), -len(s)), default=None)
        yield name, best and min(names[best], key=lambda n: (-rows[n], n)), rows[name]


def test_creditor_register(spark, odd_dir):
    admitted = jobs.admit_debts(spark, odd_dir)
    debts = [r.creditor for r in admitted.collect() if r.creditor is not None]
    found = jobs.creditor_register(spark, odd_dir)
    assert found.agg(F.sum("total_balance")).first() == admitted.filter("creditor is not null").agg(F.sum("balance")).first()
    assert Counter(rows_of(found.drop("total_balance"))) == Counter(plain_register(debts))


def test_creditors_with_branches_accents_and_no_words(spark):
    names = ["Banco Sol"] * 5 + ["BANCO SOL S.A."] * 2 + ["banco sol s/a filial 3", "Banco", "Bánco-Sol", "--", "", "Sol", "SOL", "Banco Sólido"]
    table = spark.createDataFrame([(n,) for n in [*names, None]], "creditor string").withColumn("balance", F.lit(1).cast("decimal(18,2)"))
    found = {r.creditor: r.register_name for r in resolution.creditor_register(table).collect()}
    assert found == {name: top for name, top, _ in plain_register(names)}
    assert found["banco sol s/a filial 3"] == found["Bánco-Sol"] == "Banco Sol" and found["--"] is None and found["Sol"] == "SOL"


def test_only_distinct_creditors_reach_python(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    keys = resolution._beginnings

    @F.pandas_udf("array<binary>")
    def counted(names: pd.Series) -> pd.Series:
        seen.add(len(names))
        return names.map(keys)

    monkeypatch.setattr(resolution, "beginnings", counted)
    table = spark.range(1000).select(F.concat(F.lit("Banco "), F.col("id") % 3).alias("creditor"), F.lit(1).cast("decimal(18,2)").alias("balance"))
    assert len(resolution.creditor_register(table).collect()) == 3
    assert 0 < seen.value < 100
