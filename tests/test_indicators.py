"""Indicators, proposals, summary and report: worked out by hand, and row by row in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from debtlens.operators.facts import summary_totals
from debtlens.operators.layers import Layers
from debtlens.plans import jobs
from debtlens.sources.tables import RAW_DEBTS_SCHEMA, RAW_FORMS_SCHEMA
from tests.helpers import assert_same_rows, rows_of

AUGUST = dt.date(2026, 8, 1)

# Made-up people. Ana: income 4000, expense 1500, debts 6000 + 2000, instalments 700 + 100.
# Bia: income 2000, expense 900 (so 1200 is protected), one debt of 500, instalment 1000; two forms for the same month.
FORMS = [
    ("f.csv", "ANA", "2026-08-01", "Saúde", "4000", "1500"),
    ("f.csv", "BIA", "2026-08-01", "Saúde", "2000", "900"),
    ("g.csv", "BIA", "2026-08-01", "Saúde", "2000", "900"),
]
DEBTS = [
    ("d.json", "D1", "ANA", "A", "banco", "6000", "700", "1"),
    ("d.json", "D2", "ANA", "B", "varejo", "2000", "100", "1"),
    ("d.json", "D3", "BIA", "A", "banco", "500", "1000", "1"),
]


def layers(spark, forms=FORMS, debts=DEBTS):
    return Layers(spark.createDataFrame(forms, RAW_FORMS_SCHEMA), spark.createDataFrame(debts, RAW_DEBTS_SCHEMA))


def test_indicators_worked_out_by_hand(spark):
    months = {r.person_id: r for r in layers(spark).person_month.collect()}
    ana, bia = months["ANA"], months["BIA"]
    assert (ana.total_debt, ana.current_instalment, ana.protected_income, ana.capacity) == (8000, 800, 1500, 2500)
    assert (ana.commitment_pct, ana.band) == (20.0, "0-20%")
    # Two forms double Bia's debts: 1000 owed and 2000 a month, all of her income.
    assert (bia.total_debt, bia.current_instalment, bia.protected_income, bia.capacity) == (1000, 2000, 1200, 800)
    assert (bia.commitment_pct, bia.band) == (100.0, "acima de 60%")


def test_summary_worked_out_by_hand(spark):
    expected = [
        # Ana pays 2500 a month at most: three quarters go to the bank, one quarter to the shop.
        (AUGUST, "SAUDE", "0-20%", "banco", 1, Decimal(6000), Decimal(700), 1875.0, 20.0),
        (AUGUST, "SAUDE", "0-20%", "varejo", 1, Decimal(2000), Decimal(100), 625.0, 20.0),
        (AUGUST, "SAUDE", "acima de 60%", "banco", 1, Decimal(1000), Decimal(2000), 800.0, 100.0),
    ]
    assert [tuple(r) for r in layers(spark).report().collect()] == expected  # in this order


def plain_months(facts):
    groups = defaultdict(list)
    for f in facts:
        groups[f.person_id, f.period, f.department].append(f)
    return groups


def test_summary_and_proposals_agree_row_by_row(spark, odd_dir):
    lay = jobs.layers(spark, odd_dir)
    months = {(r.person_id, r.period, r.department): r for r in lay.person_month.collect()}
    groups = plain_months(lay.debt_facts.collect())
    assert set(groups) == set(months)
    expected_rows, sums = [], defaultdict(lambda: [set(), 0, 0, 0.0, []])
    for key, rows in groups.items():
        month = months[key]
        assert month.total_debt == sum(r.balance for r in rows)
        assert month.current_instalment == sum(r.instalment for r in rows)
        for r in rows if key[2] is not None else ():
            share = float(min(month.capacity, month.total_debt)) * float(r.balance) / float(month.total_debt)
            expected_rows.append((r.debt_id, *key, share))
            into = sums[r.period, r.department, month.band, r.creditor_type]
            into[0].add(r.person_id)
            into[1] += r.balance
            into[2] += r.instalment
            into[3] += share
            into[4].append(month.commitment_pct)
    proposals = lay.debt_proposals.select("debt_id", "person_id", "period", "department", "allocated_instalment")
    assert_same_rows(rows_of(proposals), expected_rows)
    expected = [(*k, len(p), b, i, s, sum(c) / len(c)) for k, (p, b, i, s, c) in sums.items()]
    assert_same_rows(rows_of(lay.settlement_summary), expected)


def test_one_person_with_most_debts_and_forms(spark):
    """Their 300 x 200 facts are never built for the summary."""
    forms = [("f.csv", "P", f"{2000 + i // 12}-{i % 12 + 1:02d}-01", "Saúde", "5000", "1000") for i in range(200)] + FORMS
    debts = [("d.json", f"X{i}", "P", "A", "banco", "10", "1", "1") for i in range(300)] + DEBTS
    summary = {(r.period, r.band, r.creditor_type): r for r in layers(spark, forms, debts).settlement_summary.collect()}
    row = summary[dt.date(2000, 1, 1), "0-20%", "banco"]
    assert (row.people, row.total_balance, row.current_instalment_total, row.mean_commitment_pct) == (1, 3000, 300, 6.0)


def test_report_is_in_reading_order(spark, odd_dir):
    rows = jobs.monthly_report(spark, odd_dir).collect()
    keys = [(r.department, r.band, r.creditor_type) for r in rows]
    assert len(keys) > 3 and keys == sorted(keys) and {r.period for r in rows} == {AUGUST}


def test_rows_added_to_a_folder_are_seen(spark, scratch):
    frame = spark.createDataFrame(DEBTS, RAW_DEBTS_SCHEMA)
    frame.write.parquet(f"{scratch}/debt_records.parquet")
    spark.createDataFrame(FORMS, RAW_FORMS_SCHEMA).write.parquet(f"{scratch}/income_forms.parquet")
    assert jobs.stage_debts(spark, scratch).count() == 3
    frame.write.mode("append").parquet(f"{scratch}/debt_records.parquet")
    assert jobs.stage_debts(spark, scratch).count() == 6


def test_fold_equals_a_full_build(spark, odd_dir):
    assert_same_rows(rows_of(jobs.incremental_rebuild(spark, odd_dir)), rows_of(jobs.settlement_summary(spark, odd_dir)))


def test_horizon_of_very_large_amounts(spark):
    forms = [("f.csv", "P", "2026-08-01", "Saúde", "9999999999999999.99", "0")]
    debts = [("d.json", f"D{i}", "P", "A", "banco", "9999999999999999.99", "1", "1") for i in range(12)]
    from debtlens.operators.profiles import settlement_horizon

    row = settlement_horizon(layers(spark, forms, debts).person_month).first()
    assert row.total_debt > Decimal(10) ** 17 and row.months_to_settle == 13


def test_totals_count_people_once(spark, odd_dir):
    lay = jobs.layers(spark, odd_dir)
    people = defaultdict(set)
    for r in lay.debt_proposals.select("person_id", "period", "department", "band", "creditor_type").collect():
        for mask in range(8):
            people[(r.period, *(v if mask >> i & 1 else None for i, v in enumerate(r[2:])))].add(r.person_id)
    totals = jobs.summary_totals(spark, odd_dir)
    assert {tuple(r)[:4]: r.people for r in totals.collect()} == {k: len(v) for k, v in people.items()}
    assert_same_rows(rows_of(totals.dropna()), rows_of(lay.settlement_summary))


def test_totals_don_t_shuffle_a_row_per_person_and_total(spark):
    # A made-up person with forms of three departments in one month, two of them in the same band.
    incomes = {"A": "4000", "B": "4000", "C": "900"}
    forms = [("f.csv", "ANA", "2026-08-01", department, income, "100") for department, income in incomes.items()]
    totals = summary_totals(layers(spark, forms).person_month_sums)
    assert len(rows := totals.collect()) == 27 and {r.people for r in rows} == {1}
    assert "distinct person_id" not in totals._jdf.queryExecution().toString()


def test_orphans_are_explained(spark):
    forms = [
        ("f.csv", "sv 1", "2026-08-01", "Saúde", "4000", "1500"),
        ("f.csv", "SV\u00a01", "2026-08-01", "Saúde", "4000", "1500"),
        ("f.csv", "SV2", "2026-08-01", "Saúde", "n/d", "1500"),
    ]
    debts = [("d.json", f"D{i}", f"SV{i}", "A", "banco", "10", "1", "1") for i in (1, 2, 3)]
    lay = layers(spark, forms, debts)
    from debtlens.operators.profiles import explain_orphans

    found = explain_orphans(lay.orphan_debts, lay.valid_forms, lay.form_quarantine).collect()
    assert {(r.debt_id, r.cause, r.form_person_id) for r in found} == {
        ("D1", "other_spelling", "SV\u00a01"),
        ("D2", "invalid_form", None),
        ("D3", "no_form", None),
    }
