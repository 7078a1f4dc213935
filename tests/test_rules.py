"""Staging, quarantine, facts and summary rules on small hand-made tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from debtlens.operators.layers import Layers
from debtlens.operators.profiles import repeated_debt_objects
from debtlens.policy import Policy
from debtlens.sources.tables import RAW_DEBTS_SCHEMA, RAW_FORMS_SCHEMA


def _layers(spark, forms, debts, policy=Policy()):
    return Layers(spark.createDataFrame(forms, RAW_FORMS_SCHEMA), spark.createDataFrame(debts, RAW_DEBTS_SCHEMA), policy)


# Made-up form lines and debt objects for these tests, with one defect each.
FORMS = [
    ("f.csv", "P1", "2026-08-01", "Finanças", "R$ 5.000,00", "1.000,00"),
    ("f.csv", "P2", "01/08/2026", " saude ", "3000.00", "2000,00"),
    ("f.csv", "  ", "2026-08-01", "Saúde", "3000", "100"),
    ("f.csv", "P4", "2026-02-30", "Saúde", "3000", "100"),
    ("f.csv", "P5", "2026/08/01", "Saúde", "", "100"),
    ("f.csv", "P6", "2026/08/01", "Saúde", "3000", "-1"),
]
DEBTS = [
    ("d.json", "D1", "P1", " Banco A ", "banco", "10.000,00", "500,00", "12"),
    ("d.json", "D2", "P1", "Loja", "CARTÃO", "2000.00", "100.00", "n/d"),
    ("d.json", "D3", "P2", "Loja", "varejo", "1000", "50", "12"),
    ("d.json", "D3", "P2", "Loja", "varejo", "1000", "50", "12"),
    ("d.json", "D4", "P2", "Loja", "outro", "1000", "50", "12"),
    ("d.json", "", "P2", "Loja", "banco", "1000", "50", "12"),
    ("d.json", "D6", None, "Loja", "banco", "1000", "50", "12"),
    ("d.json", "D7", "P2", "Loja", "banco", "-5", "50", "12"),
    ("d.json", "D8", "P2", "Loja", "banco", "5", "n/d", "12"),
    ("d.json", "D9", "PX", "Loja", "banco", "5", "1", "12"),
]


def test_form_quarantine_reasons_in_order(spark):
    lay = _layers(spark, FORMS, DEBTS)
    reasons = {(r["person_id"], r["reason"]) for r in lay.form_quarantine.collect()}
    assert reasons == {
        (None, "servidor_id_ausente"),
        ("P4", "mes_referencia_invalido"),
        ("P5", "renda_invalida"),
        ("P6", "despesa_basica_invalida"),
    }
    assert lay.staged_forms.count() == len(FORMS)
    assert lay.staged_forms.filter(F.col("is_valid").isNull()).count() == 0


def test_repeated_ids_have_no_survivor(spark):
    lay = _layers(spark, FORMS, DEBTS)
    q = {(r["debt_id"], r["reason"], r["is_valid"]) for r in lay.debt_quarantine.collect()}
    assert ("D3", "divida_id_duplicado", True) in q
    assert (None, "divida_id_ausente", False) in q
    assert ("D6", "servidor_id_ausente", False) in q
    assert ("D4", "tipo_credor_invalido", False) in q
    assert ("D7", "saldo_invalido", False) in q
    assert ("D8", "parcela_invalida", False) in q
    admitted = sorted(r["debt_id"] for r in lay.admitted_debts.collect())
    assert admitted == ["D1", "D2", "D9"]
    assert lay.debt_quarantine.count() + lay.admitted_debts.count() == len(DEBTS)


def test_valid_twin_of_an_invalid_row_is_quarantined(spark):
    debts = [
        ("d.json", "D1", "P1", "A", "banco", "100", "1", "1"),
        ("d.json", "D1", "P1", "A", "outro", "100", "1", "1"),
    ]
    lay = _layers(spark, FORMS, debts)
    assert lay.admitted_debts.count() == 0
    assert {r["reason"] for r in lay.debt_quarantine.collect()} == {"divida_id_duplicado"}


def test_orphans_reach_neither_facts_nor_quarantine(spark):
    lay = _layers(spark, FORMS, DEBTS)
    assert [r["debt_id"] for r in lay.orphan_debts.collect()] == ["D9"]
    assert lay.debt_facts.filter(F.col("debt_id") == "D9").count() == 0


def test_person_month_and_allocation(spark):
    lay = _layers(spark, FORMS, DEBTS)
    pm = {r["person_id"]: r for r in lay.person_month.collect()}
    p1 = pm["P1"]
    assert p1["total_debt"] == Decimal("12000.00")
    assert p1["capacity"] == Decimal("3800.00")
    assert p1["band"] == "0-20%"
    props = {r["debt_id"]: r["allocated_instalment"] for r in lay.debt_proposals.collect()}
    assert abs(props["D1"] + props["D2"] - 3800.0) < 1e-9
    assert abs(props["D1"] - 3800.0 * 10000 / 12000) < 1e-9


def test_unique_debts_are_not_grouped_whole(spark):
    rows = [("f.json", None), ("f.json", None), (None, "f.json"), ("g.json", "D1"), ("g.json", "D1"), ("g.json", "D1"), ("g.json", "D2")]
    found = repeated_debt_objects(spark.createDataFrame(rows, "source_file string, debt_id string"))
    assert {tuple(r) for r in found.collect()} == {("f.json", None, 2), ("g.json", "D1", 3)}
    assert "LeftSemi" in found._jdf.queryExecution().toString()
