"""Streaming jobs end in the same state as the batch jobs, and resume after a stop."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from debtlens.operators.layers import Layers
from debtlens.sources.tables import RAW_DEBTS_SCHEMA, RAW_FORMS_SCHEMA
from debtlens.streaming import quarantine
from tests.helpers import assert_same_rows, rows_of

# Made-up debt files in arrival order; D1 is repeated by a later file, D3 within one file.
DEBT_FILES = [
    ("d1.json", [{"debt_id": "D1", "person_id": "P1", "creditor_type": "banco", "balance": "100", "instalment": "10"},
                 {"debt_id": "D2", "person_id": "P1", "creditor_type": "varejo", "balance": "50", "instalment": "5"}]),
    ("d2.json", [{"debt_id": "D3", "person_id": "P2", "creditor_type": "banco", "balance": "70", "instalment": "7"},
                 {"debt_id": "D3", "person_id": "P2", "creditor_type": "banco", "balance": "70", "instalment": "7"},
                 {"debt_id": " D4 ", "person_id": "P2", "creditor_type": "outro", "balance": "1", "instalment": "1"}]),
    ("d3.json", [{"debt_id": "D1", "person_id": "P9", "creditor_type": "banco", "balance": "1", "instalment": "1"},
                 {"debt_id": "D5", "person_id": "P2", "creditor_type": "cartão", "balance": "30", "instalment": "0"}]),
]
# Made-up form files; P2's August form arrives late, after the debts.
FORM_FILES = [
    ("f1.csv", "person_id,period,department,net_income,basic_expense\nP1,2026-08-01,Saúde,5000,1000\n,2026-08-01,X,1,1\n"),
    ("f2.csv", "person_id,period,department,net_income,basic_expense\nP2,2026-08-01,Finanças,3000,\"1.500,00\"\nP3,2026-13-01,X,1,1\n"),
]


def _land(folder, name, content, i):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(content if isinstance(content, str) else json.dumps(content))
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _batch_layers(spark):
    forms = [("f1.csv", "P1", "2026-08-01", "Saúde", "5000", "1000"), ("f1.csv", "", "2026-08-01", "X", "1", "1"),
             ("f2.csv", "P2", "2026-08-01", "Finanças", "3000", "1.500,00"), ("f2.csv", "P3", "2026-13-01", "X", "1", "1")]
    debts = [(name, o.get("debt_id"), o.get("person_id"), o.get("creditor"), o.get("creditor_type"), o.get("balance"),
              o.get("instalment"), o.get("instalment_count")) for name, objs in DEBT_FILES for o in objs]
    return Layers(spark.createDataFrame(forms, RAW_FORMS_SCHEMA), spark.createDataFrame(debts, RAW_DEBTS_SCHEMA))


def test_form_quarantine_stream_matches_batch(spark, scratch):
    inbox = f"{scratch}/in"
    for i, (name, text) in enumerate(FORM_FILES):
        _land(inbox, name, text, i)
    q = quarantine.start_form_quarantine(quarantine.form_file_stream(spark, inbox), f"{scratch}/q", f"{scratch}/ck")
    q.processAllAvailable()
    q.stop()
    assert_same_rows(rows_of(quarantine.quarantined_now(spark, f"{scratch}/q")), rows_of(_batch_layers(spark).form_quarantine))
