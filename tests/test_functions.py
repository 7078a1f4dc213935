"""Column parsers and indicators on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from debtlens.functions import (
    allocate_proposal,
    clean_id,
    clean_label,
    commitment_band,
    commitment_pct,
    fold_category,
    fold_department,
    parse_int32,
    parse_money,
    parse_period,
    payment_capacity,
)

MONEY_CASES = [
    ("R$ 1.234,56", Decimal("1234.56")),
    ("R$1.234,56", Decimal("1234.56")),
    ("1.234,56", Decimal("1234.56")),
    ("1234,56", Decimal("1234.56")),
    ("1234.56", Decimal("1234.56")),
    ("R$ 1234.56", Decimal("1234.56")),
    ("-1.234,56", Decimal("-1234.56")),
    ("R$ -1.234,56", Decimal("-1234.56")),
    ("3800.50", Decimal("3800.50")),
    ("1.234", Decimal("1.23")),
    ("1,234.56", Decimal("1.23")),
    ("1.239", Decimal("1.23")),
    ("1,239", Decimal("1.23")),
    ("1234", Decimal("1234.00")),
    ("0,00", Decimal("0.00")),
    ("1.234.567", None),
    ("12,5,0", None),
    ("1,2,3", None),
    ("n/d", None),
    ("sem valor", None),
    ("sem renda", None),
    ("", None),
    ("   ", None),
    ("1.", None),
    (".5", None),
    ("-", None),
    ("99999999999999999999", None),
    (None, None),
]


def _values(spark, column, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(column(F.col("v"))).collect()]


def test_money(spark):
    got = _values(spark, parse_money, [v for v, _ in MONEY_CASES])
    assert got == [e for _, e in MONEY_CASES]


DATE_CASES = [
    ("2026-08-01", dt.date(2026, 8, 1)),
    ("01/08/2026", dt.date(2026, 8, 1)),
    ("2026/08/01", dt.date(2026, 8, 1)),
    ("2026-08-15", dt.date(2026, 8, 15)),
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2026-02-30", None),
    ("2026-02-29", None),
    ("2026-13-01", None),
    ("31/06/2026", None),
    ("2026-8-1", None),
    (" 2026-08-01", None),
    ("2026-08-01 ", None),
    ("08/2026", None),
    ("+12026-08-01", None),
    ("2026-08-01T00:00:00", None),
    ("1/8/2026", None),
    ("2026.08.01", None),
    ("", None),
    (None, None),
]


def test_periods(spark):
    got = _values(spark, parse_period, [v for v, _ in DATE_CASES])
    assert got == [e for _, e in DATE_CASES]


def test_ids_keep_case_and_inner_characters(spark):
    raw = ["  SV001-1 ", "sv001-1", "", "   ", "\tSV1", "SV1 ", None]
    assert _values(spark, clean_id, raw) == ["SV001-1", "sv001-1", None, None, "\tSV1", "SV1 ", None]


def test_labels_trim_spaces_only(spark):
    raw = ["  Banco X  ", "   ", "", 'Loja "A", Centro\nSul', "\tBanco", None]
    assert _values(spark, clean_label, raw) == ["Banco X", "", "", 'Loja "A", Centro\nSul', "\tBanco", None]


def test_department_folding(spark):
    raw = ["Finanças", " financas ", "FINANÇAS", "Saúde\t", "Educação", "Saúde", "", "   ", None]
    expected = ["FINANCAS", "FINANCAS", "FINANCAS", "SAUDE\t", "EDUCACAO", "SAÚDE", "", "", None]
    assert _values(spark, fold_department, raw) == expected


def test_category_folding(spark):
    raw = [" VAREJO ", "CARTÃO", "cartão", "Cartao", "serviço_publico", "banco\t", "", None]
    expected = ["varejo", "cartao", "cartao", "cartao", "serviço_publico", "banco\t", "", None]
    assert _values(spark, fold_category, raw) == expected


def test_int32(spark):
    raw = ["12", "-1", "12.0", "2147483647", "2147483648", "-2147483648", "n/d", "doze", "", "+12", None]
    expected = [12, -1, None, 2147483647, None, -2147483648, None, None, None, None, None]
    assert _values(spark, parse_int32, raw) == expected


def test_capacity_protects_the_floor(spark):
    df = spark.createDataFrame(
        [(Decimal("3000"), Decimal("900")), (Decimal("3000"), Decimal("1500")), (Decimal("1000"), Decimal("900"))],
        "income decimal(18,2), expense decimal(18,2)",
    )
    got = [r[0] for r in df.select(payment_capacity(F.col("income"), F.col("expense"))).collect()]
    assert got == [Decimal("1800.00"), Decimal("1500.00"), Decimal("0.00")]


def test_band_edges_follow_double_comparison(spark):
    rows = [
        (Decimal("200"), Decimal("1000")),
        (Decimal("400"), Decimal("1000")),
        (Decimal("600"), Decimal("1000")),
        (Decimal("600.01"), Decimal("1000")),
        (Decimal("256.04"), Decimal("1280.20")),
        (Decimal("10"), Decimal("0")),
    ]
    df = spark.createDataFrame(rows, "inst decimal(28,2), income decimal(18,2)")
    pct = commitment_pct(F.col("inst"), F.col("income"))
    got = [r[0] for r in df.select(commitment_band(pct)).collect()]
    # Exactly 20% on 1280.20 is just above 20 in doubles; unknown (zero income) is the top band.
    assert got == ["0-20%", "20-40%", "40-60%", "acima de 60%", "20-40%", "acima de 60%"]


@pytest.mark.parametrize(
    "capacity,expected", [(Decimal("1800"), [1350.0, 450.0]), (Decimal("5000"), [3000.0, 1000.0])]
)
def test_allocation_is_proportional_and_capped(spark, capacity, expected):
    df = spark.createDataFrame(
        [(capacity, Decimal("4000"), Decimal("3000")), (capacity, Decimal("4000"), Decimal("1000"))],
        "cap decimal(19,2), total decimal(28,2), balance decimal(18,2)",
    )
    got = [r[0] for r in df.select(allocate_proposal(F.col("cap"), F.col("total"), F.col("balance"))).collect()]
    assert got == pytest.approx(expected)


def test_a_final_line_break_is_not_ignored(spark):
    assert _values(spark, parse_money, ["1234\n", "1234"])[0] is None
    assert _values(spark, parse_int32, ["12\n"]) == [None]
    assert _values(spark, parse_period, ["2026-08-01\n"]) == [None]
