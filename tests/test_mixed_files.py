"""Source files of different layouts read together; all values are made up for the tests."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from debtlens.sources.files import scan_mixed_debt_files, scan_mixed_form_files


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_forms_in_any_column_order_with_short_lines(spark, scratch):
    one, other, none = (Path(scratch, n) for n in ("a.csv", "b.csv", "c.csv"))
    one.write_text(
        "person_id,period,department,net_income,basic_expense\n"
        'p1,2026-08-01,"Fin, ""x""\nline",1,2\n'
        'p2,,""\n'
        'p3\n'
        'p4,"a,b","c"",d",\n'
        ",,,,\n"
    )
    other.write_text("basic_expense,person_id,net_income,period,department\n2,p5,1,2026-08-01,Saúde\n,p6\n 3 ,p7,,\n")
    none.write_text("period,person_id,department,net_income,basic_expense\n")
    found = scan_mixed_form_files(spark, [str(p) for p in (one, other, none)])
    assert _rows(found) == sorted(
        [
            ("a.csv", "p1", "2026-08-01", 'Fin, "x"\nline', "1", "2"),
            ("a.csv", "p2", "", "", None, None),
            ("a.csv", "p3", None, None, None, None),
            ("a.csv", "p4", "a,b", 'c",d', "", None),
            ("a.csv", "", "", "", "", ""),
            ("b.csv", "p5", "2026-08-01", "Saúde", "1", "2"),
            ("b.csv", "p6", None, None, None, ""),
            ("b.csv", "p7", "", None, "", " 3 "),
        ],
        key=repr,
    )


def test_a_strange_header_is_refused(spark, scratch):
    Path(scratch, "a.csv").write_text("person,period\np1,x\n")
    with pytest.raises(ValueError, match="header"):
        scan_mixed_form_files(spark, [f"{scratch}/a.csv"])


OBJECTS = [{"debt_id": f"d{i}", "person_id": "p\n{[", "creditor": "", "balance": None if i % 2 else "1,0"} for i in range(400)]
EXPECTED = [(o["debt_id"], o["person_id"], "", None, o["balance"], None, None) for o in OBJECTS]


def _write(folder, text_by_name):
    for name, text in text_by_name.items():
        Path(folder, name).write_text(text)
    return [f"{folder}/{name}" for name in text_by_name]


def test_arrays_and_lines_are_told_apart(spark, scratch):
    lines = "\n".join(json.dumps({k: v for k, v in o.items() if v is not None}) for o in OBJECTS)
    files = {"array": json.dumps(OBJECTS), "spread": " \n[\n" + json.dumps(OBJECTS)[1:], "lines": lines, "closed": lines + "\n"}
    paths = _write(scratch, files | {"none": "[]\n", "empty": ""})
    found = scan_mixed_debt_files(spark, paths)
    assert _rows(found) == sorted([(name, *row) for name in files for row in EXPECTED], key=repr)
    assert scan_mixed_debt_files(spark, paths[-1:]).count() == 0


def test_one_large_file_of_lines_is_read_by_several_tasks(spark, scratch):
    paths = _write(scratch, {"lines": "\n".join(map(json.dumps, OBJECTS))})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        found = scan_mixed_debt_files(spark, paths)
        assert found.rdd.getNumPartitions() > 3 and found.count() == len(OBJECTS)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("text", ['{"debt_id": "d"}\n{"debt_id": \n', '[{"debt_id": "d"}, {"debt_id": ', "neither\n"])
def test_malformed_files_fail(spark, scratch, text):
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|parse|FAILED_READ_FILE"):
        scan_mixed_debt_files(spark, _write(scratch, {"bad": text})).collect()
