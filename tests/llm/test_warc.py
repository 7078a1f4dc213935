"""Web archives: an exact round trip through files, plain and compressed."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from pathlib import Path

from debtlens.llm import warc as W

PAGES = [(1, "http://a/1", "same"), (2, "http://b/2", "same"), (3, None, "é" * 70_000), (4, "http://a/4", None), (5, "http://a/5", "")]


def pages(spark, rows=PAGES):
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    return table.selectExpr("*", "'x' as digest", "'x' as payload", "'x' as newest")


def test_round_trip(spark, scratch):
    W.write_pages(pages(spark), scratch)
    rows = {r.record_id: r for r in W.read_archives(spark, scratch).collect()}
    assert len(rows) == 5
    for page_id, url, html in PAGES:
        row, payload = rows[f"<urn:page:{page_id}>"], (html or "").encode()
        assert (row.target_uri, row.payload_bytes) == (url, len(payload))
        assert row.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert bytes(row.payload) == (b"" if page_id in (1, 4) else payload)
    assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {
        "<urn:page:1>": "<urn:page:2>",
        "<urn:page:4>": "<urn:page:5>",
    }


def test_small_payloads_can_be_exempt(spark, scratch):
    W.write_pages(pages(spark), scratch, least_bytes=5)
    assert {r.record_type for r in W.read_archives(spark, scratch).collect()} == {"response"}


def test_filters_are_decided_on_headers(spark, scratch, capsys):
    W.write_pages(pages(spark), scratch)
    found = W.read_archives(spark, scratch, "record_id string, record_type string, target_uri string")
    found = found.filter("record_type = 'response' and target_uri like 'http://a/%'")
    assert [r.record_id for r in found.collect()] == ["<urn:page:5>"]
    found.explain()
    assert "= response" not in capsys.readouterr().out


def test_plain_and_foreign_archives(spark, scratch):
    """Uncompressed records and ordinary gzip members, without the field that tells their length, are read too."""
    row = dict.fromkeys(W.HEADERS) | {"record_type": "response", "payload": b"text\r\n\r\nmore", "payload_bytes": None}
    plain = b"".join(gzip.decompress(W.encoded_record(row | {"record_id": f"<urn:x:{i}>"}, "now")) for i in range(3))
    (Path(scratch) / "plain.warc").write_bytes(plain)
    size = len(plain) // 3
    members = b"".join(gzip.compress(plain[at : at + size]) for at in (0, size, 2 * size))
    (Path(scratch) / "members.warc.gz").write_bytes(members)
    rows = W.read_archives(spark, scratch).collect()
    assert sorted(r.record_id for r in rows) == sorted(f"<urn:x:{i}>" for i in (0, 0, 1, 1, 2, 2))
    assert {bytes(r.payload) for r in rows} == {b"text\r\n\r\nmore"}


def test_unwanted_payloads_are_not_read():
    """The payload is random enough to stay large; only the start of its record may be touched."""
    payload = b"".join(hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(20_000))
    row = dict.fromkeys(W.HEADERS) | {"record_type": "response", "payload": payload, "payload_bytes": None}

    class Counted(io.BytesIO):
        taken = 0

        def read(self, *size):
            data = super().read(*size)
            self.taken += len(data)
            return data

    file = Counted(W.encoded_record(row, "now") * 3)
    assert len(list(W.read_records(file, lambda h: True, False))) == 3
    assert file.taken < 60_000


def test_odd_rows(spark, scratch):
    odd = [(None, None, None), (7, "u", "x"), (7, "u", "x")]
    W.write_pages(pages(spark, odd), scratch)
    rows = sorted((r.record_id, r.record_type) for r in W.read_archives(spark, scratch).collect())
    assert rows == [("<urn:page:7>", "response"), ("<urn:page:7>", "response"), ("<urn:page:>", "response")]
    W.write_pages(pages(spark, []), scratch + "/none")
    assert W.read_archives(spark, scratch + "/none").count() == 0
