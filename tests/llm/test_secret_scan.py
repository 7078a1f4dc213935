"""Secret scanning; all credentials are made up for the tests."""

from __future__ import annotations

import base64
import json
import time

from debtlens.llm import secret_scan as S
from tests.llm.odd_rows import documents, empty_documents, odd_documents


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    length = bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2, "big")
    return bytes([tag]) + length + content


def made_up_key(parts: int = 9) -> bytes:
    """An invented private key: a version and integers, nested as real ones are."""
    return der(0x30, der(2, b"\0") + b"".join(der(2, bytes(range(1, 40 + i))) for i in range(parts)))


def made_up_token(header: dict) -> str:
    parts = [base64.urlsafe_b64encode(json.dumps(p).encode()).decode().rstrip("=") for p in (header, {"sub": "nobody"})]
    return ".".join([*parts, "c2lnbmF0dXJl"])


def kinds(text: str) -> list[str]:
    return [S.KINDS[f.kind] for f in S.find_secrets(text)]


def test_plain_patterns():
    assert kinds('password: "abcdef"') == ["assign"]
    assert kinds("password: abcde") == []
    assert kinds("API_KEY=abcdef and toKen=abcdef") == ["assign"]  # a Kelvin sign is no k
    assert kinds("AKIA" + "A1" * 8) == ["access"] and kinds("AKIA" + "A" * 15) == []
    assert kinds("x" + "0a" * 12) == ["hex"] and kinds("0a" * 11) == []
    found = S.find_secrets("é token = " + "ab12" * 10)
    assert [(S.KINDS[f.kind], f.start, f.end) for f in found] == [("assign", 2, 50), ("hex", 10, 50)]


def test_keys_are_confirmed_by_their_structure():
    key = made_up_key()
    folded = base64.encodebytes(key).decode()
    assert kinds(f"-----BEGIN-----\n{folded}-----END-----") == ["key"]
    assert kinds("key " + key.hex()) == ["hex", "key"]
    assert not S.is_private_key(key[:-1]) and not S.is_private_key(key + b"\0")
    public = der(0x30, der(2, bytes(range(1, 60))) + der(2, b"\1\0\1"))
    assert kinds(base64.b64encode(public).decode()) == []
    size = (4).to_bytes(4, "big")
    assert S.is_private_key(S.OPENSSH + (size + b"none") * 3 + (1).to_bytes(4, "big") + b"rest")


def test_keys_end_where_their_bytes_do():
    for size in range(3):  # with every length of padding, which is left out
        key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes(range(1, 40))) for _ in range(8)) + der(2, b"\1" * (9 + size)))
        plain = base64.b64encode(key).decode().rstrip("=")
        text = f"PRIVATE_KEY={plain}\nDB_HOST=nowhere\n{plain[:64]}\r\n{plain[64:]}\n{plain}\nMore"
        places = [(f.start, f.end) for f in S.find_secrets(text) if S.KINDS[f.kind] == "key"]
        assert [text[a:b].replace("\r\n", "") for a, b in places] == [plain] * 3
        assert S.mask_secrets(text) == "PRIVATE_KEY=[secret]\nDB_HOST=nowhere\n[secret]\n[secret]\nMore"
    part = (4).to_bytes(4, "big") + b"none"
    openssh = base64.b64encode(S.OPENSSH + part * 3 + (1).to_bytes(4, "big") + part * 2).decode().rstrip("=")
    assert S.mask_secrets(f"{openssh}\nDB_HOST=nowhere") == "[secret]\nDB_HOST=nowhere"


def test_long_texts_take_time_in_proportion():
    """Lines that each open like a long key, a key folded after any letter, and one among many such lines."""
    opening = base64.b64encode(b"\x30\x83\x0f\x00\x00\x02\x01\x00\x02\x82" + bytes(11)).decode()

    def seconds(lines: int) -> float:
        start = time.process_time()
        assert S.find_secrets((opening + "\n") * lines) == []
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 40 * max(seconds(4_000), 0.01)
    key = base64.b64encode(made_up_key()).decode().rstrip("=")
    for width in (24, 25, 61, 64):
        folded = "\n".join(key[i : i + width] for i in range(0, len(key), width))
        text = f"{(opening + chr(10)) * 50}{folded}"
        assert [(f.start, f.end) for f in S.find_secrets(text)] == [(50 * (len(opening) + 1), len(text))]


def test_signed_tokens_need_a_method():
    assert kinds(made_up_token({"alg": "HS256"})) == ["signed"]
    assert kinds(made_up_token({"typ": "none"})) == []
    assert kinds("eyJhbGciOi.notjson.x") == []


def test_masking_leaves_other_text_alone():
    assert S.mask_secrets("no secret here") == "no secret here"
    assert S.mask_secrets("password=abcdefgh, then " + "0a" * 12) == "password=[secret], then [secret]"


def test_odd_rows(spark):
    found = S.secret_spans(odd_documents(spark)).collect()
    assert len(found) == 9 and all(r.findings == [] for r in found)
    assert S.secret_spans(empty_documents(spark)).count() == 0
    table = documents(spark, {1: None, 2: "token: 123456", 3: "fine"}, kept=1)
    masked = S.without_secrets(table)
    assert masked.columns == table.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {1: None, 2: "token: [secret]", 3: "fine"}
