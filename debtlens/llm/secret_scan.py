"""Secrets in texts: pattern matches, plus encoded keys and tokens confirmed by their structure.

Three plain patterns report assignments, access keys and long hex strings. Key
material and signed tokens are harder: much text looks like base64 or hex. Such
candidates are decoded and parsed, and only reported when the bytes really are
a private key (nested ASN.1 lengths that fill each other exactly, or the length
fields of an OpenSSH key) or a token whose header names its signature method.
"""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from debtlens.llm.texts import measure_texts, rewrite_texts

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Where base64 of bytes begins that start as an ASN.1 sequence or an OpenSSH key do.
KEY = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P]|b3BlbnNzaC)(?=[A-Za-z0-9+/]{20})")
#: One line of folded base64, and the padding at its end.
KEY_LINE = re.compile(r"(?:\r?\n)?([A-Za-z0-9+/]+)")
PADDING = re.compile(r"={0,2}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "key", "signed")
OPENSSH = b"openssh-key-v1\0"
#: More fields than any private key has side by side.
MOST_FIELDS = 16
MASK = "[secret]"

#: Gives the bytes from a start to an end, fewer if there are no more.
Read = Callable[[int, int], bytes]


class Finding(NamedTuple):
    """A secret of one kind at code points start to end (exclusive); the secret value itself starts at ``value``."""

    start: int
    kind: int
    end: int
    value: int


def _fields(read: Read, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, start, end) of the ASN.1 fields between two places if they fill the space exactly and are few."""
    fields = []
    while at < end:
        head = read(at, min(at + 6, end))
        if len(head) < 2 or len(fields) == MOST_FIELDS:
            return None
        size, wide = head[1], 0
        if size & 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or len(head) < 2 + wide:
                return None
            size = int.from_bytes(head[2 : 2 + wide], "big")
        start = at + 2 + wide
        at = start + size
        if at > end:
            return None
        fields.append((head[0], start, at))
    return fields


def _openssh_size(read: Read, available: int) -> int | None:
    """How many bytes an OpenSSH key takes by its length fields; all there are if it is cut off."""

    def number(at: int) -> int:
        return int.from_bytes(read(at, at + 4), "big")

    at = len(OPENSSH)
    for _ in range(3):  # cipher, key derivation and its options, each after its length
        at += 4 + number(at)
    keys = number(at) if at + 4 <= available else 0
    if not 1 <= keys <= 16:
        return None
    at += 4
    for _ in range(keys + 1):  # the public keys and the private part
        if at < available:
            at += 4 + number(at)
    return min(at, available)


def private_key_size(read: Read, available: int) -> int | None:
    """How many bytes the private key at the start of some bytes takes, judged by its nested structure; None if there is none.

    An ASN.1 private key is one sequence that opens with a small version number,
    followed by the integers of the key, an octet string or the key's algorithm.
    Certificates and public keys have no such version and are no secrets. Only
    the lengths are read, not what they skip, so a long key costs no more than a short one.
    """
    if read(0, len(OPENSSH)) == OPENSSH:
        return _openssh_size(read, available)
    head = read(0, 6)
    wide = head[1] & 0x7F if len(head) == 6 and head[1] & 0x80 else 0
    if len(head) < 6 or head[0] != 0x30 or wide > 4:
        return None
    end = 2 + wide + (int.from_bytes(head[2 : 2 + wide], "big") if wide else head[1])
    inner = _fields(read, 2 + wide, end) if end <= available else None
    if not inner or len(inner) < 2 or inner[0][0] != 0x02 or read(*inner[0][1:])[:2] not in (b"\0", b"\1"):
        return None
    tag, start, stop = inner[1]
    if tag == 0x30:
        is_key = bool(_fields(read, start, stop)) and len(inner) > 2 and inner[2][0] == 0x04
    else:
        is_key = tag == 0x04 or tag == 0x02 and len(inner) >= 6 and all(t == 0x02 for t, _, _ in inner[:6])
    return end if is_key else None


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are an ASN.1 or OpenSSH private key and nothing else."""
    return private_key_size(lambda start, end: data[start:end], len(data)) == len(data)


def is_signed_token(candidate: str) -> bool:
    """Whether the first two parts decode to JSON objects and the header names a signature method."""
    try:
        header, claims = (json.loads(base64.urlsafe_b64decode(p + "=" * (-len(p) % 4))) for p in candidate.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


class FoldedLetters:
    """The base64 letters that follow a place in a text, across line ends, decoded only where they are read."""

    def __init__(self, text: str, start: int) -> None:
        self.places, self.counts, lines, self.end = [], [], [], start  # where lines start, and letters before them
        count = 0
        while line := KEY_LINE.match(text, self.end):
            self.places.append(line.start(1))
            self.counts.append(count)
            lines.append(line[1])
            count, self.end = count + len(line[1]), line.end()
        self.letters = "".join(lines)

    def number(self, place: int) -> int:
        """How many letters come before a place in the text."""
        line = bisect_right(self.places, place) - 1
        return self.counts[line] + place - self.places[line]

    def place_after(self, number: int) -> int:
        """The place in the text after so many letters."""
        line = bisect_left(self.counts, number) - 1
        return self.places[line] + number - self.counts[line]

    def reader(self, first: int) -> Read:
        """Reads the bytes that are encoded from letter number ``first`` on."""

        def read(start: int, end: int) -> bytes:
            joined = self.letters[first + start // 3 * 4 : first - (-end // 3 * 4)]
            joined = joined[: len(joined) - (len(joined) % 4 == 1)]  # a last letter that completes no byte
            return base64.b64decode(joined + "=" * (-len(joined) % 4))[start % 3 :][: end - start]

        return read


def encoded_keys(text: str) -> list[tuple[int, int]]:
    """Start and end of each private key in base64, also folded; letters that follow its last byte aren't part of it."""
    found, over, run = [], 0, None
    for m in KEY.finditer(text):
        start = m.start()
        if start < over:
            continue
        if run is None or start >= run.end:
            run = FoldedLetters(text, start)
        first = run.number(start)
        size = private_key_size(run.reader(first), (len(run.letters) - first) * 3 // 4)
        if size:
            over = PADDING.match(text, run.place_after(first + (4 * size + 2) // 3)).end()
            found.append((start, over))
    return found


def find_secrets(text: str) -> list[Finding]:
    """All secrets of a text by start and kind."""
    found = [Finding(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Finding(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    for m in HEX.finditer(text):
        found.append(Finding(m.start(), 2, m.end(), m.start()))
        if m[0].startswith("30") and len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            found.append(Finding(m.start(), 3, m.end(), m.start()))
    found += [Finding(start, 3, end, start) for start, end in encoded_keys(text)]
    found += [Finding(m.start(), 4, m.end(), m.start()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(found)


def mask_secrets(text: str) -> str:
    """The text with every secret value replaced by a mask; a text without secrets comes back as it is."""
    parts, at = [], 0
    for start, end in sorted((f.value, f.end) for f in find_secrets(text)):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def secret_spans(documents: DataFrame) -> DataFrame:
    """Per document: doc_id and ``findings``, an array of (kind, start, end) by start, then kind.

    Start and end count code points; the end is exclusive. A null or empty text
    has no findings. Repeated rows are each scanned; an empty table gives an
    empty result; columns other than doc_id and text are ignored.
    """

    def measure(text: str) -> tuple[list[dict]]:
        return ([{"kind": KINDS[f.kind], "start": f.start, "end": f.end} for f in find_secrets(text)],)

    return measure_texts(documents, "doc_id", "text", measure, "findings array<struct<kind:string,start:int,end:int>>")


def without_secrets(documents: DataFrame) -> DataFrame:
    """The documents with secret values masked in their texts; every row and column stays."""
    return rewrite_texts(documents, "text", mask_secrets)
