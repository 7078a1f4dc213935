"""Exact token counts without tokenising most of a text.

Byte-level BPE first splits a text into short pieces and then merges each piece
on its own. Most pieces of ordinary text are vocabulary entries that always
come out as one token. Which entries do is proved once, by encoding each entry
alone; their occurrences are then simply counted, and only the other pieces go
through the merges.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from unicodedata import ucd_3_2_0

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from debtlens.llm.texts import Remembered, measure_texts

#: The split pattern of this vocabulary family.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Stands for "these characters depend on what surrounds them"; above any real count.
UNSURE = 1 << 60


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that are one piece and encode alone as exactly one token."""
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    proved = (s for i, s, e in zip(ids, strings, encoded, strict=True) if e.ids == [i])
    return frozenset(s for s in proved if PIECES.fullmatch(s) and not _has_new_characters(s))


def _has_new_characters(text: str) -> bool:
    """Whether Unicode releases may disagree on the class (letter, number, other) of a character."""
    return not text.isascii() and any(ucd_3_2_0.category(c) == "Cn" for c in text)


@lru_cache(maxsize=2)
def token_counter(path: str) -> Callable[[str], int]:
    """A function that counts the tokens of a text as the tokenizer file at ``path`` gives them."""
    tokenizer = Tokenizer.from_file(path)
    whole = whole_tokens(tokenizer)
    special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    split_special = regex.compile("|".join(map(regex.escape, special))).split if special else lambda text: [text]

    def encoded(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    merges, letters = tokenizer.model, byte_letters()

    def merge(piece: str) -> int:
        if _has_new_characters(piece):
            return UNSURE
        return len(merges.tokenize(piece.encode().decode("latin-1").translate(letters)))

    merged = Remembered(merge)

    def count_pieces(text: str) -> int:
        pieces = PIECES.findall(text)
        rest = [p for p in pieces if p not in whole]
        return len(pieces) - len(rest) + sum(map(merged.__getitem__, rest))

    def count_word(word: str) -> int:
        """Tokens of a space and the word after it; a space after white space may join either side."""
        return UNSURE if not word or word[-1].isspace() else count_pieces(" " + word)

    words = Remembered(count_word, 1_000_000)

    def count_part(text: str) -> int:
        first, *others = text.split(" ")
        total = count_pieces(first) + sum(map(words.__getitem__, others))
        if total >= UNSURE or first[-1:].isspace():
            total = count_pieces(text)
        return total if total < UNSURE else encoded(text)

    def count(text: str) -> int:
        parts = split_special(text)
        return len(parts) - 1 + sum(map(count_part, parts))  # each special string between two parts is one token

    return count


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > limit).

    A null text counts as empty (0 bytes, 0 tokens, within the limit). Texts are
    counted whole. Special strings inside a text count as their one special
    token. Repeated rows are each counted; an empty table gives an empty result;
    columns other than doc_id and text are ignored. The tokenizer file must be
    readable under the same path on every executor.
    """

    def measure(text: str) -> tuple[int, int]:
        return len(text.encode()), token_counter(tokenizer_path)(text)

    counts = measure_texts(documents, "doc_id", "text", measure, "n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
