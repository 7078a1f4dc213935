"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents are first placed by best fit, longest first. A local search then
looks at the sequences that are not full: it moves a document, swaps one for
one, or swaps two for one, always from an emptier to a fuller sequence, so that
the sum of squared fills grows and the emptiest sequences dissolve.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from debtlens.llm.texts import Remembered, measure_texts
from debtlens.llm.token_counts import byte_letters
from debtlens.session import stored

#: Pieces that one task packs; only the last sequence of a task can be left with much room.
PIECES_PER_TASK = 16_384
#: How this vocabulary family splits lower-cased text; white space is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Characters below this are in normal form and have one lower case in any context.
PLAIN = "İ"


@lru_cache(maxsize=2)
def text_encoder(path: str) -> Callable[[str], bytes]:
    """A function that gives a text's token ids as little-endian 32-bit integers, without added special tokens.

    White space always separates tokens of this vocabulary, so each part between
    two spaces or line ends is encoded once and remembered. Most parts are plain
    words, which go to the merges as they are.
    """
    tokenizer = Tokenizer.from_file(path)
    merges, letters = tokenizer.model, byte_letters()
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    codes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
    plain_specials = any(s.isalpha() for s in specials)

    def merged(word: str) -> bytes:
        return b"".join([codes[t.id] for t in merges.tokenize(word)])

    words = Remembered(lambda word: merged(word.encode().decode("latin-1").translate(letters)), 500_000)

    def encode_part(part: str) -> bytes:
        if part.isascii() and part.isalpha() and not plain_specials:
            return merged(part.lower())
        if max(part, default="") < PLAIN and not any(s in part for s in specials):
            return b"".join(map(words.__getitem__, WORDS.findall(part.lower())))
        return np.array(tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()

    parts = Remembered(encode_part, 500_000)
    lower_specials = [s.lower() for s in specials]

    def encode(text: str) -> bytes:
        if text.isascii():  # then a word is looked up in lower case, unless that might turn it into a special string
            lower = text.lower()
            text = text if any(s in lower for s in lower_specials) else lower
        return b"".join(map(parts.__getitem__, text.replace("\n", " ").split(" ")))

    return encode


def token_pieces(documents: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``length`` tokens: doc_id, piece, start, length, ids (little-endian 32-bit integers).

    A document is the ids of its whole text, then ``end_id``; a null text is
    empty and so one piece of one token. Only longer documents are cut.
    """

    def measure(text: str) -> tuple[list[bytes]]:
        ids = text_encoder(tokenizer_path)(text) + end_id.to_bytes(4, "little")
        return ([ids[at : at + 4 * length] for at in range(0, len(ids), 4 * length)],)

    pieces = measure_texts(documents, "doc_id", "text", measure, "pieces array<binary>")
    pieces = pieces.select("doc_id", F.posexplode("pieces").alias("piece", "ids"))
    start, tokens = (F.col("piece") * length).cast("long"), (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "piece", start.alias("start"), tokens.alias("length"), "ids")


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, longest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        with_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def offers(sizes: list[int]) -> int:
    """Bit n is set if one or two of the sizes add up to n."""
    ones = twos = 0
    for size in sizes:
        twos |= ones << size
        ones |= 1 << size
    return ones | twos


def picked(items: list[int], sizes: list[int], total: int) -> list[int]:
    """One or two of the items whose sizes add up to ``total``."""
    seen: dict[int, int] = {}
    for i in items:
        if sizes[i] == total:
            return [i]
        if total - sizes[i] in seen:
            return [seen[total - sizes[i]], i]
        seen.setdefault(sizes[i], i)
    raise ValueError(f"no items of {total} together")


def improve(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Exchange items between bins with room until no bin can take more from an emptier one.

    All that the emptier bins could give is indexed by its size, so the exchange
    that fills a bin most is found among all of them.
    """
    fill = [sum(sizes[i] for i in b) for b in bins]
    improved = True
    while improved:
        improved = False
        order = [b for b in range(len(bins)) if 0 < fill[b] < capacity]
        givers: list[set[int]] = [set() for _ in range(capacity + 1)]
        offered, present = {}, 0

        def index(b: int, bits: int) -> int:
            """Replace what a bin offers; returns the sizes now on offer."""
            changed, now = offered.get(b, 0) ^ bits, present
            offered[b] = bits
            while changed:
                size = changed.bit_length() - 1
                changed ^= 1 << size
                givers[size] ^= {b}
                now = now | 1 << size if givers[size] else now & ~(1 << size)
            return now

        for b in order:
            present = index(b, offers([sizes[i] for i in bins[b]]))
        while order:
            order.sort(key=fill.__getitem__)
            taker = order.pop()
            present = index(taker, 0)
            while fill[taker] < capacity:
                best = (0, 0, None)
                for back, size in [(None, 0), *((i, sizes[i]) for i in bins[taker])]:
                    offer = (present & ((2 << capacity - fill[taker] + size) - 1)).bit_length() - 1
                    if offer - size > best[0]:
                        best = (offer - size, offer, back)
                gain, offer, back = best
                if not gain:
                    break
                giver = min(givers[offer], key=fill.__getitem__)
                items = picked(bins[giver], sizes, offer)
                returned = [] if back is None else [back]
                bins[giver] = [i for i in bins[giver] if i not in items] + returned
                bins[taker] = [i for i in bins[taker] if i != back] + items
                fill[taker], fill[giver] = fill[taker] + gain, fill[giver] - gain
                present = index(giver, offers([sizes[i] for i in bins[giver]]))
                improved = True
            order = [b for b in order if bins[b]]
    return [b for b in bins if b]


def packed(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in a sequence of at most ``length`` tokens.

    ``pieces`` has a column ``length`` of 1 to ``length`` tokens; other columns
    are carried along. Pieces are dealt evenly to tasks of bounded size by a
    hash of their row, so equal documents don't meet in one task by force.
    Repeated rows are packed once each; an empty table gives an empty result.
    """
    pieces = stored(pieces, "pieces")
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    dealt = pieces.withColumn("task", F.pmod(F.xxhash64(*pieces.columns), F.lit(tasks)))

    def pack(group: pa.Table) -> pa.Table:
        sizes = group.column("length").to_pylist()
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for number, items in enumerate(improve(best_fit(sizes, length), sizes, length)):
            own = [sizes[i] for i in items]
            sequence[items], offset[items] = number, np.cumsum([0, *own[:-1]])
        task = group.column("task")[0].as_py()
        group = group.drop_columns(["task"]).append_column("sequence_id", pa.array((task << 32) + sequence))
        return group.append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("task").applyInArrow(pack, f"{schema}, sequence_id long, offset long")


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id, n_tokens and ids, the ids of its pieces one after another."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed_pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
