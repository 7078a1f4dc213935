"""Near duplicates against brute force over all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np

from debtlens.llm import near_duplicates as N
from debtlens.llm.components import connected_components
from tests.llm.odd_rows import documents, empty_documents, odd_documents


def plain_set(text: str | None, width: int) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    width = min(width, len(words)) or 1
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1)) if words else frozenset()


def plain_components(texts: dict[int, str | None], percent: int, width: int) -> dict[int, int]:
    sets = {i: plain_set(t, width) for i, t in texts.items()}
    first = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and first[a] != first[b]:
            low, high = sorted((first[a], first[b]))
            first = {i: low if f == high else f for i, f in first.items()}
    return first


def edited(words: list[str], edits: int, rng: random.Random) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_ROWS", 20)  # so that a group takes several blocks
    rng = random.Random(4)
    texts: dict[int, str | None] = {}
    for size in (1, 2, 5, 90):
        base = [f"w{rng.randrange(500)}" for _ in range(120)]
        for _ in range(size):
            texts[len(texts) + 10] = edited(base, rng.randrange(8), rng)
    texts |= {1: None, 2: "", 3: "Two Words", 4: "two words", 5: "two", 6: "TWO", 7: " \t"}
    for percent, width in ((85, 3), (80, 5)):
        rows = {r.doc_id: r for r in N.near_duplicates(documents(spark, texts, kept=1, band=2), percent, width).collect()}
        assert {i: r.component_id for i, r in rows.items()} == plain_components(texts, percent, width)
        assert {i: r.n_shingles for i, r in rows.items()} == {i: len(plain_set(t, width)) for i, t in texts.items()}
        assert all(r.kept == (r.component_id == i) for i, r in rows.items())


def test_only_large_groups_are_copied_to_every_salt(spark):
    small = [(head, head + i) for head in range(0, 2000, 2) for i in range(2)]
    large = [(5000, 5000 + i) for i in range(N.BLOCK_ROWS + 1)]
    counts = N.block_counts(spark.createDataFrame(small + large, "head long, doc_id long")).collect()
    assert {(r.head, r.blocks) for r in counts} == {(5000, 2)}
    assert sorted(r.salt for r in counts) == list(range(N.SALTS))


def test_estimate_is_close_to_the_similarity():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    planes = np.array([N.signature(np.unique(values[a:b]))[1] for a, b in ((0, 2000), (200, 2200), (1000, 3000))], np.int64)
    estimates = N.estimated_similarity(planes)
    assert abs(estimates[0, 1] - 1800 / 2200) < 0.15 and abs(estimates[0, 2] - 1000 / 3000) < 0.2
    assert np.allclose(np.diag(estimates), 1)


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 300)] + [(5, 5), (9, 8), (8, 9)]
    rng = random.Random(1)
    rng.shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 100 for i in range(100, 141)} | {i: 7 for i in (7, *range(200, 300))} | {8: 8, 9: 8}
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_rows(spark):
    rows = N.near_duplicates(odd_documents(spark)).collect()
    assert len(rows) == 9
    assert {r.doc_id: r.component_id for r in rows} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}
    unnamed = documents(spark, {1: "a b c"}).selectExpr("cast(null as long) as doc_id", "text")
    row = N.near_duplicates(unnamed).first()
    assert (row.component_id, row.kept) == (None, True)
    assert N.near_duplicates(empty_documents(spark)).count() == 0
    table = documents(spark, {1: "a b c d e f", 2: "a b c d e f", 3: None}, dropped_id=5)
    left = N.without_near_duplicates(table)
    assert left.columns == table.columns and {r.doc_id for r in left.collect()} == {1, 3}
