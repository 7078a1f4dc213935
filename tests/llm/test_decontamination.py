"""Benchmark items in documents, word for word and with other values; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from debtlens.llm import decontamination as D
from tests.llm.odd_rows import documents, empty_documents, odd_documents

ITEM = "Every morning the baker Anna fills 12 baskets with bread, and then Anna carries 3 of them over 5 km to the market."
OTHER = "Every morning the baker Tomas fills 40 baskets with bread, and then Tomas carries 7 of them over 9 miles to the market."
MIXED = "Every morning the baker Tomas fills 40 baskets with bread, and then Maria carries 7 of them over 9 miles to the market."


def items(spark, texts):
    return spark.createDataFrame(list(texts.items()), "item_id long, text string")


def test_leaks_with_changed_values(spark):
    before, after = "Some words come first. ", " And other words follow here."
    texts = {1: before + ITEM + after, 2: before + OTHER + after, 3: before + MIXED + after, 4: before + after, 5: ITEM.upper()}
    found = {r.doc_id: r for r in D.leaked_items(documents(spark, texts, hash=1, item_id=2), items(spark, {7: ITEM})).collect()}
    assert set(found) == {1, 2}
    assert (found[1].item_id, found[1].n_changed) == (7, 0)
    assert found[2].n_changed >= 4
    kept = D.without_leaks(documents(spark, texts), items(spark, {7: ITEM}))
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5}


def test_every_run_of_thirteen_words_is_found(spark):
    words = [f"term{chr(97 + i)}" for i in range(26)]
    texts = {i: " ".join(["filler"] * i + words[5:18] + ["other"] * 9) for i in range(6)}
    found = D.leaked_items(documents(spark, texts), items(spark, {1: " ".join(words)})).collect()
    assert {r.doc_id for r in found} == set(texts)


def test_short_items_and_items_full_of_numbers(spark):
    """Word-for-word copies are found whatever their length, also inside a sentence."""
    short = {n: " ".join(f"Word{chr(97 + i)}{n}x" for i in range(n)) for n in (1, 2, 5, 7, 8, 9, 11, 12)}
    dense = {50: "Add 12 to 7, then 15 to 22, then 3 to 81, and 9 to 4."}
    texts = {n: f"he said {t} and went on" for n, t in (short | dense).items()}
    texts |= {100: "he said Add 13 to 8, then 16 to 23, then 4 to 82, and 10 to 5. and went on"}
    found = D.leaked_items(documents(spark, texts), items(spark, short | dense)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(n, n) for n in short | dense}
    kept = D.leaked_items(documents(spark, texts), items(spark, short), least_words=8).collect()
    assert {r.doc_id for r in kept} == {8, 9, 11, 12}


def plain_leaks(doc, item):
    """Whether enough windows of two lists of marked words line up with values that match one to one."""

    def kind(word):
        return word[0] if word[0] in D.NUMBER + D.NAME else D.UNIT if word in D.UNITS else word

    windows = len(item) - D.WINDOW + 1
    for shift in range(-len(item), len(doc)):
        pairs, hits = set(), 0
        for at in range(windows):
            own, other = doc[max(at + shift, 0) : at + shift + D.WINDOW], item[at : at + D.WINDOW]
            kinds = [kind(w) for w in other]
            slots = sum(k in (D.NUMBER, D.NAME, D.UNIT) for k in kinds)
            if at + shift >= 0 and (own == other if slots > D.MOST_PLACEHOLDERS else [kind(w) for w in own] == kinds):
                hits += 1
                pairs |= {(a, b) for a, b, k in zip(own, other, kinds, strict=True) if k in (D.NUMBER, D.NAME, D.UNIT)}
        if hits >= min(windows, D.LEAST_WINDOWS) and len({a for a, _ in pairs}) == len(pairs) == len({b for _, b in pairs}):
            return True
    return False


def test_equals_a_comparison_of_every_window(spark):
    rng = random.Random(5)

    def text(n):
        return " ".join(rng.choice(["of", "and", "goes", "Anna", "Tom", "3", "17", "km", "hours", "bread", "sells"]) for _ in range(n))

    benchmark = {i: text(rng.randint(8, 20)) for i in range(12)}
    texts = {}
    for i in range(60):
        words = benchmark[rng.randrange(12)].split()
        swap = {"Anna": rng.choice(["Anna", "Maria"]), "3": rng.choice(["3", "5"]), "km": rng.choice(["km", "miles"])}
        words = [swap.get(w, w) if rng.random() < 0.95 else "other" for w in words][rng.randrange(3) :]
        texts[i] = " ".join([text(rng.randrange(6)), *words, text(6)])
    marked = [
        {r[0]: r[1] for r in t.select(t.columns[0], D.marked_words(F.col("text"))).collect()}
        for t in (documents(spark, texts), items(spark, benchmark))
    ]
    expected = {(d, i) for d, doc in marked[0].items() for i, item in marked[1].items() if plain_leaks(doc, item)}
    found = D.leaked_items(documents(spark, texts), items(spark, benchmark)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and 10 < len(expected)


def test_shuffled_join_gives_the_same(spark, monkeypatch):
    table, benchmark = documents(spark, {1: ITEM, 2: OTHER, 3: "none"}), items(spark, {7: ITEM, 8: None, 9: ""})
    expected = sorted(D.leaked_items(table, benchmark).collect())
    monkeypatch.setattr(D, "BROADCAST_WINDOWS", 1)
    assert sorted(D.leaked_items(table, benchmark).collect()) == expected and len(expected) == 2


def test_odd_rows(spark):
    benchmark = items(spark, {1: ITEM, 2: None, 3: "", None: ITEM})
    assert D.leaked_items(odd_documents(spark), benchmark).count() == 0
    assert D.leaked_items(empty_documents(spark), benchmark).count() == 0
    assert D.leaked_items(documents(spark, {1: ITEM}), items(spark, {1: ""}).limit(0)).count() == 0
    assert D.without_leaks(odd_documents(spark), benchmark).count() == 9
