"""The rule ledger against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

from debtlens.llm import quality_rules as Q
from tests.llm.odd_rows import documents, empty_documents, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    again = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(repeated)


def test_measures_equal_brute_force():
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choice(["a", "b", " ", " ", "\n", "\x0b", " ", "é", "#", "a b c"]) for _ in range(rng.randint(0, 40)))
        assert Q.measure_quality(text)[:5] == plain_measures(text), repr(text)


def test_verdicts_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(60))
    texts = {1: good, 2: "short text", 3: "again and again " * 30, 4: good.replace("word", "#word"), 5: None}
    judged = {r.doc_id: r for r in Q.judged_documents(documents(spark, texts)).collect()}
    assert [judged[i].base_failed for i in range(1, 6)] == [False, True, True, False, True]
    assert [judged[i].kept for i in range(1, 6)] == [True, False, False, False, False]
    ledger = Q.rule_ledger(documents(spark, texts))
    worth = {(r.policy, r.rule): (r.rejected, r.rejected_alone) for r in Q.ablation(ledger).collect()}
    assert worth["v2", "symbols"] == (1, 1)
    assert worth["v1", "few_words"] == (2, 2)
    assert set(worth) == {(p, r) for p, rules in Q.POLICIES.items() for r in rules}


def test_odd_rows(spark):
    judged = Q.judged_documents(odd_documents(spark)).collect()
    assert len(judged) == 9
    assert {r.doc_id for r in judged if r.n_words == 0} == {1, 2, 3}
    assert {r.doc_id for r in judged if not r.base_failed} == {6}
    assert Q.judged_documents(empty_documents(spark)).count() == 0


def test_few_distinct_words_at_every_length(spark):
    rng = random.Random(5)
    texts = {n: " ".join(f"word{rng.randrange(100)}" for _ in range(n)) for n in (4999, 5000, 20_000)}
    texts[20_001] = " ".join(f"word{rng.randrange(1500)}" for _ in range(20_001))
    few = Q.rule_bits(["few_distinct_words"])
    found = {r.doc_id: bool(r.failed_rules & few) for r in Q.rule_ledger(documents(spark, texts)).collect()}
    assert found == {4999: True, 5000: True, 20_000: True, 20_001: False}
