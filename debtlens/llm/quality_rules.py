"""Quality rules kept as a ledger: judge once, decide as often as policies change.

Every text is measured once and every rule is evaluated once. The ledger stores
the measurements and one failure bit per rule. A policy is a named, versioned
choice of rules, so applying a new version, or asking what a single rule is
worth, reads the ledger's integers and never the texts again.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.llm.texts import measure_texts

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capital_words long, n_distinct_words long"
)
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

#: Rules in bit order: a text fails where the expression over its measurements is true. New rules go last.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines",
    "capitals": "2 * n_capital_words > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    # Long texts repeat more of their words, so from 5000 words on the bound grows with the square root.
    "few_distinct_words": "10 * n_distinct_words < n_words and n_distinct_words * n_distinct_words < 50 * n_words",
}
#: Rules that every policy contains.
BASE_RULES = ("few_words", "repeated_windows")
#: Policies by version.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": BASE_RULES,
    "v2": (*BASE_RULES, "symbols", "duplicate_lines", "capitals", "word_length", "few_distinct_words"),
}


def measure_quality(text: str) -> tuple[int, ...]:
    """The values of MEASURES for one text; words are runs of anything but ASCII white space."""
    data = text.encode()
    words = data.split()
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:  # words i to i + 2, less those that an earlier window has counted
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, SPACES))),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        sum(map(bytes.isupper, words)),
        len(set(words)),
    )


def rule_bits(rules: tuple[str, ...] | list[str]) -> int:
    """The bitmask of the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


def rule_ledger(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, the measurements and ``failed_rules``, one bit per rule.

    A null text has no words and no lines, as an empty one. Repeated rows are
    each judged; an empty table gives an empty ledger; other columns are ignored.
    """
    measured = measure_texts(documents, "doc_id", "text", measure_quality, MEASURES)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failed_rules", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str, failed_rules: str = "failed_rules") -> Column:
    """Whether a ledger row passes the named policy."""
    return F.col(failed_rules).bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame) -> DataFrame:
    """What each rule contributes to each policy.

    Per (policy, rule): ``rejected`` documents fail the rule, ``rejected_alone``
    fail no other rule of the policy, so that dropping the rule would keep them.
    Documents are first counted per bitmask, of which there are few.
    """
    counts = ledger.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("documents"))
    pairs = [(p, r, rule_bits(rules), rule_bits([r])) for p, rules in POLICIES.items() for r in rules]
    parts = F.explode(F.array(*(F.struct(*map(F.lit, pair)) for pair in pairs))).alias("part")
    part = counts.select("failed_rules", "documents", parts).select("failed_rules", "documents", "part.*")
    part = part.toDF("failed_rules", "documents", "policy", "rule", "policy_bits", "rule_bit")
    failed = F.col("failed_rules").bitwiseAND(F.col("policy_bits"))
    return part.groupBy("policy", "rule").agg(
        F.sum(F.when(failed.bitwiseAND(F.col("rule_bit")) != 0, F.col("documents")).otherwise(0)).alias("rejected"),
        F.sum(F.when(failed == F.col("rule_bit"), F.col("documents")).otherwise(0)).alias("rejected_alone"),
    )


def judged_documents(documents: DataFrame, policy: str = "v2") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``, the verdict of the policy."""
    base = F.col("failed_rules").bitwiseAND(F.lit(rule_bits(BASE_RULES))) != 0
    return rule_ledger(documents).withColumns({"base_failed": base, "kept": ~base & passes(policy)})
