"""The corpus jobs over a folder of Parquet tables; each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtlens.llm import decontamination
from debtlens.llm import near_duplicates as near
from debtlens.llm import main_text, packing, quality_model, quality_rules, secret_scan, token_alignment, warc
from debtlens.llm import shared_passages as passages
from debtlens.llm import token_counts as counts
from debtlens.llm import toxicity as toxic
from debtlens.session import workspace
from debtlens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near.near_duplicates(read_table(spark, folder, "documents"), percent=85, width=3)


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's record in archives written from the pages and read back, equal payloads stored once."""
    archives = workspace(spark, "archives")
    warc.write_pages(read_table(spark, folder, "pages"), archives)
    columns = "record_type string, record_id string, refers_to string, payload_digest string, payload_bytes long"
    records = warc.read_archives(spark, archives, columns)

    def page(record_id: str) -> F.Column:
        return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", digest, "record_type", page("refers_to").alias("refers_to")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, counted per plain pattern and listed as kind:start:end."""
    found = secret_scan.secret_spans(read_table(spark, folder, "documents"))
    plain = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(findings: F.Column) -> F.Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    digest = F.sha2(listed(plain), 256).alias("base_sha256")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), digest, listed(F.col("findings")).alias("spans"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model of the labelled ones that aren't held out."""
    documents = read_table(spark, folder, "documents")
    return toxic.toxicity_scores(documents, toxic.fit_toxicity(documents, read_table(spark, folder, "labels")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a model of the labelled ones that aren't held out."""
    documents = read_table(spark, folder, "documents")
    return quality_model.quality_scores(documents, quality_model.fit_quality(documents, read_table(spark, folder, "labels")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the current policy."""
    return quality_rules.judged_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document and whether it exceeds 512."""
    return counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.aligned_tokens(read_table(spark, folder, "documents"), *paths)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least 50 words that recur in other documents."""
    return passages.shared_passages(read_table(spark, folder, "documents"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with changed numbers, names or units too."""
    return decontamination.leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without boilerplate."""
    return main_text.page_texts(read_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenised document lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
