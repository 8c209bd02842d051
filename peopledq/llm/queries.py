"""The corpus operators applied to the tables of one folder, as functions of ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peopledq.llm import (
    curriculum,
    decontaminate,
    kd_shards,
    merkle,
    near_dedup,
    neighbours,
    personal_data,
    quality_rules,
    repeated_text,
    source_divergence,
    token_counts,
    toxicity,
    url_filter,
)
from peopledq.llm.tables import corpus_table


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every document, and whether the base rules and the risk-controlled rules keep it."""
    documents, labels = corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.apply_rules(documents, labels).select(
        "doc_id", *[F.col(f"counts.{c}").alias(c) for c in counts], "base_failed", "kept", "broken_rules")


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie inside passages of benchmark items, and of which items."""
    documents, benchmark = corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark")
    return decontaminate.with_hits(documents.select("doc_id", "text"), benchmark).select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"))


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document under a byte-level vocabulary file (by default from the folder ``TOKENIZER_DIR``)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (
        corpus_table(spark, base_dir, "documents")
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                token_counts.n_tokens("text", token_counts.read_vocabulary(path)).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > 512))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to; the least id of a group is kept."""
    return near_dedup.near_duplicates(corpus_table(spark, base_dir, "documents")).drop("row")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    return repeated_text.repeats(corpus_table(spark, base_dir, "documents"))


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether rules or the character models allow the URL of every page."""
    return url_filter.judge(corpus_table(spark, base_dir, "pages"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, and when: the times and places of its uses in the training order."""
    plan = curriculum.training_places(corpus_table(spark, base_dir, "documents").select("doc_id", "source", "text"))
    return plan.select("doc_id", "size", "source_size", "target", (F.size("places") * F.col("size")).alias("taken"), "used_at", "places")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document and its place there; shards hold nearly equal bytes."""
    return kd_shards.assign_shards(corpus_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels; the rest is held out for testing."""
    documents, labels = corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    space = neighbours.learn(documents, labels.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), neighbours.score("text", space).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data, by patterns and by a tagger learned from them."""
    documents = corpus_table(spark, base_dir, "documents")
    rows = documents.select("doc_id", personal_data.found("text", personal_data.learn(documents)).alias("found"))
    return rows.select("doc_id", *[f"found.n_{k}" for k in personal_data.KINDS], F.sha2("found.base", 256).alias("base_sha256"), "found.spans")


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Merkle proof of every document, checked against the table with every seventh row tampered with."""
    documents = corpus_table(spark, base_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    shown = merkle.row_hash(n_chars=F.col("n_chars") + F.when(tampered, 1).otherwise(0))
    return merkle.manifest(documents, shown).select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_hash(F.col("proof")).alias("proof_sha256"),
        merkle.folded(F.col("shown"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def source_divergence_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every source differs from the others of its language, and the terms that it has most above them."""
    return source_divergence.divergence(corpus_table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels; the rest is held out for testing."""
    documents, labels = corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = toxicity.learn(documents, labels.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), toxicity.score("text", network).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
