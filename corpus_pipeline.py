"""Prepares a document corpus for training: filter, de-duplicate, decontaminate, mix and shard.

``run(spark, base_dir)`` applies ``STAGES`` to the table ``documents`` in order.  Each
stage works on what the one before it kept, written as Parquet to the session's shared
folder, so a lost executor repeats no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peopledq.llm import curriculum, decontaminate, kd_shards, near_dedup, quality_rules
from peopledq.llm.tables import corpus_table, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the base rules and the risk-controlled rules."""
    return quality_rules.keep_good(docs, corpus_table(spark, base_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.keep_first(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without much benchmark text."""
    return decontaminate.without_contaminated(docs, corpus_table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's target asks."""
    return curriculum.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every row with its ``shard`` and its ``slot`` there."""
    return kd_shards.with_shards(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
