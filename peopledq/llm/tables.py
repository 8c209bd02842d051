"""Tables that the corpus operators read, and those that they write between steps."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from peopledq.sources.workspace import checkpoint_root


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps read the files, so a lost executor costs no earlier step again.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined_to_few(df: DataFrame, few: DataFrame, key: str, limit: int = 1 << 20) -> DataFrame:
    """``df`` joined to the short rows of ``few``, a stored table.

    Up to ``limit`` rows they are broadcast, so that ``df``, with its texts, stays
    where it is; beyond that both sides are shuffled.
    """
    return df.join(F.broadcast(few) if few.count() <= limit else few, key)


def row_key() -> Column:
    """Names a document row by its id and text, as ids may be missing or repeat; only equal rows share it."""
    return F.xxhash64(F.col("doc_id"), F.col("doc_id").isNull(), F.col("text"), F.col("text").isNull())


def one_each(found: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """One row of ``found`` for each of ``wanted``, both stored tables; equal document rows are all found."""
    return found if found.count() <= wanted.count() else stored(found.dropDuplicates([key]), "one-each")


def running_sums(df: DataFrame, group: str, values: dict[str, str | Column], key: list[str]) -> DataFrame:
    """Adds, for each name in ``values``, the sum over the rows of the same group before this one.

    Rows stand in a fixed pseudo-random order, given by a hash of ``key`` and then
    ``key`` itself.  The order is cut into parts of about the square root of all
    rows; sums over parts and sums within parts are added, so no task holds a
    whole group, however large it is.
    """
    rows = df.count()
    parts = max(1, int(rows ** 0.5))
    df = df.withColumns({f"_{n}": F.expr(v) if isinstance(v, str) else v for n, v in values.items()}).withColumn(
        "_part", F.pmod(F.xxhash64(*key), F.lit(parts)))
    totals = df.groupBy(group, "_part").agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in values])
    over = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        F.col(group).alias("_group"), F.col("_part").alias("_in"),
        *[F.coalesce(F.sum(f"_{n}").over(over), F.lit(0)).alias(f"_before_{n}") for n in values])
    within = Window.partitionBy(group, "_part").orderBy(F.xxhash64(*key, F.lit(1)), *key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(before, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in")))
        .withColumns({n: F.coalesce(F.sum(f"_{n}").over(within), F.lit(0)) + F.col(f"_before_{n}") for n in values})
        .drop("_part", "_group", "_in", *[f"_{n}" for n in values], *[f"_before_{n}" for n in values]))
