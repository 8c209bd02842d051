"""Mixes sources to target weights along a curriculum that changes with time.

Each source has a share of all words.  A target stops at ``REPEATS`` times what the
source has, and what is over goes to the others by weight.  A source that is to give
more than it has repeats documents.  Documents are never cut: the one on which a
source's budget ends is taken or left, whichever brings the source nearer to its target.

When a document is used depends on its source's schedule.  The schedule's weight runs
from ``start`` to ``end`` times the mean over the training time 0 to 1.  Its integral
is the share of the source's words used by a time; inverted, it gives the time at which
a document's place in its source is reached.  Sorting by that time in ranges gives the
training order.

Null texts have no words: they are taken 0 times, at the time their place gives.  A null
source is one of its own, the last.  Repeated rows take their own places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from peopledq.llm.tables import running_sums, stored
from peopledq.operators.ranks import BEFORE, COUNT, with_rows_before

WEIGHTS = (1, 2, 3)
REPEATS = 3
#: The weight at time 0 for each of ``WEIGHTS``, as a multiple of its mean; at time 1 it is 2 less this.
STARTS = (1.5, 1.0, 0.5)


def n_words(text: str) -> Column:
    """Runs of characters other than blanks and line ends; 0 for null."""
    blanks = " \t\n\x0b\f\r"
    plain = F.translate(F.coalesce(text, F.lit("")), blanks, " " * len(blanks))
    return F.size(F.array_remove(F.split(plain, " "), "")).cast("long")


def targets(sizes: DataFrame) -> DataFrame:
    """Adds ``target`` and ``start`` to the rows ``source``, ``source_size``: one row per source, and so few.

    In order of the weight at which a source reaches its limit, those at their limit
    come first.  The first source for which the rest, shared by weight, stays within
    the limit sets the share for all after it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    kind = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), (place % len(values) + 1).cast("int"))
    sizes = sizes.withColumns({"weight": kind(WEIGHTS), "start": kind(STARTS)})
    sizes = sizes.withColumn("limit", (REPEATS * F.col("source_size")).cast("double"))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    sizes = sizes.withColumn("level", level)
    shared = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(every)
    return sizes.withColumn("target", F.least("limit", shared["level"] * F.col("weight"))).select("source", "source_size", "target", "start")


def plan_mix(documents: DataFrame) -> DataFrame:
    """One row per document row: its ``document``, ``source``, ``size`` and ``content`` hash, and what the mix does with it.

    ``target`` and ``source_size`` are its source's words wanted and there; ``times`` is how often the document is
    used; ``words_before`` are those before it in its source.
    """
    rows = documents.select(F.struct("*").alias("document"), "doc_id", "source", n_words("text").alias("size"), F.xxhash64("text").alias("content"))
    wanted = F.broadcast(stored(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets").withColumnRenamed("source", "of"))
    rows = running_sums(rows, "source", {"words_before": "size"}, ["doc_id", "content"])
    rows = rows.join(wanted, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    whole = F.least(F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))), F.lit(REPEATS)).cast("long")
    # After the repeats that all documents get, the rest of the budget goes to the first in line.
    rest = F.round("target").cast("long") - whole * F.col("source_size") - F.col("words_before")
    once_more = (F.col("size") > 0) & (rest > 0) & (2 * rest >= F.col("size"))
    return rows.withColumn("times", whole + F.coalesce(once_more, F.lit(False)).cast("long"))


def time_of(share: Column, start: Column) -> Column:
    """When the share of a source's words has been used whose weight runs evenly from ``start`` to ``2 - start``.

    By time t it has used ``start * t + (1 - start) * t ** 2``.
    """
    bend = 1 - start
    return F.when(F.abs(bend) < 1e-9, share).otherwise(2 * share / (start + F.sqrt(start * start + 4 * bend * share)))


def scheduled(documents: DataFrame) -> DataFrame:
    """The rows of ``plan_mix`` with ``used_at``: the training time of each use of the document."""
    turns = F.when(F.col("times") > 0, F.sequence(F.lit(0).cast("long"), F.col("times") - 1)).otherwise(F.array().cast("array<long>"))

    def at(turn: Column) -> Column:
        share = F.least(F.lit(1.0), F.try_divide(turn * F.col("source_size") + F.col("words_before"), "target"))
        return time_of(F.coalesce(share, F.lit(0.0)), F.col("start"))

    return plan_mix(documents).withColumn("used_at", F.transform(turns, at))


def training_places(documents: DataFrame) -> DataFrame:
    """One row per document row, used or not: ``doc_id``, ``size``, ``source_size``, ``target``, ``used_at`` and ``places``.

    ``places`` are those that the document has in the training order of ``mix``, counted from 0.
    """
    plan = stored(scheduled(documents).select(
        "doc_id", "content", "size", "source_size", "target", "used_at", F.monotonically_increasing_id().alias("row")), "schedule")
    uses = plan.select("row", "doc_id", "content", F.explode("used_at").alias("time")).select(
        F.struct("time", "doc_id", "content", "row").alias("use"), F.lit(1).alias(COUNT))
    places = with_rows_before(uses, "use").groupBy("use.row").agg(F.sort_array(F.collect_list(BEFORE)).alias("places"))
    return plan.join(places, "row", "left").drop("row", "content").withColumn("places", F.coalesce("places", F.array().cast("array<long>")))


def mix(documents: DataFrame) -> DataFrame:
    """The documents in training order, with their columns: each as often as the mix takes it."""
    uses = scheduled(documents).select("document", F.col("document.doc_id").alias("_id"), F.explode("used_at").alias("_time"))
    return uses.repartitionByRange("_time", "_id").sortWithinPartitions("_time", "_id").select("document.*")
