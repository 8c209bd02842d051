"""Exact ranks and quantiles of columns with any number of distinct values.

Values are counted first, so a frequent value is one row.  The counts are dealt out in
ranges of the value; sums over whole ranges and sums within one range add up to the
running total, so no task sees more than its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peopledq.sources.workspace import stored

COUNT = "_c"
BEFORE = "_before"


def with_rows_before(counts: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Adds ``_before``: how many rows of the same group have a smaller value.

    ``counts`` has one row per group and value, which isn't null, with its number of rows in ``_c``.
    """
    keys = [*groups, value]
    ranged = stored(counts.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()), "ranges")
    ranges = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    earlier = ranges.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*groups, "_range").agg(F.sum(COUNT).alias("_total"))
    shifts = totals.select(*groups, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(shifts, [*groups, "_range"])
        .withColumn(BEFORE, F.col("_shift") + F.coalesce(F.sum(COUNT).over(within), F.lit(0)))
        .drop("_range", "_shift"))


def quantiles(counts: DataFrame, value: str, shares: Sequence[float], groups: Sequence[str] = ()) -> DataFrame:
    """The linearly interpolated quantiles ``_q0``, ``_q1`` and so on of each group, one for each of ``shares``."""
    placed = with_rows_before(counts, value, groups)
    total = placed.groupBy(*groups).agg(F.sum(COUNT).alias("_n"))
    joined = placed.join(total, list(groups)) if groups else placed.crossJoin(F.broadcast(total))
    out = []
    for i, share in enumerate(shares):
        place = (F.col("_n") - 1) * F.lit(float(share))

        def at(p):
            return F.max(F.when((F.col(BEFORE) <= p) & (p < F.col(BEFORE) + F.col(COUNT)), F.col(value)))

        low, high = at(F.floor(place)), at(F.ceil(place))
        out.append((low + (high - low) * F.max(place - F.floor(place))).alias(f"_q{i}"))
    return joined.groupBy(*groups).agg(*out)
