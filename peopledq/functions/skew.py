"""Joins that stay balanced when one key holds a large share of the rows.

HR data has hot keys by nature: a placeholder email address shared by a tenth of
all rows, one manager with a tenth of the reports, null foreign keys.  A plain
shuffle join sends every row of such a key to one task.  ``salted_join`` finds
the hot keys first and spreads their rows over ``salts`` tasks, replicating only
the matching right-hand rows.

The hot-key set has a proven size bound: a key is hot when it holds at least
``hot_fraction`` of the left rows, so there are at most ``1 / hot_fraction`` hot
keys, and that set is what gets broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
ROWS = "_rows"


def hot_keys(key_counts: DataFrame, keys: Sequence[str], hot_fraction: float = 1e-3) -> DataFrame:
    """Keys holding at least ``hot_fraction`` of all rows: at most ``1 / hot_fraction`` of them.

    ``key_counts`` has the key columns and ``_rows``, the left rows per key.  Null
    keys are never returned: they cannot match and are salted separately.
    """
    total = key_counts.agg(F.sum(ROWS).alias("_total"))
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        key_counts.where(not_null)
        .crossJoin(F.broadcast(total))
        .where(F.col(ROWS) >= F.col("_total") * F.lit(hot_fraction))
        .select(*keys)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    salt_by: Sequence[str | Column] | None = None,
    key_counts: DataFrame | None = None,
    hot_fraction: float = 1e-3,
    salts: int = 32,
) -> DataFrame:
    """Equi-join ``left`` to ``right`` (at most one right row per key) on one key column without hot-key skew.

    The hot keys (each holding at least ``hot_fraction`` of the left rows, so at
    most ``1 / hot_fraction`` of them) are found by one aggregate and fetched to
    the driver: a list with that proven bound, inlined as a hash set on both
    sides.  Rows of hot keys, and rows whose key is null, get a salt from a hash
    of ``salt_by`` (default: all left columns); right rows of hot keys are
    replicated once per salt.  The join then runs on ``key + salt`` as one
    shuffle join, so no task receives more than about ``1 / salts`` of a hot key.
    """
    keys = list(keys)
    if len(keys) != 1:
        raise ValueError("salted_join takes exactly one key column")
    key = keys[0]
    if key_counts is None:
        key_counts = left.groupBy(key).agg(F.count(F.lit(1)).alias(ROWS))
    hot = [r[0] for r in hot_keys(key_counts, keys, hot_fraction).select(key).collect()]
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    salt_cols = [F.col(c) if isinstance(c, str) else c for c in (salt_by or left.columns)]
    spread = F.pmod(F.xxhash64(*salt_cols), F.lit(salts)).cast("int")
    left_salted = left.withColumn(SALT, F.when(is_hot | F.col(key).isNull(), spread).otherwise(F.lit(0)))
    right_salted = right.withColumn(
        SALT, F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    return left_salted.join(right_salted, [key, SALT], how).drop(SALT)
