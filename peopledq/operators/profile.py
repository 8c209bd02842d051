"""Table profiling and exploration as Spark jobs that return tables.

Per-column statistics of one table come from a single aggregate (one scan);
top-k lists use Spark's distributed top-k (``orderBy().limit()``), and ranks for
rank correlations are computed from value counts, never by numbering raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peopledq.functions.frames import pct
from peopledq.functions.text import is_blank
from peopledq.operators.ranks import BEFORE, COUNT, quantiles, with_rows_before
from peopledq.sources.workspace import stored


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def null_counts(df: DataFrame) -> DataFrame:
    """Null count and share of every column, one row per column in table order."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(df.columns)
    ])
    return agg.select("_rows", F.inline(rows)).select(
        "column_name", "position", "null_count", pct("null_count", "_rows").alias("null_pct"))


def value_counts(df: DataFrame, column: str, limit: int = 10, label: str | None = None) -> DataFrame:
    """Top ``limit`` non-null values with their share of all non-null rows (share taken before the limit)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("value_count"))
    total = counts.agg(F.sum("value_count").alias("_total"))
    top = counts.orderBy(F.col("value_count").desc(), F.col("value").asc()).limit(limit)
    ranked = top.crossJoin(F.broadcast(total)).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("value_count").desc(), F.col("value").asc())))
    return ranked.select(
        F.lit(label or column).alias("column_name"), "value", "value_count",
        pct("value_count", "_total").alias("percentage"), F.col("rank").cast("int").alias("rank"))


def table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and distinct whole rows per table, plus a TOTAL row.

    Distinct rows come from one grouping on all columns (nulls equal) followed by
    a count of groups: one scan and one shuffle per table.
    """
    parts = []
    for name, df in tables.items():
        cols = [F.col(f"`{c}`") for c in df.columns]
        parts.append(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows")))
    per_table = _union(parts)
    total = per_table.agg(F.lit("TOTAL").alias("table_name"), F.sum("total_rows").cast("long").alias("total_rows"),
                          F.sum("distinct_rows").cast("long").alias("distinct_rows"))
    return per_table.unionByName(total)


NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)


def profile_columns(df: DataFrame, numeric_types: tuple = (T.LongType,)) -> DataFrame:
    """Type, rows, missing and exact distinct values per column; summary statistics for numeric columns.

    The table is unpivoted once into (column, value) cells and counted per
    distinct value, so all exact distinct counts come from one shuffle.  Moments,
    extremes and the exact interpolated quartiles are then taken from the value
    counts, whose size is the number of distinct values, not rows.  For very large tables use ``approx_profile_columns``.
    """
    fields = list(df.schema.fields)
    numeric = [isinstance(f.dataType, numeric_types) for f in fields]
    null_double = F.lit(None).cast("double")
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.col(f"`{f.name}`").cast("string").alias("_s"),
                 (F.col(f"`{f.name}`").cast("double") if numeric[i] else null_double).alias("_v"))
        for i, f in enumerate(fields)
    ])))
    counts = cells.where(F.col("_s").isNotNull()).groupBy("_i", "_s", "_v").agg(F.count(F.lit(1)).alias("_c"))
    moments = counts.groupBy("_i").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum("_c").alias("_n"),
        (F.sum(F.col("_v") * F.col("_c")) / F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")))).alias("mean"),
        F.min("_v").alias("min_value"),
        F.max("_v").alias("max_value"),
    )
    quartiles = quantiles(counts.where(F.col("_v").isNotNull()).select("_i", "_v", "_c"), "_v", (0.25, 0.5, 0.75), ["_i"])
    spread = counts.join(moments.select("_i", "mean", "_n"), "_i").groupBy("_i").agg(
        F.sqrt(F.try_divide(F.sum(F.col("_c") * (F.col("_v") - F.col("mean")) ** 2), F.first("_n") - 1)).alias("stddev"))
    rows = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_miss{i}") for i, f in enumerate(fields)])
    base = rows.select(F.col("_rows").alias("total_rows"), F.inline(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_miss{i}").alias("missing"))
        for i, f in enumerate(fields)
    ])))
    out = base.join(moments, "_i", "left").join(spread, "_i", "left").join(quartiles, "_i", "left")
    is_numeric = F.col("_i").isin([i for i, n in enumerate(numeric) if n] or [-1])

    def num(c: Column) -> Column:
        return F.when(is_numeric, c)

    return out.select(
        "column_name", "data_type", "total_rows", "missing",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
        num(F.col("mean")).alias("mean"), num(_nan_to_null(F.col("stddev"))).alias("stddev"),
        num(F.col("min_value")).alias("min_value"), num(F.col("_q0")).alias("q1"),
        num(F.col("_q1")).alias("median"), num(F.col("_q2")).alias("q3"),
        num(F.col("max_value")).alias("max_value"),
    )


def approx_profile_columns(tables: Mapping[str, DataFrame], rsd: float = 0.01, accuracy: int = 10000,
                           numeric_types: tuple = (T.LongType,)) -> DataFrame:
    """Exact rows and missing; HyperLogLog distinct counts and sketch medians (bounded memory per column)."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            aggs += [F.count_if(c.isNull()).alias(f"_miss{i}"), F.approx_count_distinct(c, rsd).alias(f"_dist{i}")]
            if isinstance(f.dataType, numeric_types):
                aggs.append(F.percentile_approx(c.cast("double"), 0.5, accuracy).alias(f"_med{i}"))
        agg = df.agg(*aggs)
        rows = [F.struct(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.col(f"_miss{i}").alias("missing"), F.col(f"_dist{i}").alias("approx_distinct"),
            (F.col(f"_med{i}") if isinstance(f.dataType, numeric_types) else F.lit(None).cast("double"))
            .alias("approx_median"))
            for i, f in enumerate(df.schema.fields)]
        parts.append(agg.select(F.col("_rows").alias("total_rows"), F.inline(F.array(*rows))).select(
            "table_name", "column_name", "total_rows", "missing", "approx_distinct", "approx_median"))
    return _union(parts)


# ----- correlations -----

def correlation(a: str, b: str) -> Column:
    """Pearson's coefficient of two columns; null when one of them is constant, where ``corr`` would fail."""
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))


def _average_ranks(values: DataFrame, column: str) -> DataFrame:
    """(value, average rank) from value counts: ties share the mean of their positions."""
    counts = with_rows_before(values.groupBy(column).agg(F.count(F.lit(1)).alias(COUNT)), column)
    return counts.select(column, (F.col(BEFORE) + (F.col(COUNT) + 1) / 2.0).alias(f"_r_{column}"))


def _ties(df: DataFrame, cols: Sequence[str]) -> Column:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).agg(
        F.sum(F.col("_c") * (F.col("_c") - 1) / 2).alias("_t"))


def kendall_tau_b(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Kendall's tau-b as a one-row DataFrame (n, coefficient), exactly, in O(n log n) work.

    The concordant count C (pairs with x and y both strictly larger) is a
    dominance count.  The dense rank of y is split into its binary digits: at
    digit k, two points whose ranks agree above k and differ at k form a pair
    ordered in y, so C is the sum over k of pairs (digit 0, digit 1) in the same
    prefix group with the digit-1 point larger in x.  Each level is one grouping
    of (level, prefix, x) counts and a running sum over x within a prefix group.
    Ties follow from value-count aggregates; S = 2C - untied pairs.
    """
    ranks = with_rows_before(pairs.select(y, F.lit(1).alias(COUNT)).distinct(), y).select(y, F.col(BEFORE).alias("_ry"))
    ranked = pairs.join(ranks, y)
    levels = ranked.agg(F.coalesce(F.ceil(F.log2(F.max("_ry") + 2)), F.lit(1)).cast("int").alias("_levels"))
    exploded = ranked.crossJoin(F.broadcast(levels)).select(
        x, "_ry", F.explode(F.sequence(F.lit(0), F.col("_levels") - 1)).alias("_k"))
    bit = F.expr("shiftright(_ry, _k)").bitwiseAND(F.lit(1))
    cells = exploded.groupBy("_k", F.expr("shiftright(_ry, _k + 1)").alias("_g"), x).agg(
        F.count_if(bit == 0).alias("_n0"), F.count_if(bit == 1).alias("_n1"))
    before0 = F.sum("_n0").over(
        Window.partitionBy("_k", "_g").orderBy(x).rowsBetween(Window.unboundedPreceding, -1))
    concordant = cells.select((F.col("_n1") * F.coalesce(before0, F.lit(0))).alias("_c")).agg(
        F.sum("_c").cast("double").alias("_C"))
    n = pairs.agg(F.count(F.lit(1)).cast("double").alias("_n"))
    tx = _ties(pairs, [x]).withColumnRenamed("_t", "_tx")
    ty = _ties(pairs, [y]).withColumnRenamed("_t", "_ty")
    txy = _ties(pairs, [x, y]).withColumnRenamed("_t", "_txy")
    one = n.crossJoin(concordant).crossJoin(tx).crossJoin(ty).crossJoin(txy).na.fill(0.0)
    n0 = F.col("_n") * (F.col("_n") - 1) / 2
    untied = n0 - F.col("_tx") - F.col("_ty") + F.col("_txy")
    s = F.lit(2.0) * F.col("_C") - untied
    denom = F.sqrt((n0 - F.col("_tx")) * (n0 - F.col("_ty")))
    return one.select(F.col("_n").cast("long").alias("n"), F.when(denom > 0, s / denom).alias("coefficient"))


def cramers_v(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Cramér's V without bias correction, from the contingency table of observed cells only.

    chi-squared = sum(observed^2 / expected) - n, which needs no zero cells.
    """
    cells = pairs.groupBy(a, b).agg(F.count(F.lit(1)).alias("_o"))
    rows = cells.groupBy(a).agg(F.sum("_o").alias("_ra"))
    cols = cells.groupBy(b).agg(F.sum("_o").alias("_cb"))
    n = cells.agg(F.sum("_o").cast("double").alias("_n"))
    dims = rows.agg(F.count(F.lit(1)).alias("_r")).crossJoin(cols.agg(F.count(F.lit(1)).alias("_k")))
    chi = cells.join(rows, a).join(cols, b).crossJoin(F.broadcast(n)).agg(
        F.sum(F.col("_o") * F.col("_o") * F.col("_n") / (F.col("_ra") * F.col("_cb"))).alias("_s"),
        F.first("_n").alias("_n"))
    one = chi.crossJoin(dims)
    m = F.least("_r", "_k") - 1
    v = F.sqrt((F.col("_s") - F.col("_n")) / (F.col("_n") * m))
    return one.select(F.coalesce(F.col("_n"), F.lit(0.0)).cast("long").alias("n"),
                      F.when((m > 0) & (F.col("_n") > 0), F.greatest(v, F.lit(0.0))).alias("coefficient"))


def spearman_rho(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson's coefficient of the average ranks, as one row.

    Equal pairs are joined to their ranks once, so a value that most rows share is no hot key.
    """
    cells = pairs.groupBy(x, y).agg(F.count(F.lit(1)).alias("_w"))
    a, b, w = F.col(f"_r_{x}"), F.col(f"_r_{y}"), F.col("_w").cast("double")
    ranked = cells.join(_average_ranks(pairs, x), x).join(_average_ranks(pairs, y), y)
    # All ranks of a column have the same mean, so the deviations need no pass of their own.
    middle = (F.lit(pairs.count()) + 1) / 2.0
    da, db = a - middle, b - middle
    return ranked.agg(F.coalesce(F.sum("_w"), F.lit(0)).alias("n"), F.try_divide(F.sum(w * da * db), F.sqrt(F.sum(w * da * da) * F.sum(w * db * db))).alias("coefficient"))


def association_matrix(df: DataFrame, numbers: Sequence[str], categories: Sequence[str], classes: int = 10) -> DataFrame:
    """The association of every pair of columns: Spearman's for two numbers, else Cramér's V.

    Beside a category, a number is cut into equally wide classes from its smallest to its
    largest value among the rows that have both.  All contingency tables come from one pass.
    Numbers count to six decimals.
    """
    columns = [*numbers, *categories]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    df = df.select(*[F.col(c).cast("decimal(30,6)").alias(c) for c in numbers], *categories)
    both = {p: F.col(p[0]).isNotNull() & F.col(p[1]).isNotNull() for p in pairs}
    mixed = [(i, p) for i, p in enumerate(pairs) if p[1] in categories]
    ends = df.agg(F.count(F.lit(1)).alias("_all"), *[f(F.when(both[p], F.col(p[0]))).alias(f"_{n}{i}") for i, p in mixed if p[0] in numbers for n, f in (("lo", F.min), ("hi", F.max))])

    def place(i: int, column: str) -> Column:
        if column in categories:
            return F.col(column).cast("string")
        cut = F.expr(f"least({classes - 1}, {classes} * ({column} - _lo{i}) div (_hi{i} - _lo{i}))")
        return F.when(F.col(f"_hi{i}") > F.col(f"_lo{i}"), cut).otherwise(0).cast("string")

    cells = df.crossJoin(F.broadcast(ends)).select(F.inline(F.array_compact(F.array(*[
        F.when(both[p], F.struct(F.lit(i).alias("_pair"), place(i, p[0]).alias("_a"), place(i, p[1]).alias("_b"))) for i, p in mixed]))))
    cells = stored(cells.groupBy("_pair", "_a", "_b").agg(F.count(F.lit(1)).cast("double").alias("_o")), "contingency-tables")
    sides = [cells.groupBy("_pair", s).agg(F.sum("_o").alias(f"_sum{s}")) for s in ("_a", "_b")]
    table = cells.join(sides[0], ["_pair", "_a"]).join(sides[1], ["_pair", "_b"]).groupBy("_pair").agg(
        F.sum("_o").alias("_n"), F.sum(F.col("_o") * F.col("_o") / (F.col("_sum_a") * F.col("_sum_b"))).alias("_s"))
    sizes = [side.groupBy("_pair").agg((F.count(F.lit(1)) - 1).alias(f"_more{i}")) for i, side in enumerate(sides)]
    # Chi-squared over n is the sum above less 1.
    found = table.join(sizes[0], "_pair").join(sizes[1], "_pair").select(
        "_pair", F.col("_n").cast("long").alias("n"), F.sqrt(F.try_divide(F.greatest(F.col("_s") - 1, F.lit(0.0)), F.least("_more0", "_more1"))).alias("coefficient"))
    for i, (a, b) in enumerate(pairs):
        if b in numbers:
            rows = df.where(both[a, b]).select(a, b)
            found = found.unionByName(spearman_rho(rows, a, b).select(F.lit(i).alias("_pair"), "n", "coefficient"))
    names = df.sparkSession.createDataFrame(
        [(i, a, b, "spearman" if b in numbers else "cramers_v") for i, (a, b) in enumerate(pairs)], "_pair int, column_a string, column_b string, method string")
    return names.join(found, "_pair", "left").select("column_a", "column_b", "method", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "coefficient")


def numeric_correlations(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson, Spearman (Pearson of average ranks) and Kendall tau-b of two numeric columns."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y))
    pearson = pairs.agg(F.count(F.lit(1)).alias("n"), correlation(x, y).alias("coefficient"))
    spearman, kendall = spearman_rho(pairs, x, y), kendall_tau_b(pairs, x, y)

    def label(d: DataFrame, method: str) -> DataFrame:
        return d.select(F.lit(x).alias("column_a"), F.lit(y).alias("column_b"), F.lit(method).alias("method"),
                        F.col("n").cast("long").alias("n"), F.col("coefficient").cast("double").alias("coefficient"))

    return label(pearson, "pearson").unionByName(label(spearman, "spearman")).unionByName(label(kendall, "kendall"))


def categorical_correlation(df: DataFrame, a: str, b: str) -> DataFrame:
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(a, b)
    return cramers_v(pairs, a, b).select(
        F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.lit("cramers_v").alias("method"),
        "n", F.col("coefficient").cast("double").alias("coefficient"))


# ----- missing values and text -----

def missingness_patterns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    pattern = F.concat(*[F.when(F.col(f).isNull(), "1").otherwise("0") for f in fields])
    return df.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("row_count"))


def nullity_correlation(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pearson correlation of null indicators for every pair of fields, from one aggregate."""
    ind = df.select(*[F.col(f).isNull().cast("double").alias(f) for f in fields])
    pairs = [(a, b) for i, a in enumerate(fields) for b in fields[i + 1:]]
    agg = ind.agg(*[correlation(a, b).alias(f"_c{i}") for i, (a, b) in enumerate(pairs)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("field_a"), F.lit(b).alias("field_b"), F.col(f"_c{i}").alias("correlation"))
        for i, (a, b) in enumerate(pairs)
    ])))


def text_profile(columns: Mapping[str, DataFrame]) -> DataFrame:
    """Length statistics (code points) of text columns; ``columns`` maps 'table.column' to a one-column frame."""
    parts = []
    for label, df in columns.items():
        c = F.col(df.columns[0])
        n = F.char_length(c)
        parts.append(df.where(c.isNotNull()).agg(
            F.lit(label).alias("column_name"), F.count(F.lit(1)).alias("value_count"),
            F.min(n).cast("int").alias("min_length"), F.max(n).cast("int").alias("max_length"),
            F.avg(n).alias("mean_length"), F.count_if(is_blank(c)).alias("blank_count")))
    return _union(parts)


def character_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Occurrences of each code point, and the number of values containing it.

    Each value becomes (character, occurrences in the value) rows on the
    executors, so the shuffle on the character carries at most one row per
    distinct character of each value, and partial aggregation reduces it further.
    """
    chars = F.filter(F.split(F.col(column), "(?s)(?<=.)", -1), lambda ch: ch != "")
    per_value = df.where(F.col(column).isNotNull()).select(chars.alias("_chars")).select(
        F.inline(F.transform(
            F.array_distinct("_chars"),
            lambda ch: F.struct(ch.alias("character"), F.size(F.filter("_chars", lambda x: x == ch)).alias("_n")),
        )))
    return per_value.groupBy("character").agg(
        F.sum("_n").cast("long").alias("char_count"), F.count(F.lit(1)).alias("value_count"))


def contains_term(column: str, term: str) -> Column:
    return F.lower(F.col(column)).contains(F.lit(term.lower()))


def search(df: DataFrame, column: str, term: str, order_by: Sequence[str], limit: int = 50) -> DataFrame:
    """First ``limit`` rows whose column contains ``term`` literally, ignoring case."""
    return df.where(contains_term(column, term)).orderBy(*order_by).limit(limit)


def join_related(tables: Mapping[str, DataFrame], start: str,
                 foreign_keys: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Left-join ``start`` with every table reachable along foreign keys; columns become ``table_column``.

    ``foreign_keys`` holds (child table, child column, parent table, parent column).
    Tables are added repeatedly until none can be added.
    """
    def prefixed(name: str) -> DataFrame:
        df = tables[name]
        return df.select(*[F.col(f"`{c}`").alias(f"{name}_{c}") for c in df.columns])

    out = prefixed(start)
    added = {start}
    changed = True
    while changed:
        changed = False
        for child, ccol, parent, pcol in foreign_keys:
            if child in added and parent not in added:
                out = out.join(prefixed(parent), F.col(f"{child}_{ccol}") == F.col(f"{parent}_{pcol}"), "left")
                added.add(parent)
                changed = True
    return out


def deduplicate(df: DataFrame) -> DataFrame:
    return df.distinct()


def drop_incomplete(df: DataFrame) -> DataFrame:
    return df.dropna(how="any")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10, offset: int = 0, position: str = "head") -> DataFrame:
    """Head, tail, or a page starting at ``offset`` of the rows in ``order_by`` order.

    A head or page is a distributed top-k; a tail is the head of the reversed order,
    put back in order.  Only the returned rows are numbered.
    """
    order = [F.col(c).asc_nulls_last() for c in order_by]
    if position == "tail":
        reverse = [F.col(c).desc_nulls_first() for c in order_by]
        return df.orderBy(*reverse).limit(n).orderBy(*order)
    if position == "page":
        return df.orderBy(*order).offset(offset).limit(n)
    return df.orderBy(*order).limit(n)


def group_mean(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Mean of ``value`` per group, highest first (nulls last)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col(value).cast("double")).alias(
        f"mean_{value}")).orderBy(F.col(f"mean_{value}").desc_nulls_last(), *by)


def pivot_mean(df: DataFrame, index: str, columns: str, value: str, values: Sequence[str]) -> DataFrame:
    """Mean of ``value`` by ``index`` with one column per listed value of ``columns``."""
    return df.groupBy(index).pivot(columns, list(values)).agg(F.avg(F.col(value).cast("double")))


def select_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                   rename: dict[str, str] | None = None, types: Sequence[type] = (),
                   where: Column | None = None) -> DataFrame:
    """Projection by name or by type, renames, drops and a compound filter, in one plan."""
    out = df.where(where) if where is not None else df
    cols = list(keep) if keep is not None else list(out.columns)
    if types:
        cols = [f.name for f in out.schema.fields if f.name in cols and isinstance(f.dataType, tuple(types))]
    cols = [c for c in cols if c not in set(drop)]
    out = out.select(*[F.col(f"`{c}`") for c in cols])
    return out.withColumnsRenamed(rename) if rename else out
