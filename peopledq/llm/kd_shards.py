"""Cuts a corpus into shards of nearly equal bytes with a k-d tree over properties of the texts.

A node is split along the dimension in which its texts spread widest, at the point
that parts its bytes in the wanted proportion, until each leaf is one shard.  So texts
of a shard are alike in length, and shards read at about the same pace.

The point is a weighted median found by counting: the range is cut into steps, the bytes
of each step are summed, and the step that holds the median is cut again.  Only those
sums reach the driver, at most ``STEPS`` for each node of a level.

Dimensions are functions of the text, so equal texts fall into the same shard.  A group
of copies that outweighs an eighth of a shard is spread over the shards instead.  Null
texts count as empty; a document weighs its UTF-8 bytes plus one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peopledq.llm.tables import running_sums, stored

STEPS = 1000
ROUNDS = 3
DIMENSIONS = ("length", "checksum")


def _by_node(values: dict[int, object]) -> Column:
    out = F.lit(None)
    for node, value in values.items():
        out = F.when(F.col("node") == node, F.lit(value)).otherwise(out)
    return out


def _split(points: DataFrame, nodes: dict[int, int]) -> dict[int, tuple[str, float]]:
    """For each node, given how many shards it holds, the dimension and the point at which to split it."""
    if not nodes:
        return {}
    inside = points.where(F.col("node").isin(list(nodes)))
    spread = inside.groupBy("node").agg(*[f(d).alias(f"{f.__name__}_{d}") for d in DIMENSIONS for f in (F.min, F.max)], F.sum("size").alias("size")).collect()
    widest = {r["node"]: max(DIMENSIONS, key=lambda d: r[f"max_{d}"] - r[f"min_{d}"]) for r in spread}
    low = {r["node"]: r[f"min_{widest[r['node']]}"] for r in spread}
    high = {r["node"]: r[f"max_{widest[r['node']]}"] for r in spread}
    wanted = {r["node"]: r["size"] * (nodes[r["node"]] // 2) / nodes[r["node"]] for r in spread}
    value = F.lit(None).cast("double")
    for d in DIMENSIONS:
        value = F.when(F.col("node").isin([n for n in widest if widest[n] == d]), F.col(d)).otherwise(value)
    for _ in range(ROUNDS):
        lowest, width = _by_node(low), _by_node({n: max(high[n] - low[n], 1e-300) / STEPS for n in low})
        step = F.least(F.floor((value - lowest) / width), F.lit(STEPS - 1))
        sums = inside.where((value >= lowest) & (value <= _by_node(high))).groupBy("node", step.alias("step")).agg(F.sum("size").alias("size"))
        by_node: dict[int, list[tuple[int, int]]] = {n: [] for n in low}
        for r in sums.collect():
            by_node[r["node"]].append((r["step"], r["size"]))
        for n, steps in by_node.items():
            size = (high[n] - low[n]) / STEPS
            for i, weight in sorted(steps):
                if weight >= wanted[n]:
                    low[n], high[n] = low[n] + i * size, low[n] + (i + 1) * size
                    break
                wanted[n] -= weight
    return {n: (widest[n], high[n]) for n in low}


def _weighed(documents: DataFrame, *more: Column) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), *more)


def assign_shards(documents: DataFrame, *, shards: int = 8) -> DataFrame:
    """One row per document row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` from 0 and ``slot``, gapless from 0 in each shard."""
    rows = stored(_weighed(documents), "sizes")
    return running_sums(_placed(rows, rows, shards), "shard", {"slot": F.lit(1)}, ["doc_id", "text_crc32"])


def with_shards(documents: DataFrame, *, shards: int = 8) -> DataFrame:
    """The rows of ``documents`` with ``shard`` and ``slot``; columns of these names are replaced."""
    placed = _placed(_weighed(documents, F.struct("*").alias("document")), stored(_weighed(documents), "sizes"), shards)
    placed = running_sums(placed, "shard", {"slot": F.lit(1)}, ["doc_id", "text_crc32"])
    return placed.select(*[F.col(f"document.`{c}`") for c in documents.columns if c not in ("shard", "slot")], "shard", "slot")


def _placed(documents: DataFrame, rows: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard`` to ``documents``; ``rows`` has their ``doc_id``, ``size`` and ``text_crc32`` ready for many passes."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    # At most 8 * shards groups can be this heavy.
    heavy = [tuple(r) for r in rows.groupBy("text_crc32", "size").agg(F.sum("size").alias("all")).where(F.col("all") * 8 * shards > total).select("text_crc32", "size").collect()]
    is_heavy = F.lit(False)
    for crc, size in heavy:
        is_heavy = is_heavy | ((F.col("text_crc32") == crc) & (F.col("size") == size))
    # Between 0 and 1, the same for equal texts, or for each document of a heavy group its own.
    fraction = F.pmod(F.when(is_heavy, F.xxhash64("doc_id")).otherwise(F.xxhash64("text_crc32", "size")), F.lit(1 << 52)) / float(1 << 52)
    place = lambda df: df.withColumn("checksum", fraction).withColumn("length", F.log2(F.col("size") + F.col("checksum")) / 8)
    points, node = place(rows), F.lit(1)
    leaves, nodes = {}, {1: shards}
    while nodes:
        cuts = _split(points.withColumn("node", node), {n: k for n, k in nodes.items() if k > 1})
        leaves |= {n: k for n, k in nodes.items() if n not in cuts}
        before = node
        for n, (dimension, point) in cuts.items():
            node = F.when(before == n, F.when(F.col(dimension) <= point, 2 * n).otherwise(2 * n + 1)).otherwise(node)
        nodes = {c: k for n in cuts for c, k in ((2 * n, nodes[n] // 2), (2 * n + 1, nodes[n] - nodes[n] // 2))}
    # Leaves in the order of the tree from left to right.
    shard = F.lit(0)
    for i, n in enumerate(sorted(leaves, key=lambda n: bin(n)[3:])):
        shard = F.when(F.col("node") == n, i).otherwise(shard)
    return place(documents).withColumn("node", node).withColumn("shard", shard.cast("int")).drop("node", *DIMENSIONS)
