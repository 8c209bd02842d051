"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peopledq.llm.tables import stored

#: Edges that one task holds at once.
CHUNK = 1 << 20


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it can reach, ``component``, for the long columns ``a`` and ``b`` of ``edges``.

    Every task first connects the edges that it reads.  Then every node points its larger
    neighbours, then its smaller ones, to the least node it sees.  Both steps repeat until
    each node leads straight to its component.  That takes about the logarithm of the
    longest path in rounds.  Each round is written out and holds no more than the
    edges; a node's neighbours are never gathered, only their least one.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "edges")
    while True:
        edges = stored(edges.mapInArrow(connected, "a long, b long"), "connected")
        if _all_direct(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).distinct()
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _with_least(larger.where("a > b")).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.where("a > b").distinct(), "edges")


def connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An edge from every node to the least one that it reaches by the edges of a chunk."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        if sum(h.shape[1] for h in held) >= CHUNK:
            yield _to_least(np.concatenate(held, axis=1))
            held = []
    if held:
        yield _to_least(np.concatenate(held, axis=1))


def _to_least(edges: np.ndarray) -> pa.RecordBatch:
    nodes, places = np.unique(edges, return_inverse=True)
    a, b = places.reshape(2, -1)
    least = np.arange(len(nodes))
    while (least[a] != least[b]).any():
        one, other = least[a], least[b]
        np.minimum.at(least, np.maximum(one, other), np.minimum(one, other))
        while (least[least] != least).any():
            least = least[least]
    led = least != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[led], pa.int64()), pa.array(nodes[least[led]], pa.int64())], names=["a", "b"])


def _all_direct(edges: DataFrame) -> bool:
    """Whether every node leads to one other only, which leads nowhere."""
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("to")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(None).cast("long").alias("to")))
    seen = ends.groupBy("node").agg(F.min("to").alias("least"), F.max("to").alias("most"), F.max(F.col("to").isNull()).alias("is_end"))
    return seen.where("least <> most or (least is not null and is_end)").isEmpty()


def _with_least(edges: DataFrame) -> DataFrame:
    """Adds the least of ``a`` and the nodes that its edges lead to."""
    return edges.join(edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), "a")
