"""A Merkle manifest of a document table: proves for every row that it stands unchanged in a dataset.

Each row is a leaf, hashed from its columns.  The leaves of a language, in order of their
ids, form a tree, and the roots of all languages form a tree above them.  While a level
has several nodes, every ``FANOUT`` consecutive ones are hashed to their parent; the last
run may be shorter, even a single node.  The proof of a row holds the other nodes of its
run on every level up to the root.

Leaves are held in parts of ``PART`` consecutive ones, so a part is a whole subtree.  The
parts then work in rounds, as in a butterfly network: aligned groups of ``FANOUT`` parts
swap the roots of their subtrees, and each part hashes the parent for itself.  After the
last round every part knows the root and the upper nodes of its own proofs.  No step goes
back down the tree, and no task holds more than one part or one run of nodes.

Nulls have a mark of their own.  A null language is a language, which comes first.  Null
ids come first too.  Rows with the same id follow in order of their hashes, so equal rows
are leaves of their own.  An empty table gives an empty manifest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from peopledq.llm.tables import joined_to_few, stored

FANOUT = 2
#: Leaves of a part; a power of ``FANOUT``, so that parts end where subtrees end.
PART = 1 << 12
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
#: On each level: the digests before and after the node in its run, joined.
PROOF = "array<struct<before: string, after: string>>"


def row_hash(**changed: Column) -> Column:
    """The SHA-256 of a row's columns in a fixed order, each with its size in bytes; ``changed`` replaces columns."""
    fields = []
    for name in COLUMNS:
        value = changed.get(name, F.col(name)).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; another leaf gives another root."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """One digest for all nodes of a proof, from the left to the right and level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, counted from 0 within each ``tree`` in the given order, and ``places``, the size of the tree.

    Rows are sorted in ranges, and the sizes of the ranges tell where each begins.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "sorted-leaves").withColumn("range", F.struct(
        "tree", F.shiftright("at", 33).alias("number")))
    tree = Window.partitionBy("range.tree")
    ranges = stored(ranged.groupBy("range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "range", (F.sum("n").over(tree.orderBy("range.number")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("places")), "ranges")
    return joined_to_few(ranged, ranges, "range").withColumn("place", F.col("at") + F.col("shift")).drop("range", "at", "shift")


def exchanged(nodes: DataFrame) -> DataFrame:
    """The root of its ``tree`` (now ``digest``) and a ``proof`` for every node (``tree``, ``place``, ``places``, ``digest``).

    In each round a node stands for the subtree around it, whose root it knows.  It sends
    that root to one node in each subtree of its group, itself included, and all that a
    node gets make the parent.  A shorter last subtree has fewer nodes, so each serves several.
    """
    widest = nodes.agg(F.max("places")).first()[0] or 0
    nodes = nodes.withColumn("proof", F.array().cast(PROOF))
    width = 1
    while width < widest:
        own = F.floor(F.col("place") / width)
        group, held = own - own % FANOUT, F.least(F.lit(width), F.col("places") - own * width)
        served = F.sequence(F.col("place") % width, F.lit(width - 1).cast("long"), held)
        partners = F.flatten(F.transform(F.sequence(group, group + (FANOUT - 1)), lambda subtree: F.transform(served, lambda at: subtree * width + at)))
        partners = F.when(F.col("places") > width, F.filter(partners, lambda to: to < F.col("places"))).otherwise(F.array("place"))
        sent = nodes.withColumn("to", F.explode(partners)).select(
            "tree", "to", "places", F.struct(own.alias("subtree"), "digest").alias("root"), F.when(F.col("to") == F.col("place"), F.col("proof")).alias("proof"))
        got = sent.groupBy("tree", F.col("to").alias("place")).agg(
            F.max("places").alias("places"), F.sort_array(F.collect_list("root")).alias("run"), F.first("proof", ignorenulls=True).alias("proof"))

        def joined(chosen: Column) -> Column:
            return F.array_join(chosen["digest"], "")

        run = F.struct(joined(F.filter("run", lambda r: r["subtree"] < own)).alias("before"), joined(F.filter("run", lambda r: r["subtree"] > own)).alias("after"))
        grows = F.col("places") > width
        nodes = got.select(
            "tree", "place", "places", F.when(grows, F.sha2(joined(F.col("run")), 256)).otherwise(F.col("run")[0]["digest"]).alias("digest"),
            F.when(grows, F.concat("proof", F.array(run))).otherwise(F.col("proof")).alias("proof"))
        width *= FANOUT
    return nodes


def _levels(leaves: list[str], alone: bool, part: int) -> list[list[str]]:
    """All nodes of a part by level, its leaves first.  A part that is a whole tree ends with its root."""
    levels, below = [leaves], part
    while len(levels[-1]) > 1 if alone else below > 1:
        last, below = levels[-1], below // FANOUT
        levels.append([hashlib.sha256("".join(last[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(last), FANOUT)])
    return levels


def proven(batches: Iterator[pa.RecordBatch], schema: pa.Schema, part: int) -> Iterator[pa.RecordBatch]:
    """One row per leaf of each part (``rows``, ``places``, ``above``), with its whole proof."""
    for one in (b.slice(i, 1) for b in batches for i in range(len(b))):
        rows, above = one["rows"].flatten(), one["above"].flatten()
        levels = _levels(rows.field("leaf").to_pylist(), one["places"][0].as_py() == 1, part)
        before, after, chosen, size = [above.field("before")], [above.field("after")], [], len(above)
        for depth, level in enumerate(levels[:-1]):
            runs = [level[i - i % FANOUT:i - i % FANOUT + FANOUT] for i in range(len(level))]
            before.append(pa.array(["".join(run[:i % FANOUT]) for i, run in enumerate(runs)], pa.string()))
            after.append(pa.array(["".join(run[i % FANOUT + 1:]) for i, run in enumerate(runs)], pa.string()))
            chosen.append(size + np.arange(len(rows)) // FANOUT ** depth)
            size += len(level)
        chosen = np.stack([*chosen, *(np.full(len(rows), i) for i in range(len(above)))], axis=1) if size else np.empty((len(rows), 0), np.int64)
        runs = pa.StructArray.from_arrays([pa.concat_arrays(before), pa.concat_arrays(after)], fields=list(schema.field("proof").type.value_type))
        proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * chosen.shape[1], pa.int32()), runs.take(pa.array(chosen.ravel())), type=schema.field("proof").type)
        whole = [pa.repeat(one[c][0], len(rows)) for c in ("subroot", "root")]
        yield pa.RecordBatch.from_arrays([rows.field("doc_id"), rows.field("leaf"), rows.field("shown"), *whole, proofs], schema=schema)


def manifest(documents: DataFrame, shown: Column | None = None, part: int = PART) -> DataFrame:
    """One row per document row: ``doc_id``, its ``leaf``, the ``subroot`` of its language, the ``root``, and the ``proof``.

    ``shown`` is the leaf of the row as someone presents it later (by default as it is).  It
    is carried along, to be checked against the proof with ``folded``.
    """
    def part_roots(leaves: pa.Array, places: pa.Array) -> pa.Array:
        return pa.array([_levels(x, n == 1, part)[-1][0] for x, n in zip(leaves.to_pylist(), places.to_pylist())], pa.string())

    leaf = row_hash()
    leaves = stored(documents.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id", leaf.alias("leaf"), (leaf if shown is None else shown).alias("shown")), "leaves")
    parts = (
        numbered(leaves, ["doc_id", "leaf"])
        .groupBy("tree", F.floor(F.col("place") / part).alias("place"), F.ceil(F.col("places") / part).alias("places"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), "doc_id", "leaf", "shown"))).alias("rows")))
    parts = stored(parts.withColumn("digest", F.arrow_udf(part_roots, "string")(F.col("rows.leaf"), F.col("places"))), "parts")
    parts_known = stored(exchanged(parts.select("tree", "place", "places", "digest")), "part-proofs")
    trees = numbered(parts_known.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("below"), "digest"), ["below"])
    trees_known = exchanged(trees.select("tree", "place", "places", "digest")).withColumnRenamed("digest", "root")
    roots = trees.select("below", "place").join(trees_known, "place").select(F.col("below").alias("tree"), "root", F.col("proof").alias("top"))
    above = stored(parts_known.join(roots, "tree").select(
        F.struct("tree", "place").alias("part"), F.col("digest").alias("subroot"), "root", F.concat("proof", "top").alias("above")), "upper-proofs")
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.string()) for c in ("leaf", "shown", "subroot", "root")),
                        ("proof", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))])

    return joined_to_few(parts.withColumn("part", F.struct("tree", "place")), above, "part").select("rows", "places", "subroot", "root", "above").mapInArrow(
        partial(proven, schema=schema, part=part), f"doc_id long, leaf string, shown string, subroot string, root string, proof {PROOF}")
