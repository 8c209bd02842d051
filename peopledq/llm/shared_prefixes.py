"""Finds which of many sets with much in common may be similar, by their rarest members.

Pages made from one template share most of their shingles, yet need not be similar.
If the members of every set stand in one order, two similar sets share a member near
the front of both: with sizes ``n`` and ``m`` that must share ``k`` members, one of the
first ``n - k + 1`` and ``m - k + 1``.  So sets are grouped by the members at their
front.  The order puts members that many sets hold last, so that a template brings two
sets together only if it makes them similar by itself.

``k`` depends on both sizes.  Members that few sets hold are handed on once, for the
smallest ``k``.  Common ones are handed on for each range of sizes that a similar set
can have, under a key that names both ranges, with the side on which the set stands:
sets of one side alone need no comparison under that key.  Only sizes that occur among
the sets count, so that copies of nearly one size need few keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peopledq.llm import texts

#: The sizes of one range differ by up to this factor.
RANGE = 1.02
#: Keys that one batch hands on.
KEYS = 1 << 18


def size_ranges(sizes: DataFrame) -> DataFrame:
    """For each ``node`` the ranges that the ``size`` of its sets fall in: the ``smallest`` and ``largest`` size of each, in order."""
    ranges = sizes.groupBy("node", F.floor(F.log("size") / log(RANGE)).alias("range")).agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    ranges = ranges.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("smallest", "largest"))).alias("ranges"))
    return ranges.select("node", F.col("ranges.smallest").alias("smallest"), F.col("ranges.largest").alias("largest"))


def common_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each ``node``, given ``shingles`` of some of its sets: those found more than once, rarer ones first."""
    def row(node: int, members: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        members, counts = members[counts > 1], counts[counts > 1]
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.int64()), "common": pa.array([members[np.lexsort((members, counts))].tobytes()], pa.binary())})

    node, members, counts = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        for i in range(len(batch)):
            key, shingles = batch["node"][i].as_py(), np.frombuffer(batch["shingles"][i].as_py(), np.uint64)
            if key != node:
                if node is not None:
                    yield row(node, members, counts)
                node, members, counts = key, np.zeros(0, np.uint64), np.zeros(0, np.int64)
            members, place = np.unique(np.concatenate([members, shingles]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, np.ones(len(shingles), np.int64)]), len(members)).astype(np.int64)
    if node is not None:
        yield row(node, members, counts)


def front_keys(shingles: np.ndarray, common: np.ndarray, by_value: np.ndarray, smallest: np.ndarray, largest: np.ndarray, node: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a sorted set, of which any set of the node with at least that similarity has one too, and its side under each.

    The side is -1 where the key is for larger partners, 1 for smaller ones and 0 for others.

    ``common`` stand last, in their order; ``by_value`` sorts them.  ``smallest`` and ``largest`` are the sizes that
    bound each range of the node's sets.
    """
    size = len(shingles)
    shared_with = lambda other: -(-percent * (size + other) // (100 + percent))
    place = np.searchsorted(common, shingles, sorter=by_value)
    is_common = place < len(common)
    is_common[is_common] = common[by_value[place[is_common]]] == shingles[is_common]
    last = common[np.sort(by_value[place[is_common]])]
    few = shingles[~is_common]
    least, most = -(-percent * size // 100), 100 * size // percent
    own = int(np.searchsorted(smallest, size, side="right")) - 1
    others = np.flatnonzero((largest >= least) & (smallest <= most)).tolist()
    from_size = [max(int(smallest[other]), least) for other in others]
    named = lambda members, ranges: texts.mix(members ^ texts.mix(np.array([node], np.int64).view(np.uint64) + np.uint64(ranges), 307))
    keys = [named(few[:size - shared_with(from_size[0]) + 1], 0)]
    sides = [np.zeros(len(keys[0]), np.int8)]
    for other, least_size in zip(others, from_size):
        front = size - shared_with(least_size) + 1 - len(few)
        if front <= 0:  # larger sets must share more still
            break
        keys.append(named(last[:front], 1 + min(own, other) * len(smallest) + max(own, other)))
        sides.append(np.full(len(keys[-1]), np.sign(own - other), np.int8))
    return np.concatenate(keys), np.concatenate(sides)


def keyed_by_front(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """``key``, ``side``, ``class`` and ``apart`` for the sets of each ``leaf``, whose first row holds the common members and the size ranges of its node."""
    held: list[tuple[np.ndarray, np.ndarray, int, bool]] = []
    common = by_value = smallest = largest = None
    n_keys = 0

    def handed_on() -> pa.RecordBatch:
        sizes = [len(keys) for keys, *_ in held]
        return pa.RecordBatch.from_pydict({
            "key": pa.array(np.concatenate([keys for keys, *_ in held]).view(np.int64)),
            "side": pa.array(np.concatenate([sides for _, sides, *_ in held])),
            "class": pa.array(np.repeat(np.array([c for *_, c, _ in held], np.int64), sizes)),
            "apart": pa.array(np.repeat(np.array([a for *_, a in held], bool), sizes))})

    for batch in batches:
        for i in range(len(batch)):
            shingles = np.frombuffer(batch["shingles"][i].as_py(), np.uint64)
            if batch["rank"][i].as_py() == 0:
                common, by_value = shingles, np.argsort(shingles)
                smallest, largest = (np.array(batch[bound][i].as_py(), np.int64) for bound in ("smallest", "largest"))
                continue
            keys, sides = front_keys(shingles, common, by_value, smallest, largest, batch["node"][i].as_py(), percent)
            held.append((keys, sides, batch["class"][i].as_py(), batch["apart"][i].as_py()))
            n_keys += len(keys)
            if n_keys >= KEYS:
                yield handed_on()
                held, n_keys = [], 0
    if held:
        yield handed_on()
