"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its 5-word shingles.  Documents with equal sets form one
class at once, so copies, however many, cost one row each.  The classes are then
joined: in each of several independent trees, a node holds classes that agree on the
minwise shingles along its path.  A node of up to ``leaf`` classes is compared
exhaustively; a larger one branches by two further minwise shingles.  A hash of its path
chooses them, from those of its tree and level, so that branches succeed nearly
independently.  With a similarity of 0.75 a pair then follows at least one branch of a
tree through all levels with a chance of 0.85, and six trees miss about one pair in a
hundred thousand.

A leaf first drops what can't be similar: of 32 minwise shingles, a pair with a
similarity of 0.75 shares fewer than 11 less than once in ten million times.  Links are
then confirmed on the full shingle sets.  A leaf hands on only the links that connect
its documents, never all its pairs.  A large node that hardly
shrinks holds classes that are nearly equal, and further branches would only repeat it.
It is compared in blocks that share a few pivots.  Of what did not join the pivot that most
classes join, a few classes are compared with every block.  More of them, such as pages that
share a template but little else, meet only what they share a rare shingle with
(``shared_prefixes``); groups that are large again are treated like the node.

Documents without words are linked with nothing.  Rows that repeat a ``doc_id`` or have
none are judged each by its own text.  Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peopledq.llm import texts
from peopledq.llm.components import components
from peopledq.llm.shared_prefixes import common_members, keyed_by_front, size_ranges
from peopledq.llm.tables import joined_to_few, one_each, row_key, stored

SHINGLE = 5
TREES = 6
#: Minwise shingles that the nodes of each level choose two of, in every tree anew.
CHOICES = (2, 4, 4, 4, 6, 6, 6)
LEVELS = len(CHOICES)
#: Minwise shingles by which the members of a leaf are compared.
MINIMA = 32
LEAF = 512
#: A large node that keeps this share of its parent holds classes with much in common, which branches part slowly.
KEPT = 0.5
#: Classes that every block of such a node holds.
PIVOTS = 8
#: Classes of such a node that tell which shingles are common there.
SAMPLE = 64
#: How often groups within such nodes are grouped anew.
REGROUPED = 3
#: Equal minwise shingles, of ``MINIMA``, that a pair needs to be compared in full.
ALIKE = 11


#: Odd factors that each put shingles, which are hashes already, in another order.
_FACTORS = texts.mix(np.arange(TREES * sum(CHOICES), dtype=np.uint64), 211) | np.uint64(1)


def _shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every document."""
    data = texts.LOWER[data]
    w = texts.words(data, offsets)
    hashes = texts.span_hashes(data, w.start, w.end)
    runs = texts.runs_hashes(hashes, SHINGLE)
    for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        if b - a >= SHINGLE:
            yield np.unique(runs[a:b - SHINGLE + 1])
        else:
            yield texts.runs_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def sketch(column: pa.Array) -> pa.Array:
    """Per text: the size of its set, 128 bits that name the set, and 32 bits of each minwise shingle, for leaves and for paths."""
    paths = np.zeros((len(column), len(_FACTORS)), np.uint32)
    sizes, names, minima = np.zeros(len(column), np.int64), np.zeros((len(column), 2), np.uint64), np.zeros((len(column), MINIMA), np.uint64)
    for first_row, data, offsets in texts.pieces(column):
        sets = list(_shingle_sets(data, offsets))
        size = np.array([len(s) for s in sets])
        filled = np.flatnonzero(size)
        sizes[first_row:first_row + len(sets)] = size
        if len(filled):
            every, begin = np.concatenate(sets), np.concatenate([[0], np.cumsum(size[filled])[:-1]])
            for k in range(2):
                names[first_row + filled, k] = np.add.reduceat(texts.mix(every, 101 + k), begin)
            for k in range(MINIMA):
                minima[first_row + filled, k] = np.minimum.reduceat(texts.mix(every, k + 1), begin)
            for k, factor in enumerate(_FACTORS):
                paths[first_row + filled, k] = np.minimum.reduceat(every * factor, begin) >> np.uint64(32)
    full = np.arange(len(column) + 1, dtype=np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(sizes), pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(column), [None, pa.py_buffer(names.tobytes())]).cast(pa.binary()),
         pa.ListArray.from_arrays(pa.array(full * MINIMA), pa.array((minima >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel())),
         pa.ListArray.from_arrays(pa.array(full * len(_FACTORS)), pa.array(paths.view(np.int32).ravel()))],
        names=["n_shingles", "name", "minima", "paths"])


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each ``text``: the name of its set, and its sorted distinct shingles as the bytes of 64-bit numbers.

    Sets are larger than their texts, so they are handed on piece by piece.
    """
    for batch in batches:
        for first_row, data, offsets in texts.pieces(batch["text"]):
            sets = list(_shingle_sets(data, offsets))
            names = [np.array([texts.mix(s, 101 + k).sum(dtype=np.uint64) for k in range(2)]).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["wanted"].slice(first_row, len(sets)), pa.array(names, pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["wanted", "name", "shingles"])


def connect(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it is connected with by pairs of at least that similarity."""
    n, size = len(sets), np.array([len(s) for s in sets], np.int64)
    every, owner = np.concatenate(sets), np.repeat(np.arange(n), size)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    number = np.concatenate([[0], np.cumsum(every[1:] != every[:-1])]) if len(every) else np.zeros(0, np.int64)
    often = np.bincount(number, minlength=1)[number] > 1
    owner = owner[often]
    number = np.unique(number[often], return_inverse=True)[1]
    common = np.zeros((n, n), np.int64)
    step = max(1, (1 << 22) // n)
    for a in range(0, len(number), step):
        part = slice(a, a + step)
        which = number[part] - number[a]
        has = np.zeros((int(which[-1]) + 1, n), np.float32)
        has[which, owner[part]] = 1
        if a and number[a] == number[a - 1]:
            # A shingle cut in two: its earlier owners meet the later ones here.
            earlier = owner[np.searchsorted(number, number[a]):a]
            later = owner[part][which == 0]
            common[np.ix_(earlier, later)] += 1
            common[np.ix_(later, earlier)] += 1
        common += (has.T @ has).astype(np.int64)
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    return _first_connected(linked)


def _leaves_of(batches: Iterator[pa.RecordBatch], value: str) -> Iterator[tuple[int, list[int], list]]:
    """Each leaf with its classes and their values; rows come sorted by ``leaf``, which may go on in the next batch."""
    leaf, classes, values = None, [], []
    for batch in (b.slice(i, 256) for b in batches for i in range(0, len(b), 256)):
        for key, number, v in zip(batch["leaf"].to_pylist(), batch["class"].to_pylist(), batch[value].to_pylist()):
            if key != leaf:
                if len(classes) > 1:
                    yield leaf, classes, values
                leaf, classes, values = key, [], []
            classes.append(number)
            values.append(v)
    if len(classes) > 1:
        yield leaf, classes, values


def _in_batches(rows: Iterator[tuple[int, ...]], names: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part)], names=list(names))


def _first_connected(linked: np.ndarray) -> np.ndarray:
    """For each member of a symmetric relation, the first member that it is connected with."""
    first = np.arange(len(linked))
    while True:
        lower = np.minimum(first, np.where(linked, first[None, :], len(linked)).min(axis=1))
        if (lower == first).all():
            return first
        first = lower[lower]


def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of each leaf that may be similar to another: groups named by a hash of their classes."""
    def rows() -> Iterator[tuple[int, int]]:
        for _, classes, minima in _leaves_of(batches, "minima"):
            m = np.array(minima, np.int32)
            group = _first_connected((m[:, None, :] == m[None, :, :]).sum(axis=2) >= ALIKE)
            numbers = np.array(classes, np.int64)
            for g in np.flatnonzero(np.bincount(group) > 1).tolist():
                inside = numbers[group == g]
                name = int(texts.mix(inside.view(np.uint64)).sum(dtype=np.uint64).view(np.int64))
                yield from ((name, c) for c in inside.tolist())

    return _in_batches(rows(), ("leaf", "class"))


def compare_leaves(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of the classes of each leaf, ``b``, to the first similar one there, ``a``."""
    def rows() -> Iterator[tuple[int, int, int]]:
        for leaf, classes, shingles in _leaves_of(batches, "shingles"):
            first = connect([np.frombuffer(s, np.uint64) for s in shingles], percent).tolist()
            yield from ((leaf, classes[j], classes[i]) for i, j in enumerate(first) if i != j)

    return _in_batches(rows(), ("leaf", "a", "b"))


def _children(level: int) -> Column:
    """The nodes that a class goes to from ``node`` in ``tree``: one for each of the two minwise shingles it branches by."""
    n = CHOICES[level]
    pair = F.pmod(F.xxhash64("node", "tree", F.lit(level)), F.lit(n * (n - 1))).cast("int")
    one = pair % n
    other = (one + 1 + F.floor(pair / n).cast("int")) % n
    at = lambda choice: F.col("tree") * sum(CHOICES) + sum(CHOICES[:level]) + choice
    return F.explode(F.array(*[F.xxhash64("node", "tree", at(c), F.get("paths", at(c))) for c in (one, other)]))


def _leaves(classes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Members of the small nodes (``leaf``, ``class``), equal nodes once, and (``node``, ``class``) of those that stay large."""
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    members = classes.select("class", "paths", trees).withColumns({"node": F.lit(0).cast("long"), "n": F.lit(None).cast("long")})
    leaves, equal = [], []
    for level in range(LEVELS):
        members = stored(members.select("class", "tree", F.col("n").alias("parent"), _children(level).alias("node")), "branches")
        nodes = stored(
            members.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("class")).alias("leaf"), F.min(F.xxhash64("class")).alias("least"), F.min("parent").alias("parent"))
            .where("n > 1"), "nodes")
        # Nodes are named by what they hold, so equal ones become one.
        leaves.append(joined_to_few(members, nodes.where(F.col("n") <= LEAF).select("node", "leaf"), "node").select("leaf", "class"))
        is_large = F.col("n") > LEAF
        is_last = F.lit(level == LEVELS - 1) | F.coalesce(F.col("n") >= KEPT * F.col("parent"), F.lit(False))
        ended, going_on = nodes.agg(F.count_if(is_large & is_last), F.count_if(is_large & ~is_last)).first()
        if ended:
            # Nodes of several trees hold nearly the same classes; those with the same least one are merged.
            equal.append(joined_to_few(members, nodes.where(is_large & is_last).select("node", "least"), "node").select(F.col("least").alias("node"), "class"))
        if not going_on:
            break
        large = nodes.where(is_large & ~is_last).select("node", "n")
        members = joined_to_few(classes.select("class", "paths"), stored(joined_to_few(members.drop("parent"), large, "node"), "going-on"), "class")
    return reduce(DataFrame.unionByName, leaves).distinct(), stored(reduce(DataFrame.unionByName, equal).distinct(), "large-nodes") if equal else None


def _compared(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``leaf``, ``a``, ``b`` that connect the members (``leaf``, ``class``, ``rank``), a stored table, of each leaf to the first by rank."""
    together = joined_to_few(sets, members, "class").select("leaf", "rank", "class", "shingles").repartition("leaf").sortWithinPartitions("leaf", "rank", "class")
    return together.mapInArrow(lambda batches: compare_leaves(batches, percent), "leaf long, a long, b long")


def _maybe_similar(leaves: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of each leaf (``leaf``, ``class``) in groups that may be similar, stored."""
    leaves = leaves.join(classes.select("class", "minima"), "class").repartition("leaf").sortWithinPartitions("leaf")
    return stored(leaves.select("leaf", "class", "minima").mapInArrow(alike, "leaf long, class long").distinct(), "leaves")


def _drawn(members: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` classes of each node: the first of each of ``n`` parts, so that no task orders a whole node."""
    part = F.pmod(F.xxhash64("class", F.lit(1)), F.lit(n))
    return members.groupBy("node", part.alias("rank")).agg(F.min_by("class", F.xxhash64("class")).alias("class"))


def _large_nodes(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, regrouped: int = 0) -> DataFrame:
    """Links within nodes (``node``, ``class``) of any size.

    Every block is compared together with the node's pivots.  Classes that join the
    same pivot need no comparison with one another.  Where few others are left, they are
    compared with every block, else with the classes that they share a rare shingle with.
    """
    order = F.xxhash64("class")
    blocks_of = lambda size: F.ceil(F.count(F.lit(1)) / size).cast("int")
    leaf = F.xxhash64("node", "block")
    nodes = members.groupBy("node").agg(blocks_of(LEAF).alias("blocks"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    pivots = _drawn(members, PIVOTS).join(nodes, "node").select("node", "class", "rank", every_block)
    members = stored(joined_to_few(members, stored(nodes, "blocks"), "node").select("node", "class", "blocks", F.pmod(order, "blocks").cast("int").alias("block")), "blocks")
    first = members.select("node", "class", F.lit(PIVOTS).cast("long").alias("rank"), "block").unionByName(pivots)
    first = stored(first.groupBy(leaf.alias("leaf"), "class").agg(F.min("rank").alias("rank")), "with-pivots")
    links = stored(_compared(first, sets, percent), "pivot-links")
    joined = members.withColumn("leaf", leaf).join(links.select("leaf", F.col("b").alias("class"), "a"), ["leaf", "class"], "left")
    joined = stored(joined.select("node", "class", "blocks", "block", F.coalesce("a", "class").alias("pivot")), "joined")
    main = joined.groupBy("node", "pivot").count().groupBy("node").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("main"))
    joined = joined_to_few(joined, stored(main, "main-pivots"), "node").withColumn("apart", F.col("pivot") != F.col("main"))
    groups = stored(joined.where("apart").groupBy("node").agg(blocks_of(LEAF // 2).alias("groups"), F.first("blocks").alias("blocks")), "apart")
    is_crowded = (F.col("groups") > 1) & F.lit(regrouped < REGROUPED)
    if not groups.where(is_crowded).isEmpty():
        crowded = stored(joined_to_few(joined.drop("blocks"), groups.where(is_crowded), "node").select("node", "class", "block", "apart"), "crowded")
        links = links.unionByName(_by_rare_shingles(crowded, classes, sets, percent, regrouped))
    groups = groups.where(~is_crowded)
    apart = joined_to_few(joined.where("apart").select("node", "class"), groups, "node").select(
        "node", F.pmod(order, "groups").cast("int").alias("group"), "class", every_block)
    others = joined_to_few(members.select("node", "class", "block"), groups.select("node", "groups"), "node").select(
        "node", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), "class", "block")
    second = stored(apart.unionByName(others).select(F.xxhash64("node", "group", "block").alias("leaf"), "class").distinct(), "with-apart")
    return links.unionByName(_compared(second.withColumn("rank", F.lit(0)), sets, percent))


def _by_rare_shingles(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, regrouped: int) -> DataFrame:
    """Links of the members that are ``apart`` (``node``, ``class``, ``block``, ``apart``), a stored table, to any member of their node."""
    drawn = joined_to_few(sets, stored(_drawn(members, SAMPLE), "drawn"), "class").select("node", "shingles").repartition("node").sortWithinPartitions("node")
    common = stored(drawn.mapInArrow(common_members, "node long, common binary"), "common-shingles")
    ranges = size_ranges(members.join(classes, "class").select("node", F.col("n_shingles").alias("size")))
    heads = members.select("node", "block").distinct().join(common, "node").join(ranges, "node").select(
        "node", "block", F.lit(0).alias("rank"), F.lit(None).cast("long").alias("class"), F.lit(None).cast("boolean").alias("apart"), F.col("common").alias("shingles"), "smallest", "largest")
    rows = heads.unionByName(joined_to_few(sets, members, "class").select("node", "block", F.lit(1).alias("rank"), "class", "apart", "shingles"), allowMissingColumns=True)
    rows = rows.repartition("node", "block").sortWithinPartitions("node", "block", "rank")
    keyed = stored(rows.mapInArrow(lambda batches: keyed_by_front(batches, percent), "key long, side tinyint, class long, apart boolean"), "fronts")
    # Keys with the same classes become one leaf; large ones with the same least class are merged.
    groups = stored(keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("class")).alias("leaf"), F.min(F.xxhash64("class")).alias("least"), F.max("apart").alias("apart"), F.min("side").alias("smaller"), F.max("side").alias("larger"))
        .where("n > 1 and apart and smaller <= 0 and larger >= 0").select("key", "n", "leaf", "least"), "front-groups")
    small = joined_to_few(keyed, groups.where(F.col("n") <= LEAF).select("key", "leaf"), "key").select("leaf", "class").distinct()
    links = _compared(_maybe_similar(small, classes).withColumn("rank", F.lit(0)), sets, percent)
    large = groups.where(F.col("n") > LEAF).select("key", F.col("least").alias("node"))
    if large.isEmpty():
        return links
    large = stored(joined_to_few(keyed, large, "key").select("node", "class").distinct(), "large-groups")
    return links.unionByName(_large_nodes(large, classes, sets, percent, regrouped + 1))


def near_duplicates(documents: DataFrame, *, percent: int = 75) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_shingles``, ``component_id``, ``row`` and ``kept``.

    ``component_id`` is the least ``doc_id`` of its near-duplicates.  ``row`` is its ``row_key``; ``kept`` are the rows
    with one key in each group of near-duplicates, of those with the least ``doc_id``.
    """
    rows = documents.select("doc_id", row_key().alias("row"), F.arrow_udf(sketch, "n_shingles long, name binary, minima array<int>, paths array<int>")("text").alias("s"))
    rows = stored(rows.select("doc_id", "row", "s.*", F.xxhash64("s.name").alias("class")), "sketches")
    # Equal sets have equal minima, so any row's will do.
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    classes = stored(rows.where("n_shingles > 0").groupBy("class").agg(F.min(first).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("minima").alias("minima"), F.first("paths").alias("paths")), "classes")
    leaves, large = _leaves(classes)
    leaves = _maybe_similar(leaves, classes)
    needed = leaves.select("class") if large is None else leaves.select("class").union(large.select("class"))
    needed = stored(needed.distinct().join(classes, "class").select("first.row", F.col("class").alias("wanted")), "compared")
    texts_of = joined_to_few(documents.select(row_key().alias("row"), "text"), needed, "row")
    sets = texts_of.select("wanted", "text").mapInArrow(shingle_sets, "wanted long, name binary, shingles binary")
    sets = stored(sets.where(F.xxhash64("name") == F.col("wanted")).select(F.col("wanted").alias("class"), "shingles"), "shingle-sets")
    sets = one_each(sets, needed, "class")
    links = _compared(leaves.withColumn("rank", F.lit(0)), sets, percent)
    if large is not None:
        links = links.unionByName(_large_nodes(large, classes, sets, percent))
    grouped = classes.select("class", "first").join(components(links).withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    least = grouped.groupBy("component").agg(F.min("first").alias("least"))
    return rows.join(grouped.join(least, "component").select("class", "least"), "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("least").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        "row", F.coalesce(F.col("row") == F.col("least.row"), F.lit(True)).alias("kept"))


def keep_first(documents: DataFrame, *, percent: int = 75) -> DataFrame:
    """One row of ``documents`` for each group of near-duplicates, one with the least ``doc_id``, with its columns."""
    kept = near_duplicates(documents, percent=percent).where("kept").select("row").distinct()
    rows = documents.select(row_key().alias("row"), F.struct("*").alias("document")).join(kept, "row")
    # A repeated row is a copy like any other.
    return rows.dropDuplicates(["row"]).select("document.*")
