"""Removes long strings that occur more than once in a corpus, by sorted suffixes.

Suffixes of a whole corpus can't meet in one task, so they are dealt out first.  Every
string of ``LENGTH`` bytes is keyed by the least hash among its 32-byte substrings.
Equal strings have equal keys, and neighbouring strings mostly share theirs, so a key
stands for a short stretch of text.  A key that occurs once can hold no repeat.
Stretches that are equal as a whole are repeats as a whole.  What remains, one copy of
each stretch whose key has others, is sorted.  A phrase that very many documents share
gives one key to more stretches than a task should hold.  Their strings are compared by
128-bit hashes instead, which spreads them over all tasks.

The sort has two stages.  Only suffixes smaller than their successors are sorted
directly.  All others follow from one scan over the buckets of first bytes, because a
suffix stands behind its successor's place.  Neighbours in the order are then compared
for their common prefix.

Texts are UTF-8 bytes; null is empty.  Strings never cross documents.  All occurrences
go, the first one too, judged on the input as it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from peopledq.llm import texts
from peopledq.llm.tables import joined_to_few, one_each, row_key, stored

LENGTH = 400
GRAM = 32
#: Bytes of stretches that are sorted at once; stretches of one key stay together, and a key with more isn't sorted.
SORTED_BYTES = 1 << 20
#: A string that occurs more often is looked up where its occurrences are, so that they needn't meet.
OFTEN = 1000
#: Other values for the bytes, for a second hash.
_OTHER = np.argsort(texts.mix(np.arange(256, dtype=np.uint64))).astype(np.uint8)
#: Strings that are held for sorting at once, besides those that begin with the same eight bytes.
SORTED_STRINGS = 1 << 15


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_come[:n - width + 1], so_far[width - 1:n])


def stretches(column: pa.Array) -> pa.Array:
    """Per text: stretches of ``size`` consecutive strings with the same key, where each starts, a hash of its bytes, and
    whether its key occurs in it more than once."""
    fields = {"key": np.int64, "bytes": np.int64, "start": np.int32, "size": np.int32, "twice": bool}
    found: dict[str, list[np.ndarray]] = {f: [np.empty(0, t)] for f, t in fields.items()}
    per_text = np.zeros(len(column), np.int64)
    for first_row, data, offsets in texts.pieces(column):
        rows = np.flatnonzero(np.diff(offsets) >= LENGTH)
        if not len(rows):
            continue
        grams = data.astype(np.uint64) + np.uint64(1)
        step, width = 0x9E3779B97F4A7C15, 1
        while width < GRAM:
            grams = grams[:-width] * np.uint64(step) + grams[width:]
            step, width = step * step % (1 << 64), 2 * width
        grams = texts.mix(grams)
        keys = _least_in_windows(grams, LENGTH - GRAM + 1)
        first, last = offsets[rows], offsets[rows + 1] - LENGTH
        inside = np.zeros(len(keys) + 1, np.int8)
        inside[first] += 1
        inside[last + 1] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        begins = inside.copy()
        begins[1:] &= keys[1:] != keys[:-1]
        begins[first] = True
        start = np.flatnonzero(begins)
        row = np.searchsorted(offsets, start, "right") - 1
        end = np.minimum(np.append(start[1:], len(keys)), offsets[row + 1] - LENGTH + 1)
        # The key's substring leaves at the front, and the key stays: it occurs again further on.
        leaves = np.concatenate([[0], np.cumsum(grams[:len(keys)] == keys)])
        found["key"].append(keys[start].view(np.int64))
        found["bytes"].append(texts.span_hashes(data, start, end + LENGTH - 1).view(np.int64))
        found["start"].append((start - offsets[row]).astype(np.int32))
        found["size"].append((end - start).astype(np.int32))
        found["twice"].append(leaves[end - 1] > leaves[start])
        per_text[first_row:first_row + len(offsets) - 1] = np.bincount(row, minlength=len(offsets) - 1)
    items = pa.StructArray.from_arrays([pa.array(np.concatenate(v)) for v in found.values()], names=list(found))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32)), items)


def _sorted_directly(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Positions in the order of the ``LENGTH`` bytes from there: by the first eight at once, then in parts by all."""
    text = data.tobytes()
    heads = np.ndarray(len(data), ">u8", text + bytes(7), strides=(1,))[at].astype(np.uint64)
    order = np.argsort(heads, kind="stable")
    at, heads = at[order], heads[order]
    changes = np.append(np.flatnonzero(heads[1:] != heads[:-1]) + 1, len(at))
    begin = 0
    while begin < len(at):
        end = int(changes[min(np.searchsorted(changes, begin + SORTED_STRINGS), len(changes) - 1)])
        at[begin:end] = sorted(at[begin:end].tolist(), key=lambda i: text[i:i + LENGTH])
        begin = end
    return at


def suffix_order(data: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted positions in the order of the first ``LENGTH`` bytes of their suffixes, sorted in two stages."""
    n = len(data)
    # Where a run of one byte ends decides for the whole run; the last run is not smaller.
    ends = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    rises = np.append(data[ends[:-1]] < data[ends[:-1] + 1], False)
    smaller = np.repeat(rises, np.diff(ends, prepend=-1))

    # A suffix that isn't smaller needs its successors up to the next that is.
    stops = np.append(np.flatnonzero(smaller), n - 1)
    last = np.flatnonzero(wanted & ~np.append(wanted[1:], False))
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, last, 1)
    np.add.at(change, stops[np.searchsorted(stops, last)] + 1, -1)
    needed = wanted | (np.cumsum(change[:-1]) > 0)

    direct = _sorted_directly(data, np.flatnonzero(needed & smaller))
    bounds = np.searchsorted(data[direct], np.arange(257))

    larger = needed & ~smaller
    behind: list[list[np.ndarray]] = [[] for _ in range(256)]
    if larger[n - 1]:
        behind[data[n - 1]].append(np.array([n - 1]))
    order = []
    for c in range(256):
        bucket = behind[c]
        fresh = np.concatenate(bucket) if bucket else np.empty(0, np.int64)
        whole = [fresh]
        while len(fresh):
            before = fresh[fresh > 0] - 1
            fresh = before[larger[before] & (data[before] == c)]
            whole.append(fresh)
        whole = np.concatenate([*whole, direct[bounds[c]:bounds[c + 1]]])
        order.append(whole)
        before = whole[whole > 0] - 1
        before = before[larger[before] & (data[before] > c)]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        sizes = np.bincount(first, minlength=256)
        ends = np.cumsum(sizes)
        for d in np.flatnonzero(sizes):
            behind[d].append(before[ends[d] - sizes[d]:ends[d]])
    order = np.concatenate(order)
    return order[wanted[order]]


def repeated(data: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which wanted positions start a string of ``LENGTH`` bytes that another wanted position starts too."""
    order = suffix_order(data, wanted)
    words = np.ndarray(len(data) - 7, np.uint64, data.tobytes(), strides=(1,))
    same = np.arange(len(order) - 1)
    for i in range(0, LENGTH, 8):
        same = same[words[order[same] + i] == words[order[same + 1] + i]]
    out = np.zeros(len(data), bool)
    out[order[same]] = out[order[same + 1]] = True
    return out


def sort_stretches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The strings of each stretch that others repeat, as ranges ``begin`` to ``end``; rows come sorted by ``key`` and ``bytes``."""
    held, size = [], 0

    def ranges() -> pa.RecordBatch:
        data = np.frombuffer(b"".join(h[3] for h in held), np.uint8)
        start = np.cumsum([0, *(len(h[3]) for h in held)])
        change = np.zeros(len(data) + 1, np.int8)
        change[start[:-1]] += 1
        change[start[:-1] + [h[2] for h in held]] -= 1
        hit = np.concatenate([[False], repeated(data, np.cumsum(change[:-1], dtype=np.int8).astype(bool)), [False]])
        begin, end = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
        of = np.searchsorted(start, begin, "right") - 1
        return pa.RecordBatch.from_arrays(
            [pa.array([held[i][0] for i in of], pa.int64()), pa.array([held[i][1] for i in of], pa.int64()),
             pa.array((begin - start[of]).astype(np.int32)), pa.array((end - start[of]).astype(np.int32))], schema=schema)

    for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
        for row in zip(*(batch[c].to_pylist() for c in ("key", "bytes", "size", "stretch"))):
            if held and row[:2] == held[-1][:2]:
                continue  # a row of the table that occurs again
            if size >= SORTED_BYTES and row[0] != held[-1][0]:
                yield ranges()
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield ranges()


def slices(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The bytes of each ``text``'s stretches, a row each.  They overlap, so few texts are cut at a time."""
    for batch in (b.slice(i, 64) for b in batches for i in range(0, len(b), 64)):
        rows = []
        for text, parts in zip(batch["text"], batch["parts"].to_pylist()):
            raw = text.as_py().encode()
            rows += ((p["key"], p["bytes"], p["size"], raw[p["start"]:p["start"] + p["size"] + LENGTH - 1]) for p in parts)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def string_hashes(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Two hashes of every string in each ``text``'s stretches, and its place ``at`` in its stretch."""
    for batch in batches:
        for text, parts in zip(batch["text"], batch["parts"].to_pylist()):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            size = np.array([p["size"] for p in parts])
            at = np.concatenate([np.arange(n) for n in size])
            start = np.repeat([p["start"] for p in parts], size) + at
            hashes = [texts.span_hashes(d, start, start + LENGTH).view(np.int64) for d in (data, _OTHER[data])]
            names = [np.repeat(np.array([p[c] for p in parts], np.int64), size) for c in ("key", "bytes")]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([*hashes, *names, at], schema)], schema=schema)


def repeated_by_hash(strings: DataFrame) -> DataFrame:
    """The ranges ``begin`` to ``end`` of each stretch (``key``, ``bytes``) whose strings occur at another place too."""
    name, place = ["one", "other"], F.xxhash64("key", "bytes", "at")
    # A row of the table that occurs again has the same place.
    again = strings.groupBy(name).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    again = stored(again.select(*name, "n"), "repeated-strings")
    often = again.where(F.col("n") > OFTEN).select(*name, F.lit(True).alias("often"))
    looked_up = strings.join(F.broadcast(often), name, "left")
    hits = looked_up.where("often").select("key", "bytes", "at").unionByName(
        looked_up.where("often is null").join(again.where(F.col("n") <= OFTEN), name).select("key", "bytes", "at")).distinct()
    run = F.col("at") - F.row_number().over(Window.partitionBy("key", "bytes").orderBy("at"))
    return hits.withColumn("run", run).groupBy("key", "bytes", "run").agg(
        F.min("at").alias("begin"), (F.max("at") + 1).alias("end")).drop("run")


def cut(text: pa.Array, parts: pa.Array) -> pa.Array:
    """What is left of each text without the bytes from ``begin`` to ``end`` of its parts, and how much went; null without parts.

    The hash is that of all bytes left.  The text lacks characters of which a part took only some bytes.
    """
    out = []
    for t, ps in zip(text, parts.to_pylist()):
        if ps is None:
            out.append(None)
            continue
        raw, kept, at, spans = t.as_py().encode(), [], 0, 0
        for begin, end in sorted((p["begin"], p["end"]) for p in ps):
            spans += begin > at or not spans
            if begin > at:
                kept.append(raw[at:begin])
            at = max(at, end)
        kept.append(raw[at:])
        out.append({
            "n_removed": len(raw) - sum(map(len, kept)), "n_spans": spans, "kept_sha256": hashlib.sha256(b"".join(kept)).hexdigest(),
            "text": "".join(k.decode(errors="ignore") for k in kept)})
    return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("text", pa.string())]))


def repeats(documents: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the hash ``kept_sha256`` of what is left, and its ``text``."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.select(
        row_key().alias("row"), F.sha2(text, 256).alias("sha256"),
        F.arrow_udf(stretches, "array<struct<key: long, bytes: long, start: int, size: int, twice: boolean>>")(text).alias("parts")), "stretches")
    # Copies of a whole text count once from here on; the number names it.
    distinct = stored(
        rows.groupBy("sha256").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), F.first("parts").alias("parts"))
        .withColumn("text_no", F.monotonically_increasing_id()), "distinct-texts")

    every = distinct.select("text_no", F.inline("parts"))
    keys = every.groupBy("key").agg(F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("n")).where("n > 1").select("key")
    shared = stored(every.join(keys, "key"), "shared-stretches")
    pieces = shared.groupBy("key", "bytes").agg(
        F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice"), F.min(F.struct("text_no", "start", "size")).alias("one"))
    pieces = stored(pieces, "pieces")
    held = F.sum(F.col("one.size") + (LENGTH - 1))
    contested = pieces.groupBy("key").agg(
        F.count(F.lit(1)).alias("kinds"), F.max("twice").alias("any_twice"), (held > SORTED_BYTES).alias("crowded")).where("kinds > 1 or any_twice")
    contested = stored(contested.select("key", "crowded"), "contested")

    wanted = stored(distinct.join(shared.select("text_no").distinct(), "text_no").select("row", "sha256", "text_no"), "wanted")
    bodies = stored(
        joined_to_few(documents.select(row_key().alias("row"), "text"), wanted, "row").where(F.sha2("text", 256) == F.col("sha256"))
        .select("text_no", "text"), "shared-texts")
    bodies = one_each(bodies, wanted, "text_no")

    def asked(keys: DataFrame) -> DataFrame:
        parts = pieces.join(keys, "key").select("one.text_no", F.struct("key", "bytes", "one.start", "one.size").alias("part"))
        return bodies.join(parts.groupBy("text_no").agg(F.collect_list("part").alias("parts")), "text_no").select("text", "parts")

    sliced = pa.schema([("key", pa.int64()), ("bytes", pa.int64()), ("size", pa.int32()), ("stretch", pa.binary())])
    schema = pa.schema([("key", pa.int64()), ("bytes", pa.int64()), ("begin", pa.int32()), ("end", pa.int32())])
    ranges = (
        asked(contested.where("not crowded"))
        .mapInArrow(partial(slices, schema=sliced), "key long, bytes long, size int, stretch binary")
        .repartition("key").sortWithinPartitions("key", "bytes")
        .mapInArrow(partial(sort_stretches, schema=schema), "key long, bytes long, begin int, end int"))
    crowded = contested.where("crowded")
    if not crowded.isEmpty():
        hashed = pa.schema([("one", pa.int64()), ("other", pa.int64()), ("key", pa.int64()), ("bytes", pa.int64()), ("at", pa.int32())])
        strings = asked(crowded).mapInArrow(partial(string_hashes, schema=hashed), "one long, other long, key long, bytes long, at int")
        ranges = ranges.unionByName(repeated_by_hash(stored(strings, "strings")))
    ranges = ranges.unionByName(pieces.where("n > 1").select("key", "bytes", F.lit(0).alias("begin"), F.col("one.size").alias("end")))

    marks = shared.join(ranges, ["key", "bytes"]).groupBy("text_no").agg(F.collect_set(F.struct(
        (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end") + (LENGTH - 1)).alias("end"))).alias("parts"))
    marks = distinct.select("text_no", "sha256", "copies").join(marks, "text_no", "left").drop("text_no")
    n_bytes = F.octet_length("text").cast("long")
    whole = F.array(F.struct(F.lit(0).alias("begin"), F.octet_length("text").alias("end")))
    parts = F.when((F.col("copies") > 1) & (n_bytes >= LENGTH), whole).otherwise(F.col("parts"))
    left = F.arrow_udf(cut, "n_removed long, n_spans long, kept_sha256 string, text string")(F.when(F.col("parts").isNotNull(), F.col("text")), "parts")
    return (
        documents.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("sha256")).join(marks, "sha256")
        .withColumn("parts", parts).withColumn("left", left).select(
            "doc_id", n_bytes.alias("n_bytes"),
            F.coalesce("left.n_removed", F.lit(0)).alias("n_removed"), F.coalesce("left.n_spans", F.lit(0)).alias("n_spans"),
            F.coalesce("left.kept_sha256", "sha256").alias("kept_sha256"), F.coalesce("left.text", "text").alias("text")))
