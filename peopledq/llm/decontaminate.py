"""Finds passages of benchmark items inside documents with the Wu-Manber multi-pattern search.

Texts become words of ASCII letters, digits and non-ASCII characters, A-Z
lower-cased.  The patterns are all runs of 13 consecutive words of an item, or the
whole item if it is shorter.  Shift tables over blocks of bytes tell how far the
search may skip; where it may not, the block's bucket names the patterns to compare
directly.  All documents of a piece are searched at once: every stretch that one
full skip covers has a position of its own, and all positions advance together.

The benchmark is sent to the executors in blocks of limited size, and each block is
searched in turn, so any size of benchmark works.  Null and empty texts have no words
and no hits; repeated items and repeated documents are each reported.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peopledq.llm import texts

WINDOW = 13
#: Bytes of benchmark text that are searched for at once.
BLOCK_BYTES = 1 << 20

_codes = np.arange(256)
PARTING = (_codes < 48) | ((_codes > 57) & (_codes < 97)) | ((_codes > 122) & (_codes < 128))


def _block_codes(data: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes that end at each position, as one number."""
    code = np.zeros(len(end), np.uint64)
    for j in range(width):
        code = (code << np.uint64(8)) | data[end - j].astype(np.uint64)
    return code


class Patterns:
    """Shift and bucket tables for patterns of at least ``shortest`` bytes."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.shortest = min(map(len, patterns))
        self.width = min(8, self.shortest)
        self.skip = self.shortest - self.width + 1
        heads = np.frombuffer(b"".join(p[:self.shortest] for p in patterns), np.uint8)
        starts = np.arange(len(patterns)) * self.shortest
        self.bits = max(12, int(16 * len(patterns) * self.skip).bit_length())
        self.shift = np.full(1 << self.bits, self.skip, np.int32)
        self.buckets: dict[int, list[int]] = defaultdict(list)
        for left in range(self.skip - 1, -1, -1):
            codes = _block_codes(heads, starts + self.shortest - 1 - left, self.width)
            self.shift[self._slot(codes)] = left
        for i, code in enumerate(codes.tolist()):
            self.buckets[code].append(i)

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return texts.mix(codes) >> np.uint64(64 - self.bits)

    def find(self, data: np.ndarray) -> list[tuple[int, int]]:
        """Every occurrence, as first byte and pattern."""
        at = np.arange(self.shortest - 1, len(data), self.skip)
        limit = np.minimum(at + self.skip, len(data))
        found = []
        while len(at):
            codes = _block_codes(data, at, self.width)
            shift = self.shift[self._slot(codes)]
            hit = shift == 0
            for end, code in zip(at[hit].tolist(), codes[hit].tolist()):
                start = end - self.shortest + 1
                for i in self.buckets.get(code, ()):
                    pattern = self.patterns[i]
                    if data[start:start + len(pattern)].tobytes() == pattern:
                        found.append((start, i))
            at = at + np.maximum(shift, 1)
            going = at < limit
            at, limit = at[going], limit[going]
        return found


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, texts.Words]:
    """Documents as `` word word ... `` with single blanks, parted by line feeds, and where each word begins there."""
    lower = texts.LOWER[data]
    w = texts.words(lower, offsets, PARTING)
    length = w.end - w.start
    before = np.concatenate([[0], np.cumsum(length)])
    begin = before[:-1] + np.arange(1, len(length) + 1) + 2 * w.row
    out = np.full(int(before[-1]) + len(length) + 2 * (len(offsets) - 1), 32, np.uint8)
    out[before[w.first[1:]] + w.first[1:] + 2 * np.arange(len(offsets) - 1) + 1] = 10
    inside = np.arange(before[-1]) - np.repeat(before[:-1], length)
    out[np.repeat(begin, length) + inside] = lower[np.repeat(w.start, length) + inside]
    return out, begin, w


@lru_cache(maxsize=4)
def _index(items: tuple[tuple[str, str], ...]) -> tuple[list[Patterns], list[list[tuple[int, list[str]]]]]:
    """Searches for long and for short patterns, and the word count and items of every pattern."""
    owners: dict[tuple[str, int], list[str]] = defaultdict(list)
    for item, text in items:
        raw = np.frombuffer(text.encode(), np.uint8)
        line, _, w = plain(raw, np.array([0, len(raw)]))
        found = line.tobytes().split()
        for i in range(max(1, len(found) - WINDOW + 1) if found else 0):
            part = found[i:i + WINDOW]
            owners[b" " + b" ".join(part) + b" ", len(part)].append(item)
    searches, meaning = [], []
    for wanted in (lambda n: n >= 32, lambda n: 12 <= n < 32, lambda n: n < 12):
        group = [k for k in owners if wanted(len(k[0]))]
        if group:
            searches.append(Patterns([p for p, _ in group]))
            meaning.append([(n, sorted(set(owners[p, n]))) for p, n in group])
    return searches, meaning


def search(column: pa.Array, items: tuple[tuple[str, str], ...]) -> pa.Array:
    """Per text: its words, the runs of words inside occurrences (end exclusive), and the items that occur."""
    searches, meaning = _index(items)
    n_words, runs, occurring = np.zeros(len(column), np.int64), [[] for _ in range(len(column))], [[] for _ in range(len(column))]
    for first_row, data, offsets in texts.pieces(column):
        line, begin, w = plain(data, offsets)
        n_words[first_row:first_row + len(offsets) - 1] = np.diff(w.first)
        hits = [(start, *meant[i]) for s, meant in zip(searches, meaning) for start, i in s.find(line)]
        if not hits:
            continue
        hits.sort(key=lambda h: h[0])
        words = np.searchsorted(begin, [h[0] + 1 for h in hits]).tolist()
        rows = w.row[words].tolist()
        for word, row, (_, length, names) in zip(words, rows, hits):
            own, first = runs[first_row + row], word - int(w.first[row])
            if own and first <= own[-1]["end"]:
                own[-1]["end"] = max(own[-1]["end"], first + length)
            else:
                own.append({"start": first, "end": first + length})
            occurring[first_row + row].extend(names)
    return pa.StructArray.from_arrays(
        [pa.array(n_words), pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
         pa.array([sorted(set(x)) for x in occurring], pa.list_(pa.string()))],
        names=["n_words", "runs", "items"])


def _searched(text: str, items: tuple[tuple[str, str], ...]) -> Column:
    def apply(column: pa.Array) -> pa.Array:
        return search(column, items)

    return F.arrow_udf(apply, "n_words long, runs array<struct<start: long, end: long>>, items array<string>")(text)


def with_hits(documents: DataFrame, benchmark: DataFrame, hits: str = "hits") -> DataFrame:
    """Adds the column ``hits``: ``n_words``, ``n_hit`` (words inside occurrences) and ``items`` (ids as text, sorted)."""
    items = benchmark.where(F.length("text") > 0).select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text")
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    found = [
        _searched("text", tuple(sorted(map(tuple, items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()))))
        for b in range(blocks)]
    names = [f"{hits}_{b}" for b in range(blocks)]
    # Runs of several blocks may overlap; sorted by start, each adds only what lies beyond the furthest end so far.
    runs = F.array_sort(F.flatten(F.array(*[F.col(f"{n}.runs") for n in names])))
    zero = F.lit(0).cast("long")
    covered = F.aggregate(
        runs, F.struct(zero.alias("n"), zero.alias("until")),
        lambda a, r: F.struct((a["n"] + F.greatest(zero, r["end"] - F.greatest(r["start"], a["until"]))).alias("n"),
                              F.greatest(a["until"], r["end"]).alias("until")),
        lambda a: a["n"])
    return documents.withColumns(dict(zip(names, found))).withColumn(hits, F.struct(
        F.col(f"{names[0]}.n_words").alias("n_words"), covered.alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{n}.items") for n in names])))).alias("items"))).drop(*names)


def contaminated(hits: str = "hits") -> Column:
    """At least a twentieth of the words, and one at least, lie inside benchmark passages."""
    return (F.col(f"{hits}.n_hit") > 0) & (20 * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are not contaminated, with their columns."""
    rows = documents.select(F.struct("*").alias("document"), "text")
    return with_hits(rows, benchmark).where(~contaminated()).select("document.*")
