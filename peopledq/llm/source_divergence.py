"""Audits how far the sources of each language differ in their words.

Words are runs of letters and non-ASCII bytes, with A-Z lower-cased.  A language keeps the
terms that at least ``LEAST_DOCUMENTS`` of its documents hold.  The sorted terms are built
into minimal acyclic transducers, blocks of at most ``BLOCK`` terms each.  Then all texts
are counted anew: their words stream through the transducer of their block and come out as
lexicographic ordinals, so later steps shuffle and compare numbers, not words.

A source gives a kept term ``p = 1 + floor(10**9 * (count + 1) / (words + terms))``, and
the distance of ``p`` from ``q`` is ``floor((p - q)**2 / q)``.  All of it is integer work.
Sources are compared with every other source of their language by the sum over all kept
terms, and with the language as a whole term by term.

Null texts, languages and sources count as empty ones.  A language without kept terms has
distance 0 between its sources.  An empty table gives an empty audit.
"""

from __future__ import annotations

import pickle
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from peopledq.llm import term_transducer, texts
from peopledq.llm.tables import stored

LEAST_DOCUMENTS = 3
BLOCK = 1 << 17
#: Terms listed for each source.
TOP_TERMS = 200
#: Bytes of text whose words are counted before they are handed on.
COUNTED = 1 << 22
#: Counts that are held before they are handed on.
HELD = 1 << 20


def _coded(column: pa.Array) -> tuple[np.ndarray, list[str]]:
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.to_pylist()


def documents_with_term(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """In how many of the documents at hand each ``term`` of a ``lang`` stands."""
    for batch in batches:
        lang, langs = _coded(batch["lang"])
        for first, data, offsets in texts.pieces(batch["text"], COUNTED):
            row, code, terms = texts.coded_words(data, offsets, texts.NO_LETTER)
            row, code = np.divmod(np.unique(row * len(terms) + code), max(len(terms), 1))
            both, docs = np.unique(lang[first + row] * len(terms) + code, return_counts=True)
            of, code = np.divmod(both, max(len(terms), 1))
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()).take(pa.array(of)), terms.take(pa.array(code)).cast(pa.string()), pa.array(docs)], schema=schema)


def transducers(batches: Iterator[pa.RecordBatch], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """A transducer for each ``size`` consecutive terms of a language; rows come sorted by ``lang`` and ``term``."""
    lang, terms = None, []

    def block() -> pa.RecordBatch:
        raw = [t.encode() for t in terms]
        packed = zlib.compress(pickle.dumps(tuple(term_transducer.build(raw))), 1)
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((lang, terms, packed), schema)], schema=schema)

    for batch in batches:
        for of, term in zip(batch["lang"].to_pylist(), batch["term"].to_pylist()):
            if terms and (of != lang or len(terms) == size):
                yield block()
                terms = []
            lang = of
            terms.append(term)
    if terms:
        yield block()


def words_by_block(batches: Iterator[pa.RecordBatch], schema: pa.Schema, bounds: dict[str, tuple[list[int], list[bytes]]], spread: int) -> Iterator[pa.RecordBatch]:
    """The words of the documents at hand with their counts, packed for each source and block of terms.

    ``bounds`` holds the number and first term of every block of a language; ``spread`` tasks share a block.
    """
    turn = 0
    for batch in batches:
        lang, langs = _coded(batch["lang"])
        source, sources = _coded(batch["source"])
        group = lang * len(sources) + source
        for first, data, offsets in texts.pieces(batch["text"], COUNTED):
            turn += 1
            row, code, terms = texts.coded_words(data, offsets, texts.NO_LETTER)
            both, n = np.unique(group[first + row] * len(terms) + code, return_counts=True)
            of, code = np.divmod(both, max(len(terms), 1))
            rows = []
            for g in np.unique(of):
                here = slice(*np.searchsorted(of, [g, g + 1]))
                numbers, firsts = bounds.get(langs[g // len(sources)], ([], []))
                if not numbers:
                    continue
                words = terms.take(pa.array(code[here])).to_pylist()
                block = np.array([bisect_right(firsts, w) - 1 for w in words]) if len(firsts) > 1 else np.zeros(len(words), np.int64)
                for b in np.unique(block[block >= 0]):
                    chosen = np.flatnonzero(block == b)
                    rows.append((numbers[b], (turn + b) % spread, langs[g // len(sources)], sources[g % len(sources)],
                                 b"\n".join(words[i] for i in chosen) + b"\n", n[here][chosen].astype(np.uint32).tobytes(), None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def counted_ordinals(batches: Iterator[pa.RecordBatch], schema: pa.Schema, starts: list[int]) -> Iterator[pa.RecordBatch]:
    """How often each ``lang`` and ``source`` has the term with an ``ordinal``.  The transducer of a block comes before its words."""
    groups: dict[tuple[str, str], int] = {}
    held: list[np.ndarray] = []
    size, network = 0, None

    def counts() -> pa.RecordBatch:
        group, ordinal, n = np.concatenate(held, axis=1)
        order = np.lexsort((ordinal, group))
        group, ordinal, n = group[order], ordinal[order], n[order]
        heads = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (ordinal[1:] != ordinal[:-1])))
        names = [pa.array([g[i] for g in groups], pa.string()).take(pa.array(group[heads])) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([*names, pa.array(ordinal[heads]), pa.array(np.add.reduceat(n, heads))], schema=schema)

    for batch in batches:
        for block, lang, source, words, n, packed in zip(*(batch[c] for c in ("block", "lang", "source", "words", "n", "transducer"))):
            if packed.is_valid:
                network = term_transducer.Transducer(*pickle.loads(zlib.decompress(packed.as_py())))
                continue
            data = np.frombuffer(words.as_py(), np.uint8)
            end = np.flatnonzero(data == 10)
            ordinal = term_transducer.places(network, data, np.append(0, end[:-1] + 1), end)
            known = ordinal >= 0
            group = groups.setdefault((lang.as_py(), source.as_py()), len(groups))
            n = np.frombuffer(n.as_py(), np.uint32).astype(np.int64)[known]
            held.append(np.stack([np.full(len(n), group), ordinal[known] + starts[block.as_py()], n]))
            size += len(n)
            if size >= HELD:
                yield counts()
                held, size = [], 0
    if size:
        yield counts()


def pair_distances(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Sums over the terms at hand of the distance of each source ``a`` from each source ``b`` of a ``lang``.

    A row is a term with the ``places`` of the sources that have it and their values ``p``; ``absent`` holds the value of every source without it.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        lang, langs = _coded(batch["lang"])
        for at in range(len(langs)):
            rows = batch.filter(pa.array(lang == at))
            absent = rows["absent"][0].values.to_numpy()
            total = sums.setdefault(langs[at], np.zeros((len(absent), len(absent)), np.int64))
            step = max(1, HELD // len(absent))
            for part in (rows.slice(i, step) for i in range(0, len(rows), step)):
                p = np.tile(absent, (len(part), 1))
                has = part["has"].flatten()
                p[np.repeat(np.arange(len(part)), np.diff(part["has"].offsets)), has.field("place").to_numpy()] = has.field("p").to_numpy()
                for a in range(len(absent)):
                    apart = p[:, a:a + 1] - p
                    total[a] += (apart * apart // p).sum(axis=0)
    for name, total in sums.items():
        a, b = np.divmod(np.arange(total.size), len(total))
        yield pa.RecordBatch.from_arrays([pa.array([name] * total.size, pa.string()), pa.array(a), pa.array(b), pa.array(total.ravel())], schema=schema)


def kept_terms(documents: DataFrame) -> DataFrame:
    """``lang`` and ``term`` of all terms in at least ``LEAST_DOCUMENTS`` documents of their language."""
    schema = pa.schema([("lang", pa.string()), ("term", pa.string()), ("docs", pa.int64())])
    found = documents.select("lang", "text").mapInArrow(partial(documents_with_term, schema=schema), "lang string, term string, docs long")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs")


def divergence(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks the other sources of the language by their distance, part ``term``
    the ``TOP_TERMS`` terms that the source has most above the language.
    """
    spark = documents.sparkSession
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])

    terms = stored(kept_terms(documents), "kept-terms")
    schema = pa.schema([("lang", pa.string()), ("terms", pa.list_(pa.string())), ("transducer", pa.binary())])
    blocks = stored(
        terms.repartitionByRange(max(1, -(-terms.count() // block)), "lang", "term").sortWithinPartitions("lang", "term")
        .mapInArrow(partial(transducers, schema=schema, size=block), "lang string, terms array<string>, transducer binary"), "transducers")

    # One short row for each block of terms; its number is its place in this list.
    listed = blocks.select("lang", F.col("terms")[0].alias("first"), F.size("terms").alias("n")).orderBy("lang", "first").collect()
    bounds: dict[str, tuple[list[int], list[bytes]]] = {}
    starts, sizes = [], {}
    for number, row in enumerate(listed):
        bounds.setdefault(row.lang, ([], []))
        bounds[row.lang][0].append(number)
        bounds[row.lang][1].append(row.first.encode())
        starts.append(sizes.get(row.lang, 0))
        sizes[row.lang] = starts[-1] + row.n
    numbers = spark.createDataFrame([(i, r.lang, r.first, starts[i]) for i, r in enumerate(listed)], "block int, lang string, first string, start long")
    blocks = blocks.withColumn("first", F.col("terms")[0]).join(F.broadcast(numbers), ["lang", "first"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = max(1, tasks // max(1, len(listed)))
    packed = pa.schema([("block", pa.int32()), ("share", pa.int32()), ("lang", pa.string()), ("source", pa.string()),
                        ("words", pa.binary()), ("n", pa.binary()), ("transducer", pa.binary())])
    words = documents.mapInArrow(partial(words_by_block, schema=packed, bounds=bounds, spread=spread),
                                 "block int, share int, lang string, source string, words binary, n binary, transducer binary")
    networks = blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("share"), "lang", "transducer")
    counted = pa.schema([("lang", pa.string()), ("source", pa.string()), ("ordinal", pa.int64()), ("n", pa.int64())])
    counts = (
        words.unionByName(networks, allowMissingColumns=True)
        .repartition("block", "share").sortWithinPartitions("block", "share", F.col("transducer").isNull())
        .mapInArrow(partial(counted_ordinals, schema=counted, starts=starts), "lang string, source string, ordinal long, n long")
        .groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")))
    counts = stored(counts, "term-counts")

    def share(count: str, total: str) -> str:
        return f"1 + (1000000000BD * ({count} + 1)) div ({total} + terms)"

    kept = spark.createDataFrame(list(sizes.items()), "lang string, terms long")
    groups = (
        documents.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(F.broadcast(kept), "lang", "left").fillna(0, ["total", "terms"])
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
        .withColumn("absent", F.when(F.col("terms") > 0, F.expr(share("0L", "total")))))
    groups = stored(groups, "groups")
    langs = groups.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.transform(F.sort_array(F.collect_list(F.struct("place", "absent"))), lambda g: g["absent"]).alias("absent"))

    by_term = (
        counts.join(groups.drop("absent"), ["lang", "source"]).withColumn("p", F.expr(share("n", "total")))
        .groupBy("lang", "ordinal").agg(F.sum("n").alias("n"), F.max("terms").alias("terms"), F.collect_list(F.struct("place", "p")).alias("has"))
        .join(langs, "lang").withColumn("q", F.expr(share("n", "lang_total"))))
    by_term = stored(by_term.select("lang", "ordinal", "has", "absent", "q"), "terms-by-source")

    pairs = pa.schema([("lang", pa.string()), ("a", pa.int64()), ("b", pa.int64()), ("value", pa.int64())])
    distances = by_term.select("lang", "has", "absent").mapInArrow(partial(pair_distances, schema=pairs), "lang string, a long, b long, value long").groupBy(
        "lang", "a", "b").agg(F.sum("value").alias("value"))
    one, other = groups.select("lang", "source", F.col("place").alias("a")), groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    most = [F.col("value").desc(), "item"]
    pair = one.join(other, "lang").where("a <> b").join(distances, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    pair = pair.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*most)))

    above = by_term.select("lang", "ordinal", "q", F.inline("has")).where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q"))
    top = above.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "place").orderBy(F.col("value").desc(), "ordinal"))).where(F.col("rank") <= TOP_TERMS)
    names = blocks.select("lang", "start", F.posexplode("terms").alias("at", "item")).select("lang", (F.col("start") + F.col("at")).alias("ordinal"), "item")
    term = top.join(names, ["lang", "ordinal"]).join(groups.select("lang", "place", "source"), ["lang", "place"]).select(
        "lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    return pair.unionByName(term)
