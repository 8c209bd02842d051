"""Quality rules whose cutoffs carry a proven limit on falsely rejected documents.

Every document is measured once.  A rule rejects a document when a measure lies
above the rule's cutoff.  All rules together may reject at most ``risk`` of the good
documents of a stratum (language), which an exact binomial test on the labelled good
ones has to show.  Cutoffs are tightened one after another in an order that only the
other documents decide, and the first failed test ends it, so a stratum needs one test's
share of the error ``delta`` however many candidates there are.  Strata with too few
labels to prove anything take the cutoffs proven on all languages together.  With
probability ``1 - delta`` all limits hold at once.

Null texts have no words.  A null language is a stratum of its own.  Labels that
are null are left out; a document labelled more than once counts as good only if
no label says otherwise.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peopledq.llm import texts
from peopledq.llm.tables import stored

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_same_as_last", "n_lines")

#: Words are repeated when a run of this many is.
WINDOW = 8

#: Each rule's measure: a share of the text between 0 and 1.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated lines": ("n_dup_lines", "n_lines"),
    "repeated words": ("n_repeat_words", "n_words"),
    "capitals": ("n_upper", "word_chars"),
    "stuttering": ("n_same_as_last", "n_words"),
}
#: Candidate cutoffs, from strict to lenient.
CUTOFFS = [round(0.02 * i, 2) for i in range(1, 50)]


class Cutoffs(NamedTuple):
    """Each rule's cutoff, 1 for none: by stratum where it has enough labels of its own, and for all others."""

    own: dict[str | None, dict[str, float]]
    pooled: dict[str, float]


def _twice(keys: np.ndarray) -> np.ndarray:
    """Which keys are equal to an earlier one, in sorted order, and which occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order[1:]] == keys[order[:-1]]]) if len(keys) else np.zeros(0, bool)
    later, often = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[same]] = True
    often[order[same]] = True
    often[order[np.flatnonzero(same) - 1]] = True
    return np.stack([later, often])


def measure(column: pa.Array) -> pa.Array:
    """The counts of every whole text.

    Windows and lines are compared by 64-bit hashes within one document.
    """
    out = {c: np.zeros(len(column), np.int64) for c in COUNTS}
    for first_row, data, offsets in texts.pieces(column):
        rows, at = len(offsets) - 1, slice(first_row, first_row + len(offsets) - 1)
        w = texts.words(data, offsets)
        blank = texts.BLANK[data]
        out["n_words"][at] = np.diff(w.first)
        out["word_chars"][at] = texts.per_row(~blank & ((data & 0xC0) != 0x80), offsets)
        out["n_symbols"][at] = texts.per_row(SYMBOLS[data], offsets)
        out["n_upper"][at] = texts.per_row(UPPER[data], offsets)

        hashes = texts.span_hashes(data, w.start, w.end)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (w.row[1:] == w.row[:-1])
        out["n_same_as_last"][at] = np.bincount(w.row[same], minlength=rows)

        runs = texts.runs_hashes(hashes, WINDOW)
        begin = np.flatnonzero(w.row[:len(runs)] == w.row[WINDOW - 1:WINDOW - 1 + len(runs)])
        often = begin[_twice(texts.mix(runs[begin]) + w.row[begin].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[1]]
        change = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(change, often, 1)
        np.add.at(change, often + WINDOW, -1)
        out["n_repeat_words"][at] = np.bincount(w.row[np.cumsum(change[:-1]) > 0], minlength=rows)

        line = texts.words(data, offsets, np.arange(256) == 10)
        filled = np.searchsorted(w.start, line.end) > np.searchsorted(w.start, line.start)
        start, end, row = line.start[filled], line.end[filled], line.row[filled]
        keys = texts.span_hashes(data, start, end) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        out["n_dup_lines"][at] = np.bincount(row[_twice(keys)[0]], minlength=rows)
        out["n_lines"][at] = np.bincount(row, minlength=rows)
    return pa.StructArray.from_arrays([pa.array(v) for v in out.values()], names=list(out))


def measured(text: str) -> Column:
    return F.arrow_udf(measure, ", ".join(f"{c} long" for c in COUNTS))(text)


def base_failed(counts: str = "counts") -> Column:
    """Too short, or repeating itself in over 30% of its words."""
    c = lambda name: F.col(f"{counts}.{name}")
    return (c("n_words") < 20) | (100 * c("n_repeat_words") > 30 * c("n_words"))


def share(rule: str, counts: str = "counts") -> Column:
    part, whole = RULES[rule]
    return F.coalesce(F.try_divide(F.col(f"{counts}.{part}"), F.col(f"{counts}.{whole}")), F.lit(0.0))


def binomial_tail(k: int, n: int, p: float) -> float:
    """The chance of at most ``k`` successes in ``n`` trials, exact below the mean and 1 from there on."""
    if k >= n * p:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > 1e-17 * total:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return min(1.0, total)


def tightening(caught: dict[tuple[str, int], tuple[int, int]]) -> list[tuple[str, int]]:
    """All candidates, as a rule and a place in ``CUTOFFS``, in the order in which they are tried.

    ``caught`` has, for a rule and a step of its measure, how many documents not labelled good are there, and how many
    of them are labelled bad.  First come the cutoffs that catch many bad documents and little else, then lenient ones.
    """
    order = []
    for rule in RULES:
        n = bad = 0
        for i in reversed(range(len(CUTOFFS))):
            more = caught.get((rule, i + 2), (0, 0))
            n, bad = n + more[0], bad + more[1]
            order.append((-bad * bad / max(n, 1), -i, rule))
    return [(rule, -i) for _, i, rule in sorted(order)]


def proven(rejected: list[int], good: int, risk: float, error: float) -> int:
    """How many candidates hold in turn, when the first ``k + 1`` together reject ``rejected[k]`` of the good documents."""
    return next((k for k, r in enumerate(rejected) if binomial_tail(r, good, risk) > error), len(rejected))


def learn_cutoffs(counted: DataFrame, labels: DataFrame, *, stratum: str = "lang", risk: float = 0.02, delta: float = 0.05) -> Cutoffs:
    """The proven cutoffs.

    ``counted`` has ``doc_id``, the stratum's column and ``counts``; ``labels`` has ``doc_id`` and ``quality``.
    """
    # Every share falls into the step below the first candidate that it does not exceed.
    steps = F.array(*[F.least(F.ceil(share(r) * 50), F.lit(len(CUTOFFS) + 1)).cast("int") for r in RULES])
    quality = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = stored(
        counted.join(quality, "doc_id").select(F.col(stratum).alias("stratum"), "quality", steps.alias("steps"), base_failed().alias("base_failed")), "labelled")

    def histogram(rows: DataFrame) -> dict[tuple[str, int], int]:
        found = rows.where("not base_failed").select(F.posexplode("steps").alias("rule", "step")).groupBy("rule", "step").count().collect()
        return {(list(RULES)[r["rule"]], r["step"]): r["count"] for r in found}

    every = histogram(counted.select(steps.alias("steps"), base_failed().alias("base_failed")))
    good, bad = histogram(labelled.where("quality = 1")), histogram(labelled.where("quality <> 1"))
    order = tightening({k: (n - good.get(k, 0), bad.get(k, 0)) for k, n in every.items()})

    # For each rule and step, the first candidate that rejects a document there.
    first = [[min([k for k, (r, i) in enumerate(order) if r == rule and i + 1 < step], default=len(order)) for step in range(len(CUTOFFS) + 2)] for rule in RULES]
    rejects = F.least(*[F.element_at(F.array(*map(F.lit, f)), F.col("steps")[j] + 1) for j, f in enumerate(first)])
    counts: dict[str | None, np.ndarray] = {}
    for s, k, n in labelled.where("quality = 1").groupBy("stratum", rejects.alias("k")).count().collect():
        counts.setdefault(s, np.zeros(len(order) + 1, np.int64))[k] += n

    # The pool is one test more.  Only strata that can prove a cutoff share the error; their labels' number decides, not what these say.
    able = sorted(counts, key=lambda s: -counts[s].sum())
    while able and binomial_tail(0, int(counts[able[-1]].sum()), risk) > delta / (len(able) + 1):
        able.pop()

    def cutoffs(n: np.ndarray) -> dict[str, float]:
        held = order[:proven(np.cumsum(n)[:-1].tolist(), int(n.sum()), risk, delta / (len(able) + 1))]
        return {rule: min([CUTOFFS[i] for r, i in held if r == rule], default=1.0) for rule in RULES}

    return Cutoffs({s: cutoffs(counts[s]) for s in able}, cutoffs(sum(counts.values(), np.zeros(len(order) + 1, np.int64))))


def judged(counted: DataFrame, cutoffs: Cutoffs, *, stratum: str = "lang") -> DataFrame:
    """Adds ``base_failed``, ``broken_rules`` and ``kept``."""
    def cutoff(rule: str) -> Column:
        own = [F.when(F.col(stratum).eqNullSafe(F.lit(s)), F.lit(c[rule])) for s, c in cutoffs.own.items()]
        return F.coalesce(*own, F.lit(cutoffs.pooled[rule]))

    broken = F.array_compact(F.array(*[F.when(share(r) > cutoff(r), F.lit(r)) for r in RULES]))
    return (
        counted.withColumn("base_failed", base_failed())
        .withColumn("broken_rules", broken)
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))


def apply_rules(documents: DataFrame, labels: DataFrame, *, risk: float = 0.02, delta: float = 0.05) -> DataFrame:
    """One row per document row: ``doc_id``, ``lang``, ``counts``, ``base_failed``, ``broken_rules``, ``kept``."""
    counted = stored(documents.select("doc_id", "lang", measured("text").alias("counts")), "text-measures")
    return judged(counted, learn_cutoffs(counted, labels, risk=risk, delta=delta))


def keep_good(documents: DataFrame, labels: DataFrame, *, risk: float = 0.02, delta: float = 0.05) -> DataFrame:
    """The rows of ``documents`` that pass, with their columns.  Texts are measured again rather than shuffled."""
    counted = stored(documents.select("doc_id", "lang", measured("text").alias("counts")), "text-measures")
    cutoffs = learn_cutoffs(counted, labels, risk=risk, delta=delta)
    rows = documents.select(F.struct("*").alias("document"), "lang", measured("text").alias("counts"))
    return judged(rows, cutoffs).where("kept").select("document.*")
