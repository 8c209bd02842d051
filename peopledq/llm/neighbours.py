"""Scores the quality of documents by the labels of their nearest neighbours in a latent space.

Terms are three-byte strings of the text, hashed into ``TERMS`` bins, each counted once
as it stands and once with letters, digits and marks folded to their kinds.  Weighted
counts of labelled documents are reduced to ``RANK`` latent dimensions by a singular
value decomposition.  A document is placed in that space, compared by cosine with every
labelled document, and the labels of the ``NEAREST`` vote with their similarity.

The labelled documents are a sample of at most ``EXAMPLES`` per label, taken in the order
of a hash of their ids.  So what is broadcast is bounded.  Every document is compared with
all of them, in blocks.

A text without terms has no neighbours and scores as the mean label.  Null texts count as
empty.  Null labels are left out; of several labels for one id, the least counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peopledq.llm import texts

TERMS = 1024
RANK = 48
NEAREST = 5
EXAMPLES = 1500
#: Documents that are compared at once.
BLOCK = 512

_codes = np.arange(256)
#: Capital, small letter or non-ASCII, digit, blank, line feed; other marks stand for themselves.
FOLDED = _codes.astype(np.uint8)
FOLDED[65:91], FOLDED[97:123], FOLDED[128:], FOLDED[48:58] = 65, 97, 97, 48


class Space(NamedTuple):
    """Term weights, the latent axes, and the unit vectors of the examples with their labels (1, 0) and votes."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``2 * TERMS`` counts per document.  Strings over the edge of two documents do not count."""
    rows = len(offsets) - 1
    row = np.repeat(np.arange(rows, dtype=np.int64), np.diff(offsets))
    inside = row[:-2] == row[2:]
    row = row[:-2][inside]
    out = []
    for kinds in (texts.LOWER, FOLDED):
        d = kinds[data].astype(np.uint32)
        strings = (d[:-2] << 16) | (d[1:-1] << 8) | d[2:] if len(d) > 2 else d[:0]
        bins = (strings * np.uint32(2654435761)) >> np.uint32(32 - TERMS.bit_length() + 1)
        out.append(np.bincount(row * TERMS + bins[inside], minlength=rows * TERMS).reshape(rows, TERMS))
    return np.concatenate(out, axis=1).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Square roots of the share of each term, so that length does not matter and frequent terms do not rule."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * weights


def fit(counts: np.ndarray, labels: np.ndarray) -> Space:
    """Finds the latent space of labelled documents."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    terms = _weighted(counts, weights)
    _, vectors = np.linalg.eigh(terms.T @ terms)
    axes = vectors[:, ::-1][:, :RANK].astype(np.float32)
    return Space(weights, axes, _unit(terms @ axes), labels.astype(np.float32))


def vote(counts: np.ndarray, space: Space) -> np.ndarray:
    """The mean label of the nearest examples, weighted by similarity."""
    out = np.full(len(counts), space.labels.mean() if len(space.labels) else 0.5)
    if not len(space.labels):
        return out
    nearest = min(NEAREST, len(space.labels))
    for a in range(0, len(counts), BLOCK):
        cosine = _unit(_weighted(counts[a:a + BLOCK], space.weights) @ space.axes) @ space.vectors.T
        best = np.argpartition(-cosine, nearest - 1, axis=1)[:, :nearest]
        weight = np.maximum(np.take_along_axis(cosine, best, axis=1), 0) ** 8
        total = weight.sum(axis=1)
        heard = total > 0
        out[a:a + BLOCK][heard] = ((weight * space.labels[best]).sum(axis=1)[heard] / total[heard])
    return np.clip(out, 0, 1)


def _counted(column: pa.Array) -> pa.Array:
    parts = [term_counts(data, offsets) for _, data, offsets in texts.pieces(column)]
    counts = np.concatenate(parts) if parts else np.zeros((0, 2 * TERMS), np.float32)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1, dtype=np.int32) * 2 * TERMS), pa.array(counts.ravel()))


def learn(documents: DataFrame, labels: DataFrame) -> Space:
    """Fits the space on at most ``EXAMPLES`` documents for each label 0 and 1 of ``labels`` (``doc_id``, ``quality``)."""
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    order = F.xxhash64("doc_id")
    chosen = known.where("quality = 0").orderBy(order, "doc_id").limit(EXAMPLES).unionByName(
        known.where("quality = 1").orderBy(order, "doc_id").limit(EXAMPLES))
    examples = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.xxhash64("doc_id", "text").alias("order"), "quality", F.arrow_udf(_counted, "array<float>")(F.coalesce("text", F.lit(""))).alias("counts")).toArrow()
    # Examples that are equally near take their turn in a fixed order, so reruns agree.
    examples = examples.sort_by("order")
    if not len(examples):
        return Space(np.ones(2 * TERMS, np.float32), np.zeros((2 * TERMS, RANK), np.float32), np.zeros((0, RANK), np.float32), np.zeros(0, np.float32))
    counts = examples["counts"].combine_chunks().flatten().to_numpy().reshape(len(examples), -1)
    return fit(counts, examples["quality"].to_numpy())


def score(text: str, space: Space) -> Column:
    """The score of a text column, from 0 to 1; higher means that label 1 is likelier."""
    def apply(column: pa.Array) -> pa.Array:
        parts = [vote(term_counts(data, offsets), space) for _, data, offsets in texts.pieces(column)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return F.arrow_udf(apply, "double")(text)
