"""Scores the toxicity of documents with a recurrent network that reads overlapping windows of words.

Every window of ``WIDTH`` words is scored, each beginning ``STRIDE`` words after the one
before, so neighbouring windows overlap.  A document is as toxic as its
worst window.

The network learns from documents labelled as a whole, so it also has to find which of
their windows are toxic.  At first all windows of a toxic document count as toxic.  Then,
pass by pass, only the one that the network finds worst does.  Of clean documents, the
worst windows are learned too, besides others.

It is fitted on at most ``EXAMPLES`` documents per label, in the order of a hash of their
ids, and on at most ``WINDOWS`` windows of each, spread evenly over the text.  So what the
driver holds is bounded.  All windows of all documents are scored.

A text without words, null or empty, is one empty window.  Null labels are left out; of
several labels for one id the greatest counts.  Without labels for both kinds, every score
is the share of toxic labels, or 0 if there are none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peopledq.llm import texts
from peopledq.llm.gru_attention import WIDTH, Adam, Network, Vocabulary

STRIDE = 2 * WIDTH // 3
EXAMPLES = 800
WINDOWS = 64
PASSES = 7
#: Documents of the sample that hold a word with a vector of its own; others are known by their letters.
FREQUENT = 5
BATCH = 128


def windows(row: np.ndarray, code: np.ndarray, rows: int, beyond: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes of the words in each window, ``beyond`` after the last one, and the document of each window."""
    first = np.searchsorted(row, np.arange(rows + 1))
    size = np.diff(first)
    many = np.maximum(-(-(size - WIDTH) // STRIDE), 0) + 1
    of = np.repeat(np.arange(rows), many)
    turn = np.arange(len(of)) - np.repeat(np.cumsum(many) - many, many)
    start = np.minimum(turn * STRIDE, np.maximum(size[of] - WIDTH, 0))
    at = (first[of] + start)[:, None] + np.arange(WIDTH)
    inside = at < first[of + 1][:, None]
    return np.where(inside, np.append(code, beyond)[np.where(inside, at, len(code))], beyond), of


def _some_windows(column: pa.Array) -> pa.Array:
    """Up to ``WINDOWS`` windows of each text, as words joined by blanks."""
    out: list[list[str]] = []
    for _, data, offsets in texts.pieces(column):
        row, code, words = texts.coded_words(data, offsets, texts.NO_LETTER)
        x, of = windows(row, code, len(offsets) - 1, len(words))
        words = [*words.cast(pa.string()).to_pylist(), ""]
        bounds = np.searchsorted(of, np.arange(len(offsets)))
        for a, b in zip(bounds[:-1], bounds[1:]):
            chosen = np.unique(np.linspace(a, b - 1, min(WINDOWS, b - a)).astype(np.int64))
            out.append([" ".join(words[c] for c in x[i]).rstrip() for i in chosen])
    return pa.array(out, pa.list_(pa.string()))


def fit(examples: list[list[str]], labels: np.ndarray, seed: int = 0) -> Network:
    """Learns from the windows of each document and the label of the whole."""
    draw, network = np.random.RandomState(seed), Network(seed)
    column = pa.array([w for windows_ in examples for w in windows_], pa.string())
    document = np.repeat(np.arange(len(examples)), [len(w) for w in examples])
    parts, words, known = [], [], 0
    for _, data, offsets in texts.pieces(column):
        row, code, new = texts.coded_words(data, offsets, texts.NO_LETTER)
        x, _ = windows(row, code, len(offsets) - 1, len(new))
        parts.append(np.where(x < len(new), x + known, -1))
        words.append(new)
        known += len(new)
    words = pa.chunked_array(words, pa.binary()).combine_chunks().dictionary_encode()
    x = np.append(words.indices.to_numpy(), -1)[np.concatenate(parts)]
    words = words.dictionary
    held = np.unique((document[:, None] * len(words) + x)[x >= 0])
    network.know(Vocabulary(words), np.bincount(held % max(len(words), 1), minlength=len(words)) >= FREQUENT)

    # Clean documents that say the same over and over are rare, so some are made up from the words of others.
    from_clean = np.repeat(np.flatnonzero(labels[document] == 0)[::4], 2)
    again = np.arange(WIDTH) % draw.randint(1, 4, (len(from_clean), 1))
    x, document = np.concatenate([x, np.take_along_axis(x[from_clean], again, axis=1)]), np.append(document, document[from_clean])

    def read(chosen: np.ndarray) -> tuple[Vocabulary, np.ndarray]:
        used, places = np.unique(x[chosen], return_inverse=True)
        beyond = int(used[0] < 0)
        places = places.reshape(-1, WIDTH) - beyond
        return Vocabulary(words.take(pa.array(used[beyond:]))), np.where(places < 0, len(used) - beyond, places)

    adam = Adam(network, 0.01)
    for turn in range(PASSES):
        if turn < 2:
            chosen = np.arange(len(x))[draw.permutation(len(x))[:8 * len(examples)]]
        else:
            logits = np.concatenate([network.logits(*read(np.arange(a, min(a + 4096, len(x))))) for a in range(0, len(x), 4096)])
            order = np.lexsort((-logits, document))
            worst = order[np.searchsorted(document[order], np.arange(len(examples)))]
            clean = np.flatnonzero(labels[document] == 0)
            chosen = draw.permutation(np.concatenate([worst, draw.choice(clean, min(len(clean), len(examples)), replace=False)]))
        for a in range(0, len(chosen), BATCH):
            batch = chosen[a:a + BATCH]
            adam.take(network.gradients(*read(batch), labels[document[batch]].astype(np.float32)))
    return network


def learn(documents: DataFrame, labels: DataFrame) -> Network | float:
    """Fits a network on documents with a label 0 or 1 in ``labels`` (``doc_id``, ``toxic``)."""
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 0").orderBy(order, "doc_id").limit(EXAMPLES).unionByName(
        known.where("toxic = 1").orderBy(order, "doc_id").limit(EXAMPLES))
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.xxhash64("doc_id", "text").alias("order"), "toxic", F.arrow_udf(_some_windows, "array<string>")(text).alias("windows")).toArrow().sort_by("order")
    label = rows["toxic"].to_numpy()
    if not len(label) or label.min() == label.max():
        return float(label.mean()) if len(label) else 0.0
    return fit(rows["windows"].to_pylist(), label)


def scores(column: pa.Array, network: Network) -> np.ndarray:
    out = np.empty(len(column))
    for first_row, data, offsets in texts.pieces(column):
        row, code, words = texts.coded_words(data, offsets, texts.NO_LETTER)
        x, of = windows(row, code, len(offsets) - 1, len(words))
        logits = network.logits(Vocabulary(words), x).astype(np.float64)
        worst = np.maximum.reduceat(logits, np.searchsorted(of, np.arange(len(offsets) - 1)))
        out[first_row:first_row + len(worst)] = 1 / (1 + np.exp(-np.clip(worst, -500, 500)))
    return out


def score(text: str, network: Network | float) -> Column:
    """The toxicity of a text column, from 0 to 1."""
    if not isinstance(network, Network):
        return F.lit(network)
    return F.arrow_udf(lambda column: pa.array(scores(column, network), pa.float64()), "double")(text)
