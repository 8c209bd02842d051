"""Counts the tokens of whole texts under a byte-level BPE vocabulary without merging most words.

A pre-token whose text is a vocabulary string need not be one token: its merges may
stop before they reach it.  So every vocabulary string is encoded alone once, on the
driver, and those that come out as one token form the list of whole tokens.  On the
executors a pre-token on that list counts 1; only the rest is merged by the tokenizer,
and remembered.

Pre-tokens are found for all texts of a piece at once, from the classes that the
tokenizer itself gives to characters (letter, number, blank, other).

Special tokens inside a text count as one token, as the tokenizer's default has it.
None are added.  Null and empty texts have no tokens.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peopledq.llm import texts

LETTER, NUMBER, OTHER, BLANK = range(4)
#: Endings that an apostrophe takes with it.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
SLOT_BITS = 20


class Vocabulary(NamedTuple):
    """A tokenizer's definition, its whole tokens, and its character classes as runs of code points."""

    definition: str
    whole: tuple[str, ...]
    run_starts: tuple[int, ...]
    run_classes: tuple[int, ...]


def character_classes(tokenizer: Tokenizer) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Where runs of characters of one class start, and their classes, asked of the tokenizer's own splitter."""
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    starts, classes = [], []
    for _, (begin, end) in split("".join(map(chr, points))):
        # A blank may lead a run of another class; both ends of a run are asked for theirs.
        for at in sorted({begin, min(begin + 1, end - 1)}):
            c = chr(points[at])
            starts.append(points[at])
            classes.append(next((k for k, like in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(split(like + c)) == 1), BLANK))
    return tuple(starts), tuple(classes)


def read_vocabulary(path: str) -> Vocabulary:
    """Reads a ``tokenizers`` file on the driver and proves which vocabulary strings are whole tokens."""
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    parts = json.loads(definition)
    if parts["normalizer"] or parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    tokenizer = Tokenizer.from_str(definition)
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size(with_added_tokens=False))]
    strings = [s for s in strings if s and "�" not in s and len(tokenizer.pre_tokenizer.pre_tokenize_str(s)) == 1]
    alone = tokenizer.encode_batch(strings, add_special_tokens=False)
    return Vocabulary(definition, tuple(s for s, e in zip(strings, alone) if len(e.ids) == 1), *character_classes(tokenizer))


class Counter:
    """Counts the tokens of pieces of texts; keeps the counts of merged pre-tokens."""

    def __init__(self, vocabulary: Vocabulary):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        order = np.argsort(vocabulary.run_starts, kind="stable")
        starts = np.array(vocabulary.run_starts)[order]
        self.classes = np.repeat(np.array(vocabulary.run_classes, np.uint8)[order], np.diff(np.append(starts, 0x110000)))
        # One hash and one count for each slot; a later pre-token may take the slot of an earlier one.
        self.hashes, self.counts = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int32)
        points = np.frombuffer("".join(vocabulary.whole).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(s) for s in vocabulary.whole])
        self._remember(texts.span_hashes(points, np.concatenate([[0], ends[:-1]]), ends), 1)

    def _remember(self, hashes: np.ndarray, counts) -> None:
        slots = hashes >> np.uint64(64 - SLOT_BITS)
        self.hashes[slots], self.counts[slots] = hashes, counts

    def pre_tokens(self, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pre-tokens begin."""
        kind = self.classes[points]
        heads = offsets[:-1][np.diff(offsets) > 0]
        edge = np.zeros(len(points) + 1, bool)
        edge[heads] = edge[-1] = True
        cut = edge.copy()
        cut[1:-1] |= kind[1:] != kind[:-1]
        # The last of several blanks stands apart when something follows; a plain space then joins what follows.
        last = np.flatnonzero((kind[:-1] == BLANK) & (kind[1:] != BLANK) & ~edge[1:-1])
        cut[last] = True
        joined = last[points[last] == 32]
        cut[joined + 1] = False
        # An apostrophe that begins a pre-token takes one of the endings with it.
        quote = np.flatnonzero((points == 39) & cut[:-1] & cut[1:] & ~edge[1:])
        for ending in ENDINGS:
            size = len(ending)
            at = quote[quote + size < len(points)]
            fits = ~edge[at + 1]
            for j, c in enumerate(ending):
                fits &= (points[at + 1 + j] == ord(c)) & (~edge[at + 1 + j])
            at = at[fits]
            cut[at + 1] = False
            cut[at + 1 + size] = True
        return np.flatnonzero(cut[:-1])

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text = data.tobytes()
        points = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        offsets_in_points = np.concatenate([[0], np.cumsum(texts.per_row((data & 0xC0) != 0x80, offsets))])
        start = self.pre_tokens(points, offsets_in_points)
        end = np.append(start[1:], len(points))
        hashes = texts.span_hashes(points, start, end)
        counts = np.where(self.hashes[slots := hashes >> np.uint64(64 - SLOT_BITS)] == hashes, self.counts[slots], 0)
        rest = np.flatnonzero(counts == 0)
        if len(rest):
            distinct, one, which = np.unique(hashes[rest], return_index=True, return_inverse=True)
            strings = [points[a:b].tobytes().decode("utf-32-le") for a, b in zip(start[rest[one]].tolist(), end[rest[one]].tolist())]
            merged = np.array([len(e) for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)], np.int32)
            self._remember(distinct, merged)
            counts[rest] = merged[which]
        total = texts.per_row(counts, np.searchsorted(start, offsets_in_points))
        if any(s in text for s in self.special):
            for r, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                if any(s in text[a:b] for s in self.special):
                    total[r] = len(self.tokenizer.encode(text[a:b].decode(), add_special_tokens=False))
        return total


@lru_cache(maxsize=1)
def _counter(vocabulary: Vocabulary) -> Counter:
    return Counter(vocabulary)


def count_tokens(column: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    counter, out = _counter(vocabulary), np.zeros(len(column), np.int64)
    for first_row, data, offsets in texts.pieces(column):
        if len(data):
            out[first_row:first_row + len(offsets) - 1] = counter.count(data, offsets)
    return pa.array(out)


def n_tokens(text: str, vocabulary: Vocabulary) -> Column:
    """The token count of a text column."""
    def apply(column: pa.Array) -> pa.Array:
        return count_tokens(column, vocabulary)

    return F.arrow_udf(apply, "long")(text)
