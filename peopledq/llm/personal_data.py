"""Finds personal data in whole texts: by patterns, and by a tagger that has learned from them.

The patterns give spans of e-mail addresses, IP addresses, card numbers and phone numbers.
They are also the labelled spans that train the tagger, together with variants of them
that the patterns miss: phone numbers without a plus or with slashes, card numbers parted
by dots, addresses with blanks around the @.  The tagger adds spans to those of the
patterns and never takes any away.

Every kind has a digit or an @, so the tagger reads the surroundings of those characters
only.  Its windows overlap by half.  All windows of a text are reconciled at once: each
character takes its tag from the window in which it stands furthest from an edge.  A
tagged span counts if it has the digits of its kind, cuts no number and touches no span
of a pattern.

Places are counted in code points.  Null texts count as empty.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peopledq.llm.char_tagger import WIDTH, Tagger, character_classes

KINDS = ("email", "ip", "card", "phone")
#: Windows that train the tagger, in the order of a hash.
EXAMPLES = 1500

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CUE = re.compile(r"[0-9@]")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    """What stands between one @ and the next is read backwards from there, so the work grows with the text only."""
    end, last, at = 0, -1, text.find("@")
    while at >= 0:
        start = at - _LOCAL.match(text[max(end, last + 1):at][::-1]).end()
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            end = domain.end()
            yield start, 0, end
        last, at = at, text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Start, kind and end of what the patterns find, in order."""
    if not _CUE.search(text):
        return []
    found = list(_emails(text))
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 12 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def windows(text: str) -> list[int]:
    """Where the windows start in which a digit or @ stands at least a quarter from either edge."""
    step = WIDTH // 2
    return sorted({max(0, (m.start() - step // 2) // step * step) for m in _CUE.finditer(text)})


def plausible(kind: int, text: str) -> bool:
    digits = digits_of(text)
    if kind == 0:
        return bool(re.fullmatch(r"[A-Za-z0-9._%+-]+ ?@ ?[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text))
    if kind == 1:
        return bool(re.fullmatch(r"[0-9]{1,3}(\D[0-9]{1,3}){3}", text)) and all(int(p) <= 255 for p in re.split(r"\D", text))
    if kind == 2:
        return 12 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 and not re.search(r"[A-Za-z]", text)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text."""
    where = [windows(t) for t in texts]
    cut = [texts[i][s:s + WIDTH] for i, starts in enumerate(where) for s in starts]
    tags = np.zeros((len(cut), WIDTH), np.int8)
    for a in range(0, len(cut), 4096):
        part = cut[a:a + 4096]
        tags[a:a + 4096] = tagger.decode(character_classes("".join(c.ljust(WIDTH, "\uffff") for c in part)).reshape(-1, WIDTH))
    out, at, inward = [], 0, np.minimum(np.arange(WIDTH), np.arange(WIDTH)[::-1]) + 1
    for text, starts in zip(texts, where):
        spans: list[Span] = []
        if starts:
            best, chosen = np.zeros(len(text) + WIDTH, np.int8), np.zeros(len(text) + WIDTH, np.int8)
            for s in starts:
                # The start of a text is no edge.
                weight = inward if s else np.maximum(inward, np.arange(WIDTH, 0, -1))
                here = weight > best[s:s + WIDTH]
                best[s:s + WIDTH][here], chosen[s:s + WIDTH][here] = weight[here], tags[at][here]
                at += 1
            kind = (chosen[:len(text) + 1] + 1) // 2
            kind[-1] = 0
            change = np.flatnonzero(np.diff(kind, prepend=0) | ((chosen[:len(text) + 1] % 2 == 1) & (kind > 0)))
            for a, b in zip(change[:-1].tolist(), change[1:].tolist()):
                whole = not digits_of(text[max(0, a - 1):a] + text[b:b + 1])
                if kind[a] and whole and plausible(int(kind[a]) - 1, text[a:b]):
                    spans.append((a, int(kind[a]) - 1, b))
        out.append(spans)
    return out


def _variant(kind: int, span: str, draw: random.Random) -> str:
    """The same data as people also write it."""
    digits = digits_of(span)
    if kind == 0:
        return span.replace("@", draw.choice(("@", " @ ", "@ ")))
    if kind == 2:
        return draw.choice(("", " ", "-", ".")).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == 3:
        mark = draw.choice((" ", "-", ".", "/"))
        return draw.choice((span, span[1:], mark.join((digits[:-7], digits[-7:-4], digits[-4:]))))
    return span


def training_set(examples: list[tuple[str, list[Span]]], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Classes and tags of the windows as they are and, where a window has one span, of a variant."""
    draw, cut = random.Random(seed), []
    for text, spans in examples:
        cut.append((text, spans))
        if len(spans) == 1:
            (start, kind, end), = spans
            other = _variant(kind, text[start:end], draw)
            cut.append((text[:start] + other + text[end:], [(start, kind, start + len(other))]))
    x, tags = np.zeros((len(cut), WIDTH), np.uint8), np.zeros((len(cut), WIDTH), np.int8)
    for r, (text, spans) in enumerate(cut):
        x[r] = character_classes(text[:WIDTH].ljust(WIDTH, "\uffff"))
        for start, kind, end in spans:
            tags[r, start:end] = 2 * kind + 2
            tags[r, start:start + 1] = 2 * kind + 1
    return x, tags


def _examples(column: pa.Array) -> pa.Array:
    out = []
    for text in column.to_pylist():
        spans = pattern_spans(text)
        # Spans that an edge cuts teach nothing about their kind, so such windows are left out.
        out.append([
            {"text": text[s:s + WIDTH], "spans": [{"start": a - s, "kind": k, "end": b - s} for a, k, b in spans if s <= a < s + WIDTH]}
            for s in windows(text) if not any(a < s < b or a < s + WIDTH < b for a, _, b in spans)])
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    return pa.array(out, pa.list_(pa.struct([("text", pa.string()), ("spans", pa.list_(span))])))


def learn(documents: DataFrame) -> Tagger:
    """Trains the tagger on at most ``EXAMPLES`` windows of the documents, labelled by the patterns."""
    found = F.arrow_udf(_examples, "array<struct<text: string, spans: array<struct<start: int, kind: int, end: int>>>>")
    rows = documents.where(F.col("text").rlike("[0-9@]")).select(F.inline(found("text"))).orderBy(F.xxhash64("text"), "text").limit(EXAMPLES).collect()
    tagger = Tagger(len(KINDS))
    return tagger.learn(*training_set([(r["text"], [tuple(s) for s in r["spans"]]) for r in rows])) if rows else tagger


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find(column: pa.Array, tagger: Tagger) -> pa.Array:
    """Per text: how many spans of each kind the patterns find, those spans, and all spans with the tagger's."""
    texts = column.to_pylist()
    by_pattern = [pattern_spans(t or "") for t in texts]
    by_tagger = tagged_spans([t or "" for t in texts], tagger)
    out = []
    for sure, more in zip(by_pattern, by_tagger):
        more = [s for s in more if not any(s[0] < b and a < s[2] for a, _, b in sure)]
        out.append({f"n_{k}": sum(s[1] == i for s in sure) for i, k in enumerate(KINDS)} | {"base": _written(sure), "spans": _written(sorted(sure + more))})
    return pa.array(out, pa.struct([*((f"n_{k}", pa.int64()) for k in KINDS), ("base", pa.string()), ("spans", pa.string())]))


def found(text: str, tagger: Tagger) -> Column:
    def apply(column: pa.Array) -> pa.Array:
        return find(column, tagger)

    return F.arrow_udf(apply, ", ".join([*(f"n_{k} long" for k in KINDS), "base string", "spans string"]))(text)
