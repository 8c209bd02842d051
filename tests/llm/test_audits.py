"""The Merkle manifest, the source audit and the toxicity scores against plain Python, with nulls, repeated rows and odd texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peopledq.llm import gru_attention, merkle, source_divergence, term_transducer, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, value string"
WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def some_documents(spark, n: int):
    """Made up for the test: few words, so that terms repeat; every odd value occurs."""
    draw = random.Random(n)
    rows = []
    for i in range(n):
        text = None if i % 11 == 0 else " ".join(draw.choices(["the", "Big", "süß", "x1y", "--", "été", "Zoo", "a"], k=draw.randint(0, 12)))
        lang, source = draw.choice([None, "", "en", "en", "en", "é"]), draw.choice([None, "a", "b", "ü"])
        rows.append((None if i % 13 == 0 else i // 2, text, lang, source, None if i % 5 == 0 else i, "clash", "clash"))
    return spark.createDataFrame([*rows, rows[-1], rows[-1]], SCHEMA)


def hashed(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a binary tree, and for each node what stands before and after it in its run, level by level."""
    proofs, level, depth = [[] for _ in nodes], nodes, 1
    while len(level) > 1:
        for i, proof in enumerate(proofs):
            at = i // depth
            run = level[at - at % 2:at - at % 2 + 2]
            proof.append(("".join(run[:at % 2]), "".join(run[at % 2 + 1:])))
        level, depth = [hashed(level[i:i + 2]) for i in range(0, len(level), 2)], depth * 2
    return level[0], proofs


@pytest.mark.parametrize("part", [2, merkle.PART])
def test_manifest_equals_a_tree_built_at_once(spark, part):
    documents = some_documents(spark, 60)
    langs = defaultdict(list)
    for r in documents.collect():
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, r.text)]
        langs[r.lang].append((r.doc_id is not None, r.doc_id or 0, hashed(fields), r.doc_id))
    order = sorted(langs, key=lambda k: (k is not None, (k or "").encode()))
    below = [tree([leaf for _, _, leaf, _ in sorted(langs[k])]) for k in order]
    root, tops = tree([r for r, _ in below])
    expected = Counter((doc, leaf, sub, root, tuple(proof + top)) for k, (sub, proofs), top in zip(order, below, tops)
                       for (_, _, leaf, doc), proof in zip(sorted(langs[k]), proofs))
    found = merkle.manifest(documents, part=part)
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found.collect()) == expected
    assert found.where(merkle.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert found.where(merkle.folded(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count() == 0


def test_manifest_of_one_row_and_of_none(spark):
    documents = some_documents(spark, 1).limit(1)
    row = merkle.manifest(documents).first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert merkle.manifest(documents.limit(0)).count() == 0


def test_transducer_numbers_sorted_terms():
    draw = random.Random(2)
    terms = sorted({bytes(draw.choices(b"abc\xc3", k=draw.randint(1, 6))) for _ in range(900)})
    asked = [*terms, b"", b"zz", *(t + b"a" for t in terms), *(t[:-1] for t in terms)]
    ends = np.cumsum([len(t) for t in asked])
    found = term_transducer.places(term_transducer.build(terms), np.frombuffer(b"".join(asked), np.uint8), ends - [len(t) for t in asked], ends)
    places = {t: i for i, t in enumerate(terms)}
    assert found.tolist() == [places.get(t, -1) for t in asked]


@pytest.mark.parametrize("block", [2, source_divergence.BLOCK])
def test_source_audit_equals_plain_counts(spark, block):
    documents = some_documents(spark, 90)
    holding, counts = defaultdict(Counter), defaultdict(Counter)
    for r in documents.collect():
        found = WORD.findall((r.text or "").translate(LOWER))
        holding[r.lang or ""].update(set(found))
        counts[r.lang or "", r.source or ""].update(found)
    expected = set()
    for lang in {k[0] for k in counts}:
        kept = sorted((t for t, n in holding[lang].items() if n >= 3), key=str.encode)
        groups = {s: [n[t] for t in kept] for (of, s), n in counts.items() if of == lang}
        shares = {s: [1 + 10**9 * (n + 1) // (sum(ns) + len(kept)) for n in ns] for s, ns in groups.items()}
        whole = [sum(ns) for ns in zip(*groups.values())]
        whole = [1 + 10**9 * (n + 1) // (sum(whole) + len(kept)) for n in whole]
        for s, ps in shares.items():
            pairs = [(-sum((p - q)**2 // q for p, q in zip(ps, qs)), other.encode(), other) for other, qs in shares.items() if other != s]
            terms = [(-((p - q)**2 // q), t.encode(), t) for p, q, t, n in zip(ps, whole, kept, groups[s]) if n and p > q]
            for part, items in (("pair", pairs), ("term", terms)):
                expected |= {(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(sorted(items), 1)}
    assert {tuple(r) for r in source_divergence.divergence(documents, block).collect()} == expected
    assert source_divergence.divergence(documents.limit(0)).count() == 0


def test_network_gradients_equal_differences():
    network = gru_attention.Network(1)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    known = gru_attention.Vocabulary(pa.array([b"ab", b"c", b"word", "é".encode()], pa.binary()))
    x, labels = np.random.RandomState(0).randint(0, 5, (6, 7)), np.array([0, 1, 0, 1, 1, 0.0])
    x[:, 0] = 1
    for name, gradient in network.gradients(known, x, labels).items():
        at, losses = np.abs(gradient).argmax(), []
        for step in (1e-3, -2e-3):
            network.p[name].reshape(-1)[at] += step
            losses.append(np.log1p(np.exp(-network.logits(known, x) * (2 * labels - 1))).mean())
        network.p[name].reshape(-1)[at] += 1e-3
        assert gradient.ravel()[at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=1e-3)


def test_toxic_words_are_found_anywhere(spark):
    # Made up for the test: "grobo" and "vilk" are the insults of an invented language.
    draw = random.Random(4)
    plain = ["".join(draw.choices("abdeilnorst", k=draw.randint(2, 7))) for _ in range(300)]

    def text(toxic: int, size: int) -> str:
        words = draw.choices(plain, k=size)
        for _ in range(toxic * (1 + size // 60)):
            words[draw.randrange(size)] = draw.choice(["grobo", "Vilk,"])
        return " ".join(words)

    rows = [(i, text(i % 2, draw.randint(5, 150)), "x") for i in range(400)]
    odd = [(400, None, "x"), (401, "", "x"), (402, " ".join(draw.choices(plain, k=30000)), "x"), (403, " ".join([*draw.choices(plain, k=30000), "grobo", "vilk"]), "x"),
           (404, plain[0] + " " + plain[0] * 20000, "x"), (405, rows[1][1], "x"), (405, rows[1][1], "x"), (None, "12 3 !", "x")]
    documents = spark.createDataFrame([*rows, *odd], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(300, None), (None, 1)], "doc_id long, toxic int")
    network = toxicity.learn(documents, labels)
    found = {r.doc_id: r.score for r in documents.select("doc_id", toxicity.score("text", network).alias("score")).collect()}
    assert np.mean([(found[i] >= 0.5) == i % 2 for i in range(300, 400)]) >= 0.95
    assert all(found[i] < 0.5 for i in (400, 401, None)) and found[403] > found[402] and found[405] == found[1]
    assert toxicity.learn(documents.limit(0), labels) == 0.0
    assert toxicity.learn(documents, labels.where("toxic = 1")) == 1.0
