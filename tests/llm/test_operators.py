"""The corpus operators against brute force, on small tables made here, with nulls, copies, ties and extra columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peopledq.llm import components, curriculum, decontaminate, kd_shards, near_dedup, neighbours, personal_data, quality_rules, queries, repeated_text, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeé", k=draw.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    long = prose(120, 1)
    near = long.split()
    near[60] = "other"
    texts = [None, "", "one", "  \n", long, long, long.upper().replace("É", "é"), " ".join(near), prose(90, 2), prose(90, 2) + " " + long,
             "spam " * 60, prose(30, 3) + "\n" + prose(30, 3), "# $ % " * 30, prose(5000, 4), "x" * 3000, prose(40, 5) + "\x85\xa0 end"]
    return [(i, t, None if i % 7 == 0 else "en", None if i == 3 else f"s{i % 4}", "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, counts string")


def test_measures_equal_counts_by_hand(rows):
    found = quality_rules.measure(pa.array([r[1] for r in rows])).to_pylist()
    for (_, text, *_), m in zip(rows, found):
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"], m["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_binomial_tail_is_exact():
    from math import comb
    assert quality_rules.binomial_tail(2, 50, 0.1) == pytest.approx(sum(comb(50, k) * 0.1**k * 0.9 ** (50 - k) for k in range(3)))


def test_rules_keep_columns_and_unproven_strata(spark, documents):
    labels = spark.createDataFrame([(4, 1), (8, None)], "doc_id long, quality int")
    kept = quality_rules.keep_good(documents, labels)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {4, 5, 6, 7, 8, 9, 13, 15}


def test_few_labels_per_language_prove_cutoffs(spark):
    # Made up for the test: plain documents, and as many full of symbols, in a large and a small language.
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_same_as_last long, n_lines long"
    rows = [(i, "de" if i // 2 % 10 else "fr", (100, 500, 150 * (i % 2), 0, 0, 10, 0, 5)) for i in range(600)]
    counted = spark.createDataFrame(rows, f"doc_id long, lang string, counts struct<{counts.replace(' long', ': long')}>")
    labels = counted.selectExpr("doc_id", "cast(1 - doc_id % 2 as int) as quality")
    judged = quality_rules.judged(counted, quality_rules.learn_cutoffs(counted, labels))
    assert {(r.doc_id % 2, r.kept, *r.broken_rules) for r in judged.collect()} == {(0, True), (1, False, "symbols")}


def test_near_duplicates_equal_all_pairs(documents, rows, monkeypatch):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for leaf in (512, 2):
        monkeypatch.setattr(near_dedup, "LEAF", leaf)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(documents).collect()}
        assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_missing_and_repeated_ids_lose_no_text(spark):
    a, b, c, d = (prose(150, 50 + i) for i in range(4))
    near = a + " end"
    rows = [(None, a), (None, near), (None, b), (None, b), (7, c), (7, d), (8, c + " end"), (None, "x " + d)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.text for r in near_dedup.keep_first(documents).collect()]
    assert len(kept) == 4 and {b, c, d} < set(kept) and {a, near} & set(kept)
    removed = [r.n_removed for r in repeated_text.repeats(documents).collect()]
    assert min(removed) >= len(min(a, b, c, d, key=len))


def test_similar_pairs_follow_a_branch_to_the_last_level(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LEAF", 1)
    monkeypatch.setattr(near_dedup, "KEPT", 2)
    draw = np.random.default_rng(5)
    one = draw.integers(0, 1 << 30, (800, 192))
    other = np.where(draw.random(one.shape) < 0.75, one, one + 1)
    rows = [(2 * i + k, v[:32].tolist(), v.tolist()) for i, pair in enumerate(zip(one, other)) for k, v in enumerate(pair)]
    _, large = near_dedup._leaves(spark.createDataFrame(rows, "class long, minima array<int>, paths array<int>"))
    assert large.select(F.expr("class div 2")).distinct().count() == len(one)


def test_components_equal_repeated_merging(spark, monkeypatch):
    draw = random.Random(3)
    edges = [(draw.randint(-150, 150), draw.randint(-150, 150)) for _ in range(140)] + [(i, i + 1) for i in range(1000, 1040)]
    least = {n: n for e in edges for n in e}
    for _ in least:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    monkeypatch.setattr(components, "CHUNK", 1)
    found = components.components(spark.createDataFrame(edges, "a long, b long").repartition(6)).collect()
    assert len(found) == len({r.node for r in found})
    assert {n: n for n in least} | {r.node: r.component for r in found} == least


def test_benchmark_passages_in_any_number_of_blocks(spark, documents, rows, monkeypatch):
    words = rows[4][1].split()
    items = [(1, " ".join(words[10:40])), (2, "One"), (3, None), (4, "..."), (2, " ".join(words[35:50]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 60):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        found = {r.doc_id: r.hits for r in decontaminate.with_hits(documents, benchmark).collect()}
        assert (found[4].n_hit, found[4]["items"]) == (40, ["1", "2"])
        assert (found[2].n_hit, found[0].n_words, found[8].n_hit) == (1, 0, 0)


@pytest.mark.parametrize("limit", [1 << 20, 2000])
def test_repeated_strings_equal_brute_force(documents, rows, monkeypatch, limit):
    sort_stretches = repeated_text.sort_stretches

    def watched(batches, schema):
        def passed_on():
            held = Counter()
            for batch in batches:
                for key, stretch in zip(batch["key"].to_pylist(), batch["stretch"].to_pylist()):
                    held[key] += len(stretch)
                    assert held[key] <= limit
                yield batch
        yield from sort_stretches(passed_on(), schema)

    monkeypatch.setattr(repeated_text, "sort_stretches", watched)
    monkeypatch.setattr(repeated_text, "SORTED_BYTES", limit)
    monkeypatch.setattr(repeated_text, "OFTEN", 2)
    raw = {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(b[k:k + 400] for b in raw.values() for k in range(len(b) - 399))
    for r in repeated_text.repeats(documents).collect():
        b, end, kept = raw[r.doc_id], 0, bytearray()
        for k in range(len(b)):
            end = k + 400 if k + 400 <= len(b) and seen[b[k:k + 400]] > 1 else end
            if k >= end:
                kept.append(b[k])
        assert (r.n_removed, r.kept_sha256) == (len(b) - len(kept), hashlib.sha256(kept).hexdigest())


def test_texts_are_returned_without_their_repeated_passages(spark):
    passage = "".join(chr(97 + i * i % 23) for i in range(30)) + " ".join(map(str, range(150)))
    # é and ĩ end in the same byte, so the repeated passage begins within them.
    given = ["One é" + passage + "é end", "Two ĩ" + passage, passage[:390], passage, passage, None]
    documents = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in repeated_text.repeats(documents).collect()}
    assert left == {0: "One é end", 1: "Two ", 2: passage[:390], 3: "", 4: "", 5: ""}


def test_suffix_order_is_lexicographic():
    data = np.frombuffer(bytes(random.Random(1).choices(b"ab", k=300)) + b"a" * 50, np.uint8)
    order = repeated_text.suffix_order(data, np.ones(len(data), bool))
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:].tobytes())


def test_mix_takes_whole_documents_nearest_to_the_targets(documents, rows):
    sources = {}
    for r in curriculum.plan_mix(documents).collect():
        sources.setdefault(r.source, []).append(r)
    for plan in sources.values():
        plan.sort(key=lambda r: (r.words_before, r["size"]))
        target, least = plan[0].target, min(r.times for r in plan)
        reached = [turn * plan[0].source_size + r.words_before for turn in range(4) for r in plan]
        taken = sum(r.times * r["size"] for r in plan)
        assert abs(taken - target) <= min(abs(n - target) for n in reached) + 1
        assert all(r.times <= min(3, least + 1) for r in plan)
    mixed = curriculum.mix(documents)
    assert mixed.columns == documents.columns
    assert {r.text for r in mixed.collect()} <= {r[1] for r in rows}


def test_mix_query_follows_the_schedule_of_each_source(spark, tmp_path):
    texts = [(i, f"s{i % 3}", "word " * (1 + i % 5)) for i in range(1500)] + [(1500, None, None), (1500, None, None)]
    spark.createDataFrame(texts, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.source_mix(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == [i for i, *_ in texts]
    assert all(r.taken == len(r.used_at) * r["size"] and len(r.places) == len(r.used_at) for r in found)
    uses = sorted((place, time, r.doc_id, r["size"]) for r in found for place, time in zip(r.places, r.used_at))
    assert [u[0] for u in uses] == list(range(len(uses)))
    assert [u[1:3] for u in uses] == sorted(u[1:3] for u in uses)
    # Shares of the first source fall from 1.5 times their mean to 0.5, those of the third rise: 5/8 and 3/8 by half-time.
    for source, share in ((0, 0.625), (1, 0.5), (2, 0.375)):
        words = [(time, size) for _, time, i, size in uses if i % 3 == source]
        assert sum(n for time, n in words if time < 0.5) / sum(n for _, n in words) == pytest.approx(share, abs=0.01)
    mixed = [r.doc_id for r in curriculum.mix(spark.read.parquet(str(tmp_path / "documents.parquet"))).collect()]
    assert mixed == [u[2] for u in uses]


def test_shards_are_even_and_numbered_without_gaps(spark):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("repeat(cast(id as string), 1 + cast(id % 40 as int))").alias("text"))
    shards = kd_shards.assign_shards(many).groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last")).collect()
    assert len(shards) == 8 and all(s.last == s.n - 1 for s in shards)
    assert max(s["size"] for s in shards) < 1.03 * min(s["size"] for s in shards)


def test_urls_follow_the_longest_rule(spark):
    urls = [None, "", "no scheme", "http://A.example.org/es/1?q", "https://x.org/en", "http://example.org/en/12", "http://b.com/fr/", "http://b.com/de/", "http://b.net/x"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls + urls[-1:])], "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge(pages).collect()}
    assert [found[i].rule for i in range(9)] == [None, None, None, "example.org/es/", "org/", "example.org/en/1", "com/fr/", "com/de/", None]
    assert found[3].host == "a.example.org" and found[3].path == "/es/1" and len(found) == 10
    assert all(r.verdict in ("allow", "block") for r in found.values())


def test_patterns_and_tagger_find_invented_personal_data():
    # All names and numbers are made up for the test.
    text = "é mail a.b@mail.example.com or +1 (555) 234-9876, pay 4111 1111 1111 1111 from 10.0.0.255 not 10.0.0.256"
    spans = personal_data.pattern_spans(text)
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in spans] == [
        ("email", "a.b@mail.example.com"), ("phone", "+1 (555) 234-9876"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")]
    draw, examples = random.Random(0), []
    for i in range(400):
        left, number = prose(3, i), f"+1 ({draw.randint(200, 999)}) {draw.randint(200, 999)}-{draw.randint(1000, 9999)}"
        examples.append((f"{left} {number} {prose(3, i + 999)}"[:64], [(len(left) + 1, 3, len(left) + 1 + len(number))]))
    tagger = personal_data.Tagger(4).learn(*personal_data.training_set(examples))
    held_out = [f"{prose(5, 5000 + i)} 1 (555) {200 + i}-4{i % 10}22 {prose(5, 6000 + i)}" for i in range(50)]
    assert sum(bool(s) for s in personal_data.tagged_spans(held_out, tagger)) >= 40
    assert not any(personal_data.tagged_spans([prose(50, i) for i in range(20)], tagger))


def test_quality_scores_on_held_out_labels(spark, data_root):
    from peopledq.llm import queries
    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    held = queries.document_quality_scores(spark, base).where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg(F.expr("cast(predicted = quality as int)"))).first()[0] > 0.95


def test_terms_stay_inside_their_document():
    texts = [b"ab", b"", b"cdef", b"g"]
    counts = neighbours.term_counts(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert counts.sum(axis=1).tolist() == [0, 0, 4, 0]
    assert neighbours.term_counts(np.frombuffer(b"a", np.uint8), np.array([0, 1])).sum() == 0


def test_scores_without_examples(spark, documents):
    space = neighbours.learn(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in documents.select(neighbours.score("text", space)).collect()} == {0.5}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_counts_equal_the_library(rows):
    from tokenizers import Tokenizer

    from peopledq.llm import token_counts
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts = ["'", "'s", "'ll", "s", " ", "  ", "\n", "½", "é", "日本", "!", "<|endoftext|>", "\x1c", " ", "the", "7"]
    draw = random.Random(2)
    texts = [r[1] for r in rows] + ["".join(draw.choices(parts, k=9)) for _ in range(3000)]
    library = Tokenizer.from_file(path)
    assert token_counts.count_tokens(pa.array(texts), token_counts.read_vocabulary(path)).to_pylist() == [
        len(library.encode(t or "", add_special_tokens=False)) for t in texts]


def test_pipeline_accepts_empty_tables(spark, data_root):
    import corpus_pipeline
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base)
    assert docs.count() == 0 and "shard" in docs.columns
    assert corpus_pipeline.run(spark, base).count() > 0


def test_many_at_signs_take_linear_work():
    address = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    draw = random.Random(8)
    for _ in range(3000):
        text = "".join(draw.choices("ab.@ -", k=draw.randint(0, 24)))
        assert [s[::2] for s in personal_data._emails(text)] == [m.span() for m in address.finditer(text)], text
    begun = time.perf_counter()
    assert personal_data.pattern_spans("a @ " * 250_000) == []
    assert time.perf_counter() - begun < 5


def template_pages(n: int, seed: int, own: tuple[int, int]) -> list[str]:
    """Pages of 200 template words and some words of their own; every eighth takes over half of the own words of the page before."""
    draw, template, pages, last = random.Random(seed), prose(200, seed), [], []
    for i in range(n):
        words = [f"w{seed}x{i}x{j}" for j in range(draw.randint(*own))]
        if i % 8 == 0:
            half = len(last) // 2
            words = last[:half] + words[half:]
        pages.append(f"{template} {' '.join(words)}")
        last = words
    return pages


@pytest.mark.parametrize("own", [(38, 60), (20, 90)])
def test_pages_of_one_template_link_as_all_pairs_do(spark, monkeypatch, own):
    monkeypatch.setattr(near_dedup, "LEAF", 24)
    pages = template_pages(320, 9, own)
    sets = []
    for page in pages:
        words = page.translate(LOWER).split()
        sets.append({tuple(words[j:j + 5]) for j in range(len(words) - 4)})
    group = list(range(len(pages)))
    for a in range(len(pages)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_unlike_pages_of_one_template_are_not_compared_in_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LEAF", 24)
    compared, sent = near_dedup._compared, []

    def counted(members, sets, percent):
        sent.append(members.count())
        return compared(members, sets, percent)

    monkeypatch.setattr(near_dedup, "_compared", counted)
    pages = template_pages(1600, 9, (50, 50))
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string"))
    assert found.select("component_id").distinct().count() < len(pages)
    assert sum(sent) <= 10 * len(pages)


def test_edited_copies_of_one_text_are_keyed_by_sizes_that_occur(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LEAF", 24)
    stored, keyed = near_dedup.stored, []

    def counted(df, label):
        found = stored(df, label)
        if label == "fronts":
            keyed.append(found.count())
        return found

    monkeypatch.setattr(near_dedup, "stored", counted)
    draw, text, pages, sets = random.Random(4), prose(150, 4).split(), [], []
    for i in range(400):
        # Made up for the test: some copies have few words replaced, others too many to be similar.
        edited = set(draw.sample(range(150), draw.choice((1, 2, 9, 10))))
        words = [f"w{i}x{j}" if j in edited else w for j, w in enumerate(text)]
        pages.append(" ".join(words))
        sets.append({tuple(words[j:j + 5]) for j in range(146)})
    group = list(range(len(pages)))
    for a in range(len(pages)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert 0 < sum(keyed) <= 100 * len(pages)
