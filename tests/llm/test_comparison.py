"""Ranked search, similar texts and source divergence against brute-force versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import minhash_dedup, ranked_search, source_divergence
from ledgerline.llm.common import likely_matches
from tests.llm.rows import SCHEMA, no_documents, odd_documents, words

LOWER = {c: c + 32 for c in range(65, 91)}


def drawn_documents(spark, count: int = 400):
    """Made-up texts over a small vocabulary, near copies included, in a few languages and sources."""
    rng, rows = random.Random(7), []
    vocabulary = words(11, 300).split() + ["Œuf", "漢字", "x9", "abcdefgh", "abcdefghi"]
    for i in range(count):
        if rows and i % 3 == 0:
            text = rng.choice(rows)[1].split(" ")
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            text = " ".join(text)
        else:
            text = " ".join(rng.choices(vocabulary, k=rng.randint(1, 120)))
        rows.append((i + 100, text, rng.choice(["en", "en", "fr", None]), rng.choice(["s1", "s1", "s2", "s3", None]), "k", "s", 1))
    return spark.createDataFrame(rows, SCHEMA).unionByName(odd_documents(spark))


def ranked(docs: list, items: list) -> set:
    def terms(text):
        return Counter(w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))

    docs = [(i, terms(t)) for i, t in docs]
    documents, total = sum(1 for _, d in docs if d), sum(d.total() for _, d in docs)
    holding = Counter(w for _, d in docs for w in d)
    out = set()
    for item, text in items:
        scores = []
        for i, d in docs:
            m = 10 + 90 * d.total() * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[w] + 1))) * (10 ** 9 * d[w] // (1000 * d[w] + 8 * m))
                        for w in terms(text) if d[w])
            if score > 0:
                scores.append((-score, i))
        out |= {(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:10])}
    return out


@pytest.mark.parametrize("block", [1000, 3])
def test_ranked_search_equals_scoring_every_document(spark, block):
    docs = drawn_documents(spark)
    items = [(i, words(11, 300)[a:a + 90]) for i, a in enumerate(range(0, 900, 100))] + [(90, None), (91, "?"), (92, "nowhere Œuf x9")]
    got = ranked_search.search(docs, spark.createDataFrame(items, "item_id int, text string"), query_block=block).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == ranked([(r.doc_id, r.text) for r in docs.collect()], items)


def test_ranked_search_without_documents_or_words(spark):
    items = spark.createDataFrame([(1, "one"), (2, None)], "item_id int, text string")
    assert ranked_search.search(no_documents(spark), items).collect() == []
    assert ranked_search.search(odd_documents(spark), items.where("item_id = 2")).collect() == []


def test_ball_bounds_cover_every_document():
    rng = np.random.default_rng(3)
    points = np.floor(rng.random((1500, 40)) ** 8 * 1e9)
    tree = ranked_search.BallTree(points.copy(), np.arange(1500))
    assert len(tree.radii) > 3
    for query in (np.array([0]), np.array([1, 5, 9]), np.arange(40)):
        scores = tree.points[query].sum(axis=0)
        assert all(scores[lo:hi].max() <= tree._bound(n, query) for n, (lo, hi) in enumerate(tree.spans))


def shingle_groups(docs: list) -> set:
    def shingles(text):
        w = [x for x in re.split("[ \t\n\x0b\x0c\r]+", (text or "").translate(LOWER)) if x]
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in docs}
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0]
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {(i, len(s), least[i], least[i] == i) for i, s in sets.items()}


def test_similar_texts_equal_comparing_all_pairs(spark):
    docs = drawn_documents(spark)
    got = minhash_dedup.group_similar(docs).collect()
    assert len(got) == docs.count()
    assert {tuple(r) for r in got} == shingle_groups([(r.doc_id, r.text) for r in docs.collect()])


def test_similar_texts_find_copies_of_one_text_that_differ_among_themselves(spark):
    """Made-up copies with changes of their own: close to the first text, not to each other."""
    base, rows = words(5, 200).split(), []
    for i in range(60):
        text = list(base)
        if i != 30:
            for k in (i * 3 % 190, (i * 7 + 50) % 190):
                text[k] = f"changed{i}"
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in minhash_dedup.group_similar(docs).collect()} == shingle_groups(rows)


def test_rows_without_a_match_are_left_out_before_a_join(spark):
    rows, wanted = spark.range(50_000).withColumn("Block", F.lit("x")), spark.range(0, 100_000, 50)
    likely = likely_matches(rows, wanted, "id")
    assert likely.columns == rows.columns and likely.count() < 1100
    assert likely.join(wanted, "id").count() == 1000
    assert likely_matches(rows, wanted.limit(0), "id").isEmpty()


def test_similar_texts_without_rows_or_ids(spark):
    assert minhash_dedup.group_similar(no_documents(spark)).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (5, None)], "doc_id long, text string")
    assert {tuple(r) for r in minhash_dedup.group_similar(docs).collect()} == {(None, 1, None, False), (4, 1, 4, True), (5, 0, 5, True)}


def compared_sources(rows: list) -> set:
    times, holding, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        found = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        times[lang, source].update(found)
        holding[lang].update(set(found))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [w for w, n in holding[lang].items() if n >= 10]
        sources = [s for one, s in groups if one == lang]

        def shares(counts, kept=kept):
            total = sum(counts[w] for w in kept)
            return {w: 1 + 10 ** 9 * (counts[w] + 2) // (total + 2 * len(kept)) for w in kept}

        def gap(a, b):
            return (a - b) ** 2 // (a + b)

        share = {s: shares(times[lang, s]) for s in sources}
        whole = shares(sum((times[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(gap(share[s][w], share[o][w]) for w in kept), o.encode(), o) for o in sources if o != s)
            terms = sorted((-gap(share[s][w], whole[w]), w.encode(), w) for w in kept if times[lang, s][w] and share[s][w] > whole[w])[:10]
            for part, found in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, o, -v, n + 1) for n, (v, _, o) in enumerate(found)}
    return out


def test_divergence_equals_counting_every_word(spark):
    docs = drawn_documents(spark)
    got = source_divergence.divergence(docs).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == compared_sources([(r.lang, r.source, r.text) for r in docs.collect()])


def test_divergence_without_rows_or_frequent_words(spark):
    assert source_divergence.divergence(no_documents(spark)).collect() == []
    docs = spark.createDataFrame([("a", None, "one"), ("a", "s", None)], "lang string, source string, text string")
    assert {tuple(r) for r in source_divergence.divergence(docs).collect()} == {("a", "", "pair", "s", 0, 1), ("a", "s", "pair", "", 0, 1)}


def test_words_are_told_apart_over_several_slices():
    texts = [b"abcdefgh abcdefghi abcdefghijklmnopq", b"abcdefghijklmnopq", b"", b"abcdefgh"]
    data = np.frombuffer(b"".join(texts) + bytes(8), dtype=np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    starts, lengths, text = source_divergence.word_pointers(data[:-8], offsets)
    labels, _ = source_divergence.sort_words(data, starts, lengths)
    found = defaultdict(set)
    for s, n, label in zip(starts, lengths, labels, strict=True):
        found[label].add(data[s:s + n].tobytes())
    assert [text.tolist(), sorted(map(len, found.values()))] == [[0, 0, 0, 1, 3], [1, 1, 1]]


def test_common_shingles_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(minhash_dedup, "CELLS", 20)
    sets = [minhash_dedup.shingle_set(words(1, 60)[a:]) for a in range(0, 200, 30)] + [minhash_dedup.shingle_set("x")]
    want = [[len(set(a.tolist()) & set(b.tolist())) for b in sets] for a in sets]
    got = minhash_dedup.common_shingles(sets)
    assert [[int(got[i, j]) for j in range(len(sets)) if i != j] for i in range(len(sets))] == \
        [[n for j, n in enumerate(row) if i != j] for i, row in enumerate(want)]


def test_similar_texts_of_a_large_group_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK", 7)
    docs = drawn_documents(spark, 150)
    got = minhash_dedup.group_similar(docs).collect()
    assert {tuple(r) for r in got} == shingle_groups([(r.doc_id, r.text) for r in docs.collect()])
