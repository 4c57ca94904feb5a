"""Exact, near and passage deduplication against brute-force versions."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm import exact_dedup, repeated_passages, simhash_dedup
from ledgerline.llm.common import attach_groups, read_table, stored
from ledgerline.llm.components import connected_components
from tests.helpers import diff, duck
from tests.llm.rows import no_documents, odd_documents, words

COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def test_copies_match_sql(spark, tables):
    con = duck(tables)
    con.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
    assert diff(exact_dedup.exact_copies(spark, tables), con.execute(COPIES_SQL).fetchall())[:2] == (0, 0)


def test_copies_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = {r["doc_id"]: r for r in exact_dedup.mark_copies(docs).collect()}
    assert (found[0]["keep_id"], found[0]["kept"], found[0]["group_size"]) == (1, False, 2)
    assert found[5]["keep_id"] == 6 and found[5]["group_size"] == 3
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 8, 9, 10, 11]
    assert exact_dedup.mark_copies(no_documents(spark)).isEmpty()
    assert exact_dedup.drop_copies(no_documents(spark)).isEmpty()


def test_hot_group_joins_like_any_other(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 3 = 0, id, -1) as k")
    groups = stored(rows.groupBy("k").count(), "groups")
    got = attach_groups(rows, groups, "k", "count")
    assert got.count() == 5000 and got.where("k = -1").first()["count"] == 3333


def slow_simhash(text):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        found = found.replace(c, " ")
    found = [w for w in found.split(" ") if w]
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@given(st.text(alphabet="aB \tÀz\n", max_size=60))
def test_simhash_of_any_text(text):
    assert simhash_dedup.simhash(text) == slow_simhash(text)


@given(st.integers(1, 4), st.data())
@settings(max_examples=200)
def test_masks_cover_every_difference(radius, data):
    bits = data.draw(st.integers(1, (1 << 64) - 1))
    places = [i for i in range(64) if bits >> i & 1]
    changed = data.draw(st.lists(st.sampled_from(places), max_size=radius, unique=True))
    assert any(not any(m >> p & 1 for p in changed) for m in simhash_dedup.covering_masks(radius, bits))


@pytest.mark.parametrize("max_bucket", [4096, 3])
def test_near_links_join_all_close_fingerprints(spark, max_bucket):
    rng = np.random.default_rng(7)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    points = {int(c) for c in centres}
    for c in rng.choice(centres, 150):
        points.add(int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 4), replace=False)))
    points = sorted(points)
    parent = {p: p for p in points}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for i, a in enumerate(points):
        for b in points[i + 1:]:
            if (a ^ b).bit_count() <= 2:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    links = simhash_dedup.near_links(spark.createDataFrame([(p,) for p in points], "fingerprint long"), 2, max_bucket)
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in points} == {p: root(p) for p in points}


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id as a", "id + 1 as b")
    assert {r["root"] for r in connected_components(chain).collect()} == {0}
    assert connected_components(chain.where("a < 0")).isEmpty()


def test_near_copies_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = {r["doc_id"]: r for r in simhash_dedup.group_near_copies(docs).collect()}
    assert found[2]["fingerprint"] == "0" * 16 and found[2]["component_id"] == 0
    assert found[6]["component_id"] == 5
    kept = simhash_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (1, 2, 6)").isEmpty()
    assert simhash_dedup.group_near_copies(no_documents(spark)).isEmpty()


def slow_removal(texts):
    data = {i: (t or "").encode() for i, t in texts}
    n = repeated_passages.MATCH
    seen = Counter(b[k:k + n] for b in data.values() for k in range(len(b) - n + 1))
    result = {}
    for i, b in data.items():
        gone = set()
        for k in range(len(b) - n + 1):
            if seen[b[k:k + n]] > 1:
                gone.update(range(k, k + n))
        kept = bytes(x for k, x in enumerate(b) if k not in gone)
        result[i] = (len(b), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize("max_contents", [10_000, 1])
def test_repeated_passages_match_brute_force(spark, max_contents):
    shared, other = words(5, 60), words(6, 45)
    texts = [(0, words(10, 50) + shared + words(11, 50)), (1, shared + words(12, 30)), (2, words(13, 20) + shared[40:]),
             (3, other), (4, other), (5, "ab" * 180), (6, "é" * 99 + words(14, 9)), (7, "é" * 100), (8, "é" * 100 + "x"),
             (9, None), (10, ""), (11, shared[:199]), (12, words(15, 60) * 2), (13, "\x00" * 150 + other)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r[0]: tuple(r)[1:5] for r in repeated_passages.remove_repeats(docs, max_contents).collect()}
    assert got == slow_removal(texts)


def test_repeated_passages_of_no_rows(spark):
    assert repeated_passages.remove_repeats(no_documents(spark)).isEmpty()


@given(st.lists(st.binary(min_size=1, max_size=30).map(lambda b: bytes(x % 3 + 65 for x in b)), min_size=1, max_size=6))
def test_matching_statistics(texts):
    got = repeated_passages.RunIndex(texts).matching_statistics()
    suffixes = [(i, k, t[k:]) for i, t in enumerate(texts) for k in range(len(t) + 1)]
    best = defaultdict(int)
    for i, k, a in suffixes:
        for j, m, b in suffixes:
            if (i, k) != (j, m):
                n = 0
                while n < min(len(a), len(b)) and a[n] == b[n]:
                    n += 1
                best[i, k] = max(best[i, k], n)
    assert got.tolist() == [best[i, k] for i, k, _ in suffixes]


def test_near_copies_keep_one_of_each_group(spark, tables):
    docs = read_table(spark, tables, "documents")
    groups = simhash_dedup.near_copies(spark, tables)
    assert simhash_dedup.drop_near_copies(docs).count() == groups.select("component_id").distinct().count()
