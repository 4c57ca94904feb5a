"""Mixing, packing and preference formatting: exact totals, round trips and odd rows."""

from __future__ import annotations

import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm import mixing, packing, preferences
from ledgerline.llm.common import read_table
from tests.llm.rows import no_documents, odd_documents, words


def test_mix_reaches_every_target(spark, tables):
    texts = {r["doc_id"]: r for r in read_table(spark, tables, "documents").select("doc_id", "source", "text").collect()}
    rows = mixing.source_mix(spark, tables).collect()
    taken, target, size, longest = {}, {}, {}, {}
    for r in rows:
        source = texts[r["doc_id"]]["source"]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]]["text"] or ""))
        assert r["taken"] == len(r["shards"]) * r["size"] <= 3 * r["size"]
        longest[source] = max(longest.get(source, 0), r["size"])
        taken[source] = taken.get(source, 0) + r["taken"]
        size[source] = size.get(source, 0) + r["size"]
        target[source] = r["target"]
    assert len(rows) == len(texts) and abs(sum(target.values()) - sum(size.values())) < 1
    # Whole documents only, so a target is missed by half a document at most.
    assert all(abs(taken[s] - target[s]) <= longest[s] / 2 + 1 for s in target)
    assert {tuple(r) for r in map(str, rows)} == {tuple(r) for r in map(str, mixing.source_mix(spark, tables).collect())}


def test_mixed_texts_are_whole(spark):
    texts = {i: "\n".join(words(10 * i + j, 7 + i) for j in range(5)) for i in range(24)}
    docs = spark.createDataFrame([(i, t, f"s{i // 2}") for i, t in texts.items()], "doc_id long, text string, source string")
    mixed = mixing.mixed_documents(docs).collect()
    assert mixed and all(r["text"] == texts[r["doc_id"]] for r in mixed)


def test_targets_stop_at_three_times_the_size(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 90)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sized).collect()}
    # a and the null source are full at 30 and 270; b and c share the other 1,800 by 2 to 1.
    assert {k: round(v, 6) for k, v in got.items()} == {"a": 30, "b": 1200, "c": 600, None: 270}


def test_quotas_add_up(spark):
    units = spark.createDataFrame([(1, 40), (2, 0), (3, 23)], "source_no int, units long")
    quotas = mixing.shard_quotas(units, 3, 5).toPandas()
    assert quotas.groupby("source_no")["quota"].sum().to_dict() == {1: 40, 2: 0, 3: 23}
    assert set(quotas.groupby("shard")["quota"].sum()) <= {7, 8}


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert mixing.mix_sources(docs).count() == 13
    assert mixing.mixed_documents(docs.dropDuplicates(["doc_id"])).columns == docs.columns
    assert mixing.mix_sources(no_documents(spark)).isEmpty()


def test_packing_round_trip(spark, small_tables):
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    docs = {r["doc_id"]: r["text"] or "" for r in read_table(spark, small_tables, "documents").collect()}
    rows = packing.packed_documents(spark, small_tables).toPandas().sort_values(["doc_id", "start"])
    assert set(rows["doc_id"]) == set(docs)
    for doc_id, pieces in rows.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(docs[doc_id], add_special_tokens=False).ids, packing.END_OF_TEXT], "<u4")
        at = 0
        for p in pieces.itertuples():
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= packing.WINDOW
    assert rows["length"].sum() / (packing.WINDOW * rows["sequence_id"].nunique()) > 0.95


def test_plan_covers_the_histogram():
    rng = np.random.default_rng(5)
    histogram = np.concatenate(([0], rng.integers(0, 200, 32)))
    used = np.zeros(33, int)
    for shape, n in packing.plan_sequences(histogram):
        assert sum(shape) <= 32 and n > 0
        np.add.at(used, list(shape), n)
    assert (used == histogram).all()


def test_short_texts_fill_their_sequences(spark):
    docs = spark.range(9000).selectExpr("id doc_id", "if(id < 8192, null, repeat('a ', int(id % 90))) text")
    rows = packing.pack_documents(docs, packing.tokenizer_file()).toPandas()
    assert len(rows) == 9000
    sequences = rows.groupby("sequence_id")["length"].sum()
    assert sequences.max() <= packing.WINDOW and len(sequences) == -(-rows["length"].sum() // packing.WINDOW)


def test_packing_odd_rows(spark):
    assert packing.pack_documents(odd_documents(spark), packing.tokenizer_file()).where("start = 0").count() == 13
    assert packing.pack_documents(no_documents(spark), packing.tokenizer_file()).isEmpty()


def test_preferences_share_one_prompt(spark):
    # Chat turns made up for the test.
    ask, good, bad = ("user", "Why?"), ("assistant", "Because."), ("assistant", "No.")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask, good], [ask, good]), (3, None, [ask]), (4, [ask], [ask, bad]),
            (5, [(None, None)], [(None, None), good]), (6, [ask, good, ask], [bad])]
    turns = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame(rows, f"pair_id long, chosen {turns}, rejected {turns}")
    got = {r["pair_id"]: r for r in preferences.format_preferences(pairs, preferences.tokenizer_file()).collect()}
    tokenizer = Tokenizer.from_file(preferences.tokenizer_file())
    assert [got[i]["prompt_turns"] for i in range(1, 7)] == [1, 2, 0, 1, 1, 0]
    assert [got[i]["usable"] for i in range(1, 7)] == [True, False, False, False, False, True]
    assert tokenizer.decode(got[1]["prompt_ids"]) == "user:\nWhy?"
    learned = [t for t, m in zip(got[1]["chosen_ids"], got[1]["chosen_mask"], strict=True) if m]
    assert tokenizer.decode(learned) == "Because." and learned[-1] == preferences.END_OF_TURN
    assert preferences.format_preferences(pairs.limit(0), preferences.tokenizer_file()).isEmpty()


def test_ids_are_the_tokenizers_own():
    path = packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    for text in ("A word., and More.", "made-up <|endoftext|>. x<|startoftext|>y", "<|ENDOFTEXT|> 3.5, it's", "Œuf.\n\n漢字, é", ".,", ""):
        assert encoder.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
