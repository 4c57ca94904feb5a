"""The maintained join and the index follow changes on both sides, one batch at a time."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import index
from ledgerline.plans import tables as tables_plans
from ledgerline.plans.common import FEED_CTES
from ledgerline.schemas import PATENT_COLUMNS, ddl
from tests.helpers import duck


def change(table, op, row):
    # A made-up change message for one row.
    return json.dumps({"data": [row], "es": 1772323200000, "isDdl": False, "table": table, "type": op})


def patent(pid, key):
    return {"id": str(pid), "request_num_standard": key, "patent_name": f"p{pid}"}


def relation(rid, key, eid):
    return {"id": str(rid), "request_num_standard": key, "eid": eid}


P0, P1, R0 = "t_patents_new_0", "t_patents_new_1", "t_patents_relations_new_0"

STEPS = [
    (1, change(P0, "INSERT", patent(1, "A")), {"A": None}),
    (2, change(R0, "INSERT", relation(1, "A", "e1")), {"A": "e1"}),
    (3, change(R0, "INSERT", relation(2, "B", "e2")), {"A": "e1"}),
    (4, change(P1, "INSERT", patent(2, "B")), {"A": "e1", "B": "e2"}),
    (5, change(R0, "INSERT", relation(3, "A", "e3")), {"A": "e3", "B": "e2"}),
    (6, change(R0, "DELETE", relation(3, "A", "e3")), {"A": "e1", "B": "e2"}),
    (7, change(R0, "UPDATE", relation(1, "B", "e1")), {"A": None, "B": "e1"}),
    (8, change(P1, "DELETE", patent(2, "B")), {"A": None}),
    (4, change(P1, "INSERT", patent(2, "B")), {"A": None}),
    (10, change(P0, "UPDATE", patent(1, "B")), {"B": "e1"}),
]


MOVES = [
    (1, change(P0, "INSERT", patent(1, "A")), {"A": None}),
    (2, change(R0, "INSERT", relation(1, "A", "e1")), {"A": "e1"}),
    (3, change(R0, "UPDATE", relation(1, "B", "e1")), {"A": None}),
    (4, change(R0, "UPDATE", relation(1, "C", "e1")), {"A": None}),
    (5, change(P0, "UPDATE", patent(1, "B")), {"B": None}),
    (6, change(P0, "UPDATE", patent(1, "C")), {"C": "e1"}),
    (7, change(P0, "UPDATE", patent(1, "A")), {"A": None}),
]


def test_document_json_round_trip(spark, tables):
    docs = index.current_documents(spark, tables)
    bodies = index.document_json(spark, tables)
    from ledgerline.schemas import document_columns
    schema = ddl(document_columns())
    parsed = bodies.select(F.from_json("body", schema).alias("d")).select("d.*")
    assert parsed.exceptAll(docs).count() == 0 and docs.exceptAll(parsed).count() == 0
    # Null fields are written, not left out.
    one = bodies.where(F.col("body").contains('"eid":null')).limit(1).collect()
    if one:
        assert json.loads(one[0].body)["eid"] is None


def test_document_changes_against_brute_force(spark, tables):
    con = duck(tables)
    cols = ["eid"] + [c for c, _ in PATENT_COLUMNS]
    before = {r[cols.index("request_num_standard")]: r for r in con.execute(index.SNAPSHOT_DOCUMENTS_SQL).fetchall()}
    after = {r[cols.index("request_num_standard")]: r for r in con.execute(index.SEARCH_INDEX_SYNC_SQL).fetchall()}
    want = {}
    for k in set(before) | set(after):
        if k not in before:
            want[k] = "insert"
        elif k not in after:
            want[k] = "delete"
        elif before[k] != after[k]:
            want[k] = "update"
    got = {r.request_num_standard: r.action for r in index.document_changes(spark, tables).collect()}
    assert got == want


def test_changelog_current_state_against_brute_force(spark, tables):
    got = {(r.table_name, r.id): (r.msg_offset, r.pos) for r in
           tables_plans.changelog_current_state(spark, tables).collect()}
    rows = duck(tables).execute(FEED_CTES + """
        SELECT table_name, image->>'id' AS id, msg_offset, pos, type FROM img
        WHERE table_name IS NOT NULL AND image->>'id' IS NOT NULL""").fetchall()
    latest = {}
    for t, i, off, pos, op in rows:
        if (t, i) not in latest or (off, pos) > latest[(t, i)][:2]:
            latest[(t, i)] = (off, pos, op)
    want = {k: v[:2] for k, v in latest.items() if v[2] != "DELETE"}
    assert got == want
