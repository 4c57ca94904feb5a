"""The index as of any day equals the index built from the changes up to that day."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from ledgerline.operators.history import documents_as_of
from ledgerline.plans import index
from tests.helpers import diff, duck


def test_past_states_match_a_rebuild(spark, small_tables):
    history = index.document_version_history(spark, small_tables)
    con = duck(small_tables)
    first, last = con.execute("SELECT min(kafka_ts)::DATE, max(kafka_ts)::DATE FROM change_messages").fetchone()
    days = [first + datetime.timedelta(days=d) for d in range(-1, (last - first).days + 1)]
    for day in sorted({*days[:3], days[len(days) // 2], days[-1]}):
        con.execute(f"""CREATE OR REPLACE VIEW change_messages AS SELECT * FROM read_parquet('{small_tables}/change_messages.parquet')
                        WHERE kafka_ts::DATE <= DATE '{day}'""")
        extra, missing, sample = diff(documents_as_of(history, day), con.execute(index.SEARCH_INDEX_SYNC_SQL).fetchall())
        assert (extra, missing) == (0, 0), (day, sample)
    spans = history.groupBy("request_num_standard").agg(F.collect_list(F.struct("valid_from", "valid_to")).alias("s")).collect()
    for row in spans:
        runs = sorted((s.valid_from or datetime.date.min, s.valid_to or datetime.date.max) for s in row.s)
        assert all(a[1] <= b[0] for a, b in zip(runs, runs[1:]))
    assert any(len(row.s) > 1 for row in spans)
