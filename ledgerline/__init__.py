"""ledgerline: change-data-capture processing on Spark.

The package turns a database change feed (Canal-style JSON envelopes read
from a message topic) into

* a routed, day-partitioned text archive of change lines,
* the current state of captured tables rebuilt from a snapshot plus the feed,
* a keyed search index kept current by a left join of two table families,
* an append-only relational audit table of changes,

using only the DataFrame, SQL and Structured Streaming APIs.

Layout:

``functions``  column expressions (envelope decoding, line encoding, event days)
``sources``    readers for the feed and for sharded table families
``operators``  DataFrame -> DataFrame building blocks (routing, changelogs,
               joins, documents, reports)
``streaming``  long-running jobs (archive, index sync, audit append)
``plans``      named end-to-end jobs over a folder of tables, each returning
               a DataFrame
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
