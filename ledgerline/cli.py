"""Command-line entry points for the streaming jobs.

    python -m ledgerline.cli archive    --source ... --start ... --root ... --checkpoint ... [--zone UTC]
    python -m ledgerline.cli index-sync --patents ... --relations ... --source ... --state ... --checkpoint ...
    python -m ledgerline.cli datasets   --source ... --rules ... --root ... --checkpoint ...
    python -m ledgerline.cli audit      --source ... --url ... --checkpoint ... [--table t_executions]

``--source`` is ``kafka:<topic>`` (with ``--option kafka.*=...`` client
settings) or a folder of stored feed Parquet files.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.archive_store import BYTES_PER_FILE, LINES_PER_FILE
from ledgerline.operators.routing import RouteRules
from ledgerline.plans.common import RULES_SCHEMA
from ledgerline.schemas import PATENT_COLUMNS, PATENT_TABLE_PATTERN, RELATION_COLUMNS, RELATION_TABLE_PATTERN, ddl
from ledgerline.session import build_session
from ledgerline.sources.feed import read_feed_stream, read_topic_stream, resolve_latest, start_filter
from ledgerline.sources.shards import load_family_jdbc


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for p in pairs or []:
        k, _, v = p.partition("=")
        out[k] = v
    return out


def _records(spark: SparkSession, source: str, start: str, options: dict[str, str], checkpoint: str,
             max_files: int | None = None):
    if source.startswith("kafka:"):
        return read_topic_stream(spark, source[len("kafka:"):], start, options), False
    if start == "latest":
        start = resolve_latest(spark, source, f"{checkpoint.rstrip('/')}_start")
    return start_filter(read_feed_stream(spark, source, max_files), start), True


def _snapshots(spark: SparkSession, args: argparse.Namespace, options: dict[str, str]) -> list[DataFrame]:
    """The patent and the relation snapshot, from the database or from stored tables."""
    families = ((PATENT_TABLE_PATTERN, PATENT_COLUMNS, args.patents), (RELATION_TABLE_PATTERN, RELATION_COLUMNS, args.relations))
    if args.database:
        settings = {k: v for k, v in options.items() if not k.startswith("kafka.")}
        return [load_family_jdbc(spark, args.database, pattern, columns, settings) for pattern, columns, _ in families]
    return [spark.read.schema(ddl(columns) + ", source_table string").parquet(path) for _, columns, path in families]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="job", required=True)

    a = sub.add_parser("archive", help="route change lines into a day-partitioned text archive")
    a.add_argument("--source", required=True)
    a.add_argument("--start", default="earliest")
    a.add_argument("--rules", required=True, help="Parquet table of rule_no, pattern, db_name, destination")
    a.add_argument("--root", required=True)
    a.add_argument("--checkpoint", required=True)
    a.add_argument("--strict", action="store_true",
                   help="fail on a record that cannot be archived instead of filing it under route=_quarantine")
    a.add_argument("--delete-flag", action="store_true", help="write 1 for a deletion and 0 for any other operation")
    a.add_argument("--strip-braces", action="store_true", help="delete every curly brace from the lines")
    a.add_argument("--zone", default="UTC")
    a.add_argument("--trigger", default="30 minutes", help="processing-time interval or available_now")
    a.add_argument("--max-lines-per-file", type=int, default=LINES_PER_FILE)
    a.add_argument("--max-bytes-per-file", type=int, default=BYTES_PER_FILE, help="approximate size limit of a file")
    a.add_argument("--option", action="append", default=[])

    i = sub.add_parser("index-sync", help="keep the search index current from snapshots and the feed")
    i.add_argument("--patents", help="Parquet snapshot of the patent shards")
    i.add_argument("--relations", help="Parquet snapshot of the relation shards")
    i.add_argument("--database", help="JDBC URL to take both snapshots from instead")
    i.add_argument("--source", required=True)
    i.add_argument("--start", default="earliest")
    i.add_argument("--state", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--bulk", help="folder for search-index bulk request files, one folder per batch")
    i.add_argument("--index-name", default="patents")
    i.add_argument("--portfolio", action="store_true", help="also keep each company's number of patents per legal status")
    i.add_argument("--trigger", default="1 minute")
    i.add_argument("--option", action="append", default=[])

    u = sub.add_parser("audit", help="append executions changes to a relational audit table")
    u.add_argument("--source", required=True)
    u.add_argument("--start", default="earliest")
    u.add_argument("--url", required=True)
    u.add_argument("--table", default="t_executions")
    u.add_argument("--checkpoint", required=True)
    u.add_argument("--trigger", default="1 minute")
    u.add_argument("--option", action="append", default=[])

    d = sub.add_parser("datasets", help="keep every archive dataset as a table with named columns")
    d.add_argument("--source", required=True)
    d.add_argument("--start", default="earliest")
    d.add_argument("--rules", required=True, help="Parquet table of rule_no, pattern, db_name, destination")
    d.add_argument("--root", required=True)
    d.add_argument("--checkpoint", required=True)
    d.add_argument("--zone", default="UTC")
    d.add_argument("--trigger", default="30 minutes")
    d.add_argument("--option", action="append", default=[])

    for job in (a, i, u, d):
        job.add_argument("--max-files-per-batch", type=int, default=1000,
                         help="stored feed files read per micro-batch, so a backlog is worked off in steps")

    args = parser.parse_args(argv)
    if args.job == "index-sync" and not args.database and not (args.patents and args.relations):
        parser.error("index-sync needs --database, or both --patents and --relations")
    spark = build_session(app_name=f"ledgerline-{args.job}")
    opts = _options(args.option)

    if args.job == "archive":
        from ledgerline.streaming.archive import start_archive
        records, stored = _records(spark, args.source, args.start, opts, args.checkpoint, args.max_files_per_batch)
        rules = RouteRules.from_dataframe(spark.read.schema(RULES_SCHEMA).parquet(args.rules))
        query = start_archive(spark, records, rules, args.root, args.checkpoint, args.zone, args.trigger,
                              max_lines_per_file=args.max_lines_per_file,
                              max_bytes_per_file=args.max_bytes_per_file, distinct_positions=stored,
                              delete_flag=args.delete_flag, braces=args.strip_braces, strict=args.strict)
        query.awaitTermination()
    elif args.job == "index-sync":
        from ledgerline.streaming.index_sync import IndexSync
        sync = IndexSync(spark, args.state, bulk_root=args.bulk, index_name=args.index_name, keep_portfolio=args.portfolio)
        if not sync.started:
            sync.initialize(*_snapshots(spark, args, opts))
        records, _ = _records(spark, args.source, args.start, opts, args.checkpoint, args.max_files_per_batch)
        sync.start(records, args.checkpoint, args.trigger).awaitTermination()
    elif args.job == "datasets":
        from ledgerline.streaming.datasets import start_datasets
        records, stored = _records(spark, args.source, args.start, opts, args.checkpoint, args.max_files_per_batch)
        rules = RouteRules.from_dataframe(spark.read.schema(RULES_SCHEMA).parquet(args.rules))
        start_datasets(spark, records, rules, args.root, args.checkpoint, args.zone, args.trigger, stored).awaitTermination()
    else:
        from ledgerline.streaming.audit import start_audit
        records, stored = _records(spark, args.source, args.start, opts, args.checkpoint, args.max_files_per_batch)
        start_audit(spark, records, args.url, args.checkpoint, args.table,
                    {k: v for k, v in opts.items() if not k.startswith("kafka.")},
                    trigger=args.trigger, distinct_positions=stored).awaitTermination()


if __name__ == "__main__":
    main()
