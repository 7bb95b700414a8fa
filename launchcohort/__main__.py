"""Command-line entry points for the scheduled and manual jobs.

    python -m launchcohort rebuild  --facts PATH --snapshot PATH --export PATH --as-of 2026-12-01
    python -m launchcohort daily    --pages PATH --facts PATH --snapshot PATH --export PATH --as-of 2026-12-01
    python -m launchcohort backfill --rows PATH --facts PATH --since 2025-12-01 --until 2026-11-30

``--facts`` and ``--snapshot`` are the partitioned stores the jobs merge into; ``--rows`` and
``--pages`` are landed Parquet tables. The as-of date is always passed in.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from launchcohort.plans.loads import load_pages, load_rows
from launchcohort.plans.rebuilds import rebuild
from launchcohort.settings import CHUNK_DAYS
from launchcohort.sinks.stores import FactStore, SnapshotStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="launchcohort")
    sub = parser.add_subparsers(dest="job", required=True)
    r = sub.add_parser("rebuild", help="rebuild ad-week facts and upsert the snapshot")
    d = sub.add_parser("daily", help="ingest landed pages, then rebuild")
    b = sub.add_parser("backfill", help="load landed rows for a date range into the facts")
    for p in (r, d):
        p.add_argument("--facts", required=True)
        p.add_argument("--snapshot", required=True)
        p.add_argument("--export", required=True)
        p.add_argument("--as-of", required=True)
        p.add_argument("--lookback-days", type=int, default=365)
    d.add_argument("--pages", required=True)
    d.add_argument("--arrived-since", help="read only pages that arrived at this time or later")
    b.add_argument("--rows", required=True)
    b.add_argument("--facts", required=True)
    b.add_argument("--since", required=True)
    b.add_argument("--until", required=True)
    b.add_argument("--chunk-days", type=int, default=CHUNK_DAYS)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"launchcohort-{args.job}").getOrCreate()
    facts = FactStore(spark, args.facts)
    if args.job == "backfill":
        result = load_rows(facts, spark.read.parquet(args.rows), args.since, args.until)
        print(f"landed={result.landed} skipped={result.skipped} partitions={len(result.merge.partitions)}")
        return
    if args.job == "daily":
        result = load_pages(facts, spark.read.parquet(args.pages), arrived_since=args.arrived_since)
        print(f"landed={result.landed} skipped={result.skipped} partitions={len(result.merge.partitions)}")
    snapshot = SnapshotStore(spark, args.snapshot)
    rebuild(spark, facts.read(), snapshot, args.export, args.as_of, args.lookback_days)


if __name__ == "__main__":
    main()
