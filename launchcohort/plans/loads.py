"""Loads of landed reports into the stored daily facts.

Each job works on a fact store created for the run from the tables folder's ``ad_daily``
(the facts as stored before the load) and returns the merged table read back from it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcohort.functions import parse_iso_date, utc_date
from launchcohort.operators import audits as Q
from launchcohort.operators import normalize as N
from launchcohort.operators.arrivals import PAGE_ARRIVAL, ROW_ARRIVAL
from launchcohort.operators.launches import follow_load
from launchcohort.operators.launches import launch_index as index_of
from launchcohort.runtime import fresh_dir
from launchcohort.settings import CHUNK_DAYS, ROLLING_DAYS
from launchcohort.sinks.stores import FactStore, MergeReport
from launchcohort.sinks.tables import LastingTable, lasting_path
from launchcohort.sources.pages import insight_page_scan, landed_reports
from launchcohort.sources.tables import date_range_filter, read_table

# Up to this many words of 64 reports are sent to every task (some 200 MB there); more are joined by a shuffle.
SENT_WORDS = 4_000_000


@dataclass
class LoadResult:
    store: FactStore
    merge: MergeReport
    landed: int
    skipped: int


def seed_fact_store(spark: SparkSession, tables_dir: str, path: str | None = None) -> FactStore:
    """A fact store for this run holding the folder's stored ad_daily facts."""
    store = FactStore(spark, path or fresh_dir(spark, "facts"))
    store.initialize(read_table(spark, tables_dir, "ad_daily"))
    return store


def new_fact_store(spark: SparkSession) -> FactStore:
    """A fact store path for this run; the first load creates it from the stored facts."""
    return FactStore(spark, fresh_dir(spark, "facts"))


def load_rows(
    store: FactStore, rows: DataFrame, since=None, until=None, base: DataFrame | None = None, append: bool = False
) -> LoadResult:
    """Normalises landed report rows (bad keys dropped and counted) and merges them.

    ``base`` holds the stored facts a store that does not exist yet starts from. With ``append`` (and no base), the
    reports are appended to the store: better for one of many small loads.
    """
    normalized, seen = N.normalize_counted(rows)
    if since or until:
        normalized = normalized.where(date_range_filter(F.col("date_start"), since, until))
    report = store.append(normalized, ROW_ARRIVAL) if append else store.merge(normalized, ROW_ARRIVAL, base=base)
    metrics = seen.get
    return LoadResult(store, report, int(metrics["landed"]), int(metrics["skipped"]))


def load_pages(
    store: FactStore, pages: DataFrame, base: DataFrame | None = None, arrived_since: datetime | str | None = None, append: bool = False
) -> LoadResult:
    """Flattens landed pages (declared schema), normalises and merges their elements.

    Per ad-day the element with the latest fetched_at wins, then the greatest page_id, then the
    later element of the page; error pages and empty pages add nothing. With ``arrived_since``, only pages
    that arrived then or later are read: enough for a store that already holds the earlier ones. ``append`` is as in ``load_rows``.
    """
    if arrived_since:
        pages = pages.where(F.col("fetched_at") >= F.lit(arrived_since).cast("timestamp"))
    elements = insight_page_scan(pages)
    normalized, seen = N.normalize_counted(elements, carry=PAGE_ARRIVAL)
    report = store.append(normalized, PAGE_ARRIVAL) if append else store.merge(normalized, PAGE_ARRIVAL, base=base)
    metrics = seen.get
    return LoadResult(store, report, int(metrics["landed"]), int(metrics["skipped"]))


def load_daily_runs(
    store: FactStore,
    rows: DataFrame,
    pages: DataFrame,
    first: date | str,
    last: date | str | None = None,
    rolling_days: int = ROLLING_DAYS,
    base: DataFrame | None = None,
) -> LoadResult:
    """What the daily runs from ``first`` to ``last`` (by default one day) load, in one merge.

    A run takes the reports that arrived on its own UTC day and are dated within the ``rolling_days`` days before it. As the
    latest arrival wins whatever the order of loads, one merge of several days' reports gives the facts that
    running day by day would.
    """
    as_day = lambda day: day if isinstance(day, date) else date.fromisoformat(day)
    start = datetime.combine(as_day(first), time(), timezone.utc)
    end = datetime.combine(as_day(last or first) + timedelta(days=1), time(), timezone.utc)
    arrived = (F.col("fetched_at") >= F.lit(start)) & (F.col("fetched_at") < F.lit(end))
    normalized, seen = N.normalize_counted(landed_reports(rows.where(arrived), pages.where(arrived)))
    age = F.datediff(utc_date(F.col("fetched_at")), F.col("date_start"))
    report = store.merge(normalized.where(age.between(1, rolling_days)), ROW_ARRIVAL, base=base)
    return LoadResult(store, report, int(seen.get["landed"]), int(seen.get["skipped"]))


def load_checked(store: FactStore, quarantine: LastingTable, reports: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Merges one report per ad-day into the store, puts those it can't hold into quarantine, and accounts for all.

    Returns every report's arrival and key with its ``outcome``: ``stored``, ``superseded`` by a later report of the
    same ad-day, ``missing_ad_id`` or ``bad_date``. Of reports that tie, any one is stored. The quarantine keeps the
    rejected ones as they landed, with the reason, and is replaced by each load.

    Reports are numbered, and those to store are kept as one bit each, in words of 64. These are sent to every task, so
    the reports themselves stay where they are.
    """
    spark = reports.sparkSession
    path = fresh_dir(spark, "checked-reports")
    numbered = reports.withColumn("report_no", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    landed = spark.read.schema(numbered.schema).parquet(path)
    reason = N.reject_reason(F.col("ad_id"), F.col("date_start"))
    newest = F.max(F.struct(*ROW_ARRIVAL, "report_no")).alias("newest")
    winners = landed.where(reason.isNull()).groupBy("ad_id", parse_iso_date(F.col("date_start")).alias("day")).agg(newest)
    word = F.shiftright("report_no", 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("report_no").bitwiseAND(F.lit(63)).cast("int"))
    words = winners.select("newest.report_no").groupBy(word.alias("word")).agg(F.bit_or(bit).alias("winners"))
    words.write.parquet(f"{path}-winners")
    words = spark.read.schema(words.schema).parquet(f"{path}-winners")
    marked = landed.join(F.broadcast(words) if words.count() <= SENT_WORDS else words, word == F.col("word"), "left")
    won = F.coalesce(F.col("winners").bitwiseAND(bit) != 0, F.lit(False))
    outcome = F.coalesce(reason, F.when(won, "stored").otherwise("superseded"))
    quarantine.replace(N.ingest_rejects(landed.drop("report_no")))
    store.merge(N.normalize_insights(marked.where(won)), ROW_ARRIVAL, base=base)
    return marked.select("fetch_id", "page_no", "fetched_at", "ad_id", "date_start", outcome.alias("outcome"))


def write_load_report(spark: SparkSession, result: LoadResult, path: str, chunks: DataFrame | None = None) -> None:
    """Keeps the load's counts (and per-window rows for a backfill) beside the run."""
    spark.createDataFrame(
        [(result.landed, result.skipped, result.merge.merged_rows, len(result.merge.partitions))],
        "landed bigint, skipped bigint, merged_rows bigint, partitions bigint",
    ).coalesce(1).write.mode("errorifexists").json(f"{path}/summary")
    if chunks is not None:
        chunks.coalesce(1).write.mode("errorifexists").json(f"{path}/chunks")


def daily_fact_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed report rows merged into the stored facts, latest arrival winning."""
    store = new_fact_store(spark)
    load_rows(store, read_table(spark, tables_dir, "insight_rows"), base=read_table(spark, tables_dir, "ad_daily"))
    return store.read()


def backfill_load(
    spark: SparkSession,
    tables_dir: str,
    since: str = "2025-12-01",
    until: str = "2026-11-30",
    chunk_days: int = CHUNK_DAYS,
) -> DataFrame:
    """Landed rows dated in [since, until] merged into the facts, with a per-window report.

    The whole range is loaded as one parallel merge: since merges are order-independent and
    replay-safe, this gives the same table as loading window by window in date order.
    """
    store = new_fact_store(spark)
    rows = read_table(spark, tables_dir, "insight_rows")
    result = load_rows(store, rows, since, until, base=read_table(spark, tables_dir, "ad_daily"))
    chunks = Q.backfill_chunk_report(rows, since, until, chunk_days)
    write_load_report(spark, result, fresh_dir(spark, "backfill-report"), chunks)
    return store.read()


def daily_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed response pages merged into the stored facts."""
    store = new_fact_store(spark)
    result = load_pages(store, read_table(spark, tables_dir, "insight_pages"), base=read_table(spark, tables_dir, "ad_daily"))
    write_load_report(spark, result, fresh_dir(spark, "ingest-report"))
    return store.read()


def daily_catch_up(
    spark: SparkSession, tables_dir: str, first: str = "2026-11-01", last: str = "2026-12-01", rolling_days: int = ROLLING_DAYS
) -> DataFrame:
    """The stored facts after every daily run of a month that was missed."""
    store = new_fact_store(spark)
    landed = [read_table(spark, tables_dir, t) for t in ("insight_rows", "insight_pages")]
    result = load_daily_runs(store, *landed, first, last, rolling_days, base=read_table(spark, tables_dir, "ad_daily"))
    write_load_report(spark, result, fresh_dir(spark, "catch-up-report"))
    return store.read()


def checked_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed reports loaded into the stored facts, and what became of each of them."""
    reports = landed_reports(read_table(spark, tables_dir, "insight_rows"), read_table(spark, tables_dir, "insight_pages"))
    quarantine = LastingTable(spark, lasting_path(spark, tables_dir, "rejected_reports"))
    return load_checked(new_fact_store(spark), quarantine, reports, read_table(spark, tables_dir, "ad_daily"))


def launch_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lasting launch index after landed rows, and then landed pages, were loaded into the stored facts."""
    store, stored = new_fact_store(spark), read_table(spark, tables_dir, "ad_daily")
    index = LastingTable(spark, lasting_path(spark, tables_dir, "launch_index"))
    known = index.replace(index_of(stored))
    loads = [(load_rows, "insight_rows", stored), (load_pages, "insight_pages", None)]
    for load, table, base in loads:
        merge = load(store, read_table(spark, tables_dir, table), base=base).merge
        known = index.replace(follow_load(known, store.read(), merge.partitions))
    return known
