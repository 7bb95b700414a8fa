"""Audit jobs over the stored and landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchcohort.operators import audits as Q
from launchcohort.operators.cohorts import build_ad_weeks
from launchcohort.operators.normalize import normalize_insights
from launchcohort.settings import CHUNK_DAYS
from launchcohort.sources.pages import insight_page_scan, landed_reports
from launchcohort.sources.tables import read_table


def table_profile(spark: SparkSession, tables_dir: str, table: str = "ad_daily") -> DataFrame:
    """Row count, and per column its type and non-null values."""
    return Q.table_profile(read_table(spark, tables_dir, table))


def table_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key constraint violations of the landed rows."""
    return Q.table_constraints(read_table(spark, tables_dir, "insight_rows"))


def fetch_landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each report request landed."""
    pages = read_table(spark, tables_dir, "insight_pages")
    return Q.fetch_landing_audit(
        read_table(spark, tables_dir, "fetch_runs"),
        read_table(spark, tables_dir, "insight_rows"),
        insight_page_scan(pages),
        pages,
    )


def fetch_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report dates from 2025-12-01 to 2026-11-30 that no successful request covered."""
    return Q.fetch_coverage_gaps(read_table(spark, tables_dir, "fetch_runs"), "2025-12-01", "2026-11-30")


def backfill_chunk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows per 30-day window of the 2025-12-01..2026-11-30 backfill range."""
    return Q.backfill_chunk_report(
        read_table(spark, tables_dir, "insight_rows"), "2025-12-01", "2026-11-30", CHUNK_DAYS
    )


def launch_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launches within a 180-day lookback to 2026-10-31 versus over all stored history."""
    return Q.launch_drift(read_table(spark, tables_dir, "ad_daily"), "2026-10-31", 180)


def stale_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows left behind when an ad's cohort moved."""
    return Q.stale_snapshot_rows(read_table(spark, tables_dir, "ad_week_snapshots"))


def snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served snapshot against a fresh build from the stored facts."""
    fresh = build_ad_weeks(read_table(spark, tables_dir, "ad_daily"))
    return Q.snapshot_drift(read_table(spark, tables_dir, "ad_week_snapshots"), fresh)


def store_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, which ad-days the stored facts lack or hold with outdated values."""
    reports = landed_reports(read_table(spark, tables_dir, "insight_rows"), read_table(spark, tables_dir, "insight_pages"))
    return Q.store_reconciliation(normalize_insights(reports), read_table(spark, tables_dir, "ad_daily"))
