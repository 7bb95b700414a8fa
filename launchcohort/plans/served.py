"""Reads and exports of the stored tables: scans, filters, pages and file exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcohort.functions import is_finite, name_contains
from launchcohort.functions import non_finite_to_null as finite_or_null
from launchcohort.operators.cohorts import build_ad_weeks
from launchcohort.operators.delivery import page_slice as slice_page
from launchcohort.runtime import fresh_dir
from launchcohort.schemas import AD_WEEK_KEY, SNAPSHOT_COLUMNS
from launchcohort.sinks import exports
from launchcohort.sources import tables as T


def table_scan(spark: SparkSession, tables_dir: str, table: str = "ad_daily") -> DataFrame:
    """Every row and column of a stored table."""
    return T.table_scan(spark, tables_dir, table)


def daily_fact_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort-input columns of Testing facts from 2026-01-01 to 2026-03-31, by date."""
    return T.daily_fact_scan(T.read_table(spark, tables_dir, "ad_daily"), "2026-01-01", "2026-03-31", "Testing")


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, "ad_week_snapshots")


def snapshot_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served ad-weeks of cohorts 2026-06-01..2026-11-30, testing campaigns, 'hook 1' ads."""
    return T.snapshot_query(_snapshots(spark, tables_dir), "2026-06-01", "2026-11-30", "testing", "hook 1")


def date_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows of cohorts from 2026-03-02 on."""
    snaps = _snapshots(spark, tables_dir)
    return snaps.where(T.date_range_filter(F.col("cohort_week"), "2026-03-02", None)).select(*SNAPSHOT_COLUMNS)


def name_contains_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ad-days of campaigns whose name contains 'testing' in any case."""
    daily = T.read_table(spark, tables_dir, "ad_daily")
    return daily.where(name_contains(F.col("campaign_name"), "testing")).select(
        "ad_id", "date_start", "campaign_name"
    )


def paid_day_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ad-days with positive spend."""
    daily = T.read_table(spark, tables_dir, "ad_daily")
    return daily.where(F.col("spend") > 0).select(
        "ad_id", "date_start", "spend", "purchases", "revenue"
    )


def page_slice(spark: SparkSession, tables_dir: str, page: int = 3, page_size: int = 1000) -> DataFrame:
    """Page 3 (1000 rows) of the served ad-weeks ordered by cohort, week and ad."""
    rows = slice_page(_snapshots(spark, tables_dir), AD_WEEK_KEY, page, page_size)
    return rows.select("seq", "cohort_week", "week_offset", "ad_id", "spend", "purchases", "hit_cum")


def non_finite_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot ROAS with NaN and infinities turned into nulls."""
    return _snapshots(spark, tables_dir).select(
        *AD_WEEK_KEY,
        finite_or_null(F.col("roas")).alias("roas_clean"),
        is_finite(F.col("roas")).alias("finite_before"),
    )


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built ad-week facts written as CSV with a header, read back."""
    built = build_ad_weeks(T.read_table(spark, tables_dir, "ad_daily"))
    return exports.csv_export(built, fresh_dir(spark, "ad-week-csv"))


def json_records_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built ad-week facts as JSON records, written as JSON lines."""
    built = build_ad_weeks(T.read_table(spark, tables_dir, "ad_daily"))
    return exports.json_records_export(built, AD_WEEK_KEY, fresh_dir(spark, "ad-week-json"))


def ad_weeks_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served snapshot read, exported as JSON records with a manifest."""
    rows = snapshot_query(spark, tables_dir)
    return exports.ad_weeks_export(rows, fresh_dir(spark, "ad-weeks-export"))
