"""Jobs over the landed report data (``insight_rows``, ``insight_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcohort.functions import actions_or_empty as action_list
from launchcohort.functions import (
    iso_text,
    parse_iso_date,
    purchase_count as count_fold,
    purchase_types,
    purchase_value as value_fold,
)
from launchcohort.operators import arrivals as A
from launchcohort.operators import normalize as N
from launchcohort.operators.delivery import append_batches as concat_batches
from launchcohort.runtime import fresh_dir
from launchcohort.sources.pages import insight_page_scan as flatten_pages
from launchcohort.sources.tables import insight_report_scan as report_scan
from launchcohort.sources.tables import read_table


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "insight_rows")


def page_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_pages(read_table(spark, tables_dir, "insight_pages"))


def insight_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report row per element of each successful landed page."""
    return page_rows(spark, tables_dir)


def insight_report_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report fields of landed rows dated 2026-11-16..2026-11-29 in Testing campaigns."""
    return report_scan(_rows(spark, tables_dir), "2026-11-16", "2026-11-29", "Testing")


def normalize_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows as typed fact rows (bad keys dropped, repeats kept)."""
    return N.normalize_insights(_rows(spark, tables_dir))


def drop_missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch: rows landed, kept and skipped for an unusable key."""
    return N.drop_missing_keys(_rows(spark, tables_dir))


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that cannot be stored, with the reason, written to a quarantine table."""
    target = fresh_dir(spark, "ingest-rejects")
    N.ingest_rejects(_rows(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page elements brought to the eleven-column cohort input."""
    return N.conform_schema(page_rows(spark, tables_dir))


def derive_missing_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored purchases and revenue, derived from the action lists only if all are null."""
    daily = read_table(spark, tables_dir, "ad_daily")
    return N.derive_missing_metrics(daily).select("ad_id", "date_start", "purchases", "revenue")


def coerce_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed metric text parsed leniently."""
    return N.coerce_metrics(_rows(spark, tables_dir))


def purchase_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases of each stored ad-day recomputed from its raw action list."""
    daily = read_table(spark, tables_dir, "ad_daily")
    actions = action_list(F.col("raw_actions"))
    return daily.select(
        "ad_id", "date_start",
        count_fold(actions).alias("purchases_from_actions"),
        purchase_types(actions).alias("purchase_types"),
    )


def purchase_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each stored ad-day recomputed from its raw action-value list."""
    daily = read_table(spark, tables_dir, "ad_daily")
    return daily.select(
        "ad_id", "date_start",
        value_fold(action_list(F.col("raw_action_values"))).alias("revenue_from_actions"),
    )


def anchored_purchase_count(spark: SparkSession, tables_dir: str, action_type: str = "purchase") -> DataFrame:
    """Purchases and revenue counted under one exact action type only."""
    daily = read_table(spark, tables_dir, "ad_daily")
    return daily.select(
        "ad_id", "date_start",
        F.col("purchases").alias("purchases_stored"),
        count_fold(action_list(F.col("raw_actions")), action_type, exact=True).alias("purchases_one_type"),
        value_fold(action_list(F.col("raw_action_values")), action_type, exact=True).alias("revenue_one_type"),
    )


def actions_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both landed action lists as typed lists, empty when not a list."""
    return N.actions_lists(_rows(spark, tables_dir))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed date text with its strict ISO parse and row count."""
    per_text = _rows(spark, tables_dir).groupBy(F.col("date_start").alias("date_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    day = parse_iso_date(F.col("date_text"))
    return per_text.select(
        "date_text", day.alias("report_date"), iso_text(day).alias("iso_text"), "rows"
    )


def raw_actions_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page elements passing the key rules: derived metrics beside the raw action JSON."""
    norm = N.normalize_insights(page_rows(spark, tables_dir), carry=["page_id", "element_no"])
    return norm.select("page_id", "element_no", "purchases", "revenue", "raw_actions", "raw_action_values")


def append_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed rows from both landing forms in one row set, repeats kept."""
    cols = ["fetch_id", "fetched_at", "ad_id", "date_start", "spend"]
    rows = _rows(spark, tables_dir).select(F.lit("rows").alias("source"), *cols, "page_no")
    pages = page_rows(spark, tables_dir).select(F.lit("pages").alias("source"), *cols, "element_no")
    out = concat_batches(rows, pages)
    return out.select(
        "source", "fetch_id", "fetched_at", F.col("page_no").cast("int"),
        F.col("element_no").cast("int"), "ad_id", "date_start", "spend",
    )


def latest_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One normalised row per ad-day: the latest landed report wins."""
    picked = A.latest_arrival(N.normalize_insights(_rows(spark, tables_dir)))
    return picked.select(
        "ad_id", "date_start", "fetch_id", "fetched_at", "ad_name", "adset_id", "adset_name",
        "campaign_id", "campaign_name", "impressions", "reach", "spend", "ctr", "purchases",
        "revenue", "raw_actions", "raw_action_values", "versions",
    )


def late_conversion_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late-attributed conversions revise ad-days landed more than once."""
    return A.late_conversion_revisions(N.normalize_insights(_rows(spark, tables_dir)))
