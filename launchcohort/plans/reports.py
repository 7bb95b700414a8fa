"""Report jobs: paid-day detail, dashboard pieces and the cohort grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchcohort.operators import reports as R
from launchcohort.operators.cohorts import build_ad_weeks
from launchcohort.operators.forecast import hit_forecast as forecast
from launchcohort.operators.normalize import normalize_insights
from launchcohort.operators.revisions import hit_call_revisions as revisions
from launchcohort.operators.revisions import known_versions
from launchcohort.runtime import fresh_dir
from launchcohort.sinks.tables import LastingTable, lasting_path
from launchcohort.sources.pages import landed_reports
from launchcohort.sources.tables import read_table


def paid_day_detail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.paid_day_detail(read_table(spark, tables_dir, "ad_daily"))


def paid_day_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid testing days in each ad's first 28 days, written as CSV and read back."""
    from launchcohort.sinks.files import csv_round_trip

    rows = paid_day_detail_rows(spark, tables_dir)
    return csv_round_trip(rows, fresh_dir(spark, "paid-day-detail"))


def cohort_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ads and total purchases per cohort of the paid-day detail."""
    return R.cohort_totals(paid_day_detail_rows(spark, tables_dir))


def weekly_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each cohort's ads buying in each of weeks 1-4."""
    return R.weekly_purchase_rate(paid_day_detail_rows(spark, tables_dir))


def purchase_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort-by-week purchase-rate dashboard with its total row."""
    return R.purchase_dashboard(paid_day_detail_rows(spark, tables_dir))


def weekly_rate_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded weekly purchase rates, one column per week, per cohort."""
    return R.weekly_rate_pivot(paid_day_detail_rows(spark, tables_dir))


def dashboard_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's total row over all cohorts."""
    return R.dashboard_total(paid_day_detail_rows(spark, tables_dir))


def dashboard_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort labels and rounded sticky-hit shares of the stored snapshot."""
    return R.dashboard_format(read_table(spark, tables_dir, "ad_week_snapshots"))


def _grid(spark: SparkSession, tables_dir: str, by_campaign: bool) -> DataFrame:
    return R.cohort_grid(build_ad_weeks(read_table(spark, tables_dir, "ad_daily")), by_campaign)


def cohort_grid_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lasting grid table that the front end reads, replaced by this build: cohorts and their campaigns."""
    table = LastingTable(spark, lasting_path(spark, tables_dir, "cohort_grid"))
    return table.replace(R.cohort_grid_levels(build_ad_weeks(read_table(spark, tables_dir, "ad_daily"))))


def cohort_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit-rate grid per cohort and week, from the grid table that this job replaces."""
    return cohort_grid_table(spark, tables_dir).where("campaign_id is null")


def cohort_grid_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hit-rate grid split by launch campaign."""
    return _grid(spark, tables_dir, True)


def cohort_grid_monotonic_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort weeks whose hit rate falls below the week before (expected: none)."""
    return R.cohort_grid_monotonic_check(_grid(spark, tables_dir, False))


def approx_cohort_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct ads and buying ads per cohort and week."""
    return R.approx_cohort_assets(paid_day_detail_rows(spark, tables_dir))


def creative_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads launched under the same name pooled, with how many became hits."""
    return R.creative_scoreboard(build_ad_weeks(read_table(spark, tables_dir, "ad_daily")))


def single_sale_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which test ads stay hits when each sale counts once."""
    return R.single_sale_hits(read_table(spark, tables_dir, "ad_daily"))


def hit_call_revisions(spark: SparkSession, tables_dir: str, as_of: str = "2026-11-30") -> DataFrame:
    """Each closed ad-week's hit flag as known the day after the week closed, beside today's."""
    reports = landed_reports(read_table(spark, tables_dir, "insight_rows"), read_table(spark, tables_dir, "insight_pages"))
    path = fresh_dir(spark, "known-versions")
    known_versions(normalize_insights(reports), read_table(spark, tables_dir, "ad_daily")).write.parquet(path)
    return revisions(spark.read.parquet(path), as_of)


def hit_durability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether test ads keep paying after their four test weeks, hits and others."""
    return R.hit_durability(read_table(spark, tables_dir, "ad_daily"))


def ad_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which name, ad set and campaign each ad carried from when to when."""
    return R.ad_name_history(read_table(spark, tables_dir, "ad_daily"))


def hit_forecast(spark: SparkSession, tables_dir: str, as_of: str = "2026-10-31", train_until: str = "2026-07-31") -> DataFrame:
    """How likely new test ads are to be hits in weeks 2 to 4, from their first seven days."""
    return forecast(read_table(spark, tables_dir, "ad_daily"), as_of, train_until)
