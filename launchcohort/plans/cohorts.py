"""Cohort jobs over the stored daily facts (``ad_daily``) of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcohort.operators import cohorts as C
from launchcohort.schemas import COHORT_INPUT_COLUMNS
from launchcohort.sources.tables import read_table


def _testing(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = read_table(spark, tables_dir, "ad_daily").select(*COHORT_INPUT_COLUMNS)
    return C.testing_rows(daily)


def cohort_ad_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-week facts of testing campaigns for each ad's first four weeks after launch."""
    return C.build_ad_weeks(read_table(spark, tables_dir, "ad_daily"))


def launch_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each testing ad's first paid day."""
    return C.launch_date(_testing(spark, tables_dir))


def attach_launch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily testing rows with their ad's launch and days since launch."""
    return C.attach_launch(_testing(spark, tables_dir)).select(
        "ad_id", "date_start", "spend", "purchases", "revenue", "first_spend_date",
        "days_since_launch",
    )


def _in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.launch_window_filter(C.attach_launch(_testing(spark, tables_dir)))


def launch_window_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows of each ad's first 28 days from launch."""
    return _in_window(spark, tables_dir).select(
        "ad_id", "date_start", "spend", "purchases", "revenue", "first_spend_date",
        "days_since_launch",
    )


def week_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week since launch of each in-window daily row."""
    return C.with_weeks(_in_window(spark, tables_dir)).select(
        "ad_id", "date_start", "days_since_launch", "week_offset"
    )


def cohort_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort Monday and launch weekday of each launched ad."""
    return C.cohort_labels(C.launch_date(_testing(spark, tables_dir)))


def ad_week_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, purchases and revenue per ad-week, with the number of daily rows summed."""
    return C.ad_weeks_rolled(read_table(spark, tables_dir, "ad_daily"))


def roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return on ad spend per ad-week, from the weekly sums."""
    return C.add_roas(C.ad_weeks_rolled(read_table(spark, tables_dir, "ad_daily"))).select(
        *C.WEEK_KEY, "spend", "revenue", "roas"
    )


def hit_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly hit flag: enough purchases and enough return on spend in that week alone."""
    return C.add_hit_flag(C.ad_weeks_rolled(read_table(spark, tables_dir, "ad_daily"))).select(
        *C.WEEK_KEY, "spend", "purchases", "revenue", "hit_bucket"
    )


def sticky_hit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum of the weekly hit flag per ad."""
    weeks = C.add_hit_flag(C.ad_weeks_rolled(read_table(spark, tables_dir, "ad_daily")))
    return C.add_sticky_hit(weeks).select(*C.WEEK_KEY, "hit_bucket", "hit_cum")


def launch_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and names of each ad as on its launch day."""
    return C.launch_dims(C.attach_launch(_testing(spark, tables_dir)))


def attach_launch_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-week rows (sums, ROAS, flags) joined to launch-day ids and names."""
    daily = read_table(spark, tables_dir, "ad_daily")
    weeks = C.add_sticky_hit(C.add_hit_flag(C.add_roas(C.ad_weeks_rolled(daily))))
    dims = C.launch_dims(C.attach_launch(_testing(spark, tables_dir)))
    return C.attach_launch_dims(weeks, dims)


def ad_week_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guardrail counts over the built ad-week facts; fails on a week outside 1-4."""
    return C.ad_week_checks(cohort_ad_week(spark, tables_dir))


def ordered_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built ad-week facts in the builder's order (cohort, ad, week) with their position."""
    from launchcohort.operators.delivery import with_position

    ordered = with_position(
        cohort_ad_week(spark, tables_dir), ["cohort_week", "ad_id", "week_offset"]
    )
    return ordered.select("seq", "cohort_week", "ad_id", "week_offset", "hit_bucket", "hit_cum")


def campaign_rename_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launched test ads whose first four weeks lose days to campaigns renamed out of testing."""
    return C.campaign_rename_drift(read_table(spark, tables_dir, "ad_daily"))
