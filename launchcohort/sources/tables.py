"""Named tables in a folder, and the filtered scans the jobs start from."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcohort.functions import name_contains, optional_name_filter, parse_iso_date
from launchcohort.schemas import (
    COHORT_INPUT_COLUMNS,
    REPORT_FIELDS,
    SERVED_COLUMNS,
    TABLE_SCHEMAS,
)
from launchcohort.settings import CAMPAIGN_FILTER


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Every stored column of a named table, declared ones with their types; a missing table raises."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    df = reader.parquet(table_path(tables_dir, name))
    if schema is not None:
        others = [c for c in df.columns if c not in schema.names]
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], *others)
    return df


def table_scan(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Unfiltered read of a stored table, as the dashboard extraction does."""
    return read_table(spark, tables_dir, name)


def date_range_filter(day, since: date | str | None = None, until: date | str | None = None):
    """Inclusive optional bounds on a date column, as a filter condition.

    A null date makes a given bound null, which a filter treats as false. The bounds are
    plain comparisons so that they reach the Parquet scan and prune date partitions.
    """
    cond = F.lit(True)
    if since:
        cond = cond & (day >= F.lit(since).cast("date"))
    if until:
        cond = cond & (day <= F.lit(until).cast("date"))
    return cond


def daily_fact_scan(
    facts: DataFrame,
    since: date | str | None,
    until: date | str | None,
    campaign: str | None = CAMPAIGN_FILTER,
    ordered: bool = True,
) -> DataFrame:
    """The eleven cohort-input columns for an inclusive date range and campaign text.

    The date bounds reach the Parquet scan (and prune date partitions of a partitioned
    store); the name filter runs right after it. Ordering by date is applied last and only
    when asked for, since a cluster-wide sort is only needed for delivery.
    """
    out = facts.where(date_range_filter(F.col("date_start"), since, until))
    if campaign:
        out = out.where(name_contains(F.col("campaign_name"), campaign))
    out = out.select(*COHORT_INPUT_COLUMNS)
    return out.orderBy("date_start") if ordered else out


def lookback_range(as_of: date | str, lookback_days: int) -> tuple[date, date]:
    """The inclusive scan range [as_of - lookback_days, as_of]."""
    end = as_of if isinstance(as_of, date) else date.fromisoformat(as_of)
    return end - timedelta(days=lookback_days), end


def insight_report_scan(
    rows: DataFrame,
    since: date | str | None = None,
    until: date | str | None = None,
    campaign: str = "Testing",
    date_preset: str | None = None,
    as_of: date | str | None = None,
    rolling_days: int = 1,
) -> DataFrame:
    """The 14 report fields of landed ad-day rows for a date range and campaign text.

    Only rows whose report date is written exactly yyyy-MM-dd can fall inside a range.
    The preset ``yesterday`` covers the ``rolling_days`` days before ``as_of`` (by default
    just the day before; a longer window re-reads recent days whose late-attributed
    conversions were revised).
    """
    if date_preset is not None:
        if date_preset != "yesterday":
            raise ValueError(f"unsupported date preset: {date_preset}")
        if rolling_days < 1:
            raise ValueError("rolling_days must be at least 1")
        end = as_of if isinstance(as_of, date) else date.fromisoformat(str(as_of))
        since, until = end - timedelta(days=rolling_days), end - timedelta(days=1)
    parsed = parse_iso_date(F.col("date_start"))
    return rows.where(
        date_range_filter(parsed, since, until) & parsed.isNotNull()
        & name_contains(F.col("campaign_name"), campaign)
    ).select(*REPORT_FIELDS)


def snapshot_query(
    snapshots: DataFrame,
    since: date | str | None = None,
    until: date | str | None = None,
    campaign: str | None = None,
    ad: str | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Served read of stored ad-week rows with four optional ANDed filters.

    Absent or empty arguments do not filter. Name filters match the names frozen at launch.
    """
    out = snapshots.where(
        date_range_filter(F.col("cohort_week"), since, until)
        & optional_name_filter(F.col("campaign_name_at_launch"), campaign)
        & optional_name_filter(F.col("ad_name_at_launch"), ad)
    ).select(*SERVED_COLUMNS)
    return out.orderBy("cohort_week", "week_offset", "ad_id") if ordered else out
