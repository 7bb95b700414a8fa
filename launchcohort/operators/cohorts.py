"""Launch cohorts: from daily facts to ad-week facts with hit flags.

An ad launches on its first day with positive spend among the scanned rows. Its first 28
days from then are cut into four weeks (week 1 is days 0-6, counted from the launch day), and
the ad belongs to the cohort of the Monday on or before its launch. Per ad-week the spend,
purchases and revenue are summed; ROAS and the hit rule are computed on the sums, and a hit
is sticky from its week on. Ids and names are frozen as they were on the launch day.

Plan shape: the launch is a partial (map-side combined) aggregate per ad, joined back to the
daily rows on ``ad_id``; adaptive execution broadcasts it when its runtime size is small and
otherwise uses a sort-merge join. Facts hold one row per ad and day, so no id is hot there; unmerged
report rows are summed per ad and day first (``ad_day_totals``). The ad-week sums are again
partial aggregates, so a hot ad never lands in one task unreduced. The only window runs over
the aggregated ad-weeks (at most four rows per ad and cohort).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchcohort.functions import (
    cohort_monday,
    days_since,
    hit_flag,
    iso_weekday,
    name_contains,
    roas,
    week_offset,
)
from launchcohort.schemas import AD_WEEK_COLUMNS, COHORT_INPUT_COLUMNS, MONEY_SUM
from launchcohort.settings import (
    BUCKET_DAYS,
    CAMPAIGN_FILTER,
    MIN_PURCHASES,
    MIN_ROAS,
    WINDOW_DAYS,
)

DIM_FIELDS = ["ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name"]
LAUNCH_DIM_COLUMNS = {
    "ad_name": "ad_name_at_launch",
    "adset_id": "adset_id",
    "adset_name": "adset_name_at_launch",
    "campaign_id": "campaign_id",
    "campaign_name": "campaign_name_at_launch",
}
WEEK_KEY = ["cohort_week", "week_offset", "ad_id"]


def testing_rows(daily: DataFrame, campaign: str | None = CAMPAIGN_FILTER) -> DataFrame:
    """Daily rows of campaigns whose name contains the text in any case (null names fail)."""
    if not campaign:
        return daily
    return daily.where(name_contains(F.col("campaign_name"), campaign))


def launch_date(rows: DataFrame) -> DataFrame:
    """(ad_id, first_spend_date): each ad's earliest day with spend > 0 among the rows."""
    return (
        rows.where(F.col("spend") > 0)
        .groupBy("ad_id")
        .agg(F.min("date_start").alias("first_spend_date"))
    )


def attach_launch(rows: DataFrame, launch: DataFrame | None = None) -> DataFrame:
    """Daily rows with their ad's launch date and days since launch; ads without one drop out.

    Tasks hold the launches of their ads, one short row each, and the daily rows pass by them unsorted.
    """
    launch = launch if launch is not None else launch_date(rows)
    return rows.join(launch.hint("shuffle_hash"), "ad_id", "inner").withColumn(
        "days_since_launch", days_since(F.col("date_start"), F.col("first_spend_date"))
    )


def launch_window_filter(attached: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Rows from the launch day through day window_days - 1; zero-spend days inside stay."""
    return attached.where(F.col("days_since_launch").between(0, window_days - 1))


def with_weeks(in_window: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Adds week_offset (from the launch day) and cohort_week (Monday of the launch week)."""
    return in_window.withColumns({
        "week_offset": week_offset(F.col("days_since_launch"), bucket_days),
        "cohort_week": cohort_monday(F.col("first_spend_date")),
    })


def cohort_labels(launch: DataFrame) -> DataFrame:
    """Per launched ad: its cohort Monday and the ISO weekday of its launch."""
    return launch.select(
        "ad_id", "first_spend_date",
        cohort_monday(F.col("first_spend_date")).alias("cohort_week"),
        iso_weekday(F.col("first_spend_date")).alias("launch_weekday"),
    )


def _sum0(c: str, dtype) -> F.Column:
    return F.sum(F.coalesce(F.col(c), F.lit(0).cast(dtype)))


def ad_week_rollup(weekly_rows: DataFrame, extra_aggs: list | None = None) -> DataFrame:
    """Sums per (cohort_week, week_offset, ad_id); nulls count as 0, decimals stay exact.

    A week without daily rows has no row. ``days`` counts the daily rows summed.
    """
    return weekly_rows.groupBy(*WEEK_KEY).agg(
        _sum0("spend", "decimal(18,6)").cast(MONEY_SUM).alias("spend"),
        _sum0("purchases", "bigint").cast("bigint").alias("purchases"),
        _sum0("revenue", "decimal(18,6)").cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("days"),
        *(extra_aggs or []),
    )


def add_roas(weeks: DataFrame) -> DataFrame:
    return weeks.withColumn("roas", roas(F.col("revenue"), F.col("spend")))


def add_hit_flag(
    weeks: DataFrame, min_purchases: int = MIN_PURCHASES, min_roas: Decimal = MIN_ROAS
) -> DataFrame:
    return weeks.withColumn(
        "hit_bucket",
        hit_flag(F.col("purchases"), F.col("spend"), F.col("revenue"), min_purchases, min_roas),
    )


def add_sticky_hit(weeks: DataFrame) -> DataFrame:
    """hit_cum: running maximum of hit_bucket per (cohort_week, ad_id) by week_offset."""
    running = (
        Window.partitionBy("cohort_week", "ad_id")
        .orderBy("week_offset")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return weeks.withColumn("hit_cum", F.max("hit_bucket").over(running).cast("int"))


def _launch_dims_struct() -> F.Column:
    return F.when(
        F.col("date_start") == F.col("first_spend_date"),
        F.struct(*[F.col(c) for c in DIM_FIELDS]),
    )


def launch_dims(attached: DataFrame) -> DataFrame:
    """Ids and names of each ad on its launch day, nulls kept.

    Several launch-day rows only occur in unmerged input; then the row with the smallest
    (ad_name, adset_id, adset_name, campaign_id, campaign_name), nulls first, gives all fields.
    """
    dims = attached.groupBy("ad_id").agg(F.min(_launch_dims_struct()).alias("d"))
    return dims.select(
        "ad_id", *[F.col("d")[src].alias(dst) for src, dst in LAUNCH_DIM_COLUMNS.items()]
    )


def attach_launch_dims(weeks: DataFrame, dims: DataFrame) -> DataFrame:
    """Ad-week rows with launch-day ids and names, in the served ad-week column order."""
    return weeks.join(dims, "ad_id", "left").select(*AD_WEEK_COLUMNS)


def ad_day_totals(daily: DataFrame, campaign: str | None = CAMPAIGN_FILTER) -> DataFrame:
    """Unmerged report rows summed to at most two rows for each ad and day: with and without spend.

    They build the same ad-weeks, but an ad id that many rows share (the empty one) is summed
    before any join on the id. The smallest ids and names of the day are kept.
    """
    spent = F.coalesce(F.col("spend") > 0, F.lit(False)).alias("spent")
    totals = testing_rows(daily.select(*COHORT_INPUT_COLUMNS), campaign).groupBy("ad_id", "date_start", spent).agg(
        F.min(F.struct(*DIM_FIELDS)).alias("dims"),
        *[F.sum(c).alias(c) for c in ("impressions", "spend", "purchases", "revenue")],
    )
    return totals.select("ad_id", "date_start", "dims.*", "impressions", "spend", "purchases", "revenue")


def build_ad_weeks(
    daily: DataFrame,
    campaign: str | None = CAMPAIGN_FILTER,
    min_purchases: int = MIN_PURCHASES,
    min_roas: Decimal = MIN_ROAS,
    bucket_days: int = BUCKET_DAYS,
    weeks: int = WINDOW_DAYS // BUCKET_DAYS,
) -> DataFrame:
    """Daily facts to ad-week facts for each ad's first weeks after launch.

    ``daily`` needs the eleven cohort-input columns. The launch-day ids and names travel
    through the ad-week aggregate as a struct (only launch-day rows carry one), of which the
    smallest is kept. A window over each ad's at most ``weeks``
    rows spreads them to every week, so no second join is needed.
    """
    rows = testing_rows(daily.select(*COHORT_INPUT_COLUMNS), campaign)
    attached = attach_launch(rows, launch_date(rows))
    in_window = launch_window_filter(attached, bucket_days * weeks)
    weekly = with_weeks(in_window, bucket_days).withColumn("launch_dims", _launch_dims_struct())
    summed = ad_week_rollup(weekly, [F.min("launch_dims").alias("launch_dims")])
    per_ad = Window.partitionBy("cohort_week", "ad_id")
    flagged = add_sticky_hit(add_hit_flag(add_roas(summed), min_purchases, min_roas))
    with_dims = flagged.withColumn("launch_dims", F.min("launch_dims").over(per_ad))
    return with_dims.select(
        "cohort_week", "week_offset", "ad_id",
        *[F.col("launch_dims")[src].alias(dst) for src, dst in LAUNCH_DIM_COLUMNS.items()],
        "spend", "purchases", "revenue", "roas", "hit_bucket", "hit_cum",
    ).select(*AD_WEEK_COLUMNS)


def weekly_rows(daily: DataFrame, campaign: str | None = CAMPAIGN_FILTER) -> DataFrame:
    """In-window daily rows with launch, weeks and cohort attached (the rollup's input)."""
    rows = testing_rows(daily.select(*COHORT_INPUT_COLUMNS), campaign)
    return with_weeks(launch_window_filter(attach_launch(rows, launch_date(rows))))


def ad_weeks_rolled(daily: DataFrame, campaign: str | None = CAMPAIGN_FILTER) -> DataFrame:
    return ad_week_rollup(weekly_rows(daily, campaign))


def ad_week_checks(ad_weeks: DataFrame) -> DataFrame:
    """One row of guardrail counts over built ad-week facts; fails on a week outside 1-4.

    The failure is raised by Spark while the counts are computed, so the check costs no
    separate pass.
    """
    earlier = (
        Window.partitionBy("cohort_week", "ad_id")
        .orderBy("week_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = ad_weeks.withColumn("_prev_max", F.max("hit_cum").over(earlier))
    counts = marked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.coalesce(F.col("week_offset").between(1, 4), F.lit(False))).alias("bad"),
        F.count_if(F.col("hit_cum") < F.col("hit_bucket")).alias("hit_cum_below_bucket"),
        F.count_if(F.col("hit_cum") < F.col("_prev_max")).alias("hit_cum_falls"),
    )
    return counts.select(
        "rows",
        F.when(F.col("bad") > 0, F.raise_error(F.concat(
            F.lit("ad-week facts have week_offset outside 1-4 in "),
            F.col("bad").cast("string"), F.lit(" rows"))))
        .otherwise(F.col("bad")).cast("bigint").alias("bad_week_offset"),
        "hit_cum_below_bucket",
        "hit_cum_falls",
    )


def campaign_rename_drift(
    daily: DataFrame, campaign: str | None = CAMPAIGN_FILTER, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Launched test ads whose first weeks lose daily rows to the campaign filter.

    The ad-week build keeps only rows whose campaign name contains the test text that day,
    so an ad whose campaign is renamed out of testing (or loses its name) after launch has
    days missing from its sums. Per such ad: the launch, its cohort, its days in the window
    over all campaign names, and the days, spend and purchases the filter leaves out.
    """
    rows = daily.select(*COHORT_INPUT_COLUMNS)
    in_test = name_contains(F.col("campaign_name"), campaign) if campaign else F.lit(True)
    launch = launch_date(rows.where(in_test))
    days = days_since(F.col("date_start"), F.col("first_spend_date"))
    window = rows.join(launch, "ad_id").where(days.between(0, window_days - 1))
    out_of_test = ~in_test
    per_ad = window.groupBy("ad_id", "first_spend_date").agg(
        F.count(F.lit(1)).alias("window_days"),
        F.count_if(out_of_test).alias("excluded_days"),
        F.sum(F.when(out_of_test, F.coalesce(F.col("spend"), F.lit(0)))).cast("decimal(28,6)").alias("excluded_spend"),
        F.sum(F.when(out_of_test, F.coalesce(F.col("purchases"), F.lit(0)))).cast("bigint").alias("excluded_purchases"),
        F.max_by(F.col("campaign_name"), F.col("date_start")).alias("last_campaign_name"),
    )
    return per_ad.where(F.col("excluded_days") > 0).select(
        "ad_id", "first_spend_date", cohort_monday(F.col("first_spend_date")).alias("cohort_week"),
        "window_days", "excluded_days", "excluded_spend", "excluded_purchases", "last_campaign_name",
    )
