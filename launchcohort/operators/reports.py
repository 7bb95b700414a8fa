"""Cohort reports: paid-day detail, purchase-rate dashboard and the hit-rate grid.

Every report is two aggregation levels (per ad, then per cohort) instead of a loop over
cohorts and weeks, so the work is a pair of partial aggregates whatever the number of cohorts.
The four week columns are produced by one aggregate with a conditional count per week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchcohort.functions import (
    actions_or_empty,
    cohort_label,
    cohort_monday,
    days_since,
    hit_flag,
    name_contains,
    percent,
    purchase_count,
    purchase_value,
    roas,
    week_offset,
)
from launchcohort.operators.cohorts import (
    DIM_FIELDS,
    ad_week_rollup,
    attach_launch,
    build_ad_weeks,
    launch_date,
    launch_window_filter,
    testing_rows,
    with_weeks,
)
from launchcohort.schemas import COHORT_INPUT_COLUMNS
from launchcohort.settings import BUCKET_DAYS, CAMPAIGN_FILTER, WEEKS, WINDOW_DAYS


def paid_day_detail(
    daily: DataFrame, campaign: str | None = CAMPAIGN_FILTER, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Paid days of testing campaigns in each ad's first 28 days, with cohort labels.

    Unlike the ad-week build, zero-spend days are dropped before anything else, so the launch
    is the first paid day and unpaid days never appear. Daily ROAS is revenue / spend (spend is
    positive here; a null revenue stays null).
    """
    rows = daily.select(*COHORT_INPUT_COLUMNS).where(F.col("spend") > 0)
    if campaign:
        rows = rows.where(name_contains(F.col("campaign_name"), campaign))
    launch = rows.groupBy("ad_id").agg(F.min("date_start").alias("first_spend_date"))
    days = days_since(F.col("date_start"), F.col("first_spend_date"))
    kept = rows.join(launch, "ad_id").where(days.between(0, window_days - 1))
    return kept.select(
        *COHORT_INPUT_COLUMNS,
        "first_spend_date",
        week_offset(days, BUCKET_DAYS).alias("week_offset"),
        cohort_monday(F.col("first_spend_date")).alias("cohort_week"),
        (F.col("revenue").cast("double") / F.col("spend").cast("double")).alias("roas"),
    )


def cohort_totals(detail: DataFrame) -> DataFrame:
    """Per cohort: distinct ads (assets) and the total of purchases (hits)."""
    return detail.groupBy("cohort_week").agg(
        F.countDistinct("ad_id").alias("assets"),
        F.sum(F.coalesce(F.col("purchases"), F.lit(0))).cast("bigint").alias("hits"),
    )


def _weeks_column(weeks: int) -> F.Column:
    return F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week_offset")


def _per_ad(detail: DataFrame, weeks: int) -> DataFrame:
    """One row per (cohort, ad): purchases summed per week, and the ad's purchase total."""
    return detail.groupBy("cohort_week", "ad_id").agg(
        F.sum(F.coalesce(F.col("purchases"), F.lit(0))).cast("bigint").alias("purchases"),
        *[
            F.sum(F.when(F.col("week_offset") == w, F.coalesce(F.col("purchases"), F.lit(0))))
            .alias(f"p{w}")
            for w in range(1, weeks + 1)
        ],
    )


def _per_cohort(detail: DataFrame, weeks: int) -> DataFrame:
    return _per_ad(detail, weeks).groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("assets"),
        F.sum("purchases").cast("bigint").alias("hits"),
        *[F.count_if(F.col(f"p{w}") > 0).alias(f"b{w}") for w in range(1, weeks + 1)],
    )


def _long_by_week(wide: DataFrame, keys: list[str], weeks: int, value: str) -> DataFrame:
    """Four week columns to one row per week."""
    per_week = F.array(*[
        F.struct(F.lit(w).alias("week_offset"), F.col(f"{value}{w}").alias("v"))
        for w in range(1, weeks + 1)
    ])
    return wide.select(*keys, F.explode(per_week).alias("w")).select(
        *keys, F.col("w.week_offset").alias("week_offset"), F.col("w.v").alias(value)
    )


def weekly_purchase_rate(detail: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Per cohort and week 1-4: ads whose purchases that week sum above 0, as a share of all
    the cohort's ads (not cumulative); weeks without rows give 0."""
    per_cohort = _per_cohort(detail, weeks)
    long = _long_by_week(per_cohort, ["cohort_week", "assets"], weeks, "b")
    return long.select(
        "cohort_week", "week_offset",
        F.col("b").cast("bigint").alias("buying_ads"),
        "assets",
        (F.col("b").cast("double") / F.col("assets").cast("double") * 100).alias("rate"),
    )


def rate_1dp(part: F.Column, whole: F.Column) -> F.Column:
    """part / whole as a percentage rounded to one decimal, half to even; 0 without a whole.

    The percentage is formed in one division (part * 1000 / whole) so that exact halves such
    as 1/16 (6.25) and 17/2000 (0.85) stay exact before rounding.
    """
    return F.when(
        whole > 0, F.rint(part.cast("double") * 1000 / whole.cast("double")) / 10
    ).otherwise(F.lit(0.0))


def _week_label(w: int) -> str:
    return f"Week {w} (+{w * BUCKET_DAYS})"


def weekly_rate_pivot(detail: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """The weekly purchase rates spread into one column per week, one row per cohort.

    All week columns always appear; a week without buying ads is 0. Rates are rounded to
    one decimal, half to even, as the dashboard shows them.
    """
    per_cohort = _per_cohort(detail, weeks)
    return per_cohort.select(
        "cohort_week",
        *[rate_1dp(F.col(f"b{w}"), F.col("assets")).alias(_week_label(w)) for w in range(1, weeks + 1)],
    )


def dashboard_total(detail: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """The dashboard's total row: all cohorts at once, so its rates are weighted by ads.

    A global aggregate, so the row exists (with zeros) even when there is no input.
    """
    totals = _per_cohort(detail, weeks).agg(
        F.coalesce(F.sum("assets"), F.lit(0)).cast("bigint").alias("assets"),
        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"),
        *[F.coalesce(F.sum(f"b{w}"), F.lit(0)).alias(f"b{w}") for w in range(1, weeks + 1)],
    )
    return totals.select(
        F.lit("Total").alias("Date"),
        F.col("assets").alias("Assets"),
        F.col("hits").alias("Hits"),
        *[rate_1dp(F.col(f"b{w}"), F.col("assets")).alias(_week_label(w)) for w in range(1, weeks + 1)],
    )


def purchase_dashboard(detail: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Cohort-by-week purchase-rate table with a total row weighted by ads.

    Columns: Date (dd-MMM-yy, or 'Total'), Assets, Hits, then one rounded rate per week.
    Rows run from the newest cohort to the oldest (sorted on the date, not its label), the
    total last.
    """
    per_cohort = _per_cohort(detail, weeks)
    rows = per_cohort.select(
        cohort_label(F.col("cohort_week")).alias("Date"),
        F.col("assets").alias("Assets"),
        F.col("hits").alias("Hits"),
        *[rate_1dp(F.col(f"b{w}"), F.col("assets")).alias(_week_label(w)) for w in range(1, weeks + 1)],
        F.lit(0).alias("_total"),
        "cohort_week",
    )
    total = dashboard_total(detail, weeks).select(
        "*", F.lit(1).alias("_total"), F.lit(None).cast("date").alias("cohort_week")
    )
    both = rows.unionByName(total)
    return both.orderBy(F.col("_total"), F.col("cohort_week").desc()).drop("_total", "cohort_week")


def dashboard_format(snapshots: DataFrame) -> DataFrame:
    """Per stored cohort: its dd-MMM-yy label and the share of rows with a sticky hit."""
    per = snapshots.groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("hit_cum") == 1).alias("k")
    )
    return per.select(
        "cohort_week",
        cohort_label(F.col("cohort_week")).alias("label"),
        rate_1dp(F.col("k"), F.col("n")).alias("hit_rate"),
    )


def cohort_grid(
    ad_weeks: DataFrame, by_campaign: bool = False, weeks: int = WEEKS
) -> DataFrame:
    """Hit percentage and ad count per cohort (optionally per launch campaign) and week.

    An ad counts as a hit from its first hit week on, so a rate never falls from week 1 to
    4; it is divided by all ads of the group, unrounded. Without campaign grouping the
    campaign columns are null.
    """
    per_ad = ad_weeks.groupBy("cohort_week", "ad_id").agg(
        F.min(F.when(F.col("hit_bucket") == 1, F.col("week_offset"))).alias("first_hit"),
        F.min("campaign_id").alias("campaign_id"),
        F.min("campaign_name_at_launch").alias("campaign_name"),
    )
    keys = ["cohort_week", "campaign_id"] if by_campaign else ["cohort_week"]
    groups = per_ad.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_ads"),
        *([F.min("campaign_name").alias("campaign_name")] if by_campaign else []),
        *[F.count_if(F.col("first_hit") <= w).alias(f"h{w}") for w in range(1, weeks + 1)],
    )
    carry = keys + ["total_ads"] + (["campaign_name"] if by_campaign else [])
    long = _long_by_week(groups, carry, weeks, "h")
    out = long.select(
        "cohort_week", "week_offset",
        (F.col("h").cast("double") / F.col("total_ads").cast("double") * 100).alias("hit_pct"),
        F.col("total_ads").cast("bigint").alias("total_ads"),
        (F.col("campaign_id") if by_campaign else F.lit(None).cast("string")).alias("campaign_id"),
        (F.col("campaign_name") if by_campaign else F.lit(None).cast("string")).alias("campaign_name"),
    )
    return out


def cohort_grid_levels(ad_weeks: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """The cohort grid of whole cohorts (null campaign) and of each of their launch campaigns, in one pass.

    Ads without a campaign id count in the whole cohort only.
    """
    per_ad = ad_weeks.groupBy("cohort_week", "ad_id").agg(
        F.min(F.when(F.col("hit_bucket") == 1, F.col("week_offset"))).alias("first_hit"),
        F.min("campaign_id").alias("launch_campaign"),
        F.min("campaign_name_at_launch").alias("name"),
    )
    levels = F.array_distinct(F.array(F.lit(None).cast("string"), F.col("launch_campaign")))
    groups = per_ad.withColumn("campaign_id", F.explode(levels)).groupBy("cohort_week", "campaign_id").agg(
        F.count(F.lit(1)).alias("total_ads"),
        F.min(F.when(F.col("campaign_id").isNotNull(), F.col("name"))).alias("campaign_name"),
        *[F.count_if(F.col("first_hit") <= w).alias(f"h{w}") for w in range(1, weeks + 1)],
    )
    long = _long_by_week(groups, ["cohort_week", "campaign_id", "campaign_name", "total_ads"], weeks, "h")
    return long.select("cohort_week", "week_offset", percent(F.col("h"), F.col("total_ads")).alias("hit_pct"), "total_ads", "campaign_id", "campaign_name")


def cohort_grid_monotonic_check(grid: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Grid rows (weeks 2-4) whose hit rate is lower than the week before in the same cohort."""
    group = group or ["cohort_week"]
    prev = F.lag("hit_pct").over(Window.partitionBy(*group).orderBy("week_offset"))
    return (
        grid.withColumn("prev_hit_pct", prev)
        .where((F.col("week_offset") >= 2) & (F.col("hit_pct") < F.col("prev_hit_pct")))
        .select("cohort_week", "week_offset", "hit_pct", "prev_hit_pct")
    )


def approx_cohort_assets(detail: DataFrame, rsd: float = 0.01, weeks: int = WEEKS) -> DataFrame:
    """Approximate distinct ads and buying ads per cohort and week with HyperLogLog++ sketches.

    No per-ad state is shuffled: each task keeps one fixed-size sketch per group, so memory
    does not grow with the number of ads. ``rsd`` is the relative standard error (0.01 keeps
    every estimate well inside 5%); an exact zero stays zero because an empty sketch counts 0.
    """
    per_ad_week = detail.groupBy("cohort_week", "week_offset", "ad_id").agg(
        F.sum(F.coalesce(F.col("purchases"), F.lit(0))).alias("p")
    )
    assets = detail.groupBy("cohort_week").agg(
        F.approx_count_distinct("ad_id", rsd).alias("assets")
    )
    buying = per_ad_week.groupBy("cohort_week", "week_offset").agg(
        F.approx_count_distinct(F.when(F.col("p") > 0, F.col("ad_id")), rsd).alias("buying_ads")
    )
    grid = assets.select("cohort_week", "assets", _weeks_column(weeks))
    return grid.join(buying, ["cohort_week", "week_offset"], "left").select(
        "cohort_week", "week_offset",
        F.col("assets").cast("double").alias("assets"),
        F.coalesce(F.col("buying_ads"), F.lit(0)).cast("double").alias("buying_ads"),
    )


def creative_name(name: F.Column) -> F.Column:
    """A name in lower case, with single blanks between its words and none around them."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " "))


def creative_scoreboard(ad_weeks: DataFrame) -> DataFrame:
    """Ads launched under the same name pooled over ad sets, campaigns and cohorts, with how many became hits.

    Names are compared as creative_name writes them. Ads without a name are one group (null), blank names another.
    """
    ads = ad_weeks.groupBy("ad_id", "cohort_week", creative_name(F.col("ad_name_at_launch")).alias("creative")).agg(
        F.max("hit_bucket").alias("hit"), *[F.sum(c).alias(c) for c in ("spend", "purchases", "revenue")]
    )
    pooled = ads.groupBy("creative").agg(
        F.count(F.lit(1)).alias("ads"),
        F.count_distinct("cohort_week").alias("cohorts"),
        F.sum("hit").cast("bigint").alias("hit_ads"),
        F.sum("spend").cast("decimal(38,6)").alias("spend"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
    )
    rates = {"hit_pct": percent(F.col("hit_ads"), F.col("ads")), "roas": roas(F.col("revenue"), F.col("spend"))}
    return pooled.withColumns(rates).select("creative", "ads", "cohorts", "hit_ads", "hit_pct", "spend", "purchases", "revenue", "roas")


def single_sale_hits(daily: DataFrame, action_type: str = "purchase") -> DataFrame:
    """Which launched ads are hits when each sale counts once, beside the usual count of all purchase types.

    Both counts go through the same ad-weeks; action lists are only read for days within the first four weeks.
    """
    columns = ["ad_id", "date_start", "campaign_name", "spend", "purchases", "revenue", "raw_actions", "raw_action_values"]
    weekly = with_weeks(launch_window_filter(attach_launch(testing_rows(daily.select(*columns)))))
    weekly = weekly.withColumns({
        "once": purchase_count(actions_or_empty(F.col("raw_actions")), action_type, exact=True),
        "once_revenue": purchase_value(actions_or_empty(F.col("raw_action_values")), action_type, exact=True),
    })
    weeks = ad_week_rollup(weekly, [F.sum("once").alias("once"), F.sum("once_revenue").alias("once_revenue")])
    first_hit = lambda sales, revenue: F.min(F.when(hit_flag(F.col(sales), F.col("spend"), F.col(revenue)) == 1, F.col("week_offset")))
    ads = weeks.groupBy("ad_id", "cohort_week").agg(
        F.sum("spend").cast("decimal(28,6)").alias("total_spend"),
        F.sum("purchases").alias("purchases_all"),
        F.sum("once").alias("purchases_once"),
        first_hit("purchases", "revenue").alias("first_hit_all"),
        first_hit("once", "once_revenue").alias("first_hit_once"),
    )
    every, once = F.col("first_hit_all").isNotNull(), F.col("first_hit_once").isNotNull()
    verdict = F.when(every & once, "hit").when(every, "overcounted").when(once, "undercounted").otherwise("miss")
    return ads.select("ad_id", "cohort_week", F.col("total_spend").alias("spend"), "purchases_all", "purchases_once", "first_hit_all", "first_hit_once", verdict.alias("verdict"))


def hit_durability(daily: DataFrame) -> DataFrame:
    """What launched ads did after their four test weeks, in whatever campaign, beside whether they were hits.

    Only ads that were paid for on a later day are listed. ``still_pays`` applies the return of the hit rule to all later days.
    """
    tested = build_ad_weeks(daily).groupBy("ad_id", "cohort_week").agg(
        F.max("hit_bucket").alias("hit"),
        *[F.sum(c).cast("decimal(28,6)").alias(f"test_{c}") for c in ("spend", "revenue")],
    )
    days = attach_launch(daily.select("ad_id", "date_start", "spend", "purchases", "revenue"), launch_date(testing_rows(daily)))
    later = days.where(F.col("days_since_launch") >= WINDOW_DAYS).groupBy("ad_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(f"later_{c}") for c, t in (("spend", "decimal(28,6)"), ("purchases", "bigint"), ("revenue", "decimal(28,6)"))],
        F.max(F.when(F.col("spend") > 0, F.col("date_start"))).alias("last_paid_date"),
    )
    spend, revenue = F.col("later_spend"), F.col("later_revenue")
    return tested.join(later.where("last_paid_date is not null"), "ad_id").select(
        "ad_id", "cohort_week", "hit", "test_spend", "test_revenue", "later_spend", "later_purchases", "later_revenue",
        roas(revenue, spend).alias("later_roas"), "last_paid_date", (hit_flag(F.lit(0), spend, revenue, min_purchases=0) == 1).alias("still_pays"),
    )


def ad_name_history(daily: DataFrame) -> DataFrame:
    """The names, ad set and campaign of each ad from when to when; a return to an earlier name is a new version.

    A version lasts until the day before the next one starts, whether or not there are facts for every day.
    """
    days = Window.partitionBy("ad_id").orderBy("date_start")
    names = F.struct(*DIM_FIELDS)
    rows = daily.select("ad_id", "date_start", "spend", names.alias("names")).withColumn("before", F.lag("names").over(days))
    changed = ~F.col("names").eqNullSafe(F.col("before"))
    # Only a version's first day carries the names on, so the rows to group are short.
    starts = rows.select("ad_id", "date_start", "spend", changed.cast("int").alias("changed"), F.when(changed, F.col("names")).alias("names"))
    versions = starts.withColumn("version", F.sum("changed").over(days).cast("int")).groupBy("ad_id", "version").agg(
        F.min("date_start").alias("valid_from"), F.min("names").alias("names"), F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,6)").alias("spend"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("ad_id").orderBy("version"))
    return versions.select("ad_id", "version", "valid_from", F.date_sub(following, 1).alias("valid_to"), "names.*", "days", "spend")
