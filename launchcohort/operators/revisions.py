"""What late conversions change: each ad-week's verdict as it was known early, beside today's."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcohort.functions import hit_flag, utc_date
from launchcohort.operators.cohorts import attach_launch, launch_window_filter, testing_rows, with_weeks
from launchcohort.schemas import DAILY_KEY, MONEY_SUM
from launchcohort.settings import BUCKET_DAYS

_ARRIVAL = {"fetched_at": "timestamp", "fetch_id": "bigint", "page_no": "int"}
_VALUES = ["spend", "purchases", "revenue", "campaign_name"]


def known_versions(reports: DataFrame, stored: DataFrame) -> DataFrame:
    """Per ad-day and UTC day, the last ``version`` that became ``known`` that day.

    A stored fact is older than every report; without a write time it was always known (null). Repeated
    reports of one day are reduced to one row by the first aggregate, before anything is shuffled.
    """
    landed = reports.select(*DAILY_KEY, utc_date(F.col("fetched_at")).alias("known"), F.struct(F.lit(1).alias("landed"), *_ARRIVAL, *_VALUES).alias("version"))
    never = [F.lit(None).cast(t).alias(c) for c, t in _ARRIVAL.items()]
    facts = stored.select(*DAILY_KEY, utc_date(F.col("updated_at")).alias("known"), F.struct(F.lit(0).alias("landed"), *never, *_VALUES).alias("version"))
    return landed.unionByName(facts).groupBy(*DAILY_KEY, "known").agg(F.max("version").alias("version"))


def _sums(prefix: str, source: str) -> list[F.Column]:
    value = lambda c: F.coalesce(F.col(f"{source}.{c}"), F.lit(0))
    return [
        F.count(source).alias(f"{prefix}days"),
        F.sum(value("purchases")).cast("bigint").alias(f"{prefix}purchases"),
        F.sum(value("spend").cast("decimal(18,6)")).cast(MONEY_SUM).alias(f"{prefix}spend"),
        F.sum(value("revenue").cast("decimal(18,6)")).cast(MONEY_SUM).alias(f"{prefix}revenue"),
    ]


def hit_call_revisions(versions: DataFrame, as_of: date | str) -> DataFrame:
    """Each ad-week that closed by ``as_of``: days, purchases and hit flag now, and as known the day after it closed.

    ``versions`` comes from known_versions and should be stored, as it is read twice: for today's facts, which
    fix launches and weeks, and for the newest version that each ad-day had at its own week's cut-off.
    """
    facts = versions.groupBy(*DAILY_KEY).agg(F.max("version").alias("now")).select(*DAILY_KEY, "now", "now.spend", "now.campaign_name")
    weekly = with_weeks(launch_window_filter(attach_launch(testing_rows(facts))))
    closes = F.date_add("first_spend_date", BUCKET_DAYS * F.col("week_offset") - 1)
    closed = weekly.select(*DAILY_KEY, "cohort_week", "week_offset", "now", closes.alias("closes")).where(F.col("closes") <= F.lit(as_of).cast("date"))
    in_time = F.col("known").isNull() | (F.col("known") <= F.date_add("closes", 1))
    days = closed.join(versions, DAILY_KEY).groupBy(*closed.columns).agg(F.max(F.when(in_time, F.col("version"))).alias("early"))
    weeks = days.groupBy("cohort_week", "week_offset", "ad_id").agg(*_sums("", "now"), *_sums("early_", "early"))
    hit = lambda prefix: hit_flag(*[F.col(prefix + c) for c in ("purchases", "spend", "revenue")])
    return weeks.withColumns({"hit": hit(""), "early_hit": hit("early_")}).select(
        "cohort_week", "week_offset", "ad_id", "days", "early_days", "purchases", "early_purchases", "hit", "early_hit",
        (F.col("hit") != F.col("early_hit")).alias("changed"),
    )
