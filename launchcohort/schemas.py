"""Explicit schemas for every table the jobs read or write.

Ids are 18-digit strings and must never be inferred as numbers, so every boundary declares
its schema instead of inferring it.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS, DT, B = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.TimestampType(),
    T.DateType(),
    T.BooleanType(),
)
MONEY = T.DecimalType(18, 6)
MONEY_SUM = T.DecimalType(28, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One (action_type, value) element of an action list.
ACTION = _struct(("action_type", S), ("value", S))
ACTION_LIST = T.ArrayType(ACTION, True)

# The 14 fields of one report element, all as received text.
REPORT_FIELDS = [
    "date_start", "date_stop", "ad_id", "ad_name", "adset_id", "adset_name",
    "campaign_id", "campaign_name", "impressions", "reach", "spend", "ctr",
    "actions", "action_values",
]
REPORT_ELEMENT = _struct(*[(c, S) for c in REPORT_FIELDS])

# One landed response page: a data list of report elements and a paging cursor.
RESPONSE_PAGE = _struct(("data", T.ArrayType(REPORT_ELEMENT, True)))

INSIGHT_ROWS = _struct(
    ("fetch_id", L), ("page_no", I), ("fetched_at", TS),
    *[(c, S) for c in REPORT_FIELDS],
)

INSIGHT_PAGES = _struct(
    ("page_id", L), ("fetch_id", L), ("page_no", I), ("fetched_at", TS),
    ("http_status", I), ("body", S),
)

# Stored daily facts, keyed by (ad_id, date_start).
AD_DAILY = _struct(
    ("ad_id", S), ("ad_name", S), ("adset_id", S), ("adset_name", S),
    ("campaign_id", S), ("campaign_name", S), ("date_start", DT),
    ("impressions", L), ("spend", MONEY), ("reach", L), ("purchases", L),
    ("revenue", MONEY), ("raw_actions", S), ("raw_action_values", S),
    ("updated_at", TS), ("ctr", D),
)
AD_DAILY_COLUMNS = AD_DAILY.fieldNames()
DAILY_KEY = ["ad_id", "date_start"]

# The eleven columns the cohort builder reads from the daily facts.
COHORT_INPUT_COLUMNS = [
    "ad_id", "ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name",
    "date_start", "impressions", "spend", "purchases", "revenue",
]

# Ad-week facts as built, keyed by (cohort_week, week_offset, ad_id).
AD_WEEK = _struct(
    ("cohort_week", DT), ("week_offset", I), ("ad_id", S), ("ad_name_at_launch", S),
    ("adset_id", S), ("adset_name_at_launch", S), ("campaign_id", S),
    ("campaign_name_at_launch", S), ("spend", MONEY_SUM), ("purchases", L),
    ("revenue", MONEY_SUM), ("roas", D), ("hit_bucket", I), ("hit_cum", I),
)
AD_WEEK_COLUMNS = AD_WEEK.fieldNames()
AD_WEEK_KEY = ["cohort_week", "week_offset", "ad_id"]

# The served snapshot stores the ad-week facts with narrower sums and a write time.
AD_WEEK_SNAPSHOTS = _struct(
    ("cohort_week", DT), ("week_offset", I), ("ad_id", S), ("ad_name_at_launch", S),
    ("adset_id", S), ("adset_name_at_launch", S), ("campaign_id", S),
    ("campaign_name_at_launch", S), ("spend", MONEY), ("purchases", L),
    ("revenue", MONEY), ("roas", D), ("hit_bucket", I), ("hit_cum", I),
    ("updated_at", TS),
)
SNAPSHOT_COLUMNS = AD_WEEK_SNAPSHOTS.fieldNames()

# Columns a snapshot read serves (no adset_id).
SERVED_COLUMNS = [
    "cohort_week", "week_offset", "ad_id", "adset_name_at_launch", "ad_name_at_launch",
    "campaign_id", "campaign_name_at_launch", "spend", "purchases", "revenue", "roas",
    "hit_bucket", "hit_cum",
]

FETCH_RUNS = _struct(
    ("fetch_id", L), ("job", S), ("requested_at", TS), ("since", DT), ("until", DT),
    ("date_preset", S), ("time_increment", I), ("level", S), ("attempt", I),
    ("status", S), ("finished_at", TS), ("error_message", S),
)

TABLE_SCHEMAS = {
    "insight_rows": INSIGHT_ROWS,
    "insight_pages": INSIGHT_PAGES,
    "ad_daily": AD_DAILY,
    "ad_week_snapshots": AD_WEEK_SNAPSHOTS,
    "fetch_runs": FETCH_RUNS,
}
