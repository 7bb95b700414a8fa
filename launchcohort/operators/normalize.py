"""Landed report text to typed daily fact rows.

The rules are lenient everywhere: a bad metric becomes 0 instead of failing the load, and
only rows without a usable key are dropped (and counted).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchcohort.functions import (
    actions_or_empty,
    parse_count,
    parse_iso_date,
    parse_money,
    parse_ratio,
    purchase_count,
    purchase_value,
)
from launchcohort.schemas import COHORT_INPUT_COLUMNS, REPORT_FIELDS
from launchcohort.settings import PURCHASE_PATTERN

_IDS_AND_NAMES = ["ad_id", "ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name"]


def missing_ad_id(ad_id: Column) -> Column:
    """Null or empty id (a blank-only id is not empty)."""
    return ad_id.isNull() | (ad_id == "")


def key_ok(ad_id: Column, date_text: Column) -> Column:
    """The key rules of the fact table: a non-empty ad id and an ISO report date."""
    return ~missing_ad_id(ad_id) & parse_iso_date(date_text).isNotNull()


def reject_reason(ad_id: Column, date_text: Column) -> Column:
    """Why a landed row cannot be stored, or null when it can."""
    return (
        F.when(missing_ad_id(ad_id), F.lit("missing_ad_id"))
        .when(parse_iso_date(date_text).isNull(), F.lit("bad_date"))
    )


def typed_report_columns(pattern: str = PURCHASE_PATTERN) -> list[Column]:
    """Typed fact columns computed from the 14 report text fields."""
    actions = actions_or_empty(F.col("actions"))
    values = actions_or_empty(F.col("action_values"))
    return [
        *[F.col(c) for c in _IDS_AND_NAMES],
        parse_iso_date(F.col("date_start")).alias("date_start"),
        parse_count(F.col("impressions")).alias("impressions"),
        parse_count(F.col("reach")).alias("reach"),
        parse_money(F.col("spend")).alias("spend"),
        parse_ratio(F.col("ctr")).alias("ctr"),
        purchase_count(actions, pattern).alias("purchases"),
        purchase_value(values, pattern).alias("revenue"),
        F.col("actions").alias("raw_actions"),
        F.col("action_values").alias("raw_action_values"),
    ]


def audit_key_ok(ad_id: Column, date_text: Column) -> Column:
    """The audit path's lenient key rule: a non-null id (empty kept) and an ISO date."""
    return ad_id.isNotNull() & parse_iso_date(date_text).isNotNull()


def normalize_insights(
    rows: DataFrame, carry: list[str] | None = None, keep_empty_ids: bool = False
) -> DataFrame:
    """Landed report rows to typed daily fact rows; rows failing the key rules are dropped.

    ``carry`` names lineage columns (fetch, page, arrival time) copied in front. Repeats stay:
    choosing one row per ad-day is the job of latest_arrival. ``keep_empty_ids`` applies the
    audit path's rule, where an empty id is kept and acts as one ad.
    """
    carry = carry if carry is not None else ["fetch_id", "page_no", "fetched_at"]
    rule = audit_key_ok if keep_empty_ids else key_ok
    return rows.where(rule(F.col("ad_id"), F.col("date_start"))).select(
        *carry, *typed_report_columns()
    )


def normalize_counted(rows: DataFrame, carry: list[str] | None = None):
    """normalize_insights plus an Observation counting landed and skipped rows.

    The counts are gathered while the rows flow through the first action, so reporting
    skipped rows costs no extra pass.
    """
    from pyspark.sql import Observation

    seen = Observation("normalize")
    bad = ~key_ok(F.col("ad_id"), F.col("date_start"))
    observed = rows.observe(seen, F.count(F.lit(1)).alias("landed"), F.count_if(bad).alias("skipped"))
    return normalize_insights(observed, carry), seen


def drop_missing_keys(rows: DataFrame, by: str = "fetch_id") -> DataFrame:
    """Per fetch: landed rows, rows kept and rows skipped for an unusable key."""
    bad = ~key_ok(F.col("ad_id"), F.col("date_start"))
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~bad).alias("kept"),
        F.count_if(bad).alias("skipped"),
    )


def ingest_rejects(rows: DataFrame) -> DataFrame:
    """Landed rows that cannot be stored, each with its reason, all landed columns kept."""
    reason = reject_reason(F.col("ad_id"), F.col("date_start"))
    return rows.select(reason.alias("reason"), *rows.columns).where(F.col("reason").isNotNull())


def coerce_metrics(rows: DataFrame) -> DataFrame:
    """Metric text parsed leniently, next to the raw text it came from."""
    return rows.select(
        "fetch_id", "page_no",
        F.col("impressions").alias("impressions_raw"),
        F.col("reach").alias("reach_raw"),
        F.col("spend").alias("spend_raw"),
        F.col("ctr").alias("ctr_raw"),
        parse_count(F.col("impressions")).alias("impressions"),
        parse_count(F.col("reach")).alias("reach"),
        parse_money(F.col("spend")).alias("spend"),
        parse_ratio(F.col("ctr")).alias("ctr"),
    )


def actions_lists(rows: DataFrame) -> DataFrame:
    """Both raw action lists as typed (action_type, value) lists, never null."""
    return rows.select(
        "fetch_id", "page_no", "ad_id", "date_start",
        actions_or_empty(F.col("actions")).alias("actions_list"),
        actions_or_empty(F.col("action_values")).alias("action_values_list"),
    )


def derive_missing_metrics(
    df: DataFrame,
    actions_col: str = "raw_actions",
    values_col: str = "raw_action_values",
) -> DataFrame:
    """Fill purchases and revenue from the action lists only when the column is absent or
    null in every row; otherwise keep each value, a null becoming 0.

    The all-null test is a property of the whole input, so it is one global count (a single
    row reaches the driver); each column is then either derived or kept for every row.
    """
    derived_p = purchase_count(actions_or_empty(F.col(actions_col)))
    derived_r = purchase_value(actions_or_empty(F.col(values_col)))
    has_p, has_r = "purchases" in df.columns, "revenue" in df.columns
    counts = {"p": 0, "r": 0}
    if has_p or has_r:
        counts = df.agg(
            (F.count("purchases") if has_p else F.lit(0)).alias("p"),
            (F.count("revenue") if has_r else F.lit(0)).alias("r"),
        ).first()
    p = derived_p if counts["p"] == 0 else F.coalesce(F.col("purchases"), F.lit(0))
    r = derived_r if counts["r"] == 0 else F.coalesce(F.col("revenue"), F.lit(0))
    return df.withColumns({
        "purchases": p.cast("bigint"),
        "revenue": r.cast("decimal(18,6)"),
    })


def conform_schema(elements: DataFrame) -> DataFrame:
    """Report elements brought to the eleven-column cohort input, in the fixed order.

    This is the lenient audit path: rows need a non-null ad id (an empty id is kept) and an
    ISO report date. Absent text fields are null, absent or junk metrics 0; purchases and
    revenue are derived from the action lists when the elements carry none.
    """
    present = set(elements.columns)
    text = {c: (F.col(c) if c in present else F.lit(None).cast("string")) for c in REPORT_FIELDS}
    base = elements.select(*[text[c].alias(c) for c in REPORT_FIELDS],
                           *[F.col(c) for c in ("purchases", "revenue") if c in present])
    kept = base.where(F.col("ad_id").isNotNull() & parse_iso_date(F.col("date_start")).isNotNull())
    typed = kept.select(
        *[F.col(c) for c in _IDS_AND_NAMES],
        parse_iso_date(F.col("date_start")).alias("date_start"),
        parse_count(F.col("impressions")).alias("impressions"),
        parse_money(F.col("spend")).alias("spend"),
        *[F.col(c) for c in ("purchases", "revenue") if c in present],
        F.col("actions"), F.col("action_values"),
    )
    filled = derive_missing_metrics(typed, "actions", "action_values")
    return filled.select(*COHORT_INPUT_COLUMNS)
