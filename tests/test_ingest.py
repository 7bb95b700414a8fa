import json
from datetime import datetime

from pyspark.sql import functions as F
from launchcohort.operators import normalize as N
from launchcohort.operators import reports as R
from launchcohort.plans import ingest
from launchcohort.schemas import INSIGHT_PAGES, INSIGHT_ROWS
from launchcohort.sources.tables import read_table

T0 = datetime(2026, 11, 30, 7, 0)

# Response pages made up for the tests: absent fields, null and non-list action values, an
# unknown attribution key, an error page, an empty page and a page landed twice.
BODY = json.dumps({"data": [
    {"date_start": "2026-11-29", "ad_id": "1", "campaign_name": "Testing A", "spend": "2.50",
     "actions": [{"action_type": "purchase", "value": "2", "7d_click": "2"},
                 {"action_type": "omni_purchase", "value": "2"}],
     "action_values": [{"action_type": "purchase", "value": "10.5"}]},
    {"date_start": "2026-11-29", "ad_id": None, "actions": None},
    {"date_start": "2026/11/29", "ad_id": "2", "actions": "unavailable"},
    {"date_start": "2026-11-28", "ad_id": "", "actions": {"action_type": "purchase", "value": "1"}},
], "paging": {"next": "https://example.invalid/next"}})


def _pages(spark):
    rows = [
        (1, 10, 1, T0, 200, BODY),
        (2, 10, 2, T0, 429, json.dumps({"error": {"code": 4}})),
        (3, 10, 3, T0, 200, json.dumps({"data": []})),
        (4, 10, 1, datetime(2026, 11, 30, 8, 0), 200, BODY),
    ]
    return spark.createDataFrame(rows, INSIGHT_PAGES)


def test_derive_missing_metrics_is_all_or_nothing(spark):
    base = spark.createDataFrame(
        [("a", '[{"action_type":"purchase","value":"3"}]', None), ("b", '[]', None)],
        "ad_id string, raw_actions string, raw_action_values string",
    )
    all_null = base.withColumn("purchases", F.lit(None).cast("bigint")).withColumn("revenue", F.lit(None).cast("decimal(18,6)"))
    got = {r.ad_id: r.purchases for r in N.derive_missing_metrics(all_null).collect()}
    assert got == {"a": 3, "b": 0}
    some = base.withColumn("purchases", F.when(F.col("ad_id") == "b", 5)).withColumn("revenue", F.lit(None).cast("decimal(18,6)"))
    got = {r.ad_id: r.purchases for r in N.derive_missing_metrics(some).collect()}
    assert got == {"a": 0, "b": 5}


def _landed(spark, rows):
    """Landed rows made up for the tests: (fetch_id, page_no, fetched_at, ad_id, day, purchases)."""
    data = [(f, p, at, d, d, ad, None, None, None, None, "Testing", "1", "1", "1.00", "1",
             f'[{{"action_type":"purchase","value":"{n}"}}]', None) for f, p, at, ad, d, n in rows]
    return spark.createDataFrame(data, INSIGHT_ROWS)


def test_append_keeps_every_row(spark, sf001):
    out = ingest.append_batches(spark, sf001)
    rows = read_table(spark, sf001, "insight_rows").count()
    pages = ingest.insight_page_scan(spark, sf001).count()
    assert out.count() == rows + pages
    assert out.where((F.col("source") == "rows") & F.col("element_no").isNotNull()).count() == 0


def test_approximate_assets_within_five_percent(spark, sf001):
    detail = R.paid_day_detail(read_table(spark, sf001, "ad_daily"))
    exact = {(r.cohort_week, r.week_offset): (r.assets, r.buying_ads) for r in R.weekly_purchase_rate(detail).collect()}
    approx = {(r.cohort_week, r.week_offset): (r.assets, r.buying_ads) for r in R.approx_cohort_assets(detail).collect()}
    assert set(exact) == set(approx)
    for k, (a, b) in exact.items():
        ea, eb = approx[k]
        assert abs(ea - a) <= 0.05 * a and abs(eb - b) <= 0.05 * b
        assert (b == 0) == (eb == 0)
