"""Audits and reports on a few rows with known answers; all rows are made up for the tests."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from launchcohort.operators import normalize as N
from launchcohort.operators import reports as R
from launchcohort.operators.cohorts import campaign_rename_drift
from launchcohort.operators.forecast import hit_forecast
from launchcohort.plans import ingest, loads
from launchcohort.runtime import fresh_dir
from launchcohort.schemas import FETCH_RUNS, INSIGHT_PAGES
from launchcohort.sources.tables import table_scan
from tests.test_landed_loads import landed, stored

T = "2026-11-10 08:00:00"
DAY = date.fromisoformat


def found(df, *columns):
    return sorted((tuple(r[c] for c in columns) if columns else tuple(r) for r in df.collect()), key=repr)


def runs(spark, *rows):
    """(fetch_id, since, until, status)"""
    return spark.createDataFrame([(i, "daily", datetime.fromisoformat(T), DAY(a), DAY(b), None, 1, "ad", 1, status, None, None) for i, a, b, status in rows], FETCH_RUNS)


@pytest.fixture(scope="module")
def reports(spark):
    return landed(
        spark, (1, T, "a", "2026-11-01", "1", 1), (1, T, "a", "2026-11-01", "1", 1), (1, T, "a", "2026-11-02", "1", 1),
        (1, T, "", "2026-11-01", "1", 1), (2, T, None, "2026-11-31", "1", 1), (2, T, "b", "02.11.2026", "1", 1), (2, T, " ", "2026-11-04", "1", 1),
    )


def test_dropped_and_rejected_rows(reports):
    assert found(N.drop_missing_keys(reports)) == [(1, 4, 3, 1), (2, 3, 1, 2)]
    rejects = N.ingest_rejects(reports)
    assert found(rejects, "reason", "ad_id", "date_start") == [("bad_date", "b", "02.11.2026"), ("missing_ad_id", "", "2026-11-01"), ("missing_ad_id", None, "2026-11-31")]


def test_backfill_loads_its_range_only(spark):
    tables = fresh_dir(spark, "few-tables")
    landed(spark, (1, T, "a", "2026-10-31", "1", 1), (1, T, "a", "2026-11-01", "2", 2), (1, T, "a", "2026-11-02", "3", 3), (1, T, "a", "2026-11-03", "4", 4)).write.parquet(f"{tables}/insight_rows.parquet")
    stored(spark, ("a", "2026-11-01", "9", 9, "Testing", None), ("a", "2026-11-03", "9", 9, "Testing", None)).write.parquet(f"{tables}/ad_daily.parquet")
    got = loads.backfill_load(spark, tables, "2026-11-01", "2026-11-02")
    assert found(got, "date_start", "spend", "purchases") == [(DAY("2026-11-01"), 2, 2), (DAY("2026-11-02"), 3, 3), (DAY("2026-11-03"), 9, 9)]
    assert found(table_scan(spark, tables, "ad_daily"), "date_start", "purchases") == [(DAY("2026-11-01"), 9), (DAY("2026-11-03"), 9)]
    with pytest.raises(Exception, match="nowhere"):
        table_scan(spark, tables, "nowhere").count()


def test_raw_lists_are_kept_beside_the_metrics(spark):
    actions = [{"action_type": "purchase", "value": "2", "1d_view": "1", "new": {"a": [1]}}]
    body = json.dumps({"data": [{"ad_id": "a", "date_start": "2026-11-01", "actions": actions}, {"ad_id": "b", "date_start": "2026-11-01", "actions": "none"}, {"ad_id": "c"}]})
    tables = fresh_dir(spark, "few-tables")
    spark.createDataFrame([(1, 1, 1, datetime.fromisoformat(T), 200, body)], INSIGHT_PAGES).write.parquet(f"{tables}/insight_pages.parquet")
    rows = sorted(ingest.raw_actions_json(spark, tables).collect())
    assert [(r.element_no, r.purchases, r.raw_action_values) for r in rows] == [(1, 2, None), (2, 0, None)]
    assert json.loads(rows[0].raw_actions) == actions and json.loads(rows[1].raw_actions) == "none"


def test_later_days_of_launched_ads(spark):
    days = [("a", "2026-01-01", "10", 10, "Testing"), ("a", "2026-01-28", "1", 0, "Testing"), ("a", "2026-01-29", "10", 1, None), ("a", "2026-02-01", None, 1, "Scaling"),
            ("b", "2026-01-01", "10", 1, "Testing"), ("b", "2026-03-01", "0", 5, "Testing"), ("c", "2026-03-01", "5", 5, "Scaling")]
    got = R.hit_durability(stored(spark, *[(*d, None) for d in days]))
    assert found(got, "ad_id", "hit", "test_spend", "later_spend", "later_purchases", "later_revenue", "last_paid_date", "still_pays") == [
        ("a", 1, Decimal(11), Decimal(10), 2, Decimal(20), DAY("2026-01-29"), True)]


def test_launches_join_daily_rows_without_a_sort(spark):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent
    try:
        days = R.hit_durability(stored(spark, ("a", "2026-01-01", "10", 1, "Testing", None)))
        plan = days._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    # Only what is left for each ad is joined by sorting.
    assert plan.count("ShuffledHashJoin") == 2 and plan.count("SortMergeJoin") == 1


def test_versions_of_names(spark):
    days = [("a", "2026-01-01", "1", "X"), ("a", "2026-01-02", None, "X"), ("a", "2026-01-05", "1", "x"), ("a", "2026-01-06", "1", None), ("a", "2026-01-07", "1", None), ("a", "2026-01-09", "1", "X"), ("b", "2026-01-01", "1", None)]
    got = R.ad_name_history(stored(spark, *[(ad, day, spend, 0, campaign, None) for ad, day, spend, campaign in days]))
    assert found(got, "ad_id", "version", "campaign_name", "valid_from", "valid_to", "days", "spend") == [
        ("a", 1, "X", DAY("2026-01-01"), DAY("2026-01-04"), 2, 1), ("a", 2, "x", DAY("2026-01-05"), DAY("2026-01-05"), 1, 1),
        ("a", 3, None, DAY("2026-01-06"), DAY("2026-01-08"), 2, 2), ("a", 4, "X", DAY("2026-01-09"), None, 1, 1), ("b", 1, None, DAY("2026-01-01"), None, 1, 1)]


def test_forecast_learns_from_the_first_week(spark):
    rng, rows = random.Random(4), []
    for i in range(160):
        good, launch = rng.random() < 0.4, DAY("2026-01-01") + timedelta(days=i)
        for day in (0, 3, 8, 10):
            rows.append((f"ad{i}", str(launch + timedelta(days=day)), "10", rng.randint(6, 9) if good else rng.randint(0, 2), "Testing", None))
    until, as_of = "2026-04-30", "2026-06-05"
    rows.append(("last", "2026-06-01", "5", 1, "Testing", None))  # its first week isn't over
    got = hit_forecast(stored(spark, *rows), as_of, until).collect()
    assert {r.ad_id for r in got} == {f"ad{i}" for i in range(120, 150)}
    known = [r for r in got if r.target is not None]
    assert len(known) == 9 and all((r.chance > 0.5) == (r.target == 1) for r in known)
    changed = [(ad, day, spend, n if day <= "2026-05-07" or ad != "ad120" else 99, c, at) for ad, day, spend, n, c, at in rows]
    assert {r.ad_id: r.chance for r in hit_forecast(stored(spark, *changed), as_of, until).collect()} == {r.ad_id: r.chance for r in got}
    assert all(r.chance is None for r in hit_forecast(stored(spark, *rows), as_of, "2026-01-15").collect())
