"""Catch-up loads, checked loads, the launch index and lasting tables, on a few reports made up for the tests."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from launchcohort.operators.normalize import normalize_insights
from launchcohort.operators.reports import creative_scoreboard
from launchcohort.operators.revisions import hit_call_revisions, known_versions
from launchcohort.plans import loads
from launchcohort.runtime import fresh_dir
from launchcohort.schemas import AD_DAILY, AD_WEEK, INSIGHT_PAGES, INSIGHT_ROWS
from launchcohort.sinks.stores import FactStore


def landed(spark, *reports):
    """(fetch_id, fetched_at, ad_id, day, spend, purchases)"""
    actions = '[{{"action_type":"purchase","value":"{}"}}]'.format
    worth = lambda n: f'[{{"action_type":"purchase","value":"{n * 10}"}}]'
    return spark.createDataFrame([
        (fetch, 1, datetime.fromisoformat(at), day, day, ad, f"name {ad}", "s", "set", "c", "Testing", "10", "9", spend, "1.0", actions(n), worth(n))
        for fetch, at, ad, day, spend, n in reports
    ], INSIGHT_ROWS)


def stored(spark, *facts):
    """(ad_id, day, spend, purchases, campaign, updated_at)"""
    return spark.createDataFrame([
        (ad, "old", "s", "set", "c", campaign, date.fromisoformat(day), 1, None if spend is None else Decimal(spend), 1, n, Decimal(n * 10), None, None,
         at and datetime.fromisoformat(at), 0.5) for ad, day, spend, n, campaign, at in facts
    ], AD_DAILY)


def no_pages(spark):
    return spark.createDataFrame([], INSIGHT_PAGES)


def facts_of(store):
    return {(r.ad_id, str(r.date_start)): (r.spend, r.purchases) for r in store.read().collect()}


def everything(df):
    return sorted(map(repr, df.collect()))


def test_daily_runs_take_their_own_day_and_window(spark):
    rows = landed(
        spark,
        (1, "2026-11-10 08:00:00", "a", "2026-11-09", "1", 1),
        (1, "2026-11-10 08:00:00", "old", "2026-10-26", "1", 1),    # 15 days before its run
        (1, "2026-11-10 08:00:00", "edge", "2026-10-27", "1", 1),   # 14 days before
        (1, "2026-11-10 08:00:00", "today", "2026-11-10", "1", 1),  # the run's own day
        (2, "2026-11-10 23:59:59", "a", "2026-11-09", "2", 2),
        (3, "2026-11-11 00:00:00", "a", "2026-11-09", "3", 3),      # next day's run
        (3, "2026-11-11 00:00:00", "", "2026-11-09", "3", 3),
    )
    page = json.dumps({"data": [{"ad_id": "paged", "date_start": "2026-11-10", "spend": "5", "actions": []}]})
    pages = spark.createDataFrame([(1, 4, 1, datetime(2026, 11, 11, 9), 200, page), (2, 4, 1, datetime(2026, 11, 12, 9), 200, page.replace("paged", "later"))], INSIGHT_PAGES)
    base = stored(spark, ("kept", "2026-11-09", "7", 7, "Testing", None), ("edge", "2026-10-27", "7", 7, "Testing", None))
    store = FactStore(spark, fresh_dir(spark, "daily-runs"))
    one = loads.load_daily_runs(store, rows, pages, "2026-11-10", base=base)
    assert (one.landed, one.skipped) == (5, 0)
    first = {("kept", "2026-11-09"): (7, 7), ("edge", "2026-10-27"): (1, 1), ("a", "2026-11-09"): (2, 2)}
    assert facts_of(store) == first
    loads.load_daily_runs(store, rows, pages, "2026-11-11")
    assert facts_of(store) == {**first, ("a", "2026-11-09"): (3, 3), ("paged", "2026-11-10"): (5, 0)}
    before = everything(store.read())
    loads.load_daily_runs(store, rows, pages, "2026-11-10", "2026-11-11")
    assert everything(store.read()) == before
    together = FactStore(spark, fresh_dir(spark, "daily-runs"))
    loads.load_daily_runs(together, rows, pages, "2026-11-10", "2026-11-11", base=base)
    assert facts_of(together) == facts_of(store)


def test_rows_of_an_aborted_first_load_are_gone(spark):
    store = FactStore(spark, fresh_dir(spark, "aborted"))
    stopped = FactStore(spark, fresh_dir(spark, "aborted"))
    loads.load_rows(stopped, landed(spark, (1, "2026-11-10 08:00:00", "left", "2026-11-01", "1", 1)))
    store._write(stopped._stored(), store.path, "dynamic")  # a first load that never ended
    loads.load_rows(store, landed(spark, (1, "2026-11-10 08:00:00", "a", "2026-11-09", "1", 1)))
    assert facts_of(store) == {("a", "2026-11-09"): (1, 1)}


def test_verdicts_change_with_late_conversions(spark):
    base = stored(spark, ("a", "2026-10-05", "10", 4, "Testing", "2026-10-06"), ("a", "2026-10-06", "10", 4, "Testing", "2026-10-30"), ("a", "2026-10-07", "10", 1, "Testing", None))
    rows = landed(
        spark,
        (1, "2026-10-12 23:00:00", "a", "2026-10-05", "10", 6),  # the day after the week closed
        (2, "2026-10-13 00:00:00", "a", "2026-10-05", "10", 9),  # too late
        (2, "2026-10-13 00:00:00", "a", "2026-11-01", "10", 9),  # week 4 is open until 1 November
    )
    versions = known_versions(normalize_insights(rows), base)
    week = lambda as_of: sorted(tuple(r)[1:] for r in hit_call_revisions(versions, as_of).collect())
    assert week("2026-10-31") == [(1, "a", 3, 2, 14, 7, 1, 0, True)]
    assert [w[:2] for w in week("2026-11-01")] == [(1, "a"), (4, "a")]


def test_creatives_are_pooled_by_cleaned_names(spark):
    names = {"1": "Éclair  Video", "2": "\téclair\n video ", "3": "eclair video", "4": None, "5": "", "6": " \n", "7": "ÉCLAIR VIDEO"}
    weeks = [(date(2026, 11, 2 if ad < "3" else 9), week, ad, name, "s", "set", "c", "Testing", Decimal(2), 3, Decimal(4), 2.0, int(ad == "2" and week == 2), 0)
             for ad, name in names.items() for week in (1, 2)]
    found = {r.creative: (r.ads, r.cohorts, r.hit_ads, r.purchases, r.roas) for r in creative_scoreboard(spark.createDataFrame(weeks, AD_WEEK)).collect()}
    assert found == {"éclair video": (3, 2, 1, 18, 2.0), "eclair video": (1, 1, 0, 6, 2.0), None: (1, 1, 0, 6, 2.0), "": (2, 1, 0, 12, 2.0)}
