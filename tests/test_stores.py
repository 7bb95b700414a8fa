from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from launchcohort.operators.cohorts import build_ad_weeks
from launchcohort.plans import loads
from launchcohort.runtime import fresh_dir
from launchcohort.schemas import AD_DAILY_COLUMNS, INSIGHT_ROWS
from launchcohort.sinks.stores import FactStore, SnapshotStore
from launchcohort.sources.tables import read_table


def _landed(spark, rows):
    """Landed report rows made up for the tests: (fetch_id, page_no, fetched_at, ad_id, day, spend, purchases)."""
    data = []
    for fetch, page, at, ad, day, spend, purchases in rows:
        actions = f'[{{"action_type":"purchase","value":"{purchases}"}}]'
        data.append((fetch, page, at, day, day, ad, f"name {ad}", "s1", "set", "c1", "Testing",
                     "10", "9", spend, "1.0", actions, None))
    return spark.createDataFrame(data, INSIGHT_ROWS)


def _table(df):
    return sorted(tuple(r[c] for c in AD_DAILY_COLUMNS if c != "updated_at") for r in df.collect())


def test_latest_arrival_wins_and_replay_changes_nothing(spark):
    facts = FactStore(spark, fresh_dir(spark, "test-facts"))
    stored = spark.createDataFrame([
        ("a1", "old", None, None, None, "Testing", date(2026, 1, 1), 1, Decimal(1), 1, 1, Decimal(1), None, None,
         datetime(2026, 1, 2), 0.5),
        ("a2", "keep", None, None, None, "Testing", date(2026, 1, 5), 1, Decimal(1), 1, 1, Decimal(1), None, None,
         datetime(2026, 1, 6), 0.5),
    ], "ad_id string, ad_name string, adset_id string, adset_name string, campaign_id string, "
       "campaign_name string, date_start date, impressions bigint, spend decimal(18,6), reach bigint, "
       "purchases bigint, revenue decimal(18,6), raw_actions string, raw_action_values string, "
       "updated_at timestamp, ctr double")
    facts.initialize(stored)
    t1, t2 = datetime(2026, 2, 1, 8), datetime(2026, 2, 9, 8)
    landed = _landed(spark, [
        (2, 1, t2, "a1", "2026-01-01", "7.00", 5),   # latest arrival
        (1, 1, t1, "a1", "2026-01-01", "3.00", 2),   # older arrival
        (1, 1, t1, "a3", "2026-01-02", "1.00", 0),   # new key
        (1, 1, t1, "", "2026-01-02", "1.00", 0),     # empty id, skipped
    ])
    result = loads.load_rows(facts, landed)
    assert (result.landed, result.skipped) == (4, 1)
    first = sorted(map(tuple, facts.read().collect()))
    got = {r.ad_id: r for r in facts.read().collect()}
    assert got["a1"].spend == Decimal(7) and got["a1"].purchases == 5 and got["a1"].ad_name == "name a1"
    assert got["a2"].ad_name == "keep" and got["a2"].updated_at == datetime(2026, 1, 6)
    assert set(got) == {"a1", "a2", "a3"}
    # Replaying both batches, then only the older one, changes nothing.
    loads.load_rows(facts, landed)
    loads.load_rows(facts, landed.where(F.col("fetch_id") == 1))
    assert sorted(map(tuple, facts.read().collect())) == first


def test_small_loads_are_appended_and_leave_the_days_as_they_are(spark):
    facts = FactStore(spark, fresh_dir(spark, "test-facts"))
    days = [f"2026-02-{d:02}" for d in range(1, 29)]
    loads.load_rows(facts, _landed(spark, [(1, 1, datetime(2026, 3, 1), f"a{i}", day, "1.0", 1) for day in days for i in range(9)]))
    files = set(spark.read.parquet(facts.path).inputFiles())
    late = _landed(spark, [(3, 1, datetime(2026, 3, 3), "a1", "2026-02-02", "9.0", 5), (3, 1, datetime(2026, 3, 3), "new", "2026-03-01", "2.0", 1)])
    early = _landed(spark, [(2, 1, datetime(2026, 3, 2), "a1", "2026-02-02", "4.0", 3)])
    for load in (late, early):
        assert loads.load_rows(facts, load, append=True).merge.partitions == []
    first = sorted(map(tuple, facts.read().collect()))
    assert loads.load_rows(facts, late, append=True).merge.partitions == []
    assert sorted(map(tuple, facts.read().collect())) == first  # when it was updated, too
    assert set(spark.read.parquet(facts.path).inputFiles()) == files
    merged = _table(facts.read())
    assert len(merged) == 253 and {r.spend for r in facts.read().where("ad_id = 'a1' and date_start = '2026-02-02'").collect()} == {Decimal(9)}
    assert facts.settle().partitions == [date(2026, 2, 2), date(2026, 3, 1)]
    assert _table(facts.read()) == merged and facts.settle().partitions == []
    assert _table(spark.read.parquet(facts.path)) == merged


def test_merge_touches_only_incoming_partitions(spark):
    path = fresh_dir(spark, "test-facts")
    facts = FactStore(spark, path)
    base = _landed(spark, [(1, 1, datetime(2026, 3, 1), f"a{i}", f"2026-02-0{i}", "1.0", 1) for i in range(1, 4)])
    loads.load_rows(facts, base)
    before = {r.date_start: r.updated_at for r in facts.read().collect()}
    report = loads.load_rows(facts, _landed(spark, [(2, 1, datetime(2026, 3, 2), "a2", "2026-02-02", "9.0", 1)])).merge
    assert report.partitions == [date(2026, 2, 2)]
    after = {r.date_start: r.updated_at for r in facts.read().collect()}
    assert after[date(2026, 2, 1)] == before[date(2026, 2, 1)]
    assert after[date(2026, 2, 3)] == before[date(2026, 2, 3)]


def test_snapshot_upsert_keeps_other_keys_and_is_replay_safe(spark, sf0001):
    snap = SnapshotStore(spark, fresh_dir(spark, "test-snap"))
    snap.initialize(read_table(spark, sf0001, "ad_week_snapshots"))
    built = build_ad_weeks(read_table(spark, sf0001, "ad_daily"))
    snap.upsert(built, datetime(2027, 1, 1))
    once = sorted(map(tuple, snap.read().collect()))
    snap.upsert(built, datetime(2027, 1, 2))
    assert sorted(map(tuple, snap.read().collect())) == once
    stored = read_table(spark, sf0001, "ad_week_snapshots")
    keys = ["cohort_week", "week_offset", "ad_id"]
    expected_keys = stored.select(*keys).union(built.select(*keys)).distinct().count()
    assert len(once) == expected_keys


def test_store_reads_prune_day_partitions(spark, sf0001):
    store = FactStore(spark, fresh_dir(spark, "test-facts"))
    store.initialize(read_table(spark, sf0001, "ad_daily"))
    scan = store.read().where(F.col("date_start") == F.lit("2026-10-01").cast("date"))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_start" in plan and "2026-10-01" in plan
    assert scan.count() == read_table(spark, sf0001, "ad_daily").where("date_start = date'2026-10-01'").count()


def _numbers(store):
    return sorted((r.ad_id, str(r.date_start), r.purchases) for r in store.read().collect())


def test_first_load_that_was_cut_short_is_started_afresh(spark, sf0001):
    from launchcohort.plans.loads import seed_fact_store
    from launchcohort.sinks.stores import FactStore

    whole = seed_fact_store(spark, sf0001)
    part = FactStore(spark, fresh_dir(spark, "cut-short"))
    rows = whole._stored()
    part._write(rows.limit(20), part.path, "dynamic")  # stopped before the load ended
    assert not part.exists()
    part.write_all(rows)
    assert _numbers(part) == _numbers(whole)


def test_replacement_that_was_cut_short_is_finished(spark, sf0001):
    from launchcohort.plans.loads import seed_fact_store
    from launchcohort.runtime import remove_own_dir
    from launchcohort.sinks.stores import _write_partitioned

    store = seed_fact_store(spark, sf0001)
    before = _numbers(store)
    day = store.read().select("date_start").first()[0]
    rows = store._stored().where(F.col("date_start") == day).select(*store.columns)
    _write_partitioned(rows, f"{store.path}.changes/dynamic-test", "date_start")
    remove_own_dir(spark, f"{store.path}/date_start={day}")  # stopped between deleting and replacing the day
    assert _numbers(store) == before


def test_load_of_new_pages_gives_the_same_facts(spark, sf0001):
    pages = read_table(spark, sf0001, "insight_pages")
    middle = pages.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    whole, grown = loads.new_fact_store(spark), loads.new_fact_store(spark)
    every = loads.load_pages(whole, pages)
    loads.load_pages(grown, pages.where(F.col("fetched_at") < F.lit(middle)))
    later = loads.load_pages(grown, pages, arrived_since=middle)
    facts = [sorted(map(repr, s.read().drop("updated_at").collect())) for s in (whole, grown)]
    assert facts[0] == facts[1] and 0 < later.landed < every.landed
