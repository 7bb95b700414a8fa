from datetime import date
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from launchcohort.operators import cohorts as C
from launchcohort.operators import reports as R
from launchcohort.plans import cohorts as jobs
from launchcohort.sources.tables import read_table
from tests.fixtures import EDGE_AD_WEEKS, EDGE_DASHBOARD, EDGE_GRID, edge_daily


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_edge_ad_weeks(spark):
    got = C.build_ad_weeks(edge_daily(spark)).collect()
    assert len(got) == len(EDGE_AD_WEEKS)
    by_key = {(str(r.cohort_week), r.week_offset, r.ad_id): r for r in got}
    for cw, wk, ad, spend, purchases, revenue, roas, hit, cum in EDGE_AD_WEEKS:
        r = by_key[(cw, wk, ad)]
        assert r.spend == Decimal(str(spend)) and r.purchases == purchases
        assert r.revenue == Decimal(str(revenue))
        assert r.roas == pytest.approx(roas, abs=1e-4)
        assert (r.hit_bucket, r.hit_cum) == (hit, cum)
        assert r.ad_name_at_launch == f"Video {ad}" and r.campaign_id == f"camp-{ad}"


def test_edge_schema(spark):
    out = C.build_ad_weeks(edge_daily(spark))
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "date", "int", "string", "string", "string", "string", "string", "string",
        "decimal(28,6)", "bigint", "decimal(28,6)", "double", "int", "int",
    ]


def test_exact_decimal_tie_is_a_hit(spark):
    rows = [("T", "2024-11-04", "Testing", "4.15", 10, "5.81")]
    r = C.build_ad_weeks(edge_daily(spark, rows)).collect()[0]
    assert r.hit_bucket == 1


def test_names_frozen_at_launch(spark):
    daily = edge_daily(spark, [
        ("G", "2024-11-04", "Testing", 1, 0, 0),
        ("G", "2024-11-20", "Testing", 1, 0, 0),
    ]).withColumn("ad_name", F.when(F.col("date_start") > "2024-11-10", "renamed").otherwise("first"))
    names = {r.ad_name_at_launch for r in C.build_ad_weeks(daily).collect()}
    assert names == {"first"}


def test_launch_day_ties_take_smallest_names(spark):
    daily = edge_daily(spark, [
        ("H", "2024-11-04", "Testing", 1, 0, 0),
        ("H", "2024-11-04", "Testing", 0, 0, 0),
    ]).withColumn("ad_name", F.when(F.col("spend") > 0, "zeta").otherwise(None))
    r = C.build_ad_weeks(daily).collect()[0]
    assert r.ad_name_at_launch is None and r.spend == Decimal(1)


def test_edge_dashboard(spark):
    got = [tuple(r) for r in R.purchase_dashboard(R.paid_day_detail(edge_daily(spark))).collect()]
    assert got == EDGE_DASHBOARD


def test_empty_dashboard_has_zero_total(spark):
    empty = edge_daily(spark).where("false")
    got = [tuple(r) for r in R.purchase_dashboard(R.paid_day_detail(empty)).collect()]
    assert got == [("Total", 0, 0, 0.0, 0.0, 0.0, 0.0)]


def test_edge_grid(spark):
    grid = R.cohort_grid(C.build_ad_weeks(edge_daily(spark))).collect()
    got = {(str(r.cohort_week), r.week_offset): (r.hit_pct, r.total_ads) for r in grid}
    assert got == EDGE_GRID
    assert all(r.campaign_id is None and r.campaign_name is None for r in grid)


def test_rate_rounding_half_even(spark):
    df = spark.createDataFrame([(1, 16), (17, 2000), (1, 4), (2, 3)], "k long, n long")
    got = [r[0] for r in df.select(R.rate_1dp(F.col("k"), F.col("n"))).collect()]
    assert got == [6.2, 0.8, 25.0, 66.7]


def test_week_sums_equal_in_window_daily_sums(spark, sf001):
    daily = read_table(spark, sf001, "ad_daily")
    weeks = C.build_ad_weeks(daily).agg(F.sum("spend"), F.sum("purchases")).first()
    rows = jobs.launch_window_filter(spark, sf001).agg(F.sum("spend"), F.sum("purchases")).first()
    assert weeks[0] == rows[0] and weeks[1] == rows[1]


def test_checks_report_zero_violations(spark, sf001):
    r = jobs.ad_week_checks(spark, sf001).first()
    assert r.rows > 0 and r.bad_week_offset == 0 and r.hit_cum_below_bucket == 0 and r.hit_cum_falls == 0


def test_checks_fail_on_bad_week(spark):
    bad = C.build_ad_weeks(edge_daily(spark)).withColumn("week_offset", F.lit(5))
    with pytest.raises(Exception, match="week_offset outside 1-4"):
        C.ad_week_checks(bad).collect()


def test_result_independent_of_partitioning(spark, sf001):
    daily = read_table(spark, sf001, "ad_daily")
    a = _rows(C.build_ad_weeks(daily))
    b = _rows(C.build_ad_weeks(daily.repartition(3, "date_start").sortWithinPartitions(F.rand(7))))
    assert a == b


def test_cohort_monday_and_weekday(spark):
    launch = spark.createDataFrame(
        [("a", date(2024, 11, 3)), ("b", date(2024, 11, 4))], "ad_id string, first_spend_date date"
    )
    got = {r.ad_id: (r.cohort_week, r.launch_weekday) for r in C.cohort_labels(launch).collect()}
    assert got == {"a": (date(2024, 10, 28), 7), "b": (date(2024, 11, 4), 1)}


def test_plan_has_no_python_udf_and_prunes_columns(spark, sf001):
    df = jobs.cohort_ad_week(spark, sf001)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("raw_actions" not in line and "updated_at" not in line for line in schemas)


def test_edge_pivot_and_total(spark):
    detail = R.paid_day_detail(edge_daily(spark))
    pivot = {str(r.cohort_week): tuple(r)[1:] for r in R.weekly_rate_pivot(detail).collect()}
    assert pivot == {"2024-11-04": (100.0, 100.0, 100.0, 0.0), "2024-10-28": (50.0, 0.0, 0.0, 0.0)}
    assert [tuple(r) for r in R.dashboard_total(detail).collect()] == [EDGE_DASHBOARD[-1]]


def test_date_bounds_reach_the_scan(spark, sf001):
    from launchcohort.plans import served

    df = served.daily_fact_scan(spark, sf001)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(date_start,2026-01-01)" in plan
    assert "LessThanOrEqual(date_start,2026-03-31)" in plan


def test_day_totals_build_the_same_ad_weeks(spark, sf001):
    daily = read_table(spark, sf001, "ad_daily").where("campaign_id = '120900000000000001'")
    shared = daily.withColumn("ad_id", F.lit(""))
    rows = daily.unionByName(daily).unionByName(shared)
    plain, summed = (sorted(C.build_ad_weeks(d).collect(), key=repr) for d in (rows, C.ad_day_totals(rows)))
    assert plain and summed == plain
