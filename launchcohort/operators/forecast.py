"""Forecasts from an ad's first week whether it will be a hit in the weeks after.

A logistic regression learns from ads whose four weeks ended by a given day. It only sees what was known after an
ad's first seven days, so later facts of an ad never change its forecast.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcohort.functions import hit_flag, roas
from launchcohort.operators.cohorts import ad_week_rollup, attach_launch, launch_window_filter, testing_rows, with_weeks
from launchcohort.settings import BUCKET_DAYS, MIN_PURCHASES, MIN_ROAS, WINDOW_DAYS

SIGNALS = ["log_spend", "log_purchases", "log_revenue", "return", "paid_days", "enough_sales", "enough_return", "hit_week_1"]


def first_weeks(daily: DataFrame, as_of: date | str) -> DataFrame:
    """Per ad whose first seven days are over: what they showed, and ``target``, if its four weeks are over too."""
    as_of = F.lit(as_of).cast("date")
    rows = testing_rows(daily.where(F.col("date_start") <= as_of))
    weekly = with_weeks(launch_window_filter(attach_launch(rows)))
    weeks = ad_week_rollup(weekly, [F.min("first_spend_date").alias("first_spend_date"), F.count_if(F.col("spend") > 0).alias("paid_days")])
    weeks = weeks.withColumn("hit", hit_flag(F.col("purchases"), F.col("spend"), F.col("revenue")))
    first = lambda c: F.max(F.when(F.col("week_offset") == 1, F.col(c)))
    values = ["spend", "purchases", "revenue", "paid_days"]
    ads = weeks.groupBy("ad_id", "cohort_week", "first_spend_date").agg(
        *[F.coalesce(first(c), F.lit(0)).alias(c) for c in values],
        F.coalesce(first("hit"), F.lit(0)).alias("hit_week_1"),
        F.max(F.when(F.col("week_offset") > 1, F.col("hit"))).alias("later"),
    )
    over = lambda days: F.date_add("first_spend_date", days - 1) <= as_of
    returned = roas(F.col("revenue"), F.col("spend"))
    return ads.where(over(BUCKET_DAYS)).select(
        "ad_id", "cohort_week", "first_spend_date", "hit_week_1",
        F.when(over(WINDOW_DAYS), F.coalesce("later", F.lit(0))).alias("target"),
        *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}") for c in ("spend", "purchases", "revenue")],
        F.log1p(F.greatest(returned, F.lit(0.0))).alias("return"),
        "paid_days", (F.col("purchases") >= MIN_PURCHASES).cast("int").alias("enough_sales"), (returned >= float(MIN_ROAS)).cast("int").alias("enough_return"),
    )


def hit_forecast(daily: DataFrame, as_of: date | str, train_until: date | str) -> DataFrame:
    """The ``chance`` that ads launched after ``train_until`` will be hits in weeks 2 to 4.

    It is learned from all ads whose four weeks ended by ``train_until`` and null if there are none.
    """
    ads = first_weeks(daily, as_of)
    day = F.lit(train_until).cast("date")
    known = ads.where(F.date_add("first_spend_date", WINDOW_DAYS - 1) <= day)
    signals = VectorAssembler(inputCols=SIGNALS, outputCol="signals").transform(known).select("signals", "target")
    chance = F.lit(None).cast("double")
    if not signals.isEmpty():
        model = LogisticRegression(featuresCol="signals", labelCol="target", regParam=0.001).fit(signals)
        # The few weights become part of the query: no model has to travel to the tasks.
        weighted = (F.lit(float(weight)) * F.col(name) for name, weight in zip(SIGNALS, model.coefficients))
        chance = 1 / (1 + F.exp(-sum(weighted, F.lit(float(model.intercept)))))
    fresh = ads.where(F.col("first_spend_date") > day)
    return fresh.select("ad_id", "cohort_week", "first_spend_date", "hit_week_1", "target", chance.alias("chance"))
