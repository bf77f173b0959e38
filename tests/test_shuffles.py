"""Jobs over all readings move as little as their results need."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from footfall.operators import analytics, forecast
from footfall.operators.cleaning import stage, type_counts


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hours_are_not_grouped_again_for_anomaly_flags(spark):
    series = spark.range(500).select(F.lit("7").alias("sensor_id"), F.timestamp_seconds(F.col("id") * 3600).alias("hour_start"),
                                     F.col("id").alias("h"), (F.col("id") % 24).alias("value"))
    assert not re.search(r"hashpartitioning\([^)]*hour_start", plan(forecast.anomaly_flags(series)))


READING = "reading_id string, sensor_id string, sensor_name string, date_time string, hourly_counts string, batch_id bigint, landed_at timestamp"


def types_twice(job, spark):
    """Whether a condition on typed text makes Spark type it once more."""
    steps = plan(job(spark.createDataFrame([("1", "7", "Pier", "2021-05-03T08:00:00", "1", 1, None)], READING))).splitlines()
    return any("Filter" in step and "RLIKE" in step for step in steps)


def hourly(spark):
    return spark.createDataFrame([("7", h, h) for h in (0, 1, 168, 170)], "sensor_id string, h bigint, value bigint").withColumn(
        "hour_start", F.timestamp_seconds(F.col("h") * 3600))


def test_features_look_back_without_a_join(spark):
    rows = forecast._with_lags(hourly(spark))
    assert [(r.h, r.lag_1w, r.has_1w) for r in rows.orderBy("h").collect()] == [(0, 0, 0), (1, 0, 0), (168, 0, 1), (170, 0, 0)]
    assert "Join" not in plan(rows)


def test_the_baseline_looks_back_without_a_join(spark):
    rows = forecast.same_hour_last_week(hourly(spark), dt.datetime(1970, 1, 1, 1))
    assert sorted(r.baseline for r in rows.collect()) == [0, 0, 0]
    assert "Join" not in plan(rows)


@pytest.mark.parametrize("job", ["stuck_sensor_runs", "citywide_hourly_totals", "coverage_gaps"])
def test_hourly_jobs_type_texts_once(spark, job):
    assert not types_twice(getattr(analytics, job), spark)


def test_level_shifts_never_sum_up_all_later_days_again(spark):
    readings = spark.createDataFrame([("1", "7", "Pier", "2021-05-03T08:00:00", "1", 1, None)], READING)
    assert not re.search(r"currentrow\$\(\), unboundedfollowing", plan(analytics.level_shifts(readings)))


def test_usual_times_are_typed_without_looking_up_a_zone(spark):
    readings = spark.createDataFrame([("1", "7", "Pier", "2021-05-03T08:00:00", "1", 1, None)], READING)
    assert "concat(date_time" not in plan(type_counts(readings))


def test_enriched_readings_are_typed_without_looking_up_a_zone(spark):
    readings = spark.createDataFrame([("1", "7", "Pier", "2021-05-03T08:00:00", "1", 1, None)], READING)
    sensors = spark.createDataFrame([("7", "1.5", "2", None)], "sensor_id string, latitude string, longitude string, installation_date string")
    staged = stage(readings, sensors)
    assert [(r.date_time.hour, r.hourly_counts, r.latitude) for r in staged.collect()] == [(8, 1, 1.5)]
    assert "concat(date_time" not in plan(staged)
