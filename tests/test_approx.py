"""Approximate aggregates against exact answers, and fetch resume points."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.functions.calendar import utc_date
from footfall.operators import analytics as A
from footfall.operators.cleaning import type_counts


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_sensor_estimate_within_five_percent(spark, data_root, sf):
    readings = spark.read.parquet(f"{data_root}/{sf}/footfall_readings.parquet")
    estimate = A.approx_distinct_sensors_per_day(readings)
    exact = (type_counts(readings).where(F.col("date_time").isNotNull())
             .groupBy(utc_date("date_time").alias("date")).agg(F.countDistinct("sensor_id").alias("exact")))
    joined = exact.join(estimate, "date", "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("estimated_sensors").isNull()).count() == 0
    assert joined.where(F.abs(F.col("estimated_sensors") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantiles_hold_a_valid_rank(spark, data_root, sf):
    readings = spark.read.parquet(f"{data_root}/{sf}/footfall_readings.parquet")
    q = A.approx_count_quantiles(readings)
    counts = (type_counts(readings).where(F.col("sensor_id").isNotNull() & F.col("hourly_counts").isNotNull())
              .select("sensor_id", F.col("hourly_counts").alias("v")))
    ranked = counts.withColumn("r", F.row_number().over(Window.partitionBy("sensor_id").orderBy("v")))
    spans = ranked.groupBy("sensor_id", "v").agg(F.min("r").alias("lo"), F.max("r").alias("hi"))
    for col, p in (("p50", 0.5), ("p95", 0.95)):
        ok = (q.join(spans, (q.sensor_id == spans.sensor_id) & (q[col] == spans.v))
              .where((F.col("lo") <= p * F.col("n") + 0.01 * F.col("n") + 1)
                     & (F.col("hi") >= p * F.col("n") - 0.01 * F.col("n") - 1)))
        assert ok.select(q.sensor_id).distinct().count() == q.count()
