"""Hourly count forecasting and anomaly flags per sensor.

Both work on hourly values (the sum of a sensor's typed counts in a UTC hour)
and on features that look only at observations at least one week older than
the hour being predicted, so a forecast for hour t is available at t - 168h:
the same information a same-hour-last-week forecast uses.

Features per (sensor, hour):
  * lag_1w: the value 168 hours earlier, with an indicator of whether it exists;
  * level: the sensor's mean hourly value over the four weeks ending one
    week before t (follows level shifts such as a sudden drop in traffic);
  * profile and shape: the sensor's mean value at that weekday and hour in
    training, and its ratio to the sensor's training mean.

The model predicts ``alpha * lag_1w + (1 - alpha) * shape * level`` when last
week's value exists and ``shape * level`` otherwise. ``alpha`` is learned per
sensor (with a network-wide fallback) by minimising the absolute error over
all training hours, recent ones weighing more: one aggregation pass scores every candidate
weight. The fitted model is two small tables (weights and weekly profile).

All features are joins and windows over per-sensor hourly series: hash-
partitioned by sensor, with windows bounded by the calendar (at most one row
per hour), not by the number of raw readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.analytics import hourly_values

_HOUR_US = 3_600_000_000
WEEK_HOURS = 168
LEVEL_WEEKS = 4

def _epoch_hour(c: str):
    return (F.unix_micros(c) / _HOUR_US).cast("bigint")


def hourly_series(readings: DataFrame) -> DataFrame:
    """(sensor_id, hour_start, h, value): hourly values with an epoch-hour index."""
    return hourly_values(readings).withColumn("h", _epoch_hour("hour_start"))


def _week_before() -> F.Column:
    """The sensor's value 168 hours earlier. A series has one value per hour at most."""
    return F.max("value").over(Window.partitionBy("sensor_id").orderBy("h").rangeBetween(-WEEK_HOURS, -WEEK_HOURS))


def _with_lags(series: DataFrame) -> DataFrame:
    out = series.withColumn("lag_1w", _week_before())
    # The difference of two running sums: each hour is added once to either, however long the level's span is.
    until = lambda hours: Window.partitionBy("sensor_id").orderBy("h").rangeBetween(Window.unboundedPreceding, -hours)
    near, far = until(WEEK_HOURS), until((LEVEL_WEEKS + 1) * WEEK_HOURS + 1)
    within = lambda f: F.coalesce(f("value").over(near), F.lit(0)) - F.coalesce(f("value").over(far), F.lit(0))
    return out.withColumn("level", F.coalesce(within(F.sum) / F.nullif(within(F.count), F.lit(0)), F.lit(0.0))).withColumns({
        "has_1w": F.col("lag_1w").isNotNull().cast("double"),
        "lag_1w": F.coalesce(F.col("lag_1w").cast("double"), F.lit(0.0))})


def _calendar(series: DataFrame) -> DataFrame:
    # Epoch hour 0 is a Thursday 00:00 UTC, so (days + 3) mod 7 numbers
    # weekdays from Monday = 0.
    return series.withColumns({"hour": F.pmod("h", F.lit(24)).cast("double"),
                               "weekday": F.pmod(F.floor(F.col("h") / 24) + 3, F.lit(7)).cast("double")})


def weekly_profile(train: DataFrame) -> DataFrame:
    """Per sensor, weekday and hour: the mean training value, and its ratio
    to the sensor's overall training mean."""
    cal = _calendar(train)
    sensor_mean = cal.groupBy("sensor_id").agg(F.avg("value").alias("sensor_mean"))
    prof = cal.groupBy("sensor_id", "weekday", "hour").agg(F.avg("value").alias("profile"))
    return (prof.join(sensor_mean, "sensor_id")
            .withColumn("shape", F.when(F.col("sensor_mean") > 0, F.col("profile") / F.col("sensor_mean"))
                        .otherwise(F.lit(1.0)))
            .select("sensor_id", "weekday", "hour", "profile", "shape"))


def features(series: DataFrame, profile: DataFrame) -> DataFrame:
    cal = _calendar(_with_lags(series))
    out = cal.join(profile, ["sensor_id", "weekday", "hour"], "left")
    return out.withColumns({"profile": F.coalesce("profile", F.col("level")),
                            "shape": F.coalesce("shape", F.lit(1.0))}).withColumn(
        "shape_level", F.col("shape") * F.col("level"))


ALPHAS = [i / 10 for i in range(11)]


def _seasonal(df: DataFrame) -> F.Column:
    """Weekly shape scaled to the recent level (the profile while the sensor
    has no recent level)."""
    return F.when(F.col("level") > 0, F.col("shape_level")).otherwise(F.col("profile"))


def _blend(alpha) -> F.Column:
    return F.when(F.col("has_1w") == 1, alpha * F.col("lag_1w") + (1 - alpha) * F.col("seasonal")) \
            .otherwise(F.col("seasonal"))


def _hour_index(ts: dt.datetime) -> int:
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() // 3600)


def fit_forecaster(feature_rows: DataFrame, cutoff: dt.datetime, half_life_days: int = 120,
                   network_hours: float = 200.0) -> DataFrame:
    """Learn the blend weights from all hours before ``cutoff``.

    Traffic drifts, so an hour counts half as much as one ``half_life_days``
    later. Each sensor's errors are joined by the network's mean errors, worth
    ``network_hours`` recent hours, so sensors with little history lean on the
    network. Returns (sensor_id, alpha); the row with NULL sensor_id holds the
    network-wide weight."""
    end_h = _hour_index(cutoff)
    train = (feature_rows.where(F.col("h") < end_h).withColumn("seasonal", _seasonal(feature_rows))
             .withColumn("weight", F.pow(F.lit(0.5), (end_h - F.col("h")) / (24.0 * half_life_days))))
    names = [f"e{i}" for i in range(len(ALPHAS))]
    errors = [F.sum(F.col("weight") * F.abs(F.col("value") - _blend(F.lit(a)))).alias(n)
              for n, a in zip(names, ALPHAS)]
    per_sensor = train.groupBy("sensor_id").agg(F.sum("weight").alias("hours"), *errors)
    totals = per_sensor.agg(F.sum("hours").alias("hours"), *[F.sum(n).alias(n) for n in names])
    overall = totals.select(F.lit(None).cast("string").alias("sensor_id"), *names)
    network = totals.first()
    best = F.array_min(F.array(*[F.struct(F.col(f"e{i}").alias("err"), F.lit(a).alias("alpha"))
                                 for i, a in enumerate(ALPHAS)]))
    own = per_sensor.select("sensor_id", *[
        (F.col(n) + network_hours * (network[n] or 0.0) / (network["hours"] or 1.0)).alias(n) for n in names])
    return own.unionByName(overall).select("sensor_id", best["alpha"].alias("alpha"))


def predict(weights: DataFrame, feature_rows: DataFrame, start: dt.datetime,
            end: dt.datetime = dt.datetime.max) -> DataFrame:
    """Forecasts (never negative) for every hour from ``start`` and before
    ``end`` with an observed value; sensors without a learned weight use the network one."""
    fallback = weights.where(F.col("sensor_id").isNull()).first()
    default_alpha = 1.0 if fallback is None or fallback["alpha"] is None else float(fallback["alpha"])
    rows = (feature_rows.where((F.col("h") >= _hour_index(start)) & (F.col("h") < _hour_index(end)))
            .withColumn("seasonal", _seasonal(feature_rows))
            .join(weights.where(F.col("sensor_id").isNotNull()), "sensor_id", "left"))
    alpha = F.coalesce(F.col("alpha"), F.lit(default_alpha))
    return rows.select("sensor_id", "hour_start", F.greatest(_blend(alpha), F.lit(0.0)).alias("predicted"))


def same_hour_last_week(series: DataFrame, start: dt.datetime) -> DataFrame:
    """The baseline forecast: the value 168 hours earlier, 0 if none."""
    start_h = _hour_index(start)
    recent = series.where(F.col("h") >= start_h - WEEK_HOURS).withColumn("baseline", _week_before())
    return recent.where(F.col("h") >= start_h).select(
        "sensor_id", "hour_start", F.coalesce(F.col("baseline").cast("double"), F.lit(0.0)).alias("baseline"))


def anomaly_flags(series: DataFrame, z_threshold: float = 6.0, half_history: int = 12) -> DataFrame:
    """Flag hours whose value departs from the sensor's normal pattern.

    Normal is learned per sensor, weekday and hour as the median and the
    median absolute deviation (approximate quantile sketches, merged on the
    map side). An hour is flagged when its robust z-score
    |value - median| / (1.4826 x MAD) exceeds ``z_threshold``, or when a
    sensor that normally counts people at that hour reports zero. The shorter the
    history of a slot, the more the sensor's pattern at that hour of any day
    counts, and behind it that of all its hours: ``half_history`` observations
    make a pattern count half.
    """
    cal = _calendar(series)
    slots = F.array(F.struct("weekday", "hour"), F.struct(F.lit(-1.0).alias("weekday"), "hour"),
                    F.struct(F.lit(-1.0).alias("weekday"), F.lit(-1.0).alias("hour")))
    levels = cal.select("sensor_id", "value", F.explode(slots).alias("slot")).select(
        "sensor_id", "value", "slot.weekday", "slot.hour")
    med = levels.groupBy("sensor_id", "weekday", "hour").agg(
        F.percentile_approx("value", 0.5, 1000).alias("median"),
        F.count(F.lit(1)).alias("history"))
    mad = (levels.join(med, ["sensor_id", "weekday", "hour"])
           .groupBy("sensor_id", "weekday", "hour").agg(
               F.percentile_approx(F.abs(F.col("value") - F.col("median")), 0.5, 1000).alias("mad")))
    patterns = med.join(mad, ["sensor_id", "weekday", "hour"])
    # The three patterns of a slot meet in one row, at most 168 per sensor, before the hours join them.
    at = lambda width: [F.col(c).cast("double").alias(f"{c}{width}") for c in ("median", "mad", "history")]
    usual = (patterns.where("weekday >= 0").select("sensor_id", "weekday", "hour", *at(0))
             .join(patterns.where("weekday < 0 and hour >= 0").select("sensor_id", "hour", *at(1)), ["sensor_id", "hour"])
             .join(patterns.where("hour < 0").select("sensor_id", *at(2)), "sensor_id"))
    hours = cal.join(usual, ["sensor_id", "weekday", "hour"])

    def blended(column: str) -> F.Column:
        usual = F.col(f"{column}2")
        for width in (1, 0):
            part = F.col(f"history{width}") / (F.col(f"history{width}") + half_history)
            usual = usual + part * (F.col(f"{column}{width}") - usual)
        return usual

    scored = hours.select("sensor_id", "hour_start", "value", blended("median").alias("expected"), blended("mad").alias("mad")).withColumn(
        "score", F.abs(F.col("value") - F.col("expected")) / F.greatest(F.col("mad") * 1.4826, F.lit(1.0)))
    kind = (F.when((F.col("value") == 0) & (F.col("expected") >= 10), F.lit("unexpected_zero"))
            .when(F.col("score") > z_threshold,
                  F.when(F.col("value") > F.col("expected"), F.lit("spike")).otherwise(F.lit("drop"))))
    return (scored.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("sensor_id", "hour_start", "value", "expected", "score", "kind"))
