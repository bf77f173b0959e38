"""Time-series analytics over typed readings.

All functions take raw readings, type them (lenient counts, ISO times read as
UTC) and aggregate. Wherever a result needs per-sensor ordering (rolling sums,
month-over-month change, runs and gaps), the readings are first reduced to
one row per sensor and hour, day or month. That pre-aggregation runs
partially on the map side, and it bounds every per-sensor window by the
length of the calendar, not by the number of rows: a hot sensor id that
several devices report under still yields at most one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import hour_of_day, is_weekend, utc_date, utc_hour_start
from footfall.operators.cleaning import type_counts

_HOUR_US = 3_600_000_000


def typed_with_time(readings: DataFrame) -> DataFrame:
    """Typed readings that have a typed reading time."""
    return type_counts(readings).where(F.col("date_time").isNotNull())


def _per_hour(readings: DataFrame, keys: list[str], *totals: Column) -> DataFrame:
    """Totals of typed readings per ``keys`` and UTC hour, without readings that have no time.

    Those form groups of their own, which are dropped afterwards by a count. A
    condition on the time itself would make Spark parse every text twice.
    """
    groups = type_counts(readings).groupBy(*keys, utc_hour_start("date_time").alias("hour_start"))
    return groups.agg(*totals, F.count("date_time").alias("__timed")).where("__timed > 0").drop("__timed")


def hourly_values(readings: DataFrame) -> DataFrame:
    """The hourly value of each sensor: the sum of its non-NULL typed counts
    in a UTC hour. Hours whose counts are all NULL have no value."""
    total = F.sum("hourly_counts").cast("bigint").alias("value")
    return _per_hour(readings.where(F.col("sensor_id").isNotNull()), ["sensor_id"], total).where(F.col("value").isNotNull())


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Mean typed count of each sensor for each UTC hour of the day."""
    return (typed_with_time(readings)
            .where(F.col("sensor_id").isNotNull() & F.col("hourly_counts").isNotNull())
            .groupBy("sensor_id", hour_of_day("date_time").alias("hour"))
            .agg(F.avg("hourly_counts").alias("mean_count"),
                 F.count("hourly_counts").alias("readings")))


def daily_totals(readings: DataFrame) -> DataFrame:
    """Daily totals per sensor (NULL sensor is one group) and UTC date."""
    return (typed_with_time(readings)
            .groupBy("sensor_id", utc_date("date_time").alias("date"))
            .agg(F.sum("hourly_counts").cast("bigint").alias("total_count"),
                 F.count(F.lit(1)).alias("readings")))


def monthly_totals_by_year(readings: DataFrame) -> DataFrame:
    """Network totals per (year, month) label pair with reporting sensors."""
    return (type_counts(readings)
            .groupBy("year", "month")
            .agg(F.sum("hourly_counts").cast("bigint").alias("total_count"),
                 F.countDistinct("sensor_id").alias("sensors"),
                 F.count(F.lit(1)).alias("readings")))


def citywide_hourly_totals(readings: DataFrame) -> DataFrame:
    """Network total for every UTC hour with the sensors reporting in it."""
    per_sensor = _per_hour(readings, ["sensor_id"], F.sum("hourly_counts").alias("total"), F.count(F.lit(1)).alias("n"))
    return per_sensor.groupBy("hour_start").agg(
        F.sum("total").cast("bigint").alias("total_count"), F.count("sensor_id").alias("sensors"), F.sum("n").alias("readings"))


def weekday_weekend_ratio(readings: DataFrame) -> DataFrame:
    """Mean count at weekends over the mean on weekdays, per sensor; the
    weekday comes from the UTC date of the reading time, not the label."""
    rows = (typed_with_time(readings)
            .where(F.col("sensor_id").isNotNull() & F.col("hourly_counts").isNotNull())
            .withColumn("weekend", is_weekend(utc_date("date_time"))))
    out = rows.groupBy("sensor_id").agg(
        F.avg(F.when(~F.col("weekend"), F.col("hourly_counts"))).alias("weekday_mean"),
        F.avg(F.when(F.col("weekend"), F.col("hourly_counts"))).alias("weekend_mean"))
    return out.withColumn("ratio", F.when(F.col("weekday_mean") != 0,
                                          F.col("weekend_mean") / F.col("weekday_mean")))


def rolling_7day_totals(readings: DataFrame) -> DataFrame:
    """Daily totals per sensor with the sum over that date and the six
    preceding calendar dates (missing dates count as 0)."""
    daily = (typed_with_time(readings).where(F.col("sensor_id").isNotNull())
             .groupBy("sensor_id", utc_date("date_time").alias("date"))
             .agg(F.coalesce(F.sum("hourly_counts"), F.lit(0)).cast("bigint").alias("daily_total")))
    week = (Window.partitionBy("sensor_id").orderBy(F.unix_date("date")).rangeBetween(-6, 0))
    return daily.withColumn("rolling_total", F.sum("daily_total").over(week).cast("bigint"))


def month_over_month_change(readings: DataFrame) -> DataFrame:
    """Monthly totals per sensor and the relative change from the previous
    calendar month (NULL if that month has no rows or a zero total)."""
    monthly = (typed_with_time(readings).where(F.col("sensor_id").isNotNull())
               .groupBy("sensor_id", F.trunc(utc_date("date_time"), "month").alias("month_start"))
               .agg(F.coalesce(F.sum("hourly_counts"), F.lit(0)).cast("bigint").alias("total")))
    order = Window.partitionBy("sensor_id").orderBy("month_start")
    prev_month = F.lag("month_start").over(order)
    prev_total = F.lag("total").over(order)
    out = monthly.withColumn(
        "previous_total",
        F.when(prev_month == F.add_months("month_start", -1), prev_total))
    return out.withColumn("change", F.when(F.col("previous_total") != 0,
                                           (F.col("total") - F.col("previous_total"))
                                           / F.col("previous_total")))


def sensor_share_of_month(readings: DataFrame) -> DataFrame:
    """Each sensor's share of the network total of each (year, month) label."""
    totals = (type_counts(readings).where(F.col("sensor_id").isNotNull())
              .groupBy("year", "month", "sensor_id")
              .agg(F.coalesce(F.sum("hourly_counts"), F.lit(0)).cast("bigint").alias("sensor_total")))
    months = totals.groupBy(F.col("year").alias("y"), F.col("month").alias("m")).agg(F.sum("sensor_total").alias("all"))
    joined = totals.join(months, F.col("year").eqNullSafe(F.col("y")) & F.col("month").eqNullSafe(F.col("m")))
    return joined.select(*totals.columns, F.when(F.col("all") != 0, F.col("sensor_total") / F.col("all")).alias("share"))


def peak_hour_per_sensor(readings: DataFrame) -> DataFrame:
    """The UTC hour of day with the largest total count per sensor (the
    earliest hour on ties)."""
    per_hour = (typed_with_time(readings)
                .where(F.col("sensor_id").isNotNull() & F.col("hourly_counts").isNotNull())
                .groupBy("sensor_id", hour_of_day("date_time").alias("hour"))
                .agg(F.sum("hourly_counts").cast("bigint").alias("total")))
    best = F.max(F.struct(F.col("total"), (-F.col("hour")).alias("neg_hour")))
    return (per_hour.groupBy("sensor_id").agg(best.alias("best"))
            .select("sensor_id", (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
                    F.col("best.total").alias("peak_total")))


def approx_distinct_sensors_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct sensors reporting on each UTC
    date. Sketches merge on the map side, so the cost does not grow with the
    number of distinct sensors; rsd=0.01 keeps the error far inside 5%."""
    return (typed_with_time(readings)
            .groupBy(utc_date("date_time").alias("date"))
            .agg(F.approx_count_distinct("sensor_id", rsd).cast("double").alias("estimated_sensors")))


def approx_count_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each sensor's typed counts
    (rank error at most n / accuracy)."""
    rows = (type_counts(readings)
            .where(F.col("sensor_id").isNotNull() & F.col("hourly_counts").isNotNull()))
    q = F.percentile_approx("hourly_counts", [0.5, 0.95], accuracy)
    return (rows.groupBy("sensor_id")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
            .select("sensor_id", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p95"), "n"))


def coverage_gaps(readings: DataFrame) -> DataFrame:
    """Stretches of missing hours between consecutive reporting hours of a
    sensor (nothing before the first or after the last reading)."""
    hours = _per_hour(readings.where(F.col("sensor_id").isNotNull()), ["sensor_id"])
    nxt = F.lead("hour_start").over(Window.partitionBy("sensor_id").orderBy("hour_start"))
    step = F.expr("INTERVAL 1 HOUR")
    gaps = (hours.withColumn("next_hour", nxt)
            .withColumn("span", (F.unix_micros("next_hour") - F.unix_micros("hour_start")) / _HOUR_US)
            .where(F.col("span") > 1))
    return gaps.select("sensor_id",
                       (F.col("hour_start") + step).alias("gap_start"),
                       (F.col("next_hour") - step).alias("gap_end"),
                       (F.col("span") - 1).cast("bigint").alias("missing_hours"))


def _epoch_hour(c: str):
    return (F.unix_micros(c) / _HOUR_US).cast("bigint")


def zero_count_streaks(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Maximal runs of consecutive hours whose hourly value is 0, at least
    ``min_hours`` long. Consecutive zero hours share the key
    epoch_hour - row_number, so each run is one group."""
    zeros = hourly_values(readings).where(F.col("value") == 0)
    order = Window.partitionBy("sensor_id").orderBy("hour_start")
    keyed = zeros.withColumn("run", _epoch_hour("hour_start") - F.row_number().over(order))
    runs = keyed.groupBy("sensor_id", "run").agg(F.min("hour_start").alias("start_hour"),
                                                 F.max("hour_start").alias("end_hour"),
                                                 F.count(F.lit(1)).alias("hours"))
    return runs.where(F.col("hours") >= min_hours).select("sensor_id", "start_hour", "end_hour", "hours")


def stuck_sensor_runs(readings: DataFrame, min_hours: int = 4) -> DataFrame:
    """Maximal runs of consecutive hours repeating the same non-zero hourly
    value, at least ``min_hours`` long: a sign of a stuck counter."""
    values = hourly_values(readings).where(F.col("value") != 0)
    order = Window.partitionBy("sensor_id", "value").orderBy("hour_start")
    keyed = values.withColumn("run", _epoch_hour("hour_start") - F.row_number().over(order))
    runs = keyed.groupBy("sensor_id", "value", "run").agg(
        F.min("hour_start").alias("start_hour"), F.max("hour_start").alias("end_hour"),
        F.count(F.lit(1)).alias("hours"))
    return (runs.where(F.col("hours") >= min_hours)
            .select("sensor_id", "start_hour", "end_hour", "hours", "value"))


def outage_adjusted_totals(readings: DataFrame) -> DataFrame:
    """Monthly totals per sensor with its outages filled in (see ``fill_outages``)."""
    return fill_outages(hourly_values(readings))


def fill_outages(hourly: DataFrame) -> DataFrame:
    """Monthly totals per sensor, with the missing hours between its first and
    last value estimated from its usual pattern. ``hourly`` holds its hourly
    values and is read several times, so a large series should be stored first.

    A missing hour counts as the sensor's mean at that UTC weekday and hour of
    day, else at that hour of day, else over all its values. No missing hour is
    ever listed: what a month should hold follows from the number of weeks in it
    and running sums over the 168 hours of a week, so a single reading with a
    date far off costs one row per month.
    """
    week, zero = 168, F.lit(0.0)
    hour = F.floor(F.unix_micros("hour_start") / F.lit(_HOUR_US))
    values = hourly.select("sensor_id", hour.alias("h"), "value").withColumn("slot", F.pmod("h", F.lit(week)))
    sums = values.groupBy("sensor_id", "slot").agg(
        F.sum("value").alias("s"), F.count("value").alias("n"), F.min("h").alias("first"), F.max("h").alias("last"))
    # At most 168 slots per sensor.
    sensors = sums.groupBy("sensor_id").agg(
        F.min("first").alias("first"), (F.max("last") + 1).alias("end"), (F.sum("s") / F.sum("n")).alias("mean"),
        F.collect_list(F.struct("slot", "s", "n")).alias("slots"))

    def mean(chosen) -> F.Column:
        add = lambda field: F.aggregate(chosen, zero, lambda total, x: total + x[field])
        return add("s") / F.nullif(add("n"), zero)

    usual = F.transform(F.sequence(F.lit(0), F.lit(week - 1)), lambda k: F.coalesce(
        mean(F.filter("slots", lambda x: x["slot"] == k)), mean(F.filter("slots", lambda x: x["slot"] % 24 == k % 24)), "mean"))
    # One pass adds up the week, so the usual values are worked out once and not for every hour again.
    sensors = sensors.withColumn("usual", usual).withColumn("before", F.aggregate(
        "usual", F.array(zero), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))))

    month = lambda h: F.trunc(F.date_from_unix_date(F.floor(h / 24).cast("int")), "MM")
    start = F.unix_date("month_start").cast("bigint") * 24
    next_start = F.unix_date(F.add_months("month_start", 1)).cast("bigint") * 24
    spans = (sensors.select("sensor_id", "first", "end", "before", F.explode(
        F.sequence(month(F.col("first")), month(F.col("end") - 1), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
        .withColumns({"a": F.greatest("first", start), "b": F.least("end", next_start)}))
    part = lambda h: F.get("before", F.pmod(h, F.lit(week)).cast("int"))
    weeks = F.floor(F.col("b") / week) - F.floor(F.col("a") / week)
    spans = spans.select("sensor_id", "month_start", (F.col("b") - F.col("a")).alias("hours"),
                         (weeks * F.get("before", F.lit(week)) + part(F.col("b")) - part(F.col("a"))).alias("expected"))
    slots = sensors.select("sensor_id", F.posexplode("usual").alias("slot", "estimate"))
    observed = values.join(slots, ["sensor_id", "slot"]).groupBy("sensor_id", month(F.col("h")).alias("month_start")).agg(
        F.count("value").alias("n"), F.sum("value").alias("total"), F.sum("estimate").alias("known"))
    filled = spans.join(observed, ["sensor_id", "month_start"], "left").fillna(0, ["n", "total", "known"])
    missing = F.col("hours") - F.col("n")
    return filled.select(
        "sensor_id", "month_start", F.col("n").alias("observed_hours"), missing.alias("missing_hours"),
        F.col("total").cast("bigint").alias("observed_total"),
        (F.col("total") + F.when(missing > 0, F.col("expected") - F.col("known")).otherwise(zero)).alias("adjusted_total"))


def level_shifts(readings: DataFrame, before: int = 28, after: int = 28) -> DataFrame:
    """When each sensor's level changed most: the UTC date that best parts its
    hourly values into two constant levels, by least squares.

    Each part holds at least ``before`` and ``after`` dates with values; a sensor
    with fewer has no row. The squares that remain are smallest where the levels
    differ most, weighted by the sizes of the parts, so running sums over one row
    per date suffice. The earliest date wins a tie.
    """
    days = hourly_values(readings).groupBy("sensor_id", utc_date("hour_start").alias("shift_date")).agg(
        F.sum("value").alias("s"), F.count("value").alias("n"))
    # What follows a date is the sensor's total less what came before, so no row looks at all later ones.
    everything = Window.partitionBy("sensor_id")
    earlier = everything.orderBy("shift_date").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"s": F.sum("s"), "n": F.sum("n"), "dates": F.count(F.lit(1))}
    parts = days.select("sensor_id", "shift_date", *[f.over(earlier).alias(f"{c}1") for c, f in sums.items()],
                        *[f.over(everything).alias(f"{c}_all") for c, f in sums.items()])
    parts = parts.withColumns({f"{c}2": F.col(f"{c}_all") - F.col(f"{c}1") for c in sums})
    splits = parts.where((F.col("dates1") >= before) & (F.col("dates2") >= after)).withColumns(
        {"before_mean": F.col("s1") / F.col("n1"), "after_mean": F.col("s2") / F.col("n2")})
    change = F.col("after_mean") - F.col("before_mean")
    gain = change * change * F.col("n1") * F.col("n2")
    best = splits.groupBy("sensor_id").agg(F.min(F.struct(
        (-gain).alias("left"), "shift_date", "before_mean", "after_mean")).alias("best")).select("sensor_id", "best.*")
    return best.select("sensor_id", "shift_date", "before_mean", "after_mean",
                       F.when(F.col("before_mean") != 0, change / F.col("before_mean")).alias("change"))
