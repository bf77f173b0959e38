"""Learning jobs, judged on held-out hours and on invented anomalies."""

import datetime as dt

from pyspark.sql import functions as F

from footfall.operators import forecast as fc


def test_anomaly_flags_find_an_invented_spike(spark):
    # Invented series: a steady weekly pattern for 20 weeks, then one spike.
    start = dt.datetime(2020, 1, 6)
    rows = []
    for week in range(20):
        for hour in range(0, 168, 6):
            ts = start + dt.timedelta(hours=week * 168 + hour)
            rows.append(("1", ts, 100 + (hour % 24)))
    spike_at = start + dt.timedelta(hours=10 * 168 + 12)
    rows = [(s, t, 5000 if t == spike_at else v) for s, t, v in rows]
    series = spark.createDataFrame(rows, "sensor_id string, hour_start timestamp, value bigint").withColumn(
        "h", (F.unix_micros("hour_start") / 3_600_000_000).cast("bigint"))
    flagged = fc.anomaly_flags(series).collect()
    assert [(r.hour_start, r.kind) for r in flagged] == [(spike_at, "spike")]


def test_level_is_the_mean_of_four_weeks_that_ended_a_week_ago(spark):
    # Invented series with gaps, and one hour far from the others.
    values = {h: (7 * h) % 23 for h in range(0, 1500) if h % 5} | {90_000: 3}
    rows = [("1", dt.datetime.fromtimestamp(3600 * h, dt.timezone.utc), v, h) for h, v in values.items()]
    series = spark.createDataFrame(rows, "sensor_id string, hour_start timestamp, value bigint, h bigint")
    for r in fc._with_lags(series).collect():
        span = [values[h] for h in range(r.h - 840, r.h - 167) if h in values]
        assert abs(r.level - (sum(span) / len(span) if span else 0)) < 1e-9


def test_one_more_observation_hardly_moves_a_pattern(spark):
    # Invented counts: a quiet slot among busy ones, with 11 to 13 weeks of history.
    start = dt.datetime(2020, 1, 6)
    expected = []
    for weeks in (11, 12, 13):
        rows = [("1", start + dt.timedelta(hours=168 * w + 24 * d), 5 if d == 0 else 1000, 168 * w + 24 * d) for w in range(weeks) for d in range(7)]
        rows.append(("1", start + dt.timedelta(hours=168 * weeks), 100_000, 168 * weeks))
        flagged = fc.anomaly_flags(spark.createDataFrame(rows, "sensor_id string, hour_start timestamp, value bigint, h bigint"))
        expected.append(next(r.expected for r in flagged.collect() if r.value == 100_000))
    assert max(expected) - min(expected) < 60
