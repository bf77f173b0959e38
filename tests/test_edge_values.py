"""Hand-written cases for page bodies, times, labels and short histories."""

import datetime as dt

from pyspark.sql import functions as F

from footfall.functions.parsing import parse_timestamp
from footfall.operators import forecast as fc


def test_long_fractions_of_a_second(spark):
    df = spark.createDataFrame([("2020-01-02T03:04:05.12345678901",)], "t string")
    assert df.select(F.date_format(parse_timestamp("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0] == "2020-01-02 03:04:05.123456"


def test_short_histories_are_judged(spark):
    # Invented series: a sensor with three days of steady counts and one spike.
    start = dt.datetime(2020, 1, 6)
    rows = [("1", start + dt.timedelta(hours=h), 9000 if h == 40 else 100) for h in range(72)]
    series = spark.createDataFrame(rows, "sensor_id string, hour_start timestamp, value bigint").withColumn(
        "h", (F.unix_micros("hour_start") / 3_600_000_000).cast("bigint"))
    assert [(r.hour_start, r.kind) for r in fc.anomaly_flags(series).collect()] == [(rows[40][1], "spike")]
