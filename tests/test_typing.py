"""Lenient typing rules, checked on hand-written values (including odd ones),
with ANSI mode on and off."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from footfall.functions.calendar import (month_name, reporting_period_month, reporting_period_year,
                                         utc_date, utc_hour_start, weekday_name)
from footfall.functions.parsing import parse_coordinate, parse_count, parse_timestamp, widen_coordinate

COUNT_CASES = [
    ("12", 12), (" 7 ", 7), ("\t8\n", 8), ("+5", 5), ("-3", -3), ("2147483647", 2147483647),
    ("12.7", 12), ("12.", 12), ("-0.9", 0), (".5", 0), (".", 0), ("-2147483648", -2147483648),
    ("1e3", None), ("1,234", None), ("12.x", None), ("abc", None), ("", None), ("2147483648", None),
    ("n/a", None), ("+", None), ("-", None), ("1 2", None), (None, None),
]

TIMESTAMP_CASES = [
    ("2021-05-03T08:00:00.000", dt.datetime(2021, 5, 3, 8)),
    ("2021-05-03", dt.datetime(2021, 5, 3)),
    ("2021-05-03T08:00:00+10:00", dt.datetime(2021, 5, 2, 22)),
    ("2016-06-18T07:00:00+13:00", dt.datetime(2016, 6, 17, 18)),
    ("2021-05-03 08:30", dt.datetime(2021, 5, 3, 8, 30)),
    ("2021-05-03T08:00Z", dt.datetime(2021, 5, 3, 8)),
    ("2021-05-03T08:00:00-03:30", dt.datetime(2021, 5, 3, 11, 30)),
    (" 2021-05-03T08:00:00.5 ", dt.datetime(2021, 5, 3, 8, 0, 0, 500000)),
    ("2020-02-29", dt.datetime(2020, 2, 29)),
    ("", None), ("2021-02-30T00:00:00.000", None), ("05/03/2021 08:00:00 AM", None),
    ("2021-13-01", None), ("2021-05-03T24:00:00", None), ("not a time", None), ("2021-5-3", None),
    (None, None),
]

COORDINATE_CASES = [
    ("-37.81349441", -37.81349563598633), ("144.96515323", 144.96514892578125), (" -37.5 ", -37.5),
    ("n/a", None), ("", None), ("1e3", None), ("abc", None), ("12.", 12.0), (".5", 0.5),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_count(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in COUNT_CASES], "s string")
        got = [r[0] for r in df.select(parse_count("s")).collect()]
        assert got == [want for _, want in COUNT_CASES]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_parse_timestamp_is_independent_of_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMESTAMP_CASES], "s string")
        got = [r[0] for r in df.select(F.unix_micros(parse_timestamp("s"))).collect()]
        want = [None if w is None else int(w.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
                for _, w in TIMESTAMP_CASES]
        assert got == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_and_widen_coordinates(spark):
    df = spark.createDataFrame([(t,) for t, _ in COORDINATE_CASES], "s string")
    got = [r[0] for r in df.select(widen_coordinate(parse_coordinate("s"))).collect()]
    assert got == [want for _, want in COORDINATE_CASES]
    assert df.select(parse_coordinate("s")).schema[0].dataType.simpleString() == "float"


def test_month_name(spark):
    df = spark.createDataFrame([(2,), (12,), (0,), (13,), (None,)], "m int")
    assert [r[0] for r in df.select(month_name("m")).collect()] == ["February", "December", None, None, None]


def test_reporting_period(spark):
    rows = [(dt.date(2021, 1, 25),), (dt.date(2021, 2, 25),), (dt.date(2021, 3, 31),), (dt.date(2021, 6, 24),)]
    df = spark.createDataFrame(rows, "d date")
    got = [(r[0], r[1]) for r in df.select(reporting_period_year("d"), reporting_period_month("d")).collect()]
    assert got == [(2020, "December"), (2021, "January"), (2021, "February"), (2021, None)]


def test_utc_calendar_parts(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        df = spark.createDataFrame([("2021-05-02T23:30:00Z",)], "s string").select(parse_timestamp("s").alias("t"))
        row = df.select(utc_date("t").alias("d"), weekday_name(utc_date("t")).alias("w"),
                        F.unix_micros(utc_hour_start("t")).alias("h")).first()
        assert row.d == dt.date(2021, 5, 2) and row.w == "Sunday"
        assert row.h == int(dt.datetime(2021, 5, 2, 23, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_usual_texts_take_the_short_way(spark):
    """Date-times and counts in their usual shape cost a fraction of what the general rules cost."""
    def seconds(lead: str) -> float:
        text = F.concat(F.lit(lead), F.lit("2020-01-"), F.lpad((F.col("id") % 28 + 1).cast("string"), 2, "0"), F.lit("T10:00:00.000"))
        typed = spark.range(0, 600_000, 1, 4).select(parse_timestamp(text).alias("t")).agg(F.count("t"))
        best = []
        for _ in range(3):
            began = time.perf_counter()
            assert typed.first()[0] == 600_000
            best.append(time.perf_counter() - began)
        return min(best)
    assert 2 * seconds("") < seconds(" ")
