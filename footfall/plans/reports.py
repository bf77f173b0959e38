"""Report jobs over an input folder of raw tables.

Each job takes a session and the folder holding ``footfall_readings`` and
``sensor_catalogue`` (as ``<name>.parquet``) and returns a DataFrame. Jobs
that publish write under the session's work root and return what they wrote,
read back. Beside each job is its reference SQL for DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.parsing import widen_coordinate
from footfall.operators.cleaning import stage
from footfall.operators.current import current_readings
from footfall.operators.ranking import (SITE_COLUMNS, distinct_periods as period_labels, period_slice,
                                        period_totals, rank_all,
                                        report_changes as changes, report_slices,
                                        top_locations, top_locations_sql)
from footfall.plans import sql_fragments as sql
from footfall.plans.etl import read_reports, run_etl, write_staging
from footfall.session import job_folder, work_root
from footfall.sources.files import publish_report, read_parquet, read_table


def load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "footfall_readings"),
            read_table(spark, data_dir, "sensor_catalogue"))


def staging_of(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, sensors = load_inputs(spark, data_dir)
    return stage(readings, sensors)


def _published(spark: SparkSession, report: DataFrame, job: str, data_dir: str) -> DataFrame:
    path = job_folder(spark, job, data_dir)
    publish_report(report, path)
    return read_parquet(spark, path)


# --- staging ---------------------------------------------------------------

def stage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type both feeds, left-join them on sensor_id and write staging as
    Parquet, recording each input's non-null sensor_id count."""
    readings, sensors = load_inputs(spark, data_dir)
    root = job_folder(spark, "stage_readings", data_dir)
    write_staging(spark, readings, sensors, f"{root}/staging", f"{root}/staging_audit")
    return read_parquet(spark, f"{root}/staging")


STAGE_READINGS_SQL = f"{sql.WITH_STAGING}\nSELECT * FROM staging"


def enrich_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings left-joined to the typed catalogue, without writing."""
    return staging_of(spark, data_dir)


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day top-ten report computed with Spark SQL over a staging view."""
    return top_locations_sql(staging_of(spark, data_dir), "day")


def observation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a non-null sensor_id in each raw input."""
    readings, sensors = load_inputs(spark, data_dir)
    return (readings.agg(F.lit("footfall_readings").alias("source"),
                         F.count("sensor_id").alias("observations"))
            .unionByName(sensors.agg(F.lit("sensor_catalogue").alias("source"),
                                     F.count("sensor_id").alias("observations"))))


OBSERVATION_COUNT_SQL = """
SELECT 'footfall_readings' AS source, count(sensor_id) AS observations FROM footfall_readings
UNION ALL
SELECT 'sensor_catalogue', count(sensor_id) FROM sensor_catalogue"""


# --- totals and ranking ------------------------------------------------------

def totals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total pedestrians per day label and site, all years pooled."""
    return period_totals(staging_of(spark, data_dir), "day")


def totals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total pedestrians per month label and site, all years pooled."""
    return period_totals(staging_of(spark, data_dir), "month")


def _totals_sql(period: str) -> str:
    return f"""{sql.WITH_STAGING}
SELECT {period}, sensor_id, sensor_name, latitude, longitude,
       CAST(sum(hourly_counts) AS BIGINT) AS total_count
FROM staging GROUP BY {period}, sensor_id, sensor_name, latitude, longitude"""


TOTALS_BY_DAY_SQL = _totals_sql("day")
TOTALS_BY_MONTH_SQL = _totals_sql("month")


def rank_within_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site total of each day label numbered from busiest down."""
    return rank_all(period_totals(staging_of(spark, data_dir), "day"), "day")


RANK_WITHIN_PERIOD_SQL = f"""{sql.WITH_STAGING},
totals AS (
  SELECT day, sensor_id, sensor_name, latitude, longitude, CAST(sum(hourly_counts) AS BIGINT) AS total_count
  FROM staging GROUP BY day, sensor_id, sensor_name, latitude, longitude)
SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY total_count DESC NULLS LAST,
       sensor_id ASC NULLS LAST, sensor_name ASC NULLS LAST, latitude ASC NULLS LAST,
       longitude ASC NULLS LAST) AS INTEGER) AS rank
FROM totals"""


def top_locations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest locations per day label, published as one file."""
    report = top_locations(staging_of(spark, data_dir), "day")
    return _published(spark, report, "top_locations_by_day", data_dir)


def top_locations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest locations per month label, published as one file."""
    report = top_locations(staging_of(spark, data_dir), "month")
    return _published(spark, report, "top_locations_by_month", data_dir)


def top_locations_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest locations per (year, month) label pair, so each
    calendar month stands alone."""
    report = top_locations(staging_of(spark, data_dir), ["year", "month"])
    return _published(spark, report, "top_locations_by_year_month", data_dir)


TOP_LOCATIONS_BY_DAY_SQL = f"{sql.WITH_STAGING},\n{sql.top_sql(['day'])}\nSELECT * FROM report"
TOP_LOCATIONS_BY_MONTH_SQL = f"{sql.WITH_STAGING},\n{sql.top_sql(['month'])}\nSELECT * FROM report"
TOP_LOCATIONS_BY_YEAR_MONTH_SQL = (f"{sql.WITH_STAGING},\n{sql.top_sql(['year', 'month'])}\n"
                                   "SELECT * FROM report")


def top_locations_current_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day report over current readings: each record counted once, in
    its newest delivery."""
    readings, sensors = load_inputs(spark, data_dir)
    return top_locations(stage(current_readings(readings), sensors), "day")


TOP_LOCATIONS_CURRENT_BY_DAY_SQL = f"""WITH current_raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id
           ORDER BY batch_id DESC, landed_at DESC, hourly_counts DESC NULLS LAST,
                    date_time DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST,
                    mdate DESC NULLS LAST, day DESC NULLS LAST, time DESC NULLS LAST,
                    sensor_id DESC NULLS LAST, sensor_name DESC NULLS LAST) AS rn
    FROM footfall_readings) WHERE rn = 1),
{sql.TYPED_READINGS_CTE.replace('FROM footfall_readings', 'FROM current_raw')},
{sql.TYPED_SENSORS_CTE},
{sql.STAGING_CTE},
{sql.top_sql(['day'])}
SELECT * FROM report"""


# --- the whole transform job -------------------------------------------------

def etl_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging, then publish the day and month top-ten reports from the
    written staging; returns the rows of both reports."""
    readings, sensors = load_inputs(spark, data_dir)
    outputs = run_etl(spark, readings, sensors, job_folder(spark, "etl_reports", data_dir))
    return read_reports(spark, outputs.reports)


ETL_REPORTS_SQL = f"""{sql.WITH_STAGING},
{sql.top_sql(['day']).replace('report AS', 'day_report AS').replace('totals AS', 'day_totals AS').replace('FROM totals', 'FROM day_totals').replace('ranked AS', 'day_ranked AS').replace('FROM ranked', 'FROM day_ranked')},
{sql.top_sql(['month']).replace('report AS', 'month_report AS').replace('totals AS', 'month_totals AS').replace('FROM totals', 'FROM month_totals').replace('ranked AS', 'month_ranked AS').replace('FROM ranked', 'FROM month_ranked')}
SELECT 'day' AS period_kind, day AS period, sensor_id, location, latitude, longitude, total_count FROM day_report
UNION ALL
SELECT 'month', month, sensor_id, location, latitude, longitude, total_count FROM month_report"""


# --- report slices for charts and maps ---------------------------------------

def distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day and month labels the reports offer for selection."""
    readings, _ = load_inputs(spark, data_dir)
    return period_labels(readings)


DISTINCT_PERIODS_SQL = """
SELECT DISTINCT 'day' AS period_kind, day AS period FROM footfall_readings
UNION ALL
SELECT DISTINCT 'month', month FROM footfall_readings"""


def period_totals_slice(spark: SparkSession, data_dir: str, day: str = "Saturday") -> DataFrame:
    """Bar-chart data: location and total of each day-report row for one weekday."""
    report = top_locations(staging_of(spark, data_dir), "day")
    return period_slice(report, "day", day, ["location", "total_count"])


def period_points_slice(spark: SparkSession, data_dir: str, month: str = "May") -> DataFrame:
    """Map data: 64-bit coordinates of each month-report row for one month."""
    report = top_locations(staging_of(spark, data_dir), "month")
    points = period_slice(report, "month", month, ["latitude", "longitude"])
    return points.select(widen_coordinate("latitude").alias("latitude"),
                         widen_coordinate("longitude").alias("longitude"))


PERIOD_TOTALS_SLICE_SQL = (f"{sql.WITH_STAGING},\n{sql.top_sql(['day'])}\n"
                           "SELECT location, total_count FROM report WHERE day = 'Saturday'")
PERIOD_POINTS_SLICE_SQL = (f"{sql.WITH_STAGING},\n{sql.top_sql(['month'])}\n"
                           "SELECT CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude "
                           "FROM report WHERE month = 'May'")


def published_report_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both reports, then serve the chart and map data of every period
    from the published files alone."""
    readings, sensors = load_inputs(spark, data_dir)
    outputs = run_etl(spark, readings, sensors, job_folder(spark, "published_report_slices", data_dir))
    return report_slices(read_reports(spark, outputs.reports))


_IN_RANK_ORDER = "ORDER BY total_count DESC NULLS LAST, sensor_id NULLS LAST, location NULLS LAST, latitude NULLS LAST, longitude NULLS LAST"
PUBLISHED_REPORT_SLICES_SQL = f"""SELECT period_kind, period,
  list(struct_pack(location := location, total_count := total_count) {_IN_RANK_ORDER}) AS chart,
  list(struct_pack(latitude := CAST(latitude AS DOUBLE), longitude := CAST(longitude AS DOUBLE)) {_IN_RANK_ORDER}) AS points
FROM ({ETL_REPORTS_SQL}) GROUP BY period_kind, period"""


# --- changes between two states of the readings -------------------------------

def report_changes(spark: SparkSession, data_dir: str, before: str = "2021-01-01",
                   after: str = "2022-01-01") -> DataFrame:
    """How both top-ten reports change between the readings landed before one
    UTC date and those landed before another: ranks and totals of every site.

    The readings are read once. What both reports need of them is one total per
    day and month label, site and side of the first date.
    """
    work_root(spark)  # makes sure a checkpoint folder is set
    landed = lambda date: F.col("landed_at") < F.lit(dt.datetime.fromisoformat(date).replace(tzinfo=dt.timezone.utc))
    early = F.coalesce(landed(before), F.lit(False)).alias("early")
    totals = (staging_of(spark, data_dir).where(landed(before) | landed(after)).groupBy(early, "day", "month", *SITE_COLUMNS)
              .agg(F.sum("hourly_counts").alias("hourly_counts"), F.max(landed(after)).alias("late")).checkpoint())
    by_day, by_month = (changes(totals.where("early"), totals.where("late"), kind) for kind in ("day", "month"))
    return by_day.unionByName(by_month)


def _places_sql(kind: str, date: str) -> str:
    return f"""SELECT '{kind}' AS period_kind, {kind} AS period, sensor_id, sensor_name AS location, latitude, longitude,
  total_count, CAST(row_number() OVER (PARTITION BY {kind} ORDER BY total_count DESC NULLS LAST, sensor_id NULLS LAST,
    sensor_name NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) AS INTEGER) AS place
FROM (SELECT {kind}, sensor_id, sensor_name, latitude, longitude, CAST(sum(hourly_counts) AS BIGINT) AS total_count
      FROM staging WHERE landed_at < TIMESTAMP '{date} 00:00:00' GROUP BY ALL) QUALIFY place <= 10"""


REPORT_CHANGES_SQL = f"""{sql.WITH_STAGING},
before AS ({_places_sql('day', '2021-01-01')} UNION ALL {_places_sql('month', '2021-01-01')}),
after AS ({_places_sql('day', '2022-01-01')} UNION ALL {_places_sql('month', '2022-01-01')})
SELECT coalesce(a.period_kind, b.period_kind) AS period_kind, coalesce(a.period, b.period) AS period,
       coalesce(a.sensor_id, b.sensor_id) AS sensor_id, coalesce(a.location, b.location) AS location,
       coalesce(a.latitude, b.latitude) AS latitude, coalesce(a.longitude, b.longitude) AS longitude,
       b.place AS old_rank, a.place AS new_rank, b.total_count AS old_total, a.total_count AS new_total
FROM before b FULL JOIN after a ON a.period_kind = b.period_kind AND a.period IS NOT DISTINCT FROM b.period
  AND a.sensor_id IS NOT DISTINCT FROM b.sensor_id AND a.location IS NOT DISTINCT FROM b.location
  AND a.latitude IS NOT DISTINCT FROM b.latitude AND a.longitude IS NOT DISTINCT FROM b.longitude"""
