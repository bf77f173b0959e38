"""Analytics and data-quality jobs over an input folder of raw tables.

Each job takes a session and the folder holding the raw tables and returns a
DataFrame. Beside each job is its reference SQL for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import analytics as A
from footfall.operators import quality as Q
from footfall.plans import sql_fragments as sql
from footfall.plans.reports import load_inputs, staging_of
from footfall.session import job_folder
from footfall.sources.files import read_table

_TYPED = f"WITH {sql.TYPED_READINGS_CTE}"


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "footfall_readings")


def _sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_catalogue")


# --- profiles and totals -----------------------------------------------------

def hourly_profile_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean count of each sensor for each UTC hour of the day."""
    return A.hourly_profile(_readings(spark, data_dir))


HOURLY_PROFILE_BY_SENSOR_SQL = f"""{_TYPED}
SELECT sensor_id, CAST(hour(date_time) AS INTEGER) AS hour, avg(hourly_counts) AS mean_count,
       count(hourly_counts) AS readings
FROM typed_readings
WHERE date_time IS NOT NULL AND sensor_id IS NOT NULL AND hourly_counts IS NOT NULL
GROUP BY 1, 2"""


def daily_totals_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per sensor as a time series."""
    return A.daily_totals(_readings(spark, data_dir))


DAILY_TOTALS_PER_SENSOR_SQL = f"""{_TYPED}
SELECT sensor_id, CAST(date_time AS DATE) AS date, CAST(sum(hourly_counts) AS BIGINT) AS total_count,
       count(*) AS readings
FROM typed_readings WHERE date_time IS NOT NULL GROUP BY 1, 2"""


def monthly_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network totals per year and month label with reporting sensors."""
    return A.monthly_totals_by_year(_readings(spark, data_dir))


MONTHLY_TOTALS_BY_YEAR_SQL = f"""{_TYPED}
SELECT year, month, CAST(sum(hourly_counts) AS BIGINT) AS total_count,
       count(DISTINCT sensor_id) AS sensors, count(*) AS readings
FROM typed_readings GROUP BY 1, 2"""


def citywide_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network total for every hour with the sensors reporting in it."""
    return A.citywide_hourly_totals(_readings(spark, data_dir))


CITYWIDE_HOURLY_TOTALS_SQL = f"""{_TYPED}
SELECT date_trunc('hour', date_time) AS hour_start, CAST(sum(hourly_counts) AS BIGINT) AS total_count,
       count(DISTINCT sensor_id) AS sensors, count(*) AS readings
FROM typed_readings WHERE date_time IS NOT NULL GROUP BY 1"""


def weekday_weekend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend mean over weekday mean of each sensor's counts."""
    return A.weekday_weekend_ratio(_readings(spark, data_dir))


WEEKDAY_WEEKEND_RATIO_SQL = f"""{_TYPED},
m AS (
  SELECT sensor_id,
         avg(hourly_counts) FILTER (WHERE dayofweek(date_time) NOT IN (0, 6)) AS weekday_mean,
         avg(hourly_counts) FILTER (WHERE dayofweek(date_time) IN (0, 6)) AS weekend_mean
  FROM typed_readings
  WHERE date_time IS NOT NULL AND sensor_id IS NOT NULL AND hourly_counts IS NOT NULL
  GROUP BY 1)
SELECT sensor_id, weekday_mean, weekend_mean,
       CASE WHEN weekday_mean <> 0 THEN weekend_mean / weekday_mean END AS ratio
FROM m"""


def rolling_7day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling totals per sensor for trend charts."""
    return A.rolling_7day_totals(_readings(spark, data_dir))


ROLLING_7DAY_TOTALS_SQL = f"""{_TYPED},
d AS (
  SELECT sensor_id, CAST(date_time AS DATE) AS date,
         CAST(coalesce(sum(hourly_counts), 0) AS BIGINT) AS daily_total
  FROM typed_readings WHERE date_time IS NOT NULL AND sensor_id IS NOT NULL GROUP BY 1, 2)
SELECT a.sensor_id, a.date, a.daily_total, CAST(sum(b.daily_total) AS BIGINT) AS rolling_total
FROM d a JOIN d b ON a.sensor_id = b.sensor_id AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY 1, 2, 3"""


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per sensor and the change from the previous month."""
    return A.month_over_month_change(_readings(spark, data_dir))


MONTH_OVER_MONTH_CHANGE_SQL = f"""{_TYPED},
m AS (
  SELECT sensor_id, CAST(date_trunc('month', date_time) AS DATE) AS month_start,
         CAST(coalesce(sum(hourly_counts), 0) AS BIGINT) AS total
  FROM typed_readings WHERE date_time IS NOT NULL AND sensor_id IS NOT NULL GROUP BY 1, 2)
SELECT a.sensor_id, a.month_start, a.total, b.total AS previous_total,
       CASE WHEN b.total <> 0 THEN (a.total - b.total) / b.total END AS change
FROM m a LEFT JOIN m b
  ON a.sensor_id = b.sensor_id AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)"""


def sensor_share_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's share of the network total per year and month label."""
    return A.sensor_share_of_month(_readings(spark, data_dir))


SENSOR_SHARE_OF_MONTH_SQL = f"""{_TYPED},
t AS (
  SELECT year, month, sensor_id, CAST(coalesce(sum(hourly_counts), 0) AS BIGINT) AS sensor_total
  FROM typed_readings WHERE sensor_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN sum(sensor_total) OVER (PARTITION BY year, month) <> 0
          THEN sensor_total / sum(sensor_total) OVER (PARTITION BY year, month) END AS share
FROM t"""


def peak_hour_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC hour of day in which each sensor counts the most."""
    return A.peak_hour_per_sensor(_readings(spark, data_dir))


PEAK_HOUR_PER_SENSOR_SQL = f"""{_TYPED},
h AS (
  SELECT sensor_id, CAST(hour(date_time) AS INTEGER) AS hour, CAST(sum(hourly_counts) AS BIGINT) AS total
  FROM typed_readings
  WHERE date_time IS NOT NULL AND sensor_id IS NOT NULL AND hourly_counts IS NOT NULL GROUP BY 1, 2)
SELECT sensor_id, hour AS peak_hour, total AS peak_total FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY total DESC, hour) AS rn FROM h)
WHERE rn = 1"""


def grid_cell_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals on a 0.01-degree grid from readings at their catalogue positions."""
    from footfall.operators.spatial import grid_cell_totals as cells
    return cells(staging_of(spark, data_dir))


GRID_CELL_TOTALS_SQL = f"""{sql.WITH_STAGING}
SELECT CAST(floor(CAST(latitude AS DOUBLE) * 100) AS INTEGER) AS cell_lat,
       CAST(floor(CAST(longitude AS DOUBLE) * 100) AS INTEGER) AS cell_lon,
       CAST(sum(hourly_counts) AS BIGINT) AS total_count, count(DISTINCT sensor_id) AS sensors
FROM staging WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2"""


def approx_distinct_sensors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of the distinct sensors reporting each day."""
    return A.approx_distinct_sensors_per_day(_readings(spark, data_dir))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each sensor's counts."""
    return A.approx_count_quantiles(_readings(spark, data_dir))


# --- runs and gaps -----------------------------------------------------------

def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of missing hours between a sensor's readings."""
    return A.coverage_gaps(_readings(spark, data_dir))


COVERAGE_GAPS_SQL = f"""{_TYPED},
h AS (SELECT DISTINCT sensor_id, date_trunc('hour', date_time) AS hour_start FROM typed_readings
      WHERE date_time IS NOT NULL AND sensor_id IS NOT NULL),
n AS (SELECT *, lead(hour_start) OVER (PARTITION BY sensor_id ORDER BY hour_start) AS next_hour FROM h)
SELECT sensor_id, hour_start + INTERVAL 1 HOUR AS gap_start, next_hour - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', hour_start, next_hour) - 1 AS BIGINT) AS missing_hours
FROM n WHERE date_diff('hour', hour_start, next_hour) > 1"""


_HOURLY_VALUES = f"""{_TYPED},
v AS (SELECT sensor_id, date_trunc('hour', date_time) AS hour_start, CAST(sum(hourly_counts) AS BIGINT) AS value
      FROM typed_readings
      WHERE date_time IS NOT NULL AND sensor_id IS NOT NULL AND hourly_counts IS NOT NULL GROUP BY 1, 2)"""


def zero_count_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of six or more consecutive hours in which a sensor counted nobody."""
    return A.zero_count_streaks(_readings(spark, data_dir))


ZERO_COUNT_STREAKS_SQL = f"""{_HOURLY_VALUES},
z AS (SELECT *, epoch(hour_start) / 3600 - row_number() OVER (PARTITION BY sensor_id ORDER BY hour_start) AS run
      FROM v WHERE value = 0)
SELECT sensor_id, min(hour_start) AS start_hour, max(hour_start) AS end_hour, count(*) AS hours
FROM z GROUP BY sensor_id, run HAVING count(*) >= 6"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of four or more consecutive hours repeating one non-zero value."""
    return A.stuck_sensor_runs(_readings(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""{_HOURLY_VALUES},
s AS (SELECT *, epoch(hour_start) / 3600
                - row_number() OVER (PARTITION BY sensor_id, value ORDER BY hour_start) AS run
      FROM v WHERE value <> 0)
SELECT sensor_id, min(hour_start) AS start_hour, max(hour_start) AS end_hour, count(*) AS hours, value
FROM s GROUP BY sensor_id, value, run HAVING count(*) >= 4"""


def outage_adjusted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per sensor with outages filled in from its usual pattern."""
    path = f"{job_folder(spark, 'outage_adjusted_totals', data_dir)}/hourly_values"
    A.hourly_values(_readings(spark, data_dir)).write.mode("overwrite").parquet(path)
    return A.fill_outages(spark.read.parquet(path))


OUTAGE_ADJUSTED_TOTALS_SQL = f"""{_HOURLY_VALUES},
span AS (SELECT sensor_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
         FROM v GROUP BY sensor_id),
filled AS (
  SELECT s.sensor_id, s.hour_start, v.value, coalesce(
    (SELECT avg(u.value) FROM v u WHERE u.sensor_id = s.sensor_id AND hour(u.hour_start) = hour(s.hour_start)
                                    AND dayofweek(u.hour_start) = dayofweek(s.hour_start)),
    (SELECT avg(u.value) FROM v u WHERE u.sensor_id = s.sensor_id AND hour(u.hour_start) = hour(s.hour_start)),
    (SELECT avg(u.value) FROM v u WHERE u.sensor_id = s.sensor_id)) AS estimate
  FROM span s LEFT JOIN v ON v.sensor_id = s.sensor_id AND v.hour_start = s.hour_start)
SELECT sensor_id, CAST(date_trunc('month', hour_start) AS DATE) AS month_start, count(value) AS observed_hours,
       count(*) - count(value) AS missing_hours, CAST(coalesce(sum(value), 0) AS BIGINT) AS observed_total,
       CAST(sum(coalesce(value, estimate)) AS DOUBLE) AS adjusted_total
FROM filled GROUP BY 1, 2"""


# --- data quality ------------------------------------------------------------

def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine readings with a missing sensor, an untypeable time or an
    unusable count, with the texts as delivered and the reasons; all other
    readings are typed for staging."""
    _, quarantined = Q.write_checked(_readings(spark, data_dir), f"{job_folder(spark, 'validate_readings', data_dir)}/checked")
    return quarantined.select("reading_id", "batch_id", "reasons")


VALIDATE_READINGS_SQL = f"""{_TYPED},
c AS (
  SELECT reading_id, batch_id,
         list_filter([CASE WHEN hourly_counts IS NULL OR hourly_counts < 0 THEN 'bad_count' END,
                      CASE WHEN date_time IS NULL THEN 'bad_time' END,
                      CASE WHEN sensor_id IS NULL THEN 'missing_sensor' END], lambda x: x IS NOT NULL) AS reasons
  FROM typed_readings)
SELECT * FROM c WHERE len(reasons) > 0"""


def clean_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An analysis-ready table: one count per sensor and hour from valid, current
    readings, with the site's name and position. Failing readings go to a
    quarantine table with their reasons."""
    root = job_folder(spark, "clean_hourly_counts", data_dir)
    checked = Q.checked_readings(_readings(spark, data_dir))
    checked.where("delivered IS NOT NULL").withColumns({c: F.col(f"delivered.{c}") for c in ("date_time", "hourly_counts")}).drop(
        "delivered").write.mode("overwrite").parquet(f"{root}/quarantine")
    Q.hours_of_names(checked).write.mode("overwrite").parquet(f"{root}/hours_of_names")
    hours = spark.read.parquet(f"{root}/hours_of_names")
    Q.hourly_counts_of_sites(hours, _sensors(spark, data_dir)).write.mode("overwrite").parquet(f"{root}/hourly_counts")
    return spark.read.parquet(f"{root}/hourly_counts")


CLEAN_HOURLY_COUNTS_SQL = f"""{_TYPED},
valid AS (
  SELECT * REPLACE ({sql.strip_sql('sensor_id')} AS sensor_id) FROM typed_readings
  WHERE sensor_id IS NOT NULL AND date_time IS NOT NULL AND hourly_counts >= 0),
newest AS (
  SELECT *, date_trunc('hour', date_time) AS hour_start FROM valid
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY batch_id DESC, landed_at DESC, hourly_counts DESC,
                             date_time DESC, sensor_id DESC, sensor_name DESC NULLS LAST) = 1),
names AS (
  SELECT sensor_id, sensor_name AS location FROM newest WHERE sensor_name IS NOT NULL GROUP BY sensor_id, sensor_name
  QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY count(*) DESC, sensor_name) = 1),
places AS (
  SELECT sensor_id, min(latitude) AS latitude, min(longitude) AS longitude
  FROM (SELECT {sql.strip_sql('sensor_id')} AS sensor_id, {sql.coordinate_sql('latitude')} AS latitude,
               {sql.coordinate_sql('longitude')} AS longitude FROM sensor_catalogue)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY sensor_id
  HAVING min(latitude) = max(latitude) AND min(longitude) = max(longitude))
SELECT sensor_id, hour_start, location, latitude, longitude, CAST(sum(hourly_counts) AS BIGINT) AS hourly_count
FROM newest LEFT JOIN names USING (sensor_id) LEFT JOIN places USING (sensor_id)
GROUP BY sensor_id, hour_start, location, latitude, longitude"""


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each sensor's usual level changed most and lastingly."""
    return A.level_shifts(_readings(spark, data_dir))


LEVEL_SHIFTS_SQL = f"""{_TYPED},
days AS (
  SELECT sensor_id, CAST(date_time AS DATE) AS d, sum(hourly_counts) AS s,
         count(DISTINCT date_trunc('hour', date_time)) AS n
  FROM typed_readings WHERE sensor_id IS NOT NULL AND date_time IS NOT NULL AND hourly_counts IS NOT NULL GROUP BY ALL),
parts AS (
  SELECT sensor_id, a.d, sum(s) FILTER (b.d < a.d) / sum(n) FILTER (b.d < a.d) AS before_mean,
         sum(s) FILTER (b.d >= a.d) / sum(n) FILTER (b.d >= a.d) AS after_mean,
         sum(n) FILTER (b.d < a.d) AS n1, sum(n) FILTER (b.d >= a.d) AS n2
  FROM (SELECT sensor_id, d FROM days) a JOIN days b USING (sensor_id) GROUP BY sensor_id, a.d
  HAVING count(*) FILTER (b.d < a.d) >= 28 AND count(*) FILTER (b.d > a.d) >= 27)
SELECT sensor_id, d AS shift_date, before_mean, after_mean,
       CASE WHEN before_mean <> 0 THEN (after_mean - before_mean) / before_mean END AS change
FROM parts QUALIFY row_number() OVER (PARTITION BY sensor_id
  ORDER BY (after_mean - before_mean) * (after_mean - before_mean) * n1 * n2 DESC, d) = 1"""


def day_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose weekday label disagrees with their reading time."""
    return Q.day_label_mismatch(_readings(spark, data_dir))


DAY_LABEL_MISMATCH_SQL = f"""WITH t AS (
  SELECT reading_id, batch_id, date_time, day, {sql.timestamp_sql('date_time')} AS ts FROM footfall_readings)
SELECT reading_id, batch_id, date_time, day, dayname(ts) AS expected_day
FROM t WHERE ts IS NOT NULL AND (day IS NULL OR day <> dayname(ts))"""


def readings_before_installation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors reporting before their catalogued installation date."""
    readings, sensors = load_inputs(spark, data_dir)
    return Q.readings_before_installation(readings, sensors)


READINGS_BEFORE_INSTALLATION_SQL = f"""{_TYPED},
i AS (SELECT DISTINCT sensor_id, {sql.timestamp_sql('installation_date')} AS installation_date
      FROM sensor_catalogue)
SELECT i.sensor_id, i.installation_date, count(*) AS early_readings, min(r.date_time) AS first_reading
FROM i JOIN typed_readings r ON r.sensor_id = i.sensor_id AND r.date_time < i.installation_date
WHERE i.installation_date IS NOT NULL
GROUP BY 1, 2"""


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting sensors without a catalogue record, with their volume."""
    readings, sensors = load_inputs(spark, data_dir)
    return Q.orphan_readings(readings, sensors)


ORPHAN_READINGS_SQL = f"""{_TYPED}
SELECT sensor_id, count(*) AS readings, CAST(sum(hourly_counts) AS BIGINT) AS total_count
FROM typed_readings
WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensor_catalogue)
GROUP BY 1"""


def silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued sensors that never appear in the readings."""
    readings, sensors = load_inputs(spark, data_dir)
    return Q.silent_sensors(readings, sensors)


SILENT_SENSORS_SQL = """
SELECT sensor_id, count(*) AS catalogue_rows,
       CASE WHEN count(status) = count(*) AND min(status) = max(status) THEN min(status) END AS status
FROM sensor_catalogue
WHERE sensor_id NOT IN (SELECT sensor_id FROM footfall_readings WHERE sensor_id IS NOT NULL)
GROUP BY 1"""


def sensor_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors reported under more than one name, with when each was used."""
    return Q.sensor_name_changes(_readings(spark, data_dir))


SENSOR_NAME_CHANGES_SQL = f"""{_TYPED},
n AS (SELECT sensor_id, sensor_name, count(*) AS readings, min(date_time) AS first_seen,
             max(date_time) AS last_seen
      FROM typed_readings WHERE sensor_id IS NOT NULL AND sensor_name IS NOT NULL GROUP BY 1, 2)
SELECT * FROM n WHERE sensor_id IN (SELECT sensor_id FROM n GROUP BY 1 HAVING count(*) >= 2)"""


def sensor_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose catalogue rows place them at more than one position."""
    return Q.sensor_relocations(_sensors(spark, data_dir))


SENSOR_RELOCATIONS_SQL = f"""WITH p AS (
  SELECT sensor_id, {sql.coordinate_sql('latitude')} AS latitude, {sql.coordinate_sql('longitude')} AS longitude,
         note FROM sensor_catalogue),
g AS (SELECT sensor_id, latitude, longitude, count(*) AS catalogue_rows, max(note) AS note
      FROM p WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM g WHERE sensor_id IN (SELECT sensor_id FROM g GROUP BY 1 HAVING count(*) >= 2)"""


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once and whether the copies disagree."""
    return Q.duplicate_deliveries(_readings(spark, data_dir))


DUPLICATE_DELIVERIES_SQL = """
SELECT reading_id, count(*) AS deliveries,
       count(DISTINCT coalesce('v' || hourly_counts, 'null')) AS versions,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(DISTINCT (reading_id, date_time, year, month, mdate, day, time, sensor_id, sensor_name,
                       hourly_counts, batch_id, landed_at)) = 1 AS identical
FROM footfall_readings GROUP BY 1 HAVING count(*) > 1"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing batch, readings landed more than 62 days late."""
    return Q.late_arrivals(_readings(spark, data_dir))


LATE_ARRIVALS_SQL = f"""{_TYPED},
l AS (SELECT batch_id, epoch_us(landed_at) - epoch_us(date_time) AS lag_us
      FROM typed_readings WHERE date_time IS NOT NULL)
SELECT batch_id, count(*) FILTER (WHERE lag_us > 1488 * 3600000000) AS late_rows, count(*) AS rows,
       CAST(floor(max(lag_us) / 3600000000) AS BIGINT) AS max_lag_hours
FROM l GROUP BY 1 HAVING count(*) FILTER (WHERE lag_us > 1488 * 3600000000) > 0"""


def validate_sensor_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue problems per sensor id."""
    return Q.validate_sensor_catalogue(_sensors(spark, data_dir))


VALIDATE_SENSOR_CATALOGUE_SQL = f"""WITH c AS (
  SELECT sensor_id, count(*) AS copies,
         max(latitude IS NULL OR longitude IS NULL
             OR NOT regexp_matches({sql.strip_sql('latitude')}, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$')
             OR NOT regexp_matches({sql.strip_sql('longitude')}, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$')) AS bad_c,
         max({sql.timestamp_sql('installation_date')} IS NULL) AS bad_i,
         latitude, longitude
  FROM sensor_catalogue
  GROUP BY sensor_id, sensor_description, sensor_name, installation_date, status, note, direction_1,
           direction_2, latitude, longitude, location),
f AS (
  SELECT sensor_id, CAST(sum(copies) AS BIGINT) AS rows, max(copies) > 1 AS repeated_row,
         count(DISTINCT (latitude, longitude)) > 1 AS conflicting_position,
         bool_or(bad_c) AS bad_coordinate, bool_or(bad_i) AS missing_installation_date,
         {sql.strip_sql('sensor_id')} <> sensor_id AS padded_id
  FROM c GROUP BY sensor_id)
SELECT sensor_id, 'repeated_row' AS issue, rows FROM f WHERE repeated_row
UNION ALL SELECT sensor_id, 'conflicting_position', rows FROM f WHERE conflicting_position
UNION ALL SELECT sensor_id, 'bad_coordinate', rows FROM f WHERE bad_coordinate
UNION ALL SELECT sensor_id, 'missing_installation_date', rows FROM f WHERE missing_installation_date
UNION ALL SELECT sensor_id, 'padded_id', rows FROM f WHERE padded_id"""
