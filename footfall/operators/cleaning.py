"""Typing of the raw feeds and their enrichment join.

Readings are the fact table (billions of rows at network scale); the
catalogue is a small dimension. Enrichment leaves the join method to Spark,
which broadcasts a catalogue within its size threshold and otherwise shuffles,
splitting the partition of a hot sensor id (adaptive skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.parsing import parse_coordinate, parse_count, parse_timestamp

# Catalogue columns that never reach staging: the nested copy of the position,
# free-text notes and the catalogue's own short site code (reports name a site
# by the counts feed's sensor_name instead).
DROPPED_SENSOR_COLUMNS = ("location", "note", "sensor_name")


def type_counts(readings: DataFrame) -> DataFrame:
    """Type the reading time and the hourly count; every other column,
    including ones this job does not know, passes through unchanged."""
    return readings.withColumns({
        "date_time": parse_timestamp("date_time"),
        "hourly_counts": parse_count("hourly_counts"),
    })


def drop_sensor_columns(sensors: DataFrame) -> DataFrame:
    """Remove the catalogue columns staging does not carry; absent names are ignored."""
    return sensors.drop(*DROPPED_SENSOR_COLUMNS)


def type_sensors(sensors: DataFrame) -> DataFrame:
    """Type the installation date and the coordinates (32-bit floats) and drop
    the columns staging does not carry."""
    typed = sensors.withColumns({
        "installation_date": parse_timestamp("installation_date"),
        "latitude": parse_coordinate("latitude"),
        "longitude": parse_coordinate("longitude"),
    })
    return drop_sensor_columns(typed)


def enrich(readings: DataFrame, sensors: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Left-join each reading to every catalogue row with exactly the same key.

    NULL keys match nothing; unmatched readings keep NULL catalogue columns and
    nothing is deduplicated. The output keeps the reading columns in place,
    followed by the catalogue columns other than the key. A column name found
    on both sides is rejected rather than silently duplicated.
    """
    clash = (set(readings.columns) & set(sensors.columns)) - {key}
    if clash:
        raise ValueError(f"columns on both sides of the enrichment join: {sorted(clash)}")
    right_cols = [c for c in sensors.columns if c != key]
    dim = sensors.withColumnRenamed(key, "__dim_key")
    joined = readings.join(dim, readings[key] == dim["__dim_key"], "left")
    return joined.select(*[readings[c] for c in readings.columns], *[dim[c] for c in right_cols])


def stage(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Staging rows: typed readings left-joined to the typed catalogue."""
    return enrich(type_counts(readings), type_sensors(sensors))
