"""Per-period totals and top-k reports of the busiest sensor sites.

A site is (sensor_id, sensor_name, latitude, longitude): the counts feed's
name and the catalogue's position. Totals pool all years unless the caller
adds 'year' to the period columns. Ranking orders by total descending with
NULL totals last and breaks ties by the site columns ascending, NULLs last, so
the report is a deterministic choice among the equally valid ones.

Plan shape: the aggregate runs partial then final (map-side combine, so a hot
sensor adds one row per task, not its raw rows), and the rank filter becomes a
WindowGroupLimit that keeps at most k rows per period and task before the
per-period exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.parsing import widen_coordinate
from footfall.session import work_root

SITE_COLUMNS = ["sensor_id", "sensor_name", "latitude", "longitude"]
REPORT_SIZE = 10


def _periods(period: str | Sequence[str]) -> list[str]:
    return [period] if isinstance(period, str) else list(period)


def period_totals(staging: DataFrame, period: str | Sequence[str]) -> DataFrame:
    """Sum typed counts per period label(s) and site; NULLs form groups and a
    group whose counts are all NULL has a NULL total."""
    keys = _periods(period) + SITE_COLUMNS
    return staging.groupBy(*keys).agg(F.sum("hourly_counts").cast("bigint").alias("total_count"))


def _busiest_first() -> list[F.Column]:
    return [F.col("total_count").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in SITE_COLUMNS]]


def rank_order(period: str | Sequence[str]) -> Window:
    return Window.partitionBy(*_periods(period)).orderBy(*_busiest_first())


def rank_within_period(totals: DataFrame, period: str | Sequence[str]) -> DataFrame:
    """Number each period's totals from busiest down (1-based, total order)."""
    return totals.withColumn("rank", F.row_number().over(rank_order(period)))


def rank_all(totals: DataFrame, period: str | Sequence[str]) -> DataFrame:
    """``rank_within_period`` for periods of any number of sites.

    Rows are sorted by ranges over all tasks, which splits a large period. Each
    range then gets the offset of its first row. Only one row per range and
    period, at most their sum in all, takes part in the running count. Sorted rows are
    checkpointed, because a lost range must not be cut elsewhere the second time.
    """
    work_root(totals.sparkSession)  # makes sure a checkpoint folder is set
    keys = _periods(period)
    order = [F.col(c).asc_nulls_last() for c in keys] + _busiest_first()
    ranges = (totals.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("__at", F.monotonically_increasing_id()).checkpoint())  # range number, then place in it
    part = F.shiftright("__at", 33).alias("__range")
    firsts = ranges.groupBy(part, *keys).agg(F.count(F.lit(1)).alias("n"), F.min("__at").alias("first"))
    before = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select(F.col("__range").alias("__part"), *[F.col(c).alias(f"__{c}") for c in keys],
                            (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("__offset"))
    same = F.shiftright("__at", 33) == F.col("__part")
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    return ranges.join(offsets, same).select(*totals.columns, (F.col("__at") + F.col("__offset")).cast("int").alias("rank"))


def top_per_period(totals: DataFrame, period: str | Sequence[str], k: int = REPORT_SIZE) -> DataFrame:
    """Keep the first k sites of each period and project the report columns."""
    ranked = rank_within_period(totals, period)
    return report_projection(ranked.where(F.col("rank") <= k), period)


def report_projection(ranked: DataFrame, period: str | Sequence[str]) -> DataFrame:
    """Report columns: period label(s), sensor_id, location (the feed's sensor
    name), the 32-bit coordinates and the total."""
    return ranked.select(*_periods(period), "sensor_id", F.col("sensor_name").alias("location"),
                         "latitude", "longitude", "total_count")


def top_locations(staging: DataFrame, period: str | Sequence[str], k: int = REPORT_SIZE) -> DataFrame:
    """The k busiest locations of each period label."""
    return top_per_period(period_totals(staging, period), period, k)


def distinct_periods(readings: DataFrame, kinds: Sequence[str] = ("day", "month")) -> DataFrame:
    """The period labels a report offers for selection, per period kind."""
    frames = [readings.select(F.lit(kind).alias("period_kind"), F.col(kind).alias("period")).distinct()
              for kind in kinds]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def period_slice(report: DataFrame, period: str, value: str, columns: Sequence[str]) -> DataFrame:
    """The rows of a report for one chosen period label, projected for a chart."""
    return report.where(F.col(period) == F.lit(value)).select(*columns)


def report_slices(reports: DataFrame) -> DataFrame:
    """Chart and map data of every period in published reports: the location
    and total, and the 64-bit coordinates, of each of its rows in rank order."""
    order = (Window.partitionBy("period_kind", "period")
             .orderBy(F.col("total_count").desc_nulls_last(),
                      *[F.col(c).asc_nulls_last() for c in ("sensor_id", "location", "latitude", "longitude")]))
    rows = F.sort_array(F.collect_list(F.struct(
        "place", F.struct("location", "total_count").alias("bar"),
        F.struct(widen_coordinate("latitude").alias("latitude"),
                 widen_coordinate("longitude").alias("longitude")).alias("point"))))
    return (reports.withColumn("place", F.row_number().over(order))
            .groupBy("period_kind", "period").agg(rows.alias("rows"))
            .select("period_kind", "period", F.col("rows.bar").alias("chart"), F.col("rows.point").alias("points")))


def report_changes(old: DataFrame, new: DataFrame, period: str, k: int = REPORT_SIZE) -> DataFrame:
    """Rank and total of every site in the top-k report of either staging,
    before (``old``) and after (``new``); NULL where a report lacks the site."""
    def places(staging: DataFrame, side: str) -> DataFrame:
        ranked = rank_within_period(period_totals(staging, period), period).where(F.col("rank") <= k)
        return ranked.select(F.lit(period).alias("period_kind"), F.col(period).alias("period"), "sensor_id",
                             F.col("sensor_name").alias("location"), "latitude", "longitude",
                             F.col("rank").alias(f"{side}_rank"), F.col("total_count").alias(f"{side}_total"))
    both = places(old, "old").unionByName(places(new, "new"), allowMissingColumns=True)
    return both.groupBy("period_kind", "period", "sensor_id", "location", "latitude", "longitude").agg(
        *[F.max(c).alias(c) for c in ("old_rank", "new_rank", "old_total", "new_total")])


# The same report as a Spark SQL statement over a registered staging view,
# for users who query staging with SQL. Catalyst plans it exactly like the
# DataFrame version (partial/final aggregate, then a WindowGroupLimit).
TOP_LOCATIONS_STATEMENT = """
WITH site_totals AS (
  SELECT {period}, sensor_id, sensor_name, latitude, longitude,
         CAST(sum(hourly_counts) AS BIGINT) AS total_count
  FROM {view}
  GROUP BY {period}, sensor_id, sensor_name, latitude, longitude),
ordered AS (
  SELECT *, row_number() OVER (
           PARTITION BY {period}
           ORDER BY total_count DESC NULLS LAST, sensor_id ASC NULLS LAST, sensor_name ASC NULLS LAST,
                    latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS place
  FROM site_totals)
SELECT {period}, sensor_id, sensor_name AS location, latitude, longitude, total_count
FROM ordered
WHERE place <= {k}"""


def top_locations_sql(staging: DataFrame, period: str, k: int = REPORT_SIZE,
                      view: str = "staging") -> DataFrame:
    """Register staging as a temporary view and rank it with Spark SQL."""
    for name in (period, view):
        if not name.isidentifier():
            raise ValueError(f"not a plain column or view name: {name!r}")
    staging.createOrReplaceTempView(view)
    return staging.sparkSession.sql(TOP_LOCATIONS_STATEMENT.format(period=period, view=view, k=int(k)))
