"""File sources and sinks: input tables, landed JSON, staging and reports.

Every path is a Hadoop URI supplied by the caller (local, HDFS or object
store), so writers and readers share one root.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, modification time and length of every file under ``path``; only
    the listing is read, never the contents."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "modificationTime", "length"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path`` (any Hadoop URI)."""
    try:
        list_files(spark, path)
        return True
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def write_parquet(df: DataFrame | None, path: str) -> None:
    """Replace a Parquet dataset; a missing frame writes nothing."""
    if df is not None:
        df.write.mode("overwrite").parquet(path)


def publish_report(df: DataFrame, path: str) -> None:
    """Publish a small report as one data file, replacing the previous one.

    ``repartition(1)`` adds a final exchange so the ranking upstream keeps its
    parallelism; only the already-reduced report rows meet in one task.
    """
    df.repartition(1).write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Load a published report or staging table."""
    return spark.read.parquet(path)


def write_json_lines(df: DataFrame, path: str, partition_by: list[str] | None = None,
                     mode: str = "overwrite", keep_other_partitions: bool = True, compression: str = "none") -> None:
    """Write line-delimited JSON. With partition columns the write replaces only
    the partitions present in ``df`` (dynamic overwrite), or the whole dataset
    without ``keep_other_partitions``. Plain files can be split when read; with a
    ``compression`` such as gzip each file is read by one task."""
    writer = df.write.mode(mode).option("ignoreNullFields", "true").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static")
    writer.json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | None = None,
              layout: str = "lines", fail_fast: bool = True) -> DataFrame:
    """Read landed JSON in either layout.

    ``layout='lines'`` reads one record per line; ``layout='array'`` reads files
    that each hold one JSON array of records (one task per file, since an array
    cannot be split). The layout must be stated: reading line files as arrays
    silently keeps only each file's first record. ``fail_fast`` makes a
    truncated or malformed file fail the read instead of yielding a corrupt row.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if layout == "array":
        reader = reader.option("multiLine", "true")
    elif layout != "lines":
        raise ValueError(f"unknown JSON layout {layout!r}")
    if fail_fast:
        reader = reader.option("mode", "FAILFAST")
    return reader.json(path)
