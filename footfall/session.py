"""Session helpers: a tuned local session for tools and tests, and the shared
work folder that jobs write their outputs under."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every footfall job benefits from. AQE coalesces small shuffles and
# splits skewed join partitions; the session zone is pinned to UTC so that
# timestamps print the way the jobs compute them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.python.filterPushdown.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "footfall", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the recommended settings."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write staging, reports and landed data under.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh folder of its own, which is then also registered
    as the context's checkpoint folder so lineage cuts land beside the outputs.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for footfall outputs")
    root = tempfile.mkdtemp(prefix="footfall-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """A folder for one job's outputs under the work root.

    Outputs of the same job over the same input folder share a location, so a
    rerun replaces them exactly as a scheduled production rerun would.
    """
    if data_dir is not None and "://" not in data_dir:
        data_dir = os.path.abspath(data_dir)
    key = "default" if data_dir is None else uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex[:12]
    return f"{work_root(spark)}/{job}/{key}"
