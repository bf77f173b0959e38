"""Footfall: a PySpark analytics engine for hourly pedestrian-count sensors.

The package lands raw JSON feeds, types and enriches readings with a sensor
catalogue, stages them as Parquet and publishes ranked reports, data-quality
checks, time-series analytics and streaming variants of the same jobs.

Every public function takes and returns Spark DataFrames (or writes them); the
caller owns the SparkSession and importing the package has no side effects.
"""

__version__ = "0.1.0"
