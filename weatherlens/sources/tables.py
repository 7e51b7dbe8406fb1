"""Reading the service's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ["poll_configs", "locations", "raw_responses", "landing_lines", "observations"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (columns are pruned and filters pushed by Catalyst)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
