"""Reading the service's Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stratus.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the six weather tables from ``folder`` with its declared schema.

    Column pruning and filters reach the Parquet scan, so callers select only
    what they need.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
