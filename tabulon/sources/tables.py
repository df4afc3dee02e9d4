"""Scanning stored tables (one parquet dataset per table under a root folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows and columns of a stored table, read with its declared schema.

    Declaring the schema skips footer-based inference and makes a type drift in the
    files fail loudly; column pruning and filter pushdown still reach the scan.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
