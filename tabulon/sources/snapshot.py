"""Snapshots with a manifest of row counts and order-independent content checksums.

A row's digest is a 64-bit hash (plus a second, independent 32-bit hash) of its JSON
text with NULL written out, so NULL differs from every value.  A table's checksum
sums the digests as exact decimals: the order and partitioning of rows do not
matter, while adding, removing, repeating or altering a row changes it except with
negligible probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: NULLs are written out, and timestamps with all six digits.
TEXT_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def table_digest(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, row_count, checksum) of one table."""
    text = F.to_json(F.struct(*[F.col(c) for c in df.columns]), TEXT_OPTIONS)
    digests = df.select(F.xxhash64(text).cast("decimal(38,0)").alias("h1"),
                        F.hash(text).cast("decimal(38,0)").alias("h2"))
    agg = digests.agg(F.count(F.lit(1)).alias("row_count"),
                      F.coalesce(F.sum("h1"), F.lit(0)).alias("s1"),
                      F.coalesce(F.sum("h2"), F.lit(0)).alias("s2"))
    return agg.select(F.lit(table_name).alias("table_name"), "row_count",
                      F.concat_ws(":", F.col("s1").cast("string"), F.col("s2").cast("string")).alias("checksum"))


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write every table under ``folder``, then the manifest last; returns the manifest."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    manifest = None
    for name, df in tables.items():
        d = table_digest(df, name)
        manifest = d if manifest is None else manifest.unionByName(d)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")


def verify_snapshot(spark: SparkSession, folder: str, names) -> DataFrame:
    """Re-read each stored table, recompute its digest and compare with the manifest."""
    manifest = spark.read.parquet(f"{folder}/_manifest")
    observed = None
    for name in names:
        d = table_digest(spark.read.parquet(f"{folder}/{name}"), name)
        observed = d if observed is None else observed.unionByName(d)
    observed = observed.select("table_name", F.col("row_count").alias("seen_rows"),
                               F.col("checksum").alias("seen_checksum"))
    joined = manifest.join(observed, "table_name", "left")
    matches = ((F.col("row_count") == F.col("seen_rows"))
               & (F.col("checksum") == F.col("seen_checksum")))
    return joined.select("table_name", "row_count", "checksum",
                         F.coalesce(matches, F.lit(False)).alias("matches"))
