"""Writing tables: every job writes into its own new folder and reads the result back.

Parquet files are immutable, so a "changed" table is a new version folder; nothing
is overwritten while it may still be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir


def create_table_as(df: DataFrame, path: str) -> DataFrame:
    """Materialise a query as a parquet table at ``path`` and return the stored rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write several tables of one run under a fresh folder; returns name -> path."""
    run = new_run_dir(spark, job)
    paths = {}
    for name, df in tables.items():
        path = f"{run}/{name}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def publish_table(df: DataFrame, name: str, key: str, buckets: int | None = None) -> DataFrame:
    """Store ``df`` as the catalogue table ``name``, in place of an earlier one, and return it.

    Rows are bucketed by ``key``, one file per bucket, so later joins and groupings by that
    key read them without a shuffle.  There are as many buckets as shuffle partitions unless
    given.  The files go to a new folder each time: who still reads the earlier version keeps
    its files.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(n, key).write.bucketBy(n, key).mode("overwrite").format("parquet")
     .option("path", f"{new_run_dir(spark, name)}/{name}").saveAsTable(name))
    return spark.table(name)


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Multi-row insert by column name: columns the new rows omit are NULL."""
    return table.unionByName(rows.select(*[c for c in rows.columns if c in table.columns]),
                             allowMissingColumns=True).select(*table.columns)
