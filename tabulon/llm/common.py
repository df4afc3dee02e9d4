"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.storage import create_table_as

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks.  Spark is asked to drop the job's shuffle files at
    its end, since nothing reads them again.
    """
    spark = df.sparkSession
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        path = new_run_dir(spark, job)
        table = create_table_as(df, path)
        table._written_to = path
        return table
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once nothing reads them any more.

    Any other DataFrame is left alone.
    """
    path = table.__dict__.pop("_written_to", None)
    if path is not None:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: str | None) -> list[bytes]:
    """Words in UTF-8 with A-Z lower-cased; other letters keep their case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def running_total(values: Column, block: int = 256) -> Column:
    """Array of running sums of a numeric array, in about n * block / 2 additions.

    Sums are taken inside blocks and shifted by the total of the blocks before,
    because SQL lambdas cannot carry an accumulator into an output array cheaply.
    """

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("bigint"), lambda a, x: a + x)

    size = F.size(values)
    starts = F.when(size > 0, F.sequence(F.lit(1), size, F.lit(block))).otherwise(F.array().cast("array<int>"))
    sums = F.transform(starts, lambda s: total(F.slice(values, s, F.lit(block))))
    return F.flatten(F.transform(starts, lambda s, b: F.transform(
        F.slice(values, s, F.lit(block)),
        lambda _, i: total(F.slice(sums, F.lit(1), b)) + total(F.slice(values, s, i + 1)))))
