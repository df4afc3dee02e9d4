"""Change-batch operators: key assignment, conditional updates and column protection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.storage import create_table_as


def assign_keys(batch: DataFrame, order_by: str, start_after: Column | int, out: str,
                partitions: int | None = None) -> DataFrame:
    """Consecutive ids start_after + 1, + 2, ... in ``order_by`` order (unique values)."""
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return (rank_keys(batch, order_by, "_rank", partitions)
            .withColumn(out, (start + F.col("_rank") + 1).cast("bigint")).drop("_rank"))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on matching rows, leave the others as they are."""
    return df.withColumns({c: F.when(predicate, v).otherwise(F.col(c)) for c, v in assignments.items()})


def hidden(df: DataFrame, secret: str) -> Column:
    """The text as a column whose value isn't written in query plans or event logs, unlike a literal's."""
    return df.sparkSession.createDataFrame([(secret,)], "secret string").scalar()


def encrypt_column(df: DataFrame, col: str, key: str) -> DataFrame:
    """Replace a sensitive text column by base64 AES-GCM ciphertext under ``key``
    (16, 24 or 32 bytes).  Reversible with ``decrypt_column`` and the same key."""
    return df.withColumn(col, F.base64(F.aes_encrypt(F.col(col), hidden(df, key), F.lit("GCM"))))


def decrypt_column(df: DataFrame, col: str, key: str) -> DataFrame:
    return df.withColumn(col, F.aes_decrypt(F.unbase64(F.col(col)), hidden(df, key), F.lit("GCM"))
                         .cast("string"))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row that is greatest under ``order`` (all columns kept).

    A grouped ``max(struct(order..., row))`` – partial aggregation keeps a hot key's
    rows from meeting in one task.
    """
    cols = [c for c in df.columns]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          F.struct(*cols).alias("_row")))
    return df.groupBy(*key).agg(best.alias("_best")).select("_best._row.*")


def rank_keys(df: DataFrame, order_by: str, out: str, partitions: int | None = None) -> DataFrame:
    """Dense 0-based ids in ``order_by`` order (unique values of any orderable type).

    Rows are cut into ranges of about equal size, numbered inside each range, and offset
    by the sizes of the ranges before; no single task numbers the whole table.  Unless
    ``partitions`` sets their number, adaptive execution joins small ranges, so a small table
    has one.  The cut
    comes from a sample, so the rows are written once with their range, and numbers and
    sizes are both taken from the stored rows.
    """
    ranged = create_table_as(df.repartitionByRange(*([partitions] if partitions else []), order_by).withColumn("_p", F.spark_partition_id()),
                             new_run_dir(df.sparkSession, "ranges"))
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_p").orderBy(order_by)))
    sizes = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_p", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n")).alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_p")  # one row per range
            .withColumn(out, (F.col("_off") + F.col("_rn") - 1).cast("bigint"))
            .drop("_p", "_rn", "_off"))
