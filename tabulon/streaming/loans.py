"""The loan change cascade over the loan write log read as a stream.

State is one row per loan, not the log: the latest write, the earliest write and
whether a write other than the earliest set a return date.  Merging a micro-batch
into it is a keyed max per loan, correct whatever order or batching the writes
arrive in and however often one is redelivered, and the cascade then runs on the
merged state, so the outputs after the last batch equal the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.lending import AS_OF, apply_loan_changes, latest_write_order, local_micros, loan_cascade, loan_due_date, overdue_days
from ..session import new_run_dir
from ..sources.schemas import LOANS
from ..sources.tables import scan_table
from .progress import batch_dir, commit, last_committed, table_pattern

WRITE_FIELDS = ["member_id", "item_id", "loan_date", "return_date", "written_at"]


def _row() -> F.Column:
    return F.struct(*[F.col(c) for c in WRITE_FIELDS])


def _earliest_order() -> list[F.Column]:
    return [-local_micros(F.col("written_at")), F.col("return_date").isNull(),
            -F.unix_date(F.coalesce(F.col("return_date"), F.lit("1900-01-01").cast("date"))),
            -F.col("member_id"), -F.col("item_id"), -F.unix_date(F.col("loan_date"))]


def _keyed(order) -> F.Column:
    return F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)], _row().alias("w"))


def merge_state(prev: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold a batch of writes into (loan_id, latest, earliest, released)."""
    writes = batch.select("loan_id", *WRITE_FIELDS).distinct()
    b = writes.groupBy("loan_id").agg(F.max(_keyed(latest_write_order())).alias("lb"),
                                      F.max(_keyed(_earliest_order())).alias("eb"))
    if prev is None:
        merged = b.select("loan_id", F.col("lb").alias("latest"), F.col("eb").alias("earliest"),
                          F.lit(False).alias("prev_released"),
                          F.when(F.lit(False), F.col("eb")).alias("prev_earliest"))
    else:
        p = prev.select("loan_id", F.col("latest").alias("lp"), F.col("earliest").alias("ep"),
                        F.col("released").alias("rp"))
        j = p.join(b, "loan_id", "full")
        merged = j.select("loan_id", F.greatest("lp", "lb").alias("latest"),
                          F.greatest("ep", "eb").alias("earliest"),
                          F.coalesce(F.col("rp"), F.lit(False)).alias("prev_released"),
                          F.col("ep").alias("prev_earliest"))
    # a returned write in this batch other than the (new) earliest releases the loan
    in_batch = (writes.join(merged.select("loan_id", "earliest"), "loan_id")
                .filter(F.col("return_date").isNotNull() & ~_row().eqNullSafe(F.col("earliest.w")))
                .select("loan_id").distinct().withColumn("batch_released", F.lit(True)))
    # an earlier earliest write that was returned now counts as a later write
    old_first = (F.col("prev_earliest").isNotNull()
                 & F.col("prev_earliest.w.return_date").isNotNull()
                 & ~F.col("prev_earliest").eqNullSafe(F.col("earliest")))
    out = merged.join(in_batch, "loan_id", "left")
    released = (F.col("prev_released") | F.coalesce(F.col("batch_released"), F.lit(False))
                | F.coalesce(old_first, F.lit(False)))
    return out.select("loan_id", "latest", "earliest", released.alias("released"))


def state_current_loans(state: DataFrame, as_of=AS_OF) -> DataFrame:
    latest = state.select("loan_id", *[F.col(f"latest.w.{c}").alias(c) for c in WRITE_FIELDS[:-1]])
    return overdue_days(loan_due_date(latest), as_of)


OUTPUTS = ("loans_out", "quarantine", "loans", "fines", "catalogue")


def start_loan_stream(spark: SparkSession, log_dir: str, members: DataFrame, catalogue: DataFrame,
                      fines: DataFrame, run: str, as_of=AS_OF,
                      files_per_batch: int | None = None):
    """Start (or resume, with the same ``run``) the stream; returns the started query."""
    reader = spark.readStream.schema(LOANS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(log_dir)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        last = last_committed(session, run, batch_id)
        prev = None if last is None else session.read.parquet(batch_dir(run, "state", last))
        state_path = batch_dir(run, "state", batch_id)
        merge_state(prev, batch).write.mode("overwrite").parquet(state_path)
        state = session.read.parquet(state_path)
        released = state.filter(F.col("released")).select("loan_id")
        out = loan_cascade(state_current_loans(state, as_of), released, members, catalogue, fines)
        for name in OUTPUTS:
            out[name].write.mode("overwrite").parquet(batch_dir(run, name, batch_id))
        commit(session, run, batch_id)

    return (source.writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", f"{run}/checkpoint")
            .trigger(availableNow=True).start())


def run_loan_changes_stream(spark, root, run: str | None = None):
    """Consume the loan write log of ``root`` as a stream and return the final loans
    with due dates, overdue days, live fines and item status."""
    run = run or new_run_dir(spark, "loan_stream")
    others = [scan_table(spark, root, t) for t in ("members", "catalogue", "fines")]
    query = start_loan_stream(spark, table_pattern(root, "loans"), *others, run)
    query.awaitTermination()
    last = last_committed(spark, run, 1 << 62)
    if last is None:  # no writes arrived
        return apply_loan_changes(scan_table(spark, root, "loans").limit(0), *others)["loans_out"]
    return spark.read.parquet(batch_dir(run, "loans_out", last))
