"""Member requests applied continuously as they arrive, with the batch job's outcomes.

State after each micro-batch: the members table, the outcome of every seq seen so
far, the normalised email and user-name keys of every insert seen so far, and the
last assigned member id.  A redelivered seq is dropped against the outcomes; a
valid update turns the member's earlier 'updated' outcome into 'superseded'.  Ids
are assigned from the last committed state, so a replayed batch gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.lending import apply_member_requests, password_key
from ..session import new_run_dir
from ..sources.schemas import MEMBER_REQUESTS
from ..sources.tables import scan_table
from .progress import batch_dir, commit, last_committed, table_pattern

PARTS = ("members", "outcomes", "insert_keys", "rejected", "last_id")


def start_member_stream(spark: SparkSession, request_dir: str, members: DataFrame, run: str,
                        key: str, files_per_batch: int | None = None):
    reader = spark.readStream.schema(MEMBER_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(request_dir)
    stored = members.distinct()

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        last = last_committed(session, run, batch_id)
        if last is None:
            current, outcomes, prior, rejected = stored, None, None, None
            last_id = int(stored.agg(F.max("member_id")).first()[0] or 0)
        else:
            def read(part):
                return session.read.parquet(batch_dir(run, part, last))
            current, outcomes, prior, rejected = (read("members"), read("outcomes"), read("insert_keys"),
                                                  read("rejected"))
            last_id = int(read("last_id").first()[0])
        fresh = batch.dropDuplicates(["seq"])
        if outcomes is not None:
            fresh = fresh.join(outcomes.select("seq"), "seq", "left_anti")
        out = apply_member_requests(stored, fresh, key, start_after=last_id, current=current,
                                    prior_inserts=prior)
        new_outcomes = out["outcomes"].cache()
        winners = new_outcomes.filter(F.col("outcome") == "updated").select("member_id").distinct()
        if outcomes is not None:
            superseded = (outcomes.join(winners.withColumn("_w", F.lit(True)), "member_id", "left")
                          .withColumn("outcome", F.when(F.col("_w") & (F.col("outcome") == "updated"),
                                                        "superseded").otherwise(F.col("outcome")))
                          .select("seq", "action", "member_id", "outcome"))
            all_outcomes = superseded.unionByName(new_outcomes)
            keys = prior.unionByName(out["insert_keys"]).distinct()
            all_rejected = rejected.unionByName(out["rejected"])
        else:
            all_outcomes, keys, all_rejected = new_outcomes, out["insert_keys"], out["rejected"]
        top = new_outcomes.filter(F.col("action") == "insert").agg(F.max("member_id")).first()[0]
        parts = {"members": out["members"], "outcomes": all_outcomes, "insert_keys": keys,
                 "rejected": all_rejected,
                 "last_id": session.range(1).select(F.lit(max(last_id, int(top or 0))).alias("last_id"))}
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(batch_dir(run, name, batch_id))
        new_outcomes.unpersist()
        commit(session, run, batch_id)

    return (source.writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", f"{run}/checkpoint")
            .trigger(availableNow=True).start())


def run_member_requests_stream(spark, root, run: str | None = None):
    """Consume the member requests of ``root`` as a stream; returns the outcome per seq."""
    run = run or new_run_dir(spark, "member_stream")
    members, key = scan_table(spark, root, "members"), password_key(spark)
    query = start_member_stream(spark, table_pattern(root, "member_requests"), members, run, key)
    query.awaitTermination()
    last = last_committed(spark, run, 1 << 62)
    if last is None:  # no requests arrived
        return apply_member_requests(members, scan_table(spark, root, "member_requests").limit(0), key)["outcomes"]
    return spark.read.parquet(batch_dir(run, "outcomes", last))
