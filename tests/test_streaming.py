import os
import random

from pyspark.sql import functions as F

from tabulon.plans import lending
from tabulon.session import new_run_dir
from tabulon.sources.tables import scan_table
from tabulon.streaming.loans import batch_dir, last_committed, start_loan_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_loan_stream_equals_batch_after_restart(spark, odd, tmp_path):
    log = scan_table(spark, odd, "loans")
    members, catalogue, fines = (scan_table(spark, odd, t) for t in ("members", "catalogue", "fines"))
    rows = log.collect()
    random.Random(5).shuffle(rows)  # writes arrive out of order, some twice
    rows += rows[:50]
    chunks = [rows[i::6] for i in range(6)]
    log_dir = str(tmp_path / "log")
    os.makedirs(log_dir)
    run = new_run_dir(spark, "loan_stream_test")

    def drop_files(parts, start):
        for i, part in enumerate(parts):
            spark.createDataFrame(part, log.schema).coalesce(1).write.parquet(f"{log_dir}/part{start + i}")

    # first run sees half of the log, one file per micro-batch, then stops
    drop_files(chunks[:3], 0)
    q = start_loan_stream(spark, log_dir + "/*", members, catalogue, fines, run, files_per_batch=1)
    q.awaitTermination()
    # the rest arrives; a restart from the saved progress consumes only the new files
    drop_files(chunks[3:], 3)
    q = start_loan_stream(spark, log_dir + "/*", members, catalogue, fines, run, files_per_batch=2)
    q.awaitTermination()
    last = last_committed(spark, run, 1 << 62)
    streamed = spark.read.parquet(batch_dir(run, "loans_out", last))
    batch = lending.apply_loan_changes(log, members, catalogue, fines)
    assert _rows(streamed) == _rows(batch["loans_out"])
    assert _rows(spark.read.parquet(batch_dir(run, "fines", last))) == _rows(batch["fines"])
    assert _rows(spark.read.parquet(batch_dir(run, "catalogue", last))) == _rows(batch["catalogue"])
    assert last >= 3


def test_registered_loan_stream_matches_batch(spark, odd):
    from tabulon.streaming.loans import run_loan_changes_stream
    streamed = run_loan_changes_stream(spark, odd)
    assert _rows(streamed) == _rows(lending.run_apply_loan_changes(spark, odd))


def test_member_stream_equals_batch_after_restart(spark, odd, tmp_path):
    from tabulon.operators.changes import decrypt_column
    from tabulon.streaming.members import start_member_stream

    members = scan_table(spark, odd, "members")
    reqs = scan_table(spark, odd, "member_requests")
    rows = sorted(reqs.collect(), key=lambda r: r["seq"])
    chunks = [rows[i * len(rows) // 5:(i + 1) * len(rows) // 5] for i in range(5)]
    chunks[3] = chunks[3] + chunks[1][:5]  # a redelivery of earlier requests
    req_dir = str(tmp_path / "requests")
    run = new_run_dir(spark, "member_stream_test")
    key = "0123456789abcdef"
    for i, part in enumerate(chunks[:2]):
        spark.createDataFrame(part, reqs.schema).coalesce(1).write.parquet(f"{req_dir}/p{i}")
    start_member_stream(spark, req_dir + "/*", members, run, key, files_per_batch=1).awaitTermination()
    for i, part in enumerate(chunks[2:], start=2):
        spark.createDataFrame(part, reqs.schema).coalesce(1).write.parquet(f"{req_dir}/p{i}")
    start_member_stream(spark, req_dir + "/*", members, run, key, files_per_batch=1).awaitTermination()
    last = last_committed(spark, run, 1 << 62)
    batch = lending.apply_member_requests(members, reqs, key)
    assert _rows(spark.read.parquet(batch_dir(run, "outcomes", last))) == _rows(batch["outcomes"])
    streamed_members = spark.read.parquet(batch_dir(run, "members", last))
    changed = [r.member_id for r in batch["outcomes"].filter("outcome in ('inserted', 'updated')").collect()]
    plain = lambda df: _rows(decrypt_column(df.filter(F.col("member_id").isin(changed)), "pwd", key)
                             .unionByName(df.filter(~F.col("member_id").isin(changed))))
    assert plain(streamed_members) == plain(batch["members"])
