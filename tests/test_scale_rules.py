"""Behaviour that must not change with the size or layout of the input."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from tabulon.operators.changes import assign_keys, rank_keys
from tabulon.operators.pairs import spread_join
from tabulon.plans import lending
from tabulon.sources.snapshot import table_digest
from tabulon.sources.tables import scan_table
from tabulon.streaming.loans import run_loan_changes_stream
from tabulon.streaming.members import run_member_requests_stream


def test_rank_keys_numbers_a_large_table_once_each(spark):
    n = 100_000
    keys = spark.range(n).select(F.format_string("%08d", F.col("id") * 7 % n).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    ranked = rank_keys(keys, "k", "i")
    assert ranked.filter(F.col("k").cast("bigint") != F.col("i")).count() == 0
    assert ranked.select("i").distinct().count() == n


def test_assign_keys_spreads_clustered_ids(spark):
    ids = spark.range(1, 1001).union(spark.createDataFrame([(10**15,)], "id bigint"))
    got = assign_keys(ids, "id", 5, "k")
    assert [r.k for r in got.orderBy("id").collect()] == list(range(6, 1007))


def test_spread_join_splits_every_hot_key(spark):
    left = spark.range(15_000).select((F.col("id") % 5000).alias("k"), F.col("id").alias("a"))
    right = spark.range(15_000).select((F.col("id") % 5000).alias("k"), F.col("id").alias("b"))
    split = spread_join(left, right, ["k"], "a", hot_rows=2)
    assert split.exceptAll(left.join(right, "k").select(*split.columns)).count() == 0 and split.count() == 45_000


def test_checksum_sees_a_microsecond(spark):
    def checksum(micros):
        row = [(1, dt.datetime(2024, 3, 10, 2, 30, 0, micros))]
        return table_digest(spark.createDataFrame(row, "id int, at timestamp_ntz"), "t").first().checksum
    assert checksum(123456) != checksum(123457)


@pytest.fixture
def folders(spark, sf0001, tmp_path):
    """The lending tables, each stored as a folder of part files."""
    for name in ("members", "member_requests", "catalogue", "loans", "fines"):
        scan_table(spark, sf0001, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_streams_read_tables_stored_as_folders(spark, folders):
    assert rows(run_loan_changes_stream(spark, folders)) == rows(lending.run_apply_loan_changes(spark, folders))
    assert rows(run_member_requests_stream(spark, folders)) == rows(lending.run_apply_member_requests(spark, folders))


def test_streams_without_input_give_empty_tables(spark, folders):
    for name in ("loans", "member_requests"):
        empty = scan_table(spark, folders, name).limit(0)
        shutil.rmtree(f"{folders}/{name}.parquet")
        empty.write.parquet(f"{folders}/{name}.parquet")
    assert rows(run_loan_changes_stream(spark, folders)) == []
    assert "outcome" in run_member_requests_stream(spark, folders).columns


def test_rejected_requests_hold_no_plain_password(spark, odd):
    members, requests = (scan_table(spark, odd, t) for t in ("members", "member_requests"))
    plain = {r.pwd for r in requests.collect()}
    rejected = lending.apply_member_requests(members, requests, "0123456789abcdef")["rejected"].collect()
    assert rejected and not {r.pwd for r in rejected} & plain
    assert "pwd" not in lending.apply_member_requests(members, requests)["rejected"].columns


def test_nightly_batch_reports_every_step(spark, sf0001):
    steps = lending.run_library_nightly_batch(spark, sf0001).collect()
    assert {r.step for r in steps} == {"load", "member_requests", "loan_changes", "log_lost_items", "snapshot"}
    assert all(r.verified for r in steps if r.step == "snapshot")


def test_approximate_user_counts_stay_within_a_tenth(spark, sf001):
    from tabulon.plans import ratings
    exact = {r[0]: r[1] for r in ratings.run_users_by_state(spark, sf001).collect()}
    for state, n in ratings.run_approx_distinct_users_by_state(spark, sf001).collect():
        assert abs(n - exact[state]) <= 0.1 * exact[state] + 1e-9
