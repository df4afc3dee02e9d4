import random

import pytest
from pyspark.sql import functions as F

from tabulon.operators.changes import (assign_keys, decrypt_column, encrypt_column, latest_per_key,
                                       rank_keys, update_where)
from tabulon.operators.pairs import co_occurring_pairs, spread_join, summed_products
from tabulon.plans.recommend.features import rating_matrix
from tabulon.sources.storage import append_rows


def test_assign_keys_is_consecutive_in_order(spark):
    ids = random.Random(1).sample(range(10, 100_000), 500)
    df = spark.createDataFrame([(i,) for i in ids], "seq long").repartition(7)
    got = sorted((r.seq, r.k) for r in assign_keys(df, "seq", 41, "k", partitions=16).collect())
    assert [k for _, k in got] == list(range(42, 42 + len(ids)))


def test_rank_keys_follow_code_point_order(spark):
    words = ["b", "a", "Z", "é", "aa", "ab", "", "zz"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r.w: r.i for r in rank_keys(df, "w", "i", partitions=3).collect()}
    assert [w for w, _ in sorted(got.items(), key=lambda kv: kv[1])] == sorted(words)


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(2)
    # one hot key holds a third of the left rows
    left = [(0 if i % 3 == 0 else rng.randint(1, 30), i) for i in range(600)]
    right = [(rng.randint(0, 30), j) for j in range(200)]
    lt = spark.createDataFrame(left, "k int, a int")
    rt = spark.createDataFrame(right, "k int, b int")
    salted = spread_join(lt, rt, ["k"], "a", hot_rows=20)
    plain = lt.join(rt, "k")
    assert sorted(map(tuple, salted.select("k", "a", "b").collect())) == sorted(
        map(tuple, plain.select("k", "a", "b").collect()))
    pairs = co_occurring_pairs(lt.withColumn("w", F.lit(2.0)), "k", "a", "w", hot_rows=20)
    n = {(r.item_a, r.item_b): (r.n_shared, r.dot) for r in pairs.collect()}
    by_key = {}
    for k, a in left:
        by_key.setdefault(k, []).append(a)
    want = {}
    for members in by_key.values():
        for x in members:
            for y in members:
                if x < y:
                    c, d = want.get((x, y), (0, 0.0))
                    want[(x, y)] = (c + 1, d + 4.0)
    assert n == want


def test_update_encrypt_and_latest(spark):
    # made-up passwords for the test
    df = spark.createDataFrame([(1, "pw-one", 5), (2, "pw-two", 7)], "id int, pwd string, n int")
    upd = update_where(df, F.col("id") == 2, {"n": F.lit(0)})
    assert sorted(map(tuple, upd.collect())) == [(1, "pw-one", 5), (2, "pw-two", 0)]
    key = "k" * 16
    enc = encrypt_column(df, "pwd", key)
    assert all(r.pwd not in ("pw-one", "pw-two") for r in enc.collect())
    assert sorted(map(tuple, decrypt_column(enc, "pwd", key).collect())) == sorted(map(tuple, df.collect()))
    log = spark.createDataFrame([(1, 3, "a"), (1, 9, "b"), (2, 4, "c"), (1, 9, "a")], "id int, t int, v string")
    best = latest_per_key(log, ["id"], [F.col("t"), -F.ascii("v")])
    assert sorted(map(tuple, best.collect())) == [(1, 9, "a"), (2, 4, "c")]


def test_append_rows_and_wide_rating_matrix(spark):
    table = spark.createDataFrame([(1, "x", 2.0)], "id int, name string, score double")
    more = spark.createDataFrame([(2, "y")], "id int, name string")
    assert sorted(map(tuple, append_rows(table, more).collect())) == [(1, "x", 2.0), (2, "y", None)]
    rows = spark.createDataFrame([(1, "A", 4), (1, "A", 2), (1, "B", 5), (2, "B", 1)],
                                 "user_id long, title string, rating int")
    wide = {r.user_id: (r.A, r.B, r.C) for r in rating_matrix(rows, ["A", "B", "C"]).collect()}
    assert wide == {1: (3.0, 5.0, 0.0), 2: (0.0, 1.0, 0.0)}


def test_the_key_of_protected_columns_is_not_in_the_plan(spark):
    key = "made-up-key-0001"  # made up for the test
    df = encrypt_column(spark.createDataFrame([("a",), (None,)], "pwd string"), "pwd", key)
    plans = df._jdf.queryExecution().toString()
    assert "aes_encrypt" in plans.lower() or "AesEncrypt" in plans
    assert key not in plans and key.encode().hex().upper() not in plans.upper()
    assert [r.pwd for r in decrypt_column(df, "pwd", key).collect()] == ["a", None]


@pytest.mark.parametrize("hot_rows", [2, 1000])
def test_products_of_items_under_a_common_key_are_summed_in_place(spark, hot_rows):
    rng = random.Random(3)
    held = {(rng.randint(1, 9), rng.choice("abcdefghijkl")): float(rng.randint(0, 5)) for _ in range(60)}
    df = spark.createDataFrame([(k, i, w) for (k, i), w in held.items()], "key long, item string, w double")
    got = summed_products(df, "key", "item", "w", df.groupBy("item").count().withColumnRenamed("count", "n"), hot_rows)
    want = {}
    for (k, a), w in held.items():
        for (m, b), v in held.items():
            if k == m and a < b:
                want[a, b] = want.get((a, b), 0) + w * v
    rows = got.collect()
    assert {tuple(sorted(r[:2])): r.dot for r in rows} == want and len(rows) == len(want)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate inline")]  # single pairs are never sent to another task
