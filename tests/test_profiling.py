import math

import pytest

from tabulon.operators import profile
from tabulon.operators.profile import approx_describe_numeric, table_profile
from tabulon.plans import profiling, ratings

from .oracle import assert_same, sql_rows


@pytest.mark.parametrize("name", ["profile_inputs", "describe_numeric", "describe_categorical"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    df = getattr(profiling, f"run_{name}")(spark, root)
    assert_same(df, root, getattr(profiling, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approximate_quartiles_are_within_rank_bound(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["column_name"]: r for r in profiling.run_approx_describe_numeric(spark, root).collect()}
    _, values = sql_rows(root, f"SELECT movie_id, user_id, rating FROM ({ratings.ENRICHED_SQL})")
    for i, col in enumerate(profiling.ENRICHED_NUMERIC):
        column = sorted(float(v[i]) for v in values)
        n = len(column)
        row = got[col]
        assert row["n"] == n and row["min"] == column[0] and row["max"] == column[-1]
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            exact = math.ceil(p * n)
            lo = next(k for k, v in enumerate(column, 1) if v == row[name])
            hi = max(k for k, v in enumerate(column, 1) if v == row[name])
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n


def test_profile_counts_repeats_with_null_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (2, "x"), (2, "x")], "a int, b string")
    rows = {r["column_name"]: tuple(r) for r in table_profile(df, "t").collect()}
    assert rows["a"] == ("t", "a", "int", 0, 5, 2, 3)
    assert rows["b"] == ("t", "b", "string", 2, 5, 2, 3)
    empty = approx_describe_numeric(df.filter("a > 5"), ["a"]).collect()
    assert empty == [] or empty[0]["n"] == 0


def test_an_empty_table_has_a_row_per_column(spark):
    empty = spark.createDataFrame([], "a int, b string")
    assert [tuple(r)[:2] for r in profile.describe_numeric(empty, ["a"]).collect()] == [("a", 0)]
    assert [tuple(r) for r in profile.describe_categorical(empty, ["b"]).collect()] == [("b", 0, 0, None, None)]
    assert [tuple(r)[:2] for r in profile.approx_describe_numeric(empty, ["a"]).collect()] == [("a", 0)]
