import pytest

from tabulon.plans import wealth

from tabulon.sources.schemas import BILLIONAIRES

from .oracle import assert_same

QUERIES = [
    "billionaire_count", "total_net_worth", "gender_counts", "age_band_counts",
    "self_made_counts", "self_made_groups", "philanthropy_groups", "joint_billionaires",
    "under_age", "under_age_self_made", "most_philanthropic", "top_billionaires",
    "top_countries_by_count", "top_countries_by_worth", "top_industries_by_count",
    "top_industries_by_worth", "youngest_by_gender", "oldest_by_gender", "richest_by_gender",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    df = getattr(wealth, f"run_{name}")(spark, root)
    assert_same(df, root, getattr(wealth, f"{name.upper()}_SQL"))


def test_null_worth_heads_the_top_list(spark):
    rows = [("a", None, 30, "M", "X", "c", True, 1), ("b", 5, 40, "F", "Y", "c", False, None),
            ("c", 9, 17, None, None, None, None, 0), ("b", 5, 40, "F", "Y", "c", False, None)]
    b = spark.createDataFrame(rows, BILLIONAIRES)
    top = [tuple(r) for r in wealth.top_billionaires(b, 3).collect()]
    assert top == [(1, "a", None), (2, "c", 9), (3, "b", 5)]
    bands = wealth.age_band_counts(b).collect()[0]
    assert tuple(bands) == (0, 2, 1, 0)
    countries = [tuple(r) for r in wealth.top_countries_by_count(b).collect()]
    assert countries == [(1, "Y", 2), (2, "X", 1), (3, None, 0)]
