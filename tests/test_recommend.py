import pytest

from tabulon.plans.recommend import jobs

from .oracle import assert_same

QUERIES = ["split_ratings", "genre_similarity", "item_similarity", "blend_similarity",
           "predict_content", "predict_item", "predict_demographic", "predict_content_item",
           "predict_content_demographic", "predict_item_demographic", "predict_three_way"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    df = getattr(jobs, f"run_{name}")(spark, root)
    assert_same(df, root, getattr(jobs, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["similar_users", "demographic_similarity_summary", "new_user_recommendations"])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_equals_comparing_all_pairs(spark, request, which, name):
    root = request.getfixturevalue(which)
    df = getattr(jobs, f"run_{name}")(spark, root)
    assert_same(df, root, getattr(jobs, f"{name.upper()}_SQL"))
