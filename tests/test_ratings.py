import pytest

from tabulon.plans import ratings
from tabulon.sources.schemas import LOCATION, MOVIES, RATINGS, USERS

from .oracle import assert_same

QUERIES = [
    "decode_user_codes", "build_enriched_ratings", "ratings_by_age", "ratings_by_occupation",
    "ratings_by_state", "ratings_per_title", "ratings_per_user", "users_by_gender",
    "users_by_state", "users_by_occupation", "users_by_age", "title_average_rating",
    "titles_at_rating_extremes", "titles_rated_once", "users_with_n_ratings",
    "states_ranked_by_ratings", "states_ranked_by_users", "titles_ranked_by_average",
    "titles_ranked_by_ratings", "users_ranked_by_activity", "head_tail", "genre_vocabulary",
    "genre_rating_counts", "title_word_frequencies",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    df = getattr(ratings, f"run_{name}")(spark, root)
    assert_same(df, root, getattr(ratings, f"{name.upper()}_SQL"))


def _tiny(spark):
    # Made-up rows covering odd zip codes, an accented title and a duplicated title.
    r = spark.createDataFrame([(1, 10, 5, 0), (1, 10, 5, 0), (2, 11, 3, 0), (3, 12, None, 0),
                               (4, 13, 4, 0), (5, 10, 6, 0)], RATINGS)
    m = spark.createDataFrame([(10, "Café: \"Noir\" (1999)", "Drama|Crime|Drama"),
                               (11, "Twin (2000)", "Comedy"), (12, "Twin (2000)", None),
                               (13, "Lost (2001)", None)], MOVIES)
    u = spark.createDataFrame([(1, "F", 1, 12, "00501"), (2, "M", 99, 25, "12345-6789"),
                               (3, "M", 56, 0, "00000"), (4, "F", 25, 3, "501"),
                               (5, "X", 18, 4, "501")], USERS)
    loc = spark.createDataFrame([(" 00501\t", "STANDARD", "A", "NY", None, None, None, None),
                                 ("00000", "STANDARD", "B", None, None, None, None, None)], LOCATION)
    return r, m, u, loc


def test_enrichment_edge_cases(spark):
    e = ratings.enrich_ratings(*_tiny(spark))
    rows = sorted(tuple(x) for x in e.collect())
    # user 2's ZIP+4 finds no location, user 3's state is NULL, movie 13 has no genres
    assert [(x[3], x[4], x[5], x[6], x[7], x[8]) for x in rows] == [
        (1, 5, "Female", "Under 18", "Programmer", "501"),
        (1, 5, "Female", "Under 18", "Programmer", "501"),
        (5, 6, "X", "18-24", "College/Grad student", "501")]
    counts = {r["genre"]: r["n_ratings"] for r in ratings.genre_rating_counts(e).collect()}
    assert counts == {"Drama": 6, "Crime": 3}
    words = {r["word"]: r["n"] for r in ratings.title_word_frequencies(e).collect()}
    assert words == {"café": 3, "noir": 3}


def test_unknown_codes_pass_through(spark):
    _, _, u, _ = _tiny(spark)
    got = {r["user_id"]: (r["age"], r["zipcode"]) for r in ratings.decode_user_codes(u).collect()}
    assert got[2] == ("99", "12345-6789") and got[3] == ("56+", "")


def test_ratings_are_not_sorted_or_moved_with_titles(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ratings.enriched(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "ShuffledHashJoin [movie_id" in joins[0] and "ShuffledHashJoin [user_id" in joins[1]


def test_only_users_at_both_ends_are_joined_for_the_first_and_last_rows(spark):
    _, m, _, loc = _tiny(spark)
    r = spark.createDataFrame([(u, 10, 1 + u % 5, 0) for u in range(1, 101)] + [(None, 10, 1, 0)], RATINGS)

    def users(known):
        return spark.createDataFrame([(u, "F", 1, 12, "00501" if known(u) else "9") for u in range(1, 101)], USERS)

    def ends(known):
        e = ratings.enriched_ends(r, m, users(known), loc, tries=(10, 20))
        want = ratings.head_tail(ratings.enrich_ratings(r, m, users(known), loc))
        assert sorted(map(tuple, ratings.head_tail(e).collect())) == sorted(map(tuple, want.collect())) and want.count() == 10
        return e.count()

    assert ends(lambda u: True) == 20
    assert ends(lambda u: u % 2 == 0) == 10
    assert ends(lambda u: u > 6) == 34  # too few complete rows among the first ten, so twenty are taken
    assert ends(lambda u: u > 30) == 70  # and here all
    assert ratings.enriched_ends(r.limit(0), m, users(bool), loc).count() == 0
