from pyspark.sql import functions as F

from tabulon.plans import lending, ratings
from tabulon.plans.recommend.features import RecommenderModel, split_ratings
from tabulon.plans.recommend.similarity import genre_similarity, item_similarity
from tabulon.sources.tables import scan_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_split_and_summaries_do_not_depend_on_partitioning(spark, odd):
    e = ratings.enriched(spark, odd)
    shuffled = e.repartition(11, "title").orderBy(F.rand(7))
    assert _rows(split_ratings(e)) == _rows(split_ratings(shuffled))
    assert _rows(ratings.genre_rating_counts(e)) == _rows(ratings.genre_rating_counts(shuffled))
    assert _rows(ratings.users_by_state(e)) == _rows(ratings.users_by_state(shuffled))


def test_train_and_test_partition_the_rows(spark, odd):
    s = split_ratings(ratings.enriched(spark, odd))
    sides = s.groupBy("user_id", "movie_id").agg(F.countDistinct("side").alias("n"))
    assert sides.filter("n > 1").count() == 0
    counts = {r.side: r["count"] for r in s.groupBy("side").count().collect()}
    assert sum(counts.values()) == s.count() and 0.1 < counts["test"] / s.count() < 0.3


def test_similarities_are_bounded(spark, odd):
    model = RecommenderModel.fit(ratings.enriched(spark, odd), hot_rows=5)
    g = genre_similarity(model).agg(F.min("sim"), F.max("sim"), F.count_if(F.col("title_a") >= F.col("title_b")))
    lo, hi, unordered = g.first()
    assert 0 < lo and hi <= 1 + 1e-12 and unordered == 0
    i = item_similarity(model).agg(F.min("sim"), F.max("sim")).first()
    assert 0 <= i[0] and i[1] <= 1 + 1e-12


def test_current_loans_ignore_write_order_and_repeats(spark, odd):
    log = scan_table(spark, odd, "loans")
    noisy = log.unionByName(log.limit(200)).repartition(9).orderBy(F.rand(3))
    assert _rows(lending.current_loans(log)) == _rows(lending.current_loans(noisy))
