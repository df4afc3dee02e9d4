"""Similar titles, list hits and the offsets model."""

import math

import pytest
from pyspark.sql import functions as F

from tabulon.plans.ratings import enriched
from tabulon.plans.recommend import jobs
from tabulon.plans.recommend.features import user_demographics
from tabulon.plans.recommend.offsets import RatingOffsets, fit_offsets

from .oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_similar_titles_equal_ranking_all_pairs(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(jobs.run_similar_titles(spark, root), root, jobs.SIMILAR_TITLES_SQL)


def test_model_beats_the_means_of_users(spark, sf001, tmp_path):
    m = jobs.fit(spark, sf001, training=False)
    train, test = (m.split.filter(F.col("side") == side) for side in ("train", "test"))
    fit_offsets(train, str(tmp_path))
    predicted = RatingOffsets.load(spark, str(tmp_path)).predict(m.test_pairs())
    overall = train.agg(F.avg("rating")).first()[0]
    plain = train.groupBy("user_id").agg(F.avg("rating").alias("plain"))
    scored = test.join(predicted, ["user_id", "title"]).join(plain, "user_id", "left").fillna(overall, ["plain"])
    n, ours, theirs = scored.agg(F.count("prediction"), *[F.avg((F.col("rating") - F.col(c)) ** 2) for c in ("prediction", "plain")]).first()
    assert n == test.count()
    assert math.sqrt(ours / theirs) <= 0.93


def test_model_without_ratings_predicts_zero(spark, tmp_path):
    train = spark.createDataFrame([], "user_id long, title string, genres string, rating int")
    pairs = spark.createDataFrame([(1, "A"), (1, "A"), (2, None)], "user_id long, title string")
    assert sorted(r.prediction for r in fit_offsets(train, str(tmp_path)).predict(pairs).collect()) == [0.0, 0.0]


def test_numbered_titles_rank_like_titles_and_rows_carry_no_long_texts(spark, odd):
    model, titles = jobs.fit_numbered(spark, odd)
    assert dict(model.split.dtypes) == {"user_id": "bigint", "movie_id": "bigint", "title": "bigint", "genres": "string", "rating": "int", "side": "string"}
    names = [r.title for r in titles.orderBy("number").collect()]
    assert names == sorted(names) and len(set(names)) == len(names)
    plain = jobs.fit(spark, odd)
    assert jobs.named(model.train, titles, "title").exceptAll(plain.train).isEmpty() and model.train.count() == plain.train.count()
    assert model.users.exceptAll(user_demographics(enriched(spark, odd))).isEmpty()
    assert user_demographics(enriched(spark, odd)).exceptAll(model.users).isEmpty()
