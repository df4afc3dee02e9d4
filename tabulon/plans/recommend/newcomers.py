"""Recommendations for users without ratings, from those of demographically similar users.

The score of a title depends only on the user's attribute values: it adds up, over these
values, the ratings by users who share the value.  So titles are ranked once for each distinct
profile, from one list of titles per attribute value, highest sum first.

The lists are read to a depth that grows until no title further down can matter: a title
that is in none of the parts read has at most the sum of the last values read.  Profiles
whose n-th best title is above that bound are done, and only the others are read deeper.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ...session import new_run_dir
from ...sources.storage import create_table_as
from .features import DEMOGRAPHIC_ATTRIBUTES, RecommenderModel
from .predict import attribute_rating_sums, attribute_user_counts

VALUE = ["attribute", "value"]
ROUNDING = 1e-9  # scores closer than this may be equal once rounded


def profile_key():
    """The attribute values of a user as one text; NULL values are left out."""
    return F.to_json(F.struct(*DEMOGRAPHIC_ATTRIBUTES)).alias("profile")


def rank_for_profiles(model: RecommenderModel, users: DataFrame, n: int = 10, depth: int = 64) -> DataFrame:
    """(profile, rank, title, score): the n best training titles for each distinct profile of ``users``.

    A score is the sum of a title's ratings by every rating user, weighted by the number of
    equal attributes, over the sum of these weights; it is 0 if nobody shares a value.  A NULL
    attribute equals no other.  Fewer than n titles give fewer rows, and none give no rows.
    """
    run = new_run_dir(model.split.sparkSession, "profiles")
    sums = create_table_as(attribute_rating_sums(model), f"{run}/sums")
    profiles = users.select(profile_key(), *DEMOGRAPHIC_ATTRIBUTES).distinct()
    held = profiles.unpivot(["profile"], DEMOGRAPHIC_ATTRIBUTES, *VALUE).filter("value IS NOT NULL")
    weight = held.join(attribute_user_counts(model), VALUE).groupBy("profile").agg(F.sum("N").alias("weight"))
    pending = create_table_as(profiles.select("profile").join(weight, "profile", "left").fillna(0, ["weight"]), f"{run}/profiles")
    held = create_table_as(held, f"{run}/values")
    first = [r.title for r in model.train.select("title").distinct().orderBy("title").limit(n).collect()]  # n titles

    titles_type = f"array<{model.train.schema['title'].dataType.simpleString()}>"
    by_sum = Window.partitionBy(*VALUE).orderBy(F.desc("S"), "title")
    by_score = Window.partitionBy("profile").orderBy(F.desc("score"), "title")
    done = []
    while not done or not pending.isEmpty():
        top = sums.withColumn("place", F.row_number().over(by_sum)).filter(F.col("place") <= depth)
        lists = top.groupBy(*VALUE).agg(F.collect_list("title").alias("titles"), F.max(F.when(F.col("place") == depth, F.col("S"))).alias("last"))
        asked = pending.join(held, "profile", "left").join(lists, VALUE, "left")
        bound = asked.groupBy("profile").agg(F.coalesce(F.sum("last"), F.lit(0.0)).alias("bound"))
        always = F.array(*map(F.lit, first)).cast(titles_type)  # where all sums are 0, the smallest titles are best
        seen = asked.select("profile", "weight", F.explode(F.concat(always, F.coalesce("titles", F.array().cast(titles_type)))).alias("title")).distinct()
        total = (seen.join(held, "profile", "left").join(sums, [*VALUE, "title"], "left")
                 .groupBy("profile", "weight", "title").agg(F.coalesce(F.sum("S"), F.lit(0.0)).alias("total")))
        score = F.round(F.when(F.col("weight") > 0, F.col("total") / F.col("weight")).otherwise(0.0), 9)
        ranked = (total.withColumn("score", score).withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= n)
                  .join(bound, "profile"))
        least = F.min("total").over(Window.partitionBy("profile"))
        settled = (F.col("bound") == 0) | (least > F.col("bound") + ROUNDING * F.col("weight"))
        found = create_table_as(ranked.withColumn("settled", settled), f"{run}/depth-{depth}")
        done.append(found.filter("settled").select("profile", "rank", "title", "score"))
        pending = found.filter("NOT settled").select("profile", "weight").distinct()
        depth *= 8
    return reduce(DataFrame.union, done)


def new_user_recommendations(model: RecommenderModel, users: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, rank, title, score) for the users (user_id and attributes) without an enriched rating."""
    new = users.join(model.users.select("user_id"), "user_id", "left_anti").distinct()
    best = rank_for_profiles(model, new, n)
    return new.select("user_id", profile_key()).join(best, "profile").select("user_id", "rank", "title", "score")
