"""Pairwise title similarities as long (title_a, title_b, sim) tables, title_a < title_b.

Absent pairs have similarity 0.  Genre pairs come from a self-join on the shared genre,
rating pairs from the list of titles of each training user; hot keys are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...operators.pairs import co_occurring_pairs, summed_products
from ...session import new_run_dir
from ...sources.storage import create_table_as
from .features import RecommenderModel


def genre_similarity(model: RecommenderModel) -> DataFrame:
    """Cosine of genre sets: shared genres / sqrt(|G(a)| * |G(b)|), pairs sharing a genre."""
    pairs = co_occurring_pairs(model.title_genres, "genre", "title", hot_rows=model.hot_rows)
    sizes = model.genre_sizes
    sa = sizes.select(F.col("title").alias("item_a"), F.col("n_genres").alias("na"))
    sb = sizes.select(F.col("title").alias("item_b"), F.col("n_genres").alias("nb"))
    return (pairs.join(sa, "item_a").join(sb, "item_b")
            .select(F.col("item_a").alias("title_a"), F.col("item_b").alias("title_b"),
                    (F.col("n_shared") / F.sqrt(F.col("na") * F.col("nb"))).alias("sim")))


def title_norms(train: DataFrame) -> DataFrame:
    """Number of each training title's users and length of its rating vector over all of them."""
    return train.groupBy("title").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("norm"))


def item_similarity(model: RecommenderModel) -> DataFrame:
    """Cosine of zero-filled training rating vectors, over pairs with a common user.

    The work is the sum of squared history lengths; a heavy user's history is split
    across tasks, and no neighbour is ever cut off.
    """
    norms = create_table_as(title_norms(model.train), new_run_dir(model.train.sparkSession, "title_norms"))
    pairs = summed_products(model.train, "user_id", "title", "r", norms, model.hot_rows)
    na = norms.select(F.col("title").alias("item_a"), F.col("norm").alias("na"))
    nb = norms.select(F.col("title").alias("item_b"), F.col("norm").alias("nb"))
    denom = F.col("na") * F.col("nb")
    sim = F.when(denom > 0, F.col("dot") / denom).otherwise(F.lit(0.0))
    return (pairs.join(na, "item_a").join(nb, "item_b")
            .select(F.least("item_a", "item_b").alias("title_a"), F.greatest("item_a", "item_b").alias("title_b"), sim.alias("sim")))


def blend_similarity(model: RecommenderModel, w_genre: float = 0.4, w_item: float = 0.6) -> DataFrame:
    """w_genre * genre + w_item * item similarity over pairs of training titles (sim > 0)."""
    train_titles = model.train.select("title").distinct()
    g = genre_similarity(model)
    g = (g.join(train_titles.withColumnRenamed("title", "title_a"), "title_a", "left_semi")
         .join(train_titles.withColumnRenamed("title", "title_b"), "title_b", "left_semi"))
    parts = (g.select("title_a", "title_b", (F.col("sim") * w_genre).alias("s"))
             .unionByName(item_similarity(model).select("title_a", "title_b",
                                                         (F.col("sim") * w_item).alias("s"))))
    blended = parts.groupBy("title_a", "title_b").agg(F.sum("s").alias("sim"))
    return blended.filter(F.col("sim") > 0)


def directed(sim: DataFrame) -> DataFrame:
    """Both directions of each unordered pair, as (title_i, title_j, s)."""
    fwd = sim.select(F.col("title_a").alias("title_i"), F.col("title_b").alias("title_j"),
                     F.col("sim").alias("s"))
    back = sim.select(F.col("title_b").alias("title_i"), F.col("title_a").alias("title_j"),
                      F.col("sim").alias("s"))
    return fwd.unionByName(back)


def demographic_similarity(users_a: DataFrame, users_b: DataFrame) -> DataFrame:
    """Matching attributes / 4 for every (a, b) of the two user sets sharing any attribute.

    Quadratic in the users it is given, so callers pass the user sets they need
    compared; the demographic predictor never materialises it.
    """
    from .features import one_hot_demographics
    a = one_hot_demographics(users_a).withColumnRenamed("user_id", "user_a")
    b = one_hot_demographics(users_b).withColumnRenamed("user_id", "user_b")
    matched = a.join(b, ["attribute", "value"])
    return matched.groupBy("user_a", "user_b").agg((F.count(F.lit(1)) / 4.0).alias("sim"))
