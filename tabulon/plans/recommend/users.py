"""Demographic similarity of users in bounded forms: nearest users, and a summary of all pairs.

The similarity of two users is the share of the attributes gender, age, occupation and
zip code in which they are equal.  Neither job compares users pair by pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .features import DEMOGRAPHIC_ATTRIBUTES

GROUP = ["gender", "age", "occupation"]


def shared_keys() -> Column:
    """One key for every non-empty subset of the attributes: its size, its bits and its values."""
    keys = []
    for bits in range(1, 1 << len(DEMOGRAPHIC_ATTRIBUTES)):
        values = [F.col(a) if bits >> i & 1 else F.lit("").alias(a) for i, a in enumerate(DEMOGRAPHIC_ATTRIBUTES)]
        keys.append(F.struct(F.lit(bits.bit_count()).alias("size"), F.lit(bits).alias("bits"), *values))
    return F.explode(F.array(*keys)).alias("key")


def similar_users(users: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, similar_user_id, similarity): the k most similar other users, ties to the smaller id.

    A user among the k best of another is also among the k + 1 smallest ids of those that
    share exactly the same attributes with it.  So each combination of attribute values
    keeps k + 1 ids, and every profile looks up its fifteen combinations.
    """
    by_id = Window.partitionBy("key").orderBy("user_id")
    lists = (users.select("user_id", shared_keys()).withColumn("n", F.row_number().over(by_id)).filter(F.col("n") <= k + 1)
             .groupBy("key").agg(F.collect_list("user_id").alias("ids")))
    sizes = range(len(DEMOGRAPHIC_ATTRIBUTES), 0, -1)
    found = (users.select(*DEMOGRAPHIC_ATTRIBUTES).distinct().select(*DEMOGRAPHIC_ATTRIBUTES, shared_keys()).join(lists, "key")
             .groupBy(*DEMOGRAPHIC_ATTRIBUTES)
             .agg(*[F.sort_array(F.flatten(F.collect_list(F.when(F.col("key.size") == s, F.col("ids"))))).alias(f"same_{s}") for s in sizes]))
    nearest = F.slice(F.array_distinct(F.concat(*[f"same_{s}" for s in sizes])), 1, k + 1)
    similarity = reduce(lambda rest, s: F.when(F.array_contains(f"same_{s}", F.col("similar_user_id")), s / len(sizes)).otherwise(rest),
                        reversed(sizes), F.lit(0.0))
    others = F.slice(F.array_remove("nearest", F.col("user_id")), 1, k)
    return (users.join(found.withColumn("nearest", nearest), DEMOGRAPHIC_ATTRIBUTES)
            .select("user_id", F.posexplode(others).alias("rank", "similar_user_id"), *[f"same_{s}" for s in sizes])
            .select("user_id", (F.col("rank") + 1).alias("rank"), "similar_user_id", similarity.alias("similarity")))


def demographic_similarity_summary(users: DataFrame) -> DataFrame:
    """Number of user pairs for each pair of groups and number of equal attributes.

    A group is a gender, age and occupation, so there are only as many as these codes
    allow.  Pairs are counted from group sizes, and those with equal zip codes from the
    sizes per zip code.
    """

    def side(counts: DataFrame, name: str) -> DataFrame:
        return counts.withColumnsRenamed({c: f"{c}_{name}" for c in [*GROUP, "n"]})

    names = [f"{c}_{s}" for s in "ab" for c in GROUP]
    first, second = (F.struct(*[F.col(f"{c}_{s}").alias(c) for c in GROUP]) for s in "ab")
    n_pairs = F.when(first == second, F.col("n_a") * (F.col("n_a") - 1) / 2).otherwise(F.col("n_a") * F.col("n_b")).cast("bigint")

    groups = users.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))
    codes = groups.agg(*[F.collect_set(c).alias(c) for c in GROUP]).first()  # the few values of three code columns
    every = side(groups, "a")
    for column in GROUP:
        every = every.withColumn(f"{column}_b", F.explode(F.array(*map(F.lit, codes[column])).cast("array<string>")))
    every = every.join(side(groups, "b"), [f"{c}_b" for c in GROUP]).filter(first <= second).select(*names, n_pairs.alias("n_all"))

    local = users.groupBy("zipcode", *GROUP).agg(F.count(F.lit(1)).alias("n"))
    near = (side(local, "a").join(side(local, "b"), "zipcode").filter(first <= second)
            .groupBy(*names).agg(F.sum(n_pairs).alias("n_near")))

    equal = reduce(lambda a, b: a + b, [(F.col(f"{c}_a") == F.col(f"{c}_b")).cast("int") for c in GROUP])
    n_near = F.coalesce("n_near", F.lit(0).cast("bigint"))
    counts = F.inline(F.array(F.struct(equal.alias("matching"), (F.col("n_all") - n_near).alias("n_pairs")),
                              F.struct((equal + 1).alias("matching"), n_near.alias("n_pairs"))))
    return every.join(near, names, "left").select(*names, counts).filter("n_pairs > 0")
