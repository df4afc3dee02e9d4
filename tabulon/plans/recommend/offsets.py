"""A rating model of offsets: how titles, users and users' genres differ from the mean rating.

Offsets are fitted one after the other to what the earlier ones leave over.  Each is a
damped mean, so that a title or user with few ratings stays close to what is known without
it.  Fitting takes one grouped sum per kind of offset; the model is a folder of small tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ...sources.storage import create_table_as
from .features import title_genres

#: Ratings that count as lying at the mean, beside those of the title, user or user's genre.
TITLE_DAMPING, USER_DAMPING, TASTE_DAMPING = 5, 10, 20
TABLES = ("mean", "titles", "users", "tastes")


def damped(rest: str, damping: int) -> Column:
    return F.sum(rest) / (F.sum("n") + damping)


@dataclass
class RatingOffsets:
    """A fitted model, read from the tables of its folder."""

    mean: DataFrame    # (mean)
    titles: DataFrame  # (title, genres, title_offset)
    users: DataFrame   # (user_id, user_offset)
    tastes: DataFrame  # (user_id, genre, taste)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingOffsets":
        return cls(*[spark.read.parquet(f"{path}/{name}") for name in TABLES])

    def predict(self, pairs: DataFrame) -> DataFrame:
        """(user_id, title, prediction) of distinct pairs; an unknown user or title has offset 0."""
        mean = self.mean.first()[0]
        known = (pairs.select("user_id", "title").distinct().join(self.titles, "title", "left")
                 .select("user_id", "title", "title_offset", F.explode_outer("genres").alias("genre")))
        tasted = (known.join(self.tastes, ["user_id", "genre"], "left").groupBy("user_id", "title")
                  .agg(F.first("title_offset").alias("title_offset"), F.avg(F.coalesce("taste", F.lit(0.0))).alias("taste")))
        offsets = [F.coalesce(c, F.lit(0.0)) for c in ("title_offset", "user_offset", "taste")]
        return tasted.join(self.users, "user_id", "left").select("user_id", "title", (F.lit(mean) + sum(offsets[1:], offsets[0])).alias("prediction"))


def fit_offsets(train: DataFrame, path: str) -> RatingOffsets:
    """Fit the model to rating rows (user_id, title, genres, rating) and store it under ``path``.

    Without any rows every prediction is 0.
    """
    spark = train.sparkSession
    create_table_as(train.agg(F.coalesce(F.avg("rating"), F.lit(0.0)).alias("mean")), f"{path}/mean")
    mean = spark.read.parquet(f"{path}/mean").first()[0]
    pairs = create_table_as(train.groupBy("user_id", "title").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(mean)).alias("rest")), f"{path}/pairs")

    genres = title_genres(train).groupBy("title").agg(F.collect_set("genre").alias("genres"))
    titles = create_table_as(pairs.groupBy("title").agg(damped("rest", TITLE_DAMPING).alias("title_offset"))
                             .join(genres, "title").select("title", "genres", "title_offset"), f"{path}/titles")
    rest = pairs.join(titles, "title").withColumn("rest", F.col("rest") - F.col("n") * F.col("title_offset"))
    users = create_table_as(rest.groupBy("user_id").agg(damped("rest", USER_DAMPING).alias("user_offset")), f"{path}/users")
    rest = rest.join(users, "user_id").withColumn("rest", F.col("rest") - F.col("n") * F.col("user_offset"))
    create_table_as(rest.select("user_id", F.explode("genres").alias("genre"), "n", "rest").groupBy("user_id", "genre")
                    .agg(damped("rest", TASTE_DAMPING).alias("taste")), f"{path}/tastes")
    return RatingOffsets.load(spark, path)
