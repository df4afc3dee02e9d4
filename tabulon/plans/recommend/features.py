"""Holdout split, training ratings and the genre and demographic features."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...sources.storage import create_table_as
from ..ratings import genre_labels

DEMOGRAPHIC_ATTRIBUTES = ["gender", "age", "occupation", "zipcode"]
STORED_COLUMNS = ["user_id", "movie_id", "title", "genres", "rating", "side"]


def split_ratings(e: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Tag each enriched row 'test' or 'train' from a hash of (seed, user, movie).

    The first 8 hex digits of md5('<seed>:<user_id>:<movie_id>') mod 100 below
    100 * test_size mean test: repeatable, independent of partitioning, and every
    row of one (user, movie) lands on the same side.
    """
    key = F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"),
                      F.col("movie_id").cast("string"))
    bucket = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % 100
    return e.withColumn("side", F.when(bucket < int(round(test_size * 100)), "test").otherwise("train"))


def training_ratings(split: DataFrame) -> DataFrame:
    """r(u, i): mean of the user's training rows for the title."""
    train = split.filter(F.col("side") == "train")
    return train.groupBy("user_id", "title").agg(F.avg("rating").alias("r"))


def title_genres(e: DataFrame) -> DataFrame:
    """Multi-hot title features: (title, genre), genres pooled over movies sharing a title."""
    lists = e.select("title", "genres").distinct()
    return lists.select("title", F.explode(genre_labels(F.col("genres"))).alias("genre")).distinct()


def genre_set_sizes(tg: DataFrame) -> DataFrame:
    return tg.groupBy("title").agg(F.count(F.lit(1)).alias("n_genres"))


def user_demographics(e: DataFrame) -> DataFrame:
    """Distinct rating users with their four demographic attributes."""
    return e.select("user_id", *DEMOGRAPHIC_ATTRIBUTES).distinct()


def one_hot_demographics(users: DataFrame) -> DataFrame:
    """One-hot user features as (user_id, attribute, value) rows."""
    return users.unpivot(["user_id"], DEMOGRAPHIC_ATTRIBUTES, "attribute", "value")


@dataclass
class RecommenderModel:
    """Everything the predictors read, built lazily from the enriched rows."""

    split: DataFrame          # enriched rows with a side column
    train: DataFrame          # (user_id, title, r)
    title_genres: DataFrame   # (title, genre) over all enriched rows
    genre_sizes: DataFrame    # (title, n_genres)
    users: DataFrame          # (user_id, gender, age, occupation, zipcode)
    hot_rows: int = 2_000     # rows per key above which pair joins are split

    @classmethod
    def fit(cls, e: DataFrame, test_size: float = 0.2, seed: int = 42,
            hot_rows: int = 2_000) -> "RecommenderModel":
        return cls.from_split(split_ratings(e, test_size, seed), hot_rows)

    @classmethod
    def from_split(cls, split: DataFrame, hot_rows: int = 2_000, users: DataFrame | None = None) -> "RecommenderModel":
        """Build from enriched rows that already carry a 'train' / 'test' side column.

        With ``users`` given, the rows need not carry the users' attributes."""
        tg = title_genres(split)
        return cls(split=split, train=training_ratings(split), title_genres=tg, genre_sizes=genre_set_sizes(tg),
                   users=user_demographics(split) if users is None else users, hot_rows=hot_rows)

    def stored(self, path: str, training: bool = True) -> "RecommenderModel":
        """Write the split rows once as parquet under ``path`` and rebuild the model on
        the stored copy: every branch of a scoring plan then scans that table (with
        column pruning) instead of recomputing the enrichment joins, and lineage is cut.
        Users are a table of their own, so their attributes aren't repeated on every row;
        of ``users``, only those with a row are kept.

        With ``training``, the mean training ratings and the titles' genres are stored too,
        for plans that read them in several branches."""
        split = create_table_as(self.split.select(*STORED_COLUMNS), f"{path}/split")
        users = create_table_as(self.users.join(split.select("user_id").distinct(), "user_id", "left_semi"), f"{path}/users")
        model = RecommenderModel.from_split(split, self.hot_rows, users)
        if not training:
            return model
        genres = create_table_as(model.title_genres, f"{path}/title_genres")
        return replace(model, train=create_table_as(model.train, f"{path}/train"), title_genres=genres,
                       genre_sizes=genre_set_sizes(genres))

    def test_pairs(self) -> DataFrame:
        return self.split.filter(F.col("side") == "test").select("user_id", "title").distinct()


def rating_lists(train: DataFrame) -> DataFrame:
    """(user_id, titles, ratings): each user's row of the sparse rating matrix, titles in
    code-point order.  A row is at most as long as the catalogue."""
    row = F.sort_array(F.collect_list(F.struct("title", "r")))
    return (train.groupBy("user_id").agg(row.alias("row"))
            .select("user_id", F.col("row.title").alias("titles"), F.col("row.r").alias("ratings")))


def rating_matrix(rows: DataFrame, titles: list[str] | None = None) -> DataFrame:
    """Mean rating per (user, title); with ``titles`` (a caller-bounded list) a wide table
    with one column per title and 0 where the user did not rate it."""
    long = rows.groupBy("user_id", "title").agg(F.avg("rating").alias("rating"))
    if titles is None:
        return long
    return long.groupBy("user_id").pivot("title", list(titles)).agg(F.first("rating")).fillna(0.0)
