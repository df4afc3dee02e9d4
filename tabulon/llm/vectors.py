"""Exact nearest vectors by inner product with a vector-approximation file.

Each component is stored a second time as a coarse cell number.  A scan over the cells
gives a lower and an upper bound of every score; only vectors whose upper bound reaches
the k-th best lower bound are then read exactly, so the result is certain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_documents, stored

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
CELLS = 64  # per component


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): components as floor(scale * x); vectors with NULL or non-finite ones are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("bigint"), lambda t, x: t + x)


def each_block(blocks: int) -> Column:
    """One copy of a row for every block of the other side."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))


def scan_cells(cells: pd.DataFrame, queries: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
    """Vectors of one block that can be among the k best of each query of one block."""
    middle = np.stack(cells["cells"].to_numpy()).astype(np.float64) * width + (width - 1) / 2
    names = cells["class"].to_numpy()
    asked = np.stack(queries["v"].to_numpy()).astype(np.float64)
    found = []
    for i in range(0, len(asked), 256):
        part = asked[i:i + 256]
        score = part @ middle.T
        slack = np.abs(part).sum(axis=1) * (width - 1) / 2
        kth = np.partition(score, -k, axis=1)[:, -k] if score.shape[1] > k else np.full(len(part), -np.inf)
        row, column = np.nonzero(score + slack[:, None] >= (kth - slack)[:, None])
        found.append(pd.DataFrame({"query": queries["class"].to_numpy()[i + row], "class": names[column],
                                   "low": score[row, column] - slack[row], "high": score[row, column] + slack[row]}))
    return pd.concat(found)


def top_matches(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors of every query row.

    ``vectors`` has columns vec_id and v (whole numbers), ``queries`` marks its query rows.
    Ties go to the smaller vec_id.  Equal vectors are searched once: only the k + 1 smallest
    ids of a vector can appear in a result.  Vectors of different length are never compared.
    Rows that repeat a vec_id count once; an empty table gives an empty result.
    """
    vectors = stored(vectors.dropDuplicates(["vec_id"]).filter(F.size("v") > 0), "vectors")
    members = stored(vectors.withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("vec_id")))
                     .filter(F.col("n") <= k + 1), "vector-members")
    classes = members.filter("n = 1").select(F.col("vec_id").alias("class"), "v")
    members = members.join(classes, "v").select("class", "vec_id")
    asked = stored(vectors.filter(queries).join(classes, "v").select(F.col("vec_id").alias("query_id"), "class"), "vector-queries")
    sought = asked.select("class").distinct().join(classes, "class")
    n_classes, most, least = classes.agg(F.count(F.lit(1)), F.max(F.array_max("v")), F.min(F.array_min("v"))).first()
    width = max(1, -(-((most or 0) - (least or 0) + 1) // CELLS))
    blocks, query_blocks = n_classes // BLOCK_VECTORS + 1, sought.count() // BLOCK_QUERIES + 1

    size = F.size("v").alias("size")
    block = F.pmod(F.xxhash64("class"), F.lit(blocks)).alias("block")
    query_block = F.pmod(F.xxhash64("class"), F.lit(query_blocks)).alias("query_block")
    cells = F.transform("v", lambda x: F.floor(x / width).cast("int")).alias("cells")
    left = classes.select(size, block, "class", cells).select("*", each_block(query_blocks).alias("query_block"))
    right = sought.select(size, query_block, "class", "v").select("*", each_block(blocks).alias("block"))
    keys = ["size", "block", "query_block"]

    def scan(key: tuple, cells: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if cells.empty or queries.empty:
            return pd.DataFrame({"query": [], "class": [], "low": [], "high": []})
        return scan_cells(cells, queries, k + 1, width)

    bounds = stored(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        scan, "query bigint, class bigint, low double, high double"), "vector-bounds")
    by_low = Window.partitionBy("query").orderBy(F.desc("low"))
    certain = (bounds.withColumn("n", F.row_number().over(by_low)).filter(F.col("n") <= k + 1)
               .groupBy("query").agg(F.when(F.count(F.lit(1)) > k, F.min("low")).otherwise(float("-inf")).alias("kth")))
    read = bounds.join(certain, "query").filter("high >= kth").select("query", "class")
    exact = (read.join(classes, "class").join(sought.select(F.col("class").alias("query"), F.col("v").alias("q")), "query")
             .select("query", "class", dot(F.col("v"), F.col("q")).alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = exact.join(members, "class").withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1)
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(top.select(F.col("query").alias("class"), "vec_id", "score"), "class").filter("vec_id != query_id")
            .withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_matches(whole_numbers(read_documents(spark, tables_dir, "embeddings")), F.col("vec_id") % 50 == 0)
