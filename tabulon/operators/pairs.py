"""Joins whose output explodes on a few keys, split so no task owns a whole hot key.

A join on a key held by m rows on one side and k on the other emits m * k rows in
the single task that owns the key.  Adaptive skew handling only looks at input
sizes, so a key with a modest input but a huge output (a genre shared by thousands
of titles, a title every user rated) stays in one task.  Here such keys are found
from per-key row counts, and both sides of a hot key are cut into blocks; each pair
of blocks is its own task key, so the output is unchanged and no task key emits more
than about hot_rows * hot_rows rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = ["_left_block", "_right_block"]
SMALL_TABLE_ROWS = 10_000
PAIRS_PER_TASK = 4_000_000


def hot_key_blocks(left: DataFrame, right: DataFrame, keys: Sequence[str], hot_rows: int) -> DataFrame:
    """Every key with more than ``hot_rows`` rows on a side, and its blocks per side.

    The table is broadcast if it holds at most SMALL_TABLE_ROWS keys, else joined as usual.
    """
    sizes = [df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)) for df, name in ((left, "_m"), (right, "_k"))]
    hot = (sizes[0].join(sizes[1], list(keys)).filter((F.col("_m") > hot_rows) | (F.col("_k") > hot_rows))
           .select(*keys, F.ceil(F.col("_m") / hot_rows).cast("int").alias("_lefts"),
                   F.ceil(F.col("_k") / hot_rows).cast("int").alias("_rights")))
    rows = hot.limit(SMALL_TABLE_ROWS + 1).collect()
    if len(rows) > SMALL_TABLE_ROWS:
        return hot
    return F.broadcast(left.sparkSession.createDataFrame(rows, hot.schema))


def spread_join(left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str,
                hot_rows: int = 10_000) -> DataFrame:
    """``left.join(right, keys)`` with both sides of hot keys split into blocks.

    ``spread_by`` is a left column whose hash scatters a hot key's left rows; right rows
    are scattered by all their columns.
    """
    hot = hot_key_blocks(left, right, keys, hot_rows)
    lefts, rights = (F.coalesce(F.col(c), F.lit(1)) for c in ("_lefts", "_rights"))

    def every(blocks):
        return F.explode(F.sequence(F.lit(0), blocks - 1))

    other = [c for c in right.columns if c not in keys] or list(keys)
    lt = (left.join(hot, list(keys), "left").withColumn(BLOCKS[0], F.pmod(F.hash(spread_by), lefts))
          .withColumn(BLOCKS[1], every(rights)).drop("_lefts", "_rights"))
    rt = (right.join(hot, list(keys), "left").withColumn(BLOCKS[1], F.pmod(F.hash(*other), rights))
          .withColumn(BLOCKS[0], every(lefts)).drop("_lefts", "_rights"))
    return lt.join(rt, [*keys, *BLOCKS]).drop(*BLOCKS)


def co_occurring_pairs(df: DataFrame, key: str, item: str, weight: str | None = None,
                       hot_rows: int = 10_000) -> DataFrame:
    """(item_a, item_b, n_shared, dot) over unordered pairs of distinct items sharing ``key``.

    ``dot`` is the sum over shared keys of weight_a * weight_b (NULL without a
    weight).  Partial aggregation after the join sums each task's pairs before the
    shuffle on (item_a, item_b).
    """
    w = F.col(weight) if weight else F.lit(None).cast("double")
    a = df.select(key, F.col(item).alias("item_a"), w.alias("w_a"))
    b = df.select(key, F.col(item).alias("item_b"), w.alias("w_b"))
    joined = spread_join(a, b, [key], "item_a", hot_rows).filter(F.col("item_a") < F.col("item_b"))
    return joined.groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("n_shared"), F.sum(F.col("w_a") * F.col("w_b")).alias("dot"))


def summed_products(df: DataFrame, key: str, item: str, weight: str, counts: DataFrame, hot_rows: int = 10_000) -> DataFrame:
    """(item_a, item_b, dot): every two distinct items sharing ``key``, once, with the sum of their weights' products.

    An item has one row for each key, and ``counts`` (item, n) says for how many.  The items of
    a key are listed from the rarest to the commonest.  Each is sent with the list behind it
    to the task that adds up its pairs.  So a pair travels once, as a place in two packed
    arrays, and a very common item doesn't gather the pairs of all others.  The lists of keys
    with more than ``hot_rows`` items are taken apart by several tasks.
    """
    spark = df.sparkSession
    lengths = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    longest, pairs = lengths.agg(F.coalesce(F.max("n"), F.lit(0)), F.coalesce(F.sum(F.col("n") * F.col("n") / 2), F.lit(0.0))).first()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(pairs) // PAIRS_PER_TASK)

    listed = (df.join(counts.select(item, "n"), item).groupBy(key)
              .agg(F.sort_array(F.collect_list(F.struct("n", item, weight))).alias("row"))
              .select(key, F.col(f"row.{item}").alias("items"), F.col(f"row.{weight}").alias("weights"))
              .filter(F.size("items") > 1))
    last = F.size("items") - 1
    if longest > hot_rows:
        listed = listed.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((last - 1) / hot_rows).cast("int")))).repartition(key, "block")
        first = F.col("block") * hot_rows + 1
        places = F.sequence(first, F.least(first + (hot_rows - 1), last))
    else:
        places = F.sequence(F.lit(1), last)
    rest = [F.slice(c, F.col("place") + 1, F.size("items")).alias(c) for c in ("items", "weights")]
    dealt = (listed.withColumn("place", F.explode(places))
             .select(F.element_at("items", F.col("place")).alias("item_a"), F.element_at("weights", F.col("place")).alias("weight_a"), *rest)
             .repartition(tasks, "item_a"))
    return (dealt.select("item_a", "weight_a", F.inline(F.arrays_zip("items", "weights")).alias("item_b", "weight_b"))
            .groupBy("item_a", "item_b").agg(F.sum(F.col("weight_a") * F.col("weight_b")).alias("dot")))
