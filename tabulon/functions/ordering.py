"""Top-k and ranked reports.

A top-k is ``orderBy(...).limit(k)``, which Spark plans as TakeOrderedAndProject:
each task keeps its own k best rows and only those k-per-task rows travel, so the
report never sorts or shuffles the whole table.  Ranks are numbered afterwards
over the k survivors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows under ``order`` with a gap-free 1-based rank column."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def two_sided(df: DataFrame, measure: str, tie: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Parts 'top' (largest measure) and 'bottom' (smallest), ties to the smaller ``tie``."""
    top = top_k(df, [F.col(measure).desc_nulls_last(), F.col(tie).asc_nulls_last()], k, rank_col)
    bottom = top_k(df, [F.col(measure).asc_nulls_last(), F.col(tie).asc_nulls_last()], k, rank_col)
    return (top.withColumn("part", F.lit("top"))
            .unionByName(bottom.withColumn("part", F.lit("bottom"))))


def min_struct_by_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                        carry: Sequence[str]) -> DataFrame:
    """One row per group: the row that sorts first under ``order`` (ascending fields).

    Expressed as ``min(struct(order..., carry...))`` so the choice is a partial /
    final aggregate: a hot group is pre-reduced inside every task before the shuffle.
    """
    fields = [c.alias(f"_k{i}") for i, c in enumerate(order)] + [F.col(c).alias(c) for c in carry]
    best = df.groupBy(*group).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*group, *[F.col(f"_best.{c}").alias(c) for c in carry])
