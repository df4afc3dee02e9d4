"""Profiling operators: shape, NULLs, repeated rows, numeric and categorical summaries.

Each profile is one or two aggregations over the table; wide statistics are computed
on an unpivoted (column_name, value) view so one grouped aggregate covers every
column, and hot values are pre-counted inside each task before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.storage import create_table_as


def unpivot_values(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    """(column_name, value) rows, one per input row and column."""
    return df.select([F.col(c).cast(value_type).alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value")


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: Spark SQL type, NULL count, and the table's rows, columns and repeats.

    Rows are first grouped on every column (NULL equal to NULL); the distinct-row
    count, the row count and every NULL count then come from one aggregate over the
    groups, so the table is shuffled once.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    stats = grouped.agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
          .alias(f"_null_{i}") for i, c in enumerate(cols)])
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                 F.col(f"_null_{i}").alias("null_count"))
        for i, (c, t) in enumerate(df.dtypes)])
    return stats.select(
        F.lit(table_name).alias("table_name"), F.inline(per_column),
        F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
        F.lit(len(cols)).cast("int").alias("column_count"),
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows")).alias("duplicate_rows"))


QUANTILES = [0.25, 0.5, 0.75]


def value_counts(long: DataFrame) -> DataFrame:
    """(column_name, value, c): copies of each distinct non-NULL value."""
    return (long.filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c")))


def ranks_of_counts(counts: DataFrame) -> DataFrame:
    """(column_name, value, start, end): each distinct value of a column and the 0-based
    ranks [start, end) its copies take in ascending order, from (column_name, value, c).

    Values are cut into ranges, ranked inside each range with a running sum, and offset by
    the counts of the same column in earlier ranges, so no task sees a whole column.  The
    cut comes from a sample, so it is stored once and read by both steps.
    """
    ranged = create_table_as(counts.repartitionByRange("column_name", "value")
                             .withColumn("_p", F.spark_partition_id()), new_run_dir(counts.sparkSession, "value_ranges"))
    inside = Window.partitionBy("_p", "column_name").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = ranged.withColumn("_run", F.sum("c").over(inside))
    sizes = ranged.groupBy("_p", "column_name").agg(F.sum("c").alias("_n"))
    offsets = sizes.select("_p", "column_name", (F.sum("_n").over(
        Window.partitionBy("column_name").orderBy("_p")) - F.col("_n")).alias("_off"))
    ranked = running.join(F.broadcast(offsets), ["_p", "column_name"])
    end = F.col("_off") + F.col("_run")
    return ranked.select("column_name", "value", (end - F.col("c")).alias("start"), end.alias("end"))


def exact_quantiles(long: DataFrame, fractions=QUANTILES, store: str | None = None) -> DataFrame:
    """(column_name, q0, q1, ...) by linear interpolation at position p * (n - 1).

    Distinct-value counts are computed once (written to ``store`` when given, so the
    input is not recomputed); column sizes decide which ranks are needed, and the
    values holding them are picked from the ranked counts with a plain filter.
    """
    counts = value_counts(long)
    if store is not None:
        counts.write.mode("errorifexists").parquet(store)
        counts = long.sparkSession.read.parquet(store)
    n_by_col = {r["column_name"]: r["n"] for r in counts.groupBy("column_name")
                .agg(F.sum("c").alias("n")).collect()}
    if not n_by_col:
        return long.sparkSession.createDataFrame(
            [], "column_name string, " + ", ".join(f"q{i} double" for i in range(len(fractions))))
    wanted = {(c, r) for c, n in n_by_col.items() for p in fractions
              for r in (int(math.floor(p * (n - 1))), int(math.ceil(p * (n - 1))))}
    ranks = ranks_of_counts(counts)
    hit = None
    for c, r in wanted:
        cond = (F.col("column_name") == c) & (F.col("start") <= r) & (F.col("end") > r)
        hit = cond if hit is None else hit | cond
    picked = ranks.filter(hit).select("column_name", "value", "start", "end")
    aggs = []
    for i, p in enumerate(fractions):
        pos = {c: p * (n - 1) for c, n in n_by_col.items()}

        def at(rank_of):
            expr = None
            for c, x in pos.items():
                r = rank_of(x)
                cond = (F.col("column_name") == c) & (F.col("start") <= r) & (F.col("end") > r)
                expr = F.when(cond, F.col("value")) if expr is None else expr.when(cond, F.col("value"))
            return F.max(expr)

        frac = None
        for c, x in pos.items():
            w = F.when(F.col("column_name") == c, F.lit(x - math.floor(x)))
            frac = w if frac is None else frac.when(F.col("column_name") == c, F.lit(x - math.floor(x)))
        lo, hi = at(lambda x: int(math.floor(x))), at(lambda x: int(math.ceil(x)))
        aggs.append((lo + (hi - lo) * F.max(frac)).alias(f"q{i}"))
    return picked.groupBy("column_name").agg(*aggs)


def every_column(df: DataFrame, cols: Sequence[str], found: DataFrame, counts: list[str]) -> DataFrame:
    """``found`` with a row for each of ``cols``, counts 0 where a column has no values."""
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, counts)


def describe_numeric(df: DataFrame, cols: Sequence[str], store: str | None = None) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per column.

    Quartiles are exact and distributed (``exact_quantiles``): no task holds a
    column's values.  ``store`` is a fresh folder for the intermediate value counts.
    """
    long = unpivot_values(df, cols, "double")
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, store=store).select("column_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"),
                                     F.col("q2").alias("q75"))
    return every_column(df, cols, agg.join(q, "column_name", "left"), ["n"]).select(
        "column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_describe_numeric(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count, mean and extremes; quartiles from a fixed-size quantile sketch
    (rank error at most n / accuracy), so no task holds a column's values."""
    long = unpivot_values(df, cols, "double")
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.min("value").alias("min"),
        F.percentile_approx("value", QUANTILES, accuracy).alias("_q"), F.max("value").alias("max"))
    return every_column(df, cols, agg, ["n"]).select("column_name", "n", "mean", "min", F.col("_q")[0].alias("q25"),
                      F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL count, distinct count, most frequent value (ties: smallest) and its count."""
    long = unpivot_values(df, cols, "string").filter(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("value")))
    agg = per_value.groupBy("column_name").agg(
        F.sum("cnt").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_distinct"),
        best.alias("_top"))
    return every_column(df, cols, agg, ["n", "n_distinct"]).select("column_name", "n", "n_distinct", F.col("_top.value").alias("top"),
                      (-F.col("_top.neg")).alias("freq"))
