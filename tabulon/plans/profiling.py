"""Profiles of the rating sources and the enriched table, before and after cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from ..operators.profile import (approx_describe_numeric, describe_categorical, describe_numeric,
                                 table_profile)
from ..session import new_run_dir
from ..sources.schemas import SCHEMAS
from .ratings import (ENRICHED_COLUMNS, ENRICHED_SQL, JOINED_RATINGS_SQL, complete_rows,
                      join_rating_sources, read_rating_sources)

ENRICHED_NUMERIC = ["movie_id", "user_id", "rating"]
LOCATION_NUMERIC = ["latitude", "longitude", "estimated_population"]
ENRICHED_CATEGORICAL = ["title", "gender", "age", "occupation", "zipcode", "state"]


def run_profile_inputs(spark, root):
    """Shape, types, NULLs and repeats of each rating source, the joined table and the
    enriched rows."""
    r, m, u, loc = read_rating_sources(spark, root)
    joined = join_rating_sources(r, m, u, loc)
    tables = {"ratings": r, "movies": m, "users": u, "location": loc, "joined": joined,
              "enriched": complete_rows(joined)}
    parts = [table_profile(df, name) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def run_describe_numeric(spark, root):
    r, m, u, loc = read_rating_sources(spark, root)
    e = complete_rows(join_rating_sources(r, m, u, loc))
    run = new_run_dir(spark, "describe_numeric")
    return (describe_numeric(e, ENRICHED_NUMERIC, f"{run}/enriched_counts")
            .withColumn("table_name", F.lit("enriched"))
            .unionByName(describe_numeric(loc, LOCATION_NUMERIC, f"{run}/location_counts")
                         .withColumn("table_name", F.lit("location")))
            .select("table_name", "column_name", "n", "mean", "std", "min", "q25", "q50", "q75",
                    "max"))


def run_approx_describe_numeric(spark, root):
    r, m, u, loc = read_rating_sources(spark, root)
    return approx_describe_numeric(complete_rows(join_rating_sources(r, m, u, loc)), ENRICHED_NUMERIC)


def run_describe_categorical(spark, root):
    r, m, u, loc = read_rating_sources(spark, root)
    return describe_categorical(complete_rows(join_rating_sources(r, m, u, loc)), ENRICHED_CATEGORICAL)


# ---- SQL of the expected results (DuckDB dialect) for tests -------------------------------------

_SPARK_TYPE_NAMES = {"StringType()": "string", "LongType()": "bigint", "IntegerType()": "int",
                     "DoubleType()": "double", "DateType()": "date", "BooleanType()": "boolean"}
_ENRICHED_TYPES = dict(zip(ENRICHED_COLUMNS, ["bigint", "string", "string", "bigint", "int",
                                              "string", "string", "string", "string", "string"]))


def _profile_sql(name: str, source: str, types: dict) -> str:
    cols = list(types)
    nulls = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_{i}" for i, c in enumerate(cols))
    col_list = ", ".join(cols)
    stats = (f"SELECT count(*) AS row_count, {nulls}, "
             f"(SELECT count(*) FROM (SELECT DISTINCT {col_list} FROM ({source}))) AS d FROM ({source})")
    rows = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, '{t}' AS data_type, n_{i} AS null_count, "
        f"row_count, CAST({len(cols)} AS INTEGER) AS column_count, row_count - d AS duplicate_rows FROM s"
        for i, (c, t) in enumerate(types.items()))
    return f"SELECT * FROM (WITH s AS ({stats}) {rows})"


def _types_of(table: str) -> dict:
    return {f.name: _SPARK_TYPE_NAMES[repr(f.dataType)] for f in SCHEMAS[table].fields}


PROFILE_INPUTS_SQL = " UNION ALL ".join(
    [_profile_sql(t, f"SELECT * FROM {t}", _types_of(t)) for t in ("ratings", "movies", "users", "location")]
    + [_profile_sql("joined", JOINED_RATINGS_SQL, _ENRICHED_TYPES),
       _profile_sql("enriched", ENRICHED_SQL, _ENRICHED_TYPES)])


def _numeric_sql(table_name: str, source: str, cols) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM ({source})" for c in cols)
    return f"""
SELECT '{table_name}' AS table_name, column_name, count(value) AS n, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM ({parts}) GROUP BY column_name"""


DESCRIBE_NUMERIC_SQL = (_numeric_sql("enriched", ENRICHED_SQL, ENRICHED_NUMERIC) + " UNION ALL "
                        + _numeric_sql("location", "SELECT * FROM location", LOCATION_NUMERIC))

_CATEGORICAL_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM e" for c in ENRICHED_CATEGORICAL)
DESCRIBE_CATEGORICAL_SQL = f"""
WITH e AS ({ENRICHED_SQL}),
v AS (SELECT column_name, value, count(*) AS cnt FROM ({_CATEGORICAL_PARTS}) WHERE value IS NOT NULL
      GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) AS rn FROM v)
SELECT column_name, CAST(sum(cnt) AS BIGINT) AS n, count(*) AS n_distinct,
       max(CASE WHEN rn = 1 THEN value END) AS top, max(CASE WHEN rn = 1 THEN cnt END) AS freq
FROM r GROUP BY column_name"""
