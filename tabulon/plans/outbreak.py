"""Outbreak counts: align two country sources, union them without repeats, summarise.

The endemic source has no region; it gains an all-NULL region column that is then
filled with 'Africa' where NULL, so both sources share (region, country,
confirmed_cases) and a set union removes rows repeated within or across them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import top_k
from ..operators.clean import add_column, backfill_nulls
from ..session import new_run_dir
from ..sources.storage import create_table_as
from ..sources.tables import scan_table

CASE_COLUMNS = ["region", "country", "confirmed_cases"]


def combine_cases(nonafrica: DataFrame, africa: DataFrame) -> DataFrame:
    """Distinct union of both sources on (region, country, confirmed_cases)."""
    regioned = backfill_nulls(add_column(africa, "region", "string"), "region", "Africa")
    return (nonafrica.select(*CASE_COLUMNS)
            .unionByName(regioned.select(*CASE_COLUMNS))
            .distinct())


def death_percentage(africa: DataFrame) -> DataFrame:
    """Per endemic row with deaths, deaths as a share of confirmed + suspected cases.

    Exact decimal division, rounded half up to one place; a NULL or zero total gives
    NULL instead of an error.
    """
    total = F.col("confirmed_cases") + F.col("suspected_cases")
    share = F.round(F.col("deaths").cast("decimal(20,0)") * F.lit(100)
                    / F.col("total_cases").cast("decimal(20,0)"), 1)
    return (africa.filter(F.col("deaths") != 0)
            .select("country", total.alias("total_cases"), "deaths")
            .withColumn("death_percentage",
                        F.when(F.col("total_cases") != 0, share).cast("decimal(20,1)")))


def nonafrica_rows_by_region(nonafrica: DataFrame) -> DataFrame:
    """Source rows per region (rows, not cases), most first."""
    return (nonafrica.groupBy("region").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.col("n_rows").desc(), F.col("region").asc_nulls_last()))


def top_countries_by_cases(cases: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("confirmed_cases").desc_nulls_last(), F.col("country").asc_nulls_last()]
    return top_k(cases, order, k).select("rank", "country", "confirmed_cases")


def cases_by_region(cases: DataFrame) -> DataFrame:
    return (cases.groupBy("region").agg(F.sum("confirmed_cases").cast("bigint").alias("total_cases"))
            .orderBy(F.col("region").asc_nulls_last()))


def countries_by_region(cases: DataFrame) -> DataFrame:
    return (cases.groupBy("region").agg(F.count(F.lit(1)).alias("n_countries"))
            .orderBy(F.col("region").asc_nulls_last()))


def endemic_country_counts(cases: DataFrame) -> DataFrame:
    label = F.when(F.col("region") == "Africa", "Endemic").otherwise("Non-endemic")
    return (cases.groupBy(label.alias("classification")).agg(F.count(F.lit(1)).alias("n_countries"))
            .orderBy("n_countries"))


# ---- jobs ---------------------------------------------------------------------------

def _combined(spark: SparkSession, root: str) -> DataFrame:
    return combine_cases(scan_table(spark, root, "cases_nonafrica"),
                         scan_table(spark, root, "cases_africa"))


def run_build_combined_cases(spark, root):
    """Build and store the combined country table; returns the stored rows."""
    path = new_run_dir(spark, "combined_cases") + "/cases_all"
    return create_table_as(_combined(spark, root), path)


def run_africa_death_percentage(spark, root):
    return death_percentage(scan_table(spark, root, "cases_africa"))


def run_nonafrica_rows_by_region(spark, root):
    return nonafrica_rows_by_region(scan_table(spark, root, "cases_nonafrica"))


def run_top_countries_by_cases(spark, root): return top_countries_by_cases(_combined(spark, root))
def run_cases_by_region(spark, root): return cases_by_region(_combined(spark, root))
def run_countries_by_region(spark, root): return countries_by_region(_combined(spark, root))
def run_endemic_country_counts(spark, root): return endemic_country_counts(_combined(spark, root))


# ---- SQL of the expected results (DuckDB dialect) for tests -------------------------------------

COMBINED_CASES_SQL = """
SELECT DISTINCT region, country, confirmed_cases FROM (
  SELECT region, country, confirmed_cases FROM cases_nonafrica
  UNION ALL
  SELECT 'Africa' AS region, country, confirmed_cases FROM cases_africa)"""

BUILD_COMBINED_CASES_SQL = COMBINED_CASES_SQL
AFRICA_DEATH_PERCENTAGE_SQL = """
WITH t AS (SELECT country, confirmed_cases + suspected_cases AS total_cases, deaths
           FROM cases_africa WHERE deaths <> 0)
SELECT country, total_cases, deaths,
       CASE WHEN total_cases <> 0 THEN
         CAST(CAST((2000 * deaths + total_cases) // (2 * total_cases) AS DECIMAL(38,0))
              * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(20,1)) END AS death_percentage
FROM t"""
NONAFRICA_ROWS_BY_REGION_SQL = "SELECT region, count(*) AS n_rows FROM cases_nonafrica GROUP BY region"
TOP_COUNTRIES_BY_CASES_SQL = f"""
WITH c AS ({COMBINED_CASES_SQL})
SELECT CAST(row_number() OVER (ORDER BY confirmed_cases DESC, country) AS INTEGER) AS rank,
       country, confirmed_cases
FROM c ORDER BY confirmed_cases DESC, country LIMIT 10"""
CASES_BY_REGION_SQL = f"""
WITH c AS ({COMBINED_CASES_SQL})
SELECT region, CAST(sum(confirmed_cases) AS BIGINT) AS total_cases FROM c GROUP BY region"""
COUNTRIES_BY_REGION_SQL = f"""
WITH c AS ({COMBINED_CASES_SQL})
SELECT region, count(*) AS n_countries FROM c GROUP BY region"""
ENDEMIC_COUNTRY_COUNTS_SQL = f"""
WITH c AS ({COMBINED_CASES_SQL})
SELECT CASE WHEN region = 'Africa' THEN 'Endemic' ELSE 'Non-endemic' END AS classification,
       count(*) AS n_countries
FROM c GROUP BY 1"""
