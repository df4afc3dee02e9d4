"""Wealth-list exploration: counts, bands, filters and top-k reports over one table.

Every report is a single scan of ``billionaires``; the conditional counts share one
partial/final aggregate, and top-k reports keep only k rows per task.  NULL worth
sorts as the largest value (the list's own convention), ties break by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import min_struct_by_group, top_k
from ..sources.tables import scan_table


def _b(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "billionaires")


# ---- one-row counts ---------------------------------------------------------------

def billionaire_count(b: DataFrame) -> DataFrame:
    """Rows with a name; repeats and namesakes each count."""
    return b.agg(F.count("person_name").alias("total_billionaire_count"))


def total_net_worth(b: DataFrame) -> DataFrame:
    """Sum of worth, NULLs ignored."""
    return b.agg(F.sum("final_worth").cast("bigint").alias("total_net_worth"))


def gender_counts(b: DataFrame) -> DataFrame:
    """Female, male and joint (NULL gender) rows in one pass."""
    g = F.col("gender")
    return b.agg(F.count_if(g == "F").alias("female_count"),
                 F.count_if(g == "M").alias("male_count"),
                 F.count_if(g.isNull()).alias("joint_count"))


def age_band_counts(b: DataFrame) -> DataFrame:
    """60+, 40-59, 18-39 and undisclosed; under-18 ages fall in no band."""
    a = F.col("age")
    return b.agg(F.count_if(a >= 60).alias("senior_adult_count"),
                 F.count_if(a.between(40, 59)).alias("middle_aged_count"),
                 F.count_if(a.between(18, 39)).alias("young_adult_count"),
                 F.count_if(a.isNull()).alias("undisclosed_count"))


def self_made_counts(b: DataFrame) -> DataFrame:
    """True and false flags; unknown flags are in neither count."""
    s = F.col("self_made")
    return b.agg(F.count_if(s).alias("selfmade_count"), F.count_if(~s).alias("contingent_count"))


def self_made_groups(b: DataFrame) -> DataFrame:
    """The same question by label; an unknown flag counts as contingent."""
    label = F.when(F.col("self_made"), "self-made").otherwise("contingent")
    return b.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))


def philanthropy_groups(b: DataFrame) -> DataFrame:
    """Scores 1 to 5 are philanthropic; every other value, NULL included, is not."""
    status = (F.when(F.col("philanthropy_score").between(1, 5), "philanthropic")
              .otherwise("non-philanthropic"))
    return b.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n_rows"))


# ---- filtered lists ---------------------------------------------------------------

def _richest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("final_worth").desc_nulls_first(), F.col("person_name").asc_nulls_last())


def joint_billionaires(b: DataFrame) -> DataFrame:
    """Family or joint holdings (no gender), richest first."""
    return _richest_first(b.filter(F.col("gender").isNull()).select("person_name", "final_worth"))


def under_age(b: DataFrame, max_age: int = 30) -> DataFrame:
    """Persons younger than ``max_age``, richest first."""
    return _richest_first(b.filter(F.col("age") < max_age).select("person_name", "final_worth"))


def under_age_self_made(b: DataFrame, max_age: int = 30) -> DataFrame:
    """Self-made persons younger than ``max_age``, richest first."""
    rows = b.filter((F.col("age") < max_age) & F.col("self_made"))
    return _richest_first(rows.select("person_name", "final_worth"))


def most_philanthropic(b: DataFrame, min_score: int = 4) -> DataFrame:
    """Persons with a score of at least ``min_score``, by score then worth."""
    rows = b.filter(F.col("philanthropy_score") >= min_score)
    return (rows.select("person_name", "final_worth", "philanthropy_score")
            .orderBy(F.col("philanthropy_score").desc(), F.col("final_worth").desc_nulls_first(),
                     F.col("person_name").asc_nulls_last()))


# ---- top-k reports ----------------------------------------------------------------

def top_billionaires(b: DataFrame, k: int = 10) -> DataFrame:
    """The k richest rows; NULL worth first, then by name."""
    order = [F.col("final_worth").desc_nulls_first(), F.col("person_name").asc_nulls_last()]
    return top_k(b.select("person_name", "final_worth"), order, k).select(
        "rank", "person_name", "final_worth")


def _top_groups_by_count(b: DataFrame, key: str, k: int) -> DataFrame:
    counted = b.groupBy(key).agg(F.count(key).alias("n_billionaires"))
    order = [F.col("n_billionaires").desc(), F.col(key).asc_nulls_last()]
    return top_k(counted, order, k).select("rank", key, "n_billionaires")


def _top_groups_by_worth(b: DataFrame, key: str, k: int) -> DataFrame:
    summed = b.groupBy(key).agg(F.sum("final_worth").cast("bigint").alias("net_worth"))
    order = [F.col("net_worth").desc_nulls_first(), F.col(key).asc_nulls_last()]
    return top_k(summed, order, k).select("rank", key, "net_worth")


def top_countries_by_count(b: DataFrame, k: int = 10) -> DataFrame:
    """Countries with the most listed persons; ``count(key)`` gives the NULL group 0."""
    return _top_groups_by_count(b, "country_of_citizenship", k)


def top_countries_by_worth(b: DataFrame, k: int = 10) -> DataFrame:
    """Countries by summed worth; an all-NULL sum ranks first."""
    return _top_groups_by_worth(b, "country_of_citizenship", k)


def top_industries_by_count(b: DataFrame, k: int = 10) -> DataFrame:
    return _top_groups_by_count(b, "category", k)


def top_industries_by_worth(b: DataFrame, k: int = 10) -> DataFrame:
    return _top_groups_by_worth(b, "category", k)


def _extreme_age_by_gender(b: DataFrame, youngest: bool) -> DataFrame:
    """Per gender, the (name, worth) group with the extreme age, ties by name then worth.

    The group with the smallest minimum age is the row with the smallest age, so one
    grouped ``min(struct)`` answers both genders without a window or a full sort.
    """
    rows = b.filter(F.col("gender").isin("M", "F") & F.col("age").isNotNull())
    age_key = F.col("age") if youngest else -F.col("age")
    order = [age_key, F.col("person_name").isNull(), F.col("person_name"),
             F.col("final_worth").isNull(), F.col("final_worth")]
    best = min_struct_by_group(rows, ["gender"], order, ["person_name", "age", "final_worth"])
    return best.select("gender", "person_name", F.col("age").cast("int").alias("age"), "final_worth")


def youngest_by_gender(b: DataFrame) -> DataFrame:
    return _extreme_age_by_gender(b, youngest=True)


def oldest_by_gender(b: DataFrame) -> DataFrame:
    return _extreme_age_by_gender(b, youngest=False)


def richest_by_gender(b: DataFrame) -> DataFrame:
    """Per gender, the name with the largest maximum worth (all-NULL worth counts largest)."""
    rows = b.filter(F.col("gender").isin("M", "F"))
    per_name = rows.groupBy("gender", "person_name").agg(F.max("final_worth").alias("max_worth"))
    order = [F.col("max_worth").isNotNull(), -F.col("max_worth"),
             F.col("person_name").isNull(), F.col("person_name")]
    return min_struct_by_group(per_name, ["gender"], order, ["person_name", "max_worth"])


# ---- jobs over a table folder -------------------------------------------------------

def run_billionaire_count(spark, root): return billionaire_count(_b(spark, root))
def run_total_net_worth(spark, root): return total_net_worth(_b(spark, root))
def run_gender_counts(spark, root): return gender_counts(_b(spark, root))
def run_age_band_counts(spark, root): return age_band_counts(_b(spark, root))
def run_self_made_counts(spark, root): return self_made_counts(_b(spark, root))
def run_self_made_groups(spark, root): return self_made_groups(_b(spark, root))
def run_philanthropy_groups(spark, root): return philanthropy_groups(_b(spark, root))
def run_joint_billionaires(spark, root): return joint_billionaires(_b(spark, root))
def run_under_age(spark, root): return under_age(_b(spark, root))
def run_under_age_self_made(spark, root): return under_age_self_made(_b(spark, root))
def run_most_philanthropic(spark, root): return most_philanthropic(_b(spark, root))
def run_top_billionaires(spark, root): return top_billionaires(_b(spark, root))
def run_top_countries_by_count(spark, root): return top_countries_by_count(_b(spark, root))
def run_top_countries_by_worth(spark, root): return top_countries_by_worth(_b(spark, root))
def run_top_industries_by_count(spark, root): return top_industries_by_count(_b(spark, root))
def run_top_industries_by_worth(spark, root): return top_industries_by_worth(_b(spark, root))
def run_youngest_by_gender(spark, root): return youngest_by_gender(_b(spark, root))
def run_oldest_by_gender(spark, root): return oldest_by_gender(_b(spark, root))
def run_richest_by_gender(spark, root): return richest_by_gender(_b(spark, root))


# ---- SQL of the expected results (DuckDB dialect) for tests -------------------------------------

BILLIONAIRE_COUNT_SQL = "SELECT count(person_name) AS total_billionaire_count FROM billionaires"
TOTAL_NET_WORTH_SQL = "SELECT CAST(sum(final_worth) AS BIGINT) AS total_net_worth FROM billionaires"
GENDER_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE gender = 'F') AS female_count,
       count(*) FILTER (WHERE gender = 'M') AS male_count,
       count(*) FILTER (WHERE gender IS NULL) AS joint_count
FROM billionaires"""
AGE_BAND_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE age >= 60) AS senior_adult_count,
       count(*) FILTER (WHERE age BETWEEN 40 AND 59) AS middle_aged_count,
       count(*) FILTER (WHERE age BETWEEN 18 AND 39) AS young_adult_count,
       count(*) FILTER (WHERE age IS NULL) AS undisclosed_count
FROM billionaires"""
SELF_MADE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE self_made) AS selfmade_count,
       count(*) FILTER (WHERE NOT self_made) AS contingent_count
FROM billionaires"""
SELF_MADE_GROUPS_SQL = """
SELECT CASE WHEN self_made THEN 'self-made' ELSE 'contingent' END AS label, count(*) AS n_rows
FROM billionaires GROUP BY 1"""
PHILANTHROPY_GROUPS_SQL = """
SELECT CASE WHEN philanthropy_score BETWEEN 1 AND 5 THEN 'philanthropic'
            ELSE 'non-philanthropic' END AS status, count(*) AS n_rows
FROM billionaires GROUP BY 1"""
JOINT_BILLIONAIRES_SQL = "SELECT person_name, final_worth FROM billionaires WHERE gender IS NULL"
UNDER_AGE_SQL = "SELECT person_name, final_worth FROM billionaires WHERE age < 30"
UNDER_AGE_SELF_MADE_SQL = """
SELECT person_name, final_worth FROM billionaires WHERE age < 30 AND self_made"""
MOST_PHILANTHROPIC_SQL = """
SELECT person_name, final_worth, philanthropy_score FROM billionaires WHERE philanthropy_score >= 4"""
TOP_BILLIONAIRES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY final_worth DESC NULLS FIRST, person_name ASC NULLS LAST)
            AS INTEGER) AS rank, person_name, final_worth
FROM billionaires
ORDER BY final_worth DESC NULLS FIRST, person_name ASC NULLS LAST LIMIT 10"""


def _top_groups_sql(key: str, measure: str, expr: str, nulls: str) -> str:
    return f"""
WITH g AS (SELECT {key}, {expr} AS {measure} FROM billionaires GROUP BY {key})
SELECT CAST(row_number() OVER (ORDER BY {measure} DESC {nulls}, {key} ASC NULLS LAST) AS INTEGER)
       AS rank, {key}, {measure}
FROM g ORDER BY {measure} DESC {nulls}, {key} ASC NULLS LAST LIMIT 10"""


TOP_COUNTRIES_BY_COUNT_SQL = _top_groups_sql("country_of_citizenship", "n_billionaires",
                                             "count(country_of_citizenship)", "NULLS LAST")
TOP_COUNTRIES_BY_WORTH_SQL = _top_groups_sql("country_of_citizenship", "net_worth",
                                             "CAST(sum(final_worth) AS BIGINT)", "NULLS FIRST")
TOP_INDUSTRIES_BY_COUNT_SQL = _top_groups_sql("category", "n_billionaires", "count(category)",
                                              "NULLS LAST")
TOP_INDUSTRIES_BY_WORTH_SQL = _top_groups_sql("category", "net_worth",
                                              "CAST(sum(final_worth) AS BIGINT)", "NULLS FIRST")


def _extreme_age_sql(agg: str, direction: str) -> str:
    return f"""
WITH g AS (SELECT gender, person_name, final_worth, {agg}(age) AS age FROM billionaires
           WHERE gender IN ('M', 'F') AND age IS NOT NULL GROUP BY gender, person_name, final_worth),
r AS (SELECT *, row_number() OVER (PARTITION BY gender ORDER BY age {direction},
             person_name ASC NULLS LAST, final_worth ASC NULLS LAST) AS rn FROM g)
SELECT gender, person_name, CAST(age AS INTEGER) AS age, final_worth FROM r WHERE rn = 1"""


YOUNGEST_BY_GENDER_SQL = _extreme_age_sql("min", "ASC")
OLDEST_BY_GENDER_SQL = _extreme_age_sql("max", "DESC")
RICHEST_BY_GENDER_SQL = """
WITH g AS (SELECT gender, person_name, max(final_worth) AS max_worth FROM billionaires
           WHERE gender IN ('M', 'F') GROUP BY gender, person_name),
r AS (SELECT *, row_number() OVER (PARTITION BY gender ORDER BY max_worth DESC NULLS FIRST,
             person_name ASC NULLS LAST) AS rn FROM g)
SELECT gender, person_name, max_worth FROM r WHERE rn = 1"""
