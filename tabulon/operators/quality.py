"""Data-quality checks: each returns violations as rows instead of rejecting a write.

A rule is broken only when its test is false; a test that is NULL breaks nothing.
All rules of a table are evaluated in one pass: every row yields the array of rule
names it breaks, exploded into (table_name, row_key, rule) rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Array of the names of rules whose test is false (NULL tests pass)."""
    return F.array_compact(F.array(*[
        F.when(test.eqNullSafe(F.lit(False)), F.lit(name)) for name, test in rules.items()]))


def rule_violations(df: DataFrame, table_name: str, key: str, rules: Mapping[str, Column]) -> DataFrame:
    """Distinct (table_name, row_key, rule) for every rule a row breaks."""
    out = df.select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                    F.explode(broken_rules(rules)).alias("rule"))
    return out.distinct()


def trimmed_length(col: Column) -> Column:
    """Characters after dropping trailing spaces."""
    return F.length(F.rtrim(col))


def required_and_width_rules(required: Sequence[str], widths: Mapping[str, int]) -> dict[str, Column]:
    rules = {f"required:{c}": F.col(c).isNotNull() for c in required}
    rules.update({f"width:{c}": trimmed_length(F.col(c)) <= n for c, n in widths.items()})
    return rules


def check_required_and_width(df: DataFrame, table_name: str, key: str, required: Sequence[str],
                             widths: Mapping[str, int]) -> DataFrame:
    return rule_violations(df, table_name, key, required_and_width_rules(required, widths))


def capitalised(col: Column) -> Column:
    """Equal to its first character upper-cased followed by the rest lower-cased."""
    v = F.rtrim(col)
    return v == F.concat(F.upper(F.substring(v, 1, 1)), F.lower(F.substring(v, 2, 1 << 30)))


def check_unique(df: DataFrame, table_name: str, column: str, normalise=None) -> DataFrame:
    """Values held by more than one row, as (table_name, column_name, key_value, n_rows)."""
    value = normalise(F.col(column)) if normalise else F.col(column).cast("string")
    counted = (df.select(value.alias("key_value")).filter(F.col("key_value").isNotNull())
               .groupBy("key_value").agg(F.count(F.lit(1)).alias("n_rows")))
    return counted.filter(F.col("n_rows") > 1).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "key_value", "n_rows")


def check_foreign_keys(child: DataFrame, child_table: str, child_column: str, parent: DataFrame,
                       parent_column: str) -> DataFrame:
    """Child ids with no parent row and how many child rows hold each."""
    ids = child.select(F.col(child_column).alias("orphan_id")).filter(F.col("orphan_id").isNotNull())
    keys = parent.select(F.col(parent_column).alias("orphan_id")).distinct()
    orphans = ids.join(keys, "orphan_id", "left_anti")
    return orphans.groupBy("orphan_id").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
        F.col("orphan_id").cast("bigint"), "n_rows")


def in_domain(col: Column, allowed: Sequence[str]) -> Column:
    """Membership ignoring case and trailing spaces (leading spaces still count)."""
    return F.lower(F.rtrim(col)).isin([a.lower() for a in allowed])


def check_domains(df: DataFrame, key: str, domains: Mapping[str, Sequence[str]]) -> DataFrame:
    """(key, column_name, value) for each value outside its allowed list; NULL passes."""
    broken = F.array_compact(F.array(*[
        F.when(~in_domain(F.col(c), allowed),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, allowed in domains.items()]))
    return df.select(F.col(key).cast("bigint").alias(key), F.inline(broken))
