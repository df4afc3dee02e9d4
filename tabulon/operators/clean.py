"""Cleaning operators: reshape, retype, decode codes, normalise join keys, fill and drop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decode(col: Column, mapping: Mapping) -> Column:
    """Look a code up in a literal map; a code not listed passes through as text."""
    pairs = []
    for key, label in mapping.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), col.cast("string"))


def strip_leading_zeros(col: Column) -> Column:
    return F.regexp_replace(col, r"^0+", "")


def strip_whitespace(col: Column) -> Column:
    """Remove surrounding spaces, tabs and line breaks (``trim`` alone leaves tabs)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normalize_zip(df: DataFrame, col: str, strip: bool = False, out: str | None = None) -> DataFrame:
    """Zip join key: optional whitespace strip, then leading zeros removed."""
    c = F.col(col)
    if strip:
        c = strip_whitespace(c)
    return df.withColumn(out or col, strip_leading_zeros(c))


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Extend a table with an all-NULL column of the given type."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def backfill_nulls(df: DataFrame, col: str, value) -> DataFrame:
    """Set a column only where it is NULL."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
