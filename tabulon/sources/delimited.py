"""Headerless delimited text files (multi-character separators, Latin-1) and CSV.

Rating sources often arrive as '::'-separated text without a header, the titles in
Latin-1.  Quoting is turned off: such files have no quote character, so a field may
not contain the separator itself, and an empty text value cannot be told from a
missing one (both read back as NULL).  NULL is written as the marker ``\\N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_MARK = "\\N"
LATIN_1 = "ISO-8859-1"  # Spark rejects the alias 'latin1'


def write_delimited(df: DataFrame, path: str, sep: str = "::", encoding: str = "UTF-8") -> None:
    """Write rows as separated text.  A character that ``encoding`` lacks is an error."""
    if encoding != "UTF-8":
        texts = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
        df = df.withColumns({c: F.decode(F.encode(c, encoding), encoding) for c in texts})
    (df.write.mode("errorifexists").option("sep", sep).option("quote", "").option("escape", "")
     .option("nullValue", NULL_MARK).option("emptyValue", "").option("encoding", encoding)
     .option("header", False).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "::",
                   encoding: str = "UTF-8") -> DataFrame:
    """Read headerless separated text with a declared schema (columns by position)."""
    return (spark.read.schema(schema).option("sep", sep).option("quote", "").option("escape", "")
            .option("nullValue", NULL_MARK).option("emptyValue", "").option("encoding", encoding)
            .option("header", False).option("mode", "FAILFAST").csv(path))


def read_encoded(spark: SparkSession, path: str, schema: StructType, encoding: str = LATIN_1,
                 sep: str = "::") -> DataFrame:
    """The same for text in a single-byte encoding such as Latin-1."""
    return read_delimited(spark, path, schema, sep, encoding)


def write_csv_with_header(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("header", True).option("nullValue", "").csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred column types (a zip like 00501 becomes 501)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
