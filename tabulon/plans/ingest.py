"""Rating sources in their original file formats: write, read back, enrich.

Ratings and users become '::'-separated text, movies the same in Latin-1, location a
CSV with a header whose types are inferred.  Reading them back with the declared
schemas and enriching them must give exactly the enriched rows of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..session import new_run_dir
from ..sources.delimited import (LATIN_1, read_csv_inferred, read_delimited, read_encoded,
                                 write_csv_with_header, write_delimited)
from ..sources.schemas import CATALOGUE, MOVIES, RATINGS, USERS
from ..sources.tables import scan_table
from .ratings import enrich_ratings


def export_rating_files(spark, root: str, folder: str) -> dict[str, str]:
    paths = {n: f"{folder}/{n}" for n in ("ratings.dat", "users.dat", "movies.dat", "location.csv")}
    write_delimited(scan_table(spark, root, "ratings"), paths["ratings.dat"])
    write_delimited(scan_table(spark, root, "users"), paths["users.dat"])
    write_delimited(scan_table(spark, root, "movies"), paths["movies.dat"], encoding=LATIN_1)
    write_csv_with_header(scan_table(spark, root, "location"), paths["location.csv"])
    return paths


def read_rating_files(spark, paths: dict[str, str]):
    return (read_delimited(spark, paths["ratings.dat"], RATINGS),
            read_encoded(spark, paths["movies.dat"], MOVIES),
            read_delimited(spark, paths["users.dat"], USERS),
            read_csv_inferred(spark, paths["location.csv"]))


def typed_rows(rows: DataFrame, typed: dict[str, Column], broken: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of text columns, given each column's typed form, NULL where it fails.

    ``broken`` names the column that holds a line which could not be read at all.  Rejected rows
    keep their text as JSON, with a reason for the line or for every value that doesn't fit.
    """
    misfit = [F.when(F.col(name).isNotNull() & value.isNull(), F.concat(F.lit(f"{name}: "), F.col(name))) for name, value in typed.items()]
    reasons = F.array_compact(F.array(F.when(F.col(broken).isNotNull(), F.lit("unreadable line")), *misfit))
    text = F.coalesce(F.col(broken), F.to_json(F.struct(*typed)))
    judged = rows.select(*[value.alias(name) for name, value in typed.items()], text.alias("_text"), reasons.alias("_reasons"))
    return (judged.filter(F.size("_reasons") == 0).select(*typed),
            judged.filter(F.size("_reasons") > 0).select(F.col("_text").alias("text"), F.col("_reasons").alias("reasons")))


def load_catalogue_text(spark, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """(catalogue, rejects) from files of JSON lines whose values are all text.

    Columns are matched by name, and those that a file leaves out are NULL.  A publication
    year such as '2006' becomes 1 January of that year.  A row with a malformed line, number or
    date is rejected, as (text, reasons), and doesn't stop the others.
    """
    as_text = StructType([*[StructField(f.name, StringType()) for f in CATALOGUE], StructField("_line", StringType())])
    rows = spark.read.schema(as_text).option("columnNameOfCorruptRecord", "_line").json(paths)
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in CATALOGUE}
    year = F.col("year_of_publication")
    typed["year_of_publication"] = F.when(year.rlike("^[0-9]{4}$"), F.make_date(year.try_cast("int"), F.lit(1), F.lit(1)))
    return typed_rows(rows, typed, "_line")


def run_ingest_rating_files(spark, root):
    """Export the four rating sources as files, ingest them, and return the enriched rows."""
    paths = export_rating_files(spark, root, new_run_dir(spark, "rating_files"))
    return enrich_ratings(*read_rating_files(spark, paths))
