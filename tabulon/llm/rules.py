"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements and
one bit per failed rule, so a policy (a named, versioned set of rules) is a bit mask
applied to stored rows, and the effect of each rule is counted without reading the
texts again.  Everything runs as built-in Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD, read_documents, text_or_empty

SYMBOLS = "[#*$%&|<>]"

#: Rule name -> condition on the measurements under which a document fails.  The
#: position of a rule is its bit; append new rules at the end to keep old ledgers valid.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "capitals": "4 * n_capital_pairs > word_chars",
    "word_length": "word_chars > 20 * n_words",
}

#: Policy version -> rules whose failure rejects a document.  ``strict-2`` leaves out
#: repeated lines, which mostly rejected good documents (see ``ablations``).
POLICIES = {
    "base": ["too_short", "repeated_phrases"],
    "strict-1": list(RULES),
    "strict-2": [name for name in RULES if name != "repeated_lines"],
}


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, measurements) of every row; a NULL text counts as empty.

    n_repeat_words counts the words inside 3-word windows that occur at least twice in
    the text.  Each window is one long: a hash above, its position in the low bits.
    After sorting, equal windows are neighbours; their words are compared, and the
    positions found are merged into covered words.
    """
    spaced = F.trim(F.translate(text_or_empty(), "\t\n\x0b\f\r", "     "))
    lines = F.filter(F.split(text_or_empty(), "\n"), lambda x: x.rlike(WORD))
    words = docs.select("doc_id", text_or_empty().alias("text"), spaced.alias("spaced"), lines.alias("lines")).select(
        "doc_id", "text", "lines",
        F.when(F.col("spaced") == "", F.array().cast("array<string>")).otherwise(F.split("spaced", " +")).alias("w"))
    counted = words.select(
        "doc_id", "w", F.size("w").cast("bigint").alias("n_words"),
        F.length(F.array_join("w", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}\p{Lu}")).cast("bigint").alias("n_capital_pairs"),
        F.expr("shiftleft(1L, cast(ceil(log2(size(w) + 1)) as int)) - 1").alias("low"))
    sorted_windows = counted.select("*", F.expr("""
        if(n_words < 4, array(), sort_array(transform(sequence(0L, n_words - 3),
            i -> (xxhash64(w[int(i)], w[int(i + 1)], w[int(i + 2)]) & ~low) | i)))""").alias("s"))
    repeats = sorted_windows.select("*", F.expr("""
        filter(zip_with(slice(s, 1, greatest(size(s) - 1, 0)), slice(s, 2, size(s)), (a, b) ->
            if((a ^ b) <= low
               and w[int(a & low)] = w[int(b & low)]
               and w[int(a & low) + 1] = w[int(b & low) + 1]
               and w[int(a & low) + 2] = w[int(b & low) + 2], array(a & low, b & low), null)),
            x -> x is not null)""").alias("pairs"))
    found = repeats.drop("w", "s", "low").select(
        "*", F.sort_array(F.array_distinct(F.flatten("pairs"))).alias("p")).drop("pairs")
    covered = F.aggregate(
        F.zip_with("p", F.slice("p", F.lit(2), F.size("p")),
                   lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))),
        F.lit(0).cast("bigint"), lambda total, n: total + n)
    return found.select("*", covered.alias("n_repeat_words")).drop("p")


def failure_bits(rules: dict[str, str]) -> Column:
    """One bit per failed rule."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
            for i, rule in enumerate(rules.values())]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def ledger(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """(doc_id, measurements, failed): the ledger row of every document.

    An empty or NULL text has zero words and fails ``too_short``.  Repeated rows get a
    ledger row each, a NULL doc_id is passed through, other columns are not read.
    """
    return measure(docs).select("*", failure_bits(rules).alias("failed"))


def mask(policy: list[str], rules: dict[str, str] = RULES) -> int:
    names = list(rules)
    return sum(1 << names.index(name) for name in policy)


def passes(policy: list[str], rules: dict[str, str] = RULES) -> Column:
    """Whether a ledger row is kept under a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy, rules))) == 0


def ablations(rows: DataFrame, policy: list[str], rules: dict[str, str] = RULES) -> DataFrame:
    """(rule, n_failed, n_only): documents each rule of a policy rejects, and those that
    only it rejects, which would be kept without it.

    Rows are first counted per combination of failed bits, at most 2^rules groups.
    """
    combos = (rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy, rules))).alias("bits"))
              .agg(F.count(F.lit(1)).alias("n")))
    one = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask([name], rules)).cast("bigint").alias("bit"))
                              for name in policy])).alias("r")
    hit = F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)
    alone = F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)
    return (combos.select("bits", "n", one).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(hit).alias("n_failed"), F.sum(alone).alias("n_only")))


def keep_good(docs: DataFrame, policy: list[str] = POLICIES["strict-2"]) -> DataFrame:
    """Documents that pass a policy, with their columns unchanged.

    Rules read only the text, so they are joined back by value of the row itself: the
    measurements are computed beside the whole row and dropped after the filter.
    Empty and NULL texts are rejected; repeated rows are judged alike; rows without a
    doc_id are judged by their text.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id"), "text")
    # A filter over a task number stays where it is.  Pushed down, it would repeat the
    # measurements inside its own condition.
    judged = ledger(row).withColumn("task", F.spark_partition_id())
    return judged.filter(passes(policy) & (F.col("task") >= 0)).select("doc_id.*")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document under the newest policy."""
    base = F.col("failed").bitwiseAND(F.lit(mask(POLICIES["base"]))) != 0
    return ledger(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), passes(POLICIES["strict-2"]).alias("kept"), "n_lines",
        "n_capital_pairs", "failed")
