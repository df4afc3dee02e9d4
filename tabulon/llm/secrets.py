"""Secrets in texts: fixed patterns plus random-looking strings.

A random-looking string is found by two character Markov models, one of random keys
and one of ordinary identifiers: a candidate is a secret if the first explains its
character pairs better by a clear margin.  The scan and the redaction are built-in
Spark SQL expressions; only the table of pair weights (63 x 63 numbers) passes
through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_documents, running_total, text_or_empty

#: Kind -> (pattern, group whose length counts, smallest length).
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
#: Strings tried against the Markov models.  Only pairs of letters and digits are weighed, so
#: the punctuation of paths and compound names counts neither way.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
KEYED = len(ALPHABET) + 1
MARGIN = 0.25  # natural log units per character pair


def pair_codes(strings: Column) -> Column:
    """Code of each adjacent character pair; a character outside ALPHABET counts as 0."""
    chars = F.split(strings, "")
    return F.zip_with(F.slice(chars, F.lit(1), F.greatest(F.length(strings) - 1, F.lit(0))),
                      F.slice(chars, F.lit(2), F.greatest(F.length(strings) - 1, F.lit(0))),
                      lambda a, b: F.instr(F.lit(ALPHABET), a) * KEYED + F.instr(F.lit(ALPHABET), b))


def train(samples: DataFrame) -> list[float]:
    """Weights log P(b|a, random) - log P(b|a, ordinary) from labelled (string, random) rows.

    Pairs are counted with add-one smoothing; an empty sample gives weight 0 everywhere.
    """
    counts = (samples.filter(F.col("string").isNotNull() & F.col("random").isNotNull())
              .select("random", F.explode(pair_codes(F.col("string"))).alias("pair"))
              .groupBy("pair").agg(F.count_if("random").alias("r"), F.count_if(~F.col("random")).alias("o")))
    first = F.floor(F.col("pair") / KEYED).alias("first")
    totals = counts.groupBy(first).agg(F.sum("r").alias("tr"), F.sum("o").alias("to"))
    weight = (F.log((F.col("r") + 1) / (F.col("tr") + KEYED)) - F.log((F.col("o") + 1) / (F.col("to") + KEYED)))
    weights = [0.0] * KEYED * KEYED
    known = counts.filter((F.col("pair") >= KEYED) & (F.col("pair") % KEYED > 0))
    for row in known.withColumn("first", first).join(totals, "first").select("pair", weight.alias("w")).collect():
        weights[row.pair] = row.w
    return weights


def random_samples(spark: SparkSession, n: int = 20_000) -> DataFrame:
    """Labelled random strings: hashes of 0..n-1 in base64 without padding."""
    key = F.translate(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), "=", "")
    return spark.range(n).select(key.alias("string"), F.lit(True).alias("random"))


def ordinary_samples(docs: DataFrame, max_documents: int = 2_000) -> DataFrame:
    """Labelled ordinary strings: the words of about ``max_documents`` documents, picked by a
    hash of their id, apart from words that a fixed pattern reports."""
    total = docs.count()
    share = min(1.0, max_documents / max(total, 1))
    picked = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    word = F.explode(F.regexp_extract_all(text_or_empty(), F.lit("[A-Za-z0-9_-]{4,}"), F.lit(0)))
    return (picked.select(word.alias("string"))
            .filter(~F.col("string").rlike("[0-9a-f]{24}|AKIA|[0-9].*[A-Za-z].*[0-9]"))
            .withColumn("random", F.lit(False)))


def looks_random(string: Column, weights: list[float]) -> Column:
    """Whether the mean pair weight of a string exceeds MARGIN."""
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")
    total = F.aggregate(pair_codes(string), F.lit(0.0), lambda t, pair: t + F.get(table, pair))
    return total > MARGIN * (F.length(string) - 1)


def may_hold(text: Column, kind: str) -> Column:
    """Cheap test that is true for every text with a match of a kind (hex strings and
    access keys are parts of candidates)."""
    if kind == "assign":
        return F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))
    return F.contains(text, F.lit("AKIA")) if kind == "access" else text.rlike(CANDIDATE)


def pieces(text: Column, kind: str, weights: list[float], tested: Column) -> tuple[Column, Column, Column]:
    """(matches, gaps around them, whether each match is a secret) of one kind."""
    pattern, group, least = PATTERNS.get(kind, (CANDIDATE, 0, 20))
    none = F.array().cast("array<string>")
    found = F.when(tested, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none)
    gaps = F.when(tested, F.split(text, pattern, -1)).otherwise(F.array(text))
    fixed = f"^(?:{PATTERNS['access'][0]}|{PATTERNS['hex'][0]})$"

    def secret(match: Column) -> Column:
        if kind == "random":
            return ~match.rlike(fixed) & looks_random(match, weights)
        return F.length(F.regexp_extract(match, pattern, group)) >= least

    return found, gaps, F.transform(found, secret)


def scan(docs: DataFrame, weights: list[float]) -> DataFrame:
    """(doc_id, spans): every secret as (start, rank, end, kind), sorted.

    Positions count code points, the end is exclusive, rank is the position of the kind
    in the list assign, access, hex, random.  Spans of one kind do not overlap; spans of
    different kinds may.  A NULL or empty text has no spans; rows are scanned one by one,
    so repeated rows and NULL ids are passed through.
    """
    kinds = [*PATTERNS, "random"]
    text = docs.select("doc_id", text_or_empty().alias("text"))
    split = text.withColumns({f"{kind}_tested": may_hold(F.col("text"), kind) for kind in ("assign", "access", "hex")})
    for kind in kinds:
        tested = F.col("hex_tested" if kind == "random" else f"{kind}_tested")
        found, gaps, secret = pieces(F.col("text"), kind, weights, tested)
        split = split.withColumns({f"{kind}_found": found, f"{kind}_gaps": gaps, f"{kind}_secret": secret})
    split = split.drop("text")
    for kind in kinds:
        steps = F.zip_with(f"{kind}_found", F.slice(f"{kind}_gaps", F.lit(1), F.size(f"{kind}_found")),
                           lambda m, g: (F.length(m) + F.length(g)).cast("bigint"))
        split = split.withColumn(f"{kind}_steps", steps)
    for kind in kinds:
        split = split.withColumn(f"{kind}_ends", running_total(F.col(f"{kind}_steps")))
    spans = []
    for rank, kind in enumerate(kinds):
        placed = F.zip_with(f"{kind}_ends", f"{kind}_found", lambda end, m: F.struct(
            (end - F.length(m)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind")))
        kept = F.zip_with(placed, f"{kind}_secret", lambda span, secret: F.when(secret, span))
        spans.append(F.filter(kept, lambda span: span.isNotNull()))
    return split.select("doc_id", F.sort_array(F.concat(*spans)).alias("spans"))


def redact(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Documents with every secret replaced by its kind in brackets; other columns unchanged.

    Kinds are replaced in turn, so an assigned value that is also hex is replaced once.
    NULL texts stay NULL.
    """
    out = docs
    for kind in [*PATTERNS, "random"]:
        found, gaps, secret = pieces(F.col("text"), kind, weights, may_hold(F.col("text"), kind))
        names = [f"`_{kind}_{part}`" for part in ("found", "gaps", "secret")]
        cut = out.select("*", *[c.alias(n.strip("`")) for c, n in zip((found, gaps, secret), names)])
        shown = F.zip_with(names[0], names[2], lambda m, hit: F.when(hit, F.lit(f"[{kind}]")).otherwise(m))
        joined = F.concat(F.array_join(F.flatten(F.zip_with(F.slice(names[1], F.lit(1), F.size(names[0])), shown, lambda g, m: F.array(g, m))), ""),
                          F.element_at(names[1], -1))
        out = cut.withColumn("text", F.when(F.size(names[0]) > 0, joined).otherwise(F.col("text"))).select(
            *[f"`{c}`" for c in docs.columns])
    return out


def weights_for(docs: DataFrame) -> list[float]:
    """Pair weights from random keys and a bounded sample of the documents' own words."""
    return train(random_samples(docs.sparkSession).unionByName(ordinary_samples(docs)))


def redact_secrets(docs: DataFrame) -> DataFrame:
    return redact(docs, weights_for(docs))


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the fixed patterns, and all spans."""
    docs = read_documents(spark, tables_dir)
    found = scan(docs, weights_for(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), count("random").alias("n_random"))
