"""Toxicity scores of texts whose insults may be disguised.

A disguised word (digits or signs for letters, letters pulled apart, letters repeated) is
treated as the output of a noisy channel.  Its possible readings form a lattice of
characters, and the Viterbi path under a character language model is the restored word.
A linear model over the words of the restored text and their beginnings gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import discard, read_documents, stored, text_or_empty

#: Signs and digits used for letters, with the letters they can stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
LETTERS = re.compile(r"[^\W\d_]+")
#: Three or more single letters with one space between them.
SPACED = re.compile(r"(?<!\S)[^\W\d_](?: [^\W\d_]){2,}(?!\S)")
#: Inside a word: single letters pulled apart, letters mixed with lookalikes, or three equal
#: letters in a row.
DISGUISED = re.compile(
    r"(?<!\w)(?:[^\W\d_][.*_-]){2,}[^\W\d_](?!\w)"
    r"|(?<![\w@$!|+*])(?=[\d@$!|+*]*[^\W\d_]+[\d@$|+*]+[^\W\d_]|[\d@$|+*]+[^\W\d_]{2})[\w@$!|+*]{3,24}"
    r"|\b[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*\b")
TRIPLE = re.compile(r"(.)\1\1")
EDGE = "^"
PREFIX = 4
CACHED_WORDS = 1_000_000
CACHED_FEATURES = 100_000


class CharacterModel:
    """Bigram character probabilities learned from words, with add-half smoothing."""

    def __init__(self, pairs: dict[str, int]) -> None:
        self.pairs = pairs
        self.firsts: dict[str, int] = {}
        for pair, n in pairs.items():
            self.firsts[pair[0]] = self.firsts.get(pair[0], 0) + n
        self.size = len(self.firsts) + 1

    def score(self, a: str, b: str) -> float:
        return math.log((self.pairs.get(a + b, 0) + 0.5) / (self.firsts.get(a, 0) + 0.5 * self.size))


def restore(found: str, model: CharacterModel) -> str:
    """The likeliest word behind a disguised one.

    Each run of equal characters may be read once or twice, each lookalike as any of its
    letters; separators between single letters are dropped.
    """
    letters = re.sub(r"[ ._-]", "", found.lower())
    paths = {EDGE: (0.0, "")}
    for char, run in groupby(letters):
        readings = LOOKALIKES.get(char, char)
        doubled = len(list(run)) > 1
        step: dict[str, tuple[float, str]] = {}
        for last, (cost, text) in paths.items():
            for letter in readings:
                one = cost + model.score(last, letter)
                choices = [(one, text + letter)]
                if doubled:
                    choices.append((one + model.score(letter, letter), text + letter * 2))
                best = max(choices)
                if letter not in step or best > step[letter]:
                    step[letter] = best
        paths = step
    return max((cost + model.score(last, EDGE), text) for last, (cost, text) in paths.items())[1]


def features(word: str, model: CharacterModel) -> set[str]:
    """Plain words inside a white-space separated one, as written and restored, and their beginnings."""
    core = word.strip('.,;:?"()')
    if core.isalpha():
        plain = {core, restore(core, model)} if TRIPLE.search(core) else {core}
    elif " " in word:
        plain = {restore(word, model)}
    else:
        plain = {*LETTERS.findall(word), *(restore(m[0], model) for m in DISGUISED.finditer(word))}
    return plain | {w[:PREFIX] + "-" for w in plain if len(w) > PREFIX}


def distinct_words(text: str | None) -> set[str]:
    """Lower-case words of a text; letters pulled apart by spaces count as one."""
    text = (text or "").lower()
    return {*text.split(), *(m[0] for m in SPACED.finditer(text))}


def learn_characters(docs: DataFrame) -> CharacterModel:
    """Character pairs of the plain words of the given documents."""
    word = F.explode(F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"(?<![\p{L}\p{N}])\p{L}{2,}(?![\p{L}\p{N}])"), F.lit(0)))
    padded = F.concat(F.lit(EDGE), F.col("word"), F.lit(EDGE))
    pairs = (docs.select(word.alias("word")).groupBy("word").count()
             .select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") + 1),
                                           lambda i: F.substring(padded, i, F.lit(2)))).alias("pair"), "count")
             .groupBy("pair").agg(F.sum("count").alias("n")).orderBy(F.desc("n")).limit(20_000))
    return CharacterModel({r.pair: r.n for r in pairs.collect()})


def learn(labelled: DataFrame, max_features: int = 20_000) -> tuple[CharacterModel, dict[str, float], tuple[float, float]]:
    """(character model, feature weights, (slope, offset)) from rows with doc_id, text and label 0 or 1.

    Every labelled row counts.  The linear model keeps the ``max_features`` features that tell
    the labels apart best.  Rows with a NULL label are left out; without labelled rows every text
    scores one half.
    """
    rows = stored(labelled.filter("label IS NOT NULL").select("text", F.col("label").cast("int").alias("label")), "toxicity-labelled")
    model = learn_characters(rows)

    def spread(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(CACHED_FEATURES)(lambda word: features(word, model))
        for part in parts:
            counts = {0: Counter(), 1: Counter()}
            for row in part.to_pylist():
                counts[row["label"]].update(set().union(*map(known, distinct_words(row["text"]))))
            names = list(counts[0] | counts[1])
            yield pa.record_batch([pa.array(names, pa.string()), pa.array([counts[1][f] for f in names], pa.int64()),
                                   pa.array([counts[0][f] for f in names], pa.int64())], ["feature", "bad", "good"])

    by_label = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    bad, good = by_label.get(1, 0), by_label.get(0, 0)
    ratio = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    told = (rows.mapInArrow(spread, "feature string, bad bigint, good bigint").groupBy("feature")
            .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
            .filter("bad >= 3").withColumn("w", ratio).filter("w > 2")
            .orderBy(F.desc(F.col("w") * F.sqrt("bad")), "feature").limit(max_features))
    weights = {r.feature: r.w for r in told.collect()}
    seen = stored(add_evidence(rows, "label", model, weights), "toxicity-evidence")
    discard(rows)
    curve = calibrate(seen)
    discard(seen)
    return model, weights, curve


def calibrate(seen: DataFrame, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve from evidence to label, by ridge Newton steps.

    Each step sums up all rows, and the steps end when they no longer change the curve.
    """
    x, y, w = F.col("evidence"), F.col("label"), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + F.exp(-(x * float(w[0]) + float(w[1]))))
        spread, off = p * (1 - p), p - y
        sums = seen.agg(*map(F.sum, (spread * x * x, spread * x, spread, off * x, off))).first()
        xx, x1, one, gx, g1 = (v or 0.0 for v in sums)
        step = np.linalg.solve(np.array([[xx, x1], [x1, one]]) + np.eye(2), np.array([gx, g1]) + w)
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


def add_evidence(docs: DataFrame, key: str, model: CharacterModel, weights: dict[str, float]) -> DataFrame:
    """(key, evidence): the strongest weight of a word in each text, plus a tenth of the
    others, so that long texts do not pile up weak hints."""
    shared = docs.sparkSession.sparkContext.broadcast((model.pairs, weights))  # both bounded by ``learn``

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, weights = shared.value
        model, known = CharacterModel(pairs), {}
        for part in parts:
            totals = []
            for text in part.column("text"):
                words = distinct_words(text.as_py())
                if len(known) > CACHED_WORDS:
                    known.clear()
                for word in [w for w in words if w not in known]:
                    known[word] = max((weights.get(f, 0.0) for f in features(word, model)), default=0.0)
                found = [w for w in map(known.__getitem__, words) if w]
                top = max(found, default=0.0)
                totals.append(top + (sum(found) - top) / 10)
            yield pa.record_batch([part.column(key), pa.array(totals, pa.float64())], [key, "evidence"])

    return docs.select(key, "text").mapInArrow(batches, f"{key} {docs.schema[key].dataType.simpleString()}, evidence double")


def score(docs: DataFrame, learned: tuple[CharacterModel, dict[str, float], tuple[float, float]]) -> DataFrame:
    """(doc_id, score): probability that a text is toxic.

    NULL and empty texts get the score of a text without any sign of toxicity.
    """
    model, weights, (slope, offset) = learned
    return (add_evidence(docs, "doc_id", model, weights)
            .select("doc_id", (1 / (1 + F.exp(-(F.col("evidence") * slope + offset)))).alias("score")))


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their label.

    Only the labels of a partition are held in memory, so the long texts are sent once and never sorted.
    """
    return docs.join(labels.hint("shuffle_hash"), "doc_id")


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_documents(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    learned = learn(with_labels(docs.filter(~held_out).select("doc_id", "text"), labels))
    return score(docs, learned).select("doc_id", held_out.alias("held_out"), "score",
                                       F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
