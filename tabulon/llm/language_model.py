"""Katz backoff language model: n-gram counts of a corpus and the log-probability of texts.

Words are matched by hash.  Documents are dealt into chunks; a chunk lists each of its
n-grams once, sorted and packed, for every hash range.  Tasks that own a range add up the
counts of all chunks and later answer each chunk with the values of its n-grams, so a
frequent word costs one entry per chunk, not one per occurrence.

The probability of a token is looked up recursively: the discounted share of a stored
bigram, or else the backoff weight of the context times the discounted unigram share.  A
stored bigram needs no value but its count: the context's own count comes with the context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import discard, read_documents, stored, words_of

CHUNK_BYTES = 8_000_000
LARGEST_DISCOUNTED = 5
UNI, BI = 0, 1
END, START = xxhash.xxh64_intdigest(b" "), xxhash.xxh64_intdigest(b"  ")  # no word holds a space
HALF = np.uint64(32)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as differences, byte by byte, so that equal high bytes compress."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def token_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every token, number of tokens of each text); a text ends with the end token."""
    digest, out, sizes = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = words_of(text)
        sizes.append(len(words) + 1)
        out.append(np.fromiter((*map(digest, words), END), np.uint64, len(words) + 1))
    return np.concatenate(out), np.array(sizes, np.int64)


def pair_keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Context in the upper and token in the lower 32 bits, for every token."""
    before = np.concatenate([[np.uint64(START)], tokens[:-1]])
    before[np.cumsum(sizes)[:-1]] = START
    return (before >> HALF << HALF) | (tokens >> HALF)


def by_range(keys: np.ndarray, n: int) -> list[tuple[int, np.ndarray]]:
    """(hash range, places of its keys in order) for every range that occurs.

    The range follows from the upper half, so all pairs of a context lie side by side and
    pack well.  One sort deals the keys, however many ranges there are.
    """
    owner = (((keys >> HALF) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(n)
    order = np.argsort(owner, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)
    return [(int(owner[part[0]]), part) for part in parts if len(part)]


def list_grams(docs: DataFrame, n_ranges: int) -> DataFrame:
    """(range, kind, chunk, keys, counts): distinct n-grams of each chunk with training counts."""

    def chunk_grams(table: pa.Table) -> pa.Table:
        tokens, sizes = token_hashes(table.column("text").to_pylist())
        train = np.repeat(table.column("train").to_numpy(), sizes)
        rows = []
        for kind, keys in ((UNI, tokens), (BI, pair_keys(tokens, sizes))):
            names, place = np.unique(keys, return_inverse=True)
            counts = np.bincount(place, weights=train, minlength=len(names)).astype(np.uint32)
            for r, mine in by_range(names, n_ranges):
                rows.append((r, kind, table.column("chunk")[0].as_py(), pack_keys(names[mine]), counts[mine].tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                        ["range", "kind", "chunk", "keys", "counts"])

    return docs.groupBy("chunk").applyInArrow(chunk_grams, "range int, kind int, chunk bigint, keys binary, counts binary")


def add_counts(grams: DataFrame) -> DataFrame:
    """(kind, range, key, n): training counts of all n-grams that occur in training texts."""

    def total(table: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack_keys(k) for k in table.column("keys").to_pylist()])
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table.column("counts").to_pylist()])
        trained = counts > 0
        keys, counts = keys[trained], counts[trained]
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.array([], np.int64)
        sums = np.add.reduceat(counts, first) if len(keys) else counts
        return pa.table({"kind": np.full(len(first), table.column("kind")[0].as_py(), np.int32),
                         "range": np.full(len(first), table.column("range")[0].as_py(), np.int32),
                         "key": keys[first].view(np.int64), "n": sums})

    return grams.groupBy("kind", "range").applyInArrow(total, "kind int, range int, key bigint, n bigint")


def discounts(times: dict[int, int]) -> list[float]:
    """Good-Turing factors for counts 0 to LARGEST_DISCOUNTED; larger counts keep factor 1.

    ``times`` maps a count to the number of n-grams with it.  Factors outside (0, 1), which
    small corpora give, are replaced by (count - 1/2) / count.
    """
    k, one = LARGEST_DISCOUNTED, max(times.get(1, 0), 1)
    beyond = (k + 1) * times.get(k + 1, 0) / one
    out = [0.0]
    for r in range(1, k + 1):
        share = (r + 1) * times.get(r + 1, 0) / (r * max(times.get(r, 0), 1))
        factor = (share - beyond) / (1 - beyond) if beyond < 1 else 0.0
        out.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return out


def factor(n: Column, d: list[float]) -> Column:
    return F.coalesce(F.get(F.array(*[F.lit(x) for x in d]), n.cast("int")), F.lit(1.0))


def discounted(counts: np.ndarray, d: list[float]) -> np.ndarray:
    return np.where(counts < len(d), np.array(d)[np.minimum(counts, len(d) - 1)], 1.0) * counts


def context_values(pairs: DataFrame, words: DataFrame, total: int, d1: list[float], d2: list[float]) -> DataFrame:
    """(code, weight, size) of every context, as base-10 logarithms.

    The backoff weight is the mass that a context's stored pairs leave, over the unigram mass of
    all other words, so the probabilities of each context sum to 1.  One is added to each
    context's count and to the corpus size, which keeps some mass for unseen pairs and words
    even where all counts are large.  Each pair only fetches its word's share and is summed
    up at once.
    """
    shares = words.groupBy(F.shiftrightunsigned("key", 32).alias("word")).agg(
        F.sum(factor(F.col("n"), d1) * F.col("n") / (total + 1)).alias("share"))
    followed = pairs.select("key", "n").join(shares, F.col("key").bitwiseAND(F.lit(0xFFFFFFFF)) == F.col("word"))
    size = F.sum("n") + 1
    left = 1 - F.sum(factor(F.col("n"), d2) * F.col("n")) / size
    return followed.groupBy(F.shiftrightunsigned("key", 32).alias("code")).agg(
        F.log10(F.greatest(left, F.lit(1e-12)) / F.greatest(1 - F.sum("share"), F.lit(1e-12))).alias("weight"), F.log10(size).alias("size"))


ANSWER = {"chunk": pa.int64(), "range": pa.int32(), "kind": pa.int32(), "counts": pa.binary(), "weights": pa.binary(), "sizes": pa.binary()}


def answer(grams: DataFrame, model: DataFrame, d2: list[float]) -> DataFrame:
    """(chunk, range, kind, counts, weights, sizes): model values in the order of each chunk's n-grams.

    Words get their count and their values as a context.  Pairs get the logarithm of their
    discounted count in ``weights``, minus infinity where the pair is not stored.
    """

    def look_up(asked: pa.Table, model: pa.Table) -> pa.Table:
        keys = model.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys = np.append(keys[order], np.uint64(0xFFFFFFFFFFFFFFFF))
        n, weight, size = (np.append(model.column(c).to_numpy()[order], 0) for c in ("n", "weight", "size"))
        rows = []
        for row in asked.to_pylist():
            want = unpack_keys(row["keys"])
            at = np.minimum(np.searchsorted(keys, want), len(keys) - 1)
            at[keys[at] != want] = len(keys) - 1  # the last entry holds zeros
            if row["kind"] == UNI:
                found = [n[at].astype(np.int64).tobytes(), weight[at].astype(np.float32).tobytes(), size[at].astype(np.float32).tobytes()]
            else:
                with np.errstate(divide="ignore"):
                    found = [b"", np.log10(discounted(n[at].astype(np.int64), d2)).astype(np.float32).tobytes(), b""]
            rows.append((row["chunk"], row["range"], row["kind"], *found))
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(ANSWER.values())], list(ANSWER))

    keys = ["kind", "range"]
    return grams.groupBy(*keys).cogroup(model.groupBy(*keys)).applyInArrow(
        look_up, "chunk bigint, range int, kind int, counts binary, weights binary, sizes binary")


def score_chunks(docs: DataFrame, answers: DataFrame, n_ranges: int, total: int, vocabulary: int, d1: list[float], unknown: float,
                 start: tuple[float, float]) -> DataFrame:
    """Scores of every document from the answers to its chunk.

    ``unknown`` is the probability of an unseen word, ``start`` holds the values of the start of a
    text as a context.
    """

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, sizes = token_hashes(docs.column("text").to_pylist())
        first = np.cumsum(sizes) - sizes
        found = {(r["kind"], r["range"]): r for r in answers.to_pylist()}

        def per_token(kind: int, keys: np.ndarray, **fields: type) -> Iterator[np.ndarray]:
            names, place = np.unique(keys, return_inverse=True)
            owned = by_range(names, n_ranges)
            for field, dtype in fields.items():
                out = np.zeros(len(names), dtype)
                for r, mine in owned:
                    out[mine] = np.frombuffer(found[kind, r][field], dtype)
                yield out[place]

        def of_context(values: np.ndarray, at_start: float) -> np.ndarray:
            before = np.roll(values, 1).astype(float)
            before[first] = at_start
            return before

        counts, *contexts = per_token(UNI, tokens, counts=np.int64, weights=np.float32, sizes=np.float32)
        weights, sizes_before = map(of_context, contexts, start)
        pairs = next(per_token(BI, pair_keys(tokens, sizes), weights=np.float32)).astype(float)
        alone = np.log10(np.where(counts > 0, discounted(counts, d1) / (total + 1), unknown))
        model = np.where(np.isfinite(pairs), pairs - sizes_before, alone + weights)
        base = np.log10((counts + 1) / (total + vocabulary + 1))
        return pa.table({"doc_id": docs.column("doc_id"), "held_out": pa.array(~docs.column("train").to_numpy()),
                         "n_tokens": sizes, "n_known": np.add.reduceat((counts > 0).astype(np.int64), first),
                         "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(model, first)})

    return docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    The model learns from the rows where ``train`` holds and scores all of them, in base-10
    logarithms.  NULL texts are empty and consist of the end token; a NULL condition counts
    as held out; repeated rows count as often as they occur.  base_score is the score of
    unigrams with one added to every count.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    n_ranges = 2 * chunks + 12
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(chunks)))
    grams = stored(list_grams(rows, n_ranges), "chunk-ngrams")
    counts = stored(add_counts(grams), "ngram-counts")
    words, pairs = counts.filter(F.col("kind") == UNI), counts.filter(F.col("kind") == BI)

    times = {UNI: {}, BI: {}}
    for r in counts.filter(F.col("n") <= LARGEST_DISCOUNTED + 1).groupBy("kind", "n").agg(F.count(F.lit(1)).alias("times")).collect():
        times[r.kind][r.n] = r.times
    d1, d2 = discounts(times[UNI]), discounts(times[BI])
    total, vocabulary, known = words.agg(F.sum("n"), F.count(F.lit(1)), F.sum(factor(F.col("n"), d1) * F.col("n"))).first()
    total, unknown = total or 0, 1.0 - (known or 0.0) / ((total or 0) + 1)
    contexts = stored(context_values(pairs, words, total, d1, d2), "context-values")
    start = contexts.filter(F.col("code") == START >> 32).first()
    values = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("weight", "size")]
    model = (words.join(contexts, F.shiftrightunsigned("key", 32) == F.col("code"), "left").select("kind", "range", "key", "n", *values)
             .union(pairs.select("kind", "range", "key", "n", F.lit(0.0), F.lit(0.0))))
    answers = stored(answer(grams, model, d2), "chunk-answers")
    for table in (grams, counts, contexts):
        discard(table)
    scored = score_chunks(rows, answers, n_ranges, total, vocabulary, d1, unknown, (start.weight, start.size) if start else (0.0, 0.0))
    return scored.withColumn("train_tokens", F.lit(total).cast("bigint"))


def run_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of the ids is held out from training."""
    train = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_texts(read_documents(spark, tables_dir), train).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
