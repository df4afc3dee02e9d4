"""How two tokenizers cut the same texts: groups of tokens that cover the same bytes.

Each token points to the token that reaches farthest to the right among those it overlaps.
Doubling these pointers for all tokens of a batch at once leads every token to the last one
of its group in a few steps, however long the chain of overlapping tokens is.

A document's linked pairs are kept as places in a dictionary of its batch.  Only the
dictionaries are joined with the corpus-wide counts, so no row per token is ever shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .common import read_documents, stored

#: How the byte-level tokenizer cuts a text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STEP_BYTES, BATCH_BYTES = 2 << 20, 16 << 20
ID_BITS = 20
FEW_LINKS = 64
SPACE = "▁"  # stands for a space in pieces


def byte_of_character() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for
    themselves, the others for the characters from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def byte_tokenizer(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """(encoder, bytes of each id) of a byte-level vocabulary whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"] for t in spec["added_tokens"]}
    of = byte_of_character()
    tokens = {bytes(of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    table = [b""] * (max(spec["model"]["vocab"].values()) + 1)
    for token, i in tokens.items():
        table[i] = token
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={}), table


@cache
def piece_tokenizer(path: str) -> tuple[SentencePieceProcessor, list[bytes]]:
    """(encoder, bytes of each id) of a piece model."""
    model = SentencePieceProcessor(model_file=path)
    return model, [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
                   for i in range(model.get_piece_size())]


@cache
def spelled_ids(size: int) -> list[bytes]:
    """Decimal ids followed by a comma, then all of them with a bar, then with a semicolon."""
    return [b"%d%c" % (i, end) for end in b",|;" for i in range(size)]


def groups_of(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every token of two sequences that cover the same bytes, given where tokens end.

    A group's last token is the one of the second sequence that ends with one of the first.
    """
    n = len(a_ends)
    farthest = np.searchsorted(a_ends, b_ends)  # the first token that ends there or later
    last = a_ends[farthest] == b_ends
    target = np.concatenate([n + np.searchsorted(b_ends, a_ends), np.where(last, n + np.arange(len(b_ends)), farthest)])
    while not np.array_equal(further := target[target], target):
        target = further
    number = np.cumsum(last) - 1
    return number[target[:n] - n], number[target[n:] - n]


def distinct(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the number or summed weight of each."""
    if weights is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    return keys[first], np.diff(np.append(first, len(keys))) if weights is None else np.add.reduceat(weights, first)[:len(first)]


def products(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the elements of two lists, sorted by group, that are in the same group."""
    begin, end = np.searchsorted(b_group, a_group), np.searchsorted(b_group, a_group, side="right")
    size = end - begin
    left = np.repeat(np.arange(len(a)), size)
    return left, np.arange(len(left)) - np.repeat(np.cumsum(size) - size - begin, size)


def links_of(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, n_links: np.ndarray,
             doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, occurrences) of the linked id pairs of each document; a key holds document and ids.

    In a group with many links, equal ids are counted before they are paired.
    """
    keys, weights = [], []
    for many in (False, True):
        in_a, in_b = (n_links[g] > FEW_LINKS if many else n_links[g] <= FEW_LINKS for g in (a_group, b_group))
        sides = []
        for ids, group in ((a[in_a], a_group[in_a]), (b[in_b], b_group[in_b])):
            if many:
                both, n = distinct(group.astype(np.uint64) << np.uint64(ID_BITS) | ids.astype(np.uint64))
                sides.append(((both & np.uint64((1 << ID_BITS) - 1)).astype(np.int64), (both >> np.uint64(ID_BITS)).astype(np.int64), n))
            else:
                sides.append((ids, group, None))
        (x, x_group, x_n), (y, y_group, y_n) = sides
        i, j = products(x, x_group, y, y_group)
        key = (doc[x_group[i]].astype(np.uint64) << np.uint64(2 * ID_BITS) | x[i].astype(np.uint64) << np.uint64(ID_BITS) | y[j].astype(np.uint64))
        key, weight = distinct(key, x_n[i] * y_n[j] if many else None)
        keys.append(key)
        weights.append(weight)
    return distinct(np.concatenate(keys), np.concatenate(weights)) if len(keys[1]) else (keys[0], weights[0])


def align(texts: list[str], byte_file: str, piece_file: str) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """((n_a, n_b, n_groups, n_links, digest) of each text, keys and occurrences of its linked pairs)."""
    (bpe, a_bytes), (pieces, b_bytes) = byte_tokenizer(byte_file), piece_tokenizer(piece_file)
    rows, kept, a_ids, b_ids = [(0, 0, 0, 0, "")] * len(texts), [], [], []
    for i, (text, b) in enumerate(zip(texts, pieces.encode(texts, num_threads=1))):
        if text:
            a, source = bpe.encode_ordinary(" " + text), b" " + text.encode()
            if b"".join([a_bytes[x] for x in a]) == source == b"".join([b_bytes[x] for x in b]):
                kept.append(i)
                a_ids.append(a)
                b_ids.append(b)
    if not kept:
        return rows, np.empty(0, np.uint64), np.empty(0, np.int64)
    n_a, n_b = (np.array([len(x) for x in ids]) for ids in (a_ids, b_ids))
    a, b = (np.fromiter((x for part in ids for x in part), np.int64, n.sum()) for ids, n in ((a_ids, n_a), (b_ids, n_b)))
    a_ends, b_ends = (np.cumsum(np.array([len(t) for t in table])[ids]) for table, ids in ((a_bytes, a), (b_bytes, b)))
    a_group, b_group = groups_of(a_ends, b_ends)
    in_a, in_b = np.bincount(a_group), np.bincount(b_group)
    stop = b_group[np.cumsum(n_b) - 1] + 1  # groups up to the end of each text
    doc = np.repeat(np.arange(len(kept)), np.diff(stop, prepend=0))
    n_links = np.add.reduceat(in_a * in_b, np.concatenate([[0], stop[:-1]]))

    # the groups as text: every id with what follows it, in the order of the groups
    size = max(len(a_bytes), len(b_bytes))
    spelled, codes = spelled_ids(size), np.empty(len(a) + len(b), np.int64)
    a_last, b_last = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
    codes[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[a_group]] = a + size * a_last
    codes[np.arange(len(b)) + np.cumsum(in_a)[b_group]] = b + 2 * size * b_last
    at = 0
    for k, i in enumerate(kept):
        end = at + n_a[k] + n_b[k]
        digest = hashlib.sha256(b"".join([spelled[c] for c in codes[at:end].tolist()])[:-1]).hexdigest()
        rows[i] = (int(n_a[k]), int(n_b[k]), int(stop[k] - (stop[k - 1] if k else 0)), int(n_links[k]), digest)
        at = end
    return rows, *links_of(a, a_group, b, b_group, in_a * in_b, np.array(kept)[doc])


def packed(numbers: np.ndarray) -> bytes:
    """Non-negative numbers as bytes, all low bytes first, so that small ones compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0].astype(np.int64)


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
STATS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def linked_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Rows of two kinds: documents with their pairs as places in a dictionary, and the dictionaries' entries.

    ``batch`` names the dictionary.  An entry has the ids ``a`` and ``b``, its ``place`` and the
    number of documents (``docs``) in the batch that hold the pair.
    """
    names = ["batch", "doc_id", *COLUMNS, "places", "times", "a", "b", "place", "docs"]
    types = [pa.int64(), pa.int64(), *[pa.int64()] * 4, pa.string(), pa.binary(), pa.binary(), *[pa.int32()] * 3, pa.int64()]

    def entries(number: int, ids: list, rows: list[tuple], keys: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        doc, pair = (keys >> np.uint64(2 * ID_BITS)).astype(np.int64), keys & np.uint64((1 << 2 * ID_BITS) - 1)
        pairs, where, held = np.unique(pair, return_inverse=True, return_counts=True)
        common = np.argsort(-held, kind="stable")  # frequent pairs first, so that places are small numbers
        place = np.empty(len(pairs), np.int64)
        place[common] = np.arange(len(pairs))
        order = np.argsort(doc << 32 | place[where], kind="stable")
        place, times = place[where][order], times[order]
        bounds = np.searchsorted(doc, np.arange(len(rows) + 1))
        places = [packed(np.diff(place[x:y], prepend=0)) for x, y in zip(bounds, bounds[1:])]
        counts = [packed(times[x:y]) for x, y in zip(bounds, bounds[1:])]

        def batch(n: int, columns: dict) -> pa.RecordBatch:
            return pa.record_batch([pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in zip(names, types)], names)

        yield batch(len(rows), {"batch": [number] * len(rows), "doc_id": ids, **dict(zip(COLUMNS, zip(*rows))), "places": places, "times": counts})
        pairs, held, n = pairs[common], held[common], len(pairs)
        yield batch(n, {"batch": np.full(n, number), "a": (pairs >> np.uint64(ID_BITS)).astype(np.int32),
                        "b": (pairs & np.uint64((1 << ID_BITS) - 1)).astype(np.int32), "place": np.arange(n, dtype=np.int32), "docs": held})

    def steps(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
        """Documents in steps of about STEP_BYTES of text."""
        ids, texts, size = [], [], 0
        for part in parts:
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                ids.append(doc)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= STEP_BYTES:
                    yield ids, texts
                    ids, texts, size = [], [], 0
        if ids:
            yield ids, texts

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, rows, keys, times, size = [], [], [], [], 0
        for more, texts in steps(parts):
            found, key, n = align(texts, byte_file, piece_file)
            keys.append(key + (np.uint64(len(ids)) << np.uint64(2 * ID_BITS)))
            ids, rows, times, size = ids + more, rows + found, times + [n], size + sum(map(len, texts))
            if size >= BATCH_BYTES:
                yield from entries(number, ids, rows, np.concatenate(keys), np.concatenate(times))
                number, ids, rows, keys, times, size = number + 1, [], [], [], [], 0
        if ids:
            yield from entries(number, ids, rows, np.concatenate(keys), np.concatenate(times))

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(batches, f"batch bigint, doc_id bigint, {STATS}, places binary, times binary, a int, b int, place int, docs bigint")


def sum_counts(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Per document of a batch, the links whose count is the best of their first id, and the sum of all counts."""
    count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    place = pairs.column("place").to_numpy()
    count[place], best[place] = pairs.column("count").to_numpy(), pairs.column("best").to_numpy()
    n_best, sums = [], []
    for places, times in zip(docs.column("places").to_pylist(), docs.column("times").to_pylist()):
        at, n = np.cumsum(unpacked(places)), unpacked(times)
        n_best.append(int(n @ best[at]))
        sums.append(int(n @ count[at]))
    kept = docs.select(["doc_id", *COLUMNS])
    return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))


def token_alignment(docs: DataFrame, byte_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """(documents, pairs): how well the tokens of a byte-level vocabulary (a) and of a piece model (b) match.

    Both encode a space and the text.  Byte positions where tokens of both end cut them into
    groups, and every two tokens of a group are linked.  Pairs are (a, b, count, best): the
    number of documents that link the two ids, and 1 if ``a`` has no pair with a higher count.
    Documents are (doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum): n_best
    links are the best of their ``a``, and count_sum adds up the counts of all links.

    A text that is NULL, empty or not restored by the tokens of both has zeros and an empty
    digest.  Repeated rows count again, NULL ids are kept, and other columns are not read.
    """
    linked = stored(linked_texts(docs, byte_file, piece_file), "linked-tokens")
    entries = linked.filter("place IS NOT NULL").select("batch", "a", "b", "place", "docs")
    counts = stored(entries.groupBy("a", "b").agg(F.sum("docs").alias("count")), "linked-pairs")
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    pairs = counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).cast("bigint").alias("best"))
    known = entries.join(pairs, ["a", "b"]).select("batch", "place", "count", "best")
    texts = linked.filter("place IS NULL").select(F.col("batch").alias("of"), "doc_id", *COLUMNS, "places", "times")
    summed = texts.groupBy("of").cogroup(known.groupBy("batch")).applyInArrow(
        sum_counts, f"doc_id bigint, {STATS}, n_best bigint, count_sum bigint")
    return summed, pairs


def run_token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_documents(spark, tables_dir)
    return token_alignment(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[0]
