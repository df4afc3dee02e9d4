"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked by bit distance.

Two fingerprints that differ in few bits also have close bit counts in every segment.
Fingerprints are mapped to the bit counts of their two-bit segments, whose Manhattan
distance never exceeds the bit distance.  If a pair differs in at most d bits, one part
of the segments is within distance 2, so both fingerprints are within one step of a
common grid cell of that part.  Each distinct fingerprint is sent to its own cell and the
cells one step away, and inside a cell the exact bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_documents, stored, words_of
from .components import components

BITS = 64
SEED = 42
CELL_GROUPS = 1024


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority vote over the bits of the XXH64 of all shingles, repeats included."""
    words = words_of(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends][:max(1, len(words) - shingle_words + 1)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:])],
                      dtype="<u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row; a text without words has fingerprint 0."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = [fingerprint(t.as_py(), shingle_words) for t in part.column("text")]
            yield pa.record_batch([part.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(batches, "doc_id bigint, fingerprint bigint")


def cells(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(cell, index of the fingerprint) for every grid cell a fingerprint is sent to."""
    low = np.uint64(0x5555555555555555)
    counts = prints - ((prints >> np.uint64(1)) & low)  # bit counts 0 to 2 of two-bit segments, in place
    parts = max_bits // 3 + 1
    edges = [2 * (BITS // 2 * i // parts) for i in range(parts + 1)]
    every = np.arange(len(prints))
    for number, (start, end) in enumerate(zip(edges, edges[1:])):
        mask = np.uint64(((1 << (end - start)) - 1) << start)
        own = counts & mask
        tag = np.uint64(xxhash.xxh64_intdigest(bytes([number]), SEED))
        yield own ^ tag, every
        for bit in range(start, end, 2):
            value = (own >> np.uint64(bit)) & np.uint64(3)
            step = np.uint64(1 << bit)
            yield (own[value < 2] + step) ^ tag, every[value < 2]
            yield (own[value > 0] - step) ^ tag, every[value > 0]


def link_cells(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, smaller linked one): a spanning forest of the links inside the cells."""
    order = np.argsort(cell, kind="stable")
    cell = cell[order]
    names, node = np.unique(prints[order], return_inverse=True)
    above = list(range(len(names)))

    def root(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    at, shift = np.arange(len(cell)), 1
    while True:
        at = at[at + shift < len(cell)]
        at = at[cell[at] == cell[at + shift]]  # rows whose cell holds a row this far ahead
        if not len(at):
            break
        a, b = node[at], node[at + shift]
        near = (np.bitwise_count(names[a] ^ names[b]) <= max_bits) & (a != b)
        if near.any():
            for x, y in np.unique(np.stack([a[near], b[near]]), axis=1).T.tolist():
                x, y = root(x), root(y)
                if x != y:
                    above[max(x, y)] = min(x, y)
        shift += 1
    found = [(i, r) for i in range(len(names)) if above[i] != i and (r := root(i)) != i]
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return names[pairs[:, 0]], names[pairs[:, 1]]


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b): links that connect all fingerprints within ``max_bits`` of each other.

    Only distinct fingerprints meet, so a large group of copies counts once.  A task
    returns a spanning forest of its cells, not all pairs.
    """

    def spread(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = part.column("fingerprint").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for cell, index in cells(prints, max_bits):
                yield pa.record_batch([pa.array(cell.view(np.int64)), pa.array(prints[index].view(np.int64))],
                                      ["cell", "fingerprint"])

    def link(table: pa.Table) -> pa.Table:
        cell, prints = (table.column(c).to_numpy().view(np.uint64) for c in ("cell", "fingerprint"))
        a, b = link_cells(cell, prints, max_bits)
        return pa.table({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    sent = distinct.select("fingerprint").mapInArrow(spread, "cell bigint, fingerprint bigint")
    return (sent.groupBy(F.pmod(F.xxhash64("cell"), F.lit(CELL_GROUPS)).alias("cells"))
            .applyInArrow(link, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    component_id is the smallest doc_id that a chain of links reaches.  Texts without
    words share fingerprint 0 and are linked like any other.  Repeated rows get equal
    results; a row without doc_id takes part, but never names a component unless no
    linked row has an id, in which case component_id is NULL.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(fingerprint_links(first, max_bits), "fingerprint-links")
    rooted = (first.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest doc_id of every group of near-duplicates, all columns kept.

    Rows are told apart by doc_id and text together.  So a row without doc_id stays if no
    row of its group has one, and different texts under one doc_id stay both.
    """
    named = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = near_duplicates(named.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_bits)
    groups = found.select(F.col("doc_id").alias("_row"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = (named.select("_row", "doc_id").distinct().join(groups, "_row")
            .groupBy("component_id").agg(F.min(order).alias("first")).select("first._row"))
    return named.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def run_simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, tables_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
