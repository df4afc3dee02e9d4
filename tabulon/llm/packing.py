"""Packing token sequences of uneven length into fixed-size training sequences.

Only the number of pieces of each length matters for a packing, at most ``capacity``
numbers.  Bin completion finds filling patterns for these counts (which lengths share a
sequence, and how often), and each piece is then placed by its rank among the pieces of
its length, so any number of documents is packed as one set.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .alignment import byte_of_character
from .common import read_documents, stored

CAPACITY = 2048
CACHED_WORDS = 150_000
Pattern = dict[int, int]  # length -> pieces of that length in one sequence


#: How the tokenizer cuts a text into pieces before it merges bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same cut, for lines of printable ASCII and Latin letters.
LATIN_PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ž]+|[0-9]|[^\sa-z0-9ß-öø-ž]+")
LATIN_WORDS = re.compile(r"[!-~À-ÖØ-öø-įı-ň\u014a-ž\n]+")


@cache
def word_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@cache
def known_words(path: str) -> dict[bytes, bytes]:
    """Ids of words seen so far, kept for the life of a worker."""
    return {}


@cache
def latin_encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray] | None:
    """(encoder, whether a token ends a piece) for pieces with a space behind each, or None.

    The space stands for the mark that the vocabulary puts at the end of a piece.  A tokenizer
    that cuts its texts otherwise, or whose ids don't follow the order of its merges, has none.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, mark = spec["model"], spec["model"].get("end_of_word_suffix")
    cuts = [p.get("pattern", {}).get("Regex") for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
    merged = [model["vocab"]["".join(m)] for m in model.get("merges", [])] if mark else []
    steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    if not merged or merged != sorted(merged) or cuts != [PIECES, None] or steps != ["NFC", "Replace", "Lowercase"]:
        return None
    of, special = byte_of_character(), {t["content"] for t in spec["added_tokens"]}
    tokens = {bytes(of[c] for c in t.removesuffix(mark)) + b" " * t.endswith(mark): i for t, i in model["vocab"].items() if t not in special}
    ends = np.zeros(max(tokens.values()) + 1, bool)
    ends[[i for t, i in tokens.items() if t.endswith(b" ")]] = True
    return tiktoken.Encoding("pieces", pat_str=r"[^ \n]+ ", mergeable_ranks=tokens, special_tokens={}), ends


def encode_latin(words: str, encoder: tiktoken.Encoding, ends: np.ndarray) -> list[bytes]:
    """Little-endian 32-bit ids of each line of ``words``, which LATIN_WORDS matches."""
    pieces = LATIN_PIECE.sub(r"\g<0> ", words.lower())
    ids = encoder.encode_to_numpy(pieces)
    last = np.cumsum([w.count(" ") for w in pieces.split("\n")]) - 1
    past = (4 * (np.flatnonzero(ends[ids])[last] + 1)).tolist()
    raw = ids.astype("<u4").tobytes()
    return [raw[a:b] for a, b in zip([0, *past], past)]


def encode_words(words: list[bytes], path: str) -> Iterator[tuple[bytes, bytes]]:
    """(word, ids) of each word; names of special tokens and other scripts are left to the tokenizer."""
    def is_latin(text: str) -> bool:
        return "<|" not in text and LATIN_WORDS.fullmatch(text) is not None

    latin, other, encoder = words, [], latin_encoder(path)
    if not encoder:
        latin, other = [], words
    elif not is_latin(b"\n".join(words).decode()):
        latin, other = [], []
        for word in words:
            (latin if is_latin(word.decode()) else other).append(word)
    if latin:
        yield from zip(latin, encode_latin(b"\n".join(latin).decode(), *encoder))
    if other:
        for word, coded in zip(other, word_tokenizer(path).encode_batch_fast([w.decode() for w in other], add_special_tokens=False)):
            yield word, b"".join(i.to_bytes(4, "little") for i in coded.ids)


def encode_texts(texts: list[str | None], path: str) -> list[bytes]:
    """Little-endian 32-bit ids of each text.

    The tokenizer never joins characters across ASCII white space, so every distinct word
    is encoded once and texts are put together from their words.  It ignores case, except
    in the names of its special tokens.
    """
    known = known_words(path)
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    split = [(t if b"<|" in t else t.lower()).split() for t in raw]
    if len(known) > CACHED_WORDS:
        known.clear()
    known.update(encode_words([w for w in set().union(*split) if w not in known], path))
    return [b"".join(map(known.__getitem__, words)) for words in split]


def tokenize(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids): documents as token pieces of at most ``capacity``.

    ids are little-endian 32-bit numbers.  Every document ends with ``end_id``, so an
    empty or NULL text is one piece of length 1.  Only longer documents are cut.
    """
    size = 4 * capacity
    end = end_id.to_bytes(4, "little")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in parts:
            for first in range(0, whole.num_rows, 256):
                part = whole.slice(first, 256)
                rows = [(doc, n, at // 4, len(ids[at:at + size]) // 4, ids[at:at + size])
                        for doc, coded in zip(part.column("doc_id").to_pylist(),
                                              encode_texts(part.column("text").to_pylist(), tokenizer_file))
                        for ids in [coded + end] for n, at in enumerate(range(0, len(ids), size))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        batches, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def best_fit(counts: Counter, capacity: int) -> list[tuple[Pattern, int]]:
    """Best-fit decreasing over counts: each length goes to the fullest sequences it fits."""
    open_bins: dict[int, list[tuple[Pattern, int]]] = {capacity: []}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in open_bins if r >= length):
            bins, open_bins[room] = open_bins[room], []
            for pattern, times in bins:
                fit = room // length
                full, rest = min(times, left // fit), 0
                if full < times and left - full * fit:
                    rest = left - full * fit
                for used, n in ((fit, full), (rest, 1 if rest else 0)):
                    if n:
                        open_bins.setdefault(room - used * length, []).append((pattern | {length: used}, n))
                        left -= used * n
                if unused := times - full - (1 if rest else 0):
                    open_bins[room].append((pattern, unused))
        fit = capacity // length
        for used, n in ((fit, left // fit), (left % fit, 1)):
            if used and n:
                open_bins.setdefault(capacity - used * length, []).append(({length: used}, n))
    return [b for bins in open_bins.values() for b in bins]


def fillings(counts: Pattern, room: int, most: int = 8, steps: int = 2_000) -> list[Pattern]:
    """Undominated ways to fill ``room`` with available pieces, least waste first.

    A filling is dominated if an available piece still fits beside it, or fits in place of
    a smaller piece of it.
    """
    sizes = sorted((s for s, n in counts.items() if n and s <= room), reverse=True)
    rising = sizes[::-1]
    found: list[tuple[int, Pattern]] = []

    def fits_above(size: int, space: int, chosen: Pattern) -> bool:
        """Whether a piece is left that is longer than ``size`` by at most ``space``."""
        at = bisect_right(rising, size)
        while at < len(rising) and rising[at] <= size + space:
            if chosen.get(rising[at], 0) < counts[rising[at]]:
                return True
            at += 1
        return False

    stack = [(0, room, {})]
    while stack and steps and len(found) < most:
        steps -= 1
        at, space, chosen = stack.pop()
        while at < len(sizes) and (sizes[at] > space or chosen.get(sizes[at], 0) >= counts[sizes[at]]):
            at += 1
        if at == len(sizes):
            if not any(fits_above(size, space, chosen) for size in (0, *chosen)):
                found.append((space, chosen))
            continue
        stack.append((at + 1, space, chosen))
        stack.append((at, space - sizes[at], chosen | {sizes[at]: chosen.get(sizes[at], 0) + 1}))
    return [f for _, f in sorted(found, key=lambda x: x[0])]


def room_left(pattern: Pattern, capacity: int) -> int:
    return capacity - sum(s * n for s, n in pattern.items())


def improve(bins: list[tuple[Pattern, int]], capacity: int, steps: int) -> list[tuple[Pattern, int]]:
    """The given packing, or one of the same pieces with fewer sequences if the search finds it.

    The sequence of the largest piece is completed with each undominated filling in turn,
    and a pattern is repeated as often as the pieces allow.  A branch ends once its waste
    rules out a better packing than the best one so far.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for pattern, times in bins:
        for length, n in pattern.items():
            counts[length] += n * times
    total, fewest, best = int(counts @ np.arange(capacity + 1)), sum(n for _, n in bins), None
    # a branch holds the counts before its last pattern, which its siblings share, and a link to the patterns before
    stack = [(counts, 0, None)]
    while stack and steps:
        steps -= 1
        left, waste, used = stack.pop()
        allowed = (fewest - 1) * capacity - total
        if allowed < 0:
            break
        if waste > allowed:
            continue
        if used:
            left = left.copy()
            for length, n in used[0].items():
                left[length] -= n * used[1]
        lengths = np.flatnonzero(left)
        if not len(lengths):
            best, fewest = used, (total + waste) // capacity
            continue
        rest = dict(zip(lengths.tolist(), left[lengths].tolist()))
        largest = int(lengths[-1])
        rest[largest] -= 1
        for filling in reversed(fillings(rest, capacity - largest) or [{}]):
            pattern = dict(Counter(filling) + Counter({largest: 1}))
            times = min(int(left[s]) // n for s, n in pattern.items())
            stack.append((left, waste + times * room_left(pattern, capacity), (pattern, times, used)))
    if best is None:
        return bins
    found = []
    while best:
        pattern, times, best = best
        found.append((pattern, times))
    return found


def complete_bins(counts: dict[int, int], capacity: int = CAPACITY, reopened: int = 64, steps: int = 2_000) -> list[tuple[Pattern, int]]:
    """Filling patterns and how often each is used, for all pieces in ``counts``.

    The best-fit packing is the first incumbent.  While it uses more sequences than the total
    length needs, bin completion packs all pieces anew, and then those of the ``reopened``
    emptiest sequences, where it gets further in as many steps.  ``steps`` bounds each search,
    beside two for each length, and the result is always a complete packing.
    """
    total = sum(s * n for s, n in counts.items())
    bins = best_fit(Counter({s: n for s, n in counts.items() if n}), capacity)
    for most in (sum(n for _, n in bins), reopened):
        if sum(n for _, n in bins) * capacity - total < capacity:
            break
        kept, loose = [], []
        for pattern, times in sorted(bins, key=lambda b: -room_left(b[0], capacity)):
            taken = min(times, most)
            most -= taken
            loose += [(pattern, taken)] if taken else []
            kept += [(pattern, times - taken)] if times > taken else []
        bins = kept + improve(loose, capacity, steps + 2 * len(counts))
    return bins


def rank_in_length(pieces: DataFrame, shard_rows: int = 10_000) -> DataFrame:
    """Adds ``rank``: the 0-based number of each piece among those of its length.

    Pieces are numbered inside hashed shards of a length, and shards are shifted by the
    sizes of those before, so a length that most pieces share is spread over many tasks.
    """
    largest = pieces.groupBy("length").count().agg(F.max("count")).first()[0] or 0
    sharded = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(64 + largest // shard_rows)))
    sizes = sharded.groupBy("length", "shard").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("shard")) - F.col("count")
    number = F.row_number().over(Window.partitionBy("length", "shard").orderBy("doc_id", "piece")) - 1
    return (sharded.withColumn("number", number).join(sizes.withColumn("before", before).drop("count"), ["length", "shard"])
            .withColumn("rank", F.col("before") + F.col("number")).drop("shard", "number", "before"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds (sequence_id, offset) to pieces with columns doc_id, piece and length.

    Every piece is placed once, sequences are gapless from offset 0 and hold at most
    ``capacity`` tokens.  An empty table gives an empty result; repeated rows are packed
    as pieces of their own.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequence, placed = [], 0, Counter()
    for pattern, times in complete_bins(counts, capacity):
        offset = 0
        for length, each in sorted(pattern.items(), reverse=True):
            slots.append((length, placed[length], placed[length] + each * times, each, sequence, offset))
            placed[length] += each * times
            offset += each * length
        sequence += times
    plan = spark.createDataFrame(slots, "length bigint, first bigint, past bigint, each bigint, sequence bigint, at bigint")
    ranked = rank_in_length(pieces).alias("p")
    inside = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(plan.alias("s")),  # at most a few rows for each of ``capacity`` lengths
                        (F.col("p.length") == F.col("s.length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past")))
            .select(*[f"p.`{c}`" for c in pieces.columns],
                    (F.col("sequence") + F.floor(inside / F.col("each"))).cast("bigint").alias("sequence_id"),
                    (F.col("at") + inside % F.col("each") * F.col("p.length")).cast("bigint").alias("offset")))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = tokenize(read_documents(spark, tables_dir), tokenizer_file or default_tokenizer())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
