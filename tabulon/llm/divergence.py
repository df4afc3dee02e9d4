"""How the word use of each source differs from its language and from other sources.

Terms are counted where the texts are read.  A batch's bytes are cut into terms with NumPy;
terms of up to sixteen bytes are packed into one or two 64-bit words, bucketed by length,
radix-sorted and counted as runs.  Longer terms are sorted as bytes in buckets of their own.
Spark adds up the counts, and everything after that works on terms, never on texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import read_documents, stored, text_or_empty

CHUNK_BYTES, CHUNK_ROWS = 16 << 20, 1 << 15
SCALE = 1_000_000_000
TILE = 256  # sources on each side of one block of comparisons
CELLS = 1 << 21  # numbers in the matrix of one block

#: Bytes that belong to a term: ASCII letters and every byte of a character beyond ASCII.
TERM_BYTE = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
#: The same bytes with A-Z lower-cased.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def radix_order(words: list[np.ndarray], digits: int, group: np.ndarray) -> np.ndarray:
    """Stable order by group, then by the first ``digits`` 16-bit digits of the packed words.

    NumPy's stable sort of 16-bit numbers is a radix sort, so each digit is one linear pass.
    """
    order = None
    for digit in range(digits - 1, -1, -1):
        part = (words[digit // 4] >> np.uint64(48 - 16 * (digit % 4))).astype(np.uint16)
        step = np.argsort(part if order is None else part[order], kind="stable")
        order = step if order is None else order[step]
    return order[np.argsort(group[order], kind="stable")]


def run_counts(changed: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first place, length, documents) of every run of equal sorted terms."""
    first = np.flatnonzero(changed)
    new_doc = changed.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    return first, np.diff(np.append(first, len(doc))), np.add.reduceat(new_doc.astype(np.int64), first)


def count_terms(data: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> Iterator[tuple[pa.Array, ...]]:
    """(group, term, occurrences, documents) of a batch, one tuple of arrays for each bucket of lengths.

    ``data`` holds the UTF-8 bytes of all texts, text i from bounds[i] to bounds[i + 1], and
    ``group`` a 16-bit number for each text.
    """
    inside = TERM_BYTE[data]
    joined = inside[1:] & inside[:-1]
    joined[bounds[(bounds > 0) & (bounds < len(data))] - 1] = False  # a term ends with its text
    begins = np.flatnonzero(inside & ~np.concatenate([[False], joined]))
    sizes = np.flatnonzero(inside & ~np.concatenate([joined, [False]])) + 1 - begins
    doc = np.searchsorted(bounds, begins, side="right") - 1
    if not len(begins):
        return
    most = int(sizes.max())
    padded = np.concatenate([LOWER[data], np.zeros(max(16, 2 * most), np.uint8)])
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))  # the eight bytes from every place on
    bucket = np.where(sizes <= 16, (sizes + 1) // 2, 4 + np.ceil(np.log2(sizes)).astype(int))
    for b in np.unique(bucket):
        at = np.flatnonzero(bucket == b)
        of, size, owner = group[doc[at]], sizes[at], doc[at]
        if b <= 8:
            packed = [words[begins[at]].astype(np.uint64)]
            if b > 4:
                packed.append(words[begins[at] + 8].astype(np.uint64))
            spare = (8 * (8 * len(packed) - size)).astype(np.uint64)
            packed[-1] = packed[-1] >> spare << spare
            order = radix_order(packed, int(b), of)
            packed, of, owner = [p[order] for p in packed], of[order], owner[order]
            changed = np.concatenate([[True], np.any([x[1:] != x[:-1] for x in (*packed, of)], axis=0)])
            first, n, docs = run_counts(changed, owner)
            terms = np.stack([p[first] for p in packed], axis=1).astype(">u8").view(f"S{8 * len(packed)}")[:, 0]
        else:
            width = 1 << int(b - 4)
            long = np.ndarray(len(padded) - width + 1, f"S{width}", padded, strides=(1,))[begins[at]]
            long.view(np.uint8).reshape(-1, width)[np.arange(width) >= size[:, None]] = 0
            order = np.argsort(long, kind="stable")
            order = order[np.argsort(of[order], kind="stable")]
            long, of, owner = long[order], of[order], owner[order]
            first, n, docs = run_counts(np.concatenate([[True], (long[1:] != long[:-1]) | (of[1:] != of[:-1])]), owner)
            terms = long[first]
        yield pa.array(of[first]), pa.array(terms, pa.binary()), pa.array(n), pa.array(docs)


def chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most CHUNK_ROWS rows and, beyond one row, CHUNK_BYTES of text."""
    ends = np.cumsum([len(v) for v in batch.column(column).cast(pa.binary()).to_numpy(zero_copy_only=False)])
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + CHUNK_BYTES, side="right"))
        stop = min(max(stop, start + 1), start + CHUNK_ROWS)
        yield batch.slice(start, stop - start)
        start = stop


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and the documents that hold it.

    Every group of language and source also has one row without a term.
    """
    schema = "lang string, source string, term string, n bigint, docs bigint"

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in parts:
            for part in chunks(whole, "text"):
                names = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
                codes: dict = {}
                group = np.array([codes.setdefault(k, len(codes)) for k in zip(*(names.field(i).to_pylist() for i in (0, 1)))], np.uint16)
                lang, source = (pa.array([k[i] for k in codes], pa.string()) for i in (0, 1))
                none = pa.array(np.zeros(len(codes), np.int64))
                yield pa.record_batch([lang, source, pa.nulls(len(codes), pa.string()), none, none],
                                      ["lang", "source", "term", "n", "docs"])
                text = part.column("text")
                bounds = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1]
                if bounds[-1] > bounds[0]:
                    data = np.frombuffer(text.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
                    for of, term, n, found in count_terms(data, bounds - bounds[0], group):
                        yield pa.record_batch([lang.take(of), source.take(of), term.cast(pa.string(), safe=False), n, found],
                                              ["lang", "source", "term", "n", "docs"])

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                        text_or_empty().alias("text"))
    return (texts.mapInArrow(batches, schema).groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def smoothed_share(count: Column, total: Column, kept: Column, added: int) -> Column:
    """1 + the smoothed share of a count in billionths, rounded down, without overflow."""
    top = (count + added).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    bottom = (total + added * kept).cast("decimal(20,0)")
    return F.lit(1).cast("bigint") + F.floor(F.call_function("div", top, bottom)).cast("bigint")


def compare_block(table: pa.Table) -> pa.Table:
    """Summed distances of the sources in one tile pair over one block of terms.

    Rows without a term bring each source with its share of an absent term (``p``) and, in
    one block only, the number of terms whose distance is counted as if both lacked it.
    """
    rows = {c: table.column(c).to_numpy() for c in ("term", "p", "kept", "tile")}
    names = table.column("source").combine_chunks().dictionary_encode()
    source, head = names.indices.to_numpy(), table.column("head").to_numpy()
    n = len(names.dictionary)
    base, kept, tile = (np.zeros(n, np.int64) for _ in range(3))
    for target, column in ((base, "p"), (kept, "kept"), (tile, "tile")):
        target[source[head]] = rows[column][head]
    _, column = np.unique(rows["term"][~head], return_inverse=True)
    shares = np.repeat(base[:, None], column.max(initial=-1) + 1, axis=1)
    shares[source[~head], column] = rows["p"][~head]
    mine, other = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    left, right = np.flatnonzero(tile == mine), np.flatnonzero(tile == other)
    sums = np.array([np.abs(shares[right] - shares[i]).sum(axis=1) + (kept[i] - shares.shape[1]) * np.abs(base[right] - base[i])
                     for i in left], np.int64).reshape(len(left), len(right))
    a, b = np.repeat(left, len(right)), np.tile(right, len(left))
    sums, differ = sums.ravel(), a != b
    a, b, sums = a[differ], b[differ], sums[differ]
    if mine != other:
        a, b, sums = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(sums, 2)
    lang = pa.array([table.column("lang")[0].as_py()] * len(a), pa.string())
    return pa.table([lang, names.dictionary.take(pa.array(a)), names.dictionary.take(pa.array(b)), pa.array(sums)],
                    ["lang", "source", "item", "value"])


def source_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, item, value): distance of every two sources of a language.

    Sources fall into tiles and terms into blocks, so that one task holds a bounded matrix.
    A language with at most TILE sources has one tile, and its counts are not copied.
    """
    sizes = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"), F.max("kept").alias("v"))
    sizes = sizes.select("lang", F.ceil(F.col("sources") / TILE).cast("int").alias("tiles"),
                         F.greatest(F.lit(1), F.ceil(F.col("v") * F.least(F.col("sources"), F.lit(2 * TILE)) / CELLS)).cast("int").alias("blocks"))
    tile = F.pmod(F.xxhash64("source"), "tiles").cast("int")
    heads = (groups.join(sizes, "lang").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("lang", "source", F.lit(0).cast("bigint").alias("term"), F.col("base").alias("p"),
                     F.when(F.col("block") == 0, F.col("kept")).otherwise(F.lit(0)).alias("kept"),
                     F.lit(True).alias("head"), "tiles", "block", tile.alias("tile")))
    cells = shares.join(sizes, "lang").select(
        "lang", "source", "number", "p", F.lit(0).cast("bigint"), F.lit(False), "tiles", F.pmod("number", "blocks").cast("int"), tile)
    both = (heads.union(cells).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}))
    compared = both.groupBy("lang", "low", "high", "block").applyInArrow(
        compare_block, "lang string, source string, item string, value bigint")
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, added: int = 5, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    A language keeps the terms that at least ``min_docs`` of its documents hold.  The share of
    a term is its count plus ``added`` in the sum of all these, in billionths.  Part 'pair'
    ranks the other sources by the summed distance of their shares; part 'term' ranks the
    ``top`` terms that a source uses more than its language does.

    NULL text, lang and source count as empty strings.  Repeated rows count again, a source
    without terms is compared like any other, an empty table gives no rows, and other columns
    are not read.
    """
    counts = stored(term_counts(docs), "term-counts")
    used = (counts.filter("term IS NOT NULL").groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n_lang")).filter(F.col("docs") >= min_docs).drop("docs"))
    totals = used.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("n_lang").alias("total_lang"))
    cells = stored(counts.join(used, ["lang", "term"]).withColumn("number", F.xxhash64("term")), "kept-terms")
    sums = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (counts.filter("term IS NULL").select("lang", "source").join(totals, "lang", "left")
              .join(sums, ["lang", "source"], "left").fillna(0, ["kept", "total", "total_lang"]))
    share = smoothed_share(F.lit(0), F.col("total"), F.col("kept"), added)
    groups = stored(groups.withColumn("base", F.when(F.col("kept") > 0, share).otherwise(F.lit(0))), "source-totals")
    shares = cells.join(groups, ["lang", "source"]).withColumns({
        "p": smoothed_share(F.col("n"), F.col("total"), F.col("kept"), added),
        "q": smoothed_share(F.col("n_lang"), F.col("total_lang"), F.col("kept"), added)})
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(items: DataFrame, part: str) -> DataFrame:
        return items.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))

    terms = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return ranked(source_distances(groups, shares), "pair").union(ranked(terms, "term").filter(F.col("rank") <= top))


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms typical of each source."""
    return source_divergence(read_documents(spark, tables_dir))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  coalesce(text, '') AS text FROM documents),
w AS (SELECT id, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM d),
k AS (SELECT lang, term, count(*) AS n FROM w GROUP BY ALL HAVING count(DISTINCT id) >= 30),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS n FROM w GROUP BY ALL),
f AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, k.n AS n_lang,
             count(*) OVER (PARTITION BY g.lang, g.source) AS v,
             sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) AS total,
             sum(k.n) OVER (PARTITION BY g.lang, g.source) AS total_lang
      FROM g JOIN k USING (lang) LEFT JOIN c USING (lang, source, term)),
p AS (SELECT lang, source, term, n, 1 + 1000000000 * (n + 5) // (total + 5 * v) AS p,
             1 + 1000000000 * (n_lang + 5) // (total_lang + 5 * v) AS q FROM f),
r AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
      FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
      LEFT JOIN p x ON x.lang = a.lang AND x.source = a.source
      LEFT JOIN p y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term GROUP BY ALL
      UNION ALL SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INT) AS rank
FROM r QUALIFY part = 'pair' OR rank <= 50"""
