import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabulon.llm import alignment
from tabulon.llm.alignment import byte_tokenizer, groups_of, run_token_alignment, token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
DOCS = "doc_id bigint, text string, batch int, a string, place int"
TEXTS = [None, "", " ", "a", "Hello  world\n\n", "naïve café 語語語 \U0001F600\U0001F600 x", "has ▁ mark", "<|endoftext|> <s> <0x41>",
         "=" * 3000, "ab" * 500 + " " * 77 + "\t\t\n", "\x00\x01", "Hello  world\n\n", "don't I'LL 1234567 ½²", "é" * 999]


def expected(texts):
    """Each text compared token by token."""
    bpe, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    bpe.encode_special_tokens = True
    a_bytes = byte_tokenizer(FILES[0])[1]
    found = []
    for text in texts:
        groups = []
        if text:
            a = bpe.encode(" " + text, add_special_tokens=False).ids
            b = pieces.encode(text)
            b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
            if b"".join(b_bytes) == b"".join(a_bytes[i] for i in a) == (" " + text).encode():
                ends = [np.cumsum([len(x) for x in side]).tolist() for side in ([a_bytes[i] for i in a], b_bytes)]
                cuts = sorted({*ends[0]} & {*ends[1]})
                groups = [([i for i, e in zip(a, ends[0]) if lo < e <= hi], [i for i, e in zip(b, ends[1]) if lo < e <= hi])
                          for lo, hi in zip([0, *cuts], cuts)]
        found.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in found]
    count = Counter(pair for doc in links for pair in doc)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    rows = []
    for groups, doc in zip(found, links):
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(doc.values()),
                     hashlib.sha256(spelled.encode()).hexdigest() if groups else "",
                     sum(n for p, n in doc.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in doc.items())))
    return rows


def found(df):
    return [tuple(r)[1:] for r in sorted(df.collect())]


def test_odd_texts_equal_a_direct_comparison(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(TEXTS)], DOCS)
    assert found(token_alignment(docs.coalesce(1), *FILES)[0]) == expected(TEXTS)
    assert token_alignment(docs.limit(0), *FILES)[0].count() == 0
    assert token_alignment(docs.withColumn("doc_id", F.lit(None).cast("bigint")), *FILES)[0].filter("doc_id IS NULL").count() == len(TEXTS)


def test_documents_equal_a_direct_comparison(spark, sf0001):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()]
    texts = [t if len(t or "") < 20_000 else None for t in texts]  # the direct comparison is quadratic
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    assert found(token_alignment(docs, *FILES)[0]) == expected(texts)
    assert run_token_alignment(spark, sf0001).count() == len(texts)


def test_batches_of_any_size_give_the_same_rows():
    texts = [t or "" for t in TEXTS]
    rows, keys, times = alignment.align(texts, *FILES)
    single = [alignment.align([t], *FILES) for t in texts]
    assert rows == [r[0][0] for r in single]
    assert keys.tolist() == [int(k) + (i << 2 * alignment.ID_BITS) for i, s in enumerate(single) for k in s[1]]
    assert times.tolist() == [n for s in single for n in s[2]]


def test_groups_end_where_both_end():
    rng = np.random.default_rng(2)
    for _ in range(200):
        size = int(rng.integers(1, 80))
        ends = [np.flatnonzero(np.append(rng.random(size - 1) < rng.random(), True)) + 1 for _ in range(2)]
        cuts = np.intersect1d(*ends)
        for side, group in zip(ends, groups_of(*ends)):
            assert (group == np.searchsorted(cuts, side)).all()


@pytest.mark.parametrize("template", ["x{0}{0}1{0} {0}", "{0} {0}\n"])
def test_words_are_cut_alike_for_every_character(template):
    bpe = Tokenizer.from_file(FILES[0])
    bpe.encode_special_tokens = True
    characters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = [template.format(c) for c in characters]
    fast = byte_tokenizer(FILES[0])[0].encode_ordinary_batch(texts, num_threads=4)
    slow = [e.ids for e in bpe.encode_batch_fast(texts, add_special_tokens=False)]
    assert [c for c, x, y in zip(characters, fast, slow) if x != y] == []
