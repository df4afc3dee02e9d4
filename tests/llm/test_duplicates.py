"""Near-duplicate documents and passages against brute force."""

import random

import numpy as np
import xxhash

from tabulon.llm import simhash
from tabulon.llm.components import components


def text_of(draw, n):
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]


def test_fingerprint_is_a_majority_of_shingle_bits():
    words = "The quick BROWN fox É jumps over".split()
    lower = [w.lower() if w.isascii() else w for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(lower[i:i + 4]).encode(), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert simhash.fingerprint(" \n".join(words), 4) % 2**64 == want
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \t", 4) == 0
    assert simhash.fingerprint("one two", 4) % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)


def test_links_equal_all_pairs_within_the_distance(spark):
    draw = random.Random(2)
    prints = {draw.getrandbits(64) for _ in range(300)}
    for p in list(prints)[:100]:
        prints.update(p ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))) for _ in range(5))
    rows = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    for bits in (1, 3, 4, 6):
        links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint bigint"), bits)
        got = {r.node % 2**64: r.root % 2**64 for r in components(links).collect()}
        above = {p: p for p in prints}

        def root(x):
            while above[x] != x:
                x = above[x]
            return x
        names = np.array(sorted(prints), np.uint64)
        for i, p in enumerate(names):
            for q in names[i + 1:][np.bitwise_count(names[i + 1:] ^ p) <= bits]:
                above[root(int(p))] = root(int(q))
        groups, found = {}, {}
        for p in prints:
            groups.setdefault(root(p), set()).add(p)
            found.setdefault(got.get(p, p), set()).add(p)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, found.values()))


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    assert {r.node: r.root for r in components(links).collect()} == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_one_document_of_each_group_stays(spark):
    draw = random.Random(4)
    same, other = " ".join(text_of(draw, 80)), " ".join(text_of(draw, 80))
    rows = [(3, same), (1, same), (2, other), (2, other), (7, None), (5, ""), (None, "x y"), (9, same.upper())]
    docs = spark.createDataFrame([(i, t, "c") for i, t in rows], "doc_id bigint, text string, component_id string")
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups == {1: 1, 3: 1, 9: 1, 2: 2, 5: 5, 7: 5, None: None}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "x y"), (1, same), (2, other), (5, "")]
    twice = spark.createDataFrame([(1, same), (1, other), (1, other), (None, same), (None, other + " b c d e")], "doc_id bigint, text string")
    assert sorted(r.text for r in simhash.keep_one_of_each(twice).collect() if r.doc_id == 1) == sorted([same, other])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
