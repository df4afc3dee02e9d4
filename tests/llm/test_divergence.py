import random
import re
from collections import Counter

import numpy as np
import pytest

from tabulon.llm import divergence
from tabulon.llm.divergence import SOURCE_DIVERGENCE_SQL, count_terms, run_source_divergence, source_divergence

from ..oracle import assert_same

DOCS = "doc_id bigint, text string, lang string, source string, n bigint, term string"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t).encode() for t in TERM.findall(text)]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_equals_its_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(run_source_divergence(spark, root), root, SOURCE_DIVERGENCE_SQL)


def test_packed_counts_equal_a_direct_count():
    rng = random.Random(3)
    letters = ["a", "B", "z", "É", "語", "-", " ", "\n", "7", "\U0001F600"]
    texts = ["".join(rng.choices(letters, [9, 9, 9, 2, 2, 1, 2, 1, 1, 1], k=rng.randrange(60))) for _ in range(400)]
    texts += ["", "a", "x" * 5000, "x" * 5000 + " x", "é" * 8, "abcdefghijklmnop", "abcdefghijklmnopq"]
    group = np.array([i % 3 for i in range(len(texts))], np.uint16)
    raw = [t.encode() for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
    got = {}
    for columns in count_terms(np.frombuffer(b"".join(raw), np.uint8), bounds, group):
        for g, term, n, docs in zip(*(c.to_pylist() for c in columns)):
            assert (g, term) not in got
            got[g, term] = (n, docs)
    n, docs = Counter(), Counter()
    for i, t in enumerate(texts):
        n.update((i % 3, w) for w in terms_of(t))
        docs.update({(i % 3, w) for w in terms_of(t)})
    assert got == {k: (n[k], docs[k]) for k in n}


def test_tiles_and_blocks_do_not_change_the_result(spark, sf0001, monkeypatch):
    whole = sorted(run_source_divergence(spark, sf0001).collect())
    monkeypatch.setattr(divergence, "TILE", 3)
    monkeypatch.setattr(divergence, "CELLS", 500)
    assert sorted(run_source_divergence(spark, sf0001).collect()) == whole


def test_odd_rows(spark):
    rows = [(1, "apple apple pear", "en", "a", 1, "x"), (1, "apple apple pear", "en", "a", 1, "x"), (2, "Pear fig", "en", None, 1, "x"),
            (3, None, "en", "c", 1, "x"), (None, "", None, "a", None, None), (5, "fig", None, "b", 1, "x")]
    got = source_divergence(spark.createDataFrame(rows, DOCS), min_docs=2, added=1).collect()
    pairs = {(r.lang, r.source, r.item): r.value for r in got if r.part == "pair"}
    # kept in en: apple (2 documents) and pear (3); fig is in one document of each language
    share = {"a": (1 + 5 * 10**9 // 8, 1 + 3 * 10**9 // 8), "": (1 + 10**9 // 3, 1 + 2 * 10**9 // 3), "c": (1 + 10**9 // 2,) * 2}
    assert pairs == {**{("en", x, y): sum(abs(p - q) for p, q in zip(share[x], share[y])) for x in share for y in share if x != y},
                     ("", "a", "b"): 0, ("", "b", "a"): 0}
    q = (1 + 5 * 10**9 // 9, 1 + 4 * 10**9 // 9)
    assert {(r.source, r.item): r.value for r in got if r.part == "term"} == {
        ("a", "apple"): share["a"][0] - q[0], ("", "pear"): share[""][1] - q[1]}
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0
