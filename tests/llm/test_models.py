"""Language model, tokenisation, packing, vector search and tool calls."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulon.llm import language_model, packing, pieces, tool_calls, vectors

ODD_TEXTS = [None, "", " ", "A b\tC\n", "naïve İ Ω x ý 漢字🙂", "<|endoftext|> Hi", "don't 12,5 ###", "▁a  b", "word " * 9000]


def test_katz_scores_equal_the_recursion_and_sum_to_one(spark):
    texts = ["a b c a b d", "a b c", "b c a b", "d d a"] * 3 + ["c d b"]  # c d and d b occur once
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(100 + i, t, False) for i, t in enumerate(["", "a", "A b", "c zz d"])] + [(200, None, None)]
    got = {r.doc_id: r for r in language_model.score_texts(
        spark.createDataFrame(rows, "doc_id bigint, text string, train boolean"), F.col("train")).collect()}
    words, pairs, contexts = Counter(), Counter(), Counter()
    for text in texts:
        tokens = [*text.split(), "END"]
        words.update(tokens)
        pairs.update(zip(["START", *tokens], tokens))
        contexts.update(["START", *tokens[:-1]])
    total = sum(words.values())
    d1, d2 = language_model.discounts(Counter(words.values())), language_model.discounts(Counter(pairs.values()))
    factor = lambda n, d: d[n] if n < len(d) else 1.0
    single = {w: factor(n, d1) * n / (total + 1) for w, n in words.items()}

    def chance(context, word):
        stored = {w: factor(n, d2) * n / (contexts[context] + 1) for (c, w), n in pairs.items() if c == context}
        if word in stored:
            return stored[word]
        weight = (1 - sum(stored.values())) / (1 - sum(single[w] for w in stored))
        return weight * single.get(word, 1 - sum(single.values()))

    for context in contexts:
        assert math.isclose(sum(chance(context, w) for w in [*words, "unseen"]), 1)
    for doc, text, _ in rows:
        tokens = [*(text or "").lower().split(), "END"]
        assert math.isclose(got[doc].score, sum(math.log10(chance(c, w)) for c, w in zip(["START", *tokens], tokens)), rel_tol=1e-5)
        assert math.isclose(got[doc].base_score, sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in tokens))
        assert (got[doc].n_tokens, got[doc].n_known, got[doc].train_tokens) == (len(tokens), sum(w in words for w in tokens), total)


def test_ranges_hold_every_key_once_and_whole_contexts():
    keys = np.unique(np.random.default_rng(5).integers(0, 2**63, 500).astype(np.uint64) >> np.uint64(32) << np.uint64(32))
    keys = np.sort(np.concatenate([keys + np.uint64(i) for i in range(4)]))
    dealt = language_model.by_range(keys, 7)
    assert sorted(np.concatenate([part for _, part in dealt])) == list(range(len(keys))) and len(dealt) == 7
    contexts = [set((keys[part] >> np.uint64(32)).tolist()) for _, part in dealt]
    assert sum(map(len, contexts)) == len(set.union(*contexts)) and all((np.diff(part) > 0).all() for _, part in dealt)
    assert language_model.by_range(keys[:0], 7) == []


def test_a_model_without_training_texts_still_scores(spark):
    row = language_model.score_texts(spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), F.lit(False)).first()
    assert row.n_known == row.train_tokens == row.score == 0 and row.held_out


def test_language_model_of_an_empty_table_and_with_columns_of_its_own_names(spark):
    docs = spark.createDataFrame([(1, "a b a b", 5, "x"), (1, "a b a b", 5, "x")], "doc_id bigint, text string, chunk int, kind string")
    first, second = language_model.score_texts(docs, F.lit(True)).collect()
    assert first == second and first.n_known == 5 and first.train_tokens == 10
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_token_pieces_equal_the_tokenizer_and_fill_sequences(spark):
    texts = ODD_TEXTS + ["a b"] * 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    packed = packing.pack(packing.tokenize(docs, packing.default_tokenizer(), 64), 64).collect()
    tokenizer, by_doc, rows = Tokenizer.from_file(packing.default_tokenizer()), defaultdict(dict), defaultdict(list)
    for r in packed:
        by_doc[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.length) == (64 * r.piece, len(by_doc[r.doc_id][r.piece]))
        rows[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum((by_doc[i][p] for p in sorted(by_doc[i])), []) == want
    for places in rows.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert ends[-1] <= 64 and [0, *ends[:-1]] == [at for at, _ in sorted(places)]
    assert len(rows) <= sum(r.length for r in packed) / 64 + 2
    assert packing.pack(packing.tokenize(docs.limit(0), packing.default_tokenizer())).count() == 0


def test_latin_words_are_encoded_together_as_by_the_tokenizer(monkeypatch):
    path, draw = packing.default_tokenizer(), random.Random(7)
    tokenizer = Tokenizer.from_file(path)
    letters = "abcdefghijklmnopqrstuvwxyzEST'',.!&<|>0129éÈßçÿŸſł"
    latin = ["".join(draw.choices(letters, k=draw.randint(1, 14))).replace("<|", "<") for _ in range(5_000)]
    latin += ["don't", "'LL'd''s", "a" * 300, "!" * 300, *tokenizer.get_vocab()]
    latin = [w.removesuffix("</w>") for w in latin if "<|" not in w and packing.LATIN_WORDS.fullmatch(w.removesuffix("</w>"))]
    other = ["İstanbul", "Σας", "e\u0301t", "日本語", "a\u00a0b", "x\x01y", "<|endoftext|>", "ŉ", "K"]

    def ids(text):
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    texts = [" ".join(latin), " \t\n", None, *other, " ".join(other)]
    assert packing.encode_texts(texts, path) == [ids(t or "") for t in texts]
    monkeypatch.setattr(packing, "word_tokenizer", None)  # not needed for these
    packing.known_words(path).clear()
    assert packing.encode_texts(latin, path) == [ids(w) for w in latin]


def test_bin_completion_places_every_piece():
    for seed in range(40):
        draw = random.Random(seed)
        counts = Counter(draw.randint(1, 60) for _ in range(draw.choice([1, 5, 40, 300])))
        bins = packing.complete_bins(counts, 64)
        assert all(packing.room_left(pattern, 64) >= 0 for pattern, _ in bins)
        assert counts == sum((Counter({s: n * times for s, n in p.items()}) for p, times in bins), Counter())
        assert sum(n for _, n in bins) <= sum(n for _, n in packing.best_fit(counts, 64))
    # best fit needs three sequences for 5 + 5, 4 + 3 + 3 when it starts with 5 + 4
    assert sum(n for _, n in packing.complete_bins({5: 2, 4: 1, 3: 2}, 10)) == 2
    # waste spread over thousands of sequences: best fit needs 11,000
    assert sum(n for _, n in packing.complete_bins({1028: 6000, 520: 6000, 516: 6000, 504: 12000})) == 9000


def test_pieces_round_trip_with_source_bytes(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id bigint, text string")
    model = pieces.default_model()
    processor = pieces.piece_model(model)[0]
    for r in pieces.encode(docs, model).withColumn("back", pieces.decode("ids", model)).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        assert r.ids == processor.encode(text) + [processor.eos_id()] and r.back == processor.decode(r.ids)
        source = text.encode()
        parts = [source[a:b] for a, b in zip(r.bounds, r.bounds[1:])]
        assert b"".join(parts) == source and len(parts) == len(r.ids)
        for i, part in list(zip(r.ids, parts))[1:-1]:
            assert processor.is_byte(i) or part.decode().replace(" ", pieces.SPACE) == processor.id_to_piece(i)


def test_vector_search_is_exact_with_ties_and_odd_rows(spark):
    draw = np.random.default_rng(3)
    table = [(i, [float(x) for x in draw.normal(0, 0.3, 6)]) for i in range(300)]
    table += [(300 + i, table[10][1]) for i in range(40)]
    odd = [(900, None), (950, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (1000, [float("nan")] * 6), (1050, [float("inf")] * 6), (None, table[0][1]), (1100, [])]
    frame = spark.createDataFrame(table + odd + [table[0]], "vec_id bigint, embedding array<float>")
    got = [tuple(r) for r in vectors.top_matches(vectors.whole_numbers(frame), F.col("vec_id") % 10 == 0).collect()]
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in table}
    want = []
    for q in [i for i in whole if i % 10 == 0]:
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(got) == sorted(want)
    assert vectors.top_matches(vectors.whole_numbers(frame.limit(0)), F.lit(True)).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Chat turns and tool calls are made up for the test.
    calls = spark.createDataFrame([
        (1, "a", 1, "add", '{"y": 2, "x": 1}', None), (1, "b", 1, "add", '{"x": 1, "y": 2}', ["a"]), (1, "c", 1, "add", '{"x": "1"}', ["b", "gone"]),
        (1, "d", 2, "add", "no json", []), (1, "e", 2, "fly", "{}", None), (2, "a", 1, "add", '{"x":1,"y":2,"z":3}', None),
        (3, "p", 1, "add", '{"x":1,"y":2}', ["q"]), (3, "q", 1, "add", '{"x":1,"y":2}', ["p"]), (1, None, 1, "add", "{}", None), (1, "a", 1, "add", '{"y": 2, "x": 1}', None)],
        "conv_id bigint, call_id string, turn bigint, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", "3"), (1, "a", "3"), (1, "b", '"3"\n'), (1, "c", None), (9, "z", "lost"), (3, "p", "3")], "conv_id bigint, call_id string, content string")
    schemas = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "number", True)], "name string, parameter string, type string, required boolean")
    linked = tool_calls.link_calls(calls, results, schemas)
    got = {(r.conv_id, r.call_id): r for r in linked.collect()}
    assert len(got) == linked.count() == 8
    assert [got[1, c].step for c in "abc"] == [0, 1, 2] and got[3, "p"].step is None
    assert got[1, "a"].arguments == got[1, "b"].arguments == '{"x":1,"y":2}' and got[1, "a"].errors == []
    assert got[1, "c"].errors == ["missing:y", "type:x"] and got[1, "d"].errors == ["not an object", "no result"]
    assert got[1, "e"].errors == ["unknown tool", "no result"] and got[2, "a"].errors == ["unknown:z", "no result"]
    messages = spark.createDataFrame([(1, 0, "user", 'say "hi"'), (1, 3, None, None)], "conv_id bigint, turn bigint, role string, text string")
    lines = [r.message for r in tool_calls.chat_lines(messages, linked).filter("conv_id = 1 AND valid").orderBy("turn", "step", "call_id", "part").collect()]
    assert lines == ['{"content":"say \\"hi\\"","role":"user"}',
                     '{"role":"assistant","tool_calls":[{"arguments":{"x":1,"y":2},"id":"a","name":"add"}]}', '{"content":"3","role":"tool","tool_call_id":"a"}',
                     '{"role":"assistant","tool_calls":[{"arguments":{"x":1,"y":2},"id":"b","name":"add"}]}', '{"content":"\\"3\\"\\n","role":"tool","tool_call_id":"b"}',
                     '{"content":"","role":"user"}']
