"""The whole text pipeline on a small corpus with one fault of every kind."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tabulon.llm import packing


def sentence(draw, n):
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 8))) for _ in range(n))


def test_every_fault_is_mended_and_clean_rows_stay(spark, tmp_path):
    draw = random.Random(4)
    shared, clean = sentence(draw, 60), [sentence(draw, 120) for _ in range(6)]
    rows = [(1, clean[0]), (2, clean[0]), (3, clean[1]), (4, "too short"), (5, None), (6, ""),
            (7, clean[2] + " " + shared), (8, shared + " " + clean[3]), (None, clean[4]),
            (9, clean[5] + " password=hunter2hunter2")]  # the credential is made up for the test
    spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("lang", F.lit("en")).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang"]
    texts = {r.doc_id: r.text.strip() for r in docs.collect()}
    assert {k: texts[k] for k in (1, 3, 7, 8, None)} == {1: clean[0], 3: clean[1], 7: clean[2] + " " + shared, 8: clean[3], None: clean[4]}
    assert sorted(k or 0 for k in texts) == [0, 1, 3, 7, 8, 9]
    assert texts[9].startswith(clean[5]) and "hunter2hunter2" not in texts[9]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({r.doc_id or 0 for r in packed}) == [0, 1, 3, 7, 8, 9]
    assert sum(r.length for r in packed) <= packing.CAPACITY * len({r.sequence_id for r in packed})


def test_packing_of_small_cases_is_optimal():
    draw = random.Random(2)

    def fewest(pieces, capacity):
        """Try every place for each piece, largest first."""
        best = [len(pieces)]

        def place(at, rooms):
            if len(rooms) >= best[0]:
                return
            if at == len(pieces):
                best[0] = len(rooms)
                return
            for i, room in enumerate(rooms):
                if room >= pieces[at] and room not in rooms[:i]:
                    place(at + 1, [*rooms[:i], room - pieces[at], *rooms[i + 1:]])
            place(at + 1, [*rooms, capacity - pieces[at]])
        place(0, [])
        return best[0]

    for _ in range(60):
        capacity = draw.randint(8, 20)
        pieces = sorted((draw.randint(1, capacity) for _ in range(draw.randint(1, 10))), reverse=True)
        bins = packing.improve(packing.best_fit(packing.Counter(pieces), capacity), capacity, 20_000)
        assert sorted((s for pattern, times in bins for s, n in pattern.items() for _ in range(n * times)), reverse=True) == pieces
        assert sum(times for _, times in bins) == fewest(pieces, capacity)
