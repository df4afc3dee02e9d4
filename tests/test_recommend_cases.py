import json
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tabulon.plans.recommend.features import RecommenderModel
from tabulon.plans.recommend.newcomers import rank_for_profiles
from tabulon.plans.recommend.similarity import (demographic_similarity, genre_similarity,
                                                item_similarity)

SPLIT = ("movie_id bigint, title string, genres string, user_id bigint, rating int, gender string, "
         "age string, occupation string, zipcode string, state string, side string")
DEMO = {1: ("Male", "18-24", "Artist", "501"), 2: ("Male", "18-24", "Writer", "777"),
        3: ("Female", "56+", "Lawyer", "999")}
GENRES = {"A": "x|y", "B": "x", "C": "y", "D": "z"}


def _row(title, user, rating, side):
    return (ord(title), title, GENRES[title], user, rating, *DEMO[user], "S", side)


@pytest.fixture(scope="module")
def worked_case(spark):
    rows = [_row("A", 1, 5, "train"), _row("B", 1, 3, "train"), _row("A", 2, 4, "train"),
            _row("C", 2, 2, "train"), _row("B", 3, 1, "train"), _row("C", 3, 4, "train"),
            _row("C", 1, 4, "test"), _row("D", 1, 2, "test")]
    return RecommenderModel.from_split(spark.createDataFrame(rows, SPLIT), hot_rows=1)


def test_similarities_of_worked_case(worked_case):
    g = {(r.title_a, r.title_b): r.sim for r in genre_similarity(worked_case).collect()}
    assert g == pytest.approx({("A", "B"): 0.707107, ("A", "C"): 0.707107}, abs=1e-6)
    s = {(r.title_a, r.title_b): r.sim for r in item_similarity(worked_case).collect()}
    assert s == pytest.approx({("A", "B"): 0.740797, ("A", "C"): 0.279372, ("B", "C"): 0.282843},
                              abs=1e-6)
    d = {(r.user_a, r.user_b): r.sim for r in demographic_similarity(worked_case.users,
                                                                     worked_case.users).collect()}
    assert d[(1, 2)] == 0.5 and (1, 3) not in d and d[(3, 3)] == 1.0


def _random_split(spark, seed=7, users=12, titles=9, rows=70):
    rng = random.Random(seed)
    genre_pool = ["x", "y", "z", "w"]
    names = [f"T{i:02d}" for i in range(titles)]
    genres = {t: "|".join(rng.sample(genre_pool, rng.randint(1, 3))) for t in names}
    demo = {u: (rng.choice(["Male", "Female"]), rng.choice(["18-24", "56+"]),
                rng.choice(["Artist", "Writer", "Lawyer"]), rng.choice(["501", "777"]))
            for u in range(1, users + 1)}
    out = []
    for _ in range(rows):
        u, t = rng.randint(1, users), rng.choice(names)
        side = "test" if rng.random() < 0.25 else "train"
        out.append((names.index(t), t, genres[t], u, rng.randint(0, 6), *demo[u], "S", side))
    # a user seen only in test, and a title seen only in test
    out.append((99, "Zeta", "q", users + 1, 3, "Male", "18-24", "Artist", "501", "S", "test"))
    demo_last = ("Female", "56+", "Lawyer", "777")
    out.append((98, "Alpha", "x", users + 2, 4, *demo_last, "S", "test"))
    return spark.createDataFrame(out, SPLIT)


def _config(name, weights):
    w = weights or ()
    return {"content": (name, None, None, None), "item": (name, None, None, None),
            "content_item": (name, *w, None), "content_demographic": (name, w[0] if w else None, None, w[-1] if w else None),
            "item_demographic": (name, None, *w), "three_way": (name, *w)}[name]


def test_profiles_read_deeper_lists_until_the_best_are_certain(spark):
    model = RecommenderModel.from_split(_random_split(spark, seed=5, users=30, titles=25, rows=300), hot_rows=50)
    asked = [(1, "Male", "18-24", "Lawyer", "501"), (2, "Male", "18-24", "Lawyer", "501"), (3, "Female", None, "Artist", "1"),
             (4, "X", "Y", "Z", None), (5, None, None, None, None)]
    users = spark.createDataFrame(asked, "user_id bigint, gender string, age string, occupation string, zipcode string")
    got = rank_for_profiles(model, users, 4, depth=1)
    assert rank_for_profiles(model, users, 4, depth=1000).exceptAll(got).count() == 0 and got.count() == 4 * 4
    people = {r.user_id: tuple(r)[1:] for r in model.users.select("user_id", "gender", "age", "occupation", "zipcode").collect()}
    rated = {(r.user_id, r.title): r.r for r in model.train.collect()}
    titles = sorted({t for _, t in rated})
    for _, *profile in asked:
        weight = {v: sum(a == b for a, b in zip(profile, who)) for v, who in people.items()}
        total = sum(weight.values())
        score = {t: round(sum(w * rated.get((v, t), 0) for v, w in weight.items()) / total, 9) if total else 0.0 for t in titles}
        want = sorted(titles, key=lambda t: (-score[t], t))[:4]
        key = json.dumps({k: v for k, v in zip(("gender", "age", "occupation", "zipcode"), profile) if v is not None}, separators=(",", ":"))
        mine = got.filter(F.col("profile") == key).orderBy("rank").collect()
        assert [(r.rank, r.title) for r in mine] == list(enumerate(want, 1)) and [r.score for r in mine] == [score[t] for t in want]
