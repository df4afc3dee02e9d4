"""Recommender jobs over a table folder, and SQL of their expected results, for tests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...operators.changes import rank_keys
from ...session import new_run_dir
from ...sources.storage import create_table_as, write_tables
from ...sources.tables import scan_table
from ..ratings import (DECODE_USER_CODES_SQL, ENRICHED_SQL, decode_user_codes, enrich_ratings, enriched, placed_users,
                       read_rating_sources)
from .evaluate import best_configuration, holdout_evaluation
from .features import RecommenderModel, rating_lists, split_ratings, training_ratings, user_demographics
from .hits import recommendation_hits
from .neighbours import similar_titles
from .newcomers import new_user_recommendations
from .offsets import fit_offsets
from .predict import (content_demographic_prediction, content_item_prediction, content_prediction,
                      demographic_prediction, item_demographic_prediction, item_prediction,
                      NEEDS, predictions, three_way_prediction)
from .rank import METHODS, top_n_recommendations
from .similarity import blend_similarity, genre_similarity, item_similarity
from .users import demographic_similarity_summary, similar_users


def fit(spark, root, training: bool = True, titles: DataFrame | None = None) -> RecommenderModel:
    """Split the enriched rows and store the model inputs once for the job.

    With ``titles`` (title, number), the model holds numbers in place of titles."""
    ratings, movies, users, location = read_rating_sources(spark, root)
    if titles is not None:
        movies = movies.join(titles, "title").select("movie_id", F.col("number").alias("title"), "genres")
    model = RecommenderModel.fit(enrich_ratings(ratings, movies, users, location))
    return replace(model, users=placed_users(users, location)).stored(new_run_dir(spark, "recommender"), training)


def fit_numbered(spark, root, training: bool = True) -> tuple[RecommenderModel, DataFrame]:
    """The model with numbers in place of titles, and the titles (title, number).

    Numbers follow the code-point order of the titles, so they rank and pair alike, but ratings and
    pairs of titles are moved without long texts."""
    movies = scan_table(spark, root, "movies").select("title").filter("title IS NOT NULL").distinct()
    titles = create_table_as(rank_keys(movies, "title", "number"), new_run_dir(spark, "titles"))
    return fit(spark, root, training, titles), titles


def named(df: DataFrame, titles: DataFrame, *columns: str) -> DataFrame:
    """``df`` with titles in place of their numbers in the given columns."""
    out = df
    for c in columns:
        out = out.join(titles.select(F.col("number").alias(c), F.col("title").alias("_name")), c).drop(c).withColumnRenamed("_name", c)
    return out.select(*df.columns)


def with_titles(job, *columns: str, training: bool = True):
    """Run ``job`` on the numbered model and name the titles in ``columns`` of its result."""
    def run(spark, root):
        m, titles = fit_numbered(spark, root, training)
        return named(job(m), titles, *columns)
    return run


PAIR = ("title_a", "title_b")
run_genre_similarity = with_titles(genre_similarity, *PAIR, training=False)
run_item_similarity = with_titles(item_similarity, *PAIR)
run_blend_similarity = with_titles(lambda m: blend_similarity(m, 0.4, 0.6), *PAIR)
run_similar_titles = with_titles(similar_titles, "title", "similar_title")


def run_split_ratings(spark, root):
    return split_ratings(enriched(spark, root)).select("user_id", "movie_id", "title", "rating", "side")


def run_rating_matrix(spark, root):
    """All rows of a user are brought together once, for the means and for the lists."""
    split = split_ratings(enriched(spark, root)).filter("side = 'train'").select("user_id", "title", "rating", "side")
    return rating_lists(training_ratings(split.repartition("user_id")))


def rating_users(spark, root):
    """Distinct rating users with their attributes, stored once for the job."""
    return create_table_as(user_demographics(enriched(spark, root)), new_run_dir(spark, "rating_users"))


def run_similar_users(spark, root): return similar_users(rating_users(spark, root))


def run_demographic_similarity_summary(spark, root):
    return demographic_similarity_summary(rating_users(spark, root))


def _predict(name, prediction):
    return with_titles(lambda m: predictions(m, m.test_pairs(), prediction(), NEEDS[name]), "title")


run_predict_content = _predict("content", content_prediction)
run_predict_item = _predict("item", item_prediction)
run_predict_demographic = _predict("demographic", demographic_prediction)
run_predict_content_item = _predict("content_item", lambda: content_item_prediction(0.4, 0.6))
run_predict_content_demographic = _predict("content_demographic",
                                           lambda: content_demographic_prediction(0.95, 0.05))
run_predict_item_demographic = _predict("item_demographic", lambda: item_demographic_prediction(0.95, 0.05))
run_predict_three_way = _predict("three_way", lambda: three_way_prediction(0.4, 0.55, 0.05))


def run_holdout_evaluation(spark, root):
    """Score the eighteen configurations, write the metrics table, return it."""
    metrics = holdout_evaluation(fit_numbered(spark, root)[0])
    path = write_tables(spark, "holdout_evaluation", {"metrics": metrics})["metrics"]
    return spark.read.parquet(path)


def run_top_n_recommendations(spark, root):
    """Write the top-10 table for every rating user and method, return it."""
    m, titles = fit_numbered(spark, root)
    recs = named(top_n_recommendations(m, 10), titles, "title")
    path = write_tables(spark, "top_n_recommendations", {"recommendations": recs})["recommendations"]
    return spark.read.parquet(path)


def run_evaluate_recommendations(spark, root):
    """Rank the titles for every user, then compare the stored lists with the holdout."""
    m, _ = fit_numbered(spark, root)
    lists = create_table_as(top_n_recommendations(m, 10), new_run_dir(spark, "evaluated_recommendations"))
    return recommendation_hits(m, lists, [name for name, *_ in METHODS])


def run_train_rating_model(spark, root):
    """Fit and store the offsets model, then predict every holdout pair with the stored model."""
    m, titles = fit_numbered(spark, root, training=False)
    model = fit_offsets(m.split.filter(F.col("side") == "train"), new_run_dir(spark, "rating_model"))
    return named(model.predict(m.test_pairs()), titles, "title")


def run_new_user_recommendations(spark, root):
    """Write the top-10 table of the registered users whom no rating describes, return it."""
    m, titles = fit_numbered(spark, root)
    recs = named(new_user_recommendations(m, decode_user_codes(scan_table(spark, root, "users"))), titles, "title")
    path = write_tables(spark, "new_user_recommendations", {"recommendations": recs})["recommendations"]
    return spark.read.parquet(path)


def run_recommend_with_best_predictor(spark, root):
    """Evaluate all configurations, then publish the top-10 table of the best one only.

    The metrics are written first, and the winner read from them decides what is computed next.
    """
    m, titles = fit_numbered(spark, root)
    metrics = write_tables(spark, "best_predictor", {"metrics": holdout_evaluation(m)})["metrics"]
    name, *weights = best_configuration(spark.read.parquet(metrics))
    train_only = next(only for method, _, only in METHODS if method == name)
    recs = top_n_recommendations(m, 10, [(name, tuple(w for w in weights if w is not None) or None, train_only)])
    used = [F.lit(w).cast("double").alias(c) for c, w in zip(("w_content", "w_item", "w_demographic"), weights)]
    recs = recs.select(F.col("method").alias("predictor"), *used, "user_id", "rank", "title", "score")
    recs = named(recs, titles, "title")
    path = write_tables(spark, "best_predictor", {"recommendations": recs})["recommendations"]
    return spark.read.parquet(path)


# ---- SQL of the expected results (DuckDB dialect): the formulas written out directly --------------

_BASE = f"""
e AS ({ENRICHED_SQL}),
sp AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('42:' || user_id || ':' || movie_id), 1, 8) AS BIGINT)
                          % 100 < 20 THEN 'test' ELSE 'train' END AS side FROM e),
tr AS (SELECT user_id, title, avg(rating) AS r FROM sp WHERE side = 'train' GROUP BY user_id, title),
tg AS (SELECT DISTINCT title, unnest(string_split(genres, '|')) AS genre FROM e),
gn AS (SELECT title, count(*) AS n FROM tg GROUP BY title),
gsim AS (SELECT a.title AS ta, b.title AS tb, count(*) / sqrt(any_value(ga.n) * any_value(gb.n)) AS sim
         FROM tg a JOIN tg b ON a.genre = b.genre JOIN gn ga ON ga.title = a.title
         JOIN gn gb ON gb.title = b.title GROUP BY a.title, b.title),
nrm AS (SELECT title, sqrt(sum(r * r)) AS nr FROM tr GROUP BY title),
isim AS (SELECT a.title AS ta, b.title AS tb,
                CASE WHEN any_value(na.nr) * any_value(nb.nr) > 0
                     THEN sum(a.r * b.r) / (any_value(na.nr) * any_value(nb.nr)) ELSE 0 END AS sim
         FROM tr a JOIN tr b ON a.user_id = b.user_id JOIN nrm na ON na.title = a.title
         JOIN nrm nb ON nb.title = b.title GROUP BY a.title, b.title),
pairs AS (SELECT DISTINCT user_id, title FROM sp WHERE side = 'test'),
tu AS (SELECT DISTINCT user_id FROM tr),
tt AS (SELECT DISTINCT title FROM tr),
ud AS (SELECT DISTINCT user_id, gender, age, occupation, zipcode FROM e),
oh AS (SELECT user_id, 'gender' AS k, gender AS v FROM ud UNION ALL SELECT user_id, 'age', age FROM ud
       UNION ALL SELECT user_id, 'occupation', occupation FROM ud
       UNION ALL SELECT user_id, 'zipcode', zipcode FROM ud),
hist AS (SELECT p.user_id, p.title AS ti, h.title AS tj, h.r,
                coalesce(g.sim, 0) AS g, coalesce(i.sim, 0) AS s
         FROM pairs p JOIN tr h ON h.user_id = p.user_id
         LEFT JOIN gsim g ON g.ta = p.title AND g.tb = h.title
         LEFT JOIN isim i ON i.ta = p.title AND i.tb = h.title),
cs AS (SELECT user_id, ti AS title, sum(g * r) AS num_g, sum(g) AS den_g, sum(s * r) AS num_s,
              sum(s) AS den_s FROM hist GROUP BY user_id, ti),
sv AS (SELECT o.k, o.v, x.title, sum(x.r) AS sr FROM tr x JOIN oh o ON o.user_id = x.user_id
       GROUP BY o.k, o.v, x.title),
nv AS (SELECT k, v, count(*) AS nu FROM oh GROUP BY k, v),
dn AS (SELECT p.user_id, p.title, sum(coalesce(sv.sr, 0)) AS num_d
       FROM pairs p JOIN oh o ON o.user_id = p.user_id
       LEFT JOIN sv ON sv.k = o.k AND sv.v = o.v AND sv.title = p.title GROUP BY p.user_id, p.title),
dd AS (SELECT o.user_id, sum(nv.nu) AS den_d FROM oh o JOIN nv ON nv.k = o.k AND nv.v = o.v
       GROUP BY o.user_id),
comp AS (SELECT p.user_id, p.title,
                CASE WHEN p.user_id IN (SELECT user_id FROM tu)
                     THEN CASE WHEN cs.den_g <> 0 THEN cs.num_g / cs.den_g ELSE 0 END END AS c,
                CASE WHEN p.user_id IN (SELECT user_id FROM tu) AND p.title IN (SELECT title FROM tt)
                     THEN CASE WHEN cs.den_s <> 0 THEN cs.num_s / cs.den_s ELSE 0 END END AS t,
                CASE WHEN p.title IN (SELECT title FROM tt)
                     THEN CASE WHEN dd.den_d <> 0 THEN dn.num_d / dd.den_d ELSE 0 END END AS d,
                CASE WHEN p.user_id IN (SELECT user_id FROM tu) AND p.title IN (SELECT title FROM tt)
                     THEN CASE WHEN 0.4 * cs.den_g + 0.6 * cs.den_s <> 0
                               THEN (0.4 * cs.num_g + 0.6 * cs.num_s) / (0.4 * cs.den_g + 0.6 * cs.den_s)
                               ELSE 0 END END AS ci
         FROM pairs p LEFT JOIN cs ON cs.user_id = p.user_id AND cs.title = p.title
         LEFT JOIN dn ON dn.user_id = p.user_id AND dn.title = p.title
         LEFT JOIN dd ON dd.user_id = p.user_id)"""


def _sql(body: str) -> str:
    return f"WITH {_BASE}\n{body}"


SPLIT_RATINGS_SQL = _sql("SELECT user_id, movie_id, title, rating, side FROM sp")
GENRE_SIMILARITY_SQL = _sql("SELECT ta AS title_a, tb AS title_b, sim FROM gsim WHERE ta < tb")
ITEM_SIMILARITY_SQL = _sql("SELECT ta AS title_a, tb AS title_b, sim FROM isim WHERE ta < tb")
BLEND_SIMILARITY_SQL = _sql("""
SELECT title_a, title_b, sum(w) AS sim FROM (
  SELECT ta AS title_a, tb AS title_b, 0.4 * sim AS w FROM gsim
  WHERE ta < tb AND ta IN (SELECT title FROM tt) AND tb IN (SELECT title FROM tt)
  UNION ALL SELECT ta, tb, 0.6 * sim FROM isim WHERE ta < tb)
GROUP BY title_a, title_b HAVING sum(w) > 0""")
PREDICT_CONTENT_SQL = _sql("SELECT user_id, title, c AS prediction FROM comp")
PREDICT_ITEM_SQL = _sql("SELECT user_id, title, t AS prediction FROM comp")
PREDICT_DEMOGRAPHIC_SQL = _sql("SELECT user_id, title, d AS prediction FROM comp")
PREDICT_CONTENT_ITEM_SQL = _sql("SELECT user_id, title, ci AS prediction FROM comp")
PREDICT_CONTENT_DEMOGRAPHIC_SQL = _sql(
    "SELECT user_id, title, coalesce(0.95 * c + 0.05 * d, c, d) AS prediction FROM comp")
PREDICT_ITEM_DEMOGRAPHIC_SQL = _sql(
    "SELECT user_id, title, coalesce(0.95 * t + 0.05 * d, t, d) AS prediction FROM comp")
PREDICT_THREE_WAY_SQL = _sql("""
SELECT user_id, title,
  CASE WHEN c IS NULL AND t IS NULL AND d IS NULL THEN NULL ELSE
  (coalesce(0.4 * c, 0) + coalesce(0.55 * t, 0) + coalesce(0.05 * d, 0))
  / (CASE WHEN c IS NULL THEN 0 ELSE 0.4 END + CASE WHEN t IS NULL THEN 0 ELSE 0.55 END
     + CASE WHEN d IS NULL THEN 0 ELSE 0.05 END) END AS prediction
FROM comp""")

NEW_USER_RECOMMENDATIONS_SQL = _sql(f"""
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, title) AS INT) AS rank, title, score
FROM (SELECT u.user_id, tt.title, round(coalesce(sum(sv.sr) / any_value(d.den), 0), 9) AS score
      FROM (SELECT DISTINCT * FROM ({DECODE_USER_CODES_SQL}) WHERE user_id NOT IN (SELECT user_id FROM ud)) u CROSS JOIN tt
      LEFT JOIN sv ON sv.title = tt.title AND (sv.k, sv.v) IN
           (('gender', u.gender), ('age', u.age), ('occupation', u.occupation), ('zipcode', u.zipcode))
      LEFT JOIN (SELECT p.user_id, sum(nv.nu) AS den FROM ({DECODE_USER_CODES_SQL}) p JOIN nv ON (nv.k, nv.v) IN
           (('gender', p.gender), ('age', p.age), ('occupation', p.occupation), ('zipcode', p.zipcode)) GROUP BY p.user_id) d
           ON d.user_id = u.user_id
      GROUP BY u.user_id, tt.title)
QUALIFY rank <= 10""")

_USER_PAIRS = f"""
WITH ud AS (SELECT DISTINCT user_id, gender, age, occupation, zipcode FROM ({ENRICHED_SQL})),
m AS (SELECT a.user_id, b.user_id AS other, a.gender AS gender_a, a.age AS age_a, a.occupation AS occupation_a,
             b.gender AS gender_b, b.age AS age_b, b.occupation AS occupation_b,
             CAST(a.gender = b.gender AS INT) + CAST(a.age = b.age AS INT)
             + CAST(a.occupation = b.occupation AS INT) + CAST(a.zipcode = b.zipcode AS INT) AS matching
      FROM ud a JOIN ud b ON a.user_id <> b.user_id)"""
SIMILAR_USERS_SQL = f"""{_USER_PAIRS}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY matching DESC, other) AS rank,
       other AS similar_user_id, matching / 4.0 AS similarity
FROM m WHERE matching > 0 QUALIFY rank <= 10"""
DEMOGRAPHIC_SIMILARITY_SUMMARY_SQL = f"""{_USER_PAIRS}
SELECT gender_a, age_a, occupation_a, gender_b, age_b, occupation_b, matching, count(*) AS n_pairs FROM m
WHERE (gender_a, age_a, occupation_a) < (gender_b, age_b, occupation_b)
   OR ((gender_a, age_a, occupation_a) = (gender_b, age_b, occupation_b) AND user_id < other)
GROUP BY ALL"""

RATING_MATRIX_SQL = f"""
WITH {_BASE.strip().rstrip(',')}
SELECT user_id, list(title ORDER BY title) AS titles, list(r ORDER BY title) AS ratings FROM tr GROUP BY user_id"""

SIMILAR_TITLES_SQL = _sql("""
SELECT measure, title, CAST(row_number() OVER (PARTITION BY measure, title ORDER BY similarity DESC, similar_title) AS INT) AS rank,
       similar_title, similarity
FROM (SELECT 'genre' AS measure, ta AS title, tb AS similar_title, round(sim, 9) AS similarity FROM gsim
      UNION ALL SELECT 'item', ta, tb, round(sim, 9) FROM isim)
WHERE title <> similar_title AND similarity > 0 QUALIFY rank <= 10""")

LIVE_RECOMMENDATIONS_SQL = _sql("""
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, title) AS INT) AS rank, title, score
FROM (SELECT h.user_id, tt.title, round(CASE WHEN sum(b) > 0 THEN sum(b * h.r) / sum(b) ELSE 0 END, 9) AS score
      FROM (SELECT h.*, tt.title AS ti, 0.4 * coalesce(g.sim, 0) + 0.6 * coalesce(i.sim, 0) AS b
            FROM (SELECT user_id, title AS tj, avg(rating) AS r FROM e WHERE title IN (SELECT title FROM tt) GROUP BY user_id, title) h
            CROSS JOIN tt LEFT JOIN gsim g ON g.ta = tt.title AND g.tb = h.tj LEFT JOIN isim i ON i.ta = tt.title AND i.tb = h.tj) h
      JOIN tt ON tt.title = h.ti GROUP BY h.user_id, tt.title)
QUALIFY rank <= 10""")
