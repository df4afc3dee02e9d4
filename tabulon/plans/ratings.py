"""Rating data: decode user codes, build the enriched rating table, summarise it.

The enriched table is ratings ⋈ movies ⋈ decoded users ⋈ location (by normalised
zip), with every incomplete row dropped.  The drop is written as explicit
``isNotNull`` filters so Catalyst turns the outer joins into inner joins and pushes
the filters below them.  Adaptive execution picks broadcast or sort-merge joins from
runtime sizes; the hot title (about a tenth of all rows) is either on the probe side
of a broadcast or split by skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import top_k, two_sided
from ..operators.clean import decode, normalize_zip, strip_leading_zeros, strip_whitespace
from ..session import new_run_dir
from ..sources.storage import create_table_as
from ..sources.tables import scan_table

# Code tables of the user file: gender letters, age-group codes and occupation codes.
GENDER_LABELS = {"F": "Female", "M": "Male"}
AGE_LABELS = {1: "Under 18", 18: "18-24", 25: "25-34", 35: "35-44", 45: "45-49", 50: "50-55",
              56: "56+"}
OCCUPATION_LABELS = {0: "Others", 1: "Educator", 2: "Artist", 3: "Admin", 4: "College/Grad student",
                     5: "Customer service rep", 6: "Healthcare worker", 7: "Manager", 8: "Farmer",
                     9: "Homemaker", 10: "K-12 student", 11: "Lawyer", 12: "Programmer",
                     13: "Retired", 14: "Marketer", 15: "Scientist", 16: "Self-employed",
                     17: "Technician/Engineer", 18: "Tradesman/Craftsman", 19: "Unemployed",
                     20: "Writer"}

ENRICHED_COLUMNS = ["movie_id", "title", "genres", "user_id", "rating", "gender", "age",
                    "occupation", "zipcode", "state"]


def decode_user_codes(users: DataFrame) -> DataFrame:
    """Labels for gender, age and occupation codes; zip codes lose leading zeros."""
    return normalize_zip(users.select("user_id", *user_labels(), "zipcode"), "zipcode")


def user_labels() -> list[Column]:
    return [decode(F.col(c), labels).alias(c) for c, labels in
            (("gender", GENDER_LABELS), ("age", AGE_LABELS), ("occupation", OCCUPATION_LABELS))]


def location_states(location: DataFrame) -> DataFrame:
    """(zip key, state): zip stripped of surrounding white space, then of leading zeros."""
    zip_text = F.col("zip").cast("string")
    return location.select(strip_leading_zeros(strip_whitespace(zip_text)).alias("zip_key"),
                           "state")


def join_rating_sources(ratings: DataFrame, movies: DataFrame, users: DataFrame,
                        location: DataFrame) -> DataFrame:
    """The ten-column table before incomplete rows are dropped.

    Users get their state before they meet their ratings, and ratings carry the short user codes,
    not the labels, to their titles.  So no rating row is moved with long texts.  Hashed joins
    spare sorting the ratings.
    """
    people = normalize_zip(users.select("user_id", "gender", "age", "occupation", "zipcode"), "zipcode")
    states = location_states(location)
    placed = people.join(states, people["zipcode"] == states["zip_key"], "left").drop("zip_key")
    rated = ratings.select("user_id", "movie_id", "rating").join(placed.hint("shuffle_hash"), "user_id", "left")
    titled = rated.join(movies.select("movie_id", "title", "genres").hint("shuffle_hash"), "movie_id")
    return titled.withColumns(dict(zip(("gender", "age", "occupation"), user_labels()))).select(*ENRICHED_COLUMNS)


def placed_users(users: DataFrame, location: DataFrame) -> DataFrame:
    """Distinct users whose ratings can be enriched: all attributes known and the zip code found."""
    states = location_states(location).filter(F.col("state").isNotNull() & F.col("zip_key").isNotNull()).select(F.col("zip_key").alias("zipcode"))
    known = complete_rows(decode_user_codes(users)).join(states, "zipcode", "left_semi")
    return known.select("user_id", "gender", "age", "occupation", "zipcode").distinct()


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows without a NULL in any column, as explicit null-rejecting filters."""
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in df.columns]))


def enrich_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame,
                   location: DataFrame) -> DataFrame:
    return complete_rows(join_rating_sources(ratings, movies, users, location))


def read_rating_sources(spark: SparkSession, root: str) -> tuple[DataFrame, ...]:
    return tuple(scan_table(spark, root, t) for t in ("ratings", "movies", "users", "location"))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    """The enriched rating rows of the tables under ``root``."""
    return enrich_ratings(*read_rating_sources(spark, root))


# ---- grouped summaries ----------------------------------------------------------------

def rating_rows_by(e: DataFrame, key: str) -> DataFrame:
    return e.groupBy(key).agg(F.count(F.lit(1)).alias("n_ratings"))


def distinct_users_by(e: DataFrame, key: str) -> DataFrame:
    """Distinct users per group; (group, user) pairs are de-duplicated first, which is
    a partial aggregate, so a hot group never gathers its raw rows in one task."""
    return (e.select(key, "user_id").distinct()
            .groupBy(key).agg(F.count(F.lit(1)).alias("n_users")))


def ratings_by_age(e): return rating_rows_by(e, "age")
def ratings_by_occupation(e): return rating_rows_by(e, "occupation")
def ratings_by_state(e): return rating_rows_by(e, "state")
def ratings_per_title(e): return rating_rows_by(e, "title")
def ratings_per_user(e): return rating_rows_by(e, "user_id")
def users_by_gender(e): return distinct_users_by(e, "gender")
def users_by_state(e): return distinct_users_by(e, "state")
def users_by_occupation(e): return distinct_users_by(e, "occupation")
def users_by_age(e): return distinct_users_by(e, "age")


def title_average_rating(e: DataFrame) -> DataFrame:
    return e.groupBy("title").agg(F.avg("rating").alias("avg_rating"))


def titles_at_rating_extremes(e: DataFrame) -> DataFrame:
    means = title_average_rating(e)
    return means.agg(F.count_if(F.col("avg_rating") == 5).alias("titles_mean_5"),
                     F.count_if(F.col("avg_rating") == 1).alias("titles_mean_1"))


def title_rating_distribution(e: DataFrame) -> DataFrame:
    """(title, rating, n_ratings, share): how often each title got each rating value."""
    counts = e.groupBy("title", "rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    totals = counts.groupBy("title").agg(F.sum("n_ratings").alias("n_title"))
    return counts.join(totals, "title").select("title", "rating", "n_ratings", (F.col("n_ratings") / F.col("n_title")).alias("share"))


def titles_rated_once(e: DataFrame) -> DataFrame:
    return ratings_per_title(e).agg(F.count_if(F.col("n_ratings") == 1).alias("n_titles"))


def users_with_n_ratings(e: DataFrame, n: int = 20) -> DataFrame:
    return ratings_per_user(e).agg(F.count_if(F.col("n_ratings") == n).alias("n_users"))


def approx_distinct_users_by_state(e: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ sketch per state: fixed memory per group, and the merged sketch
    does not depend on how rows are partitioned."""
    return e.groupBy("state").agg(F.approx_count_distinct("user_id", rsd).alias("n_users_approx"))


# ---- ranked reports -------------------------------------------------------------------

def states_ranked_by_ratings(e: DataFrame, k: int = 20) -> DataFrame:
    return two_sided(ratings_by_state(e), "n_ratings", "state", k).select(
        "part", "rank", "state", "n_ratings")


def states_ranked_by_users(e: DataFrame, k: int = 20) -> DataFrame:
    return two_sided(users_by_state(e), "n_users", "state", k).select(
        "part", "rank", "state", "n_users")


def titles_ranked_by_average(e: DataFrame, k: int = 20) -> DataFrame:
    return two_sided(title_average_rating(e), "avg_rating", "title", k).select(
        "part", "rank", "title", "avg_rating")


def titles_ranked_by_ratings(e: DataFrame, k: int = 20) -> DataFrame:
    return two_sided(ratings_per_title(e), "n_ratings", "title", k).select(
        "part", "rank", "title", "n_ratings")


def users_ranked_by_activity(e: DataFrame, k: int = 20) -> DataFrame:
    return two_sided(ratings_per_user(e), "n_ratings", "user_id", k).select(
        "part", "rank", "user_id", "n_ratings")


def head_tail(e: DataFrame, order_by=("user_id", "movie_id", "rating", "state"), k: int = 5) -> DataFrame:
    """First and last k rows under an explicit order (position 1 is the last row)."""
    asc = [F.col(c).asc_nulls_first() for c in order_by]
    desc = [F.col(c).desc_nulls_last() for c in order_by]
    head = top_k(e, asc, k, "position").withColumn("part", F.lit("head"))
    tail = top_k(e, desc, k, "position").withColumn("part", F.lit("tail"))
    return head.unionByName(tail).select("part", F.col("position").cast("int"), *ENRICHED_COLUMNS)


def enriched_ends(ratings: DataFrame, *others: DataFrame, k: int = 5, tries: Sequence[int] = (10_000, 100_000)) -> DataFrame:
    """Enriched rows of the users with the smallest and the largest ids, at least ``k`` of each if there are so many.

    The ids of all ratings are read to find the users of the first and last rows, and only their
    ratings are joined.  If too few of these rows are complete, the next number of ``tries`` is
    taken, and in the end all ratings are joined.
    """
    ids = ratings.select("user_id").filter("user_id IS NOT NULL")
    for rows in tries:
        low = ids.orderBy("user_id").limit(rows).agg(F.max("user_id")).first()[0]
        high = ids.orderBy(F.desc("user_id")).limit(rows).agg(F.min("user_id")).first()[0]
        if low is None or low >= high:
            break
        first, last = F.col("user_id") <= low, F.col("user_id") >= high
        ends = enrich_ratings(ratings.filter(first | last), *others)
        if min(ends.agg(F.count_if(first), F.count_if(last)).first()) >= k:
            return ends
    return enrich_ratings(ratings, *others)


# ---- genre and title-word tokens --------------------------------------------------------

def genre_labels(genres_col):
    """Pieces of a '|'-separated genre list (split takes a regex, so the pipe is escaped)."""
    return F.split(genres_col, r"\|", -1)


def genre_vocabulary(e: DataFrame) -> DataFrame:
    lists = e.select("genres").distinct()
    return lists.select(F.explode(genre_labels(F.col("genres"))).alias("genre")).distinct()


def genre_rating_counts(e: DataFrame) -> DataFrame:
    """Label occurrences over rating rows: rows are counted per genre list first, so
    only the distinct lists are exploded."""
    per_list = e.groupBy("genres").agg(F.count(F.lit(1)).alias("n"))
    labels = per_list.select(F.explode(genre_labels(F.col("genres"))).alias("genre"), "n")
    return labels.groupBy("genre").agg(F.sum("n").cast("bigint").alias("n_ratings"))


# Words left out of title-word counts.
TITLE_STOP_WORDS = ["the", "a", "an", "of", "and", "in", "on", "for", "to", "with", "at", "by", "from"]


def title_words(title_col):
    """Maximal runs of Unicode letters, lower-cased."""
    return F.transform(F.regexp_extract_all(title_col, F.lit(r"(\p{L}+)"), 1), lambda w: F.lower(w))


def title_word_frequencies(e: DataFrame, stopwords=TITLE_STOP_WORDS) -> DataFrame:
    per_title = ratings_per_title(e)
    words = per_title.select(F.explode(title_words(F.col("title"))).alias("word"), "n_ratings")
    kept = words.filter((F.length("word") >= 2) & ~F.col("word").isin(list(stopwords)))
    return kept.groupBy("word").agg(F.sum("n_ratings").cast("bigint").alias("n"))


# ---- jobs ---------------------------------------------------------------------------

def run_decode_user_codes(spark, root):
    return decode_user_codes(scan_table(spark, root, "users"))


def run_build_enriched_ratings(spark, root):
    """Write the enriched rating table and return the stored rows."""
    path = new_run_dir(spark, "enriched_ratings") + "/enriched_ratings"
    return create_table_as(enriched(spark, root), path)


def run_head_tail(spark, root):
    return head_tail(enriched_ends(*read_rating_sources(spark, root)))


def _on_enriched(fn):
    def job(spark, root):
        return fn(enriched(spark, root))
    job.__name__ = f"run_{fn.__name__}"
    job.__doc__ = fn.__doc__
    return job


run_ratings_by_age = _on_enriched(ratings_by_age)
run_ratings_by_occupation = _on_enriched(ratings_by_occupation)
run_ratings_by_state = _on_enriched(ratings_by_state)
run_ratings_per_title = _on_enriched(ratings_per_title)
run_ratings_per_user = _on_enriched(ratings_per_user)
run_users_by_gender = _on_enriched(users_by_gender)
run_users_by_state = _on_enriched(users_by_state)
run_users_by_occupation = _on_enriched(users_by_occupation)
run_users_by_age = _on_enriched(users_by_age)
run_title_average_rating = _on_enriched(title_average_rating)
run_titles_at_rating_extremes = _on_enriched(titles_at_rating_extremes)
run_title_rating_distribution = _on_enriched(title_rating_distribution)
run_titles_rated_once = _on_enriched(titles_rated_once)
run_users_with_n_ratings = _on_enriched(users_with_n_ratings)
run_approx_distinct_users_by_state = _on_enriched(approx_distinct_users_by_state)
run_states_ranked_by_ratings = _on_enriched(states_ranked_by_ratings)
run_states_ranked_by_users = _on_enriched(states_ranked_by_users)
run_titles_ranked_by_average = _on_enriched(titles_ranked_by_average)
run_titles_ranked_by_ratings = _on_enriched(titles_ranked_by_ratings)
run_users_ranked_by_activity = _on_enriched(users_ranked_by_activity)
run_genre_vocabulary = _on_enriched(genre_vocabulary)
run_genre_rating_counts = _on_enriched(genre_rating_counts)
run_title_word_frequencies = _on_enriched(title_word_frequencies)


# ---- SQL of the expected results (DuckDB dialect) for tests -------------------------------------

def _case(col: str, mapping: dict, as_text: bool) -> str:
    arms = " ".join(
        f"WHEN {k!r} THEN {v!r}" if isinstance(k, str) else f"WHEN {k} THEN {v!r}"
        for k, v in mapping.items())
    other = f"CAST({col} AS VARCHAR)" if as_text else col
    return f"CASE {col} {arms} ELSE {other} END"


DECODED_USERS_SQL = f"""
SELECT user_id, {_case('gender', GENDER_LABELS, False)} AS gender,
       {_case('age', AGE_LABELS, True)} AS age,
       {_case('occupation', OCCUPATION_LABELS, True)} AS occupation,
       ltrim(zipcode, '0') AS zipcode
FROM users"""
DECODE_USER_CODES_SQL = DECODED_USERS_SQL

JOINED_RATINGS_SQL = f"""
SELECT r.movie_id, m.title, m.genres, r.user_id, r.rating, u.gender, u.age, u.occupation,
       u.zipcode, l.state
FROM ratings r
JOIN movies m ON r.movie_id = m.movie_id
LEFT JOIN ({DECODED_USERS_SQL}) u ON r.user_id = u.user_id
LEFT JOIN (SELECT ltrim(regexp_replace(zip, '^\\s+|\\s+$', '', 'g'), '0') AS zip_key, state
           FROM location) l ON l.zip_key = u.zipcode"""

ENRICHED_SQL = f"""
SELECT * FROM ({JOINED_RATINGS_SQL}) j
WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL AND user_id IS NOT NULL
  AND rating IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL AND occupation IS NOT NULL
  AND zipcode IS NOT NULL AND state IS NOT NULL"""


def _with_enriched(body: str) -> str:
    return f"WITH e AS ({ENRICHED_SQL})\n{body}"


BUILD_ENRICHED_RATINGS_SQL = ENRICHED_SQL
RATINGS_BY_AGE_SQL = _with_enriched("SELECT age, count(*) AS n_ratings FROM e GROUP BY age")
RATINGS_BY_OCCUPATION_SQL = _with_enriched(
    "SELECT occupation, count(*) AS n_ratings FROM e GROUP BY occupation")
RATINGS_BY_STATE_SQL = _with_enriched("SELECT state, count(*) AS n_ratings FROM e GROUP BY state")
RATINGS_PER_TITLE_SQL = _with_enriched("SELECT title, count(*) AS n_ratings FROM e GROUP BY title")
RATINGS_PER_USER_SQL = _with_enriched("SELECT user_id, count(*) AS n_ratings FROM e GROUP BY user_id")
USERS_BY_GENDER_SQL = _with_enriched(
    "SELECT gender, count(DISTINCT user_id) AS n_users FROM e GROUP BY gender")
USERS_BY_STATE_SQL = _with_enriched(
    "SELECT state, count(DISTINCT user_id) AS n_users FROM e GROUP BY state")
USERS_BY_OCCUPATION_SQL = _with_enriched(
    "SELECT occupation, count(DISTINCT user_id) AS n_users FROM e GROUP BY occupation")
USERS_BY_AGE_SQL = _with_enriched("SELECT age, count(DISTINCT user_id) AS n_users FROM e GROUP BY age")
TITLE_AVERAGE_RATING_SQL = _with_enriched(
    "SELECT title, avg(rating) AS avg_rating FROM e GROUP BY title")
TITLES_AT_RATING_EXTREMES_SQL = _with_enriched("""
SELECT count(*) FILTER (WHERE a = 5) AS titles_mean_5, count(*) FILTER (WHERE a = 1) AS titles_mean_1
FROM (SELECT title, avg(rating) AS a FROM e GROUP BY title)""")
TITLES_RATED_ONCE_SQL = _with_enriched("""
SELECT count(*) FILTER (WHERE n = 1) AS n_titles FROM (SELECT title, count(*) AS n FROM e GROUP BY title)""")
USERS_WITH_N_RATINGS_SQL = _with_enriched("""
SELECT count(*) FILTER (WHERE n = 20) AS n_users FROM (SELECT user_id, count(*) AS n FROM e GROUP BY user_id)""")


def _two_sided_sql(key: str, measure: str, inner: str) -> str:
    return _with_enriched(f"""
, g AS ({inner})
SELECT * FROM (
  SELECT 'top' AS part, CAST(row_number() OVER (ORDER BY {measure} DESC, {key}) AS INTEGER) AS rank,
         {key}, {measure} FROM g
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY {measure} ASC, {key}) AS INTEGER), {key}, {measure}
  FROM g) WHERE rank <= 20""")


STATES_RANKED_BY_RATINGS_SQL = _two_sided_sql(
    "state", "n_ratings", "SELECT state, count(*) AS n_ratings FROM e GROUP BY state")
STATES_RANKED_BY_USERS_SQL = _two_sided_sql(
    "state", "n_users", "SELECT state, count(DISTINCT user_id) AS n_users FROM e GROUP BY state")
TITLES_RANKED_BY_AVERAGE_SQL = _two_sided_sql(
    "title", "avg_rating", "SELECT title, avg(rating) AS avg_rating FROM e GROUP BY title")
TITLES_RANKED_BY_RATINGS_SQL = _two_sided_sql(
    "title", "n_ratings", "SELECT title, count(*) AS n_ratings FROM e GROUP BY title")
USERS_RANKED_BY_ACTIVITY_SQL = _two_sided_sql(
    "user_id", "n_ratings", "SELECT user_id, count(*) AS n_ratings FROM e GROUP BY user_id")
HEAD_TAIL_SQL = _with_enriched("""
SELECT * FROM (
  SELECT 'head' AS part, CAST(row_number() OVER (ORDER BY user_id, movie_id, rating, state) AS INTEGER)
         AS position, movie_id, title, genres, user_id, rating, gender, age, occupation, zipcode, state FROM e
  UNION ALL
  SELECT 'tail', CAST(row_number() OVER (ORDER BY user_id DESC, movie_id DESC, rating DESC, state DESC)
         AS INTEGER), movie_id, title, genres, user_id, rating, gender, age, occupation, zipcode, state FROM e
) WHERE position <= 5""")
GENRE_VOCABULARY_SQL = _with_enriched(
    "SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM e")
GENRE_RATING_COUNTS_SQL = _with_enriched("""
SELECT genre, count(*) AS n_ratings FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM e)
GROUP BY genre""")
TITLE_WORD_FREQUENCIES_SQL = _with_enriched(f"""
, w AS (SELECT lower(unnest(regexp_extract_all(title, '\\p{{L}}+'))) AS word FROM e)
SELECT word, count(*) AS n FROM w
WHERE length(word) >= 2 AND word NOT IN ({", ".join(repr(s) for s in TITLE_STOP_WORDS)})
GROUP BY word""")

TITLE_RATING_DISTRIBUTION_SQL = _with_enriched("""
SELECT title, rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER (PARTITION BY title) AS share
FROM e GROUP BY title, rating""")
