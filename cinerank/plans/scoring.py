"""Scoring and recommendation plumbing checked with fixed stand-in scores.

A stand-in score is a pure function of the (user, movie) pair, so these
jobs exercise the joins, filters and top-k of evaluation and
recommendation exactly, independent of any model fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import evaluation, joins, recommend, stats
from cinerank.plans.history import RECOMMEND_MORE_THAN
from cinerank.plans.splitting import SPLIT_SQL, split_part
from cinerank.sources import tables


def _standin_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    test = split_part(spark, data_dir, "test")
    return test.select("user_id", "movie_id", evaluation.standin_prediction().alias("prediction"))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in predictions of test rows matched with the test ratings."""
    return evaluation.prediction_errors(
        _standin_test_predictions(spark, data_dir), split_part(spark, data_dir, "test")
    )


def rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the stand-in predictions on the test rows."""
    return evaluation.rmse(_standin_test_predictions(spark, data_dir), split_part(spark, data_dir, "test"))


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting the training mean for every test row."""
    return evaluation.mean_baseline(split_part(spark, data_dir, "train"), split_part(spark, data_dir, "test"))


def offset_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the training mean with user and movie offsets, which a model has to beat."""
    return evaluation.offset_baselines(split_part(spark, data_dir, "train"), split_part(spark, data_dir, "test"))


def cold_start_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pairs whose user or movie is absent from training."""
    return evaluation.cold_start_pairs(split_part(spark, data_dir, "train"), split_part(spark, data_dir, "test"))


def _known_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (user, movie) pair rated anywhere, any rating value."""
    cols = ["user_id", "movie_id"]
    return tables.movie_ratings(spark, data_dir).select(*cols).unionByName(
        tables.new_user_ratings(spark, data_dir).select(*cols)
    )


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue movie each new user has not rated."""
    users = tables.new_user_ratings(spark, data_dir).select("user_id")
    return joins.unrated_pairs(users, tables.movies(spark, data_dir), _known_ratings(spark, data_dir))


def _scored_candidates(spark: SparkSession, data_dir: str, catalogue: DataFrame) -> DataFrame:
    users = tables.new_user_ratings(spark, data_dir).select("user_id")
    pairs = joins.unrated_pairs(users, catalogue, _known_ratings(spark, data_dir))
    return pairs.withColumn("prediction", evaluation.standin_prediction())


def enrich_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in scored candidates with rating counts and titles."""
    movies = tables.movies(spark, data_dir)
    movie_stats = stats.movie_stats(tables.movie_ratings(spark, data_dir))
    return recommend.enrich_predictions(_scored_candidates(spark, data_dir, movies), movie_stats, movies)


def top_predictions_per_user(
    spark: SparkSession, data_dir: str, more_than: int = RECOMMEND_MORE_THAN, k: int = 20
) -> DataFrame:
    """Each new user's k best stand-in scores among unrated, well-supported movies.

    Users and movies are scored in blocks, as with a model, so no (user, movie) rows are formed.
    """
    ratings, new = tables.movie_ratings(spark, data_dir), tables.new_user_ratings(spark, data_dir)
    supported = stats.titled_stats(stats.above_support(stats.movie_stats(ratings), more_than), tables.movies(spark, data_dir))
    of_id = lambda column: F.array(F.col(column).cast("double")).alias("features")
    users = new.select("user_id").distinct()
    known = ratings.select("user_id", "movie_id").unionByName(new.select("user_id", "movie_id")).join(users, "user_id", "left_semi")
    best = recommend.best_unrated(users.select("user_id", of_id("user_id")), supported.select("movie_id", of_id("movie_id")), known, k, scores_of=evaluation.standin_scores)
    return best.join(supported, "movie_id").select("user_id", "rec_rank", "movie_id", "title", "prediction", "n_ratings")


# DuckDB statements stating what the jobs above return, over views named
# after the input tables; the tests compare each job with its statement.
_SPLIT = f"({SPLIT_SQL})"
_STANDIN = "1 + ((user_id * 31 + movie_id * 17) % 257) / 64.0"
_TEST = f"(SELECT * FROM {_SPLIT} WHERE split = 'test')"

PREDICTION_ERRORS_SQL = f"""
SELECT p.user_id, p.movie_id, p.prediction, a.rating, pow(p.prediction - a.rating, 2) AS squared_error
FROM (SELECT user_id, movie_id, {_STANDIN} AS prediction FROM {_TEST}) p
JOIN {_TEST} a USING (user_id, movie_id)
"""

RATING_RMSE_SQL = f"""
SELECT sqrt(avg(squared_error)) AS rmse, count(*) AS n_scored FROM ({PREDICTION_ERRORS_SQL})
"""

MEAN_BASELINE_RMSE_SQL = f"""
WITH m AS (SELECT avg(rating) AS mean_rating FROM {_SPLIT} WHERE split = 'train')
SELECT any_value(m.mean_rating) AS mean_rating, sqrt(avg(pow(m.mean_rating - t.rating, 2))) AS rmse,
       count(*) AS n_scored
FROM {_TEST} t, m
"""

OFFSET_BASELINE_RMSE_SQL = f"""
WITH tr AS (SELECT *, rating - avg(rating) OVER () AS rest, avg(rating) OVER () AS mean FROM {_SPLIT} WHERE split = 'train'),
mo AS (SELECT movie_id, sum(rest) / (count(*) + 10) AS movie_offset FROM tr GROUP BY movie_id),
uo AS (SELECT user_id, sum(rest - movie_offset) / (count(*) + 10) AS user_offset FROM tr JOIN mo USING (movie_id) GROUP BY user_id),
e AS (SELECT t.rating - (SELECT any_value(mean) FROM tr) AS rest, coalesce(movie_offset, 0) AS m, coalesce(user_offset, 0) AS u
      FROM {_TEST} t LEFT JOIN mo USING (movie_id) LEFT JOIN uo USING (user_id))
SELECT 'user' AS baseline, sqrt(avg(pow(rest - u, 2))) AS rmse, count(*) AS n_scored FROM e
UNION ALL SELECT 'movie', sqrt(avg(pow(rest - m, 2))), count(*) FROM e
UNION ALL SELECT 'movie_and_user', sqrt(avg(pow(rest - m - u, 2))), count(*) FROM e
"""

COLD_START_TEST_PAIRS_SQL = f"""
WITH tr AS (SELECT * FROM {_SPLIT} WHERE split = 'train')
SELECT user_id, movie_id, user_id NOT IN (SELECT user_id FROM tr) AS unknown_user,
       movie_id NOT IN (SELECT movie_id FROM tr) AS unknown_movie, count(*) AS n_rows
FROM {_TEST} GROUP BY user_id, movie_id
HAVING user_id NOT IN (SELECT user_id FROM tr) OR movie_id NOT IN (SELECT movie_id FROM tr)
"""

UNRATED_CANDIDATES_SQL = """
SELECT u.user_id, m.movie_id FROM (SELECT DISTINCT user_id FROM new_user_ratings) u, movies m
WHERE NOT EXISTS (SELECT 1 FROM new_user_ratings r WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id)
  AND NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id)
"""

ENRICH_PREDICTIONS_SQL = f"""
SELECT c.user_id, c.movie_id, {_STANDIN.replace('user_id', 'c.user_id').replace('movie_id', 'c.movie_id')}
       AS prediction, s.n_ratings, m.title
FROM ({UNRATED_CANDIDATES_SQL}) c
JOIN (SELECT movie_id, count(*) AS n_ratings FROM movie_ratings
      WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY movie_id) s USING (movie_id)
JOIN movies m USING (movie_id)
"""

TOP_PREDICTIONS_PER_USER_SQL = f"""
SELECT user_id, rec_rank, movie_id, title, prediction, n_ratings FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS INTEGER)
         AS rec_rank
  FROM ({ENRICH_PREDICTIONS_SQL}) WHERE n_ratings > 75)
WHERE rec_rank <= 20
"""
