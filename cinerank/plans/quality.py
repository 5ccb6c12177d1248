"""Quality reports and deduplication jobs over the history and catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import quality
from cinerank.sources import tables


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable rating of each user and movie."""
    return quality.latest_per_pair(tables.movie_ratings(spark, data_dir))


def repeated_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows delivered more than once."""
    return quality.repeated_rows(tables.movie_ratings(spark, data_dir))


def rerated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs rated with two or more different values."""
    return quality.rerated_pairs(tables.movie_ratings(spark, data_dir))


def orphan_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of movies missing from the catalogue, per movie."""
    return quality.orphan_ratings(tables.movie_ratings(spark, data_dir), tables.movies(spark, data_dir))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows failing each quality check."""
    return quality.rating_quality(tables.movie_ratings(spark, data_dir), tables.movies(spark, data_dir))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles shared by several catalogue movies."""
    return quality.duplicate_titles(tables.movies(spark, data_dir))


def movie_catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows failing each title or genre check."""
    return quality.catalogue_quality(tables.movies(spark, data_dir))


def new_user_rating_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per new user: repeats, unknown movies, conflicts and whether already known."""
    return quality.new_user_check(
        tables.new_user_ratings(spark, data_dir),
        tables.movie_ratings(spark, data_dir),
        tables.movies(spark, data_dir),
    )


# DuckDB statements stating what the jobs above return, over views named
# after the input tables; the tests compare each job with its statement.
USABLE = "rating IS NOT NULL AND NOT isnan(rating)"

LATEST_RATING_PER_PAIR_SQL = f"""
SELECT user_id, movie_id,
       arg_max(rating, (coalesce(epoch_us(rated_at), -9223372036854775807), rating)) AS rating,
       arg_max(rated_at, (coalesce(epoch_us(rated_at), -9223372036854775807), rating)) AS rated_at,
       count(*) AS n_versions
FROM movie_ratings WHERE {USABLE} GROUP BY user_id, movie_id
"""

REPEATED_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, rated_at, count(*) AS n_copies
FROM movie_ratings GROUP BY ALL HAVING count(*) >= 2
"""

RERATED_PAIRS_SQL = f"""
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM movie_ratings WHERE {USABLE} GROUP BY user_id, movie_id HAVING count(DISTINCT rating) >= 2
"""

ORPHAN_MOVIE_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, min(rated_at) AS first_rated_at
FROM movie_ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""

RATING_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT count(*) AS total FROM movie_ratings),
c AS (
  SELECT 'null_rating' AS check_name, count(*) FILTER (WHERE rating IS NULL) AS n_rows FROM movie_ratings
  UNION ALL SELECT 'nan_rating', count(*) FILTER (WHERE isnan(rating)) FROM movie_ratings
  UNION ALL SELECT 'out_of_range', count(*) FILTER (WHERE {USABLE} AND (rating < 0.5 OR rating > 5.0))
    FROM movie_ratings
  UNION ALL SELECT 'not_half_star', count(*) FILTER (WHERE {USABLE} AND rating BETWEEN 0.5 AND 5.0
    AND floor(rating * 2) <> rating * 2) FROM movie_ratings
  UNION ALL SELECT 'null_rated_at', count(*) FILTER (WHERE rated_at IS NULL) FROM movie_ratings
  UNION ALL SELECT 'rated_at_before_2000', count(*) FILTER (WHERE rated_at < TIMESTAMPTZ '2000-01-01 00:00:00+00')
    FROM movie_ratings
  UNION ALL SELECT 'unknown_movie', count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies))
    FROM movie_ratings
  UNION ALL SELECT 'repeat_row', coalesce(sum(n - 1), 0) FROM
    (SELECT count(*) AS n FROM movie_ratings GROUP BY user_id, movie_id, rating, rated_at)
  UNION ALL SELECT 'rerated_pair', coalesce(sum(n_rows), 0) FROM ({RERATED_PAIRS_SQL}))
SELECT check_name, CAST(n_rows AS BIGINT) AS n_rows, n_rows / total AS share FROM c, t
"""

DUPLICATE_TITLES_SQL = """
SELECT title, count(*) AS n_movies, list_sort(list(movie_id)) AS movie_ids
FROM movies WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
"""

MOVIE_CATALOG_QUALITY_REPORT_SQL = """
SELECT 'null_title' AS check_name, count(*) FILTER (WHERE title IS NULL) AS n_rows FROM movies
UNION ALL SELECT 'empty_title', count(*) FILTER (WHERE title = '') FROM movies
UNION ALL SELECT 'padded_title', count(*) FILTER (WHERE title <> '' AND (title LIKE ' %' OR title LIKE '% '))
  FROM movies
UNION ALL SELECT 'no_year', count(*) FILTER (WHERE title IS NOT NULL
  AND NOT regexp_matches(rtrim(title, ' '), '\\([0-9]{4}\\)$')) FROM movies
UNION ALL SELECT 'shared_title', CAST(coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM movies WHERE title IS NOT NULL GROUP BY title)
UNION ALL SELECT 'null_genres', count(*) FILTER (WHERE genres IS NULL) FROM movies
UNION ALL SELECT 'no_genres', count(*) FILTER (WHERE genres = '(no genres listed)') FROM movies
"""

NEW_USER_RATING_CHECK_SQL = """
WITH p AS (
  SELECT user_id, movie_id, count(*) AS n, count(DISTINCT rating) AS n_values,
         count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS n_unknown
  FROM new_user_ratings GROUP BY user_id, movie_id)
SELECT user_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_movies,
       CAST(sum(n_unknown) AS BIGINT) AS n_unknown_movies,
       count(*) FILTER (WHERE n_values >= 2) AS n_conflicts,
       user_id IN (SELECT user_id FROM movie_ratings) AS known_user
FROM p GROUP BY user_id
"""
