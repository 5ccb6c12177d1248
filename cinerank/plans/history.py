"""Reports over the rating history and the catalogue.

All of them are single aggregation plans over ``movie_ratings`` (and a join
to ``movies`` where titles are needed). Aggregates run partial-then-final,
so the featured movie that holds a tenth of the rows never lands whole in
one task; top-k lists use ``TakeOrderedAndProject`` so only k rows per task
reach the final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import similarity, sketches, splits, stats
from cinerank.sources import tables

LEADERBOARD_MORE_THAN = 500
RECOMMEND_MORE_THAN = 75
SUPPORT_THRESHOLDS = (0, 25, 30, 75, 500)


def top_rated_leaderboard(
    spark: SparkSession, data_dir: str, more_than: int = LEADERBOARD_MORE_THAN, k: int = 20
) -> DataFrame:
    """Best-average catalogue movies with more than ``more_than`` ratings."""
    return stats.top_rated(
        tables.movie_ratings(spark, data_dir), tables.movies(spark, data_dir), more_than, k
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per rated movie."""
    return stats.movie_stats(tables.movie_ratings(spark, data_dir))


def titled_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per movie, for movies in the catalogue."""
    return stats.titled_stats(
        stats.movie_stats(tables.movie_ratings(spark, data_dir)), tables.movies(spark, data_dir)
    )


def movies_above_support(
    spark: SparkSession, data_dir: str, more_than: int = RECOMMEND_MORE_THAN
) -> DataFrame:
    """Titled statistics of movies with strictly more than ``more_than`` ratings."""
    return stats.above_support(titled_movie_stats(spark, data_dir), more_than)


def ratings_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable rating of each movie as one ascending list."""
    return stats.ratings_by_movie(tables.movie_ratings(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity profile per user."""
    return stats.user_stats(tables.movie_ratings(spark, data_dir))


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct rating value, malformed values included."""
    return stats.rating_histogram(tables.movie_ratings(spark, data_dir))


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k movies with the most usable ratings and their share."""
    return stats.most_rated(tables.movie_ratings(spark, data_dir), tables.movies(spark, data_dir), k)


def most_active_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k users with the most rating rows."""
    return stats.most_active(tables.movie_ratings(spark, data_dir), k)


def support_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies passing each support threshold in use."""
    return stats.support_counts(
        tables.movie_ratings(spark, data_dir), tables.movies(spark, data_dir), SUPPORT_THRESHOLDS
    )


def unrated_catalog_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies without a usable rating."""
    rated = stats.usable_ratings(tables.movie_ratings(spark, data_dir)).select("movie_id")
    return tables.movies(spark, data_dir).join(rated, "movie_id", "left_anti")


def lookup_rating_pair(
    spark: SparkSession, data_dir: str, user_id: int | None = None, movie_id: int | None = None
) -> DataFrame:
    """Every row of one (user, movie) pair; by default the smallest pair.

    The default pair is found with one global ``min`` over a struct, a
    one-row result that the equi-join broadcasts.
    """
    ratings = tables.movie_ratings(spark, data_dir)
    if user_id is not None and movie_id is not None:
        return splits.lookup_pair(ratings, user_id, movie_id)
    first = ratings.agg(F.min(F.struct("user_id", "movie_id")).alias("_p")).select(
        F.col("_p.user_id").alias("user_id"), F.col("_p.movie_id").alias("movie_id")
    )
    return ratings.join(F.broadcast(first), ["user_id", "movie_id"], "left_semi")


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per genre, also with every movie weighing the same, to compare genres fairly."""
    return stats.genre_stats(tables.movie_ratings(spark, data_dir), tables.movies(spark, data_dir))


def monthly_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per movie and month, to spot sudden swings."""
    return stats.monthly_stats(tables.movie_ratings(spark, data_dir))


def user_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much higher or lower each user rates than others rate the same movies."""
    return stats.user_bias(tables.movie_ratings(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str, more_than: int = RECOMMEND_MORE_THAN, k: int = 20) -> DataFrame:
    """For every well-supported movie, the k movies that the same people like and dislike."""
    ratings, catalogue = tables.movie_ratings(spark, data_dir), tables.movies(spark, data_dir)
    supported = stats.above_support(stats.movie_stats(ratings), more_than).join(catalogue, "movie_id", "left_semi").select("movie_id")
    titles = catalogue.select(F.col("movie_id").alias("similar_movie_id"), "title")
    best = similarity.most_similar(similarity.movie_similarities(ratings, supported), k)
    return best.join(titles, "similar_movie_id").select("movie_id", "similar_rank", "similar_movie_id", "title", "similarity", "n_common")


# DuckDB statements stating what the jobs above return, over views named
# after the input tables; the tests compare each job with its statement.
USABLE = "rating IS NOT NULL AND NOT isnan(rating)"

MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM movie_ratings WHERE {USABLE} GROUP BY movie_id
"""

TITLED_MOVIE_STATS_SQL = f"""
SELECT s.movie_id, m.title, s.n_ratings, s.avg_rating
FROM ({MOVIE_RATING_STATS_SQL}) s JOIN movies m USING (movie_id)
"""

MOVIES_ABOVE_SUPPORT_SQL = f"SELECT * FROM ({TITLED_MOVIE_STATS_SQL}) WHERE n_ratings > 75"

TOP_RATED_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY round_even(avg_rating, 3) DESC, title DESC NULLS LAST,
       movie_id) AS INTEGER) AS leaderboard_rank, movie_id, title, avg_rating, n_ratings
FROM ({TITLED_MOVIE_STATS_SQL}) WHERE n_ratings > 500
ORDER BY leaderboard_rank LIMIT 20
"""

RATINGS_BY_MOVIE_SQL = f"""
SELECT movie_id, list_sort(list(rating)) AS ratings
FROM movie_ratings WHERE {USABLE} GROUP BY movie_id
"""

USER_RATING_STATS_SQL = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM movie_ratings WHERE {USABLE} GROUP BY user_id
"""

RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n_rows, count(*) / (SELECT count(*) FROM movie_ratings) AS share
FROM movie_ratings GROUP BY rating
"""

MOST_RATED_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY s.n_ratings DESC, s.movie_id) AS INTEGER) AS count_rank,
       s.movie_id, m.title, s.n_ratings,
       s.n_ratings / (SELECT count(*) FROM movie_ratings WHERE {USABLE}) AS share
FROM ({MOVIE_RATING_STATS_SQL}) s LEFT JOIN movies m USING (movie_id)
ORDER BY count_rank LIMIT 20
"""

MOST_ACTIVE_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS activity_rank,
       user_id, count(*) AS n_ratings
FROM movie_ratings GROUP BY user_id ORDER BY activity_rank LIMIT 20
"""

SUPPORT_THRESHOLD_COUNTS_SQL = f"""
WITH n AS (SELECT m.movie_id, coalesce(s.n_ratings, 0) AS n
           FROM movies m LEFT JOIN ({MOVIE_RATING_STATS_SQL}) s USING (movie_id))
SELECT CAST(t AS BIGINT) AS more_than, (SELECT count(*) FROM n WHERE n.n > t) AS n_movies
FROM (VALUES (0), (25), (30), (75), (500)) v(t)
"""

UNRATED_CATALOG_MOVIES_SQL = """
SELECT * FROM movies m WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.movie_id = m.movie_id
                                       AND r.rating IS NOT NULL AND NOT isnan(r.rating))
"""

LOOKUP_RATING_PAIR_SQL = """
WITH p AS (SELECT user_id, min(movie_id) AS movie_id FROM movie_ratings
           WHERE user_id = (SELECT min(user_id) FROM movie_ratings) GROUP BY user_id)
SELECT r.* FROM movie_ratings r JOIN p USING (user_id, movie_id)
"""


def approx_most_rated_movies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Estimated top-k most-rated movies from bounded per-task summaries."""
    return sketches.approx_most_rated(tables.movie_ratings(spark, data_dir), k)


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie."""
    return sketches.approx_raters_per_movie(tables.movie_ratings(spark, data_dir))


def approx_median_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rating per movie."""
    return sketches.approx_median_per_movie(tables.movie_ratings(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users, movies and pairs."""
    return sketches.approx_distinct(tables.movie_ratings(spark, data_dir))

GENRE_RATING_STATS_SQL = f"""
WITH m AS (SELECT s.movie_id, n_ratings, avg_rating, unnest(list_distinct(string_split(genres, '|'))) AS genre
           FROM ({MOVIE_RATING_STATS_SQL}) s JOIN movies USING (movie_id))
SELECT genre, count(*) AS n_movies, CAST(sum(n_ratings) AS BIGINT) AS n_ratings,
       sum(n_ratings * avg_rating) / sum(n_ratings) AS avg_rating, avg(avg_rating) AS avg_movie_rating
FROM m WHERE genre <> '' GROUP BY genre
"""

MONTHLY_MOVIE_RATINGS_SQL = f"""
SELECT movie_id, CAST(date_trunc('month', CAST(rated_at AS TIMESTAMP)) AS DATE) AS month, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM movie_ratings WHERE {USABLE} AND rated_at IS NOT NULL GROUP BY ALL
"""

USER_RATING_BIAS_SQL = f"""
SELECT user_id, count(*) AS n_ratings,
       CASE WHEN abs(avg(rating - avg_rating)) < 1e-9 THEN 0 ELSE avg(rating - avg_rating) END AS rating_bias
FROM movie_ratings JOIN ({MOVIE_RATING_STATS_SQL}) USING (movie_id) WHERE {USABLE} GROUP BY user_id
"""

SIMILAR_MOVIES_SQL = f"""
WITH latest AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating BETWEEN 0.5 AND 5.0
                QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1),
d AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM latest),
c AS (SELECT d.* FROM d WHERE movie_id IN (SELECT movie_id FROM ({TITLED_MOVIE_STATS_SQL}) WHERE n_ratings > 75)),
q AS (SELECT movie_id, sum(x * x) AS s FROM c GROUP BY movie_id),
p AS (SELECT a.movie_id, b.movie_id AS similar_movie_id, sum(a.x * b.x) AS xy, count(*) AS n_common
      FROM c a JOIN c b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
r AS (SELECT p.*, round(xy / nullif(sqrt(q.s * o.s), 0), 9) AS similarity
      FROM p JOIN q USING (movie_id) JOIN q o ON o.movie_id = similar_movie_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS INTEGER) AS similar_rank,
       similar_movie_id, (SELECT title FROM movies m WHERE m.movie_id = similar_movie_id) AS title, similarity, n_common
FROM r WHERE similarity > 0 QUALIFY similar_rank <= 20
"""
