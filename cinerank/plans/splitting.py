"""Jobs on the reproducible train, validation and test split.

The split is a hash of the (user, movie) pair, a projection fused into the
scan, so none of these jobs shuffles just to split; only their own
aggregates shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import splits, stats
from cinerank.sources import tables


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable rating with its split name."""
    return splits.split_ratings(tables.movie_ratings(spark, data_dir)).select(
        "user_id", "movie_id", "rating", "rated_at", "split"
    )


def split_part(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Usable ratings of one split."""
    return splits.split_part(split_ratings(spark, data_dir), name)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users, movies and mean rating per split."""
    return splits.split_summary(split_ratings(spark, data_dir))


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and row count of the training split."""
    return stats.global_mean(split_part(spark, data_dir, "train"))


def append_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings followed by all new users' ratings."""
    return splits.append_ratings(
        split_part(spark, data_dir, "train"), tables.new_user_ratings(spark, data_dir)
    )


def rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, movie) pairs of the validation split, repeats kept."""
    return splits.rating_pairs(split_part(spark, data_dir, "validation"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the inputs, the splits and the extended training set.

    The three split counts come from one grouped pass over the ratings
    rather than three filtered scans.
    """
    inputs = {
        name: tables.read_table(spark, data_dir, name)
        for name in ("movie_ratings", "movies", "rating_lines", "movie_lines", "new_user_ratings")
    }
    counts = stats.row_counts(inputs)
    per_split = split_ratings(spark, data_dir).groupBy("split").count()
    split_rows = per_split.selectExpr("split AS name", "count AS n_rows")
    train_plus_new = stats.row_counts({"train_plus_new": append_new_ratings(spark, data_dir)})
    return counts.unionByName(split_rows).unionByName(train_plus_new)


# DuckDB statements stating what the jobs above return, over views named
# after the input tables; the tests compare each job with its statement.
SPLIT_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN b < 6 THEN 'train' WHEN b < 8 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, CAST(('0x' || substr(md5('2:' || user_id || ':' || movie_id), 1, 8)) AS UBIGINT) % 10 AS b
      FROM movie_ratings WHERE rating IS NOT NULL AND NOT isnan(rating))
"""

SPLIT_SUMMARY_SQL = f"""
SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM ({SPLIT_SQL}) GROUP BY split
"""

GLOBAL_MEAN_RATING_SQL = f"""
SELECT avg(rating) AS mean_rating, count(*) AS n_ratings FROM ({SPLIT_SQL}) WHERE split = 'train'
"""

APPEND_NEW_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating FROM ({SPLIT_SQL}) WHERE split = 'train'
UNION ALL SELECT user_id, movie_id, rating FROM new_user_ratings
"""

RATING_PAIRS_SQL = f"SELECT user_id, movie_id FROM ({SPLIT_SQL}) WHERE split = 'validation'"

TABLE_ROW_COUNTS_SQL = f"""
SELECT 'movie_ratings' AS name, count(*) AS n_rows FROM movie_ratings
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'rating_lines', count(*) FROM rating_lines
UNION ALL SELECT 'movie_lines', count(*) FROM movie_lines
UNION ALL SELECT 'new_user_ratings', count(*) FROM new_user_ratings
UNION ALL SELECT split, count(*) FROM ({SPLIT_SQL}) GROUP BY split
UNION ALL SELECT 'train_plus_new', count(*) FROM ({APPEND_NEW_RATINGS_SQL})
"""
