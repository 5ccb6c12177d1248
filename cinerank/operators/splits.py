"""Reproducible train, validation and test splits and the sets built on them.

The split of a row depends only on its (user, movie) pair through an md5
hash, so it needs no shuffle, no sort and no random state: it is one
projection that Spark fuses into the scan, identical on any partitioning,
and every repeat of a pair lands in the same split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import (
    DEFAULT_SPLIT_SEED,
    DEFAULT_SPLIT_WEIGHTS,
    split_bucket,
    split_name,
)
from cinerank.operators.stats import usable_ratings


def split_ratings(
    ratings: DataFrame,
    weights: Sequence[int] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = DEFAULT_SPLIT_SEED,
    user: str = "user_id",
    item: str = "movie_id",
) -> DataFrame:
    """Usable ratings with a ``split`` column: train, validation or test."""
    bucket = split_bucket(user, item, seed=seed, n_buckets=int(sum(weights)))
    return usable_ratings(ratings).withColumn("split", split_name(bucket, weights))


def split_part(split: DataFrame, name: str) -> DataFrame:
    """Rows of one split, without the ``split`` column."""
    return split.where(F.col("split") == F.lit(name)).drop("split")


def split_summary(split: DataFrame) -> DataFrame:
    """Rows, distinct users and movies and mean rating of every split."""
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
    )


def append_ratings(train: DataFrame, new_ratings: DataFrame, columns: Sequence[str] = ("user_id", "movie_id", "rating")) -> DataFrame:
    """Union of all rows of both sides; nothing deduplicated or overwritten."""
    cols = list(columns)
    return train.select(*cols).unionByName(new_ratings.select(*cols))


def rating_pairs(ratings: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """The (user, movie) columns only; repeated pairs stay repeated."""
    return ratings.select(user, item)


def lookup_pair(ratings: DataFrame, user_id: int, movie_id: int) -> DataFrame:
    """Every row of one (user, movie) pair."""
    return ratings.where((F.col("user_id") == F.lit(user_id)) & (F.col("movie_id") == F.lit(movie_id)))
