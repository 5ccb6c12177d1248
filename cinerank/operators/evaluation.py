"""Error measures: squared errors, RMSE, the mean baseline and cold starts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.operators.joins import bounded_broadcast
from cinerank.operators.stats import global_mean


def standin_prediction(user: str = "user_id", item: str = "movie_id") -> Column:
    """Fixed stand-in score 1 + ((user*31 + item*17) mod 257) / 64.

    Used in place of a model to check the scoring plumbing exactly; every
    value is exact in binary floating point.
    """
    raw = (F.col(user).cast("bigint") * 31 + F.col(item).cast("bigint") * 17) % 257
    return F.lit(1.0) + raw.cast("double") / F.lit(64.0)


def standin_scores(users: np.ndarray, movies: np.ndarray) -> np.ndarray:
    """``standin_prediction`` of every user for every movie, from columns of their ids."""
    return 1 + (users * 31 + movies.T * 17) % 257 / 64


def prediction_errors(
    predictions: DataFrame, actuals: DataFrame, keys: tuple[str, str] = ("user_id", "movie_id")
) -> DataFrame:
    """Each prediction matched to each actual rating of the same pair.

    An inner equi-join: unmatched rows on either side give nothing and a
    pair present n times on both sides gives n*n rows.
    """
    k = list(keys)
    joined = predictions.select(*k, "prediction").join(actuals.select(*k, "rating"), k, "inner")
    return joined.withColumn("squared_error", F.pow(F.col("prediction") - F.col("rating"), 2))


def rmse(predictions: DataFrame, actuals: DataFrame, keys: tuple[str, str] = ("user_id", "movie_id")) -> DataFrame:
    """Root mean squared error over matched rows and their number.

    With no matched rows the error is null and the count 0.
    """
    return prediction_errors(predictions, actuals, keys).agg(
        F.sqrt(F.avg("squared_error")).alias("rmse"), F.count(F.lit(1)).alias("n_scored")
    )


def rmse_of_scored(scored: DataFrame) -> DataFrame:
    """RMSE of rows that already carry ``prediction`` and ``rating``."""
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("n_scored"),
    )


def mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Error of predicting the training mean for every test row, each once."""
    mean = global_mean(train).select("mean_rating").scalar()
    return test.agg(
        mean.alias("mean_rating"),
        F.sqrt(F.avg(F.pow(mean - F.col("rating"), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("n_scored"),
    )


def offset_baselines(train: DataFrame, test: DataFrame, shrinkage: float = 10.0) -> DataFrame:
    """Test error of the training mean plus offsets for users, for movies, and for both.

    A movie's offset is the sum of its ratings' distances from the mean, divided by their number
    plus ``shrinkage``; a user's offset does the same with what mean and movie leave. Users and
    movies without training ratings have none. Returns baseline, rmse and n_scored.
    """
    mean = global_mean(train).select("mean_rating").scalar()
    rest = F.col("rating") - mean
    shrunk = lambda left: F.sum(left) / (F.count(F.lit(1)) + shrinkage)
    movies = bounded_broadcast(train.groupBy("movie_id").agg(shrunk(rest).alias("movie_offset")))
    users = train.join(movies, "movie_id").groupBy("user_id").agg(shrunk(rest - F.col("movie_offset")).alias("user_offset"))
    known = test.join(movies, "movie_id", "left").join(users, "user_id", "left").na.fill(0.0, ["movie_offset", "user_offset"])
    offsets = {"user": F.col("user_offset"), "movie": F.col("movie_offset"), "movie_and_user": F.col("movie_offset") + F.col("user_offset")}
    error = lambda offset: F.sqrt(F.avg((rest - offset) ** 2))
    wide = known.agg(F.count(F.lit(1)).alias("n_scored"), *[error(offset).alias(name) for name, offset in offsets.items()])
    return wide.unpivot("n_scored", list(offsets), "baseline", "rmse").select("baseline", "rmse", "n_scored")


def cold_start_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct test pairs whose user or movie never occurs in training."""
    users = train.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    items = train.select("movie_id").distinct().withColumn("_known_movie", F.lit(True))
    pairs = test.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n_rows"))
    flagged = pairs.join(users, "user_id", "left").join(items, "movie_id", "left").select(
        "user_id",
        "movie_id",
        F.col("_known_user").isNull().alias("unknown_user"),
        F.col("_known_movie").isNull().alias("unknown_movie"),
        "n_rows",
    )
    return flagged.where(F.col("unknown_user") | F.col("unknown_movie"))


def split_baseline(split: DataFrame) -> DataFrame:
    """Split sizes, training mean and the mean baseline's test RMSE, in one row."""
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    sizes = split.agg(
        *[F.count(F.when(F.col("split") == name, 1)).alias(f"n_{name}") for name in ("train", "validation", "test")]
    )
    base = mean_baseline(train, test).select(
        F.col("mean_rating").alias("train_mean"), F.col("rmse").alias("baseline_rmse")
    )
    return sizes.crossJoin(base)


def list_quality(lists: DataFrame, liked: DataFrame, k: int) -> DataFrame:
    """How well lists of ``k`` movies hit what users liked, in one row.

    ``lists`` and ``liked`` hold distinct (user_id, movie_id). Over all users of ``liked``,
    avg_precision is the mean of listed liked movies / k, and avg_recall that of listed liked
    movies / liked movies.
    """
    # The lists hold many more rows than what users liked, and a hash join need not sort them.
    hits = lists.select("user_id", "movie_id").join(liked.hint("shuffle_hash"), ["user_id", "movie_id"], "left_semi")
    n_hits = hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_hits"))
    per_user = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_liked")).join(n_hits, "user_id", "left")
    return per_user.na.fill(0, ["n_hits"]).agg(
        F.count(F.lit(1)).alias("n_users"), F.avg(F.col("n_hits") / k).alias("avg_precision"), F.avg(F.col("n_hits") / F.col("n_liked")).alias("avg_recall")
    )
