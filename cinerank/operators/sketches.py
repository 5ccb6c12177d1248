"""Approximate aggregates with bounded memory per task.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) or, per
group, theta sketches, which are exact for small groups; medians use its Greenwald-Khanna quantile summary (``percentile_approx``); all
keep a fixed-size summary per group and merge summaries across tasks.

Heavy hitters use mergeable Misra-Gries summaries: every task folds its
rows, one Arrow batch at a time, into at most ``capacity`` counters; when
the counters overflow, the (capacity + 1)-th largest count is subtracted
from all of them and the ``capacity`` largest stay, also at zero. Each estimate then
undercounts by at most (rows of the task) / (capacity + 1), so the summed
estimates of all tasks undercount by at most N / (capacity + 1). The
per-task summaries are small and are added up with an ordinary grouped
aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.stats import usable_ratings


def _shrink(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    if len(keys) <= capacity:
        return keys, counts
    order = np.lexsort([keys, -counts])
    keep = np.sort(order[:capacity])
    return keys[keep], counts[keep] - counts[order[capacity]]


def misra_gries(capacity: int):
    """``mapInPandas`` function folding ``movie_id`` batches into a summary."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = np.empty(0, dtype=np.int64)
        counts = np.empty(0, dtype=np.int64)
        for batch in batches:
            ids = batch["movie_id"].to_numpy(dtype=np.int64)
            if len(ids) == 0:
                continue
            merged_keys, inverse = np.unique(np.concatenate([keys, ids]), return_inverse=True)
            weights = np.concatenate([counts, np.ones(len(ids), dtype=np.int64)])
            merged_counts = np.bincount(inverse, weights=weights).astype(np.int64)
            keys, counts = _shrink(merged_keys, merged_counts, capacity)
        yield pd.DataFrame({"movie_id": keys, "estimate": counts})

    return fold


def approx_most_rated(ratings: DataFrame, k: int = 20, capacity: int = 2000) -> DataFrame:
    """The k movies with the largest estimated usable-rating counts."""
    summaries = usable_ratings(ratings).select("movie_id").mapInPandas(
        misra_gries(capacity), "movie_id bigint, estimate bigint"
    )
    totals = summaries.groupBy("movie_id").agg(F.sum("estimate").alias("approx_ratings"))
    order = [F.col("approx_ratings").desc(), F.col("movie_id").asc()]
    return totals.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).alias("count_rank"),
        "movie_id",
        F.col("approx_ratings").cast("bigint").alias("approx_ratings"),
    )


def approx_raters_per_movie(ratings: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct raters per movie over usable ratings.

    One theta sketch per movie, merged across tasks: exact up to ``2 ** log_entries``
    raters, within about 1 % beyond.
    """
    raters = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_entries))
    return usable_ratings(ratings).groupBy("movie_id").agg(raters.alias("approx_users"))


def approx_median_per_movie(ratings: DataFrame, accuracy: int = 500) -> DataFrame:
    """Exact usable-rating count and approximate median rating per movie."""
    return usable_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
    )


def approx_distinct(ratings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct users, movies and (user, movie) pairs over all rows."""
    return ratings.agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.approx_count_distinct("movie_id", rsd).alias("approx_movies"),
        F.approx_count_distinct(F.xxhash64("user_id", "movie_id"), rsd).alias("approx_pairs"),
    )
