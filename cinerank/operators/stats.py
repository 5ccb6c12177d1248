"""Rating statistics: per-movie and per-user aggregates and ranked lists.

Every aggregate is a single ``groupBy().agg()`` so Spark runs a partial
(map-side) aggregate before the shuffle. That matters because one featured
movie holds about a tenth of all ratings: after the partial aggregate it is
one row per task, not a tenth of the table in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import is_usable_rating, leaderboard_order, month_start
from cinerank.operators.joins import bounded_broadcast


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is neither null nor NaN; repeats and odd values stay."""
    return ratings.where(is_usable_rating("rating"))


def movie_stats(ratings: DataFrame, key: str = "movie_id") -> DataFrame:
    """Row count and mean rating per movie over usable ratings."""
    return (
        usable_ratings(ratings)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    )


def titled_stats(stats: DataFrame, catalogue: DataFrame, key: str = "movie_id") -> DataFrame:
    """Statistics joined to catalogue titles; only movies in both remain."""
    return stats.join(catalogue.select(key, "title"), key, "inner").select(
        key, "title", "n_ratings", "avg_rating"
    )


def above_support(df: DataFrame, more_than: int) -> DataFrame:
    """Rows with strictly more than ``more_than`` ratings."""
    return df.where(F.col("n_ratings") > F.lit(more_than))


def rank_leaderboard(stats: DataFrame, catalogue: DataFrame, more_than: int, k: int, key: str = "movie_id") -> DataFrame:
    """Leaderboard of per-movie ``n_ratings, avg_rating`` rows, numbered in ``leaderboard_rank``.

    Catalogue movies with more than ``more_than`` ratings, ordered by the
    average rounded to three decimals (half to even) descending, then the
    title descending with nulls last, then the id, so ties never depend on
    row order. Only k rows reach the final numbering step.
    """
    ranked = above_support(titled_stats(stats, catalogue, key), more_than)
    order = leaderboard_order("avg_rating", "title", key)
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("leaderboard_rank"),
        key,
        "title",
        "avg_rating",
        "n_ratings",
    )


def top_rated(
    ratings: DataFrame,
    catalogue: DataFrame,
    more_than: int = 500,
    k: int = 20,
    key: str = "movie_id",
) -> DataFrame:
    """Best-average movies with enough ratings (see ``rank_leaderboard``)."""
    return rank_leaderboard(movie_stats(ratings, key), catalogue, more_than, k, key)


def ratings_by_movie(ratings: DataFrame) -> DataFrame:
    """All usable ratings of each movie as one ascending list.

    Tasks count how often each movie got each value, and only these counts are shuffled and
    sorted, so the featured movie costs no more than others until its list is written out.
    """
    counts = usable_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).cast("int").alias("n"))
    values = counts.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("rating", "n"))).alias("values"))
    return values.select("movie_id", F.flatten(F.transform("values", lambda v: F.array_repeat(v["rating"], v["n"]))).alias("ratings"))


def global_mean(ratings: DataFrame) -> DataFrame:
    """Mean of all rows (not of movie means) and the row count."""
    return ratings.agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings")
    )


def user_stats(ratings: DataFrame) -> DataFrame:
    """Activity per user over usable ratings."""
    return (
        usable_ratings(ratings)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.countDistinct("movie_id").alias("n_movies"),
            F.avg("rating").alias("avg_rating"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value (null and NaN each one group) and share."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"))
    total = ratings.select(F.count(F.lit(1))).scalar()
    return counts.select("rating", "n_rows", (F.col("n_rows") / total).alias("share"))


def most_rated(ratings: DataFrame, catalogue: DataFrame, k: int = 20) -> DataFrame:
    """The k movies with most usable ratings, with their share of all of them."""
    stats = movie_stats(ratings).select("movie_id", "n_ratings")
    order = [F.col("n_ratings").desc(), F.col("movie_id").asc()]
    top = stats.orderBy(*order).limit(k)
    total = usable_ratings(ratings).select(F.count(F.lit(1))).scalar()
    titled = top.join(catalogue.select("movie_id", "title"), "movie_id", "left")
    return titled.select(
        F.row_number().over(Window.orderBy(*order)).alias("count_rank"),
        "movie_id",
        "title",
        "n_ratings",
        (F.col("n_ratings") / total).alias("share"),
    )


def most_active(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The k users with most rows of any rating value."""
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    order = [F.col("n_ratings").desc(), F.col("user_id").asc()]
    return counts.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).alias("activity_rank"), "user_id", "n_ratings"
    )


def support_counts(ratings: DataFrame, catalogue: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Catalogue movies with strictly more ratings than each threshold."""
    per_movie = catalogue.select("movie_id").join(
        movie_stats(ratings).select("movie_id", "n_ratings"), "movie_id", "left"
    ).select(F.coalesce("n_ratings", F.lit(0)).alias("n"))
    aggs = [F.count(F.when(F.col("n") > F.lit(t), 1)).alias(f"t{i}") for i, t in enumerate(thresholds)]
    wide = per_movie.agg(*aggs)
    stack = ", ".join(f"CAST({t} AS BIGINT), t{i}" for i, t in enumerate(thresholds))
    return wide.selectExpr(f"stack({len(thresholds)}, {stack}) AS (more_than, n_movies)")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named DataFrame, one row per name."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("name"), "n_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def genre_stats(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rated movies, ratings and their mean per genre, also with every movie weighing the same.

    Ratings are summed per movie first, so only one row per movie meets its genres. A genre
    that a movie names twice counts once; ``(no genres listed)`` is a genre like any other.
    """
    per_movie = movie_stats(ratings).join(catalogue.select("movie_id", "genres"), "movie_id")
    names = F.array_distinct(F.filter(F.split("genres", r"\|"), lambda name: name != ""))
    return (
        per_movie.select(F.explode(names).alias("genre"), "n_ratings", "avg_rating")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.sum("n_ratings").alias("n_ratings"),
            (F.sum(F.col("n_ratings") * F.col("avg_rating")) / F.sum("n_ratings")).alias("avg_rating"),
            F.avg("avg_rating").alias("avg_movie_rating"),
        )
    )


def monthly_stats(ratings: DataFrame) -> DataFrame:
    """Rating count and mean per movie and UTC month of the rating; rows without a time are left out."""
    dated = usable_ratings(ratings).where("rated_at is not null")
    return dated.groupBy("movie_id", month_start("rated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def user_bias(ratings: DataFrame) -> DataFrame:
    """Each user's mean deviation from the means of the movies they rated.

    The movies' means are a small side that is checked and sent to the ratings, so the featured
    movie's rows stay where they are. Deviations below 1e-9 are rounding errors and count as 0.
    """
    means = movie_stats(ratings).select("movie_id", "avg_rating")
    deviations = usable_ratings(ratings).join(bounded_broadcast(means), "movie_id")
    found = deviations.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(F.col("rating") - F.col("avg_rating")).alias("bias"))
    return found.select("user_id", "n_ratings", F.when(F.abs("bias") < 1e-9, 0.0).otherwise(F.col("bias")).alias("rating_bias"))
