"""Data-quality checks and deduplication of the rating history and catalogue.

Each check is a grouped aggregate; joins against the catalogue run on per-movie
aggregates rather than on raw rating rows wherever the result allows. Checks of
(user, movie) pairs first deal the rows out by pair, in as many parts as keep a
task's memory the same however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import is_usable_rating
from cinerank.operators.joins import bounded_broadcast
from cinerank.operators.stats import usable_ratings

FULL_ROW = ["user_id", "movie_id", "rating", "rated_at"]
# Earliest possible sort position for a missing rating time.
_NULL_TIME_FIRST = -(2**63)
# Ratings that one task groups by pair, on average.
PART_ROWS = 500_000


def dealt_by_pair(ratings: DataFrame) -> DataFrame:
    """Ratings with all rows of a (user, movie) pair in one partition of about PART_ROWS rows.

    Grouping them by these two and any more columns moves no row again.
    """
    return ratings.repartition(max(1, -(-ratings.count() // PART_ROWS)), "user_id", "movie_id")


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Latest usable rating of each (user, movie) and the pair's row count.

    The latest row has the greatest ``rated_at`` (a missing time counts as
    earliest); on equal times the higher rating wins. One ``max`` over a
    struct keeps this a single partial-then-final aggregate.
    """
    order_key = F.coalesce(F.unix_micros("rated_at"), F.lit(_NULL_TIME_FIRST))
    best = F.max(F.struct(order_key.alias("t"), F.col("rating").alias("r"), F.col("rated_at").alias("ts")))
    return (
        usable_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(best.alias("_b"), F.count(F.lit(1)).alias("n_versions"))
        .select("user_id", "movie_id", F.col("_b.r").alias("rating"), F.col("_b.ts").alias("rated_at"), "n_versions")
    )


def repeated_rows(ratings: DataFrame) -> DataFrame:
    """Full rows occurring more than once and their number of copies.

    Spark's grouping treats nulls as equal and all NaNs as one value.
    """
    return (
        ratings.groupBy(*FULL_ROW)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs with two or more distinct usable rating values."""
    return (
        dealt_by_pair(usable_ratings(ratings))
        .groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("rating").alias("n_values"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("n_values") >= 2)
    )


def unknown_movie_ids(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct movie ids of ``ratings`` missing from the catalogue.

    The anti join runs on the distinct ids (a partial aggregate of one
    column), not on the rating rows.
    """
    ids = ratings.select("movie_id").distinct()
    return ids.join(catalogue.select("movie_id"), "movie_id", "left_anti")


def orphan_ratings(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per movie id missing from the catalogue: rows, raters, first rating time."""
    orphans = unknown_movie_ids(ratings, catalogue)
    rows = ratings.join(bounded_broadcast(orphans), "movie_id", "inner")
    return rows.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.min("rated_at").alias("first_rated_at"),
    )


def rating_quality(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rows of the rating history failing each quality check, and their share.

    The rows are dealt out by (user, movie) once, then grouped in steps: equal
    rows, pairs, movies. Each step adds up the counts of the one before, so the
    history is scanned and shuffled once and no step holds more than a part of it.
    """
    r = F.col("rating")
    c = F.col("c")
    usable = is_usable_rating("rating")
    in_range = usable & (r >= 0.5) & (r <= 5.0)
    before_2000 = F.unix_micros("rated_at") < F.lit(946684800 * 1_000_000)
    rows = dealt_by_pair(ratings).groupBy(*FULL_ROW).agg(F.count(F.lit(1)).alias("c"))

    def n(cond: Column, count: Column = c) -> Column:
        return F.coalesce(F.sum(F.when(cond, count)), F.lit(0))

    counts = {
        "total": n(F.lit(True)),
        "null_rating": n(r.isNull()),
        "nan_rating": n(r.isNotNull() & F.isnan(r)),
        "out_of_range": n(usable & ((r < 0.5) | (r > 5.0))),
        "not_half_star": n(in_range & (F.floor(r * 2) != r * 2)),
        "null_rated_at": n(F.col("rated_at").isNull()),
        "rated_at_before_2000": n(before_2000),
        "repeat_row": n(F.lit(True), c - 1),
    }
    value = F.when(usable, r)
    pairs = rows.groupBy("user_id", "movie_id").agg(
        *[count.alias(name) for name, count in counts.items()],
        n(usable).alias("usable"), (F.min(value) != F.max(value)).alias("rerated"),
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts]
    movies = pairs.groupBy("movie_id").agg(*sums, n(F.col("rerated"), F.col("usable")).alias("rerated_pair"))
    known = catalogue.select("movie_id", F.lit(True).alias("_known"))
    wide = movies.join(known, "movie_id", "left").agg(
        *sums, n(F.lit(True), F.col("rerated_pair")).alias("rerated_pair"),
        n(F.col("_known").isNull(), F.col("total")).alias("unknown_movie"),
    )
    names = [
        "null_rating", "nan_rating", "out_of_range", "not_half_star", "null_rated_at",
        "rated_at_before_2000", "unknown_movie", "repeat_row", "rerated_pair",
    ]
    stack = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) AS (check_name, n_rows)", "total").select(
        "check_name", "n_rows", (F.col("n_rows") / F.col("total")).alias("share")
    )


def duplicate_titles(catalogue: DataFrame) -> DataFrame:
    """Non-null titles used by two or more movies, with their ids ascending."""
    return (
        catalogue.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_movies"), F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("n_movies") >= 2)
    )


def catalogue_quality(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows failing each title or genre check."""
    t = F.col("title")
    trimmed = F.regexp_replace(t, " +\\z", "")
    shared = catalogue.where(t.isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("c")).agg(
        F.coalesce(F.sum(F.when(F.col("c") >= 2, F.col("c"))), F.lit(0)).alias("shared_title")
    )

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    row_level = catalogue.agg(
        n(t.isNull()).alias("null_title"),
        n(t == F.lit("")).alias("empty_title"),
        n((t != F.lit("")) & (t.startswith(" ") | t.endswith(" "))).alias("padded_title"),
        n(t.isNotNull() & ~trimmed.rlike("\\([0-9]{4}\\)\\z")).alias("no_year"),
        n(F.col("genres").isNull()).alias("null_genres"),
        n(F.col("genres") == F.lit("(no genres listed)")).alias("no_genres"),
    )
    names = ["null_title", "empty_title", "padded_title", "no_year", "shared_title", "null_genres", "no_genres"]
    stack = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in names)
    return row_level.crossJoin(shared).selectExpr(f"stack({len(names)}, {stack}) AS (check_name, n_rows)")


def new_user_check(new_ratings: DataFrame, history: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per new user: rows, movies, unknown movies, conflicting movies, known user.

    Known users are found by streaming the history's user ids against the
    broadcast (size-checked) list of new users, so the history is never
    shuffled for this check.
    """
    known_movies = catalogue.select("movie_id", F.lit(True).alias("_in_catalogue"))
    flagged = new_ratings.join(known_movies, "movie_id", "left")
    per_pair = flagged.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("rating").alias("n_values"),
        F.count(F.when(F.col("_in_catalogue").isNull(), 1)).alias("n_unknown"),
    )
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("n_unknown").alias("n_unknown_movies"),
        F.count(F.when(F.col("n_values") >= 2, 1)).alias("n_conflicts"),
    )
    users = new_ratings.select("user_id").distinct()
    seen = history.select("user_id").join(bounded_broadcast(users), "user_id", "inner").distinct()
    return per_user.join(seen.withColumn("known_user", F.lit(True)), "user_id", "left").select(
        "user_id",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "n_movies",
        F.col("n_unknown_movies").cast("bigint").alias("n_unknown_movies"),
        "n_conflicts",
        F.coalesce("known_user", F.lit(False)).alias("known_user"),
    )
