"""Join helpers: size-checked broadcasts and the candidate set of a recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join ships whole to every executor. A few
# million narrow rows stay well under the broadcast size limit.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The row count is measured (one small job over a side that is expected
    to be small), so the hint never ships an unbounded table; above the
    limit ``df`` is returned unmarked and the planner shuffles both sides.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def semi_by_small(big: DataFrame, small_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``big`` whose keys occur in ``small_keys``.

    Written as an inner join against the distinct small keys so the small
    side can be the broadcast build side and the big side streams through
    without a shuffle (a left semi join can only build its right side).
    """
    distinct = small_keys.select(*keys).distinct()
    return big.join(bounded_broadcast(distinct), keys, "inner")


# Target users that are paired with a movie at once.
GROUP_USERS = 4096


def unrated_pairs(users: DataFrame, catalogue: DataFrame, known: DataFrame) -> DataFrame:
    """Every (user, movie) of ``users`` x ``catalogue`` with no row in ``known``.

    The candidate set is by definition the product of the target users and
    the catalogue, so its size is |users| x |movies|, but none of these rows is
    shuffled: each movie first gets the list of target users who rated it, and
    is then paired with (size-checked, broadcast) groups of the others. The pairs
    stay partitioned by movie, so that joins on the movie need not move them either.
    """
    targets = users.select("user_id").distinct()
    rated = semi_by_small(known.select("user_id", "movie_id"), targets, ["user_id"])
    raters = rated.groupBy("movie_id").agg(F.collect_set(F.col("user_id").cast(users.schema["user_id"].dataType)).alias("raters"))
    groups = -(-targets.count() // GROUP_USERS) or 1
    # Lists leave out nulls, but not structs that hold one.
    grouped = targets.groupBy(F.pmod(F.xxhash64("user_id"), F.lit(groups))).agg(F.collect_list(F.struct("user_id"))["user_id"].alias("users"))
    tasks = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    movies = catalogue.select("movie_id").repartition(tasks, "movie_id").join(raters, "movie_id", "left")
    others = F.when(F.col("raters").isNull(), F.col("users")).otherwise(F.array_except("users", "raters"))
    pairs = movies.crossJoin(bounded_broadcast(grouped, BROADCAST_MAX_ROWS // GROUP_USERS)).select("movie_id", F.explode(others).alias("user_id"))
    return pairs.select("user_id", "movie_id")
