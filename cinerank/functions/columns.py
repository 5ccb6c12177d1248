"""Column expressions used across the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the three splits, in bucket order.
SPLIT_NAMES = ("train", "validation", "test")

# Default split: ten hash buckets, 0-5 train, 6-7 validation, 8-9 test.
DEFAULT_SPLIT_WEIGHTS = (6, 2, 2)
DEFAULT_SPLIT_SEED = 2


def is_usable_rating(rating: Column | str = "rating") -> Column:
    """True when the rating is neither null nor NaN."""
    c = F.col(rating) if isinstance(rating, str) else rating
    return c.isNotNull() & ~F.isnan(c)


def split_bucket(
    user: Column | str = "user_id",
    movie: Column | str = "movie_id",
    seed: int = DEFAULT_SPLIT_SEED,
    n_buckets: int = 10,
) -> Column:
    """Hash bucket of a (user, movie) pair.

    The first eight hex digits of md5('SEED:USER:MOVIE'), read as an
    unsigned number, modulo ``n_buckets``. It depends only on the pair, so
    every repeat of a pair lands in the same bucket and the assignment does
    not change with partitioning or row order.
    """
    u = F.col(user) if isinstance(user, str) else user
    m = F.col(movie) if isinstance(movie, str) else movie
    text = F.concat_ws(":", F.lit(str(seed)), u.cast("string"), m.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(n_buckets)).cast("int")


def split_name(bucket: Column, weights: Sequence[int] = DEFAULT_SPLIT_WEIGHTS) -> Column:
    """Map a bucket in ``[0, sum(weights))`` to train, validation or test."""
    if len(weights) != len(SPLIT_NAMES):
        raise ValueError("weights needs one entry per split")
    expr = None
    upper = 0
    for name, w in zip(SPLIT_NAMES, weights):
        upper += int(w)
        cond = bucket < F.lit(upper)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def leaderboard_order(avg: str = "avg_rating", title: str = "title", key: str = "movie_id") -> list[Column]:
    """Sort order of the leaderboard.

    The average rounded to three decimals with exact halves to even,
    descending; then the title descending by code point with nulls last;
    then the id ascending so that ties never depend on row order.
    """
    return [
        F.bround(F.col(avg), 3).desc(),
        F.col(title).desc_nulls_last(),
        F.col(key).asc(),
    ]


def day_start(ts: Column | str) -> Column:
    """Midnight UTC of a timestamp's day, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(c)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(86400)))


def hour_start(ts: Column | str) -> Column:
    """Start of a timestamp's UTC hour, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(c)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def month_start(ts: Column | str) -> Column:
    """First day of a timestamp's UTC month, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(c) / 86_400_000_000).cast("int")), "month")
