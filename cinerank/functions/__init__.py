"""Column expressions shared by the jobs."""

from cinerank.functions.columns import (
    SPLIT_NAMES,
    day_start,
    hour_start,
    is_usable_rating,
    leaderboard_order,
    split_bucket,
    split_name,
)

__all__ = [
    "SPLIT_NAMES",
    "day_start",
    "hour_start",
    "is_usable_rating",
    "leaderboard_order",
    "split_bucket",
    "split_name",
]
