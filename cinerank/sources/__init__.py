"""Table readers with declared schemas, line parsers and job state storage."""

from cinerank.sources.tables import (
    SCHEMAS,
    movie_lines,
    movie_ratings,
    movies,
    new_user_ratings,
    rating_lines,
    read_table,
    table_path,
)

__all__ = [
    "SCHEMAS",
    "movie_lines",
    "movie_ratings",
    "movies",
    "new_user_ratings",
    "rating_lines",
    "read_table",
    "table_path",
]
