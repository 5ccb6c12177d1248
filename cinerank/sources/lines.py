"""Parsers for delivered rating and catalogue file lines.

Both parsers are plain column expressions (split, regular expressions and
safe casts), so parsing runs inside generated JVM code and a malformed line
turns into a rejection reason instead of a failed job.

Rating lines look like ``UserID::MovieID::Rating::Timestamp``:

- one leading byte-order mark (U+FEFF) is removed, the line is split on the
  literal ``::`` and spaces, tabs and carriage returns are trimmed around
  every field;
- at least three fields; user and movie ids are plain decimal integers from
  1 to 2147483647; the rating is a plain decimal number (digits, optionally
  a point and more digits) from 0.5 to 5.0;
- the optional fourth field is epoch seconds, or epoch milliseconds when it
  is 10^11 or more; absent or empty means an unknown time; fields after the
  fourth are ignored.

Catalogue lines look like ``MovieID::Title::Genres``:

- one leading byte-order mark and one trailing carriage return are removed
  and the line is split on the literal ``::``;
- at least two fields, and the first, trimmed of spaces, is a plain decimal
  integer of at least 1;
- the title is the second field exactly as written (quotes, spaces and an
  empty title kept) and the genres the third field, or null when absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"
MAX_ID = 2147483647
# Epoch values at or above this are read as milliseconds.
MILLIS_FROM = 10**11
# The last millisecond of the year 9999.
MAX_MILLIS = 253_402_300_799_999

_DIGITS = r"^[0-9]+\z"
_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"

RATING_COLUMNS = [
    "source_file",
    "line_no",
    "user_id",
    "movie_id",
    "rating",
    "rated_at",
    "arrived_at",
]
MOVIE_COLUMNS = ["source_file", "line_no", "movie_id", "title", "genres", "arrived_at"]
QUARANTINE_COLUMNS = ["source_file", "line_no", "line", "reason"]


def _strip_bom(c: Column) -> Column:
    return F.when(c.startswith(BOM), F.substring(c, 2, 1 << 30)).otherwise(c)


def _trim_blank(c: Column) -> Column:
    """Trim spaces, tabs and carriage returns at both ends."""
    return F.btrim(c, F.lit(" \t\r"))


def _int_or_null(text: str, is_digits: str) -> Column:
    return F.when(F.col(is_digits), F.col(text).try_cast("bigint"))


def _with_fields(rows: DataFrame, columns: list[str], *fields: Column) -> DataFrame:
    """``columns`` and the parsed ``fields``, as the one element of a list that is unpacked.

    A filter on a field then runs after the parse. It would otherwise be moved ahead of it, with
    the whole parse written out again for every mention of a field.
    """
    return rows.select(*columns, F.inline(F.array(F.struct(*fields))))


# Parsing runs as a few stacked projections, each computing its columns
# once: the optimizer does not merge a projection into the next when that
# would repeat a costly expression (split, trim, regular expression), so
# every line is split, trimmed and matched exactly once per field.
def with_parsed_ratings(lines: DataFrame) -> DataFrame:
    """Lines with the parsed rating fields and ``reason``, the first failed check.

    ``reason`` is null for a valid line; the typed fields are set only then.
    """
    c = F.col
    s = lines.select("*", _strip_bom(c("line")).alias("_t"))
    s = s.select("*", F.split(c("_t"), "::", -1).alias("_fs"))
    s = s.select(
        "*",
        F.size("_fs").alias("_n"),
        _trim_blank(F.get(c("_fs"), F.lit(0))).alias("_f0"),
        _trim_blank(F.get(c("_fs"), F.lit(1))).alias("_f1"),
        _trim_blank(F.get(c("_fs"), F.lit(2))).alias("_f2"),
        F.when(F.size("_fs") >= 4, _trim_blank(F.get(c("_fs"), F.lit(3)))).alias("_f3"),
    )
    s = s.select(
        "*",
        c("_f0").rlike(_DIGITS).alias("_d0"),
        c("_f1").rlike(_DIGITS).alias("_d1"),
        c("_f2").rlike(_DECIMAL).alias("_d2"),
        c("_f3").rlike(_DIGITS).alias("_d3"),
    )
    s = s.select(
        "*",
        _int_or_null("_f0", "_d0").alias("_u"),
        _int_or_null("_f1", "_d1").alias("_m"),
        F.when(c("_d2"), c("_f2").try_cast("double")).alias("_r"),
        _int_or_null("_f3", "_d3").alias("_e"),
        (c("_f3").isNotNull() & (c("_f3") != F.lit(""))).alias("_has_time"),
    )
    u, m, r, e = c("_u"), c("_m"), c("_r"), c("_e")
    reason = (
        F.when(F.trim(c("_t")) == F.lit(""), F.lit("empty line"))
        .when(c("_n") < 3, F.lit("fewer than three fields"))
        .when(~c("_d0"), F.lit("user id is not a plain integer"))
        .when(u.isNull() | (u < 1) | (u > MAX_ID), F.lit("user id out of range"))
        .when(~c("_d1"), F.lit("movie id is not a plain integer"))
        .when(m.isNull() | (m < 1) | (m > MAX_ID), F.lit("movie id out of range"))
        .when(~c("_d2"), F.lit("rating is not a plain decimal"))
        .when(r.isNull() | (r < 0.5) | (r > 5.0), F.lit("rating out of range"))
        .when(c("_has_time") & e.isNull(), F.lit("timestamp is not a plain integer"))
        .when(c("_has_time") & (e > MAX_MILLIS), F.lit("timestamp out of range"))
    )
    s = s.select("*", reason.alias("_reason"))
    valid = c("_reason").isNull()
    rated_at = F.when(
        c("_has_time") & (e <= MAX_MILLIS),
        F.when(e >= MILLIS_FROM, F.timestamp_millis(e)).otherwise(F.timestamp_seconds(e)),
    )
    return _with_fields(
        s, lines.columns,
        F.when(valid, u).alias("user_id"),
        F.when(valid, m).alias("movie_id"),
        F.when(valid, r).alias("rating"),
        F.when(valid, rated_at).alias("rated_at"),
        c("_reason").alias("reason"),
    )


def with_parsed_movies(lines: DataFrame) -> DataFrame:
    """Lines with the parsed catalogue fields and ``reason``, the failed check."""
    c = F.col
    s = lines.select("*", F.regexp_replace(_strip_bom(c("line")), r"\r\z", "").alias("_t"))
    s = s.select("*", F.split(c("_t"), "::", -1).alias("_fs"))
    s = s.select("*", F.size("_fs").alias("_n"), F.btrim(F.get(c("_fs"), F.lit(0)), F.lit(" ")).alias("_f0"))
    s = s.select("*", c("_f0").rlike(_DIGITS).alias("_d0"))
    s = s.select("*", _int_or_null("_f0", "_d0").alias("_id"))
    movie = c("_id")
    reason = (
        F.when(c("_t") == F.lit(""), F.lit("empty line"))
        .when(c("_n") < 2, F.lit("no '::' separator"))
        .when(~c("_d0"), F.lit("movie id is not a plain integer"))
        .when(movie.isNull() | (movie < 1), F.lit("movie id out of range"))
    )
    s = s.select("*", reason.alias("_reason"))
    valid = c("_reason").isNull()
    return _with_fields(
        s, lines.columns,
        F.when(valid, movie).alias("movie_id"),
        F.when(valid, F.get(c("_fs"), F.lit(1))).alias("title"),
        F.when(valid & (c("_n") >= 3), F.get(c("_fs"), F.lit(2))).alias("genres"),
        c("_reason").alias("reason"),
    )


def valid_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed ratings of the valid rating lines, one row per line."""
    return with_parsed_ratings(lines).where(F.col("reason").isNull()).select(*RATING_COLUMNS)


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Rating lines that fail a check, with the first failed check."""
    return with_parsed_ratings(lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def valid_movie_lines(lines: DataFrame) -> DataFrame:
    """Typed catalogue records of the valid catalogue lines."""
    return with_parsed_movies(lines).where(F.col("reason").isNull()).select(*MOVIE_COLUMNS)


def rejected_movie_lines(lines: DataFrame) -> DataFrame:
    """Catalogue lines that fail a check, with the failed check."""
    return with_parsed_movies(lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
