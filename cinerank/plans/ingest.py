"""Ingest and upkeep of delivered rating and catalogue files.

The loads keep their state (loaded batches, ledgers, merged tables, running
totals) under the session's shared checkpoint folder, in a subfolder named
after the input location, so every job here can be rerun or restarted and
ends in the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.operators import incremental, merge
from cinerank.operators.ingest import FileLoad, movie_file_audit, rating_file_audit
from cinerank.operators.joins import bounded_broadcast
from cinerank.sources import lines as L
from cinerank.sources import store, tables

RATING_ROW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
MOVIE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
RATING_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("n_valid", T.LongType()),
        T.StructField("n_invalid", T.LongType()),
        T.StructField("n_users", T.LongType()),
        T.StructField("max_line_no", T.LongType()),
    ]
)


def _state(spark: SparkSession, data_dir: str, name: str) -> str:
    return store.state_dir(spark, "ingest", store.input_key(data_dir), name)


def rating_load(spark: SparkSession, data_dir: str) -> FileLoad:
    return FileLoad(
        _state(spark, data_dir, "rating_files"),
        L.with_parsed_ratings,
        L.RATING_COLUMNS,
        L.QUARANTINE_COLUMNS,
        rating_file_audit,
    )


def movie_load(spark: SparkSession, data_dir: str) -> FileLoad:
    return FileLoad(
        _state(spark, data_dir, "movie_files"),
        L.with_parsed_movies,
        L.MOVIE_COLUMNS,
        L.QUARANTINE_COLUMNS,
        movie_file_audit,
    )


def load_rating_files(spark: SparkSession, data_dir: str) -> FileLoad:
    """Load every rating file not loaded before and return the load."""
    load = rating_load(spark, data_dir)
    load.run(tables.rating_lines(spark, data_dir))
    return load


def load_movie_files(spark: SparkSession, data_dir: str) -> FileLoad:
    """Load every catalogue file not loaded before and return the load."""
    load = movie_load(spark, data_dir)
    load.run(tables.movie_lines(spark, data_dir))
    return load


def ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings of every valid delivered line, each file loaded once."""
    return load_rating_files(spark, data_dir).valid(spark, RATING_ROW_SCHEMA)


def rating_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rating lines the ingest rejected, with the reason."""
    return load_rating_files(spark, data_dir).rejected(spark, QUARANTINE_SCHEMA)


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log: one row per delivered rating file, written when it was loaded."""
    return load_rating_files(spark, data_dir).audit_log(spark, RATING_AUDIT_SCHEMA).select(
        *RATING_AUDIT_SCHEMA.fieldNames()
    )


def ingest_movie_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue records of every valid delivered line, each file loaded once."""
    return load_movie_files(spark, data_dir).valid(spark, MOVIE_ROW_SCHEMA)


def movie_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered catalogue lines the ingest rejected, with the reason."""
    return load_movie_files(spark, data_dir).rejected(spark, QUARANTINE_SCHEMA)


def rating_text_load(spark: SparkSession, folder: str) -> FileLoad:
    """The load of the rating text files that arrive in ``folder``."""
    return FileLoad(_state(spark, folder, "rating_texts"), L.with_parsed_ratings, L.RATING_COLUMNS, L.QUARANTINE_COLUMNS, rating_file_audit)


def movie_text_load(spark: SparkSession, folder: str) -> FileLoad:
    """The load of the catalogue text files that arrive in ``folder``."""
    return FileLoad(_state(spark, folder, "movie_texts"), L.with_parsed_movies, L.MOVIE_COLUMNS, L.QUARANTINE_COLUMNS, movie_file_audit)


def load_rating_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of every valid line in the ``UserID::MovieID::Rating::Timestamp`` files of ``folder``.

    Takes the files that arrived since the last load and returns the ratings of all loads.
    Invalid lines go to ``rating_text_load(...).rejected``.
    """
    load = rating_text_load(spark, folder)
    load.run_folder(spark, folder)
    return load.valid(spark, RATING_ROW_SCHEMA).select("user_id", "movie_id", "rating", "rated_at")


def load_movie_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows of every valid line in the ``MovieID::Title::Genres`` files of ``folder``.

    Works like ``load_rating_texts``; titles and genres stay exactly as written.
    """
    load = movie_text_load(spark, folder)
    load.run_folder(spark, folder)
    return load.valid(spark, MOVIE_ROW_SCHEMA).select("movie_id", "title", "genres")


def merge_rating_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating history with the loaded lines upserted, latest rating per pair.

    The merged table is written as a new committed version of the ratings
    table; a rerun recomputes the same rows from the history and the loaded
    lines and commits an identical version.
    """
    loaded = ingest_rating_files(spark, data_dir)
    merged = merge.merge_latest_ratings(tables.movie_ratings(spark, data_dir), loaded)
    return store.replace_table(merged, _state(spark, data_dir, "merged_ratings"))


def upsert_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue with the loaded lines applied, written as a new version."""
    loaded = ingest_movie_files(spark, data_dir)
    merged = merge.upsert_catalogue(tables.movies(spark, data_dir), loaded)
    return store.replace_table(merged, _state(spark, data_dir, "catalogue"))


def catalog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid catalogue line per movie, numbered in arrival order."""
    valid = L.valid_movie_lines(tables.movie_lines(spark, data_dir))
    w = Window.partitionBy("movie_id").orderBy("arrived_at", "source_file", "line_no")
    whole = Window.partitionBy("movie_id")
    return valid.select(
        "movie_id",
        F.row_number().over(w).alias("version"),
        "title",
        "genres",
        "arrived_at",
        "source_file",
        "line_no",
        (F.row_number().over(w) == F.count(F.lit(1)).over(whole)).alias("is_current"),
    )


def late_rating_lines(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Per rating file: valid lines made more than ``late_days`` before arrival."""
    parsed = L.with_parsed_ratings(tables.rating_lines(spark, data_dir))
    valid = F.col("reason").isNull()
    late = valid & (F.col("rated_at") < F.col("arrived_at") - F.make_dt_interval(F.lit(late_days)))
    future = valid & (F.col("rated_at") > F.col("arrived_at"))
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(future, 1)).alias("n_future"),
        F.min(F.when(valid, F.col("rated_at"))).alias("oldest_rated_at"),
    )


def unknown_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies named by valid rating lines that no catalogue source knows.

    Lines are first reduced to one row per movie, so the anti joins against
    the catalogue and the catalogue deliveries run on movie ids only.
    """
    valid = L.valid_rating_lines(tables.rating_lines(spark, data_dir))
    per_movie = valid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("user_id").alias("n_users"),
        F.min("arrived_at").alias("first_arrived_at"),
    )
    announced = L.valid_movie_lines(tables.movie_lines(spark, data_dir)).select("movie_id")
    return per_movie.join(tables.movies(spark, data_dir).select("movie_id"), "movie_id", "left_anti").join(
        announced, "movie_id", "left_anti"
    )


def first_seen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of valid rating lines who never occur in the rating history.

    The users of the lines (a size-checked broadcast) are matched against a
    stream of the history's user ids, so the history is never shuffled.
    """
    valid = L.valid_rating_lines(tables.rating_lines(spark, data_dir))
    per_user = valid.groupBy("user_id").agg(
        F.min("arrived_at").alias("first_arrived_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("movie_id").alias("n_movies"),
    )
    line_users = per_user.select("user_id")
    seen = tables.movie_ratings(spark, data_dir).select("user_id").join(
        bounded_broadcast(line_users), "user_id", "inner"
    ).distinct()
    return per_user.join(seen, "user_id", "left_anti")


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating files that repeat an earlier file line for line.

    Each file gets a fingerprint: its line count and two independent
    order-free sums of 64-bit hashes of (line_no, line). Files sharing a
    fingerprint form a group ordered by arrival, then name; every later
    file of a group is then checked line by line against the group's first
    file with an equi-join on (line_no, line), so only exact copies are
    reported. No file pairs are formed beyond one per file.
    """
    rows = tables.rating_lines(spark, data_dir)
    h1 = F.xxhash64("line_no", "line").cast("decimal(20,0)")
    h2 = F.hash("line", "line_no").cast("decimal(20,0)") * F.lit(4294967296) + F.crc32(F.col("line"))
    prints = rows.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h1).alias("h1"),
        F.sum(h2).alias("h2"),
    )
    group = Window.partitionBy("n_lines", "h1", "h2").orderBy("arrived_at", "source_file")
    ranked = prints.select(
        "source_file", "n_lines",
        F.first("source_file").over(group).alias("original_file"),
        F.row_number().over(group).alias("pos"),
    )
    candidates = ranked.where(F.col("pos") > 1).select("source_file", "original_file", "n_lines")
    copy_lines = rows.select("source_file", "line_no", "line").join(
        candidates.select("source_file", "original_file"), "source_file"
    )
    orig_lines = rows.select(
        F.col("source_file").alias("original_file"), "line_no", "line"
    )
    matched = copy_lines.join(orig_lines, ["original_file", "line_no", "line"]).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_matched")
    )
    return candidates.join(matched, "source_file").where(F.col("n_matched") == F.col("n_lines")).select(
        "source_file", "original_file", "n_lines"
    )


def incremental_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie totals kept current by folding in only newly delivered files."""
    return incremental.fold_files(
        _state(spark, data_dir, "line_totals"),
        tables.movie_ratings(spark, data_dir),
        store.files_key(spark, tables.table_path(data_dir, "movie_ratings")),
        tables.rating_lines(spark, data_dir),
        L.valid_rating_lines,
    )


# DuckDB statements stating what the jobs above return, over views named
# after the input tables; the tests compare each job with its statement.
_TRIM = "regexp_replace({}, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g')"
PARSED_RATING_LINES_SQL = f"""
(SELECT *,
   CASE WHEN n >= 3 AND regexp_full_match(f0, '[0-9]+') AND try_cast(f0 AS HUGEINT) BETWEEN 1 AND 2147483647
         AND regexp_full_match(f1, '[0-9]+') AND try_cast(f1 AS HUGEINT) BETWEEN 1 AND 2147483647
         AND regexp_full_match(f2, '[0-9]+(\\.[0-9]+)?') AND CAST(f2 AS DOUBLE) BETWEEN 0.5 AND 5.0
         AND (f3 IS NULL OR f3 = '' OR (regexp_full_match(f3, '[0-9]+') AND try_cast(f3 AS BIGINT) <= 253402300799999))
   THEN true ELSE false END AS ok
 FROM (SELECT source_file, line_no, line, arrived_at, len(f) AS n,
         {_TRIM.format('f[1]')} AS f0, {_TRIM.format('f[2]')} AS f1, {_TRIM.format('f[3]')} AS f2,
         CASE WHEN len(f) >= 4 THEN {_TRIM.format('f[4]')} END AS f3
       FROM (SELECT *, string_split(regexp_replace(line, '^' || chr(65279), ''), '::') AS f FROM rating_lines)))
"""

VALID_RATING_LINES_SQL = f"""
(SELECT source_file, line_no, CAST(f0 AS BIGINT) AS user_id, CAST(f1 AS BIGINT) AS movie_id,
        CAST(f2 AS DOUBLE) AS rating,
        CASE WHEN f3 IS NULL OR f3 = '' THEN NULL
             WHEN CAST(f3 AS BIGINT) >= 100000000000 THEN make_timestamp(CAST(f3 AS BIGINT) * 1000)
             ELSE make_timestamp(CAST(f3 AS BIGINT) * 1000000) END AS rated_at,
        arrived_at
 FROM {PARSED_RATING_LINES_SQL} WHERE ok)
"""

INGEST_RATING_FILES_SQL = f"SELECT * FROM {VALID_RATING_LINES_SQL}"

RATING_LINE_QUARANTINE_SQL = f"""
SELECT source_file, line_no, line FROM {PARSED_RATING_LINES_SQL} WHERE NOT ok
"""

INGEST_FILE_AUDIT_SQL = f"""
SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS n_lines, count(*) FILTER (WHERE ok) AS n_valid,
       count(*) FILTER (WHERE NOT ok) AS n_invalid,
       count(DISTINCT CASE WHEN ok THEN CAST(f0 AS BIGINT) END) AS n_users, max(line_no) AS max_line_no
FROM {PARSED_RATING_LINES_SQL} GROUP BY source_file
"""

PARSED_MOVIE_LINES_SQL = """
(SELECT *, n >= 2 AND regexp_full_match(f0, '[0-9]+') AND try_cast(f0 AS HUGEINT) >= 1 AS ok
 FROM (SELECT source_file, line_no, line, arrived_at, len(f) AS n, regexp_replace(f[1], '^ +| +$', '', 'g') AS f0,
              f[2] AS title, CASE WHEN len(f) >= 3 THEN f[3] END AS genres
       FROM (SELECT *, string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', ''), '::')
                       AS f FROM movie_lines)))
"""

VALID_MOVIE_LINES_SQL = f"""
(SELECT source_file, line_no, CAST(f0 AS BIGINT) AS movie_id, title, genres, arrived_at
 FROM {PARSED_MOVIE_LINES_SQL} WHERE ok)
"""

INGEST_MOVIE_FILES_SQL = f"SELECT * FROM {VALID_MOVIE_LINES_SQL}"

MOVIE_LINE_QUARANTINE_SQL = f"SELECT source_file, line_no, line FROM {PARSED_MOVIE_LINES_SQL} WHERE NOT ok"

MERGE_RATING_DROPS_SQL = f"""
SELECT user_id, movie_id,
       arg_max_null(rating, (coalesce(epoch_us(rated_at), -9223372036854775807), is_line,
               coalesce(epoch_us(arrived_at), -9223372036854775807), coalesce(source_file, ''),
               coalesce(line_no, -1), rating)) AS rating,
       arg_max_null(rated_at, (coalesce(epoch_us(rated_at), -9223372036854775807), is_line,
               coalesce(epoch_us(arrived_at), -9223372036854775807), coalesce(source_file, ''),
               coalesce(line_no, -1), rating)) AS rated_at
FROM (SELECT user_id, movie_id, rating, CAST(rated_at AS TIMESTAMP) AS rated_at, 0 AS is_line,
             CAST(NULL AS TIMESTAMP) AS arrived_at, CAST(NULL AS VARCHAR) AS source_file,
             CAST(NULL AS BIGINT) AS line_no
      FROM movie_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
      UNION ALL
      SELECT user_id, movie_id, rating, rated_at, 1, CAST(arrived_at AS TIMESTAMP), source_file, line_no
      FROM {VALID_RATING_LINES_SQL})
GROUP BY user_id, movie_id
"""

UPSERT_MOVIE_CATALOG_SQL = f"""
SELECT movie_id,
       arg_max_null(title, (is_line, coalesce(epoch_us(arrived_at), -9223372036854775807), coalesce(source_file, ''),
               coalesce(line_no, -1))) AS title,
       arg_max_null(genres, (is_line, coalesce(epoch_us(arrived_at), -9223372036854775807), coalesce(source_file, ''),
               coalesce(line_no, -1))) AS genres,
       max(arrived_at) AS updated_at
FROM (SELECT movie_id, title, genres, 0 AS is_line, CAST(NULL AS TIMESTAMPTZ) AS arrived_at,
             CAST(NULL AS VARCHAR) AS source_file, CAST(NULL AS BIGINT) AS line_no FROM movies
      UNION ALL
      SELECT movie_id, title, genres, 1, arrived_at, source_file, line_no FROM {VALID_MOVIE_LINES_SQL})
GROUP BY movie_id
"""

CATALOG_VERSIONS_SQL = f"""
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY arrived_at, source_file, line_no) AS INTEGER)
         AS version,
       title, genres, arrived_at, source_file, line_no,
       row_number() OVER (PARTITION BY movie_id ORDER BY arrived_at, source_file, line_no)
         = count(*) OVER (PARTITION BY movie_id) AS is_current
FROM {VALID_MOVIE_LINES_SQL}
"""

LATE_RATING_LINES_SQL = f"""
WITH v AS (SELECT * FROM {VALID_RATING_LINES_SQL})
SELECT r.source_file, count(*) AS n_lines, count(v.line_no) AS n_valid,
       count(*) FILTER (WHERE v.rated_at < CAST(v.arrived_at AS TIMESTAMP) - INTERVAL 30 DAY) AS n_late,
       count(*) FILTER (WHERE v.rated_at > CAST(v.arrived_at AS TIMESTAMP)) AS n_future,
       min(v.rated_at) AS oldest_rated_at
FROM rating_lines r LEFT JOIN v USING (source_file, line_no) GROUP BY r.source_file
"""

UNKNOWN_MOVIE_LINES_SQL = f"""
SELECT movie_id, count(*) AS n_lines, count(DISTINCT user_id) AS n_users, min(arrived_at) AS first_arrived_at
FROM {VALID_RATING_LINES_SQL}
WHERE movie_id NOT IN (SELECT movie_id FROM movies)
  AND movie_id NOT IN (SELECT movie_id FROM {VALID_MOVIE_LINES_SQL})
GROUP BY movie_id
"""

FIRST_SEEN_USERS_SQL = f"""
SELECT user_id, min(arrived_at) AS first_arrived_at, count(*) AS n_lines, count(DISTINCT movie_id) AS n_movies
FROM {VALID_RATING_LINES_SQL} WHERE user_id NOT IN (SELECT user_id FROM movie_ratings) GROUP BY user_id
"""

REDELIVERED_FILES_SQL = """
WITH f AS (SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS n_lines,
                  string_agg(line_no || ':' || hex(line), ',' ORDER BY line_no) AS body
           FROM rating_lines GROUP BY source_file),
r AS (SELECT *, first_value(source_file) OVER (PARTITION BY body ORDER BY arrived_at, source_file) AS original_file,
             row_number() OVER (PARTITION BY body ORDER BY arrived_at, source_file) AS pos FROM f)
SELECT source_file, original_file, n_lines FROM r WHERE pos > 1
"""

INCREMENTAL_MOVIE_STATS_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating, max(arrived_at) AS last_arrived_at
FROM (SELECT movie_id, rating, CAST(NULL AS TIMESTAMPTZ) AS arrived_at FROM movie_ratings
      WHERE rating IS NOT NULL AND NOT isnan(rating)
      UNION ALL SELECT movie_id, rating, arrived_at FROM {VALID_RATING_LINES_SQL})
GROUP BY movie_id
"""
