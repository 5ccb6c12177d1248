"""Running per-movie rating totals folded forward file by file.

The stored state is one small table per version: per movie the row count,
the rating sum and the latest arrival of a contributing line, plus the list
of files already folded in. A run folds only files missing from that list,
adding their per-movie count and sum to the stored totals, and commits the
new totals and file list together under one marker. The history's totals
are stored apart and read again only when the history has changed; other runs
touch only the new lines and the totals, whose size is bounded by the
catalogue, not by the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.stats import usable_ratings
from cinerank.sources import store


def _delta(valid_lines: DataFrame) -> DataFrame:
    return valid_lines.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def _totals_of(history: DataFrame) -> DataFrame:
    return usable_ratings(history).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        F.lit(None).cast("timestamp").alias("last_arrived_at"),
    )


def _sum_of(totals: DataFrame) -> DataFrame:
    return totals.groupBy("movie_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
        F.max("last_arrived_at").alias("last_arrived_at"),
    )


def fold_files(root: str, history: DataFrame, history_key: str, lines: DataFrame, parse_valid) -> DataFrame:
    """Totals of ``history`` and every file of ``lines``, each file folded once into those at ``root``.

    ``history_key`` changes with the history's files. ``parse_valid`` turns raw lines into valid
    typed rating rows. Returns the current totals with ``avg_rating``. Each version is written to
    a fresh attempt folder and counts once its commit marker exists.
    """
    spark = lines.sparkSession
    of_history = store.materialize(_totals_of(history), f"{root}/history={history_key}")
    versions = store.finished_numbered(spark, root, "v", store.COMMIT_MARKER)
    if not versions:
        empty = store.new_attempt(f"{root}/v=0")
        of_history.limit(0).write.mode("errorifexists").parquet(f"{empty}/totals")
        spark.createDataFrame([], "source_file string").write.mode("errorifexists").parquet(f"{empty}/files")
        store.mark_committed(spark, empty)
        versions = [(0, empty)]
    current, path = versions[-1]
    totals = spark.read.parquet(f"{path}/totals")
    folded = spark.read.parquet(f"{path}/files")
    new = lines.join(folded, "source_file", "left_anti")
    if new.limit(1).count() > 0:
        staged = store.new_attempt(f"{root}/v={current + 1}")
        new.select("source_file").distinct().unionByName(folded).write.mode("errorifexists").parquet(
            f"{staged}/files"
        )
        files = spark.read.parquet(f"{staged}/files")
        fresh = parse_valid(lines.join(files, "source_file", "left_semi").join(folded, "source_file", "left_anti"))
        merged = _sum_of(totals.unionByName(_delta(fresh)))
        merged.write.mode("errorifexists").parquet(f"{staged}/totals")
        store.mark_committed(spark, staged)
        totals = spark.read.parquet(f"{staged}/totals")
    return _sum_of(of_history.unionByName(totals)).select(
        "movie_id",
        F.col("n_ratings").cast("bigint").alias("n_ratings"),
        (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"),
        "last_arrived_at",
    )
