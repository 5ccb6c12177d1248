"""Stored results follow their input; bad input is refused or set aside."""

from __future__ import annotations

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import sketches
from cinerank.plans import history
from cinerank.sources import lines, tables
from helpers import rows


def test_an_impossible_time_is_set_aside(spark):
    text = [("1::2::4::9999999999999999",), ("1::2::4::253402300799",), ("1::2::4::1600000000000",)]
    rows = spark.createDataFrame(text, "line string")
    got = lines.with_parsed_ratings(rows).select("reason", F.col("rated_at").isNotNull()).collect()
    assert [tuple(r) for r in got] == [("timestamp out of range", False), (None, True), (None, True)]


def test_a_missing_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([(1, 2, 3.0)], "user_id long, movie_id long, stars double").write.parquet(f"{tmp_path}/movie_ratings.parquet")
    with pytest.raises(ValueError, match="rated_at, rating"):
        tables.movie_ratings(spark, str(tmp_path))


def test_movies_with_only_unusable_ratings_count_as_unrated(spark, tmp_path):
    ratings = [(1, 1, 4.0), (1, 2, None), (1, 3, float("nan"))]
    spark.createDataFrame(ratings, "user_id long, movie_id long, rating double").withColumn("rated_at", F.current_timestamp()).write.parquet(f"{tmp_path}/movie_ratings.parquet")
    spark.createDataFrame([(k, "t", "g") for k in range(1, 5)], "movie_id long, title string, genres string").write.parquet(f"{tmp_path}/movies.parquet")
    assert {r.movie_id for r in history.unrated_catalog_movies(spark, str(tmp_path)).collect()} == {2, 3, 4}


def test_a_flat_tail_still_fills_the_most_rated_list(spark):
    ids = np.r_[np.zeros(5000, int), np.arange(1, 3001)].tolist()
    ratings = spark.createDataFrame([(1, i, 4.0) for i in ids], "user_id long, movie_id long, rating double").coalesce(1)
    got = sketches.approx_most_rated(ratings, 20, capacity=100).collect()
    assert len(got) == 20 and got[0].movie_id == 0
