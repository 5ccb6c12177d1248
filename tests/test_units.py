"""Small exact cases built in the tests, including odd rows."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from cinerank.operators import evaluation, joins, sketches, splits, stats
from cinerank.plans import scoring
from cinerank.sources import lines as L

T0 = dt.datetime(2025, 10, 2, 12, 0, 0)


def line_rows(spark, texts, source="incoming/ratings/d/ratings-1.dat"):
    data = [(source, i + 1, t, T0) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "source_file string, line_no bigint, line string, arrived_at timestamp")


# Rating file lines, made up for the test; each pairs a raw line with whether it is valid.
RATING_LINES = [
    ("7::42::4.5::1000000000", True),
    ("\ufeff7::42::4::1000000000", True),
    (" 7 :: 42 :: 4.0 :: 1000000000 \r", True),
    ("7::42::4.5", True),
    ("7::42::4.5::", True),
    ("7::42::4.5::1000000000::extra", True),
    ("7::42::3::1000000000000", True),
    ("UserID::MovieID::Rating::Timestamp", False),
    ("", False),
    ("7::42", False),
    ("7::42::4,5::1000000000", False),
    ("7::42::nan::1000000000", False),
    ("7::42::5.5::1000000000", False),
    ("7::42::0::1000000000", False),
    ("4294967296::42::4::1000000000", False),
    ("7:42:4:1000000000", False),
    ("x7::42::4::1000000000", False),
    ("7::42::4::12ab", False),
    ("0::42::4::1000000000", False),
]


def test_rating_line_parser(spark):
    df = L.with_parsed_ratings(line_rows(spark, [t for t, _ in RATING_LINES])).orderBy("line_no").collect()
    for (text, ok), row in zip(RATING_LINES, df):
        assert (row["reason"] is None) == ok, (text, row["reason"])
    first = df[0]
    assert (first["user_id"], first["movie_id"], first["rating"]) == (7, 42, 4.5)
    assert first["rated_at"] == dt.datetime(2001, 9, 9, 1, 46, 40)
    assert df[3]["rated_at"] is None
    millis = df[6]
    assert millis["rated_at"] == dt.datetime(2001, 9, 9, 1, 46, 40)


# Catalogue lines, made up for the test.
MOVIE_LINES = [
    ("3::a::b::c", (3, "a", "b")),
    ("4::::D", (4, "", "D")),
    ("5::\"Quoted, The\" (1999)", (5, "\"Quoted, The\" (1999)", None)),
    ("\ufeff6:: Padded (2001) ::Drama\r", (6, " Padded (2001) ", "Drama")),
    ("MovieID::Title::Genres", None),
    ("", None),
    ("# comment", None),
    ("7;Title;Drama", None),
    ("0::Zero::Drama", None),
]


def test_movie_line_parser(spark):
    df = L.with_parsed_movies(line_rows(spark, [t for t, _ in MOVIE_LINES])).orderBy("line_no").collect()
    for (text, expected), row in zip(MOVIE_LINES, df):
        if expected is None:
            assert row["reason"] is not None, text
        else:
            assert row["reason"] is None, text
            assert (row["movie_id"], row["title"], row["genres"]) == expected


PREDICTED = [(1, 1, 5.0), (1, 2, 3.0), (1, 3, 4.0), (2, 1, 3.0), (2, 2, 2.0), (2, 3, 4.0)]
ACTUAL = [(1, 2, 3.0), (1, 3, 5.0), (2, 1, 5.0), (2, 2, 1.0)]
PREDICTED2 = [(2, 2, 5.0), (1, 2, 5.0)]


def test_rmse_vectors(spark):
    schema_p = "user_id int, movie_id int, prediction double"
    schema_a = "user_id int, movie_id int, rating double"
    p = spark.createDataFrame(PREDICTED, schema_p)
    p2 = spark.createDataFrame(PREDICTED2, schema_p)
    a = spark.createDataFrame(ACTUAL, schema_a)
    r1 = evaluation.rmse(p, a).first()
    assert abs(r1["rmse"] - 1.22474487139) < 1e-8 and r1["n_scored"] == 4
    assert abs(evaluation.rmse(p2, a).first()["rmse"] - 3.16227766017) < 1e-8
    same = a.withColumnRenamed("rating", "prediction")
    assert evaluation.rmse(same, a).first()["rmse"] == 0.0
    empty = evaluation.rmse(p.limit(0), a).first()
    assert empty["rmse"] is None and empty["n_scored"] == 0


def test_duplicate_pairs_multiply(spark):
    p = spark.createDataFrame([(1, 1, 4.0), (1, 1, 4.0)], "user_id int, movie_id int, prediction double")
    a = spark.createDataFrame([(1, 1, 3.0), (1, 1, 5.0)], "user_id int, movie_id int, rating double")
    assert evaluation.prediction_errors(p, a).count() == 4


def test_split_is_independent_of_partitioning(spark):
    data = [(u, m, float(1 + (u * m) % 5), None) for u in range(1, 60) for m in range(1, 40)]
    data += [(3, 3, float("nan"), None), (3, 4, None, None), (5, 5, 4.0, None), (5, 5, 2.0, None)]
    df = spark.createDataFrame(data, "user_id bigint, movie_id bigint, rating double, rated_at timestamp")
    a = {tuple(r) for r in splits.split_ratings(df).select("user_id", "movie_id", "rating", "split").collect()}
    b = {tuple(r) for r in splits.split_ratings(df.repartition(7).orderBy(F.rand(3))).select(
        "user_id", "movie_id", "rating", "split").collect()}
    assert a == b
    assert len(a) == len(data) - 2  # the NaN and the null rating drop out
    per_pair = {}
    for u, m, _, s in a:
        per_pair.setdefault((u, m), set()).add(s)
    assert all(len(s) == 1 for s in per_pair.values())
    counts = pd.Series([s for *_, s in a]).value_counts(normalize=True)
    assert 0.5 < counts["train"] < 0.7


def test_leaderboard_sort_is_deterministic(spark):
    rows = [(1, "alpha", 3.0), (2, "beta", 2.0), (3, "alpha", 2.0), (4, "epsilon", 1.0), (5, "delta", 1.0),
            (6, "alpha", 1.0)]
    catalogue = spark.createDataFrame([(i, t) for i, t, _ in rows], "movie_id bigint, title string")
    ratings = spark.createDataFrame([(1, i, r, None) for i, _, r in rows],
                                    "user_id bigint, movie_id bigint, rating double, rated_at timestamp")
    for df in (ratings, ratings.orderBy(F.desc("movie_id")).repartition(3)):
        got = [(r["avg_rating"], r["title"]) for r in stats.top_rated(df, catalogue, 0, 10).collect()]
        assert got == [(3.0, "alpha"), (2.0, "beta"), (2.0, "alpha"), (1.0, "epsilon"), (1.0, "delta"),
                       (1.0, "alpha")]


def test_misra_gries_bound(spark):
    rng = np.random.default_rng(7)
    ids = np.concatenate([np.full(3000, 1), rng.integers(2, 5000, 20000), np.full(800, 2)])
    rng.shuffle(ids)
    df = spark.createDataFrame(pd.DataFrame({"user_id": np.arange(len(ids)), "movie_id": ids,
                                             "rating": 3.0})).repartition(6)
    got = sketches.approx_most_rated(df, k=5, capacity=50).collect()
    exact = pd.Series(ids).value_counts()
    n = len(ids)
    for r in got:
        assert 0 <= exact[r["movie_id"]] - r["approx_ratings"] <= n / 51
    assert [r["movie_id"] for r in got][:2] == [1, 2]


def planted_ratings(spark, n_users=120, n_items=60):
    data = []
    for u in range(1, n_users + 1):
        for i in range(1, n_items + 1):
            if (u * 7 + i * 3) % 4 != 0:
                value = 3 + ((u % 3) - 1) * ((i % 3) - 1) + (2 * (u % 2) - 1) * (2 * (i % 2) - 1)
                data.append((u, i, float(value)))
    return spark.createDataFrame(data, "user_id int, movie_id int, rating double")


def test_unrated_pairs_law(spark):
    catalogue = spark.createDataFrame([(i,) for i in range(1, 11)], "movie_id bigint")
    known = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 99), (3, 5)], "user_id bigint, movie_id bigint")
    users = spark.createDataFrame([(1,), (1,), (2,)], "user_id bigint")
    got = joins.unrated_pairs(users, catalogue, known).collect()
    per_user = pd.Series([r["user_id"] for r in got]).value_counts()
    assert per_user[1] == 8 and per_user[2] == 10 and 3 not in per_user


def test_unrated_pairs_come_in_groups_of_users(spark, monkeypatch):
    monkeypatch.setattr(joins, "GROUP_USERS", 2)
    catalogue = spark.createDataFrame([(1,), (2,), (2,), (3,)], "movie_id bigint")
    known = spark.createDataFrame([(u, 1 + u % 3) for u in range(9)] + [(None, 1), (4, None)], "user_id bigint, movie_id bigint")
    users = spark.createDataFrame([(u,) for u in (None, *range(7))], "user_id bigint")
    got = joins.unrated_pairs(users, catalogue, known).collect()
    expected = [(u, m) for u in (None, *range(7)) for m in (1, 2, 2, 3) if u is None or m != 1 + u % 3]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_candidates_are_not_shuffled_once_they_are_pairs(spark, data_root):
    for job in (scoring.unrated_candidates, scoring.enrich_predictions):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "LeftAnti" not in plan and "Exchange" not in plan[: plan.index("BroadcastNestedLoopJoin")]


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(10)
    big = spark.range(100)
    assert "broadcast" in small.join(joins.bounded_broadcast(small, 50), "id")._jdf.queryExecution().toString().lower()
    plan = spark.range(1000).join(joins.bounded_broadcast(big, 50), "id")._jdf.queryExecution().logical().toString()
    assert "broadcast" not in plan.lower()
