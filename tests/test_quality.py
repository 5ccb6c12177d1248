"""Quality checks of long histories: the rows move once, in parts of bounded size."""

from __future__ import annotations

import pytest

from cinerank.operators import quality

# Made up for the test: user 1 changes their rating of movie 10 and repeats that of movie 20.
ROWS = [(1, 10, 4.0), (1, 10, 2.5), (1, 10, 4.0), (1, 20, 3.0), (1, 20, 3.0), *[(user, 10, 4.0) for user in range(2, 40)]]


@pytest.fixture
def ratings(spark, monkeypatch):
    monkeypatch.setattr(quality, "PART_ROWS", 5)
    return spark.createDataFrame([(*row, None) for row in ROWS], "user_id bigint, movie_id bigint, rating double, rated_at timestamp")


def shuffles_by_pair(frame, capsys) -> int:
    frame.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning(user_id")


def test_rerated_pairs_grow_in_parts_not_in_their_size(ratings, capsys):
    found = quality.rerated_pairs(ratings)
    assert shuffles_by_pair(found, capsys) == 1
    assert [tuple(row) for row in found.collect()] == [(1, 10, 3, 2, 2.5, 4.0)]
    assert found.rdd.getNumPartitions() == -(-len(ROWS) // 5)


def test_quality_report_moves_the_history_once(spark, ratings, capsys):
    report = quality.rating_quality(ratings, spark.createDataFrame([(10,)], "movie_id bigint"))
    assert shuffles_by_pair(report, capsys) == 1
    counts = {row["check_name"]: row["n_rows"] for row in report.collect()}
    assert {name: n for name, n in counts.items() if n} == {"null_rated_at": 43, "unknown_movie": 2, "repeat_row": 2, "rerated_pair": 3}
