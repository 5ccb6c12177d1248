"""Reports on what the recommender suggests, and how well."""

from __future__ import annotations

import random

import pytest

from cinerank.operators import evaluation
from cinerank.sources import tables
from helpers import rows


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def test_list_quality_by_hand(spark):
    liked = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, 12)], "user_id long, movie_id long")
    lists = spark.createDataFrame([(1, 10), (1, 13), (2, 10), (2, 12), (4, 10)], "user_id long, movie_id long")
    assert tuple(evaluation.list_quality(lists, liked, 2).first()) == (3, (0.5 + 0.5 + 0) / 3, (0.5 + 1 + 0) / 3)
