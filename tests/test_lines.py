"""Parsing of delivered lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinerank.sources import lines


def test_a_filter_on_parsed_fields_does_not_repeat_the_parse(spark):
    # Lines made up for this test.
    raw = spark.createDataFrame([("a", 1, "1::2::4.5::1600000000"), ("a", 2, "1::2::9")], "source_file string, line_no long, line string")
    raw = raw.withColumn("arrived_at", F.timestamp_seconds(F.lit(1600000100)))
    late = lines.valid_rating_lines(raw).where("rated_at is not null and rated_at >= arrived_at - interval 30 days")
    assert [tuple(r)[:5] for r in late.collect()] == [("a", 1, 1, 2, 4.5)]
    assert late._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    movies = lines.valid_movie_lines(raw).where("movie_id > 0 and title = '2'")
    assert movies.count() == 2
    assert movies._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
