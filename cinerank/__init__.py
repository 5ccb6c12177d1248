"""cinerank: rating analytics and collaborative filtering on Spark.

The package turns delivered rating and catalogue files into typed tables,
keeps them current (batch and streaming), reports on rating quality and
movie popularity, splits ratings reproducibly, trains and evaluates
alternating-least-squares models and recommends unseen movies.

Layout:

- ``sources``: table readers with declared schemas and the line parsers.
- ``functions``: column expressions shared by many jobs.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: jobs of ``(spark, data_dir)`` that read the tables and return
  a result DataFrame.
- ``streaming``: Structured Streaming versions of the ingest and upkeep jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
