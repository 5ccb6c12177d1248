"""Reading tables and cutting lineage, shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_of(docs: DataFrame) -> Column:
    """The text column as a string; null counts as empty."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's folder for intermediate data: `spark.checkpoint.dir`.

    Where that is unset, a folder below the warehouse.
    """
    conf = spark.conf
    return (conf.get("spark.checkpoint.dir", None) or conf.get("spark.sql.warehouse.dir") + "/checkpoints").rstrip("/")


def stored(df: DataFrame, **options: object) -> DataFrame:
    """Write `df` as a table in the shared folder and read it from there.

    Unlike a checkpoint, later reads take only the columns they use. `options` go to the writer.
    """
    path = f"{shared_folder(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and read it from there."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()
