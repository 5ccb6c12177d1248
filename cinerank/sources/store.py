"""Where jobs keep their state: written tables, models and stream progress.

All state lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor and a restarted driver see it.
Without that setting it lies below Spark's warehouse folder.

Tables are written as numbered versions (``NAME/v=N``); a version counts
only once its ``_SUCCESS`` marker exists, so a job stopped mid-write leaves
the previous version in force and a rerun simply writes the next one.
Outputs that are recomputed after a stop are written to a fresh attempt
folder (``.../attempt=ID``) and read from a finished one, so nothing here
ever deletes or overwrites what an earlier run left behind.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cinerank-state"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


# Version of the folder layout below the state root; state written under
# another layout version is never read.
LAYOUT = "cinerank-state-3"


def state_dir(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_root(spark), LAYOUT, *parts])


def input_key(*items: object) -> str:
    """Short stable key naming the inputs and parameters of a stored result."""
    return hashlib.sha1(repr(items).encode()).hexdigest()[:16]


def files_key(spark: SparkSession, *paths: str) -> str:
    """Short key naming the files below ``paths`` with their sizes and times.

    It changes whenever a file is added, removed or rewritten.
    """
    found = []
    for path in paths:
        fs, jpath = _hadoop_fs(spark, path)
        if fs.exists(jpath):
            files = fs.listFiles(jpath, True)
            while files.hasNext():
                f = files.next()
                found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return input_key(*sorted(found))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers of a table whose writes finished."""
    out = []
    for name in list_names(spark, table_dir):
        if name.startswith("v="):
            if path_exists(spark, f"{table_dir}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
    return sorted(out)


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next, never used, version of the table and return its path."""
    spark = df.sparkSession
    existing = [int(n[2:]) for n in list_names(spark, table_dir) if n.startswith("v=")]
    version = (max(existing) + 1) if existing else 0
    path = f"{table_dir}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_table(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new committed version and read it back."""
    path = write_version(df, table_dir, partition_by)
    return df.sparkSession.read.parquet(path)


COMMIT_MARKER = "_COMMITTED"


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Create the empty marker that makes a multi-part version visible."""
    fs, jpath = _hadoop_fs(spark, f"{folder}/{COMMIT_MARKER}")
    fs.create(jpath, True).close()


def new_attempt(base: str) -> str:
    """A fresh, unused folder under ``base`` for one attempt at writing it."""
    return f"{base}/attempt={uuid.uuid4().hex}"


def finished_attempt(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    """The first attempt folder under ``base`` whose ``marker`` exists, if any."""
    for name in sorted(list_names(spark, base)):
        if name.startswith("attempt=") and path_exists(spark, f"{base}/{name}/{marker}"):
            return f"{base}/{name}"
    return None


def materialize(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once under ``path`` and read back, cutting its lineage.

    A finished attempt is reused as it is, so reruns and restarts read the
    same rows instead of recomputing them; a write stopped half way is left
    alone and the rows are written again to a fresh attempt folder.
    """
    spark = df.sparkSession
    done = finished_attempt(spark, path)
    if done is None:
        done = new_attempt(path)
        df.write.mode("errorifexists").parquet(done)
    return spark.read.parquet(done)


def finished_numbered(spark: SparkSession, base: str, prefix: str, marker: str = "_SUCCESS") -> list[tuple[int, str]]:
    """(N, attempt folder) for every ``prefix=N`` folder under ``base`` with a finished attempt."""
    out = []
    for name in list_names(spark, base):
        if name.startswith(prefix + "="):
            done = finished_attempt(spark, f"{base}/{name}", marker)
            if done is not None:
                out.append((int(name[len(prefix) + 1:]), done))
    return sorted(out)
