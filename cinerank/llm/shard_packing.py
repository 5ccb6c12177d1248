"""Sharding by vector bin packing: shards alike in bytes, tokens and rows.

Documents with equal texts form a group and share a shard, unless the group is larger than one.
Small groups are bundled by hash, and a group that holds more than a thousandth of the corpus is
numbered in pieces by doc_id, so a few thousand units remain at any corpus size. Those are placed
one by one, largest first, into the shard where the dot product of the unit and the shard's free
capacity is highest. The pieces of a group that fits a shard are placed as one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.common import WORD, checkpointed, table, text_of

BUNDLES, SHARE = 4096, 1024
#: How much bytes, tokens and rows count in the dot product.
WEIGHTS = np.array([8.0, 1.0, 1.0])


def place(units: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unit (a row of bytes, tokens and rows)."""
    sizes = units / np.maximum(1, units.sum(axis=0)) * shards
    free, found = np.ones((shards, sizes.shape[1])), np.zeros(len(units), int)
    for k in np.lexsort([np.arange(len(units)), -(sizes * WEIGHTS).sum(axis=1)]):
        found[k] = int(np.argmax(free @ (WEIGHTS * sizes[k])))
        free[found[k]] -= sizes[k]
    return found


def joined(units: np.ndarray, sizes: np.ndarray, shards: int) -> np.ndarray:
    """Which units are placed as one: those with equal numbers.

    Pieces of a group stay together unless it has more bytes, tokens or rows than an even shard.
    """
    first = np.where(units < 0, -(-units // (2 * SHARE) * 2 * SHARE), units)
    _, group = np.unique(first, return_inverse=True)
    whole = np.zeros((len(units), sizes.shape[1]))
    np.add.at(whole, group, sizes)
    split = (whole * shards > sizes.sum(axis=0)).any(axis=1)[group]
    return np.unique(np.where(split, units, first), return_inverse=True)[1]


def pack_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of each document.

    doc_id, size (UTF-8 bytes and one more), text_crc32, law (`bytes`: shards are near equal in
    size), shard, slot (gapless from 0 in each shard) and grown_shard (null under this law). A
    null text is empty. Repeated rows each get a slot. Extra columns are not read.
    """
    text = text_of(docs)
    rows = checkpointed(
        docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"),
        )
    )
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("words"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    share = F.greatest(*[F.col(c) / F.lit(float(max(1, total[c] or 0))) for c in ("bytes", "words", "rows")])
    groups = rows.groupBy("text_hash").agg(*sums).select("text_hash", F.ceil(share * SHARE).alias("pieces"))
    # A unit is a bundle of groups, or for a large group (negative) one of its pieces.
    large = groups.where("pieces > 1").withColumn("number", F.row_number().over(Window.orderBy("text_hash")))
    piece = F.pmod(F.xxhash64("doc_id"), F.col("pieces"))
    unit = F.when(F.col("number").isNull(), F.pmod("text_hash", F.lit(BUNDLES))).otherwise(-(F.col("number") * 2 * SHARE + piece))
    rows = rows.join(large, "text_hash", "left").withColumn("unit", unit.cast("long"))
    units = rows.groupBy("unit").agg(*sums).orderBy("unit").collect()
    vectors = np.array([[u.bytes, u.words, u.rows] for u in units], float).reshape(-1, 3)
    together = joined(np.array([u.unit for u in units], np.int64), vectors, shards)
    sizes = np.zeros((together.max(initial=-1) + 1, 3))
    np.add.at(sizes, together, vectors)
    plan, filled = [], [0] * shards
    for u, shard in zip(units, place(sizes, shards)[together].tolist()):
        plan.append((u.unit, shard, filled[shard]))
        filled[shard] += u.rows
    plan = docs.sparkSession.createDataFrame(plan, "unit long, shard int, first long")
    inside = Window.partitionBy("unit").orderBy("doc_id", "text_hash")
    return rows.withColumn("at", F.row_number().over(inside) - 1).join(F.broadcast(plan), "unit").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("first") + F.col("at")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """`documents` dealt to 16 shards."""
    return pack_shards(table(spark, data_dir, "documents"))
