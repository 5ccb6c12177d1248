"""Token-id output: documents in order of doc_id, encoded and written as wavelet matrices.

Documents are dealt out by ranges of doc_id and sorted within each, so no task holds more than
its range. A shard is one row of the written table: the ids of some consecutive documents as a
wavelet matrix file image, with the documents' ids and lengths beside it. Written by Spark's
own writer, shards land on any store that Spark reaches, and a retried task leaves no halves.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm import wavelet
from cinerank.llm.common import shared_folder, table, text_of
from cinerank.llm.hashing import slices
from cinerank.llm.pieces import tokenizer_json, worker_encoder

SHARD_TOKENS = 1 << 20
#: Text that a task encodes at a time.
SLICE = 1 << 21


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, folder: str | None = None) -> None:
    """Encode every text, append `end_id` to each, and write the shards to `path`.

    A null text is empty. Rows with equal doc_id stand next to each other, by text; null ids
    come first. Extra columns are not read. `tokenizer` is a file of the tokenizers library in
    `folder` (default: TOKENIZER_DIR).
    """
    model = tokenizer_json(docs.sparkSession, tokenizer, folder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = worker_encoder(model.value), TaskContext.get().partitionId(), 0
        ids, lengths, tokens = [], [], []

        def finished() -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "part": pa.array([part], pa.int32()),
                    "shard": pa.array([shard], pa.int32()),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, sum(map(len, ids))], pa.int32()), pa.concat_arrays(ids)),
                    "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                    "size": pa.array([sum(map(len, tokens))], pa.int64()),
                    "image": pa.array([wavelet.build(np.concatenate(tokens))], pa.binary()),
                }
            )

        for rows, data, offsets in slices(batches, size=SLICE):
            found, bounds = encoder.encode(data, offsets)
            ids.append(rows.column("doc_id"))
            lengths.append(np.diff(bounds) + 1)
            tokens.append(np.insert(found, bounds[1:], end_id))
            if sum(map(len, tokens)) >= SHARD_TOKENS:
                yield finished()
                ids, lengths, tokens, shard = [], [], [], shard + 1
        if ids:
            yield finished()

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_of(docs).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = rows.mapInArrow(encode, f"part int, shard int, doc_ids array<{kind}>, lengths array<long>, size long, image binary")
    shards.write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the shards in `path` hold of each document.

    doc_id, start (ids of all documents before it), n_tokens (its end id included) and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers).
    """
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in ("part", "shard", "doc_ids", "lengths", "image")}
                bounds = np.r_[0, np.cumsum(row["lengths"].values.to_numpy())]
                ids = memoryview(wavelet.WaveletMatrix(row["image"].as_py()).tokens().astype("<u4")).cast("B")
                n = len(bounds) - 1
                yield pa.record_batch(
                    {
                        "part": pa.array(np.full(n, row["part"].as_py(), np.int32)),
                        "shard": pa.array(np.full(n, row["shard"].as_py(), np.int32)),
                        "doc_id": row["doc_ids"].values,
                        "before": pa.array(bounds[:-1]),
                        "n_tokens": row["lengths"].values,
                        "ids_crc32": pa.array([zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])], pa.int64()),
                    }
                )

    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    found = shards.mapInArrow(decode, f"part int, shard int, doc_id {kind}, before long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "shard"]).select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", end_id: int = 2) -> DataFrame:
    """Write `docs` as shards to a new shared folder and read them back."""
    path = f"{shared_folder(docs.sparkSession)}/token-shards-{uuid.uuid4().hex}"
    write_shards(docs, path, tokenizer, end_id)
    return read_documents(docs.sparkSession, path)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """`documents` as token-id shards, described per document from the written files."""
    return encode_documents(table(spark, data_dir, "documents"))
