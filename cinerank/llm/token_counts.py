"""Token counts of whole texts by a two-tier lookup, without shuffling any text.

First tier: the lengths of the most frequent short pieces of the whole table, encoded once and
broadcast as a compact hash table. Every task gives a bounded list of its most frequent pieces;
which pieces the table ends up with only affects speed, as every count is exact. Second tier:
pieces outside that table are encoded where they occur and remembered by the Python worker process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.common import table, text_of
from cinerank.llm.hashing import Lookup, slices, span_hashes
from cinerank.llm.pieces import PieceEncoder, load, pieces, tokenizer_json, worker_encoder

#: Pieces in the broadcast table, about 1 MB in all.
FREQUENT = 1 << 16
#: Bytes of the longest piece in it, so that the driver gets 8 MB at most and two bytes hold a length.
LONGEST = 128
#: The most pieces that each task proposes for it.
EACH = 1 << 14


def _most_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's most frequent pieces. Rare ones may fall out on the way, which costs time later, not results."""
    keys, counts, texts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, object)
    for _, data, offsets in slices(batches):
        starts, ends, _ = pieces(data, offsets)
        found, first, times = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
        often = (times > 1) & (ends[first] - starts[first] <= LONGEST)
        view = memoryview(data)
        new = np.array([bytes(view[a:b]) for a, b in zip(starts[first[often]].tolist(), ends[first[often]].tolist())] + [None], object)[:-1]
        keys, first, back = np.unique(np.concatenate([keys, found[often]]), return_index=True, return_inverse=True)
        counts = np.bincount(back, np.concatenate([counts, times[often]]), len(keys)).astype(np.int64)
        texts = np.concatenate([texts, new])[first]
        if len(keys) > 4 * EACH:
            keys, counts, texts = (x[np.argpartition(-counts, EACH)[:EACH]] for x in (keys, counts, texts))
    top = np.argsort(-counts, kind="stable")[:EACH]
    yield pa.record_batch({"piece": pa.array(texts[top].tolist(), pa.binary()), "n": pa.array(counts[top])})


def _frequent_pieces(rows: DataFrame) -> list[bytes]:
    """The most frequent pieces of the column `text`, from all rows."""
    lists = rows.select("text").mapInArrow(_most_frequent, "piece binary, n long")
    merged = lists.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(FREQUENT)
    return merged.select("piece").toArrow().column("piece").to_pylist()


def count_tokens(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", limit: int = 1024, folder: str | None = None) -> DataFrame:
    """Bytes and tokens of each document: doc_id, n_bytes, n_tokens, over_limit.

    Counts equal those of the tokenizers library for `tokenizer` in `folder` (default:
    TOKENIZER_DIR) without added special tokens. A null text is empty; repeated rows give
    repeated results; extra columns are not read.
    """
    spark = docs.sparkSession
    model = tokenizer_json(spark, tokenizer, folder)
    rows = docs.select("doc_id", text_of(docs).alias("text"))
    texts = _frequent_pieces(rows)
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(x) for x in texts], dtype=np.int64)
    starts = np.r_[np.zeros(1, np.int64), ends][:-1]
    hashes = span_hashes(data, starts, ends)
    encoder = PieceEncoder(load(model.value))
    slots = encoder.slots_of(data, starts, ends, hashes)
    lengths = encoder.lengths[slots]
    frequent = spark.sparkContext.broadcast((hashes, lengths.astype(np.uint16)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, known = frequent.value
        first_tier, second_tier = Lookup(hashes), worker_encoder(model.value)
        for rows, data, offsets in slices(batches):
            starts, ends, bounds = pieces(data, offsets)
            keys = span_hashes(data, starts, ends)
            found = first_tier.find(keys)
            missing = np.flatnonzero(found < 0)
            lengths = known[found].astype(np.int64) if len(known) else np.zeros(len(keys), np.int64)
            if len(missing):
                slots = second_tier.slots_of(data, starts[missing], ends[missing], keys[missing])
                lengths[missing] = second_tier.lengths[slots]
            tokens = np.diff(np.r_[0, np.cumsum(lengths)][bounds])
            yield pa.record_batch(
                {"doc_id": rows.column("doc_id"), "n_bytes": pa.array(np.diff(offsets)), "n_tokens": pa.array(tokens), "over_limit": pa.array(tokens > limit)}
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of `documents`."""
    return count_tokens(table(spark, data_dir, "documents"))
