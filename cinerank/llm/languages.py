"""Language of whole texts, by a convolutional network over their bytes.

A text is cut into windows of fixed length that overlap by the widest filter, so every run of
bytes is seen. The network scores all windows in batches, and a text's language is the one with
the highest mean log probability over its windows. The network is fitted on a bounded number of
windows for each language, drawn by hash from all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.byte_network import WIDTHS, Network, train
from cinerank.llm.common import table, text_of
from cinerank.llm.hashing import mix, slices

#: Bytes in a window; shorter texts are padded with spaces.
LENGTH = 128
#: Windows that each language gives for training, and the most that one document gives.
TRAINING_WINDOWS, PER_DOCUMENT = 6000, 4
#: Languages that are learned at most.
LANGUAGES = 200
#: Windows that are cut out of a slice of texts at a time.
PART = 1 << 14
UNKNOWN = "und"


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and text of each window that covers the texts, and each text's first window."""
    sizes = np.diff(offsets)
    step = LENGTH - max(WIDTHS) + 1
    counts = np.maximum(1, -(-(sizes - LENGTH) // step) + 1)
    first = np.r_[0, np.cumsum(counts)]
    owner = np.repeat(np.arange(len(sizes)), counts)
    # The last window of a text ends with it.
    inside = np.minimum((np.arange(first[-1]) - first[owner]) * step, np.maximum(0, sizes - LENGTH)[owner])
    return offsets[owner] + inside, owner, first


def cut_windows(padded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes from each start on; those behind a text's end are spaces. `padded` has LENGTH bytes more than its texts."""
    windows = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[starts]
    short = np.flatnonzero(ends - starts < LENGTH)
    if len(short):
        part = windows[short]
        part[np.arange(LENGTH) >= (ends - starts)[short, None]] = 32
        windows[short] = part
    return windows


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to PER_DOCUMENT windows from anywhere in each text."""
    for rows, data, offsets in slices(batches):
        starts, owner, first = text_windows(data, offsets)
        rank = mix((starts - offsets[owner]).astype(np.uint64) + mix(np.diff(offsets).astype(np.uint64))[owner])
        order = np.lexsort((rank, owner))
        order = order[np.arange(len(order)) - first[owner] < PER_DOCUMENT]
        windows = cut_windows(np.append(data, np.full(LENGTH, 32, np.uint8)), starts[order], offsets[1:][owner[order]])
        yield pa.record_batch({"lang": rows.column("lang").take(pa.array(owner[order])), "bytes": pa.array([w.tobytes() for w in windows], pa.binary())})


def fit(labelled: DataFrame) -> tuple[Network, list[str]] | None:
    """A network for the languages in `labelled` (doc_id, text, lang), or None without any labelled text.

    Learns the LANGUAGES most frequent ones. For each, a hash of doc_id picks about
    TRAINING_WINDOWS documents (all, where there are fewer), and the driver receives at most
    TRAINING_WINDOWS of their windows. The choice depends on the documents alone, not on how the
    table is dealt out.
    """
    rows = labelled.select("doc_id", text_of(labelled).alias("text"), F.col("lang").cast("string").alias("lang")).where("lang is not null")
    counts = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, TRAINING_WINDOWS / r["count"]))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    chosen = rows.where(place < F.try_element_at(shares, F.col("lang"))).where(F.col("text").rlike(r"\p{L}"))
    windows = chosen.select("text", "lang").mapInArrow(_sampled, "lang string, bytes binary").distinct()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("bytes"), "bytes")
    sample = windows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= TRAINING_WINDOWS).toPandas().sort_values(["lang", "n"])
    if sample.empty:
        return None
    languages, labels = np.unique(sample["lang"].to_numpy(str), return_inverse=True)
    rows = np.frombuffer(b"".join(sample["bytes"]), np.uint8).reshape(-1, LENGTH)
    return train(rows, labels, len(languages)), languages.tolist()


def predict(docs: DataFrame, fitted: tuple[Network, list[str]] | None) -> DataFrame:
    """Language of each text: doc_id, lang_pred and score (its probability, 0 to 1).

    Null texts, texts without a letter and all texts without a fitted network are `und` with
    score 0. Repeated rows give repeated results; only doc_id and text are read.
    """
    rows = docs.select("doc_id", text_of(docs).alias("text"))
    if fitted is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, languages = model.value
        for rows, data, offsets in slices(batches):
            starts, owner, first = text_windows(data, offsets)
            padded = np.append(data, np.full(LENGTH, 32, np.uint8))
            total = np.zeros((len(offsets) - 1, len(languages)))
            for at in range(0, len(starts), PART):
                part = slice(at, at + PART)
                scores = network.log_probabilities(cut_windows(padded, starts[part], offsets[1:][owner[part]]))
                for k in range(len(languages)):
                    total[:, k] += np.bincount(owner[part], scores[:, k], len(total))
            total /= np.diff(first)[:, None]
            total = np.exp(total - total.max(axis=1, keepdims=True))
            best = total.argmax(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": rows.column("doc_id"),
                    "lang_pred": pa.array(np.array(languages, object)[best], pa.string()),
                    "score": pa.array(total.max(axis=1) / total.sum(axis=1)),
                    "letters": rows.column("letters"),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered = rows.withColumn("letters", F.col("text").rlike(r"\p{L}"))
    found = lettered.mapInArrow(label, f"doc_id {kind}, lang_pred string, score double, letters boolean")
    known = F.col("letters")
    return found.select("doc_id", F.when(known, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), F.when(known, F.col("score")).otherwise(0.0).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of `documents`, learned from those that are not held out.

    A null doc_id is neither held out nor learned from.
    """
    docs = table(spark, data_dir, "documents")
    fitted = fit(docs.where(~held_out(F.col("doc_id"))))
    found = predict(docs, fitted)
    return found.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score")
