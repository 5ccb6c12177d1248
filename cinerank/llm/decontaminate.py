"""Benchmark passages in training documents, found by spaced seeds.

A seed is a mask over neighbouring words of which some are ignored, so a hash of the others still
agrees where a word was replaced. Some masks look at few words, as short passages have room for
few positions; the shortest items are hashed whole. Hashes of the benchmark and of the documents
are joined; around each agreeing hash the two texts are laid side by side and compared word
by word. A fixed-size bitmap of the benchmark's hashes keeps all other positions of the
documents out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.common import checkpointed, table, text_of
from cinerank.llm.hashing import mix, slices, word_hashes

#: Words that count (1) and that are ignored (0).
SEEDS = ("111011001011", "110110111010", "101101110011")
#: Lighter masks for short passages, in which few positions have so many words unchanged.
LIGHT_SEEDS = ("11011", "1101001", "10100011", "110000101", "1001000011", "10001010001")
SPAN = 12
#: Items of fewer than SPAN words match only as a whole, and those below SHORTEST say too little.
SHORTEST = 8
MASKS = (*SEEDS, *LIGHT_SEEDS, *("1" * n for n in range(SHORTEST, SPAN)))
WIDTHS = np.array([len(mask) for mask in MASKS])
#: Bits of the bitmap, as a power of two: 2 MB whatever the size of the benchmark.
BITMAP = 24
#: A passage leaks if so many neighbouring words stand side by side, of which this share agrees.
PASSAGE = 13
AGREE = 0.75

_PLACES = mix(np.arange(1, SPAN + 1, dtype=np.uint64) + np.uint64(3000)) | np.uint64(1)


def _seed_hashes(words: np.ndarray, masks: range | list[int]) -> Iterator[np.ndarray]:
    """For each mask, a hash of its words at every position."""
    for number in masks:
        mask = MASKS[number]
        n = len(words) - len(mask) + 1
        total = np.full(max(0, n), number, np.uint64)
        for k in (k for k in range(len(mask)) if n > 0 and mask[k] == "1"):
            total += words[k : k + n] * _PLACES[k]
        yield mix(total)


def _masks_of(size: int) -> range | list[int]:
    """Masks for an item of so many words."""
    if size < SPAN:
        return [MASKS.index("1" * size)] if size >= SHORTEST else []
    return range(len(SEEDS) + len(LIGHT_SEEDS))


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every seed hash of every benchmark item, with the item's words."""
    for rows, data, offsets in slices(batches):
        words, bounds = word_hashes(data, offsets)
        for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
            for found in _seed_hashes(words[a:b], _masks_of(b - a)):
                n = len(found)
                yield pa.record_batch(
                    {
                        "item_id": rows.column("item_id").take(pa.array(np.full(n, k))),
                        "seed": pa.array(found.view(np.int64)),
                        "item_at": pa.array(np.arange(n, dtype=np.int32)),
                    }
                )


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches):
        words, bounds = word_hashes(data, offsets)
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(words.view(np.int64)))
        yield pa.record_batch({"item_id": rows.column("item_id"), "item_words": lists})


def passages(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest run of word pairs, at least PASSAGE long, of which AGREE agree.

    A run starts and ends with an agreeing pair. The whole item counts at any length.
    """
    same = item == text
    if len(same) and same.mean() >= AGREE:
        return len(same)
    at = np.flatnonzero(same)
    best = 0
    # gain[k] rises by what an agreeing pair leaves over and falls with each pair that disagrees.
    gain = np.r_[0.0, np.cumsum(same - AGREE)]
    for a in at:
        ends = at[gain[at + 1] - gain[a] >= 0]
        best = max(best, int(ends[-1] - a + 1) if len(ends) else 0)
    return best if best >= PASSAGE else 0


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain, wholly or by a passage: doc_id, item_id, text_hash, n_words.

    Words are compared with A-Z lower-cased. A passage is 13 or more neighbouring words of the
    item of which three quarters stand at the same places in the document; n_words is the
    length of the longest. Items of 8 to 11 words match where a document holds them whole; shorter
    ones and null or empty texts match nothing.
    Repeated rows give one result. Extra columns are not read.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", text_of(benchmark).alias("text"))
    kind = benchmark.schema["item_id"].dataType.simpleString()
    seeds = checkpointed(items.mapInArrow(_item_seeds, f"item_id {kind}, seed long, item_at int"))
    item_words = items.mapInArrow(_words, f"item_id {kind}, item_words array<long>")
    # Each hash sets two bits; the bitmap comes together from one row for each of its bytes.
    bit = F.explode(F.array(F.shiftrightunsigned("seed", 64 - BITMAP), F.col("seed").bitwiseAND(F.lit((1 << BITMAP) - 1))))
    byte, mask = F.shiftright("bit", 3).alias("byte"), F.expr("shiftleft(1, cast(bit & 7 as int))")
    filled = seeds.select(bit.alias("bit")).groupBy(byte).agg(F.bit_or(mask).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP - 3), np.uint8)
    bitmap[filled.column("byte").to_numpy()] = filled.column("bits").to_numpy().astype(np.uint8)
    bitmap = spark.sparkContext.broadcast(bitmap)
    longest = items.select(F.max(F.length("text"))).first()[0] or 0
    reach = (longest + 1) // 2  # no item has more words

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of documents around hashes that the bitmap holds."""
        bits = bitmap.value
        held = lambda slot: bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1
        for rows, data, offsets in slices(batches):
            words, bounds = word_hashes(data, offsets)
            at, seed, ends = [], [], []
            for found, width in zip(_seed_hashes(words, range(len(MASKS))), WIDTHS):
                hit = np.flatnonzero(held((found >> np.uint64(64 - BITMAP)).astype(np.int64)))
                hit = hit[held((found[hit] & np.uint64((1 << BITMAP) - 1)).astype(np.int64)) > 0]
                at.append(hit)
                seed.append(found[hit].view(np.int64))
                ends.append(hit + width)
            order = np.argsort(np.concatenate(at), kind="stable")
            at, seed, ends = (np.concatenate(x)[order] for x in (at, seed, ends))
            doc = np.searchsorted(bounds, at, "right") - 1
            inside = ends <= bounds[doc + 1]
            at, seed, doc = at[inside], seed[inside], doc[inside]
            if not len(at):
                continue
            first = np.flatnonzero(np.r_[True, (np.diff(at) > reach) | (np.diff(doc) > 0)])
            last = np.r_[first[1:], len(at)]
            low = np.maximum(bounds[doc[first]], at[first] - reach)
            high = np.minimum(bounds[doc[first] + 1], at[last - 1] + reach)
            spans = pa.array(np.r_[first, len(at)], pa.int32())
            yield pa.record_batch(
                {
                    "doc_id": rows.column("doc_id").take(pa.array(doc[first])),
                    "text_hash": rows.column("text_hash").take(pa.array(doc[first])),
                    "low": pa.array(low - bounds[doc[first]]),
                    "words": pa.array([words[a:b].view(np.int64) for a, b in zip(low, high)], pa.list_(pa.int64())),
                    "seeds": pa.ListArray.from_arrays(spans, pa.array(seed)),
                    "at": pa.ListArray.from_arrays(spans, pa.array(at - np.repeat(low, last - first))),
                }
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = []
            for k in range(batch.num_rows):
                item, text = (batch.column(name)[k].values.to_numpy() for name in ("item_words", "words"))
                shift = batch.column("shift")[k].as_py()
                a, b = max(0, -shift), min(len(item), len(text) - shift)
                lengths.append(passages(item[a:b], text[a + shift : b + shift]) if b - a >= min(SPAN, len(item)) else 0)
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "item_id": batch.column("item_id"), "n_words": pa.array(lengths, pa.int64())}
            )

    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_of(docs).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    found = texts.mapInArrow(
        regions, f"doc_id {doc_kind}, text_hash long, low long, words array<long>, seeds array<long>, at array<long>"
    )
    found = checkpointed(found.withColumn("region", F.xxhash64("doc_id", "text_hash", "low")).dropDuplicates(["region"]))
    hits = found.select("region", F.explode(F.arrays_zip("seeds", "at")).alias("hit")).select("region", "hit.at", F.col("hit.seeds").alias("seed"))
    # One comparison for each way in which an item lies on a region.
    aligned = hits.join(seeds, "seed").select("region", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    pairs = aligned.join(found.drop("seeds", "at", "low"), "region").join(item_words, "item_id")
    compared = pairs.select("doc_id", "text_hash", "item_id", "shift", "words", "item_words").mapInArrow(
        compare, f"doc_id {doc_kind}, text_hash long, item_id {kind}, n_words long"
    )
    return compared.where("n_words > 0").groupBy("doc_id", "item_id", "text_hash").agg(F.max("n_words").alias("n_words"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, all columns and rows as they were."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(leaks["_id"]) & (F.xxhash64(text_of(docs)) == leaks["_hash"])
    return docs.join(leaks, same, "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of `benchmark` in `documents`: doc_id, item_id and the longest passage's words."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).drop("text_hash")
