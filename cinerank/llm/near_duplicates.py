"""Near-duplicate documents, found by b-bit MinHash and confirmed on whole shingle sets.

Each document becomes the set of its five-word shingles, and the set 256 MinHash minima.
The first 128 are cut into bands of four; documents that agree in a band share a bucket. Of
each minimum only two bits are kept, packed into eight longs, and a bit count estimates the
similarity of a pair, corrected for minima whose bits agree by chance. Pairs that may reach
the threshold are confirmed on the full sets.

A bucket's members are first held against one hub, the member with most company, which
connects nearly all copies of a text with one comparison each. Buckets whose members are
connected drop out, and other hubs follow as long as they connect many. What is left over is
held against its whole bucket, so that no link is lost. That join needs no full sets either: each
set also has a bitmap in which every shingle flips one bit, and two bitmaps never differ in more
bits than the sets differ in shingles. Full sets are fetched once for each pair that passes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.common import checkpointed, table, text_of
from cinerank.llm.hashing import mix, slices, word_hashes

WORDS = 5
#: Text that a task works on at a time.
SLICE = 1 << 20
THRESHOLD = 75
BANDS, ROWS = 32, 4
MINIMA = 256
PLANES = MINIMA // 64
BITS = [f"bits{k}" for k in range(2 * PLANES)]
#: Longs of the bitmap in which shingles flip bits.
FLIPS = [f"flips{k}" for k in range(8)]
#: Estimates this far below the threshold are still confirmed: five standard errors.
SLACK = 0.163
#: Other hubs follow while the last ones connected this share of the members left over.
WORTHWHILE = 0.1
#: Members of a bucket that one task compares with others; larger buckets are cut up.
PIECE = 512

_J = np.arange(1, MINIMA + 1, dtype=np.uint64)
_FACTORS = (mix(_J) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(_J + np.uint64(1000)) >> np.uint64(32)).astype(np.uint32)
_PLACES = mix(np.arange(1, WORDS + 1, dtype=np.uint64) + np.uint64(2000)) | np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of five-word runs, ascending; a shorter text is one run."""
    n = len(words) - WORDS + 1
    if n < 1:
        return mix((words * _PLACES[: len(words)]).sum(keepdims=True) + np.uint64(len(words))) if len(words) else words
    total = words[:n] * _PLACES[0]
    for k in range(1, WORDS):
        total += words[k : k + n] * _PLACES[k]
    total = mix(total)
    total.sort()
    return total[np.r_[True, total[1:] != total[:-1]]]


def _minima(hashes: np.ndarray) -> np.ndarray:
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 1024):
        np.minimum(best, (_FACTORS[:, None] * low[k : k + 1024] + _SHIFTS[:, None]).min(axis=1), out=best)
    return best


def _set_id(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches, size=SLICE):
        words, bounds = word_hashes(data, offsets)
        sizes, ids, minima, flips = [], [], [], []
        for a, b in zip(bounds, bounds[1:]):
            found = shingles(words[a:b])
            sizes.append(len(found))
            ids.append(_set_id(found) if len(found) else None)
            minima.append(_minima(found))
            flips.append(np.bincount((found % np.uint64(64 * len(FLIPS))).astype(np.int64), minlength=64 * len(FLIPS)) & 1)
        minima = np.array(minima)
        bits = [np.packbits((minima >> np.uint32(k)) & np.uint32(1), axis=1).view(np.int64) for k in (0, 1)]
        flips = np.packbits(np.array(flips, np.uint8), axis=1).view(np.int64)
        parts = mix(minima[:, : BANDS * ROWS].reshape(-1, ROWS).astype(np.uint64) * _PLACES[:ROWS]).sum(axis=1).reshape(-1, BANDS)
        bands = mix(parts + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": rows.column("doc_id"),
                "text_hash": rows.column("text_hash"),
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_id": pa.array(ids, pa.binary()),
                "bands": pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
                **{name: pa.array(np.ascontiguousarray(bits[k % 2][:, k // 2])) for k, name in enumerate(BITS)},
                **{name: pa.array(np.ascontiguousarray(flips[:, k])) for k, name in enumerate(FLIPS)},
            }
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches, size=SLICE):
        words, bounds = word_hashes(data, offsets)
        found = [shingles(words[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
        yield pa.record_batch({"set_id": rows.column("set_id"), "shingles": pa.array(found, pa.list_(pa.int64()))})


def _may_link(a: str, b: str) -> Column:
    """Whether the sizes and packed bits of two sets leave room for a similarity at the threshold."""
    sizes = [F.col(f"{side}.size") for side in (a, b)]
    bit = lambda side, k: F.col(f"{side}.bits{k}")
    differ = sum(
        F.bit_count(bit(a, k).bitwiseXOR(bit(b, k)).bitwiseOR(bit(a, k + 1).bitwiseXOR(bit(b, k + 1)))) for k in range(0, 2 * PLANES, 2)
    )
    agree = 1 - differ / F.lit(float(MINIMA))
    return (100 * F.least(*sizes) >= THRESHOLD * F.greatest(*sizes)) & ((agree - 0.25) / 0.75 >= THRESHOLD / 100 - SLACK)


def _differ_little(a: str, b: str) -> Column:
    """False only where two sets differ in more shingles than similar ones do."""
    flipped = sum(F.bit_count(F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))) for name in FLIPS)
    return (100 + THRESHOLD) * flipped <= (100 - THRESHOLD) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (a, b) reaches: node, root."""
    both = checkpointed(edges.union(edges.select("b", "a")).distinct())
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root"))
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.least("root", "near").alias("next"), "root")
        up = lower.select(F.col("node").alias("next"), F.col("next").alias("further"))
        roots = checkpointed(lower.join(up, "next").select("node", F.col("further").alias("root"), (F.col("further") != F.col("root")).alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def _similar(a: str, b: str) -> Column:
    """Whether two full sets reach the threshold."""
    both = F.size(F.array_intersect(a, b))
    return (100 + THRESHOLD) * both >= THRESHOLD * (F.size(a) + F.size(b))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components a, b: the pairs (id, of a; other_id, of b) whose full sets are similar."""
    others = sets.select(F.col("set_id").alias("other_id"), F.col("shingles").alias("of_other"))
    mine = sets.withColumnRenamed("set_id", "id")
    return pairs.join(mine, "id").join(others, "other_id").where(_similar("shingles", "of_other")).select("a", "b").distinct()


def _hub_pairs(members: DataFrame, hubs: DataFrame, parts: DataFrame) -> DataFrame:
    """Members and their buckets' hubs that may be linked. Bits are fetched once for each such pair of sets."""
    pairs = members.join(hubs, "band").where("set_id <> hub_id").select("set_id", "hub_id").distinct()
    a, b = (parts.select(F.struct("set_id", "part", "size", *BITS).alias(side)) for side in "ab")
    found = pairs.join(a, F.col("set_id") == F.col("a.set_id")).join(b, F.col("hub_id") == F.col("b.set_id"))
    near = found.where((F.col("a.part") != F.col("b.part")) & _may_link("a", "b"))
    return near.select(F.col("set_id").alias("id"), F.col("hub_id").alias("other_id"), F.col("a.part").alias("a"), F.col("b.part").alias("b"))


def _bucket_pairs(members: DataFrame) -> DataFrame:
    """The members that their bucket's hub is not connected with, and all others of the bucket that may be linked with them.

    Those in a large bucket are dealt to several tasks, which all see the others.
    """
    pieces = F.ceil(F.col("n") / PIECE)
    a = members.where("part <> hub_part").withColumn("piece", F.pmod(F.xxhash64("set_id"), pieces)).alias("a")
    b = members.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))).alias("b")
    near = (F.col("a.band") == F.col("b.band")) & (F.col("a.piece") == F.col("b.piece")) & (F.col("a.part") != F.col("b.part"))
    near = near & _may_link("a", "b") & _differ_little("a", "b")
    ends = [F.struct(F.col(f"{side}.set_id"), F.col(f"{side}.part")) for side in "ab"]
    pairs = a.join(b, near).select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()
    return pairs.select(F.col("a.set_id").alias("id"), F.col("b.set_id").alias("other_id"), F.col("a.part").alias("a"), F.col("b.part").alias("b"))


def _linked_sets(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Component (a set_id) of every set that shares a bucket with another: set_id, part."""
    distinct = sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("row"), F.first("bands").alias("bands"),
        F.first("n_shingles").alias("size"), *[F.first(name).alias(name) for name in BITS + FLIPS],
    )
    shared = distinct.select(F.explode("bands").alias("band")).groupBy("band").count().where("count > 1")
    members = checkpointed(distinct.select(F.explode("bands").alias("band"), "set_id").join(shared, "band"))
    weight = members.groupBy("set_id").agg(F.sum("count").alias("weight"))
    chosen = checkpointed(distinct.drop("bands").join(weight, "set_id"))
    texts = docs.select("doc_id", text_of(docs).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    where = chosen.select("set_id", F.col("row.doc_id").alias("id"), F.col("row.text_hash").alias("hash"))
    found = texts.join(where, texts["doc_id"].eqNullSafe(where["id"]) & (texts["text_hash"] == where["hash"]))
    sets = checkpointed(
        found.select("set_id", "text").mapInArrow(_full_sets, "set_id binary, shingles array<long>").dropDuplicates(["set_id"])
    )
    members = members.drop("count")
    parts = chosen.select("set_id", F.col("set_id").alias("part"), "weight", "size", *BITS)
    turn, left = 0, None
    while True:
        now = members.join(parts.select("set_id", "part", "weight"), "set_id")
        # The first hub is the member with most company in its buckets: the text that others vary.
        order = F.xxhash64("set_id", F.lit(turn)) if turn else F.struct("weight", "set_id")
        hubs = checkpointed(
            now.groupBy("band").agg(
                F.max_by(F.struct("set_id", "part"), order).alias("hub"), F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high")
            ).where("low < high").select("band", "n", F.col("hub.set_id").alias("hub_id"), F.col("hub.part").alias("hub_part"))
        )
        before, left = left, hubs.agg(F.sum("n")).first()[0]
        if not left:
            break
        if last := turn > 0 and left > (1 - WORTHWHILE) * before:
            pairs = _bucket_pairs(members.join(hubs.drop("hub_id"), "band").join(parts.drop("weight"), "set_id").join(chosen.select("set_id", *FLIPS), "set_id"))
        else:
            pairs = _hub_pairs(members, hubs, parts)
        links = checkpointed(_confirmed(pairs, sets))
        if not links.isEmpty():
            roots = connected(links).withColumnRenamed("node", "part")
            parts = checkpointed(parts.join(roots, "part", "left").withColumn("part", F.coalesce("root", "part")).drop("root"))
        if last:
            break
        turn += 1
    return parts.select("set_id", "part")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """Near-duplicate class of every document.

    Documents are linked when 100 * shared shingles >= 75 * shingles of either. Returns, for
    each row of `docs`: doc_id, text_hash, n_shingles, component_id (the smallest doc_id that
    links reach) and kept (whether that is the document itself). Texts that are null, empty
    or without words have no shingles and link to nothing. Rows whose doc_id is null take
    part; a class of only such rows has a null component_id. Repeated rows are all kept or
    all dropped. Extra columns are not read.
    """
    rows = docs.select("doc_id", text_of(docs).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, n_shingles long, set_id binary, bands array<long>, " + ", ".join(f"{name} long" for name in BITS + FLIPS)
    sketches = checkpointed(rows.mapInArrow(_sketch, schema))
    parts = _linked_sets(docs, sketches)
    least = sketches.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    parts = least.join(parts, "set_id", "left").withColumn("part", F.coalesce("part", "set_id"))
    component = parts.groupBy("part").agg(F.min("first_id").alias("component_id"))
    parts = parts.join(component, "part").select("set_id", "component_id")
    return (
        sketches.select("doc_id", "text_hash", "n_shingles", "set_id").join(parts, "set_id", "left")
        .withColumn("component_id", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "text_hash", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class (the one with the smallest doc_id), all columns.

    Repeated rows count as copies: one stays.
    """
    # One key, equal also where its doc_id is null, serves both steps: whole texts are shuffled once.
    # Its hash is never null on either side; keys that differ in that would be cast and shuffled again.
    text_hash = F.coalesce("text_hash", F.lit(0)).alias("text_hash")
    kept = duplicate_classes(docs).where("kept").select(F.struct("doc_id", text_hash).alias("_row")).distinct()
    keyed = docs.withColumn("_row", F.struct("doc_id", F.xxhash64(text_of(docs)).alias("text_hash")))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of `documents`."""
    return duplicate_classes(table(spark, data_dir, "documents")).drop("text_hash")
