from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cinerank.llm.shard_packing import pack_shards


def test_shards_are_near_equal_and_gapless(documents):
    rng = random.Random(5)
    texts = [None, "", "é"] + ["w " * int(rng.lognormvariate(4, 1)) + str(k) for k in range(3000)] + ["same text"] * 1500 + ["twice", "twice"]
    rows = list(enumerate(texts)) + [(None, "no id"), (5, texts[5])]
    got = pack_shards(documents(rows).withColumn("size", F.lit("own"))).collect()
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in got) == sorted((str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    size, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        where[r.text_crc32].add(r.shard)
    assert len(size) == 16 and max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for text, s in where.items() if text != zlib.crc32(b"same text"))


def test_copies_share_a_shard_in_a_small_table(documents):
    texts = [f"text {k} " + "w " * (k % 50) for k in range(400)] + [f"copied {k % 20}" for k in range(200)]
    where = defaultdict(set)
    for r in pack_shards(documents(list(enumerate(texts)))).collect():
        where[r.text_crc32].add(r.shard)
    assert len(where) == 420 and all(len(s) == 1 for s in where.values())


def test_empty_table(documents):
    assert pack_shards(documents([])).count() == 0
