from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from cinerank.llm.mixing import mixing_plan, repeat_to_targets, with_copies


def targets_by_hand(sizes):
    """Share 150 % by weight; what exceeds twice a source's size goes round again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    budget, full = 1.5 * sum(sizes.values()), set()
    while True:
        left = budget - sum(2 * sizes[s] for s in full)
        rest = sum(w for s, w in weight.items() if s not in full)
        target = {s: 2 * sizes[s] if s in full else left * weight[s] / rest for s in order}
        if not (over := {s for s in order if s not in full and target[s] > 2 * sizes[s]}):
            return target
        full |= over


def test_sources_meet_their_targets(spark):
    rng = random.Random(6)
    rows = [(k, rng.choice(["b", "a", None, "é", "b", "b"]), int(rng.lognormvariate(5, 1.2))) for k in range(3000)]
    rows += [(3000 + k, "a", 0) for k in range(5)] + rows[:3]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = with_copies(sizes, mixing_plan(sizes)).collect()
    words, taken = Counter(), Counter()
    for r in found:
        words[r.source] += r.size
        taken[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 2
    expected = targets_by_hand(words)
    assert len(found) == len(rows)
    for r in found:
        assert r.source_size == words[r.source] and abs(r.target - expected[r.source]) < 1e-6 * r.target
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 0.01 * target
    again = with_copies(sizes, mixing_plan(sizes)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_rows_repeat_with_all_their_columns(documents):
    docs = documents([(k, "w " * (k % 50), "en", "ab"[k % 2]) for k in range(400)] + [(None, None)]).withColumn("size", F.lit("own"))
    mixed = repeat_to_targets(docs)
    assert mixed.columns == docs.columns
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) == 2
    assert repeat_to_targets(docs.limit(0)).count() == 0
