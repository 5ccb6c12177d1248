from __future__ import annotations

import random

from pyspark.sql import functions as F

from cinerank.llm.near_duplicates import drop_near_duplicates, duplicate_classes


def brute_force(rows):
    """Component of each document by comparing all pairs of shingle sets."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    part = {i: i for i in sets}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                part[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_classes_equal_all_pairs(documents):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = [None, "", " \t ", "one two", "ONE  two", "a b c d e", "a b c d f", "x y z"]
    for _ in range(4):
        base = rng.choices(vocabulary, k=120)
        texts += [edited(rng, base, rng.randrange(6)) for _ in range(40)]
    texts += [" ".join(rng.choices(vocabulary, k=n)) for n in (3, 50, 200, 30000)] + [texts[-1]] * 3
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in duplicate_classes(documents(rows)).collect()}
    assert got == brute_force(rows)


def test_one_document_of_each_class_stays_whole(documents):
    rows = [(5, "a b c d e f"), (3, "A b c d e f"), (3, "A b c d e f"), (None, "a b c d e f"), (7, None), (8, "")]
    docs = documents(rows).withColumn("set_id", F.lit("own")).withColumn("band", F.lit(1))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8]


def test_whole_texts_are_shuffled_once(spark, documents):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = drop_near_duplicates(documents([(1, "a b c d e f"), (2, "a b c d e f")]))
        after_join = kept._jdf.queryExecution().executedPlan().toString().split("LeftSemi")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in after_join and "Exchange" not in after_join


def test_empty_table(documents):
    assert duplicate_classes(documents([])).count() == 0
