from __future__ import annotations

import random

from pyspark.sql import functions as F

from cinerank.llm.decontaminate import drop_leaks, find_leaks


def test_passages_are_found_despite_replaced_words(spark, documents):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)]
    prose = lambda n: rng.choices(vocabulary, k=n)
    items = [prose(n) for n in (14, 30, 60, 12, 5, 9)]

    def edited(words, every):
        return [f"x{k}" if k % every == every - 1 else w for k, w in enumerate(words)]

    texts = {
        1: prose(200) + items[0] + prose(50),
        2: items[1],
        3: prose(5) + edited(items[2], 8) + prose(90),
        4: prose(40) + items[2][20:40] + prose(40),
        5: prose(3000) + items[3] + items[1] + items[1],
        6: prose(500),
        7: prose(30) + items[2][:8] + prose(30),
        8: items[4],
        11: prose(20) + items[5] + prose(20),
        12: prose(20) + items[5][:8] + prose(20),
    }
    rows = [(k, " ".join(w).upper() if k == 2 else "\n".join(w)) for k, w in texts.items()] + [(9, None), (10, ""), (2, " ".join(items[1]))]
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(7, None)], "item_id long, text string")
    docs = documents(rows).withColumn("item_id", F.lit(-1))
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert got == {(1, 0), (2, 1), (3, 2), (4, 2), (5, 3), (5, 1), (11, 5)}
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark).collect()) == [6, 7, 8, 9, 10, 12]


def test_nearly_all_short_items_with_a_quarter_replaced_are_found(spark, documents):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items, texts, expected = [], [], set()
    for k in range(1500):
        item = words(rng.randrange(13, 31))
        copy = list(item)
        for at in rng.sample(range(len(item)), len(item) // 4):
            copy[at] = f"x{k}"
        items.append((k, " ".join(item)))
        texts.append((k, " ".join(words(30) + copy + words(30))))
        expected.add((k, k))
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found <= expected and len(found) >= 0.99 * len(expected)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(documents([(1, "a b")]), none).count() == 0
    assert find_leaks(documents([]), none).count() == 0
