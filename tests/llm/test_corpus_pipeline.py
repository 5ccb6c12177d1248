from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, kept string, hash long, text_hash long, copies string"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("corpus")


def prose(rng, n):
    return " ".join(rng.choice("abcde") * rng.randrange(1, 9) + str(rng.randrange(10**5)) for _ in range(n))


def run(spark, folder, name, rows, items):
    # Columns beside the first four belong to the caller and clash with names that stages use.
    docs = spark.createDataFrame([(*row, "own", 1, 2, None) for row in rows], SCHEMA)
    docs.write.parquet(f"{folder}/{name}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/{name}/benchmark.parquet")
    return corpus_pipeline.run(spark, f"{folder}/{name}")


def test_junk_copies_and_leaks_go_and_the_rest_is_encoded(spark, folder):
    rng = random.Random(12)
    clean = [(k, prose(rng, rng.randrange(60, 200)), "en", f"s{k % 3}") for k in range(150)]
    item = prose(rng, 30)
    junk = [(1000, None, "en", "s0"), (1001, "", None, None), (1002, "too short", "en", "s1"), (1003, "again " * 300, "en", "s1")]
    copies = [(2000 + k, clean[k][1], "en", "s2") for k in range(20)]
    leaks = [(3000, f"{prose(rng, 40)} {item} {prose(rng, 40)}", "en", "s0")]
    found = run(spark, folder, "mixed", clean + junk + copies + leaks, [(1, item), (2, None), (None, "")]).collect()
    ids = {r.doc_id for r in found}
    assert ids <= {row[0] for row in clean} and len(ids) > 100
    assert all(r.n_tokens > 1 for r in found)


def test_empty_tables(spark, folder):
    assert run(spark, folder, "empty", [], []).count() == 0
