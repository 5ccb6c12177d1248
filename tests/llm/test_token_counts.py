from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from cinerank.llm import token_counts
from cinerank.llm.pieces import load

PARTS = [" ", "  ", "\n", "\x1c", "\xa0", " ", "a", "Word", "'s", "é", "12", ".", "!!", "<|endoftext|>", "中", "”", "🙂", "\x00"]


def test_counts_equal_the_library(documents, monkeypatch):
    monkeypatch.setattr(token_counts, "FREQUENT", 20)
    rng = random.Random(2)
    texts = [None, "", " ", "many words " * 30000] + ["".join(rng.choices(PARTS, k=rng.randrange(20))) for _ in range(3000)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = load(file.read())
    docs = documents(list(enumerate(texts))).withColumn("n_tokens", F.lit("own"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs).collect()}
    sizes = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert got == {k: (len((t or "").encode()), n, n > 1024) for k, (t, n) in enumerate(zip(texts, sizes))}


def test_a_repeated_run_of_more_tokens_than_two_bytes_count(documents):
    # A made-up run without white space, as encoded files have them.
    text = "".join(random.Random(3).choices("ABCDEFGHabcdefgh0123456789+/", k=150_000))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        size = len(load(file.read()).encode(text, add_special_tokens=False).ids)
    docs = documents([(1, f"{text} {text}"), (2, text), (3, text)]).coalesce(1)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, limit=65_536).collect()}
    assert size > 65_535 and got[2] == got[3] == size and got[1] >= 2 * size


def test_frequent_pieces_come_from_every_part_of_the_table(spark):
    rows = spark.range(0, 40, 1, 40).select(F.expr("repeat(concat(' word', id), 3)").alias("text"))
    assert set(token_counts._frequent_pieces(rows)) >= {f" word{k}".encode() for k in range(40)}


def test_empty_table(documents):
    assert token_counts.count_tokens(documents([])).count() == 0
