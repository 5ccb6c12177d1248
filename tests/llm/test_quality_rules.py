from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cinerank.llm.quality_rules import judge_documents, keep_good


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def prose(rng, n):
    return " ".join(rng.choice("ab") * rng.randrange(1, 12) + str(rng.randrange(10**6)) for _ in range(n))


def test_statistics_equal_a_plain_count(documents):
    rng = random.Random(8)
    run = prose(rng, 12)
    texts = [None, "", " \t\n", "one", run, f"{run} {run}", f"{run}\n{prose(rng, 50)}\n{run}\n{run}", "a " * 9, "x\n\n \nx\ny\r\nx", "é🙂\x85b | <b> #", "w " * 30000]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(60)] + [prose(rng, 20000)]
    docs = documents(list(enumerate(texts)) + [(None, "no id")]).withColumn("words", F.lit("own")).withColumn("length", F.lit(1))
    got = {r.doc_id: tuple(r)[1:7] for r in judge_documents(docs).collect()}
    assert got == {k: by_hand(t) for k, t in [*enumerate(texts), (None, "no id")]}


def test_outliers_go_and_their_neighbours_stay(documents):
    rng = random.Random(9)
    rows = [(k, prose(rng, rng.choice((30, 100, 3000))), "en", f"s{k % 3}") for k in range(300)]
    junk = [(1000 + k, prose(rng, 80).replace(" ", "*** | "), "en", f"s{k % 3}") for k in range(30)]
    docs = documents(rows + junk + [(2000, None), (2001, prose(rng, 60), None, None)]).withColumn("kept", F.lit("own"))
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {2001} == {r[0] for r in rows}
    assert keep_good(docs.limit(0)).count() == 0
