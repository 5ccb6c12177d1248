from __future__ import annotations

import math
import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from cinerank.llm import class_ngrams


def test_base_scores_by_hand_and_a_better_model_on_held_out_text(documents, monkeypatch):
    monkeypatch.setattr(class_ngrams, "FREQUENT", 30)
    rng = random.Random(7)
    nouns, verbs = [f"noun{k}" for k in range(40)], [f"v{k}" for k in range(40)]
    sentence = lambda: f"The {rng.choice(nouns)} {rng.choice(verbs)} a {rng.choice(nouns)}"
    texts = [None, "", " \n", "unseen words here"] + [" ".join(sentence() for _ in range(rng.randrange(1, 40))) for _ in range(400)]
    rows = list(enumerate(texts)) + [(None, "the end"), (5, texts[5])]
    held = lambda i: zlib.crc32(str("" if i is None else i).encode()) % 7 == 2
    tokens = lambda t: (t or "").encode().lower().split() + [None]
    count = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    total, kinds = sum(count.values()), len(count)
    expected = sorted(
        (str(i), held(i), len(tokens(t)), sum(count[w] > 0 for w in tokens(t)), total, round(sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in tokens(t)), 6))
        for i, t in rows
    )
    got = class_ngrams.score_documents(documents(rows).withColumn("word", F.lit("own"))).collect()
    assert sorted((str(r[0]), *r[1:5], round(r.base_score, 6)) for r in got) == expected
    assert all(r.score < 0 for r in got)
    assert sum(r.score for r in got if r.held_out) > 0.8 * sum(r.base_score for r in got if r.held_out)


def test_words_beyond_the_clustered_ones_learn_their_class(documents, monkeypatch):
    monkeypatch.setattr(class_ngrams, "FREQUENT", 1500)
    rng = random.Random(4)
    # Nouns and verbs alternate; all have five bytes, and most are too rare to be clustered.
    nouns, verbs = [f"n{k:04}" for k in range(3000)], [f"v{k:04}" for k in range(3000)]
    rows = [(k, " ".join(rng.choice(verbs if j % 2 else nouns) for j in range(60))) for k in range(1500)]
    held = [r for r in class_ngrams.score_documents(documents(rows)).collect() if r.held_out]
    # Knowing which kind comes next halves the choice: log10(2) for each word, less what the ends cost.
    assert sum(r.score - r.base_score for r in held) > 0.25 * sum(r.n_tokens for r in held)


def test_empty_table(documents):
    assert class_ngrams.score_documents(documents([])).count() == 0
