from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm.boundary_set import ArrayContainer, BitmapContainer, BoundarySet, RunContainer, character_boundaries, container
from cinerank.llm.fill_middle import original, rearrange


def by_hand(doc_id, text):
    """Form, lengths and text, by slicing a Python string."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_equal_string_slices_and_can_be_rebuilt(documents):
    rng = random.Random(4)
    signs = ["a", " ", "\n", "é", "中", "🙂", "\x00", "é", "<", "<P", ">", "S>", "M"]
    texts = [None, "", "x", "<P>", "a<M>b", "🙂", "plain words " * 20_000] + ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(600)]
    texts += ["".join(rng.choices(signs[:6], k=150_000)) for _ in range(4)]
    rows = [*enumerate(texts), (None, "without an id"), (5, "again"), (5, "again")]
    docs = documents(rows).withColumn("form", F.lit("own")).withColumn("n", F.lit(1))
    got = rearrange(docs).withColumn("back", original(F.col("text"), F.col("form"))).collect()
    key = lambda row: tuple((x is not None, x) for x in row)
    assert sorted((tuple(r) for r in got), key=key) == sorted(((i, *by_hand(i, t), t or "") for i, t in rows), key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table(documents):
    assert rearrange(documents([])).count() == 0


@pytest.mark.parametrize("kind, members", [
    (RunContainer, np.ones(65_536, bool)),
    (ArrayContainer, np.random.default_rng(1).random(65_536) < 0.01),
    (BitmapContainer, np.random.default_rng(2).random(65_536) < 0.5),
    (BitmapContainer, np.random.default_rng(3).random(40_001) < 0.6),
])
def test_containers_select_every_member(kind, members):
    made = container(members)
    assert type(made) is kind
    assert [made.select(k) for k in range(np.count_nonzero(members))] == np.flatnonzero(members).tolist()


def test_select_crosses_containers_and_skips_empty_ones():
    members = np.zeros(300_000, bool)
    places = [0, 65_535, 65_536, 262_144, 299_999]
    members[places] = True
    made = BoundarySet(members)
    assert len(made) == 5 and [made.select(k) for k in range(5)] == places


def test_boundaries_of_characters():
    text = "aé中🙂"
    made = character_boundaries(np.frombuffer(text.encode(), np.uint8))
    assert [made.select(k) for k in range(len(made))] == [0, 1, 3, 6, 10]
