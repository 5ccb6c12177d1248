from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cinerank.llm import languages
from cinerank.llm.byte_network import Network
from cinerank.llm.languages import LENGTH, cut_windows, fit, predict, text_windows

WORDS = {
    "en": "the and that with from this have which they were been their would there about".split(),
    "de": "der und nicht mit auf für eine auch nach werden über schon immer zwischen gegen".split(),
    "fr": "les des une dans pour être plus avec sont cette mais aussi très après même".split(),
}


def prose(rng, lang, n):
    return " ".join(rng.choices(WORDS[lang], k=n))


def test_held_out_texts_get_their_language(documents, monkeypatch):
    monkeypatch.setattr(languages, "TRAINING_WINDOWS", 400)
    rng = random.Random(5)
    rows = [(k, prose(rng, lang, rng.choice((12, 60, 300))), lang) for k, lang in enumerate(rng.choices(list(WORDS), k=900))]
    odd = [(2000, None, "en"), (2001, "", "de"), (2002, "12 + 30 = 42 !?", "fr"), (2003, prose(rng, "fr", 40_000), None), (None, prose(rng, "de", 50), None), (7, "twice", "en"), (7, "twice", "en")]
    docs = documents(rows + odd).withColumn("score", F.lit("own"))
    fitted = fit(docs.where("doc_id % 3 > 0"))
    assert fitted[1] == ["de", "en", "fr"]
    found = predict(docs, fitted).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    got = {r.doc_id: r.lang_pred for r in found}
    unseen = [r for r in rows if r[0] % 3 == 0]
    assert sum(got[i] == lang for i, _, lang in unseen) >= 0.98 * len(unseen)
    assert [got[k] for k in (2000, 2001, 2002, 2003, None)] == ["und", "und", "und", "fr", "de"]
    again = fit(docs.where("doc_id % 3 > 0").repartition(5))
    assert all(np.array_equal(a, b) for a, b in zip(fitted[0].weights(), again[0].weights()))


def test_nothing_to_learn_from(documents):
    docs = documents([(1, "some words", None), (2, None, "en")])
    assert fit(docs) is None and fit(documents([])) is None
    assert [tuple(r)[1:] for r in predict(docs, None).collect()] == [("und", 0.0)] * 2


def test_windows_cover_every_run_of_bytes():
    rng = np.random.default_rng(1)
    sizes = [0, 1, LENGTH - 1, LENGTH, LENGTH + 1, 5 * LENGTH, 1000]
    texts = [rng.integers(97, 123, n).astype(np.uint8) for n in sizes]
    data, offsets = np.concatenate(texts), np.r_[0, np.cumsum(sizes)]
    starts, owner, first = text_windows(data, offsets)
    windows = cut_windows(np.append(data, np.full(LENGTH, 32, np.uint8)), starts, offsets[1:][owner])
    for k, text in enumerate(texts):
        mine = [w.tobytes() for w in windows[first[k] : first[k + 1]]]
        runs = {text[at : at + 5].tobytes() for at in range(max(1, len(text) - 4))}
        assert all(any(run in w for w in mine) for run in runs)
        assert {x for w in mine for x in w} <= set(text.tolist()) | {32}


def test_gradients_equal_differences():
    rng = np.random.default_rng(2)
    network = Network.random(3, 1)
    for name in ("tables", "biases"):
        setattr(network, name, [w.astype(np.float64) for w in getattr(network, name)])
    network.dense, network.bias = network.dense.astype(np.float64), network.bias.astype(np.float64)
    windows, labels = rng.integers(0, 256, (6, 20)).astype(np.uint8), np.array([0, 1, 2, 0, 1, 2])
    loss = lambda: -network.log_probabilities(windows)[np.arange(6), labels].mean()
    for weight, gradient in zip(network.weights(), network.gradients(windows, labels)):
        for at in np.flatnonzero(gradient)[:5]:
            place, step = np.unravel_index(at, weight.shape), 1e-6
            weight[place] += step
            high = loss()
            weight[place] -= 2 * step
            low = loss()
            weight[place] += step
            assert abs((high - low) / (2 * step) - gradient[place]) < 1e-6
