"""The cache of encoded pieces."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np

from cinerank.llm import pieces


def test_a_full_cache_forgets_pieces_that_came_once(monkeypatch):
    monkeypatch.setattr(pieces, "CACHE", 100)
    encoder = pieces.PieceEncoder(pieces.load(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()))
    for k in range(40):
        # Words made up for the test: ten that always come, thirty that come once.
        text = " ".join([*(f"often{n}" for n in range(10)), *(f"once{k}x{n}" for n in range(30))])
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = encoder.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.keys) <= 100 + 40
        if k > 1:
            starts, ends, _ = pieces.pieces(data, np.array([0, len(data)]))
            assert (encoder.known.find(pieces.span_hashes(data, starts, ends)[1:10]) >= 0).all()
