from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from cinerank.llm import token_shards, wavelet
from cinerank.llm.pieces import load

ODD = [None, "", " ", "a", "Café’s  12\t\n x\xa0 y", "<|endoftext|> x", "\x00 \x1c b", "don't!! stop...\r\n", "中文 字　x", "x " * 40000, "a", "a"]


@pytest.mark.parametrize("size, top", [(0, 9), (1, 0), (300_000, 49_407), (5000, 70_000)])
def test_wavelet_matrix_answers_like_the_plain_ids(size, top):
    ids = np.random.default_rng(5).integers(0, top + 1, size) if size else np.zeros(0, np.int64)
    matrix = wavelet.WaveletMatrix(wavelet.build(ids))
    assert len(matrix) == size and (matrix.tokens() == ids).all()
    for at in random.Random(1).choices(range(size), k=20) if size else []:
        token, end = int(ids[at]), at + 1
        assert matrix[at] == token
        assert matrix.count(token, end) == (ids[:end] == token).sum()
        assert matrix.find(token, matrix.count(token, end) - 1) == at
    assert matrix.count(top + 1) == 0


def test_documents_come_back_as_the_library_encodes_them(documents, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_TOKENS", 50)
    rows = [(7 * k % 23, t) for k, t in enumerate(ODD)] + [(None, "no id")]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = load(file.read())
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_shards.encode_documents(documents(rows)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected


def test_empty_table(documents):
    assert token_shards.encode_documents(documents([])).count() == 0
