from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cinerank.llm import merge_path
from cinerank.llm.common import stored
from cinerank.llm.token_alignment import align_blocks, align_documents, byte_characters, support_of_links

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, A))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, B))


def spans(tokenizers, text):
    """(id, start, end) of the tokens of both, or nothing where bytes differ."""
    a, b = tokenizers
    known = byte_characters()
    of_a = [(k, bytes(known[c] for c in a.id_to_token(k))) for k in a.encode(" " + text, add_special_tokens=False).ids]
    of_b = [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text)]
    if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (of_a, of_b)):
        return [], []
    found = []
    for side in (of_a, of_b):
        ends = np.cumsum([len(x) for _, x in side]).tolist()
        found.append([(k, end - len(x), end) for (k, x), end in zip(side, ends)])
    return found


def by_hand(tokenizers, texts):
    """All columns by comparing every two tokens of a text."""
    links, out = [], []
    for text in texts:
        a, b = spans(tokenizers, text or "")
        links.append([(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]])
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [[",".join(str(x[0]) for x in side if low < x[2] <= high) for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        out.append((len(a), len(b), len(cuts), len(links[-1]), ";".join("|".join(g) for g in groups)))
    holders = Counter(pair for found in links for pair in set(found))
    highest = defaultdict(int)
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    return [(*row, sum(holders[p] == highest[p[0]] for p in found), sum(holders[p] for p in found)) for row, found in zip(out, links)]


def test_alignment_equals_all_pairs_of_tokens(documents, tokenizers):
    rng = random.Random(6)
    signs = [" ", "  ", "\n", "\t", "a", "Word", "ing", "'s", "é", "12", ".", "!!", "<|endoftext|>", "<s>", "中", "🙂", "\x00", "▁", "\xa0"]
    texts = [None, "", " ", "  ", "x", "▁", "one two three", "one two three", "word " * 60]
    texts += ["".join(rng.choices(signs, k=rng.randrange(25))) for _ in range(300)]
    docs = documents([*enumerate(texts)]).withColumn("groups", F.lit("own")).withColumn("pairs", F.lit(1)).repartition(3)
    expected = by_hand(tokenizers, texts)
    got = {r.doc_id: tuple(r)[1:] for r in align_documents(docs, A, B).collect()}
    assert got == {k: row[:5] for k, row in enumerate(expected)}
    blocks = stored(align_blocks(docs, A, B).withColumnRenamed("groups", "groups_sha256"))
    got = {r.doc_id: (r.n_best, r.count_sum) for r in support_of_links(blocks).collect()}
    assert got == {k: row[5:] for k, row in enumerate(expected)}


def test_long_texts_and_empty_tables(documents, tokenizers):
    text = "A longer line of words, repeated; " * 8000
    row = align_documents(documents([(None, text)]), A, B).first()
    a, b = spans(tokenizers, text)
    common = {x[2] for x in a} & {y[2] for y in b}
    assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(common), len(a) + len(b) - len(common))
    blocks = stored(align_blocks(documents([]), A, B).withColumnRenamed("groups", "groups_sha256"))
    assert support_of_links(blocks).count() == 0


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_pieces_join_to_the_whole_merge(monkeypatch, piece):
    monkeypatch.setattr(merge_path, "PIECE", piece)
    rng = np.random.default_rng(piece)
    for size in (1, 2, 5, 60):
        a, b = (np.unique(np.append(rng.integers(1, size + 1, rng.integers(size + 1)), size)) for _ in range(2))
        inside = lambda ends, k: (ends[k - 1] if k else 0, ends[k])
        pairs = [(i, j) for i in range(len(a)) for j in range(len(b)) if inside(a, i)[0] < b[j] and inside(b, j)[0] < a[i]]
        common = np.intersect1d(a, b)
        first, second, group = merge_path.overlaps(a, b)
        assert list(zip(first.tolist(), second.tolist())) == pairs
        assert group.tolist() == [int(np.searchsorted(common, min(a[i], b[j]))) for i, j in pairs]
