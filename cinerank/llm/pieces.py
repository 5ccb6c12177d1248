"""Encoding whole text columns through a cache of pieces.

A piece is a run of white space with the word after it, or the punctuation that follows a
word. Tokens never cross from a word into either, so a text's ids are those of its pieces in
turn, and each distinct piece is encoded once for each Python worker.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import repeat

import numpy as np
from pyspark.sql import SparkSession

from cinerank.llm.hashing import Lookup, inside_words, span_hashes

#: Distinct pieces that a worker remembers before it forgets those that came only once.
CACHE = 1 << 20
#: New pieces encoded at a time: a tokenizer takes some hundred bytes for each byte of its input.
RUN = 1 << 14


def tokenizer_json(spark: SparkSession, name: str, folder: str | None = None):
    """Broadcast a tokenizers file, so that executors need no copy of their own.

    `folder` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def load(text: str, plain: bool = False):
    """A tokenizer that runs in the calling thread. `plain`: special tokens' strings in texts are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain
    return tokenizer


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all pieces, and the index of each text's first one (one more at the end)."""
    inside = inside_words(data)
    cut = ~inside
    cut[1:] &= inside[:-1]
    letter = ((data | np.uint8(32)) - np.uint8(97)) < 26
    cut[1:] |= _STOPS[data[1:]] & letter[:-1]
    # Unicode white space may join the run: after characters that could be such, nothing is cut.
    for lead, width in ((data - np.uint8(0x1C) < 4, 1), (data == 0xC2, 2), (data - np.uint8(0xE1) < 3, 3)):
        after = np.flatnonzero(lead) + width
        cut[after[after < len(data)]] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    return starts, np.r_[starts[1:], len(data)][: len(starts)], np.searchsorted(starts, offsets)


#: Marks the end of a piece in a run of pieces; as white space comes first, it stays a token of its own.
_MARK = " \x00"
#: Pieces that begin otherwise could join the mark before them.
_OPENERS = frozenset(" \n" + string.ascii_letters)
_STOPS = np.zeros(256, bool)
_STOPS[list(b".,;:!?")] = True


class PieceEncoder:
    """Token ids of pieces, each distinct piece encoded once."""

    cut = staticmethod(pieces)

    def __init__(self, tokenizer):
        self.tokenizer, self.cache = tokenizer, CACHE
        self._reset()

    def _reset(self) -> None:
        self.known = Lookup(np.zeros(0, np.uint64))
        self.recent: dict[int, int] = {}
        self.keys = np.zeros(0, np.uint64)
        self.lengths = np.zeros(0, np.int64)
        self.ends = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.again = np.zeros(0, bool)

    def _forget(self) -> None:
        """Keep only the pieces that came again since the last time, or none if these are most."""
        kept = np.flatnonzero(self.again)
        if len(kept) > self.cache // 2:
            return self._reset()
        lengths = self.lengths[kept]
        ends = np.cumsum(lengths)
        self.ids = self.ids[np.repeat(self.ends[kept] - ends, lengths) + np.arange(lengths.sum())]
        self.keys, self.lengths, self.ends, self.again = self.keys[kept], lengths, ends, np.zeros(len(kept), bool)
        self.known, self.recent = Lookup(self.keys), {}

    def _encode_new(self, texts: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """The pieces in the order in which they were encoded, all their ids, and the number of each."""
        single = lambda batch: [e.ids for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
        mark = single([_MARK])[0]
        plain = [k for k, t in enumerate(texts) if t[0] in _OPENERS and not t.isspace() and "\x00" not in t]
        run = np.array(single([_MARK.join([*(texts[k] for k in plain), ""])])[0], np.uint32)
        stops = np.flatnonzero(run == mark[-1])
        if len(stops) == len(plain):
            lengths = np.diff(stops, prepend=-1) - len(mark)
            keep = np.ones(len(run), bool)
            for k in range(len(mark)):
                keep[stops - k] = False
            run = run[keep]
        else:  # the mark's id also stands inside other pieces
            plain, run, lengths = [], run[:0], np.zeros(0, np.int64)
        taken = set(plain)
        others = [k for k in range(len(texts)) if k not in taken]
        ids = single([texts[k] for k in others])
        more = np.fromiter((i for x in ids for i in x), np.uint32)
        return plain + others, np.concatenate([run, more]), np.r_[lengths, np.fromiter(map(len, ids), np.int64, len(ids))]

    def slots_of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Cache slot of every piece; unseen ones are encoded first."""
        if len(self.keys) > self.cache:
            self._forget()
        if len(self.recent) > len(self.known.keys) // 4:
            self.known, self.recent = Lookup(self.keys), {}
        slots = self.known.find(hashes)
        missing = np.flatnonzero(slots < 0)
        self.again[slots[slots >= 0]] = True
        if len(missing):
            distinct, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            found = np.fromiter(map(self.recent.get, distinct.tolist(), repeat(-1)), np.int64, len(distinct))
            self.again[found[found >= 0]] = True
            new = np.flatnonzero(found < 0)
            if len(new):
                text, at = memoryview(data), missing[first[new]]
                spans, runs = list(zip(starts[at].tolist(), ends[at].tolist())), []
                for k in range(0, len(new), RUN):
                    order, ids, lengths = self._encode_new([str(text[a:b], "utf-8") for a, b in spans[k : k + RUN]])
                    runs.append((new[k : k + RUN][order], ids, lengths))
                new, ids, lengths = map(np.concatenate, zip(*runs))
                found[new] = np.arange(len(self.keys), len(self.keys) + len(new))
                self.recent.update(zip(distinct[new].tolist(), found[new].tolist()))
                self.keys = np.concatenate([self.keys, distinct[new]])
                self.ids = np.concatenate([self.ids, ids])
                self.lengths = np.concatenate([self.lengths, lengths])
                self.again = np.concatenate([self.again, np.zeros(len(new), bool)])
                self.ends = np.concatenate([self.ends, np.cumsum(lengths) + self.ends[-1:].sum()])
            slots[missing] = found[back]
        return slots

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start (one more at the end)."""
        starts, ends, bounds = self.cut(data, offsets)
        slots = self.slots_of(data, starts, ends, span_hashes(data, starts, ends))
        lengths = self.lengths[slots]
        upto = np.r_[0, np.cumsum(lengths)]
        at = np.repeat(self.ends[slots] - upto[1:], lengths)
        return self.ids[at + np.arange(upto[-1])], upto[bounds]


@lru_cache(maxsize=2)
def worker_encoder(text: str, plain: bool = False) -> PieceEncoder:
    """This process's encoder for a tokenizer file; tasks that follow find its pieces known."""
    return PieceEncoder(load(text, plain))
