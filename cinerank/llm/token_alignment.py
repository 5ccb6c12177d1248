"""Which tokens of two tokenizers stand for the same bytes, document by document.

Tokenizer A is a byte-level BPE file of the tokenizers library, B a BPE model of the
sentencepiece library. Texts are encoded behind one space. Where tokens of both end at the same
byte, a group of tokens closes: it holds the smallest runs of A and B that spell the same bytes.
Within a group, every A token is linked with the B tokens that it shares bytes with.

A link's support is the number of documents that hold the same two ids linked. Tasks count it
for blocks of documents, so only each block's distinct id pairs are shuffled; the totals come
back to each block the same way.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.common import stored, table, text_of
from cinerank.llm.hashing import slices
from cinerank.llm.merge_path import overlaps
from cinerank.llm.pieces import PieceEncoder, tokenizer_json, worker_encoder

#: The character that stands for a space in sentencepiece vocabularies.
BLANK = "▁"


class BlankEncoder(PieceEncoder):
    """Ids of a sentencepiece BPE model, from pieces that start with the spaces before a word.

    Merges never cross into such a piece, as no vocabulary entry has a space after another
    character; for a model with such entries, whole texts are pieces.
    """

    def __init__(self, processor):
        entries = [processor.id_to_piece(k) for k in range(processor.get_piece_size())]
        self.whole = any(BLANK in entry.lstrip(BLANK) for entry in entries)
        super().__init__(processor)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first = np.zeros(len(data), bool)
        if not self.whole:
            first = data == 32
            first[1:] &= data[:-1] != 32
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(first)
        return starts, np.r_[starts[1:], len(data)][: len(starts)], np.searchsorted(starts, offsets)

    def _encode_new(self, texts: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
        # The library adds the first space itself, but not to an empty text.
        blank = self.tokenizer.piece_to_id(BLANK)
        ids = [found or [blank] for found in self.tokenizer.encode([text[1:] for text in texts], num_threads=1)]
        return list(range(len(texts))), np.fromiter((k for x in ids for k in x), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))


class Vocabulary:
    """The bytes and decimal digits of every token id."""

    def __init__(self, entries: list[bytes]):
        self.sizes = np.array([len(x) for x in entries], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(entries), np.uint8)
        numbers = [str(k).encode() for k in range(len(entries))]
        self.digits = np.array([len(x) for x in numbers], np.int64)
        #: One row of digits for each id, with at least one zero byte at the end.
        self.decimal = np.array(numbers, f"S{len(numbers[-1]) + 1}").view(np.uint8).reshape(len(entries), -1)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens in turn."""
        sizes = self.sizes[ids]
        upto = np.cumsum(sizes)
        return self.bytes[np.repeat(self.starts[ids] - upto + sizes, sizes) + np.arange(upto[-1] if len(ids) else 0)]


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for their own code; the other bytes follow from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [k for k in range(256) if k not in printable]
    return {chr(k): k for k in printable} | {chr(256 + n): k for n, k in enumerate(others)}


@lru_cache(maxsize=1)
def _byte_level(text: str) -> tuple[PieceEncoder, Vocabulary]:
    """Encoder and vocabulary of a tokenizers file, once for each worker process."""
    encoder, known = worker_encoder(text, plain=True), byte_characters()
    added = {entry["id"]: entry["content"] for entry in json.loads(text)["added_tokens"]}
    entries = {k: bytes(known[c] for c in entry) for entry, k in encoder.tokenizer.get_vocab(with_added_tokens=False).items() if k not in added}
    entries |= {k: content.encode() for k, content in added.items()}
    return encoder, Vocabulary([entries.get(k, b"") for k in range(max(entries) + 1)])


@lru_cache(maxsize=1)
def _blank_level(model: bytes) -> tuple[PieceEncoder, Vocabulary]:
    """Encoder and vocabulary of a sentencepiece model, once for each worker process."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    entry = lambda k: bytes([int(processor.id_to_piece(k)[3:5], 16)]) if processor.is_byte(k) else processor.id_to_piece(k).replace(BLANK, " ").encode()
    return BlankEncoder(processor), Vocabulary([entry(k) for k in range(processor.get_piece_size())])


def _behind_a_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space before each that is not empty."""
    filled = np.diff(offsets) > 0
    return np.insert(data, offsets[:-1][filled], 32), offsets + np.r_[0, np.cumsum(filled)]


def _spelled(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Which texts equal the joined bytes of their tokens."""
    joined = np.r_[0, np.cumsum(vocabulary.sizes[ids])][bounds]
    right = np.diff(joined) == np.diff(offsets)
    texts = data if right.all() else data[np.repeat(right, np.diff(offsets))]
    tokens = vocabulary.joined(ids if right.all() else ids[np.repeat(right, np.diff(bounds))])
    wrong = np.flatnonzero(texts != tokens)
    ends = np.cumsum(np.where(right, np.diff(offsets), 0))
    right[np.searchsorted(ends, wrong, "right")] = False
    return right


def _written_groups(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, left: Vocabulary, right: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Groups in writing, `a1,a2|b1;a3|b2,b3;`, for all tokens in turn, and the end of each A token's group in it."""
    n = int(of_a[-1]) + 1 if len(a) else 0
    a_upto, b_upto = np.cumsum(np.bincount(of_a, minlength=n)), np.cumsum(np.bincount(of_b, minlength=n))
    width = max(left.decimal.shape[1], right.decimal.shape[1])
    rows, sizes = np.zeros((len(a) + len(b), width), np.uint8), np.zeros(len(a) + len(b), np.int64)
    for ids, groups, upto, before, vocabulary, closing in ((a, of_a, a_upto, np.r_[0, b_upto][:-1], left, b"|"), (b, of_b, b_upto, a_upto, right, b";")):
        at, digits = np.arange(len(ids)) + before[groups], vocabulary.digits[ids]
        rows[at, : vocabulary.decimal.shape[1]] = vocabulary.decimal[ids]
        signs = np.full(len(ids), ord(","), np.uint8)
        signs[upto - 1] = ord(closing)
        rows[at, digits] = signs
        sizes[at] = digits + 1
    flat = rows.ravel()
    return flat[flat != 0], np.cumsum(sizes)[a_upto + b_upto - 1]


#: Text in a block of documents, which takes a worker about 200 times as much memory; longer texts are blocks of their own.
BLOCK_BYTES = 1 << 19
#: Distinct pieces that each of a worker's two encoders remembers.
CACHE = 1 << 18
#: Blocks that a reader holds at once.
BLOCKS_READ = 32
BLOCK = """block long, doc_id array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups array<string>,
    pairs array<long>, holders array<int>, bounds array<int>, held array<int>, times array<int>"""


def align_blocks(docs: DataFrame, a: str, b: str, folder: str | None = None) -> DataFrame:
    """Aligned tokens of blocks of documents, one row for each block.

    doc_id, n_a, n_b, n_groups, n_links and groups (as in `align_documents`) have one entry for
    each document. `pairs` are the block's distinct linked ids (A's in the high 32 bits),
    `holders` the documents that hold each. Document k holds the pairs `held` from `bounds[k]`
    to `bounds[k + 1]`, each so many `times`.
    """
    spark = docs.sparkSession
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], b), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    tokenizer = tokenizer_json(spark, a, folder)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (a_encoder, left), (b_encoder, right) = _byte_level(tokenizer.value), _blank_level(model.value)
        a_encoder.cache = b_encoder.cache = CACHE
        part = TaskContext.get().partitionId()
        for number, (rows, data, offsets) in enumerate(slices(batches, size=BLOCK_BYTES)):
            data, offsets = _behind_a_space(data, offsets)
            (a, of_a), (b, of_b) = a_encoder.encode(data, offsets), b_encoder.encode(data, offsets)
            usable = _spelled(data, offsets, a, of_a, left) & _spelled(data, offsets, b, of_b, right)
            sizes = [np.where(usable, np.diff(bounds), 0) for bounds in (of_a, of_b)]
            a, b = a[np.repeat(usable, np.diff(of_a))], b[np.repeat(usable, np.diff(of_b))]
            first, second, group = overlaps(np.cumsum(left.sizes[a]), np.cumsum(right.sizes[b]))
            a_group, b_group = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            a_group[first], b_group[second] = group, group
            a_upto = np.r_[0, np.cumsum(sizes[0])]
            links = np.searchsorted(first, a_upto)
            groups = np.diff(np.r_[0, a_group + 1][a_upto])
            written, ends = _written_groups(a, b, a_group, b_group, left, right)
            text, upto = memoryview(written), np.r_[0, ends][np.r_[0, np.cumsum(groups)]].tolist()
            pairs, kind = np.unique(a[first].astype(np.int64) << 32 | b[second], return_inverse=True)
            owner = np.repeat(np.arange(len(usable)), np.diff(links))
            held, times = np.unique(owner * max(1, len(pairs)) + kind, return_counts=True)
            owner, held = np.divmod(held, max(1, len(pairs)))
            found = {
                "doc_id": rows.column("doc_id"),
                "n_a": pa.array(sizes[0]),
                "n_b": pa.array(sizes[1]),
                "n_groups": pa.array(groups),
                "n_links": pa.array(np.diff(links)),
                "groups": pa.array([str(text[x : max(x, y - 1)], "ascii") for x, y in zip(upto, upto[1:])], pa.string()),
                "pairs": pa.array(pairs),
                "holders": pa.array(np.bincount(held, minlength=len(pairs)).astype(np.int32)),
                "bounds": pa.array(np.searchsorted(owner, np.arange(len(usable) + 1)).astype(np.int32)),
                "held": pa.array(held.astype(np.int32)),
                "times": pa.array(times.astype(np.int32)),
            }
            whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
            yield pa.record_batch({"block": pa.array([part << 32 | number], pa.int64()), **{name: whole(x) for name, x in found.items()}})

    rows = docs.select("doc_id", text_of(docs).alias("text"))
    return rows.mapInArrow(align, BLOCK.format(kind=docs.schema["doc_id"].dataType.simpleString()))


def align_documents(docs: DataFrame, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """Aligned tokens of each document: doc_id, n_a, n_b, n_groups, n_links and groups.

    `groups` lists the ids of each group in turn, `a1,a2|b1;a3|b2,b3`. Texts that are null or
    empty, or that either tokenizer does not spell byte for byte, have no tokens. Repeated rows
    give repeated results; extra columns are not read.
    """
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    return align_blocks(docs, a, b, folder).select(F.inline(F.arrays_zip(*columns)))


def _summed(blocks: pa.Table, support: pa.Table) -> pa.Table:
    """Each document's sums over its links, from its block's pairs and their support."""
    row = {name: blocks.column(name)[0].values for name in blocks.column_names if name != "block"}
    array = lambda name: row[name].to_numpy()
    weights = np.zeros((2, len(row["pairs"])), np.int64)
    weights[:, support["pos"].to_numpy()] = support["holders"].to_numpy(), support["best"].to_numpy()
    sums = np.zeros((2, len(array("held")) + 1), np.int64)
    np.cumsum(weights[:, array("held")] * array("times"), axis=1, out=sums[:, 1:])
    count, best = np.diff(sums[:, array("bounds")], axis=1)
    kept = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return pa.table({**{name: row[name] for name in kept}, "n_best": pa.array(best), "count_sum": pa.array(count)})


def support_of_links(blocks: DataFrame) -> DataFrame:
    """Each document's links weighed by their support over all `blocks`.

    To the columns of the blocks' documents come n_best (links whose support is the highest
    that their A id has anywhere, ties included) and count_sum (support of all its links).
    """
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders"))).select("block", "pos", F.col("col.pairs").alias("pair"), F.col("col.holders").alias("n"))
    totals = held.groupBy("pair").agg(F.sum("n").alias("holders"))
    highest = F.max("holders").over(Window.partitionBy(F.shiftright("pair", 32)))
    ranked = totals.select("pair", "holders", (F.col("holders") == highest).cast("long").alias("best"))
    support = held.join(ranked, "pair").select(F.col("block").alias("of_block"), "pos", "holders", "best")
    kind = blocks.schema["doc_id"].dataType.elementType.simpleString()
    # Grouped, a worker gets one block at a time, however many a task has.
    return (
        blocks.drop("holders").groupBy("block").cogroup(support.groupBy("of_block"))
        .applyInArrow(_summed, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    )


def aligned_documents(spark: SparkSession, data_dir: str, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> DataFrame:
    """Aligned tokens of `documents`, with a digest of each document's groups."""
    digest = F.transform("groups", lambda g: F.when(g == "", "").otherwise(F.sha2(g, 256)))
    blocks = align_blocks(table(spark, data_dir, "documents"), a, b)
    return support_of_links(stored(blocks.withColumn("groups_sha256", digest).drop("groups"), **{"parquet.block.row.count.limit": BLOCKS_READ}))
