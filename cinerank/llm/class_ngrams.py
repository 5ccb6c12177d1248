"""Language-model scores from class-based bigrams (Brown clustering).

The most frequent words are assigned to classes by exchange: each word moves to the class that
raises the likelihood of the training text most, until few move. All other words of the training
text, however many, then join the class that suits their neighbours best, all in parallel, with
only counts between classes on the driver. The text's probability is the product of class
transitions and of each word's share of its class, both smoothed. A word not seen in training
counts to the class that most words of its length belong to.

Frequent words are looked up in a broadcast table of bounded size; counts and classes of all
others come by a join, so no table that grows with the vocabulary is broadcast. While classes are
being chosen, a neighbour without one stands for the words of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.common import checkpointed, table, text_of
from cinerank.llm.hashing import Lookup, column_bytes, mix, slices, span_hashes, words

#: Words that exchange clustering assigns one by one, classes of all words, and sweeps over the former.
CLUSTERED, CLASSES, SWEEPS = 1024, 48, 6
#: Occurrences in average surroundings that each other word starts with, so that few sightings decide little.
PRIOR = 5.0
#: Upper lengths in bytes of the groups of words without a class yet; longer ones form one more.
LENGTHS = (4, 8, 12)
#: Words whose counts and classes are broadcast, 5 MB in all.
FREQUENT = 1 << 18
#: Rows of the word pairs for exchange: clustered words, groups by length, and the end of a text.
END = CLUSTERED + len(LENGTHS) + 1
#: States of a text: classes, groups by length, and the end (the last one).
STATES = CLASSES + len(LENGTHS) + 2
#: Counts of words between two states that a task holds before it passes them on or sums them up.
HELD = 1 << 21


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and length class of each word, and the index of each text's first."""
    starts, ends, bounds = words(data, offsets)
    return span_hashes(data, starts, ends, lower=True), np.searchsorted(LENGTHS, ends - starts), bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in slices(batches):
        found, band, _ = _tokens(data, offsets)
        found, first, times = np.unique(found, return_index=True, return_counts=True)
        yield pa.record_batch({"word": found.view(np.int64), "band": pa.array(band[first], pa.int32()), "n": pa.array(times)})


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each word, from the counts of word pairs; the last rows are classes of their own.

    `pairs` counts how often word i comes before word j. Rows from CLUSTERED on are fixed.
    """
    fixed = len(pairs) - CLUSTERED
    found = np.r_[np.arange(CLUSTERED) % classes, classes + np.arange(fixed)]
    member = np.zeros((len(pairs), classes + fixed))
    member[np.arange(len(pairs)), found] = 1
    counts = member.T @ pairs @ member
    gain = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        for w in np.flatnonzero(pairs[:CLUSTERED].sum(axis=1) + pairs[:, :CLUSTERED].sum(axis=0)):
            old, own = found[w], pairs[w, w]
            after = np.bincount(found, pairs[w], len(counts)) - own * (np.arange(len(counts)) == old)
            before = np.bincount(found, pairs[:, w], len(counts)) - own * (np.arange(len(counts)) == old)
            counts[old] -= after
            counts[:, old] -= before
            counts[old, old] -= own
            rows, columns = gain(counts + after) - gain(counts), gain(counts + before[:, None]) - gain(counts)
            same = np.diag(counts)
            value = rows.sum(axis=1) - np.diag(rows) + columns.sum(axis=0) - np.diag(columns) + gain(same + after + before + own) - gain(same)
            left, right = counts.sum(axis=1), counts.sum(axis=0)
            value -= gain(left + after.sum() + own + before) - gain(left) + gain(right + before.sum() + own + after) - gain(right)
            new = int(np.argmax(value[:classes]))
            counts[new] += after
            counts[:, new] += before
            counts[new, new] += own
            found[w] = new
            moved += new != old
        if moved < CLUSTERED // 100:
            break
    return found


def _with_ends(found: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """States with the end of each text after it, and one before the first."""
    return np.r_[end, np.insert(found, bounds[1:], end)]


def _pair_counts(run: np.ndarray, kinds: int) -> np.ndarray:
    return np.bincount(run[:-1].astype(np.int64) * kinds + run[1:], minlength=kinds * kinds)


def _summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Words, the states around them and how often, each combination once."""
    found, around, times = map(np.concatenate, zip(*parts))
    _, first, back = np.unique(found + mix(around.astype(np.uint64) + np.uint64(1)), return_index=True, return_inverse=True)
    return found[first], around[first], np.bincount(back, times, len(first)).astype(np.int64)


def _matrix(counted: DataFrame, kinds: int) -> np.ndarray:
    """Counts of pairs, summed over all tasks."""
    summed = counted.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(kinds * kinds)
    pairs[summed.column("pair").to_numpy()] = summed.column("n").to_numpy()
    return pairs.reshape(kinds, kinds)


def _pair_counter(frequent, kinds: int):
    """Counts pairs of neighbours by the states in `frequent`: keys, their states, and that of the first group by length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, known, group = frequent.value
        lookup, pairs = Lookup(keys), np.zeros(kinds * kinds, np.int64)
        for _, data, offsets in slices(batches):
            found, band, bounds = _tokens(data, offsets)
            index = lookup.find(found)
            pairs += _pair_counts(_with_ends(np.where(index >= 0, np.r_[known, 0][index], group + band), bounds, kinds - 1), kinds)
        at = np.flatnonzero(pairs)
        yield pa.record_batch({"pair": pa.array(at), "n": pa.array(pairs[at])})

    return count


def _choose_classes(training: DataFrame, frequent, pairs: np.ndarray) -> DataFrame:
    """The class (`class`) of each word but the clustered ones, given the counts between states."""
    after, before = pairs[:CLASSES].T + 0.5, pairs[:, :CLASSES] + 0.5
    after, before = np.log(after / after.sum(axis=0)), np.log(before / before.sum(axis=0))
    left, right = pairs[:, CLASSES:-1].sum(axis=1), pairs[CLASSES:-1].sum(axis=0)
    usual = PRIOR * (left @ before / max(1, left.sum()) + right @ after / max(1, right.sum()))
    gains = training.sparkSession.sparkContext.broadcast((before[:, None] + after[None]).reshape(-1, CLASSES).astype(np.float32))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, known, group = frequent.value
        lookup, parts, held = Lookup(keys), [], 0
        batch = lambda found, around, times: pa.record_batch({"word": found.view(np.int64), "seen": pa.array(times * STATES**2 + around)})
        for _, data, offsets in slices(batches):
            found, band, bounds = _tokens(data, offsets)
            index = lookup.find(found)
            run = _with_ends(np.where(index >= 0, np.r_[known, 0][index], group + band), bounds, STATES - 1).astype(np.int64)
            free = np.flatnonzero((index < 0) | (index >= CLUSTERED))
            at = free + np.searchsorted(bounds, free, "right")
            parts.append(_summed([(found[free], run[at - 1] * STATES + run[at + 1], np.ones(len(free), np.int64))]))
            held += len(parts[-1][0])
            if held > HELD:
                yield batch(*_summed(parts))
                parts, held = [], 0
        if parts:
            yield batch(*_summed(parts))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, limit = [], 0, HELD
        for b in batches:
            seen = b.column("seen").to_numpy()
            parts.append((b.column("word").to_numpy().view(np.uint64), seen % STATES**2, seen // STATES**2))
            held += len(seen)
            if held > limit:
                parts = [_summed(parts)]
                held = len(parts[0][0])
                limit = max(HELD, 2 * held)
        if not held:
            return
        found, around, times = _summed(parts)
        order = np.argsort(found)
        found, around, times = found[order], around[order], times[order].astype(np.float32)
        first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        ends, done = np.r_[first[1:], len(found)], 0
        while done < len(first):
            upto = max(done + 1, int(np.searchsorted(ends, first[done] + (1 << 14), "right")))
            a, b = first[done], ends[upto - 1]
            value = np.add.reduceat(gains.value[around[a:b]] * times[a:b, None], first[done:upto] - a, axis=0)
            yield pa.record_batch({"word": found[first[done:upto]].view(np.int64), "class": pa.array((value + usual).argmax(axis=1), pa.int32())})
            done = upto

    return training.mapInArrow(surroundings, "word long, seen long").repartition("word").mapInArrow(choose, "word long, class int")


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of each document.

    Documents whose crc32(doc_id as text) mod 7 is 2 are held out of training. Returns doc_id,
    held_out, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (unigrams with one added to each count) and score (the class model). A null text
    is empty and a null doc_id counts as ''. Repeated rows count as often as they occur. Extra
    columns are not read.
    """
    context = docs.sparkSession.sparkContext
    held_out = F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).cast("binary")) % 7 == 2
    rows = docs.select("doc_id", held_out.alias("held_out"), text_of(docs).alias("text"))
    training = rows.where("not held_out").select("text")
    counts = checkpointed(training.mapInArrow(_count_words, "word long, band int, n long").groupBy("word").agg(F.min("band").alias("band"), F.sum("n").alias("n")))
    ends = training.count()

    def most_frequent(words: DataFrame, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n", F.coalesce(column, F.lit(0)).alias("of")).toArrow()
        top = top.sort_by([("n", "descending"), ("word", "ascending")])
        return top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy(), top.column("of").to_numpy()

    keys, times, bands = most_frequent(counts, "band")
    seeds = min(CLUSTERED, len(keys))
    first = context.broadcast((keys[:seeds], np.arange(seeds), CLUSTERED))
    pairs = _matrix(training.mapInArrow(_pair_counter(first, END + 1), "pair long, n long"), END + 1)
    classes = exchange(pairs)
    member = np.eye(STATES)[classes]
    pairs = member.T @ pairs @ member
    known = np.r_[classes[:seeds], CLASSES + bands[seeds:]]
    frequent = context.broadcast((keys, known, CLASSES))
    vocabulary = checkpointed(counts.join(_choose_classes(training, frequent, pairs), "word", "left"))
    known = np.r_[classes[:seeds], most_frequent(vocabulary, "class")[2][seeds:]]

    # Words and kinds of words in each class, for a word's share of it.
    size, kind, usual = np.zeros(STATES), np.zeros(STATES), np.zeros((len(LENGTHS) + 1, CLASSES))
    np.add.at(size, classes[:seeds], times[:seeds])
    np.add.at(kind, classes[:seeds], 1)
    for r in vocabulary.where("class is not null").groupBy("class", "band").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        size[r["class"]] += r.n
        kind[r["class"]] += r.kinds
        usual[r.band, r["class"]] = r.kinds
    total, kinds = int(size.sum()) + ends, int(kind.sum()) + (ends > 0)
    # States of words not seen in training: the class with most words of their length.
    usual = np.r_[np.arange(CLASSES), np.where(usual.any(axis=1), usual.argmax(axis=1), usual.sum(axis=0).argmax()), STATES - 1]
    share = np.log10(size + kind + 1)
    share[-1] = 0.0
    base_total = np.log10(total + kinds + 1)
    frequent = context.broadcast((keys, times, known))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, known = frequent.value
        lookup, weight = Lookup(keys), np.r_[np.log10(times + 1.0), 0.0]
        for rows, data, offsets in slices(batches):
            found, band, bounds = _tokens(data, offsets)
            index = lookup.find(found)
            states = np.where(index >= 0, np.r_[known, 0][index], CLASSES + band).astype(np.uint8)
            upto = lambda x: np.diff(np.r_[0, np.cumsum(x)][bounds])
            rare = np.flatnonzero(index < 0)
            split = np.searchsorted(rare, bounds).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": rows.column("doc_id"),
                    "held_out": rows.column("held_out"),
                    "n_tokens": pa.array(np.diff(bounds) + 1),
                    "n_known": pa.array(upto(index >= 0) + (ends > 0)),
                    "known": pa.array(upto(weight[index])),
                    "states": pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(states)]),
                    "rare": pa.ListArray.from_arrays(pa.array(split), pa.array(found[rare].view(np.int64))),
                }
            )

    id_kind = docs.schema["doc_id"].dataType.simpleString()
    texts = rows.mapInArrow(look_up, f"doc_id {id_kind}, held_out boolean, n_tokens long, n_known long, known double, states binary, rare array<long>")
    # The number tells repeated rows apart; it is fixed as the rows are written.
    texts = checkpointed(texts.withColumn("row", F.monotonically_increasing_id()))
    rare = texts.select("row", F.posexplode("rare").alias("at", "word")).join(vocabulary.select("word", "n", "class"), "word")
    rare = rare.groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"), F.collect_list(F.col("at").cast("long") * CLASSES + F.col("class")).alias("found")
    )
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    texts = checkpointed(
        texts.drop("rare").join(rare, "row", "left").select(
            "doc_id", "held_out", "n_tokens", (F.col("n_known") + more).alias("n_known"), (F.col("known") + gain).alias("known"), "states", "found"
        )
    )

    def runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """States of all texts with the classes of rare words filled in, and each text's start."""
        states, bounds = column_bytes(batch.column("states"))
        states, found = states.copy(), batch.column("found")
        rare = np.flatnonzero(states >= CLASSES)
        values = found.flatten().to_numpy()
        first = np.repeat(np.searchsorted(rare, bounds[:-1]), found.value_lengths().fill_null(0).to_numpy())
        states[rare[first + values // CLASSES]] = values % CLASSES
        return _with_ends(usual[states], bounds, STATES - 1), bounds

    def count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(STATES**2, np.int64)
        for batch in batches:
            if batch.num_rows:
                pairs += _pair_counts(runs(batch)[0], STATES)
        at = np.flatnonzero(pairs)
        yield pa.record_batch({"pair": pa.array(at), "n": pa.array(pairs[at])})

    transitions = _matrix(texts.where("not held_out").select("states", "found").mapInArrow(count_transitions, "pair long, n long"), STATES)
    # No text holds a group by length any more.
    transitions[:, np.r_[:CLASSES, STATES - 1]] += 0.5
    transitions = np.log10(np.maximum(transitions, 1e-9) / transitions.sum(axis=1, keepdims=True))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            run, bounds = runs(batch)
            steps = np.r_[0.0, np.cumsum(transitions[run[:-1], run[1:]] - share[run[1:]])]
            known, sizes = batch.column("known").to_numpy(), np.diff(bounds) + 1
            yield pa.record_batch(
                {
                    **{c: batch.column(c) for c in ("doc_id", "held_out", "n_tokens", "n_known")},
                    "train_tokens": pa.array(np.full(len(known), total)),
                    "base_score": pa.array(known + np.log10(ends + 1.0) - base_total * sizes),
                    "score": pa.array(known + np.diff(steps[bounds + np.arange(len(bounds))])),
                }
            )

    return texts.mapInArrow(score, f"doc_id {id_kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of `documents`."""
    return score_documents(table(spark, data_dir, "documents"))
