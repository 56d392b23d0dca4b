"""Language-model scores from a log-frequency Bloom filter."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import as_bytes, chunks, hashes, word_hashes
from starloom.session import scratch_dir

#: Stands after each text, and for what precedes it. No word contains a space.
END = hashes([b" "])
#: Bits of the filter for each entry, and how many of them an entry sets, all in one block of 512.
BITS_PER_ENTRY, PROBES = 12, 4
SHARDS = 6  # as a power of two


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pairs(words: np.ndarray) -> np.ndarray:
    """Key of each word with the one before it."""
    before = np.empty_like(words)
    before[0], before[1:] = END[0], words[:-1]
    return mix(before * np.uint64(3) + words)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed tokens of the texts, each followed by the end token, and how many each has."""
    own = [np.append(word_hashes(x), END) for x in texts]
    return np.concatenate(own), np.array([len(x) for x in own])


def level(n: np.ndarray) -> np.ndarray:
    """Quantised count: 1 for 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(n.astype(np.float64))[1]


def expected(levels: np.ndarray) -> np.ndarray:
    """Mean of the counts that share a level; 0 for level 0."""
    return np.where(levels > 0, (3 * np.exp2(levels - 1.0) - 1) / 2, 0)


def places(keys: np.ndarray, step: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and masks of the bits for level ``step`` of each key, in a filter of 2**depth blocks."""
    block = keys >> np.uint64(64 - depth) if depth else np.zeros_like(keys)
    bits = mix(keys + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))[:, None] >> np.arange(
        0, 9 * PROBES, 9, dtype=np.uint64) & np.uint64(511)
    return (block[:, None] * np.uint64(8) + (bits >> np.uint64(6))).astype(np.int64), np.uint64(1) << (bits & np.uint64(63))


@dataclass
class Filter:
    """A Bloom filter that holds a key once for each level up to that of its count."""

    depth: int
    words: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key: how many probes in a row succeed. May err upwards, never downwards."""
        found, live, step = np.zeros(len(keys), np.int8), np.arange(len(keys)), 0
        while live.size:
            step += 1
            at, mask = places(keys[live], step, self.depth)
            live = live[(self.words[at] & mask == mask).all(axis=1)]
            found[live] = step
        return found


@dataclass
class Model:
    """A bigram model: the filter, totals of the training tokens, and exact counts of frequent words."""

    filter: Filter
    n: int
    distinct: int
    head: np.ndarray
    head_counts: np.ndarray
    #: Weight of the pair's own frequency, by the level of the word before.
    weights: np.ndarray = field(default_factory=lambda: np.full(64, 0.5))

    def cells(self, words: np.ndarray) -> np.ndarray:
        """All that a token's probability depends on: the levels of the word before, of the pair and of the word, in 6 bits each."""
        distinct, at = np.unique(words, return_inverse=True)
        levels = self.filter.levels(distinct)[at].astype(np.int32)
        before = np.empty_like(levels)
        before[0], before[1:] = self.filter.levels(END)[0], levels[:-1]
        return before << 12 | self.filter.levels(pairs(words)).astype(np.int32) << 6 | levels

    def chances(self, cells: np.ndarray, seen: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By pair and by word alone: the probability of a token of each cell; and the level of the word before.

        ``seen`` is taken off the counts, for texts that are part of them.
        """
        before = cells >> 12
        pair = np.maximum(expected(cells >> 6 & 63) - seen, 0)
        context = np.maximum(expected(before) - seen, 1)
        alone = (np.maximum(expected(cells & 63) - seen, 0) + 1) / (self.n + self.distinct + 1)
        return np.minimum(pair / context, 1), alone, before

    def log_probability(self, cells: np.ndarray) -> np.ndarray:
        """log10 of the smoothed probability of a token of each cell."""
        pair, alone, before = self.chances(cells)
        weight = self.weights[before]
        return np.log10(weight * pair + (1 - weight) * alone)

    def fit_weights(self, cells: np.ndarray, counts: np.ndarray, rounds: int = 12) -> None:
        """Deleted interpolation: weights that make texts likely whose own tokens are taken off the counts.

        ``counts`` says how many tokens of these texts each cell has.
        """
        pair, alone, before = self.chances(cells, seen=1)
        n = np.bincount(before, counts, 64)
        for _ in range(rounds):
            weight = self.weights[before]
            share = counts * weight * pair / (weight * pair + (1 - weight) * alone)
            self.weights = np.clip((np.bincount(before, share, 64) + 0.5) / (n + 1), 0.001, 0.999)


def count(documents: DataFrame) -> DataFrame:
    """How often each word (size 1) and pair of words (size 2) occurs, by key."""
    def scan(batches):
        for batch in chunks(batches, "text", 32 << 20):
            words, _ = tokens(as_bytes(batch["text"]))
            for size, keys in ((1, words), (2, pairs(words))):
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_pydict({"size": np.full(len(keys), size, np.int32), "key": keys.view(np.int64), "n": n})

    return documents.select(F.col("text").cast("string")).mapInArrow(scan, "size int, key long, n long").groupBy(
        "size", "key").agg(F.sum("n").alias("n"))


def build_filter(counts: DataFrame, max_bytes: int) -> Filter:
    """The filter over all words, and pairs that occur twice or more.

    Its size follows the number of entries. Where that is over ``max_bytes``, rarer pairs, then rarer
    words, are left to the smoothing: the lowest count that is entered doubles until all fits.
    """
    log = F.floor(F.log2("n") + 1e-12).cast("int") + 1
    found = {(r.size, r.level): r.n for r in
             counts.groupBy("size", log.alias("level")).agg(F.count("*").alias("n")).collect()}
    least = {1: 1, 2: 2}
    entries = lambda: sum(lv * n for (size, lv), n in found.items() if lv >= least[size])
    while entries() * BITS_PER_ENTRY > max_bytes * 8:
        least[2 if least[2] < 2 * least[1] + 2 else 1] += 1
    depth = max(SHARDS, int(np.ceil(np.log2(max(entries(), 1) * BITS_PER_ENTRY / 512))))
    if 64 << depth > max_bytes:
        depth -= 1

    def fill(table: pa.Table) -> pa.Table:
        keys, levels = table["key"].to_numpy().view(np.uint64), level(table["n"].to_numpy())
        shard = int(keys[0]) >> 64 - SHARDS
        words = np.zeros(8 << depth - SHARDS, np.uint64)
        for step in range(1, levels.max() + 1):
            at, mask = places(keys[levels >= step], step, depth)
            np.bitwise_or.at(words, at.ravel() - shard * len(words), mask.ravel())
        return pa.table({"shard": [shard], "words": [words.tobytes()]})

    kept = counts.where(F.when(F.col("size") == 1, log >= least[1]).otherwise(log >= least[2]))
    words = np.zeros((1 << SHARDS, 8 << depth - SHARDS), np.uint64)
    for row in kept.select("key", "n").groupBy(F.shiftrightunsigned("key", 64 - SHARDS)).applyInArrow(
            fill, "shard long, words binary").toLocalIterator():
        words[row.shard] = np.frombuffer(row.words, np.uint64)
    return Filter(depth, words.ravel())


def learn(counts: DataFrame, max_bytes: int, head_rows: int) -> Model:
    """Build the model, but for the smoothing weights."""
    words = counts.where("size = 1")
    total = words.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).first()
    log = F.floor(F.log2("n") + 1e-12)
    least, left = 63, head_rows
    for row in words.groupBy(log.alias("level")).count().orderBy(F.desc("level")).collect():
        if (left := left - row["count"]) < 0:
            break
        least = row.level
    head = words.where(log >= least).select("key", "n").toArrow()
    keys = head["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Model(build_filter(counts, max_bytes), total.n or 0, total.distinct, keys[order], head["n"].to_numpy()[order])


def cell_counts(texts: DataFrame) -> pa.Table:
    """How many tokens of all texts each cell has, from a column of their ``cells``."""
    def scan(batches):
        for batch in batches:
            cells, n = np.unique(batch["cells"].flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_pydict({"cell": cells, "n": n})

    return texts.select("cells").mapInArrow(scan, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()


def score(documents: DataFrame, learn_from: Column, max_bytes: int = 128 << 20, head_rows: int = 500_000) -> DataFrame:
    """Score every text with a bigram model of the texts for which ``learn_from`` holds.

    Takes ``doc_id`` and ``text``; other columns may serve ``learn_from``. Tokens are words between
    ASCII white space, A-Z lower-cased, then one end token. Returns ``doc_id``, ``learnt`` (whether
    the text was learnt from), ``n_tokens``, ``n_known`` (tokens that occur in the training texts),
    ``train_tokens``, ``base_score`` (log10 probability under exact word counts with 1 added to each)
    and ``score`` (log10 probability under the smoothed bigram model).

    A null text is empty: one end token. Repeated rows are scored, and learnt from, as often as they
    come; no rows give none. Without training texts every token is unknown.

    Counts and smoothing weights cover all training texts. Workers get the filter (``max_bytes`` at most) and exact counts of
    about ``head_rows`` frequent words; counts of all other words are joined.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "language-model")
    marked = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                              F.coalesce(learn_from, F.lit(False)).alias("learnt"))
    count(marked.where("learnt")).write.partitionBy("size").parquet(f"{folder}/counts")
    counts = spark.read.schema("key long, n long, size int").parquet(f"{folder}/counts")
    model = learn(counts, max_bytes, head_rows)
    sent = spark.sparkContext.broadcast(model)

    def scan(batches):
        model, row = sent.value, TaskContext.get().partitionId() << 40
        for batch in chunks(batches, "text"):
            words, sizes = tokens(as_bytes(batch["text"]))
            start = np.cumsum(sizes) - sizes
            cells = model.cells(words)
            at = np.searchsorted(model.head, words).clip(max=max(len(model.head) - 1, 0))
            known = model.head[at] == words if len(model.head) else np.zeros(len(words), bool)
            logs = np.where(known, np.log10(model.head_counts[at] + 1.0), 0) if len(model.head) else np.zeros(len(words))
            rest = np.append(0, np.cumsum(~known))[np.append(start, len(words))]
            yield pa.RecordBatch.from_pydict({
                "row": row + np.arange(len(sizes)), "doc_id": batch["doc_id"], "learnt": batch["learnt"],
                "n_tokens": sizes, "n_known": np.add.reduceat(known, start, dtype=np.int64),
                "logs": np.add.reduceat(logs, start),
                "cells": pa.ListArray.from_arrays(pa.array(np.append(start, len(words)), pa.int32()), pa.array(cells)),
                "rest": pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(words[~known].view(np.int64)))})
            row += len(sizes)

    marked.mapInArrow(scan, "row long, doc_id long, learnt boolean, n_tokens long, n_known long, logs double, "
                            "cells array<int>, rest array<long>").write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    cells = cell_counts(scores.where("learnt"))
    model.fit_weights(cells["cell"].to_numpy(), cells["n"].to_numpy())
    weights = Model(Filter(0, np.zeros(0, np.uint64)), model.n, model.distinct, model.head[:0], model.head_counts[:0], model.weights)

    def smooth(batches):
        for batch in batches:
            if batch.num_rows:  # a text has its end token at least
                sizes = batch["cells"].value_lengths().to_numpy()
                chance = weights.log_probability(batch["cells"].flatten().to_numpy())
                yield batch.drop_columns(["cells"]).append_column(
                    "score", pa.array(np.add.reduceat(chance, np.cumsum(sizes) - sizes)))

    rest = (scores.select("row", F.explode("rest").alias("key")).join(counts.where("size = 1"), "key")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    total = model.n + model.distinct + 1
    smoothed = scores.select("row", "doc_id", "learnt", "n_tokens", "n_known", "logs", "cells").mapInArrow(
        smooth, "row long, doc_id long, learnt boolean, n_tokens long, n_known long, logs double, score double")
    return smoothed.join(rest, "row", "left").select(
        "doc_id", "learnt", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.n).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total))).alias("base_score"),
        "score")
