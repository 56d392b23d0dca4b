"""SimHash near-duplicates: exact search by Hamming distance with vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import Forest, connected_components
from starloom.llm.text import as_bytes, blocks, chunks, hashes
from starloom.session import scratch_dir

SEED = 42


def bit_counts(values: np.ndarray) -> np.ndarray:
    """How many of the 64-bit values have each bit set, lowest bit first."""
    octets = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """64-bit values from rows of 64 booleans, lowest bit first."""
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8").reshape(bits.shape[:-1])


def fingerprint(data: bytes, width: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    counts, n, words = np.zeros(64, np.int64), 0, []
    for part in blocks(data):
        words += part.lower().split()
        if len(words) >= width:
            found = hashes(map(b" ".join, zip(*(words[i:] for i in range(width)))), SEED)
            counts += bit_counts(found)
            n += len(found)
            words = words[len(words) - width + 1:]
    if not n and words:
        counts, n = bit_counts(hashes([b" ".join(words)], SEED)), 1
    return int(from_bits(2 * counts > n))


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document."""
    def scan(batches):
        for batch in chunks(batches, "text"):
            found = np.array([fingerprint(x, shingle_words) for x in as_bytes(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, bits long")


def distance(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


def split(points: np.ndarray) -> tuple[np.uint64, int]:
    """A vantage point and the radius that halves the points best; both sides get some."""
    tried = points[:: max(1, len(points) // 8)][:8]
    point = max(tried, key=lambda p: distance(points, p).std())
    away = distance(points, point)
    radius = int(np.median(away))
    return point, radius - (radius == away.max())


class VantageTree:
    """The upper part of a vantage-point tree, which deals fingerprints out to shards.

    Inside a node's radius lie the points at that distance from its vantage point or nearer. A point
    within ``reach`` of another differs from it by ``reach`` at most in its distance to any vantage
    point, so a search only enters the sides that this leaves open.
    """

    def __init__(self, sample: np.ndarray, leaf: float):
        self.nodes: list[tuple[np.uint64, int, int, int] | None] = []
        self.shards = 0
        self._grow(sample, max(leaf, 1))

    def _grow(self, points: np.ndarray, leaf: float) -> int:
        at = len(self.nodes)
        self.nodes.append(None)
        if len(points) <= leaf or len(points) < 2:
            self.nodes[at] = (np.uint64(0), -1, self.shards, 0)
            self.shards += 1
            return at
        point, radius = split(points)
        inside = distance(points, point) <= radius
        self.nodes[at] = (point, radius, self._grow(points[inside], leaf), self._grow(points[~inside], leaf))
        return at

    def visit(self, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each shard with the indexes of the points that it may hold neighbours of, in shard order."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            at, own = stack.pop()
            point, radius, inside, outside = self.nodes[at]
            if radius < 0:
                yield inside, own
            elif own.size:
                away = distance(points[own], point)
                stack += [(outside, own[away > radius - reach]), (inside, own[away <= radius + reach])]


def near(members: np.ndarray, queries: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (member, query) at most ``reach`` bits apart, by a vantage-point search in memory."""
    stack = [(np.arange(len(members)), np.arange(len(queries)))]
    while stack:
        own, asked = stack.pop()
        if not asked.size or not own.size:
            continue
        if own.size <= 256:
            for i in range(0, asked.size, 4096):
                part = asked[i:i + 4096]
                m, q = np.nonzero(np.bitwise_count(members[own][:, None] ^ queries[part]) <= reach)
                yield own[m], part[q]
            continue
        point, radius = split(members[own])
        inside = distance(members[own], point) <= radius
        away = distance(queries[asked], point)
        stack += [(own[inside], asked[away <= radius + reach]), (own[~inside], asked[away > radius - reach])]


def links(prints: DataFrame, max_bits: int, shard_rows: int, sample_rows: int) -> DataFrame:
    """Edges (a, b) that connect all of ``prints`` (distinct bits, id) within ``max_bits`` of each other.

    Each shard returns a spanning forest of the links found in it, not every pair. Fingerprints
    travel packed, some thousands to a row.
    """
    n = prints.count()
    sample = prints.select("bits").orderBy(F.xxhash64("bits"), "bits").limit(sample_rows).toPandas()["bits"]
    tree = VantageTree(sample.to_numpy(np.int64).view(np.uint64), len(sample) * shard_rows / max(n, 1))

    def deal(batches):
        for batch in batches:
            bits = batch["bits"].to_numpy().view(np.uint64)
            ids = batch["id"].to_numpy()
            home = np.full(len(bits), -1)
            for shard, own in tree.visit(bits, 0):
                home[own] = shard
            rows = []
            for shard, own in tree.visit(bits, max_bits):
                own = own[home[own] <= shard]  # a pair meets once, in the later of its two shards
                if own.size:
                    rows.append((shard, bits[own].tobytes(), ids[own].tobytes(), (home[own] == shard).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["shard", "bits", "ids", "home"])

    def connect(table: pa.Table) -> pa.Table:
        ids = np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64)
        order = np.argsort(ids)
        ids = ids[order]
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64)[order]
        home = np.flatnonzero(np.frombuffer(b"".join(table["home"].to_pylist()), np.bool_)[order])
        forest = Forest(len(ids))
        for member, query in near(bits[home], bits, max_bits):
            forest.join(home[member], query)
        root = forest.roots(np.arange(len(ids)))
        moved = root != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    return (prints.select("bits", "id").mapInArrow(deal, "shard long, bits binary, ids binary, home binary")
            .groupBy("shard").applyInArrow(connect, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    shard_rows: int = 16384, sample_rows: int = 20000) -> DataFrame:
    """Group documents whose SimHash fingerprints differ by ``max_bits`` bits or fewer, transitively.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``fingerprint``
    (16 hex digits) and ``component_id``, the smallest doc_id of the group. A null, empty or blank
    text has fingerprint zero and is linked like any other; a repeated row comes back as often as it
    came; a row without doc_id gets its fingerprint and the group of that fingerprint; no rows give none.

    Equal fingerprints are one point from the start, so a huge group of copies costs one point. The
    tree that deals points to shards is fitted on ``sample_rows`` of them; every point is searched,
    and exactly. ``shard_rows`` is the number of points that a shard should hold.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "simhash")
    fingerprints(documents, shingle_words).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    prints.groupBy("bits").agg(F.min("doc_id").alias("id")).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    groups = connected_components(links(points.where("id is not null"), max_bits, shard_rows, sample_rows))
    named = points.join(groups, "id", "left").select("bits", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
