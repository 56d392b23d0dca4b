"""The prefix trie of a set of conversations, from vertical bitmaps."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import scratch_dir

#: Bytes of a turn's digest in a path.
TURN = 16

#: What a shard says of its nodes, and (in the last two columns) of the first and last path of a partition.
ROW = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("part", pa.int64()), ("ends", pa.list_(pa.int64())), ("turns", pa.binary()),
    ("chars", pa.list_(pa.int32()))])
ROW_TYPE = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
            "n_leaves long, saved_tokens long, part long, ends array<long>, turns binary, chars array<int>")


class Path(NamedTuple):
    """A conversation: its id, the digests of its turns and the characters of each."""

    conv_id: int
    turns: bytes
    chars: list[int]


class Trie(NamedTuple):
    """``nodes``, a row a node, and ``ends``, the conversations that end at each node, in parts."""

    nodes: DataFrame
    ends: DataFrame


def as_paths(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """A row for each conversation, with the columns of ``Path``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(
        "turn", digest.alias("digest"), F.char_length(text).alias("chars")).alias("t"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("turns"), F.col("t.chars").alias("chars"))


def read_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Path]:
    for batch in batches:
        yield from map(Path, *(batch[c].to_pylist() for c in Path._fields))


def as_batches(rows: Iterator[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Batches of rows; columns that a row leaves out at its end are null."""
    while part := list(islice(rows, size)):
        columns = zip(*(tuple(row) + (None,) * (len(ROW) - len(row)) for row in part))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, ROW.types)], schema=ROW)


def node_ids(turns: bytes, depth: int) -> list[bytes]:
    """Ids of the nodes on a path, from the root to ``depth``."""
    found = [b""]
    for d in range(depth):
        found.append(hashlib.blake2b(found[-1] + turns[d * TURN:(d + 1) * TURN], digest_size=TURN).digest())
    return found


def common(a: Path, b: Path) -> int:
    """Number of first turns that two conversations share."""
    n = min(len(a.chars), len(b.chars))
    x, y = (np.frombuffer(p.turns, np.uint64, n * 2).reshape(n, 2) for p in (a, b))
    apart = np.flatnonzero((x != y).any(axis=1))
    return int(apart[0]) if len(apart) else n


def seam(last: Path, first: Path) -> Iterator[tuple]:
    """Corrections for the nodes that a shard's last path shares with the next shard's first one.

    Both shards count such a node as a child, and its text as held once. The end of ``last`` counted as
    a leaf, but goes on in the next shard or counts as a leaf there.
    """
    depth = common(last, first)
    chars = np.cumsum([0, *first.chars[:depth][::-1]])[::-1].tolist()
    ids = node_ids(first.turns, depth)
    for d, node in enumerate(ids):
        yield (node, ids[d - 1] if d else None, None, d, None, 0, -int(d < depth), -int(depth == len(last.chars)),
               chars[max(d - 1, 0)])


def shard(paths: list[Path], part: int) -> Iterator[list]:
    """The nodes of a shard, whose conversations are in the order of their paths.

    Bit i of a bitmap stands for the conversation with the i-th smallest id. A node's bitmap, intersected
    with the one of a turn at the next position, is that of a child. Nodes on the first or last path may
    go on in another shard, so they get an id by which they are added up.
    """
    edges = [(p.conv_id, node_ids(p.turns, len(p.chars))) for p in (paths[0], paths[-1])]
    paths = sorted(paths)
    ids = np.array([p.conv_id for p in paths])
    edges = [(1 << int(np.searchsorted(ids, conv_id)), nodes) for conv_id, nodes in edges]
    postings, ended = defaultdict(int), defaultdict(int)
    for i, p in enumerate(paths):
        for d in range(len(p.chars)):
            postings[d, p.turns[d * TURN:(d + 1) * TURN]] |= 1 << i
        ended[len(p.chars)] |= 1 << i
    nodes, parents = [], []
    todo = [((1 << len(paths)) - 1, 0, -1)]
    while todo:
        members, depth, parent = todo.pop()
        smallest, count = (members & -members).bit_length() - 1, members.bit_count()
        ends = members & ended[depth]
        rest, children = members ^ ends, 0
        while rest:
            turns = paths[(rest & -rest).bit_length() - 1].turns
            child = members & postings[depth, turns[depth * TURN:(depth + 1) * TURN]]
            todo.append((child, depth + 1, len(nodes)))
            rest ^= child
            children += 1
        above, _, above_conv = nodes[parent][:3] if depth else (None, None, None)
        bits = np.frombuffer(ends.to_bytes(len(paths) // 8 + 1, "little"), np.uint8) if ends else np.zeros(0, np.uint8)
        nodes.append([next((path[depth] for bit, path in edges if members & bit), None), above, int(ids[smallest]), depth,
                      above_conv if above is None else None, count, children, int(not children),
                      (count - 1) * paths[smallest].chars[depth - 1] if depth else 0, part,
                      ids[np.flatnonzero(np.unpackbits(bits, bitorder="little"))]])
        parents.append(parent)
    for node, parent in zip(reversed(nodes), reversed(parents)):  # children come after their parents
        if parent >= 0:
            nodes[parent][7] += node[7]
            nodes[parent][8] += node[8]
    yield from nodes


def shards(paths: Iterator[Path], convs: int, turns: int) -> Iterator[list[Path]]:
    """Runs of up to ``convs`` conversations with about ``turns`` turns."""
    held, size = [], 0
    for p in paths:
        held.append(p)
        size += len(p.chars)
        if len(held) >= convs or size >= turns:
            yield held
            held, size = [], 0
    if held:
        yield held


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, shard_convs: int = 4096, shard_turns: int = 100_000) -> Trie:
    """The trie of all conversations: a node for each distinct sequence of first turns.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; ``ids`` may name further conversations, by
    ``conv_id``, that have no turns. Other columns are ignored. Turns go by number, those without number
    first, equal numbers in an order fixed by their content; a repeated row is a repeated turn. A null
    role or text is empty, and a row without conv_id is left out. No conversations give no nodes.

    ``nodes`` has for each node ``conv_id`` (the smallest of its conversations), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (the characters that
    holding shared turns once spares in its subtree). ``ends`` has for the same ``conv_id`` and ``depth`` the
    conversations that end there: ascending lists in ``ends``, which go on in the order of ``part``.

    Conversations are sorted by their turns and cut into shards, so a start that very many share is split,
    and only nodes at the edges of shards have to be added up. A task holds the digests of a shard's turns
    (at least one whole conversation), never their texts.
    """
    spark = turns.sparkSession
    folder = scratch_dir(spark, "trie")

    def scan(batches):
        first = TaskContext.get().partitionId() << 32
        edge = lambda p, part: (None, None, p.conv_id, *[None] * 6, part, None, p.turns, p.chars)

        def rows():
            last = None
            for part, held in enumerate(shards(read_paths(batches), shard_convs, shard_turns), first):
                yield from seam(last, held[0]) if last else [edge(held[0], first)]
                last = held[-1]
                yield from shard(held, part)
            if last:
                yield edge(last, first + 1)
        return as_batches(rows())

    def join(batches):
        """Seams between partitions, whose first and last paths come in turn."""
        def rows():
            last = None
            for k, p in enumerate(read_paths(batches)):
                if k and k % 2 == 0:
                    yield from seam(last, p)
                last = p
        return as_batches(rows())

    as_paths(turns, ids).repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id").mapInArrow(
        scan, ROW_TYPE).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    # Two rows for each partition.
    seams = parts.where("turns is not null").repartition(1).sortWithinPartitions("part").mapInArrow(join, ROW_TYPE)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    parts.where("node is not null").union(seams).groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums,
    ).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = parts.where("node is null and turns is null").select("parent", *columns).unionByName(
        shared.drop("node"), allowMissingColumns=True)
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    nodes = nodes.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    merged = shared.select("node", F.col("conv_id").alias("smallest"))
    ends = parts.where(F.size("ends") > 0).join(merged, "node", "left").select(
        F.coalesce("smallest", "conv_id").alias("conv_id"), "depth", "part", "ends")
    return Trie(nodes.select(columns), ends)
