"""Sampled SentencePiece encodings without repeats, and their decoding."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.language_model import mix
from starloom.llm.text import Ids, chunks
from starloom.llm.unigram import SPACE, Vocabulary, vocabulary

#: A branch with less than e**-FAINT of all probability is among a few samples once in 10**12 texts or less.
FAINT = 32.0
BREAK = "\0"


def log_probabilities(words: Vocabulary, sharpness: float) -> np.ndarray:
    """Log weight of each piece. Scores that are ranks (whole numbers, as of merges) count by Zipf's law."""
    scores = words.scores.copy()
    if (scores == np.round(scores)).all():
        scores = -np.log(np.maximum(-scores, 0) + 3) - np.log(np.log(len(scores) + 3))
    return sharpness * scores


def uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, fixed by their keys."""
    return ((mix(keys) >> np.uint64(12)) + 0.5) * 2.0 ** -52


def gumbel(u: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(u))


class Prefixes:
    """The pieces of a vocabulary as a tree of their prefixes, searched from all places of a text at once."""

    def __init__(self, words: Vocabulary):
        nodes, whole = Ids({-1: 0}), {}  # a node's key: its parent and its last character
        for piece in np.flatnonzero(words.normal).tolist():
            node = 0
            for c in words.pieces[piece]:
                node = nodes[node << 21 | ord(c)]
            whole[node] = piece
        keys = np.fromiter(nodes, np.int64, len(nodes))
        self.node = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.node]
        self.piece = np.full(len(nodes), -1, np.int32)
        self.piece[list(whole)] = list(whole.values())
        self.roots = np.zeros(0x110000, np.int32)  # the node of each first character; 0 if there is none
        first = (self.keys >= 0) & (self.keys < 1 << 21)
        self.roots[self.keys[first]] = self.node[first]

    def matches(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece, begin and end of every match; the last character is in no piece."""
        node, end, found = self.roots[codes], 1, []
        begin = np.flatnonzero(node).astype(np.int32)
        node = node[begin].astype(np.int64)
        while begin.size:
            piece = self.piece[node]
            whole = piece >= 0
            found.append((piece[whole], begin[whole], begin[whole] + np.int32(end)))
            wanted = node << 21 | codes[begin + end]
            slot = np.searchsorted(self.keys, wanted)
            slot[slot == len(self.keys)] = 0
            known = self.keys[slot] == wanted
            begin, node, end = begin[known], self.node[slot[known]].astype(np.int64), end + 1
        if not found:
            return tuple(np.zeros((3, 0), np.int32))
        return tuple(map(np.concatenate, zip(*found)))


class Lattice:
    """All segmentations of some text segments, with the probability of each next piece.

    Nodes are places in the joined segments. The options of a node are ``first[node]`` onwards,
    ``many[node]`` of them: ``piece`` (negative: a character outside the vocabulary), the node ``to``
    behind it, their own ``node``, its log probability ``log_p`` among the options, and ``below``, the sum up to it.
    """

    def __init__(self, segments: list[str], words: Vocabulary, prefixes: Prefixes, weights: np.ndarray):
        joined = BREAK.join([*segments, ""])
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        self.start = np.cumsum(sizes + 1) - sizes - 1
        self.end = self.start + sizes
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        piece, begin, to = prefixes.matches(codes)
        length = to - begin
        alone = np.ones(len(joined), bool)
        alone[begin[length == 1]] = alone[self.end] = False
        alone = np.flatnonzero(alone).astype(np.int32)
        weight = np.concatenate([weights[piece], np.full(len(alone), weights[words.normal].min() - 10)])
        begin, to = np.concatenate([begin, alone]), np.concatenate([to, alone + 1])
        piece = np.concatenate([piece, -codes[alone].astype(np.int32) - 1])
        left = np.repeat(self.end.astype(np.int32), sizes + 1)[begin] - begin  # characters up to the segment's end
        order = np.argsort((left.astype(np.int64) * len(joined) + begin) * (words.lengths.max() + 1) + to - begin)
        self.piece, self.to, begin, left, weight = piece[order], to[order], begin[order], left[order], weight[order]
        new = np.flatnonzero(np.diff(begin, prepend=-1))
        many = np.diff(np.append(new, len(begin)))
        self.first, self.many = np.zeros(len(joined), np.int64), np.zeros(len(joined), np.int64)
        self.first[begin[new]], self.many[begin[new]] = new, many
        self.node = begin
        total = np.zeros(len(joined))  # log weight of all ways from a node to its segment's end
        steps = np.append(np.flatnonzero(np.diff(left[new], prepend=-1)), len(new))
        for a, b in zip(steps, steps[1:]):
            own = slice(new[a], new[b] if b < len(new) else len(begin))
            weight[own] += total[self.to[own]]
            total[begin[new[a:b]]] = np.logaddexp.reduceat(weight[own], new[a:b] - new[a])
        self.log_p = weight - total[begin]
        share = np.cumsum(np.exp(self.log_p))
        self.below = share - np.repeat(np.append(0, share)[new], many)

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random way from each node to its segment's end: the options taken, and how many by each."""
        live, taken, step = np.flatnonzero(self.many[nodes]), [], 0
        at, steps = nodes[live], np.zeros(len(nodes), np.int64)
        while live.size:
            u = uniform(keys[live] + np.uint64(step))
            option, last = self.first[at], self.first[at] + self.many[at] - 1
            more = np.flatnonzero((u > self.below[option]) & (option < last))
            while more.size:
                option[more] += 1
                more = more[(u[more] > self.below[option[more]]) & (option[more] < last[more])]
            taken.append((live, option))
            steps[live] += 1
            step += 1
            at = self.to[option]
            going = self.many[at] > 0
            live, at = live[going], at[going]
        begin, out = np.cumsum(steps) - steps, np.empty(steps.sum(), np.int64)
        for k, (who, option) in enumerate(taken):
            out[begin[who] + k] = option
        return out, steps


def search(lattice: Lattice, segments: np.ndarray, sizes: np.ndarray, seeds: np.ndarray, samples: int):
    """Perturbed A* search in the lattices of many texts at once: for each text the ``samples``
    segmentations of highest perturbed log probability, best first.

    A text is ``sizes[i]`` of the ``segments``. Returns for each round the texts that have that many
    segmentations, their options and log probabilities; and each text's highest value left over.

    The best perturbed value below a branch is a Gumbel variable around the branch's log probability,
    cut off at its parent's value. So the branch with the highest value holds the next sample: the way
    there, then a random way on. The branches beside that way join those that wait.
    """
    count = len(sizes)
    owner = np.repeat(np.arange(count), sizes)
    texts = np.arange(count)
    value, log_p, resume, node = gumbel(uniform(seeds)), np.zeros(count), np.cumsum(sizes) - sizes, None
    ways: list[np.ndarray] = [np.zeros(0, np.int64)] * count
    waiting = {k: np.zeros(0, kind) for k, kind in (
        ("text", int), ("value", float), ("log_p", float), ("token", int), ("option", int), ("round", int), ("k", int))}
    rounds = []
    for n in range(samples):
        if n:
            order = np.lexsort((-waiting["value"], waiting["text"]))
            best = order[np.flatnonzero(np.diff(waiting["text"][order], prepend=-1))]
            branch = {k: x[best] for k, x in waiting.items()}
            waiting = {k: np.delete(x, best) for k, x in waiting.items()}
            texts = branch["text"]
            value[texts], log_p[texts], resume[texts] = branch["value"], branch["log_p"], branch["token"]
            node = lattice.to[branch["option"]]
            for text, r, k, option in zip(*(branch[x].tolist() for x in ("text", "round", "k", "option"))):
                ways[text] = np.append(rounds[r][2][text][:k], option)
        active = np.zeros(count, bool)
        active[texts] = True
        tokens = np.flatnonzero(active[owner] & (np.arange(len(owner)) >= resume[owner]))
        nodes, of = lattice.start[segments[tokens]], owner[tokens]
        if node is not None:
            nodes[np.searchsorted(tokens, resume[texts])] = node
        place = (tokens - (np.cumsum(sizes) - sizes)[of]).astype(np.uint64)
        options, steps = lattice.walk(nodes, mix(seeds[of] + np.uint64(n + 1)) + (place << np.uint64(24)))
        of, token = np.repeat(of, steps), np.repeat(tokens, steps)
        total = np.append(0, np.cumsum(lattice.log_p[options]))
        begin, end = np.searchsorted(of, np.arange(count)), np.searchsorted(of, np.arange(count), "right")
        before = total[:-1] + (log_p - total[begin])[of]
        near = np.flatnonzero(before > -FAINT)
        many = lattice.many[lattice.node[options[near]]]
        near = np.repeat(near, many)
        other = np.arange(len(near)) - np.repeat(np.cumsum(many) - many, many)
        key = mix(seeds[of[near]] ^ np.uint64(n << 56)) + (
            (near - begin[of[near]]).astype(np.uint64) << np.uint64(24)) + other.astype(np.uint64)
        other += lattice.first[lattice.node[options[near]]]
        beside = other != options[near]
        near, other, key = near[beside], other[beside], key[beside]
        around = before[near] + lattice.log_p[other]
        lengths = np.array([len(x) for x in ways])
        found = {"text": of[near], "log_p": around, "token": token[near], "option": other, "round": np.full(len(near), n),
                 "value": around - np.logaddexp(around - value[of[near]], np.log(-np.log(uniform(~key)))),
                 "k": lengths[of[near]] + near - begin[of[near]]}
        waiting = {k: np.concatenate([x, found[k]]) for k, x in waiting.items()}
        whole = {text: np.concatenate([ways[text], options[begin[text]:end[text]]]) if n else options[begin[text]:end[text]]
                 for text in texts.tolist()}
        rounds.append((texts, log_p[texts] + total[end[texts]] - total[begin[texts]], whole))
    left = np.full(count, -np.inf)
    np.maximum.at(left, waiting["text"], waiting["value"])
    return [(texts, list(whole.values()), chance) for texts, chance, whole in rounds], left


def log_inclusion(log_p: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Log of the chance that a segmentation is among the samples, given the highest value left over."""
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        x = log_p - left
        return np.where(x < -30, x, np.log(-np.expm1(-np.exp(x))))


def token_ids(pieces: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of pieces, and how many each piece has: characters outside the vocabulary become bytes."""
    many, unknown = np.ones(len(pieces), np.int64), np.flatnonzero(pieces < 0)
    if not len(unknown):
        return pieces, many
    spelt = {c: [words.byte_ids.get(b, words.processor.unk_id()) for b in chr(-c - 1).encode("utf-8", "replace")]
             for c in np.unique(pieces[unknown]).tolist()}
    many[unknown] = [len(spelt[c]) for c in pieces[unknown].tolist()]
    ids = np.repeat(pieces, many)
    ids[ids < 0] = [b for c in pieces[unknown].tolist() for b in spelt[c]]
    return ids, many


@lru_cache(maxsize=2)
def prefixes_of(model: bytes) -> Prefixes:
    return Prefixes(vocabulary(model))


@lru_cache(maxsize=2)
def weights_of(model: bytes, sharpness: float) -> np.ndarray:
    return log_probabilities(vocabulary(model), sharpness)


def encode(documents: DataFrame, model: bytes, samples: int = 2, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """Draw ``samples`` different segmentations of every whole text, without replacement.

    ``model`` is the content of a SentencePiece model file; pieces are weighted by their scores times
    ``sharpness``. Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row for each
    sample: ``doc_id``, ``sample`` (from 0, in the order drawn), ``ids``, ``log_p`` (log probability of
    the segmentation), ``log_inclusion`` (log of its chance to be among the samples) and ``restored``
    (whether decoding ``ids`` gives back the normalised text).

    Draws depend only on ``seed``, doc_id and text, so a task that runs again gives the same. A null or
    empty text has one segmentation, without tokens; a text with fewer segmentations than ``samples``
    returns all it has. Repeated rows are sampled alike; no rows give none.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        words, prefixes, weights = vocabulary(sent.value), prefixes_of(sent.value), weights_of(sent.value, sharpness)
        spelt = Spelling(spellings(sent.value))
        split, normalise = words.segments.findall, words.processor.normalize
        for batch in chunks(batches, "text", 2 << 20):
            ids = Ids()
            normal = [normalise(x) if x else "" for x in batch["text"].to_pylist()]
            texts = [split(x) if x else [] for x in normal]
            wanted = [x.replace(SPACE, " ").removeprefix(" ").encode("utf-8", "replace") for x in normal]
            segments = np.array([ids[x] for text in texts for x in text], np.int64)
            lattice = Lattice(list(ids), words, prefixes, weights)
            keys = batch["doc_id"].fill_null(-1).to_numpy(zero_copy_only=False).view(np.uint64)
            rounds, left = search(lattice, segments, np.array([len(x) for x in texts]), mix(keys + np.uint64(seed)), samples)
            for sample, (own, ways, log_p) in enumerate(rounds):
                if not len(own):
                    continue
                tokens, many = token_ids(lattice.piece[np.concatenate(ways)], words)
                ends = np.append(0, np.cumsum(many))[np.append(0, np.cumsum([len(x) for x in ways]))]
                restored = [text.removeprefix(b" ") == wanted[i] for i, text in zip(own, spelt.texts(tokens, ends))]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(own)), "sample": np.full(len(own), sample, np.int32),
                    "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens, pa.int32())),
                    "log_p": log_p, "log_inclusion": log_inclusion(log_p, left[own]),
                    "restored": pa.array(restored, pa.bool_())})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, sample int, ids array<int>, log_p double, log_inclusion double, restored boolean")


def decode(encoded: DataFrame, model: bytes, column: str = "ids", into: str = "text") -> DataFrame:
    """The text of each list of token ids, in a new column ``into``; the inverse of ``encode``.

    A null list gives null, an empty one an empty text; null ids, and ids that the vocabulary lacks or
    that stand for no text, add nothing.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def text(lists):
        import pandas as pd

        spelt = spellings(sent.value)
        return pd.Series([None if ids is None else spell(ids, spelt) for ids in lists], dtype=object)

    return encoded.withColumn(into, text(F.filter(column, lambda x: x.isNotNull())))


class Spelling:
    """The bytes of all token ids in one array, from which many texts are copied at once."""

    def __init__(self, spelt: dict[int, bytes]):
        self.sizes = np.zeros(max(spelt, default=0) + 1, np.int32)
        self.sizes[list(spelt)] = [len(x) for x in spelt.values()]
        self.begin = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.data = np.frombuffer(b"".join(spelt[i] for i in sorted(spelt)), np.uint8)

    def texts(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes of ``ids[ends[i]:ends[i + 1]]`` for every i."""
        sizes = self.sizes[ids]
        stops = np.cumsum(sizes, dtype=np.int32)
        data = self.data[np.arange(stops[-1] if len(ids) else 0, dtype=np.int32) + np.repeat(self.begin[ids] - stops + sizes, sizes)].tobytes()
        edges = np.append(0, stops)[ends].tolist()
        return [data[a:b] for a, b in zip(edges, edges[1:])]


def spell(ids: Iterable[int], spelt: dict[int, bytes]) -> str:
    """The text of a list of token ids."""
    return b"".join(spelt.get(x, b"") for x in ids).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def spellings(model: bytes) -> dict[int, bytes]:
    """Bytes of each token id that stands for text."""
    words = vocabulary(model)
    return {i: words.pieces[i].replace(SPACE, " ").encode() for i in np.flatnonzero(words.normal).tolist()} | {
        i: bytes([b]) for b, i in words.byte_ids.items()}
