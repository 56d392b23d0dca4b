"""Ranked lexical search: impact-ordered lists read by the best position algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starloom.llm.phrases import terms
from starloom.llm.text import as_bytes, chunks
from starloom.session import scratch_dir


def build_index(documents: DataFrame) -> DataFrame:
    """Postings of every term of every text, a segment of documents to a row.

    ``doc_ids`` and ``sizes`` give each document's id and number of terms. ``terms`` holds the segment's
    distinct term hashes in order, ``counts`` the number of documents in each one's list, and ``docs``
    and ``often`` the lists, one after the other: the document's place in the segment and how often it
    has the term (all packed numbers).
    """
    def scan(batches):
        for batch in chunks(batches, "text"):
            words = [terms(x) for x in as_bytes(batch["text"])]
            sizes = np.array([len(x) for x in words], np.int64)
            words = np.concatenate(words)
            docs = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            order = np.argsort(words, kind="stable")  # by term, then by document
            words, docs = words[order], docs[order]
            head = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (docs[1:] != docs[:-1]))[:len(words)])
            found, counts = np.unique(words[head], return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "doc_ids": [batch["doc_id"].to_pylist()], "sizes": [sizes], "terms": [found.tobytes()],
                "counts": [counts.astype(np.int32).tobytes()], "docs": [docs[head].tobytes()],
                "often": [np.diff(np.append(head, len(words))).astype(np.int32).tobytes()]})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_ids array<long>, sizes array<long>, terms binary, counts binary, docs binary, often binary")


def item_blocks(items: DataFrame, block: int) -> Iterator[tuple[list, np.ndarray, list[np.ndarray]]]:
    """Blocks of items with about ``block`` terms: ids, the distinct terms, and each item's places in those."""
    ids, words = [], []
    for row in items.select(F.col("item_id"), F.col("text").cast("string")).toLocalIterator():
        ids.append(row.item_id)
        words.append(np.unique(terms((row.text or "").encode())))
        if sum(map(len, words)) >= block:
            found = np.unique(np.concatenate(words))
            yield ids, found, [np.searchsorted(found, x) for x in words]
            ids, words = [], []
    if ids:
        found = np.unique(np.concatenate(words))
        yield ids, found, [np.searchsorted(found, x) for x in words]


class Lists:
    """The lists of some terms in one segment, each ordered by falling score."""

    def __init__(self, row: dict, wanted: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int):
        found, counts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["counts"], np.int32).astype(np.int64)
        at = np.searchsorted(found, wanted).clip(max=len(found) - 1)
        lengths = np.where(found[at] == wanted, counts[at], 0)
        self.start = np.cumsum(lengths + 1) - lengths - 1  # a free place ends each list
        source = np.arange(lengths.sum()) + np.repeat(
            (np.cumsum(counts) - counts)[at] - np.cumsum(lengths) + lengths, lengths)
        term = np.repeat(np.arange(len(wanted)), lengths)
        docs = np.frombuffer(row["docs"], np.int32)[source].astype(np.int64)
        often = np.frombuffer(row["often"], np.int32)[source].astype(np.int64)
        self.n = len(row["sizes"])
        length = 100 - 90 + 90 * np.array(row["sizes"], np.int64)[docs] * n_docs // n_terms
        score = weights[term] * (1_000_000_000 * often // (1000 * often + 8 * length))
        #: For direct access: term and document of each posting in order, its score and its place in the lists.
        self.keys = np.append(term * self.n + docs, np.iinfo(np.int64).max)
        order = np.lexsort((-score, term))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order)) + term[order]
        self.key_scores, self.key_places = np.append(score, 0), np.append(place, 0)
        self.docs, self.scores = np.full(len(order) + len(wanted), -1), np.zeros(len(order) + len(wanted), np.int64)
        self.docs[place], self.scores[place] = docs, score
        self.end = self.start + lengths

    def best(self, item: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the ``k`` best for an item's terms, and their scores.

        Reads the lists side by side. A document met in one list is looked up in all others, which marks
        its places there as seen. One that was not met lies behind the first unseen place of each list,
        so the scores at those places bound its own. Reading ends when that bound is below the k-th best
        score; an equal one could still belong to a document with a smaller id.
        """
        item = item[self.end[item] > self.start[item]]
        start, end = self.start[item], self.end[item]
        seen, met = np.zeros(len(self.docs), bool), np.zeros(self.n, bool)
        first, docs, scores = start.copy(), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        depth, step, kth = 0, 4 * k, 1
        while self.scores[first].sum() >= kth:
            read = np.arange(depth, depth + step) + start[:, None]
            new = np.unique(self.docs[read[read < end[:, None]]])
            new = new[~met[new]]
            met[new] = True
            keys = item[:, None] * self.n + new
            at = np.searchsorted(self.keys, keys)
            held = self.keys[at] == keys
            seen[self.key_places[at[held]]] = True
            docs.append(new)
            scores.append(np.where(held, self.key_scores[at], 0).sum(axis=0))
            for i, last in enumerate(end):
                unseen = np.flatnonzero(~seen[first[i]:last + 1])
                first[i] += unseen[0]
            every = np.concatenate(scores)
            if len(every) >= k:
                kth = max(1, np.partition(every, -k)[-k])
            depth, step = depth + step, step * 2
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        return docs[scores >= kth], scores[scores >= kth]


def rank(documents: DataFrame, items: DataFrame, k: int = 10, block: int = 50_000) -> DataFrame:
    """The ``k`` best documents for each item, by the terms that they share.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of items; other columns are
    ignored. Terms are runs of digits, letters and non-ASCII characters, A-Z lower-cased. A term that few
    documents hold weighs more, and repeats count less and less, the more so in long documents. Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, a whole number above 0; equal scores rank by
    doc_id, one without doc_id last.

    A null or empty text has no terms, so it finds nothing and is never found. Repeated documents rank one
    by one; each repeated item gets its own rows. Items pass through the driver in blocks of about
    ``block`` terms, each searched in all documents.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "search")
    build_index(documents).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    size = F.explode("sizes").alias("n")
    n_docs, n_terms = index.select(size).where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    kind, arrow_kind = items.schema["item_id"].dataType.simpleString(), to_arrow_type(items.schema["item_id"].dataType)
    fields = f"item int, item_id {kind}, doc_id long, score long"
    spark.createDataFrame([], fields).write.parquet(f"{folder}/found/block=-1")
    for number, (ids, wanted, places) in enumerate(item_blocks(items, block) if n_terms else ()):
        if not len(wanted):
            continue
        sent = spark.sparkContext.broadcast((ids, wanted, places))

        def held_by(batches, sent=sent):
            wanted = sent.value[1]
            for row in (row for batch in batches for row in batch.to_pylist()):
                found = np.frombuffer(row["terms"], np.uint64)
                shared, at, term = np.intersect1d(found, wanted, assume_unique=True, return_indices=True)
                yield pa.RecordBatch.from_pydict({"term": term, "n": np.frombuffer(row["counts"], np.int32)[at].astype(np.int64)})

        held = np.zeros(len(wanted), np.int64)
        for row in index.select("terms", "counts").mapInArrow(held_by, "term long, n long").groupBy("term").agg(
                F.sum("n").alias("n")).collect():  # a row for each term of the block
            held[row.term] = row.n
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)

        def scan(batches, sent=sent, weights=weights):
            ids, wanted, places = sent.value
            for row in (row for batch in batches for row in batch.to_pylist()):
                if not row["terms"]:
                    continue
                lists = Lists(row, wanted, weights, n_docs, n_terms)
                for i, item in enumerate(places):
                    docs, scores = lists.best(item, k)
                    if len(docs):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([i] * len(docs), pa.int32()), pa.array([ids[i]] * len(docs), arrow_kind),
                             pa.array([row["doc_ids"][d] for d in docs], pa.int64()), pa.array(scores)],
                            ["item", "item_id", "doc_id", "score"])

        index.mapInArrow(scan, fields).write.parquet(f"{folder}/found/block={number}")
    best = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (spark.read.parquet(f"{folder}/found").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
