"""Benchmark decontamination with a distributed positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.text import ALNUM, as_bytes, blocks, chunks, hashes
from starloom.session import scratch_dir

#: Free places before each text of a segment, so that no phrase reaches from one text into the next.
GAP = 16


def terms(data: bytes) -> np.ndarray:
    """Hashes of the words: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return np.concatenate([hashes(part.translate(ALNUM).split()) for part in blocks(data)])


def build_index(documents: DataFrame) -> DataFrame:
    """Postings of every word of every text, a segment of documents to a row.

    ``rows``, ``doc_ids`` and ``sizes`` give each document's key, id and number of words. ``terms``
    holds the segment's distinct word hashes in order, ``counts`` the length of each posting list and
    ``places`` the lists themselves, one after the other (all packed numbers).
    """
    def scan(batches):
        segment = TaskContext.get().partitionId() << 24
        for segment, batch in enumerate(chunks(batches, "text"), segment):
            words = [terms(x) for x in as_bytes(batch["text"])]
            sizes = np.array([len(x) for x in words], np.int32)
            begin = np.cumsum(sizes + GAP) - sizes
            places = np.arange(sizes.sum()) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
            words = np.concatenate(words)
            order = np.argsort(words, kind="stable")
            found, counts = np.unique(words[order], return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "rows": [(segment << 20) + np.arange(len(sizes))], "doc_ids": [batch["doc_id"].to_pylist()],
                "sizes": [sizes], "terms": [found.tobytes()], "counts": [counts.astype(np.int32).tobytes()],
                "places": [places[order].astype(np.int32).tobytes()]})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "rows array<long>, doc_ids array<long>, sizes array<int>, terms binary, counts binary, places binary")


def query_windows(items: DataFrame, width: int, block: int) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of about ``block`` windows: item ids, then each window's item, number of words and words."""
    ids, owners, sizes, words = [], [], [], []
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        found = terms((row.text or "").encode())
        if not len(found):
            continue
        size = min(width, len(found))
        windows = np.zeros((len(found) - size + 1, width), np.uint64)
        windows[:, :size] = np.lib.stride_tricks.sliding_window_view(found, size)
        owners.append(np.full(len(windows), len(ids)))
        sizes.append(np.full(len(windows), size))
        words.append(windows)
        ids.append(row.item_id)
        if sum(map(len, words)) >= block:
            yield ids, np.concatenate(owners), np.concatenate(sizes), np.concatenate(words)
            ids, owners, sizes, words = [], [], [], []
    if ids:
        yield ids, np.concatenate(owners), np.concatenate(sizes), np.concatenate(words)


def lookup(found: np.ndarray, counts: np.ndarray, places: np.ndarray, sizes: np.ndarray, words: np.ndarray,
           slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where in a segment the windows occur: window, place of its first word, and whether exactly.

    Starts from each window's rarest word and keeps the places at which the next rarest one's list,
    moved by the words' distance, has an entry no more than ``slop`` places off.
    """
    rank = np.searchsorted(found, words).clip(max=len(found) - 1)
    inside = np.arange(words.shape[1]) < sizes[:, None]
    often = np.where(inside, np.where(found[rank] == words, counts[rank], 0), np.iinfo(np.int64).max)
    live = np.flatnonzero((often > 0).all(axis=1))
    order = np.argsort(often[live], axis=1)
    ends = np.cumsum(counts)
    lists = np.append(np.repeat(np.arange(len(found)) << 32, counts) + places, np.iinfo(np.int64).max)
    first = order[:, 0]
    n = often[live, first]
    at = np.repeat(np.arange(len(live)), n)
    start = places[np.arange(n.sum()) + np.repeat(ends[rank[live, first]] - np.cumsum(n), n)] - first[at]
    exact = np.ones(len(at), bool)
    for k in range(1, words.shape[1]):
        column = order[at, k]
        other = column >= sizes[live[at]]
        wanted = (rank[live[at], column] << 32) + start + column
        near = other | (lists[np.searchsorted(lists, wanted - slop)] <= wanted + slop)
        exact &= other | (lists[np.searchsorted(lists, wanted)] == wanted)
        at, start, exact = at[near], start[near], exact[near]
    return live[at], start, exact


def search(index: DataFrame, items: DataFrame, width: int, slop: int, block: int) -> Iterator[DataFrame]:
    """Passages of the indexed documents that hold windows of ``items``: one table per block of windows.

    Overlapping windows of an item are one passage, from word ``first`` up to ``last``.
    """
    spark = index.sparkSession
    for ids, owners, sizes, words in query_windows(items, width, block):
        sent = spark.sparkContext.broadcast((ids, owners, sizes, words))

        def scan(batches, sent=sent):
            ids, owners, sizes, words = sent.value
            for row in (row for batch in batches for row in batch.to_pylist()):
                found = np.frombuffer(row["terms"], np.uint64)
                if not len(found):
                    continue
                window, start, exact = lookup(
                    found, np.frombuffer(row["counts"], np.int32).astype(np.int64),
                    np.frombuffer(row["places"], np.int32).astype(np.int64), sizes, words, slop)
                if not len(window):
                    continue
                lengths = np.array(row["sizes"])
                begin = np.cumsum(lengths + GAP) - lengths
                order = np.lexsort((start, exact, owners[window]))
                item, start, exact, size = owners[window][order], start[order], exact[order], sizes[window][order]
                doc = np.searchsorted(begin, start + GAP // 2, "right") - 1
                new = np.ones(len(item), bool)
                new[1:] = (np.diff(item) != 0) | (np.diff(exact) != 0) | (np.diff(doc) != 0) | (np.diff(start) > size[1:])
                head = np.flatnonzero(new)
                tail = np.append(head[1:], len(item)) - 1
                yield pa.RecordBatch.from_pydict({
                    "row": np.array(row["rows"])[doc[head]], "item_id": pa.array([ids[i] for i in item[head]], "string"),
                    "exact": exact[head], "first": start[head] - begin[doc[head]],
                    "last": start[tail] + size[tail] - begin[doc[head]]})

        yield index.select("rows", "sizes", "terms", "counts", "places").mapInArrow(
            scan, "row long, item_id string, exact boolean, first long, last long")


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 2,
                  block: int = 100_000) -> DataFrame:
    """Which documents hold passages of a benchmark, and how many of their words those cover.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of benchmark items; other
    columns are ignored. A passage is ``width`` consecutive words of an item, or all words of a shorter
    one. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence), ``n_items``,
    ``items_sha256`` (of the sorted, comma-joined ids of those items), ``contaminated``, and ``n_near``
    (items of which only a loose match occurs, each word up to ``slop`` places off).

    A null or empty text has no words. An item without words occurs nowhere; one without id marks
    words but is not counted. A repeated document comes back as often as it came; repeated items count
    once. Benchmarks of any size are searched whole, ``block`` windows at a time.
    """
    if not 0 <= slop <= GAP // 4:
        raise ValueError(f"slop must be 0 to {GAP // 4}")
    spark: SparkSession = documents.sparkSession
    folder = scratch_dir(spark, "phrases")
    build_index(documents).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    found = spark.createDataFrame([], "row long, item_id string, exact boolean, first long, last long")
    for k, passages in enumerate(search(index, benchmark, width, slop, block)):
        passages.write.parquet(f"{folder}/found/block={k}")
        found = spark.read.schema(found.schema).parquet(f"{folder}/found")
    earlier = Window.partitionBy("row").orderBy(F.desc("exact"), "first", "last").rowsBetween(
        Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("last") - F.greatest("first", F.coalesce(F.max("last").over(earlier), F.lit(0))))
    hits = (found.withColumn("covered", F.when(F.col("exact"), covered).otherwise(0)).groupBy("row").agg(
        F.sum("covered").alias("n_hit"), F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
        F.collect_set("item_id").alias("all_items")))
    size = lambda c: F.coalesce(F.size(c), F.lit(0)).cast("long")
    return (index.select(F.explode(F.arrays_zip("rows", "doc_ids", "sizes")).alias("d"))
            .select("d.doc_ids", F.col("d.rows").alias("row"), "d.sizes").join(hits, "row", "left").select(
                F.col("doc_ids").alias("doc_id"), F.col("sizes").cast("long").alias("n_words"),
                F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), size("items").alias("n_items"),
                F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
                (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
                (size("all_items") - size("items")).alias("n_near")))
