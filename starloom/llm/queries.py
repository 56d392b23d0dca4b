"""Ready-to-run jobs on a folder of tables: one function of (spark, folder) for each operator."""

from __future__ import annotations

import hashlib
import os
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (byte_bpe, embeddings, language_model, lines, pages, phrases, sampling, search, simhash, tries,
                          unigram)
from starloom.session import path_join


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(path_join(folder, f"{name}.parquet"))


def bucket(parts: int) -> F.Column:
    """A part of the documents, fixed by doc_id, to hold back from training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer(name: str = "piece_bpe_32k.model") -> bytes:
    """Content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a bigram model learnt from six sevenths of them."""
    return language_model.score(table(spark, folder, "documents"), bucket(7) != 2).select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return embeddings.near_duplicates(table(spark, folder, "embeddings"), threshold=0.93)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document."""
    return unigram.count_tokens(table(spark, folder, "documents"), tokenizer())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_text(table(spark, folder, "pages"))


def sampled_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Two different encodings of every document, drawn by their probability, and whether each decodes to its text."""
    return sampling.encode(table(spark, folder, "documents"), tokenizer(), samples=2)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHashes of 3-word shingles differ by 3 bits or fewer."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item."""
    return phrases.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), width=10)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return lines.without_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def joined_sha256(parts: DataFrame) -> DataFrame:
    """SHA-256 of all ids that end at a node of a trie, comma-joined; the parts of a long list stream through."""
    def scan(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, depth), lists in groupby(rows, lambda r: (r["conv_id"], r["depth"])):
            digest = hashlib.sha256()
            for k, row in enumerate(lists):
                digest.update((b"," if k else b"") + ",".join(map(str, row["ends"])).encode())
            yield pa.RecordBatch.from_pydict({"conv_id": [conv_id], "depth": [depth], "ends_sha256": [digest.hexdigest()]})

    return parts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part").mapInArrow(
        scan, "conv_id long, depth long, ends_sha256 string")


def conversation_trie(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The prefix trie of conversations, with a digest of the conversations that end at each node."""
    trie = tries.prefix_trie(turns, ids)
    return trie.nodes.join(joined_sha256(trie.ends), ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def byte_pair_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE tokens, and the digest of what they decode to."""
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("data", 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)
