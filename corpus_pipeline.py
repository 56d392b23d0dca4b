"""From raw documents to token ids: filter, deduplicate, decontaminate, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import lines, phrases, sampling, simhash, toxicity
from starloom.llm.queries import table, tokenizer
from starloom.llm.text import free_names
from starloom.session import scratch_dir


def keyed_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Whole rows in ``row``, beside some of their columns and ``row_key``, which only copies of a row share.

    A doc_id may be null or repeat, so stages join by ``row_key``. Kept in ``row``, a document's own columns never
    clash with those that a stage adds.
    """
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"), *columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language, learnt from the labels table.

    A null or empty text is scored as one without words.
    """
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_documents(keyed_rows(docs, "text", "lang"), model).where(~F.col("flagged")).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier one exactly or nearly; ``n_chars``, if there, is kept right.

    A null text stays null, and a document without doc_id stays as it is.
    """
    (removed,) = free_names(docs.columns, "removed")
    own = [F.col(f"`{c}`") for c in docs.columns]
    if "lines_removed" in docs.columns:  # the operator replaces a column of this name
        docs = docs.withColumnRenamed("lines_removed", removed)
    shorter = lines.without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn(
            "n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    if removed in docs.columns:
        shorter = shorter.drop("lines_removed").withColumnRenamed(removed, "lines_removed")
    return shorter.select(own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Documents without doc_id are compared too, and stay if no document of their group has one. Of copies
    of a row one is left.
    """
    keyed = keyed_rows(docs, "doc_id", "text")
    groups = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    first = (keyed.select("row_key", "doc_id").join(
        groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct(), "row_key")
        .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("kept")))
    return (keyed.select("row", "row_key").join(first.select("kept.row_key"), "row_key", "left_semi")
            .dropDuplicates(["row_key"]).select("row.*"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents, with or without doc_id, that hold no passage of the benchmark table; a null text holds none."""
    keyed = keyed_rows(docs, "text")
    found = phrases.contamination(keyed.select(F.col("row_key").alias("doc_id"), "text"),
                                  table(spark, sf_dir, "benchmark"), width=10)
    hit = found.where("contaminated").select(F.col("doc_id").alias("row_key"))
    return keyed.select("row", "row_key").join(hit, "row_key", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled encodings of each document that is left, and whether each decodes to its text."""
    return sampling.encode(docs, tokenizer(), samples=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    folder = scratch_dir(spark, "pipeline")
    docs = table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
