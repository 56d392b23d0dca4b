"""Credentials left in texts: a random forest tells them from other long words."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import scratch_dir

#: A candidate: so many characters of those that keys, tokens and passwords consist of.
CANDIDATE = "[A-Za-z0-9+/_-]{16,}"
#: Names that stand before a credential.
NAMED = "(?i)(passw|pwd|secret|token|api.?key|credential|auth)"
FEATURES = ["length", "changes", "digits", "capitals", "covered", "path", "assigned", "named", "plain_neighbours"]


def candidates(documents: DataFrame) -> DataFrame:
    """Every candidate in every whole text.

    Returns doc_id, position of the word, part (number of the candidate in its word, from 0), value, lead
    (what stands before it in the word, from the last candidate on), word (lead, value and what follows up to
    the next candidate) and the neighbours of the whole word. Only a stretch of the word goes with each
    candidate, so a long text without blanks is not copied for each of them.
    """
    words = documents.select(F.col("doc_id").cast("long"), F.split(F.col("text").cast("string"), r"[ \t-\r]+").alias("words"))
    places = words.withColumn("places", F.array_compact(F.transform("words", lambda w, i: F.when(F.length(w) >= 16, i))))
    found = F.transform("places", lambda i: F.struct(
        i.alias("position"), F.get("words", i).alias("word"),
        F.coalesce(F.get("words", i - 1), F.lit("")).alias("before"), F.coalesce(F.get("words", i - 2), F.lit("")).alias("earlier"),
        F.coalesce(F.get("words", i + 1), F.lit("")).alias("after")))
    split = (places.where(F.size("places") > 0).select("doc_id", F.explode(found).alias("f")).select("doc_id", "f.*")
             .withColumns({"values": F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)),
                           "gaps": F.split("word", CANDIDATE, -1)}))
    parts = F.transform("values", lambda value, i: F.struct(
        i.alias("part"), value.alias("value"),
        F.concat(F.coalesce(F.get("values", i - 1), F.lit("")), F.get("gaps", i)).alias("lead"), F.get("gaps", i + 1).alias("tail")))
    return (split.select("doc_id", "position", "before", "earlier", "after", F.inline(parts))
            .withColumn("word", F.concat("lead", "value", "tail")).drop("tail"))


def frequent_words(documents: DataFrame, n: int) -> list[str]:
    """The ``n`` most frequent words of 2 to 12 ASCII letters over all texts, longest first."""
    word = F.explode(F.split(F.lower(F.col("text").cast("string")), r"[^a-z0-9]+")).alias("word")
    top = (documents.select(word).where(F.col("word").rlike("^[a-z]{2,12}$")).groupBy("word").count()
           .orderBy(F.desc("count"), "word").limit(n).collect())
    return sorted((r.word for r in top), key=lambda w: (-len(w), w)) or ["a"]


def share(value: Column, removed: str) -> Column:
    """Share of a string's characters that a pattern matches."""
    return 1 - F.length(F.regexp_replace(value, removed, "")) / F.length(value)


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Length, character transitions, dictionary coverage, path and neighbouring words, as numbers."""
    known, value = "(?:" + "|".join(dictionary) + ")", F.col("value")
    edge = "(?<=[a-z])(?![a-z])|(?<=[A-Z])(?![A-Z])|(?<=[0-9])(?![0-9])"
    lead = F.col("lead")
    return found.withColumns({
        "length": F.length("value"),
        "changes": (F.length(F.regexp_replace("value", edge, "#")) - F.length("value")) / F.length("value"),
        "digits": share(value, "[0-9]"), "capitals": share(value, "[A-Z]"), "covered": share(F.lower("value"), known),
        "path": F.col("word").rlike(r"://|[/\\].*[/\\]|[.][a-z]{2,5}$"),
        "assigned": lead.rlike("[=:]") | F.col("before").rlike("[=:]$"),
        "named": lead.rlike(NAMED) | F.col("before").rlike(NAMED) | F.col("earlier").rlike(NAMED),
        "plain_neighbours": sum(F.lower(c).rlike(f"^{known}+[.,;]?$").cast("int") for c in ("before", "after"))})


def scan(documents: DataFrame, findings: DataFrame, dictionary_words: int = 200, sample_rows: int = 20_000,
         trees: int = 20) -> DataFrame:
    """Find credentials in every whole text.

    Learns from ``findings`` (doc_id, position, part, is_secret): candidates that someone has labelled, at
    most ``sample_rows`` of them, half of them of either label. Without ``part`` they label the first
    candidate of a word. Takes ``doc_id`` and ``text`` of documents; other columns are ignored. Returns
    ``doc_id``, ``position`` (number of the word, from 0), ``part`` (number of the candidate in its word, from
    0: a name and its value may share a word), ``length``, ``sha256`` of the credential (never the credential
    itself), ``score`` and ``secret``, for each candidate.

    Null and empty texts have no candidates; repeated rows come back as often as they came. Without
    findings of both labels nothing can be learnt, and every candidate counts as a secret, with score 1.
    All work on documents is done by DataFrame functions.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "secrets")
    with_features(candidates(documents), frequent_words(documents, dictionary_words)).select(
        "doc_id", "position", "part", F.sha2("value", 256).alias("sha256"),
        *[F.col(c).cast("double") for c in FEATURES]).write.parquet(f"{folder}/candidates")
    found = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        spark.read.parquet(f"{folder}/candidates"))
    part = F.col("part") if "part" in findings.columns else F.lit(0)
    labelled = found.join(findings.select(
        F.col("doc_id").cast("long"), F.col("position").cast("int"), part.cast("int").alias("part"),
        F.col("is_secret").cast("double").alias("label")),
        ["doc_id", "position", "part"]).select("label", "features", "sha256", "doc_id", "position", "part")
    halves = [labelled.where(F.col("label") == y).orderBy(F.xxhash64("doc_id", "position", "part"), "sha256").limit(sample_rows // 2)
              for y in (0, 1)]
    halves[0].union(halves[1]).select("label", "features").write.parquet(f"{folder}/sample")
    sample = spark.read.parquet(f"{folder}/sample")
    columns = ["doc_id", "position", "part", F.col("length").cast("int").alias("length"), "sha256"]
    if sample.select("label").distinct().count() < 2:
        return found.select(*columns, F.lit(1.0).alias("score"), F.lit(True).alias("secret"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=7).fit(sample)
    score = F.get(vector_to_array("probability"), F.lit(1))
    return forest.transform(found).select(*columns, score.alias("score"), (score >= 0.5).alias("secret"))
