"""Each stage of the corpus pipeline on documents with odd values and columns named like its own. All texts are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

CLASHES = ["score", "flagged", "row_key", "row", "numbers", "_id", "own_id", "lines_removed", "component_id", "kept", "contaminated"]


def test_stages_keep_clashing_columns(spark, sf0001):
    rng = random.Random(3)
    words = [a + b for a in "ka lo mi te ru".split() for b in "na po xi dor".split()]
    rows = [(i, " ".join(rng.choices(words, k=60)), "en") for i in range(12)] + [(90, None, None), (91, "", "en"), (None, "a text without a number", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({c: F.lit(f"own {c}") for c in CLASHES})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001)
        assert left.columns == docs.columns
        assert left.select(*CLASHES).distinct().collect() == [tuple(f"own {c}" for c in CLASHES)]
    encoded = corpus_pipeline.encode(spark, docs, sf0001)
    assert {r.doc_id for r in encoded.where("restored").select("doc_id").collect()} == {r[0] for r in rows}
