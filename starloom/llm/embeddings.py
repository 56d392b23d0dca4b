"""Near-duplicate embeddings: an exact range join in a metric space, cut into cells by pivots."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import Forest, connected_components
from starloom.llm.language_model import mix
from starloom.session import scratch_dir


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't zero."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf)) & F.exists(vector, lambda x: x != 0),
        F.lit(False))


def units(rows: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    flat /= np.abs(flat).max(axis=1, keepdims=True)  # keeps squares in range
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def deal(points: DataFrame, threshold: float, cell_rows: int, max_pivots: int) -> DataFrame:
    """Packs of ``points`` (grp, vector, id, n) to compare: grp, cell, one, two, second, vectors, ids, n.

    A vector lives in the cell of its nearest pivot. Two unit vectors within ``reach`` of each other
    differ by ``reach`` at most in their distance to any pivot, so a vector is copied only to the
    cells whose pivot is less than twice ``reach`` further away than its own. A pair meets in one
    cell: the later of its two.

    Many vectors may visit one cell, so its own and its visiting vectors are cut into blocks of about
    ``cell_rows``. Block ``one`` of its own meets every later block ``two``, visiting ones last, and itself;
    ``second`` tells whose vectors a pack holds.
    """
    reach = math.sqrt(2 - 2 * threshold) + 1e-9
    rows_per_pivot = max(cell_rows, points.count() // max_pivots + 1)
    chosen = points.where(F.pmod(F.xxhash64("id"), F.lit(rows_per_pivot)) == 0).select("grp", "vector").toArrow()
    pivots: dict[str, np.ndarray] = {
        grp: units(chosen.filter(pc.equal(chosen["grp"], grp))["vector"].combine_chunks())
        for grp in chosen["grp"].unique().to_pylist()}

    def cells(batches):
        """Group, cell, vectors, ids and counts, and which of the vectors live there."""
        for batch in batches:
            groups = batch["grp"].dictionary_encode()
            for code, grp in enumerate(groups.dictionary.to_pylist()):
                own = batch.filter(pc.equal(groups.indices, code))
                vectors, ids, n = units(own["vector"]), own["id"].to_numpy(), own["n"].to_numpy()
                centres = pivots.get(grp, vectors[:0])
                away = np.zeros((len(vectors), 1)) if not len(centres) else np.sqrt(
                    np.maximum(0, 2 - 2 * vectors @ centres.T))
                home = away.argmin(axis=1)
                for cell in range(away.shape[1]):
                    near = (home <= cell) & (away[:, cell] <= away.min(axis=1) + 2 * reach)
                    if near.any():
                        yield grp, cell, vectors[near], ids[near], n[near], home[near] == cell

    def measure(batches):
        for grp, cell, _, ids, _, at_home in cells(batches):
            yield pa.RecordBatch.from_pydict({
                "grp": [grp], "cell": [cell], "own": [int(at_home.sum())], "visiting": [int((~at_home).sum())]})

    sizes = points.mapInArrow(measure, "grp string, cell long, own long, visiting long").groupBy("grp", "cell").agg(
        F.sum("own").alias("own"), F.sum("visiting").alias("visiting"))
    parts = {(r.grp, r.cell): (-(-r.own // cell_rows), -(-r.visiting // cell_rows))
             for r in sizes.where(F.greatest("own", "visiting") > cell_rows).collect()}
    names = ["grp", "cell", "one", "two", "second", "vectors", "ids", "n"]

    def pack(batches):
        rows, held = [], 0
        for grp, cell, vectors, ids, n, at_home in cells(batches):
            own, visiting = parts.get((grp, cell), (1, int(grp in pivots)))
            spread = mix(ids.view(np.uint64))
            block = np.where(at_home, spread % np.uint64(own), np.uint64(own) + spread % np.uint64(max(visiting, 1))).astype(np.int64)
            for b in np.unique(block).tolist():
                data = [x[block == b].tobytes() for x in (vectors, ids, n)]
                meets = [(a, b, True) for a in range(min(b, own))]
                if b < own:
                    meets += [(b, c, False) for c in range(b, own + visiting)]
                for meeting in meets:
                    rows.append((grp, cell, *meeting, *data))
                    held += len(data[0])
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)

    return points.mapInArrow(
        pack, "grp string, cell long, one long, two long, second boolean, vectors binary, ids binary, n binary")


def links(points: DataFrame, threshold: float, cell_rows: int, max_pivots: int) -> DataFrame:
    """For each of ``points`` (grp, vector, id, n) and pair of blocks: how many vectors it links with there, and
    a member of its connected set there."""
    def join(table: pa.Table) -> pa.Table:
        alone = table["one"][0] == table["two"][0]
        table = table.sort_by("second")
        packed = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        ids, n = packed("ids", np.int64), packed("n", np.int64)
        vectors = packed("vectors", np.float64).reshape(len(ids), -1)
        size = sum(len(x) // 8 for x, second in zip(table["ids"].to_pylist(), table["second"].to_pylist()) if not second)
        others = 0 if alone else size  # where the vectors to compare with begin
        found, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
        for start in range(0, size, 512):
            own = np.arange(start, min(start + 512, size))
            linked = vectors[own] @ vectors[others:].T >= threshold
            if alone:
                linked[np.arange(len(own)), own] = False
            else:
                found[others:] += n[own] @ linked
            a, b = np.nonzero(linked)
            forest.join(own[a], others + b)
            found[own] += linked @ n[others:]
        some = found > 0
        return pa.table({"id": ids[some], "found": found[some], "root": ids[forest.roots(np.flatnonzero(some))]})

    return deal(points, threshold, cell_rows, max_pivots).groupBy("grp", "cell", "one", "two").applyInArrow(
        join, "id long, found long, root long")


def near_duplicates(embeddings: DataFrame, threshold: float = 0.93, cell_rows: int = 8192,
                    max_pivots: int = 4096) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more, and group them transitively.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Returns ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest vec_id of the group) and
    ``kept`` (whether the row is that one). A null label, and a vector that is null, empty, all zero
    or has a null or non-finite component, link with nothing; nor do vectors of unequal length. Equal
    vectors link, repeated rows included. No rows give none.

    Equal vectors are joined as one point with a count, so copies are never compared with each other.
    Pivots are ordinary rows, one in ``cell_rows`` and about ``max_pivots`` at most. A task compares two
    blocks of about ``cell_rows`` vectors, however many a label has.
    """
    spark = embeddings.sparkSession
    folder = scratch_dir(spark, "embeddings")
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector"),
        F.when(usable("embedding"), F.concat_ws("/", F.size("embedding"), F.col("label"))).alias("grp"),
        F.col("label").isNotNull().alias("labelled")
    ).withColumn("grp", F.when(F.col("labelled"), F.col("grp"))).drop("labelled")
    (rows.where("grp is not null and vec_id is not null").groupBy("grp", "vector")
     .agg(F.min("vec_id").alias("id"), F.count("*").alias("n")).write.parquet(f"{folder}/points"))
    points = spark.read.parquet(f"{folder}/points")
    links(points, threshold, cell_rows, max_pivots).write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    named = (points.join(found.groupBy("id").agg(F.sum("found").alias("found")), "id", "left")
             .join(connected_components(found.select("id", "root")), "id", "left"))
    component = F.coalesce("component_id", "id", "vec_id")
    return rows.join(named, ["grp", "vector"], "left").select(
        "vec_id", (F.coalesce("n", F.lit(1)) - 1 + F.coalesce("found", F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))
