"""Approximate nearest neighbours by cosine over shifted space-filling curves.

Vectors are projected to a few dimensions and put in the order of a Hilbert
curve, along which near points tend to stay near.  Where the curve cuts a
neighbourhood in two, others don't: several curves with projections and
shifts of their own are used, and each query looks at a window around its
place on every one.  What the windows hold is ranked by the exact cosine.

How wide the windows have to be depends on the data.  It is measured: for a
sample of queries the true neighbours are found among all vectors, and the
window is as wide as it takes to have nearly all of them in sight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ordinal import with_ordinal
from marquee.session import checkpoint_dir

CURVES = 4
# Projected dimensions and bits of each; together at most 63, so that a key fits a long.
DIMENSIONS = 6
BITS = 10
# Vectors that are compared with queries at a time.
BLOCK = 2048
# Queries whose true neighbours set the width of the windows, and the share of those to have in sight.
SAMPLE = 200
IN_SIGHT = 0.97


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell ``(n, dimensions)`` on the Hilbert curve; consecutive places are adjacent cells."""
    x = cells.astype(np.int64).T.copy()
    # From the top bit down, each halving mirrors or swaps the axes of the half that a cell is in.
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turned
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | axis >> level & 1
    return keys


def curve_keys(unit: np.ndarray, curve: int, dimensions: int = DIMENSIONS, bits: int = BITS) -> np.ndarray:
    """Places of unit vectors on curve number ``curve``, which has a projection and a shift of its own."""
    rng = np.random.default_rng(curve)
    projection = rng.normal(size=(unit.shape[1], dimensions))
    # A unit vector's projections have a spread of 1; four of it to either side, and the shift, fill the grid.
    place = (np.clip(unit @ projection, -4, 4) + 4 + rng.random(dimensions)) / 9
    return hilbert_keys((place * (1 << bits)).astype(np.int64), bits)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a @ b.T) / (np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1))


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` for each query, ties to the smaller id."""
    order = np.argsort(ids)
    ids, scores = ids[order], cosines(queries, vectors[order])
    top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return pd.DataFrame({"query": np.repeat(query_ids, top.shape[1]), "found": ids[top].ravel(),
                         "score": np.take_along_axis(scores, top, 1).ravel()})


FOUND = "query long, found long, score double"


def _top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query, each vector once."""
    once = found.groupBy("query", "found").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_neighbours(vectors: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of all ``vectors (id, vec)`` for a bounded number of ``queries``, in one pass."""
    query_ids, query_vectors = queries["id"].to_numpy(), np.stack(queries["vec"]).astype(float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best = _best(query_ids, query_vectors, batch.column("id").to_numpy(), _matrix(batch.column("vec")), k)
                yield pa.RecordBatch.from_pandas(best, preserve_index=False)

    return _top(vectors.select("id", "vec").mapInArrow(run, FOUND), k)


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vec`` of the rows that have a direction: no null or non-finite component, not all zero, of the usual length."""
    rows = table.select(table[id_col].cast("long").alias("id"), table[vector_col].alias("vec"))
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("vec").isNotNull()).where(finite & F.exists("vec", lambda x: x != 0))
    usual = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vec") == (usual["n"] if usual else 0))


def place_on_curves(distinct: DataFrame, curves: int) -> DataFrame:
    """``distinct (id, vec, asked)`` once per curve, with ``curve`` and the ``position`` on it, from 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vec"))
            unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
            for curve in range(curves):
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(unit), curve, np.int32)), pa.array(curve_keys(unit, curve))],
                    names=["id", "vec", "asked", "curve", "key"])

    kind = distinct.schema["vec"].dataType.simpleString()
    placed = distinct.select("id", "vec", "asked").mapInArrow(run, f"id long, vec {kind}, asked boolean, curve int, key long")
    ordered = with_ordinal(placed, ["curve", "key", "id"], "place")
    # Every curve holds every vector once.
    return ordered.withColumn("position", F.col("place") - F.col("curve") * F.lit(distinct.count())).drop("place", "key")


def window_width(placed: DataFrame, distinct: DataFrame, k: int, sample: int, in_sight: float) -> int:
    """Positions to either side of a query within which some curve has ``in_sight`` of the true neighbours."""
    queries = distinct.where("asked").orderBy(F.xxhash64("id"), "id").limit(sample).select("id", "vec").toPandas()
    if queries.empty:
        return 0
    true = exact_neighbours(distinct, queries, k).select("query", "found")
    places = placed.select("curve", "id", "position")
    ends = true.join(places.withColumnsRenamed({"id": "query", "position": "here"}), "query").join(
        places.withColumnsRenamed({"id": "found", "position": "there"}), ["found", "curve"])
    nearest = ends.groupBy("query", "found").agg(F.min(F.abs(F.col("here") - F.col("there"))).alias("gap"))
    return int(np.quantile([r["gap"] for r in nearest.select("gap").collect()], in_sight, method="higher"))


def search_windows(placed: DataFrame, width: int, k: int, block: int = BLOCK) -> DataFrame:
    """For each asked vector the ``k`` nearest among those at most ``width`` positions away on any curve."""
    rows = placed.select("curve", F.expr(f"position div {block}").alias("block"), "id", "vec")
    queries = placed.where("asked").select("curve", F.explode(F.sequence(
        F.expr(f"greatest(0, position - {width}) div {block}"), F.expr(f"(position + {width}) div {block}"))).alias("block"), "id", "vec")

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query": [], "found": [], "score": []})
        vectors, ids = np.stack(rows["vec"]).astype(float), rows["id"].to_numpy()
        parts = [queries.iloc[i:i + BLOCK] for i in range(0, len(queries), BLOCK)]
        return pd.concat([_best(p["id"].to_numpy(), np.stack(p["vec"]).astype(float), ids, vectors, k) for p in parts])

    found = queries.groupBy("curve", "block").cogroup(rows.groupBy("curve", "block")).applyInPandas(compare, FOUND)
    return _top(found, k)


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                       curves: int = CURVES, sample: int = SAMPLE, in_sight: float = IN_SIGHT) -> DataFrame:
    """The ``k`` rows nearest to each row for which ``is_query`` holds: ``query_id, rank, vec_id, score``.

    ``score`` is the cosine in double precision; ties go to the smaller id, and
    a row isn't its own neighbour.  Rows without a direction take no part.
    Equal vectors are searched as one, so that a group of copies of any size
    neither fills the windows nor hides other neighbours; its smallest
    ``k + 1`` ids stand for it, as no answer can hold more.  Repeated ids count
    once per vector.
    """
    checkpoint_dir(table.sparkSession)
    rows = usable_vectors(table, id_col, vector_col)
    asked = usable_vectors(table.where(is_query), id_col, vector_col).distinct()
    order = Window.partitionBy("vec").orderBy("id")
    first = rows.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    distinct = first.groupBy("vec").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = distinct.join(asked.select("vec", F.lit(True).alias("asked")).distinct(), "vec", "left").select(
        F.col("ids")[0].alias("id"), "ids", "vec", F.coalesce("asked", F.lit(False)).alias("asked")).checkpoint()

    placed = place_on_curves(distinct, curves).checkpoint()
    width = window_width(placed, distinct, k + 1, sample, in_sight)
    found = search_windows(placed, width, k + 1)
    expanded = found.join(distinct.select(F.col("id").alias("found"), "ids"), "found").select(
        "query", "score", F.explode("ids").alias("vec_id"))
    nearest = expanded.groupBy("query").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("near"))
    per_query = asked.select(F.col("id").alias("query_id"), "vec").join(
        distinct.select("vec", F.col("id").alias("query")), "vec").join(nearest, "query")
    own = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return per_query.select("query_id", F.posexplode(own).alias("at", "n")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "n.vec_id", (-F.col("n.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth embedding among all."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
