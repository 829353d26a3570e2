"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Vectors are normalised, projected onto random normal directions, and the
projections are cut into steps: near vectors tend to fall on the same steps.
A table's bucket holds the vectors that agree on all of its projections.
Several tables are used, so that a pair which one table separates meets in
another, and every pair that meets is checked by its exact cosine.

How many projections a table takes follows from the number of vectors, so that
a bucket of unrelated vectors stays about as large; how many tables there are
follows from the share of pairs at the threshold that may be missed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.session import checkpoint_dir

MIN_COSINE = 0.93
# Length of a step on a projection; unit vectors are at most 2 apart.
STEP = 2.5
# Share of pairs exactly at the threshold that no table brings together; closer pairs are missed far less.
MISSED = 1e-4
# Vectors that are compared with one another at a time.
BLOCK = 2048


def same_step(distance: float, step: float = STEP) -> float:
    """Probability that two vectors ``distance`` apart fall on the same step of a random projection."""
    t = step / distance
    return math.erf(t / math.sqrt(2)) - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def plan_tables(largest: int, min_cosine: float, missed: float = MISSED, block: int = BLOCK) -> tuple[int, int]:
    """Projections per table and number of tables for groups of up to ``largest`` vectors."""
    near, unrelated = same_step(math.sqrt(2 - 2 * min_cosine) or 1e-9), same_step(math.sqrt(2))
    projections = max(1, math.ceil(math.log(max(1.0, largest / block)) / -math.log(unrelated)))
    together = min(near ** projections, 1 - 1e-9)
    return projections, math.ceil(math.log(missed) / math.log(1 - together))


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def buckets(unit: np.ndarray, projections: int, tables: int, seed: int, step: float = STEP) -> np.ndarray:
    """A 64-bit bucket number for each row and each of the first ``tables`` tables."""
    found = np.empty((len(unit), tables), np.int64)
    for table in range(tables):
        rng = np.random.default_rng([seed, table, unit.shape[1]])
        directions, shift = rng.normal(size=(unit.shape[1], projections)), rng.random(projections)
        steps = np.floor(unit @ directions / step + shift).astype(np.int64)
        found[:, table] = steps @ (rng.integers(1 << 62, size=projections) * 2 + 1)
    return found


def first_linked(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spread the smallest of the numbers ``a`` and ``b`` over all rows and columns that ``linked`` connects."""
    top = np.iinfo(np.int64).max
    while True:
        a2 = np.minimum(a, np.where(linked, b[None, :], top).min(axis=1, initial=top))
        b2 = np.minimum(b, np.where(linked, a2[:, None], top).min(axis=0, initial=top))
        if (a2 == a).all() and (b2 == b).all():
            return a, b
        a, b = a2, b2


def compare_block(rows: pd.DataFrame, min_cosine: float, projections: int, tables: int, seed: int) -> pd.DataFrame:
    """Links between two parts of a bucket, or within one: per vector their number, and one vector that it is connected to.

    A pair that meets in several tables is counted in the first of them.
    """
    table, left, right = (int(rows[c].iloc[0]) for c in ("table", "left", "right"))
    a = rows[rows["part"] == left]
    b = a if left == right else rows[rows["part"] == right]
    if a.empty or b.empty:
        return pd.DataFrame({"node": [], "links": [], "to": []})
    unit_a, unit_b = unit_vectors(a["vec"]), unit_vectors(b["vec"])
    linked = unit_a @ unit_b.T >= min_cosine
    met_a, met_b = buckets(unit_a, projections, table + 1, seed), buckets(unit_b, projections, table + 1, seed)
    for earlier in range(table):
        linked &= met_a[:, earlier, None] != met_b[None, :, earlier]
    if left == right:
        np.fill_diagonal(linked, False)
    node_a, node_b = a["node"].to_numpy(), b["node"].to_numpy()
    to_a, to_b = first_linked(linked, node_a, node_b)
    found = pd.DataFrame({"node": node_a, "links": linked @ b["copies"].to_numpy(np.float64), "to": to_a})
    if left != right:
        found = pd.concat([found, pd.DataFrame({"node": node_b, "links": a["copies"].to_numpy(np.float64) @ linked, "to": to_b})])
    return found[found["links"] > 0]


def near_duplicate_vectors(table: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", seed: int = 42, missed: float = MISSED, block: int = BLOCK) -> DataFrame:
    """Groups of vectors linked by a cosine of ``min_cosine`` or more: ``vec_id, n_links, component_id, kept``.

    Only vectors with equal labels are compared.  ``n_links`` counts a row's
    linked rows, ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the rows with that id.  Rows without a label, with a null or
    zero vector or with a null or non-finite component link with nothing, nor do
    vectors of different lengths.  Each row counts, also under a repeated or null
    id, and copies of a vector have the same links and group.

    Copies are compared as one.  A bucket above ``block`` vectors is compared in
    parts of about that size, so no task holds a large group, and no pair
    becomes a row.
    """
    checkpoint_dir(table.sparkSession)
    rows = table.select(table[id_col].cast("long").alias("vec_id"), table[label_col].alias("label"), table[vector_col].alias("vec"))
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vec", lambda x: x != 0), F.lit(False))
    key = [F.when(usable, f("label", "vec")).alias(name) for name, f in (("key1", F.xxhash64), ("key2", F.hash))]
    distinct = rows.where(usable).groupBy("label", "vec").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
    distinct = distinct.select("*", *key, F.monotonically_increasing_id().alias("node")).checkpoint()

    largest = distinct.groupBy("label", F.size("vec")).count().agg(F.max("count")).first()[0] or 0
    projections, tables = plan_tables(largest, min_cosine, missed, block)

    @F.pandas_udf("array<long>")
    def bucket_numbers(vectors: pd.Series) -> pd.Series:
        found = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
        for _, same_length in vectors.groupby(vectors.map(len)):
            found[same_length.index] = list(buckets(unit_vectors(same_length), projections, tables, seed))
        return found

    placed = distinct.select("node", F.xxhash64("label", F.size("vec")).alias("group"),
                             F.posexplode(bucket_numbers("vec")).alias("table", "bucket"))
    place = ["group", "table", "bucket"]
    shared = placed.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        *place, F.ceil(F.col("n") / block).cast("int").alias("parts"))
    # Each part of a bucket meets itself and every other part once.
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = placed.join(shared, place).select("node", *place, part.alias("part"), other.alias("other")).join(
        distinct.select("node", "vec", "copies"), "node").select(
        "node", "vec", "copies", *place, "part", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"))
    found = dealt.groupBy(*place, "left", "right").applyInPandas(
        lambda rows: compare_block(rows, min_cosine, projections, tables, seed), "node long, links double, to long").checkpoint()

    members = connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").cast("long").alias("links"))
    grouped = distinct.drop("vec", "label").join(links, "node", "left").join(members.withColumnRenamed("id", "node"), "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node")).checkpoint()
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = grouped.join(smallest, "component").select(
        "key1", "key2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", *key).join(grouped, ["key1", "key2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
