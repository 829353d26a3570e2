import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from marquee.llm.neighbours import embedding_neighbours, hilbert_keys, nearest_neighbours


def brute_force(rows, queries, k):
    """Every query's nearest (score, id) among all other rows."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = {}
    for q in queries:
        scores = unit @ unit[np.flatnonzero(ids == q)[0]]
        found[q] = sorted((-round(s, 9), i) for s, i in zip(scores, ids.tolist()) if i != q)[:k]
    return found


def test_curve_visits_adjacent_cells():
    for dimensions, bits in ((2, 4), (3, 3), (6, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_embeddings(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = embedding_neighbours(spark, root).collect()
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    true = brute_force(rows, [i for i, _ in rows if i % 50 == 0], 5)
    assert len(got) == 5 * len(true)
    hits = sum((-round(r.score, 9), r.vec_id) in true[r.query_id] for r in got)
    assert hits >= 0.9 * len(got)


def test_copies_ties_and_odd_vectors(frame):
    rng = np.random.default_rng(2)
    rows = [(i, [1.0, 0.0, 0.0]) for i in range(100, 140)] + [(i, rng.normal(size=3).tolist()) for i in range(60)]
    odd = [(200, None), (210, [0.0, 0.0, 0.0]), (220, [1.0, None, 0.0]), (230, [float("nan"), 1.0, 0.0]),
           (240, [float("inf"), 1.0, 0.0]), (250, []), (260, [1.0, 2.0]), (None, [1.0, 0.0, 0.0]), (10, rows[50][1])]
    table = frame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, score int")
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-round(r.score, 9), r.vec_id))
        assert r.rank == len(got[r.query_id])
    assert got == brute_force(rows, [i for i, _ in rows if i % 10 == 0], 5)


def test_few_or_no_rows(frame):
    two = frame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(two, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert nearest_neighbours(two.where("false"), F.col("vec_id") == 0).collect() == []
    assert nearest_neighbours(two, F.col("vec_id") == 7).collect() == []
