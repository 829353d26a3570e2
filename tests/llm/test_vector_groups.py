import os

import numpy as np
import pytest

from marquee.llm.vector_groups import embedding_groups, near_duplicate_vectors, plan_tables, same_step


def brute_force(rows, min_cosine=0.93):
    """(vec_id, n_links, component_id, kept) of every row, by comparing all pairs."""
    def usable(label, vector):
        return label is not None and vector is not None and None not in vector and np.isfinite(vector).all() and any(vector)

    good = [i for i, (_, v, label) in enumerate(rows) if usable(label, v)]
    links = {i: set() for i in range(len(rows))}
    for length in {len(rows[i][1]) for i in good}:
        same = [i for i in good if len(rows[i][1]) == length]
        unit = np.array([rows[i][1] for i in same], float)
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        labels = np.array([rows[i][2] for i in same])
        for x, y in zip(*np.nonzero((unit @ unit.T >= min_cosine) & (labels[:, None] == labels))):
            if x != y:
                links[same[x]].add(same[y])
    found, seen = [], {}
    for start in range(len(rows)):
        if start not in seen:
            reached, todo = {start}, [start]
            while todo:
                new = links[todo.pop()] - reached
                reached |= new
                todo += new
            ids = [rows[i][0] for i in reached if rows[i][0] is not None]
            seen |= dict.fromkeys(reached, min(ids, default=None))
        found.append((rows[start][0], len(links[start]), seen[start], rows[start][0] == seen[start]))
    return sorted(found, key=str)


def near_copies(rng, n, groups, dim, spread):
    centres = rng.normal(size=(groups, dim))
    return [(i, (centres[i % groups] + rng.normal(scale=spread, size=dim)).tolist(), i % groups % 3) for i in range(n)]


def test_all_embeddings(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, embedding_groups(spark, root).collect()), key=str) == brute_force(rows)


def test_chains_copies_and_odd_rows(frame):
    rng = np.random.default_rng(5)
    turn = [[float(np.cos(a)), float(np.sin(a)), 0.0] for a in np.arange(0, 3, 0.3)]
    rows = [(100 - i, v, 7) for i, v in enumerate(turn)] + near_copies(rng, 200, 9, 3, 0.1)
    rows += [(300 + i, [0.0, 0.0, 1.0], 8) for i in range(20)] + [(330, [0.0, 0.0, 5.0], 8), (331, [0.0, 0.0, 1.0], 9)]
    rows += [(340, None, 1), (341, [0.0, 0.0, 0.0], 1), (342, [1.0, None, 0.0], 1), (343, [float("nan"), 1.0, 0.0], 1),
             (344, [float("inf"), 0.0, 0.0], 1), (345, [], 1), (346, [1.0, 0.0], 1), (347, [1.0, 0.0], 1), (348, [1.0, 0.0, 0.0], None),
             (None, [0.0, 0.0, 2.0], 8), (5, [0.0, 1.0, 1.0], 11), (5, [0.0, 1.0, 1.0], 11), (5, [1.0, 0.0, 0.0], 12), (4, [1.0, 0.1, 0.0], 12)]
    table = frame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, node int")
    assert sorted(map(tuple, near_duplicate_vectors(table).collect()), key=str) == brute_force(rows)


def test_large_buckets_are_compared_in_parts(frame):
    rows = near_copies(np.random.default_rng(6), 600, 5, 16, 0.08)
    table = frame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, near_duplicate_vectors(table, block=40).collect()), key=str) == brute_force(rows)


def test_no_rows(frame):
    assert near_duplicate_vectors(frame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_chance_to_meet():
    rng = np.random.default_rng(7)
    ends = rng.normal(scale=0.4, size=200000) + (start := rng.random(200000) * 2.5)
    assert same_step(0.4) == pytest.approx(((ends >= 0) & (ends < 2.5) & (start >= 0)).mean(), abs=0.005)
    sizes = [plan_tables(n, 0.93) for n in (0, 10 ** 4, 10 ** 6, 10 ** 8)]
    assert sizes == sorted(sizes) and sizes[0][0] == 1
