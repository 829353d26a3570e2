"""Exact search skips blocks of short vectors; the approximate index keeps its recall without clusters, and is built once."""

import numpy as np
import pandas as pd

from marquee.operators import vectors as search
from marquee.operators.vectors import blocks_by_length, blocks_in_reach, inner_product_topk
from marquee.plans import retrieval


def test_index_finds_nearly_all_of_the_exact_lists(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(5)

    def vectors(name, rows):
        frame = pd.DataFrame({name: np.arange(rows), "vec": list(rng.normal(size=(rows, 16)))})
        return spark.createDataFrame(frame, f"{name} int, vec array<double>")

    users, items, path = vectors("user_idx", 400), vectors("item_idx", 10_000), str(tmp_path / "index")
    exact = {(r.user_idx, r.item_idx): r.score for r in inner_product_topk(users, items, 50).collect()}
    found = retrieval.indexed_topk(users, items, 50, path).collect()
    hits = [r for r in found if (r.user_idx, r.item_idx) in exact]
    assert len(hits) >= 0.9 * len(exact)
    assert all(abs(r.score - exact[r.user_idx, r.item_idx]) < 1e-9 for r in hits)

    monkeypatch.setattr(retrieval, "build_ivf_index", None)
    assert sorted(retrieval.indexed_topk(users, items, 50, path).collect()) == sorted(found)


def test_exact_lists_meet_only_blocks_in_reach(spark):
    rng = np.random.default_rng(3)
    users, vectors = rng.normal(size=(50, 8)), rng.normal(size=(1000, 8))
    vectors[rng.permutation(1000)[:900]] *= 0.05
    vectors[::10] = vectors[0]                          # ties
    users[7] = 0                                        # scores 0 everywhere, so no block is out of reach
    seen = [(n, int(i)) for n in range(50) for i in np.argsort(-vectors @ users[n], kind="stable")[:n]]

    def frame(name, rows):
        return spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(rows)], f"{name} int, vec array<double>")

    asked, items = frame("user_idx", users), frame("item_idx", vectors)
    hidden = spark.createDataFrame(seen, "user_idx int, item_idx int")
    got = inner_product_topk(asked, items, 5, exclude=hidden, block_rows=20).orderBy("user_idx", "rank").collect()
    scores = users @ vectors.T
    for user, item in seen:
        scores[user, item] = -np.inf
    want = np.sort(scores, axis=1)[:, ::-1][:, :5]
    assert np.allclose(np.array([r.score for r in got]).reshape(50, 5), want)
    assert all(np.isclose(scores[r.user_idx, r.item_idx], r.score) for r in got)
    assert len({(r.user_idx, r.item_idx) for r in got}) == 250

    blocks = blocks_by_length(items, 20)
    first = frame("user_idx", users).join(blocks.where("ib = 0").drop("vec", "norm"))
    best = spark.createDataFrame([(r.user_idx, r.item_idx, float(users[r.user_idx] @ vectors[r.item_idx])) for r in first.collect()],
                                 "user_idx int, item_idx int, score double")
    top = best.toPandas().sort_values("score", ascending=False).groupby("user_idx").head(5)
    reach = blocks_in_reach(asked, blocks, spark.createDataFrame(top), 5).groupBy("user_idx").count().toPandas()
    reach = dict(zip(reach["user_idx"], reach["count"]))
    assert reach[7] == 49 and np.median([reach.get(n, 0) for n in range(50)]) < 15


def test_index_makes_few_rows_per_user(spark, monkeypatch):
    """Users who probe many cells get their best items per block, not all items of each cell; the lists are those of the probed cells."""
    rng = np.random.default_rng(4)
    users, vectors, cell = rng.normal(size=(30, 8)), rng.normal(size=(600, 8)), rng.integers(0, 20, 600)
    cell[:200] = 7                                      # a crowded cell, larger than a block
    centroids = np.array([vectors[cell == c].mean(axis=0) for c in range(20)])

    def frame(rows, schema):
        return spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(rows)], schema)

    made = []
    monkeypatch.setattr(search, "topk", lambda rows, *_: made.append(rows) or rows)
    search.approx_inner_product_topk(
        frame(users, "user_idx int, vec array<double>"), frame(vectors, "item_idx int, vec array<double>"),
        frame(centroids, "cell int, centroid array<double>"), frame(cell[:, None], "item_idx int, cell array<int>").selectExpr("item_idx", "cell[0] cell"),
        15, 5, block_rows=150)
    rows = made[0].toPandas()
    assert len(rows) <= 30 * 5 * 6
    scores = users @ vectors.T
    for n, user in enumerate(users):
        probed = np.argsort(-(centroids @ user))[:15]
        want = np.sort(scores[n][np.isin(cell, probed)])[::-1][:5]
        assert np.allclose(np.sort(rows[rows["user_idx"] == n]["score"])[::-1][:5], want)


def test_users_and_items_of_one_table(spark, tmp_path):
    """More items than one block of the exact search holds, from the table that the users come from."""
    table = spark.range(3000).selectExpr("cast(id as int) n", "array(sin(id), cos(id * 3), sin(id * 7)) vec")
    users, items = table.where("n % 5 = 0").selectExpr("n user_idx", "vec"), table.where("n % 5 > 0").selectExpr("n item_idx", "vec")
    found = retrieval.indexed_topk(users, items, 5, str(tmp_path / "index")).groupBy("user_idx").count().collect()
    assert len(found) == 600 and {r["count"] for r in found} == {5}
