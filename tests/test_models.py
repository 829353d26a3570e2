"""Learned retrievers: gradients, laws of their outputs, and fitting on made-up taste groups."""

import numpy as np
import pandas as pd
import pytest
from marquee.operators.embeddings import MissingVectorError, descend, export_vectors, fit_embeddings
from marquee.operators.vectors import inner_product_topk
from marquee.plans import neural
from marquee.plans.blending import retrievers
from marquee.plans.evaluation import compare_models, truth_rows


def test_two_tower_separates_made_up_taste_groups(spark):
    # Made-up data: users 0-19 like items 0-4, users 20-39 like items 5-9.
    pairs = [(u, i) for u in range(40) for i in (range(5) if u < 20 else range(5, 10))]
    df = spark.createDataFrame(pairs, "user_idx int, item_idx int")
    users, items, losses = fit_embeddings(df, dim=8, rounds=3, seed=1)
    assert losses[-1] < losses[0]
    u = {r.user_idx: np.array(r.vec) for r in users.collect()}
    it = {r.item_idx: np.array(r.vec) for r in items.collect()}
    own = np.mean([u[a] @ it[b] for a, b in pairs])
    other = np.mean([u[a] @ it[b] for a in range(40) for b in (range(5, 10) if a < 20 else range(5))])
    assert own > other


def test_export_fails_naming_ids_without_vectors(spark):
    vecs = spark.createDataFrame([(1, [0.1]), (2, [0.2])], "user_idx int, vec array<double>")
    ok = export_vectors(vecs, spark.createDataFrame([(1,), (2,), (2,)], "user_idx int"), "user_idx", "user")
    assert sorted(r.user_idx for r in ok.collect()) == [1, 2]
    with pytest.raises(MissingVectorError, match=r"\[7, 9\]"):
        export_vectors(vecs, spark.createDataFrame([(1,), (7,), (9,)], "user_idx int"), "user_idx", "user")


def test_block_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    start = rng.normal(size=(5, 3)), rng.normal(size=(1, 3))
    pairs = np.array([[0, 0], [1, 0], [1, 0], [4, 0]])

    def after(users, items, lr):
        moved = [users.copy(), items.copy(), np.zeros(5), np.zeros(1)]
        return descend(*moved, pairs, 1, 1, 10, lr, 0.0, np.random.default_rng(0)), moved

    # The only item is both the liked and the drawn one.
    for user in range(5):
        slope = np.zeros(3)
        for d in range(3):
            up, down = (start[0].copy() for _ in range(2))
            up[user, d] += 1e-6
            down[user, d] -= 1e-6
            slope[d] = (after(up, start[1], 0)[0] - after(down, start[1], 0)[0]) / 2e-6
        step = start[0][user] - after(*start, 1e-3)[1][0][user]
        # A first AdaGrad step has the gradient's direction and a length that doesn't depend on it.
        expected = 1e-3 * slope / np.sqrt((slope ** 2).mean() + 1e-8)
        np.testing.assert_allclose(step, expected, atol=1e-7)


def test_two_tower_beats_popularity_where_users_have_a_taste(spark, data_dir):
    r = retrievers(spark, f"{data_dir}/sf0.01", "taste_ratings")
    model = neural.fit_two_tower_model(r.prepared)
    assert model.losses == sorted(model.losses, reverse=True) and model.losses[-1] < 1.0
    lists = [("two_tower", neural.two_tower_topk(model, r.train.select("user_idx", "item_idx"), 10)), ("popular", r.popular(10))]
    recall = {x.model: x.recall for x in compare_models(lists, truth_rows(r.prepared.test), (10,)).collect()}
    assert recall["two_tower"] > 2 * recall["popular"]
