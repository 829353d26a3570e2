"""Boosted trees: what they learn, weights of the bounded sample, odd rows, and a ranker stored and read back."""

import numpy as np
import pytest
from marquee.operators.metrics import roc_auc
from marquee.plans.hybrid import fit_preset
from marquee.plans.ranking import PRESETS, fit_ranker, load_ranker, positive_probability, save_ranker


def made_up(n: int, width: int, seed: int = 3):
    """Features, and labels that follow a curve and a product of them."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, width)).round(3)
    odds = 2 * np.sin(2 * x[:, 0]) + 2 * x[:, 1] * x[:, 2] - 2
    return x, (rng.random(n) < 1 / (1 + np.exp(-odds))).astype(int)


@pytest.mark.parametrize("preset", ["v4_val", "v2"])
def test_a_full_preset_learns_and_is_read_back_unchanged(spark, tmp_path, preset):
    names = PRESETS[preset]["features"]
    x, y = made_up(20000, len(names))
    rows = spark.createDataFrame([(i, int(label), *map(float, r)) for i, (label, r) in enumerate(zip(y, x))],
                                 "id long, label int, " + ", ".join(f"{n} double" for n in names)).repartition(4).cache()
    model = fit_preset(rows.where("id % 4 > 0"), preset)
    assert len(model.trees.leaf) == PRESETS[preset]["trees"]
    held_out = rows.where("id % 4 = 0")
    scored = positive_probability(model, held_out)
    assert roc_auc(scored, "ranker_score").first().auc > 0.85
    save_ranker(spark, model, {"auc": 0.5}, str(tmp_path / "ranker"))
    loaded, meta = load_ranker(spark, str(tmp_path / "ranker"))
    assert meta["features"] == names and meta["auc"] == 0.5
    assert sorted(positive_probability(loaded, held_out).collect()) == sorted(scored.collect())


def test_missing_values_single_labels_and_no_rows(spark):
    schema = "label int, a double"
    rows = spark.createDataFrame([(1, None), (1, float("nan")), (0, 3.0), (None, 3.0)] * 30, schema)
    model = fit_ranker(rows, ["a"], trees=30, min_leaf=1)
    by_value = {r.a: r.ranker_score for r in positive_probability(model, rows.na.fill(0.0)).collect()}
    assert by_value[0.0] > 0.8 and by_value[3.0] < 0.2
    for table in (rows.where("label = 1"), rows.where("false")):
        scores = [r.ranker_score for r in positive_probability(fit_ranker(table, ["a"], trees=3), rows).collect()]
        assert len(set(scores)) == 1 and 0 <= scores[0] <= 1
