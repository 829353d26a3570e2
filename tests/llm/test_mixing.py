import os

import numpy as np
import pytest

from marquee.llm.mixing import LANGUAGE_TARGETS, document_mixing_rates, draw_mix, fit_steps, labelled_languages, mixing_rates


def test_rates_meet_the_targets(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = document_mixing_rates(spark, root).toPandas()
    assert len(got) == spark.read.parquet(f"{root}/documents.parquet").count()
    shares, expected = np.stack(got.shares), np.array(list(LANGUAGE_TARGETS.values()))
    assert (got.rate >= 0).all() and np.allclose(shares.sum(axis=1), 1)
    assert np.allclose((got.rate * got.tokens).to_numpy() @ shares / got.tokens.sum(), expected, atol=1e-3)
    known = got.merge(labelled_languages(spark, root).select("doc_id", "domain").toPandas(), on="doc_id")
    guess = np.array(list(LANGUAGE_TARGETS))[np.stack(known.shares).argmax(axis=1)]
    assert (guess == known.domain)[known.tokens > 20].mean() > 0.95


def test_steps_reach_the_least_squares_optimum(frame):
    rng = np.random.default_rng(4)
    shares, tokens = rng.dirichlet([0.4] * 3, 40), rng.integers(0, 200, 40)
    members = frame([(int(t), s.tolist()) for t, s in zip(tokens, shares)], "tokens long, shares array<double>")
    targets = np.array([0.65, 0.2, 0.15])
    rates = np.ones(40)
    for step in fit_steps(members, targets, passes=60, tolerance=1e-6):
        rates = np.maximum(0, rates - shares @ step)
    reached = (rates * tokens) @ shares / tokens.sum()
    # Some rates end at zero, so that the descent really was projected.
    assert (rates == 0).any() and np.allclose(reached, targets, atol=2e-3)


def test_mix_of_odd_rows(frame):
    english, german = "the cat and the dog of the house " * 20, "der hund und die katze ist nicht hier " * 20
    rows = [(i, english, "en") for i in range(30)] + [(i, german, "de") for i in range(30, 40)]
    rows += [(50, None, "en"), (51, "", "de"), (52, "x", None), (52, "x", None), (53, german * 200, "de")]
    docs = frame(rows, "doc_id long, text string, rate string")
    labelled = docs.withColumnRenamed("rate", "domain")
    targets = {"en": 0.5, "de": 0.5}
    rates = mixing_rates(docs, labelled, targets).collect()
    assert len(rates) == len(rows)
    mixed = draw_mix(docs, labelled, targets)
    assert mixed.columns == docs.columns
    drawn = sorted(r.doc_id for r in mixed.collect())
    assert drawn == sorted(r.doc_id for r in mixed.collect())
    for r in rates:
        assert drawn.count(r.doc_id) == pytest.approx(r.rate * sum(r.doc_id == d for d, *_ in rows), abs=2)


def test_empty_tables(frame):
    none = frame([], "doc_id long, text string, domain string")
    assert mixing_rates(none, none, {"en": 1.0}).collect() == [] and draw_mix(none, none, {"en": 1.0}).collect() == []
    some = frame([(1, "a b", None)], "doc_id long, text string, domain string")
    assert [r.shares for r in mixing_rates(some, none, {"en": 1.0, "de": 1.0}).collect()] == [[0.5, 0.5]]
