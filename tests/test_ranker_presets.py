"""Rankers are fitted with the number of trees that their preset states."""

import inspect

import pytest

from marquee.plans import hybrid
from marquee.plans.ranking import PRESETS


@pytest.mark.parametrize("preset", PRESETS)
def test_presets_state_the_number_of_trees(monkeypatch, preset):
    monkeypatch.setattr(hybrid, "fit_ranker", lambda table, features, step, trees, min_leaf: trees)
    assert hybrid.fit_preset(None, preset) == PRESETS[preset]["trees"] >= 200
