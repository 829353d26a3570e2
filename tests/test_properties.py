"""Properties: ordinals equal a brute-force sort; MMR equals a plain greedy fold."""

import random

from hypothesis import given, settings, strategies as st

from marquee.operators.ordinal import dense_index, with_ordinal, with_running_sum
from marquee.operators.slates import mmr_order


def test_ordinal_matches_sort_for_any_partition_count(spark):
    rng = random.Random(7)
    # One hot key holds a third of the rows.
    rows = [(1 if n % 3 == 0 else rng.randrange(50), n) for n in range(600)]
    df = spark.createDataFrame(rows, "k int, id int")
    want = sorted(rows)
    for parts in (1, 3, 8):
        got = with_ordinal(df, ["k", "id"], "pos", num_partitions=parts).orderBy("pos").collect()
        assert [(r.k, r.id) for r in got] == want
        assert [r.pos for r in got] == list(range(len(rows)))


def test_dense_index_and_running_sum(spark):
    df = spark.createDataFrame([(v,) for v in [30, 10, 10, None, 20]], "v long")
    assert {r.v: r.idx for r in dense_index(df, "v").collect()} == {10: 0, 20: 1, 30: 2}
    sums = spark.createDataFrame([(i, i * 2) for i in range(20)], "s int, w long")
    got = {r.s: r.before for r in with_running_sum(sums, ["s"], "w", "before", num_partitions=3).collect()}
    assert all(got[i] == sum(2 * j for j in range(i)) for i in range(20))


def brute_mmr(scores, sets, k, lam):
    n = len(scores)
    picked = []
    for step in range(min(max(k, 1), n)):
        best, best_v = None, None
        for j in range(n):
            if j in picked:
                continue
            if step == 0:
                v = scores[j]
            else:
                sims = []
                for p in picked:
                    u = sets[j] | sets[p]
                    sims.append(len(sets[j] & sets[p]) / len(u) if u else 0.0)
                v = lam * scores[j] - (1 - lam) * max(sims)
            if best_v is None or v > best_v:
                best, best_v = j, v
        picked.append(best)
    return picked


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.sets(st.sampled_from("ABCD"), max_size=3)), min_size=1, max_size=12),
       st.integers(1, 12))
def test_mmr_order_matches_brute_force(items, k):
    scores = [s / 20 for s, _ in items]
    sets = [set(g) for _, g in items]
    import numpy as np
    assert mmr_order(np.array(scores), sets, k, 0.75) == brute_mmr(scores, sets, k, 0.75)


def test_interaction_aliases_and_defaults(spark):
    import pytest

    from marquee.sources.tables import (
        CANDIDATE_LIST_ALIASES, MissingColumnError, conform_interactions, resolve_aliases,
    )

    df = spark.createDataFrame([(1, 2, 0.5, 9)], "user long, item_id long, conf double, ts long")
    assert conform_interactions(df).first().asDict() == {"user_idx": 1, "item_idx": 2, "confidence": 0.5,
                                                         "timestamp": 9}
    bare = spark.createDataFrame([(1, 2)], "user_idx int, item_idx int")
    assert conform_interactions(bare).first().asDict() == {"user_idx": 1, "item_idx": 2, "confidence": 1.0,
                                                           "timestamp": 0}
    with pytest.raises(MissingColumnError, match="item_idx"):
        conform_interactions(spark.createDataFrame([(1,)], "user_idx int"))
    lists = spark.createDataFrame([([1], [0.5], ["pop"])], "candidates array<int>, v2_scores array<double>, "
                                  "v2_sources array<string>")
    assert resolve_aliases(lists, CANDIDATE_LIST_ALIASES).columns == ["items", "scores", "sources"]


def test_session_flags_are_zero_without_a_session(spark):
    from marquee.plans.hybrid import with_session

    class Sessions:
        def session(self):
            return spark.createDataFrame([(1, 0.6, "warm")],
                                         "user_idx int, short_term_boost double, session_recency_bucket string")

    rows = spark.createDataFrame([(1, 10), (2, 10)], "user_idx int, item_idx int")
    got = {r.user_idx: r for r in with_session(Sessions(), rows).collect()}
    assert (got[1].sess_hot, got[1].sess_warm, got[1].sess_cold, got[1].short_term_boost) == (0.0, 1.0, 0.0, 0.6)
    assert (got[2].sess_hot, got[2].sess_warm, got[2].sess_cold, got[2].short_term_boost) == (0.0, 0.0, 0.0, 0.0)


def test_v3_reasons_need_a_title_and_have_no_fallback(spark):
    from marquee.operators.slates import explain

    rows = spark.createDataFrame([(1, 1, 0, 0, "Heat"), (2, 1, 1, 0, None), (3, 0, 0, 0, None)],
                                 "user_idx int, has_seq int, has_tt int, has_v2 int, t string")
    v4 = {r.user_idx: r.reason for r in explain(rows, rows["t"]).collect()}
    v3 = {r.user_idx: r.reason for r in explain(rows, rows["t"], fallback=False, untitled_sequence=False).collect()}
    assert v4 == {1: "Because you watched Heat recently", 2: "Because you watched something similar recently",
                  3: "Recommended for you"}
    assert v3 == {1: "Because you watched Heat recently", 2: "Similar to your taste", 3: None}
