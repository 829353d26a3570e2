"""Comparison reports on small made-up slates, and laws of the full jobs."""

from marquee.plans import hybrid


def test_debug_trace_adds_up(spark, tiny_root):
    rows = hybrid.hybrid_debug_trace(spark, tiny_root, trees=3).toPandas()
    weights = {"pop_rank": 0.4, "item_item_rank": 1.0, "als_rank": 1.0, "genre_nb_rank": 0.8}
    total = sum((w / rows[c]).fillna(0) for c, w in weights.items())
    assert (total - rows["blend_score"]).abs().max() < 1e-9 and (total > 0).all()
    for rank in ("rank", "blend_rank"):
        ordered = rows.sort_values(["user_idx", rank])
        assert (ordered[rank] == ordered.groupby("user_idx").cumcount() + 1).all()
    assert rows["features"].map(lambda f: len(f) == 11 and None not in f.values()).all()
