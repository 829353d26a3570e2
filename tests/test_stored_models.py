"""Slates are served from stored lists and a stored ranker without fitting anything again."""

from marquee.plans import hybrid, neural
from marquee.plans.prep import prepare


def test_second_call_fits_nothing_and_serves_the_same(spark, tiny_root, tmp_path, monkeypatch):
    models = str(tmp_path / "models")
    meta = hybrid.train_pointwise_ranker(spark, tiny_root, trees=20, models=models).first()
    assert meta.path.startswith(models) and 0 <= meta.auc <= 1 and meta.rows > 0
    first = hybrid.rank_candidates(spark, tiny_root, models=models).collect()
    for module, name in ((neural, "fit_two_tower_model"), (neural, "fit_sequence"), (hybrid, "fit_ranker")):
        monkeypatch.setattr(module, name, None)
    assert sorted(hybrid.rank_candidates(spark, tiny_root, models=models).collect()) == sorted(first)
    assert hybrid.serve_session_slates(spark, tiny_root, models=models).count() > 0


def test_hybrid_slates_are_served_without_a_second_fit(spark, tiny_root, tmp_path, monkeypatch):
    models, root = str(tmp_path / "hybrid"), str(tmp_path / "tables")
    movies, ratings = (spark.read.parquet(f"{tiny_root}/{name}.parquet") for name in ("movies", "ratings"))
    movies.write.parquet(f"{root}/movies.parquet")
    # Two made-up users with too few ratings for the train split.
    few = spark.createDataFrame([(user, movie, 4.0, 1600000000 + movie) for user in (10 ** 6, 10 ** 6 + 1) for movie in (1, 2)], ratings.schema)
    ratings.union(few).write.parquet(f"{root}/ratings.parquet")
    first = hybrid.serve_stored_hybrid(spark, root, trees=20, models=models).collect()
    trace = hybrid.hybrid_debug_trace(spark, root, trees=20, models=models).where("rank <= 10").collect()
    for name in ("implicit_als", "fit_ranker"):
        monkeypatch.setattr(hybrid, name, None)
    assert sorted(hybrid.serve_stored_hybrid(spark, root, trees=20, models=models).collect()) == sorted(first)
    assert hybrid.serve_hybrid_slates(spark, root, trees=20, models=models).count() > 0

    p = prepare(spark, root)
    known = {r.user_idx for r in p.train.select("user_idx").distinct().collect()}
    slates = {}
    for r in first:
        slates.setdefault(r.user_idx, []).append((r["rank"], r.item_idx, r.score, r.reasons))
        assert 1 <= len(r.reasons) <= 3 and 0 <= r.score <= 1
    assert set(slates) == {r.user_idx for r in p.users.select("user_idx").collect()}
    assert sorted((r.user_idx, r["rank"], r.item_idx, r.score) for r in trace) == sorted(
        (u, rank, item, score) for u in known for rank, item, score, _ in slates[u])
    fresh = [sorted(slates[u]) for u in slates if u not in known]
    assert len(fresh) == 2 and all(slate == fresh[0] and slate[0][3] == ["Trending now"] for slate in fresh)
