"""Lists that grow with users times items are neither shuffled nor sorted once they are rows."""

import pytest

from marquee.operators import metrics, slates as operators, splits
from marquee.plans import blending, evaluation, features, ranking, retrieval, slates


@pytest.fixture(scope="module")
def many_items(spark, tmp_path_factory):
    """Ratings of 260 movies by 40 users, made up for the test, so that the popular list is full."""
    root = str(tmp_path_factory.mktemp("many-items"))
    ratings = spark.range(40 * 40).selectExpr(
        "id % 40 + 1 userId", "(id % 40 * 7 + id div 40 * 13) % 260 + 1 movieId", "3.5 + id % 4 * 0.5 rating", "1000000 + id * 60 timestamp")
    ratings.write.parquet(f"{root}/ratings.parquet")
    spark.range(1, 261).selectExpr("id movieId", "concat('Film ', id) title", "if(id % 2 = 0, 'Drama|War', 'Comedy') genres").write.parquet(
        f"{root}/movies.parquet")
    return root


@pytest.mark.parametrize("job", [
    slates.slate_diff,
    retrieval.exclude_seen_items,
    retrieval.top_unseen_titles,
    retrieval.seen_filter_with_fallback,
    evaluation.label_candidates,
    evaluation.user_hash_split,
    ranking.pair_features_v2,
    ranking.pair_features_v1,
    ranking.pair_genre_affinity,
])
def test_lists_stay_where_they_arise(spark, many_items, job):
    plan = job(spark, many_items)._jdf.queryExecution().executedPlan().toString().splitlines()
    above = plan[:next(n for n, line in enumerate(plan) if "Generate " in line)]
    assert not [line for line in above if "Exchange" in line or "Sort" in line]


def test_only_the_edge_of_a_split_is_sorted(spark):
    """Rows that come twice count twice."""
    rows = spark.range(1000).selectExpr("cast(id div 20 as int) user_idx", "cast(id % 10 as int) item_idx", "id rank", "cast(id % 4 = 0 as int) label")
    for split, shares in ((splits.prefix_split(rows, ["user_idx", "rank"], 0.805), {("valid", 0): 147, ("valid", 1): 48}),
                          (splits.stratified_split(rows, 0.2), {("valid", 0): 150, ("valid", 1): 50})):
        parts = {(r.part, r.label): r["count"] for r in split.groupBy("part", "label").count().collect()}
        assert sum(parts.values()) == 1000 and {k: parts[k] for k in shares} == shares
    numbered = splits.prefix_split(rows, ["user_idx", "rank"], 0.805).groupBy("part").agg({"rank": "max"}).collect()
    assert {r.part: r["max(rank)"] for r in numbered} == {"train": 804, "valid": 999}


def test_rerank_reaches_past_watched_items(spark):
    """Watched items make room for as many later ones, and a liked one may come from the end."""
    cands = spark.range(1, 31).selectExpr("0 user_idx", "cast(id as int) item_idx", "cast(id as int) rank")
    state = spark.createDataFrame([(0, i, i == 30, i < 6) for i in (1, 2, 3, 4, 5, 30)], "user_idx int, item_idx int, liked boolean, watched boolean")
    best = operators.positional_rerank(cands, state, boost=9.0, k=4).orderBy("rank").collect()
    assert [r.item_idx for r in best] == [30, 6, 7, 8]


@pytest.mark.parametrize("job", [
    blending.minmax_normalize_scores,
    blending.reciprocal_rank_blend,
    slates.boost_liked_genres,
    slates.because_you_watched_row,
])
def test_blends_leave_lists_where_they_arise(spark, tiny_root, job):
    plan = job(spark, tiny_root)._jdf.queryExecution().executedPlan().toString().splitlines()
    union = next(n for n, line in enumerate(plan) if "Union" in line)
    # What stands above the union, without the sides that are joined to it.
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    path = [line for n, line in enumerate(plan[:union]) if all(depth[m] > depth[n] for m in range(n + 1, union + 1))]
    assert path and not [line for line in path if "Exchange" in line]


def test_hits_are_found_where_recommendations_arise(spark):
    recs = spark.range(100).selectExpr("cast(id % 10 as int) user_idx", "cast(id div 10 as int) item_idx", "cast(id div 10 + 1 as int) rank").repartition(3, "user_idx")
    truth = spark.createDataFrame([(1, 0), (1, 77), (2, 9)], "user_idx int, item_idx int")
    found = metrics.user_metrics(recs, truth, ks=[3])
    assert {(r.user_idx, r.hits, r.recall) for r in found.collect()} == {(1, 1, 0.5), (2, 0, 0.0)}
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    dealt = next(n for n, line in enumerate(plan) if "REPARTITION_BY_NUM" in line)
    above = next(n for n in range(dealt - 1, 0, -1) if "Join" in plan[n])
    assert not [line for line in plan[above:dealt] if "Exchange" in line]


def test_flagged_items_are_dropped_where_slates_arise(spark):
    slate = spark.range(40).selectExpr("cast(id % 10 as int) user_idx", "cast(id div 10 as int) item_idx", "cast(id div 10 + 1 as int) rank").repartition(3, "user_idx")
    state = spark.createDataFrame([(1, 0, True), (1, 2, False), (2, None, True)], "user_idx int, item_idx int, liked boolean")
    kept = operators.drop_flagged(slate, state, ["liked"])
    assert {u: [(r.item_idx, r["rank"]) for r in kept.where(f"user_idx = {u}").orderBy("rank").collect()] for u in (1, 2)} == {
        1: [(1, 1), (2, 2), (3, 3)], 2: [(0, 1), (1, 2), (2, 3), (3, 4)]}
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("REPARTITION_BY_NUM")].rpartition("\n")[0]


@pytest.mark.parametrize("job", [retrieval.genre_candidates, features.genre_affinity_v1, lambda spark, root: features.feature_store(spark, root).genre_affinity])
def test_ratings_meet_genres_without_a_shuffle(spark, tiny_root, job):
    """Only a user's sums per genre are shuffled, neither ratings by item nor candidates by genre."""
    plan = job(spark, tiny_root)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not [line for line in dealt if "(item_idx" in line or "(genre" in line or "item_idx#" in line.partition("), ")[0]]


def test_genre_sums_are_not_shuffled(spark, tiny_root):
    """Ratings are dealt by user once; their sums per genre and the user's shares arise there."""
    plan = features.feature_store(spark, tiny_root).genre_affinity._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan.partition("hashpartitioning")[0] and plan.count("Exchange hashpartitioning") == 1
