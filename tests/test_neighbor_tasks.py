"""Item kNN deals users to as many tasks as the scored pairs need."""

from marquee.operators import candidates


def test_tasks_follow_the_scored_pairs(spark, monkeypatch):
    monkeypatch.setattr(candidates, "PAIRS_PER_TASK", 2)
    history = spark.range(50).selectExpr("cast(id % 10 as int) user_idx", "cast(id div 10 as int) item_idx", "1.0D c")
    near = spark.range(10).selectExpr("cast(id % 5 as int) item_idx", "cast(id div 5 + 7 as int) neighbor_idx", "2.0D sim")
    scores = candidates.neighbor_scores(history, near)
    assert "hashpartitioning(user_idx" in (plan := scores._jdf.queryExecution().executedPlan().toString()) and ", 50), REPARTITION_BY_NUM" in plan
    assert {(r.item_idx, r.score) for r in scores.collect()} == {(7, 10.0), (8, 10.0)}
