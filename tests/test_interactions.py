"""The prepared interactions are stored by column, and in one pass by user."""

from marquee.plans import prep
from marquee.plans.prep import dealt_by_user, dedupe_ratings, prepare_ratings

RATINGS = "userId long, movieId long, rating double, timestamp long"


def test_jobs_read_only_the_columns_they_use(spark):
    ratings = spark.createDataFrame([(1, 10, 4.0, 5), (1, 11, 3.0, 5), (1, 10, 5.0, 4), (2, None, 4.0, 1)],
                                    "userId long, movieId long, rating double, timestamp long")
    confidence = prepare_ratings(ratings).interactions.select("confidence")
    assert "ReadSchema: struct<confidence:double>" in confidence._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.confidence for r in confidence.collect()) == [0.5, 1.5]


def test_latest_rating_is_kept_in_one_pass(spark):
    """The newest version of a rating counts, at equal times the higher one."""
    rows = [(1, 7, 2.0, 10), (1, 7, 4.0, 30), (1, 7, 3.0, 30), (1, 7, 5.0, None), (1, 8, 1.0, 5), (2, 7, 3.5, 9), (2, 7, 3.5, 9)]
    best = dedupe_ratings(spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long"))
    assert sorted(map(tuple, best.collect())) == [(1, 7, 4.0, 30), (1, 8, 1.0, 5), (2, 7, 3.5, 9)]
    assert "Aggregate" not in best._jdf.queryExecution().executedPlan().toString()


def test_id_maps_are_stored_by_column(spark):
    """Ids are numbered in order from 0, once for all jobs that read them."""
    prepared = prepare_ratings(spark.createDataFrame([(9, 10, 4.0, 5), (3, 11, 3.0, 5), (9, 11, 5.0, 4), (4, 12, 0.1, 1)], RATINGS))
    assert sorted(map(tuple, prepared.id_maps.collect())) == [("item", 10, 0), ("item", 11, 1), ("user", 3, 0), ("user", 9, 1)]
    assert "ReadSchema: struct<userId:bigint" in prepared.users._jdf.queryExecution().executedPlan().toString()


def test_jobs_on_items_do_not_number_users(spark, monkeypatch):
    numbered, index = [], prep.dense_index
    monkeypatch.setattr(prep, "dense_index", lambda df, key, name: numbered.append(key) or index(df, key, name))
    prepared = prepare_ratings(spark.createDataFrame([(1, 10, 4.0, 5), (2, 7, 3.0, 5)], RATINGS))
    assert sorted(map(tuple, prepared.items.collect())) == [(7, 0), (10, 1)]
    assert numbered == ["movieId"]


def test_tasks_follow_the_ratings(spark, monkeypatch):
    """However many ratings there are, a task sorts a bounded number of them."""
    monkeypatch.setattr(prep, "RATINGS_PER_TASK", 2)
    ratings = spark.range(100).selectExpr("id % 50 userId", "id movieId", "4.0D rating", "id timestamp")
    assert "hashpartitioning(userId" in (plan := dealt_by_user(ratings)._jdf.queryExecution().executedPlan().toString())
    assert ", 50), REPARTITION_BY_NUM" in plan
    assert {(r.split, r["count"]) for r in prepare_ratings(ratings).interactions.groupBy("split").count().collect()} == {("test", 50), ("val", 50)}
