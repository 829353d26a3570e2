"""Stored poster caches, tied slates and full user coverage of the learned lists."""

from marquee.operators import slates as sl
from marquee.plans.neural import two_tower_candidates
from marquee.plans.prep import prepare
from marquee.sources.eventlog import write_once


def test_a_folder_is_written_once_and_never_replaced(spark, tmp_path):
    target = str(tmp_path / "batch=1")
    assert write_once(spark.range(3).write, target)
    assert not write_once(spark.range(5).write, target)
    spark.range(7).write.parquet(str(tmp_path / ".batch=2.stopped"))
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_equal_mmr_values_go_to_the_earlier_rank(spark):
    slate = spark.createDataFrame([(0, 0, 1, 1.0), (0, 1, 2, 0.4), (0, 2, 3, 0.1 + 0.2 + 0.1)],
                                  "user_idx int, item_idx int, rank int, score double")
    genres = spark.createDataFrame([(0, ["a"]), (1, ["b"]), (2, ["c"])], "item_idx int, genres array<string>")
    assert [r.item_idx for r in sl.mmr(slate, genres, k=3).orderBy("rank").collect()] == [0, 1, 2]


def test_every_train_user_gets_two_tower_candidates(spark, tiny_root):
    served = two_tower_candidates(spark, tiny_root, k=5).select("user_idx").distinct().count()
    assert served == prepare(spark, tiny_root).train.select("user_idx").distinct().count()
