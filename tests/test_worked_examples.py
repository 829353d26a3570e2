"""Small hand-built inputs with known answers, including odd rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from marquee.operators import metrics, slates as sl, splits
from marquee.operators.blend import priority_union, reciprocal_rank, weighted_normalized, weighted_raw
from marquee.operators.candidates import cooccurrence, neighbor_scores
from marquee.operators.vectors import inner_product_topk
from marquee.plans.prep import prepare_ratings
from marquee.plans.sequences import next_item_example_rows, pad_sequences, session_feature_rows


def ratings_df(spark, rows):
    return spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")


def test_positive_flag_and_confidence(spark):
    rows = [(1, 10 + n, r, n) for n, r in enumerate([2.0, 3.0, 3.5, 5.0])]
    got = prepare_ratings(ratings_df(spark, rows)).interactions.orderBy("movieId").collect()
    assert [r.is_positive for r in got] == [0, 0, 1, 1]
    assert [r.confidence for r in got] == [0.0, 0.5, 1.0, 2.5]


def test_rejects_and_dedupes(spark):
    # Made-up dirty rows: null, out of range, not a half star, a repeat and a re-rating.
    rows = [(1, 1, None, 5), (1, 2, 7.0, 5), (1, 3, 3.25, 5), (1, 4, 4.0, 5), (1, 4, 4.0, 5),
            (1, 5, 2.0, 1), (1, 5, 4.5, 9), (1, 6, 3.0, 9), (1, 6, 4.0, 9)]
    p = prepare_ratings(ratings_df(spark, rows))
    reasons = sorted(r.reason for r in p.rejected.collect())
    assert reasons == ["not_half_star", "null_rating", "out_of_range"]
    kept = {(r.movieId): r.rating for r in p.interactions.collect()}
    assert kept == {4: 4.0, 5: 4.5, 6: 4.0}


def test_leave_last_out_split(spark):
    rows = [(1, 7, 4.0, 10), (1, 9, 4.0, 20), (1, 3, 4.0, 20), (1, 5, 4.0, 5), (2, 1, 4.0, 1), (3, 1, 4.0, 1),
            (3, 2, 4.0, 2)]
    inter = prepare_ratings(ratings_df(spark, rows)).interactions
    split = {(r.userId, r.movieId): r.split for r in inter.collect()}
    assert split[(1, 5)] == "train" and split[(1, 7)] == "train"
    assert split[(1, 3)] == "val" and split[(1, 9)] == "test"
    assert split[(2, 1)] == "test"
    assert split[(3, 1)] == "val" and split[(3, 2)] == "test"


def test_next_item_examples_and_padding(spark):
    rows = [(1, m, 4.0, t) for t, m in enumerate([1, 2, 3, 4, 90, 91])] + [(2, 1, 4.0, 1)]
    p = prepare_ratings(ratings_df(spark, rows))
    ex = next_item_example_rows(p.train, max_len=2).collect()
    assert len(ex) == 1
    assert ex[0].seq == [1, 2] and ex[0].target == 3  # item indices of movies 2, 3 and 4
    padded = pad_sequences(next_item_example_rows(p.train, max_len=2), max_len=4).collect()[0]
    assert padded.padded == [0, 0, 1, 2] and padded.length == 2


def test_session_features(spark):
    seqs = spark.createDataFrame([(n, list(range(1, n + 1)), 0) for n in [4, 5, 8, 10, 15, 20]],
                                 "user_idx int, seq array<int>, target int")
    cat = spark.createDataFrame([(i, "T%d" % i) for i in range(1, 21)], "item_idx int, title string")
    got = {r.user_idx: r for r in session_feature_rows(seqs, cat).collect()}
    assert [got[n].short_term_boost for n in [4, 5, 8, 10, 15, 20]] == [0.0, 0.3, 0.3, 0.6, 0.6, 1.0]
    assert [got[n].session_recency_bucket for n in [4, 5, 8, 10, 15, 20]] == [
        "cold", "cold", "warm", "warm", "hot", "hot"]
    assert got[8].last_item_idx == 8 and got[8].last_title == "T8"


@pytest.mark.parametrize("chunk", [1, 2, 512])
def test_item_neighbors_and_knn(spark, chunk):
    hist = spark.createDataFrame(
        [(0, 0, 1.0, 0, 2), (0, 1, 2.0, 1, 2), (1, 0, 2.0, 0, 2), (1, 2, 1.0, 1, 2)],
        "user_idx int, item_idx int, c double, pos int, n int")
    sims = {(r.item_idx, r.neighbor_idx): r.sim for r in cooccurrence(hist, chunk_rows=chunk).collect()}
    assert sims[(0, 0)] == 5.0 and sims[(0, 1)] == 2.0 and sims[(0, 2)] == 2.0
    neighbors = cooccurrence(hist, chunk_rows=chunk)
    seen = hist.select("user_idx", "item_idx")
    scores = {(r.user_idx, r.item_idx): r.score
              for r in neighbor_scores(hist.select("user_idx", "item_idx", "c"), neighbors, seen).collect()}
    assert scores == {(0, 2): 2.0, (1, 1): 4.0}


def test_chunked_cooccurrence_matches_plain_sum(spark):
    rows = [(u, i, float((u * 7 + i) % 4) + 0.5) for u in range(6) for i in range(u * 3 % 11 + 3)]
    df = spark.createDataFrame(rows, "user_idx int, item_idx int, c double")
    w = Window.partitionBy("user_idx").orderBy("item_idx")
    numbered = df.withColumn("pos", F.row_number().over(w) - 1).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("user_idx")))
    got = {(r.item_idx, r.neighbor_idx): r.sim for r in cooccurrence(numbered, chunk_rows=2).collect()}
    want = {}
    for u in range(6):
        items = [(i, c) for uu, i, c in rows if uu == u]
        for i, ci in items:
            for j, cj in items:
                want[(i, j)] = want.get((i, j), 0.0) + ci * cj
    assert got == want


def test_inner_product_not_cosine(spark):
    users = spark.createDataFrame([(0, [1.0, 0.0])], "user_idx int, vec array<double>")
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 2.0])], "item_idx int, vec array<double>")
    got = [(r.item_idx, r.score) for r in inner_product_topk(users, items, k=5).orderBy("rank").collect()]
    assert got == [(2, 2.0), (1, 1.0)]


def test_inner_product_mask_keeps_k(spark):
    users = spark.createDataFrame([(0, [1.0, 0.0])], "user_idx int, vec array<double>")
    items = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(1, 6)], "item_idx int, vec array<double>")
    seen = spark.createDataFrame([(0, 5), (0, 4)], "user_idx int, item_idx int")
    got = [r.item_idx for r in inner_product_topk(users, items, k=2, exclude=seen, block_rows=2).orderBy("rank").collect()]
    assert got == [3, 2]


def cands(spark, rows):
    return spark.createDataFrame(rows, "user_idx int, item_idx int, rank int, score double")


def test_reciprocal_rank_blend(spark):
    pop = cands(spark, [(0, 1, 1, 9.0), (0, 2, 2, 8.0)])
    als = cands(spark, [(0, 2, 1, 9.0), (0, 3, 2, 8.0)])
    got = [(r.item_idx, round(r.score, 9), r.sources)
           for r in reciprocal_rank([("pop", 0.4, pop), ("als", 1.0, als)]).orderBy("rank").collect()]
    assert got == [(2, 1.2, "pop,als"), (3, 0.5, "als"), (1, 0.4, "pop")]


def test_priority_union_first_occurrence(spark):
    a = cands(spark, [(0, 1, 1, 1.0), (0, 2, 2, 1.0)])
    b = cands(spark, [(0, 2, 1, 1.0), (0, 3, 2, 1.0)])
    got = [(r.item_idx, r.source) for r in priority_union([("a", a), ("b", b)]).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "a"), (3, "b")]


def test_normalized_and_raw_blends(spark):
    tt = cands(spark, [(0, 1, 1, 4.0), (0, 2, 2, 2.0)])
    seq = cands(spark, [(0, 2, 1, 9.0)])
    prior = spark.createDataFrame([(0, 3, 1)], "user_idx int, item_idx int, rank int")
    norm = weighted_normalized([("two_tower_ann", 0.65, tt), ("sequence_gru", 0.25, seq), ("v2_prior", 0.10, prior)])
    assert [(r.item_idx, round(r.score, 9)) for r in norm.orderBy("rank").collect()] == [(1, 0.65), (3, 0.1), (2, 0.0)]
    raw = weighted_raw([("two_tower_ann", 0.65, tt), ("sequence_gru", 0.25, seq), ("v2_prior", 0.10, prior)])
    got = [(r.item_idx, round(r.score, 9), r.sources) for r in raw.orderBy("rank").collect()]
    assert got == [(2, 3.55, "sequence_gru,two_tower_ann"), (1, 2.6, "two_tower_ann"), (3, 0.1, "v2_prior")]


def test_user_hash_split(spark):
    df = spark.createDataFrame([(u,) for u in range(10)], "user_idx int")
    assert sorted(r.user_idx for r in splits.user_hash_split(df).where("part = 'valid'").collect()) == [0, 5]


def test_recall_and_ndcg(spark):
    recs = spark.createDataFrame([(0, 5, 1), (0, 1, 2), (0, 7, 3)], "user_idx int, item_idx int, rank int")
    truth = spark.createDataFrame([(0, 1), (0, 2)], "user_idx int, item_idx int")
    r = metrics.user_metrics(recs, truth, ks=[3]).collect()[0]
    assert r.recall == 0.5
    assert round(r.ndcg, 6) == 0.386853 and round(r.ndcg_found, 6) == 0.630930


def test_auc_with_ties(spark):
    rows = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "score double, label int")
    r = metrics.roc_auc(rows).collect()[0]
    assert r.auc == 0.875 and r.positives == 2 and r.negatives == 2
    one_class = spark.createDataFrame([(0.9, 1)], "score double, label int")
    assert metrics.roc_auc(one_class).collect()[0].auc == 0.0


def events(spark, names, ts=None):
    rows = [(n, (ts[n] if ts else n), 1, 7, e) for n, e in enumerate(names)]
    return spark.createDataFrame(rows, "event_seq long, ts long, userId long, movieId long, event string")


def test_positional_rerank(spark):
    c = spark.createDataFrame([(0, i, i) for i in range(1, 7)], "user_idx int, item_idx int, rank int")
    state = spark.createDataFrame([(0, 1, False, True), (0, 6, True, False)],
                                  "user_idx int, item_idx int, liked boolean, watched boolean")
    got = [r.item_idx for r in sl.positional_rerank(c, state).orderBy("rank").collect()]
    assert got == [2, 3, 4, 6, 5]


def test_genre_cap(spark):
    slate = spark.createDataFrame([(0, i, i) for i in range(1, 5)], "user_idx int, item_idx int, rank int")
    firsts = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "B")], "item_idx int, first_genre string")
    got = {r.item_idx: r.rank for r in sl.genre_cap(slate, firsts, 2).collect()}
    assert [got[i] for i in [1, 2, 3, 4]] == [1, 2, 4, 3]
    same = {r.item_idx: r.rank for r in sl.genre_cap(slate, firsts, 0).collect()}
    assert same == {1: 1, 2: 2, 3: 3, 4: 4}


def test_mmr_example(spark):
    slate = spark.createDataFrame([(0, 1, 1, 0.9), (0, 2, 2, 0.8), (0, 3, 3, 0.6)],
                                  "user_idx int, item_idx int, rank int, score double")
    genres = spark.createDataFrame([(1, ["A"]), (2, ["A"]), (3, ["B"])], "item_idx int, genres array<string>")
    got = [r.item_idx for r in sl.mmr(slate, genres, k=3).orderBy("rank").collect()]
    assert got == [1, 3, 2]


def test_round_robin(spark):
    slate = spark.createDataFrame(
        [(0, 1, 1, 0.2, sl.BUCKET_SEQ), (0, 2, 2, 0.9, sl.BUCKET_TT), (0, 3, 3, 0.8, sl.BUCKET_TT),
         (0, 4, 4, 0.5, sl.BUCKET_V2)], "user_idx int, item_idx int, rank int, score double, bucket string")
    got = [r.item_idx for r in sl.round_robin(slate).orderBy("rank").collect()]
    assert got == [1, 2, 4, 3]
