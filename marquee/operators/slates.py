"""Slate shaping: filters, re-rankers, diversity and explanations.

A slate is a long table ``(user_idx, item_idx, rank, ...)``.  Every operator
keeps slates bounded per user (they are cut before reaching here), so the
per-user windows and the grouped MMR below work on at most a slate's worth of
rows per user.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.blend import quantised
from marquee.operators.joins import item_side, user_side
from marquee.operators.topk import renumber, topk

# Reason labels per retrieval source, in source order.
SOURCE_REASONS = [
    ("pop", "Trending now"),
    ("item_item", "Similar to your taste"),
    ("als", "People like you watched this"),
    ("genre_nb", "Matches your genres"),
]
GENRE_REASON_MIN_AFFINITY = 0.10

# Session explanations: reason texts and buckets, in precedence order.
REASON_SEQ = "Because you watched something similar recently"
REASON_TT = "Similar to your taste"
REASON_V2 = "Popular among similar users"
REASON_FALLBACK = "Recommended for you"
BUCKET_SEQ = "Because you watched"
BUCKET_TT = "Similar to your taste"
BUCKET_V2 = "Popular among similar users"
BUCKET_FALLBACK = "More picks"
BUCKET_ORDER = [BUCKET_SEQ, BUCKET_TT, BUCKET_V2, BUCKET_FALLBACK]
SECTION_OTHER = "Other recommendations"


def drop_flagged(slate: DataFrame, state: DataFrame, flags: list[str]) -> DataFrame:
    """Drop slate rows whose (user, item) state has any of ``flags``; renumber ranks."""
    cond = F.lit(False)
    for f in flags:
        cond = cond | F.coalesce(F.col(f), F.lit(False))
    blocked = state.where(cond).groupBy("user_idx").agg(F.collect_set("item_idx").alias("_blocked"))
    kept = slate.join(user_side(blocked), "user_idx", "left").where(
        ~F.coalesce(F.array_contains("_blocked", F.col("item_idx")), F.lit(False))).withColumnRenamed("rank", "_old")
    return renumber(kept, ["user_idx"], [F.col("_old").asc()]).drop("_old", "_blocked")


def positional_rerank(cands: DataFrame, state: DataFrame, boost: float = 0.25, k: int = 20) -> DataFrame:
    """Score ``1 / rank`` (before filtering); drop watched; liked times (1 + boost); best ``k``.

    Ranks count from 1 without gaps.  An item that isn't liked is then beaten by
    all unwatched ones before it, so it is only ranked if it stands among the
    first ``k`` and as many more as the user has watched.
    """
    def items(flag: str) -> Column:
        return F.collect_set(F.when(F.col(flag), F.col("item_idx")))

    flags = state.groupBy("user_idx").agg(items("liked").alias("_liked"), items("watched").alias("_watched"))
    joined = cands.join(user_side(flags), "user_idx", "left").withColumns({
        name: F.coalesce(F.array_contains(f"_{name}", F.col("item_idx")), F.lit(False)) for name in ("liked", "watched")})
    within = F.col("rank") <= F.lit(k) + F.coalesce(F.size("_watched"), F.lit(0))
    base = F.lit(1.0) / F.col("rank")
    scored = joined.where(~F.col("watched") & (F.col("liked") | within)).select(
        "user_idx", "item_idx", F.col("rank").alias("_old"),
        F.when(F.col("liked"), base * F.lit(1.0 + boost)).otherwise(base).alias("score"))
    return topk(scored, ["user_idx"], [quantised("score").desc(), F.col("_old").asc()], k).select(
        "user_idx", "item_idx", "rank", "score")


def boost_genres(slate: DataFrame, item_genres: DataFrame, liked: DataFrame, boost: float = 0.08) -> DataFrame:
    """Add ``boost`` once to items sharing a genre with the user's liked set; stable re-sort.

    ``item_genres`` is ``(item_idx, genres array)``, ``liked`` ``(user_idx, liked array)``.
    """
    joined = slate.join(item_side(item_genres), "item_idx", "left").join(user_side(liked), "user_idx", "left")
    hit = F.coalesce(F.arrays_overlap(
        F.coalesce("genres", F.array().cast("array<string>")),
        F.coalesce("liked", F.array().cast("array<string>"))), F.lit(False))
    boosted = joined.withColumn("boosted", hit).withColumn(
        "score", F.when(F.col("boosted"), F.col("score") + F.lit(boost)).otherwise(F.col("score"))
    ).withColumnRenamed("rank", "_old")
    return renumber(boosted, ["user_idx"], [quantised("score").desc(), F.col("_old").asc()]).select(
        "user_idx", "item_idx", "rank", "score", "boosted")


def genre_cap(slate: DataFrame, first_genre: DataFrame, max_per_genre: int = 3,
              keep_overflow: bool = True) -> DataFrame:
    """At most ``max_per_genre`` items per first genre in rank order; overflow moves to the end.

    ``first_genre`` is ``(item_idx, first_genre)``.  A cap <= 0 changes nothing.
    """
    joined = slate.join(item_side(first_genre), "item_idx", "left").withColumn(
        "first_genre", F.coalesce("first_genre", F.lit("__unknown__")))
    if max_per_genre <= 0:
        return joined.withColumn("overflow", F.lit(False)).drop("first_genre")
    numbered = topk(joined, ["user_idx", "first_genre"], [F.col("rank").asc()], None, rank="_n")
    flagged = numbered.withColumn("overflow", F.col("_n") > max_per_genre).withColumnRenamed("rank", "_old")
    if not keep_overflow:
        flagged = flagged.where(~F.col("overflow"))
    return renumber(flagged, ["user_idx"], [F.col("overflow").asc(), F.col("_old").asc()]).drop(
        "_n", "_old", "first_genre")


def mmr_order(scores: np.ndarray, genre_sets: list, k: int, lam: float) -> list[int]:
    """Greedy MMR pick order over one slate (rows in slate order; ties go to the earlier row)."""
    n = len(scores)
    take = min(max(k, 1), n)
    vocab = {g: j for j, g in enumerate(sorted({g for gs in genre_sets for g in gs}))}
    onehot = np.zeros((n, max(len(vocab), 1)))
    for r, gs in enumerate(genre_sets):
        for g in gs:
            onehot[r, vocab[g]] = 1.0
    inter = onehot @ onehot.T
    size = onehot.sum(axis=1)
    union = size[:, None] + size[None, :] - inter
    jac = np.divide(inter, union, out=np.zeros_like(inter), where=union > 0)
    picked: list[int] = []
    avail = np.ones(n, dtype=bool)
    max_sim = np.zeros(n)
    for step in range(take):
        value = scores if step == 0 else lam * scores - (1.0 - lam) * max_sim
        # Rounded, so that float noise doesn't decide between equal values.
        value = np.where(avail, np.round(value, 9), -np.inf)
        best = int(np.argmax(value))
        picked.append(best)
        avail[best] = False
        max_sim = np.maximum(max_sim, jac[best])
    return picked


def _mmr_buckets(k: int, lam: float):
    lam = min(max(lam, 0.0), 1.0)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["user_idx", "rank"], kind="stable")
        users, items, ranks = [], [], []
        for user, grp in pdf.groupby("user_idx", sort=False):
            sets = [set(g) if g is not None else set() for g in grp["genres"]]
            order = mmr_order(grp["score"].to_numpy(dtype=float), sets, k, lam)
            users.append(np.full(len(order), user))
            items.append(grp["item_idx"].to_numpy()[order])
            ranks.append(np.arange(1, len(order) + 1))
        if not users:
            return pd.DataFrame({"user_idx": [], "item_idx": [], "rank": []})
        return pd.DataFrame({"user_idx": np.concatenate(users), "item_idx": np.concatenate(items),
                             "rank": np.concatenate(ranks).astype(np.int32)})
    return run


def mmr(slate: DataFrame, item_genres: DataFrame, k: int = 20, lam: float = 0.75,
        buckets: int | None = None) -> DataFrame:
    """Maximal-marginal-relevance order per user against genre-set Jaccard similarity.

    The greedy pick is sequential within a user, so it runs in NumPy inside
    ``applyInPandas``.  Users are hashed into ``buckets`` groups (default four
    per shuffle partition, so the group count grows with the cluster) and
    per-group overhead is paid once per bucket.  Callers cut each slate to a
    bounded length first.
    """
    joined = slate.join(item_side(item_genres), "item_idx", "left").select("user_idx", "item_idx", "rank", "score", "genres")
    if buckets is None:
        buckets = 4 * int(slate.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = joined.withColumn("_bucket", F.pmod(F.xxhash64("user_idx"), F.lit(buckets)))
    return keyed.groupBy("_bucket").applyInPandas(_mmr_buckets(k, lam), "user_idx int, item_idx int, rank int")


def reason_tags(rows: DataFrame, item_genres: DataFrame, affinity: DataFrame, keep: int = 3) -> DataFrame:
    """One label per contributing source (source order), then 'Because you like G'; first ``keep``."""
    labels = F.create_map(*[x for name, text in SOURCE_REASONS for x in (F.lit(name), F.lit(text))])
    source_reasons = F.filter(
        F.transform(F.split(F.coalesce("sources", F.lit("")), ","), lambda s: labels[s]),
        lambda r: r.isNotNull())
    pairs = rows.select("user_idx", "item_idx").join(item_genres.select("item_idx", "genre"), "item_idx")
    best = pairs.join(affinity.select("user_idx", "genre", "user_genre_aff"), ["user_idx", "genre"]).groupBy(
        "user_idx", "item_idx").agg(F.min(F.struct((-F.col("user_genre_aff")).alias("na"), "genre")).alias("b"))
    with_best = rows.join(best, ["user_idx", "item_idx"], "left")
    genre_reason = F.when(-F.col("b.na") >= GENRE_REASON_MIN_AFFINITY,
                          F.array(F.concat(F.lit("Because you like "), F.col("b.genre")))).otherwise(
        F.array().cast("array<string>"))
    return with_best.select("user_idx", "item_idx",
                            F.slice(F.concat(source_reasons, genre_reason), 1, keep).alias("reasons"))


def explain(slate: DataFrame, last_title: Column | None = None, fallback: bool = True,
            untitled_sequence: bool = True) -> DataFrame:
    """``reason`` and ``bucket`` from the has_seq / has_tt / has_v2 flags, in precedence order.

    ``untitled_sequence=False`` and ``fallback=False`` give the v3 rules: the
    sequence reason needs the last watched title, and a row with no source
    gets no reason.
    """
    seq, tt, v2 = (F.col(c) == 1 for c in ("has_seq", "has_tt", "has_v2"))
    title = last_title if last_title is not None else F.lit(None).cast("string")
    reason = F.when(seq & title.isNotNull(), F.concat(F.lit("Because you watched "), title, F.lit(" recently")))
    if untitled_sequence:
        reason = reason.when(seq, F.lit(REASON_SEQ))
    reason = reason.when(tt, F.lit(REASON_TT)).when(v2, F.lit(REASON_V2))
    bucket = F.when(seq, F.lit(BUCKET_SEQ)).when(tt, F.lit(BUCKET_TT)).when(v2, F.lit(BUCKET_V2))
    if fallback:
        reason = reason.otherwise(F.lit(REASON_FALLBACK))
        bucket = bucket.otherwise(F.lit(BUCKET_FALLBACK))
    return slate.withColumn("reason", reason).withColumn("bucket", bucket)


def bucket_order() -> Column:
    out = F.lit(len(BUCKET_ORDER))
    for n, b in reversed(list(enumerate(BUCKET_ORDER))):
        out = F.when(F.col("bucket") == b, F.lit(n)).otherwise(out)
    return out


def round_robin(slate: DataFrame, k: int | None = None, score: str = "score") -> DataFrame:
    """One item per bucket in turn (bucket order), best score first within a bucket."""
    within = topk(slate, ["user_idx", "bucket"], [quantised(score).desc(), F.col("rank").asc()], None,
                  rank="_turn")
    return topk(within.withColumnRenamed("rank", "_old"), ["user_idx"],
                [F.col("_turn").asc(), bucket_order().asc()], k).drop("_turn", "_old")


def sections(slate: DataFrame, by: str = "bucket") -> DataFrame:
    """Display section per slate row (by bucket, or by reason text) and position within it."""
    if by == "bucket":
        section = F.col("bucket")
    else:
        r = F.lower(F.coalesce("reason", F.lit("")))
        section = F.when(r.contains("similar to your taste"), F.lit(BUCKET_TT)).when(
            r.contains("popular"), F.lit(BUCKET_V2)).otherwise(F.lit(SECTION_OTHER))
    with_section = slate.withColumn("section", section)
    return topk(with_section, ["user_idx", "section"], [F.col("rank").asc()], None, rank="section_rank")


def session_boost(scored: DataFrame, hot: float = 1.20, warm: float = 1.10) -> DataFrame:
    """Multiply the score of sequence-sourced items by the user's session bucket factor."""
    factor = F.when(F.col("session_recency_bucket") == "hot", F.lit(hot)).when(
        F.col("session_recency_bucket") == "warm", F.lit(warm)).otherwise(F.lit(1.0))
    return scored.withColumn("score", F.when(F.col("has_seq") == 1, F.col("score") * factor).otherwise(F.col("score")))


def slate_diff(slates: DataFrame) -> DataFrame:
    """Items added, removed or kept per user, and how far kept items moved (old - new rank).

    ``slates`` is ``(user_idx, before, after)``, two arrays of different items in rank order.
    """
    def rank(slate: str) -> Column:
        return F.nullif(F.array_position(slate, F.col("item_idx")), F.lit(0)).cast("int")

    items = slates.select("user_idx", "before", "after", F.explode(F.array_union("before", "after")).alias("item_idx"))
    ranks = items.select("user_idx", "item_idx", rank("before").alias("old_rank"), rank("after").alias("new_rank"))
    status = F.when(F.col("old_rank").isNotNull() & F.col("new_rank").isNotNull(), "common").when(
        F.col("old_rank").isNotNull(), "removed").otherwise("added")
    return ranks.select("user_idx", "item_idx", status.alias("status"), "old_rank", "new_rank",
                        (F.col("old_rank") - F.col("new_rank")).alias("move"))
