"""Blending of ranked candidate sources into one list per user.

Sources are long tables ``(user_idx, item_idx, rank, score)`` tagged with a
name and an order.  Blends are a union, one aggregate per (user, item) and a
per-user top-k; scores are added in source order so every engine gets the
same bits, and ranking uses the score rounded to 1e-9 so that float noise
never decides a tie.  Candidates are partitioned by user once, which serves
all of these steps; a user has at most a few lists of bounded length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.topk import topk

NORM_EPS = 1e-12


def quantised(col: str | Column) -> Column:
    """``floor(x * 1e9 + 0.5)``: the ranking key of a float score."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c * F.lit(1e9) + F.lit(0.5))


def tag_sources(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """Union of sources with ``source`` and ``source_order`` (0-based list position).

    A source without a ``score`` column gets null scores.
    """
    parts = [
        df.select("user_idx", "item_idx", "rank",
                  (F.col("score") if "score" in df.columns else F.lit(None)).cast("double").alias("score"),
                  F.lit(name).alias("source"), F.lit(n).alias("source_order"))
        for n, (name, df) in enumerate(sources)
    ]
    return reduce(DataFrame.unionByName, parts)


def _by_source(n_sources: int, value) -> Column:
    """``value(n)`` where ``n`` is the row's source."""
    found = F.lit(None)
    for n in range(n_sources):
        found = F.when(F.col("source_order") == n, value(n)).otherwise(found)
    return found


def _sum_of_sources(contributions: DataFrame, names: list[str], k: int, users: DataFrame | None = None) -> DataFrame:
    """Best ``k`` items per user by the sum of their sources' contributions ``_c``.

    A source counts once per item, with its largest contribution.  Ties go to
    the earliest source, then to its rank.
    """
    first = F.col("source_order").cast("long") * F.lit(1 << 32) + F.col("rank")
    blended = contributions.groupBy("user_idx", "item_idx").agg(
        *[F.max(F.when(F.col("source_order") == n, F.col("_c"))).alias(f"_c{n}") for n in range(len(names))],
        F.min(first).alias("_first"))
    if users is not None:
        blended = blended.join(users.select("user_idx").distinct(), "user_idx", "left_semi")
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(f"_c{n}"), F.lit(0.0)) for n in range(len(names))])
    tags = F.concat_ws(",", *[F.when(F.col(f"_c{n}").isNotNull(), F.lit(name)) for n, name in enumerate(names)])
    ranked = topk(blended.withColumn("score", total), ["user_idx"],
                  [quantised("score").desc(), F.col("_first").asc(), F.col("item_idx").asc()], k)
    return ranked.select("user_idx", "item_idx", "rank", "score", tags.alias("sources"))


def reciprocal_rank(sources: list[tuple[str, float, DataFrame]], k: int = 200, dealt: bool = False) -> DataFrame:
    """``score = sum of weight / rank`` (rank from 1, no smoothing), best ``k`` per user.

    ``sources`` lists ``(name, weight, candidates)``.  Ties keep first
    appearance: earliest source, then its rank.  ``sources`` is the names of
    contributing sources joined by ',' in source order.  ``dealt`` says that all
    sources are dealt by user to the same number of tasks, so they stay there.
    """
    names, weights = [name for name, _, _ in sources], [w for _, w, _ in sources]
    tagged = tag_sources([(name, df) for name, _, df in sources])
    tagged = tagged if dealt else tagged.repartition("user_idx")
    return _sum_of_sources(tagged.withColumn("_c", _by_source(len(names), lambda n: F.lit(weights[n]) / F.col("rank"))), names, k)


def priority_union(sources: list[tuple[str, DataFrame]], k: int = 200) -> DataFrame:
    """Concatenate sources in order; an item keeps its first occurrence and source; score 1.0."""
    tagged = tag_sources(sources)
    first = tagged.groupBy("user_idx", "item_idx").agg(
        F.min(F.struct("source_order", "rank", "source")).alias("_f"))
    ranked = topk(first, ["user_idx"], [F.col("_f.source_order").asc(), F.col("_f.rank").asc()], k)
    return ranked.select("user_idx", "item_idx", "rank", F.col("_f.source").alias("source"),
                         F.lit(1.0).alias("score"))


def minmax_normalize(cands: DataFrame, keys: tuple[str, ...] = ("user_idx", "source")) -> DataFrame:
    """``(score - min) / (max - min)`` per list; 0 when the range is under 1e-12.

    A list repeating an item keeps its first (best-ranked) score.
    """
    first = cands.groupBy(*keys, "item_idx").agg(F.min_by("score", "rank").alias("score"), F.min("rank").alias("rank"))
    each = Window.partitionBy(*keys)
    low, range_ = F.min("score").over(each), F.max("score").over(each) - F.min("score").over(each)
    return first.withColumns({"_low": low, "_range": range_}).withColumn(
        "norm_score", F.when(F.col("_range") < NORM_EPS, F.lit(0.0)).otherwise((F.col("score") - F.col("_low")) / F.col("_range"))
    ).drop("_low", "_range")


def pack_lists(ranked: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Ranked rows to one row per user with parallel lists in rank order.

    ``fields`` maps output list name to input column.
    """
    packed = ranked.groupBy("user_idx").agg(
        F.sort_array(F.collect_list(F.struct("rank", *fields.values()))).alias("_l"))
    def field(col: str):
        return lambda s: s[col]

    return packed.select("user_idx", *[
        F.transform("_l", field(col)).alias(name) for name, col in fields.items()])


def unpack_lists(lists: DataFrame, items: str = "items", scores: str | None = "scores",
                 sources: str | None = "sources", max_k: int = 200) -> DataFrame:
    """Parallel lists to ranked rows; missing scores are 0.0 and missing sources 'unknown'."""
    base = lists.select("user_idx", F.slice(items, 1, max_k).alias("_items"),
                        *([F.col(scores).alias("_scores")] if scores else []),
                        *([F.col(sources).alias("_sources")] if sources else []))
    exploded = base.select("*", F.posexplode("_items").alias("_pos", "item_idx"))
    pos1 = F.col("_pos") + 1
    score = F.coalesce(F.try_element_at("_scores", pos1), F.lit(0.0)) if scores else F.lit(0.0)
    source = F.coalesce(F.try_element_at("_sources", pos1), F.lit("unknown")) if sources else F.lit("unknown")
    return exploded.select("user_idx", F.col("item_idx").cast("int"), pos1.cast("int").alias("rank"),
                           score.cast("double").alias("score"), source.alias("source"))


def weighted_normalized(sources: list[tuple[str, float, DataFrame]], k: int = 200,
                        users: DataFrame | None = None) -> DataFrame:
    """Weighted sum of per-user min-max normalised scores, best ``k`` per user.

    ``sources`` lists ``(tag, weight, candidates)``; a source without scores
    (score column null) counts as membership, weight * 1.  ``tags`` lists the
    contributing tags in source order.
    """
    names, weights = [name for name, _, _ in sources], [w for _, w, _ in sources]
    tagged = tag_sources([(name, df) for name, _, df in sources]).repartition("user_idx")
    scored = minmax_normalize(tagged.where(F.col("score").isNotNull()), ("user_idx", "source_order"))
    member = tagged.where(F.col("score").isNull()).withColumn("norm_score", F.lit(1.0))
    columns = ["user_idx", "source_order", "item_idx", "rank", "norm_score"]
    parts = scored.select(columns).union(member.select(columns)).repartition("user_idx")
    return _sum_of_sources(parts.withColumn("_c", _by_source(len(names), lambda n: F.lit(weights[n]) * F.col("norm_score"))),
                           names, k, users)


def weighted_raw(sources: list[tuple[str, float, DataFrame]], k: int = 200,
                 users: DataFrame | None = None) -> DataFrame:
    """Weighted sum of raw scores (repeats add up); tags sorted alphabetically.

    A source without scores counts weight * 1 per listing.
    """
    tagged = tag_sources([(name, df) for name, _, df in sources])
    w = F.lit(0.0)
    for name, weight, _ in sources:
        w = F.when(F.col("source") == name, F.lit(weight)).otherwise(w)
    tagged = tagged.withColumn("_contrib", w * F.coalesce(F.col("score"), F.lit(1.0)))
    blended = tagged.groupBy("user_idx", "item_idx").agg(
        F.sum("_contrib").alias("score"),
        F.array_join(F.sort_array(F.collect_set("source")), ",").alias("sources"),
        F.min(F.struct("source_order", "rank")).alias("_first"))
    if users is not None:
        blended = blended.join(users.select("user_idx").distinct(), "user_idx", "left_semi")
    ranked = topk(blended, ["user_idx"], [quantised("score").desc(), F.col("_first.source_order").asc(),
                                          F.col("_first.rank").asc(), F.col("item_idx").asc()], k)
    return ranked.select("user_idx", "item_idx", "rank", "score", "sources")


def source_flags(cands: DataFrame, sources_col: str = "sources") -> DataFrame:
    """``has_tt``, ``has_seq``, ``has_v2`` (0/1) by substring of the lower-cased source tags."""
    s = F.lower(F.coalesce(F.col(sources_col), F.lit("")))
    return cands.withColumn("has_tt", s.contains("two_tower").cast("int")) \
        .withColumn("has_seq", (s.contains("sequence") | s.contains("gru")).cast("int")) \
        .withColumn("has_v2", (s.contains("v2") | s.contains("prior")).cast("int"))
