"""Learned blends, pointwise ranking tables and the served slates built on them.

The learned sources are the two-tower list (``two_tower_ann``), the
recurrent model's list (``sequence_gru``) and the priority-merged prior list
(``v2_prior``).  They are blended per user, labelled against holdout truth,
joined to the feature tables and session features, scored by the boosted-tree
ranker and shaped into slates.  Each model and list is made once and
stored; jobs that are given the same ``models`` folder share them.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import feedback as fb
from marquee.operators import metrics
from marquee.operators import slates as sl
from marquee.operators.blend import pack_lists, reciprocal_rank, source_flags, weighted_normalized, weighted_raw
from marquee.operators.splits import stratified_split, user_hash_split
from marquee.operators.topk import topk
from marquee.plans import neural
from marquee.plans.blending import Retrievers, prior_candidates, retrievers
from marquee.plans.catalog import attach_catalog_items
from marquee.plans.evaluation import label_rows, truth_rows
from marquee.plans.features import popularity_bucket_table
from marquee.plans.feedback import feedback_events, v3_events, v4_events
from marquee.plans.models import implicit_als
from marquee.plans.posters import merge_fetches, resolve_rows
from marquee.plans.ranking import (
    ITEM4, PRESETS, USER4, Ranker, fit_ranker, fit_stats, item_side, load_ranker, pair_features_v2_rows,
    positive_probability, ranker_exists, sample_pairs, save_ranker, with_user_item_features,
)
from marquee.plans.sequences import holdout_sequence_rows, session_feature_rows
from marquee.plans.slates import to_index
from marquee.session import checkpoint_dir
from marquee.sources.eventlog import write_once
from marquee.sources.outputs import output_folder, store
from marquee.sources.tables import read_optional, read_stored, table_path
from marquee.streaming.slate_refresh import run_slate_refresh, served_slates

# Blend weights of the learned sources, in tag order.
BLEND_WEIGHTS = [("two_tower_ann", 0.65), ("sequence_gru", 0.25), ("v2_prior", 0.10)]
# Reciprocal-rank weights of the four retrievers served by the hybrid slate.
HYBRID_RRF_WEIGHTS = [("pop", 0.4), ("item_item", 1.0), ("als", 1.0), ("genre_nb", 0.8)]
SESSION_FEATURES = ["short_term_boost", "sess_hot", "sess_warm", "sess_cold"]


def stored_table(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    """Table ``name`` of ``folder``, which is built and stored if it isn't there yet."""
    path = f"{folder}/{name}"
    found = read_stored(spark, path)
    if found is None:
        write_once(build().write, path)
        found = spark.read.parquet(path)
    return found


@dataclass
class Learned:
    """The learned candidate lists, their blend and the fitted ranker, each made once and stored in ``folder``.

    What ``folder`` holds already is read from there, so slates can be served
    day by day without a fit.  A folder belongs to one state of the tables:
    take a new one to learn from new ratings.
    """

    r: Retrievers
    folder: str
    _models: dict = field(default_factory=dict)

    def _stored(self, name: str, build) -> DataFrame:
        return stored_table(self.r.train.sparkSession, self.folder, name, build)

    def _model(self, name: str, fit):
        if name not in self._models:
            self._models[name] = fit(self.r.prepared)
        return self._models[name]

    def two_tower(self, k: int = 200) -> DataFrame:
        seen = self.r.train.select("user_idx", "item_idx")
        return self._stored(f"two_tower_{k}", lambda: neural.two_tower_topk(
            self._model("two_tower", neural.fit_two_tower_model), seen, k))

    def sequence(self, k: int = 200) -> DataFrame:
        return self._stored(f"sequence_{k}", lambda: neural.sequence_topk(
            self._model("sequence", neural.fit_sequence), self.r.prepared, k))

    def prior(self, k: int = 200) -> DataFrame:
        return self._stored(f"prior_{k}", lambda: prior_candidates(self.r, k))

    def sources(self, k: int = 200, scored_prior: bool = False):
        prior = self.prior(k)
        if not scored_prior:
            prior = prior.withColumn("score", F.lit(None).cast("double"))
        lists = {"two_tower_ann": self.two_tower(k), "sequence_gru": self.sequence(k), "v2_prior": prior}
        return [(name, w, lists[name]) for name, w in BLEND_WEIGHTS]

    def normalized(self, k: int = 200) -> DataFrame:
        return self._stored(f"blend_{k}", lambda: weighted_normalized(self.sources(k), k, users=self.two_tower(k)))

    def session(self) -> DataFrame:
        def build():
            p = self.r.prepared
            catalog = attach_catalog_items(p.items, self.r.movies)
            return session_feature_rows(holdout_sequence_rows(p.train, p.val), catalog)
        return self._stored("session", build)

    def pointwise(self) -> DataFrame:
        """The session-aware ranking table, labelled with the validation split."""
        return self._stored("pointwise", lambda: pointwise_rows(self, val_truth(self), session=True))

    def ranker(self, trees: int | None = None, preset: str = "v4_val"):
        """The ranker fitted on :meth:`pointwise` without a fifth of the users, its metadata, and where it is stored."""
        spark = self.r.train.sparkSession
        path = f"{self.folder}/ranker_{preset}_{trees or PRESETS[preset]['trees']}"
        if not ranker_exists(spark, path):
            fitted, held_out = split_by_user(self.pointwise())
            model = fit_preset(fitted, preset, trees)
            save_ranker(spark, model, fit_stats(fitted, held_out, model), path)
        return *load_ranker(spark, path), path


def learned(spark: SparkSession, root: str, models: str | None = None, ratings: str = "ratings") -> Learned:
    """Learned lists for the tables under ``root``, stored in the folder ``models`` or else beside the checkpoints."""
    return Learned(retrievers(spark, root, ratings), models or f"{checkpoint_dir(spark)}/learned-{uuid.uuid4().hex}")


def val_truth(L: Learned) -> DataFrame:
    """Every val row is relevant."""
    return L.r.prepared.val.select("user_idx", "item_idx").distinct()


def with_features(L: Learned, rows: DataFrame) -> DataFrame:
    """Attach USER4 and ITEM4 (missing values 0)."""
    out = with_user_item_features(L.r, rows)
    for c in USER4 + ITEM4:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    return out


def with_session(L: Learned, rows: DataFrame) -> DataFrame:
    """Attach the four session features; a user without a session row has boost 0 and all three flags 0."""
    s = L.session().select("user_idx", "short_term_boost", "session_recency_bucket")
    out = rows.join(s, "user_idx", "left")
    bucket = F.col("session_recency_bucket")
    out = out.withColumn("short_term_boost", F.coalesce("short_term_boost", F.lit(0.0)))
    for name in ("hot", "warm", "cold"):
        out = out.withColumn(f"sess_{name}", bucket.eqNullSafe(F.lit(name)).cast("double"))
    return out


def pointwise_rows(L: Learned, truth: DataFrame, session: bool) -> DataFrame:
    """Blended candidates, labelled, with blend score, source flags and features."""
    blend = L.normalized()
    rows = label_rows(blend, truth).withColumnRenamed("score", "blend_score")
    rows = source_flags(rows).select("user_idx", "item_idx", "rank", "label", "blend_score",
                                     *[F.col(c).cast("double").alias(c) for c in ("has_tt", "has_seq", "has_v2")])
    rows = with_features(L, rows)
    return with_session(L, rows) if session else rows


def split_by_user(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows to fit the ranker on, and those of a fifth of the users to measure it on."""
    parts = user_hash_split(table)
    return parts.where("part = 'train'").drop("part"), parts.where("part = 'valid'").drop("part")


def fit_preset(table: DataFrame, preset: str, trees: int | None = None) -> Ranker:
    cfg = PRESETS[preset]
    return fit_ranker(table, cfg["features"], cfg["step"], trees or cfg["trees"], cfg["min_leaf"])


def ranked_session_slate(L: Learned, k: int = 20, trees: int | None = None) -> DataFrame:
    """Ranker scores over the val-labelled table, session boost, best ``k`` per user."""
    scored = positive_probability(L.ranker(trees)[0], L.pointwise()).withColumn("score", F.col("ranker_score"))
    boosted = sl.session_boost(scored)
    return topk(boosted.drop("rank"), ["user_idx"], [F.col("score").desc(), F.col("item_idx").asc()], k)


def explained(L: Learned, slate: DataFrame, v3: bool = False) -> DataFrame:
    last = L.session().select("user_idx", "last_title")
    return sl.explain(slate.join(last, "user_idx", "left"), F.col("last_title"), fallback=not v3,
                      untitled_sequence=not v3)


def labelled_pairs(r: Retrievers) -> DataFrame:
    """Pairs sampled from the train split, so that val and test stay unseen."""
    return sample_pairs(r.train, popularity_bucket_table(r.train)).select("user_idx", "item_idx", "label").checkpoint()


def pair_table(r: Retrievers, pairs: DataFrame, feature_rows) -> DataFrame:
    """``pairs`` with their features; a repeated pair stays repeated."""
    return pairs.join(feature_rows(r, pairs.select("user_idx", "item_idx").distinct()), ["user_idx", "item_idx"])


def fit_held_out(parts: DataFrame, preset: str, trees: int | None, path: str):
    """Fit on the rows whose ``part`` is 'train', measure on the others, store the ranker at ``path`` and return it."""
    fitted, held_out = (parts.where(F.col("part") == part) for part in ("train", "valid"))
    model = fit_preset(fitted, preset, trees)
    save_ranker(parts.sparkSession, model, fit_stats(fitted, held_out, model), path)
    return model


@dataclass
class Hybrid:
    """The hybrid slate's four retrieved lists and its ranker, each made once and stored in ``folder``."""

    r: Retrievers
    folder: str

    def sources(self, k: int) -> list[tuple[str, float, DataFrame]]:
        """Name, blend weight and list of each retriever."""
        r = self.r
        build = {"pop": lambda: r.popular(k), "item_item": lambda: r.item_item(k), "genre_nb": lambda: r.genre(k),
                 "als": lambda: implicit_als(r.train, "confidence", alpha=20.0, k=k)}
        return [(name, w, stored_table(r.train.sparkSession, self.folder, f"{name}_{k}", build[name])) for name, w in HYBRID_RRF_WEIGHTS]

    def ranker(self, trees: int | None = None) -> Ranker:
        """The V2 ranker; fails if it was fitted without a positive row, as it would then rank by nothing."""
        spark, path = self.r.train.sparkSession, f"{self.folder}/ranker_v2_{trees or PRESETS['v2']['trees']}"
        if not ranker_exists(spark, path):
            fit_held_out(stratified_split(pair_table(self.r, labelled_pairs(self.r), pair_features_v2_rows)).checkpoint(), "v2", trees, path)
        model, meta = load_ranker(spark, path)
        if not meta["positive_rate"]:
            raise ValueError(f"The ranker stored at {path} was fitted without positive rows")
        return model

    def ranked(self, blend: DataFrame, trees: int | None = None) -> DataFrame:
        """``blend`` ordered by the ranker, with its features, ``ranker_score``, ``blend_rank`` and ``blend_score``."""
        rows = blend.withColumnsRenamed({"rank": "blend_rank", "score": "blend_score"})
        scored = positive_probability(self.ranker(trees), pair_table(self.r, rows, pair_features_v2_rows))
        return topk(scored, ["user_idx"], [F.col("ranker_score").desc(), F.col("blend_rank").asc()], None)


def hybrid(spark: SparkSession, root: str, models: str | None = None, ratings: str = "ratings") -> Hybrid:
    return Hybrid(retrievers(spark, root, ratings), output_folder(spark, models, "hybrid"))


def newcomer_slate(h: Hybrid, k: int, trees: int | None = None, shortlist: int = 50) -> DataFrame:
    """The popular items as the ranker orders them for someone without history: ``item_idx, rank, ranker_score``."""
    # No user has a negative index, so this one has no features.
    popular = h.r.popular(shortlist).select("item_idx", "rank", F.lit(-1).alias("user_idx"), F.lit(0.0).alias("score")).distinct()
    return h.ranked(popular, trees).where(F.col("rank") <= k).select("item_idx", "rank", "ranker_score")


# Jobs over a root folder.

def normalized_blend(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    return learned(spark, root).normalized(k)


def raw_blend(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    L = learned(spark, root)
    return weighted_raw(L.sources(k), k, users=L.two_tower(k))


def source_flag_rows(spark: SparkSession, root: str) -> DataFrame:
    return source_flags(learned(spark, root).normalized()).select(
        "user_idx", "item_idx", "rank", "sources", "has_tt", "has_seq", "has_v2")


def blend_retrieval_candidates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Blend the learned and prior lists; also stored as one row of ordered lists per user."""
    blend = learned(spark, root).normalized()
    store(pack_lists(blend, {"candidates": "item_idx", "scores": "score", "sources": "sources"}),
          output_folder(spark, out, "candidates"), "blended_candidates")
    return blend


def pointwise_v3(spark: SparkSession, root: str) -> DataFrame:
    L = learned(spark, root)
    return pointwise_rows(L, truth_rows(L.r.prepared.test), session=False)


def build_pointwise_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The sixteen session-aware features per labelled blended candidate (val truth), stored in ``out`` or a new folder."""
    return learned(spark, root, output_folder(spark, out, "ranking")).pointwise()


def train_pointwise_ranker(spark: SparkSession, root: str, preset: str = "v4_val", trees: int | None = None,
                           models: str | None = None) -> DataFrame:
    """Fit the ranker on the labelled pointwise table and store it; returns its metadata row."""
    _, meta, path = learned(spark, root, models).ranker(trees, preset)
    return spark.createDataFrame([(preset, path, ",".join(meta["features"]), meta["auc"], meta["rows"],
                                   meta["positive_rate"], meta["seed"])],
                                 "preset string, path string, features string, auc double, rows long, "
                                 "positive_rate double, seed int")


def rank_candidates(spark: SparkSession, root: str, k: int = 20, models: str | None = None) -> DataFrame:
    """Positive-class probability in the locked V4 feature order; best ``k`` per user."""
    L = learned(spark, root, models)
    scored = positive_probability(L.ranker()[0], L.pointwise())
    return topk(scored.drop("rank"), ["user_idx"], [F.col("ranker_score").desc(), F.col("item_idx").asc()], k).select(
        "user_idx", "item_idx", "rank", "ranker_score")


def save_ranker_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store a fitted ranker with its metadata, load it back and compare its scores."""
    table = learned(spark, root).pointwise()
    fitted, held_out = split_by_user(table)
    model = fit_preset(fitted, "v4_val")
    target = path or os.path.join(checkpoint_dir(spark), f"ranker-{uuid.uuid4().hex}")
    save_ranker(spark, model, fit_stats(fitted, held_out, model), target)
    loaded, meta = load_ranker(spark, target)
    a = positive_probability(model, table).select("user_idx", "item_idx", F.col("ranker_score").alias("a"))
    b = positive_probability(loaded, table).select("user_idx", "item_idx", F.col("ranker_score").alias("b"))
    diff = a.join(b, ["user_idx", "item_idx"]).agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    return spark.createDataFrame(
        [(target, ",".join(meta["features"]), float(meta["auc"]), int(meta["rows"]), float(meta["positive_rate"]),
          int(meta["seed"]), meta["features"] == model.features, float(diff or 0.0))],
        "path string, features string, auc double, rows long, positive_rate double, seed int, "
        "same_feature_order boolean, max_score_diff double")


def session_boost(spark: SparkSession, root: str, k: int = 20, models: str | None = None) -> DataFrame:
    L = learned(spark, root, models)
    return ranked_session_slate(L, k).select("user_idx", "item_idx", "rank", "ranker_score", "score", "has_seq",
                                              "session_recency_bucket")


def explain_slate(spark: SparkSession, root: str, k: int = 20, models: str | None = None) -> DataFrame:
    L = learned(spark, root, models)
    return explained(L, ranked_session_slate(L, k)).select(
        "user_idx", "item_idx", "rank", "score", "has_tt", "has_seq", "has_v2", "reason", "bucket")


def round_robin_buckets(spark: SparkSession, root: str, k: int = 20, models: str | None = None) -> DataFrame:
    L = learned(spark, root, models)
    slate = explained(L, ranked_session_slate(L, k))
    return sl.round_robin(slate, k).select("user_idx", "item_idx", "rank", "score", "bucket", "reason")


def slate_sections(spark: SparkSession, root: str, k: int = 20, by: str = "bucket",
                   models: str | None = None) -> DataFrame:
    L = learned(spark, root, models)
    slate = sl.round_robin(explained(L, ranked_session_slate(L, k)), k)
    return sl.sections(slate, by).select("user_idx", "section", "section_rank", "item_idx", "rank", "reason")


def serve_session_slates(spark: SparkSession, root: str, k: int = 20, models: str | None = None) -> DataFrame:
    """Ranker scores, session boost, reasons, posters, feedback filter, bucket interleaving and sections."""
    L = learned(spark, root, models)
    p = L.r.prepared
    slate = explained(L, ranked_session_slate(L, 200))
    state = to_index(fb.state_v4(v4_events(feedback_events(spark, root))), p)
    kept = sl.drop_flagged(slate, state, ["watched", "skipped", "liked"])
    interleaved = sl.round_robin(kept, k)
    catalog = attach_catalog_items(p.items, L.r.movies).select("item_idx", "movieId", "title")
    cache = merge_fetches(read_optional(spark, root, "poster_fetches"))
    posters = resolve_rows(p.items, cache).select("item_idx", "poster_url")
    served = interleaved.join(catalog, "item_idx", "left").join(posters, "item_idx", "left")
    return sl.sections(served, "bucket").select("user_idx", "rank", "item_idx", "movieId", "title", "score", "reason",
                                                "bucket", "section", "section_rank", "poster_url")


def serve_stored_slates(spark: SparkSession, root: str, k: int = 20, models: str | None = None) -> DataFrame:
    """Session-aware slates from the lists, features and ranker in ``models``; only feedback is read anew."""
    return serve_session_slates(spark, root, k, models).select(
        "user_idx", "rank", "item_idx", "movieId", "title", "poster_url", "score", "reason", "bucket")


def serve_hybrid_slates(spark: SparkSession, root: str, k: int = 10, max_k: int = 50,
                        trees: int | None = None, models: str | None = None) -> DataFrame:
    """Four retrievers blended by reciprocal rank, reordered by the V2 ranker, with titles and reasons."""
    h = hybrid(spark, root, models)
    r = h.r
    top = h.ranked(reciprocal_rank(h.sources(max_k), max_k), trees).where(F.col("rank") <= k)
    reasons = sl.reason_tags(top.select("user_idx", "item_idx", "sources"), r.store.item_genres, r.store.genre_affinity)
    catalog = attach_catalog_items(r.prepared.items, r.movies).select("item_idx", "movieId", "title")
    return top.join(reasons, ["user_idx", "item_idx"], "left").join(catalog, "item_idx", "left").select(
        "user_idx", "rank", "item_idx", "movieId", "title", "ranker_score", "blend_score", "sources", "reasons")


def hybrid_candidates(h: Hybrid, k: int, trees: int | None = None) -> DataFrame:
    """Every item that one of the retrievers lists for a user, ordered by the ranker."""
    sources = h.sources(k)
    return h.ranked(reciprocal_rank(sources, k * len(sources)), trees)


def hybrid_debug_trace(spark: SparkSession, root: str, k: int = 50, trees: int | None = None, models: str | None = None) -> DataFrame:
    """Per candidate of the hybrid slate: its rank in each source, blend score, features, ranker score and reasons."""
    h = hybrid(spark, root, models)
    r, sources = h.r, h.sources(k)
    scored = hybrid_candidates(h, k, trees).checkpoint()
    places = reduce(DataFrame.union, [rows.select("user_idx", "item_idx", F.lit(name).alias("source"), "rank")
                                      for name, _, rows in sources])
    places = places.groupBy("user_idx", "item_idx").agg(
        *[F.max(F.when(F.col("source") == name, F.col("rank"))).alias(f"{name}_rank") for name, *_ in sources])
    reasons = sl.reason_tags(scored.select("user_idx", "item_idx", "sources"), r.store.item_genres, r.store.genre_affinity)
    catalog = attach_catalog_items(r.prepared.items, r.movies).select("item_idx", "title", "genres")
    features = F.create_map(*[x for name in PRESETS["v2"]["features"] for x in (F.lit(name), F.col(name))])
    pair = ["user_idx", "item_idx"]
    return scored.join(places, pair).join(reasons, pair, "left").join(catalog, "item_idx", "left").select(
        *pair, "rank", F.col("ranker_score").alias("score"), "blend_rank", "blend_score",
        *[f"{name}_rank" for name, *_ in sources], features.alias("features"), "title", "genres", "reasons")


def serve_stored_hybrid(spark: SparkSession, root: str, k: int = 10, trees: int | None = None, models: str | None = None) -> DataFrame:
    """Hybrid slates for every known user from the lists and the ranker in ``models``; newcomers get the popular items.

    Only the first call with a folder fits anything.
    """
    h = hybrid(spark, root, models)
    r = h.r
    top = hybrid_candidates(h, 50, trees).where(F.col("rank") <= k).select("user_idx", "item_idx", "rank", "ranker_score", "sources").checkpoint()
    reasons = sl.reason_tags(top.select("user_idx", "item_idx", "sources"), r.store.item_genres, r.store.genre_affinity)
    known = top.join(reasons, ["user_idx", "item_idx"], "left")
    newcomers = r.prepared.users.select("user_idx").join(r.train.select("user_idx").distinct(), "user_idx", "left_anti")
    # At most k rows, the same for every newcomer.
    fresh = newcomers.crossJoin(F.broadcast(newcomer_slate(h, k, trees))).withColumn("reasons", F.array(F.lit("Trending now")))
    columns = ["user_idx", "item_idx", "rank", "ranker_score", "reasons"]
    catalog = item_side(attach_catalog_items(r.prepared.items, r.movies).select("item_idx", "movieId", "title", "genres"))
    return known.select(columns).union(fresh.select(columns)).join(catalog, "item_idx", "left").select(
        "user_idx", "rank", "item_idx", "movieId", "title", "genres", F.col("ranker_score").alias("score"), "reasons")


def serve_feedback_slates(spark: SparkSession, root: str, k: int = 20, models: str | None = None) -> DataFrame:
    """Blended candidates reranked by position and the latest v3 feedback, with titles and reasons."""
    L = learned(spark, root, models)
    p = L.r.prepared
    blend = source_flags(L.normalized())
    state = to_index(fb.state_v3(v3_events(feedback_events(spark, root))), p)
    reranked = sl.positional_rerank(blend.select("user_idx", "item_idx", "rank"), state, 0.25, k)
    flags = blend.select("user_idx", "item_idx", "has_tt", "has_seq", "has_v2")
    catalog = attach_catalog_items(p.items, L.r.movies).select("item_idx", "movieId", "title")
    rows = reranked.join(flags, ["user_idx", "item_idx"], "left").join(catalog, "item_idx", "left")
    out = explained(L, rows, v3=True)
    return out.select("user_idx", "rank", "item_idx", "movieId", "title", "score", "reason", "bucket")


def train_and_evaluate_strict(spark: SparkSession, root: str, ks=(10, 20, 50, 100, 200),
                              trees: int | None = None) -> DataFrame:
    """Fit the ranker on val-labelled candidates, score the test-labelled ones, report metrics."""
    L = learned(spark, root)
    val_table = pointwise_rows(L, val_truth(L), session=False).checkpoint(eager=True)
    model = fit_preset(val_table, "v3_val", trees)
    truth = truth_rows(L.r.prepared.test)
    test_table = pointwise_rows(L, truth, session=False)
    scored = positive_probability(model, test_table)
    ranked = topk(scored.drop("rank"), ["user_idx"], [F.col("ranker_score").desc(), F.col("item_idx").asc()], None)
    cand_users = ranked.select("user_idx").distinct()
    per_user = metrics.user_metrics(ranked, truth.join(cand_users, "user_idx", "left_semi"), ks)
    blend_users = metrics.user_metrics(L.normalized(), truth.join(cand_users, "user_idx", "left_semi"), ks)
    return metrics.mean_metrics(per_user.withColumn("model", F.lit("ranked_blend")), ("model", "k")).unionByName(
        metrics.mean_metrics(blend_users.withColumn("model", F.lit("blend")), ("model", "k")))


def stream_slate_refresh(spark: SparkSession, root: str, k: int = 20, work: str | None = None,
                         models: str | None = None) -> DataFrame:
    """Stream the feedback log, refreshing the slates of the users each micro-batch touches."""
    L = learned(spark, root, models)
    p = L.r.prepared
    slate = explained(L, ranked_session_slate(L, 200)).select(
        "user_idx", "item_idx", "rank", "score", "bucket", "reason").checkpoint(eager=True)
    work = work or os.path.join(checkpoint_dir(spark), f"slate-refresh-{uuid.uuid4().hex}")
    run_slate_refresh(spark, table_path(root, "feedback_events"), slate, p.users, p.items, work, k)
    return served_slates(spark, work, slate, k)
