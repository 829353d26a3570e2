"""Draws documents at rates that bring the corpus to target shares of tokens per domain.

Which domain a document belongs to is often unclear, so membership is soft: a
classifier fitted on labelled documents gives every document a probability
for each domain.  Non-negative rates are then fitted by least squares, so that
the expected tokens of each domain meet their target while rates stay as near
to 1 as that allows.  Projected gradient descent does this in passes over a
narrow table; only one number per domain travels between passes.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import map_batches, texts
from marquee.session import checkpoint_dir

# Labelled documents that the classifier is fitted on, at most.
TRAINING_DOCUMENTS = 2000
# Size of the table that byte triples are hashed into.
FEATURES = 4096
PASSES = 100
TOLERANCE = 1e-4

# Target shares of tokens by language.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def triples(text: bytes) -> np.ndarray:
    """Hashed byte triples of a text."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    return (b[:-2] * 40503 + b[1:-1] * 10007 + b[2:] * 577) % FEATURES if len(b) > 2 else np.zeros(0, np.uint32)


def frequencies(text: bytes) -> np.ndarray:
    """Square roots of the shares of all byte triples."""
    counts = np.bincount(triples(text), minlength=FEATURES)
    return np.sqrt(counts / max(1, counts.sum()), dtype=np.float64).astype(np.float32)


def fit_classifier(features: np.ndarray, domains: np.ndarray, count: int, steps: int = 300) -> np.ndarray:
    """Softmax regression by gradient descent; returns (FEATURES + 1, count) weights, the last row being intercepts."""
    weights = np.zeros((FEATURES + 1, count), np.float32)
    rows = np.hstack([features, np.ones((len(features), 1), np.float32)])
    truth = np.eye(count, dtype=np.float32)[domains]
    for _ in range(steps if len(rows) else 0):
        weights -= 2.0 * (rows.T @ (softmax(rows @ weights) - truth) / len(rows) + 1e-5 * weights)
    return weights


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_domains(labelled: DataFrame, domains: list[str], documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights of the classifier, fitted in one task on a fixed choice by id of at most ``documents`` rows.

    ``labelled`` has ``doc_id, text, domain``.  Only feature vectors of a fixed
    size are gathered, never texts.
    """
    picked = labelled.where(F.col("domain").isin(domains) & F.col("text").isNotNull())
    picked = picked.withColumn("place", F.xxhash64("doc_id"))
    last = picked.select("place").orderBy("place").limit(documents).agg(F.max("place")).first()[0]
    chosen = picked.where(F.col("place") <= last) if last is not None else picked.limit(0)
    vectors = map_batches(chosen.select("place", "domain", "text"), "place long, domain string, vector binary", lambda b: [
        b.column("place"), b.column("domain"), [frequencies(t).tobytes() for t in texts(b, "text")]])

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "domain"])
        features = np.stack([np.frombuffer(v, np.float32) for v in rows["vector"]])
        weights = fit_classifier(features, rows["domain"].map(domains.index).to_numpy(), len(domains))
        return pd.DataFrame({"weights": [weights.tobytes()]})

    found = vectors.groupBy(F.lit(0).alias("all")).applyInPandas(run, "weights binary").first()
    weights = np.frombuffer(found["weights"], np.float32) if found else np.zeros((FEATURES + 1) * len(domains), np.float32)
    return weights.reshape(-1, len(domains))


def domain_shares(data: list[bytes], weights: np.ndarray) -> np.ndarray:
    """A probability per text and domain."""
    return softmax(np.stack([frequencies(t) for t in data]) @ weights[:-1] + weights[-1]).astype(np.float64)


def memberships(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, tokens, shares``: white-space tokens, and a probability per domain from the text alone."""
    def run(batch: pa.RecordBatch) -> list:
        data = texts(batch, "text")
        return [batch.column("doc_id"), [len(t.split()) for t in data], domain_shares(data, weights).tolist() if data else []]

    keyed = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return map_batches(keyed, "doc_id long, tokens long, shares array<double>", run)


def _rates(shares: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Rates after the given gradient steps from 1; each step is a number per domain."""
    rates = np.ones(len(shares))
    for step in steps:
        rates = np.maximum(0.0, rates - shares @ step)
    return rates


def _share_matrix(batch: pa.RecordBatch, count: int) -> np.ndarray:
    return batch.column("shares").flatten().to_numpy(zero_copy_only=False).reshape(-1, count)


def fit_steps(members: DataFrame, targets: np.ndarray, passes: int = PASSES, tolerance: float = TOLERANCE) -> np.ndarray:
    """Gradient steps that lead to the rates; ``members`` is read once per pass.

    A document's rate follows from its shares and the steps so far, so no table
    of rates has to be kept between passes.
    """
    count = len(targets)

    def totals(steps: np.ndarray, square: bool = False) -> np.ndarray:
        def run(batches):
            found = np.zeros(count * count if square else count)
            for batch in batches:
                shares = _share_matrix(batch, count)
                tokens = batch.column("tokens").to_numpy()
                found += ((shares * tokens[:, None]).T @ shares).ravel() if square else (_rates(shares, steps) * tokens) @ shares
            yield pa.RecordBatch.from_arrays([pa.array(range(len(found)), pa.int32()), pa.array(found)], names=["k", "v"])

        rows = members.mapInArrow(run, "k int, v double").groupBy("k").agg(F.sum("v").alias("v")).collect()
        return np.array([r["v"] for r in sorted(rows)]) if rows else np.zeros(count * count if square else count)

    products = totals(np.zeros((0, count)), square=True).reshape(count, count)
    tokens = products.sum()
    steps: list[np.ndarray] = []
    if not tokens:
        return np.zeros((0, count))
    # Excesses are weighted by the inverse of the domains' overlap: then full steps are safe, and few are needed.
    scale = np.linalg.inv(products / tokens + 1e-3 * np.eye(count))
    for _ in range(passes):
        excess = totals(np.array(steps).reshape(-1, count)) / tokens - targets
        if np.abs(excess).max() < tolerance:
            break
        steps.append(scale @ excess)
    return np.array(steps).reshape(-1, count)


def train_mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], id_col: str = "doc_id",
              text_col: str = "text") -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """The classifier's weights, the gradient steps for ``docs``, and the memberships of ``docs``.

    ``labelled`` has ``doc_id, text, domain``; ``targets`` gives each domain's
    share of the corpus's present number of tokens.
    """
    checkpoint_dir(docs.sparkSession)
    weights = train_domains(labelled, list(targets))
    members = memberships(docs, weights, id_col, text_col).checkpoint()
    wanted = np.array(list(targets.values()), float)
    return weights, fit_steps(members, wanted / wanted.sum()), members


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """How often to draw each document: ``doc_id, tokens, shares, rate``, with shares in the order of ``targets``.

    Null and empty texts have no tokens, and a rate like others of their
    shares; repeated rows get equal rates; no other column is read.
    """
    _, steps, members = train_mix(docs, labelled, targets, id_col, text_col)
    return map_batches(members, "doc_id long, tokens long, shares array<double>, rate double", lambda batch: [
        *batch.columns, pa.array(_rates(_share_matrix(batch, len(targets)), steps))])


def draw_mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as its rate says, with all its columns.

    A rate of 2.3 gives two copies, and in three of ten cases a third.  That
    choice follows from the row's id and text, so a repeated run gives the
    same corpus.
    """
    weights, steps, _ = train_mix(docs, labelled, targets, id_col, text_col)

    def run(batches):
        for batch in batches:
            data = texts(batch, text_col)
            if data:
                rates = _rates(domain_shares(data, weights), steps)
                chance = np.array([xxhash.xxh64_intdigest(t, (i or 0) % 2**64) for t, i in zip(
                    data, batch.column(id_col).to_pylist())], np.float64) / 2**64
                yield batch.take(pa.array(np.repeat(np.arange(len(data)), (rates + chance).astype(np.int64))))

    return docs.mapInArrow(run, docs.schema)


def labelled_languages(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose language is known, as ``doc_id, text, domain``."""
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", F.col("lang").alias("domain"))


def document_mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rates that bring the documents to the target shares of languages."""
    return mixing_rates(spark.read.parquet(f"{root}/documents.parquet"), labelled_languages(spark, root), LANGUAGE_TARGETS)
