"""Scores documents for quality with a byte-level convolutional network trained on labelled ones."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import filter_batches, map_batches, texts
from marquee.llm.convnet import ConvNet, fit

# Labelled documents that the network is fitted on, at most; a fit needs no more, however many there are.
TRAINING_DOCUMENTS = 3000
# Characters that they have together, at most, so that the fitting task has a fixed size.
TRAINING_CHARACTERS = 30_000_000
KEEP_FROM = 0.3


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, told by their ids, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS,
          characters: int = TRAINING_CHARACTERS) -> ConvNet:
    """Fit the network on whole texts of ``docs (doc_id, text)`` with ``labels (doc_id, label)`` in one task.

    Of more than ``documents`` labels a fixed pseudo-random choice by id is
    used, and of their texts as many as ``characters`` allow.  Null texts and
    labels other than 0 and 1 are left out; without any row every score is 0.5.
    """
    picked = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"),
                                                    F.xxhash64("doc_id").alias("place"))
    picked = picked.orderBy("place", "label").limit(documents)
    # A text of a tenth of the bound or more would leave too little room for others.
    rows = docs.join(F.broadcast(picked), "doc_id").select("place", "label", "text", F.length("text").alias("size"))
    rows = rows.where(F.col("size") < characters // 10)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "text", "label"])
        rows = rows[rows["size"].cumsum() <= characters]
        net = fit([t.encode() for t in rows["text"]], rows["label"].to_numpy())
        return pd.DataFrame({"net": [pickle.dumps(net)]})

    found = rows.groupBy(F.lit(0).alias("all")).applyInPandas(run, "net binary").first()
    return pickle.loads(found["net"]) if found else fit([], np.zeros(0))


def score_quality(docs: DataFrame, net: ConvNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for each row: the probability, from 0 to 1, that the text is good.

    Null and empty texts are scored as an empty text; repeated rows get equal
    scores up to float rounding; no other column is read.
    """
    keyed = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return map_batches(keyed, "doc_id long, score double",
                       lambda batch: [batch.column("doc_id"), pa.array(net.probabilities(texts(batch, "text")))])


def keep_good(docs: DataFrame, net: ConvNet, keep_from: float = KEEP_FROM, text_col: str = "text") -> DataFrame:
    """The rows whose text scores at least ``keep_from``, with all their columns."""
    return filter_batches(docs, lambda batch: (net.probabilities(texts(batch, text_col)) >= keep_from).tolist())


def network_for(spark: SparkSession, root: str) -> ConvNet:
    """A network fitted on the labelled documents that aren't held out."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return train(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"),
                 labels.where(~is_held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    scored = score_quality(spark.read.parquet(f"{root}/documents.parquet"), network_for(spark, root))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
