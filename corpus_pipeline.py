"""Turns raw documents into a training corpus.

Each stage takes the documents that the one before it kept and returns
documents with the same columns.  ``run`` stores every stage's result as
Parquet before the next one reads it, so a failed stage can start again from
stored rows and no plan spans two stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontaminate import without_leaks
from marquee.llm.mixing import LANGUAGE_TARGETS, draw_mix
from marquee.llm.pii import replace_pii
from marquee.llm.quality import keep_good, network_for
from marquee.llm.simhash import first_of_groups
from marquee.session import checkpoint_dir

# Secret from which surrogates for personal data are drawn; set your own for a corpus that leaves the house.
SURROGATE_KEY = "corpus"


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality network accepts."""
    return keep_good(docs, network_for(spark, root))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates.

    Rows without an id can't be told apart by it and stay.  Different texts
    under one id are different documents, each in the group of its own text.
    """
    return first_of_groups(docs).select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that give away no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with surrogates for personal data and their new lengths."""
    return replace_pii(docs, SURROGATE_KEY).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn so that languages meet their target shares of tokens; several draws of one are several rows."""
    return draw_mix(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")), LANGUAGE_TARGETS)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("language_mix", mix_languages),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The finished corpus from the documents under ``root``; stages are stored beside the session's checkpoints."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
