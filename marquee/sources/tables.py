"""Typed reads of the raw tables.

Each raw table has a declared schema.  A read selects and casts exactly the
declared columns, so Parquet scans prune everything else, and it fails with a
clear message when a required column is missing instead of silently filling
zeros downstream.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAP_SS = T.MapType(T.StringType(), T.StringType())

SCHEMAS: dict[str, T.StructType] = {
    "ratings": T.StructType([
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]),
    "movies": T.StructType([
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "links": T.StructType([
        T.StructField("movieId", T.LongType()),
        T.StructField("imdbId", T.StringType()),
        T.StructField("tmdbId", T.StringType()),
    ]),
    "tags": T.StructType([
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]),
    "feedback_events": T.StructType([
        T.StructField("event_seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("meta", MAP_SS),
    ]),
    "app_log_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("log", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "app_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("interaction_type", T.StringType()),
        T.StructField("ts_unix", T.LongType()),
        T.StructField("watch_ms", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("rating_value", T.DoubleType()),
        T.StructField("device", T.StringType()),
        T.StructField("locale", T.StringType()),
        T.StructField("time_of_day_bucket", T.StringType()),
        T.StructField("metadata", MAP_SS),
    ]),
    "poster_fetches": T.StructType([
        T.StructField("movieId", T.LongType()),
        T.StructField("tmdbId", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("poster_path", T.StringType()),
    ]),
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]),
}

# A second rating history with its own feedback, kept for measuring retrieval quality.
SCHEMAS |= {"taste_ratings": SCHEMAS["ratings"], "taste_feedback_events": SCHEMAS["feedback_events"],
            "taste_log_lines": SCHEMAS["app_log_lines"]}


class MissingColumnError(ValueError):
    """A table lacks a column that a job requires."""


def require_columns(df: DataFrame, columns, table: str = "table") -> None:
    """Raise MissingColumnError when any of ``columns`` is absent from ``df``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnError(f"{table} is missing required column(s): {', '.join(missing)}")


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    require_columns(df, schema.fieldNames(), table)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of raw table ``name`` stored as ``<root>/<name>.parquet``."""
    return conform(spark.read.parquet(table_path(root, name)), SCHEMAS[name], name)


def read_stored(spark: SparkSession, path: str, kind: str = "parquet") -> DataFrame | None:
    """A stored table, or None when there is nothing at ``path``; any other failure is raised."""
    try:
        return spark.read.format(kind).load(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_optional(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Like read_table, but an absent table yields an empty typed frame."""
    try:
        raw = spark.read.parquet(table_path(root, name))
    except AnalysisException:
        return spark.createDataFrame([], SCHEMAS[name])
    return conform(raw, SCHEMAS[name], name)


# Accepted spellings of interaction columns, canonical name first.
INTERACTION_ALIASES = {
    "user_idx": ["user_idx", "user", "user_id"],
    "item_idx": ["item_idx", "item", "item_id"],
    "confidence": ["confidence", "conf", "weight"],
    "timestamp": ["timestamp", "ts"],
}
# Values used when an optional column is absent.
INTERACTION_DEFAULTS = {"confidence": 1.0, "timestamp": 0}
CANDIDATE_LIST_ALIASES = {
    "items": ["items", "candidates", "item_ids"],
    "scores": ["scores", "v2_scores", "candidate_scores"],
    "sources": ["sources", "v2_sources", "candidate_sources"],
}


def resolve_aliases(df: DataFrame, aliases: dict[str, list[str]], defaults: dict | None = None,
                    table: str = "table") -> DataFrame:
    """Rename the first present spelling of each column to its canonical name.

    A column without any present spelling takes its default when one is given
    and otherwise fails with MissingColumnError.
    """
    defaults = defaults or {}
    present = set(df.columns)
    renames, missing = {}, []
    out = df
    for name, spellings in aliases.items():
        found = next((s for s in spellings if s in present), None)
        if found is None:
            if name in defaults:
                out = out.withColumn(name, F.lit(defaults[name]))
            else:
                missing.append(name)
        elif found != name:
            renames[found] = name
    if missing:
        raise MissingColumnError(f"{table} is missing required column(s): {', '.join(missing)}")
    return out.withColumnsRenamed(renames) if renames else out


def conform_interactions(df: DataFrame, table: str = "interactions") -> DataFrame:
    """User-supplied interactions as ``user_idx, item_idx, confidence, timestamp`` (weight 1.0, time 0 by default)."""
    out = resolve_aliases(df, INTERACTION_ALIASES, INTERACTION_DEFAULTS, table)
    return out.select(F.col("user_idx").cast("int"), F.col("item_idx").cast("int"),
                      F.col("confidence").cast("double"), F.col("timestamp").cast("long"))
