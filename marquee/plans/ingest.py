"""Typed ingest of the raw rating tables.

Ratings, movies, tags and links are read with their declared types (a
missing required column fails the job), links' external ids are parsed to
longs, and the tables are written as Parquet tables.  The job returns the
enriched ratings view: every ratings row joined to its movie's title and
genres, exactly as stored.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marquee.functions.columns import parse_decimal_long
from marquee.sources.outputs import output_folder
from marquee.sources.tables import SCHEMAS, MissingColumnError, read_table

RAW_TABLES = ("ratings", "movies", "tags", "links")


def typed_links(links: DataFrame) -> DataFrame:
    """imdbId and tmdbId as longs; anything but a plain decimal integer after trimming is null."""
    return links.select("movieId", parse_decimal_long("imdbId").alias("imdbId"),
                        parse_decimal_long("tmdbId").alias("tmdbId"))


def typed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    tables = {name: read_table(spark, root, name) for name in RAW_TABLES}
    tables["links"] = typed_links(tables["links"])
    return tables


# Tables that must be present in a CSV export; the others are read when found.
REQUIRED_CSV = ("ratings", "movies")


def _list_dirs(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [root] + [st.getPath().toString() for st in fs.listStatus(path) if st.isDirectory()]


def _csv_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def find_csv_folder(spark: SparkSession, root: str) -> str:
    """``root`` or the first folder directly under it that holds ``ratings.csv``."""
    for folder in _list_dirs(spark, root):
        if _csv_exists(spark, os.path.join(folder, "ratings.csv")):
            return folder
    raise FileNotFoundError(f"no ratings.csv in {root} or the folders directly under it")


def read_csv_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Typed CSV read (header, quoted fields, fail fast on a bad value) of an export folder.

    Links' ids are read as text and parsed to longs afterwards, so a junk id
    becomes null instead of failing the read.
    """
    folder = find_csv_folder(spark, root)
    tables = {}
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.csv")
        if not _csv_exists(spark, path):
            if name in REQUIRED_CSV:
                raise FileNotFoundError(path)
            tables[name] = spark.createDataFrame([], SCHEMAS[name])
            continue
        header = spark.read.option("header", True).csv(path).columns
        missing = [c for c in SCHEMAS[name].fieldNames() if c not in header]
        if missing:
            raise MissingColumnError(f"{name} is missing required column(s): {', '.join(missing)}")
        tables[name] = (spark.read.schema(SCHEMAS[name]).option("header", True).option("escape", '"')
                        .option("mode", "FAILFAST").csv(path))
    tables["links"] = typed_links(tables["links"])
    return tables


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose the raw tables to SQL under their names, plus ``v_ratings_enriched``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    enrich_ratings(tables["ratings"], tables["movies"]).createOrReplaceTempView("v_ratings_enriched")


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings inner-joined to movies on movieId; a movie listed twice yields two rows."""
    return ratings.join(movies.select("movieId", "title", "genres"), "movieId").select(
        "userId", "movieId", "rating", "timestamp", "title", "genres")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], out: str, reuse: bool = True) -> dict[str, str]:
    """Write each table under ``out``; with ``reuse`` an existing table is kept as it is."""
    paths = {}
    for name, df in tables.items():
        path = os.path.join(out, name)
        if not (reuse and _exists(spark, path)):
            df.write.parquet(path)
        paths[name] = path
    return paths


def ingest_raw_tables(spark: SparkSession, root: str, out: str | None = None, reuse: bool = True) -> DataFrame:
    """Typed ingest: the four tables are stored in ``out`` or a new folder, and the view reads them back."""
    paths = write_tables(spark, typed_tables(spark, root), output_folder(spark, out, "raw"), reuse)
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    return enrich_ratings(tables["ratings"], tables["movies"])


def ingest_csv(spark: SparkSession, root: str, out: str | None = None, reuse: bool = True) -> DataFrame:
    """As :func:`ingest_raw_tables`, for a folder of CSV exports (ratings.csv, movies.csv, ...)."""
    paths = write_tables(spark, read_csv_tables(spark, root), output_folder(spark, out, "raw"), reuse)
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    return enrich_ratings(tables["ratings"], tables["movies"])


ENRICHED_RATINGS_SQL = """
SELECT r.userId, r.movieId, r.rating, r."timestamp", m.title, m.genres
FROM ratings r JOIN movies m ON r.movieId = m.movieId"""
