"""Jobs over the smallest tables and the odd-rows copy equal their reference SQL."""

import pytest

from marquee.plans import (
     features,
)

from helpers import duck


def test_event_log_round_trip_and_retry(spark, tiny_root, tmp_path):
    from marquee.sources.eventlog import append_events, read_events
    from marquee.sources.tables import SCHEMAS, read_table

    events = read_table(spark, tiny_root, "feedback_events")
    folder = str(tmp_path / "log")
    assert append_events(events, folder, batch_id=1)
    assert not append_events(events, folder, batch_id=1)  # a retried batch is not stored twice
    # A made-up corrupt line dropped into the folder is skipped on read.
    (tmp_path / "log" / "batch=1" / "junk.json").write_text('\n{"event_seq": \nnot json\n')
    back = read_events(spark, folder, SCHEMAS["feedback_events"])
    assert back.count() == events.count()
    assert sorted(map(tuple, back.drop("meta").collect()), key=str) == sorted(
        map(tuple, events.drop("meta").collect()), key=str)


def test_ingest_writes_typed_links_and_reuses_tables(spark, odd_root, tmp_path):
    from marquee.plans.ingest import ingest_raw_tables

    out = str(tmp_path / "typed")
    ingest_raw_tables(spark, odd_root, out=out).count()
    links = spark.read.parquet(f"{out}/links")
    assert dict(links.dtypes)["imdbId"] == "bigint" and dict(links.dtypes)["tmdbId"] == "bigint"
    raw = duck(odd_root, "SELECT movieId, tmdbId FROM links")
    bad = raw[~raw["tmdbId"].fillna("").str.strip().str.fullmatch(r"[0-9]+")]["movieId"].tolist()
    got = {r.movieId: r.tmdbId for r in links.collect()}
    assert all(got[m] is None for m in bad)
    before = sorted(p.name for p in (tmp_path / "typed" / "ratings").iterdir())
    ingest_raw_tables(spark, odd_root, out=out).count()  # an existing table is reused, not rewritten
    assert sorted(p.name for p in (tmp_path / "typed" / "ratings").iterdir()) == before


def test_ingest_fails_on_missing_column(spark, tmp_path):
    from marquee.plans.ingest import ingest_raw_tables
    from marquee.sources.tables import MissingColumnError

    root = tmp_path / "raw"
    # Made-up tables: ratings lack the rating column.
    spark.createDataFrame([(1, 2, 3)], "userId long, movieId long, timestamp long").write.parquet(
        str(root / "ratings.parquet"))
    for name, schema in [("movies", "movieId long, title string, genres string"),
                         ("tags", "userId long, movieId long, tag string, timestamp long"),
                         ("links", "movieId long, imdbId string, tmdbId string")]:
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    with pytest.raises(MissingColumnError, match="rating"):
        ingest_raw_tables(spark, str(root))


def test_csv_ingest_and_views(spark, tmp_path):
    from marquee.plans.ingest import ingest_csv, read_csv_tables, register_views

    # Made-up CSV export one folder below the given root; links carry junk ids.
    folder = tmp_path / "export" / "ml"
    folder.mkdir(parents=True)
    (folder / "ratings.csv").write_text("userId,movieId,rating,timestamp\n1,10,4.0,100\n1,11,2.5,101\n2,12,5.0,102\n")
    (folder / "movies.csv").write_text('movieId,title,genres\n10,"Heat, The (1995)",Action|Crime\n11,Up (2009),Animation\n')
    (folder / "links.csv").write_text("movieId,imdbId,tmdbId\n10,0113277, 949 \n11,tt1049413,n/a\n")
    got = ingest_csv(spark, str(tmp_path / "export")).orderBy("movieId").collect()
    assert [(r.movieId, r.title) for r in got] == [(10, "Heat, The (1995)"), (11, "Up (2009)")]
    tables = read_csv_tables(spark, str(tmp_path / "export"))
    assert {r.movieId: (r.imdbId, r.tmdbId) for r in tables["links"].collect()} == {10: (113277, 949), 11: (None, None)}
    assert tables["tags"].count() == 0
    register_views(spark, tables)
    assert spark.sql("SELECT count(*) AS n FROM v_ratings_enriched").first().n == 2
