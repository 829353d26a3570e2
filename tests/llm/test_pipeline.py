import re

import corpus_pipeline
from corpus_pipeline import STAGES, drop_near_duplicates
from marquee.llm.simhash import near_duplicates


def test_stages_on_odd_documents(spark, odd_root, tmp_path):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet")
    columns, ids, counts = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}, [docs.count()]
    for name, stage in STAGES:
        stage(spark, docs, odd_root).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns and {r.doc_id for r in docs.select("doc_id").collect()} <= ids
        counts.append(docs.count())
        if name == "personal_data":
            before = spark.read.parquet(str(tmp_path / "benchmark_leaks"))
            mails = {m for r in before.collect() for m in re.findall(r"\S+@mail\d+\.example\.com", r.text or "")}
            texts = " ".join(r.text or "" for r in docs.collect())
            assert mails and not any(m in texts for m in mails)
    start, good, distinct, clean, private, mixed = counts
    assert start > good > distinct > clean == private and mixed > 0.8 * clean


def test_one_document_of_each_group_stays(frame, spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(3, text, "a"), (1, text, "b"), (1, text, "b"), (2, "other words here", "c"), (2, "same id, new text", "d"),
            (None, "no id", "e"), (7, None, "f"), (8, "", "g")]
    kept = drop_near_duplicates(spark, frame(rows, "doc_id long, text string, component_id string"), "")
    assert sorted(r.component_id for r in kept.collect()) == ["b", "c", "d", "e", "f"]


def test_texts_that_share_an_id_are_grouped_apart(frame, spark):
    own, copied, other = (" ".join(f"{c}{i}" for i in range(200)) for c in "pqr")
    rows = [(5, own, "a"), (9, own, "b"), (5, copied, "c"), (2, copied, "d"), (5, other, "e"), (6, other.upper(), "f")]
    docs = frame(rows, "doc_id long, text string, digest string")
    assert sorted(r.digest for r in drop_near_duplicates(spark, docs, "").collect()) == ["a", "d", "e"]
    groups = sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert groups == [(2, 2), (5, 2), (5, 5), (5, 5), (6, 5), (9, 5)]


def test_run_stores_every_stage(monkeypatch, spark, tiny_root):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("one", lambda s, d, r: d.where("doc_id < 50")),
                                                    ("two", lambda s, d, r: d.where("doc_id >= 10"))])
    assert corpus_pipeline.run(spark, tiny_root).count() == 40
