import os

import numpy as np
import pytest

from marquee.llm.convnet import CHUNK, ConvNet, chunks_of, fit
from marquee.llm.quality import KEEP_FROM, document_quality, keep_good, score_quality


def test_chunks_cover_the_text_to_its_end():
    for n in (0, 1, CHUNK - 1, CHUNK, CHUNK + 1, 5 * CHUNK + 3):
        text = os.urandom(n).replace(b"\0", b"x")
        chunks = chunks_of(text)
        assert len(chunks[-1].tobytes().rstrip(b"\0")) > 0 or not n
        rebuilt = chunks[0].tobytes() + b"".join(c[32:].tobytes() for c in chunks[1:])
        assert rebuilt.rstrip(b"\0") == text


def test_network_equals_filter_by_filter_evaluation():
    rng = np.random.default_rng(0)
    net = ConvNet(rng.normal(size=(256, 2)), rng.normal(size=(16, 3)), rng.normal(size=3), rng.normal(size=4),
                  np.array([1.0, 0.5, 0.25, 0.1]))
    text = bytes(rng.integers(1, 256, 700).tolist())
    scores = []
    for chunk in chunks_of(text):
        highest = [max(float(net.embedding[chunk[i:i + 8]].ravel() @ net.filters[:, f]) for i in range(0, CHUNK - 7, 2))
                   for f in range(3)]
        scores.append(float(np.tanh(np.array(highest) + net.bias) @ net.out[:3] + net.out[3]))
    logit = np.mean(scores) + 0.5 * min(scores) + 0.25 * max(scores) + 0.1
    assert np.allclose(net.probabilities([b"", text, text])[1:], 1 / (1 + np.exp(-logit)))


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = document_quality(spark, root).toPandas()
    labels = spark.read.parquet(f"{root}/labels.parquet").toPandas()
    assert len(got) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert got.score.between(0, 1).all() and (got.predicted == (got.score >= 0.3)).all()
    unseen = got[got.held_out].merge(labels.dropna(), on="doc_id")
    assert (unseen.predicted == unseen.quality).mean() > 0.97
    assert (unseen[unseen.quality == 1].predicted == 1).mean() > 0.98
    assert (unseen[unseen.quality == 0].predicted == 0).mean() > 0.9


def test_odd_rows(frame):
    net = fit([b"good " * 9, b"#### " * 9], np.array([1, 0]), steps=30)
    rows = [(1, None, 1), (2, "", 1), (3, "good good", 1), (3, "good good", 1), (4, "#" * 400_000, 1)]
    docs = frame(rows, "doc_id long, text string, score int")
    scores = {}
    for r in score_quality(docs, net).collect():
        assert 0 <= r.score <= 1 and scores.setdefault(r.doc_id, r.score) == pytest.approx(r.score)
    assert scores[1] == pytest.approx(scores[2]) and scores[3] > scores[4]
    kept = keep_good(docs, net)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [d for d, *_ in rows if scores[d] >= KEEP_FROM]
    assert score_quality(docs.where("false"), net).collect() == []
    assert np.allclose(fit([], np.zeros(0)).probabilities([b"x"]), 0.5)
