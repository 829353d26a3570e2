import math
import os
import re
from collections import Counter

import numpy as np

from marquee.llm import lexical
from marquee.llm.lexical import benchmark_search, ranked_search

UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def brute_force(docs, queries, k=10):
    """(item_id, rank, doc_id, score) by scoring every document for every query."""
    counts = [(i, Counter(words(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in queries:
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(words(text)) if c[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def rows(table):
    return sorted(((r.item_id, r["rank"], r.doc_id, r.score) for r in table.collect()), key=str)


def test_all_documents(spark, data_dir):
    for size in ("sf0.01", "odd"):
        root = os.path.join(data_dir, size)
        docs, items = ([tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").select(key, "text").collect()]
                       for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
        assert rows(benchmark_search(spark, root)) == brute_force(docs, items)


def test_small_segments_and_query_blocks_change_nothing(frame, monkeypatch):
    rng = np.random.default_rng(1)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 40), p=(p := 1 / np.arange(1, 61)) / p.sum())) for _ in range(400)]
    docs = [(i, texts[i % 370]) for i in range(400)]
    queries = [(i, " ".join(rng.choice(vocabulary, 5))) for i in range(20)]
    expected = brute_force(docs, queries, 7)
    monkeypatch.setattr(lexical, "SEGMENT_CELLS", 1500)
    monkeypatch.setattr(lexical, "TEXT_BYTES", 300)
    tables = frame(docs, "doc_id long, text string"), frame(queries, "item_id long, text string")
    assert rows(ranked_search(*tables, 7, query_terms=12)) == expected
    assert rows(ranked_search(*tables, 7)) == expected


def test_blocks_below_the_kth_score_are_skipped():
    rng = np.random.default_rng(2)
    topic = np.arange(4000) % 40
    impacts = np.where(rng.random((4000, 80)) < 0.1, rng.integers(1, 50, (4000, 80)), 0).astype(np.int32)
    impacts[np.arange(4000), topic] = impacts[np.arange(4000), topic + 40] = 900
    terms, together = np.array([3, 43]), [np.arange(80)] * 80
    best = lexical.Best(10)
    skipped = lexical.Segment(impacts, together).search(terms, np.array([2, 3]), together, best, np.arange(4000))
    scores = impacts[:, [3, 43]].astype(int) @ [2, 3]
    assert best.ids.tolist() == sorted(range(4000), key=lambda i: (-scores[i], i))[:10] and skipped > 10


def test_odd_rows(frame):
    docs = [(1, "Ärger ärger A-B a_b"), (2, None), (3, ""), (4, "... !"), (None, "a b"), (5, "a b"), (5, "a b"), (6, "É É Ω"), (7, "a " * 5000)]
    queries = [(1, "A"), (1, "Ä"), (None, "ärger b"), (2, None), (3, "--"), (4, "é"), (5, "É Ω missing"), (6, "a b a B")]
    docs_table = frame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    items = frame([(*q, 1) for q in queries], "item_id long, text string, doc_id int")
    assert rows(ranked_search(docs_table, items)) == brute_force(docs, queries)
    assert ranked_search(docs_table.where("false"), items).collect() == ranked_search(docs_table, items.where("false")).collect() == []
