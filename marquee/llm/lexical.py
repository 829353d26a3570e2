"""Ranked lexical search with geometrically blocked posting lists.

Documents are searched in segments that fit a task's memory.  Within a
segment every query term has a posting list, cut into blocks of similar
documents.  A block's summary holds, for each term, the largest impact that
the term has in any of its documents, so the summary's score is never below
that of a document in the block.  A query opens its blocks from the highest
such bound down, and stops where the bound falls below its k-th best score:
what is skipped can't belong to the result.

Segments need no shuffle, and a term that is in every document is spread over
all of them.  Only the best documents of each task are brought together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Everything in ASCII but letters and digits separates terms.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Text bytes that are split into terms at a time.
TEXT_BYTES = 1 << 23
# Different terms of the queries that are searched together, and documents times terms of a segment.
QUERY_TERMS = 4096
SEGMENT_CELLS = 1 << 24
# Documents in a block, about, and directions by which their similarity is judged.
BLOCK = 32
DIRECTIONS = 16


@dataclass(frozen=True)
class Postings:
    """Occurrences of a vocabulary in some texts: text ``row`` holds term number ``term`` ``count`` times."""

    lengths: np.ndarray
    row: np.ndarray
    term: np.ndarray
    count: np.ndarray


def postings(texts: pa.Array, vocabulary: pa.Array) -> Postings:
    """Split ``texts`` into terms, with only A-Z lower-cased, and count those of the vocabulary; a null text has none."""
    words = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    row, word = pc.list_parent_indices(words).to_numpy(), words.flatten()
    real = pc.not_equal(word, "").to_numpy(zero_copy_only=False)
    term = pc.fill_null(pc.index_in(word, vocabulary), -1).to_numpy(zero_copy_only=False)
    known = real & (term >= 0)
    place, count = np.unique(row[known].astype(np.int64) * len(vocabulary) + term[known], return_counts=True)
    return Postings(np.bincount(row[real], minlength=len(texts)), *np.divmod(place, max(1, len(vocabulary))), count)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds one text or about ``TEXT_BYTES`` of them."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // TEXT_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


class Segment:
    """Posting lists of some documents in blocks with summaries.

    ``impacts`` has a row per document and a column per term; ``together[t]``
    lists the terms of all queries that hold term ``t``, the only ones that its summaries need.
    """

    def __init__(self, impacts: np.ndarray, together: list[np.ndarray]) -> None:
        self.impacts = impacts
        directions = np.random.default_rng(0).normal(size=(impacts.shape[1], DIRECTIONS)).astype(np.float32)
        self.sketch = impacts.astype(np.float32) @ directions
        self.sketch /= np.linalg.norm(self.sketch, axis=1)[:, None] + 1e-9
        self.lists = [self._blocks(np.flatnonzero(column), terms) for column, terms in zip(impacts.T, together)]

    def _blocks(self, docs: np.ndarray, terms: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Documents of each block, and the blocks' summaries over ``terms``: each joins the most similar of some documents."""
        if not len(docs):
            return [], np.zeros((0, len(terms)), np.int64)
        centre = (self.sketch[docs] @ self.sketch[docs[::BLOCK]].T).argmax(axis=1)
        order = np.argsort(centre, kind="stable")
        docs, starts = docs[order], np.flatnonzero(np.diff(centre[order], prepend=-1))
        return np.split(docs, starts[1:]), np.maximum.reduceat(self.impacts[np.ix_(docs, terms)], starts, axis=0)

    def search(self, terms: np.ndarray, weights: np.ndarray, together: list[np.ndarray], best: Best, ids: np.ndarray) -> int:
        """Add the segment's documents to ``best``, and return how many blocks were skipped."""
        blocks, bounds = [], []
        for term in terms:
            documents, summaries = self.lists[term]
            blocks += documents
            bounds.append(summaries[:, np.searchsorted(together[term], terms)] @ weights)
        bounds = np.concatenate(bounds)
        order, opened, step = np.argsort(-bounds, kind="stable"), 0, 4
        scored = np.zeros(len(self.impacts), bool)
        while opened < len(order) and bounds[order[opened]] >= best.least():
            chosen = [b for b in order[opened:opened + step] if bounds[b] >= best.least()]
            docs = np.unique(np.concatenate([blocks[b] for b in chosen]))
            docs = docs[~scored[docs]]
            scored[docs] = True
            best.add(self.impacts[np.ix_(docs, terms)] @ weights, ids[docs])
            opened, step = opened + len(chosen), 2 * step
        return len(order) - opened


class Best:
    """The ``k`` documents with the highest scores above 0 so far, ties to the smaller id."""

    def __init__(self, k: int) -> None:
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The lowest score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enters = scores >= self.least()
        scores, ids = np.concatenate([self.scores, scores[enters]]), np.concatenate([self.ids, ids[enters]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def corpus_counts(docs: DataFrame, vocabulary: pa.Array) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and documents that hold each term of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 2, np.int64)
        for part in slices(batches):
            found = postings(part.column("text"), vocabulary)
            total[:-2] += np.bincount(found.term, minlength=len(vocabulary))
            total[-2:] += (found.lengths > 0).sum(), found.lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["term", "n"])

    summed = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros(len(vocabulary) + 2, np.int64)
    for row in summed.collect():
        found[row["term"]] = row["n"]
    return int(found[-2]), int(found[-1]), found[:-2]


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold, in thousandths."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts_of(found: Postings, documents: int, words: int, terms: int) -> np.ndarray:
    """Impact of every term in every document: it grows with the count, and less so in long documents."""
    matrix = np.zeros((len(found.lengths), terms), np.int32)
    length = 10 + 90 * found.lengths * documents // max(1, words)
    matrix[found.row, found.term] = 10 ** 9 * found.count // (1000 * found.count + 8 * length[found.row])
    return matrix


def search_block(docs: DataFrame, queries: list[tuple[int | None, list[str]]], k: int) -> DataFrame:
    """``item_id, query, rank, doc_id, score`` for a bounded list of queries, each an id and its different terms."""
    vocabulary = pa.array(sorted({t for _, terms in queries for t in terms}), pa.string())
    place = {t: i for i, t in enumerate(vocabulary.to_pylist())}
    documents, words, holding = corpus_counts(docs, vocabulary)
    weights = np.array([term_weight(documents, int(n)) for n in holding], np.int64)
    asked = [np.array(sorted(place[t] for t in terms), np.int64) for _, terms in queries]
    with_term: list[list[np.ndarray]] = [[] for _ in place]
    for terms in asked:
        for term in terms:
            with_term[term].append(terms)
    together = [np.unique(np.concatenate(lists)) for lists in with_term]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in asked]
        size = max(1, SEGMENT_CELLS // len(vocabulary))
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def search() -> None:
            ids, impacts = (np.concatenate(parts) for parts in zip(*waiting))
            segment = Segment(impacts, together)
            for terms, found in zip(asked, best):
                segment.search(terms, weights[terms], together, found, ids)
            waiting.clear()

        for part in slices(batches):
            for start in range(0, part.num_rows, size):
                rows = part.slice(start, size)
                impacts = impacts_of(postings(rows.column("text"), vocabulary), documents, words, len(vocabulary))
                if waiting and sum(len(ids) for ids, _ in waiting) + len(impacts) > size:
                    search()
                waiting.append((rows.column("doc_id").to_numpy(), impacts))
        if waiting:
            search()
        found = [np.concatenate(parts) for parts in zip(*((np.full(len(b.ids), q), b.ids, b.scores) for q, b in enumerate(best)))]
        items = pa.array([item for item, _ in queries], pa.int64()).take(pa.array(found[0]))
        yield pa.RecordBatch.from_arrays([items, *map(pa.array, found)], names=["item_id", "query", "doc_id", "score"])

    found = docs.where("doc_id is not null").mapInArrow(run, "item_id long, query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "query", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, query_terms: int = QUERY_TERMS) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``item_id, query, rank, doc_id, score``.

    ``docs`` has ``doc_id, text`` and ``queries`` has ``item_id, text``; further
    columns are ignored.  Only scores above 0 count, and ties go to the
    smaller id.  Null and empty texts hold no terms: as queries they find
    nothing.  Queries that share an id, or have none, get a list each, told
    apart by ``query``.  Each row of ``docs`` is a document; without an id it
    counts in the statistics, but can't be found.

    Queries are taken in blocks of up to ``query_terms`` different terms (one
    query may have more), and each block reads the documents twice.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    terms = F.array_distinct(F.filter(F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                                              SEPARATORS), lambda t: t != ""))
    results, block, known = [], [], set()

    def search() -> None:
        first = sum(n for _, n in results)
        results.append((search_block(docs, block, k).withColumn("query", F.col("query") + first), len(block)))

    asked = queries.select(F.col("item_id").cast("long"), terms.alias("terms")).where(F.size("terms") > 0)
    for item, words in asked.toLocalIterator():
        if block and len(known.union(words)) > query_terms:
            search()
            block, known = [], set()
        block.append((item, words))
        known.update(words)
    if block:
        search()
    found = docs.sparkSession.createDataFrame([], "item_id long, query long, rank int, doc_id long, score long")
    for result, _ in results:
        found = found.union(result)
    return found


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_search(docs, items).drop("query")
