"""Finds documents that contain benchmark passages, also when sentences changed places.

Greedy string tiling covers a benchmark item with its longest matches in a
document, none of which overlap.  The covered share of the item's words says
how much of it the document gives away, in whatever order.

Documents and items first meet over shared seeds: runs of ``min_match`` words.
Only documents that share a seed with an item are tiled, and only around the
seeds, since a tile is never shorter.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import filter_batches, map_batches

MIN_MATCH = 5
MIN_COVERAGE = 0.6
# Benchmark words that one pass over the documents looks for; larger benchmarks take several passes.
BLOCK_WORDS = 2_000_000

# Splitting bytes is several times faster than matching words, which matters as all texts are read in full.
_OTHER_MARKS = re.compile(r"[^\w\x00-\x7f]+")
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() or c == ord("_") else 32 for c in range(256))
_BASE = 0x9E3779B97F4A7C15 | 1


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and underscores."""
    text = (text or "").lower()
    if not text.isascii():
        text = _OTHER_MARKS.sub(" ", text)
    return text.encode().translate(_SPACED).split()


def window_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` word ids."""
    if len(ids) < size:
        return np.zeros(0, np.uint64)
    n, out = len(ids) - size + 1, np.zeros(len(ids) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + ids[k:k + n].astype(np.uint64)
    return out


def common_runs(pattern: np.ndarray, text: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """``(-length, start in pattern, start in text)`` of all common runs of ``size`` words or more that can't be made longer.

    Both arrays end in a 0, and word id 0 matches nothing.  Running Karp-Rabin:
    equal hashes of ``size`` words find the places where runs may begin.
    """
    hashes = window_hashes(text, size)
    order = np.argsort(hashes, kind="stable")
    wanted = window_hashes(pattern, size)
    first, last = (np.searchsorted(hashes[order], wanted, side) for side in ("left", "right"))
    begins_p, begins_t = [], []
    for i in np.flatnonzero(first < last).tolist():
        j = order[first[i]:last[i]]
        # A run that could begin one word earlier is found there.
        j = j[(text[j - 1] != pattern[i - 1]) | (pattern[i - 1] == 0) | (j == 0)]
        begins_p.append(np.full(len(j), i))
        begins_t.append(j)
    if not begins_p:
        return []
    i, j = np.concatenate(begins_p), np.concatenate(begins_t)
    length, growing = np.zeros(len(i), np.int64), np.arange(len(i))
    while len(growing):
        word = pattern[i[growing] + length[growing]]
        growing = growing[(word > 0) & (word == text[j[growing] + length[growing]])]
        length[growing] += 1
    return [run for run in zip((-length).tolist(), i.tolist(), j.tolist()) if -run[0] >= size]


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles ``(start in pattern, start in text, length)``: longest common runs first, without overlaps.

    The length of the runs that are looked for starts high and halves until it
    reaches ``min_match``.  Each pass finds its runs once and marks them from
    the longest down; of a run that a tile has cut, the free pieces go on.
    Ties go to the earliest place.  Word id 0 matches nothing.
    """
    pattern, text = np.append(pattern, 0), np.append(text, 0)
    tiles: list[tuple[int, int, int]] = []
    size = max(min_match, len(pattern) // 2)
    while np.count_nonzero(pattern) >= min_match:
        runs = common_runs(pattern, text, size)
        heapify(runs)
        while runs:
            length, i, j = heappop(runs)
            free = (pattern[i:i - length] > 0) & (text[j:j - length] > 0)
            if free.all():
                tiles.append((i, j, -length))
                pattern[i:i - length] = text[j:j - length] = 0
                continue
            edges = np.flatnonzero(np.diff(free, prepend=False, append=False)).tolist()
            for start, stop in zip(edges[::2], edges[1::2]):
                if stop - start >= size:
                    heappush(runs, (start - stop, i + start, j + start))
        if size == min_match:
            break
        size = max(min_match, size // 2)
    return tiles


class SeedIndex:
    """Benchmark items as word ids, and where their seeds are.

    Items are told apart by their position, so several texts may share an
    item id or have none.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], min_match: int) -> None:
        self.min_match = min_match
        self.ids: dict[bytes, int] = {}
        self.items: list[tuple[int | None, np.ndarray]] = []
        self.seeds: dict[int, set[int]] = defaultdict(set)
        for place, (item_id, text) in enumerate(items):
            tokens = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)], np.int64)
            self.items.append((item_id, tokens))
            for h in window_hashes(tokens, min_match).tolist():
                self.seeds[h].add(place)
        self.hashes = np.sort(np.fromiter(self.seeds, np.uint64, len(self.seeds)))

    def coverage(self, text: str | None, least: float) -> list[tuple[int | None, float, int]]:
        """``(item id, covered share, tiles)`` of the items that ``text`` covers to at least ``least``."""
        words = words_of(text)
        tokens = np.fromiter(map(self.ids.get, words, repeat(0)), np.int64, len(words))
        known = np.flatnonzero(tokens)
        if len(known) < self.min_match or not len(self.hashes):
            return []
        # Runs of known words only; a run begins where min_match known words stand in a row.
        starts = known[:len(known) - self.min_match + 1]
        starts = starts[known[self.min_match - 1:] - starts == self.min_match - 1]
        values = np.zeros(len(starts), np.uint64)
        for k in range(self.min_match):
            values = values * np.uint64(_BASE) + tokens[starts + k].astype(np.uint64)
        at = np.minimum(np.searchsorted(self.hashes, values), len(self.hashes) - 1)
        hit = self.hashes[at] == values
        places = defaultdict(list)
        for start, value in zip(starts[hit].tolist(), values[hit].tolist()):
            for place in self.seeds[value]:
                places[place].append(start)
        found = []
        for place, begins in sorted(places.items()):
            item_id, pattern = self.items[place]
            tiles = greedy_tiles(pattern, self._around(tokens, begins, len(pattern) // self.min_match), self.min_match)
            covered = sum(n for *_, n in tiles) / len(pattern)
            if covered >= least:
                found.append((item_id, covered, len(tiles)))
        return found

    def _around(self, tokens: np.ndarray, begins: list[int], most_tiles: int) -> np.ndarray:
        """The words under the seeds, with a 0 wherever the text was left out.

        An item has room for ``most_tiles`` tiles, so of one stretch no more repeats than that can matter.
        """
        inside = (np.array(begins)[:, None] + np.arange(self.min_match)).ravel()
        inside = np.unique(inside)
        stretches = np.split(inside, np.flatnonzero(np.diff(inside) > 1) + 1)
        repeats = Counter(tuple(tokens[s].tolist()) for s in stretches)
        return np.array([w for stretch, n in repeats.items() for w in (*stretch, 0) * min(n, most_tiles)], np.int64)


def benchmark_blocks(benchmark: DataFrame, min_match: int, block_words: int = BLOCK_WORDS):
    """Seed indexes that hold the whole benchmark, each of about ``block_words`` words at most."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    block, size = [], 0
    for item_id, text in rows.orderBy("item_id", "text").toLocalIterator():
        if block and size + len(text) // 5 > block_words:
            yield SeedIndex(block, min_match)
            block, size = [], 0
        block.append((item_id, text))
        size += len(text) // 5
    if block:
        yield SeedIndex(block, min_match)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH, min_coverage: float = MIN_COVERAGE,
               id_col: str = "doc_id", text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Benchmark items in documents: ``doc_id, item_id, coverage, tiles``, one row per document and item.

    ``benchmark`` has ``item_id`` and ``text``; different texts are different
    items, also where they share an id or have none.  Words are compared without
    case and punctuation.  Items of fewer than ``min_match`` words are too
    common to prove anything and never match; null and empty texts neither
    leak nor are leaked.  Repeated documents repeat their rows, and further
    columns are ignored.  Documents are read once per block of the benchmark
    and not shuffled.
    """
    schema = "doc_id long, item_id long, coverage double, tiles int"
    keyed = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))

    def search(index: SeedIndex) -> DataFrame:
        def run(batch: pa.RecordBatch) -> list:
            rows = [(d, *leak) for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for leak in index.coverage(t, min_coverage)]
            return list(zip(*rows)) if rows else [[]] * 4

        return map_batches(keyed, schema, run)

    found = docs.sparkSession.createDataFrame([], schema)
    for n, index in enumerate(benchmark_blocks(benchmark, min_match, block_words)):
        found = found.union(search(index)) if n else search(index)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH, min_coverage: float = MIN_COVERAGE,
                  text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents that cover no benchmark item to ``min_coverage`` or more, with all their columns."""
    def clean(index: SeedIndex):
        return lambda batch: [not index.coverage(t, min_coverage) for t in batch.column(text_col).to_pylist()]

    for index in benchmark_blocks(benchmark, min_match, block_words):
        docs = filter_batches(docs, clean(index))
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that the documents contain."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
