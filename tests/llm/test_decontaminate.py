import random
import re
import time

import numpy as np

from marquee.llm.decontaminate import SeedIndex, find_leaks, greedy_tiles, without_leaks, words_of


def slow_tiles(p, t, least):
    """Greedy string tiling by comparing all pairs of places."""
    p, t, tiles = list(p), list(t), []
    while True:
        best = (0, 0, 0)
        for i in range(len(p)):
            for j in range(len(t)):
                n = 0
                while i + n < len(p) and j + n < len(t) and p[i + n] and p[i + n] == t[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return tiles
        tiles.append((i, j, n))
        p[i:i + n], t[j:j + n] = [0] * n, [0] * n


def test_tiles_equal_comparing_all_places():
    rng = random.Random(1)
    for _ in range(60):
        p = [rng.randint(1, 4) for _ in range(rng.randrange(3, 30))]
        t = [rng.randint(0, 4) for _ in range(rng.randrange(40))]
        assert greedy_tiles(np.array(p), np.array(t, np.int64), 3) == slow_tiles(p, t, 3)


def test_long_texts_that_repeat_a_few_words():
    rng = random.Random(2)
    phrase = np.tile([1, 2], 5000)
    few = np.array([rng.randint(1, 3) for _ in range(10000)])
    begun = time.monotonic()
    assert greedy_tiles(phrase, phrase[1:], 5) == [(1, 0, 9999)]
    assert sum(n for *_, n in greedy_tiles(few, few[::-1].copy(), 5)) > 8000
    text = "ha ho " * 5000
    assert SeedIndex([(1, text)], 5).coverage(text, 0.6) == [(1, 1.0, 1)]
    assert time.monotonic() - begun < 60


def test_words_are_runs_of_letters_digits_and_underscores():
    for text in ["", "A b_c, d-e\x0bf.", "«Été» à l’eau… 25°C — 漢字、かな Ⅷ ½", "İstanbul\u00a0x\u2003y\x85z"]:
        assert words_of(text) == [w.encode() for w in re.findall(r"\w+", text.lower())]


ITEM = [f"word{i}" for i in range(30)]


def test_leaks(frame):
    swapped = " ".join(["intro", *ITEM[15:], "middle", *ITEM[:15], "end"])
    half = " ".join(ITEM[:15])
    scattered = " x ".join(" ".join(ITEM[i:i + 4]) for i in range(0, 30, 4))
    docs = [(1, swapped, 0), (2, half, 0), (3, scattered, 0), (4, None, 0), (5, "", 0), (6, swapped, 0), (6, swapped, 0),
            (7, "filler " * 200_000 + ", ".join(ITEM).upper(), 0), (8, "too short", 0)]
    benchmark = frame([(1, " ".join(ITEM), 0), (2, None, 0), (3, "", 0), (4, "too short", 0), (5, " ".join(ITEM), 0)],
                      "item_id long, text string, doc_id int")
    docs = frame(docs, "doc_id long, text string, item_id int")
    for block_words in (10, 10**6):
        got = find_leaks(docs, benchmark, block_words=block_words).collect()
        assert sorted((r.doc_id, r.item_id, r.coverage) for r in got) == sorted(
            (d, i, 1.0) for d in (1, 6, 6, 7) for i in (1, 5))
        kept = without_leaks(docs, benchmark, block_words=block_words)
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 8]
    assert [(r.item_id, r.coverage) for r in find_leaks(docs.where("doc_id = 2"), benchmark, min_coverage=0.5).collect()] == [
        (1, 0.5), (5, 0.5)]


def test_texts_that_share_an_item_id_or_have_none(frame):
    texts = [" ".join(f"{c}{i}" for i in range(10)) for c in "abcd"]
    benchmark = frame([(0, texts[0]), (0, texts[1]), (None, texts[2]), (None, texts[3]), (0, texts[0])],
                      "item_id long, text string")
    docs = frame([*enumerate(texts), (4, " and ".join(texts)), (5, "none of them")], "doc_id long, text string")
    for block_words in (1, 10**6):
        got = [(r.doc_id, str(r.item_id)) for r in find_leaks(docs, benchmark, block_words=block_words).collect()]
        assert sorted(got) == [(0, "0"), (1, "0"), (2, "None"), (3, "None"), (4, "0"), (4, "0"), (4, "None"), (4, "None")]
        assert [r.doc_id for r in without_leaks(docs, benchmark, block_words=block_words).collect()] == [5]


def test_empty_tables(frame):
    some = frame([(1, "a b c d e f g")], "doc_id long, text string")
    none = frame([], "item_id long, text string")
    assert find_leaks(some, none).collect() == [] and without_leaks(some, none).count() == 1
    assert find_leaks(some.where("false"), some.withColumnRenamed("doc_id", "item_id")).collect() == []


def test_item_that_repeats_itself_is_covered_by_repeats_alone():
    refrain = "row row row your boat"
    index = SeedIndex([(1, f"{refrain} {refrain} gently down the stream")], 5)
    assert index.coverage(f"{refrain} and {refrain}", 0.5) == [(1, 10 / 14, 2)]
    assert index.coverage(refrain, 0.5) == []
