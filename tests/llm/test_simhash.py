import random

import xxhash

from marquee.llm.components import connected_components
from marquee.llm.simhash import close_links, fingerprint, near_duplicates


def slow_fingerprint(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    """Smallest reachable id per id, by comparing every pair."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_equals_bit_by_bit_count():
    for text in ["", " \n", "One", "a b", "a b c", "Été à LA plage\x0bavec des amis", "x y z " * 50, "A B c d e"]:
        assert fingerprint(text.encode(), 3) == slow_fingerprint(text, 3)


def test_groups_equal_comparing_all_pairs(frame):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    docs = [(0, None, "x"), (1, "", "x"), (2, " \t", "x"), (3, "short", "x"), (3, "short", "x")]
    for i in range(90):
        copy = base[i % 12].split()
        for _ in range(i % 4):
            copy[rng.randrange(120)] = rng.choice(words)
        docs.append((10 + i, " ".join(copy), "x"))
    got = near_duplicates(frame(docs, "doc_id long, text string, component_id string")).collect()
    prints = {d: slow_fingerprint(t or "", 3) for d, t, _ in docs}
    assert len(got) == len(docs)
    assert {r.doc_id: r.fingerprint for r in got} == {d: f"{f:016x}" for d, f in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == slow_components(prints)
    assert len({r.component_id for r in got}) < len(prints)


def test_crowded_keys_lose_no_link(frame):
    rng = random.Random(3)
    prints = {}
    for i in range(160):
        near = rng.choice(list(prints.values())) if prints and i % 8 else rng.getrandbits(64)
        for _ in range(rng.randrange(4)):
            near ^= 1 << rng.randrange(64)
        if near not in prints.values():
            prints[i] = near
    signed = [(i, f - (1 << 64) if f >> 63 else f) for i, f in prints.items()]
    distinct = frame(signed, "id long, fp long")
    for crowded in (1, 5, 1000):
        members = {r.id: r.component for r in connected_components(close_links(distinct, 2, crowded)).collect()}
        assert {i: members.get(i, i) for i in prints} == slow_components(prints)


def test_components_of_a_long_chain_and_odd_links(frame):
    rows = [(i, i + 1) for i in range(1, 60)] + [(100, 100), (None, 5), (205, 201), (201, 205), (205, 201)]
    got = {r.id: r.component for r in connected_components(frame(rows, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 201: 201, 205: 201}


def test_empty_table(frame):
    assert near_duplicates(frame([], "doc_id long, text string")).collect() == []
