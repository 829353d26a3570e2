"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it set.  Similar texts get fingerprints that differ in few bits.

Close fingerprints are found by the pigeonhole principle.  Cut 64 bits into
``max_bits + 2`` blocks: two fingerprints that differ in at most ``max_bits``
bits agree on two whole blocks at least, so they meet in a join on a pair of
blocks, and the Hamming distance then decides.

A pair of blocks that very many different fingerprints share would make the
join quadratic.  At two bits, such crowded keys get an exact route of their own:
two fingerprints differ in at most two bits exactly if one lies
between them, at most one bit from each.  Every fingerprint names itself and
its one-bit neighbours among the bits outside of the shared blocks, and
fingerprints that name the same value are linked in a chain.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.batches import map_batches, texts
from marquee.llm.components import connected_components
from marquee.session import checkpoint_dir

SEED = 42
# Different fingerprints that may share a pair of blocks and still be compared with one another.
CROWDED = 64
# Shingles hashed at once; bounds the memory that a very long text needs.
CHUNK = 1 << 18


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles of UTF-8 ``text``, with A-Z lower-cased and ASCII white space between words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(stops), CHUNK):
        part = stops[i:i + CHUNK]
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + CHUNK], part)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(stops)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, digest, fp)``; ``fp`` holds the 64 bits as a signed long, ``digest`` tells texts under one id apart.

    Null and blank texts have fingerprint zero.
    """
    def hash_texts(batch: pa.RecordBatch) -> list:
        values = np.array([fingerprint(t, shingle_words) for t in texts(batch, "text")], np.uint64)
        return [batch.column("doc_id"), batch.column("digest"), pa.array(values.view(np.int64))]

    keyed = docs.select(docs[id_col].cast("long").alias("doc_id"), F.xxhash64(docs[text_col]).alias("digest"),
                        docs[text_col].alias("text"))
    return map_batches(keyed, "doc_id long, digest long, fp long", hash_texts)


def block_pairs(blocks: int) -> list[int]:
    """For each pair of blocks, a mask over its bits as a signed long."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]


def close_links(distinct: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` between ids of ``distinct (id, fp)`` that connect all fingerprints within ``max_bits`` bits.

    At two bits, fingerprints under crowded keys are linked through shared
    neighbours instead of pair by pair, which gives the same components.
    """
    masks = block_pairs(max_bits + 2)
    keyed = distinct.select("id", "fp", F.explode(F.array(*[
        F.struct(F.lit(m).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for m in masks])).alias("k"))
    keyed = keyed.select("id", "fp", "k.mask", "k.key")
    sizes = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keyed = keyed.join(sizes, ["mask", "key"]).checkpoint()

    few = keyed.where(F.col("n") <= crowded) if max_bits == 2 else keyed
    left, right = (few.select("mask", "key", F.col("id").alias(i), F.col("fp").alias(f)) for i, f in (("a", "fa"), ("b", "fb")))
    pairs = left.join(right, ["mask", "key"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits)).select("a", "b")
    if max_bits != 2:
        return pairs.distinct()

    many = keyed.where(F.col("n") > crowded)
    bits = F.array(F.lit(0), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    near = F.transform(F.filter(bits, lambda b: b.bitwiseAND(F.col("mask")) == 0), lambda b: b.bitwiseXOR(F.col("fp")))
    named = many.select("id", F.explode(near).alias("between")).distinct()
    chain = F.lag("id").over(Window.partitionBy("between").orderBy("id"))
    return pairs.union(named.select(chain.alias("a"), F.col("id").alias("b")).where("a is not null")).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str, crowded: int) -> DataFrame:
    """``(fp, doc_id, digest, group, component_id)`` per document.

    Fingerprints are the nodes, not ids, so different texts under one id don't
    join their groups.  ``group`` is the smallest fingerprint of a group.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(close_links(distinct.select(F.col("fp").alias("id"), "fp"), max_bits, crowded))
    labels = distinct.join(members.withColumnRenamed("id", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("group")).checkpoint()
    smallest = labels.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(labels.join(smallest, "group").select("fp", "group", "component_id"), "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text", crowded: int = CROWDED) -> DataFrame:
    """Groups of documents whose fingerprints are linked at ``max_bits`` or fewer differing bits.

    Returns ``doc_id, fingerprint, component_id`` per document: 16 hex digits,
    and the smallest id that is reachable over links.  Documents without words
    (null, empty or blank) have fingerprint zero and are linked like any
    other; repeated ids stay repeated, and each of their texts has the
    component of its own group; further columns are ignored.  Equal
    fingerprints count as one from the start, so a group of copies of any size
    adds one row to the joins.
    """
    return _grouped(docs, shingle_words, max_bits, id_col, text_col, crowded).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def first_of_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text", crowded: int = CROWDED) -> DataFrame:
    """One row of ``docs``, with all its columns, per group of near-duplicates: that with the smallest id.

    Where texts of one group share that id, one of them stays.  Rows without
    an id are left out.
    """
    grouped = _grouped(docs, shingle_words, max_bits, id_col, text_col, crowded)
    first = grouped.where("doc_id = component_id").groupBy("group", "doc_id").agg(F.min("digest").alias("digest"))
    chosen = (docs[id_col].cast("long") == first["doc_id"]) & (F.xxhash64(docs[text_col]) == first["digest"])
    return docs.join(first, chosen, "left_semi").dropDuplicates([id_col, text_col])


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
