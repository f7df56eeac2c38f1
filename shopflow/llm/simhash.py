"""Group near-duplicate documents by SimHash fingerprints.

Each bit of a fingerprint is the majority vote of the hashes of a text's word shingles, so like
texts differ in few bits. Fingerprints are cut into blocks: two that differ in at most `bits` bits
agree on all but `bits` blocks, so joining on every choice of the others finds each close pair.
Bit distances are then checked, and chains of links form groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import components, saved

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 5
#: A block with more fingerprints is compared piece by piece, each pair of pieces on its own.
PIECE = 2048


def _fingerprint(text: str | None, size: int) -> int:
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(size))) if len(words) > size else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """`docs` plus `_print`, the 64-bit fingerprint of the whole text as a long.

    ASCII letters are lower-cased and words are split at ASCII white space. A text of fewer than
    `size` words is one shingle; without words, or null, the fingerprint is zero.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, size) for t in texts], dtype="int64")

    return docs.withColumn("_print", fingerprint(F.col(text)))


def _block_masks(bits: int, blocks: int) -> list[int]:
    """Masks of every choice of `blocks - bits` blocks, as signed 64-bit numbers."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(parts, blocks - bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints as all close pairs would, one fewer than each group has."""
    if len(prints) == 2:
        a, b = int(prints[0]), int(prints[1])
        return [(a, b)] if ((a ^ b) & (2**64 - 1)).bit_count() <= bits else []
    links, rest = [], prints
    while len(rest):
        todo, rest = [rest[-1]], rest[:-1]
        while todo and len(rest):
            at = todo.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= bits
            if near.any():
                links += [(int(at), int(x)) for x in rest[near]]
                todo += list(rest[near])
                rest = rest[~near]
    return links


def close_links(prints: DataFrame, bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links `a`, `b` between the distinct fingerprints in `_print` that connect all close pairs.

    Fingerprints that share a block meet in pieces of bounded size, and each pair of pieces gives
    only the links that span its groups, so a large group of near copies gives no square of links.
    """
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("_print").bitwiseAND(F.lit(m).cast("long"))
                              .alias("key")) for i, m in enumerate(_block_masks(bits, blocks))))
    keyed = prints.select("_print", F.explode(keys).alias("k")).select("k.mask", "k.key", "_print")
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("_n")).where("_n > 1")
    pieces = F.ceil(F.col("_n") / PIECE).cast("int")
    mine = F.pmod(F.xxhash64("_print"), pieces).cast("int")
    met = (
        keyed.join(sizes, ["mask", "key"])
        .select("mask", "key", "_print", mine.alias("_i"),
                F.explode(F.sequence(F.lit(0), pieces - 1)).alias("_j"))
        .groupBy("mask", "key", F.least("_i", "_j").alias("_i"), F.greatest("_i", "_j").alias("_j"))
        .agg(F.collect_list("_print").alias("prints"))
        .where(F.size("prints") > 1)
    )

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def link(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _spanning_links(np.asarray(g), bits)]
                          for g in groups], dtype=object)

    return met.select(F.explode(link("prints")).alias("l")).select("l.a", "l.b").distinct()


def group_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, bits: int = MAX_BITS,
                      blocks: int = BLOCKS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document; a component is its smallest doc_id.

    Documents with equal fingerprints, repeated rows among them, are one node. A null doc_id never
    names a component unless no other id is in it.
    """
    marked = saved(fingerprints(docs.select("doc_id", "text"), size).drop("text"))
    prints = marked.groupBy("_print").agg(F.min("doc_id").alias("_first"))
    linked = components(close_links(prints.select("_print"), bits, blocks))
    of = prints.join(linked.withColumnRenamed("node", "_print"), "_print", "left").withColumn(
        "component", F.coalesce("component", "_print"))
    named = of.groupBy("component").agg(F.min("_first").alias("component_id"))
    groups = of.join(named, "component").select("_print", "component_id")
    return marked.join(groups, "_print").select(
        "doc_id", F.lpad(F.lower(F.hex("_print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near copies: that with the smallest doc_id.

    Rows that repeat both the doc_id and the text of another are copies too. Texts without words are
    not copies of one another here and stay, as do rows without a doc_id. Where rows share a doc_id
    but not a group, they all stay unless each is a copy of an earlier document.
    """
    groups = saved(group_near_copies(
        docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")), size, bits))
    ids = groups.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.every(F.col("doc_id") != F.col("component_id")).alias("copy"))
    copies = ids.where("copy").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = ids.where("n > 1 and not copy").select("doc_id")
    # Few rows repeat, so only their texts are compared.
    once = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    again = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns)
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))
