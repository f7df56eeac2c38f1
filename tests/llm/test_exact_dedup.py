"""Exact deduplication against plain grouping. All texts are made up."""

import hashlib
import os
import string
from collections import defaultdict

from pyspark.sql import functions as F

from shopflow.llm import exact_dedup, queries

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest()].append(doc_id)
    return {digest: (max((i for i in ids if i is not None), default=None), len(ids)) for digest, ids in groups.items()}


def check(found, rows):
    groups, kept = expected(rows), defaultdict(int)
    assert len(found) == len(rows)
    for r in found:
        assert (r.keep_id, r.group_size) == groups[r.text_sha256]
        assert not r.kept or r.doc_id == r.keep_id
        kept[r.text_sha256] += r.kept
    assert set(kept) == set(groups) and set(kept.values()) == {1}


def test_every_document_of_a_folder(spark):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{DATA}/documents.parquet").collect()]
    found = queries.exact_copies(spark, DATA)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    check(found.collect(), rows)


def test_nulls_repeated_rows_and_a_hot_group(spark):
    rows = [(1, "Äb C"), (2, "Äb c"), (3, "äb c"), (None, "Äb C"), (None, None), (None, ""), (4, "x" * 100_000),
            (5, "X" * 100_000), (6, "one"), (6, "one"), (6, "ONE")]
    rows += [(100 + i, "The same") for i in range(3000)] + [(9000 + i, f"text {i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    digests = docs.select("doc_id", exact_dedup.text_digest(F.col("text")).alias("text_sha256"), F.lit(1).alias("row"))
    check(exact_dedup.mark_copies(digests).collect(), rows)


def test_filter_spares_most_rows_without_a_copy(spark):
    digests = spark.range(20_000).select(F.sha2(F.when(F.col("id") < 50, 0).otherwise(F.col("id")).cast("string"), 256)
                                         .alias("text_sha256"))
    bits = exact_dedup.repeated_bits(digests, 10)
    assert 2 <= bits.agg(F.sum(F.bitmap_count("bitmap"))).first()[0] < 6000


def test_drop_copies_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a", 5, "x", 0), (2, "A", 6, "y", 0), (3, None, 7, "z", 0)],
                                 "doc_id long, text string, row int, text_sha256 string, kept int")
    out = exact_dedup.drop_copies(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(2, "A", 6, "y", 0), (3, None, 7, "z", 0)]
    assert not exact_dedup.drop_copies(docs.where("false")).count()
