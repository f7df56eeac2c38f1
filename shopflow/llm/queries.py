"""Corpus jobs over a folder that holds <table>.parquet for documents, pages and benchmark."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (decontamination, exact_dedup, language_id, line_dedup, mixing, page_text,
                          passage_dedup, quality_rules, simhash, url_filter, web_archive, whitening)
from shopflow.llm.common import saved, shared_folder

#: The site policy: which addresses a crawl allows and blocks, apart from the word rules.
ADDRESS_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in a ten-word passage of a benchmark item."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, folder, "benchmark"))
    return found.select("doc_id", "leak").select(
        "doc_id", "leak.n_words", "leak.n_hit",
        F.size("leak.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.url_rules(spark, ADDRESS_RULES)).drop("url")


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has, or nearly has."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.mark_lines(docs).select(
        "doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_dropped"),
        line_dedup.without_dropped(F.col("text")).alias("text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document repeat an earlier passage, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return passage_dedup.cut_repeats(docs).select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages as web archives, then read every record back through the index."""
    archive = f"{shared_folder(spark)}/archive-{uuid.uuid4()}"
    index = web_archive.write_archives(_table(spark, folder, "pages"), archive)
    return web_archive.read_records(index, archive, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = page_text.extract_texts(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.group_near_copies(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document, and whether it and its source are good enough to keep."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = saved(quality_rules.measure(docs).drop("text"))
    return quality_rules.judge(measured).select("doc_id", "quality.*", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the ids are held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = language_id.learn(docs.where("not held_out"))
    found = language_id.predict(docs.drop("lang"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"),
                        "language.score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix to weighted source shares takes."""
    docs = _table(spark, folder, "documents")
    sizes = saved(docs.select("doc_id", "source", mixing.text_size(F.col("text")).alias("size")))
    return mixing.plan_copies(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group with the same text stays."""
    docs = _table(spark, folder, "documents")
    digests = saved(docs.select("doc_id", exact_dedup.text_digest(F.col("text")).alias("text_sha256")))
    return exact_dedup.mark_copies(digests).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its first 32 principal components; `deviation` is null beyond a long."""
    white = whitening.whiten(_table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
