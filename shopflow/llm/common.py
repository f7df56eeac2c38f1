"""Helpers shared by the corpus operators: word splitting, lineage cuts, link components."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_words(text: Column) -> Column:
    """Words between white space, as an array; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def boxed(docs: DataFrame, *apart: str) -> DataFrame:
    """The columns named, and all others in one column `_rest`, where no name can clash."""
    rest = [docs[c].alias(c) for c in docs.columns if c not in apart]
    return docs.select(*apart, F.struct(*rest, F.lit(0).alias("_")).alias("_rest"))


def unboxed(df: DataFrame, columns: list[str], apart: tuple[str, ...], **new: Column) -> DataFrame:
    """`columns` as they were before `boxed`, apart from those given anew."""
    return df.select(*(
        (new[c] if c in new else F.col(c) if c in apart else F.col("_rest")[c]).alias(c)
        for c in columns))


def text_length(text: Column, changed: Column, columns: DataFrame) -> dict[str, Column]:
    """A new value for `n_chars`, where the table has it: the length of a changed text."""
    if "n_chars" not in columns.columns:
        return {}
    return {"n_chars": F.when(changed, F.length(text)).otherwise(F.col("_rest")["n_chars"])
            .cast(columns.schema["n_chars"].dataType)}


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, which a cluster sizes to its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables that `spark.checkpoint.dir` names.

    A local session without that setting gets a temporary folder. On a cluster the setting is
    required, because executors do not share local folders.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if folder is None:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links `a`, `b`; a component is its smallest node.

    Alternates two steps until nothing changes: link a node's larger neighbours to its smallest
    neighbour, then its smaller neighbours likewise. Each round is a grouped minimum and a join,
    so a node with very many links is never gathered in one place.
    """
    edges = saved(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = (
            both.where("v > u").join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        )
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        joined = large.join(lowest, "u")
        small = joined.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = saved(small.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
