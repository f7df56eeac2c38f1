"""Mix sources to target weights by systematic sampling.

Every source gets a share of the total size by weight, but never more than a fixed multiple of
what it has. Documents then line up within their source, each worth target / size copies, and a
document is emitted once for every integer that the running sum of copies crosses. One offset per
source shifts the line, so no document is favoured. Runs over the same rows agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.common import boxed, saved, unboxed

ROWS_PER_SLOT = 50_000


def text_size(text: Column) -> Column:
    """Words of a text, counted in one pass; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1),
                   max_repeat: int = 3) -> DataFrame:
    """(source, source_size, target): the total size shared by weight, each capped, per source.

    Sources take the weights in turn, in order of their name, null last. With the sources sorted by
    how soon they reach their cap, the common rate is the first one at which the next is not full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_w", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
        .withColumn("_cap", max_repeat * F.col("source_size").cast("double"))
        .withColumn("_full_at", F.col("_cap") / F.col("_w"))
    )
    by_cap = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rate = (
        (F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
        / F.sum("_w").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    )
    rated = sources.withColumn("_rate", rate).withColumn(
        "_rate", F.min(F.when(F.col("_rate") <= F.col("_full_at"), F.struct("_full_at", "_rate")))
        .over(every)["_rate"])
    return rated.select("source", "source_size", F.coalesce(
        F.least("_cap", F.col("_w") * F.col("_rate")), F.lit(0.0)).alias("target"))


def plan_copies(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1),
                max_repeat: int = 3, seed: int = 7) -> DataFrame:
    """`sizes` (doc_id, source, size) plus source_size, target and `copies` to take of each row.

    Within a source, documents line up by size, so that each stretch of the line holds like sizes
    and the taken total comes near its target. The running sum has three levels: the size classes
    of a source, bounded slots of a class by hash of the id, then the rank in the slot. A source with
    a third of all rows is spread over as many slots as it needs.
    """
    targets = source_targets(sizes, weights, max_repeat)
    slots = F.greatest(F.lit(1), F.ceil(F.lit(sizes.count() / ROWS_PER_SLOT))).cast("bigint")
    placed = sizes.withColumn("_class", F.floor(F.log2(F.col("size") + 1) * 8)).withColumn(
        "_slot", F.pmod(F.xxhash64("doc_id"), slots))
    slot = ["source", "_class", "_slot"]

    def rows_before(part: list[str], order: str) -> Column:
        line = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(line), F.lit(0))

    counts = placed.groupBy(*slot).agg(F.count("*").alias("_n"))
    classes = (
        counts.groupBy("source", "_class").agg(F.sum("_n").alias("_n"))
        .withColumn("_earlier", rows_before(["source"], "_class"))
        .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .select(F.col("source").alias("_s"), F.col("_class").alias("_c"), "_earlier",
                "source_size", "target")
    )
    offsets = (
        counts.withColumn("_before", rows_before(["source", "_class"], "_slot"))
        .join(classes, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_class") == F.col("_c")))
        .select(*(F.col(c).alias(f"_o{c}") for c in slot),
                (F.col("_earlier") + F.col("_before")).alias("_before"), "source_size", "target")
    )
    rank = F.row_number().over(Window.partitionBy(*slot).orderBy("size", "doc_id"))
    same = [F.col(c).eqNullSafe(F.col(f"_o{c}")) for c in slot]
    line = placed.withColumn("_rank", rank).join(offsets, same[0] & same[1] & same[2])
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shift = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1_000_000)) / 1_000_000.0
    upto = F.col("_before") + F.col("_rank")
    crossed = F.floor(upto * each + shift) - F.floor((upto - 1) * each + shift)
    return line.select(*sizes.columns, "source_size", "target", F.least(
        crossed, F.lit(max_repeat)).cast("bigint").alias("copies"))


def mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeat: int = 3) -> DataFrame:
    """Documents repeated as often as the mix takes them, with their columns as they came.

    Rows that share a doc_id count as one document, sized by its longest text, and are all emitted
    as often as that document is. Rows without a doc_id count as one more document.
    """
    sizes = saved(
        docs.select("doc_id", "source", text_size(F.col("text")).alias("size"))
        .groupBy("doc_id").agg(F.max(F.struct("size", "source")).alias("_m"))
        .select("doc_id", "_m.source", "_m.size")
    )
    copies = plan_copies(sizes, weights, max_repeat).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    taken = boxed(docs, "doc_id").join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
    return unboxed(taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))),
                   docs.columns, ("doc_id",))
