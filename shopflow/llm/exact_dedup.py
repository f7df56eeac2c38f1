"""Keep one of all documents with the same text.

The first pass enters every text's hash into a Bloom filter and keeps the bits that were hit more
than once. The second pass looks each row up there: only rows whose bits are all set may have a copy,
and only they are shuffled by their digest. All other rows pass straight through.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import boxed, saved, unboxed

#: Bits in a block of the filter, as `bitmap_construct_agg` packs them.
BLOCK_BITS = 1 << 15
BITS_PER_ROW = 16
#: The filter is broadcast, so it stays within 128 MB. Beyond 67 million rows it gets fuller, and
#: more rows without a copy are compared by digest; results do not change.
MAX_BLOCKS = 1 << 15
#: A group with a larger share of all rows than one in this many is looked up without a shuffle.
HOT_GROUPS = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, A-Z lower-cased, as lower-case hex; a null text counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lowered, 256)


def _places(digest: Column, blocks: int) -> tuple[Column, Column, Column]:
    """Block of the filter and the two bits in it that stand for a digest."""
    bits = F.xxhash64(digest, F.lit(1))
    return (F.pmod(F.xxhash64(digest), F.lit(blocks)), F.pmod(bits, F.lit(BLOCK_BITS)),
            F.pmod(F.shiftright(bits, 32), F.lit(BLOCK_BITS)))


def repeated_bits(digests: DataFrame, blocks: int) -> DataFrame:
    """(block, bitmap) with the bits that more than one row of `text_sha256` hits."""
    block, first, second = _places(F.col("text_sha256"), blocks)
    hits = digests.select(block.alias("block"), F.explode(F.array_distinct(F.array(first, second))).alias("bit"))
    repeated = hits.groupBy("block", "bit").agg(F.count("*").alias("n")).where("n > 1")
    return repeated.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    return F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1


def mark_copies(rows: DataFrame) -> DataFrame:
    """`rows` with `keep_id`, `group_size` and `kept`; they need `doc_id` and `text_sha256`.

    Of rows with equal digests, the one with the largest doc_id is kept, and its id is their keep_id.
    A row without a doc_id is kept only if none in its group has one. Of rows that share that largest
    doc_id as well, one is kept. Columns named like the new ones are replaced. An empty table gives an
    empty result. `rows` is read three times, so save it first if it is costly to make.
    """
    columns = [c for c in rows.columns if c not in ("keep_id", "group_size", "kept")]
    apart = ("doc_id", "text_sha256")
    packed = boxed(rows.select(*columns), *apart)
    n = packed.count()
    blocks = min(MAX_BLOCKS, 1 + n * BITS_PER_ROW // BLOCK_BITS)
    block, first, second = _places(F.col("text_sha256"), blocks)
    tested = (
        packed.withColumn("block", block)
        .join(F.broadcast(repeated_bits(packed, blocks)), "block", "left")
        .withColumn("maybe", F.coalesce(_is_set(F.col("bitmap"), first) & _is_set(F.col("bitmap"), second),
                                        F.lit(False)))
        .drop("block", "bitmap")
    )
    maybe = saved(tested.where("maybe").withColumn("row", F.monotonically_increasing_id()))
    groups = saved(maybe.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("group_size")))
    # Fewer than HOT_GROUPS groups can be that large, so they fit in every task.
    hot = F.broadcast(groups.where(F.col("group_size") * HOT_GROUPS > n))
    others = maybe.join(hot, "text_sha256", "left_anti").join(groups, "text_sha256")
    grouped = maybe.join(hot, "text_sha256").unionByName(others)

    def out(df: DataFrame, keep_id: Column, size: Column, kept: Column) -> DataFrame:
        df = df.withColumns({"_keep_id": keep_id, "_size": size, "_kept": kept})
        return unboxed(df, [*columns, "keep_id", "group_size", "kept"], apart,
                       keep_id=F.col("_keep_id"), group_size=F.col("_size"), kept=F.col("_kept"))

    return out(grouped, F.col("best.doc_id"), F.col("group_size"), F.col("row") == F.col("best.row")).unionByName(
        out(tested.where("not maybe"), F.col("doc_id"), F.lit(1).cast("long"), F.lit(True)))


def drop_copies(docs: DataFrame) -> DataFrame:
    """`docs` without the documents whose text another one has too; see `mark_copies`."""
    apart = ("doc_id", "text")
    rows = boxed(docs, *apart).withColumn("text_sha256", text_digest(F.col("text")))
    return unboxed(mark_copies(rows).where("kept"), docs.columns, apart)
