"""Top-of-group picks that Spark can limit before the shuffle.

``row_number``/``rank`` filters over a window are planned with a partial
window-group limit: each map task keeps only the few leading rows per key
before rows move, so a key holding millions of rows costs a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Keep the first row of each ``key`` group by ``order``.

    A ``row_number() == 1`` filter is planned with a partial window-group limit
    before the shuffle, so only a few rows per map task and key are moved.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_items_per_day(df: DataFrame, day: str | Column, item: str) -> DataFrame:
    """The most frequent ``item`` of each day, keeping all ties.

    n counts non-null items, so a null item counts 0 and only shows on a day
    without any item. The rank filter keeps a few rows per day and map task
    before the shuffle.
    """
    counted = df.groupBy((F.col(day) if isinstance(day, str) else day).alias("day"), item).agg(
        F.count(item).alias("n")
    )
    w = Window.partitionBy("day").orderBy(F.col("n").desc())
    return (
        counted.withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .select("day", item)
    )


def last_two_gap(df: DataFrame, key: str, order_col: Column, date_col: Column) -> DataFrame:
    """Days between the dates of each key's two latest rows; 0 on one day, null for one row.

    ``row_number() <= 2`` lets Spark keep two rows per key in each map task
    before shuffling, so a key with millions of rows moves two rows per task.
    """
    w = Window.partitionBy(key).orderBy(F.col("_o").desc())
    top2 = (
        df.select(key, order_col.alias("_o"), date_col.alias("_d"))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= 2)
    )
    return top2.groupBy(key).agg(
        F.datediff(
            F.max(F.when(F.col("_rn") == 1, F.col("_d"))),
            F.max(F.when(F.col("_rn") == 2, F.col("_d"))),
        ).alias("days_elapsed")
    )


def rows_below(df: DataFrame, value: str, buckets: int | None = None) -> DataFrame:
    """(value, below): for each distinct value, how many rows have a smaller one; nulls are smallest.

    Values are cut into ranges at quantiles. Each range counts its own, and the rows of all lower
    ranges are added, so no task sees all values.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.col(value).cast("double")
    counted = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    cuts = sorted(set(counted.select(number.alias("_v")).approxQuantile("_v", [i / n for i in range(1, n)], 0.001))) \
        if n > 1 else []
    # Rounding to a double keeps the order of values, so equal ones share a range.
    bucket = F.when(number.isNull(), -1).otherwise(F.size(F.filter(
        F.array(*map(F.lit, cuts)).cast("array<double>"), lambda c: c <= number)))
    before = Window.partitionBy("_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = counted.withColumn("_b", bucket).withColumn("_local", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    lower = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    offsets = local.groupBy("_b").agg(F.sum("_n").alias("_n")).select(
        "_b", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), "_b").select(value, (F.col("_local") + F.col("_off")).alias("below"))
