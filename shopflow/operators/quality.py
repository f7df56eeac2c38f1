"""Data-quality operators: key audits, validation with quarantine, de-duplication, upserts.

Spark's Parquet tables have no enforced keys, so key constraints become
audits (which keys are held by more than one row) and validation steps that
route rejected rows to a quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.partitions import partitions_for
from shopflow.operators.dimensions import latest_shoppers


def key_violations(df: DataFrame, keys: list[str], count_name: str = "rows",
                   distinct_name: str = "distinct_rows") -> DataFrame:
    """Every key held by two or more rows, with its row count and distinct-row count.

    A distinct count of 1 means the key only has exact repeats.
    """
    others = [c for c in df.columns if c not in keys]
    whole = F.struct(*[F.col(c) for c in others]) if others else F.lit(1)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name), F.count_distinct(whole).alias(distinct_name))
        .where(F.col(count_name) >= 2)
    )


def validate_lines(lines: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with the first failed check as ``reason`` (null for an accepted line).

    Checks in order: 'unknown_invoice', 'unknown_product' (null or not in the
    catalogue), 'bad_qty' (null, zero or negative), then 'duplicate': of k
    rows equal in every column that pass the other checks, k - 1 get it.
    Copies pass or fail the other checks together, so they are numbered first.
    One shuffle by invoice serves the numbers and the join with the invoices.
    """
    cols = lines.columns
    known_inv = (
        invoices.select("invoice_id").repartition(partitions_for(invoices), "invoice_id")
        .distinct().withColumn("_inv", F.lit(True))
    )
    known_prod = products.select("product_id", F.lit(True).alias("_prod")).distinct()
    copies = Window.partitionBy("invoice_id", *[c for c in cols if c != "invoice_id"]).orderBy("invoice_id")
    reason = (
        F.when(F.col("_inv").isNull(), F.lit("unknown_invoice"))
        .when(F.col("_prod").isNull(), F.lit("unknown_product"))
        .when(F.col("qty").isNull() | (F.col("qty") <= 0), F.lit("bad_qty"))
        .when(F.col("_copy") > 1, F.lit("duplicate"))
    )
    return (
        lines.repartition(partitions_for(lines), "invoice_id")
        .withColumn("_copy", F.row_number().over(copies))
        .join(known_inv, "invoice_id", "left")
        .join(known_prod, "product_id", "left")
        .select(*cols, reason.alias("reason"))
    )


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert a customer export into a dimension holding the latest version per id.

    New ids are inserted, ids with a newer version are updated, and ids
    absent from the export are kept as they are.
    """
    incoming = updates.select(*current.columns) if current is not None else updates
    combined = incoming if current is None else current.unionByName(incoming)
    return latest_shoppers(combined)


def sales_facts(lines: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales fact rows keyed by 'invoice-line', and the rows rejected for a shared key.

    From the distinct lines with a product: price_per_unit is the list price
    with the cents dropped, total_price = qty x price_per_unit. A key held by
    several distinct rows keeps none of them; they are returned as rejects.
    """
    distinct = lines.where(F.col("product_id").isNotNull()).distinct()
    keyed = distinct.withColumn(
        "sales_id", F.concat(F.col("invoice_id").cast("string"), F.lit("-"), F.col("line_no").cast("string"))
    )
    per_key = keyed.groupBy("sales_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.any_value(F.struct("invoice_id", "product_id", "qty")).alias("_row"),
    )
    unique = per_key.where(F.col("_n") == 1).select("sales_id", "_row.*")
    priced = unique.join(products.select("product_id", "price"), "product_id", "left")
    unit = F.col("price").cast("bigint")
    facts = priced.select(
        "sales_id",
        F.col("invoice_id").cast("string").alias("order_id"),
        "product_id",
        unit.alias("price_per_unit"),
        (F.col("qty").cast("bigint") * unit).alias("total_price"),
    )
    rejected = keyed.join(per_key.where(F.col("_n") > 1).select("sales_id"), "sales_id", "left_semi")
    return facts, rejected


def delete_where(df: DataFrame, condition) -> DataFrame:
    """Rows for which ``condition`` is not true; rows where it is unknown (null) stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))
