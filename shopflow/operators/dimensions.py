"""Dimension resolution: one current row per customer and one current price per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHOPPER_COLUMNS = ("customer_id", "full_name", "birth_date", "registered_date", "updated_at")


def latest_shoppers(shoppers: DataFrame) -> DataFrame:
    """One row per customer_id: the newest version of the exported customer.

    The newest version has the latest ``updated_at`` (a null counts as oldest);
    ties go to the smallest full_name (nulls last), then the earliest birth_date
    and registered_date (nulls last). Values are kept exactly as stored.

    Written as a ``min_by`` aggregate so Spark combines map-side before the
    shuffle: a customer with many versions never lands whole in one task.
    """
    ranked = shoppers.select(
        *SHOPPER_COLUMNS,
        F.struct(
            F.col("updated_at").isNull().alias("u_null"),
            F.coalesce(-F.unix_micros("updated_at"), F.lit(0)).alias("u_neg"),
            F.col("full_name").isNull().alias("n_null"),
            F.coalesce(F.col("full_name"), F.lit("")).alias("name"),
            F.col("birth_date").isNull().alias("b_null"),
            F.coalesce(F.col("birth_date"), F.lit("1970-01-01").cast("date")).alias("birth"),
            F.col("registered_date").isNull().alias("r_null"),
            F.coalesce(F.col("registered_date"), F.lit("1970-01-01").cast("date")).alias("reg"),
        ).alias("_rank"),
    )
    row = F.struct(*[F.col(c) for c in SHOPPER_COLUMNS if c != "customer_id"])
    return (
        ranked.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min_by(row, F.col("_rank")).alias("_row"))
        .select("customer_id", "_row.*")
    )


def latest_prices(price_changes: DataFrame) -> DataFrame:
    """Latest non-null new price per product: latest changed_at, ties to the larger change_id.

    Repeated deliveries of one change_id carry equal values, so they cannot
    change the winner and need no separate de-duplication.
    """
    return (
        price_changes.where(F.col("new_price").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.max_by(
                F.struct("new_price", "changed_at"), F.struct("changed_at", "change_id")
            ).alias("_latest")
        )
        .select(
            "product_id",
            F.col("_latest.new_price").alias("new_price"),
            F.col("_latest.changed_at").alias("price_changed_at"),
        )
    )
