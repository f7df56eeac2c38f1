"""Keeping invoice totals and the catalogue current from batches of changes.

Each operator is a pure function from a table and a batch of changes to the
new table: rows no change touches pass through unchanged. Only the invoices
a change touches are revalued, and each is revalued from all of its lines, so
the result never depends on the order in which changes arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.dimensions import latest_prices

LINE_KEY = ("invoice_id", "line_no", "product_id", "qty")


def patch_values(
    df: DataFrame, key: str, column: str, patches: dict, unmatched: str = "keep"
) -> DataFrame:
    """Set ``column`` to fixed values on the rows whose ``key`` is in ``patches``.

    The patches become a literal map evaluated per row, so no join or shuffle
    is needed. Other rows keep their value (``unmatched='keep'``) or, as an
    update without an ELSE branch would leave them, become null ('null').
    """
    dtype = df.schema[column].dataType
    lookup = F.create_map(*[x for k, v in patches.items() for x in (F.lit(k), F.lit(v).cast(dtype))])
    hit = F.map_contains_key(lookup, F.col(key))
    other = F.col(column) if unmatched == "keep" else F.lit(None).cast(dtype)
    value = F.when(hit, F.element_at(lookup, F.col(key))).otherwise(other)
    return df.withColumn(column, value.cast(dtype))


def _line_value(qty: Column, price: Column) -> Column:
    """qty x price, where a null qty or price adds 0."""
    return F.coalesce(qty * price, F.lit(0))


def _valued_by_invoice(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Sum of qty x price per invoice id; unknown products and null prices add 0."""
    term = _line_value(F.col("qty"), F.col("price"))
    return (
        lines.join(prices.select("product_id", "price"), "product_id", "left")
        .groupBy("invoice_id")
        .agg(F.sum(term).cast("decimal(38,2)").alias("line_total"))
    )


def recompute_totals(invoices: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every invoice's value from its lines at list price; 0 for an invoice without lines."""
    valued = _valued_by_invoice(lines, products)
    return invoices.select("invoice_id").join(valued, "invoice_id", "left").select(
        "invoice_id", F.coalesce(F.col("line_total"), F.lit(0)).cast("decimal(38,2)").alias("line_total")
    )


def total_audit(invoices: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Invoices whose stored total is missing or differs from their lines at list price."""
    recomputed = recompute_totals(invoices, lines, products)
    return (
        invoices.select("invoice_id", F.col("total").alias("stored_total"))
        .join(recomputed, "invoice_id")
        .where(F.col("stored_total").isNull() | (F.col("stored_total") != F.col("line_total")))
        .select(
            "invoice_id", "stored_total", "line_total",
            (F.col("line_total") - F.col("stored_total")).cast("decimal(38,2)").alias("difference"),
        )
    )


def _revalue(invoices: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Replace the totals of the invoices in ``new_totals`` (invoice_id, line_total)."""
    return invoices.join(new_totals, "invoice_id", "left").select(
        "invoice_id", "invoice_date", "customer_id", "employee_id",
        F.coalesce(F.col("line_total"), F.col("total").cast("decimal(38,2)")).alias("total"),
    )


def current_prices(products: DataFrame, price_changes: DataFrame) -> DataFrame:
    """The catalogue with each product's latest changed price, and when it changed.

    Products without a usable change keep their price and their ``price_changed_at`` (null for a
    catalogue without that column); so do products that a newer change has already reached.
    Changes for products not in the catalogue are ignored.
    """
    known = F.col("price_changed_at") if "price_changed_at" in products.columns else F.lit(None)
    catalogue = products.withColumn("_known", known.cast("timestamp")).drop("price_changed_at")
    newer = F.col("price_changed_at") >= F.coalesce("_known", "price_changed_at")
    return catalogue.join(latest_prices(price_changes), "product_id", "left").select(
        "product_id",
        "product_name",
        F.when(newer, F.col("new_price")).otherwise(F.col("price")).cast("decimal(18,2)").alias("price"),
        "origin",
        F.when(newer, F.col("price_changed_at")).otherwise(F.col("_known")).alias("price_changed_at"),
    )


def _last_line_value(changed_lines: DataFrame, order_by: tuple[str, ...]) -> DataFrame:
    """Per invoice, qty x price of its last changed line by ``order_by``: an overwrite per line."""
    return changed_lines.groupBy("invoice_id").agg(
        F.max_by(
            F.coalesce(F.col("qty") * F.col("price"), F.lit(0)).cast("decimal(38,2)"),
            F.struct(*[F.col(c) for c in order_by]),
        ).alias("line_total")
    )


def totals_on_price_change(
    invoices: DataFrame, lines: DataFrame, products: DataFrame, price_changes: DataFrame,
    mode: str = "sum", order_by: tuple[str, ...] = ("invoice_id", "line_no", "entered_at"),
) -> DataFrame:
    """Revalue every invoice that holds a product whose list price changed, at the new prices.

    One grouped pass over the lines yields both each invoice's value at the
    new prices and whether it holds a changed product; untouched invoices
    keep their stored total. ``mode='last_line'`` instead sets the total to
    qty x new price of the invoice's last re-priced line by ``order_by``, as a
    per-line overwrite of the total would leave it.
    """
    prices = current_prices(products, price_changes).select(
        "product_id", "price", F.col("price_changed_at").isNotNull().alias("_changed")
    )
    if mode == "last_line":
        changed = lines.join(prices.where(F.col("_changed")), "product_id")
        return _revalue(invoices, _last_line_value(changed, order_by))
    per_invoice = (
        lines.join(prices, "product_id", "left")
        .groupBy("invoice_id")
        .agg(
            F.sum(_line_value(F.col("qty"), F.col("price"))).cast("decimal(38,2)").alias("line_total"),
            F.max(F.coalesce(F.col("_changed"), F.lit(False))).alias("_hit"),
        )
        .where(F.col("_hit"))
        .select("invoice_id", "line_total")
    )
    return _revalue(invoices, per_invoice)


def lines_after_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Invoice lines as (invoice_id, line_no, product_id, qty) after a change feed.

    Each inserted image adds one row; each deleted image removes one equal row
    (nulls equal), and removes nothing if none is left. Changes are applied as
    multiset counts per distinct row, so arrival order does not matter. Only
    the invoices named by a change are regrouped; all other lines pass through.
    """
    once = changes.dropDuplicates(["change_id"])
    touched = once.select("invoice_id").distinct()
    base = lines.select(*LINE_KEY)
    untouched = base.join(touched, "invoice_id", "left_anti")
    counted = (
        base.join(touched, "invoice_id", "left_semi").withColumn("_n", F.lit(1))
        .unionByName(
            once.select(
                *LINE_KEY,
                F.when(F.col("image") == "inserted", F.lit(1)).otherwise(F.lit(-1)).alias("_n"),
            )
        )
        .groupBy(*LINE_KEY)
        .agg(F.sum("_n").alias("_n"))
        .where(F.col("_n") > 0)
    )
    return untouched.unionByName(repeat_rows(counted, "_n").select(*LINE_KEY))


def repeat_rows(df: DataFrame, count: str, chunk: int = 4096) -> DataFrame:
    """Each row repeated ``count`` times, generated in chunks of at most ``chunk`` rows.

    A row repeated millions of times never becomes one huge array: it first
    becomes ceil(count / chunk) chunk rows, and each chunk expands on its own.
    """
    n = F.col(count).cast("long")
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk))))
    sizes = chunks.withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    return sizes.withColumn(
        "_one", F.explode(F.array_repeat(F.lit(True), F.col("_size").cast("int")))
    ).drop("_chunk", "_size", "_one")


def totals_on_line_change(
    invoices: DataFrame, lines_after: DataFrame, products: DataFrame, changes: DataFrame,
    mode: str = "sum", order_by: tuple[str, ...] = ("changed_at", "change_id"),
) -> DataFrame:
    """Revalue every invoice named by a change from its lines after the changes, at list price.

    An invoice whose lines were all removed is worth 0. ``mode='last_line'``
    instead sets the total to qty x price of the invoice's last new line image
    by ``order_by``, as a per-line overwrite of the total would leave it.
    """
    if mode == "last_line":
        new_images = changes.dropDuplicates(["change_id"]).where(F.col("image") == "inserted")
        priced = new_images.join(products.select("product_id", "price"), "product_id")
        return _revalue(invoices, _last_line_value(priced, order_by))
    touched = changes.select("invoice_id").distinct()
    valued = _valued_by_invoice(lines_after.join(touched, "invoice_id", "left_semi"), products)
    new_totals = touched.join(valued, "invoice_id", "left").select(
        "invoice_id", F.coalesce(F.col("line_total"), F.lit(0)).cast("decimal(38,2)").alias("line_total")
    )
    return _revalue(invoices, new_totals)


def price_change_impact(lines: DataFrame, products: DataFrame, price_changes: DataFrame) -> DataFrame:
    """How much the list-price value of all invoice lines moves with each product's latest price.

    One row per catalogue product with a usable price change: old and new
    price, the units on its lines (repeats counted, null quantities ignored)
    and value_change = units x (new price - old price). Units are summed per
    product before the join, so the join sees one row per product.
    """
    changed = current_prices(products, price_changes).where(F.col("price_changed_at").isNotNull())
    old = products.select("product_id", F.col("price").alias("old_price"))
    units = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("qty").cast("bigint").alias("units")
    )
    return (
        changed.select("product_id", F.col("price").alias("new_price"))
        .join(old, "product_id")
        .join(units, "product_id", "left")
        .select(
            "product_id", "old_price", "new_price",
            F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
            (F.coalesce(F.col("units"), F.lit(0)) * (F.col("new_price") - F.col("old_price")))
            .cast("decimal(38,2)").alias("value_change"),
        )
    )


def line_change_values(changes: DataFrame, price_changes: DataFrame, products: DataFrame) -> DataFrame:
    """Value every line change at the list price in force when it happened.

    The price is the latest one set at or before the change, else the catalogue price. It is looked
    up within the product's hour, and before that in the last price of an earlier hour. A hot
    product's changes are therefore sorted one hour at a time.
    """
    hour = F.date_trunc("hour", "changed_at").alias("_hour")
    priced = price_changes.where(F.col("new_price").isNotNull()).select(
        "product_id", hour, "changed_at", F.col("change_id").alias("_price_id"), "new_price")
    wanted = changes.dropDuplicates(["change_id"]).select(
        "change_id", "invoice_id", "product_id", "image", "qty", "changed_at", hour)

    by_hour = priced.groupBy("product_id", "_hour").agg(
        F.max_by("new_price", F.struct("changed_at", "_price_id")).alias("_last"))
    hours = by_hour.unionByName(wanted.select("product_id", "_hour").distinct(), allowMissingColumns=True)
    before = Window.partitionBy("product_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        hours.groupBy("product_id", "_hour").agg(F.max("_last").alias("_last"))
        .withColumn("_earlier", F.last("_last", ignorenulls=True).over(before))
        .select("product_id", "_hour", "_earlier")
    )
    # A price set at the same moment comes first: line changes have no price id, and nulls sort last.
    so_far = Window.partitionBy("product_id", "_hour").orderBy(
        "changed_at", F.col("_price_id").asc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_hour = (
        wanted.unionByName(priced, allowMissingColumns=True)
        .withColumn("_current", F.last("new_price", ignorenulls=True).over(so_far))
        .where(F.col("change_id").isNotNull())
    )
    listed = products.select("product_id", "price", F.lit(True).alias("_listed"))
    price = F.when(F.col("_listed"), F.coalesce("_current", "_earlier", "price")).cast("decimal(18,2)")
    sign = F.when(F.col("image") == "inserted", 1).otherwise(-1)
    return (
        in_hour.join(earlier, ["product_id", "_hour"], "left").join(listed, "product_id", "left")
        .select("change_id", "invoice_id", "product_id", "changed_at", price.alias("price"),
                (sign * F.col("qty") * price).cast("decimal(38,2)").alias("value"))
    )


def refreshed_invoices(
    invoices: DataFrame, lines_after: DataFrame, catalogue: DataFrame, changes: DataFrame
) -> DataFrame:
    """Invoices revalued where a line change names them or a product on their lines was re-priced.

    ``lines_after`` are the lines after the changes, and ``catalogue`` holds the new prices with
    ``price_changed_at`` set on re-priced products. Other invoices keep their stored total.
    """
    prices = catalogue.select("product_id", "price", F.col("price_changed_at").isNotNull().alias("_changed"))
    valued = lines_after.join(prices, "product_id", "left").groupBy("invoice_id").agg(
        F.sum(_line_value(F.col("qty"), F.col("price"))).alias("_value"),
        F.max(F.coalesce("_changed", F.lit(False))).alias("_repriced"),
    )
    named = changes.select("invoice_id", F.lit(True).alias("_named")).distinct()
    stale = F.coalesce("_named", F.lit(False)) | F.coalesce("_repriced", F.lit(False))
    return invoices.join(valued, "invoice_id", "left").join(named, "invoice_id", "left").select(
        "invoice_id", "invoice_date", "customer_id", "employee_id",
        F.when(stale, F.coalesce("_value", F.lit(0))).otherwise(F.col("total"))
        .cast("decimal(38,2)").alias("total"),
    )
