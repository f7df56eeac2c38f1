"""Invoice-total and stock upkeep jobs over the raw tables of a base folder.

Jobs that change a table write the result as a new version in the
:class:`~shopflow.sources.store.TableStore` and return the stored rows; the
inputs are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import maintenance, reports, stock
from shopflow.sources.reader import Tables
from shopflow.sources.store import TableStore

# Fixed totals set on four invoices by the bulk patch.
INVOICE_PATCHES = {1200: 1200000, 1300: 1300000, 1400: 1400000, 2000: 1500000}


def patch_invoice_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the invoices by month, then patch the copy: only the months of the named invoices are written again."""
    store, copy = TableStore(spark), "invoices_patched"
    by_month = Tables(spark, base_dir).invoices.withColumn("month", F.date_format("invoice_date", "yyyy-MM"))
    store.write(by_month.repartitionByRange("month", "invoice_id"), copy, partition_by=["month"])
    return store.change_where(
        copy, F.col("invoice_id").isin(list(INVOICE_PATCHES)),
        lambda rows: maintenance.patch_values(rows, "invoice_id", "total", INVOICE_PATCHES)).drop("month")


def invoice_totals_on_price_change(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    revalued = maintenance.totals_on_price_change(
        t.invoices, t.invoice_lines, t.products, t.price_changes
    )
    return TableStore(spark).write(revalued, "invoices_repriced")


def invoice_totals_on_line_change(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    store = TableStore(spark)
    changes = t.line_changes
    after = store.write(maintenance.lines_after_changes(t.invoice_lines, changes), "invoice_lines_after")
    revalued = maintenance.totals_on_line_change(t.invoices, after, t.products, changes)
    return store.write(revalued, "invoices_after_line_changes")


def recompute_invoice_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return maintenance.recompute_totals(t.invoices, t.invoice_lines, t.products)


def invoice_total_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return maintenance.total_audit(t.invoices, t.invoice_lines, t.products)


def signed_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.signed_changes(Tables(spark, base_dir).line_changes)


def apply_price_changes(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge the price feed into the stored catalogue ``target``; the version before stays readable.

    The first run stores the catalogue as exported. Later runs keep the prices that earlier feeds
    set, and add products that are new in the export. By default each source folder has its own
    catalogue table.
    """
    t, store = Tables(spark, base_dir), TableStore(spark)
    target = target or store.source_table("catalogue", base_dir)
    if not store.exists(target):
        store.write(t.products.withColumn("price_changed_at", F.lit(None).cast("timestamp")), target)
    stored = store.table(target).select("product_id", F.col("price").alias("_price"), "price_changed_at")
    current = t.products.join(stored, "product_id", "left").withColumn(
        "price", F.when(F.col("price_changed_at").isNotNull(), F.col("_price")).otherwise(F.col("price"))
    ).drop("_price")
    return store.write(maintenance.current_prices(current, t.price_changes), target)


# ---------------------------------------------------------------------------
# Stock
# ---------------------------------------------------------------------------

def _opening(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.stock_init(Tables(spark, base_dir).invoice_lines)


def stock_init(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the opening stock and make it the current stock table."""
    return TableStore(spark).write(_opening(spark, base_dir), "stock")


def _moved(spark: SparkSession, base_dir: str, op: str | None) -> DataFrame:
    signed = stock.signed_changes(Tables(spark, base_dir).line_changes)
    if op is not None:
        signed = signed.where(F.col("op") == op)
    return stock.apply_movements(_opening(spark, base_dir), signed)


def stock_on_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    return TableStore(spark).write(_moved(spark, base_dir, "INSERT"), "stock")


def stock_on_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    return TableStore(spark).write(_moved(spark, base_dir, "DELETE"), "stock")


def stock_on_update(spark: SparkSession, base_dir: str) -> DataFrame:
    return TableStore(spark).write(_moved(spark, base_dir, "UPDATE"), "stock")


def stock_balance_after_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _moved(spark, base_dir, None)


def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = Tables(spark, base_dir).invoice_lines
    return stock.allocate(stock.stock_init(lines), lines)


def stock_allocate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allocate every line; store the ledger and the closing stock as a new stock version."""
    store = TableStore(spark)
    ledger = store.write(_ledger(spark, base_dir), "stock_ledger")
    store.write(stock.closing_stock(_opening(spark, base_dir), ledger), "stock")
    return ledger


def stock_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.stock_alerts(_ledger(spark, base_dir), Tables(spark, base_dir).products)


def shortage_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.shortage_by_origin(_ledger(spark, base_dir), Tables(spark, base_dir).products)


def low_stock_products(spark: SparkSession, base_dir: str) -> DataFrame:
    closing = stock.closing_stock(_opening(spark, base_dir), _ledger(spark, base_dir))
    return stock.low_stock_products(closing, Tables(spark, base_dir).products)


def negative_stock_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = Tables(spark, base_dir).invoice_lines
    return stock.oversold(stock.stock_init(lines), lines)


def truncate_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Empty the stock table, keeping the table and its schema."""
    store = TableStore(spark)
    store.write(_opening(spark, base_dir), "stock")
    return store.truncate("stock")


def price_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return maintenance.price_change_impact(t.invoice_lines, t.products, t.price_changes)


def line_change_values(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return maintenance.line_change_values(t.line_changes, t.price_changes, t.products)


def stock_ledger_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold the log of stock levels into one version of the stock table, in few files."""
    levels = stock.latest_levels(Tables(spark, base_dir).stock_log)
    return TableStore(spark).write(levels.hint("rebalance"), "stock")


def nightly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply both change feeds to catalogue, lines, invoices and stock; rebuild the monthly report.

    Each table is stored before the next one is computed from it.
    """
    t, store = Tables(spark, base_dir), TableStore(spark)
    changes = t.line_changes
    catalogue = store.write(maintenance.current_prices(t.products, t.price_changes), "catalogue_refreshed")
    lines = store.write(maintenance.lines_after_changes(t.invoice_lines, changes), "invoice_lines_refreshed")
    invoices = store.write(
        maintenance.refreshed_invoices(t.invoices, lines, catalogue, changes), "invoices_refreshed")
    store.write(_moved(spark, base_dir, None), "stock")
    report = reports.monthly_report(invoices, lines, catalogue, t.shoppers, t.staff)
    return store.write(report.withColumn("revenue", F.col("revenue").cast("decimal(38,2)")), "monthly_report")


def low_stock_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.low_stock_spells(Tables(spark, base_dir).stock_log)
