"""Table-maintenance jobs: loading, validating, de-duplicating and reshaping stored tables.

Every change is written as a new table version (see
:class:`~shopflow.sources.store.TableStore`); source files are only read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import quality
from shopflow.sources.reader import Tables, read_table
from shopflow.sources.schemas import RETAIL_TABLES
from shopflow.sources.store import TableStore

RETAIL_NAMESPACE = "retail"

SALES_SCHEMA = T.StructType([
    T.StructField("sales_id", T.StringType(), False),
    T.StructField("order_id", T.StringType(), True),
    T.StructField("product_id", T.StringType(), True),
    T.StructField("price_per_unit", T.LongType(), True),
    T.StructField("total_price", T.LongType(), True),
])


# Tables joined on invoice_id in most reports; stored bucketed on it.
BUCKETED_ON_INVOICE = ("invoices", "invoice_lines")


def load_retail_tables(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """Reset the retail namespace and load the five raw retail files unchanged.

    Each file's own schema must equal the declared one, else the load fails
    before anything is written. Invoices and invoice lines are stored
    bucketed on invoice_id (``buckets``, default the shuffle partition
    count), so reports over the loaded tables (``CatalogTables(spark,
    'retail')``) join them without shuffling either side. Returns the row
    count of every loaded table.
    """
    for name in RETAIL_TABLES:
        read_table(spark, base_dir, name, strict=True)
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = TableStore(spark, namespace=RETAIL_NAMESPACE)
    store.reset_namespace()
    counts = []
    for name in RETAIL_TABLES:
        raw = read_table(spark, base_dir, name)
        if name in BUCKETED_ON_INVOICE:
            loaded = store.write_bucketed(raw, name, ["invoice_id"], n_buckets)
        else:
            loaded = store.write(raw, name)
        counts.append(loaded.groupBy().count().select(F.lit(name).alias("table_name"),
                                                      F.col("count").alias("rows")))
    return reduce(DataFrame.unionByName, counts)


def ingest_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate raw lines: accepted rows to the clean table, rejected rows to quarantine."""
    t = Tables(spark, base_dir)
    store = TableStore(spark)
    checked = store.write(quality.validate_lines(t.invoice_lines, t.invoices, t.products),
                          "invoice_lines_checked")
    store.write(checked.where(F.col("reason").isNull()).drop("reason"), "invoice_lines_clean")
    store.write(checked.where(F.col("reason").isNotNull()), "invoice_lines_quarantine")
    return checked


def merge_shoppers(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the customer export into the customer dimension ``target`` as a new version.

    Name the table to merge exports from several folders into one dimension. By default each
    source folder has its own, so unrelated exports never merge.
    """
    store = TableStore(spark)
    target = target or store.source_table("customers", base_dir)
    current = store.table(target) if store.exists(target) else None
    return store.write(quality.merge_latest(current, Tables(spark, base_dir).shoppers), target)


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.key_violations(Tables(spark, base_dir).invoice_lines, ["invoice_id", "line_no"])


def shopper_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.key_violations(
        Tables(spark, base_dir).shoppers, ["customer_id"], distinct_name="versions"
    )


def dedupe_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return TableStore(spark).write(Tables(spark, base_dir).invoice_lines.distinct(), "invoice_lines_deduped")


def delete_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = quality.delete_where(Tables(spark, base_dir).invoice_lines, F.col("qty") <= 0)
    return TableStore(spark).write(kept, "invoice_lines_positive")


def add_merchant_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the invoices and add an empty merchant_address column to the stored table's schema."""
    store = TableStore(spark)
    store.write(Tables(spark, base_dir).invoices, "invoices")
    spark.sql(f"ALTER TABLE {store.qualified('invoices')} ADD COLUMNS (merchant_address STRING)")
    return store.table("invoices")


def drop_merchant_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the stored invoices without merchant_address, as a new version."""
    store = TableStore(spark)
    widened = add_merchant_address(spark, base_dir)
    return store.write(widened.drop("merchant_address"), "invoices")


def build_test_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the sales fact table with a declared schema; keys held twice go to a reject table."""
    t = Tables(spark, base_dir)
    store = TableStore(spark)
    facts, rejected = quality.sales_facts(t.invoice_lines, t.products)
    typed = facts.select(*[F.col(f.name).cast(f.dataType) for f in SALES_SCHEMA.fields])
    store.write(rejected, "test_sales_rejected")
    return store.write(typed, "test_sales")
