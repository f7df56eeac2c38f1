import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck_for
from shopflow.functions import partitions
from shopflow.operators import quality
from shopflow.plans import tables
from shopflow.plans.oracle import statements
from shopflow.sources.reader import SchemaMismatch, read_table
from shopflow.sources.store import NAMESPACE_SETTING, TableStore

SQL = statements()

JOBS = [
    "load_retail_tables",
    "ingest_invoice_lines",
    "merge_shoppers",
    "key_violations",
    "shopper_key_violations",
    "dedupe_invoice_lines",
    "delete_invoice_lines",
    "add_merchant_address",
    "drop_merchant_address",
    "build_test_sales",
]


@pytest.fixture
def fresh_namespace(spark):
    spark.conf.set(NAMESPACE_SETTING, "t_" + uuid.uuid4().hex[:8])
    yield
    spark.conf.unset(NAMESPACE_SETTING)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_table_job_matches_sql(spark, fresh_namespace, job, scale):
    folder = data_dir(scale)
    assert_same(getattr(tables, job)(spark, folder), duck_for(folder), SQL[job])


def test_merge_is_idempotent_and_scoped_to_its_source(spark, fresh_namespace):
    shoppers = read_table(spark, data_dir("odd"), "shoppers")
    first = tables.merge_shoppers(spark, data_dir("odd"))
    n = first.count()
    assert n == shoppers.select("customer_id").distinct().count()
    other = tables.merge_shoppers(spark, data_dir("sf0.001"))
    assert other.count() == read_table(spark, data_dir("sf0.001"), "shoppers").select("customer_id").distinct().count()
    again = tables.merge_shoppers(spark, data_dir("odd"))
    assert again.count() == n and again.exceptAll(first).count() == 0


def test_merge_keeps_absent_ids_and_takes_newer_versions(spark):
    from shopflow.operators import quality
    from shopflow.sources import schemas
    import datetime as dt
    # Made-up customer versions.
    current = spark.createDataFrame([
        ("K1", "Old One", dt.date(1990, 1, 1), dt.date(2020, 1, 1), dt.datetime(2024, 1, 1)),
        ("K2", "Keep Me", dt.date(1991, 1, 1), dt.date(2020, 1, 1), dt.datetime(2024, 1, 1)),
    ], schemas.SHOPPERS)
    export = spark.createDataFrame([
        ("K1", "New One", dt.date(1990, 1, 1), dt.date(2020, 1, 1), dt.datetime(2024, 6, 1)),
        ("K1", "Stale", dt.date(1990, 1, 1), dt.date(2020, 1, 1), None),
        ("K3", "Fresh", None, None, None),
    ], schemas.SHOPPERS)
    got = {r.customer_id: r.full_name for r in quality.merge_latest(current, export).collect()}
    assert got == {"K1": "New One", "K2": "Keep Me", "K3": "Fresh"}


def test_add_then_drop_restores_invoices(spark, fresh_namespace):
    folder = data_dir("odd")
    widened = tables.add_merchant_address(spark, folder)
    assert widened.where("merchant_address IS NOT NULL").count() == 0
    restored = tables.drop_merchant_address(spark, folder)
    original = read_table(spark, folder, "invoices")
    assert restored.columns == original.columns
    assert restored.exceptAll(original).count() == 0 and original.exceptAll(restored).count() == 0


def test_strict_read_rejects_schema_drift(spark, scratch):
    # A made-up file whose qty column is text instead of an integer.
    path = f"{scratch}/drift"
    spark.createDataFrame([(1, 1, "AA0001", "3", None)],
                          "invoice_id bigint, line_no int, product_id string, qty string, entered_at timestamp"
                          ).write.parquet(f"{path}/invoice_lines.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "invoice_lines", strict=True)


def test_truncate_keeps_schema(spark, fresh_namespace):
    from shopflow.plans import upkeep
    empty = upkeep.truncate_stock(spark, data_dir("odd"))
    assert empty.count() == 0 and empty.columns == ["product_id", "on_hand"]
    assert TableStore(spark).exists("stock")


def test_loaded_tables_join_on_invoice_without_shuffle(spark, capsys):
    from shopflow.operators import reports
    from shopflow.sources.reader import CatalogTables, Tables

    folder = data_dir("sf0.01")
    tables.load_retail_tables(spark, folder, buckets=8)
    loaded = CatalogTables(spark, tables.RETAIL_NAMESPACE)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = loaded.invoice_lines.join(loaded.invoices, "invoice_id")
        joined.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning(invoice_id" not in plan, plan
        via_catalog = reports.monthly_top_product(loaded.invoice_lines, loaded.invoices, loaded.products)
        raw = Tables(spark, folder)
        via_files = reports.monthly_top_product(raw.invoice_lines, raw.invoices, raw.products)
        assert via_catalog.exceptAll(via_files).count() == 0 and via_files.exceptAll(via_catalog).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_failed_write_keeps_the_table_and_cut_off_switch_is_finished(spark, fresh_namespace):
    from pyspark.sql import functions as F
    from shopflow.sources.store import NEXT

    store = TableStore(spark)
    store.write(spark.range(3), "numbers")
    with pytest.raises(Exception, match="made to fail"):
        store.write(spark.range(5).withColumn("id", F.raise_error(F.lit("made to fail")).cast("long")), "numbers")
    assert store.table("numbers").count() == 3

    store.write(spark.range(4), "numbers")
    assert (store.table("numbers").count(), store.previous("numbers").count()) == (4, 3)
    # The state that a crash between the two renames leaves behind.
    store._rename("numbers", "numbers" + NEXT)
    assert store.exists("numbers") and store.table("numbers").count() == 4
    assert not spark.catalog.tableExists(f"{store.namespace}.numbers{NEXT}")
    assert store.previous("numbers").count() == 3


def test_exports_from_two_folders_merge_into_a_named_table(spark, fresh_namespace):
    ids = [set(r.customer_id for r in read_table(spark, data_dir(d), "shoppers").select("customer_id").collect())
           for d in ("odd", "sf0.001")]
    tables.merge_shoppers(spark, data_dir("odd"), target="customers")
    merged = tables.merge_shoppers(spark, data_dir("sf0.001"), target="customers")
    assert set(r.customer_id for r in merged.collect()) == ids[0] | ids[1]


def test_side_tables_hold_what_the_main_table_leaves_out(spark, fresh_namespace):
    folder, store = data_dir("odd"), TableStore(spark)
    checked = tables.ingest_invoice_lines(spark, folder)
    clean, bad = store.table("invoice_lines_clean"), store.table("invoice_lines_quarantine")
    assert clean.exceptAll(checked.where("reason IS NULL").drop("reason")).count() == 0
    assert bad.exceptAll(checked.where("reason IS NOT NULL")).count() == 0
    assert bad.count() > 0 and clean.count() + bad.count() == checked.count()
    sales = tables.build_test_sales(spark, folder)
    rejected = store.table("test_sales_rejected")
    assert sales.count() == sales.select("sales_id").distinct().count()
    assert sales.join(rejected, "sales_id", "left_semi").count() == 0


def test_a_change_writes_only_the_partitions_it_touches(spark, fresh_namespace):
    store = TableStore(spark)
    rows = [(i, f"t{i % 5}", "it's" if i % 5 == 1 else None if i % 5 == 2 else f"m:{i % 5}") for i in range(50)]
    store.write(spark.createDataFrame(rows, "id int, name string, part string"), "split", ["part"])
    before = set(store.table("split").inputFiles())

    def rename(df):
        return df.withColumn("name", F.when(F.col("id").isin(1, 2), "new").otherwise(F.col("name")))

    changed = store.change_where("split", F.col("id").isin(1, 2, 99), rename)
    assert sorted(map(tuple, changed.collect())) == sorted(((i, "new" if i in (1, 2) else n, p) for i, n, p in rows), key=lambda r: r[0])
    folders = {f.rpartition("/")[0] for f in set(changed.inputFiles()) - before}
    assert len(folders) == 2 and len(set(changed.inputFiles()) & before) > 2
    assert sorted(map(tuple, store.previous("split").collect())) == sorted(rows, key=lambda r: r[0])
    # A second change starts from folders of both versions; a partition left without rows goes.
    left = store.change_where("split", F.col("name") == "t3", lambda df: df.where("name <> 't3'"))
    assert left.count() == 40 and store.previous("split").count() == 50
    assert store.change_where("split", F.lit(False), rename).count() == 40


def test_checking_lines_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 200)
    columns = ["id div 4 AS invoice_id", "int(id % 2) AS line_no", "'A' AS product_id", "1 AS qty"]
    lines = spark.range(0, 4000, numPartitions=1).selectExpr(*columns)
    invoices = spark.range(900).withColumnRenamed("id", "invoice_id")
    checked = quality.validate_lines(lines, invoices, spark.createDataFrame([("A",)], "product_id string"))
    rows = checked.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(r.task for r in rows).values()) < 600
    # Each line comes twice.
    assert Counter(r.reason for r in rows) == {None: 1800, "duplicate": 1800, "unknown_invoice": 400}
