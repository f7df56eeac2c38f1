import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck_for
from shopflow.functions import partitions
from shopflow.plans import streams
from shopflow.plans.oracle import statements
from shopflow.sources.reader import Tables, read_table
from shopflow.sources.schemas import TABLES
from shopflow.sources.store import TableStore
from shopflow.streaming import changelog, jobs
from shopflow.streaming.changelog import BatchRows, Changelog, saved_once

SQL = statements()

JOBS = [
    "stream_stock_balance",
    "stream_invoice_totals",
    "stream_invoice_totals_on_price_change",
    "stream_stock_alerts",
    "ingest_line_changes",
    "stream_action_rates",
    "stream_net_flow",
    "stream_monthly_revenue",
]


def _split_feed(spark, scratch, folder, table, parts, order_by):
    """Write a table as numbered files in a new feed folder, one file per slice of ``order_by``."""
    feed = os.path.join(scratch, "feed-" + uuid.uuid4().hex[:8])
    df = read_table(spark, folder, table)
    df.repartitionByRange(parts, *order_by).write.parquet(os.path.join(feed, "staging", f"{table}.parquet"))
    staging = os.path.join(feed, "staging", f"{table}.parquet")
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    # File streams take files in modification-time order; stamp them in slice order.
    for i, f in enumerate(files):
        os.utime(os.path.join(staging, f), (1_700_000_000 + i, 1_700_000_000 + i))
    return feed, files


def _release(feed, table, files):
    """Move staged files into the watched folder, as new files landing."""
    target = os.path.join(feed, f"{table}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in files:
        os.replace(os.path.join(feed, "staging", f"{table}.parquet", f), os.path.join(target, f))


def test_stored_tables_follow_the_streams(spark):
    folder, con, store = data_dir("odd"), duck_for(data_dir("odd")), TableStore(spark)
    streams.stream_stock_balance(spark, folder)
    assert_same(store.table("stock_live"), con, SQL["stock_balance_after_changes"])
    streams.stream_invoice_totals(spark, folder)
    assert_same(store.table("invoices_live"), con, SQL["invoice_totals_on_line_change"])
    streams.stream_invoice_totals_on_price_change(spark, folder)
    assert_same(store.table("invoices_repriced_live"), con, SQL["invoice_totals_on_price_change"])


def test_replayed_batch_counts_once_and_unfinished_opening_is_rebuilt(spark, scratch):
    rows = BatchRows(spark, f"{scratch}/rows-{uuid.uuid4().hex[:8]}", spark.range(1).schema)
    for batch, n in ((0, 3), (1, 5), (1, 5)):
        rows.append(spark.range(n), batch)
    assert rows.rows().count() == 8

    path = f"{scratch}/opening-{uuid.uuid4().hex[:8]}"
    # What a start that died while writing leaves behind: data without a note that it is complete.
    spark.range(2).write.parquet(f"{path}/20240101")
    for n in (7, 9):
        assert spark.read.parquet(saved_once(spark, path, lambda: spark.range(n))).count() == 7


def test_rows_of_a_large_batch_are_read_by_many_tasks(spark, scratch):
    rows = BatchRows(spark, f"{scratch}/rows-{uuid.uuid4().hex[:8]}", spark.range(1).schema)
    for _ in range(2):
        rows.append(spark.range(0, 4000, numPartitions=4), 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Tables too large to be broadcast by their size.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read = rows.rows().groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(r["count"] for r in read) == 4000
    assert max(r["count"] for r in read) < 4000


def test_log_reads_a_snapshot_and_the_batches_since(spark, scratch, monkeypatch):
    monkeypatch.setattr(changelog, "FOLD_BATCHES", 3)
    path = f"{scratch}/log-{uuid.uuid4().hex[:8]}"
    schema = "k bigint, v string"
    log = Changelog(spark, path, ["k"], spark.createDataFrame([], schema).schema)
    log.ensure()
    expected, sizes = {}, []
    for batch in range(11):
        rows = [(batch % 4, f"b{batch}"), (100 + batch, None)]
        if batch == 6:
            # A process that died and started anew repeats the batch after its snapshot was made.
            log.append(spark.createDataFrame(rows, schema), batch)
            log = Changelog(spark, path, ["k"], log.schema)
        before = dict(expected)
        log.append(spark.createDataFrame(rows, schema), batch)
        expected |= dict(rows)
        assert {r.k: r.v for r in log.current(before=batch).collect()} == before
        reader = Changelog(spark, path, ["k"], log.schema)
        assert {r.k: r.v for r in reader.current().collect()} == expected
        assert {r.k: r.v for r in spark.sql(log.newest_sql("v")).collect()} == expected
        sizes.append(len(spark.read.parquet(log._sources()[1]).select("_batch").distinct().collect()))
    assert max(sizes) == 3


def test_index_gives_the_invoices_of_a_product_alone(spark, scratch):
    t = Tables(spark, data_dir("odd"))
    path = f"{scratch}/index-{uuid.uuid4().hex[:8]}"
    jobs.product_index(t).write.partitionBy("block").parquet(path)
    index = spark.read.parquet(path)
    product = index.groupBy("product_id").count().orderBy("count").first().product_id
    found = jobs.holders(index, spark.createDataFrame([(product,)], "product_id string"))
    holding = t.invoice_lines.where(f"product_id = '{product}'").join(t.invoices, "invoice_id", "left_semi")
    assert {r.invoice_id for r in found.collect()} == {r.invoice_id for r in holding.collect()}
    plan = found._jdf.queryExecution().toString()
    assert f"GreaterThanOrEqual(product_id,{product})" in plan and "PartitionFilters: [isnotnull(block" in plan


def test_index_of_products_takes_more_tasks_for_more_lines(spark, monkeypatch):
    t = Tables(spark, data_dir("odd"))
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", t.invoice_lines.count() // 40)
    per_task = jobs.product_index(t).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert max(r["count"] for r in per_task) < sum(r["count"] for r in per_task) / 10
