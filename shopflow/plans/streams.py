"""Streaming jobs run to completion over the tables of a base folder.

Each job reads its feed as a stream from ``base_dir``, with a fresh
checkpoint and output folder, processes everything available
(``availableNow``), and returns the resulting table. For a long-running
deployment call the ``start_*`` functions in :mod:`shopflow.streaming.jobs`
with a fixed location and a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.streaming import jobs
from shopflow.streaming.changelog import fresh_location


def stream_stock_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    loc = fresh_location(spark, "stock_balance")
    return jobs.start_stock_balance(spark, base_dir, base_dir, loc).wait()


def stream_invoice_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    loc = fresh_location(spark, "invoice_totals")
    return jobs.start_invoice_totals(spark, base_dir, base_dir, loc).wait()


def stream_invoice_totals_on_price_change(spark: SparkSession, base_dir: str) -> DataFrame:
    loc = fresh_location(spark, "invoice_totals_on_price_change")
    return jobs.start_invoice_totals_on_price_change(spark, base_dir, base_dir, loc).wait()


def stream_stock_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    loc = fresh_location(spark, "stock_alerts")
    return jobs.start_stock_alerts(spark, base_dir, base_dir, loc).wait()


def stream_stock_alerts_out_of_order(spark: SparkSession, base_dir: str) -> DataFrame:
    loc = fresh_location(spark, "stock_alerts_out_of_order")
    run = jobs.start_stock_alerts_out_of_order(spark, base_dir, base_dir, loc)
    run.wait()
    run.finish()
    return run.result()


def ingest_line_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    loc = fresh_location(spark, "line_changes")
    return jobs.start_ingest_line_changes(spark, base_dir, loc).wait()


def stream_action_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    loc = fresh_location(spark, "action_rates")
    return jobs.start_action_rates(spark, base_dir, loc).wait()


def stream_net_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    loc = fresh_location(spark, "net_flow")
    return jobs.start_net_flow(spark, base_dir, loc).wait()


def stream_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    loc = fresh_location(spark, "monthly_revenue")
    return jobs.start_monthly_revenue(spark, base_dir, loc).wait()
