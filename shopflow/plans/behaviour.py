"""App-behaviour jobs: each reads the raw tables of a base folder and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import audience, behaviour
from shopflow.sources.reader import Tables
from shopflow.sources.store import TableStore


def action_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.action_rates(Tables(spark, base_dir).user_actions)


def action_rates_fractional(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.action_rates(Tables(spark, base_dir).user_actions, truncate=False)


def net_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.net_flow(Tables(spark, base_dir).transfers)


def top_page_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.top_page_per_day(Tables(spark, base_dir).user_actions)


def last_action_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.last_action_gap(Tables(spark, base_dir).user_actions)


def channel_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.channel_overlap(Tables(spark, base_dir).user_actions)


def task_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.task_chains(Tables(spark, base_dir).tasks)


def upgrade_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return behaviour.upgrade_rate(t.app_users, t.user_actions)


def upgrade_rate_per_feature_user(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return behaviour.upgrade_rate(t.app_users, t.user_actions, per_feature_user=True)


def score_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.score_rank(Tables(spark, base_dir).scores)


def product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return behaviour.product_pairs(t.invoice_lines, t.products)


def product_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.product_pair_counts(Tables(spark, base_dir).invoice_lines)


def parse_action_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every event's day text and store the texts that fail in a quarantine table."""
    parsed = behaviour.parse_action_days(Tables(spark, base_dir).user_actions)
    store = TableStore(spark)
    stored = store.write(parsed, "action_days")
    store.write(stored.where(F.col("parsed") == F.lit(False)), "action_days_quarantine")
    return stored


def approx_monthly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.approx_monthly_active_users(Tables(spark, base_dir).user_actions)


def approx_monthly_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.approx_monthly_customers(Tables(spark, base_dir).invoices)


def product_pair_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.product_pair_lift(Tables(spark, base_dir).invoice_lines)


def start_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.start_outcomes(Tables(spark, base_dir).user_actions)


def active_users_by_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store one summary per day, then count the users of 1, 7 and 30 days up to each day from them."""
    days = audience.daily_users(Tables(spark, base_dir).user_actions).where("day is not null")
    return audience.active_users_by_range(TableStore(spark).write(days, "active_users_daily"))


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.user_sessions(Tables(spark, base_dir).user_actions)
