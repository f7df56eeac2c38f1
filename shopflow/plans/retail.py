"""Retail report jobs: each reads the raw tables of a base folder and returns its report."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from shopflow.functions import sql_functions
from shopflow.operators import customers, reports
from shopflow.sources.reader import Tables, read_table
from shopflow.sources.store import TableStore

BEST_CUSTOMER_DAY = _dt.date(2024, 12, 24)
FORECAST_MONTH = _dt.date(2024, 12, 1)
# Day up to which customers are scored.
RFM_DAY = _dt.date(2024, 12, 31)


def monthly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship report, read with declared schemas and stored as the current report table."""
    t = {name: read_table(spark, base_dir, name, strict=True)
         for name in ("invoices", "invoice_lines", "products", "shoppers", "staff")}
    report = reports.monthly_report(
        t["invoices"], t["invoice_lines"], t["products"], t["shoppers"], t["staff"]
    )
    return TableStore(spark).write(report, "monthly_report")


def monthly_report_all_months(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.monthly_report(
        t.invoices, t.invoice_lines, t.products, t.shoppers, t.staff, keep_incomplete=True
    )


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_revenue(Tables(spark, base_dir).invoices)


def monthly_top_product(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.monthly_top_product(t.invoice_lines, t.invoices, t.products)


def monthly_top_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.monthly_top_customer(t.invoice_lines, t.invoices, t.shoppers)


def monthly_top_customer_unweighted(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.monthly_top_customer(
        t.invoice_lines, t.invoices, t.shoppers, weight_by_lines=False
    )


def monthly_top_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.monthly_top_employee(t.invoices, t.staff)


def month_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.month_index(Tables(spark, base_dir).invoices)


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age at registration and weekday of birth; the two rules are also registered for SQL."""
    sql_functions.register_scalars(spark)
    return reports.customer_profile(Tables(spark, base_dir).shoppers)


def best_customer_on_day(spark: SparkSession, base_dir: str, day=BEST_CUSTOMER_DAY) -> DataFrame:
    """Best customer of one day; also registered as the SQL table function ``best_customer(day)``."""
    t = Tables(spark, base_dir)
    sql_functions.register(spark, t.invoice_lines, t.invoices, t.shoppers)
    return reports.best_customer_on_day(t.invoice_lines, t.invoices, t.shoppers, day)


def daily_best_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.daily_best_customer(t.invoice_lines, t.invoices, t.shoppers)


def invoice_quantity(spark: SparkSession, base_dir: str, invoice_id: int | None = None) -> DataFrame:
    """Units per invoice; also registered as the SQL table function ``invoice_quantity([id])``."""
    t = Tables(spark, base_dir)
    sql_functions.register(spark, t.invoice_lines, t.invoices, t.shoppers)
    return reports.invoice_quantity(t.invoice_lines, invoice_id)


def invoice_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.invoice_status(t.invoices, t.invoice_lines)


def customer_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_lifecycle(Tables(spark, base_dir).invoices)


def lifecycle_counts_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.lifecycle_counts_by_year(Tables(spark, base_dir).invoices)


def customer_purchase_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_purchase_gap(Tables(spark, base_dir).invoices)


def frequent_customers(spark: SparkSession, base_dir: str, min_invoices: int = 20) -> DataFrame:
    return reports.frequent_customers(Tables(spark, base_dir).invoices, min_invoices)


def top_product_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.top_product_per_day(t.invoice_lines, t.invoices)


def revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_rollup(Tables(spark, base_dir).invoices)


def revenue_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_cube(Tables(spark, base_dir).invoices)


def revenue_pivot_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_pivot_by_quarter(Tables(spark, base_dir).invoices)


def employee_monthly_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.employee_monthly_ranking(Tables(spark, base_dir).invoices)


def revenue_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.revenue_by_origin(t.invoice_lines, t.invoices, t.products)


def unsold_products(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.unsold_products(t.products, t.invoice_lines)


def register_sql_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the SQL routines and use them: the customer profile written in SQL."""
    t = Tables(spark, base_dir)
    sql_functions.register(spark, t.invoice_lines, t.invoices, t.shoppers)
    return spark.sql(
        "SELECT customer_id, age_in_years(birth_date, registered_date) AS age, "
        "weekday_of(birth_date) AS birth_weekday FROM shopflow_customers"
    )


def monthly_customer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_customer_counts(Tables(spark, base_dir).invoices)


def invoice_line_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.invoice_line_reconciliation(t.invoices, t.invoice_lines)


def customer_monthly_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_monthly_recency(Tables(spark, base_dir).invoices)


def customer_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_retention_cohorts(Tables(spark, base_dir).invoices)


def product_demand_forecast(spark: SparkSession, base_dir: str, month=FORECAST_MONTH) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.product_demand_forecast(t.invoice_lines, t.invoices, month)


def customer_rfm_scores(spark: SparkSession, base_dir: str, as_of=RFM_DAY) -> DataFrame:
    return reports.customer_rfm_scores(Tables(spark, base_dir).invoices, as_of)


def resolve_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.resolve_customers(Tables(spark, base_dir).shoppers)


def repurchase_probability(spark: SparkSession, base_dir: str, month=FORECAST_MONTH) -> DataFrame:
    return customers.repurchase_probability(Tables(spark, base_dir).invoices, month)
