"""SQL-callable routines: two scalar functions and two table functions.

They are SQL functions, not Python UDFs, so Spark inlines their bodies into
the calling plan: filters still reach the Parquet scan and nothing leaves
the JVM. The table functions read the session views
``shopflow_invoice_lines``, ``shopflow_invoices`` and ``shopflow_customers``
registered by :func:`register`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.dimensions import latest_shoppers

WEEKDAY = """
CREATE OR REPLACE TEMPORARY FUNCTION weekday_of(d DATE)
RETURNS INT
COMMENT 'Weekday of a date, Sunday = 1 to Saturday = 7'
RETURN dayofweek(d)
"""

AGE = """
CREATE OR REPLACE TEMPORARY FUNCTION age_in_years(born DATE, at DATE)
RETURNS INT
COMMENT 'Calendar-year boundaries crossed from born to at'
RETURN year(at) - year(born)
"""

BEST_CUSTOMER = """
CREATE OR REPLACE TEMPORARY FUNCTION best_customer(day DATE)
RETURNS TABLE (customer_id STRING, customer_name STRING, day STRING, units BIGINT)
COMMENT 'The customer who bought the most units on a day'
RETURN
  SELECT c.customer_id, c.full_name, date_format(i.invoice_date, 'dd/MM/yyyy'),
         CAST(sum(l.qty) AS BIGINT) AS units
  FROM shopflow_invoice_lines l
  JOIN shopflow_invoices i ON i.invoice_id = l.invoice_id
  JOIN shopflow_customers c ON c.customer_id = i.customer_id
  WHERE i.invoice_date = best_customer.day
  GROUP BY c.customer_id, c.full_name, i.invoice_date
  ORDER BY units DESC NULLS LAST, c.customer_id
  LIMIT 1
"""

INVOICE_QUANTITY = """
CREATE OR REPLACE TEMPORARY FUNCTION invoice_quantity(id BIGINT DEFAULT NULL)
RETURNS TABLE (invoice_id BIGINT, units BIGINT)
COMMENT 'Units per invoice, for all invoices (no argument) or for one'
RETURN
  SELECT invoice_id, CAST(sum(qty) AS BIGINT)
  FROM shopflow_invoice_lines
  WHERE invoice_quantity.id IS NULL OR invoice_id = invoice_quantity.id
  GROUP BY invoice_id
"""


def register_scalars(spark: SparkSession) -> None:
    """Register ``weekday_of(date)`` and ``age_in_years(born, at)``."""
    for statement in (WEEKDAY, AGE):
        spark.sql(statement)


def register(spark: SparkSession, invoice_lines: DataFrame, invoices: DataFrame, shoppers: DataFrame) -> None:
    """Register the session views and the four routines."""
    invoice_lines.createOrReplaceTempView("shopflow_invoice_lines")
    invoices.createOrReplaceTempView("shopflow_invoices")
    latest_shoppers(shoppers).createOrReplaceTempView("shopflow_customers")
    register_scalars(spark)
    for statement in (BEST_CUSTOMER, INVOICE_QUANTITY):
        spark.sql(statement)
