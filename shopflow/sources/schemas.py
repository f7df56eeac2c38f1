"""Declared schemas of the raw retail and app-behaviour tables.

Every job reads its inputs with these schemas instead of inferring them, so a
file whose columns or types drift fails loudly instead of silently changing a
report.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("price", MONEY),
    ("origin", T.StringType()),
)

STAFF = _schema(
    ("employee_id", T.StringType()),
    ("full_name", T.StringType()),
    ("hire_date", T.DateType()),
)

SHOPPERS = _schema(
    ("customer_id", T.StringType()),
    ("full_name", T.StringType()),
    ("birth_date", T.DateType()),
    ("registered_date", T.DateType()),
    ("updated_at", T.TimestampType()),
)

INVOICES = _schema(
    ("invoice_id", T.LongType()),
    ("invoice_date", T.DateType()),
    ("customer_id", T.StringType()),
    ("employee_id", T.StringType()),
    ("total", MONEY),
)

INVOICE_LINES = _schema(
    ("invoice_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("product_id", T.StringType()),
    ("qty", T.IntegerType()),
    ("entered_at", T.TimestampType()),
)

LINE_CHANGES = _schema(
    ("change_id", T.LongType()),
    ("stmt_id", T.LongType()),
    ("op", T.StringType()),
    ("image", T.StringType()),
    ("invoice_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("product_id", T.StringType()),
    ("qty", T.IntegerType()),
    ("changed_at", T.TimestampType()),
    ("arrived_at", T.TimestampType()),
)

PRICE_CHANGES = _schema(
    ("change_id", T.LongType()),
    ("product_id", T.StringType()),
    ("new_price", MONEY),
    ("changed_at", T.TimestampType()),
)

STOCK_LOG = _schema(
    ("entry_id", T.LongType()),
    ("batch_id", T.LongType()),
    ("product_id", T.StringType()),
    ("on_hand", T.LongType()),
    ("changed_at", T.TimestampType()),
)

APP_USERS = _schema(
    ("user_id", T.LongType()),
    ("user_name", T.StringType()),
    ("join_date", T.DateType()),
)

USER_ACTIONS = _schema(
    ("action_id", T.LongType()),
    ("user_id", T.LongType()),
    ("action", T.StringType()),
    ("channel", T.StringType()),
    ("page_url", T.StringType()),
    ("action_at", T.TimestampType()),
    ("action_day", T.StringType()),
)

TRANSFERS = _schema(
    ("transfer_id", T.LongType()),
    ("sender", T.LongType()),
    ("receiver", T.LongType()),
    ("amount", T.LongType()),
    ("transfer_date", T.DateType()),
)

TASKS = _schema(
    ("task_id", T.LongType()),
    ("team_id", T.LongType()),
    ("title", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
)

SCORES = _schema(
    ("score_id", T.LongType()),
    ("score", T.DoubleType()),
)

STOCK = _schema(
    ("product_id", T.StringType()),
    ("on_hand", T.LongType()),
)

TABLES: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "staff": STAFF,
    "shoppers": SHOPPERS,
    "invoices": INVOICES,
    "invoice_lines": INVOICE_LINES,
    "line_changes": LINE_CHANGES,
    "price_changes": PRICE_CHANGES,
    "stock_log": STOCK_LOG,
    "app_users": APP_USERS,
    "user_actions": USER_ACTIONS,
    "transfers": TRANSFERS,
    "tasks": TASKS,
    "scores": SCORES,
}

RETAIL_TABLES = ("products", "staff", "shoppers", "invoices", "invoice_lines")
