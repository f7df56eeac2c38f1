"""Retail reporting over invoices, invoice lines, products, customers and staff.

Every report is one declarative plan. Monthly figures for all months are
computed at once by grouping on the month, instead of looping over months.
Groups are aggregated before any join where the result allows it, so a join
only sees one row per group; "best of each month" picks then run over a handful
of rows per month.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import (
    MSG_BELOW,
    MSG_HAS,
    MSG_NOT_RECORDED,
    MSG_UNITS,
    month_text,
    pad_right,
    weekday,
    years_between_boundaries,
)
from shopflow.operators.dimensions import latest_shoppers
from shopflow.operators.ranking import last_two_gap, rows_below, top_items_per_day, top_per


def _month(c: str = "invoice_date") -> Column:
    """Month key as the first day of the month: cheap to group on, formatted last."""
    return F.trunc(F.col(c), "month")


# ---------------------------------------------------------------------------
# Monthly report and its four parts
# ---------------------------------------------------------------------------

def monthly_revenue(invoices: DataFrame) -> DataFrame:
    """Sum of stored invoice totals per month ('MM-yyyy'); null when every total is null."""
    return (
        invoices.groupBy(_month().alias("m"))
        .agg(F.sum("total").alias("revenue"))
        .select(month_text("m").alias("month"), "revenue")
    )


def monthly_top_product(lines: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Per month, the product name with the most units, with its sales at the current list price.

    Products sharing a name merge; ties go to the smallest name; null units rank lowest.
    """
    sold = (
        lines.select("invoice_id", "product_id", "qty")
        .join(invoices.select("invoice_id", _month().alias("m")), "invoice_id")
        .join(products.select("product_id", "product_name", "price"), "product_id")
        .groupBy("m", "product_name")
        .agg(
            F.sum("qty").cast("bigint").alias("units"),
            F.sum(F.col("qty") * F.col("price")).cast("decimal(38,2)").alias("product_sales"),
        )
    )
    best = top_per(sold, "m", [F.col("units").desc_nulls_last(), F.col("product_name").asc()])
    return best.select(
        month_text("m").alias("month"), "product_name", "units", "product_sales"
    )


def _customer_pick(scored: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Best customer per month from (m, customer_id, score), with name and age that year."""
    best = top_per(
        scored, "m", [F.col("score").desc_nulls_last(), F.col("customer_id").asc()]
    )
    resolved = latest_shoppers(shoppers).select("customer_id", "full_name", "birth_date")
    return best.join(resolved, "customer_id").select(
        month_text("m").alias("month"),
        "customer_id",
        F.col("full_name").alias("customer_name"),
        years_between_boundaries("birth_date", "m").alias("age"),
    )


def monthly_top_customer(
    lines: DataFrame,
    invoices: DataFrame,
    shoppers: DataFrame,
    weight_by_lines: bool = True,
) -> DataFrame:
    """Per month, the customer with the greatest invoice value, with age in that year.

    With ``weight_by_lines`` (the default) an invoice's total counts
    once per line it has, and invoices without lines drop out; otherwise each
    invoice counts once. Null and unknown customers drop out; ties go to the
    smallest customer_id; a null score ranks lowest.
    """
    known = latest_shoppers(shoppers).select("customer_id")
    heads = invoices.select("invoice_id", _month().alias("m"), "customer_id", "total")
    if weight_by_lines:
        per_invoice = lines.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n_lines"))
        weighted = heads.join(per_invoice, "invoice_id").select(
            "m", "customer_id", (F.col("total") * F.col("n_lines")).alias("value")
        )
    else:
        weighted = heads.select("m", "customer_id", F.col("total").alias("value"))
    # Summed first, so that a customer with very many invoices meets the join as one row a month.
    scored = (
        weighted.groupBy("m", "customer_id")
        .agg(F.sum("value").alias("score"))
        .join(known, "customer_id")
    )
    return _customer_pick(scored, shoppers)


def monthly_top_employee(invoices: DataFrame, staff: DataFrame) -> DataFrame:
    """Per month, the employee whose invoices total most.

    Invoices whose employee is null or unknown to staff pool into one group
    with null id and name, which can win. Ties go to the smallest id with the
    pooled group after named ones; a null value ranks lowest. Invoices are
    summed per raw employee id first, so the staff join sees one row per
    (month, id).
    """
    per_raw = invoices.groupBy(_month().alias("m"), "employee_id").agg(
        F.sum("total").alias("value")
    )
    named = staff.select("employee_id", F.col("full_name").alias("employee_name"))
    pooled = (
        per_raw.join(named.withColumnRenamed("employee_id", "staff_id"),
                     per_raw["employee_id"] == F.col("staff_id"), "left")
        .groupBy("m", "staff_id", "employee_name")
        .agg(F.sum("value").alias("value"))
    )
    best = top_per(
        pooled, "m", [F.col("value").desc_nulls_last(), F.col("staff_id").asc_nulls_last()]
    )
    return best.select(
        month_text("m").alias("month"),
        F.col("staff_id").alias("employee_id"),
        "employee_name",
    )


REPORT_COLUMNS = (
    "month", "revenue", "product_name", "units", "product_sales",
    "customer_id", "customer_name", "age", "employee_id", "employee_name",
)


def monthly_report(
    invoices: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    shoppers: DataFrame,
    staff: DataFrame,
    weight_by_lines: bool = True,
    keep_incomplete: bool = False,
) -> DataFrame:
    """Revenue, top product, top customer and top employee of every month, side by side.

    By default a month missing from any part is left out;
    ``keep_incomplete`` keeps every
    invoice month with nulls instead. The parts are one row per month, so
    joining them costs nothing next to computing them.
    """
    how = "left" if keep_incomplete else "inner"
    report = (
        monthly_revenue(invoices)
        .join(monthly_top_product(lines, invoices, products), "month", how)
        .join(monthly_top_customer(lines, invoices, shoppers, weight_by_lines), "month", how)
        .join(monthly_top_employee(invoices, staff), "month", how)
    )
    return report.select(*REPORT_COLUMNS)


def month_index(invoices: DataFrame, chronological: bool = False) -> DataFrame:
    """Number the months that have invoices.

    By default in descending order of their 'MM-yyyy' text, which is not time
    order ('12-2020' before '02-2021'); ``chronological`` numbers newest first
    by date. The global numbering runs over one row per month only.
    """
    months = invoices.select(_month().alias("m")).distinct().select(
        "m", month_text("m").alias("month")
    )
    order = F.col("m").desc() if chronological else F.col("month").desc()
    return months.select(
        F.row_number().over(Window.orderBy(order)).cast("int").alias("month_id"), "month"
    )


# ---------------------------------------------------------------------------
# Customers
# ---------------------------------------------------------------------------

def customer_profile(shoppers: DataFrame) -> DataFrame:
    """Age at registration (year boundaries crossed) and weekday of birth (Sunday = 1)."""
    return latest_shoppers(shoppers).select(
        "customer_id",
        years_between_boundaries("birth_date", "registered_date").alias("age"),
        weekday("birth_date").alias("birth_weekday"),
    )


def _units_by_customer_day(lines: DataFrame, invoices: DataFrame, shoppers: DataFrame) -> DataFrame:
    resolved = latest_shoppers(shoppers).select("customer_id", "full_name")
    return (
        lines.select("invoice_id", "qty")
        .join(invoices.select("invoice_id", "invoice_date", "customer_id"), "invoice_id")
        .groupBy("invoice_date", "customer_id")
        .agg(F.sum("qty").cast("bigint").alias("units"))
        .join(resolved, "customer_id")
    )


def best_customer_on_day(
    lines: DataFrame, invoices: DataFrame, shoppers: DataFrame, day: _dt.date | str
) -> DataFrame:
    """The customer who bought the most units on ``day``; no row when nothing matches.

    The day filter is a date comparison, so it reaches the Parquet scan.
    """
    day_lit = F.lit(str(day)).cast("date")
    scored = _units_by_customer_day(lines, invoices.where(F.col("invoice_date") == day_lit), shoppers)
    return (
        scored.orderBy(F.col("units").desc_nulls_last(), F.col("customer_id").asc())
        .limit(1)
        .select(
            "customer_id",
            F.col("full_name").alias("customer_name"),
            F.date_format("invoice_date", "dd/MM/yyyy").alias("day"),
            "units",
        )
    )


def daily_best_customer(lines: DataFrame, invoices: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The best customer by units of every sales day at once."""
    scored = _units_by_customer_day(lines, invoices, shoppers)
    best = top_per(
        scored, "invoice_date", [F.col("units").desc_nulls_last(), F.col("customer_id").asc()]
    )
    return best.select(
        F.col("invoice_date").alias("day"),
        "customer_id",
        F.col("full_name").alias("customer_name"),
        "units",
    )


def customer_lifecycle(invoices: DataFrame) -> DataFrame:
    """One row per customer and active year: 'New' in the first, 'Existing' in later ones.

    Null customers form one group. The window runs over distinct
    (customer, year) pairs, at most one row per calendar year per customer.
    """
    years = invoices.select(
        "customer_id", F.date_format("invoice_date", "yyyy").alias("year")
    ).distinct()
    first = F.row_number().over(Window.partitionBy("customer_id").orderBy("year"))
    return years.select(
        "customer_id",
        "year",
        F.when(first == 1, F.lit("New")).otherwise(F.lit("Existing")).alias("flag"),
    )


def lifecycle_counts_by_year(invoices: DataFrame) -> DataFrame:
    """Per year, how many buying customers were new and how many returning."""
    return (
        customer_lifecycle(invoices)
        .where(F.col("customer_id").isNotNull())
        .groupBy("year")
        .agg(
            F.count_if(F.col("flag") == "New").alias("new_customers"),
            F.count_if(F.col("flag") == "Existing").alias("existing_customers"),
        )
    )


def customer_purchase_gap(invoices: DataFrame) -> DataFrame:
    """Days between each customer's last two invoices."""
    known = invoices.where(F.col("customer_id").isNotNull())
    return last_two_gap(known, "customer_id", F.col("invoice_date"), F.col("invoice_date"))


def frequent_customers(invoices: DataFrame, min_invoices: int = 20) -> DataFrame:
    """Customers with at least ``min_invoices`` invoices, with count and stored revenue."""
    return (
        invoices.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("revenue"))
        .where(F.col("invoices") >= F.lit(min_invoices))
    )


# ---------------------------------------------------------------------------
# Invoices
# ---------------------------------------------------------------------------

def invoice_quantity(lines: DataFrame, invoice_id: int | None = None) -> DataFrame:
    """Units per invoice from the lines, for all invoices (``None``) or for one."""
    if invoice_id is not None:
        lines = lines.where(F.col("invoice_id") == F.lit(invoice_id).cast("bigint"))
    return lines.groupBy("invoice_id").agg(F.sum("qty").cast("bigint").alias("units"))


def invoice_status(invoices: DataFrame, lines: DataFrame, threshold: int = 100) -> DataFrame:
    """Label every invoice by its recorded units, with its Vietnamese status message.

    'not_recorded' when units are null (no lines, or only null quantities),
    'below' under ``threshold``, else 'met'. Ids are padded on the right to 30
    characters, as a fixed-width character cast prints them.
    """
    units = invoice_quantity(lines)
    joined = invoices.select("invoice_id").join(units, "invoice_id", "left")
    padded_id = pad_right(F.col("invoice_id"), 30)
    status = (
        F.when(F.col("units").isNull(), F.lit("not_recorded"))
        .when(F.col("units") < F.lit(threshold), F.lit("below"))
        .otherwise(F.lit("met"))
    )
    message = (
        F.when(F.col("units").isNull(), F.lit(MSG_NOT_RECORDED))
        .when(F.col("units") < F.lit(threshold), F.concat(padded_id, F.lit(MSG_BELOW)))
        .otherwise(
            F.concat(padded_id, F.lit(MSG_HAS), pad_right(F.col("units"), 30), F.lit(MSG_UNITS))
        )
    )
    return joined.select("invoice_id", "units", status.alias("status"), message.alias("message"))


def top_product_per_day(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """The product code on the most invoice lines of each sales day, keeping all ties."""
    dated = lines.select("invoice_id", "product_id").join(
        invoices.select("invoice_id", "invoice_date"), "invoice_id"
    )
    return top_items_per_day(dated, "invoice_date", "product_id")


# ---------------------------------------------------------------------------
# Revenue cubes
# ---------------------------------------------------------------------------

def revenue_rollup(invoices: DataFrame) -> DataFrame:
    """Stored revenue by (year, month), with year subtotals and a grand total."""
    return (
        invoices.select(
            F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "total"
        )
        .rollup("year", "month")
        .agg(F.sum("total").alias("revenue"))
    )


def revenue_cube(invoices: DataFrame) -> DataFrame:
    """Stored revenue and invoice count for every subset of (year, employee_id).

    ``level`` is the grouping id: 0 per (year, employee), 1 per year,
    2 per employee, 3 the grand total. A null employee_id is its own value.
    """
    return (
        invoices.select(F.year("invoice_date").alias("year"), "employee_id", "total")
        .cube("year", "employee_id")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("total").alias("revenue"),
            F.count(F.lit(1)).alias("invoices"),
        )
        .select("level", "year", "employee_id", "revenue", "invoices")
    )


def revenue_pivot_by_quarter(invoices: DataFrame) -> DataFrame:
    """Stored revenue per year with one column per quarter (null for an empty quarter)."""
    pivoted = (
        invoices.select(
            F.year("invoice_date").alias("year"), F.quarter("invoice_date").alias("q"), "total"
        )
        .groupBy("year")
        .pivot("q", [1, 2, 3, 4])
        .agg(F.sum("total"))
    )
    return pivoted.select(
        "year", *[F.col(str(q)).alias(f"q{q}") for q in (1, 2, 3, 4)]
    )


def employee_monthly_ranking(invoices: DataFrame) -> DataFrame:
    """Rank every raw employee id within each month by stored revenue, ties sharing a rank."""
    per = invoices.groupBy(_month().alias("m"), "employee_id").agg(
        F.sum("total").alias("revenue")
    )
    w = Window.partitionBy("m").orderBy(F.col("revenue").desc_nulls_last())
    return per.select(
        month_text("m").alias("month"),
        "employee_id",
        "revenue",
        F.rank().over(w).cast("int").alias("revenue_rank"),
    )


def revenue_by_origin(lines: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly units and list-price sales by the product's country of origin."""
    return (
        lines.select("invoice_id", "product_id", "qty")
        .join(invoices.select("invoice_id", _month().alias("m")), "invoice_id")
        .join(products.select("product_id", "origin", "price"), "product_id")
        .groupBy("m", "origin")
        .agg(
            F.sum("qty").cast("bigint").alias("units"),
            F.sum(F.col("qty") * F.col("price")).cast("decimal(38,2)").alias("sales"),
        )
        .select(month_text("m").alias("month"), "origin", "units", "sales")
    )


def unsold_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogue products on no invoice line; null codes on lines are ignored."""
    sold = lines.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return products.join(sold, "product_id", "left_anti").select("product_id", "product_name")


def monthly_customer_counts(invoices: DataFrame) -> DataFrame:
    """Per month ('MM-yyyy'), distinct buying customers and how many bought for the first time.

    Exact counts, next to the approximate ones: a customer is new in the
    month of its first invoice. Null customers are left out. Customers are
    reduced to one row per (customer, month) before anything else.
    """
    active = invoices.where(F.col("customer_id").isNotNull()).select(
        "customer_id", _month().alias("m")
    ).distinct()
    first = active.groupBy("customer_id").agg(F.min("m").alias("_first"))
    return (
        active.join(first, "customer_id")
        .groupBy("m")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("m") == F.col("_first")).alias("new_customers"),
        )
        .select(month_text("m").alias("month"), "customers", "new_customers")
    )


def invoice_line_reconciliation(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers without lines ('no_lines') and line groups without a header ('no_header')."""
    per_invoice = lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("qty").cast("bigint").alias("units"))
    heads = invoices.select("invoice_id", "invoice_date", "total", F.lit(True).alias("_head"))
    return (
        heads.join(per_invoice, "invoice_id", "full")
        .where(F.col("_head").isNull() | F.col("_rows").isNull())
        .select(
            "invoice_id",
            F.when(F.col("_head"), "no_lines").otherwise("no_header").alias("problem"),
            "invoice_date", "total", F.coalesce("_rows", F.lit(0)).alias("line_rows"), "units",
        )
    )


def customer_monthly_recency(invoices: DataFrame) -> DataFrame:
    """Per customer and month since their first, days since they last bought in an earlier month.

    Months without a purchase have a row too, up to the last month with any invoice. Purchases are
    reduced to one row per customer and month first, so the window sees at most one row a month.
    """
    months = invoices.agg(F.struct(F.array_sort(F.collect_set(_month())).alias("all"))).scalar()
    bought = (
        invoices.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", _month().alias("m")).agg(F.max("invoice_date").alias("_last"))
    )
    every = (
        bought.groupBy("customer_id").agg(F.min("m").alias("_first"))
        .withColumn("_months", months["all"])
        .select("customer_id", "_first", F.explode("_months").alias("m"))
        .where("m >= _first").drop("_first")
    )
    earlier = Window.partitionBy("customer_id").orderBy("m").rowsBetween(
        Window.unboundedPreceding, -1)
    return every.join(bought, ["customer_id", "m"], "left").select(
        "customer_id", month_text("m").alias("month"), F.col("_last").isNotNull().alias("purchased"),
        F.datediff("m", F.last("_last", ignorenulls=True).over(earlier)).alias("days_since_previous"),
    )


def customer_retention_cohorts(invoices: DataFrame) -> DataFrame:
    """Share of each month's new customers who buy again in each later month.

    A customer's months are collected as a set, which the calendar bounds, so one shuffle on the
    customer gives both the first month and every later one.
    """
    months = (
        invoices.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.collect_set(_month()).alias("_months"))
        .select(F.array_min("_months").alias("_first"), F.explode("_months").alias("m"))
    )
    after = (F.year("m") - F.year("_first")) * 12 + F.month("m") - F.month("_first")
    counted = months.groupBy("_first", after.cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers"))
    # Every customer of a cohort bought in its first month.
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("_first"))
    return counted.withColumn("cohort_size", size).select(
        month_text("_first").alias("cohort"), "months_after", "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def product_demand_forecast(
    lines: DataFrame, invoices: DataFrame, month: _dt.date, history: int = 12
) -> DataFrame:
    """Expected units of every product in the month that starts on ``month``.

    The forecast is the product's mean monthly units over the last ``history`` months before it,
    or over the months since the first invoice if there are fewer. Months without sales count as
    0, and a product with more returns than sales is expected to sell 0. Later invoices are not read.
    """
    past = invoices.where(F.col("invoice_date") < F.lit(month)).select("invoice_id", "invoice_date")
    since = F.add_months(F.lit(month), -history)
    known = past.agg(F.ceil(F.months_between(F.lit(month), F.trunc(F.min("invoice_date"), "month")))
                     .alias("n")).scalar()
    recent = F.when(F.col("invoice_date") >= since, F.coalesce("qty", F.lit(0))).otherwise(0)
    return (
        lines.where(F.col("product_id").isNotNull()).join(past, "invoice_id")
        .groupBy("product_id").agg(F.sum(recent).alias("_units"))
        .select("product_id", (F.greatest("_units", F.lit(0)) / F.least(known, F.lit(history)))
                .cast("double").alias("forecast_units"))
    )


def customer_rfm_scores(invoices: DataFrame, as_of: _dt.date) -> DataFrame:
    """Recency, frequency and value of each customer up to a date, each scored from 1 to 5.

    A score is 1 plus the whole part of 5 x the share of customers who are strictly worse, so equal
    customers score alike. Revenue of only null totals is null, and worse than any number.
    """
    customers = invoices.where(F.col("customer_id").isNotNull() & (F.col("invoice_date") <= F.lit(as_of))).groupBy(
        "customer_id").agg(
        F.datediff(F.lit(as_of), F.max("invoice_date")).alias("days_since_last"),
        F.count(F.lit(1)).alias("invoices"), F.sum("total").cast("decimal(28,2)").alias("revenue"),
    ).withColumn("_recent", -F.col("days_since_last"))
    n = customers.select(F.count(F.lit(1))).scalar()
    scored = customers
    for score, value in (("recency_score", "_recent"), ("frequency_score", "invoices"), ("value_score", "revenue")):
        worse = rows_below(customers, value).withColumnRenamed(value, "_value")
        scored = scored.join(worse, F.col(value).eqNullSafe(F.col("_value"))).withColumn(
            score, (1 + F.floor(5 * F.col("below") / n)).cast("int")).drop("_value", "below")
    return scored.drop("_recent")
