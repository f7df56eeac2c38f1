import datetime as dt

import pytest

from conftest import data_dir, duck_for
from shopflow.plans import retail
from shopflow.plans.oracle import statements

SQL = statements()

JOBS = [
    "customer_rfm_scores",
    "monthly_revenue",
    "monthly_top_product",
    "monthly_top_customer",
    "monthly_top_customer_unweighted",
    "monthly_top_employee",
    "monthly_report",
    "monthly_report_all_months",
    "month_index",
    "customer_profile",
    "best_customer_on_day",
    "daily_best_customer",
    "invoice_quantity",
    "invoice_status",
    "customer_lifecycle",
    "lifecycle_counts_by_year",
    "customer_purchase_gap",
    "frequent_customers",
    "top_product_per_day",
    "revenue_rollup",
    "revenue_cube",
    "revenue_pivot_by_quarter",
    "employee_monthly_ranking",
    "revenue_by_origin",
    "unsold_products",
    "monthly_customer_counts",
    "invoice_line_reconciliation",
    "customer_monthly_recency",
    "customer_retention_cohorts",
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_is_at_least_as_good_as_repeating_the_last_month(spark, scale):
    folder = data_dir(scale)
    month = retail.FORECAST_MONTH
    sold = {(p, m): u for p, m, u in duck_for(folder).execute(
        "SELECT product_id, CAST(date_trunc('month', invoice_date) AS DATE), CAST(sum(coalesce(qty, 0)) AS BIGINT) "
        "FROM invoice_lines JOIN invoices USING (invoice_id) WHERE product_id IS NOT NULL GROUP BY 1, 2").fetchall()}
    got = {r.product_id: r.forecast_units for r in retail.product_demand_forecast(spark, folder).collect()}
    assert set(got) == {p for p, m in sold if m < month}
    assert all(v >= 0 for v in got.values())
    before = (month - dt.timedelta(days=1)).replace(day=1)
    error = sum((v - sold.get((p, month), 0)) ** 2 for p, v in got.items())
    repeated = sum((sold.get((p, before), 0) - sold.get((p, month), 0)) ** 2 for p in got)
    assert error <= repeated
