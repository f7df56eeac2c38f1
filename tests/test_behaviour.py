import pytest

from conftest import data_dir, duck_for
from shopflow.plans import behaviour
from shopflow.plans.oracle import statements

SQL = statements()

JOBS = [
    "user_sessions",
    "action_rates",
    "action_rates_fractional",
    "net_flow",
    "top_page_per_day",
    "last_action_gap",
    "channel_overlap",
    "task_chains",
    "upgrade_rate",
    "upgrade_rate_per_feature_user",
    "score_rank",
    "product_pair_counts",
    "product_pairs",
    "parse_action_days",
    "product_pair_lift",
    "start_outcomes",
]


@pytest.mark.parametrize("job,key,measure", [
    ("approx_monthly_active_users", "month", "active_users"),
    ("approx_monthly_customers", "month", "customers"),
])
def test_approx_counts_within_five_percent(spark, job, key, measure):
    folder = data_dir("sf0.01")
    con = duck_for(folder)
    if job == "approx_monthly_active_users":
        exact = con.execute(
            "SELECT strftime(CAST(action_at AS DATE), '%Y-%m'), count(DISTINCT user_id) "
            "FROM user_actions GROUP BY 1").fetchall()
    else:
        exact = con.execute(
            "SELECT strftime(invoice_date, '%m-%Y'), count(DISTINCT customer_id) "
            "FROM invoices GROUP BY 1").fetchall()
    got = {r[key]: r[measure] for r in getattr(behaviour, job)(spark, folder).collect()}
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n
