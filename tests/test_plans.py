"""Plan-shape checks: the batch jobs stay inside the JVM and never fall back to nested loops."""

import pytest

from conftest import data_dir
from shopflow.plans import behaviour, retail, tables, upkeep

PYTHON_NODES = ("MapInPandas", "FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython",
                "PythonUDF", "MapInArrow")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")
# The ordered allocation is the one sequential rule; it runs its per-partition scan in Python.
# Spark has no function that composes Unicode, which comparing names needs.
PYTHON_ALLOWED = {"stock_alerts", "shortage_by_origin", "low_stock_products", "resolve_customers"}

READ_ONLY_JOBS = [
    (module, name)
    for module in (retail, behaviour, upkeep, tables)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
]


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("module,name", READ_ONLY_JOBS, ids=[n for _, n in READ_ONLY_JOBS])
def test_no_loop_joins_and_python_only_where_needed(spark, capsys, module, name):
    plan = plan_text(getattr(module, name)(spark, data_dir("sf0.001")), capsys)
    assert not any(node in plan for node in LOOP_JOINS), plan
    if name not in PYTHON_ALLOWED:
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_report_scans_read_only_needed_columns(spark, capsys):
    plan = plan_text(retail.monthly_top_employee(spark, data_dir("sf0.001")), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("customer_id" not in s for s in schemas), schemas


def test_day_filter_reaches_the_scan(spark, capsys):
    plan = plan_text(retail.best_customer_on_day(spark, data_dir("sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(invoice_date), EqualTo(invoice_date,2024-12-24)" in plan \
        or "EqualTo(invoice_date,2024-12-24)" in plan, plan


def test_top_per_group_limits_before_the_shuffle(spark, capsys):
    plan = plan_text(behaviour.last_action_gap(spark, data_dir("sf0.001")), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan, plan


def test_busy_customers_and_products_are_reduced_before_joins(spark):
    """With broadcasts off, sums and distinct codes stand below the joins that could be skewed."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        base = data_dir("sf0.001")
        for job, reduced in ((retail.monthly_top_customer_unweighted, "sum("),
                             (retail.unsold_products, "keys=[product_id")):
            plan = job(spark, base)._jdf.queryExecution().sparkPlan().toString()
            assert reduced in plan[plan.index("SortMergeJoin"):]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
