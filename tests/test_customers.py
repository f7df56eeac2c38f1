"""Customers under several ids, and their chance to buy again. Names and dates in the rows are made up."""

import datetime as dt
import random

import pytest

from conftest import assert_same, data_dir, duck_for
from shopflow.operators import customers
from shopflow.plans import retail
from shopflow.plans.oracle import statements

SHOPPERS = "customer_id string, full_name string, birth_date date"
BORN = dt.date(1990, 5, 17)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_people_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(retail.resolve_customers(spark, folder), duck_for(folder), statements()["resolve_customers"])


def people(spark, rows):
    return {r.customer_id: (r.person_id, r.ids)
            for r in customers.resolve_customers(spark.createDataFrame(rows, SHOPPERS)).collect()}


def test_names_are_compared_without_case_space_and_composition(spark):
    rows = [("b", "Lê  THỊ Hoa ", BORN), ("a", "lê thị hoa", BORN), ("c", "le thi hoa", BORN),
            ("d", "lê thị hoa", None), ("e", " ", BORN), ("f", " ", BORN), ("g", None, BORN), ("h", None, BORN),
            ("a", "lê thị hoa", BORN), ("i", "lê thị hoa", BORN + dt.timedelta(1))]
    assert people(spark, rows) == {"a": ("a", 2), "b": ("a", 2)} | {c: (c, 1) for c in "cdefghi"}


def test_long_chains_are_one_person(spark):
    ids = [f"{i:03}" for i in range(60)]
    random.Random(3).shuffle(ids)
    # Each id has a version with the name of the one before it.
    rows = [(c, f"name {i + step}", BORN) for i, c in enumerate(ids) for step in (0, 1)]
    assert people(spark, rows + [("x", "other", BORN)]) == {c: ("000", 60) for c in ids} | {"x": ("x", 1)}
    assert people(spark, []) == {}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_chance_to_buy_beats_the_share_of_buyers(spark, scale):
    folder, month = data_dir(scale), retail.FORECAST_MONTH
    bought = dict(duck_for(folder).execute(
        "SELECT customer_id, max(invoice_date >= ? AND invoice_date < ?) FROM invoices WHERE customer_id IS NOT NULL "
        "GROUP BY 1 HAVING min(invoice_date) < ?", [month, dt.date(2025, 1, 1), month]).fetchall())
    got = {r.customer_id: r.probability for r in retail.repurchase_probability(spark, folder).collect()}
    assert set(got) == set(bought) and all(0 <= p <= 1 for p in got.values())
    share = sum(bought.values()) / len(bought)
    assert sum((got[c] - b) ** 2 for c, b in bought.items()) < sum((share - b) ** 2 for b in bought.values())


def test_chance_to_buy_reads_no_later_invoices_and_needs_no_past(spark):
    schema = "customer_id string, invoice_date date"
    rows = [("a", dt.date(2024, 11, 3)), ("b", dt.date(2024, 11, 30)), (None, dt.date(2024, 11, 30))]
    later = [("a", dt.date(2024, 12, 1)), ("z", dt.date(2025, 1, 9))]
    for given in (rows, rows + later):
        out = customers.repurchase_probability(spark.createDataFrame(given, schema), dt.date(2024, 12, 1)).collect()
        assert sorted(map(tuple, out)) == [("a", 0.5), ("b", 0.5)]
    assert customers.repurchase_probability(spark.createDataFrame([], schema), dt.date(2024, 12, 1)).count() == 0
