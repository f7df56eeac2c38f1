import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shopflow.operators import stock
from shopflow.plans import upkeep
from shopflow.plans.oracle import statements
from shopflow.sources.reader import Tables
from shopflow.sources.store import TableStore

SQL = statements()

JOBS = [
    "low_stock_spells",
    "patch_invoice_totals",
    "recompute_invoice_totals",
    "invoice_total_audit",
    "signed_changes",
    "apply_price_changes",
    "invoice_totals_on_price_change",
    "invoice_totals_on_line_change",
    "stock_init",
    "stock_on_insert",
    "stock_on_delete",
    "stock_on_update",
    "stock_balance_after_changes",
    "negative_stock_audit",
    "stock_allocate",
    "stock_alerts",
    "shortage_by_origin",
    "low_stock_products",
    "truncate_stock",
    "price_change_impact",
    "line_change_values",
    "stock_ledger_compaction",
    "nightly_refresh",
]


def brute_force_ledger(lines: pd.DataFrame, opening: int = 50, low_below: int = 10) -> pd.DataFrame:
    """Sequential fold per product, the plainest statement of the allocation rule."""
    rows = []
    tracked = lines[lines["product_id"].notna()].copy()
    tracked["_qnull"] = tracked["qty"].isna()
    tracked = tracked.sort_values(
        ["product_id", "entered_at", "invoice_id", "line_no", "_qnull", "qty"],
        ascending=[True, True, True, True, False, True],
    )
    for product, group in tracked.groupby("product_id", sort=False):
        left = opening
        for r in group.itertuples(index=False):
            q = 0 if pd.isna(r.qty) else int(r.qty)
            if q > left:
                rows.append((r.invoice_id, r.line_no, product, "shortage", q - left, left))
            else:
                left -= q
                rows.append((r.invoice_id, r.line_no, product, "low" if left < low_below else "ok", 0, left))
    for r in lines[lines["product_id"].isna()].itertuples(index=False):
        rows.append((r.invoice_id, r.line_no, None, "untracked", 0, None))
    return rows


def _key(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("partitions", [1, 3, 8, 23])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_allocation_equals_sequential_fold(spark, scale, partitions):
    lines = Tables(spark, data_dir(scale)).invoice_lines
    ledger = stock.allocate(stock.stock_init(lines), lines, partitions=partitions)
    got = [
        (r.invoice_id, r.line_no, r.product_id, r.status, r.shortfall, r.remaining)
        for r in ledger.collect()
    ]
    want = brute_force_ledger(lines.toPandas())
    assert _key(got) == _key(want)


def test_hot_product_spans_partitions_and_refusals_use_nothing(spark):
    # Made-up lines for one product, spread over many range partitions.
    rows = [(i, 1, "HOT", q, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i))
            for i, q in enumerate([30, 25, 10, 5, 5, 1, -3, 2, None, 0, 4, 60, 1] * 5)]
    rows.append((999, 1, None, 7, dt.datetime(2024, 1, 2)))
    lines = spark.createDataFrame(
        rows, "invoice_id bigint, line_no int, product_id string, qty int, entered_at timestamp"
    )
    got = stock.allocate(stock.stock_init(lines), lines, partitions=7).orderBy("invoice_id").collect()
    want = sorted(brute_force_ledger(lines.toPandas()), key=lambda r: r[0])
    assert [(r.invoice_id, r.status, r.shortfall, r.remaining) for r in got] == [
        (w[0], w[3], w[4], w[5]) for w in want
    ]
    first = [(r.status, r.shortfall, r.remaining) for r in got[:6]]
    assert first == [("ok", 0, 20), ("shortage", 5, 20), ("ok", 0, 10), ("low", 0, 5),
                     ("low", 0, 0), ("shortage", 1, 0)]


def test_delete_undoes_insert(spark):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    opening = stock.stock_init(t.invoice_lines)
    inserted = t.line_changes.where("op = 'INSERT'").dropDuplicates(["change_id"])
    after = stock.stock_on_delete(stock.stock_on_insert(opening, inserted), inserted)
    assert after.where("on_hand != 50").count() == 0


def test_returns_do_not_widen_the_followed_stock(spark):
    # Made-up lines of one product: many returns, each sold again, and a few bulk orders.
    rows = [(i, 1, "HOT", (-40, 39, 1, 60)[i % 4], dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i))
            for i in range(4000)]
    schema = "invoice_id bigint, line_no int, product_id string, qty int, entered_at timestamp"
    lines = spark.createDataFrame(rows + [(9999, 1, "NONE", 3, dt.datetime(2024, 1, 1))], schema)
    opening = stock.stock_init(lines.where("product_id = 'HOT'"))
    got = stock.allocate(opening, lines, partitions=9).orderBy("invoice_id").collect()
    want = sorted(brute_force_ledger(lines.where("product_id = 'HOT'").toPandas()), key=lambda r: r[0])
    assert [(r.status, r.shortfall, r.remaining) for r in got[:-1]] == [w[3:] for w in want]
    assert (got[-1].status, got[-1].remaining) == ("untracked", None)

    units = pd.DataFrame({"_seg": 0, "product_id": "HOT", "_open": None, "_q": [r[3] for r in rows]})
    limit = next(stock._bounds(iter([units[:1500], units[1500:]]))).iloc[0]
    assert max(limit["least"], 50 - limit["used"]) <= 100


def test_second_price_feed_keeps_the_first_feeds_prices(spark, scratch):
    # Made-up catalogue and two price feeds in separate folders.
    t = dt.datetime
    feeds = {
        "first": [(1, "A", 11, t(2025, 1, 2)), (2, "B", 22, t(2025, 1, 5))],
        "second": [(3, "B", 19, t(2025, 1, 3)), (4, "C", 33, t(2025, 1, 6)), (5, "A", None, t(2025, 1, 7))],
    }
    for name, rows in feeds.items():
        folder = f"{scratch}/{name}-prices"
        spark.createDataFrame([(p, p, 1, None) for p in "ABCD"],
                              "product_id string, product_name string, price int, origin string"
                              ).withColumn("price", F.col("price").cast("decimal(18,2)")
                                           ).write.parquet(f"{folder}/products.parquet")
        spark.createDataFrame(rows, "change_id bigint, product_id string, new_price int, changed_at timestamp"
                              ).withColumn("new_price", F.col("new_price").cast("decimal(18,2)")
                                           ).write.parquet(f"{folder}/price_changes.parquet")
        merged = upkeep.apply_price_changes(spark, folder, target="merged_catalogue")
    prices = {r.product_id: int(r.price) for r in merged.collect()}
    assert prices == {"A": 11, "B": 22, "C": 33, "D": 1}
    before = {r.product_id: int(r.price) for r in TableStore(spark).previous("merged_catalogue").collect()}
    assert before == {"A": 11, "B": 22, "C": 1, "D": 1}


def test_stored_stock_is_what_the_ledger_leaves(spark):
    ledger = upkeep.stock_allocate(spark, data_dir("odd"))
    taken = ledger.where("status IN ('ok', 'low')").groupBy("product_id").agg(F.sum("qty").alias("taken"))
    closing = TableStore(spark).table("stock").join(taken, "product_id", "left")
    assert closing.where("on_hand != 50 - coalesce(taken, 0)").count() == 0 and closing.count() > 0
