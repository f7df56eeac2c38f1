"""Small hand-made tables with known answers, one per rule the jobs must keep.

All rows below are made up for these tests (names, ids and amounts are invented).
"""

import datetime as dt
from decimal import Decimal

import pytest

from shopflow.functions.columns import MSG_NOT_RECORDED
from shopflow.operators import behaviour, maintenance, reports, stock
from shopflow.sources import schemas

D = dt.date
T0 = dt.datetime(2020, 1, 1)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def actions(spark, rows):
    """rows: (user_id, action, day) -> user_actions with ids and timestamps."""
    full = [(i, u, a, None, None, dt.datetime.combine(d, dt.time(12)) if d else T0, None)
            for i, (u, a, d) in enumerate(rows)]
    return frame(spark, schemas.USER_ACTIONS, full)


# ---------------------------------------------------------------------------
# App behaviour
# ---------------------------------------------------------------------------

def test_action_rates_truncate_and_fraction(spark):
    df = actions(spark, [
        (21, "start", None), (21, "publish", None), (21, "publish", None),
        (22, "start", None), (22, "start", None), (22, "start", None), (22, "cancel", None),
        (23, "Start  ", None), (23, "start", None), (23, "publish", None), (23, "publish", None),
        (23, "PUBLISH", None), (24, "cancel", None),  # never started anything
    ])
    got = {r.user_id: (r.publish_rate, r.cancel_rate) for r in behaviour.action_rates(df).collect()}
    assert got == {21: (2.0, 0.0), 22: (0.0, 0.0), 23: (1.0, 0.0), 24: (None, None)}
    frac = {r.user_id: r.publish_rate for r in behaviour.action_rates(df, truncate=False).collect()}
    assert frac[23] == 1.5 and frac[24] is None


def test_net_flow_including_one_sided_and_null_accounts(spark):
    rows = [(11, 31, 32, 400), (12, 32, 33, 150), (13, 33, 31, 90), (14, 34, 31, 60),
            (14, 34, 31, 60), (15, None, 33, 25), (16, 35, 35, 70), (17, 32, None, 5)]
    df = frame(spark, schemas.TRANSFERS, [(i, s, r, a, D(2023, 8, 9)) for i, s, r, a in rows])
    got = {r.account: r.net_change for r in behaviour.net_flow(df).collect()}
    assert got == {31: -250, 32: 245, 33: 85, 34: -60, 35: 0, None: -20}
    assert sum(got.values()) == 0


def test_top_page_per_day_keeps_ties(spark):
    df = frame(spark, schemas.USER_ACTIONS, [
        (i, 1, "view", "web", page, dt.datetime.combine(day, dt.time(3)), None)
        for i, (day, page) in enumerate(
            [(D(2023, 5, 4), "/cart")] * 3 + [(D(2023, 5, 4), "/help")] * 3
            + [(D(2023, 5, 4), "/home"), (D(2023, 5, 6), "/cart"), (D(2023, 5, 7), None)]
            + [(D(2023, 5, 6), "/home")] * 2
        )
    ])
    got = sorted((r.day, r.page_url) for r in behaviour.top_page_per_day(df).collect())
    assert got == [(D(2023, 5, 4), "/cart"), (D(2023, 5, 4), "/help"), (D(2023, 5, 6), "/home"),
                   (D(2023, 5, 7), None)]


def test_last_action_gap(spark):
    df = actions(spark, [
        (41, "view", D(2023, 4, 9)), (41, "start", D(2023, 3, 30)), (41, "view", D(2023, 4, 2)),
        (42, "start", D(2022, 12, 28)), (42, "publish", D(2023, 1, 3)),
        (43, "view", D(2023, 7, 7)), (43, "view", D(2023, 7, 7)), (44, "cancel", D(2023, 9, 1)),
    ])
    got = {r.user_id: r.days_elapsed for r in behaviour.last_action_gap(df).collect()}
    assert got == {41: 7, 42: 6, 43: 0, 44: None}


def test_channel_overlap_shares_sum_to_one(spark):
    mobile = [(u, "mobile") for u in (51, 52, 53, 54, 55, 51)]
    web = [(u, "web") for u in (54, 55, 56, 57, 58, 59, 60)]
    df = frame(spark, schemas.USER_ACTIONS, [
        (i, u, "view", c, None, T0, None) for i, (u, c) in enumerate(mobile + web + [(None, "web"), (61, None)])
    ])
    r = behaviour.channel_overlap(df).first()
    assert (r.mobile_fraction, r.web_fraction, r.both_fraction) == (0.3, 0.5, 0.2)


def test_task_chains_link_equal_endpoints_only(spark):
    spans = [((3, 8), (3, 15)), ((3, 3), (3, 6)), ((4, 20), (4, 21)), ((4, 1), (4, 2)),
             ((3, 6), (3, 8)), ((4, 10), (4, 20))]
    rows = [(i, 7, "t", D(2023, *a), D(2023, *b)) for i, (a, b) in enumerate(spans)]
    rows += [(99, 7, "t", None, D(2023, 3, 20)), (100, None, "t", D(2023, 1, 1), D(2023, 1, 2))]
    df = frame(spark, schemas.TASKS, rows)
    got = sorted((r.start_date, r.end_date, r.duration_days) for r in behaviour.task_chains(df).collect())
    assert got == [(D(2023, 3, 3), D(2023, 3, 15), 12), (D(2023, 4, 1), D(2023, 4, 2), 1),
                   (D(2023, 4, 10), D(2023, 4, 21), 11)]


def test_upgrade_rate_both_forms(spark):
    users = frame(spark, schemas.APP_USERS, [
        (u, f"user {u}", D(2023, 6, 20) if u == 72 else D(2023, 6, 1)) for u in range(71, 79)])
    events = actions(spark, [
        (71, "F2", D(2023, 6, 5)), (71, "P", D(2023, 6, 25)), (72, "F2", D(2023, 6, 21)),
        (72, "F2", D(2023, 6, 22)), (72, "P", D(2023, 6, 30)), (73, "F2", D(2023, 7, 1)),
        (73, "P", D(2023, 8, 1)), (74, "P", D(2023, 6, 2)), (75, "F2", D(2023, 6, 9)),
    ])
    assert behaviour.upgrade_rate(users, events).first().upgrade_rate == 0.38
    assert behaviour.upgrade_rate(users, events, per_feature_user=True).first().upgrade_rate == 0.5


def test_score_rank_is_dense_and_descending(spark):
    scores = [(81, 7.25), (82, 9.1), (83, 7.25), (84, 2.0), (85, 9.95), (86, 9.1), (86, 9.1), (87, None)]
    df = frame(spark, schemas.SCORES, scores)
    for buckets in (1, 2, 5):
        got = sorted((r.score_id, r.score, r.score_rank) for r in behaviour.score_rank(df, buckets).collect())
        assert got == [(81, 7.25, 3), (82, 9.1, 2), (83, 7.25, 3), (84, 2.0, 4), (85, 9.95, 1), (86, 9.1, 2)]


def test_product_pairs_top_three_with_tie_break(spark):
    lines = frame(spark, schemas.INVOICE_LINES, [
        (o, i, p, 1, T0) for i, (o, p) in enumerate(
            [(501, p) for p in "123"] + [(502, p) for p in "13"] + [(503, p) for p in "234"])
    ])
    products = frame(spark, schemas.PRODUCTS, [
        (str(i), n, Decimal(1), None) for i, n in enumerate(("Cup", "Ink", "Pad", "Pen"), 1)])
    got = [(r.product_pair, r.purchase_freq) for r in behaviour.product_pairs(lines, products).collect()]
    assert got == [("Cup Pad", 2), ("Ink Pad", 2), ("Cup Ink", 1)]


def test_repeated_basket_line_multiplies_pairs(spark):
    lines = frame(spark, schemas.INVOICE_LINES, [(1, 1, "A", 1, T0), (1, 1, "A", 1, T0), (1, 2, "B", 1, T0)])
    r = behaviour.product_pair_counts(lines).first()
    assert (r.product_a, r.product_b, r.pair_count, r.invoices) == ("A", "B", 2, 1)


def test_parse_action_days(spark):
    texts = ["1-7-20", "12-31-49", "02-29-50", "2-29-24", "13-1-20", "1-1-2020", " 1-1-20", "x", None,
             "1-1-20\n", "0-1-20", "1-0-20", "٣-1-20"]
    df = frame(spark, schemas.USER_ACTIONS, [(i, 1, "view", None, None, T0, t) for i, t in enumerate(texts)])
    got = {r.action_day: (r.action_date, r.parsed) for r in behaviour.parse_action_days(df).collect()}
    assert got == {
        "1-7-20": (D(2020, 1, 7), True), "12-31-49": (D(2049, 12, 31), True),
        "02-29-50": (None, False), "2-29-24": (D(2024, 2, 29), True), "13-1-20": (None, False),
        "1-1-2020": (None, False), " 1-1-20": (None, False), "x": (None, False), None: (None, None),
        "1-1-20\n": (None, False), "0-1-20": (None, False), "1-0-20": (None, False), "٣-1-20": (None, False),
    }


# ---------------------------------------------------------------------------
# Retail reports and upkeep on a five-invoice shop
# ---------------------------------------------------------------------------

@pytest.fixture(scope="module")
def shop(spark):
    return {
        "shoppers": frame(spark, schemas.SHOPPERS, [
            ("C1", "An", D(1990, 12, 31), D(2020, 1, 1), None),
            ("C2", "Binh", D(2000, 1, 2), D(2020, 6, 15), None),
        ]),
        "staff": frame(spark, schemas.STAFF, [("E1", "Lan", D(2019, 1, 1)), ("E2", "Hoa", D(2019, 1, 1))]),
        "products": frame(spark, schemas.PRODUCTS, [
            ("P1", "pen", Decimal(10), "VN"), ("P2", "book", Decimal(50), "CN"), ("P3", "pen", Decimal(20), "TH"),
        ]),
        "invoices": frame(spark, schemas.INVOICES, [
            (1, D(2020, 12, 5), "C1", "E1", Decimal(550)), (2, D(2020, 12, 5), "C2", None, Decimal(600)),
            (3, D(2021, 1, 10), "C1", "E2", Decimal(1000)), (4, D(2021, 2, 1), None, "E1", Decimal(50)),
            (5, D(2021, 1, 20), "C2", "E1", Decimal(0)),
        ]),
        "lines": frame(spark, schemas.INVOICE_LINES, [
            (1, 1, "P1", 10, T0), (1, 2, "P2", 5, T0), (1, 3, "P3", 10, T0), (2, 1, "P2", 12, T0),
            (3, 1, "P1", 100, T0), (4, 1, "P2", 1, T0),
        ]),
    }


def test_customer_profile(shop):
    got = sorted(tuple(r) for r in reports.customer_profile(shop["shoppers"]).collect())
    assert got == [("C1", 30, 2), ("C2", 20, 1)]


def test_best_customer_and_quantities(shop):
    r = reports.best_customer_on_day(shop["lines"], shop["invoices"], shop["shoppers"], D(2020, 12, 5)).first()
    assert tuple(r) == ("C1", "An", "05/12/2020", 25)
    assert reports.best_customer_on_day(shop["lines"], shop["invoices"], shop["shoppers"], D(2021, 3, 1)).count() == 0
    units = sorted(tuple(r) for r in reports.invoice_quantity(shop["lines"]).collect())
    assert units == [(1, 25), (2, 12), (3, 100), (4, 1)]
    assert [tuple(r) for r in reports.invoice_quantity(shop["lines"], 3).collect()] == [(3, 100)]


def test_invoice_status_messages(shop):
    got = {r.invoice_id: (r.status, r.message) for r in reports.invoice_status(shop["invoices"], shop["lines"]).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: "below", 2: "below", 3: "met", 4: "below", 5: "not_recorded"}
    assert got[5][1] == MSG_NOT_RECORDED
    assert got[3][1] == "3" + " " * 29 + "có " + "100" + " " * 27 + "sản phẩm"
    assert got[1][1] == "1" + " " * 29 + "có SLSP không đạt"


def test_lifecycle_and_month_index(shop):
    got = sorted((r.customer_id or "", r.year, r.flag) for r in reports.customer_lifecycle(shop["invoices"]).collect())
    assert got == [("", "2021", "New"), ("C1", "2020", "New"), ("C1", "2021", "Existing"),
                   ("C2", "2020", "New"), ("C2", "2021", "Existing")]
    months = [tuple(r) for r in reports.month_index(shop["invoices"]).orderBy("month_id").collect()]
    assert months == [(1, "12-2020"), (2, "02-2021"), (3, "01-2021")]


def test_monthly_report_and_options(shop):
    args = (shop["invoices"], shop["lines"], shop["products"], shop["shoppers"], shop["staff"])
    got = sorted(tuple(r) for r in reports.monthly_report(*args).collect())
    assert got == [
        ("01-2021", Decimal(1000), "pen", 100, Decimal(1000), "C1", "An", 31, "E2", "Hoa"),
        ("12-2020", Decimal(1150), "pen", 20, Decimal(300), "C1", "An", 30, None, None),
    ]
    unweighted = {r.month: r.customer_id for r in reports.monthly_report(*args, weight_by_lines=False).collect()}
    assert unweighted["12-2020"] == "C2"
    full = {r.month: tuple(r) for r in reports.monthly_report(*args, keep_incomplete=True).collect()}
    assert full["02-2021"] == ("02-2021", Decimal(50), "book", 1, Decimal(50), None, None, None, "E1", "Lan")


def test_patch_values(shop):
    patched = maintenance.patch_values(shop["invoices"], "invoice_id", "total", {1: 999})
    assert [r.total for r in patched.orderBy("invoice_id").collect()] == [999, 600, 1000, 50, 0]
    nulled = maintenance.patch_values(shop["invoices"], "invoice_id", "total", {1: 999}, unmatched="null")
    assert [r.total for r in nulled.orderBy("invoice_id").collect()] == [999, None, None, None, None]


def test_totals_on_price_change(spark, shop):
    changes = frame(spark, schemas.PRICE_CHANGES, [
        (1, "P1", Decimal(11), dt.datetime(2025, 1, 1)), (2, "P1", Decimal(12), dt.datetime(2025, 1, 2)),
        (3, "P1", None, dt.datetime(2025, 1, 3)),
    ])
    out = maintenance.totals_on_price_change(shop["invoices"], shop["lines"], shop["products"], changes)
    assert {r.invoice_id: r.total for r in out.collect()} == {1: 570, 2: 600, 3: 1200, 4: 50, 5: 0}


def _change(spark, rows):
    return frame(spark, schemas.LINE_CHANGES, [
        (i, i, op, image, inv, ln, p, q, T0, T0) for i, (op, image, inv, ln, p, q) in enumerate(rows)
    ])


def test_line_change_update_delete_and_missing_delete(spark, shop):
    changes = _change(spark, [
        ("UPDATE", "deleted", 1, 2, "P2", 5), ("UPDATE", "inserted", 1, 2, "P2", 7),
        ("DELETE", "deleted", 4, 1, "P2", 1),                 # empties invoice 4
        ("DELETE", "deleted", 2, 1, "P2", 99),                # no such row: removes nothing
    ])
    after = maintenance.lines_after_changes(shop["lines"], changes)
    out = maintenance.totals_on_line_change(shop["invoices"], after, shop["products"], changes)
    assert {r.invoice_id: r.total for r in out.collect()} == {1: 650, 2: 600, 3: 1000, 4: 0, 5: 0}
    moved = stock.apply_movements(stock.stock_init(shop["lines"]), stock.signed_changes(changes))
    assert {r.product_id: r.on_hand for r in moved.collect()} == {"P1": 50, "P2": 50 - 2 + 1 + 99, "P3": 50}


def test_unchecked_stock_movements(spark, shop):
    opening = stock.stock_init(shop["lines"])
    out = stock.stock_on_insert(opening, shop["lines"])
    assert {r.product_id: r.on_hand for r in out.collect()} == {"P1": -60, "P2": 32, "P3": 40}
    deleted = shop["lines"].where("invoice_id = 2")
    back = stock.stock_on_delete(opening, deleted)
    assert {r.product_id: r.on_hand for r in back.collect()}["P2"] == 62


def test_allocation_alert_texts(spark, shop):
    lines = frame(spark, schemas.INVOICE_LINES, [
        (i, 1, "P1", q, T0 + dt.timedelta(minutes=i)) for i, q in enumerate([30, 25, 10, 5, 5, 1])
    ])
    ledger = stock.allocate(stock.stock_init(lines), lines)
    alerts = stock.stock_alerts(ledger, shop["products"]).orderBy("invoice_id").collect()
    assert [(a.status, a.amount, a.message) for a in alerts] == [
        ("shortage", 5, "CẦN NHẬP THÊM         5 SẢN PHẨM MÃ P1 TỪ VN"),
        ("low", 5, "MÃ SẢN PHẨM P1 HIỆN CHỈ CÒN         5 SẢN PHẨM"),
        ("low", 0, "MÃ SẢN PHẨM P1 HIỆN CHỈ CÒN         0 SẢN PHẨM"),
        ("shortage", 1, "CẦN NHẬP THÊM         1 SẢN PHẨM MÃ P1 TỪ VN"),
    ]
    closing = stock.closing_stock(stock.stock_init(lines), ledger).first()
    assert closing.on_hand == 0


def test_last_line_modes_reproduce_the_overwrite(spark, shop):
    changes = frame(spark, schemas.PRICE_CHANGES, [(1, "P1", Decimal(12), dt.datetime(2025, 1, 1))])
    out = maintenance.totals_on_price_change(shop["invoices"], shop["lines"], shop["products"], changes,
                                             mode="last_line")
    assert {r.invoice_id: r.total for r in out.collect()} == {1: 120, 2: 600, 3: 1200, 4: 50, 5: 0}
    line_changes = _change(spark, [("UPDATE", "deleted", 1, 2, "P2", 5), ("UPDATE", "inserted", 1, 2, "P2", 7)])
    after = maintenance.lines_after_changes(shop["lines"], line_changes)
    out = maintenance.totals_on_line_change(shop["invoices"], after, shop["products"], line_changes,
                                            mode="last_line")
    assert {r.invoice_id: r.total for r in out.collect()}[1] == 350


def test_allocation_order_is_a_parameter(spark):
    rows = [(1, 1, "P", 30, T0), (2, 1, "P", 25, T0 + dt.timedelta(minutes=1))]
    lines = frame(spark, schemas.INVOICE_LINES, rows)
    reverse = lines.withColumn("rank_desc", -lines.invoice_id)
    ledger = stock.allocate(stock.stock_init(reverse), reverse, order_by=("rank_desc",))
    got = {r.invoice_id: (r.status, r.remaining) for r in ledger.collect()}
    assert got == {2: ("ok", 25), 1: ("shortage", 25)}


def test_empty_inputs(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.TABLES.items()}
    zero_rows = [
        behaviour.action_rates(empty["user_actions"]),
        behaviour.net_flow(empty["transfers"]),
        behaviour.top_page_per_day(empty["user_actions"]),
        behaviour.last_action_gap(empty["user_actions"]),
        behaviour.task_chains(empty["tasks"]),
        behaviour.score_rank(empty["scores"]),
        behaviour.product_pair_counts(empty["invoice_lines"]),
        behaviour.product_pairs(empty["invoice_lines"], empty["products"]),
        reports.monthly_report(empty["invoices"], empty["invoice_lines"], empty["products"],
                               empty["shoppers"], empty["staff"]),
        reports.month_index(empty["invoices"]),
        reports.invoice_status(empty["invoices"], empty["invoice_lines"]),
        stock.allocate(stock.stock_init(empty["invoice_lines"]), empty["invoice_lines"]),
        maintenance.totals_on_line_change(
            empty["invoices"], empty["invoice_lines"].select("invoice_id", "line_no", "product_id", "qty"),
            empty["products"], empty["line_changes"]),
    ]
    assert [df.count() for df in zero_rows] == [0] * len(zero_rows)
    overlap = behaviour.channel_overlap(empty["user_actions"]).collect()
    assert [tuple(r) for r in overlap] == [(None, None, None)]
    rate = behaviour.upgrade_rate(empty["app_users"], empty["user_actions"]).collect()
    assert [tuple(r) for r in rate] == [(None,)]


def test_task_chains_without_groups_and_chronological_months(spark, shop):
    rows = [(1, 1, "t", D(2020, 10, 1), D(2020, 10, 2)), (2, 2, "t", D(2020, 10, 2), D(2020, 10, 5))]
    df = frame(spark, schemas.TASKS, rows)
    together = [tuple(r) for r in behaviour.task_chains(df, by=()).collect()]
    assert together == [(D(2020, 10, 1), D(2020, 10, 5), 4)]
    per_team = sorted(tuple(r) for r in behaviour.task_chains(df).collect())
    assert per_team == [(1, D(2020, 10, 1), D(2020, 10, 2), 1), (2, D(2020, 10, 2), D(2020, 10, 5), 3)]
    months = [r.month for r in reports.month_index(shop["invoices"], chronological=True).orderBy("month_id").collect()]
    assert months == ["02-2021", "01-2021", "12-2020"]
