"""Discount history, customer sets, session table and live totals over several runs.

All rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from builders import line, order_lines
from compare import diff_rows, normalized
from conftest import data_dir
from grossnet import Warehouse
from grossnet.functions.keys import K6
from grossnet.plans.customer_activity import CustomerActivity
from grossnet.plans.discount_history import DiscountHistory
from grossnet.plans.tier_changes import TierUpdate
from grossnet.plans.versions import completed_numbers
from grossnet.sources.order_files import parse_order_files
from grossnet.sources.tables import DISCOUNT_UPDATES_SCHEMA, ORDER_LINE_COLUMNS, read_table
from grossnet.streaming.market_totals import run_market_totals_stream
from grossnet.streaming.session_table import run_session_stream
from test_stateful_jobs import _feed_row, _write_feed

PLACE = ("P", "C", "M", "R", "Z")
MAY = dt.date(2014, 5, 1)


def _rates(spark, *rows):
    schema = ", ".join(["sales_month date", *[f"{c} string" for c in K6[1:]], "discount_pct decimal(6,4)"])
    return spark.createDataFrame([(month, *place, D(rate)) for month, place, rate in rows], schema)


def _updates(spark, *rows):
    data = [
        (number, dt.datetime(2015, month, 1, tzinfo=dt.timezone.utc), MAY, *place, None if rate is None else D(rate), "ops")
        for number, month, place, rate in rows
    ]
    return spark.createDataFrame(data, DISCOUNT_UPDATES_SCHEMA)


def _periods(history):
    rows = history.history().orderBy("product_code", F.col("valid_from").asc_nulls_first()).collect()
    month = lambda at: at and at.month
    return [(r["product_code"], r["discount_pct"], month(r["valid_from"]), month(r["valid_to"])) for r in rows]


def test_discount_periods_follow_each_other(spark, tmp_path):
    history = DiscountHistory(spark, str(tmp_path))
    other = ("Q", *PLACE[1:])
    keyless = ("S", None, *PLACE[2:])
    base = _rates(spark, (MAY, PLACE, "0.05"), (MAY, other, "0.05"), (MAY, keyless, "0.05"))
    updates = _updates(
        spark,
        (1, 2, PLACE, "0.08"),
        (2, 3, PLACE, "0.0650"),
        (3, 4, PLACE, "0.0650"),  # leaves the rate as it was
        (4, 5, PLACE, "1.01"),  # out of range
        (5, 6, keyless, "0.09"),  # matches no row
        (6, 2, other, None),
        (7, 7, other, "0.01"),
        (8, 7, other, "0.02"),  # same instant, later id
    )
    assert history.record(base, updates)
    expected = [
        ("P", D("0.0500"), None, 2),
        ("P", D("0.0800"), 2, 3),
        ("P", D("0.0650"), 3, None),
        ("Q", D("0.0500"), None, 2),
        ("Q", None, 2, 7),
        ("Q", D("0.0200"), 7, None),
        ("S", D("0.0500"), None, None),
    ]
    assert _periods(history) == expected
    assert not history.record(base, updates)
    assert completed_numbers(spark, os.path.join(str(tmp_path), "commits")) == [1]

    rates = {r["product_code"]: r["discount_pct"] for r in history.rates_at("2015-02-01 00:00:00").collect()}
    assert rates == {"P": D("0.0800"), "Q": None, "S": D("0.0500")}
    rates = {r["product_code"]: r["discount_pct"] for r in history.rates_at("2015-01-31 23:59:59").collect()}
    assert rates == {"P": D("0.0500"), "Q": D("0.0500"), "S": D("0.0500")}

    # An update that comes late, given without the earlier ones, splits its period.
    late = _updates(spark, (9, 1, PLACE, "0.0700"))
    assert history.record(base, late)
    assert _periods(history)[:3] == [("P", D("0.0500"), None, 1), ("P", D("0.0700"), 1, 2), ("P", D("0.0800"), 2, 3)]


def test_discount_history_without_rows(spark, tmp_path):
    history = DiscountHistory(spark, str(tmp_path))
    assert history.record(_rates(spark), _updates(spark))
    assert history.history().count() == 0
    assert not history.record(_rates(spark), _updates(spark))


def test_customers_of_any_months(spark, tmp_path):
    rows = [
        line("2013-03-05", "A", "P", 10, 1),
        line("2013-04-05", "A", "P", 10, 1),
        line("2013-04-06", "B", "P", 10, 1),
        line("2014-03-07", "B", "Q", 10, 1),
        line("2014-03-07", "B", "Q", 10, 1),
        line("2014-03-07", "C", "P", 10, 1, market="N"),
        line("2014-04-07", None, "P", 10, 1),
    ]
    activity = CustomerActivity(spark, str(tmp_path))
    activity.store(Warehouse(order_lines(spark, rows)).fact_sales_monthly)
    found = {(r["market"], r["sales_month"].isoformat()[:7]): tuple(r)[2:] for r in activity.report().collect()}
    assert found == {
        ("M", "2013-03"): (1, 1, 1, 1),
        ("M", "2013-04"): (2, 2, 2, 1),
        ("M", "2014-03"): (1, 2, 2, 0),
        ("M", "2014-04"): (0, 0, 1, 0),
        ("N", "2014-03"): (1, 1, 1, 1),
    }
    chosen = activity.customers_in([dt.date(2013, 3, 1), dt.date(2014, 3, 1)])
    assert {tuple(r) for r in chosen.collect()} == {("M", 2), ("N", 1)}


def _write_logs(folder, name, rows):
    schema = pa.schema([("ts", pa.timestamp("us")), ("session_id", pa.int64()), ("user_id", pa.int64()), ("log", pa.string())])
    data = [{"ts": ts and dt.datetime(2025, 1, ts), "session_id": s, "user_id": u, "log": log} for ts, s, u, log in rows]
    pq.write_table(pa.Table.from_pylist(data, schema=schema), os.path.join(folder, name))


def test_sessions_outlive_their_log(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    root = str(tmp_path / "out")
    first = [(2, 1, 7, " Viewed |  P-2 now"), (3, 1, 7, "VIEWED | P-1"), (3, 1, 7, "VIEWED | P-1"), (None, None, 7, None)]
    _write_logs(logs, "a.parquet", first)
    run_session_stream(spark, str(logs), root)
    # The purge removes the old file; a replay and a late row arrive.
    (logs / "a.parquet").unlink()
    _write_logs(logs, "b.parquet", [first[0], (1, 1, 7, "ORDER PLACED | P-1"), (4, 2, 7, "viewed|")])
    found = {r["session_id"]: tuple(r)[2:] for r in run_session_stream(spark, str(logs), root).collect()}
    day = lambda n: dt.datetime(2025, 1, n)
    assert found == {
        1: (day(1), day(3), 3, 2, 0, 1, ["P-1", "P-2"]),
        2: (day(4), day(4), 1, 1, 0, 0, []),
        None: (None, None, 1, 0, 0, 0, []),
    }
    again = run_session_stream(spark, str(logs), root)
    assert {r["session_id"]: tuple(r)[2:] for r in again.collect()} == found


def test_market_totals_follow_the_feed(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    wh = Warehouse(order_lines(spark, [line("2014-01-05", "A", "P", 20, 2), line("2014-01-05", "A", "Q", 9, 3)]))
    run = lambda: {
        (r["market"], r["sales_month"].isoformat()): tuple(r)[2:5]
        for r in run_market_totals_stream(spark, str(feed), wh.fact_sales_monthly, wh.gross_price, str(tmp_path / "out")).collect()
    }
    # January 2015 has a projected price for P and A: 10 x 1.05 / 12 = 0.875.
    rows = [_feed_row(1, 1, 1, 1, "P", "A", 4), _feed_row(2, 1, 2, 1, "P", "A", 5), _feed_row(3, 1, 3, 1, "X", "A", 6)]
    _write_feed(feed, "a.parquet", rows, 1_000)
    one = {("M", "2014-01-01"): (5, D("29.00"), 0), ("M", "2015-01-01"): (10, D("3.50"), 2)}
    assert run() == one
    _write_feed(feed, "b.parquet", [rows[0], _feed_row(4, 2, 9, 1, "Y", "A", -1), _feed_row(5, 2, 9, 1, "Z", "A", 1, None)], 2_000)
    two = one | {(None, "2015-01-01"): (1, None, 1)}
    assert run() == two
    assert run() == two


def test_tiers_after_new_lines_equal_a_full_ranking(spark, tmp_path):
    folder = data_dir("odd")
    orders = read_table(spark, folder, "order_lines").select(*ORDER_LINE_COLUMNS)
    accepted, _ = parse_order_files(read_table(spark, folder, "order_files"))
    update = TierUpdate(spark, str(tmp_path))
    update.rank(orders)
    changes = update.add(accepted).collect()
    before, after = Warehouse(orders).sales_tiers, Warehouse(orders.unionByName(accepted.select(*orders.columns))).sales_tiers
    columns = before.columns
    want = normalized(after.collect())
    assert not diff_rows(normalized(update.tiers().select(*columns).collect()), want)
    series = lambda row: (row["year"], *[row[c] for c in K6[1:]])
    old = {series(r): (r["tier"], r["total_gross"]) for r in before.collect()}
    moved = set()
    for r in after.collect():
        tier, gross = old.get(series(r), (None, None))
        if tier != r["tier"]:
            moved.add((*series(r), tier, r["tier"], gross, r["total_gross"]))
    assert moved and {tuple(r) for r in changes} == moved and len(changes) == len(moved)
    assert update.add(accepted.limit(0)).count() == 0


def test_tiers_of_a_first_load(spark, tmp_path):
    update = TierUpdate(spark, str(tmp_path))
    update.rank(order_lines(spark, []))
    assert update.tiers().count() == 0
    lines = order_lines(spark, [line("2014-01-05", "A", "P", 20, 2), line("2014-01-05", "B", "P", 30, 2)])
    moved = update.add(lines).select("customer_code", "old_tier", "new_tier").collect()
    assert {tuple(r) for r in moved} == {("B", None, 1), ("A", None, 2)}
