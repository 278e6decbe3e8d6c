"""Exact NTILE against the built-in window, and the boundary cases of the reports."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import line, order_lines
from grossnet import Warehouse
from grossnet.functions.keys import K5
from grossnet.operators import tiers
from grossnet.operators.ranking import exact_ntile
from grossnet.operators.series import SERIES
from grossnet.operators.waterfall import operational_expense
from grossnet.plans import reports


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_exact_ntile_equals_builtin(spark, partitions):
    rnd = random.Random(7)
    rows = []
    for g in range(4):
        n = [1, 2, 50, 301][g]
        for i in range(n):
            value = None if rnd.random() < 0.05 else rnd.choice([0, 1, 2, 3, 5, 8, 13]) * 10
            rows.append((2010 + g, f"k{i:04d}", value))
    df = spark.createDataFrame(rows, "grp int, key string, value int")
    order = [F.col("value").desc_nulls_last(), F.col("key").asc()]
    ours = exact_ntile(df, "grp", order, 3, out_col="tile", partitions=partitions)
    builtin = df.withColumn("tile", F.ntile(3).over(Window.partitionBy("grp").orderBy(*order)))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, builtin.collect()))


def _accuracy_rows(spark, pairs):
    return spark.createDataFrame(
        [("C1", "Name", 2014, f, s) for f, s in pairs],
        "customer_code string, customer_name string, fiscal_year int, forecast_quantity bigint, sold_quantity bigint",
    )


def test_forecast_accuracy_measures(spark):
    got = reports.forecast_error_measures(_accuracy_rows(spark, [(12, 10), (8, 11)]), ["customer_code"]).first()
    assert (got.net_error, got.absolute_net_error) == (-1, 5)
    assert (got.net_error_pct, got.abs_error_pct, got.forecast_accuracy) == (D("-5.00"), D("25.00"), D("75.00"))
    zero = reports.forecast_error_measures(_accuracy_rows(spark, [(0, 5)]), ["customer_code"]).first()
    assert zero.forecast_accuracy is None
    floor = reports.forecast_error_measures(_accuracy_rows(spark, [(2, 10)]), ["customer_code"]).first()
    assert floor.forecast_accuracy == D("0.00")


def test_market_badge_threshold(spark):
    for qty, badge in ((26000, "Silver"), (26001, "Gold")):
        wh = Warehouse(order_lines(spark, [line("2013-06-01", "C", "P", 10, qty, market="APAC")]))
        row = reports.market_badge(wh, "APAC", 2014).first()
        assert (row.total_quantity, row.badge) == (qty, badge)
    wh = Warehouse(order_lines(spark, [line("2013-06-01", "C", "P", 10, 5, market="EU")]))
    row = reports.market_badge(wh, "APAC", 2014).first()
    assert (row.total_quantity, row.badge) == (0, "Silver")
    assert reports.market_badge(wh, "  ", 2014).first().market == "India"


def test_expense_band_edges(spark):
    rows = spark.createDataFrame(
        [("A", "R", "Z", 2014, D("200000.00")), ("B", "R", "Z", 2014, D("199999.99")), ("C", "R", "Z", 2014, None)],
        "market string, region string, sub_zone string, fiscal_year int, net_sales decimal(18,2)",
    )
    got = {r.market: (r.ads_promotions_pct, r.other_operational_expense_pct) for r in operational_expense(rows).collect()}
    assert got == {
        "A": (D("0.060"), D("0.075")),
        "B": (D("0.055"), D("0.070")),
        "C": (D("0.035"), D("0.050")),
    }


def test_top_n_breaks_ties_by_name(spark):
    # One series per year keeps every series in tier 1, so the totals tie.
    rows = [line(f"201{i + 1}-06-01", f"C{i}", "P", 100, 1, customer_name=n) for i, n in enumerate(["b", "a", "c"])]
    wh = Warehouse(order_lines(spark, rows))
    names = [r.customer_name for r in reports.top_customers_net(wh, 2).collect()]
    assert names == ["a", "b"]


def test_running_and_moving_average(spark):
    rows = [line(f"2013-{m:02d}-03", "C", "P", 100 * m, 1) for m in (1, 2, 3, 4)]
    wh = Warehouse(order_lines(spark, rows))
    run = [r.running_sales for r in reports.running_sales(wh).orderBy("sales_month").collect()]
    monthly = [r.total_sales for r in reports.running_sales(wh).orderBy("sales_month").collect()]
    assert run == [sum(monthly[: i + 1]) for i in range(4)]
    avg = [r.moving_avg for r in reports.moving_average_sales(wh).orderBy("sales_month").collect()]
    expect = [float(sum(monthly[max(0, i - 2) : i + 1])) / len(monthly[max(0, i - 2) : i + 1]) for i in range(4)]
    assert avg == pytest.approx(expect)


def test_filters_apply_after_tiering(spark):
    # The small EU customer's tier depends on the large US customer's sales
    # in the same year, so filtering by market must not change its rate.
    rows = [
        line("2013-05-05", "BIG", "P", 1000, 1, market="US"),
        line("2013-05-05", "MID", "P", 500, 1, market="US"),
        line("2013-05-05", "SMALL", "P", 10, 1, market="EU"),
    ]
    wh = Warehouse(order_lines(spark, rows))
    small = wh.net_sales_waterfall.where(F.col("market") == "EU").first()
    assert small.discount_pct == D("0.0800")
    assert dt.date(2013, 5, 1) == small.sales_month


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_previous_in_order_equals_lag(spark, partitions):
    from grossnet.operators.ranking import previous_in_order

    rnd = random.Random(3)
    # One hot key holds most rows so it spans several range partitions.
    rows = [("hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 9)}", i, rnd.choice([None, 1, 2, 3])) for i in range(400)]
    rows.append((None, 1000, 5))
    rows.append((None, 1001, 6))
    df = spark.createDataFrame(rows, "k string, t int, v int")
    ours = previous_in_order(df, ["k"], [F.col("t").asc()], "v", partitions=partitions)
    w = Window.partitionBy("k").orderBy("t")
    ref = df.withColumns({"previous": F.lag("v").over(w), "is_first": F.row_number().over(w) == 1})
    assert sorted(map(tuple, ours.select("k", "t", "v", "previous", "is_first").collect()), key=str) == sorted(
        map(tuple, ref.select("k", "t", "v", "previous", "is_first").collect()), key=str
    )


def test_tiers_equal_ntile_with_ties_and_unknown_totals(spark):
    keys = F.struct(*[F.concat(F.lit(c), F.col("id") % 7919).alias(c) for c in K5]).alias(SERIES)
    total = F.when(F.col("id") % 10 < 4, F.lit(50)).when(F.col("id") % 10 < 9, F.pmod(F.xxhash64("id"), F.lit(100)))
    totals = spark.range(5000).select((F.when(F.col("id") < 2, 2011).otherwise(2012 + F.col("id") % 2)).cast("int").alias("year"), keys, total.cast("decimal(38,6)").alias("total_gross"))
    order = Window.partitionBy("year").orderBy(F.col("total_gross").desc_nulls_last(), F.col(SERIES).asc())
    expected = {(r.year, r[SERIES]): r.tier for r in totals.withColumn("tier", F.ntile(3).over(order)).collect()}
    got = tiers.tiered(totals, tiers.tier_bounds(totals))
    assert {(r.year, r[SERIES]): r.tier for r in got.collect()} == expected


@pytest.mark.parametrize("table", ["waterfall_rows", "freight_cost", "manufacturing_cost"])
def test_rates_follow_from_the_stored_pass_without_a_shuffle(spark, table):
    wh = Warehouse(order_lines(spark, [line(f"2014-0{m}-01", c, "P", 10 * m, m) for m in range(1, 5) for c in "ABC"]))
    plan = getattr(wh, table)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
