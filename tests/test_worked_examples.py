"""Hand-computed examples for pricing, tiers, the waterfall and the forecast."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from builders import line, order_lines
from grossnet import Warehouse
from grossnet.functions.calendar import fiscal_quarter, fiscal_year


def _warehouse(spark):
    rows = [
        line("2014-01-10", "C1", "P1", 900, 3, 10),
        line("2014-01-25", "C1", "P1", 500, 2, 0),
        line("2014-04-02", "C1", "P1", 600, 2, 0),
        line("2014-03-31", "C2", "P2", 400, 3, 20),
        line("2014-09-15", "C3", "P2", 100, 8, 0),
    ]
    return Warehouse(order_lines(spark, rows))


def test_waterfall_example(spark):
    wh = _warehouse(spark)
    got = {
        (r.sales_month, r.customer_code): (
            r.fiscal_year,
            r.sold_quantity,
            r.gross_price,
            r.gross_price_total,
            r.net_invoice_sales,
            r.net_sales,
        )
        for r in wh.net_sales_waterfall.collect()
    }
    assert got == {
        (dt.date(2014, 1, 1), "C1"): (2014, 5, D("300.0000"), D("1500.00"), D("1425.00"), D("1360.88")),
        (dt.date(2014, 4, 1), "C1"): (2015, 2, D("300.0000"), D("600.00"), D("570.00"), D("544.35")),
        (dt.date(2014, 3, 1), "C2"): (2014, 3, D("166.6667"), D("500.00"), D("467.50"), D("439.45")),
        (dt.date(2014, 9, 1), "C3"): (2015, 8, D("12.5000"), D("100.00"), D("92.00"), D("85.10")),
    }


def test_tiers_and_projected_prices(spark):
    wh = _warehouse(spark)
    tiers = {(r.year, r.customer_code): r.tier for r in wh.sales_tiers.collect()}
    assert tiers == {(2014, "C1"): 1, (2014, "C2"): 2, (2014, "C3"): 3}
    projected = {
        (r.sales_month, r.customer_code): r.gross_price
        for r in wh.gross_price.where(F.col("data_type") == "Forecast").collect()
    }
    assert projected[(dt.date(2015, 1, 1), "C1")] == D("52.5000")
    assert projected[(dt.date(2015, 4, 1), "C1")] == D("52.5000")
    assert projected[(dt.date(2015, 3, 1), "C2")] == D("14.5833")
    assert projected[(dt.date(2015, 9, 1), "C3")] == D("1.0938")


def test_projection_months_per_rate_table(spark):
    wh = _warehouse(spark)

    def months(frame):
        return sorted(
            r.sales_month for r in frame.where(F.year("sales_month") == 2015).collect()
        )

    all_months = [dt.date(2015, 1, 1), dt.date(2015, 3, 1), dt.date(2015, 4, 1), dt.date(2015, 9, 1)]
    assert months(wh.pre_invoice_deduction) == all_months
    assert months(wh.freight_cost) == all_months
    assert months(wh.post_invoice_deductions) == all_months[:2]
    assert months(wh.manufacturing_cost) == all_months[:2]


def test_price_is_null_without_quantity_or_revenue(spark):
    rows = [
        line("2013-05-05", "C1", "P1", 100, 0, 0),
        line("2013-06-05", "C2", "P1", 100, 4, 100),
    ]
    wh = Warehouse(order_lines(spark, rows))
    prices = {r.customer_code: r.gross_price for r in wh.gross_price.collect()}
    assert prices == {"C1": None, "C2": None}


def test_tier_sizes(spark):
    four = [line("2012-02-02", f"C{i}", "P", 100 * (5 - i), 1) for i in range(1, 5)]
    two = [line("2013-02-02", f"C{i}", "P", 100 * (3 - i), 1) for i in range(1, 3)]
    wh = Warehouse(order_lines(spark, four + two))
    got = {(r.year, r.customer_code): r.tier for r in wh.sales_tiers.collect()}
    assert [got[(2012, f"C{i}")] for i in range(1, 5)] == [1, 1, 2, 3]
    assert [got[(2013, f"C{i}")] for i in range(1, 3)] == [1, 2]


def _series(spark, first_2014_qty):
    rows = [line(f"2013-{m:02d}-10", "C", "P", 1000, 100) for m in range(1, 13)]
    rows.append(line("2014-01-10", "C", "P", 1000, first_2014_qty))
    return Warehouse(order_lines(spark, rows))


def test_forecast_examples(spark):
    expected = {200: (205, 208), 110: (120, 122), 100: (97, 98), 50: (54, 51)}
    for q, (in_sample, projected) in expected.items():
        fc = {r.sales_month: r.forecast_quantity for r in _series(spark, q).demand_forecast.collect()}
        assert fc[dt.date(2014, 1, 1)] == in_sample, q
        assert fc[dt.date(2015, 1, 1)] == projected, q


def test_single_row_forecast_rounds_half_away(spark):
    wh = Warehouse(order_lines(spark, [line("2012-07-01", "C", "P", 10, 10)]))
    assert [r.forecast_quantity for r in wh.demand_forecast.collect()] == [11]


def test_trends_and_clamps(spark):
    frame = _series(spark, 200).series_frame.where(F.col("sales_month") == "2014-01-01").first()
    assert frame.trend == "Increasing" and frame.growth_rate == D("0.25")
    frame = _series(spark, 50).series_frame.where(F.col("sales_month") == "2014-01-01").first()
    assert frame.trend == "Decreasing" and frame.growth_rate == D("-0.15")


def test_fiscal_calendar(spark):
    df = spark.createDataFrame(
        [(dt.date(2013, 3, 31),), (dt.date(2013, 4, 1),), (None,)], "d date"
    )
    got = [tuple(r) for r in df.select(fiscal_year("d"), fiscal_quarter("d")).collect()]
    assert got == [(2013, "Q4"), (2014, "Q1"), (None, "Q4")]


def test_date_dimension(spark):
    rows = [
        line("2013-08-05", "C", "P", 1, 1),
        line("2013-09-05", "C", "P", 1, 1),
        line("2011-01-05", "C", "P", 1, 1),
    ]
    dim = {r.full_date: r for r in Warehouse(order_lines(spark, rows)).dim_date.collect()}
    aug, sep, jan = dim[dt.date(2013, 8, 1)], dim[dt.date(2013, 9, 1)], dim[dt.date(2011, 1, 1)]
    assert (aug.fiscal_year, aug.fiscal_month) == (2013, 12)
    assert (sep.fiscal_year, sep.fiscal_month) == (2014, 1)
    assert (jan.week_of_year, jan.day_name, jan.is_weekend, jan.month_name) == (0, "Saturday", True, "January")
