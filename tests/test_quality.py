"""Validation and profiling checks on small frames with planted faults."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from builders import line, order_lines
from grossnet import Warehouse
from grossnet.operators import cleaning, quality
from grossnet.plans import measures


def _frame(spark, codes):
    return spark.createDataFrame([(c,) for c in codes], "customer_code string")


def test_orphans_keep_repeats_and_nulls(spark):
    sales = _frame(spark, ["A", "X", "X", None])
    master = _frame(spark, ["A", "B"])
    got = [r.customer_code for r in quality.orphan_codes(sales, master, "customer_code").collect()]
    assert sorted(got, key=str) == [None, "X", "X"]


def test_not_in_is_empty_when_the_reference_holds_null(spark):
    sales = _frame(spark, ["A", "X", None])
    assert [r.customer_code for r in quality.not_in_codes(sales, _frame(spark, ["A", "B"]), "customer_code").collect()] == ["X"]
    assert quality.not_in_codes(sales, _frame(spark, ["A", None]), "customer_code").count() == 0


def test_duplicate_checks(spark):
    rows = spark.createDataFrame(
        [("2013-01-01", "P", "C", "M", "R", "Z", 1), ("2013-01-01", "P", "C", "M", "R2", "Z", 1), (None, None, "C", "M", "R", "Z", 1), (None, None, "C", "M", "R", "Z", 1)],
        "sales_month string, product_code string, customer_code string, market string, region string, sub_zone string, sold_quantity int",
    )
    assert quality.duplicate_keys(rows).count() == 1
    assert quality.duplicate_profile(rows).count() == 2


def test_null_counts_and_stats(spark):
    rows = spark.createDataFrame(
        [(None, "P", 1), ("C", None, None), ("C", "P", 2)], "customer_code string, product_code string, sold_quantity bigint"
    )
    row = quality.missing_summary(rows).first()
    assert (row.null_customers, row.null_products, row.null_quantities) == (1, 1, 1)
    stats = quality.quantity_stats(rows).first()
    assert (stats.min_quantity, stats.max_quantity, stats.avg_quantity) == (1, 2, D("1.5000"))


def test_column_distribution_quartiles(spark):
    rows = [line("2013-01-01", "C", "P", s, s) for s in range(1, 101)]
    rows.append(line("2013-01-01", "C", "P", None, None))
    dist = {r.column_name: r for r in quality.column_distribution(order_lines(spark, rows), ["sales", "quantity"]).collect()}
    q = dist["quantity"]
    assert (q.rows, q.non_null, q.completeness_pct) == (101, 100, D("99.01"))
    assert abs(q.median - 50) <= 1 and abs(q.q1 - 25) <= 1 and abs(q.q3 - 75) <= 1


def test_repeat_customers(spark):
    rows = [line("2013-01-01", "A", "P", 1, 1), line("2013-02-01", "A", "P", 1, 1), line("2013-01-01", "B", "P", 1, 1)]
    row = measures.repeat_customers(Warehouse(order_lines(spark, rows))).first()
    assert (row.customers, row.repeat_customers, row.repeat_pct) == (2, 1, D("50.00"))


def test_sales_drilldown_levels(spark):
    rows = [
        line("2013-01-01", "A", "P", 100, 1, market="M1", region="R1", country="Z1"),
        line("2013-01-01", "B", "P", 100, 2, market="M1", region="R2", country="Z2"),
        line("2013-01-01", "C", "P", 100, 3, market="M2", region="R3", country="Z3"),
    ]
    got = measures.sales_drilldown(Warehouse(order_lines(spark, rows)))
    levels = {r.level: 0 for r in got.collect()}
    assert sorted(levels) == [0, 1, 2, 3]
    total = got.where(F.col("level") == 0).first()
    assert total.quantity == 6 and total.market is None


def test_narrowed_types_hold_the_forecast_after_a_month_of_returns(spark):
    quantities = [-1, *[1] * 11, 2_000_000]
    months = [f"{2012 + i // 12}-{i % 12 + 1:02d}-01" for i in range(13)]
    wh = Warehouse(order_lines(spark, [line(m, "A", "P", 1, q) for m, q in zip(months, quantities)]))
    table = wh.actual_vs_forecast
    narrowed = cleaning.cast_warehouse_types({"table": table})["table"]
    assert dict(narrowed.dtypes)["sold_quantity"] == "int"
    row, full = (frame.where("sold_quantity = 2000000").first() for frame in (narrowed, table))
    assert row.forecast_quantity == full.forecast_quantity < -(10**10)
