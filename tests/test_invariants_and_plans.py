"""Invariants of the warehouse on real inputs, and the shape of the physical plans."""

from pyspark.sql import functions as F

from builders import line, order_lines
from compare import normalized
from conftest import data_dir
from grossnet import Warehouse
from grossnet.functions.keys import K6
from grossnet.operators import series
from grossnet.plans import entrypoints, reports
from grossnet.plans.layout import write_partitioned_fact
from grossnet.plans.tier_changes import TierUpdate
from grossnet.plans.versions import VersionedTables


def _wh(spark, name="sf0.01"):
    return Warehouse.from_dir(spark, data_dir(name))


def test_quantity_is_conserved(spark):
    wh = _wh(spark, "odd")
    lines = wh.orders.agg(F.sum("quantity")).first()[0]
    fact = wh.fact_sales_monthly.agg(F.sum("sold_quantity")).first()[0]
    assert lines == fact


def test_grain_is_unique(spark):
    wh = _wh(spark, "odd")
    for name in ("fact_sales_monthly", "gross_price", "pre_invoice_deduction", "post_invoice_deductions",
                 "manufacturing_cost", "freight_cost", "demand_forecast", "net_sales_waterfall"):
        frame = wh.table(name)
        assert frame.groupBy(*K6).count().where("count > 1").count() == 0, name


def test_waterfall_steps_never_increase(spark):
    rows = _wh(spark).net_sales_waterfall.where(F.col("gross_price_total") >= 0)
    bad = rows.where(
        (F.col("net_sales") > F.col("net_invoice_sales")) | (F.col("net_invoice_sales") > F.col("gross_price_total"))
    )
    assert rows.count() > 0 and bad.count() == 0


def test_tier_sizes_differ_by_at_most_one(spark):
    sizes = _wh(spark).sales_tiers.groupBy("year", "tier").count()
    spread = sizes.groupBy("year").agg((F.max("count") - F.min("count")).alias("spread"))
    assert spread.where("spread > 1").count() == 0


def test_results_do_not_depend_on_partition_count(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = normalized(_wh(spark).net_sales_waterfall.collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        eleven = normalized(_wh(spark).net_sales_waterfall.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == eleven


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_report_plans(spark):
    wh = _wh(spark, "sf0.001")
    for frame in (wh.net_sales_waterfall, wh.demand_forecast, reports.top_markets_by_net_sales(wh)):
        plan = _plan(frame)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_series_pass_sorts_once(spark):
    orders = order_lines(spark, [line("2014-01-10", "A", "P", 100, 2)])
    wh = Warehouse(orders)
    assert _plan(series.series_pass(wh.series_grain)).count("Sort [") == 1


def test_expense_totals_need_no_names(spark):
    orders = order_lines(spark, [line("2014-01-10", "A", "P", 100, 2)])
    assert "Join" not in _plan(Warehouse(orders).operational_expense)


def test_validation_runs_one_series_pass(spark, fresh_output, monkeypatch):
    runs, run = [], series.series_pass
    monkeypatch.setattr(series, "series_pass", lambda *args: runs.append(1) or run(*args))
    assert entrypoints.validate_warehouse(spark, data_dir("sf0.001")).count() > 0
    assert len(runs) == 1


def test_stored_tier_totals_are_not_added_up_again(spark, tmp_path):
    update = TierUpdate(spark, str(tmp_path))
    update.rank(order_lines(spark, [line("2014-01-10", "A", "P", 100, 2)]))
    assert "Exchange" not in _plan(update._ranked(VersionedTables(spark, str(tmp_path)), {2014}))


def test_stored_fact_prunes_fiscal_years(spark, tmp_path):
    fact = _wh(spark, "sf0.001").fact_sales_monthly
    path = str(tmp_path / "fact")
    write_partitioned_fact(fact, path)
    stored = spark.read.parquet(path).where((F.col("fiscal_year") == 2014) & (F.col("customer_code") == "VT-00000000"))
    plan = _plan(stored)
    assert "PartitionFilters: [isnotnull(fiscal_year" in plan
    assert "PushedFilters: [IsNotNull(customer_code), EqualTo(customer_code,VT-00000000)]" in plan
    back = entrypoints.read_partitioned_fact(spark, path, fact.columns)
    assert normalized(back.collect()) == normalized(fact.collect())
