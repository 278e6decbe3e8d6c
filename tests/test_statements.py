"""The profit-and-loss statement reconciles with the waterfall; drill-downs add up."""

from pyspark.sql import functions as F

from conftest import data_dir
from grossnet import Warehouse
from grossnet.plans import measures


def test_profit_and_loss_reconciles_with_waterfall(spark):
    wh = Warehouse.from_dir(spark, data_dir("sf0.01"))
    pnl = {(r.fiscal_year, r.line_item): r.amount for r in measures.profit_and_loss(wh).collect()}
    expensed = measures.expensed_rows(wh)
    net = {r.fiscal_year: r.s for r in expensed.groupBy("fiscal_year").agg(F.sum("net_sales").alias("s")).collect()}
    assert net
    for fy, total in net.items():
        assert pnl[(fy, "Net sales")] == total
        gross, pre, invoice = pnl[(fy, "Gross sales")], pnl[(fy, "Pre-invoice deductions")], pnl[(fy, "Net invoice sales")]
        assert gross - pre == invoice
        assert invoice - pnl[(fy, "Post-invoice deductions")] == total
        costs = pnl[(fy, "Manufacturing cost")] + pnl[(fy, "Freight cost")] + pnl[(fy, "Other cost")]
        assert total - costs == pnl[(fy, "Gross margin")]
        expense = pnl[(fy, "Advertising and promotions")] + pnl[(fy, "Other operating expense")]
        assert pnl[(fy, "Gross margin")] - expense == pnl[(fy, "Net profit")]


def test_product_drilldown_levels_add_up(spark):
    wh = Warehouse.from_dir(spark, data_dir("sf0.01"))
    rows = measures.sales_drilldown(wh, hierarchy=list(measures.PRODUCT_HIERARCHY)).collect()
    total = [r for r in rows if r.level == 0]
    divisions = [r for r in rows if r.level == 1]
    assert len(total) == 1 and divisions
    assert sum(r.net_sales for r in divisions) == total[0].net_sales
    assert sum(r.quantity for r in divisions) == total[0].quantity
    waterfall_total = wh.net_sales_waterfall.agg(F.sum("net_sales")).first()[0]
    assert total[0].net_sales == waterfall_total


def test_executive_summary_matches_measures(spark):
    wh = Warehouse.from_dir(spark, data_dir("sf0.01"))
    summary = measures.executive_summary(wh, 2014).first()
    profit = measures.net_profit(wh, by=["fiscal_year"]).where(F.col("fiscal_year") == 2014).first()
    assert (summary.net_sales, summary.net_profit) == (profit.net_sales, profit.net_profit)
    assert summary.orders > 0 and summary.customers > 0 and summary.products > 0


def test_year_to_date_and_to_go(spark):
    wh = Warehouse.from_dir(spark, data_dir("sf0.01"))
    rows = measures.ytd_ytg_sales(wh, as_of="2014-09-30").collect()
    assert rows and all(r.fiscal_year == 2015 for r in rows)
    ytd = sum(r.ytd_net_sales for r in rows)
    direct = (
        wh.net_sales_waterfall.where((F.col("sales_month") >= "2014-04-01") & (F.col("sales_month") <= "2014-09-01"))
        .agg(F.sum("net_sales"))
        .first()[0]
    )
    assert ytd == direct
    assert all(r.full_year_net_sales == r.ytd_net_sales + r.ytg_net_sales for r in rows)
    ytg = measures.forecast_priced_rows(wh).where(
        (F.col("sales_month") >= "2014-10-01") & (F.col("sales_month") <= "2015-03-01")
    )
    assert sum(r.ytg_net_sales for r in rows) == ytg.agg(F.sum("net_sales")).first()[0]
