"""What becomes of the order lines on their way to the net-sales report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.functions.calendar import fiscal_year, month_start
from grossnet.functions.keys import K6, all_present
from grossnet.plans.warehouse import Warehouse


def reconcile_warehouse(orders: DataFrame, wh: Warehouse) -> DataFrame:
    """Lines, quantity and revenue per market, fiscal year and outcome.

    ``wh`` is the warehouse built from ``orders``.  A line shares the outcome
    of the monthly row that it is part of:

    * ``missing_key``: its month, product, customer or place is missing;
    * ``no_rate``: a price or rate is missing, so the report lacks the row;
    * ``no_amount``: the report has the row, but without net sales;
    * ``reported``: the line is part of the reported net sales.
    """
    monthly = orders.groupBy(
        month_start("order_date").alias("sales_month"),
        F.col("product_id").alias("product_code"),
        F.col("customer_id").alias("customer_code"),
        "market",
        "region",
        F.col("country").alias("sub_zone"),
    ).agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("sales").alias("revenue"))
    reported = wh.net_sales_waterfall.select(*K6, "net_sales", F.lit(True).alias("has_row"))
    outcome = (
        F.when(~all_present(K6), "missing_key")
        .when(F.col("has_row").isNull(), "no_rate")
        .when(F.col("net_sales").isNull(), "no_amount")
        .otherwise("reported")
    )
    traced = monthly.join(reported, K6, "left").withColumns(
        {"outcome": outcome, "fiscal_year": fiscal_year("sales_month", wh.config.fiscal_shift_months)}
    )
    return traced.groupBy("market", "fiscal_year", "outcome").agg(
        F.sum("lines").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
        F.sum("net_sales").cast("decimal(28,2)").alias("net_sales"),
    )
