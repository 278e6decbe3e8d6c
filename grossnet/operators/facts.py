"""The monthly grain: order lines summed per month, product, customer and place.

One aggregate over the order lines yields both the sold quantity and the
reconstructed gross revenue per monthly grain row, so the sales fact, the
price table and every rate table share a single scan and shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grossnet.config import DEFAULT_CONFIG, WarehouseConfig
from grossnet.functions.calendar import fiscal_year, month_start
from grossnet.functions.keys import K6, geo_key


def line_gross(sales="sales", discount="discount", discount_scale: int = 100) -> Column:
    """Revenue of one line before its discount, to six places.

    ``round(sales / (1 - discount / scale), 6)`` computed as
    ``sales / (scale - discount) * scale`` so the quotient keeps 19
    fractional digits before the single rounding.  A line discounted by the
    whole scale (100%) or with a NULL input contributes NULL.
    """
    s = F.col(sales) if isinstance(sales, str) else sales
    d = F.col(discount) if isinstance(discount, str) else discount
    scale = F.lit(discount_scale).cast("decimal(4,0)")
    remaining = (scale - d).cast("decimal(8,4)")
    quotient = F.try_divide(s.cast("decimal(24,10)"), remaining)
    grossed = F.round(quotient * F.lit(discount_scale).cast("decimal(4,0)"), 6)
    return F.when(d != scale, grossed).cast("decimal(30,6)")


def order_grain(orders: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Order lines projected onto the grain columns, quantity and line gross."""
    return orders.select(
        month_start("order_date").alias("sales_month"),
        F.col("product_id").alias("product_code"),
        F.col("customer_id").alias("customer_code"),
        F.col("market"),
        F.col("region"),
        F.col("country").alias("sub_zone"),
        F.col("quantity"),
        line_gross("sales", "discount", config.discount_scale).alias("line_gross"),
    )


def monthly_base(orders: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sold quantity and gross revenue per monthly grain row.

    NULL grain parts are values of their own; every line counts, repeated
    lines included.  Map-side partial aggregation runs before the shuffle.
    """
    return order_grain(orders, config).groupBy(*K6).agg(
        F.sum("quantity").alias("sold_quantity"),
        F.sum("line_gross").alias("gross"),
    )


def fact_sales_monthly(base: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The monthly sales fact: grain, geography key, quantity and fiscal year."""
    return base.select(
        *K6,
        geo_key().alias("geo_key"),
        F.col("sold_quantity").cast("bigint").alias("sold_quantity"),
        fiscal_year("sales_month", config.fiscal_shift_months).alias("fiscal_year"),
    )
