"""Gross-to-net revenue waterfall and the tables built on it.

Each step rounds per row, before any aggregation:

    gross_price_total         = r2(gross_price * sold_quantity)
    net_invoice_sales         = r2(total - total * discount_pct)
    post_invoice_discount_pct = round(post_discount_pct + other_discount_pct, 4)
    net_sales                 = r2(net_invoice_sales * (1 - post_invoice_discount_pct))

A fact row enters the waterfall only if its grain (all parts present)
matches a price row, a pre-invoice row and a post-invoice row.  All three
derive from the same grain row that carries the quantity (or, for the year
after the base year, from the same series' base-year rows), so the series
pass supplies them without joining the price and rate tables back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.config import DEFAULT_CONFIG, WarehouseConfig
from grossnet.functions.calendar import fiscal_year
from grossnet.functions.keys import GEO, K6, all_present, geo_key, null_safe_join
from grossnet.functions.money import dec, r2, round_to
from grossnet.operators.tiers import is_history, tier_rate

WATERFALL_COLUMNS = [
    *K6,
    "fiscal_year",
    "customer_name",
    "product_name",
    "product_category",
    "product_division",
    "sold_quantity",
    "gross_price",
    "gross_price_total",
    "discount_pct",
    "net_invoice_sales",
    "post_invoice_discount_pct",
    "net_sales",
]


def apply_deductions(rows: DataFrame) -> DataFrame:
    """Add the rounded waterfall steps to rows with price, quantity and rates."""
    total = r2(F.col("gross_price") * F.col("sold_quantity"))
    rows = rows.withColumn("gross_price_total", total)
    gpt = F.col("gross_price_total")
    rows = rows.withColumns(
        {
            "net_invoice_sales": r2(gpt - gpt * F.col("discount_pct")),
            "post_invoice_discount_pct": round_to(
                F.col("post_discount_pct") + F.col("other_discount_pct"), 4, 6
            ),
        }
    )
    return rows.withColumn(
        "net_sales",
        r2(F.col("net_invoice_sales") * (dec(1, 1, 0) - F.col("post_invoice_discount_pct"))),
    )


def rated_rows(frame: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG, quantity: str = "sold_quantity") -> DataFrame:
    """Grain rows that have a price, a pre-invoice and a post-invoice row.

    History rows (all grain parts present) take their own price and the
    rates of their own tier.  A row of the year after the base year takes
    the projected price and the base-year tier's projected rates when its
    series sold in the same month of the base year and the projected month
    has post-invoice rates; everything comes from the series pass, so no
    join is needed.
    """
    pre = config.card("discount_pct")
    post = config.card("post_discount_pct")
    other = config.card("other_discount_pct")
    months = sorted(
        set(pre.projected_months or range(1, 13))
        & set(post.projected_months or range(1, 13))
        & set(other.projected_months or range(1, 13))
    )
    history = is_history(config) & all_present(K6)
    ahead = (
        (F.col("year") == config.base_year + 1)
        & all_present(K6)
        & F.col("prior_base_row")
        & F.month("sales_month").isin(*months)
    )

    def pick(hist, proj):
        return F.when(history, hist).otherwise(proj)

    return frame.where(history | ahead).select(
        *K6,
        F.col(quantity).alias("sold_quantity"),
        pick(F.col("gross_price"), F.col("projected_price")).alias("gross_price"),
        pick(tier_rate(pre.history), tier_rate(pre.projected, "base_tier")).alias("discount_pct"),
        pick(tier_rate(post.history), tier_rate(post.projected, "base_tier")).alias("post_discount_pct"),
        pick(tier_rate(other.history), tier_rate(other.projected, "base_tier")).alias("other_discount_pct"),
        pick(F.col("tier"), F.col("base_tier")).alias("tier"),
        (~history).alias("projected"),
    )


def waterfall_rows(frame: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Priced, rated and deducted fact rows, before names are attached."""
    return apply_deductions(rated_rows(frame, config)).withColumn(
        "fiscal_year", fiscal_year("sales_month", config.fiscal_shift_months)
    )


DETAIL_COLUMNS = ["segment", "tier", "projected", "post_discount_pct", "other_discount_pct"]


def net_sales_waterfall(
    rows: DataFrame, customers: DataFrame, products: DataFrame, detail: bool = False
) -> DataFrame:
    """Waterfall rows with customer and product names.

    Inner joins on the codes: rows whose customer or product is missing from
    its dimension drop out.  ``detail`` also keeps the customer segment, the
    tier, whether the row was projected and the two post-invoice rates, which
    the market-sales table and the margin measures read.
    """
    cust = customers.select("customer_code", "customer_name", "segment")
    prod = products.select("product_code", "product_name", "product_category", "product_division")
    joined = rows.join(cust, "customer_code", "inner").join(prod, "product_code", "inner")
    cols = list(WATERFALL_COLUMNS) + (DETAIL_COLUMNS if detail else [])
    return joined.select(*cols)


def market_sales(waterfall_with_segment: DataFrame) -> DataFrame:
    """Each waterfall row's net sales beside its sub-zone, category and fiscal-year total.

    The totals are a partial-then-final aggregate joined back on the group
    keys (NULLs match NULLs), instead of a window whose few large groups
    would each land in one task.
    """
    rows = waterfall_with_segment.select(
        *K6,
        F.col("product_category").alias("category"),
        "fiscal_year",
        "segment",
        F.col("net_sales").alias("sales_amount"),
    )
    group = ["sub_zone", "category", "fiscal_year"]
    totals = rows.groupBy(*group).agg(
        F.sum("sales_amount").alias("total_market_sales_amount")
    )
    return null_safe_join(rows, totals, group, "inner").select(
        *K6,
        "category",
        "fiscal_year",
        "segment",
        "sales_amount",
        F.col("total_market_sales_amount").cast("decimal(28,2)"),
    )


def operational_expense(waterfall: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Net sales per geography and fiscal year with the banded expense rates."""
    totals = waterfall.groupBy(*GEO, "fiscal_year").agg(
        F.sum("net_sales").cast("decimal(28,2)").alias("total_net_sales")
    )
    net = F.col("total_net_sales")
    ads = None
    other = None
    for bound, ads_rate, other_rate in config.expense_bands:
        cond = net >= F.lit(str(bound)).cast("decimal(28,2)")
        ads = (F.when(cond, F.lit(str(ads_rate))) if ads is None else ads.when(cond, F.lit(str(ads_rate))))
        other = (
            F.when(cond, F.lit(str(other_rate)))
            if other is None
            else other.when(cond, F.lit(str(other_rate)))
        )
    floor_ads, floor_other = config.expense_floor
    return totals.select(
        *GEO,
        "fiscal_year",
        geo_key().alias("geo_key"),
        "total_net_sales",
        ads.otherwise(F.lit(str(floor_ads))).cast("decimal(4,3)").alias("ads_promotions_pct"),
        other.otherwise(F.lit(str(floor_other))).cast("decimal(4,3)").alias(
            "other_operational_expense_pct"
        ),
    )
