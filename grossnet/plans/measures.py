"""Profitability, forecast-quality and drill-down measures.

These are the dashboard measures of the warehouse: additive amounts summed
over caller-chosen dimensions, with ratios computed from the sums.

Cost rates follow a row's sales tier exactly like the discount rates, so
they are derived from the tier the waterfall row already carries instead of
joining the cost tables back on the monthly grain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grossnet.config import RateCard
from grossnet.functions.calendar import fiscal_year
from grossnet.functions.keys import GEO, K6, all_present
from grossnet.functions.money import percent_of, r2
from grossnet.operators.series import unfold
from grossnet.operators.tiers import is_base_year, is_history, tier_rate
from grossnet.operators.waterfall import apply_deductions
from grossnet.plans.reports import forecast_error_measures
from grossnet.plans.warehouse import Warehouse


def _card_rate(card: RateCard) -> Column:
    """A cost card's rate for a waterfall row; NULL where the card has no row."""
    hist = tier_rate(card.history)
    proj = tier_rate(card.projected)
    if card.projected_months is not None:
        proj = F.when(F.month("sales_month").isin(*card.projected_months), proj)
    return F.when(F.col("projected"), proj).otherwise(hist)


def costed_rows(wh: Warehouse) -> DataFrame:
    """Waterfall rows with manufacturing, freight and other cost amounts.

    Each cost is ``r2(net_sales * rate)``; rows lacking a manufacturing or a
    freight rate drop, as an inner join to those tables would drop them.
    """
    cfg = wh.config
    rows = wh.waterfall_detail.withColumns(
        {
            "manufacturing_pct": _card_rate(cfg.card("manufacturing_pct")),
            "freight_pct": _card_rate(cfg.card("freight_pct")),
            "other_pct": _card_rate(cfg.card("other_pct")),
        }
    ).where(F.col("manufacturing_pct").isNotNull() & F.col("freight_pct").isNotNull())
    ns = F.col("net_sales")
    return rows.withColumns(
        {
            "manufacturing_cost": r2(ns * F.col("manufacturing_pct")),
            "freight_cost": r2(ns * F.col("freight_pct")),
            "other_cost": r2(ns * F.col("other_pct")),
        }
    ).withColumn(
        "total_cost",
        (F.col("manufacturing_cost") + F.col("freight_cost") + F.col("other_cost")).cast(
            "decimal(20,2)"
        ),
    )


def _money_sum(col: str, alias: str | None = None) -> Column:
    return F.sum(col).cast("decimal(28,2)").alias(alias or col)


def gross_margin(wh: Warehouse, by: list[str] | None = None) -> DataFrame:
    """Net sales, cost, gross margin and margin percent per ``by`` (market and fiscal year)."""
    by = by or ["market", "fiscal_year"]
    agg = costed_rows(wh).groupBy(*by).agg(_money_sum("net_sales"), _money_sum("total_cost"))
    margin = (F.col("net_sales") - F.col("total_cost")).cast("decimal(28,2)")
    return agg.withColumn("gross_margin", margin).withColumn(
        "margin_pct", percent_of("gross_margin", "net_sales")
    )


def gross_margin_by_customer(wh: Warehouse) -> DataFrame:
    """Gross margin per customer code and fiscal year, with the customer's name."""
    by = ["customer_code", "fiscal_year", "customer_name"]
    return gross_margin(wh, by)


def expensed_rows(wh: Warehouse) -> DataFrame:
    """Costed rows with advertising and other operating expense amounts.

    The expense rates come from the banded table per geography and fiscal
    year (one row per group, a small aggregate of the waterfall).
    """
    rates = wh.operational_expense.select(
        *GEO, "fiscal_year", "ads_promotions_pct", "other_operational_expense_pct"
    )
    rows = costed_rows(wh).join(rates, [*GEO, "fiscal_year"], "inner")
    ns = F.col("net_sales")
    return rows.withColumns(
        {
            "ads_promotions": r2(ns * F.col("ads_promotions_pct")),
            "other_operating_expense": r2(ns * F.col("other_operational_expense_pct")),
        }
    ).withColumn(
        "operating_expense",
        (F.col("ads_promotions") + F.col("other_operating_expense")).cast("decimal(20,2)"),
    )


def profit_waterfall(wh: Warehouse) -> DataFrame:
    """Every net-sales row carried on to net profit; rows without cost rates drop."""
    margin = (F.col("net_sales") - F.col("total_cost")).cast("decimal(18,2)")
    profit = (F.col("net_sales") - F.col("total_cost") - F.col("operating_expense")).cast("decimal(18,2)")
    return expensed_rows(wh).select(
        *K6,
        "fiscal_year",
        "net_sales",
        "manufacturing_cost",
        "freight_cost",
        "other_cost",
        margin.alias("gross_margin"),
        "ads_promotions",
        F.col("other_operating_expense").alias("other_expense"),
        profit.alias("net_profit"),
    )


def net_profit(wh: Warehouse, by: list[str] | None = None) -> DataFrame:
    """Gross margin minus banded operating expense, with profit percent of net sales."""
    by = by or ["market", "fiscal_year"]
    agg = expensed_rows(wh).groupBy(*by).agg(
        _money_sum("net_sales"), _money_sum("total_cost"), _money_sum("operating_expense")
    )
    margin = (F.col("net_sales") - F.col("total_cost")).cast("decimal(28,2)")
    agg = agg.withColumn("gross_margin", margin)
    profit = (F.col("gross_margin") - F.col("operating_expense")).cast("decimal(28,2)")
    return agg.withColumn("net_profit", profit).withColumn(
        "net_profit_pct", percent_of("net_profit", "net_sales")
    )


# Statement lines of the profit-and-loss report, in order.
PNL_LINES = [
    ("gross_sales", "Gross sales"),
    ("pre_invoice_deductions", "Pre-invoice deductions"),
    ("net_invoice_sales", "Net invoice sales"),
    ("post_invoice_deductions", "Post-invoice deductions"),
    ("net_sales", "Net sales"),
    ("manufacturing_cost", "Manufacturing cost"),
    ("freight_cost", "Freight cost"),
    ("other_cost", "Other cost"),
    ("gross_margin", "Gross margin"),
    ("ads_promotions", "Advertising and promotions"),
    ("other_operating_expense", "Other operating expense"),
    ("net_profit", "Net profit"),
]


def profit_and_loss(wh: Warehouse, by: list[str] | None = None) -> DataFrame:
    """Ordered statement lines from gross sales to net profit per ``by`` (fiscal year).

    One aggregate computes every line; ``stack`` turns the wide row into
    ordered statement lines.
    """
    by = by or ["fiscal_year"]
    agg = expensed_rows(wh).groupBy(*by).agg(
        _money_sum("gross_price_total", "gross_sales"),
        _money_sum("net_invoice_sales"),
        _money_sum("net_sales"),
        _money_sum("manufacturing_cost"),
        _money_sum("freight_cost"),
        _money_sum("other_cost"),
        _money_sum("total_cost"),
        _money_sum("ads_promotions"),
        _money_sum("other_operating_expense"),
        _money_sum("operating_expense"),
    )
    agg = agg.withColumns(
        {
            "pre_invoice_deductions": F.col("gross_sales") - F.col("net_invoice_sales"),
            "post_invoice_deductions": F.col("net_invoice_sales") - F.col("net_sales"),
            "gross_margin": F.col("net_sales") - F.col("total_cost"),
        }
    ).withColumn("net_profit", F.col("gross_margin") - F.col("operating_expense"))
    stacked = ", ".join(
        f"{i}, '{label}', cast(`{col}` as decimal(28,2))" for i, (col, label) in enumerate(PNL_LINES, 1)
    )
    return agg.selectExpr(
        *by, f"stack({len(PNL_LINES)}, {stacked}) as (line_no, line_item, amount)"
    ).orderBy(*by, "line_no")


def ytd_ytg_sales(wh: Warehouse, as_of: str = "2014-09-30", by: list[str] | None = None) -> DataFrame:
    """Year-to-date actual net sales and year-to-go forecast net sales.

    The fiscal year is the one containing ``as_of``.  Year to date sums the
    waterfall's net sales from the first month of that fiscal year through
    the ``as_of`` month.  Year to go prices the forecast quantities of the
    remaining months through the same waterfall (actual or projected price,
    tier discounts and post-invoice rates).
    """
    by = by or ["market"]
    cfg = wh.config
    as_of_month = F.trunc(F.lit(as_of).cast("date"), "month")
    fy = fiscal_year(F.lit(as_of).cast("date"), cfg.fiscal_shift_months)
    in_year = fiscal_year("sales_month", cfg.fiscal_shift_months) == fy
    ytd = (
        wh.net_sales_waterfall.where(in_year & (F.col("sales_month") <= as_of_month))
        .groupBy(*by)
        .agg(_money_sum("net_sales", "ytd_net_sales"))
    )
    ytg_rows = forecast_priced_rows(wh).where(in_year & (F.col("sales_month") > as_of_month))
    ytg = ytg_rows.groupBy(*by).agg(_money_sum("net_sales", "ytg_net_sales"))
    both = ytd.join(ytg, by, "full_outer")
    return both.select(
        F.lit(as_of).cast("date").alias("as_of"),
        fy.alias("fiscal_year"),
        *by,
        F.coalesce("ytd_net_sales", F.lit(0).cast("decimal(28,2)")).alias("ytd_net_sales"),
        F.coalesce("ytg_net_sales", F.lit(0).cast("decimal(28,2)")).alias("ytg_net_sales"),
    ).withColumn("full_year_net_sales", (F.col("ytd_net_sales") + F.col("ytg_net_sales")).cast("decimal(28,2)"))


def forecast_priced_rows(wh: Warehouse) -> DataFrame:
    """Forecast quantities priced through the waterfall, one row per forecast grain row.

    History months use the in-sample forecast with the row's own price and
    tier rates; each base-year row also yields the next year's row with the
    projected forecast, the projected price and the base-year tier's
    projected rates (only in months that have post-invoice rates).
    """
    cfg = wh.config
    pre, post, other = (cfg.card(c) for c in ("discount_pct", "post_discount_pct", "other_discount_pct"))
    months = sorted(
        set(pre.projected_months or range(1, 13))
        & set(post.projected_months or range(1, 13))
        & set(other.projected_months or range(1, 13))
    )
    keys = [F.col(c) for c in K6[1:]]
    history = [
        F.col("sales_month"),
        *keys,
        F.col("history_forecast").alias("sold_quantity"),
        F.col("gross_price"),
        tier_rate(pre.history).alias("discount_pct"),
        tier_rate(post.history).alias("post_discount_pct"),
        tier_rate(other.history).alias("other_discount_pct"),
    ]
    projected = [
        F.add_months("sales_month", 12).alias("sales_month"),
        *keys,
        F.col("projected_forecast").alias("sold_quantity"),
        F.col("projected_price").alias("gross_price"),
        tier_rate(pre.projected, "base_tier").alias("discount_pct"),
        tier_rate(post.projected, "base_tier").alias("post_discount_pct"),
        tier_rate(other.projected, "base_tier").alias("other_discount_pct"),
    ]
    present = all_present(K6)
    rows = unfold(
        wh.series_frame,
        [
            (present & is_history(cfg), history),
            (present & is_base_year(cfg) & F.month("sales_month").isin(*months), projected),
        ],
    )
    return apply_deductions(rows)


def last_year_comparison(wh: Warehouse) -> DataFrame:
    """Monthly net sales beside the same month one calendar year earlier."""
    monthly = wh.net_sales_waterfall.groupBy("sales_month").agg(_money_sum("net_sales"))
    prior = monthly.select(
        F.add_months("sales_month", 12).alias("sales_month"),
        F.col("net_sales").alias("last_year_sales"),
    )
    joined = monthly.join(prior, "sales_month", "left")
    return joined.withColumn(
        "growth_pct",
        percent_of(F.col("net_sales") - F.col("last_year_sales"), "last_year_sales"),
    ).orderBy("sales_month")


def forecast_accuracy_by(wh: Warehouse, by: list[str]) -> DataFrame:
    """Forecast error and accuracy over the actual-versus-forecast rows per ``by``."""
    return forecast_error_measures(wh.actual_vs_forecast, by)


def forecast_accuracy_by_market(wh: Warehouse) -> DataFrame:
    return forecast_accuracy_by(wh, ["market", "fiscal_year"])


def forecast_accuracy_by_product(wh: Warehouse) -> DataFrame:
    return forecast_accuracy_by(wh, ["product_code", "fiscal_year"])


def forecast_backtest(wh: Warehouse) -> DataFrame:
    """The forecast tested on the past: each month projected a year ahead against what was then sold.

    One row per market and target month.  A projection uses its own month and
    earlier ones only, so the series pass that makes next year's forecast
    gives all of them at once.
    """
    cfg, year = wh.config, F.col("year")
    none = F.lit(None).cast("bigint")
    projected = [F.col("market"), F.add_months("sales_month", 12).alias("sales_month"), F.col("projected_forecast").alias("forecast"), none.alias("sold")]
    actual = [F.col("market"), F.col("sales_month"), none.alias("forecast"), F.col("sold_quantity").cast("bigint").alias("sold")]
    rows = unfold(
        wh.priced_series,
        [
            (year.between(cfg.first_year, cfg.base_year - 1), projected),
            (year.between(cfg.first_year + 1, cfg.base_year), actual),
        ],
    )
    totals = rows.groupBy("market", "sales_month").agg(
        F.coalesce(F.sum("forecast"), F.lit(0)).cast("bigint").alias("forecast_quantity"),
        F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("sold_quantity"),
    )
    by = ["market", "sales_month", "forecast_quantity", "sold_quantity"]
    return forecast_error_measures(totals, by).select(*by, "net_error", "abs_error_pct", "forecast_accuracy")


def forecast_bias_risk(wh: Warehouse) -> DataFrame:
    """Per customer and fiscal year: bias (net error percent) and the stock risk it signals."""
    rows = wh.actual_vs_forecast.join(
        wh.dim_customer.select("customer_code", "customer_name"), "customer_code", "inner"
    )
    measures = forecast_error_measures(rows, ["customer_code", "customer_name", "fiscal_year"])
    bias = F.col("net_error_pct")
    risk = (
        F.when(bias > 0, F.lit("Excess Stock"))
        .when(bias < 0, F.lit("Out of Stock"))
        .when(bias == 0, F.lit("None"))
    )
    return measures.select("customer_code", "fiscal_year", bias.alias("bias_pct"), risk.alias("risk"))


def segment_market_share(wh: Warehouse) -> DataFrame:
    """A segment's net sales as a percent of its sub-zone, category and fiscal-year total."""
    rows = wh.market_sales
    agg = rows.groupBy("sub_zone", "category", "fiscal_year", "segment").agg(
        _money_sum("sales_amount", "segment_sales"),
        F.max("total_market_sales_amount").alias("_group_total"),
    )
    return agg.select(
        "sub_zone",
        "category",
        "fiscal_year",
        "segment",
        "segment_sales",
        percent_of("segment_sales", "_group_total").alias("share_pct"),
    )


GEO_HIERARCHY = ["market", "region", "sub_zone"]
PRODUCT_HIERARCHY = ["product_division", "product_category", "product_name"]


def sales_drilldown(
    wh: Warehouse, hierarchy: list[str] | None = None, filters: Column | None = None
) -> DataFrame:
    """Quantity, gross and net sales with subtotals down a hierarchy.

    ``rollup`` produces every level in one aggregate; ``level`` counts the
    hierarchy columns that are not rolled up (0 is the grand total).
    """
    hierarchy = hierarchy or GEO_HIERARCHY
    rows = wh.net_sales_waterfall
    if filters is not None:
        rows = rows.where(filters)
    rolled = rows.rollup(*hierarchy).agg(
        F.sum("sold_quantity").cast("bigint").alias("quantity"),
        _money_sum("gross_price_total", "gross_total"),
        _money_sum("net_sales"),
        *[F.grouping(c).alias(f"_g_{c}") for c in hierarchy],
    )
    level = F.lit(len(hierarchy))
    for c in hierarchy:
        level = level - F.col(f"_g_{c}")
    return rolled.select(
        level.cast("int").alias("level"), *hierarchy, "quantity", "gross_total", "net_sales"
    ).orderBy("level", *[F.col(c).asc_nulls_first() for c in hierarchy])


def executive_summary(
    wh: Warehouse, fiscal_year_filter: int | None = 2014, market: str | None = None
) -> DataFrame:
    """One row of headline figures for a fiscal year and optional market.

    Sales, cost, margin, expense and profit come from the waterfall; order,
    customer and product counts from the order lines with the same filters.
    """
    rows = expensed_rows(wh)
    orders = wh.orders
    order_fy = fiscal_year("order_date", wh.config.fiscal_shift_months)
    if fiscal_year_filter is not None:
        rows = rows.where(F.col("fiscal_year") == fiscal_year_filter)
        orders = orders.where(order_fy == fiscal_year_filter)
    if market is not None:
        rows = rows.where(F.col("market") == market)
        orders = orders.where(F.col("market") == market)
    money = rows.agg(
        _money_sum("gross_price_total", "gross_sales"),
        _money_sum("net_sales"),
        _money_sum("total_cost"),
        _money_sum("operating_expense"),
    )
    counts = orders.agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
    )
    summary = money.withColumns(
        {
            "gross_margin": (F.col("net_sales") - F.col("total_cost")).cast("decimal(28,2)"),
        }
    ).withColumn(
        "net_profit", (F.col("gross_margin") - F.col("operating_expense")).cast("decimal(28,2)")
    )
    summary = summary.withColumns(
        {
            "margin_pct": percent_of("gross_margin", "net_sales"),
            "net_profit_pct": percent_of("net_profit", "net_sales"),
            "orders": counts.select("orders").scalar(),
            "customers": counts.select("customers").scalar(),
            "products": counts.select("products").scalar(),
        }
    )
    return summary.select(
        F.lit(fiscal_year_filter).cast("int").alias("fiscal_year"),
        F.lit(market).cast("string").alias("market"),
        "gross_sales",
        "net_sales",
        "total_cost",
        "gross_margin",
        "margin_pct",
        "operating_expense",
        "net_profit",
        "net_profit_pct",
        "orders",
        "customers",
        "products",
    )


def repeat_customers(wh: Warehouse) -> DataFrame:
    """Customers, those active in more than one month, and their share."""
    per = (
        wh.fact_sales_monthly.where(F.col("customer_code").isNotNull())
        .groupBy("customer_code")
        .agg(F.count_distinct("sales_month").alias("months"))
    )
    agg = per.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("months") > 1).alias("repeat_customers"),
    )
    return agg.withColumn("repeat_pct", percent_of("repeat_customers", "customers"))


def as_of_default(value: str | dt.date | None, default: str) -> str:
    return str(value) if value is not None else default
