"""Parameterised business reports over the warehouse.

Every report reads the monthly grain (fact, waterfall or actual-versus-
forecast), never the order lines, so it aggregates pre-aggregated rows.
Filters on customer, market and fiscal year are applied to the finished
warehouse tables: tiers depend on whole years, so filtering earlier would
change the rates.

Conventions:

* Reports that group by a name merge the codes that share it.
* Top-n reports order by the measure (NULL last) and break ties by the key
  ascending (NULL first); Spark runs them as a distributed top-k.
* Grand totals are scalar subqueries, computed once and inlined, never a
  window over all rows.
* ``G`` is ``round(sum(gross_price * sold_quantity), 2)`` over the fact
  joined to the price table on the grain; it can differ by cents from the
  sum of the waterfall's per-row rounded ``gross_price_total``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grossnet.functions.calendar import fiscal_quarter
from grossnet.functions.keys import K6, all_present
from grossnet.functions.money import in_millions, percent_of, ratio_by_count
from grossnet.plans.warehouse import Warehouse

DEFAULT_CUSTOMER = "VT-00000000"


def _sum_money(col: str, alias: str) -> Column:
    return F.sum(col).cast("decimal(28,2)").alias(alias)


def _top(frame: DataFrame, measure: str, key: str, n: int, ascending: bool = False) -> DataFrame:
    order = F.col(measure).asc_nulls_last() if ascending else F.col(measure).desc_nulls_last()
    return frame.orderBy(order, F.col(key).asc_nulls_first()).limit(n)


def _grand_total(frame: DataFrame, col: str) -> Column:
    return frame.agg(F.sum(col)).scalar()


def fact_with_price(wh: Warehouse) -> DataFrame:
    """Fact rows joined to the price table on the grain (all parts present)."""
    fact = wh.fact_sales_monthly.where(all_present(K6))
    price = wh.gross_price.where(all_present(K6)).select(*K6, "gross_price")
    return fact.join(price, K6, "inner").withColumn(
        "line_amount", F.col("gross_price") * F.col("sold_quantity")
    )


def _gross_g(alias: str) -> Column:
    return F.round(F.sum("line_amount"), 2).cast("decimal(38,2)").alias(alias)


# -- stored-procedure reports ------------------------------------------------


def forecast_error_measures(frame: DataFrame, by: list[str]) -> DataFrame:
    """Net and absolute forecast error and accuracy per ``by``.

    ``e = forecast - sold``; percentages are of the summed forecast, NULL
    when it is 0; accuracy is ``max(0, 100 - abs_error_pct)``, NULL when the
    percentage is NULL.
    """
    e = F.col("forecast_quantity") - F.col("sold_quantity")
    agg = frame.groupBy(*by).agg(
        F.sum(e).cast("bigint").alias("net_error"),
        F.sum(F.abs(e)).cast("bigint").alias("absolute_net_error"),
        F.sum("forecast_quantity").alias("_forecast"),
    )
    agg = agg.withColumns(
        {
            "net_error_pct": percent_of("net_error", "_forecast"),
            "abs_error_pct": percent_of("absolute_net_error", "_forecast"),
        }
    )
    accuracy = F.when(
        F.col("abs_error_pct").isNotNull(),
        F.greatest(F.lit(0).cast("decimal(38,2)"), F.lit(100).cast("decimal(38,2)") - F.col("abs_error_pct")),
    ).cast("decimal(38,2)")
    return agg.select(
        *by,
        "net_error",
        "net_error_pct",
        "absolute_net_error",
        "abs_error_pct",
        accuracy.alias("forecast_accuracy"),
    )


def forecast_accuracy(wh: Warehouse, fy: int = 2014) -> DataFrame:
    """Forecast accuracy per customer for one fiscal year, best first."""
    rows = wh.actual_vs_forecast.where(F.col("fiscal_year") == fy).join(
        wh.dim_customer.select("customer_code", "customer_name"), "customer_code", "inner"
    )
    measures = forecast_error_measures(rows, ["customer_code", "customer_name"])
    return measures.orderBy(F.col("forecast_accuracy").desc_nulls_last(), "customer_code")


def market_badge(wh: Warehouse, market: str | None = "APAC", fy: int = 2014) -> DataFrame:
    """``Gold`` when the market sold more than the threshold in the year, else ``Silver``.

    A NULL or blank market means the configured default market.
    """
    if market is None or market.strip() == "":
        market = wh.config.badge_default_market
    fact = wh.fact_sales_monthly.where((F.col("market") == market) & (F.col("fiscal_year") == fy))
    total = F.coalesce(F.sum("sold_quantity"), F.lit(0)).cast("bigint")
    return fact.agg(total.alias("total_quantity")).select(
        F.lit(market).alias("market"),
        F.lit(fy).cast("int").alias("fiscal_year"),
        "total_quantity",
        F.when(F.col("total_quantity") > wh.config.badge_threshold, F.lit("Gold"))
        .otherwise(F.lit("Silver"))
        .alias("badge"),
    )


def customer_monthly_gross_sales(wh: Warehouse, codes: str = DEFAULT_CUSTOMER) -> DataFrame:
    """Monthly gross sales ``G`` for a comma-separated customer list (items not trimmed)."""
    wanted = codes.split(",")
    rows = fact_with_price(wh).where(F.col("customer_code").isin(*wanted))
    return rows.groupBy("sales_month").agg(_gross_g("gross_sales")).orderBy("sales_month")


def _product_quantities(wh: Warehouse, fy: int | None) -> DataFrame:
    fact = wh.fact_sales_monthly
    if fy is not None:
        fact = fact.where(F.col("fiscal_year") == fy)
    return (
        fact.join(wh.dim_product.select("product_code", "product_name", "product_division"), "product_code")
        .groupBy("product_division", "product_name")
        .agg(F.sum("sold_quantity").cast("bigint").alias("total_quantity"))
    )


def top_products_by_division(wh: Warehouse, fy: int = 2014, n: int = 3) -> DataFrame:
    """Products by quantity within each division; equal totals share a dense rank."""
    totals = _product_quantities(wh, fy)
    w = Window.partitionBy("product_division").orderBy(F.col("total_quantity").desc_nulls_last())
    return (
        totals.withColumn("product_rank", F.dense_rank().over(w))
        .where(F.col("product_rank") <= n)
        .orderBy("product_division", "product_rank", "product_name")
    )


def _top_by_net_sales_mln(frame: DataFrame, key: str, n: int) -> DataFrame:
    ranked = frame.groupBy(key).agg(in_millions(F.sum("net_sales")).alias("net_sales_mln"))
    return _top(ranked, "net_sales_mln", key, n)


def top_customers_by_net_sales(wh: Warehouse, fy: int = 2014, market: str = "APAC", n: int = 5) -> DataFrame:
    rows = wh.net_sales_waterfall.where((F.col("fiscal_year") == fy) & (F.col("market") == market))
    return _top_by_net_sales_mln(rows, "customer_name", n)


def top_products_by_net_sales(wh: Warehouse, fy: int = 2014, market: str = "APAC", n: int = 5) -> DataFrame:
    rows = wh.net_sales_waterfall.where((F.col("fiscal_year") == fy) & (F.col("market") == market))
    return _top_by_net_sales_mln(rows, "product_name", n)


def top_markets_by_net_sales(wh: Warehouse, fy: int = 2014, n: int = 5) -> DataFrame:
    rows = wh.net_sales_waterfall.where(F.col("fiscal_year") == fy)
    return _top_by_net_sales_mln(rows, "market", n)


# -- window analyses -----------------------------------------------------------


def _monthly_net(wh: Warehouse, alias: str) -> DataFrame:
    return wh.net_sales_waterfall.groupBy("sales_month").agg(_sum_money("net_sales", alias))


def running_sales(wh: Warehouse) -> DataFrame:
    """Monthly net sales with a running total that never resets.

    The window runs over one row per month, so its single partition is
    bounded by the number of months, not by the data.
    """
    w = Window.orderBy("sales_month").rowsBetween(Window.unboundedPreceding, 0)
    return _monthly_net(wh, "total_sales").withColumn(
        "running_sales", F.sum("total_sales").over(w).cast("decimal(38,2)")
    )


def moving_average_sales(wh: Warehouse) -> DataFrame:
    """Monthly net sales with the mean of this and the two previous months present."""
    w = Window.orderBy("sales_month").rowsBetween(-2, 0)
    return _monthly_net(wh, "sales").withColumn(
        "moving_avg", F.avg(F.col("sales").cast("double")).over(w)
    )


def yoy_growth(wh: Warehouse) -> DataFrame:
    """Net sales per fiscal year beside the previous row's value and the growth."""
    yearly = wh.net_sales_waterfall.groupBy("fiscal_year").agg(_sum_money("net_sales", "sales"))
    w = Window.orderBy("fiscal_year")
    yearly = yearly.withColumn("previous_year", F.lag("sales").over(w))
    return yearly.withColumn(
        "growth_pct", percent_of(F.col("sales") - F.col("previous_year"), "previous_year")
    ).orderBy("fiscal_year")


def market_share(wh: Warehouse) -> DataFrame:
    """Net sales per market and its percent of all net sales."""
    per_market = wh.net_sales_waterfall.groupBy("market").agg(_sum_money("net_sales", "total_sales"))
    grand = _grand_total(wh.net_sales_waterfall, "net_sales")
    return per_market.withColumn("share_pct", percent_of("total_sales", grand)).orderBy(
        F.col("total_sales").desc_nulls_last(), "market"
    )


def customer_contribution(wh: Warehouse, fy: int = 2014) -> DataFrame:
    """Net sales in millions per customer name and its percent of the summed rounded values."""
    per_customer = (
        wh.net_sales_waterfall.where(F.col("fiscal_year") == fy)
        .groupBy("customer_name")
        .agg(in_millions(F.sum("net_sales")).alias("net_sales_mln"))
    )
    grand = _grand_total(per_customer, "net_sales_mln")
    return per_customer.withColumn("contribution_pct", percent_of("net_sales_mln", grand)).orderBy(
        F.col("net_sales_mln").desc_nulls_last(), "customer_name"
    )


def best_product_per_division(wh: Warehouse) -> DataFrame:
    """The product name with the largest all-time quantity in each division.

    A min over ``(total is NULL, -total, name)`` picks the winner and breaks
    ties by name; it aggregates partially on each executor, so a large
    division never collects in one task.
    """
    totals = _product_quantities(wh, None)
    pick = F.min(
        F.struct(
            F.col("total_quantity").isNull().alias("missing"),
            (-F.col("total_quantity")).alias("neg_total"),
            F.col("product_name").alias("product_name"),
            F.col("total_quantity").alias("total_quantity"),
        )
    ).alias("best")
    return totals.groupBy("product_division").agg(pick).select(
        "product_division", "best.product_name", "best.total_quantity"
    )


def top_markets_by_gross(wh: Warehouse, fy: int = 2014, n: int = 2) -> DataFrame:
    """Markets by the summed rounded gross totals, keeping dense ranks up to ``n``.

    One row per market feeds the ranking window, so it is bounded by the
    number of markets.
    """
    per_market = (
        wh.net_sales_waterfall.where(F.col("fiscal_year") == fy)
        .groupBy("market")
        .agg(_sum_money("gross_price_total", "gross_total"))
    )
    w = Window.orderBy(F.col("gross_total").desc_nulls_last())
    return (
        per_market.withColumn("market_rank", F.dense_rank().over(w))
        .where(F.col("market_rank") <= n)
        .orderBy("market_rank", "market")
    )


# -- customer reports -------------------------------------------------------------


def customer_market_quantity(
    wh: Warehouse, customer: str = DEFAULT_CUSTOMER, market: str = "US", fy: int = 2014
) -> DataFrame:
    rows = wh.fact_sales_monthly.where(
        (F.col("customer_code") == customer) & (F.col("market") == market) & (F.col("fiscal_year") == fy)
    )
    return rows.groupBy("market").agg(
        F.sum("sold_quantity").cast("bigint").alias("total_sold_quantity")
    )


def customer_transactions(
    wh: Warehouse, customer: str = DEFAULT_CUSTOMER, market: str = "US", fy: int = 2014
) -> DataFrame:
    """One customer's fact rows with product, customer and market names, by month."""
    rows = wh.fact_sales_monthly.where(
        (F.col("customer_code") == customer) & (F.col("market") == market) & (F.col("fiscal_year") == fy)
    )
    joined = (
        rows.join(wh.dim_customer.select("customer_code", "customer_name"), "customer_code")
        .join(wh.dim_product.select("product_code", "product_name"), "product_code")
        .join(wh.dim_market.select("market", "region", "sub_zone"), ["market", "region", "sub_zone"])
    )
    return joined.select(
        "sales_month",
        "product_code",
        "product_name",
        "customer_name",
        "market",
        "sub_zone",
        "region",
        "sold_quantity",
    ).orderBy("sales_month", "product_code", "region", "sub_zone")


def customer_quarter_transactions(
    wh: Warehouse, customer: str = DEFAULT_CUSTOMER, fy: int = 2014, quarter: str = "Q1"
) -> DataFrame:
    """One customer's priced rows in a fiscal quarter, with an unrounded total."""
    rows = fact_with_price(wh).where(
        (F.col("customer_code") == customer)
        & (F.col("fiscal_year") == fy)
        & (fiscal_quarter("sales_month") == quarter)
    )
    joined = rows.join(
        wh.dim_product.select("product_code", "product_name", "product_category"), "product_code"
    )
    return joined.select(
        *K6,
        "product_name",
        "product_category",
        "sold_quantity",
        "gross_price",
        F.col("line_amount").cast("decimal(38,4)").alias("total"),
    )


def customer_monthly_gross(wh: Warehouse, customer: str = DEFAULT_CUSTOMER) -> DataFrame:
    rows = fact_with_price(wh).where(F.col("customer_code") == customer)
    return rows.groupBy("sales_month").agg(_gross_g("monthly_sales")).orderBy("sales_month")


def top_customers_gross(wh: Warehouse, n: int = 10) -> DataFrame:
    """Customers (by name) with the largest gross sales of all time."""
    return _top(customer_gross_sales(wh), "gross_sales", "customer_name", n)


def customer_yearly_gross(wh: Warehouse, customer: str = DEFAULT_CUSTOMER, market: str = "US") -> DataFrame:
    rows = fact_with_price(wh).where((F.col("customer_code") == customer) & (F.col("market") == market))
    return rows.groupBy("fiscal_year").agg(_gross_g("yearly_sales")).orderBy("fiscal_year")


def top_customers_net(wh: Warehouse, n: int = 10) -> DataFrame:
    per = wh.net_sales_waterfall.groupBy("customer_name").agg(_sum_money("net_sales", "total_net_sales"))
    return _top(per, "total_net_sales", "customer_name", n)


def customer_active_months(wh: Warehouse) -> DataFrame:
    return (
        wh.fact_sales_monthly.groupBy("customer_code")
        .agg(F.count_distinct("sales_month").alias("active_months"))
        .orderBy(F.col("active_months").desc(), F.col("customer_code").asc_nulls_first())
    )


def customer_avg_quantity(wh: Warehouse) -> DataFrame:
    """Mean sold quantity per fact row (not per month), to cents."""
    return wh.fact_sales_monthly.groupBy("customer_code").agg(
        ratio_by_count(F.sum("sold_quantity"), F.count("sold_quantity"), 2).alias("avg_monthly_qty")
    )


def customer_rfm(wh: Warehouse) -> DataFrame:
    """Latest month, row count and net sales per customer code; no scoring."""
    return wh.net_sales_waterfall.groupBy("customer_code").agg(
        F.max("sales_month").alias("last_month"),
        F.count(F.lit(1)).alias("frequency"),
        _sum_money("net_sales", "monetary"),
    )


def top_customers_by_transactions(wh: Warehouse, n: int = 10) -> DataFrame:
    per = wh.fact_sales_monthly.groupBy("customer_code").agg(F.count(F.lit(1)).alias("transactions"))
    return _top(per, "transactions", "customer_code", n)


# -- market reports ----------------------------------------------------------------


def market_transactions(wh: Warehouse) -> DataFrame:
    return (
        wh.actual_vs_forecast.groupBy("market")
        .agg(F.count(F.lit(1)).alias("transactions"))
        .orderBy(F.col("transactions").desc(), F.col("market").asc_nulls_first())
    )


def market_net_sales_mln(wh: Warehouse, fy: int = 2014) -> DataFrame:
    rows = wh.net_sales_waterfall.where(F.col("fiscal_year") == fy)
    return (
        rows.groupBy("market")
        .agg(in_millions(F.sum("net_sales")).alias("net_sales_mln"))
        .orderBy(F.col("net_sales_mln").desc_nulls_last(), "market")
    )


def market_customer_contribution(wh: Warehouse, fy: int = 2014) -> DataFrame:
    """Net sales in millions per market and customer name, and its percent of the market.

    The market totals are a second, much smaller aggregate joined back on
    the market, not a window over a market's rows.
    """
    per = (
        wh.net_sales_waterfall.where(F.col("fiscal_year") == fy)
        .groupBy("market", "customer_name")
        .agg(in_millions(F.sum("net_sales")).alias("net_sales_mln"))
    )
    totals = per.groupBy("market").agg(F.sum("net_sales_mln").alias("_market_mln"))
    return (
        per.join(totals, "market")
        .select("market", "customer_name", "net_sales_mln", percent_of("net_sales_mln", "_market_mln").alias("pct_of_market"))
        .orderBy("market", F.col("net_sales_mln").desc_nulls_last(), "customer_name")
    )


def market_avg_net_sales(wh: Warehouse) -> DataFrame:
    return wh.net_sales_waterfall.groupBy("market").agg(
        ratio_by_count(F.sum("net_sales"), F.count("net_sales"), 2).alias("avg_net_sales")
    )


def market_gross_sales(wh: Warehouse) -> DataFrame:
    return wh.net_sales_waterfall.groupBy("market").agg(_sum_money("gross_price_total", "gross_total"))


def net_invoice_summary(wh: Warehouse) -> DataFrame:
    return (
        wh.net_sales_waterfall.groupBy("sales_month", "market")
        .agg(_sum_money("net_invoice_sales", "net_invoice_sales"))
        .orderBy("sales_month", "market")
    )


def market_net_sales(wh: Warehouse) -> DataFrame:
    return (
        wh.net_sales_waterfall.groupBy("market")
        .agg(_sum_money("net_sales", "net_sales"))
        .orderBy(F.col("net_sales").desc_nulls_last(), "market")
    )


def market_year_quantity(wh: Warehouse, fy: int = 2014) -> DataFrame:
    return (
        wh.fact_sales_monthly.where(F.col("fiscal_year") == fy)
        .groupBy("market")
        .agg(F.sum("sold_quantity").cast("bigint").alias("total_quantity"))
    )


def monthly_market_gross(wh: Warehouse) -> DataFrame:
    return fact_with_price(wh).groupBy("sales_month", "market").agg(_gross_g("gross_sales"))


# -- product reports ------------------------------------------------------------------


def top_products_by_transactions(wh: Warehouse, n: int = 10) -> DataFrame:
    per = wh.fact_sales_monthly.groupBy("product_code").agg(F.count(F.lit(1)).alias("transactions"))
    return _top(per, "transactions", "product_code", n)


def lowest_selling_products(wh: Warehouse, n: int = 10) -> DataFrame:
    per = wh.net_sales_waterfall.groupBy("product_name").agg(_sum_money("net_sales", "total_net_sales"))
    return _top(per, "total_net_sales", "product_name", n, ascending=True)


def product_quantity(wh: Warehouse, fy: int = 2014) -> DataFrame:
    return _product_quantities(wh, fy).select("product_name", "product_division", "total_quantity").orderBy(
        F.col("total_quantity").desc_nulls_last(), "product_name"
    )


def product_contribution(wh: Warehouse) -> DataFrame:
    per = wh.net_sales_waterfall.groupBy("product_name").agg(_sum_money("net_sales", "net_sales"))
    grand = _grand_total(wh.net_sales_waterfall, "net_sales")
    return per.withColumn("contribution_pct", percent_of("net_sales", grand))


def product_market_performance(wh: Warehouse) -> DataFrame:
    rows = fact_with_price(wh).join(wh.dim_product.select("product_code", "product_name"), "product_code")
    return rows.groupBy("market", "product_name").agg(
        F.sum("sold_quantity").cast("bigint").alias("total_quantity"), _gross_g("gross_sales")
    )


def category_gross_sales(wh: Warehouse) -> DataFrame:
    rows = fact_with_price(wh).join(
        wh.dim_product.select("product_code", "product_category"), "product_code"
    )
    return rows.groupBy("product_category").agg(
        F.sum("sold_quantity").cast("bigint").alias("total_quantity"), _gross_g("gross_sales")
    )


def customer_gross_sales(wh: Warehouse) -> DataFrame:
    rows = fact_with_price(wh).join(
        wh.dim_customer.select("customer_code", "customer_name"), "customer_code"
    )
    return (
        rows.groupBy("customer_name")
        .agg(_gross_g("gross_sales"))
        .orderBy(F.col("gross_sales").desc_nulls_last(), "customer_name")
    )


def top_products_net(wh: Warehouse, n: int = 10) -> DataFrame:
    per = wh.net_sales_waterfall.groupBy("product_name").agg(_sum_money("net_sales", "total_net_sales"))
    return _top(per, "total_net_sales", "product_name", n)


def category_net_sales(wh: Warehouse) -> DataFrame:
    return (
        wh.net_sales_waterfall.groupBy("product_category")
        .agg(_sum_money("net_sales", "net_sales"))
        .orderBy(F.col("net_sales").desc_nulls_last(), "product_category")
    )


# -- period reports -------------------------------------------------------------------


def fiscal_year_net_sales(wh: Warehouse) -> DataFrame:
    return wh.net_sales_waterfall.groupBy("fiscal_year").agg(_sum_money("net_sales", "net_sales")).orderBy(
        "fiscal_year"
    )


def monthly_net_sales(wh: Warehouse) -> DataFrame:
    return _monthly_net(wh, "net_sales").orderBy("sales_month")


def quarterly_net_sales(wh: Warehouse) -> DataFrame:
    return (
        wh.net_sales_waterfall.groupBy("fiscal_year", fiscal_quarter("sales_month").alias("fiscal_quarter"))
        .agg(_sum_money("net_sales", "net_sales"))
        .orderBy("fiscal_year", "fiscal_quarter")
    )


# -- lookups behind the six tuned queries --------------------------------------------


def customer_priced_detail(
    wh: Warehouse,
    customer: str = DEFAULT_CUSTOMER,
    market: str = "US",
    fy: int = 2014,
    limit: int = 1000,
) -> DataFrame:
    """One customer's priced waterfall rows with product segment and discount rate.

    The filters reach the fact before its joins; the ordered limit runs as a
    distributed top-k.
    """
    rows = wh.net_sales_waterfall.where(
        (F.col("customer_code") == customer) & (F.col("market") == market) & (F.col("fiscal_year") == fy)
    )
    joined = rows.join(wh.dim_product.select("product_code", "product_segment"), "product_code")
    return (
        joined.select(
            *K6,
            "product_name",
            "product_segment",
            "sold_quantity",
            "gross_price",
            (F.col("gross_price") * F.col("sold_quantity")).cast("decimal(38,4)").alias("total"),
            "discount_pct",
        )
        .orderBy(*[F.col(c).asc_nulls_first() for c in K6])
        .limit(limit)
    )


def customer_year_net_sales(wh: Warehouse, fy: int = 2014) -> DataFrame:
    return (
        wh.net_sales_waterfall.where(F.col("fiscal_year") == fy)
        .groupBy("customer_name")
        .agg(_sum_money("net_sales", "net_sales"))
    )


def named_sales_detail(wh: Warehouse, fy: int = 2014, limit: int = 500) -> DataFrame:
    rows = wh.fact_sales_monthly.where(F.col("fiscal_year") == fy)
    joined = rows.join(wh.dim_product.select("product_code", "product_name"), "product_code").join(
        wh.dim_customer.select("customer_code", "customer_name"), "customer_code"
    )
    return (
        joined.select(*K6, "product_name", "customer_name", "sold_quantity")
        .orderBy(*[F.col(c).asc_nulls_first() for c in K6])
        .limit(limit)
    )


def high_value_customers(wh: Warehouse, threshold: int = 1000000) -> DataFrame:
    per = wh.net_sales_waterfall.groupBy("customer_code").agg(_sum_money("net_sales", "total_net_sales"))
    return per.where(F.col("total_net_sales") > F.lit(threshold))


def customer_year_rows(wh: Warehouse, customer: str = DEFAULT_CUSTOMER, fy: int = 2014) -> DataFrame:
    return wh.fact_sales_monthly.where(
        (F.col("customer_code") == customer) & (F.col("fiscal_year") == fy)
    )
