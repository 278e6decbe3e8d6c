"""One callable per named job: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` is a folder of ``<table>.parquet`` inputs.  Jobs that persist
tables or logs write under :func:`grossnet.session.output_root` and return
what they stored, read back; the others return a lazy DataFrame.
Parameters take their documented defaults; call the functions in
:mod:`grossnet.plans.reports`, :mod:`grossnet.plans.measures` and
:mod:`grossnet.plans.jobs` directly to pass others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.keys import K6
from grossnet.operators import cleaning, quality
from grossnet.plans import exports, jobs, measures, reports
from grossnet.plans.layout import (
    read_monthly_table,
    read_partitioned_fact,
    write_monthly_table,
    write_partitioned_fact,
)
from grossnet.plans.incremental import WarehouseStore
from grossnet.plans.warehouse import Warehouse
from grossnet.session import output_root
from grossnet.sources.tables import read_order_lines, read_table, source_files


def _store(spark: SparkSession, source_dir: str) -> WarehouseStore:
    return WarehouseStore(spark, os.path.join(output_root(spark, source_dir), "reports"), store_picked=False)


def refresh_stored_reports(spark: SparkSession, source_dir: str) -> WarehouseStore:
    """Bring the tables that reports read up to date with the order lines."""
    store = _store(spark, source_dir)
    store.refresh(read_order_lines(spark, source_dir), files=source_files(spark, source_dir, "order_lines"))
    return store


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    """The stored tables if the order lines haven't changed since, or else a build from the lines."""
    store = _store(spark, source_dir)
    if store.is_current(source_files(spark, source_dir, "order_lines")):
        return store.warehouse()
    return Warehouse.from_dir(spark, source_dir)


def _stored_table(spark: SparkSession, source_dir: str, name: str, wh: Warehouse | None = None) -> DataFrame:
    """Build one warehouse table, replace its stored copy and read it back."""
    frame = (wh or Warehouse.from_dir(spark, source_dir)).table(name)
    path = os.path.join(output_root(spark, source_dir), "warehouse", name)
    write_monthly_table(frame, path)
    return read_monthly_table(spark, path).select(*frame.columns)


# -- warehouse tables ------------------------------------------------------------


def fact_sales_monthly(spark, source_dir):
    return _stored_table(spark, source_dir, "fact_sales_monthly")


def gross_price(spark, source_dir):
    return _stored_table(spark, source_dir, "gross_price")


def pre_invoice_deduction(spark, source_dir):
    return _stored_table(spark, source_dir, "pre_invoice_deduction")


def post_invoice_deductions(spark, source_dir):
    return _stored_table(spark, source_dir, "post_invoice_deductions")


def manufacturing_cost(spark, source_dir):
    return _stored_table(spark, source_dir, "manufacturing_cost")


def freight_cost(spark, source_dir):
    return _stored_table(spark, source_dir, "freight_cost")


def dim_customer(spark, source_dir):
    return _stored_table(spark, source_dir, "dim_customer")


def dim_product(spark, source_dir):
    return _stored_table(spark, source_dir, "dim_product")


def dim_market(spark, source_dir):
    return _stored_table(spark, source_dir, "dim_market")


def dim_date(spark, source_dir):
    return _stored_table(spark, source_dir, "dim_date")


def demand_forecast(spark, source_dir):
    return _stored_table(spark, source_dir, "demand_forecast")


def actual_vs_forecast(spark, source_dir):
    return _stored_table(spark, source_dir, "actual_vs_forecast")


def operational_expense(spark, source_dir):
    return _stored_table(spark, source_dir, "operational_expense")


def market_sales(spark, source_dir):
    return _stored_table(spark, source_dir, "market_sales")


def sales_tiers(spark, source_dir):
    return _wh(spark, source_dir).sales_tiers


def net_sales_waterfall(spark, source_dir):
    return _wh(spark, source_dir).net_sales_waterfall


def category_lookup(spark, source_dir):
    return _wh(spark, source_dir).category_lookup


def sub_zone_lookup(spark, source_dir):
    return _wh(spark, source_dir).sub_zone_lookup


def build_sales_warehouse(spark, source_dir):
    """Materialise every warehouse table; returns each table's stored row count."""
    wh = Warehouse.from_dir(spark, source_dir)
    root = os.path.join(output_root(spark, source_dir), "warehouse")
    paths = wh.materialize(root)
    counts = [
        read_monthly_table(spark, p).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(p).alias("path"), "rows"
        )
        for name, p in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_partitioned_facts(spark, source_dir):
    """Store the fact by fiscal year, clustered by series, and read it back."""
    wh = _wh(spark, source_dir)
    fact = wh.fact_sales_monthly
    path = os.path.join(output_root(spark, source_dir), "fact_sales_monthly_by_fiscal_year")
    write_partitioned_fact(fact, path)
    return read_partitioned_fact(spark, path, fact.columns)


# -- cleaning and calendar ----------------------------------------------------------


def clean_order_lines(spark, source_dir):
    return cleaning.clean_order_lines(read_table(spark, source_dir, "order_lines"))


def fiscal_periods(spark, source_dir):
    return cleaning.fiscal_periods(read_table(spark, source_dir, "order_lines"))


def standardize_dates(spark, source_dir):
    return cleaning.standardize_dates(_wh(spark, source_dir).actual_vs_forecast)


def cast_warehouse_types(spark, source_dir):
    """The actual-versus-forecast table with the opt-in narrowed types."""
    wh = _wh(spark, source_dir)
    return cleaning.cast_warehouse_types({"actual_vs_forecast": wh.actual_vs_forecast})["actual_vs_forecast"]


def cast_price_and_cost_types(spark, source_dir):
    """Prices with manufacturing and freight rates, narrowed to two places."""
    return exports.narrow_prices_and_costs(_wh(spark, source_dir), output_root(spark, source_dir))


def remove_repeated_loads(spark, source_dir):
    """Order lines without repeated loads, with the number of copies of each."""
    return exports.remove_repeated_loads(read_table(spark, source_dir, "order_lines"), output_root(spark, source_dir))


# -- validation and profiling -----------------------------------------------------------


def duplicate_keys(spark, source_dir):
    return quality.duplicate_keys(_wh(spark, source_dir).actual_vs_forecast)


def duplicate_profile(spark, source_dir):
    return quality.duplicate_profile(_wh(spark, source_dir).actual_vs_forecast)


def null_counts(spark, source_dir):
    return quality.null_counts(_wh(spark, source_dir).actual_vs_forecast)


def orphan_customers(spark, source_dir):
    master = read_table(spark, source_dir, "customer_master")
    return quality.orphan_codes(_wh(spark, source_dir).actual_vs_forecast, master, "customer_code")


def missing_products(spark, source_dir):
    catalog = read_table(spark, source_dir, "product_catalog")
    return quality.orphan_codes(_wh(spark, source_dir).actual_vs_forecast, catalog, "product_code")


def missing_markets(spark, source_dir):
    regions = read_table(spark, source_dir, "market_regions")
    avf = _wh(spark, source_dir).actual_vs_forecast.drop("fiscal_year")
    return quality.missing_markets(avf, regions).select(*K6, "geo_key", "sold_quantity", "forecast_quantity")


def unknown_customers(spark, source_dir):
    master = read_table(spark, source_dir, "customer_master")
    return quality.not_in_codes(_wh(spark, source_dir).actual_vs_forecast, master, "customer_code")


def unknown_products(spark, source_dir):
    catalog = read_table(spark, source_dir, "product_catalog")
    return quality.not_in_codes(_wh(spark, source_dir).actual_vs_forecast, catalog, "product_code")


def quality_summary(spark, source_dir):
    return quality.quality_summary(_wh(spark, source_dir).actual_vs_forecast)


def date_range(spark, source_dir):
    return quality.date_range(_wh(spark, source_dir).actual_vs_forecast)


def quantity_stats(spark, source_dir):
    return quality.quantity_stats(_wh(spark, source_dir).actual_vs_forecast)


def invalid_prices(spark, source_dir):
    return quality.invalid_prices(_wh(spark, source_dir).gross_price)


def invalid_manufacturing(spark, source_dir):
    return quality.invalid_manufacturing(_wh(spark, source_dir).manufacturing_cost)


def invalid_freight(spark, source_dir):
    return quality.invalid_freight(_wh(spark, source_dir).freight_cost)


def _avf_plain(spark, source_dir):
    return _wh(spark, source_dir).actual_vs_forecast.drop("fiscal_year")


def negative_quantities(spark, source_dir):
    return quality.negative_quantities(_avf_plain(spark, source_dir))


def quantity_outliers(spark, source_dir):
    return quality.quantity_outliers(_avf_plain(spark, source_dir))


def table_row_counts(spark, source_dir):
    wh = _wh(spark, source_dir)
    return quality.table_row_counts(
        {
            "fact_sales_monthly": wh.fact_sales_monthly,
            "fact_forecast_monthly": wh.demand_forecast,
            "actual_vs_forecast": wh.actual_vs_forecast,
        }
    )


def column_distribution(spark, source_dir):
    orders = read_table(spark, source_dir, "order_lines")
    return quality.column_distribution(orders, ["sales", "quantity", "discount", "profit", "shipping_cost"])


def validate_warehouse(spark, source_dir):
    """Rows that fail each validation check of the warehouse."""
    wh = _wh(spark, source_dir).with_shared_pass()
    return quality.validation_report(
        _stored_table(spark, source_dir, "actual_vs_forecast", wh),
        wh.gross_price,
        wh.manufacturing_cost,
        wh.freight_cost,
        read_table(spark, source_dir, "customer_master"),
        read_table(spark, source_dir, "product_catalog"),
        read_table(spark, source_dir, "market_regions"),
    )


# -- maintenance jobs ---------------------------------------------------------------------


def refresh_forecast_accuracy(spark, source_dir):
    return jobs.refresh_forecast_accuracy(_wh(spark, source_dir), output_root(spark, source_dir))


def profile_snapshot(spark, source_dir):
    return jobs.profile_snapshot(_wh(spark, source_dir), output_root(spark, source_dir))


def duplicate_snapshot(spark, source_dir):
    return jobs.duplicate_snapshot(_wh(spark, source_dir), output_root(spark, source_dir))


def sales_snapshot(spark, source_dir):
    return jobs.sales_snapshot(_wh(spark, source_dir), output_root(spark, source_dir))


def purge_session_logs(spark, source_dir):
    logs = read_table(spark, source_dir, "session_logs")
    kept, _ = jobs.purge_session_logs(logs, output_root(spark, source_dir))
    return kept


# -- reports ------------------------------------------------------------------------------------


def _report(fn):
    def run(spark, source_dir):
        return fn(_wh(spark, source_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


def _lookup(fn, fiscal_year=None):
    """A report that reads a small part of the stored tables, which are refreshed first if need be."""

    def run(spark, source_dir):
        store = refresh_stored_reports(spark, source_dir)
        if "order_lines" not in store.tables():  # no line was ever stored
            return fn(Warehouse.from_dir(spark, source_dir))
        return fn(store.warehouse(fiscal_year))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


forecast_accuracy = _report(reports.forecast_accuracy)
market_badge = _report(reports.market_badge)
customer_monthly_gross_sales = _report(reports.customer_monthly_gross_sales)
top_products_by_division = _report(reports.top_products_by_division)
top_customers_by_net_sales = _report(reports.top_customers_by_net_sales)
top_products_by_net_sales = _report(reports.top_products_by_net_sales)
top_markets_by_net_sales = _report(reports.top_markets_by_net_sales)
running_sales = _report(reports.running_sales)
moving_average_sales = _report(reports.moving_average_sales)
yoy_growth = _report(reports.yoy_growth)
market_share = _report(reports.market_share)
customer_contribution = _report(reports.customer_contribution)
best_product_per_division = _report(reports.best_product_per_division)
top_markets_by_gross = _report(reports.top_markets_by_gross)
customer_market_quantity = _report(reports.customer_market_quantity)
customer_transactions = _report(reports.customer_transactions)
customer_quarter_transactions = _report(reports.customer_quarter_transactions)
customer_monthly_gross = _report(reports.customer_monthly_gross)
customer_yearly_gross = _report(reports.customer_yearly_gross)
top_customers_net = _report(reports.top_customers_net)
top_customers_gross = _report(reports.top_customers_gross)
customer_active_months = _report(reports.customer_active_months)
customer_avg_quantity = _report(reports.customer_avg_quantity)
customer_rfm = _report(reports.customer_rfm)
top_customers_by_transactions = _report(reports.top_customers_by_transactions)
market_transactions = _report(reports.market_transactions)
market_net_sales_mln = _report(reports.market_net_sales_mln)
market_customer_contribution = _report(reports.market_customer_contribution)
market_avg_net_sales = _report(reports.market_avg_net_sales)
market_gross_sales = _report(reports.market_gross_sales)
net_invoice_summary = _report(reports.net_invoice_summary)
market_net_sales = _report(reports.market_net_sales)
market_year_quantity = _lookup(reports.market_year_quantity, fiscal_year=2014)
monthly_market_gross = _report(reports.monthly_market_gross)
top_products_by_transactions = _report(reports.top_products_by_transactions)
lowest_selling_products = _report(reports.lowest_selling_products)
product_quantity = _report(reports.product_quantity)
product_contribution = _report(reports.product_contribution)
product_market_performance = _report(reports.product_market_performance)
category_gross_sales = _report(reports.category_gross_sales)
customer_gross_sales = _report(reports.customer_gross_sales)
top_products_net = _report(reports.top_products_net)
category_net_sales = _report(reports.category_net_sales)
fiscal_year_net_sales = _report(reports.fiscal_year_net_sales)
monthly_net_sales = _report(reports.monthly_net_sales)
quarterly_net_sales = _report(reports.quarterly_net_sales)
customer_priced_detail = _lookup(reports.customer_priced_detail, fiscal_year=2014)
customer_year_net_sales = _lookup(reports.customer_year_net_sales, fiscal_year=2014)
named_sales_detail = _lookup(reports.named_sales_detail, fiscal_year=2014)
high_value_customers = _lookup(reports.high_value_customers)
customer_year_rows = _lookup(reports.customer_year_rows, fiscal_year=2014)

# -- measures -------------------------------------------------------------------------------------

gross_margin = _report(measures.gross_margin)
gross_margin_by_customer = _report(measures.gross_margin_by_customer)
net_profit = _report(measures.net_profit)
forecast_backtest = _report(measures.forecast_backtest)
profit_and_loss = _report(measures.profit_and_loss)
ytd_ytg_sales = _report(measures.ytd_ytg_sales)
last_year_comparison = _report(measures.last_year_comparison)
forecast_accuracy_by_market = _report(measures.forecast_accuracy_by_market)
forecast_accuracy_by_product = _report(measures.forecast_accuracy_by_product)
forecast_bias_risk = _report(measures.forecast_bias_risk)
segment_market_share = _report(measures.segment_market_share)
sales_drilldown = _report(measures.sales_drilldown)
executive_summary = _report(measures.executive_summary)
repeat_customers = _report(measures.repeat_customers)


def profit_waterfall(spark, source_dir):
    """Write the profit table, each net-sales row carried on to net profit, and read it back."""
    frame = measures.profit_waterfall(_wh(spark, source_dir))
    path = os.path.join(output_root(spark, source_dir), "warehouse", "profit_waterfall")
    write_monthly_table(frame, path)
    return read_monthly_table(spark, path).select(*frame.columns)


# -- extract files ----------------------------------------------------------------------------------


def ingest_order_files(spark, source_dir):
    """Parse the extract lines, append them once, and return this extract's stored lines."""
    from grossnet.plans import ingest

    files = read_table(spark, source_dir, "order_files")
    root = output_root(spark, source_dir)
    ingest.ingest_order_files(files, root)
    return ingest.ingested_lines(spark, root, files)


def invalid_dates_and_types(spark, source_dir):
    from grossnet.sources.order_files import extract_faults

    return extract_faults(read_table(spark, source_dir, "order_files"))


# -- guards and audit -------------------------------------------------------------------------------


def guard_gross_prices(spark, source_dir):
    from grossnet.plans import guards

    return guards.guard_gross_prices(_wh(spark, source_dir).gross_price, output_root(spark, source_dir))


def apply_discount_updates(spark, source_dir):
    """Merge the discount-rate updates into the history deduction rows; returns their audit rows."""
    from grossnet.plans import guards

    wh = _wh(spark, source_dir)
    base = wh.pre_invoice_deduction.where(
        F.year("sales_month").between(wh.config.first_year, wh.config.base_year)
    )
    updates = read_table(spark, source_dir, "discount_updates")
    audit, _ = guards.apply_discount_updates(base, updates, output_root(spark, source_dir))
    return audit


def discount_history(spark, source_dir):
    """Record the discount updates in the history of the deduction rates; returns all periods."""
    from grossnet.plans.discount_history import DiscountHistory

    wh = _wh(spark, source_dir)
    history = DiscountHistory(spark, os.path.join(output_root(spark, source_dir), "discount_history"))
    past = F.year("sales_month").between(wh.config.first_year, wh.config.base_year)
    history.record(wh.pre_invoice_deduction.where(past), read_table(spark, source_dir, "discount_updates"))
    return history.history()


# -- streaming ----------------------------------------------------------------------------------------


def guarded_sales_stream(spark, source_dir):
    """Stream the monthly sales feed through the guards into the sales fact; returns the feed log."""
    from grossnet.streaming.sales_stream import run_guarded_sales_stream

    root = os.path.join(output_root(spark, source_dir), "sales_feed")
    fact = _wh(spark, source_dir).fact_sales_monthly
    return run_guarded_sales_stream(spark, f"{source_dir}/monthly_sales_feed.parquet", fact, root)


def live_market_sales(spark, source_dir):
    """Stream the monthly sales feed into the totals per market and month; returns the totals."""
    from grossnet.streaming.market_totals import run_market_totals_stream

    # Stored, as every micro-batch looks up keys and prices.
    fact, price = fact_sales_monthly(spark, source_dir), gross_price(spark, source_dir)
    root = os.path.join(output_root(spark, source_dir), "live_market_sales")
    return run_market_totals_stream(spark, f"{source_dir}/monthly_sales_feed.parquet", fact, price, root)


def condense_session_logs(spark, source_dir):
    """Stream the web-shop log into the session table; returns the table."""
    from grossnet.streaming.session_table import run_session_stream

    root = os.path.join(output_root(spark, source_dir), "sessions")
    return run_session_stream(spark, f"{source_dir}/session_logs.parquet", root)


def incremental_warehouse_refresh(spark, source_dir):
    """Fold the parsed extract files into a stored warehouse; returns its waterfall rows.

    Each run compares the order lines and the extract's accepted lines with
    what the store was built from, and rebuilds only the years that differ.
    """
    return _refreshed_store(spark, source_dir).waterfall()


def refresh_warehouse_tables(spark, source_dir):
    """Refresh every stored warehouse table; returns each table's rows and total per year."""
    return _refreshed_store(spark, source_dir).sizes()


def _refreshed_store(spark, source_dir):
    from grossnet.sources.order_files import parse_order_files

    store = WarehouseStore(spark, os.path.join(output_root(spark, source_dir), "incremental"))
    accepted, _ = parse_order_files(read_table(spark, source_dir, "order_files"))
    store.refresh(read_table(spark, source_dir, "order_lines"), accepted)
    return store


def load_all_changes(spark, source_dir):
    """Load order files, the monthly feed and discount updates into one warehouse; returns its net sales."""
    from grossnet.plans.loads import LoadedWarehouse

    loaded = LoadedWarehouse(spark, os.path.join(output_root(spark, source_dir), "loaded"))
    loaded.load(*[read_table(spark, source_dir, name) for name in ("order_lines", "order_files", "monthly_sales_feed", "discount_updates")])
    return loaded.net_sales()


def active_customers(spark, source_dir):
    """Store the customers of each market and month; returns active and new customers."""
    from grossnet.plans.customer_activity import CustomerActivity

    activity = CustomerActivity(spark, os.path.join(output_root(spark, source_dir), "customer_activity"))
    activity.store(_wh(spark, source_dir).fact_sales_monthly)
    return activity.report()


def reconcile_warehouse(spark, source_dir):
    """What becomes of the order lines on their way to the net-sales report."""
    from grossnet.plans.reconciliation import reconcile_warehouse as reconcile

    return reconcile(read_order_lines(spark, source_dir), _wh(spark, source_dir))


def update_sales_tiers(spark, source_dir):
    """Rank the sales tiers again with the lines of the extract files; returns the series that moved."""
    from grossnet.plans.tier_changes import TierUpdate
    from grossnet.sources.order_files import parse_order_files

    tiers = TierUpdate(spark, os.path.join(output_root(spark, source_dir), "tier_changes"))
    tiers.rank(read_order_lines(spark, source_dir))
    accepted, _ = parse_order_files(read_table(spark, source_dir, "order_files"))
    return tiers.add(accepted)


def monitor_data_quality(spark, source_dir):
    """Log the faults in order lines for each load; returns the log."""
    from grossnet.plans.quality_log import quality_of_loads, write_quality_log

    tables = [read_table(spark, source_dir, name) for name in ("order_lines", "customer_master", "product_catalog", "market_regions")]
    return write_quality_log(quality_of_loads(*tables), output_root(spark, source_dir))


# -- profiling --------------------------------------------------------------------------------------


def distinct_counts(spark, source_dir):
    """Distinct customers, products and markets of the actual-versus-forecast table."""
    return quality.distinct_counts(_wh(spark, source_dir).actual_vs_forecast)


def missing_summary(spark, source_dir):
    """NULL customer, product and quantity counts of the actual-versus-forecast table."""
    return quality.missing_summary(_wh(spark, source_dir).actual_vs_forecast)
