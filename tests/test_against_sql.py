"""Each job compared row for row with its independent SQL statement (DuckDB).

Each starts without stored tables; test_stored_reports has those."""

import pytest

from compare import diff_rows, duckdb_result, normalized
from conftest import data_dir
from grossnet.plans import entrypoints
from grossnet.plans.reference_sql import ORACLE_SQL

# Jobs whose statement also runs on the dirty tables (NULL keys, repeats,
# unknown codes): the warehouse core and the validators.
DIRTY = [
    "fact_sales_monthly",
    "gross_price",
    "sales_tiers",
    "pre_invoice_deduction",
    "post_invoice_deductions",
    "net_sales_waterfall",
    "demand_forecast",
    "actual_vs_forecast",
    "dim_customer",
    "dim_product",
    "operational_expense",
    "null_counts",
    "orphan_customers",
    "missing_markets",
    "unknown_customers",
    "duplicate_profile",
    "negative_quantities",
    "quantity_outliers",
    "forecast_backtest",
    "profit_waterfall",
    "cast_price_and_cost_types",
    "remove_repeated_loads",
    "validate_warehouse",
    "gross_margin_by_customer",
    "forecast_accuracy_by_product",
    "top_customers_gross",
    "active_customers",
    "reconcile_warehouse",
    "discount_history",
    "condense_session_logs",
    "monitor_data_quality",
]


def _check(spark, name, folder):
    cols, expected = duckdb_result(folder, ORACLE_SQL[name])
    frame = getattr(entrypoints, name)(spark, folder)
    assert list(frame.columns) == cols
    got = normalized(frame.collect())
    want = normalized(expected)
    assert not diff_rows(got, want), diff_rows(got, want)
    return len(want)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, name, fresh_output):
    _check(spark, name, data_dir("sf0.01"))


@pytest.mark.parametrize("name", DIRTY)
def test_matches_sql_on_dirty_tables(spark, name):
    _check(spark, name, data_dir("odd"))


def test_core_tables_are_not_empty(spark):
    for name in ("net_sales_waterfall", "demand_forecast", "sales_tiers", "gross_price"):
        assert _check(spark, name, data_dir("sf0.001")) > 0
