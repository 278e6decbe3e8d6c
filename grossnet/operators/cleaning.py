"""Text standardisation, date attributes and opt-in type narrowing.

All of it is row-local projection: no shuffle, and Spark fuses it into the
scan's codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grossnet.functions.calendar import fiscal_quarter, fiscal_year, full_month_name
from grossnet.functions.keys import K6

# Market spellings mapped to their short code, matched after trimming and
# upper-casing.
MARKET_ALIASES = {
    "ASIA PACIFIC": "APAC",
    "EUROPE": "EU",
    "LATIN AMERICA": "LATAM",
}

CLEAN_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "country",
    "market",
    "region",
    "product_id",
    "category",
    "product_name",
    "sales",
    "quantity",
    "discount",
]


def collapse_double_spaces(c: Column) -> Column:
    """One pass of two spaces to one, so four spaces become two."""
    return F.replace(c, F.lit("  "), F.lit(" "))


def normalize_market(c: Column, aliases: dict[str, str] = MARKET_ALIASES) -> Column:
    """Trimmed, upper-cased market with known long names mapped to their code."""
    up = F.upper(F.trim(c))
    mapped = None
    for name, code in aliases.items():
        mapped = F.when(up == name, F.lit(code)) if mapped is None else mapped.when(up == name, F.lit(code))
    return mapped.otherwise(up) if mapped is not None else up


def clean_order_lines(orders: DataFrame, aliases: dict[str, str] = MARKET_ALIASES) -> DataFrame:
    """Trim names and places, upper-case category, market and region, map
    market aliases and collapse double spaces in names; one row per input row."""
    cleaned = orders.withColumns(
        {
            "customer_name": collapse_double_spaces(F.trim("customer_name")),
            "product_name": collapse_double_spaces(F.trim("product_name")),
            "country": F.trim("country"),
            "market": normalize_market(F.col("market"), aliases),
            "region": F.upper(F.trim("region")),
            "category": F.upper("category"),
        }
    )
    return cleaned.select(*CLEAN_COLUMNS)


def fiscal_periods(orders: DataFrame) -> DataFrame:
    """Fiscal year and fiscal quarter of each order line's date."""
    return orders.select(
        "row_id",
        "order_date",
        fiscal_year("order_date").alias("fiscal_year"),
        fiscal_quarter("order_date").alias("fiscal_quarter"),
    )


def standardize_dates(frame: DataFrame, shift_months: int = 4) -> DataFrame:
    """Month name, calendar quarter and a September-start fiscal year per row."""
    m = F.col("sales_month")
    return frame.select(
        *K6,
        full_month_name(m).alias("month_name"),
        F.quarter(m).alias("quarter"),
        F.year(F.add_months(m, shift_months)).alias("fiscal_year"),
    )


def cast_warehouse_types(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Opt-in narrowing of stored types.

    Quantity to int; forecast quantity, prices and cost rates to two decimal
    places.  Narrowing rounds (a freight rate of 0.045 becomes 0.05), so the
    warehouse itself keeps four places and only exports use this.  A forecast
    keeps all its digits before the point: after a month of returns, growth and
    with it the forecast can be far larger than any quantity sold.
    """
    narrowed = {}
    rules = {
        "sold_quantity": "int",
        "forecast_quantity": "decimal(21,2)",
        "gross_price": "decimal(12,2)",
        "manufacturing_pct": "decimal(12,2)",
        "freight_pct": "decimal(8,2)",
        "other_pct": "decimal(8,2)",
    }
    for name, frame in tables.items():
        narrowed[name] = frame.withColumns(
            {c: F.col(c).cast(t) for c, t in rules.items() if c in frame.columns}
        )
    return narrowed

