"""Customer, product, market and date dimensions and their lookups.

Dimensions are derived from the order lines, so every code in the facts has
exactly one dimension row; names are the largest value seen for the code
(compared by code point, no trimming or case folding).  Spark sorts its input
to find a largest text, so repeated values are dropped before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.config import DEFAULT_CONFIG, WarehouseConfig
from grossnet.functions.calendar import full_day_name, full_month_name, sunday_week_of_year
from grossnet.functions.keys import GEO, geo_key


def dim_customer(orders: DataFrame) -> DataFrame:
    """One row per customer code (NULL included): largest name and segment."""
    named = orders.select("customer_id", "customer_name", "segment").distinct()
    return named.groupBy(F.col("customer_id").alias("customer_code")).agg(
        F.max("customer_name").alias("customer_name"),
        F.max("segment").alias("segment"),
    )


def dim_product(orders: DataFrame) -> DataFrame:
    """One row per product code: largest name, division, category and segment.

    The order lines carry a division (``category``) and a category
    (``sub_category``); the category also serves as the product segment.
    """
    named = orders.select("product_id", "product_name", "category", "sub_category").distinct()
    return named.groupBy(F.col("product_id").alias("product_code")).agg(
        F.max("product_name").alias("product_name"),
        F.max("category").alias("product_division"),
        F.max("sub_category").alias("product_category"),
        F.max("sub_category").alias("product_segment"),
    )


def dim_market(fact: DataFrame) -> DataFrame:
    """Distinct geographies of the sales fact with their pipe-joined key."""
    return fact.select(*GEO).distinct().select(geo_key().alias("geo_key"), *GEO)


def dim_date(fact: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calendar parts and a September-start fiscal calendar per month with sales."""
    d = F.col("full_date")
    shifted = F.add_months(d, config.date_dim_shift_months)
    months = (
        fact.select(F.col("sales_month").alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )
    return months.select(
        d,
        F.dayofmonth(d).alias("day_of_month"),
        full_day_name(d).alias("day_name"),
        sunday_week_of_year(d).alias("week_of_year"),
        F.month(d).alias("month_number"),
        full_month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.year(d).alias("calendar_year"),
        F.year(shifted).alias("fiscal_year"),
        F.month(shifted).alias("fiscal_month"),
        F.quarter(shifted).alias("fiscal_quarter"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def category_lookup(products: DataFrame) -> DataFrame:
    """Sorted distinct product categories."""
    return (
        products.select(F.col("product_category").alias("category"))
        .distinct()
        .orderBy(F.col("category").asc_nulls_first())
    )


def sub_zone_lookup(markets: DataFrame) -> DataFrame:
    """Sorted distinct sub-zones (countries)."""
    return markets.select("sub_zone").distinct().orderBy(F.col("sub_zone").asc_nulls_first())
