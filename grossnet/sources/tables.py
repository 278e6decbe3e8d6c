"""Readers for the input tables, each with a fixed schema.

Reading with an explicit schema avoids a footer scan for inference and makes
a drifted upstream file fail at the boundary instead of deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from grossnet.session import scale_shuffles

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", T.DecimalType(18, 4)),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DecimalType(7, 4)),
        T.StructField("profit", T.DecimalType(18, 4)),
        T.StructField("shipping_cost", T.DecimalType(18, 4)),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

# The 23 loaded columns of an order line, in extract order.
ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINES_SCHEMA.fields if f.name != "extracted_at"]

ORDER_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CUSTOMER_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("customer_code", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

PRODUCT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_code", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_division", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_segment", T.StringType()),
    ]
)

MARKET_REGIONS_SCHEMA = T.StructType(
    [
        T.StructField("geo_key", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("sub_zone", T.StringType()),
    ]
)

SESSION_LOGS_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("log", T.StringType()),
    ]
)

MONTHLY_SALES_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_row_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("sales_month", T.DateType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("sub_zone", T.StringType()),
        T.StructField("geo_key", T.StringType()),
        T.StructField("sold_quantity", T.LongType()),
    ]
)

DISCOUNT_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("sales_month", T.DateType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("sub_zone", T.StringType()),
        T.StructField("discount_pct", T.DecimalType(9, 4)),
        T.StructField("changed_by", T.StringType()),
    ]
)

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "order_files": ORDER_FILES_SCHEMA,
    "customer_master": CUSTOMER_MASTER_SCHEMA,
    "product_catalog": PRODUCT_CATALOG_SCHEMA,
    "market_regions": MARKET_REGIONS_SCHEMA,
    "session_logs": SESSION_LOGS_SCHEMA,
    "monthly_sales_feed": MONTHLY_SALES_FEED_SCHEMA,
    "discount_updates": DISCOUNT_UPDATES_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    scale_shuffles(spark, table_path(source_dir, name))
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_lines")


def source_files(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Path, length and time of the last change of each file of a table; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(source_dir, name))
    return files.select("path", "length", "modificationTime")
