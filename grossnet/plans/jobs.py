"""Scheduled maintenance jobs: accuracy refresh, profile and sales logs, retention.

Each job takes an explicit run date (``as_of``) instead of reading the clock,
so a rerun for a date is reproducible.  Log tables are partitioned by that
date and written with dynamic partition overwrite: rerunning a date replaces
exactly that date's rows and leaves every other date alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.calendar import fiscal_year
from grossnet.functions.keys import K3
from grossnet.plans.reports import forecast_accuracy
from grossnet.plans.warehouse import Warehouse


def write_dated_log(frame: DataFrame, path: str, date_col: str) -> None:
    """Replace the rows of the dates in ``frame`` in the log at ``path``."""
    (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def read_dated_log(spark: SparkSession, path: str, date_col: str, as_of: str, columns: list[str]) -> DataFrame:
    frame = spark.read.parquet(path).withColumn(date_col, F.col(date_col).cast("date"))
    return frame.where(F.col(date_col) == F.lit(as_of).cast("date")).select(*columns)


ACCURACY_COLUMNS = [
    "run_date",
    "customer_code",
    "customer_name",
    "net_error",
    "net_error_pct",
    "absolute_net_error",
    "abs_error_pct",
    "forecast_accuracy",
]


def refresh_forecast_accuracy(wh: Warehouse, root: str, as_of: str = "2014-03-31") -> DataFrame:
    """Recompute per-customer forecast accuracy for the fiscal year of ``as_of``
    and store it under that run date."""
    spark = wh.spark
    fy = spark.range(1).select(fiscal_year(F.lit(as_of).cast("date"), wh.config.fiscal_shift_months)).first()[0]
    rows = forecast_accuracy(wh, fy).select(F.lit(as_of).cast("date").alias("run_date"), *ACCURACY_COLUMNS[1:])
    path = os.path.join(root, "forecast_accuracy_log")
    write_dated_log(rows, path, "run_date")
    return read_dated_log(spark, path, "run_date", as_of, ACCURACY_COLUMNS)


def profile_snapshot(wh: Warehouse, root: str, as_of: str = "2014-12-31") -> DataFrame:
    """Row count and distinct customers and products of the sales fact for a run date."""
    fact = wh.fact_sales_monthly
    row = fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("customer_code").alias("customers"),
        F.count_distinct("product_code").alias("products"),
    ).select(F.lit(as_of).cast("date").alias("log_date"), "total_rows", "customers", "products")
    path = os.path.join(root, "data_profile_log")
    write_dated_log(row, path, "log_date")
    return read_dated_log(wh.spark, path, "log_date", as_of, ["log_date", "total_rows", "customers", "products"])


def duplicate_snapshot(wh: Warehouse, root: str, as_of: str = "2014-12-31") -> DataFrame:
    """Number of month-product-customer groups of the fact holding more than one row."""
    groups = wh.fact_sales_monthly.groupBy(*K3).agg(F.count(F.lit(1)).alias("n"))
    row = groups.agg(F.count_if(F.col("n") > 1).alias("duplicate_rows")).select(
        F.lit(as_of).cast("date").alias("log_date"), "duplicate_rows"
    )
    path = os.path.join(root, "duplicate_log")
    write_dated_log(row, path, "log_date")
    return read_dated_log(wh.spark, path, "log_date", as_of, ["log_date", "duplicate_rows"])


def sales_snapshot(wh: Warehouse, root: str, as_of: str = "2014-12-31") -> DataFrame:
    """All-time net sales, stamped with the run date."""
    row = wh.net_sales_waterfall.agg(F.sum("net_sales").cast("decimal(18,2)").alias("total_sales")).select(
        F.lit(as_of).cast("date").alias("summary_date"), "total_sales"
    )
    path = os.path.join(root, "monthly_sales_summary")
    write_dated_log(row, path, "summary_date")
    return read_dated_log(wh.spark, path, "summary_date", as_of, ["summary_date", "total_sales"])


def retention_cutoff(as_of: str, days: int):
    """Midnight starting the day ``as_of - days``."""
    return F.date_sub(F.lit(as_of).cast("date"), days).cast("timestamp_ntz")


def purge_session_logs(
    logs: DataFrame, root: str, as_of: str = "2025-03-31", days: int = 5
) -> tuple[DataFrame, dict]:
    """Keep session-log rows with a NULL time or a time at or after the cutoff.

    The kept rows are written as a new snapshot folder for ``as_of`` (the
    input is never overwritten); the returned counts come from an
    ``Observation`` on the same write, so the data is read once.
    """
    cutoff = retention_cutoff(as_of, days)
    obs = Observation("session_log_retention")
    marked = logs.withColumn("_keep", F.col("ts").isNull() | (F.col("ts") >= cutoff))
    observed = marked.observe(
        obs, F.count(F.lit(1)).alias("rows_read"), F.count_if(~F.col("_keep")).alias("rows_removed")
    )
    kept = observed.where("_keep").drop("_keep")
    path = os.path.join(root, "session_logs", f"as_of={as_of}")
    kept.write.mode("overwrite").parquet(path)
    stats = dict(obs.get)
    stats["rows_kept"] = stats["rows_read"] - stats["rows_removed"]
    stats["path"] = path
    return logs.sparkSession.read.schema(logs.schema).parquet(path), stats
