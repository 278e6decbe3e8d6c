"""Faults in order lines from load to load, and loads that are clearly worse.

A load is the calendar month in which lines were extracted.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grossnet.plans.jobs import write_dated_log

QUANTITY_LIMIT = 100_000
PLACE = ["market", "region", "country"]
KEY = ["order_date", "product_id", "customer_id", *PLACE]
LOG_COLUMNS = ["load_month", "check_name", "line_count", "failed_lines", "worse"]


def line_checks() -> dict[str, Column]:
    """The checks that a line passes or fails by itself."""
    return {
        "missing_key": reduce(lambda a, b: a | b, [F.col(c).isNull() for c in KEY]),
        "negative_quantity": F.col("quantity") < 0,
        "quantity_outlier": F.col("quantity") > QUANTITY_LIMIT,
        "invalid_discount": (F.col("discount") < 0) | (F.col("discount") > 100),
        "ship_before_order": F.col("ship_date") < F.col("order_date"),
    }


def load_faults(lines: DataFrame, customers: DataFrame, products: DataFrame, places: DataFrame) -> DataFrame:
    """Failed lines per load and check, as ``load_month``, ``check_name`` and ``failed_lines``.

    Codes and places missing from the master data are counted once for each
    load before they are looked up, so a frequent customer is one row there.
    A load may have several rows for a check, or none if nothing failed.
    """
    dated = lines.withColumn("load_month", F.trunc("extracted_at", "month"))
    checks = line_checks()
    flags = dated.groupBy("load_month").agg(*[F.count_if(failed).alias(name) for name, failed in checks.items()])
    own = flags.unpivot("load_month", list(checks), "check_name", "failed_lines")
    copies = dated.groupBy(*dated.columns).agg((F.count("*") - 1).alias("failed_lines")).where("failed_lines > 0")
    found = [own, copies.select("load_month", F.lit("repeated_line").alias("check_name"), "failed_lines")]
    masters = {
        "unknown_customer": (["customer_id"], customers.select(F.col("customer_code").alias("customer_id"))),
        "unknown_product": (["product_id"], products.select(F.col("product_code").alias("product_id"))),
        "unknown_place": (PLACE, places.select("market", "region", F.col("sub_zone").alias("country"))),
    }
    for name, (columns, master) in masters.items():
        used = dated.dropna(subset=columns).groupBy("load_month", *columns).agg(F.count("*").alias("failed_lines"))
        unknown = used.join(master.distinct(), columns, "left_anti")
        found.append(unknown.select("load_month", F.lit(name).alias("check_name"), "failed_lines"))
    return reduce(DataFrame.unionByName, found)


def quality_of_loads(lines: DataFrame, customers: DataFrame, products: DataFrame, places: DataFrame) -> DataFrame:
    """One row per load and check, also where nothing failed.

    ``worse`` marks a load whose share of failed lines is more than twice that
    of all earlier loads together; the first load is never worse.
    """
    faults = load_faults(lines, customers, products, places)
    totals = faults.groupBy("load_month", "check_name").agg(F.sum("failed_lines").alias("failed_lines"))
    names = F.array(*[F.lit(n) for n in (*line_checks(), "repeated_line", "unknown_customer", "unknown_product", "unknown_place")])
    loads = lines.groupBy(F.trunc("extracted_at", "month").alias("load_month")).agg(F.count("*").alias("line_count"))
    rows = loads.withColumn("check_name", F.explode(names)).join(totals, ["load_month", "check_name"], "left")
    rows = rows.withColumn("failed_lines", F.coalesce("failed_lines", F.lit(0)).cast("bigint"))
    # One row per load, so these windows stay small.
    earlier = Window.partitionBy("check_name").orderBy("load_month").rowsBetween(Window.unboundedPreceding, -1)
    whole = "decimal(38,0)"
    share = F.col("failed_lines").cast("decimal(19,0)") * F.sum("line_count").over(earlier).cast("decimal(19,0)")
    usual = F.sum("failed_lines").over(earlier).cast("decimal(19,0)") * F.col("line_count").cast("decimal(18,0)") * 2
    return rows.withColumn("worse", F.coalesce(share.cast(whole) > usual.cast(whole), F.lit(False))).select(*LOG_COLUMNS)


def write_quality_log(loads: DataFrame, root: str) -> DataFrame:
    """Store the rows of ``loads`` in the quality log, in place of earlier ones for the same loads."""
    path = os.path.join(root, "quality_log")
    write_dated_log(loads, path, "load_month")
    stored = loads.sparkSession.read.schema(loads.schema).parquet(path)
    return stored.select(*LOG_COLUMNS)
