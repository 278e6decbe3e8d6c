"""Exact counts of active customers, from one set of customers per market and month.

Every customer code gets a number, and the customers of a market and month are
kept as bitmaps over those numbers, one for each bucket of 32,768.  Sets can be
united exactly, so the count for any other set of months follows from the
stored bitmaps without a look at the order lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grossnet.config import DEFAULT_CONFIG, WarehouseConfig
from grossnet.functions.calendar import fiscal_year
from grossnet.plans.versions import VersionedTables

MONTHS_BACK = 11
COUNTS = ["customers", "customers_ytd", "customers_12m", "new_customers"]


def _size(bitmap: str | Column) -> Column:
    """Number of different members of the bitmaps of a group."""
    return F.bitmap_count(F.bitmap_or_agg(bitmap))


class CustomerActivity:
    """The customers of every market and month, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, config: WarehouseConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.root = root
        self.config = config

    def store(self, fact: DataFrame) -> None:
        """Replace what is stored by the activity in ``fact``, rows of the monthly sales fact.

        Rows without a month are left out.  A month whose rows all lack a
        customer code is kept with no customers.
        """
        tables = VersionedTables(self.spark, self.root)
        seen = fact.where("sales_month IS NOT NULL").select("market", "sales_month", "customer_code").distinct()
        tables.write("seen", seen)
        seen = tables.read("seen")
        codes = seen.select("customer_code").where("customer_code IS NOT NULL").distinct()
        # Written before use: these numbers differ from run to run.
        tables.write("customer_numbers", codes.withColumn("number", F.monotonically_increasing_id() + 1))
        numbered = seen.join(tables.read("customer_numbers"), "customer_code", "left")
        bitmaps = numbered.groupBy("market", "sales_month", F.bitmap_bucket_number("number").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members")
        )
        tables.write("activity", bitmaps)
        tables.drop("seen")
        tables.commit()

    def activity(self) -> DataFrame:
        return VersionedTables(self.spark, self.root).read("activity")

    def customers_in(self, months: Iterable) -> DataFrame:
        """Distinct customers per market over any set of ``months``, given as first days."""
        chosen = self.activity().where(F.col("sales_month").isin(*months))
        buckets = chosen.groupBy("market", "bucket").agg(_size("members").alias("customers"))
        return buckets.groupBy("market").agg(F.sum("customers").alias("customers"))

    def report(self) -> DataFrame:
        """Active and new customers per market and month with sales.

        ``customers_ytd`` counts from the start of the month's fiscal year,
        ``customers_12m`` over the month and the eleven before it.
        """
        activity = self.activity()
        shift = self.config.fiscal_shift_months
        # A month's customers count in that month and in the eleven after it.
        reached = activity.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(MONTHS_BACK)))).withColumn(
            "month", F.add_months("sales_month", F.col("ago"))
        )
        same_year = fiscal_year("month", shift) == fiscal_year("sales_month", shift)
        active = reached.groupBy("market", "month", "bucket").agg(
            _size(F.when(F.col("ago") == 0, F.col("members"))).alias("customers"),
            _size(F.when(same_year, F.col("members"))).alias("customers_ytd"),
            _size("members").alias("customers_12m"),
            F.lit(0).cast("bigint").alias("new_customers"),
            F.bool_or(F.col("ago") == 0).alias("has_sales"),
        )
        by_month = Window.partitionBy("market", "bucket").orderBy("sales_month")
        ever = activity.withColumn("ever", F.bitmap_count(F.bitmap_or_agg("members").over(by_month)))
        new = ever.select(
            "market",
            F.col("sales_month").alias("month"),
            "bucket",
            *[F.lit(0).cast("bigint").alias(c) for c in COUNTS[:3]],
            (F.col("ever") - F.coalesce(F.lag("ever").over(by_month), F.lit(0))).alias("new_customers"),
            F.lit(True).alias("has_sales"),
        )
        months = active.unionByName(new).groupBy("market", F.col("month").alias("sales_month"))
        sums = [F.sum(c).alias(c) for c in COUNTS]
        return months.agg(*sums, F.bool_or("has_sales").alias("has_sales")).where("has_sales").drop("has_sales")
