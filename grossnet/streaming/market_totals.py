"""Sales per market and month, kept current while the monthly feed arrives.

Each micro-batch runs the guards of ``sales_stream`` and then adds the totals
of the rows it accepted, as a small partition of its own that a repeated batch
overwrites.  The totals of the sales fact are one more partition.  Their sum is
the current result, so no batch reads earlier sales again for it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.keys import K6
from grossnet.plans.ingest import stored_table
from grossnet.streaming.sales_stream import (
    BATCH_COL,
    STATUS_COLUMNS,
    GuardedSalesSink,
    run_feed_stream,
    write_batch_partition,
)

FACT_PARTITION = -1
TOTALS = "market_totals"


def market_totals(rows: DataFrame, price: DataFrame) -> DataFrame:
    """Quantity and gross sales of monthly sales ``rows`` per market and month.

    Rows without a price count in the quantity only.
    """
    priced = rows.join(price.select(*K6, "gross_price"), K6, "left")
    gross = F.round(F.col("gross_price") * F.col("sold_quantity"), 2)
    return priced.groupBy("market", "sales_month").agg(
        F.sum("sold_quantity").alias("sold_quantity"),
        F.sum(gross).cast("decimal(28,2)").alias("gross_sales"),
        F.count("arrived_at").alias("feed_rows"),
        F.max("arrived_at").alias("last_arrival"),
    )


class MarketTotalsSink(GuardedSalesSink):
    """``foreachBatch`` handler that also adds up what the guards accept."""

    columns = [*STATUS_COLUMNS, "arrived_at"]

    def __init__(self, fact: DataFrame, price: DataFrame, root: str):
        super().__init__(fact, root)
        self.price = price
        self.totals_path = os.path.join(root, TOTALS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        accepted = stored_table(batch.sparkSession, self.appended_path)
        if accepted is not None:
            self.add(accepted.where(F.col(BATCH_COL) == batch_id), batch_id)

    def add(self, rows: DataFrame, partition: int) -> None:
        totals = market_totals(rows, self.price).withColumn(BATCH_COL, F.lit(partition))
        write_batch_partition(totals, self.totals_path)


def run_market_totals_stream(spark: SparkSession, feed: str, fact: DataFrame, price: DataFrame, root: str) -> DataFrame:
    """Add all feed rows that have arrived to the totals; returns the current totals."""
    sink = MarketTotalsSink(fact, price, root)
    sink.add(fact.withColumn("arrived_at", F.lit(None).cast("timestamp")), FACT_PARTITION)
    run_feed_stream(spark, feed, sink, root)
    return stored_market_totals(spark, root)


def stored_market_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sales per market and month as of the last micro-batch."""
    schema = (
        "market string, sales_month date, sold_quantity bigint, gross_sales decimal(28,2), "
        f"feed_rows bigint, last_arrival timestamp, {BATCH_COL} bigint"
    )
    parts = spark.read.schema(schema).parquet(os.path.join(root, TOTALS))
    return parts.groupBy("market", "sales_month").agg(
        F.sum("sold_quantity").alias("sold_quantity"),
        F.sum("gross_sales").cast("decimal(28,2)").alias("gross_sales"),
        F.sum("feed_rows").alias("feed_rows"),
        F.max("last_arrival").alias("last_arrival"),
    )
