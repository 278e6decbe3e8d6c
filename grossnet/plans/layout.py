"""Physical layout of stored tables.

Readers filter on a fiscal year and on customer or market.  Partitioning the
sales fact by ``fiscal_year`` lets those filters prune whole folders, and
clustering rows by series inside each partition keeps a customer's rows in
few row groups, so Parquet min/max statistics skip the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def write_monthly_table(frame: DataFrame, path: str) -> None:
    """Replace the table at ``path``; monthly tables are split by calendar year."""
    writer_frame = frame
    partition_cols: list[str] = []
    if "sales_month" in frame.columns and "sales_year" not in frame.columns:
        writer_frame = frame.withColumn("sales_year", F.year("sales_month"))
        partition_cols = ["sales_year"]
    writer = writer_frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def read_monthly_table(spark, path: str) -> DataFrame:
    frame = spark.read.parquet(path)
    return frame.drop("sales_year") if "sales_year" in frame.columns else frame


def write_partitioned_fact(fact: DataFrame, path: str) -> None:
    """Store the sales fact partitioned by fiscal year, clustered by series.

    Rows are range-partitioned on (fiscal year, customer, market, rest of the
    series, month): each task writes a contiguous key range, and a customer
    holding a large share of the rows is split over several tasks instead of
    one.  A NULL fiscal year goes to Spark's default NULL partition and reads
    back as NULL.
    """
    order = ["fiscal_year", "customer_code", "market", "region", "sub_zone", "product_code", "sales_month"]
    (
        fact.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("fiscal_year")
        .parquet(path)
    )


def read_partitioned_fact(spark, path: str, columns: list[str]) -> DataFrame:
    """Read the stored fact back with its original column order and types."""
    frame = spark.read.parquet(path)
    return frame.select(*[F.col(c).cast("int") if c == "fiscal_year" else F.col(c) for c in columns])

