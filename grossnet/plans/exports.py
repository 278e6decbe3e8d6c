"""Tables derived for other systems: narrowed prices and costs, and order lines without repeated loads.

Each export writes its table and, beside it, a small report of what it
changed; both are replaced by the next run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.functions.keys import K5, K6
from grossnet.operators.series import unfold
from grossnet.operators.tiers import is_base_year, is_history, projected_month, tier_rate
from grossnet.plans.warehouse import Warehouse


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.parquet(path)


def narrow_prices_and_costs(wh: Warehouse, root: str) -> DataFrame:
    """Every price with its manufacturing and freight rate, all rounded to two places.

    A price of more than ten digits before the point becomes NULL; the table
    ``prices_too_large`` lists such rows with the full price.  Price and
    rates come from the same series row, so no table is joined back.
    """
    cfg = wh.config
    making, freight = cfg.card("manufacturing_pct"), cfg.card("freight_pct")
    keys = [F.col(c) for c in K5]
    history, base_year = is_history(cfg), is_base_year(cfg)
    actual = [
        F.col("sales_month"),
        *keys,
        F.lit("Actual").alias("data_type"),
        F.col("gross_price").alias("full_price"),
        F.when(history, tier_rate(making.history)).alias("manufacturing_pct"),
        F.when(history, tier_rate(freight.history)).alias("freight_pct"),
    ]
    projected = [
        F.add_months("sales_month", 12).alias("sales_month"),
        *keys,
        F.lit("Forecast").alias("data_type"),
        F.col("projected_price").alias("full_price"),
        F.when(projected_month(making.projected_months), tier_rate(making.projected, "base_tier")).alias("manufacturing_pct"),
        F.when(projected_month(freight.projected_months), tier_rate(freight.projected, "base_tier")).alias("freight_pct"),
    ]
    rows = unfold(wh.rated_series, [(F.col("year") <= cfg.base_year, actual), (base_year, projected)])
    narrowed = rows.select(
        *K6,
        "data_type",
        F.col("full_price").try_cast("decimal(12,2)").alias("gross_price"),
        F.col("manufacturing_pct").cast("decimal(12,2)").alias("manufacturing_pct"),
        F.col("freight_pct").cast("decimal(8,2)").alias("freight_pct"),
        "full_price",
    )
    stored = _stored(narrowed, os.path.join(root, "prices_and_costs"))
    too_large = stored.where("gross_price IS NULL AND full_price IS NOT NULL")
    too_large.select(*K6, "data_type", "full_price").write.mode("overwrite").parquet(os.path.join(root, "prices_too_large"))
    return stored.drop("full_price")


def remove_repeated_loads(lines: DataFrame, root: str) -> DataFrame:
    """Order lines with equal rows merged into one; ``copies`` says how many there were.

    Rows must agree in every column, NULLs included.  The count of removed
    rows is stored as ``repeated_loads``.  Copies are counted before the
    shuffle, so a line loaded very often costs no more than any other.
    """
    merged = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    stored = _stored(merged, os.path.join(root, "order_lines_without_repeats"))
    removed = F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("removed_rows")
    stored.agg(removed).write.mode("overwrite").parquet(os.path.join(root, "repeated_loads"))
    return stored
