"""Gross unit prices: actual prices per grain row and a projected next year.

The actual price is gross revenue over quantity, rounded once to four
places.  The projected price of a series is the sum of its base-year prices
raised by the uplift and spread over the divisor (twelve months), whatever
the number of months it sold in; every base-year row is projected to the
same month of the next year at that price.  Both come from the series pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.config import DEFAULT_CONFIG, WarehouseConfig
from grossnet.functions.keys import K5
from grossnet.operators.series import unfold
from grossnet.operators.tiers import is_base_year


def gross_price(frame: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Actual prices up to the base year and projected prices for the next."""
    keys = [F.col(c) for c in K5]
    return unfold(
        frame,
        [
            (
                F.col("year") <= config.base_year,
                [F.col("sales_month"), *keys, F.col("gross_price"), F.lit("Actual").alias("data_type")],
            ),
            (
                is_base_year(config),
                [
                    F.add_months("sales_month", 12).alias("sales_month"),
                    *keys,
                    F.col("projected_price").alias("gross_price"),
                    F.lit("Forecast").alias("data_type"),
                ],
            ),
        ],
    )
