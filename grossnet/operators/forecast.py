"""Rule-based demand forecast and the actual-versus-forecast table.

Per series, in month order: ``q`` is the month's quantity, ``y`` the quantity
twelve rows earlier (rows, not calendar months, since series are sparse) and
``p`` the mean of up to three preceding quantities (``q`` when there are
none).  A trend label and a clamped growth rate give

    forecast = round((0.6 q + 0.4 p) * (1 + g + a), 0)

with a trend adjustment ``a`` that differs for in-sample history rows and
for rows projected one year ahead.  The in-sample forecast takes 60% of its
base from the same month's actual quantity, so it is a fitted value, not a
back-test.  The window work happens in the series pass
(:mod:`grossnet.operators.series`); this module shapes its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.config import DEFAULT_CONFIG, WarehouseConfig
from grossnet.functions.keys import K5, K6, all_present, geo_key
from grossnet.functions.calendar import fiscal_year
from grossnet.operators.series import unfold
from grossnet.operators.tiers import is_base_year, is_history


def demand_forecast(frame: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """In-sample forecasts for history rows plus each base-year row projected
    one year ahead; all tagged ``Forecast``."""
    keys = [F.col(c) for c in K5]
    tag = F.lit("Forecast").alias("data_type")
    return unfold(
        frame,
        [
            (is_history(config), [F.col("sales_month"), *keys, F.col("history_forecast").alias("forecast_quantity"), tag]),
            (
                is_base_year(config),
                [
                    F.add_months("sales_month", 12).alias("sales_month"),
                    *keys,
                    F.col("projected_forecast").alias("forecast_quantity"),
                    tag,
                ],
            ),
        ],
    )


AVF_COLUMNS = [*K6, "geo_key", "sold_quantity", "forecast_quantity", "fiscal_year"]


def actual_vs_forecast(
    frame: DataFrame, fact: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every fact row beside its forecast (0 when none matches).

    Only rows whose grain parts are all present can match a forecast.  A
    history-year row's forecast is its own in-sample forecast; a row of the
    year after the base year takes the projection made from the same series
    twelve calendar months earlier, which the series pass found with a
    one-row range frame instead of a join.  The grain is unique in the fact,
    so each row is already the one row of its grain.
    """
    matched = F.when(all_present(K6) & is_history(config), F.col("history_forecast")).when(
        all_present(K6) & (F.col("year") == config.base_year + 1), F.col("prior_projected_forecast")
    )
    dated = frame.select(
        *K6,
        geo_key().alias("geo_key"),
        F.col("sold_quantity").cast("bigint").alias("sold_quantity"),
        F.coalesce(matched, F.lit(0)).cast("bigint").alias("forecast_quantity"),
        fiscal_year("sales_month", config.fiscal_shift_months).alias("fiscal_year"),
    )
    undated = fact.where(F.col("sales_month").isNull()).select(
        *K6,
        "geo_key",
        "sold_quantity",
        F.lit(0).cast("bigint").alias("forecast_quantity"),
        "fiscal_year",
    )
    return dated.unionByName(undated)
