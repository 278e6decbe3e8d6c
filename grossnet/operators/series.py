"""Everything that is computed per series, in one shuffle and one window pass.

After the monthly aggregate, grain rows with a month are hash-partitioned by
series (product, customer, place) once.  On those partitions, without further
shuffles and with one sort, windows ordered by month compute the price, the sales of the year,
the forecast inputs and both forecasts, and look up the base-year values a row
of the projected year needs (the series' projected price, its sales in the base
year, whether it sold in the same month of the base year).  A series' tier
follows from its sales of a year alone (:mod:`grossnet.operators.tiers`), so no
ranking is joined back.

Where a series is one column, ``series``, it is a struct: its equality treats
NULL fields as equal, and it sorts by its fields with NULL first.

A series has at most one row per month, so no window partition can grow
with the data, however popular a product or customer is.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grossnet.config import DEFAULT_CONFIG, WarehouseConfig
from grossnet.functions.keys import K5, K6
from grossnet.functions.money import div_round_half_away, ratio_by_count, round_to

SERIES = "series"
# Columns of the series pass that only forecasts need; the costliest ones.
FORECAST_COLUMNS = ["last_year_qty", "prev_avg", "trend", "growth_rate", "history_forecast", "projected_forecast", "prior_projected_forecast"]


def series_key() -> Column:
    return F.struct(*[F.col(c) for c in K5]).alias(SERIES)


def series_grain(base: DataFrame) -> DataFrame:
    """Grain rows with a month, hash-partitioned by series."""
    return (
        base.where(F.col("sales_month").isNotNull())
        .select(
            *K6,
            F.year("sales_month").cast("int").alias("year"),
            (F.year("sales_month") * 12 + F.month("sales_month")).alias("month_idx"),
            "sold_quantity",
            "gross",
        )
        .repartition(*K5)
    )


def _dec(value, precision: int, scale: int) -> Column:
    return F.lit(str(value)).cast(f"decimal({precision},{scale})")


def _scaled(value, places: int) -> int:
    """``value * 10**places`` as an exact integer."""
    scaled = Decimal(str(value)) * (10**places)
    if scaled != scaled.to_integral_value():
        raise ValueError(f"{value} has more than {places} decimal places")
    return int(scaled)


def _adjustment_units(trend: Column, adj: tuple) -> Column:
    inc, dec, stable = (_scaled(a, 4) for a in adj)
    return (
        F.when(trend == "Increasing", F.lit(inc))
        .when(trend == "Decreasing", F.lit(dec))
        .otherwise(F.lit(stable))
        .cast("decimal(38,0)")
    )


def series_pass(grain: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The per-series window pass over grain rows (see module docstring).

    Adds ``gross_price``, ``last_year_qty``, ``prev_avg``, ``trend``,
    ``growth_rate``, ``history_forecast``, ``projected_forecast``,
    ``projected_price``, ``prior_base_row`` and ``prior_projected_forecast``,
    and what tiers follow from: ``year_gross``, ``base_gross``,
    ``has_base_year`` and ``opens_year``, the first row of a series in a year.
    """
    # All windows share one order, so rows are sorted once.
    everything = (Window.unboundedPreceding, Window.unboundedFollowing)
    own_year = Window.partitionBy(*K5, "year").orderBy("month_idx").rowsBetween(*everything)
    rows = grain.withColumns(
        {
            "gross_price": ratio_by_count("gross", "sold_quantity", 4, precision=18),
            "year_gross": F.sum("gross").over(own_year).cast("decimal(38,6)"),
        }
    )

    w = Window.partitionBy(*K5).orderBy("year", "month_idx")
    trailing = w.rowsBetween(-config.trailing_rows, -1)
    whole = w.rowsBetween(*everything)
    q = F.col("sold_quantity")
    month_bit = F.expr("shiftleft(1, month(sales_month))")
    is_base = F.col("year") == config.base_year
    rows = rows.withColumns(
        {
            "last_year_qty": F.lag(q, config.last_year_rows).over(w),
            "_prev_sum": F.sum(q).over(trailing),
            "_prev_cnt": F.count(q).over(trailing),
            "_base_price_sum": F.sum(F.when(is_base, F.col("gross_price"))).over(whole),
            "base_gross": F.max(F.when(is_base, F.col("year_gross"))).over(whole),
            "has_base_year": F.count(F.when(is_base, F.lit(1))).over(whole) > 0,
            "opens_year": ~F.lag("year").over(w).eqNullSafe(F.col("year")),
            "_base_months": F.bit_or(F.when(is_base, month_bit)).over(whole),
        }
    )
    follows_base = F.col("year") == config.base_year + 1
    sold_then = F.coalesce(F.col("_base_months").bitwiseAND(month_bit) != 0, F.lit(False))
    rows = rows.withColumn("prior_base_row", follows_base & sold_then)
    uplift = _dec(config.projection_uplift, 3, 2)
    divisor = F.lit(config.projection_divisor).cast("decimal(4,0)")
    rows = rows.withColumn(
        "projected_price", round_to(F.col("_base_price_sum") * uplift / divisor, 4, 18)
    )

    y = F.col("last_year_qty")
    # Trailing mean in units of 1e-4, rounded once, exactly.
    p4 = F.when(
        F.col("_prev_cnt") > 0,
        div_round_half_away(F.col("_prev_sum").cast("decimal(38,0)") * F.lit(10000), F.col("_prev_cnt")),
    ).otherwise(q.cast("decimal(38,0)") * F.lit(10000))
    rows = rows.withColumn("_p4", p4.cast("decimal(38,0)"))
    rows = rows.withColumn("prev_avg", (F.col("_p4") * _dec("0.0001", 5, 4)).cast("decimal(24,4)"))
    p = F.col("prev_avg")
    y_or_q = F.coalesce(y, q)
    trend = (
        F.when((q > p) & (q > y_or_q), F.lit("Increasing"))
        .when((q < p) & (q < y_or_q), F.lit("Decreasing"))
        .otherwise(F.lit("Stable"))
    )
    change = F.try_divide((q - y).cast("decimal(20,0)"), y.cast("decimal(20,0)"))
    cap = _dec(config.growth_cap, 30, 18)
    floor = _dec(config.growth_floor, 30, 18)
    # A fixed growth rate (default, cap or floor), or NULL where the raw
    # ratio applies.  Comparing the 18-place ratio with the bounds is exact:
    # a ratio of integers differs from a bound by at least 1/(100 |y|).
    fixed = (
        F.when(y.isNull() | (y == 0), _dec(config.default_growth, 30, 18))
        .when((q > y) & (change > cap), cap)
        .when(~(q > y) & (change < floor), floor)
    )
    rows = rows.withColumns(
        {"trend": trend, "growth_rate": F.coalesce(fixed, change).cast("decimal(30,18)"), "_fixed": fixed}
    )
    # The blend 0.6 q + 0.4 p in units of 1e-6 (p is in units of 1e-4); the
    # forecast is rounded once from exact integers:
    #   fixed rate: b (1 + g + a)           = blend6 (1e4 + g4 + a4) / 1e10
    #   raw rate:   b (1 + (q - y) / y + a) = blend6 (1e4 q + a4 y) / (1e10 y)
    rows = rows.withColumn(
        "_blend6",
        q.cast("decimal(38,0)") * F.lit(_scaled(config.current_weight, 6))
        + F.col("_p4") * F.lit(_scaled(config.trailing_weight, 2)),
    )

    def forecast(adj: tuple) -> Column:
        a4 = _adjustment_units(F.col("trend"), adj)
        g4 = (F.col("_fixed") * F.lit(10000)).cast("decimal(38,0)")
        num = F.when(
            F.col("_fixed").isNotNull(), F.col("_blend6") * (F.lit(10000) + g4 + a4)
        ).otherwise(F.col("_blend6") * (q.cast("decimal(38,0)") * F.lit(10000) + a4 * y.cast("decimal(38,0)")))
        den = F.when(F.col("_fixed").isNotNull(), F.lit(10**10).cast("decimal(38,0)")).otherwise(
            y.cast("decimal(38,0)") * F.lit(10**10)
        )
        return div_round_half_away(num, den).cast("bigint")

    rows = rows.withColumns(
        {
            "history_forecast": forecast(config.history_adjustment),
            "projected_forecast": forecast(config.projected_adjustment),
        }
    )
    projected = F.when(is_base, F.struct("month_idx", "projected_forecast"))
    rows = rows.withColumn("_projections", F.collect_list(projected).over(whole))
    same_month = F.filter("_projections", lambda p: p["month_idx"] == F.col("month_idx") - 12)
    rows = rows.withColumn(
        "prior_projected_forecast", F.when(F.col("prior_base_row"), same_month[0]["projected_forecast"])
    )
    return rows.drop("_prev_sum", "_prev_cnt", "_p4", "_fixed", "_blend6", "_base_price_sum", "_base_months", "_projections")


def unfold(frame: DataFrame, branches: list[tuple[Column, list[Column]]]) -> DataFrame:
    """Emit, for each input row, one output row per branch whose condition holds.

    Every branch lists the same output columns (as aliased expressions); the
    rows come out of a single ``explode``, so the input is read once instead
    of once per branch of a union.
    """
    structs = [F.when(cond, F.struct(*cols)) for cond, cols in branches]
    return frame.select(F.explode(F.array_compact(F.array(*structs))).alias("_r")).select("_r.*")
