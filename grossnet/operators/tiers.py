"""Sales tiers and the tiered rate tables.

Each calendar year, series are ranked by gross sales and split into equal
thirds; tier 1 holds the largest sellers.  Discount and cost rates follow a
series' tier: history rows use the tier of their own year, projected rows
the tier of the base year.

A tier is found by comparison with the last series of each tier, a few rows per
year, so neither ranking all series nor joining their tiers back is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from grossnet.config import DEFAULT_CONFIG, RateCard, TierRates, WarehouseConfig
from grossnet.functions.keys import K5, K6
from grossnet.operators.ranking import exact_rank
from grossnet.operators.series import SERIES, series_key, unfold
from grossnet.session import stored

MARGIN = 0.005  # share of a year's series in which the end of a tier is looked for, either way
TOTAL = "decimal(38,6)"
Bounds = dict[int, list[Row]]  # by year, the last series of every tier but the lowest


def series_year_totals(grain: DataFrame) -> DataFrame:
    """Gross sales per series and calendar year."""
    total = F.sum("gross").cast("decimal(38,6)").alias("total_gross")
    if SERIES in grain.columns:
        return grain.groupBy("year", SERIES).agg(total)
    # Grouped by the columns that the grain is partitioned by, not by a struct of them: no further shuffle.
    return grain.groupBy("year", *K5).agg(total).select("year", series_key(), "total_gross")


def sales_tiers(grain: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tier of every series in every calendar year.

    Order within a year: total gross descending with NULL last, then the
    series columns ascending with NULL first, so the order is total and the
    tiers are exact and deterministic.
    """
    totals = stored(series_year_totals(grain))
    return tiered(totals, tier_bounds(totals, config))


def tiered(totals: DataFrame, bounds: Bounds) -> DataFrame:
    """``totals`` of series and years with their tier."""
    return totals.withColumn("tier", tier_of(bounds, F.col("year"), F.col("total_gross"), F.col(SERIES))).select(
        F.col("year").cast("int").alias("year"),
        *[F.col(f"{SERIES}.{c}").alias(c) for c in K5],
        "total_gross",
        "tier",
        SERIES,
    )


def totals_of_pass(frame: DataFrame) -> DataFrame:
    """The series-year totals that a series pass holds."""
    return frame.where("opens_year").select("year", series_key(), F.col("year_gross").alias("total_gross"))


def with_tiers(frame: DataFrame, bounds: Bounds, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """A series pass with ``tier`` and ``base_tier``, the tier of the base year."""
    own, base = (tier_of(bounds, *at, series_key()) for at in ((F.col("year"), F.col("year_gross")), (F.lit(config.base_year), F.col("base_gross"))))
    return frame.withColumns({"tier": own, "base_tier": F.when(F.col("has_base_year"), base)}).drop("year_gross", "base_gross", "has_base_year", "opens_year")


def _position(total: Column, series: Column) -> Column:
    """Sorts like the series of a year: largest total first, NULL last, then by series."""
    return F.struct(total.isNull().alias("unknown"), (-total).cast(TOTAL).alias("falling"), series.alias(SERIES))


def tier_of(bounds: Bounds, year: Column, total: Column, series: Column) -> Column:
    """The tier of a series with this total in ``year``."""
    tier = F.when(F.lit(False), F.lit(0))
    for at, ends in bounds.items():
        below = F.lit(1)
        for end in ends:
            known = F.lit(None if end["total_gross"] is None else format(end["total_gross"], "f")).cast(TOTAL)
            key = F.struct(*[F.lit(end[SERIES][c]).cast("string").alias(c) for c in K5])
            below += F.when(_position(total, series) > _position(known, key), 1).otherwise(0)
        tier = tier.when(year == at, below)
    return tier.cast("int")


def tier_bounds(totals: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> Bounds:
    """The last series of every tier but the lowest, for each year of ``totals`` (stored: read three times).

    Approximate quantiles tell between which totals a tier ends.  Only the
    series there are ranked, and those before are counted, so the end is exact.
    """
    tiers = config.tiers
    rows = totals.withColumn("falling", F.coalesce(-F.col("total_gross").cast("double"), F.lit(float("inf"))))
    shares = [min(1.0, max(0.0, i / tiers + side)) for i in range(1, tiers) for side in (-MARGIN, MARGIN)]
    years = rows.groupBy("year").agg(F.count("*").alias("n"), F.percentile_approx("falling", shares, 10_000).alias("near")).collect()
    # Each tier end: its year, the range of totals to search, and its place in the year.
    ends = [(r["year"], *r["near"][2 * i - 2 : 2 * i], i * (r["n"] // tiers) + min(i, r["n"] % tiers)) for r in years for i in range(1, tiers)]
    if not ends:
        return {}

    def searched(found: list[tuple]) -> DataFrame:
        table = totals.sparkSession.createDataFrame([(i, *end) for i, end in enumerate(found)], "id int, year int, low double, high double, place long")
        return rows.join(F.broadcast(table), "year")

    sides = searched(ends).groupBy("id").agg(F.count_if(F.expr("falling < low")).alias("before"), F.count_if(F.expr("falling <= high")).alias("up_to"))
    for r in sides.collect():
        year, low, high, place = ends[r["id"]]
        inside = r["before"] < place <= r["up_to"]
        ends[r["id"]] = (year, low, high, place - r["before"]) if inside else (year, float("-inf"), float("inf"), place)
    order = [F.col("total_gross").desc_nulls_last(), F.col(SERIES).asc()]
    ranked = exact_rank(searched(ends).where("falling BETWEEN low AND high"), "id", order, "rank")
    bounds: Bounds = {}
    for r in sorted(ranked.where("rank = place").collect(), key=lambda r: r["id"]):
        bounds.setdefault(r["year"], []).append(r)
    return bounds


def tier_rate(rates: TierRates, tier="tier") -> Column:
    """The rate for a tier; a row without a tier takes the tier-3 rate."""
    t = F.col(tier) if isinstance(tier, str) else tier
    return (
        F.when(t == 1, F.lit(str(rates.tier1)))
        .when(t == 2, F.lit(str(rates.tier2)))
        .otherwise(F.lit(str(rates.tier3)))
        .cast("decimal(6,4)")
    )


def is_history(config: WarehouseConfig = DEFAULT_CONFIG) -> Column:
    return F.col("year").between(config.first_year, config.base_year)


def is_base_year(config: WarehouseConfig = DEFAULT_CONFIG) -> Column:
    return F.col("year") == config.base_year


def projected_month(months: tuple[int, ...] | None) -> Column:
    """Whether a base-year row's projection (same month next year) gets a row."""
    return F.lit(True) if months is None else F.month("sales_month").isin(*months)


def rate_table(frame: DataFrame, cards: list[RateCard], config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """A rate table from the series pass: history rows by their own tier, plus
    each base-year row moved a year ahead with its projected rate.

    All ``cards`` must share the same projected months.
    """
    next_month = F.add_months("sales_month", 12).alias("sales_month")
    history = [F.col("sales_month"), *[F.col(c) for c in K5]] + [
        tier_rate(c.history).alias(c.column) for c in cards
    ]
    projected = [next_month, *[F.col(c) for c in K5]] + [
        tier_rate(c.projected, "base_tier").alias(c.column) for c in cards
    ]
    return unfold(
        frame,
        [
            (is_history(config), history),
            (is_base_year(config) & projected_month(cards[0].projected_months), projected),
        ],
    ).select(*K6, *[c.column for c in cards])
