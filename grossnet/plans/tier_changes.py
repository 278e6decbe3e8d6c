"""Sales tiers after new order lines, and the series that changed their tier.

Only calendar years with new lines are ranked again.  There, gross sales of
the series are added up from the stored totals and the new lines alone, and any
series can move, as the tiers always split a year into equal parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.config import DEFAULT_CONFIG, WarehouseConfig
from grossnet.functions.keys import K5
from grossnet.operators.facts import order_grain
from grossnet.operators.series import SERIES, series_key
from grossnet.operators.tiers import tier_bounds, tiered
from grossnet.plans.versions import VersionedTables

CHANGE_COLUMNS = ["year", *K5, "old_tier", "new_tier", "old_gross", "new_gross"]


class TierUpdate:
    """Tiers and totals of all series, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, config: WarehouseConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.root = root
        self.config = config

    def rank(self, lines: DataFrame) -> None:
        """Replace what is stored by the tiers over ``lines``."""
        tables = VersionedTables(self.spark, self.root)
        # The part of no year keeps both tables readable without any line.
        years = _years(lines) | {None}
        tables.drop("totals")
        tables.write("totals", self._totals(lines), years, F.col("year"))
        tables.drop("sales_tiers")
        tables.write("sales_tiers", self._ranked(tables, years), years, F.col("year"))
        tables.drop("changes")
        tables.commit()

    def add(self, lines: DataFrame) -> DataFrame:
        """Rank again with new ``lines``; returns the series that are new or changed their tier.

        Without dated lines nothing changes and the result is empty.
        """
        tables = VersionedTables(self.spark, self.root)
        new = self._totals(lines)
        years = _years(lines)
        before = tables.read("sales_tiers", years)
        both = tables.read("totals", years).unionByName(new)
        summed = both.groupBy("year", SERIES).agg(F.sum("gross").cast("decimal(38,6)").alias("gross"))
        tables.write("totals", summed, years, F.col("year"))
        tables.write("sales_tiers", self._ranked(tables, years), years, F.col("year"))
        tables.write("changes", changed_tiers(before, tables.read("sales_tiers", years)))
        tables.commit()
        return tables.read("changes")

    def tiers(self) -> DataFrame:
        return VersionedTables(self.spark, self.root).read("sales_tiers").drop(SERIES)

    def _ranked(self, tables: VersionedTables, years: set) -> DataFrame:
        """Tiers of the stored totals, which have one row per series and year."""
        totals = tables.read("totals", years).withColumnRenamed("gross", "total_gross")
        return tiered(totals, tier_bounds(totals, self.config))

    def _totals(self, lines: DataFrame) -> DataFrame:
        """Gross sales per series and calendar year; lines without a date have no year."""
        grain = order_grain(lines, self.config).where("sales_month IS NOT NULL")
        by_year = grain.select(F.year("sales_month").alias("year"), series_key(), "line_gross").groupBy("year", SERIES)
        return by_year.agg(F.sum("line_gross").cast("decimal(38,6)").alias("gross"))


def changed_tiers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Series of ``after`` that ``before`` lacks or has in another tier, with both tiers and totals."""
    sides = before.withColumn("side", F.lit("old")).unionByName(after.withColumn("side", F.lit("new")))
    # A series has at most one row on each side, so its maximum is that row's value.
    values = [
        F.max(F.when(F.col("side") == side, F.col(column))).alias(f"{side}_{name}")
        for name, column in (("tier", "tier"), ("gross", "total_gross"))
        for side in ("old", "new")
    ]
    moved = F.col("new_tier").isNotNull() & ~F.col("new_tier").eqNullSafe(F.col("old_tier"))
    return sides.groupBy("year", *K5).agg(*values).where(moved).select(*CHANGE_COLUMNS)


def _years(lines: DataFrame) -> set[int]:
    """The calendar years of the dated ``lines``, a few."""
    return {row[0] for row in lines.where("order_date IS NOT NULL").select(F.year("order_date")).distinct().collect()}
