"""Pre-invoice discount rates with the period in which each was valid.

``apply_discount_updates`` keeps the newest rate of a monthly row; here every
earlier one stays too.  Updates are remembered once by their id, so an update
that comes late, or before the sales row it is meant for, takes its place in
the history as soon as both are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.keys import K6
from grossnet.operators.ranking import previous_in_order
from grossnet.plans.guards import discount_rule, label_rejects
from grossnet.plans.versions import VersionedTables, digests

RATE = "decimal(9,4)"
HISTORY_COLUMNS = [*K6, "discount_pct", "valid_from", "valid_to"]


def rate_periods(base: DataFrame, updates: DataFrame) -> DataFrame:
    """The longest periods with an unchanged rate for every row of ``base``.

    ``valid_from`` is NULL for the period that starts with the base rate,
    ``valid_to`` for the current one.  Of updates at one instant the one with
    the largest id counts.  NULL is a rate like any other.  Updates without a
    base row, or for a row whose key has a NULL part, change nothing.
    """
    base = base.select(*K6, F.col("discount_pct").cast(RATE).alias("discount_pct"))
    settled = updates.groupBy(*K6, F.col("updated_at").alias("valid_from")).agg(
        F.max_by(F.col("discount_pct").cast(RATE), "update_id").alias("discount_pct")
    )
    updated = updates.select(*K6).distinct()
    no_time = F.lit(None).cast("timestamp")
    starts = base.join(updated, K6, "left_semi").withColumn("valid_from", no_time)
    steps = starts.unionByName(settled.join(base.select(*K6), K6, "left_semi"))
    # A row that is updated very often is spread over several tasks.
    ordered = previous_in_order(steps, K6, [F.col("valid_from").asc_nulls_first()], "discount_pct", "rate_before", "is_start")
    changes = ordered.where(F.col("is_start") | ~F.col("discount_pct").eqNullSafe(F.col("rate_before")))
    periods = previous_in_order(
        changes.drop("rate_before", "is_start"), K6, [F.col("valid_from").desc_nulls_last()], "valid_from", "valid_to", "is_current"
    )
    untouched = base.join(updated, K6, "left_anti").withColumns({"valid_from": no_time, "valid_to": no_time})
    return untouched.select(*HISTORY_COLUMNS).unionByName(periods.select(*HISTORY_COLUMNS))


class DiscountHistory:
    """The discount history stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def record(self, base: DataFrame, updates: DataFrame) -> bool:
        """Add ``updates`` to the history of the rates in ``base``; False if nothing was new.

        Updates with a rate outside 0 to 1 are left out, and those whose id is
        known already are not read again.
        """
        tables = VersionedTables(self.spark, self.root)
        accepted = label_rejects(updates, [discount_rule()]).where("reject_reason IS NULL")
        offered = accepted.select("update_id", "updated_at", *K6, "discount_pct")
        if "updates" in tables:
            offered = offered.join(tables.read("updates"), "update_id", "left_anti")
        # Nobody sees these two before the commit.
        tables.append("updates", offered)
        tables.write("base_rates", base.select(*K6, "discount_pct"))
        base, updates = tables.read("base_rates"), tables.read("updates")
        made_from = digests(base.withColumns({"update_id": F.lit(None), "updated_at": F.lit(None)}).unionByName(updates))
        made_from = made_from or {None: (0, None)}
        if tables.made_from("history") == made_from:
            return False
        tables.write("history", rate_periods(base, updates), made_from=made_from)
        tables.commit()
        return True

    def history(self) -> DataFrame:
        return VersionedTables(self.spark, self.root).read("history")

    def rates_at(self, instant) -> DataFrame:
        """The rate of every monthly row as it was at ``instant``."""
        at = F.lit(instant).cast("timestamp")
        begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
        return self.history().where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*K6, "discount_pct")
