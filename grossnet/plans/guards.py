"""Write guards and the discount-change audit.

A guard labels each row with the reason it is rejected (NULL when it
passes) instead of failing a whole statement on the first bad row:
``mode='quarantine'`` writes accepted and rejected rows in one pass, split
by status; ``mode='fail'`` writes nothing when any row is rejected.  NULL
values pass every guard, since the checks are plain comparisons.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grossnet.functions.keys import K6
from grossnet.operators.ranking import previous_in_order
from grossnet.plans.ingest import append_once, stored_table
from grossnet.plans.versions import completed_numbers


class GuardRejected(ValueError):
    """Raised in fail mode when a batch holds rejected rows."""


def label_rejects(frame: DataFrame, rules: list[tuple[Column, str]]) -> DataFrame:
    """Add ``reject_reason``: the reason of the first rule that flags the row."""
    reason = None
    for cond, text in rules:
        reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))
    return frame.withColumn("reject_reason", reason.cast("string"))


def quantity_rule() -> tuple[Column, str]:
    return F.col("sold_quantity") < 0, "negative_quantity"


def price_rule() -> tuple[Column, str]:
    return F.col("gross_price") < 0, "negative_price"


def discount_rule(lo: int = 0, hi: int = 1) -> tuple[Column, str]:
    """Rates are fractions, so 1 stands for 100 percent."""
    d = F.col("discount_pct")
    return (d < lo) | (d > hi), "discount_out_of_range"


def write_guarded(labelled: DataFrame, path: str, mode: str = "quarantine") -> DataFrame:
    """Persist guarded rows under ``path`` split by ``status``; return them read back.

    ``status=accepted`` holds the rows to keep, ``status=rejected`` the
    quarantined ones with their reason.  In fail mode a batch with any
    rejected row raises :class:`GuardRejected` before anything is written.
    """
    status = F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    if mode == "fail":
        rejected = labelled.where(F.col("reject_reason").isNotNull()).limit(1).count()
        if rejected:
            raise GuardRejected(f"batch has rejected rows; nothing written to {path}")
    elif mode != "quarantine":
        raise ValueError(f"unknown guard mode {mode!r}")
    (
        labelled.withColumn("status", status)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("status")
        .parquet(path)
    )
    stored = labelled.sparkSession.read.parquet(path)
    return stored.select(*labelled.columns)


def guard_quantities(batch: DataFrame, path: str, mode: str = "quarantine") -> DataFrame:
    """Monthly sales rows labelled by the negative-quantity guard and stored split by status."""
    return write_guarded(label_rejects(batch, [quantity_rule()]), path, mode)


def guard_discounts(batch: DataFrame, path: str, mode: str = "quarantine", lo: int = 0, hi: int = 1) -> DataFrame:
    """Deduction rows labelled by the discount range guard (bounds inclusive)."""
    return write_guarded(label_rejects(batch, [discount_rule(lo, hi)]), path, mode)


def guard_gross_prices(price: DataFrame, root: str, mode: str = "quarantine") -> DataFrame:
    """Gross price rows labelled by the negative-price guard and stored split by status."""
    labelled = label_rejects(price, [price_rule()])
    return write_guarded(labelled, os.path.join(root, "gross_price_guarded"), mode)


AUDIT_COLUMNS = [
    "update_id",
    *K6,
    "old_discount",
    "new_discount",
    "updated_at",
]


def discount_changes(base: DataFrame, updates: DataFrame, lo: int = 0, hi: int = 1) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply rate updates to the base deduction rows in time order.

    Returns ``(audit, final, rejected)``: one audit row per applied update
    whose previous rate (base or earlier update) and new rate are both
    present and differ; the base rows with their final rate; and the
    updates rejected by the range guard.  Updates whose grain matches no
    base row change nothing.  Updates are chained per grain row in time and
    update-id order, so replaying the same updates yields the same chain.
    """
    labelled = label_rejects(updates, [discount_rule(lo, hi)])
    accepted = labelled.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = labelled.where(F.col("reject_reason").isNotNull())
    base_rates = base.select(*K6, F.col("discount_pct").cast("decimal(9,4)").alias("_base_rate"))
    new = F.col("discount_pct").cast("decimal(9,4)")
    applied = accepted.join(base_rates, K6, "inner").withColumn("new_discount", new)
    # The rate before each update: the previous update of the same grain row
    # in (updated_at, update_id) order, or the base rate for the first one.
    # A grain row updated very often is spread over several tasks.
    chained = previous_in_order(
        applied,
        K6,
        [F.col("updated_at").asc_nulls_first(), F.col("update_id").asc_nulls_first()],
        "new_discount",
        out_col="_prev",
        first_col="_first",
    ).withColumn("old_discount", F.when(F.col("_first"), F.col("_base_rate")).otherwise(F.col("_prev")))
    audit = chained.where(
        F.col("old_discount").isNotNull()
        & F.col("new_discount").isNotNull()
        & (F.col("old_discount") != F.col("new_discount"))
    ).select(*AUDIT_COLUMNS)
    # The last applied update per grain row; max_by aggregates partially,
    # so a grain row with many updates is not gathered in one place first.
    latest = applied.groupBy(*K6).agg(
        F.max_by(new, F.struct("updated_at", "update_id")).alias("_latest"),
        F.lit(True).alias("_updated"),
    )
    final = base.join(latest, K6, "left").select(
        *K6,
        F.when(F.col("_updated"), F.col("_latest"))
        .otherwise(F.col("discount_pct").cast("decimal(9,4)"))
        .alias("discount_pct"),
    )
    return audit, final, rejected


def apply_discount_updates(base: DataFrame, updates: DataFrame, root: str) -> tuple[DataFrame, dict]:
    """Merge rate updates, write the new deduction snapshot, append audit and rejects once.

    The updated deduction table is written as a new snapshot folder, numbered
    after the last one, so earlier rates stay available.  Audit rows and rejected updates are keyed by
    ``update_id``; rerunning the same updates appends nothing.
    """
    audit, final, rejected = discount_changes(base, updates)
    snapshots = os.path.join(root, "pre_invoice_deduction_snapshots")
    number = max(completed_numbers(base.sparkSession, snapshots), default=0) + 1
    snap_path = os.path.join(snapshots, f"snapshot={number}")
    final.write.mode("overwrite").parquet(snap_path)
    audit_path = os.path.join(root, "discount_audit")
    stats = append_once(audit, audit_path, "discount_audit", keys=["update_id"])
    rej = append_once(rejected, os.path.join(root, "discount_updates_rejected"), "discount_rejects", keys=["update_id"])
    stored = stored_table(base.sparkSession, audit_path)
    mine = stored.join(updates.select("update_id"), "update_id", "left_semi").select(*AUDIT_COLUMNS)
    return mine, {"audit": stats, "rejected": rej, "snapshot": snap_path}
