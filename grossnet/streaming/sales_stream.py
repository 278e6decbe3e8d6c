"""Guarded, idempotent streaming insert of monthly sales rows.

Feed rows arrive as files in a landing folder.  Each micro-batch:

1. drops rows whose ``feed_row_id`` was already processed (replays) and
   keeps one copy of a repeated row;
2. rejects negative quantities (``negative_quantity``);
3. rejects a row whose grain (all parts present) is already in the sales
   fact or was accepted from an earlier feed row (``duplicate_key``); within
   the batch, the first row of a grain in (arrived_at, feed_row_id) order
   wins;
4. appends accepted rows to the sales fact and every row with its status to
   the feed log.

Both outputs are partitioned by micro-batch id and written with dynamic
partition overwrite, and the lookups of step 1 and 3 skip the current
micro-batch's partition, so a micro-batch re-run after a failure rewrites
exactly its own output.  The streaming checkpoint records which files were
processed, so a restart neither loses nor repeats a row.  The duplicate check
is unbounded in time by design, so no watermark applies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.keys import K6, all_present
from grossnet.plans.ingest import is_folder, stored_table
from grossnet.sources.tables import MONTHLY_SALES_FEED_SCHEMA

STATUS_COLUMNS = [
    "feed_row_id",
    "batch_id",
    *K6,
    "geo_key",
    "sold_quantity",
    "status",
    "reject_reason",
]
BATCH_COL = "micro_batch"


def read_feed_stream(spark: SparkSession, feed: str) -> DataFrame:
    """Stream a feed, given as a folder of files or as a single file.

    Everything that has arrived since the last run is one micro-batch, so the
    order of rows within it follows ``arrived_at`` however they are spread
    over files.
    """
    stream = spark.readStream.schema(MONTHLY_SALES_FEED_SCHEMA)
    if is_folder(spark, feed):
        return stream.option("pathGlobFilter", "*.parquet").parquet(feed)
    folder, name = feed.rstrip("/").rsplit("/", 1)
    return stream.option("pathGlobFilter", name).parquet(folder)


def _previous(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    stored = stored_table(spark, path)
    if stored is None:
        return None
    return stored.where(F.col(BATCH_COL) != batch_id)


def guard_batch(
    batch: DataFrame, existing_keys: DataFrame, seen_ids: DataFrame | None, columns: list[str] = STATUS_COLUMNS
) -> DataFrame:
    """Label one micro-batch of feed rows (see module docstring); returns ``columns``."""
    rows = batch.dropDuplicates(["feed_row_id"])
    if seen_ids is not None:
        rows = rows.join(seen_ids, "feed_row_id", "left_anti")
    negative = F.col("sold_quantity") < 0
    keyed = all_present(K6)
    candidates = rows.where(~F.coalesce(negative, F.lit(False)) & keyed)
    # First candidate per grain by arrival; min over a struct aggregates
    # partially, so a grain repeated many times is not gathered first.
    first = candidates.groupBy(*K6).agg(
        F.min(F.struct("arrived_at", "feed_row_id")).alias("_first")
    )
    known = existing_keys.select(*K6).where(all_present(K6)).distinct().withColumn("_known", F.lit(True))
    labelled = (
        rows.join(first, K6, "left")
        .join(known, K6, "left")
        .withColumn(
            "reject_reason",
            F.when(F.coalesce(negative, F.lit(False)), F.lit("negative_quantity"))
            .when(
                keyed
                & (
                    F.coalesce(F.col("_known"), F.lit(False))
                    | (F.struct("arrived_at", "feed_row_id") != F.col("_first"))
                ),
                F.lit("duplicate_key"),
            )
            .cast("string"),
        )
    )
    return labelled.withColumn(
        "status", F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    ).select(*columns)


class GuardedSalesSink:
    """``foreachBatch`` handler writing guarded feed rows idempotently."""

    columns = STATUS_COLUMNS

    def __init__(self, fact: DataFrame, root: str):
        self.fact_keys = fact.select(*K6)
        self.appended_path = os.path.join(root, "fact_sales_appended")
        self.log_path = os.path.join(root, "feed_status")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier_log = _previous(spark, self.log_path, batch_id)
        earlier_fact = _previous(spark, self.appended_path, batch_id)
        existing = self.fact_keys
        if earlier_fact is not None:
            existing = existing.unionByName(earlier_fact.select(*K6))
        seen = earlier_log.select("feed_row_id") if earlier_log is not None else None
        # Cached because both outputs read it; if an executor is lost the
        # cache is recomputed from the batch, and the lookups above skip this
        # micro-batch's own partitions, so the recomputation is identical.
        labelled = guard_batch(batch, existing, seen, self.columns).withColumn(BATCH_COL, F.lit(batch_id)).cache()
        try:
            write_batch_partition(labelled, self.log_path)
            write_batch_partition(
                labelled.where(F.col("status") == "accepted").drop("status", "reject_reason"),
                self.appended_path,
            )
        finally:
            labelled.unpersist()


def write_batch_partition(frame: DataFrame, path: str) -> None:
    (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def run_feed_stream(spark: SparkSession, feed: str, sink: GuardedSalesSink, root: str) -> None:
    """Pass every feed file available now through ``sink``.

    The query uses ``trigger(availableNow=True)``: it drains what has
    arrived and stops, which suits a scheduled run; the same sink works
    with a processing-time trigger for an always-on stream.
    """
    query = (
        read_feed_stream(spark, feed)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(root, "_stream_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_guarded_sales_stream(
    spark: SparkSession,
    feed: str,
    fact: DataFrame,
    root: str,
) -> DataFrame:
    """Process every feed file available now, then return the feed log."""
    sink = GuardedSalesSink(fact, root)
    run_feed_stream(spark, feed, sink, root)
    log = stored_table(spark, sink.log_path)
    if log is None:
        return spark.createDataFrame([], guard_schema())
    return log.select(*STATUS_COLUMNS)


def guard_schema():
    from pyspark.sql import types as T

    fields = {f.name: f for f in MONTHLY_SALES_FEED_SCHEMA.fields}
    return T.StructType(
        [fields[c] if c in fields else T.StructField(c, T.StringType()) for c in STATUS_COLUMNS]
    )
