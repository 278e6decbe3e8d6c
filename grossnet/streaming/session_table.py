"""One row per web-shop session, kept current while the log arrives.

The log itself is purged after a few days; the sessions stay.  Spark's state
store remembers every log row (as late copies may come at any time) and the
running totals of every session.  Each micro-batch writes the sessions that it
changed to a partition of its own, which a repeated batch overwrites, and the
newest row of a session counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.plans.ingest import is_folder
from grossnet.sources.tables import SESSION_LOGS_SCHEMA

SESSION = ["user_id", "session_id"]
SESSION_SCHEMA = (
    "user_id bigint, session_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, actions bigint, "
    "views bigint, cart_additions bigint, orders bigint, viewed_products array<string>"
)
BATCH_COL = "micro_batch"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def condense_sessions(logs: DataFrame) -> DataFrame:
    """Times, action counts and viewed products of each session, for a table or a stream.

    Log rows equal in every column count once.  A log text is an action, then
    ``|`` and, for a viewed product, its code up to the next space.
    """
    rows = logs.dropDuplicates()
    action = F.lower(F.trim(F.substring_index("log", "|", 1)))
    viewed = action == "viewed"
    product = F.regexp_extract("log", r"^[^|]*\| *([^ ]*)", 1)
    sessions = rows.groupBy(*SESSION).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("actions"),
        F.count_if(viewed).alias("views"),
        F.count_if(action == "added to cart").alias("cart_additions"),
        F.count_if(action == "order placed").alias("orders"),
        F.collect_set(F.when(viewed & (product != ""), product)).alias("viewed_products"),
    )
    return sessions.withColumn("viewed_products", F.array_sort("viewed_products"))


def read_log_stream(spark: SparkSession, logs: str) -> DataFrame:
    """Stream session-log rows from a folder of Parquet files or a single file."""
    stream = spark.readStream.schema(SESSION_LOGS_SCHEMA)
    if is_folder(spark, logs):
        return stream.option("pathGlobFilter", "*.parquet").parquet(logs)
    folder, name = logs.rstrip("/").rsplit("/", 1)
    return stream.option("pathGlobFilter", name).parquet(folder)


def run_session_stream(spark: SparkSession, logs: str, root: str) -> DataFrame:
    """Fold all log rows that have arrived into the session table; returns the table."""
    changes = os.path.join(root, "session_changes")

    def store(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(changes, f"{BATCH_COL}={batch_id}")
        batch.write.mode("overwrite").parquet(target)

    before = spark.conf.get(STATE_STORE)
    # Keeps state on disk, so it may outgrow an executor's memory.
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            condense_sessions(read_log_stream(spark, logs))
            .writeStream.outputMode("update")
            .foreachBatch(store)
            .option("checkpointLocation", os.path.join(root, "_stream_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)
    return stored_sessions(spark, root)


def stored_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The session table as of the last micro-batch."""
    schema = f"{SESSION_SCHEMA}, {BATCH_COL} bigint"
    stored = spark.read.schema(schema).parquet(os.path.join(root, "session_changes"))
    values = [c for c in stored.columns if c not in (*SESSION, BATCH_COL)]
    newest = stored.groupBy(*SESSION).agg(F.max_by(F.struct(*values), BATCH_COL).alias("newest"))
    return newest.select(*SESSION, "newest.*")
