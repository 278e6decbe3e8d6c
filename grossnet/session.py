"""Session settings and the shared folders jobs write to.

Jobs that cut lineage or persist tables need a folder every executor can
reach.  The cluster names it in ``spark.checkpoint.dir``; only a local-mode
session without that setting gets a fresh private folder (as in tests).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library expects: exact UTC dates, adaptive
# execution (coalescing, skew-join splitting, runtime broadcast of small
# sides) and ANSI arithmetic so decimal overflow fails instead of wrapping.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_INPUT_BYTES = 4 << 20  # Parquet bytes of an input table for each shuffle partition
# Most bytes that one task reads.  Order lines take about ten times their
# compressed size while they are sorted or added up.
TASK_BYTES = 8 << 20
TASK_SIZES = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
# A join spreads rows of one key, such as the largest customer, over several
# tasks once they take this much.  Sorting takes several times as much memory.
SKEWED_BYTES = ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", str(4 * TASK_BYTES))
# Tables are split by year.  A task that keeps a file open for each year needn't
# sort its rows by year; with more years than this it does.
OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", "24")
# Java compiles no method beyond 8000 bytes, and runs it many times slower instead.
# Spark splits longer calculations, such as the forecasts, if it knows this limit.
METHOD_BYTES = ("spark.sql.codegen.hugeMethodLimit", "8000")

OUTPUT_DIR_CONF = "grossnet.output.dir"
# Version of the layout of persisted job state (stores, logs, stream
# checkpoints).  A change that makes older state unreadable or wrong bumps
# it, so new runs start from a fresh folder instead of reusing that state.
OUTPUT_LAYOUT = "layout-3"


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    app_name: str = "grossnet",
    extra: dict | None = None,
) -> SparkSession:
    """A local-mode session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session options the warehouse relies on (session scoped)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, read from the session.

    A local-mode session with no ``spark.checkpoint.dir`` gets a fresh
    private folder; a cluster session without one is an error, because a
    machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="grossnet-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written once to a new folder beside the checkpoints, as all later steps read it."""
    path = os.path.join(checkpoint_dir(frame.sparkSession), f"stage-{uuid.uuid4().hex}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def scale_shuffles(spark: SparkSession, path: str) -> None:
    """Let shuffles start with more partitions if the table at ``path`` is large.

    With a fixed number, a task's share grows with the data until its sorts
    no longer fit in memory.  Adaptive execution merges what turns out small,
    up to ``TASK_BYTES``, and scans are split at that size too.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    wanted = fs.getContentSummary(folder).getLength() // SHUFFLE_INPUT_BYTES if fs.exists(folder) else 0
    if wanted > int(spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(INITIAL_PARTITIONS, str(wanted))
    for size in TASK_SIZES:
        spark.conf.set(size, str(TASK_BYTES))
    for setting in (SKEWED_BYTES, OPEN_FILES, METHOD_BYTES):
        spark.conf.set(*setting)


def output_root(spark: SparkSession, source_dir: str) -> str:
    """Folder for the tables and logs the jobs over ``source_dir`` persist.

    Taken from ``grossnet.output.dir`` when set, otherwise a subfolder of the
    shared checkpoint folder.  One subfolder per input folder keeps jobs over
    different inputs apart while reruns over the same input find their
    earlier output (which is what makes reruns idempotent).
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = os.path.join(_strip_rdd_suffix(checkpoint_dir(spark)), "grossnet-output")
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:10]
    name = os.path.basename(os.path.normpath(source_dir)) or "source"
    return os.path.join(base, OUTPUT_LAYOUT, f"{name}-{tag}")


def _strip_rdd_suffix(path: str) -> str:
    # SparkContext appends a random folder to the configured checkpoint dir;
    # persisted tables belong beside it, in the folder the cluster named.
    return os.path.dirname(path.rstrip("/")) if path else path
