"""Append parsed extract files to the order-line store exactly once.

Every ingested line keeps its ``(file_name, line_no)``.  Before appending,
the batch is anti-joined with the keys already stored, so a rerun or a
restart after a failure appends only what is missing; Spark's commit
protocol makes each append all-or-nothing per file, so no line is stored
twice.  Wrong-width lines go to a quarantine table the same way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from grossnet.sources.csv_files import read_orders_csv
from grossnet.sources.order_files import parse_order_files
from grossnet.sources.tables import ORDER_LINE_COLUMNS

KEYS = ["file_name", "line_no"]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    status = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target)
    return status.isDirectory()


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when the folder is absent or holds no data file.

    Any other failure to read it is raised: taking a damaged store for an
    empty one would store its rows twice.
    """
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def append_once(frame: DataFrame, path: str, name: str, keys: list[str] = KEYS) -> dict:
    """Append the rows of ``frame`` whose ``keys`` are not stored at ``path`` yet."""
    spark = frame.sparkSession
    existing = stored_table(spark, path)
    offered = Observation(f"{name}_offered")
    written = Observation(f"{name}_written")
    rows = frame.observe(offered, F.count(F.lit(1)).alias("rows_offered"))
    if existing is not None:
        rows = rows.join(existing.select(*keys), keys, "left_anti")
    rows.observe(written, F.count(F.lit(1)).alias("rows_written")).write.mode("append").parquet(path)
    return {**offered.get, **written.get}


def ingest_order_files(files: DataFrame, root: str) -> dict:
    """Parse ``files`` and append accepted lines and quarantined lines once.

    Returns counts: lines read, lines written to each table.
    """
    accepted, quarantined = parse_order_files(files)
    written = append_once(accepted, os.path.join(root, "ingested_order_lines"), "ingest_accepted")
    held = append_once(quarantined, os.path.join(root, "quarantined_order_lines"), "ingest_quarantined")
    return {
        "accepted_read": written["rows_offered"],
        "quarantined_read": held["rows_offered"],
        "accepted_written": written["rows_written"],
        "quarantined_written": held["rows_written"],
        "path": os.path.join(root, "ingested_order_lines"),
        "quarantine_path": os.path.join(root, "quarantined_order_lines"),
    }


def ingested_lines(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    """The stored ingested lines, optionally only those of the given extract lines."""
    stored = spark.read.parquet(os.path.join(root, "ingested_order_lines"))
    if files is not None:
        stored = stored.join(files.select(*KEYS), KEYS, "left_semi")
    return stored


def load_orders(lines: DataFrame, target: str) -> dict:
    """Append typed order lines to the order-line table at ``target``, by column name.

    Returns the number of rows written, counted by an ``Observation`` during
    the write itself rather than by a second pass.
    """
    obs = Observation("orders_loaded")
    cols = [c for c in ORDER_LINE_COLUMNS if c in lines.columns]
    lines.select(*cols).observe(obs, F.count(F.lit(1)).alias("rows_written")).write.mode("append").parquet(target)
    return dict(obs.get)


def load_csv_folder(spark: SparkSession, folder: str, root: str) -> dict:
    """Load the CSV extract files of ``folder`` into tables under ``root``, replacing what they held.

    Returns the number of records read and quarantined, and where both are.
    """
    accepted, quarantined = read_orders_csv(spark, folder)
    counts = {}
    for name, frame in (("csv_order_lines", accepted), ("csv_quarantine", quarantined)):
        written = Observation(name)
        path = os.path.join(root, name)
        frame.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        counts |= {f"{name}_rows": written.get["rows"], f"{name}_path": path}
    return {"rows_read": counts["csv_order_lines_rows"] + counts["csv_quarantine_rows"], **counts}
