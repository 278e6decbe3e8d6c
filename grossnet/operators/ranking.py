"""Exact NTILE within a few large groups, without sorting a group in one task.

``ntile().over(Window.partitionBy(year))`` sends each year to a single task;
with one row per series that is most of the data in a handful of tasks.
Here the rows are range-partitioned on the full sort key instead (ties on the
measure are split by the remaining key columns, so no value can pile up in
one partition), sorted within partitions, and frozen with a reliable
checkpoint so partition ids and positions are stable across recomputation.
Counting rows per (partition, group) gives a small table whose prefix sums
turn each row's position into its exact rank in its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grossnet.session import checkpoint_dir


def tile_of_rank(rank: Column, rows: Column, tiles: int) -> Column:
    """NTILE's bucket for 1-based ``rank`` among ``rows`` rows.

    With ``q, m = divmod(rows, tiles)`` the first ``m`` buckets hold
    ``q + 1`` rows and the rest ``q``.
    """
    q = F.floor(rows / F.lit(tiles)).cast("bigint")
    m = (rows - q * F.lit(tiles)).cast("bigint")
    big = m * (q + 1)
    first = F.floor((rank - 1) / (q + 1)).cast("bigint") + 1
    rest = m + F.floor((rank - big - 1) / F.greatest(q, F.lit(1))).cast("bigint") + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")


def exact_ntile(
    frame: DataFrame,
    group_col: str,
    order: list[Column],
    tiles: int,
    out_col: str = "tile",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the NTILE(``tiles``) bucket of each row within ``group_col``.

    See ``exact_rank`` for ``order`` and ``group_col``.
    """
    ranked = exact_rank(frame, group_col, order, "_rank", partitions)
    return ranked.withColumn(out_col, tile_of_rank(F.col("_rank"), F.col("_group_rows"), tiles)).drop("_rank", "_group_rows")


def exact_rank(frame: DataFrame, group_col: str, order: list[Column], out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col``, the place of each row within ``group_col`` from 1, and ``_group_rows``.

    ``order`` must be a total order within a group (end it with the group's
    unique key) so ranks do not depend on partitioning.  ``group_col`` must
    not be NULL.
    """
    spark = frame.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = [F.col(group_col).asc(), *order]
    positioned = (
        frame.repartitionByRange(n, *sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    runs = positioned.groupBy("_part", group_col).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    by_part = Window.partitionBy(group_col).orderBy("_part")
    offsets = runs.select(
        "_part",
        group_col,
        "_first",
        F.coalesce(
            F.sum("_rows").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(group_col)).alias("_group_rows"),
    )
    # At most (partitions + groups - 1) rows: each range partition holds a
    # contiguous run of groups, so this side is bounded by the partition count.
    ranked = positioned.join(F.broadcast(offsets), ["_part", group_col])
    rank = F.col("_before") + (F.col("_pos") - F.col("_first")) + 1
    return ranked.withColumn(out_col, rank).drop("_part", "_pos", "_first", "_before")


def previous_in_order(
    frame: DataFrame,
    key: list[str],
    order: list[Column],
    value: str,
    out_col: str = "previous",
    first_col: str = "is_first",
    partitions: int | None = None,
) -> DataFrame:
    """Add the previous row's ``value`` within each ``key`` group, in ``order``.

    A window per key would order a key's rows in one task, however many
    there are.  Here rows are range-partitioned on (key, order), so a key
    with many rows spans several partitions, and frozen with a checkpoint.
    Inside a partition the previous row is an ordinary ``lag``; the first
    row of a key in a partition takes the last row of the nearest earlier
    non-empty partition when that row has the same key.  That boundary table
    holds one row per partition.  ``order`` must be a total order within a
    key.  ``first_col`` marks the first row of each key.
    """
    spark = frame.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_struct = F.struct(*[F.col(k) for k in key])
    sort_key = [*[F.col(k).asc_nulls_first() for k in key], *order]
    positioned = (
        frame.repartitionByRange(n, *sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("_part", *key).orderBy("_pos")
    rows = positioned.withColumns(
        {"_lag": F.lag(value).over(local), "_local_first": F.row_number().over(local) == 1}
    )
    tails = positioned.groupBy("_part").agg(
        F.max_by(F.struct(key_struct.alias("k"), F.col(value).alias("v")), F.col("_pos")).alias("_tail")
    )
    # One row per non-empty partition, so this window is bounded by the
    # partition count.
    carried = tails.select(
        "_part", F.lag("_tail").over(Window.orderBy("_part")).alias("_prev_tail")
    )
    joined = rows.join(F.broadcast(carried), "_part", "left")
    continues = F.coalesce(F.col("_prev_tail.k") == key_struct, F.lit(False))
    return joined.withColumns(
        {
            out_col: F.when(
                F.col("_local_first"), F.when(continues, F.col("_prev_tail.v"))
            ).otherwise(F.col("_lag")),
            first_col: F.col("_local_first") & ~continues,
        }
    ).drop("_part", "_pos", "_lag", "_local_first", "_prev_tail")
