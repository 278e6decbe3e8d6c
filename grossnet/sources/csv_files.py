"""Read order lines straight from CSV extract files.

A quoted field may hold line breaks, so a line of the file need not be a whole
record.  Large files are still read in parallel, one task for each block.  A
line with an odd number of quote marks opens or closes a field that goes on
over lines, so the number of such lines before a line tells whether it starts
inside a field.  Each task counts them within its block, and a sum over the
blocks of a file carries the count on.  Lines that are whole records, nearly
all, stay where they were read; only the pieces of the others are gathered.

Quote marks must be used as CSV writers use them: around a field, and doubled
inside it.  The same typing rules as for extract lines held in a table apply
(per-file date style, null tokens, thousands separators, zero fractions).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grossnet.sources.order_files import parse_order_files

# Extract headers that do not follow the lower-case-with-underscores rule,
# and the column each one loads into.
HEADER_RENAMES = {
    "Postal Code": "postal_code",
    "Product_ ID": "product_id",
    "Sub-Category": "sub_category",
    "Product_ Name": "product_name",
    "Shipping Cost": "shipping_cost",
}


def normalize_header(name: str) -> str:
    """Column name for one extract header."""
    cleaned = name.lstrip("\ufeff").strip()
    return HEADER_RENAMES.get(cleaned, cleaned.lower().replace(" ", "_").replace("-", "_"))


def header_mapping(header_line: str) -> list[str]:
    """Column names for a raw header line, in extract order."""
    return [normalize_header(h) for h in header_line.split(",")]


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV files at ``path``, each as one text with its line breaks.

    Returns file_name, line_no and line; ``line_no`` is 1 for the first record
    of a file and greater for all others, but doesn't number them.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )
    file_block = ["file_name", "block"]
    odd = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    in_block = lines.groupBy(*file_block).agg(F.sum(odd % 2).alias("odd_lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = in_block.select(*file_block, F.coalesce(F.sum("odd_lines").over(earlier), F.lit(0)).alias("carried"))
    counted = lines.mapInArrow(_count_odd_lines, "file_name string, block long, line string, number long, before long, odd boolean")
    placed = counted.join(carried, file_block).withColumn("before", F.col("before") + F.col("carried"))
    inside = F.col("before") % 2 == 1
    first = F.when((F.col("block") == 0) & (F.col("number") == 0), 1).otherwise(2).cast("bigint")
    whole = placed.where(~inside & ~F.col("odd")).select("file_name", first.alias("line_no"), "line")
    # Both the line that opens a field and those up to its end have this count halved alike.
    pieces = placed.where(inside | F.col("odd")).groupBy("file_name", F.floor(F.col("before") / 2).alias("field")).agg(
        F.min(first).alias("line_no"), F.array_sort(F.collect_list(F.struct("block", "number", "line"))).alias("pieces")
    )
    joined = pieces.select("file_name", "line_no", F.array_join(F.transform("pieces", lambda piece: piece["line"]), "\n").alias("line"))
    return whole.unionByName(joined).withColumn("line", F.regexp_replace("line", "\r\\z", ""))


def _count_odd_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each block, and count those before with an odd number of quote marks."""
    at, number, before = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        names, blocks = batch.column("file_name"), batch.column("block")
        odd = pc.count_substring(batch.column("line"), '"').to_numpy(zero_copy_only=False) % 2 == 1
        numbers, counts = np.arange(len(odd), dtype=np.int64), np.cumsum(odd) - odd
        moved = pc.or_(pc.not_equal(names[1:], names[:-1]), pc.not_equal(blocks[1:], blocks[:-1]))
        edges = [0, *(np.flatnonzero(moved.to_numpy(zero_copy_only=False)) + 1).tolist(), len(odd)]
        for low, high in zip(edges, edges[1:]):
            if (names[low].as_py(), blocks[low].as_py()) != at:
                at, number, before = (names[low].as_py(), blocks[low].as_py()), 0, 0
            numbers[low:high] += number - low
            counts[low:high] += before - counts[low]
            number, before = numbers[high - 1] + 1, counts[high - 1] + odd[high - 1]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers), pa.array(counts.astype(np.int64)), pa.array(odd)], ["file_name", "block", "line", "number", "before", "odd"])


def read_orders_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed order lines and wrong-width records from the CSV files at ``path``.

    The first record of a file is its header.  The 23 fields of every later one
    map by position; records of another width are returned separately.
    """
    accepted, quarantined = parse_order_files(read_csv_records(spark, path))
    return accepted.drop("line_no"), quarantined.select("file_name", "line", "width", "reason")
