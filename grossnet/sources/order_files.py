"""Parse raw CSV extract lines into typed order lines.

The extract arrives as a table of physical lines (``file_name, line_no,
line``).  Line 1 of each file is its header; the 23 fields of every later
line map by position to the order-line columns.  Parsing stays in Spark:
``from_csv`` splits quoted fields, a regular expression counts the fields
(commas outside quotes), and typed values come from ``try_cast`` and
``try_to_date``, so a malformed value becomes NULL instead of failing the
job.  Each file uses one date style, chosen per file as the style most of
its dates are valid in; a file is a bounded group (a few thousand lines), so
the per-file window cannot skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grossnet.sources.tables import ORDER_LINE_COLUMNS, ORDER_LINES_SCHEMA

FIELD_COUNT = len(ORDER_LINE_COLUMNS)
# Parse up to this many fields so over-long lines are still recognised.
MAX_FIELDS = 64
# Tokens that stand for a missing number.
NULL_TOKENS = ("", "NA", "N/A", "null")
# Date styles: name, shape of a value, Spark datetime pattern.
DATE_STYLES = (
    ("iso", r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    ("dmy", r"^\d{2}-\d{2}-\d{4}$", "dd-MM-yyyy"),
    ("mdy", r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
)
TEXT_COLUMNS = [
    "order_id",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "city",
    "state",
    "country",
    "postal_code",
    "market",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
]
DECIMAL_COLUMNS = {"sales": "decimal(18,4)", "discount": "decimal(7,4)", "profit": "decimal(18,4)", "shipping_cost": "decimal(18,4)"}
CHECKED_NUMBERS = ("sales", "quantity", "discount")

# With multiLine, line breaks inside a quoted field stay as they are.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "true"}
# Possessive, so that a long quoted field needs no deep recursion.
_QUOTED = r'"(?:[^"]++|"")*+"'


def field_count(line: Column) -> Column:
    """Number of CSV fields: commas outside quoted sections, plus one."""
    unquoted = F.regexp_replace(line, _QUOTED, "")
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1).cast("int")


def split_lines(files: DataFrame) -> DataFrame:
    """Data lines (not the header, not empty) with their fields and field count.

    Adds ``width`` and one string column per order-line field (``f_<name>``),
    NULL for an empty field.
    """
    schema = ", ".join(f"c{i} string" for i in range(MAX_FIELDS))
    data = files.where((F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = data.select(
        "file_name",
        "line_no",
        "line",
        field_count(F.col("line")).alias("width"),
        F.from_csv(F.col("line"), schema, _CSV_OPTIONS).alias("_f"),
    )
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        "width",
        *[F.nullif(F.col("_f")[f"c{i}"], F.lit("")).alias(f"f_{name}") for i, name in enumerate(ORDER_LINE_COLUMNS)],
    )


def _number_text(c: Column) -> Column:
    """The value without surrounding blanks and thousands commas; NULL for a missing token."""
    t = F.regexp_replace(F.trim(c), ",", "")
    return F.when(~t.isin(*NULL_TOKENS), t)


def _decimal(c: Column, target: str) -> Column:
    return _number_text(c).try_cast("decimal(38,10)").try_cast(target)


def _integral(c: Column, target: str) -> Column:
    """An integer, also written with a zero fraction (``3.0``); anything else is NULL."""
    d = _number_text(c).try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast(target))


def _date_in(style: tuple, c: Column) -> Column:
    _, shape, pattern = style
    v = F.trim(c)
    return F.when(v.rlike(shape), F.try_to_date(v, pattern))


def with_file_date_style(records: DataFrame) -> DataFrame:
    """Add ``date_style``: per file, the style in which most of its dates are real days."""
    counts = {}
    for style in DATE_STYLES:
        valid = (
            _date_in(style, F.col("f_order_date")).isNotNull().cast("int")
            + _date_in(style, F.col("f_ship_date")).isNotNull().cast("int")
        )
        counts[style[0]] = F.sum(valid)
    # One small row per file, joined back, so that a large file's records
    # never have to meet in one task.
    per_file = records.groupBy(F.col("file_name").alias("_file")).agg(*[v.alias(f"_n_{k}") for k, v in counts.items()])
    best = None
    for name, *_ in DATE_STYLES:
        others = [o for o, *_ in DATE_STYLES if o != name]
        wins = F.lit(True)
        for o in others:
            # Earlier styles win ties, so the choice is deterministic.
            earlier = [s for s, *_ in DATE_STYLES].index(o) < [s for s, *_ in DATE_STYLES].index(name)
            wins = wins & ((F.col(f"_n_{name}") > F.col(f"_n_{o}")) if earlier else (F.col(f"_n_{name}") >= F.col(f"_n_{o}")))
        best = F.when(wins, F.lit(name)) if best is None else best.when(wins, F.lit(name))
    styles = per_file.select("_file", best.alias("date_style"))
    return records.join(styles, F.col("file_name").eqNullSafe(F.col("_file")), "left").drop("_file")


def parse_date(style_col: Column, c: Column) -> Column:
    out = None
    for style in DATE_STYLES:
        branch = _date_in(style, c)
        out = F.when(style_col == style[0], branch) if out is None else out.when(style_col == style[0], branch)
    return out


def typed_order_lines(records: DataFrame) -> DataFrame:
    """Typed order lines from 23-field records that carry ``date_style``."""
    cols = {
        "row_id": _integral(F.col("f_row_id"), "bigint"),
        "order_date": parse_date(F.col("date_style"), F.col("f_order_date")),
        "ship_date": parse_date(F.col("date_style"), F.col("f_ship_date")),
        "quantity": _integral(F.col("f_quantity"), "int"),
    }
    for name in TEXT_COLUMNS:
        cols[name] = F.col(f"f_{name}")
    for name, target in DECIMAL_COLUMNS.items():
        cols[name] = _decimal(F.col(f"f_{name}"), target)
    return records.select(
        "file_name",
        "line_no",
        *[cols[name].cast(ORDER_LINES_SCHEMA[name].dataType).alias(name) for name in ORDER_LINE_COLUMNS],
    )


def parse_order_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split extract lines into typed order lines and quarantined lines.

    Returns ``(accepted, quarantined)``; quarantined lines keep their file,
    line number, text and field count with reason ``wrong_width``.
    """
    records = split_lines(files)
    good = with_file_date_style(records.where(F.col("width") == FIELD_COUNT))
    accepted = typed_order_lines(good)
    quarantined = records.where(F.col("width") != FIELD_COUNT).select(
        "file_name", "line_no", "line", "width", F.lit("wrong_width").alias("reason")
    )
    return accepted, quarantined


def extract_faults(files: DataFrame) -> DataFrame:
    """One row of fault counts over the raw extract records."""
    records = split_lines(files)
    good = with_file_date_style(records.where(F.col("width") == FIELD_COUNT))
    raw_order = F.col("f_order_date")
    order_empty = raw_order.isNull() | (F.trim(raw_order) == "")
    order = parse_date(F.col("date_style"), raw_order)
    ship = parse_date(F.col("date_style"), F.col("f_ship_date"))
    bad_number = F.lit(False)
    for name in CHECKED_NUMBERS:
        text = _number_text(F.col(f"f_{name}"))
        parsed = _integral(F.col(f"f_{name}"), "int") if name == "quantity" else _decimal(F.col(f"f_{name}"), DECIMAL_COLUMNS[name])
        bad_number = bad_number | F.coalesce(text.isNotNull() & parsed.isNull(), F.lit(False))
    counts = good.agg(
        F.count_if(order_empty).alias("missing_order_dates"),
        F.count_if(~order_empty & order.isNull()).alias("bad_order_dates"),
        F.count_if(ship < order).alias("ship_before_order"),
        F.count_if(bad_number).alias("bad_numbers"),
    )
    wrong = records.agg(F.count_if(F.col("width") != FIELD_COUNT).alias("wrong_width"))
    return counts.select(
        "missing_order_dates", "bad_order_dates", "ship_before_order", "bad_numbers",
        wrong.select("wrong_width").scalar().alias("wrong_width"),
    )
