"""CSV extract parsing against Python's csv module, and exactly-once appends."""

import csv
import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from grossnet.plans.ingest import ingest_order_files, ingested_lines
from grossnet.sources.order_files import extract_faults, parse_order_files
from grossnet.sources.tables import ORDER_FILES_SCHEMA

HEADER = (
    "﻿Row ID,Order ID, Order Date ,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,City,State,"
    "Country,Postal Code,Market,Region,Product_ ID,Category,Sub-Category,Product_ Name,Sales ,Quantity,"
    "Discount,Profit,Shipping Cost"
)


def _rec(row_id, order, ship, name="Ann Lee", postal="", sales="10.50", qty="2", disc="0", product='Desk'):
    return (
        f"{row_id},O-{row_id},{order},{ship},First Class,C-{row_id % 3},{name},Consumer,Town,State,"
        f"Country,{postal},US,East,P-{row_id % 4},Furniture,Tables,{product},{sales},{qty},{disc},1.00,2.00"
    )


# Made-up extract files: one ISO-dated, one with month/day/year dates.
ISO_FILE = [
    HEADER,
    _rec(1, "2014-10-23", "2014-10-25", name='"Smith, John"', postal="01234", product='"Chair ""Deluxe"""'),
    _rec(2, "2013-02-30", "2013-03-02", sales='"1,234.50"', qty="3.0"),
    _rec(3, "", "2014-11-01", sales="NA", qty="N/A", disc="null"),
    _rec(4, "TBD", "2014-11-02", sales=" 7 ", qty="2.5", disc="abc"),
    "5,O-5,2014-10-01,2014-10-02,First,C-5,Short,Consumer,Town,State,Country",
    "",
    _rec(6, "2014-12-01", "2014-11-30", name='"  padded  "'),
    _rec(6, "2014-12-01", "2014-11-30", name='"  padded  "'),
]
MDY_FILE = [
    HEADER,
    _rec(7, "2/3/2014", "12/25/2014"),
    _rec(8, "13/1/2014", "1/2/2014"),
]


def _files(spark):
    rows = [("a.csv", i + 1, text) for i, text in enumerate(ISO_FILE)]
    rows += [("b.csv", i + 1, text) for i, text in enumerate(MDY_FILE)]
    return spark.createDataFrame(rows, ORDER_FILES_SCHEMA)


STYLES = [
    ("iso", r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"),
    ("dmy", r"^\d{2}-\d{2}-\d{4}$", "%d-%m-%Y"),
    ("mdy", r"^\d{1,2}/\d{1,2}/\d{4}$", "%m/%d/%Y"),
]


def _date(style, value):
    if value is None or not re.match(style[1], value.strip()):
        return None
    try:
        return dt.datetime.strptime(value.strip(), style[2]).date()
    except ValueError:
        return None


def _num(value, integral=False):
    if value is None:
        return None
    text = value.strip().replace(",", "")
    if text in ("", "NA", "N/A", "null"):
        return None
    try:
        d = Decimal(text)
    except InvalidOperation:
        return None
    if integral:
        return int(d) if d == d.to_integral_value() else None
    return d


def _expected(files):
    out = {}
    for name, lines in files.items():
        records = []
        for n, text in enumerate(lines, 1):
            if n == 1 or text == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) == 23:
                records.append((n, [f if f != "" else None for f in fields]))
        counts = [sum((_date(s, r[2]) is not None) + (_date(s, r[3]) is not None) for _, r in records) for s in STYLES]
        style = STYLES[max(range(3), key=lambda i: (counts[i], -i))]
        for n, r in records:
            out[(name, n)] = (
                _num(r[0], True), r[1], _date(style, r[2]), _date(style, r[3]), r[6], r[11], r[17],
                _num(r[18]), _num(r[19], True), _num(r[20]),
            )
    return out


def test_parse_matches_python_csv(spark):
    accepted, quarantined = parse_order_files(_files(spark))
    got = {
        (r.file_name, r.line_no): (
            r.row_id, r.order_id, r.order_date, r.ship_date, r.customer_name, r.postal_code, r.product_name,
            r.sales, r.quantity, r.discount,
        )
        for r in accepted.collect()
    }
    assert got == _expected({"a.csv": ISO_FILE, "b.csv": MDY_FILE})
    assert got[("a.csv", 2)][4] == "Smith, John" and got[("a.csv", 2)][5] == "01234"
    assert got[("a.csv", 2)][6] == 'Chair "Deluxe"'
    assert got[("a.csv", 3)][2] is None and got[("a.csv", 3)][7] == Decimal("1234.50")
    assert got[("b.csv", 2)][2] == dt.date(2014, 2, 3)
    assert [(r.file_name, r.line_no, r.width) for r in quarantined.collect()] == [("a.csv", 6, 11)]


def test_fault_counts(spark):
    row = extract_faults(_files(spark)).first()
    assert row.missing_order_dates == 1
    assert row.bad_order_dates == 3
    assert row.ship_before_order == 2
    assert row.bad_numbers == 1
    assert row.wrong_width == 1


def test_append_exactly_once(spark, tmp_path):
    files = _files(spark)
    first = ingest_order_files(files, str(tmp_path))
    assert first["accepted_written"] == 8 and first["quarantined_written"] == 1
    again = ingest_order_files(files, str(tmp_path))
    assert again["accepted_written"] == 0 and again["quarantined_written"] == 0
    assert ingested_lines(spark, str(tmp_path)).count() == 8
