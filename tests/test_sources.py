"""Reading extract CSV files, loading lines and querying the warehouse through SQL."""

import csv
import datetime as dt
import io
import random
from decimal import Decimal as D

from builders import line, order_lines
from pyspark.sql import functions as F

from grossnet.sources.order_files import field_count
from grossnet import Warehouse
from grossnet.plans.ingest import load_csv_folder, load_orders
from grossnet.sources.csv_files import header_mapping, read_orders_csv
from grossnet.session import TASK_SIZES
from grossnet.sources.tables import ORDER_LINE_COLUMNS, read_table

# Made-up extract: padded and irregular headers, a quoted comma, a doubled
# quote, an empty number, an impossible date, a postal code with a leading
# zero and one record with too few fields.
CSV_TEXT = (
    "﻿Row ID,Order ID, Order Date ,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,City,State,Country,"
    "Postal Code,Market,Region,Product_ ID,Category,Sub-Category,Product_ Name,Sales ,Quantity,Discount,Profit,Shipping Cost\n"
    '1,O-1,2014-10-23,2014-10-25,First,C-1,"Lee, Ann",Consumer,Town,State,Country,01234,US,East,P-1,Furniture,Tables,'
    '"Desk ""Pro""",100.50,3,10,5.00,\n'
    "2,O-2,2013-02-30,2013-03-02,First,C-2,Bo,Consumer,Town,State,Country,,EU,North,P-2,Furniture,Tables,Desk,,2.0,0,1,1\n"
    "3,O-3,2014-10-01,short\n"
)


def test_headers_normalise():
    names = header_mapping(CSV_TEXT.splitlines()[0])
    assert names == ORDER_LINE_COLUMNS


def test_read_orders_csv(spark, tmp_path):
    path = tmp_path / "extract.csv"
    path.write_text(CSV_TEXT, encoding="utf-8")
    lines, malformed = read_orders_csv(spark, str(path))
    got = {r.row_id: r for r in lines.collect()}
    assert sorted(got) == [1, 2]
    first, second = got[1], got[2]
    assert (first.customer_name, first.postal_code, first.product_name) == ("Lee, Ann", "01234", 'Desk "Pro"')
    assert (first.order_date, first.sales, first.discount, first.shipping_cost) == (dt.date(2014, 10, 23), D("100.5000"), D("10.0000"), None)
    assert (second.order_date, second.sales, second.quantity) == (None, None, 2)
    assert malformed.count() == 1


def test_csv_records_span_lines_and_blocks(spark, tmp_path):
    rng = random.Random(7)
    header = CSV_TEXT.splitlines()[0]
    # Made-up names with every character that needs quotes, and a long one.
    names = ['a,b', 'two\nlines', '"', 'x\r\ny"\n\n"z', '\n', "plain", "", "line\n" * 300]
    wanted = {}
    for number, end in enumerate(["\n", "\r\n"]):
        records = []
        for i in range(60):
            record = [""] * 23
            record[0], record[2], record[3], record[17] = str(i), "3/25/2014" if number else "25-03-2014", "TBD", rng.choice(names)
            records.append(record if i % 9 else record[:11])
            if i % 9:
                wanted[f"{number}.csv", i] = record[17] or None
        out = io.StringIO()
        csv.writer(out, lineterminator=end).writerows(records)
        text = header + end + out.getvalue() + (end + "".join(end) if number else "")
        (tmp_path / f"{number}.csv").write_bytes((text if number else text.removesuffix(end)).encode())
    for block in ("40b", "1000b", "128m"):  # many blocks begin inside a quoted field
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        try:
            counts = load_csv_folder(spark, str(tmp_path / "*.csv"), str(tmp_path / f"out{block}"))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        rows = spark.read.parquet(counts["csv_order_lines_path"]).collect()
        assert {(r.file_name, r.row_id): r.product_name for r in rows} == wanted and len(rows) == len(wanted)
        assert all(r.order_date == dt.date(2014, 3, 25) and r.ship_date is None for r in rows)
        assert counts["rows_read"] == 120 and counts["csv_quarantine_rows"] == 14
        assert {r.width for r in spark.read.parquet(counts["csv_quarantine_path"]).collect()} == {11}


def test_load_orders_counts_rows(spark, tmp_path):
    lines = order_lines(spark, [line("2014-01-01", "C", "P", 1, 1), line("2014-01-02", "C", "P", 2, 2)])
    assert load_orders(lines, str(tmp_path / "orders"))["rows_written"] == 2
    assert load_orders(lines, str(tmp_path / "orders"))["rows_written"] == 2
    assert spark.read.parquet(str(tmp_path / "orders")).count() == 4


def test_sql_views(spark):
    wh = Warehouse(order_lines(spark, [line("2014-01-10", "C", "P", 900, 3, 10)]))
    wh.register_views()
    row = spark.sql(
        "SELECT market, get_fiscal_year(sales_month) AS fy, get_fiscal_quarter(sales_month) AS q, SUM(net_sales) AS s "
        "FROM net_sales_waterfall GROUP BY 1, 2, 3"
    ).first()
    assert (row.market, row.fy, row.q) == ("M", 2014, "Q4")
    # 999.9999 gross rounds to 1000.00, less 5% and then 4.5%.
    assert row.s == D("907.25")


def test_very_long_quoted_field(spark):
    long = '"' + "x, " * 7000 + '""end"""'
    frame = spark.createDataFrame([(f"1,{long},3",)], "line string")
    assert frame.select(field_count(F.col("line"))).first()[0] == 3


def test_large_tables_start_shuffles_with_more_partitions(spark, tmp_path, monkeypatch):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    spark.range(10).write.parquet(str(tmp_path / "order_lines.parquet"))
    before = spark.conf.get(setting, None)
    monkeypatch.setattr("grossnet.session.SHUFFLE_INPUT_BYTES", 20)
    try:
        read_table(spark, str(tmp_path), "order_lines")
        assert int(spark.conf.get(setting)) > 8
    finally:
        spark.conf.set(setting, before) if before else spark.conf.unset(setting)


def test_tasks_read_a_bounded_part_of_large_tables(spark, tmp_path, monkeypatch):
    spark.range(100_000).coalesce(1).write.parquet(str(tmp_path / "order_lines.parquet"))
    before = {setting: spark.conf.get(setting) for setting in TASK_SIZES}
    monkeypatch.setattr("grossnet.session.TASK_BYTES", 20_000)
    try:
        assert read_table(spark, str(tmp_path), "order_lines").rdd.getNumPartitions() > 8
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "20000"
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)


def test_long_calculations_stay_compiled(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "order_lines.parquet"))
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    read_table(spark, str(tmp_path), "order_lines")
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000  # Java compiles no longer ones


def test_rows_of_a_very_frequent_key_are_joined_in_several_tasks(spark, tmp_path, monkeypatch):
    spark.range(10).write.parquet(str(tmp_path / "order_lines.parquet"))
    threshold, broadcast = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "spark.sql.autoBroadcastJoinThreshold"
    before = {setting: spark.conf.get(setting) for setting in (threshold, broadcast, *TASK_SIZES)}
    monkeypatch.setattr("grossnet.session.TASK_BYTES", 20_000)
    monkeypatch.setattr("grossnet.session.SKEWED_BYTES", (threshold, "80000"))
    try:
        read_table(spark, str(tmp_path), "order_lines")
        spark.conf.set(broadcast, "-1")
        rows = spark.range(0, 200_000, 1, 8).select(F.lit(1).alias("code"), "id")
        names = spark.range(10).select(F.col("id").cast("int").alias("code"), F.lit("name").alias("name"))
        joined = rows.join(names, "code").select(F.spark_partition_id().alias("task"), "name")
        assert joined.distinct().count() > 1
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
