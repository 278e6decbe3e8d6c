"""Reports read stored tables while their order lines are unchanged, with the same results."""

import os
import shutil
import tempfile

import pytest

from builders import line, order_lines
from compare import diff_rows, duckdb_result, normalized
from conftest import data_dir
from grossnet.plans import entrypoints, reports
from grossnet.plans.reference_sql import ORACLE_SQL
from grossnet.sources.tables import source_files

LOOKUPS = ["customer_priced_detail", "customer_year_net_sales", "named_sales_detail", "customer_year_rows", "market_year_quantity", "high_value_customers"]


@pytest.fixture(scope="module")
def stored(spark):
    """A folder of order lines whose reports are stored."""
    old = spark.conf.get("grossnet.output.dir")
    spark.conf.set("grossnet.output.dir", tempfile.mkdtemp(prefix="grossnet-test-out-"))
    entrypoints.refresh_stored_reports(spark, data_dir("sf0.01"))
    yield data_dir("sf0.01")
    spark.conf.set("grossnet.output.dir", old)


@pytest.mark.parametrize("name", sorted(n for n in ORACLE_SQL if hasattr(reports, n) or hasattr(entrypoints.measures, n)))
def test_stored_tables_give_the_same_report(spark, stored, name):
    columns, expected = duckdb_result(stored, ORACLE_SQL[name])
    frame = getattr(entrypoints, name)(spark, stored)
    assert frame.columns == columns
    assert not any("order_lines.parquet" in file for file in frame.inputFiles())
    got = normalized(frame.collect())
    assert not diff_rows(got, normalized(expected)), diff_rows(got, normalized(expected))


@pytest.mark.parametrize("name", LOOKUPS[:5])
def test_lookups_read_the_folders_of_their_year_only(spark, stored, name):
    plan = getattr(entrypoints, name)(spark, stored)._jdf.queryExecution().executedPlan().toString()
    scans = [text for text in plan.splitlines() if "FileScan" in text and "fiscal_year" in text]
    assert scans and all("IN (2013,2014)" in text.split("PartitionFilters: [")[1].split("]")[0] for text in scans)


def test_changed_lines_are_seen_at_once(spark, tmp_path, fresh_output):
    source = str(tmp_path / "source")
    path = os.path.join(source, "order_lines.parquet")
    rows = [line(f"2014-0{month}-10", "A", "P", 100, month) for month in (1, 2, 3)]
    order_lines(spark, rows).write.parquet(path)

    def quantities():
        return [entrypoints.product_quantity(spark, source).first()[-1], entrypoints.market_year_quantity(spark, source).first()[-1]]

    assert quantities() == [6, 6]
    version = entrypoints.refresh_stored_reports(spark, source).tables().version
    assert entrypoints.refresh_stored_reports(spark, source).tables().version == version  # its next change
    order_lines(spark, [line("2014-03-20", "A", "P", 100, 10)]).write.mode("append").parquet(path)
    # The first report finds the store out of date, the second brings it up to date.
    assert quantities() == [16, 16] == quantities()
    # The same lines in other files are no change of the tables.
    shutil.copytree(path, tmp_path / "copy")
    spark.read.parquet(str(tmp_path / "copy")).coalesce(1).write.mode("overwrite").parquet(path)
    store = entrypoints.refresh_stored_reports(spark, source)
    assert store.is_current(source_files(spark, source, "order_lines"))
    assert {part.version for (table, _), part in store.tables().parts.items() if table == "waterfall_rows"} == {version}
    assert quantities() == [16, 16]


def test_stored_reports_hold_the_series_pass_once(spark, tmp_path, fresh_output):
    source = str(tmp_path)
    rows = [line("2014-01-10", "A", "P", 100, 2), line("2015-01-10", "A", "P", 100, 3)]
    order_lines(spark, rows).write.parquet(os.path.join(source, "order_lines.parquet"))
    store = entrypoints.refresh_stored_reports(spark, source)
    assert "series_pass" in store.tables() and "gross_price" not in store.tables()
    assert {row.sales_month.year for row in store.warehouse().gross_price.collect()} == {2014, 2015}


def test_lookups_over_no_lines(spark, tmp_path, fresh_output):
    order_lines(spark, []).write.parquet(str(tmp_path / "order_lines.parquet"))
    assert [getattr(entrypoints, name)(spark, str(tmp_path)).collect() for name in LOOKUPS] == [[]] * 6
