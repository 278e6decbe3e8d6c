"""Streams, audits, refreshes and retention, each against a brute-force replay."""

import contextlib
import datetime as dt
import os
import time
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import line, order_lines
from compare import diff_rows, normalized
from grossnet import Warehouse
from grossnet.plans import guards, jobs, reports
from grossnet.plans.incremental import FORECAST_TABLES, OUTPUT_COLUMNS, PRICE_AND_RATE_TABLES, REPORTED, WarehouseStore
from grossnet.plans.ingest import stored_table
from grossnet.plans.loads import LoadedWarehouse
from grossnet.plans.versions import VersionedTables
from grossnet.sources.tables import MONTHLY_SALES_FEED_SCHEMA, ORDER_LINE_COLUMNS, SESSION_LOGS_SCHEMA
from grossnet.streaming.sales_stream import run_guarded_sales_stream

K6 = ["sales_month", "product_code", "customer_code", "market", "region", "sub_zone"]


def _feed_row(fid, batch, minute, month, product, customer, qty, market="M"):
    return {
        "feed_row_id": fid,
        "batch_id": batch,
        "arrived_at": dt.datetime(2015, 1, 1, 0, minute, tzinfo=dt.timezone.utc),
        "sales_month": dt.date(2015, month, 1) if month else dt.date(2013, 5, 1),
        "product_code": product,
        "customer_code": customer,
        "market": market,
        "region": "R",
        "sub_zone": "Z",
        "geo_key": None if market is None else f"{market}|R|Z",
        "sold_quantity": qty,
    }


def _write_feed(folder, name, rows, stamp):
    schema = pa.schema(
        [
            ("feed_row_id", pa.int64()), ("batch_id", pa.int64()), ("arrived_at", pa.timestamp("us", tz="UTC")),
            ("sales_month", pa.date32()), ("product_code", pa.string()), ("customer_code", pa.string()),
            ("market", pa.string()), ("region", pa.string()), ("sub_zone", pa.string()), ("geo_key", pa.string()),
            ("sold_quantity", pa.int64()),
        ]
    )
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    os.utime(path, (stamp, stamp))


def _replay(existing, rows):
    seen, accepted, out = set(), set(existing), {}
    for r in sorted(rows, key=lambda r: (r["arrived_at"], r["feed_row_id"])):
        if r["feed_row_id"] in seen:
            continue
        seen.add(r["feed_row_id"])
        key = tuple(r[k] for k in K6)
        if r["sold_quantity"] is not None and r["sold_quantity"] < 0:
            out[r["feed_row_id"]] = "negative_quantity"
        elif all(v is not None for v in key) and key in accepted:
            out[r["feed_row_id"]] = "duplicate_key"
        else:
            if all(v is not None for v in key):
                accepted.add(key)
            out[r["feed_row_id"]] = None
    return out


def test_guarded_stream_matches_single_pass_and_survives_restart(spark, tmp_path):
    fact = Warehouse(order_lines(spark, [line("2013-05-20", "C1", "P1", 10, 1)])).fact_sales_monthly
    existing = {(dt.date(2013, 5, 1), "P1", "C1", "M", "R", "Z")}
    landing = tmp_path / "landing"
    landing.mkdir()
    first = [
        _feed_row(1, 1, 1, 1, "P1", "C1", 5),
        _feed_row(2, 1, 2, 1, "P1", "C1", 7),
        _feed_row(3, 1, 3, None, "P1", "C1", 4),
        _feed_row(4, 1, 4, 2, "P2", "C1", -3),
        _feed_row(5, 1, 5, 2, "P2", None, 2),
        _feed_row(6, 1, 6, 2, "P2", None, 2),
        _feed_row(7, 1, 7, 3, "P3", "C2", None),
        _feed_row(8, 1, 8, 3, "P3", "C2", 1, market=None),
    ]
    second = [first[0], first[1], _feed_row(9, 2, 20, 2, "P2", "C1", 6), _feed_row(10, 2, 21, 2, "P2", "C1", 1)]
    now = time.time()
    _write_feed(str(landing), "feed_1.parquet", first, now - 100)
    _write_feed(str(landing), "feed_2.parquet", second, now - 50)
    root = str(tmp_path / "out")
    got = run_guarded_sales_stream(spark, str(landing), fact, root)
    assert {r.feed_row_id: r.reject_reason for r in got.collect()} == _replay(existing, first + second)

    # A restart with one more file processes only the new file.
    third = [second[2], _feed_row(11, 3, 40, 4, "P4", "C4", 8), _feed_row(12, 3, 41, 4, "P4", "C4", 9)]
    _write_feed(str(landing), "feed_3.parquet", third, now)
    got = run_guarded_sales_stream(spark, str(landing), fact, root).collect()
    assert len(got) == len({r.feed_row_id for r in got})
    assert {r.feed_row_id: r.reject_reason for r in got} == _replay(existing, first + second + third)
    appended = spark.read.parquet(os.path.join(root, "fact_sales_appended"))
    assert appended.count() == sum(1 for r in got if r.status == "accepted")


def test_discount_audit_chain(spark, tmp_path):
    base = spark.createDataFrame(
        [
            (dt.date(2013, 1, 1), "P", "C", "M", "R", "Z", D("0.0500")),
            (dt.date(2013, 2, 1), "P", "C", "M", "R", "Z", D("0.0650")),
            (dt.date(2013, 3, 1), "P", None, "M", "R", "Z", D("0.0800")),
        ],
        "sales_month date, product_code string, customer_code string, market string, region string, sub_zone string, discount_pct decimal(6,4)",
    )
    t = dt.datetime(2015, 1, 5, 10, 0)
    ups = [
        (1, t, dt.date(2013, 1, 1), "P", "C", D("0.0600")),
        (2, t, dt.date(2013, 1, 1), "P", "C", D("0.0600")),
        (3, t + dt.timedelta(hours=1), dt.date(2013, 1, 1), "P", "C", None),
        (4, t + dt.timedelta(hours=2), dt.date(2013, 1, 1), "P", "C", D("0.0700")),
        (5, t + dt.timedelta(hours=3), dt.date(2013, 1, 1), "P", "C", D("0.0800")),
        (6, t, dt.date(2013, 2, 1), "P", "C", D("101.0000")),
        (7, t, dt.date(2013, 2, 1), "P", "C", D("-0.0500")),
        (8, t, dt.date(2013, 2, 1), "P", "C", D("0.0650")),
        (9, t, dt.date(2013, 2, 1), "P", "C", D("1.0100")),
        (10, t, dt.date(2012, 2, 1), "P", "C", D("0.0100")),
    ]
    updates = spark.createDataFrame(
        [(i, ts, m, p, c, "M", "R", "Z", d, "tester") for i, ts, m, p, c, d in ups],
        "update_id bigint, updated_at timestamp, sales_month date, product_code string, customer_code string, market string, region string, sub_zone string, discount_pct decimal(9,4), changed_by string",
    )
    audit, stats = guards.apply_discount_updates(base, updates, str(tmp_path))
    got = sorted((r.update_id, r.old_discount, r.new_discount) for r in audit.collect())
    assert got == [(1, D("0.0500"), D("0.0600")), (5, D("0.0700"), D("0.0800"))]
    assert stats["rejected"]["rows_written"] == 3
    snapshot = {r.sales_month: r.discount_pct for r in spark.read.parquet(stats["snapshot"]).collect()}
    assert snapshot[dt.date(2013, 1, 1)] == D("0.0800") and snapshot[dt.date(2013, 2, 1)] == D("0.0650")
    first = stats["snapshot"]
    again, stats = guards.apply_discount_updates(base, updates, str(tmp_path))
    assert stats["audit"]["rows_written"] == 0 and again.count() == 2 and stats["snapshot"] != first


def test_incremental_refresh_equals_full_rebuild(spark, tmp_path):
    old = [line(f"{y}-{m:02d}-10", c, p, 100 + y + m, 1 + m % 3) for y in (2012, 2013, 2014) for m in (1, 4) for c, p in (("A", "P"), ("B", "Q"))]
    new = [
        {**line("2012-04-11", "C", "P", 999, 2), "customer_name": "Zed"},
        line("2014-01-11", "A", "P", 55, 1, customer_name="Zz A"),
        line("2015-01-15", "A", "P", 20, 1),
        line("2013-07-07", "B", "Q", 10, 1, discount=100),
    ]
    old_df = order_lines(spark, old)
    new_df = order_lines(spark, new).withColumn("file_name", F.lit("f.csv")).withColumn(
        "line_no", F.monotonically_increasing_id() + 2
    )
    new_df = new_df.checkpoint(eager=True)
    store = WarehouseStore(spark, str(tmp_path / "store"))
    store.refresh(old_df)
    result = store.refresh(old_df, new_df)
    assert result["years_rewritten"] == [2012, 2013, 2014, 2015]
    full = Warehouse(old_df.select(*ORDER_LINE_COLUMNS).unionByName(new_df.select(*ORDER_LINE_COLUMNS)))
    expected = normalized(full.net_sales_waterfall.select(*OUTPUT_COLUMNS).collect())
    got = normalized(store.waterfall().collect())
    assert not diff_rows(got, expected), diff_rows(got, expected)
    for name in (*PRICE_AND_RATE_TABLES, *FORECAST_TABLES, "fact_sales_monthly", "sales_tiers", "market_sales", "operational_expense", "dim_customer", "dim_product", "dim_market"):
        want = full.table(name)
        assert not diff_rows(normalized(store.table(name).select(*want.columns).collect()), normalized(want.collect())), name
    assert store.refresh(old_df, new_df)["years_rewritten"] == []
    # Lines that leave the source leave the store.
    assert store.refresh(old_df)["years_rewritten"] == [2012, 2013, 2014, 2015]
    expected = normalized(Warehouse(old_df).net_sales_waterfall.select(*OUTPUT_COLUMNS).collect())
    assert not diff_rows(normalized(store.waterfall().collect()), expected)


def test_interrupted_refresh_is_done_again(spark, tmp_path, monkeypatch):
    old = order_lines(spark, [line("2013-01-10", "A", "P", 100, 1), line("2014-02-10", "A", "P", 90, 2)])
    new = order_lines(spark, [line("2013-01-10", "A", "P", 100, 1), line("2014-02-10", "A", "P", 90, 2), line("2013-03-10", "B", "P", 50, 1)])
    store = WarehouseStore(spark, str(tmp_path / "store"))
    store.refresh(old)
    before = normalized(store.waterfall().collect())
    expected = normalized(Warehouse(new).net_sales_waterfall.select(*OUTPUT_COLUMNS).collect())
    for stop_after in (1, 9, 99):
        with stopping_after(monkeypatch, stop_after), pytest.raises(RuntimeError, match="stopped"):
            store.refresh(new)
        assert normalized(store.waterfall().collect()) == before
    assert store.refresh(new)["years_rewritten"] == [2013]
    assert not diff_rows(normalized(store.waterfall().collect()), expected)


def test_refreshes_in_any_order_give_the_same_tables(spark, tmp_path):
    lines = [line(f"{y}-{m:02d}-10", c, "P", 100 * y % 97 + m, 1 + m % 3) for y in (2012, 2013, 2014, 2015) for m in (1, 2, 11) for c in ("A", "B")]
    # A year that takes no part in net sales, a line without a date, and a
    # customer whose segment changes the market totals of all years.
    late = [line("2017-05-01", "A", "P", 5, 1), line("2012-03-01", "B", "P", 7, 1, segment="Home Office"), {**line("2012-03-01", "B", None, 7, 1), "order_date": None}]
    everything = lines + late
    expected = Warehouse(order_lines(spark, everything).checkpoint())
    steps = ([lines, everything], [late[:1], everything[::-1]])
    for number, loads in enumerate(steps):
        store = WarehouseStore(spark, str(tmp_path / str(number)))
        for rows in loads:
            # Numbered by content, so that a line is the same in every load.
            store.refresh(order_lines(spark, [{**row, "row_id": everything.index(row), "order_id": "O"} for row in rows]))
        for name in (*REPORTED, "dim_customer", "dim_product", "dim_market"):
            got = store.table(name)
            want = expected.table(name).select(*[c for c in expected.table(name).columns if c in got.columns])
            assert not diff_rows(normalized(got.select(*want.columns).collect()), normalized(want.collect())), (number, name)
    assert store.sizes().where("table_name = 'fact_sales_monthly' AND year IS NULL").first().total_rows == 1


@contextlib.contextmanager
def stopping_after(monkeypatch, writes):
    """Let a change of the store stop after so many writes, its commit at the latest."""
    save, done = VersionedTables._save, []

    def failing(self, table, *rest):
        if len(done) == writes:
            raise RuntimeError("stopped")
        save(self, table, *rest)
        done.append(table)

    def stopped(self):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTables, "_save", failing)
        patched.setattr(VersionedTables, "commit", stopped)
        yield


def _sources(spark):
    """Order lines, one extract file, a feed and rate updates that touch each other."""
    orders = order_lines(spark, [line(f"{y}-{m:02d}-10", c, "P", 100 + m, 2) for y in (2013, 2014) for m in (1, 2, 6) for c in ("A", "B", "C")])
    names = [c for c in ORDER_LINE_COLUMNS if c != "extracted_at"]
    record = dict.fromkeys(names, "") | {"row_id": "900", "order_date": "2015-01-05", "customer_id": "A", "product_id": "P", "market": "M", "region": "R", "country": "Z", "sales": "50", "quantity": "1", "discount": "0"}
    texts = [",".join(names), ",".join(record[c] for c in names), "too,short"]
    files = spark.createDataFrame([("f.csv", i + 1, text) for i, text in enumerate(texts)], "file_name string, line_no bigint, line string")
    months = [(1, 1, "A", 5), (2, 1, "B", 6), (3, 2, "B", -1), (4, 6, "B", 7), (5, 2, "C", None)]
    feed = spark.createDataFrame([_feed_row(i, 1, i, month, "P", customer, quantity) for i, month, customer, quantity in months], MONTHLY_SALES_FEED_SCHEMA)
    changes = [(1, "A", D("0.2000")), (2, "B", None), (3, "C", D("1.0100")), (4, "Nobody", D("0.1000"))]
    updates = spark.createDataFrame(
        [(i, dt.datetime(2015, 1, i), dt.date(2013, 1, 1), "P", customer, "M", "R", "Z", rate, "tester") for i, customer, rate in changes],
        "update_id bigint, updated_at timestamp, sales_month date, product_code string, customer_code string, market string, region string, sub_zone string, discount_pct decimal(9,4), changed_by string",
    )
    return orders, files, feed, updates


def test_all_loads_reach_the_reports(spark, tmp_path, monkeypatch):
    sources = _sources(spark)
    loaded = LoadedWarehouse(spark, str(tmp_path / "store"))
    nothing = [frame.limit(0) for frame in sources[1:]]
    assert loaded.load(sources[0], *nothing)
    before = normalized(loaded.net_sales().collect())
    assert len(before) == 18
    # Stops among the warehouse tables, between the three loads and before the commit.
    for stop_after in (1, 20, 22, 23, 25, 99):
        with stopping_after(monkeypatch, stop_after), pytest.raises(RuntimeError, match="stopped"):
            loaded.load(*sources)
    assert normalized(loaded.net_sales().collect()) == before
    assert loaded.load(*sources) == ["order lines", "quarantined_lines", "feed_log", "rejected_updates"]
    found = {(r.sales_month, r.customer_code): r for r in loaded.net_sales().collect()}
    january = dt.date(2015, 1, 1)
    # The extract's own line keeps A's feed row out; B's and C's are priced by the projection.
    assert len(found) == 21 and found[january, "A"].sold_quantity == 1 and found[january, "B"].sold_quantity == 6
    assert found[january, "B"].net_sales > 0 and found[dt.date(2015, 2, 1), "C"].net_sales is None
    changed = found[dt.date(2013, 1, 1), "A"]
    assert changed.discount_pct == D("0.2000") and changed.net_invoice_sales == (changed.gross_price_total * D("0.8")).quantize(D("0.01"))
    unknown = found[dt.date(2013, 1, 1), "B"]
    assert unknown.discount_pct is None and unknown.net_sales is None and unknown.gross_price_total > 0
    assert found[dt.date(2013, 1, 1), "C"].discount_pct in (D("0.0500"), D("0.0650"), D("0.0800"))
    tables = loaded.store.tables()
    reasons = {r.feed_row_id: r.reject_reason for r in tables.read("feed_log").collect()}
    assert reasons == {1: "duplicate_key", 2: None, 3: "negative_quantity", 4: None, 5: None}
    assert [r.update_id for r in tables.read("rejected_updates").collect()] == [3]
    assert tables.read("quarantined_lines").count() == 1
    assert [r.update_id for r in tables.read("discount_audit").collect()] == [1]
    version = tables.version
    assert loaded.load(*sources) == [] and loaded.store.tables().version == version
    # Reports read the loaded tables.
    by_market = reports.market_net_sales(loaded.warehouse()).collect()
    assert sum(r[-1] for r in by_market) == sum(r.net_sales or 0 for r in found.values())
    # New updates add their own audit rows only.
    later = sources[3].withColumn("update_id", F.col("update_id") + 10).withColumn("updated_at", F.expr("updated_at + INTERVAL 1 MONTH")).withColumn("discount_pct", F.lit("0.3").cast("decimal(9,4)"))
    assert loaded.load(*sources[:3], sources[3].unionByName(later)) == ["rejected_updates"]
    assert sorted(r.update_id for r in loaded.store.tables().read("discount_audit").collect()) == [1, 11, 13]


def test_feed_stored_as_one_file(spark, tmp_path):
    fact = spark.createDataFrame([], "sales_month date, product_code string, customer_code string, market string, region string, sub_zone string")
    rows = [_feed_row(i, 1, i, 1, f"P{i}", "C", 5) for i in range(1, 4)]
    (tmp_path / "feed").mkdir()
    _write_feed(str(tmp_path / "feed"), "feed.parquet", rows, 1_700_000_000)
    one = run_guarded_sales_stream(spark, str(tmp_path / "feed" / "feed.parquet"), fact, str(tmp_path / "a"))
    folder = run_guarded_sales_stream(spark, str(tmp_path / "feed"), fact, str(tmp_path / "b"))
    assert sorted(one.collect()) == sorted(folder.collect()) and one.count() == 3


def test_damaged_store_is_not_taken_for_an_empty_one(spark, tmp_path):
    assert stored_table(spark, str(tmp_path / "absent")) is None
    (tmp_path / "empty").mkdir()
    assert stored_table(spark, str(tmp_path / "empty")) is None
    (tmp_path / "damaged").mkdir()
    # Deliberately corrupted: these bytes are no Parquet file.
    (tmp_path / "damaged" / "part-0.parquet").write_bytes(b"not parquet at all")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        stored_table(spark, str(tmp_path / "damaged"))


def test_purge_boundary(spark, tmp_path):
    logs = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 26, 0, 0, 0), 1, 1, "VIEWED | P-1"),
            (dt.datetime(2024, 1, 25, 23, 59, 59), 2, 1, "VIEWED | P-2"),
            (None, 3, 2, "CLICKED | Checkout Button"),
            (dt.datetime(2024, 1, 30, 8, 0, 0), 4, 2, "VIEWED | P-3"),
            (dt.datetime(2024, 1, 30, 8, 0, 0), 4, 2, "VIEWED | P-3"),
        ],
        SESSION_LOGS_SCHEMA,
    )
    kept, stats = jobs.purge_session_logs(logs, str(tmp_path), as_of="2024-01-31", days=5)
    assert sorted(r.session_id for r in kept.collect()) == [1, 3, 4, 4]
    assert (stats["rows_read"], stats["rows_removed"], stats["rows_kept"]) == (5, 1, 4)


def test_dated_logs_replace_on_rerun(spark, tmp_path):
    wh = Warehouse(order_lines(spark, [line("2013-01-01", "A", "P", 1, 1), line("2013-01-01", "A", "P", 1, 1)]))
    for _ in range(2):
        row = jobs.profile_snapshot(wh, str(tmp_path), as_of="2014-12-31").collect()
    assert len(row) == 1 and (row[0].total_rows, row[0].customers, row[0].products) == (1, 1, 1)
    jobs.profile_snapshot(wh, str(tmp_path), as_of="2015-01-31")
    assert spark.read.parquet(os.path.join(str(tmp_path), "data_profile_log")).count() == 2


def test_guard_modes(spark, tmp_path):
    prices = spark.createDataFrame(
        [("a", D("1.0000")), ("b", D("0.0000")), ("c", D("-1.0000")), ("d", None)], "k string, gross_price decimal(18,4)"
    )
    labelled = guards.label_rejects(prices, [guards.price_rule()])
    stored = guards.write_guarded(labelled, str(tmp_path / "q"))
    reasons = {r.k: r.reject_reason for r in stored.collect()}
    assert reasons == {"a": None, "b": None, "c": "negative_price", "d": None}
    with pytest.raises(guards.GuardRejected):
        guards.write_guarded(labelled, str(tmp_path / "f"), mode="fail")
    assert not os.path.exists(str(tmp_path / "f"))
