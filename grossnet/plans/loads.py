"""One warehouse for everything that is loaded: order files, sales feed and rate updates.

A load starts from a warehouse built from the order lines and lays two changes
over it: monthly sales rows that the feed's guards accept join the sales fact,
and discount updates replace the rates of the months they name.  Net sales are
calculated anew for the years that either touches.

All of it is one change of the store (see ``versions``): a load that stops
anywhere leaves the tables as they were, and the next load does it again.  Row
counts and hashes of the sources tell what is new, so loading the same sources
twice changes nothing.  Decisions follow from the sources as a whole, not from
the order in which they were loaded: a feed row accepted earlier gives way when
order lines for the same month and series arrive later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.config import DEFAULT_CONFIG, WarehouseConfig
from grossnet.functions.calendar import fiscal_year
from grossnet.functions.keys import K5, K6, all_present, geo_key
from grossnet.operators.waterfall import apply_deductions
from grossnet.plans.guards import discount_changes
from grossnet.plans.incremental import WarehouseStore
from grossnet.plans.versions import VersionedTables, digests
from grossnet.plans.warehouse import Warehouse
from grossnet.sources.order_files import parse_order_files
from grossnet.streaming.sales_stream import guard_batch

NET_SALES_COLUMNS = [
    *K6,
    "fiscal_year",
    "sold_quantity",
    "gross_price",
    "gross_price_total",
    "discount_pct",
    "net_invoice_sales",
    "net_sales",
]
RATE = "decimal(9,4)"


class LoadedWarehouse:
    """A stored warehouse with accepted feed rows and updated discount rates."""

    def __init__(self, spark: SparkSession, root: str, config: WarehouseConfig = DEFAULT_CONFIG):
        self.store = WarehouseStore(spark, root, config)
        self.config = config

    def load(self, orders: DataFrame, files: DataFrame, feed: DataFrame, updates: DataFrame) -> list[str]:
        """Bring all tables up to date with the four sources; returns which of them had changed.

        Rejected records, feed rows and updates are kept with their reason in
        ``quarantined_lines``, ``feed_log`` and ``rejected_updates``.  The rate
        changes join ``discount_audit``, each once.
        """
        tables = self.store.tables()
        accepted, quarantined = parse_order_files(files)
        changed = ["order lines"] if self.store.refresh_lines(tables, orders, accepted)["years_changed"] else []
        sources = {"quarantined_lines": quarantined, "feed_log": feed, "rejected_updates": updates}
        seen = {table: digests(frame) or {None: (0, None)} for table, frame in sources.items()}
        changed += [table for table in sources if table not in tables or tables.made_from(table) != seen[table]]
        if not changed:
            return []
        tables.write("quarantined_lines", quarantined, made_from=seen["quarantined_lines"])
        self._load_feed(tables, feed, seen["feed_log"])
        updated = self._load_updates(tables, updates, seen["rejected_updates"])
        self._price(tables, updated)
        tables.commit()
        return changed

    def _load_feed(self, tables: VersionedTables, feed: DataFrame, made_from: dict) -> None:
        existing = tables.read("fact_sales_monthly", _years(feed)).select(*K6)
        tables.write("feed_log", guard_batch(feed, existing, None), made_from=made_from)
        rows = tables.read("feed_log").where("status = 'accepted'")
        fiscal = fiscal_year("sales_month", self.config.fiscal_shift_months).alias("fiscal_year")
        tables.write("fact_additions", rows.select(*K6, geo_key().alias("geo_key"), "sold_quantity", fiscal))

    def _load_updates(self, tables: VersionedTables, updates: DataFrame, made_from: dict) -> set[int]:
        """Returns the years whose rates are replaced."""
        years = {year for year in _years(updates) if year is not None and self.config.first_year <= year <= self.config.base_year}
        audit, final, rejected = discount_changes(tables.read("pre_invoice_deduction", years), updates)
        tables.drop("updated_deductions")
        tables.write("updated_deductions", final, years | {None}, F.year("sales_month"))
        if "discount_audit" in tables:
            audit = audit.join(tables.read("discount_audit").select("update_id"), "update_id", "left_anti")
        tables.append("discount_audit", audit)
        tables.write("rejected_updates", rejected, made_from=made_from)
        return years

    def _price(self, tables: VersionedTables, updated: set[int]) -> None:
        """Net sales of the years with new sales rows or rates."""
        added = tables.read("fact_additions").where(all_present(K6))
        touched = updated | _years(added) | {None}
        kept = [*K6, "sold_quantity", "gross_price", "discount_pct", "post_discount_pct", "other_discount_pct", "tier", "projected"]
        rows = tables.read("waterfall_rows", touched).select(*kept)
        base_tier = tables.read("sales_tiers", {self.config.base_year}).select(*K5, "tier")
        for name in ("gross_price", "pre_invoice_deduction", "post_invoice_deductions"):
            added = added.join(tables.read(name, touched), K6)
        new = added.join(base_tier, K5, "left").withColumn("projected", F.lit(True)).select(*kept)
        rates = tables.read("updated_deductions").select(*K6, F.col("discount_pct").alias("new_rate"), F.lit(True).alias("updated"))
        rate = F.when(F.col("updated"), F.col("new_rate")).otherwise(F.col("discount_pct").cast(RATE))
        joined = rows.unionByName(new).join(rates, K6, "left").withColumn("discount_pct", rate).drop("new_rate", "updated")
        fiscal = fiscal_year("sales_month", self.config.fiscal_shift_months)
        tables.drop("loaded_waterfall_rows")
        tables.write("loaded_waterfall_rows", apply_deductions(joined).withColumn("fiscal_year", fiscal), touched, F.year("sales_month"))

    # -- reading -----------------------------------------------------------------
    def net_sales(self) -> DataFrame:
        """Net sales of every priced row, with the rates that led to them."""
        rows = _overlaid(self.store.tables(), "waterfall_rows", "loaded_waterfall_rows")
        return rows.withColumn("discount_pct", F.col("discount_pct").cast(RATE)).select(*NET_SALES_COLUMNS)

    def warehouse(self) -> Warehouse:
        """The loaded tables behind the interface that reports and measures read."""
        tables = self.store.tables()
        wh = self.store.warehouse()
        fact = wh.fact_sales_monthly
        # These follow from the tables below, so they are derived anew.
        for name in ("dim_market", "market_sales", "operational_expense", "actual_vs_forecast"):
            del wh.__dict__[name]
        wh.__dict__ |= {
            "fact_sales_monthly": fact.unionByName(tables.read("fact_additions").select(*fact.columns)),
            "pre_invoice_deduction": _overlaid(tables, "pre_invoice_deduction", "updated_deductions"),
            "waterfall_rows": _overlaid(tables, "waterfall_rows", "loaded_waterfall_rows"),
        }
        return wh


def _years(rows: DataFrame) -> set[int | None]:
    """The calendar years of ``sales_month``, a few."""
    return {row[0] for row in rows.select(F.year("sales_month")).distinct().collect()}


def _overlaid(tables: VersionedTables, below: str, above: str) -> DataFrame:
    """The years that ``above`` has from there, the others from ``below``."""
    replaced = tables.made_from(above).keys()
    rest = tables.read(below, tables.made_from(below).keys() - replaced)
    return rest.unionByName(tables.read(above)) if replaced else rest
