"""A stored warehouse that is refreshed when order lines are added, changed, removed or late.

Everything a line decides is kept by year, so a refresh rebuilds only the years
that it affects.  A line of year Y changes

* the monthly sales, the tiers and with them all rates and net sales of Y;
* the projected rows of the year after the base year, if Y is the base year;
* the forecasts of its series in Y and later, as they look back twelve rows;
* totals per place and fiscal year, which overlap Y and the year after;
* the names of customers and products (the largest value per code).

The refresh compares a row count and a sum of row hashes per order year with
those that the store was built from.  It reads order lines of differing years
only; all else starts from the stored monthly sums.  The result equals a full
build over the same lines.  All tables change at once, see ``versions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.config import DEFAULT_CONFIG, WarehouseConfig
from grossnet.functions.keys import K6
from grossnet.operators import dimensions, facts, series, tiers, waterfall
from grossnet.plans.versions import VersionedTables, digests
from grossnet.plans.warehouse import Warehouse
from grossnet.session import stored
from grossnet.sources.tables import ORDER_LINE_COLUMNS, ORDER_LINES_SCHEMA

OUTPUT_COLUMNS = [
    *K6,
    "fiscal_year",
    "sold_quantity",
    "gross_price",
    "gross_price_total",
    "net_invoice_sales",
    "net_sales",
]
PRICE_AND_RATE_TABLES = (
    "gross_price",
    "pre_invoice_deduction",
    "post_invoice_deductions",
    "manufacturing_cost",
    "freight_cost",
)
FORECAST_TABLES = ("demand_forecast", "actual_vs_forecast")
# What the size report adds up in each table, and the column that tells a row's year.
REPORTED = {
    "fact_sales_monthly": "sold_quantity",
    "demand_forecast": "forecast_quantity",
    "actual_vs_forecast": "forecast_quantity",
    "gross_price": "gross_price",
    "pre_invoice_deduction": "discount_pct",
    "post_invoice_deductions": "post_discount_pct",
    "manufacturing_cost": "manufacturing_pct",
    "freight_cost": "freight_pct",
    "net_sales_waterfall": "net_sales",
    "market_sales": "sales_amount",
    "sales_tiers": "tier",
    "operational_expense": "total_net_sales",
}
YEAR_COLUMNS = {"sales_tiers": "year", "operational_expense": "fiscal_year"}
DIMENSIONS = ("dim_customer", "dim_product", "dim_market")


def _stored_lines(lines: DataFrame) -> DataFrame:
    """Order lines in store layout: the loaded columns and their source key."""
    cols = [F.col(c).cast(ORDER_LINES_SCHEMA[c].dataType).alias(c) for c in ORDER_LINE_COLUMNS]
    source = [
        (F.col(c) if c in lines.columns else F.lit(None)).cast(kind).alias(c)
        for c, kind in (("file_name", "string"), ("line_no", "bigint"))
    ]
    return lines.select(*cols, *source)


class WarehouseStore:
    """Order lines and all warehouse tables, kept under one folder, all with one ``config``.

    Prices, rates and forecasts pick columns of the stored series pass.  Without
    ``store_picked`` they are not stored again, and ``warehouse`` derives them.
    """

    def __init__(self, spark: SparkSession, root: str, config: WarehouseConfig = DEFAULT_CONFIG, store_picked: bool = True):
        self.spark = spark
        self.root = root
        self.config = config
        self.store_picked = store_picked

    # -- refresh -----------------------------------------------------------------
    def refresh(self, orders: DataFrame, extracts: DataFrame | None = None, files: DataFrame | None = None) -> dict:
        """Make the store equal a full build over ``orders`` and the lines of ``extracts``.

        Returns the order years whose lines differed and the years whose net
        sales were rebuilt; a rerun over the same lines changes nothing.  Give
        the list of all ``files`` that the lines come from (see
        ``source_files``) to read no line while those are as they were.
        """
        if files is not None and self.is_current(files):
            return {"years_changed": [], "years_rewritten": []}
        # Listed before the lines are read: a file that changes meanwhile differs next time.
        listed = None if files is None else digests(files)
        tables = self.tables()
        done = self.refresh_lines(tables, orders, extracts)
        if listed:
            tables.write("source_files", files, made_from=listed)
        if done["years_changed"] or listed:
            tables.commit()
        return done

    def is_current(self, files: DataFrame) -> bool:
        """Whether the store was last refreshed from exactly these files."""
        tables = self.tables()
        return "order_lines" in tables and "source_files" in tables and tables.made_from("source_files") == digests(files)

    def refresh_lines(self, tables: VersionedTables, orders: DataFrame, extracts: DataFrame | None = None) -> dict:
        """The work of ``refresh``, left for the caller to commit."""
        wanted = _stored_lines(orders)
        if extracts is not None:
            wanted = wanted.unionByName(_stored_lines(extracts))
        order_year = F.year("order_date")
        found, known = digests(wanted, order_year), tables.made_from("order_lines")
        changed = {year for year in found.keys() | known.keys() if found.get(year) != known.get(year)}
        if not changed:
            return {"years_changed": [], "years_rewritten": []}
        dated = changed - {None}
        tables.drop("source_files")
        tables.write("order_lines", wanted, changed, order_year, made_from=found)
        lines = tables.read("order_lines", changed) if "order_lines" in tables else wanted
        sales_year = F.year("sales_month")
        tables.write("monthly_base", facts.monthly_base(lines, self.config), changed, sales_year)
        tables.write("fact_sales_monthly", facts.fact_sales_monthly(tables.read("monthly_base", changed), self.config), changed, sales_year)
        regrouped = self._refresh_dimensions(tables, lines, changed)
        bounds: tiers.Bounds = {}
        if dated:
            totals = stored(tiers.series_year_totals(series.series_grain(tables.read("monthly_base", dated))))
            bounds = tiers.tier_bounds(totals, self.config)
            tables.write("sales_tiers", tiers.tiered(totals, bounds).drop(series.SERIES), dated, F.col("year"))
        rated = self._refresh_series(tables, lines, changed, dated, bounds)
        self._refresh_totals(tables, rated, regrouped)
        return {"years_changed": sorted(changed, key=str), "years_rewritten": sorted(rated)}

    def _refresh_dimensions(self, tables: VersionedTables, lines: DataFrame, changed: set) -> bool:
        """Rebuild the dimensions; returns whether a known code moved to another segment or category.

        The largest names are kept per year, so names of other years are not
        searched for again in their order lines.
        """
        year = F.year("order_date").alias("order_year")
        regrouped = False
        for build, code, kept, key, group in (
            (dimensions.dim_customer, "customer_id", ["customer_name", "segment"], "customer_code", "segment"),
            (dimensions.dim_product, "product_id", ["product_name", "category", "sub_category"], "product_code", "product_category"),
        ):
            name = build.__name__
            # A largest text is searched by sorting, so repeated names are dropped before.
            named = lines.select(year, code, *kept).distinct()
            largest = named.groupBy("order_year", code).agg(*[F.max(c).alias(c) for c in kept])
            tables.write(f"{name}_by_year", largest, changed, F.col("order_year"))
            old = tables.read(name) if name in tables else None
            tables.write(name, build(tables.read(f"{name}_by_year")))
            if old is not None:
                before = old.select(key, F.col(group).alias("before"))
                regrouped |= not tables.read(name).join(before, key).where(~F.col(group).eqNullSafe(F.col("before"))).isEmpty()
        tables.write("dim_market", dimensions.dim_market(tables.read("fact_sales_monthly")))
        return regrouped

    def _refresh_series(self, tables: VersionedTables, lines: DataFrame, changed: set, dated: set, bounds: tiers.Bounds) -> set:
        """Rebuild prices, rates, forecasts and net sales; returns the years whose rates changed.

        ``bounds`` are the ends of the tiers in the ``dated`` years.
        """
        base = self.config.base_year
        rated = dated | ({base + 1} if base in dated else set())
        known = {year for year in tables.made_from("order_lines") if year is not None}
        forecast = {year for year in known | rated | {base + 1} if dated and year >= min(dated)}
        needed = rated | forecast
        if base + 1 in needed:  # projected rows come from those of the base year
            needed |= {base}
        unchanged = ((needed | {base}) - dated) & tables.made_from("sales_tiers").keys()
        if unchanged:
            totals = tables.read("sales_tiers", unchanged).select("year", series.series_key(), "total_gross")
            bounds = bounds | tiers.tier_bounds(totals, self.config)
        frame = tiers.with_tiers(series.series_pass(series.series_grain(tables.read("monthly_base")), self.config), bounds, self.config)
        # All tables below are projections of this pass, so it is stored once.
        tables.write("series_pass", frame, needed, F.col("year"))
        wh = Warehouse(lines, self.config)
        wh.__dict__["series_frame"] = tables.read("series_pass", needed)
        wh.__dict__["fact_sales_monthly"] = tables.read("fact_sales_monthly", changed)
        sales_year = F.year("sales_month")
        tables.write("waterfall_rows", wh.waterfall_rows, rated, sales_year)
        if not self.store_picked:
            return rated
        for name in PRICE_AND_RATE_TABLES:
            tables.write(name, wh.table(name), rated, sales_year)
        for name in FORECAST_TABLES:
            tables.write(name, wh.table(name), forecast | (changed & {None}), sales_year)
        return rated

    def _refresh_totals(self, tables: VersionedTables, rated: set, regrouped: bool) -> None:
        """Rebuild the tables with totals per place and fiscal year."""
        fiscal = rated | {year + 1 for year in rated}
        if regrouped:
            fiscal |= tables.made_from("market_sales").keys()
        rows = tables.read("waterfall_rows", fiscal | {year - 1 for year in fiscal})
        detail = waterfall.net_sales_waterfall(rows, tables.read("dim_customer"), tables.read("dim_product"), detail=True)
        tables.write("market_sales", waterfall.market_sales(detail), fiscal, F.col("fiscal_year"))
        tables.write("operational_expense", waterfall.operational_expense(rows, self.config), fiscal, F.col("fiscal_year"))

    # -- reading -----------------------------------------------------------------
    def tables(self) -> VersionedTables:
        """The stored tables as last committed."""
        return VersionedTables(self.spark, self.root)

    def table(self, name: str) -> DataFrame:
        """A stored table; ``net_sales_waterfall`` without the names of customers and products."""
        return self.tables().read("waterfall_rows" if name == "net_sales_waterfall" else name)

    def warehouse(self, fiscal_year: int | None = None) -> Warehouse:
        """The stored tables behind the interface that reports and measures read.

        For a report on one ``fiscal_year``, stored monthly tables hold only the two
        calendar years that it touches, and the others' folders aren't read.
        """
        tables = self.tables()
        years = None if fiscal_year is None else {fiscal_year - 1, fiscal_year}
        wh = Warehouse(tables.read("order_lines"), self.config, tables.read("dim_customer"), tables.read("dim_product"))
        picked = (*PRICE_AND_RATE_TABLES, *FORECAST_TABLES) if self.store_picked else ()
        for name in ("fact_sales_monthly", "waterfall_rows", *picked):
            wh.__dict__[name] = tables.read(name, years)
        for name in ("dim_market", "sales_tiers", "market_sales", "operational_expense"):
            wh.__dict__[name] = tables.read(name)
        wh.__dict__ |= {"base": tables.read("monthly_base"), "series_frame": tables.read("series_pass")}
        return wh

    def waterfall(self) -> DataFrame:
        """The stored net-sales rows."""
        return self.table("waterfall_rows").select(*OUTPUT_COLUMNS)

    def sizes(self) -> DataFrame:
        """Rows and total of every table per calendar year, and the rows of every dimension."""
        out = None
        for name, total in {**REPORTED, **dict.fromkeys(DIMENSIONS)}.items():
            table = self.table(name)
            year = F.col(YEAR_COLUMNS[name]) if name in YEAR_COLUMNS else F.year("sales_month") if total else F.lit(None)
            summed = F.sum(total) if total else F.lit(None)
            grouped = table.groupBy(year.cast("int").alias("year")) if total else table
            counted = grouped.agg(F.count(F.lit(1)).alias("total_rows"), summed.cast("decimal(38,4)").alias("total"))
            row = counted.select(F.lit(name).alias("table_name"), "year" if total else F.lit(None).cast("int").alias("year"), "total_rows", "total")
            out = row if out is None else out.unionByName(row)
        return out
