"""The warehouse build graph, wired lazily.

``Warehouse`` turns one DataFrame of order lines into every warehouse table.
Each table is a lazy DataFrame created on first access; building a report
only plans the tables it reads.  ``materialize`` writes the tables as
Parquet in dependency order, laid out for the way reports read them.

Build order and its shuffles:

    order lines --(1) K6 aggregate--> monthly base --> sales fact
    monthly base --(2) by series--> series pass, stored once
    series pass --> where each year's tiers end --> tier of every row
        --> price, rate tables, forecast, actual-versus-forecast, waterfall
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from grossnet.config import DEFAULT_CONFIG, WarehouseConfig
from grossnet.operators import dimensions, facts, forecast, pricing, series, tiers, waterfall
from grossnet.session import stored
from grossnet.sources.tables import read_order_lines


class Warehouse:
    """All warehouse tables derived from one set of order lines."""

    def __init__(
        self,
        orders: DataFrame,
        config: WarehouseConfig = DEFAULT_CONFIG,
        customers: DataFrame | None = None,
        products: DataFrame | None = None,
    ):
        self.orders = orders
        self.config = config
        self._customers = customers
        self._products = products

    @classmethod
    def from_dir(
        cls, spark: SparkSession, source_dir: str, config: WarehouseConfig = DEFAULT_CONFIG
    ) -> "Warehouse":
        return cls(read_order_lines(spark, source_dir), config)

    @property
    def spark(self) -> SparkSession:
        return self.orders.sparkSession

    # -- grain and dimensions -------------------------------------------
    @cached_property
    def base(self) -> DataFrame:
        return facts.monthly_base(self.orders, self.config)

    @cached_property
    def fact_sales_monthly(self) -> DataFrame:
        return facts.fact_sales_monthly(self.base, self.config)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._customers if self._customers is not None else dimensions.dim_customer(self.orders)

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._products if self._products is not None else dimensions.dim_product(self.orders)

    @cached_property
    def dim_market(self) -> DataFrame:
        return dimensions.dim_market(self.fact_sales_monthly)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.fact_sales_monthly, self.config)

    @cached_property
    def category_lookup(self) -> DataFrame:
        return dimensions.category_lookup(self.dim_product)

    @cached_property
    def sub_zone_lookup(self) -> DataFrame:
        return dimensions.sub_zone_lookup(self.dim_market)

    # -- the series pass: tiers, prices, rates and forecast ---------------------
    @cached_property
    def series_grain(self) -> DataFrame:
        return series.series_grain(self.base)

    # A pass is stored once: the search for the ends of the tiers and all tables read it.
    @cached_property
    def series_pass(self) -> DataFrame:
        return stored(series.series_pass(self.series_grain, self.config))

    def with_shared_pass(self) -> "Warehouse":
        """This warehouse with a stored series pass, for readers of several of its tables."""
        if "series_frame" not in self.__dict__:
            self.series_pass
        return self

    @cached_property
    def rate_pass(self) -> DataFrame:
        """The series pass, without forecasts unless it is stored with them."""
        if "series_pass" in self.__dict__:
            return self.series_pass
        return stored(series.series_pass(self.series_grain, self.config).drop(*series.FORECAST_COLUMNS))

    @cached_property
    def tier_bounds(self) -> tiers.Bounds:
        return tiers.tier_bounds(tiers.totals_of_pass(self.rate_pass), self.config)

    @cached_property
    def sales_tiers(self) -> DataFrame:
        if "rate_pass" in self.__dict__ or "series_pass" in self.__dict__:
            ranked = tiers.tiered(tiers.totals_of_pass(self.rate_pass), self.tier_bounds)
        else:
            ranked = tiers.sales_tiers(self.series_grain, self.config)
        return ranked.drop(series.SERIES)

    @cached_property
    def series_frame(self) -> DataFrame:
        return tiers.with_tiers(self.series_pass, self.tier_bounds, self.config)

    @cached_property
    def rated_series(self) -> DataFrame:
        """The series pass with tiers; it may lack the forecasts."""
        if "series_frame" in self.__dict__:
            return self.series_frame
        return tiers.with_tiers(self.rate_pass, self.tier_bounds, self.config)

    @property
    def priced_series(self) -> DataFrame:
        """The series pass without tiers, unless one is stored: nothing is ranked for it."""
        for name in ("series_frame", "series_pass"):
            if name in self.__dict__:
                return self.__dict__[name]
        return series.series_pass(self.series_grain, self.config)

    @cached_property
    def gross_price(self) -> DataFrame:
        return pricing.gross_price(self.priced_series, self.config)

    def _rates(self, *columns: str) -> DataFrame:
        cards = [self.config.card(c) for c in columns]
        return tiers.rate_table(self.rated_series, cards, self.config)

    @cached_property
    def pre_invoice_deduction(self) -> DataFrame:
        return self._rates("discount_pct")

    @cached_property
    def post_invoice_deductions(self) -> DataFrame:
        return self._rates("post_discount_pct", "other_discount_pct")

    @cached_property
    def manufacturing_cost(self) -> DataFrame:
        return self._rates("manufacturing_pct")

    @cached_property
    def freight_cost(self) -> DataFrame:
        return self._rates("freight_pct", "other_pct")

    @cached_property
    def demand_forecast(self) -> DataFrame:
        return forecast.demand_forecast(self.priced_series, self.config)

    @cached_property
    def actual_vs_forecast(self) -> DataFrame:
        return forecast.actual_vs_forecast(self.priced_series, self.fact_sales_monthly, self.config)

    # -- waterfall and what it feeds -----------------------------------------
    @cached_property
    def waterfall_rows(self) -> DataFrame:
        return waterfall.waterfall_rows(self.rated_series, self.config)

    @cached_property
    def waterfall_detail(self) -> DataFrame:
        return waterfall.net_sales_waterfall(
            self.waterfall_rows, self.dim_customer, self.dim_product, detail=True
        )

    @cached_property
    def net_sales_waterfall(self) -> DataFrame:
        return self.waterfall_detail.select(*waterfall.WATERFALL_COLUMNS)

    @cached_property
    def market_sales(self) -> DataFrame:
        return waterfall.market_sales(self.waterfall_detail)

    @cached_property
    def operational_expense(self) -> DataFrame:
        # Names add nothing to the totals, but joining given dimensions may drop rows.
        named = self._customers is not None or self._products is not None
        return waterfall.operational_expense(self.net_sales_waterfall if named else self.waterfall_rows, self.config)

    # -- persistence ----------------------------------------------------------
    TABLES = (
        "dim_customer",
        "dim_product",
        "dim_market",
        "dim_date",
        "category_lookup",
        "sub_zone_lookup",
        "fact_sales_monthly",
        "sales_tiers",
        "gross_price",
        "pre_invoice_deduction",
        "post_invoice_deductions",
        "manufacturing_cost",
        "freight_cost",
        "demand_forecast",
        "actual_vs_forecast",
        "net_sales_waterfall",
        "market_sales",
        "operational_expense",
    )

    def register_views(self, tables: tuple[str, ...] | None = None) -> None:
        """Expose the tables to SQL as temporary views, with the fiscal SQL functions.

        Views are lazy: a SQL query over them is planned together with the
        tables it reads, exactly like the DataFrame API.
        """
        from grossnet.functions.calendar import register_sql_functions

        register_sql_functions(self.spark)
        for name in tables or self.TABLES:
            self.table(name).createOrReplaceTempView(name)

    def table(self, name: str) -> DataFrame:
        if name not in self.TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def materialize(self, root: str, tables: tuple[str, ...] | None = None) -> dict[str, str]:
        """Write the tables under ``root`` (one Parquet folder each), replacing them.

        The shared intermediates are computed once and staged as Parquet in
        ``root/_stage``: the monthly aggregate, then the series pass over it.
        Every table is then a projection of a stored stage, so no table
        repeats the scan, the shuffles or the tier ranking, and a lost
        executor costs a re-read, not a recomputation.  Monthly tables are
        partitioned by calendar year of ``sales_month`` so year-scoped
        rebuilds and readers prune whole folders.  The stage folder, made by
        this call, is removed at the end.
        """
        from grossnet.plans.layout import read_monthly_table, write_monthly_table

        spark = self.spark
        stage = os.path.join(root, "_stage")
        staged = Warehouse(self.orders, self.config, self._customers, self._products)

        def keep(name: str, frame: DataFrame, path: str, layout: bool = True) -> None:
            if layout:
                write_monthly_table(frame, path)
                staged.__dict__[name] = read_monthly_table(spark, path).select(*frame.columns)
            else:
                frame.write.mode("overwrite").parquet(path)
                staged.__dict__[name] = spark.read.parquet(path)

        keep("base", self.base, os.path.join(stage, "monthly_base"), layout=False)
        paths = {}
        for name in ("dim_customer", "dim_product"):
            paths[name] = os.path.join(root, name)
            keep(name, getattr(staged, name), paths[name])
        keep("series_pass", series.series_pass(staged.series_grain, self.config), os.path.join(stage, "series_pass"), layout=False)
        keep("waterfall_detail", staged.waterfall_detail, os.path.join(stage, "waterfall_detail"), layout=False)
        for name in tables or self.TABLES:
            if name in paths:
                continue
            path = os.path.join(root, name)
            write_monthly_table(staged.table(name), path)
            paths[name] = path
        _remove_own_folder(spark, stage)
        return paths


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
