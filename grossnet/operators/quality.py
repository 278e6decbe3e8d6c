"""Validation and profiling checks over warehouse tables.

Each check is a DataFrame: an empty result (or zero counts) means the check
passed.  Orphan and NOT IN checks are joins, so they scale with the data;
distinct counts are exact (``count_distinct``) because they are reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.functions.keys import GEO, K3, K6
from grossnet.functions.money import round_to


def duplicate_keys(frame: DataFrame, keys: list[str] = K6) -> DataFrame:
    """Keys (NULLs as values) occurring on more than one row, with their count."""
    return (
        frame.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("duplicate_rows"))
        .where(F.col("duplicate_rows") > 1)
    )


def duplicate_profile(frame: DataFrame) -> DataFrame:
    """Month, product and customer keys on more than one row (geography ignored)."""
    return duplicate_keys(frame, K3)


def null_counts(frame: DataFrame) -> DataFrame:
    """One row of NULL counts for the grain parts and the quantity."""
    named = {
        "null_customers": "customer_code",
        "null_products": "product_code",
        "null_markets": "market",
        "null_regions": "region",
        "null_sub_zones": "sub_zone",
        "null_quantities": "sold_quantity",
    }
    return frame.agg(*[F.count_if(F.col(c).isNull()).alias(a) for a, c in named.items()])


def missing_summary(frame: DataFrame) -> DataFrame:
    """NULL counts for customer, product and quantity."""
    return frame.agg(
        F.count_if(F.col("customer_code").isNull()).alias("null_customers"),
        F.count_if(F.col("product_code").isNull()).alias("null_products"),
        F.count_if(F.col("sold_quantity").isNull()).alias("null_quantities"),
    )


def orphan_codes(frame: DataFrame, reference: DataFrame, code: str, ref_code: str | None = None) -> DataFrame:
    """The code of every row with no equal code in ``reference`` (repeats and NULLs kept)."""
    ref = reference.select(F.col(ref_code or code).alias(code)).where(F.col(code).isNotNull()).distinct()
    return frame.select(code).join(ref, code, "left_anti")


def missing_markets(frame: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows whose (market, region, sub_zone) equals no reference row; NULL never matches."""
    ref = regions.select(*GEO).where(F.col("market").isNotNull() & F.col("region").isNotNull() & F.col("sub_zone").isNotNull()).distinct()
    return frame.join(ref, GEO, "left_anti")


def not_in_codes(frame: DataFrame, reference: DataFrame, code: str, ref_code: str | None = None) -> DataFrame:
    """Distinct non-NULL codes ``NOT IN`` the reference column, SQL semantics.

    A NULL in the reference makes ``NOT IN`` unknown for every code, so the
    result is empty; the check for that NULL is one small aggregate.  Both
    sides are reduced to distinct codes before the anti join.
    """
    ref_col = ref_code or code
    ref = reference.select(F.col(ref_col).alias(code))
    has_null = ref.agg(F.count_if(F.col(code).isNull()) > 0).scalar()
    codes = frame.select(code).where(F.col(code).isNotNull()).distinct()
    missing = codes.join(ref.where(F.col(code).isNotNull()).distinct(), code, "left_anti")
    return missing.where(~has_null)


def quality_summary(frame: DataFrame) -> DataFrame:
    return frame.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("customer_code").alias("customers"),
        F.count_distinct("product_code").alias("products"),
        F.count_distinct("market").alias("markets"),
    )


def distinct_counts(frame: DataFrame) -> DataFrame:
    return frame.agg(
        F.count_distinct("customer_code").alias("customers"),
        F.count_distinct("product_code").alias("products"),
        F.count_distinct("market").alias("markets"),
    )


def date_range(frame: DataFrame) -> DataFrame:
    return frame.agg(F.min("sales_month").alias("first_month"), F.max("sales_month").alias("last_month"))


def quantity_stats(frame: DataFrame) -> DataFrame:
    q = F.col("sold_quantity")
    return frame.agg(
        F.min(q).cast("bigint").alias("min_quantity"),
        F.max(q).cast("bigint").alias("max_quantity"),
        round_to(F.try_divide(F.sum(q).cast("decimal(28,6)"), F.count(q).cast("decimal(19,0)")), 4).alias(
            "avg_quantity"
        ),
    )


def rows_where(frame: DataFrame, condition) -> DataFrame:
    """Rows failing a range check (the condition selects the bad rows)."""
    return frame.where(condition)


def invalid_prices(price: DataFrame) -> DataFrame:
    return price.where(F.col("gross_price") <= 0)


def invalid_manufacturing(cost: DataFrame) -> DataFrame:
    return cost.where(F.col("manufacturing_pct") < 0)


def invalid_freight(cost: DataFrame) -> DataFrame:
    return cost.where(F.col("freight_pct") < 0)


def negative_quantities(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("sold_quantity") < 0)


def quantity_outliers(frame: DataFrame, threshold: int = 100000) -> DataFrame:
    return frame.where(F.col("sold_quantity") > F.lit(threshold))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, total_rows`` for each named table."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("total_rows")).select(F.lit(name).alias("table_name"), "total_rows")
        for name, t in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def validation_report(
    sales: DataFrame, prices: DataFrame, manufacturing: DataFrame, freight: DataFrame, customers: DataFrame, products: DataFrame, regions: DataFrame
) -> DataFrame:
    """All checks at once: ``check_name, failed_rows, passed``, one row per check.

    ``sales`` holds the actual-versus-forecast rows.  A check fails as many
    rows as it returns; the NULL check fails once per NULL it counts.
    """
    failed = table_row_counts(
        {
            "duplicate_keys": duplicate_keys(sales),
            "orphan_customers": orphan_codes(sales, customers, "customer_code"),
            "missing_markets": missing_markets(sales, regions),
            "missing_products": orphan_codes(sales, products, "product_code"),
            "unknown_customers": not_in_codes(sales, customers, "customer_code"),
            "invalid_prices": invalid_prices(prices),
            "invalid_manufacturing": invalid_manufacturing(manufacturing),
            "invalid_freight": invalid_freight(freight),
            "negative_quantities": negative_quantities(sales),
            "quantity_outliers": quantity_outliers(sales),
        }
    )
    nulls = null_counts(sales)
    total = reduce(lambda a, b: a + b, [F.col(c) for c in nulls.columns])
    counts = failed.unionByName(nulls.select(F.lit("null_counts").alias("table_name"), total.alias("total_rows")))
    return counts.select(F.col("table_name").alias("check_name"), F.col("total_rows").alias("failed_rows"), (F.col("total_rows") == 0).alias("passed"))


def column_distribution(frame: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Completeness and approximate quartiles per numeric column.

    One pass computes every column's counts and ``percentile_approx``
    sketches (mergeable, so they aggregate partially on executors); the
    result is reshaped to one row per column with ``stack``.  With the
    default accuracy the rank error is at most 1/10000 of the count.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs.append(F.count(c).alias(f"{c}__n"))
        aggs.append(
            F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")
        )
    wide = frame.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__n`, `{c}__q`" for c in columns)
    long = wide.selectExpr(
        "_rows", f"stack({len(columns)}, {stacked}) as (column_name, non_null, quartiles)"
    )
    return long.select(
        "column_name",
        F.col("_rows").alias("rows"),
        F.col("non_null").cast("bigint").alias("non_null"),
        round_to(
            F.try_divide(
                (F.col("non_null").cast("decimal(22,2)") * F.lit(100)).cast("decimal(24,2)"),
                F.col("_rows").cast("decimal(22,2)"),
            ),
            2,
        ).alias("completeness_pct"),
        F.col("quartiles")[0].alias("q1"),
        F.col("quartiles")[1].alias("median"),
        F.col("quartiles")[2].alias("q3"),
    )
