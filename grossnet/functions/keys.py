"""Column names of the warehouse grain and null-safe key helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Geography: market, region and sub-zone (the order's country).
GEO = ["market", "region", "sub_zone"]
# A series: one product sold to one customer in one place.
K5 = ["product_code", "customer_code", *GEO]
# The monthly grain shared by every monthly table.
K6 = ["sales_month", *K5]
# Month, product and customer, without geography.
K3 = ["sales_month", "product_code", "customer_code"]


def geo_key(market="market", region="region", sub_zone="sub_zone") -> Column:
    """``market|region|sub_zone``; NULL if any part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(F.col(market), F.lit("|"), F.col(region), F.lit("|"), F.col(sub_zone))


def all_present(cols: list[str], frame: DataFrame | None = None) -> Column:
    """True when none of ``cols`` is NULL."""
    ref = (lambda c: frame[c]) if frame is not None else F.col
    return reduce(lambda a, b: a & b, [ref(c).isNotNull() for c in cols])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` where NULL equals NULL, keeping one copy of each key.

    Spark plans ``<=>`` conditions as ordinary equi-join keys, so this still
    runs as a hash or sort-merge join.
    """
    lk = left.alias("_l")
    rk = right.alias("_r")
    cond = reduce(
        lambda a, b: a & b, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    )
    joined = lk.join(rk, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    right_only = [c for c in right.columns if c not in keys]
    left_cols = [F.col(f"_l.{c}") for c in left.columns]
    if how in ("right", "right_outer"):
        left_cols = [
            F.col(f"_r.{c}").alias(c) if c in keys else F.col(f"_l.{c}") for c in left.columns
        ]
    return joined.select(*left_cols, *[F.col(f"_r.{c}") for c in right_only])
