"""Fiscal and calendar Column builders.

They are plain Catalyst expressions, so they stay inside whole-stage codegen
and can be used from SQL through :func:`register_sql_functions`.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from grossnet.config import DEFAULT_CONFIG


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year(date, shift_months: int = DEFAULT_CONFIG.fiscal_shift_months) -> Column:
    """Fiscal year of a date: April to March, named by its ending year.

    NULL for a NULL date.
    """
    return F.year(F.add_months(_col(date), shift_months))


def fiscal_quarter(date) -> Column:
    """``Q1`` for April-June, ``Q2`` July-September, ``Q3`` October-December,
    ``Q4`` for anything else, a NULL date included."""
    m = F.month(_col(date))
    return (
        F.when(m.isin(4, 5, 6), F.lit("Q1"))
        .when(m.isin(7, 8, 9), F.lit("Q2"))
        .when(m.isin(10, 11, 12), F.lit("Q3"))
        .otherwise(F.lit("Q4"))
    )


def month_start(date) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def sunday_week_of_year(date) -> Column:
    """Week number 0-53 with weeks starting on Sunday.

    Week 1 begins on the first Sunday of the year; days before it are in
    week 0.  ``weekofyear`` is ISO-8601 and differs.
    """
    d = _col(date)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def full_day_name(date) -> Column:
    return F.date_format(_col(date), "EEEE")


def full_month_name(date) -> Column:
    return F.date_format(_col(date), "MMMM")


def register_sql_functions(spark: SparkSession) -> None:
    """Expose the fiscal functions to SQL callers as temporary SQL functions."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION get_fiscal_year(d DATE) RETURNS INT "
        f"RETURN year(add_months(d, {DEFAULT_CONFIG.fiscal_shift_months}))"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION get_fiscal_quarter(d DATE) RETURNS STRING "
        "RETURN CASE WHEN month(d) IN (4, 5, 6) THEN 'Q1' "
        "WHEN month(d) IN (7, 8, 9) THEN 'Q2' "
        "WHEN month(d) IN (10, 11, 12) THEN 'Q3' ELSE 'Q4' END"
    )
