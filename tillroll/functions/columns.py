"""Column expressions shared by every job: ISO week fields and the six KPIs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and aggregates map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six measures of every KPI table, in output order.
KPI_COLUMNS = ["sales_yen", "cost_yen", "gross_profit", "gross_margin", "qty", "discount_yen"]

# Columns a POS load must carry, in the order the quality rules report them.
REQUIRED_COLUMNS = ["datetime", "store", "department", "category", "qty", "sales_yen", "cost_yen"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_year(ts: str | Column) -> Column:
    """ISO 8601 week-numbering year (2025-12-29 belongs to 2026)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts)).cast("int")


def iso_week(ts: str | Column) -> Column:
    """ISO 8601 week number, 1 to 53; weeks start on Monday."""
    return F.weekofyear(_col(ts)).cast("int")


def week_label(ts: str | Column) -> Column:
    """`YYYY-Www` label of the ISO week; null when the timestamp is null.

    `concat` is null-safe here: a null part makes the whole label null, so a
    missing time never turns into a text such as `null-Wnull`.  Zero padding
    makes string order chronological, so `max` picks the latest week.
    """
    c = _col(ts)
    return F.concat(iso_year(c).cast("string"), F.lit("-W"), F.lpad(iso_week(c).cast("string"), 2, "0"))


def week_start(ts: str | Column) -> Column:
    """Monday (as a DATE) of the ISO week holding the timestamp or date."""
    return F.to_date(F.date_trunc("week", _col(ts).cast("timestamp_ntz")))


def with_time_fields(df, ts: str = "datetime"):
    """Adds `date`, `iso_year`, `iso_week` and `week_label` derived from `ts`."""
    c = F.col(ts)
    return df.withColumns(
        {
            "date": F.to_date(c),
            "iso_year": iso_year(c),
            "iso_week": iso_week(c),
            "week_label": week_label(c),
        }
    )


def with_week_label(df, ts: str = "datetime"):
    return df.withColumn("week_label", week_label(ts))


def _sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def kpi_partials(columns: list[str]) -> list[Column]:
    """Raw sums behind the KPIs, kept in the input type so totals are exact.

    Gross profit is the sum of per-line differences, so a line with a null cost
    adds to sales but not to profit.  A missing discount column counts as 0.
    """
    has_discount = "discount_yen" in columns
    sales, cost = F.col("sales_yen"), F.col("cost_yen")
    return [
        _sum_or_zero(sales).alias("_sales"),
        _sum_or_zero(cost).alias("_cost"),
        _sum_or_zero(sales - cost).alias("_profit"),
        _sum_or_zero(F.col("qty")).alias("_qty"),
        (_sum_or_zero(F.col("discount_yen")) if has_discount else F.lit(0)).alias("_discount"),
    ]


def kpi_finals() -> list[Column]:
    """Turns the partial sums of `kpi_partials` into the six DOUBLE KPIs."""
    sales = F.col("_sales").cast("double")
    profit = F.col("_profit").cast("double")
    return [
        sales.alias("sales_yen"),
        F.col("_cost").cast("double").alias("cost_yen"),
        profit.alias("gross_profit"),
        F.when(sales != 0, profit / sales).alias("gross_margin"),
        F.col("_qty").cast("double").alias("qty"),
        F.col("_discount").cast("double").alias("discount_yen"),
    ]


def margin(profit: str | Column, sales: str | Column) -> Column:
    """profit / sales as DOUBLE, null when sales is 0 or null."""
    s = _col(sales).cast("double")
    return F.when(s != 0, _col(profit).cast("double") / s)


def ratio_change(cur: str | Column, prev: str | Column) -> Column:
    """(cur - prev) / prev, null when prev is null or 0."""
    p = _col(prev)
    return F.when(p != 0, (_col(cur) - p) / p)
