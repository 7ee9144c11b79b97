"""Trends across weeks: week-over-week drift, weekday and holiday effects, late loads.

All of these work on aggregates (one row per week, store or day), never on
lines, so their joins and windows handle thousands of rows, not billions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import margin, ratio_change, week_start
from tillroll.operators.kpis import daily_trend, kpis


def drift(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Week-over-week change of sales and margin per week and `keys`.

    The previous week is the ISO week whose Monday is seven days earlier; a
    missing week gives nulls rather than comparing with an older one.  The
    shift is an equi-join of the weekly aggregate with itself on
    (keys, Monday - 7 days), which partitions by key like any join.
    """
    keys = list(keys)
    weekly = kpis(lines, ["week_label", *keys]).select(
        "week_label", *keys, "sales_yen", "gross_margin", _monday_of_label(F.col("week_label")).alias("_monday")
    )
    prev = weekly.select(
        *keys,
        F.date_add(F.col("_monday"), 7).alias("_monday"),
        F.col("sales_yen").alias("prev_sales_yen"),
        F.col("gross_margin").alias("_prev_margin"),
    )
    joined = weekly.join(prev, [*keys, "_monday"], "left")
    return joined.select(
        "week_label",
        *keys,
        "sales_yen",
        "gross_margin",
        "prev_sales_yen",
        (F.col("sales_yen") - F.col("prev_sales_yen")).alias("sales_change"),
        ratio_change("sales_yen", "prev_sales_yen").alias("sales_change_ratio"),
        (F.col("gross_margin") - F.col("_prev_margin")).alias("margin_change"),
    )


def _monday_of_label(label: F.Column) -> F.Column:
    """Monday of an ISO week label `YYYY-Www`: Monday of week 1 plus 7 (w - 1) days.

    Week 1 is the week holding January 4th.
    """
    year = F.substring(label, 1, 4).cast("int")
    week = F.substring(label, 7, 2).cast("int")
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    return F.date_add(week_start(jan4), (week - 1) * 7)


def summary_drift(lines: DataFrame) -> DataFrame:
    return drift(lines)


def store_summary_drift(lines: DataFrame) -> DataFrame:
    return drift(lines, ["store"])


def category_summary_drift(lines: DataFrame) -> DataFrame:
    return drift(lines, ["department", "category"])


def weekday_holiday_effect(lines: DataFrame) -> DataFrame:
    """Days, mean daily sales and margin by ISO weekday and holiday flag.

    Built from the daily trend; margin is the ratio of summed profit to summed
    sales, never an average of daily margins.  A null flag is its own group.
    """
    days = daily_trend(lines)
    flag = F.col("is_holiday") if "is_holiday" in days.columns else F.lit(None).cast("int")
    grouped = days.groupBy(
        ((F.dayofweek("date") + 5) % 7 + 1).cast("int").alias("iso_weekday"), flag.alias("is_holiday")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("sales_yen").alias("_sales"),
        F.sum("gross_profit").alias("_profit"),
    )
    return grouped.select(
        "iso_weekday",
        "is_holiday",
        F.col("days").cast("bigint"),
        (F.col("_sales") / F.col("days")).alias("mean_daily_sales"),
        margin("_profit", "_sales").alias("gross_margin"),
    )


def rerun_weeks(lines: DataFrame, since: str) -> DataFrame:
    """Weeks holding lines loaded strictly after `since`, with their size and first load."""
    cutoff = F.lit(since).cast("timestamp_ntz")
    late = lines.where((F.col("loaded_at") > cutoff) & F.col("week_label").isNotNull())
    return late.groupBy("week_label").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.coalesce(F.sum("sales_yen"), F.lit(0)).cast("double").alias("late_sales_yen"),
        F.min("loaded_at").alias("first_loaded_at"),
    )


def late_line_share(lines: DataFrame) -> DataFrame:
    """Per ISO week: lines and sales that arrived after the week closed, and their share.

    A line is late when it was loaded at or after the Monday 00:00 that ends
    its week.  Shares are of line counts and of summed sales; the latest load
    time shows how long the week kept changing.
    """
    week_end = F.date_add(week_start(F.col("datetime")), 7).cast("timestamp_ntz")
    late = F.col("loaded_at") >= week_end
    agg = lines.where(F.col("week_label").isNotNull()).groupBy("week_label").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(late, 1).otherwise(0)).alias("late_lines"),
        F.coalesce(F.sum("sales_yen"), F.lit(0)).alias("_sales"),
        F.coalesce(F.sum(F.when(late, F.col("sales_yen"))), F.lit(0)).alias("_late_sales"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return agg.select(
        "week_label",
        F.col("lines").cast("bigint"),
        F.col("late_lines").cast("bigint"),
        (F.col("late_lines") / F.col("lines")).alias("late_line_share"),
        F.col("_sales").cast("double").alias("sales_yen"),
        F.col("_late_sales").cast("double").alias("late_sales_yen"),
        margin("_late_sales", "_sales").alias("late_sales_share"),
        "last_loaded_at",
    )
