"""Store sections over the years: lasting changes of their sales level, and what they will sell next."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import week_start
from tillroll.functions.sizing import checked_broadcast

# Weeks on either side of a shift, so that a single odd week is none.
MIN_PART_WEEKS = 4

# Recent days that set a section's level, and days that set how its weekdays compare.
LEVEL_DAYS = 35
PROFILE_DAYS = 364
FORECAST_DAYS = 28


def spread(values: np.ndarray) -> int:
    """The sum of absolute differences from the median."""
    ordered, half = np.sort(values), len(values) // 2
    return int(ordered[len(values) - half:].sum() - ordered[:half].sum())


def best_split(values: np.ndarray, min_part: int = MIN_PART_WEEKS) -> tuple[int, int]:
    """(position, cost) of the split whose two parts differ least from their own medians, the earliest of several."""
    costs = [spread(values[:i]) + spread(values[i:]) for i in range(min_part, len(values) - min_part + 1)]
    return min_part + int(np.argmin(costs)), min(costs)


def _section_shift(weeks: pd.DataFrame) -> pd.DataFrame:
    first, last = weeks["first"].min(), weeks["last"].max()
    monday = first + dt.timedelta(days=-first.weekday() % 7)
    count = (last - monday).days + 1
    values = np.zeros(max(0, count // 7), np.int64)
    if len(values) < 2 * MIN_PART_WEEKS:
        return pd.DataFrame()
    at = np.array([(m - monday).days // 7 for m in weeks["monday"]])
    whole = (at >= 0) & (at < len(values))
    values[at[whole]] = weeks["sales"].to_numpy()[whole]
    split, cost = best_split(values)
    year, week, _ = (monday + dt.timedelta(weeks=split)).isocalendar()
    before = spread(values)
    return pd.DataFrame({
        "section_id": weeks["section_id"].iloc[:1], "shift_week": f"{year}-W{week:02d}",
        "level_before": float(np.median(values[:split])), "level_after": float(np.median(values[split:])),
        "explained": 1 - cost / before if before else None})


def level_shifts(days: DataFrame) -> DataFrame:
    """The week in which each section's weekly sales changed most lastingly.

    The two levels are medians, so a single odd week hardly moves them, and `explained` says
    how much of the ups and downs the shift accounts for: near 0 there was none.  Only whole
    weeks between a section's first and last day count, with 0 for a week without sales.
    Sections with fewer than 8 of them are left out.  Days are summed to weeks before any
    section is looked at as a whole, so a task holds a few hundred values of it.
    """
    weeks = days.where("section_id is not null and date is not null").groupBy(
        "section_id", week_start("date").alias("monday")).agg(
        F.coalesce(F.sum("sales_yen"), F.lit(0)).alias("sales"), F.min("date").alias("first"), F.max("date").alias("last"))
    return weeks.groupBy("section_id").applyInPandas(
        _section_shift, "section_id long, shift_week string, level_before double, level_after double, explained double")


def forecast(days: DataFrame, holidays: DataFrame, first_date: dt.date, horizon: int = FORECAST_DAYS) -> DataFrame:
    """(section_id, date, forecast_yen, sales_yen): the expected sales of each section for `horizon` days.

    A section's forecast is its recent level, times what the weekday usually sells against
    the others, times what a holiday adds to any day on average.  The level is a median, so
    one odd day doesn't move it.  Only days before `first_date` are used; a section without
    sales then has no rows.  A section's last days count even if it has been closed since.
    sales_yen is what was sold, null if nothing was recorded.
    """
    free = checked_broadcast(holidays.where("date is not null and is_holiday = 1").select("date").distinct())
    daily = days.where("section_id is not null and date is not null and sales_yen is not null").groupBy(
        "section_id", "date").agg(F.sum("sales_yen").alias("sales"))
    marked = daily.join(free.withColumn("holiday", F.lit(True)), "date", "left").fillna(False, ["holiday"])
    past = marked.where(F.col("date") < F.lit(first_date)).withColumn(
        "age", F.datediff(F.max("date").over(Window.partitionBy("section_id")), "date"))
    weekday, ordinary = F.weekday("date").alias("weekday"), F.when(~F.col("holiday"), F.col("sales"))
    usual = past.where(F.col("age") < PROFILE_DAYS).groupBy("section_id", weekday).agg(
        F.sum(ordinary).alias("total"), F.count(ordinary).alias("n"))
    whole = Window.partitionBy("section_id")
    mean = F.sum("total").over(whole) / F.sum("n").over(whole)
    profile = usual.select("section_id", "weekday", (F.col("total") / F.col("n")).alias("usual"), mean.alias("mean")).withColumn(
        "share", F.when((F.col("usual") > 0) & (F.col("mean") > 0), F.col("usual") / F.col("mean")))
    known = past.withColumn("weekday", F.weekday("date")).join(profile, ["section_id", "weekday"], "left")
    # One number for all sections: too few holidays fall on the weekdays of a single one.
    sold, expected = known.where("holiday and usual > 0").agg(F.sum("sales"), F.sum("usual")).first()
    lift = round(sold / expected, 4) if expected and sold > 0 else 1.0

    def on(holiday: str) -> Column:
        return F.when(F.col(holiday), lift).otherwise(1.0)

    share = F.coalesce("share", F.lit(1.0))
    level = known.where(F.col("age") < LEVEL_DAYS).groupBy("section_id").agg(
        F.median(F.col("sales") / share / on("holiday")).alias("level"))
    dates = F.sequence(F.lit(first_date), F.lit(first_date + dt.timedelta(days=horizon - 1)))
    coming = level.select("section_id", "level", F.explode(dates).alias("date")).withColumn("weekday", F.weekday("date")).join(
        free.withColumn("holiday", F.lit(True)), "date", "left").fillna(False, ["holiday"])
    expected = coming.join(profile, ["section_id", "weekday"], "left").select(
        "section_id", "date", F.greatest(F.lit(0.0), F.col("level") * share * on("holiday")).alias("forecast_yen"))
    return expected.join(daily, ["section_id", "date"], "left").select(
        "section_id", "date", "forecast_yen", F.col("sales").cast("double").alias("sales_yen"))
