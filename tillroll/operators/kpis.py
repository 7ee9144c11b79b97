"""Sales and margin KPIs at every grain of the weekly report.

Each function takes POS lines (with `week_label` / `date` already derived, see
`tillroll.functions.columns.with_time_fields`) and returns a small aggregate.
Aggregation is hash-partial on the map side, so a hot store or category costs
one partial row per task, not a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import kpi_finals, kpi_partials


def kpis(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The six KPIs for any grouping; lines with a null in any key drop out."""
    keys = list(keys)
    present = lines.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))) if keys else lines
    agg = present.groupBy(*keys).agg(*kpi_partials(lines.columns))
    return agg.select(*keys, *kpi_finals())


def weekly_summary(lines: DataFrame) -> DataFrame:
    """One row per ISO week over all its lines, null store or category included."""
    return kpis(lines, ["week_label"])


def store_kpis(lines: DataFrame) -> DataFrame:
    return kpis(lines, ["week_label", "store"])


def dept_category_kpis(lines: DataFrame) -> DataFrame:
    return kpis(lines, ["week_label", "department", "category"])


def daily_kpis(lines: DataFrame) -> DataFrame:
    """One row per date with lines; `week_label` is a function of the date."""
    return kpis(lines, ["week_label", "date"])


def holiday_columns(columns: Sequence[str]) -> list:
    """Daily holiday flag and name aggregates for whichever inputs exist.

    The flag is the day's greatest.  The name is the least non-empty name in
    binary order, which is independent of the input row order and so gives
    the same answer on any partitioning.
    """
    out = []
    if "is_holiday" in columns:
        out.append(F.max("is_holiday").cast("int").alias("is_holiday"))
    if "holiday_name" in columns:
        out.append(F.min(F.nullif(F.col("holiday_name"), F.lit(""))).alias("holiday_name"))
    return out


def sums_by_holiday_name(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partial KPI sums per `keys` and holiday name, small enough to be grouped again.

    Spark sorts its input to take the least of a text column.  With the name as a
    grouping key the lines are hashed, and only these few rows are sorted.
    """
    columns = lines.columns
    flag = [F.max("is_holiday").alias("is_holiday")] if "is_holiday" in columns else []
    name = ["holiday_name"] if "holiday_name" in columns else []
    return lines.groupBy(*keys, *name).agg(*kpi_partials(columns), *flag)


def summed_again(columns: Sequence[str]) -> list:
    """Totals of the partial sums, and the holiday columns, for a coarser grouping."""
    return [F.sum(c).alias(c) for c in columns if c.startswith("_")] + holiday_columns(columns)


def daily_holiday_flag(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("date").isNotNull()).groupBy("date").agg(F.max("is_holiday").cast("int").alias("is_holiday"))


def daily_holiday_name(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("date").isNotNull()).select("date", "holiday_name").distinct().groupBy("date").agg(
        F.min(F.nullif(F.col("holiday_name"), F.lit(""))).alias("holiday_name")
    )


def daily_trend(lines: DataFrame) -> DataFrame:
    """Daily KPIs with the day's holiday flag and name, folded into one aggregate.

    The flag and name share the daily grouping keys, so they are computed in
    the same pass instead of being joined back on.  A missing holiday column
    gives no output column.
    """
    present = lines.where(F.col("date").isNotNull())
    by_name = sums_by_holiday_name(present, ["week_label", "date"])
    agg = by_name.groupBy("week_label", "date").agg(*summed_again(by_name.columns))
    extra = [c for c in ("is_holiday", "holiday_name") if c in agg.columns]
    return agg.select("week_label", "date", *kpi_finals(), *extra)


def rank_by_sales(store_rows: DataFrame, partition: Sequence[str] = ("week_label",)) -> DataFrame:
    """Adds `sales_rank`: dense rank by sales descending within each partition.

    The window runs over aggregated rows (weeks x stores), never over lines.
    """
    w = Window.partitionBy(*partition).orderBy(F.desc("sales_yen"))
    return store_rows.withColumn("sales_rank", F.dense_rank().over(w).cast("int"))


def store_ranking(lines: DataFrame) -> DataFrame:
    """Store KPIs ranked by sales within each week present in `lines`."""
    return rank_by_sales(store_kpis(lines))
