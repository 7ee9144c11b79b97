"""Rerunning only the weeks that late-arriving lines have changed.

Lines arrive up to three weeks after the sale.  Instead of rebuilding every
stored week, this job finds the weeks holding lines loaded after a cut-off and
rewrites only those partitions of the stored weekly store table, from all
lines of those weeks, old and late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.kpis import rank_by_sales, store_kpis
from tillroll.operators.trends import rerun_weeks

STORE_TABLE_COLUMNS = ["week_label", "store", "sales_yen", "gross_profit", "gross_margin", "sales_rank"]


def changed_weeks(lines: DataFrame, since: str) -> list[str]:
    """Labels of weeks with a line loaded strictly after `since` (one row per week)."""
    return sorted(r["week_label"] for r in rerun_weeks(lines, since).select("week_label").collect())


def store_table(lines: DataFrame) -> DataFrame:
    return rank_by_sales(store_kpis(lines)).select(*STORE_TABLE_COLUMNS)


def write_store_weeks(table: DataFrame, out_dir: str, weeks: list[str]) -> None:
    """Replaces the partitions of `weeks`, leaving the others alone; a week without stores becomes empty."""
    (
        table.hint("rebalance", "week_label")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week_label")
        .parquet(out_dir)
    )
    present = {r[0] for r in table.select("week_label").distinct().collect()}
    empty = table.limit(0).drop("week_label").coalesce(1)
    for week in sorted(set(weeks) - present):
        empty.write.mode("overwrite").parquet(f"{out_dir}/week_label={week}")


def rerun_changed_weeks(spark: SparkSession, lines: DataFrame, out_dir: str, since: str) -> DataFrame:
    """Rewrites the store table's changed weeks and returns their stored rows.

    The changed weeks are a short list of labels, so the recompute filters the
    lines by literal week labels; on a week-partitioned fact table that reads
    only those folders.
    """
    weeks = changed_weeks(lines, since)
    if weeks:
        recomputed = store_table(lines.where(F.col("week_label").isin(weeks)))
        write_store_weeks(recomputed, out_dir, weeks)
        stored = spark.read.schema(recomputed.schema).option("basePath", out_dir).parquet(out_dir)
        stored = stored.withColumn("week_label", F.col("week_label").cast("string"))
        return stored.where(F.col("week_label").isin(weeks)).select(*STORE_TABLE_COLUMNS)
    return spark.createDataFrame(
        [], "week_label string, store string, sales_yen double, gross_profit double, gross_margin double, sales_rank int"
    )
