"""Weekly and daily KPI tables kept current from a stream of POS lines.

Each stream is a stateful aggregation of the exact partial sums (integers, so
totals do not depend on batch boundaries) per report key.  The state holds one
row per key, i.e. per week and store, week and category, or day: it grows with
the calendar, not with the lines, so no watermark is needed and a line that
arrives weeks late still updates its own week.  Every micro-batch stores the new
totals of the keys it changed, and the latest of each key make up the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import KPI_COLUMNS, kpi_finals, kpi_partials, with_time_fields
from tillroll.functions.sizing import checked_broadcast
from tillroll.operators.enrich import assert_unique
from tillroll.operators.kpis import rank_by_sales
from tillroll.streaming.batches import read_current, write_batch
from tillroll.streaming.settings import state_partitions

WEEKLY_SUMMARY_KEYS = ["week_label"]
STORE_KEYS = ["week_label", "store"]
DEPT_CATEGORY_KEYS = ["week_label", "department", "category"]
DAILY_KEYS = ["week_label", "date"]

STORE_RANKING_COLUMNS = ["week_label", "store", "sales_yen", "gross_profit", "gross_margin", "sales_rank"]


def running_kpis(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Streaming aggregate: the six KPIs per key over every line seen so far.

    Lines with a null key part (such as an unreadable time) belong to no row.
    """
    keys = list(keys)
    timed = with_time_fields(lines)
    present = timed.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    return present.groupBy(*keys).agg(*kpi_partials(lines.columns)).select(*keys, *kpi_finals())


def start_upsert_stream(rows: DataFrame, table_path: str, checkpoint: str, keys: Sequence[str],
                        trigger: dict | None = None, prepare: Callable[[DataFrame], DataFrame] | None = None,
                        name: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Starts `rows` (a streaming aggregate) in update mode, storing the changed totals of each batch.

    `trigger` takes `DataStreamWriter.trigger` arguments, e.g.
    `{"availableNow": True}` for a catch-up run or `{"processingTime": "1 minute"}`.
    `partitions` sets the number of state partitions of a new checkpoint.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(prepare(batch) if prepare is not None else batch, table_path, keys, batch_id)

    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
    if name:
        writer = writer.queryName(name)
    with state_partitions(rows.sparkSession, partitions):
        return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def start_weekly_summary(lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                         partitions: int | None = None):
    return start_upsert_stream(running_kpis(lines, WEEKLY_SUMMARY_KEYS), table_path, checkpoint,
                               WEEKLY_SUMMARY_KEYS, trigger=trigger, partitions=partitions)


def start_weekly_store_kpis(lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                            partitions: int | None = None):
    return start_upsert_stream(running_kpis(lines, STORE_KEYS), table_path, checkpoint, STORE_KEYS, trigger=trigger,
                               partitions=partitions)


def start_dept_category_kpis(lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                             partitions: int | None = None):
    return start_upsert_stream(running_kpis(lines, DEPT_CATEGORY_KEYS), table_path, checkpoint,
                               DEPT_CATEGORY_KEYS, trigger=trigger, partitions=partitions)


def start_store_ranking(lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                        partitions: int | None = None):
    """Weekly store totals, which `read_store_ranking` ranks over all stores of a week as they then stand."""
    return start_weekly_store_kpis(lines, table_path, checkpoint, trigger, partitions)


def start_daily_kpis(lines: DataFrame, calendar: DataFrame, table_path: str, checkpoint: str,
                     trigger: dict | None = None, partitions: int | None = None):
    """Daily KPIs with the calendar's holiday flag and name, stored for each changed day.

    The calendar is a static dimension: it is checked for repeated dates once,
    and joined to each batch's changed days, which are few rows.
    """
    assert_unique(calendar, ["date"], "holiday calendar")
    cal = calendar.select(
        F.col("date").alias("_cal_date"),
        F.col("is_holiday").cast("int").alias("_cal_flag"),
        F.col("holiday_name").alias("_cal_name"),
    )

    def with_calendar(days: DataFrame) -> DataFrame:
        joined = days.join(checked_broadcast(cal), F.col("date") == F.col("_cal_date"), "left")
        return joined.select(
            *days.columns,
            F.coalesce(F.col("_cal_flag"), F.lit(0)).cast("int").alias("is_holiday"),
            F.col("_cal_name").alias("holiday_name"),
        )

    return start_upsert_stream(running_kpis(lines, DAILY_KEYS), table_path, checkpoint, DAILY_KEYS,
                               trigger=trigger, prepare=with_calendar, partitions=partitions)


def read_kpi_table(spark: SparkSession, table_path: str, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """The stored table of a KPI stream, with its keys first."""
    return read_current(spark, table_path, keys).select(*keys, *KPI_COLUMNS, *extra)


def read_daily_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_kpi_table(spark, table_path, DAILY_KEYS, ["is_holiday", "holiday_name"])


def read_store_ranking(spark: SparkSession, table_path: str) -> DataFrame:
    return rank_by_sales(read_current(spark, table_path, STORE_KEYS)).select(*STORE_RANKING_COLUMNS)
