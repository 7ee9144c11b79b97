"""The quality findings kept current while POS lines stream in.

Two streams share the source.  One keeps the summable rule counts (missing,
negative and cost-over-sales counts, and the row total) as a single running
row.  The other finds lines that repeat a key (transaction, time, product).
Those keys are as many as the lines, so they are no streaming state: each
micro-batch stores the counts of its own keys by sale date and compares them with
earlier batches of the same dates alone, since a repeated key falls on one date.
The findings come from the same rule logic as the batch report, so the two
cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import REQUIRED_COLUMNS
from tillroll.operators.quality import (
    FINDINGS_SCHEMA,
    duplicate_key,
    findings_from_counts,
    missing_required,
    rule_count_columns,
    schema_error,
)
from tillroll.streaming.batches import add_key_counts, has_batches, read_current, repeated_lines, write_batch
from tillroll.streaming.settings import state_partitions


def start_rule_counts(lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                      partitions: int | None = None) -> StreamingQuery:
    counts = lines.agg(*rule_count_columns(lines.columns, True, list(REQUIRED_COLUMNS)))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, [], batch_id)

    writer = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(store).trigger(**(trigger or {"processingTime": "1 minute"}))
    )
    with state_partitions(lines.sparkSession, partitions):
        return writer.start()


def start_duplicate_keys(lines: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery | None:
    """Running line count per duplicate key; None when lines carry no transaction id."""
    if "transaction_id" not in lines.columns:
        return None
    key = duplicate_key(lines.columns)

    def store(batch: DataFrame, batch_id: int) -> None:
        per_key = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        add_key_counts(per_key.withColumn("date", F.to_date("datetime")), table_path, key, batch_id)

    writer = (
        lines.select(*key).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        .foreachBatch(store).trigger(**(trigger or {"processingTime": "1 minute"}))
    )
    return writer.start()


def start_quality_streams(lines: DataFrame, counts_path: str, keys_path: str, checkpoint_root: str,
                          trigger: dict | None = None) -> list[StreamingQuery]:
    """Starts both streams; none when the lines lack a required column.

    The rule counts are one running row, kept in a single state partition.
    """
    if missing_required(lines.columns):
        return []
    queries = [start_rule_counts(lines, counts_path, f"{checkpoint_root}/rule_counts", trigger, partitions=1)]
    dup = start_duplicate_keys(lines, keys_path, f"{checkpoint_root}/duplicate_keys", trigger)
    if dup is not None:
        queries.append(dup)
    return queries


def current_findings(spark: SparkSession, columns: list[str], counts_path: str, keys_path: str) -> DataFrame:
    """The findings over every line the streams have taken in so far."""
    missing = missing_required(columns)
    if missing:
        return schema_error(spark, missing)
    required = list(REQUIRED_COLUMNS)
    has_dups = "transaction_id" in columns
    if not has_batches(spark, counts_path):
        if has_dups and repeated_lines(spark, keys_path):
            raise FileNotFoundError(f"the stream has read lines, but its rule counts are missing at {counts_path}")
        return spark.createDataFrame([("INFO", "ok", 0, "No finding.", "", 1)], FINDINGS_SCHEMA)
    repeated = repeated_lines(spark, keys_path) if has_dups else 0
    counts = read_current(spark, counts_path, []).withColumn("_dups", F.lit(repeated).cast("bigint"))
    return findings_from_counts(counts, columns, True, required, has_dups)
