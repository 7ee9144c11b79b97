"""Streaming sources: landed POS lines and raw register exports, with explicit schemas.

A streaming file source never infers a schema from the files it has not seen
yet, so every stream declares it.  Files are taken oldest first, so a folder
that receives one file set per load is read in load order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Stored POS lines, as loaded into the warehouse.
POS_LINE_SCHEMA = (
    "line_id BIGINT, datetime TIMESTAMP_NTZ, store STRING, transaction_id STRING, department STRING, "
    "category STRING, product_code STRING, product_name STRING, qty BIGINT, sales_yen BIGINT, cost_yen BIGINT, "
    "discount_yen BIGINT, customer_id STRING, is_holiday INT, holiday_name STRING, loaded_at TIMESTAMP_NTZ, "
    "source_file STRING"
)

# Raw exports of the `register_export_v2` registers: every cell is text.
REGISTER_EXPORT_SCHEMA = (
    "export_row_id BIGINT, file_name STRING, sheet_row INT, sold_at STRING, shop_name STRING, dept_name STRING, "
    "cat_name STRING, item_cd STRING, item_nm STRING, units STRING, amount STRING, cost_amt STRING, "
    "disc_amt STRING, receipt_no STRING, member_no STRING, hol_flag STRING, hol_name STRING"
)


def landed_files(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in `folder`, as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def pos_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return landed_files(spark, folder, POS_LINE_SCHEMA, files_per_batch)


def export_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                  schema: str = REGISTER_EXPORT_SCHEMA) -> DataFrame:
    return landed_files(spark, folder, schema, files_per_batch)
