"""Small hand-made POS lines for unit tests (made up for the tests)."""

from __future__ import annotations

from datetime import datetime

POS_SCHEMA = (
    "line_id BIGINT, datetime TIMESTAMP_NTZ, store STRING, transaction_id STRING, department STRING, "
    "category STRING, product_code STRING, product_name STRING, qty BIGINT, sales_yen BIGINT, cost_yen BIGINT, "
    "discount_yen BIGINT, customer_id STRING, is_holiday INT, holiday_name STRING, loaded_at TIMESTAMP_NTZ, "
    "source_file STRING"
)


def line(line_id, when, store="A", sales=100, cost=70, qty=1, discount=0, dept="D", cat="C", product="P000001",
         txn="T1", holiday=0, holiday_name=None, loaded=None):
    ts = datetime.fromisoformat(when) if when else None
    loaded_at = datetime.fromisoformat(loaded) if loaded else (ts or datetime(2026, 1, 1))
    return (line_id, ts, store, txn, dept, cat, product, "item", qty, sales, cost, discount, None, holiday,
            holiday_name, loaded_at, "f.csv")


def frame(spark, rows):
    return spark.createDataFrame(rows, POS_SCHEMA)
