from datetime import datetime

from pyspark.sql import functions as F

from tillroll.functions.columns import with_time_fields


def test_iso_week_fields_at_year_edges(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 12, 29, 0, 0),), (datetime(2027, 1, 1, 23, 59),), (datetime(2026, 1, 4, 23, 59),), (None,)],
        "datetime timestamp_ntz",
    )
    rows = with_time_fields(df).orderBy(F.col("datetime").asc_nulls_last()).collect()
    assert [(r.iso_year, r.iso_week, r.week_label) for r in rows] == [
        (2026, 1, "2026-W01"),
        (2026, 1, "2026-W01"),
        (2026, 53, "2026-W53"),
        (None, None, None),
    ]
    assert rows[0].date.isoformat() == "2025-12-29"
