from pyspark.sql import functions as F

from tillroll.functions.sizing import checked_broadcast, measured_size


def _is_broadcast(df) -> bool:
    return "ResolvedHint (strategy=broadcast)" in df._jdf.queryExecution().analyzed().toString()


def test_size_counts_text_bytes_and_fixed_widths(spark):
    df = spark.createDataFrame([("ab", 1), ("日本", 2), (None, 3)], "name string, n bigint")
    assert measured_size(df) == (3, 2 + 6 + 0 + 3 * 8)


def test_broadcast_only_within_both_bounds(spark):
    small = spark.range(10).withColumn("name", F.lit("x"))
    assert _is_broadcast(checked_broadcast(small))
    assert not _is_broadcast(checked_broadcast(small, max_rows=5))
    assert not _is_broadcast(checked_broadcast(small, max_bytes=50))
