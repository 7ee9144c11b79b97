"""Settings a stream takes at its first start.

A stateful stream keeps its state in as many partitions as
`spark.sql.shuffle.partitions` held when its checkpoint was created; later
restarts keep that number.  The KPI streams hold one row per week and store,
category or day, so a handful of partitions is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Queries started inside use `n` state partitions; the session setting is restored after."""
    if not n:
        yield
        return
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(n))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)
