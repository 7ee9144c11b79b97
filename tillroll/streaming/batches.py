"""Tables that streams write: one folder per micro-batch, never changed afterwards.

A batch that is replayed after a stop writes its own folder again and touches no other, so
no stop can lose or double a row.  Readers skip folders whose write didn't finish.
Where a batch carries new totals of the keys it changed, the latest row of each key
counts; every hundredth batch stores all current rows, so that older folders needn't be
read any more.  They are kept, and may be removed by the storage's own retention rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import finished_folders

SNAPSHOT_EVERY = 100
_BATCH = "_batch"


def has_batches(spark: SparkSession, path: str) -> bool:
    return bool(finished_folders(spark, path))


def read_current(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The latest row of each key, from batches lower than `before` if given.  Null key parts match each other."""
    found = {n: b for n, b in finished_folders(spark, path).items() if before is None or b < before}
    if not found:
        raise FileNotFoundError(f"no finished batch at {path}")
    start = max((b for n, b in found.items() if n.startswith("snapshot=")), default=-1)
    current = [n for n, b in found.items() if b > start or n == f"snapshot={start}"]
    rows = spark.read.parquet(*[f"{path}/{n}" for n in current])
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), _BATCH).alias("_row"))
    # Without keys there is one row; a table without rows then has none.
    return latest.where("_row is not null").select(*keys, "_row.*")


def write_batch(rows: DataFrame, path: str, keys: Sequence[str], batch_id: int) -> None:
    """Store the rows of one micro-batch: the present totals of the `keys` it changed."""
    rows, kind = rows.withColumn(_BATCH, F.lit(batch_id).cast("long")), "batch"
    if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1 and has_batches(rows.sparkSession, path):
        kind, values = "snapshot", [c for c in rows.columns if c not in keys]
        both = read_current(rows.sparkSession, path, keys, before=batch_id).unionByName(rows)
        rows = both.groupBy(*keys).agg(F.max_by(F.struct(*values), _BATCH).alias("_row")).select(*keys, "_row.*")
    rows.write.mode("overwrite").parquet(f"{path}/{kind}={batch_id}")


def add_key_counts(increments: DataFrame, path: str, keys: Sequence[str], batch_id: int) -> None:
    """Add a batch's line counts `n` per key and `date`, and keep the running number of lines with a repeated key.

    Counts lie in `<path>/keys/date=<day>/batch=<batch>`.  Only the days that the batch has
    lines for are read to find the keys seen before, and only batches before this one.
    """
    spark = increments.sparkSession
    increments = increments.select(*keys, "date", "n").persist()
    try:
        # The days of a load: a short list.
        days = [r[0] for r in increments.select("date").distinct().collect()]
        files, root = spark._jvm.org.apache.hadoop.fs, f"{path}/keys"
        system = files.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        folders = [f"{root}/date={d or '__HIVE_DEFAULT_PARTITION__'}" for d in days]
        folders = [f for f in folders if system.exists(files.Path(f))]
        seen = increments.withColumn("old", F.lit(0).cast("long"))
        if folders:
            stored = spark.read.schema(increments.drop("date").schema.add("batch", "long")).option(
                "basePath", root).parquet(*folders).where(F.col("batch") < batch_id)
            seen = seen.drop("date").unionByName(stored.select(*keys, F.lit(0).cast("long").alias("n"), F.col("n").alias("old")))
        old, new = F.col("old"), F.col("old") + F.col("n")
        counted = seen.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("old").alias("old")).where("n > 0")
        added = counted.agg(F.coalesce(F.sum(F.when(new > 1, new).otherwise(0) - F.when(old > 1, old).otherwise(0)),
                                       F.lit(0))).first()[0]
        # A replay has the same lines, so it replaces the same folders.
        increments.withColumn("batch", F.lit(batch_id)).hint("rebalance", "date").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("date", "batch").parquet(root)
        before = repeated_lines(spark, path, batch_id)
        write_batch(spark.createDataFrame([(before + added,)], "repeated long"), f"{path}/repeated", [], batch_id)
    finally:
        increments.unpersist()


def repeated_lines(spark: SparkSession, path: str, before: int | None = None) -> int:
    """Lines whose key other lines have too, as of the latest batch."""
    folders = finished_folders(spark, f"{path}/repeated").values()
    if not [b for b in folders if before is None or b < before]:
        return 0
    return read_current(spark, f"{path}/repeated", [], before).first()["repeated"]
