"""Intermediate tables of the text operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_dir

# A broadcast of document ids or small lists stays under these bounds; beyond them the join shuffles.
MAX_ROWS = 200_000
MAX_BYTES = 16 * 1024 * 1024
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet and read back.

    Later steps read the stored rows instead of computing them again, and a lost
    executor loses nothing, because the files lie in shared storage.  What the write
    shuffled is removed from the executors' disks at once, since nothing reads it again.
    """
    path, conf = run_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_small(df: DataFrame) -> bool:
    """Whether `df`, measured, may be broadcast.  It should be a stored table, since it is read once more."""
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    rows, total = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= MAX_ROWS and total <= MAX_BYTES


def small_side(df: DataFrame) -> DataFrame:
    """The smaller side of a join: broadcast when measured to be small, else shuffled."""
    return F.broadcast(df) if is_small(df) else df
