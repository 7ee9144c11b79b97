"""Broadcasting only what is proven small.

A broadcast copies a table to every executor, so it is safe only when its size
is known.  `checked_broadcast` measures the table first, rows and bytes in one
aggregate (for a stored dimension a quick scan of a few columns), and falls
back to a shuffle join when either bound is exceeded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Dimensions up to this many rows and bytes are broadcast; larger ones are shuffle-joined.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of a row: the length of every text or binary value, 8 for any other value."""
    parts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0)))
        else:
            parts.append(F.lit(8))
    return sum(parts[1:], parts[0]) if parts else F.lit(0)


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of `df`, computed in one aggregate."""
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(_row_bytes(df)), F.lit(0)).alias("bytes")).first()
    return int(row["rows"]), int(row["bytes"])


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """`broadcast(df)` when it is within both bounds, else `df` unchanged."""
    rows, size = measured_size(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def materialized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """For a derived aggregate: store it once, then broadcast it if small.

    The aggregate is written with a reliable checkpoint (in the shared
    checkpoint folder), so measuring it and joining it read the stored result
    instead of recomputing it from the lines.
    """
    from tillroll.session import shared_dir

    shared_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return checked_broadcast(stored, max_rows)
