"""Raw register exports ingested as a stream of files into typed POS lines.

The mapping and typing are the batch ones, applied per micro-batch; the file
sink records each batch's files in its own log, so a restart neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.exports import DEFAULT_SOURCE_SYSTEM, read_pos


def start_read_pos(exports: DataFrame, column_map: DataFrame, table_path: str, checkpoint: str,
                   trigger: dict | None = None, source_system: str = DEFAULT_SOURCE_SYSTEM) -> StreamingQuery:
    """Appends the typed POS lines of every landed export file to the table at `table_path`."""
    typed = read_pos(exports, column_map, source_system)
    return (
        typed.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start(table_path)
    )
