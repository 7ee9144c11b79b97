"""CSV files as registers send them, loaded once each into a stored table of POS lines.

Encoding, line ends, quoting, column order and header spelling differ from file to file.
A file whose header can't be used is set aside and its records are not loaded.  Each load
writes a folder of its own and, when it is complete, the ids of its files; a load that was
stopped before is written again.
"""

from __future__ import annotations

import csv
import io
import string
import sys
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import REQUIRED_COLUMNS
from tillroll.session import finished_folders
from tillroll.sources.exports import CANONICAL_TYPES, type_pos_lines

COLUMNS = [name for name, _ in CANONICAL_TYPES]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def decoded(content: bytes) -> str:
    """UTF-8 with or without byte order mark, or Shift_JIS where that is invalid."""
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return content.decode("shift_jis", errors="replace")


def parsed_file(content: bytes, names: Mapping[str, str]) -> tuple[str | None, list[list[str | None]]]:
    """(problem, records): each record has the cells of COLUMNS as text, empty ones null.

    `names` gives the column that each header spelling in lower case stands for.
    """
    csv.field_size_limit(sys.maxsize)
    records = (r for r in csv.reader(io.StringIO(decoded(content), newline="")) if r)
    columns = [names.get(cell.strip().translate(_LOWER)) for cell in next(records, [])]
    known = [c for c in columns if c]
    if len(set(known)) < len(known):
        return "duplicate_columns", []
    if not set(REQUIRED_COLUMNS) <= set(known):
        return "missing_columns", []
    at = [columns.index(c) if c in known else None for c in COLUMNS]
    return None, [[r[i] or None if i is not None and i < len(r) else None for i in at] for r in records]


def file_records(files: DataFrame, header_names: DataFrame) -> DataFrame:
    """(file_id, record, problem) and the typed columns of a POS line: one row per record, or one per unusable file."""
    # A fixed list of a few dozen spellings.
    names = {r["header"].strip().translate(_LOWER): r["canonical"] for r in header_names.collect()}
    text = pa.schema([("file_id", pa.int64()), ("record", pa.int32()), ("problem", pa.string()),
                      *[(c, pa.string()) for c in COLUMNS]])
    # The parser travels with the task, so executors need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                problem, records = parsed_file(content.as_py(), names)
                rows = [(file_id, None, problem, *[None] * len(COLUMNS))] if problem else [
                    (file_id, i, None, *cells) for i, cells in enumerate(records, 1)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, field.type) for values, field in zip(zip(*rows), text)], schema=text)

    cells = files.select(F.col("file_id").cast("long"), "content").mapInArrow(
        run, "file_id long, record int, problem string, " + ", ".join(f"{c} string" for c in COLUMNS))
    return type_pos_lines(cells, keep=("file_id", "record", "problem")).select("file_id", "record", "problem", *COLUMNS)


def _loads(spark: SparkSession, table_dir: str) -> list[int]:
    return sorted(finished_folders(spark, f"{table_dir}/files").values())


def load_files(files: DataFrame, header_names: DataFrame, table_dir: str) -> None:
    """Add the files whose file_id is new: usable records to `lines`, unusable files to `problems`."""
    spark = files.sparkSession
    done = _loads(spark, table_dir)
    new = files
    if done:
        known = spark.read.parquet(*[f"{table_dir}/files/load={n}" for n in done])
        new = files.join(known, "file_id", "left_anti")
    load = 1 + max(done, default=0)
    state = F.when(F.col("problem").isNull(), "lines").otherwise("problems")
    file_records(new, header_names).withColumn("state", state).write.mode("overwrite").partitionBy("state").parquet(
        f"{table_dir}/records/load={load}")
    new.select("file_id").write.mode("overwrite").parquet(f"{table_dir}/files/load={load}")


def read_records(spark: SparkSession, table_dir: str, state: str | None = None) -> DataFrame:
    """All loaded records and unusable files, or only the `lines` or the `problems`."""
    types, root = ", ".join(f"{name} {kind}" for name, kind in CANONICAL_TYPES), f"{table_dir}/records"
    stored = spark.read.schema(f"file_id long, record int, problem string, {types}, state string, load int").option(
        "basePath", root).parquet(*[f"{root}/load={n}" for n in _loads(spark, table_dir)])
    return (stored.where(F.col("state") == state) if state else stored).drop("state", "load")
