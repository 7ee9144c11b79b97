"""Store spreadsheet exports (.xlsx) read in parallel into canonical POS lines.

Stores send one workbook per register export.  A folder of them is listed by
Spark's `binaryFile` source, which packs files into tasks by size
(`spark.sql.files.maxPartitionBytes`), so thousands of workbooks are read by
all executors at once and no task holds more than about one partition's worth
of files.  Each task unpacks its workbooks with `mapInArrow`: the first sheet's
cell values come out as text under the header row's names, with the workbook's
file name and the sheet row of every line.  Mapping and typing are then the
same Spark expressions as for any other register export.

Only cell values are read; styles, formulas and other sheets are ignored.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from tillroll.sources.exports import DEFAULT_SOURCE_SYSTEM, column_mapping, map_columns, type_pos_lines

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"^([A-Z]+)")


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as `C7` or `AB12`."""
    n = 0
    for ch in _CELL_REF.match(ref).group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _string_item(item: ET.Element) -> str:
    """Text of a string item: its own `t` and its rich-text runs' `t`, never phonetic (`rPh`) readings."""
    parts = [t.text or "" for t in item.findall(f"{_MAIN}t")]
    parts += [t.text or "" for t in item.findall(f"{_MAIN}r/{_MAIN}t")]
    return "".join(parts)


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_string_item(si) for si in root.iter(f"{_MAIN}si")]


def _uses_1904_dates(z: zipfile.ZipFile) -> bool:
    """True when the workbook counts date serials from 1904-01-01 instead of 1899-12-30."""
    props = ET.fromstring(z.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
    return props is not None and props.get("date1904", "").lower() in ("1", "true")


def _first_sheet(z: zipfile.ZipFile) -> str:
    """Path of the workbook's first sheet, through the workbook's relationships."""
    sheet = ET.fromstring(z.read("xl/workbook.xml")).find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(_DOC_REL) if sheet is not None else None
    if rid and "xl/_rels/workbook.xml.rels" in z.namelist():
        for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    return "xl/worksheets/sheet1.xml"


def _cell_text(cell: ET.Element, strings: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        item = cell.find(f"{_MAIN}is")
        return _string_item(item) if item is not None else None
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    return v.text


def workbook_uses_1904_dates(content: bytes) -> bool:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        return _uses_1904_dates(z)


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """(sheet row, {column index: text}) for each non-empty row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        sheet = z.read(_first_sheet(z))
    row_no = 0
    for _, elem in ET.iterparse(io.BytesIO(sheet)):
        if elem.tag != f"{_MAIN}row":
            continue
        row_no = int(elem.get("r") or row_no + 1)
        cells = {}
        for i, c in enumerate(elem.iter(f"{_MAIN}c")):
            text = _cell_text(c, strings)
            if text is not None:
                cells[_column_index(c.get("r")) if c.get("r") else i] = text
        elem.clear()
        if cells:
            yield row_no, cells


def _workbook_batch(path: str, content: bytes, headers: list[str]) -> pa.RecordBatch:
    """The data rows of one workbook under the wanted headers; absent headers stay null."""
    columns: dict[str, list] = {h: [] for h in headers}
    rows: list[int] = []
    position: dict[str, int] = {}
    header_seen = False
    for row_no, cells in sheet_rows(content):
        if not header_seen:
            names = {text: i for i, text in cells.items()}
            position = {h: names[h] for h in headers if h in names}
            header_seen = True
            continue
        for h in headers:
            columns[h].append(cells.get(position[h]) if h in position else None)
        rows.append(row_no)
    arrays = [pa.array(columns[h], pa.string()) for h in headers]
    arrays += [
        pa.array([posixpath.basename(path)] * len(rows), pa.string()),
        pa.array(rows, pa.int32()),
        pa.array([workbook_uses_1904_dates(content)] * len(rows), pa.bool_()),
    ]
    return pa.RecordBatch.from_arrays(arrays, names=[*headers, "file_name", "sheet_row", "date1904"])


_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _workbook_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    return (reader.format("binaryFile").schema(_FILE_SCHEMA).option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(folder).select("path", "content"))


def workbook_cells(files: DataFrame, headers: list[str]) -> DataFrame:
    """Text cells under `headers` for every data row of every workbook in `files` (path, content).

    Besides the cells, each row carries its workbook's `file_name`, its
    `sheet_row` and `date1904`, the workbook's date system for serial times.
    """
    schema = StructType(
        [StructField(h, StringType()) for h in headers]
        + [StructField("file_name", StringType()), StructField("sheet_row", IntegerType()),
           StructField("date1904", BooleanType())]
    )

    # The parser travels with the task, so executors need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                yield _workbook_batch(path, content, headers)

    return files.mapInArrow(parse, schema)


def _typed(files: DataFrame, column_map: DataFrame, source_system: str) -> DataFrame:
    mapping = column_mapping(column_map, source_system)
    return type_pos_lines(map_columns(workbook_cells(files, sorted(mapping)), mapping), serial_1904="date1904")


def read_workbooks(spark: SparkSession, folder: str, column_map: DataFrame,
                   source_system: str = DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """Typed canonical POS lines of every workbook, with `file_name` and `sheet_row`."""
    return _typed(_workbook_files(spark.read, folder), column_map, source_system)


def load_new_workbooks(spark: SparkSession, folder: str, column_map: DataFrame, table_path: str, checkpoint: str,
                       source_system: str = DEFAULT_SOURCE_SYSTEM, files_per_batch: int = 1000,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append the POS lines of workbooks that have arrived since the last run to the table at `table_path`.

    The checkpoint remembers the files read, so each workbook is read once, and a run that
    was stopped goes on where it was.  By default the query ends when no new file is left.
    """
    files = _workbook_files(spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder)
    return (_typed(files, column_map, source_system).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start(table_path))
