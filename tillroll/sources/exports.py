"""Raw register exports: header mapping and cell typing.

Register exports arrive with every cell as text and with the register's own
headers.  `map_columns` renames headers to the canonical POS names by a column
map, and `type_pos_lines` turns text cells into typed values with explicit
parsers, so a bad cell becomes null (and is counted by the quality rules)
instead of failing the load or dropping its row.  All parsing is built-in
Spark expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Canonical POS columns produced from an export, in output order, with types.
CANONICAL_TYPES = [
    ("datetime", "timestamp_ntz"),
    ("store", "string"),
    ("department", "string"),
    ("category", "string"),
    ("product_code", "string"),
    ("product_name", "string"),
    ("qty", "bigint"),
    ("sales_yen", "bigint"),
    ("cost_yen", "bigint"),
    ("discount_yen", "bigint"),
    ("transaction_id", "string"),
    ("customer_id", "string"),
    ("is_holiday", "int"),
    ("holiday_name", "string"),
]

INTEGER_MEASURES = ["qty", "sales_yen", "cost_yen", "discount_yen"]

DEFAULT_SOURCE_SYSTEM = "register_export_v2"

# Largest accepted spreadsheet serial day: 9999-12-31.
_MAX_SERIAL_DAY = 2958465


class ColumnMapError(ValueError):
    """Raised when a column map would merge two columns into one name."""


def column_mapping(column_map: DataFrame, source_system: str = DEFAULT_SOURCE_SYSTEM) -> dict[str, str]:
    """`actual -> canonical` pairs of one source system.

    The column map is a fixed dimension of a few rows per system; it is read
    to the driver because the renames shape the plan itself.
    """
    rows = (
        column_map.where(F.col("source_system") == source_system)
        .select("actual", "canonical")
        .distinct()
        .collect()
    )
    mapping: dict[str, str] = {}
    for r in rows:
        if r["actual"] in mapping and mapping[r["actual"]] != r["canonical"]:
            raise ColumnMapError(f"header {r['actual']!r} is claimed by two canonical names")
        mapping[r["actual"]] = r["canonical"]
    return mapping


def rename_columns(columns: list[str], mapping: dict[str, str]) -> list[str]:
    """New names for `columns`; renames are simultaneous and case-sensitive.

    A mapping whose header is absent, or equal to its target, is skipped.  A
    rename onto a name that would then occur twice is an error.
    """
    claimed: dict[str, str] = {}
    for actual, canonical in mapping.items():
        if actual not in columns or actual == canonical:
            continue
        if canonical in claimed:
            raise ColumnMapError(f"headers {claimed[canonical]!r} and {actual!r} both map to {canonical!r}")
        claimed[canonical] = actual
    new = [mapping[c] if c in mapping and claimed.get(mapping[c]) == c else c for c in columns]
    dupes = {c for c in new if new.count(c) > 1}
    if dupes:
        raise ColumnMapError(f"renaming would duplicate column(s) {sorted(dupes)}")
    return new


def map_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Renames headers to canonical names, keeping every other column as is."""
    return df.toDF(*rename_columns(df.columns, mapping))


def parse_sale_time(text: str | Column, date1904: Column | None = None) -> Column:
    """Sale time from text, as TIMESTAMP_NTZ; anything unreadable is null.

    Accepted after trimming: `yyyy-MM-dd HH:mm:ss`; `yyyy/M/d H:mm` with
    optional leading zeros; or a spreadsheet serial, an unsigned decimal count
    of days since 1899-12-30 00:00 (since 1904-01-01 where `date1904` is
    true), rounded to the nearest second.  Impossible dates and seconds above 59 give null, the former through
    `try_make_timestamp_ntz`.
    """
    s = F.trim(F.col(text) if isinstance(text, str) else text)

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(s, pattern, i).cast("int")

    iso = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"
    slash = r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$"
    serial = r"^\d+(\.\d+)?$"
    iso_ts = F.try_make_timestamp_ntz(
        part(iso, 1), part(iso, 2), part(iso, 3), part(iso, 4), part(iso, 5), part(iso, 6).cast("decimal(16,6)")
    )
    slash_ts = F.try_make_timestamp_ntz(
        part(slash, 1), part(slash, 2), part(slash, 3), part(slash, 4), part(slash, 5), F.lit(0).cast("decimal(16,6)")
    )
    days = s.try_cast("decimal(30,12)")
    seconds = F.round(days * F.lit(86400), 0).cast("bigint")
    epoch = F.lit("1899-12-30 00:00:00").cast("timestamp_ntz")
    if date1904 is not None:
        epoch = F.when(date1904, F.lit("1904-01-01 00:00:00").cast("timestamp_ntz")).otherwise(epoch)
    serial_ts = F.timestamp_add("SECOND", seconds, epoch)
    return (
        F.when(s.rlike(iso), iso_ts)
        .when(s.rlike(slash), slash_ts)
        .when(s.rlike(serial) & (days < F.lit(_MAX_SERIAL_DAY + 1)), serial_ts)
        .cast("timestamp_ntz")
    )


def parse_integer(text: str | Column) -> Column:
    """Whole number from text such as `1200`, `1,200`, ` 1200 ` or `1200.0`.

    Thousands commas are removed, an optional minus and an optional fraction
    of zeros are allowed; anything else (`NaN`, `n/a`, blank) is null.
    """
    s = F.regexp_replace(F.trim(F.col(text) if isinstance(text, str) else text), ",", "")
    pattern = r"^-?\d+(\.0+)?$"
    whole = F.regexp_extract(s, r"^(-?\d+)", 1)
    return F.when(s.rlike(pattern), whole.try_cast("bigint")).cast("bigint")


def parse_flag(text: str | Column) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c == "1", F.lit(1)).when(c == "0", F.lit(0)).cast("int")


def type_pos_lines(mapped: DataFrame, keep: tuple[str, ...] = ("file_name", "sheet_row"),
                   serial_1904: str | None = None) -> DataFrame:
    """Typed canonical POS lines from text columns that already carry canonical names.

    Columns the export lacks are left out, so optional-column handling later
    branches on the schema exactly as for any other input.  `serial_1904`
    names a boolean column telling which rows count serial times from 1904.
    """
    exprs = []
    for name, typ in CANONICAL_TYPES:
        if name not in mapped.columns:
            continue
        c = F.col(name)
        if name == "datetime":
            e = parse_sale_time(c, F.col(serial_1904) if serial_1904 else None)
        elif name in INTEGER_MEASURES:
            e = parse_integer(c)
        elif name == "is_holiday":
            e = parse_flag(c)
        else:
            e = c.cast(typ)
        exprs.append(e.alias(name))
    kept = [F.col(c).cast("int").alias(c) if c == "sheet_row" else F.col(c) for c in keep if c in mapped.columns]
    return mapped.select(*exprs, *kept)


def read_pos(exports: DataFrame, column_map: DataFrame, source_system: str = DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """Raw register exports to typed canonical POS lines with their source position."""
    return type_pos_lines(map_columns(exports, column_mapping(column_map, source_system)))


def unreadable_cells(exports: DataFrame, column_map: DataFrame,
                     source_system: str = DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """Every cell whose text `read_pos` can't read as the time, number or flag it should be.

    One row per cell with its file, row, header and text as it came.  Empty and blank cells
    hold nothing that could be lost.
    """
    headers = {canonical: actual for actual, canonical in column_mapping(column_map, source_system).items()
               if actual in exports.columns}
    parsers = {"datetime": parse_sale_time, **dict.fromkeys(INTEGER_MEASURES, parse_integer), "is_holiday": parse_flag}
    cells = [F.when(F.col(headers[name]).rlike(r"(?U)\S") & parse(headers[name]).isNull(), F.struct(
        F.lit(name).alias("column"), F.lit(headers[name]).alias("header"), F.col(headers[name]).alias("text")))
        for name, parse in parsers.items() if name in headers]
    lost = F.filter(F.array(*cells), lambda cell: cell.isNotNull())
    return exports.select("export_row_id", "file_name", "sheet_row", F.explode(lost).alias("cell")).select(
        "export_row_id", "file_name", F.col("sheet_row").cast("int"), "cell.*")


def read_export_files(spark, path: str, fmt: str = "csv", encoding: str = "UTF-8") -> DataFrame:
    """Register export files as text columns under their own headers, with `file_name`.

    CSV is read with its header row and no type inference, so every cell stays
    text until `type_pos_lines` parses it.  `encoding` names the file's
    charset; charsets outside Spark's default list, such as Shift_JIS, need the
    session setting `spark.sql.legacy.javaCharsets=true`.  Parquet exports are
    read as they are.
    """
    if fmt == "csv":
        df = spark.read.option("header", "true").option("inferSchema", "false").option("encoding", encoding).csv(path)
    elif fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported export format {fmt!r}; use 'csv' or 'parquet'")
    if "file_name" not in df.columns:
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    return df


def read_pos_files(spark, path: str, column_map: DataFrame, source_system: str = DEFAULT_SOURCE_SYSTEM,
                   fmt: str = "csv", encoding: str = "UTF-8") -> DataFrame:
    """Register export files (CSV or Parquet) to typed canonical POS lines."""
    return read_pos(read_export_files(spark, path, fmt, encoding), column_map, source_system)


def parse_datetime(exports: DataFrame, text_col: str = "sold_at") -> DataFrame:
    """Each export row with its sale-time text and the parsed timestamp."""
    return exports.select("export_row_id", text_col, parse_sale_time(text_col).alias("datetime"))
