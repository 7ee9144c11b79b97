"""The workbook reader on a small hand-built .xlsx (made up for the test)."""

import os
import zipfile

from tests.conftest import assert_same_rows
from tillroll.session import run_dir
from tillroll.sources.workbooks import load_new_workbooks, read_workbooks, sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Shared strings, a numeric serial time, an inline string with spaces, a gap column and a blank row.
SHEET = f"""<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="{MAIN}"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c></row>
<row r="2"><c r="A2"><v>46027.5</v></c><c r="B2" t="s"><v>3</v></c><c r="D2" t="inlineStr"><is><t xml:space="preserve"> 1,200 </t></is></c></row>
<row r="4"><c r="A4" t="inlineStr"><is><t>2026/1/5 9:00</t></is></c><c r="D4" t="inlineStr"><is><t>n/a</t></is></c></row>
</sheetData></worksheet>"""
STRINGS = f"""<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="{MAIN}"><si><t>sold_at</t></si><si><t>shop_name</t></si><si><t>amount</t></si>
<si><r><t>本店</t></r><r><t> East</t></r><rPh sb="0" eb="2"><t>ホンテン</t></rPh></si></sst>"""
WORKBOOK = f"""<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="{MAIN}" xmlns:r="{REL}"><workbookPr{{props}}/><sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/></Relationships>"""

COLUMN_MAP = [("register_export_v2", "datetime", "sold_at"), ("register_export_v2", "store", "shop_name"),
              ("register_export_v2", "sales_yen", "amount"), ("other", "qty", "units")]


def _xlsx(path, date1904=False):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK.format(props=' date1904="1"' if date1904 else ""))
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", STRINGS)
        z.writestr("xl/worksheets/data.xml", SHEET)


def test_sheet_rows_follow_relationships_and_shared_strings(tmp_path):
    _xlsx(tmp_path / "a.xlsx")
    rows = list(sheet_rows((tmp_path / "a.xlsx").read_bytes()))
    assert [r for r, _ in rows] == [1, 2, 4]
    assert rows[1][1] == {0: "46027.5", 1: "本店 East", 3: " 1,200 "}


def test_read_workbooks_types_cells_and_keeps_position(spark):
    folder = run_dir(spark, "test_workbooks")
    _xlsx(f"{folder}/store_a.xlsx")
    _xlsx(f"{folder}/store_b.xlsx", date1904=True)
    column_map = spark.createDataFrame(COLUMN_MAP, "source_system string, canonical string, actual string")
    got = read_workbooks(spark, folder, column_map).orderBy("file_name", "sheet_row").collect()
    assert [(r.file_name, r.sheet_row) for r in got] == [
        ("store_a.xlsx", 2), ("store_a.xlsx", 4), ("store_b.xlsx", 2), ("store_b.xlsx", 4)]
    first, second = got[0], got[1]
    assert (first.datetime.isoformat(), first.store, first.sales_yen) == ("2026-01-05T12:00:00", "本店 East", 1200)
    assert (second.datetime.isoformat(), second.store, second.sales_yen) == ("2026-01-05T09:00:00", None, None)
    # The same serial in a 1904-based workbook is 1,462 days later.
    assert got[2].datetime.isoformat() == "2030-01-06T12:00:00"


def test_a_second_run_reads_only_new_workbooks(spark):
    run = run_dir(spark, "test_workbooks")
    folder, table = f"{run}/inbox", f"{run}/lines"
    os.makedirs(folder)
    column_map = spark.createDataFrame(COLUMN_MAP, "source_system string, canonical string, actual string")
    _xlsx(f"{folder}/store_a.xlsx")
    counts = []
    for new in ("store_b.xlsx", "store_c.xlsx", None):
        query = load_new_workbooks(spark, folder, column_map, table, f"{run}/checkpoint", files_per_batch=1)
        query.awaitTermination()
        counts.append(sorted(r.file_name for r in spark.read.parquet(table).collect()))
        if new:
            _xlsx(f"{folder}/{new}")
    assert counts == [[f"store_{x}.xlsx" for x in names for _ in range(2)] for names in ("a", "ab", "abc")]
    expected = read_workbooks(spark, folder, column_map)
    assert_same_rows(spark.read.parquet(table).select(*expected.columns).collect(), expected.collect())
