"""CSV files of registers, made up for the tests: encodings, quoting, headers, and loading each file once."""

import os

import pytest

from tests.conftest import ODD, assert_same_rows
from tillroll.plans import jobs
from tillroll.session import run_dir
from tillroll.sources import register_files
from tillroll.sources.register_files import COLUMNS, load_files, parsed_file, read_records

NAMES = {"sold_at": "datetime", "店舗名": "store", "dept": "department", "cat": "category", "units": "qty",
         "amount": "sales_yen", "cost": "cost_yen", "name": "product_name", "item": "product_name"}
HEADER = "sold_at,店舗名,dept,cat,units,amount,cost"


def cells(record):
    return {c: v for c, v in zip(COLUMNS, record) if v is not None}


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "shift_jis"])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_encodings_quotes_and_header_spellings(encoding, end):
    text = end.join([' NAME ,"SOLD_AT",店舗名,Dept,cat,units,amount,cost,remarks',
                     '"a ""b"", c\r\nd",2026-01-05 10:00:00,本店,,C,"1,200",5,4,x', "short,2026/1/5 9:00", ""])
    problem, records = parsed_file(text.encode(encoding), NAMES)
    assert problem is None
    assert [cells(r) for r in records] == [
        {"product_name": 'a "b", c\r\nd', "datetime": "2026-01-05 10:00:00", "store": "本店", "category": "C",
         "qty": "1,200", "sales_yen": "5", "cost_yen": "4"},
        {"product_name": "short", "datetime": "2026/1/5 9:00"}]


@pytest.mark.parametrize("header, problem", [
    (HEADER, None), (HEADER + ",name,item", "duplicate_columns"), (HEADER + ",x,x", None), ("sold_at,sold_at", "duplicate_columns"),
    (HEADER.replace("cost", "costs"), "missing_columns"), ("", "missing_columns")])
def test_unusable_headers(header, problem):
    assert parsed_file(f"{header}\n1,2".encode(), NAMES)[0] == problem


def _files(spark, ids):
    good = f"{HEADER}\n2026-01-05 10:00:00,A,D,C,1,n/a,70\n".encode()
    rows = [(i, bytearray(b"broken" if i % 3 == 0 else HEADER.encode() if i % 3 == 1 else good)) for i in ids]
    return spark.createDataFrame(rows, "file_id long, content binary")


def test_each_file_is_loaded_once_also_after_a_stop(spark, monkeypatch):
    path = f"{run_dir(spark, 'test_register_files')}/table"
    names = spark.createDataFrame(list(NAMES.items()), "header string, canonical string")
    load_files(_files(spark, range(4)), names, path)
    assert [(r.file_id, r.sales_yen, r.cost_yen) for r in read_records(spark, path, "lines").collect()] == [(2, None, 70)]
    real = register_files._loads

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(register_files, "finished_folders", stop)
        load_files(_files(spark, range(9)), names, path)
    load_files(_files(spark, range(9)), names, path)
    # A stop after the records were written, before the list of files: that load is written again.
    os.remove(f"{path}/files/load=2/_SUCCESS")
    assert real(spark, path) == [1]
    load_files(_files(spark, range(9)), names, path)
    load_files(_files(spark, range(9)), names, path)
    assert sorted(r.file_id for r in read_records(spark, path, "lines").collect()) == [2, 5, 8]
    problems = read_records(spark, path, "problems").collect()
    assert_same_rows([(r.file_id, r.problem) for r in problems], [(i, "missing_columns") for i in (0, 3, 6)])


def test_stored_files_with_all_their_records(spark):
    found = jobs.ingest_register_files(spark, ODD)
    per_file = {(r.file_id, r.problem): r["count"] for r in found.groupBy("file_id", "problem").count().collect()}
    files = spark.read.parquet(f"{ODD}/register_files.parquet").collect()
    assert {i for i, _ in per_file} == {r.file_id for r in files}
    assert found.where("problem is null and record is null").count() == 0
