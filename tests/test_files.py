"""Round trips through files: CSV register exports in, CSV report tables out."""

from tests.conftest import SF001, assert_same_rows
from tillroll.plans import jobs
from tillroll.session import read_table, run_dir
from tillroll.sources import exports

COLUMN_MAP = [("register_export_v2", "datetime", "sold_at"), ("register_export_v2", "store", "shop_name"),
              ("register_export_v2", "sales_yen", "amount"), ("register_export_v2", "qty", "units")]


def test_csv_exports_in_shift_jis_read_like_text_cells(spark):
    folder = run_dir(spark, "test_csv")
    # Made-up register rows, written as a Shift_JIS CSV file.
    text = "sold_at,shop_name,amount,units\r\n2026/1/5 9:00,本店,\"1,200\",2\r\n####,駅前店,n/a,\r\n"
    with open(f"{folder}/store_1.csv", "wb") as f:
        f.write(text.encode("shift_jis"))
    column_map = spark.createDataFrame(COLUMN_MAP, "source_system string, canonical string, actual string")
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    try:
        got = exports.read_pos_files(spark, folder, column_map, encoding="Shift_JIS").orderBy("store").collect()
    finally:
        spark.conf.unset("spark.sql.legacy.javaCharsets")
    assert [(r.store, r.sales_yen, r.qty, r.file_name) for r in got] == [
        ("本店", 1200, 2, "store_1.csv"), ("駅前店", None, None, "store_1.csv")]
    assert got[0].datetime.isoformat() == "2026-01-05T09:00:00" and got[1].datetime is None


def test_export_table_written_as_csv_reads_back_the_same(spark):
    folder = run_dir(spark, "test_csv")
    raw = read_table(spark, SF001, "pos_exports")
    raw.write.option("header", "true").csv(f"{folder}/exports")
    column_map = read_table(spark, SF001, "column_map")
    back = exports.read_pos_files(spark, f"{folder}/exports", column_map).drop("file_name")
    assert_same_rows(back.collect(), jobs.read_pos(spark, SF001).drop("file_name").collect())
