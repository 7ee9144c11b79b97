"""Rare input that once gave wrong results, on rows made up for the tests."""

import glob

import pytest
from pyspark.sql import functions as F

from tests.rows import frame, line
from tillroll.functions.columns import with_time_fields
from tillroll.operators import enrich
from tillroll.plans import jobs
from tillroll.plans.rerun import rerun_changed_weeks
from tillroll.session import run_dir
from tillroll.sources import exports


@pytest.mark.parametrize("text, readable", [
    ("2026-01-05 23:59:59", True), ("2026-01-05 23:59:60", False), ("2958465", True), ("2958466", False)])
def test_sale_times_end_at_second_59_and_in_the_year_9999(spark, text, readable):
    found = spark.createDataFrame([(text,)], "t string").select(exports.parse_sale_time("t").isNotNull()).first()[0]
    assert found == readable


def test_category_without_products_takes_no_code(spark):
    rows = [("Food", "Fruit", 1, 1, 1), ("Food", "Empty", 0, 1, 2), ("Food", "Fish", 1, 1, 3)]
    hierarchy = spark.createDataFrame(
        rows, "department string, category string, item_count int, department_order int, category_order int")
    found = enrich.product_master(hierarchy).select("product_code", "category").collect()
    assert sorted(map(tuple, found)) == [("P000001", "Fruit"), ("P000002", "Fish")]


def test_transaction_key_keeps_the_wall_clock(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        orders = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 02:30:00' AS ordered_at, 7L AS store_id, 4L AS ordinal")
        assert orders.select(enrich.transaction_key()).first()[0] == "T202603080230_7_000001"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_findings_of_a_week_without_lines_are_not_those_of_another_week(spark, tmp_path):
    frame(spark, [line(1, "2026-01-05 10:00:00", qty=-1)]).write.parquet(str(tmp_path / "pos_lines.parquet"))
    found = jobs.quality_report_week(spark, str(tmp_path), "2031-W05").collect()
    assert [(r.week_label, r.check) for r in found] == [("2031-W05", "ok")]


def test_rerun_replaces_a_changed_week_whose_stores_are_all_null(spark):
    out = run_dir(spark, "test_rerun")
    first = [line(1, "2026-01-05 10:00:00", loaded="2026-01-06 00:00:00"), line(2, "2026-01-12 10:00:00", loaded="2026-01-13 00:00:00")]
    rerun_changed_weeks(spark, with_time_fields(frame(spark, first)), out, "2026-01-01 00:00:00")
    untouched = glob.glob(f"{out}/week_label=2026-W02/*.parquet")
    second = [first[0], line(2, "2026-01-12 10:00:00", store=None, loaded="2026-02-01 00:00:00")]
    found = rerun_changed_weeks(spark, with_time_fields(frame(spark, second)), out, "2026-01-20 00:00:00")
    assert found.count() == 0
    assert glob.glob(f"{out}/week_label=2026-W02/*.parquet") == untouched
    assert spark.read.parquet(out).where(F.col("week_label") == "2026-W03").count() == 0
