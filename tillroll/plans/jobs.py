"""Runnable jobs over a warehouse folder of Parquet tables.

Each job takes a SparkSession and the folder holding `pos_lines.parquet`,
`pos_exports.parquet`, `order_lines.parquet` and the masters, runs one piece of
the weekly sales-and-margin workflow, and returns its result as a DataFrame.
Jobs that store tables write below the session's shared checkpoint folder
(`spark.checkpoint.dir`), in a fresh folder per run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import with_time_fields, with_week_label
from tillroll.operators import assortment, cleaning, enrich, kpis, matching, outliers, quality, sections, trends, weeks
from tillroll.plans import report as rpt
from tillroll.plans import updates
from tillroll.session import read_table, run_dir
from tillroll.sources import exports, loads, register_files, tables

DEFAULT_TARGET_WEEK = "2026-W01"
DEFAULT_SINCE = "2026-03-01 00:00:00"
DEFAULT_FORECAST_FROM = "2025-12-01"
DEFAULT_GENERATED_AT = "2026-04-01 09:00:00"


def pos_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored POS lines with `date`, `iso_year`, `iso_week` and `week_label`."""
    return with_time_fields(read_table(spark, tables_dir, "pos_lines"))


def typed_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register exports mapped and typed into canonical POS lines."""
    return exports.read_pos(read_table(spark, tables_dir, "pos_exports"), read_table(spark, tables_dir, "column_map"))


# ---- time and weeks -------------------------------------------------------

def time_fields(spark, tables_dir):
    return pos_lines(spark, tables_dir).select("line_id", "datetime", "date", "iso_year", "iso_week", "week_label")


def available_weeks(spark, tables_dir):
    return weeks.available_weeks(pos_lines(spark, tables_dir))


def resolve_week(spark, tables_dir, target: str = ""):
    return weeks.resolved_week_frame(spark, weeks.resolve_week(pos_lines(spark, tables_dir), target))


def filter_week(spark, tables_dir, target: str = ""):
    raw = read_table(spark, tables_dir, "pos_lines")
    week = weeks.resolve_week(raw, target)
    return with_week_label(weeks.filter_week(raw, week))


# ---- KPIs -------------------------------------------------------------------

def kpis_by(spark, tables_dir, keys=("week_label", "store", "category")):
    return kpis.kpis(pos_lines(spark, tables_dir), list(keys))


def weekly_summary(spark, tables_dir):
    return kpis.weekly_summary(pos_lines(spark, tables_dir))


def store_kpis(spark, tables_dir):
    return kpis.store_kpis(pos_lines(spark, tables_dir))


def _latest_week_lines(spark, tables_dir, target: str = ""):
    lines = pos_lines(spark, tables_dir)
    week = weeks.resolve_week(lines, target)
    return weeks.filter_week(lines, week), week


def dept_category_kpis(spark, tables_dir):
    week_lines, _ = _latest_week_lines(spark, tables_dir)
    return kpis.dept_category_kpis(week_lines).orderBy(F.desc("sales_yen"), "department", "category")


def dept_category_kpis_all_weeks(spark, tables_dir):
    return kpis.dept_category_kpis(pos_lines(spark, tables_dir))


def daily_kpis(spark, tables_dir):
    return kpis.daily_kpis(pos_lines(spark, tables_dir))


def daily_holiday_flag(spark, tables_dir):
    return kpis.daily_holiday_flag(pos_lines(spark, tables_dir))


def daily_holiday_name(spark, tables_dir):
    return kpis.daily_holiday_name(pos_lines(spark, tables_dir))


def daily_trend(spark, tables_dir):
    return kpis.daily_trend(pos_lines(spark, tables_dir)).orderBy("date")


def store_ranking(spark, tables_dir):
    week_lines, _ = _latest_week_lines(spark, tables_dir)
    return kpis.store_ranking(week_lines)


def store_ranking_all_weeks(spark, tables_dir):
    return kpis.store_ranking(pos_lines(spark, tables_dir))


def optional_columns(spark, tables_dir):
    """Weekly totals of lines that lack discount and transaction id columns."""
    lines = pos_lines(spark, tables_dir).drop("discount_yen", "transaction_id")
    return kpis.weekly_summary(lines)


def holiday_daily_trend(spark, tables_dir):
    lines = enrich.attach_calendar(pos_lines(spark, tables_dir), read_table(spark, tables_dir, "holiday_calendar"))
    return kpis.daily_trend(lines)


def display_format(spark, tables_dir):
    return rpt.display_format(kpis.weekly_summary(pos_lines(spark, tables_dir)))


# ---- quality ----------------------------------------------------------------

def quality_report(spark, tables_dir):
    return quality.quality_report(read_table(spark, tables_dir, "pos_lines"))


def _line_findings(lines: DataFrame) -> DataFrame:
    """Findings of the rules that judge each line alone: one scan, without the shuffle that finds duplicates.

    The duplicate rule is off for lines without a transaction id, and it is never an ERROR.
    """
    return quality.quality_report(lines.drop("transaction_id"))


def check_required_columns(spark, tables_dir, drop=("store", "qty")):
    return quality.check_required_columns(read_table(spark, tables_dir, "pos_lines").drop(*drop))


def check_datetime(spark, tables_dir):
    return quality.single_rule(_line_findings(typed_exports(spark, tables_dir)), ["datetime_parse_failed"])


def check_missing(spark, tables_dir):
    return quality.single_rule(_line_findings(read_table(spark, tables_dir, "pos_lines")), prefix="missing_")


def check_negative(spark, tables_dir):
    return quality.single_rule(_line_findings(read_table(spark, tables_dir, "pos_lines")), prefix="negative_")


def check_cost_over_sales(spark, tables_dir):
    return quality.single_rule(_line_findings(read_table(spark, tables_dir, "pos_lines")), ["cost_gt_sales"])


def check_duplicates(spark, tables_dir):
    return quality.check_duplicates(read_table(spark, tables_dir, "pos_lines"))


def quality_gate(spark, tables_dir):
    """Gate verdict over all lines; raises `QualityGateError` on an ERROR finding."""
    return quality.quality_gate(_line_findings(read_table(spark, tables_dir, "pos_lines")))


def release_verdict(spark, tables_dir):
    return quality.release_verdict(quality.quality_report(read_table(spark, tables_dir, "pos_lines")))


def quality_report_exports(spark, tables_dir):
    return quality.quality_report(typed_exports(spark, tables_dir))


def quality_report_week(spark, tables_dir, week: str = ""):
    """Findings of the named week, of which there may be no lines, or of the latest week."""
    if week:
        lines = pos_lines(spark, tables_dir)
        return quality.quality_report_week(lines.where(F.col("week_label") == week), week)
    week_lines, resolved = _latest_week_lines(spark, tables_dir)
    return quality.quality_report_week(week_lines, resolved.week_label)


def check_master_match(spark, tables_dir):
    return enrich.check_master_match(
        read_table(spark, tables_dir, "pos_lines"),
        read_table(spark, tables_dir, "product_master"),
        read_table(spark, tables_dir, "store_master"),
    )


def check_outliers(spark, tables_dir):
    return outliers.check_outliers(read_table(spark, tables_dir, "pos_lines"))


def category_outliers_approx(spark, tables_dir):
    return outliers.category_outliers_approx(read_table(spark, tables_dir, "pos_lines"))


# ---- ingest and enrichment --------------------------------------------------

def read_pos(spark, tables_dir):
    return typed_exports(spark, tables_dir)


def map_columns(spark, tables_dir, source_system: str = exports.DEFAULT_SOURCE_SYSTEM):
    mapping = exports.column_mapping(read_table(spark, tables_dir, "column_map"), source_system)
    return exports.map_columns(read_table(spark, tables_dir, "pos_exports"), mapping)


def parse_datetime(spark, tables_dir):
    return exports.parse_datetime(read_table(spark, tables_dir, "pos_exports"))


def ingest_register_files(spark, tables_dir, table_dir: str = ""):
    """Loads the register files that the stored table lacks and returns all that it holds."""
    table_dir = table_dir or run_dir(spark, "register_files")
    register_files.load_files(read_table(spark, tables_dir, "register_files"), read_table(spark, tables_dir, "header_names"),
                              table_dir)
    return register_files.read_records(spark, table_dir)


def unreadable_cells(spark, tables_dir):
    return exports.unreadable_cells(read_table(spark, tables_dir, "pos_exports"), read_table(spark, tables_dir, "column_map"))


def match_hand_entries(spark, tables_dir):
    return matching.match_hand_entries(*[read_table(spark, tables_dir, t) for t in (
        "hand_entries", "store_master", "product_master")])


def attach_calendar(spark, tables_dir):
    lines = enrich.attach_calendar(
        read_table(spark, tables_dir, "pos_lines"), read_table(spark, tables_dir, "holiday_calendar")
    )
    return lines.select("line_id", "date", "is_holiday", "holiday_name")


def attach_products(spark, tables_dir):
    out = enrich.attach_products(
        read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "product_master")
    )
    return out.select("order_line_id", "product_code", "department", "category", "product_name")


def product_master(spark, tables_dir):
    return enrich.product_master(read_table(spark, tables_dir, "merch_hierarchy"))


def price_lines(spark, tables_dir):
    return enrich.price_lines(read_table(spark, tables_dir, "order_lines"))


def transaction_key(spark, tables_dir):
    return enrich.with_transaction_key(read_table(spark, tables_dir, "order_lines")).select(
        "order_line_id", "transaction_id"
    )


def price_order_lines(spark, tables_dir):
    return enrich.price_order_lines(
        read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "product_master")
    )


def weekly_report_from_orders(spark, tables_dir):
    lines = price_order_lines(spark, tables_dir)
    named = enrich.attach_store_names(lines, read_table(spark, tables_dir, "store_master"))
    return kpis.store_kpis(with_week_label(named))


# ---- trends -----------------------------------------------------------------

def weekday_holiday_effect(spark, tables_dir):
    return trends.weekday_holiday_effect(pos_lines(spark, tables_dir))


def summary_drift(spark, tables_dir):
    return trends.summary_drift(pos_lines(spark, tables_dir))


def store_summary_drift(spark, tables_dir):
    return trends.store_summary_drift(pos_lines(spark, tables_dir))


def category_summary_drift(spark, tables_dir):
    return trends.category_summary_drift(pos_lines(spark, tables_dir))


def sales_level_shifts(spark, tables_dir):
    return sections.level_shifts(read_table(spark, tables_dir, "section_days"))


def sales_forecast(spark, tables_dir, first_date: str = DEFAULT_FORECAST_FROM):
    return sections.forecast(read_table(spark, tables_dir, "section_days"), read_table(spark, tables_dir, "holiday_calendar"),
                             date.fromisoformat(first_date))


def rerun_weeks(spark, tables_dir, since: str = DEFAULT_SINCE):
    return trends.rerun_weeks(pos_lines(spark, tables_dir), since)


# ---- the weekly report --------------------------------------------------------

def _report_job(spark, lines: DataFrame, target: str, input_path: str, out_dir: str | None = None,
                fmt: str = "parquet"):
    built = rpt.build_weekly_report(lines, target, DEFAULT_GENERATED_AT, input_path)
    out_dir = out_dir or run_dir(spark, "weekly_report")
    # The report is a small aggregate read by five writes and the caller.
    built.report = built.report.cache()
    tables.write_week_tables(built.tables(), out_dir, built.week.week_label, fmt=fmt)
    return built, out_dir


def weekly_report(spark, tables_dir, target: str = "", out_dir: str | None = None):
    """Checks, gates, reports the latest week, writes six tables; returns all grains.

    In a lasting `out_dir`, a rerun replaces the report week's partitions alone.
    """
    built, _ = _report_job(spark, pos_lines(spark, tables_dir), target, f"{tables_dir}/pos_lines.parquet", out_dir)
    return built.report


def distribution_report(spark, tables_dir, target: str = "", out_dir: str | None = None):
    """Writes the week's tables as they are handed out, all figures as text, and returns them as one."""
    built = rpt.build_weekly_report(pos_lines(spark, tables_dir), target, DEFAULT_GENERATED_AT,
                                    f"{tables_dir}/pos_lines.parquet")
    built.report = built.report.cache()
    handed_out = rpt.distribution_tables(built)
    tables.write_week_tables(handed_out, out_dir or run_dir(spark, "distribution_report"), built.week.week_label)
    return rpt.distribution_report(handed_out)


def weekly_report_named_week(spark, tables_dir, target: str = DEFAULT_TARGET_WEEK):
    built, _ = _report_job(spark, pos_lines(spark, tables_dir), target, f"{tables_dir}/pos_lines.parquet")
    stores = rpt.grain_table(built.report, "store")
    return stores.withColumn("fell_back", F.lit(built.week.fell_back))


def weekly_report_from_exports(spark, tables_dir):
    # Every cell is parsed once; the checks, the week and the report read the stored lines.
    path = f"{run_dir(spark, 'typed_exports')}/lines"
    typed_exports(spark, tables_dir).write.parquet(path)
    lines = with_time_fields(spark.read.parquet(path))
    built, _ = _report_job(spark, lines, "", f"{tables_dir}/pos_exports.parquet")
    return built.report


def weekly_report_backfill(spark, tables_dir):
    """Every week at once: the six tables for all weeks, each week's partition replaced."""
    lines = pos_lines(spark, tables_dir)
    raw = quality.quality_report(lines)
    findings = spark.createDataFrame(raw.collect(), raw.schema)
    quality.quality_gate(findings)
    report = rpt.report_grains(lines).cache()
    labels = [r["week_label"] for r in report.where(F.col("grain") == "summary").select("week_label").collect()]
    stamp = F.explode(F.array(*[F.lit(w) for w in labels])).alias("week_label")
    manifest = (
        lines.where(F.col("week_label").isNotNull()).groupBy("week_label").agg(F.count(F.lit(1)).alias("_rows"))
        .select("week_label", F.inline(F.array(
            F.struct(F.lit("generated_at").alias("key"), F.lit(DEFAULT_GENERATED_AT).alias("value")),
            F.struct(F.lit("input_path").alias("key"), F.lit(f"{tables_dir}/pos_lines.parquet").alias("value")),
            F.struct(F.lit("week_label").alias("key"), F.col("week_label").alias("value")),
            F.struct(F.lit("rows").alias("key"), F.col("_rows").cast("string").alias("value")),
            F.struct(F.lit("notes").alias("key"), F.lit("").alias("value")),
        )))
    )
    grains = {"01_summary": "summary", "02_store": "store", "03_dept_category": "dept_category", "04_trend_daily": "day"}
    out = {name: rpt.grain_table(report, grain) for name, grain in grains.items()}
    out["90_quality"] = findings.select(stamp, *findings.columns)
    out["00_readme"] = manifest
    order = {name: rpt.grain_order(grain) for name, grain in grains.items()}
    order["90_quality"] = [F.col("position")]
    tables.write_partitioned_tables(out, run_dir(spark, "weekly_report_backfill"), weeks=labels, order=order)
    return report


def write_report_tables(spark, tables_dir, out_dir: str | None = None):
    """Writes the latest week's six tables, to `out_dir` if given, and counts what each now holds."""
    built, out_dir = _report_job(spark, pos_lines(spark, tables_dir), "", f"{tables_dir}/pos_lines.parquet", out_dir)
    return tables.table_row_counts(spark, out_dir, rpt.TABLE_NAMES, built.week.week_label)


def weekly_report_csv(spark, tables_dir):
    """Writes the latest week's six tables as CSV with a header row, the form
    spreadsheet users open, and counts the rows each holds when read back."""
    built, out_dir = _report_job(spark, pos_lines(spark, tables_dir), "", f"{tables_dir}/pos_lines.parquet",
                                 out_dir=run_dir(spark, "weekly_report_csv"), fmt="csv")
    schemas = {name: df.drop("week_label").schema for name, df in built.tables().items()}
    return tables.table_row_counts(spark, out_dir, rpt.TABLE_NAMES, built.week.week_label, fmt="csv",
                                   schemas=schemas)


def update_weekly_reports(spark, tables_dir, fact_dir: str = "", report_dir: str = "", until: str = DEFAULT_SINCE):
    """Takes the lines in as two loads, those loaded up to `until` and the rest, and returns the stored reports.

    Fact table and reports last in the folders named, and start empty in new ones.
    """
    run = run_dir(spark, "weekly_updates")
    fact_dir, report_dir = fact_dir or f"{run}/fact", report_dir or f"{run}/report"
    lines = read_table(spark, tables_dir, "pos_lines")
    late = F.col("loaded_at") > F.lit(until).cast("timestamp_ntz")
    for load in (lines.where(~late), lines.where(late)):
        updates.update_weekly_reports(load, fact_dir, report_dir)
    return updates.stored_reports(spark, report_dir)


def outlier_fences(spark, tables_dir, fact_dir: str = "", until: str = DEFAULT_SINCE):
    """The usual range of line sales per category, renewed after each of two loads from the weeks it changed."""
    fact_dir = fact_dir or run_dir(spark, "outlier_fences")
    lines = read_table(spark, tables_dir, "pos_lines")
    late = F.col("loaded_at") > F.lit(until).cast("timestamp_ntz")
    for load in (lines.where(~late), lines.where(late)):
        loads.add_load(load, fact_dir)
        fences = updates.update_outlier_fences(spark, fact_dir)
    return fences


def report_manifest(spark, tables_dir, generated_at: str = DEFAULT_GENERATED_AT, input_path: str = "pos_lines",
                    notes: str = ""):
    week_lines, week = _latest_week_lines(spark, tables_dir)
    return rpt.report_manifest(week_lines, week.week_label, generated_at, input_path, notes)


# ---- stored fact table ----------------------------------------------------------

def load_pos_table(spark, tables_dir):
    path = f"{run_dir(spark, 'pos_fact')}/pos_lines"
    tables.write_pos_table(read_table(spark, tables_dir, "pos_lines"), path)
    stored = tables.read_pos_table(spark, path)
    return stored.select(*tables.POS_COLUMNS, "date", "week_label")


def merge_pos_loads(spark, tables_dir):
    path = f"{run_dir(spark, 'pos_fact')}/pos_lines"
    tables.merge_pos_loads(spark, read_table(spark, tables_dir, "pos_lines"), path)
    return tables.read_pos_table(spark, path).select(*tables.POS_COLUMNS)


def weekly_summary_from_fact_table(spark, tables_dir):
    path = f"{run_dir(spark, 'pos_fact')}/pos_lines"
    tables.merge_pos_loads(spark, read_table(spark, tables_dir, "pos_lines"), path)
    stored = tables.read_pos_table(spark, path)
    summary = kpis.weekly_summary(stored)
    counts = stored.where(F.col("week_label").isNotNull()).groupBy("week_label").agg(
        F.count("line_id").cast("bigint").alias("lines")
    )
    return summary.join(counts, "week_label", "left")


def rerun_changed_weeks(spark, tables_dir, since: str = DEFAULT_SINCE, out_dir: str | None = None):
    """Rewrites the stored store tables of weeks changed by lines loaded after `since`."""
    from tillroll.plans.rerun import rerun_changed_weeks as rerun

    out_dir = out_dir or run_dir(spark, "store_tables")
    return rerun(spark, pos_lines(spark, tables_dir), out_dir, since)


# ---- data checks of the weekly workflow ----------------------------------------

def store_name_drift(spark, tables_dir):
    return enrich.store_name_drift(read_table(spark, tables_dir, "pos_lines"), read_table(spark, tables_dir, "store_master"))


def late_line_share(spark, tables_dir):
    return trends.late_line_share(pos_lines(spark, tables_dir))


def clean_pos_lines(spark, tables_dir):
    """Repairs and stores the loaded lines; those that still lack values go to a table of their own.

    The tables are the folders `state=clean` and `state=quarantine`, written in one pass.
    """
    lines = cleaning.clean_lines(*[read_table(spark, tables_dir, name) for name in (
        "pos_lines", "store_master", "product_master", "holiday_calendar")])
    path = f"{run_dir(spark, 'clean_lines')}/lines"
    state = F.when(F.col("missing") == "", "clean").otherwise("quarantine")
    lines.withColumn("state", state).write.partitionBy("state").parquet(path)
    return spark.read.parquet(path).select(*lines.columns)


def quality_finding_lines(spark, tables_dir):
    return cleaning.finding_lines(read_table(spark, tables_dir, "pos_lines"))


def store_day_check(spark, tables_dir):
    return cleaning.store_day_check(read_table(spark, tables_dir, "pos_lines"), read_table(spark, tables_dir, "store_master"))


# ---- assortment, baskets and members ---------------------------------------------

def product_sales_curve(spark, tables_dir):
    return assortment.product_sales_curve(
        read_table(spark, tables_dir, "pos_lines"), read_table(spark, tables_dir, "product_master"))


def margin_change_drivers(spark, tables_dir):
    return assortment.margin_change_drivers(read_table(spark, tables_dir, "pos_lines"))


def basket_kpis(spark, tables_dir):
    return assortment.basket_kpis(read_table(spark, tables_dir, "pos_lines"))


def category_affinity(spark, tables_dir):
    return assortment.category_affinity(read_table(spark, tables_dir, "pos_lines"))


def member_retention(spark, tables_dir):
    return assortment.member_retention(read_table(spark, tables_dir, "pos_lines"))
