"""Weekly reports kept current load by load.

Each load goes into the lasting fact table.  Then the stored check counts and the report
tables are renewed, for the weeks that it added lines to and no others.  Both say which
run they cover, so an update that was stopped at any point is finished by the next one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import with_week_label
from tillroll.operators import outliers, quality
from tillroll.plans import report as rpt
from tillroll.sources import loads, tables
from tillroll.streaming.sources import POS_LINE_SCHEMA

GRAIN_TABLES = {"01_summary": "summary", "02_store": "store", "03_dept_category": "dept_category", "04_trend_daily": "day"}
COVER = "00_readme"


def _outdated(runs: Mapping[str | None, int], covered: Mapping[str | None, int]) -> dict[str | None, int]:
    return {week: run for week, run in runs.items() if covered.get(week) != run}


def renewed_weeks(spark: SparkSession, fact_dir: str, name: str,
                  summarize: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """A stored table with a summary of each week's lines, brought up to date; None while there are no lines.

    `summarize` turns lines into rows with a week_label.  It is given the lines of weeks that
    have changed since the table last covered them, and only their folders are replaced.
    """
    path, runs = f"{fact_dir}/{name}", loads.last_runs(spark, fact_dir)
    covered = {}
    if tables.table_exists(spark, path):
        covered = {r[0]: r[1] for r in tables.read_week_folders(spark, path).select("week_label", "run").distinct().collect()}
    changed = _outdated(runs, covered)
    if changed:
        rows = summarize(loads.read_lines(spark, fact_dir, list(changed)))
        run = spark.createDataFrame(list(changed.items()), "_week string, run int")
        rows = rows.join(F.broadcast(run), F.col("week_label").eqNullSafe(F.col("_week"))).drop("_week")
        rows.hint("rebalance", "week_label").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("week_label").parquet(path)
    return tables.read_week_folders(spark, path) if runs else None


def update_check_counts(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The quality findings over all stored lines, reading only those of weeks with new lines.

    The counts behind the findings are stored per week and add up: lines that repeat each
    other have the same time, and so the same week.
    """
    counts = renewed_weeks(spark, fact_dir, "check_counts", quality.rule_counts_by_week)
    if counts is None:
        return quality.quality_report(spark.createDataFrame([], POS_LINE_SCHEMA))
    return quality.findings_of_weeks(counts)


def update_outlier_fences(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The usual range of line sales per category over all stored lines, reading only weeks with new lines."""
    sketches = renewed_weeks(spark, fact_dir, "sales_sketches", outliers.sketches_by_week)
    if sketches is None:
        sketches = outliers.sketches_by_week(with_week_label(spark.createDataFrame([], POS_LINE_SCHEMA)))
    return outliers.fences_of_weeks(sketches)


def stored_reports(spark: SparkSession, report_dir: str) -> DataFrame:
    """All stored reports as one long table, with the run that last wrote each week."""
    cover = tables.read_week_table(spark, report_dir, COVER).where(F.col("key") == "last_run").select(
        "week_label", F.col("value").cast("int").alias("last_run"))
    found = None
    for name, grain in GRAIN_TABLES.items():
        part = tables.read_week_table(spark, report_dir, name).withColumn("grain", F.lit(grain))
        found = part if found is None else found.unionByName(part, allowMissingColumns=True)
    return found.join(F.broadcast(cover), "week_label").select(*rpt.REPORT_COLUMNS, "last_run")


def update_weekly_reports(load: DataFrame, fact_dir: str, report_dir: str) -> list[str]:
    """Add `load` to the fact table and renew the reports of the weeks it changed; returns their labels.

    Lines that are stored already add nothing, so repeating a load changes no report.  An
    ERROR among the findings raises `QualityGateError` before any report is written.  A
    table that has no more rows for a week becomes empty there.
    """
    spark = load.sparkSession
    missing = quality.missing_required(load.columns)
    if missing:
        quality.quality_gate(quality.schema_error(spark, missing))
    loads.add_load(load, fact_dir)
    quality.quality_gate(update_check_counts(spark, fact_dir))
    covered = {}
    if tables.table_exists(spark, f"{report_dir}/{COVER}"):
        covered = {r[0]: int(r[1]) for r in tables.read_week_table(spark, report_dir, COVER).where(
            F.col("key") == "last_run").select("week_label", "value").collect()}
    runs = {week: run for week, run in loads.last_runs(spark, fact_dir).items() if week is not None}
    changed = _outdated(runs, covered)
    if not changed:
        return []
    lines = loads.read_lines(spark, fact_dir, list(changed))
    report = rpt.report_grains(lines).cache()
    try:
        out = {name: rpt.grain_table(report, grain) for name, grain in GRAIN_TABLES.items()}
        order = {name: rpt.grain_order(grain) for name, grain in GRAIN_TABLES.items()}
        out[COVER] = spark.createDataFrame([(week, "last_run", str(run)) for week, run in changed.items()],
                                           "week_label string, key string, value string")
        # The cover is written last: a week without it, or with an older run on it, is renewed next time.
        tables.write_partitioned_tables(out, report_dir, last=COVER, weeks=sorted(changed), order=order)
    finally:
        report.unpersist()
    return sorted(changed)
