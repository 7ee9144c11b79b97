"""A lasting fact table that grows load by load, and the ledger of what each load added.

Lines lie in `<fact_dir>/lines/week_label=<week>/load=<load>`.  A load only adds folders of
its own, so a stopped run can't damage stored lines.  Its last step is to enter the weeks
it added lines to in `<fact_dir>/ledger`.  Folders of a load that isn't in the ledger are
never read, so a load that was cut off can simply be added again.

One job at a time may add to a fact table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import POS_COLUMNS, laid_out, read_week_folders, table_exists, with_layout_columns

LEDGER_SCHEMA = "run int, load string, week_label string, lines long"


def in_weeks(weeks: Sequence[str | None]) -> Column:
    """True for the given week labels; None stands for lines without a readable time."""
    labels = [w for w in weeks if w is not None]
    found = F.col("week_label").isin(labels) if labels else F.lit(False)
    return found | F.col("week_label").isNull() if len(labels) < len(weeks) else found


def read_ledger(spark: SparkSession, fact_dir: str) -> DataFrame:
    """(run, load, week_label, lines): the lines each run added to each week.

    A run that added nothing has one row with 0 lines.
    """
    path = f"{fact_dir}/ledger"
    return spark.read.schema(LEDGER_SCHEMA).parquet(path) if table_exists(spark, path) else spark.createDataFrame(
        [], LEDGER_SCHEMA)


def read_lines(spark: SparkSession, fact_dir: str, weeks: Sequence[str | None]) -> DataFrame:
    """The stored lines of `weeks`, with `date` and `week_label`; only their folders are read."""
    # Loads that reached these weeks: a few, since lines arrive within weeks of their sale.
    loads = [r[0] for r in read_ledger(spark, fact_dir).where(in_weeks(weeks) & (F.col("lines") > 0)).select(
        "load").distinct().collect()]
    stored = read_week_folders(spark, f"{fact_dir}/lines").where(in_weeks(weeks) & F.col("load").isin(loads))
    return stored.select(*POS_COLUMNS, "date", "week_label")


def add_load(lines: DataFrame, fact_dir: str) -> int:
    """Add the lines whose line_id is new, once each, and return the number of this run, counted from 1.

    Rows that share a line_id are copies, so a stored copy can only be in a week that the
    load has lines for: the ids of those weeks are read, and nothing else.
    """
    spark = lines.sparkSession
    run = 1 + (read_ledger(spark, fact_dir).agg(F.max("run")).first()[0] or 0)
    load = f"run-{run}-{uuid.uuid4().hex[:8]}"
    new = with_layout_columns(lines.select(*POS_COLUMNS).dropDuplicates(["line_id"]))
    if run > 1:
        weeks = [r[0] for r in with_layout_columns(lines.select("datetime")).select("week_label").distinct().collect()]
        if read_ledger(spark, fact_dir).where(in_weeks(weeks) & (F.col("lines") > 0)).head(1):
            new = new.join(read_lines(spark, fact_dir, weeks).select("line_id"), "line_id", "left_anti")
    path = f"{fact_dir}/lines"
    laid_out(new.select(*POS_COLUMNS, "date", "week_label", F.lit(load).alias("load"))).write.mode("append").partitionBy(
        "week_label", "load").parquet(path)
    added = []
    if table_exists(spark, path):
        written = spark.read.option("basePath", path).parquet(path).where(F.col("load") == load)
        added = [tuple(r) for r in written.groupBy("week_label").count().collect()]
    # A single file, so that the entry appears whole or not at all.
    entry = [(run, load, week, n) for week, n in added] or [(run, load, None, 0)]
    spark.createDataFrame(entry, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{fact_dir}/ledger")
    return run


def last_runs(spark: SparkSession, fact_dir: str) -> dict[str | None, int]:
    """The run that last added lines to each week: one entry per week."""
    rows = read_ledger(spark, fact_dir).where("lines > 0").groupBy("week_label").agg(F.max("run")).collect()
    return {week: run for week, run in rows}
