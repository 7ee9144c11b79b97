"""Weekly reports kept current load by load: which weeks are renewed, reruns, and stops in between."""

import os
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.conftest import SF01, assert_same_rows
from tests.rows import frame, line
from tillroll.operators import outliers, quality
from tillroll.plans import updates
from tillroll.session import run_dir
from tillroll.sources import loads

FIRST = [line(1, "2026-01-05 10:00:00", store="A", txn="T1"), line(2, "2026-01-05 10:00:00", store="A", txn="T1"),
         line(2, "2026-01-05 10:00:00", store="A", txn="T1"), line(3, "2026-01-13 10:00:00", store="B", cost=None),
         line(4, None, txn="T3")]
SECOND = [line(2, "2026-01-05 10:00:00", store="A", txn="T1"), line(5, "2026-01-14 09:00:00", store="C", sales=-5),
          line(6, "2026-01-20 09:00:00", store=None), line(7, None, txn="T3")]


@pytest.fixture
def folders(spark):
    run = run_dir(spark, "test_updates")
    return f"{run}/fact", f"{run}/report"


def once(rows):
    return list({r[0]: r for r in rows}.values())


def files(folder, week):
    """Names and change times of a week's files, in every table below `folder`."""
    return {(root, f): os.stat(f"{root}/{f}").st_mtime_ns for root, _, names in os.walk(folder)
            if f"week_label={week}" in root for f in names}


def stored(spark, report_dir):
    return updates.stored_reports(spark, report_dir).drop("last_run").collect()


def test_repeating_a_load_changes_nothing(spark, folders):
    fact, report = folders
    updates.update_weekly_reports(frame(spark, FIRST), fact, report)
    before = files(report, "2026-W0")
    rows = updates.stored_reports(spark, report).collect()
    assert updates.update_weekly_reports(frame(spark, FIRST), fact, report) == []
    assert files(report, "2026-W0") == before
    assert_same_rows(updates.stored_reports(spark, report).collect(), rows)


def test_lines_of_a_load_cut_off_before_its_ledger_entry_are_not_read(spark, folders, monkeypatch):
    fact, report = folders
    updates.update_weekly_reports(frame(spark, FIRST), fact, report)
    real = loads.table_exists
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        # The lines are written by then; the ledger is not.
        def stop_after_write(session, path):
            if path.endswith("/lines"):
                raise KeyboardInterrupt
            return real(session, path)

        patch.setattr(loads, "table_exists", stop_after_write)
        loads.add_load(frame(spark, SECOND), fact)
    week = loads.read_lines(spark, fact, ["2026-W03"])
    assert [r.line_id for r in week.collect()] == [3]
    updates.update_weekly_reports(frame(spark, SECOND), fact, report)
    assert sorted(r.line_id for r in loads.read_lines(spark, fact, ["2026-W03", None]).collect()) == [3, 4, 5, 7]


def test_findings_from_stored_counts_equal_a_full_scan(spark, folders):
    fact, _ = folders
    for rows in (FIRST, SECOND, [line(8, "2026-01-13 10:00:00", store="B")]):
        loads.add_load(frame(spark, rows), fact)
        found = updates.update_check_counts(spark, fact).collect()
    everything = frame(spark, once(FIRST + SECOND + [line(8, "2026-01-13 10:00:00", store="B")]))
    assert_same_rows(found, quality.quality_report(everything).collect())


def test_an_error_stops_before_any_report(spark, folders):
    fact, report = folders
    with pytest.raises(quality.QualityGateError):
        updates.update_weekly_reports(frame(spark, [line(1, None)]), fact, report)
    with pytest.raises(quality.QualityGateError):
        updates.update_weekly_reports(frame(spark, FIRST).drop("store"), fact, report)
    assert not os.path.exists(report)


def test_a_week_reads_only_its_own_folder(spark, folders):
    fact, _ = folders
    loads.add_load(frame(spark, FIRST), fact)
    plan = loads.read_lines(spark, fact, ["2026-W03"])._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "2026-W03" in filters and "load" in filters


def test_empty_loads(spark, folders):
    fact, report = folders
    assert updates.update_weekly_reports(frame(spark, []), fact, report) == []
    assert updates.update_weekly_reports(frame(spark, FIRST), fact, report) == ["2026-W02", "2026-W03"]
    assert {r.last_run for r in updates.stored_reports(spark, report).collect()} == {2}


def test_fences_from_weekly_sketches_keep_the_rank_bound(spark, folders):
    fact, _ = folders
    lines = spark.read.parquet(f"{SF01}/pos_lines.parquet").dropDuplicates(["line_id"])
    late = lines.loaded_at > F.lit("2026-03-01").cast("timestamp_ntz")
    loads.add_load(lines.where(~late), fact)
    updates.update_outlier_fences(spark, fact)
    before = files(fact, "2025-W45")
    loads.add_load(lines.where(late), fact)
    fences = {(r.department, r.category): r for r in updates.update_outlier_fences(spark, fact).collect()}
    assert before and files(fact, "2025-W45") == before
    groups = lines.where("department is not null and category is not null and sales_yen is not null").groupBy(
        "department", "category").agg(F.sort_array(F.collect_list("sales_yen")).alias("values")).collect()
    assert len(groups) == len(fences)
    for r in groups:
        found, n = fences[r.department, r.category], len(r["values"])
        assert found.lines == n
        for share, value in ((0.25, found.q1_approx), (0.75, found.q3_approx)):
            slack = max(1, n * outliers.RANK_ERROR_BOUND)
            assert bisect_left(r["values"], value) - slack <= share * n <= bisect_right(r["values"], value) + slack
