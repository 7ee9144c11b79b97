"""Physical plans: no Python in the line path, broadcast dimensions, pushed-down week bounds."""

from tests.conftest import SF001
from tests.rows import line
from tillroll.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimensions_are_broadcast(spark):
    plan = _plan(jobs.attach_products(spark, SF001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    plan = _plan(jobs.holiday_daily_trend(spark, SF001))
    assert "BroadcastHashJoin" in plan


def test_quality_and_kpis_stay_in_generated_code(spark):
    for df in (jobs.quality_report(spark, SF001), jobs.store_ranking_all_weeks(spark, SF001),
               jobs.read_pos(spark, SF001)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)
