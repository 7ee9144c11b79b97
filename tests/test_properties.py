"""Invariants of the KPI tables over generated lines (made up by Hypothesis)."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.rows import frame, line
from tillroll.functions.columns import with_time_fields
from tillroll.operators import enrich, kpis

START = datetime(2025, 12, 22)  # spans the ISO year change

amounts = st.one_of(st.none(), st.integers(min_value=-2000, max_value=20000))
lines_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=0, max_value=21 * 24 * 60 - 1)),
        st.sampled_from(["A", "B", "b ", None]),
        amounts,
        amounts,
        st.one_of(st.none(), st.integers(min_value=-3, max_value=5)),
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, spec):
    rows = []
    for i, (minute, store, sales, cost, qty) in enumerate(spec):
        when = (START + timedelta(minutes=minute)).isoformat(sep=" ") if minute is not None else None
        rows.append(line(i, when, store=store, sales=sales, cost=cost, qty=qty))
    return with_time_fields(frame(spark, rows))


def _sums(df, key):
    return df.groupBy(key).agg(*[F.sum(c).alias(c) for c in ("sales_yen", "cost_yen", "gross_profit", "qty")])


@SETTINGS
@given(spec=lines_strategy)
def test_days_and_stores_add_up_to_the_week(spark, spec):
    lines = _frame(spark, spec)
    summary = kpis.weekly_summary(lines).select("week_label", "sales_yen", "cost_yen", "gross_profit", "qty")
    assert_same_rows(_sums(kpis.daily_kpis(lines), "week_label").collect(), summary.collect())
    null_store = kpis.kpis(lines.where(F.col("store").isNull()).withColumn("store", F.lit("∅")), ["week_label", "store"])
    stores = kpis.store_kpis(lines).unionByName(null_store)
    assert_same_rows(_sums(stores, "week_label").collect(), summary.collect())


@SETTINGS
@given(spec=lines_strategy, parts=st.integers(min_value=1, max_value=7))
def test_partitioning_changes_nothing(spark, spec, parts):
    lines = _frame(spark, spec)
    assert_same_rows(kpis.store_ranking(lines.repartition(parts)).collect(), kpis.store_ranking(lines).collect())


@SETTINGS
@given(spec=lines_strategy)
def test_calendar_join_keeps_every_line(spark, spec):
    lines = _frame(spark, spec)
    calendar = spark.createDataFrame(
        [(datetime(2026, 1, 1).date(), 1, "New Year's Day"), (datetime(2026, 1, 12).date(), 1, "Coming of Age Day")],
        "date date, is_holiday int, holiday_name string",
    )
    assert enrich.attach_calendar(lines, calendar).count() == lines.count()
