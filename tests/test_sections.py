"""Level shifts and forecasts of sections: made-up series, and the forecast's error on stored sales."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import SF01, assert_same_rows
from tillroll.operators.sections import best_split, forecast, level_shifts
from tillroll.session import read_table

FIRST = dt.date(2025, 12, 1)
DAYS = "section_id long, date date, sales_yen long"


def series(section, values, start=dt.date(2025, 1, 6)):
    """One row per week, on its Monday, and the Sunday that closes the last week."""
    rows = [(section, start + dt.timedelta(weeks=i), v) for i, v in enumerate(values)]
    return rows + [(section, start + dt.timedelta(days=7 * len(values) - 1), 0)]


def test_a_lasting_shift_is_told_from_an_odd_week(spark):
    rows = series(1, [100] * 10 + [200] * 10) + series(2, [100] * 10 + [900] + [100] * 9) + series(3, [1] * 7) + \
        series(4, [5] * 8) + [(None, FIRST, 5), (5, None, 5), (6, FIRST, None)]
    found = {r.section_id: r for r in level_shifts(spark.createDataFrame(rows, DAYS)).collect()}
    assert set(found) == {1, 2, 4}
    assert (found[1].shift_week, found[1].level_before, found[1].level_after, found[1].explained) == ("2025-W12", 100, 200, 1)
    assert found[2].explained == 0 and found[4].explained is None and found[4].shift_week == "2025-W06"


def test_the_split_has_the_least_cost_of_all():
    rng = np.random.default_rng(2)
    for _ in range(50):
        values = rng.integers(0, 9, rng.integers(8, 30))
        costs = {i: sum(np.abs(part - np.median(part)).sum() for part in (values[:i], values[i:]))
                 for i in range(4, len(values) - 3)}
        assert best_split(values) == min(costs.items(), key=lambda x: (x[1], x[0]))


def test_forecast_is_better_than_last_months_weekdays(spark):
    days, holidays = read_table(spark, SF01, "section_days"), read_table(spark, SF01, "holiday_calendar")
    for first in (FIRST, dt.date(2025, 9, 1)):
        found = forecast(days, holidays, first).toPandas()
        known = days.where("sales_yen is not null").toPandas()
        known["age"] = [(first - d).days for d in known["date"]]
        known["weekday"] = [d.weekday() for d in known["date"]]
        plain = known[(known["age"] > 0) & (known["age"] <= 28)].groupby(["section_id", "weekday"])["sales_yen"].mean()
        found["plain"] = plain.reindex(list(zip(found["section_id"], [d.weekday() for d in found["date"]]))).to_numpy()
        both = found.dropna(subset=["plain", "sales_yen"])
        assert len(both) > 500 and found["forecast_yen"].min() >= 0
        error = (both["sales_yen"] - both["forecast_yen"]).abs().sum() / (both["sales_yen"] - both["plain"]).abs().sum()
        assert error <= 0.95


def test_later_days_change_no_forecast(spark):
    days, holidays = read_table(spark, SF01, "section_days"), read_table(spark, SF01, "holiday_calendar")
    later = days.withColumn("sales_yen", F.when(F.col("date") < F.lit(FIRST), F.col("sales_yen")).otherwise(1))
    keys = ["section_id", "date", "forecast_yen"]
    assert_same_rows(forecast(later.where("total_id % 7 > 0 or date < '2025-12-01'"), holidays, FIRST).select(*keys).collect(),
                     forecast(days, holidays, FIRST).select(*keys).collect())


@pytest.mark.parametrize("values, expected", [([70] * 3, 70.0), ([0], 0.0), ([-50, -60], 0.0)])
def test_sections_with_few_days_still_get_a_forecast(spark, values, expected):
    rows = [(1, FIRST - dt.timedelta(days=400 + i), v) for i, v in enumerate(values)] + [(2, FIRST, 9), (3, dt.date(2025, 1, 1), None)]
    holidays = spark.createDataFrame([(FIRST - dt.timedelta(days=400), 1), (None, 1)], "date date, is_holiday int")
    found = forecast(spark.createDataFrame(rows, DAYS), holidays, FIRST).collect()
    assert len(found) == 28 and {(r.section_id, r.forecast_yen) for r in found} == {(1, expected)}
