from tests.rows import frame, line
from tillroll.functions.columns import with_time_fields
from tillroll.operators import kpis


def test_profit_sums_line_differences_and_margin_is_null_at_zero_sales(spark):
    rows = [
        line(1, "2026-01-05 10:00:00", sales=100, cost=60),
        line(2, "2026-01-05 11:00:00", sales=50, cost=None),  # adds to sales, not to profit
        line(3, "2026-01-12 10:00:00", sales=0, cost=10, store="B"),
        line(4, "2026-01-12 10:00:00", sales=None, cost=None, qty=None, discount=None, store="B"),
    ]
    out = {r.week_label: r for r in kpis.weekly_summary(with_time_fields(frame(spark, rows))).collect()}
    w1, w2 = out["2026-W02"], out["2026-W03"]
    assert (w1.sales_yen, w1.cost_yen, w1.gross_profit, w1.qty) == (150.0, 60.0, 40.0, 2.0)
    assert abs(w1.gross_margin - 40 / 150) < 1e-12
    assert (w2.sales_yen, w2.gross_profit, w2.gross_margin) == (0.0, -10.0, None)


def test_null_keys_drop_out_of_store_table_but_not_summary(spark):
    rows = [line(1, "2026-01-05 10:00:00", store=None), line(2, "2026-01-05 10:00:00", store="A"),
            line(3, None, store="A")]
    lines = with_time_fields(frame(spark, rows))
    assert [(r.store, r.sales_yen) for r in kpis.store_kpis(lines).collect()] == [("A", 100.0)]
    assert [r.sales_yen for r in kpis.weekly_summary(lines).collect()] == [200.0]


def test_dense_rank_ties_share_a_rank(spark):
    rows = [line(1, "2026-01-05 10:00:00", store="A", sales=300), line(2, "2026-01-05 10:00:00", store="B", sales=300),
            line(3, "2026-01-05 10:00:00", store="C", sales=100)]
    ranked = kpis.store_ranking(with_time_fields(frame(spark, rows))).collect()
    assert sorted((r.store, r.sales_rank) for r in ranked) == [("A", 1), ("B", 1), ("C", 2)]


def test_daily_trend_takes_highest_flag_and_a_non_empty_name(spark):
    rows = [line(1, "2026-01-12 09:00:00", holiday=0, holiday_name=""),
            line(2, "2026-01-12 10:00:00", holiday=1, holiday_name="Coming of Age Day"),
            line(3, "2026-01-13 10:00:00", holiday=0, holiday_name=None)]
    days = {r.date.isoformat(): r for r in kpis.daily_trend(with_time_fields(frame(spark, rows))).collect()}
    assert (days["2026-01-12"].is_holiday, days["2026-01-12"].holiday_name) == (1, "Coming of Age Day")
    assert (days["2026-01-13"].is_holiday, days["2026-01-13"].holiday_name) == (0, None)
