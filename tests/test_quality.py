import pytest

from tests.rows import frame, line
from tillroll.operators import quality


def _found(df):
    return [(r.severity, r.check, r["count"]) for r in df.orderBy("position").collect()]


def test_clean_lines_give_single_ok_row(spark):
    rows = [line(1, "2026-01-05 10:00:00", txn="T1"), line(2, "2026-01-05 10:00:00", txn="T2")]
    assert _found(quality.quality_report(frame(spark, rows))) == [("INFO", "ok", 0)]


def test_missing_required_columns_suppresses_every_other_rule(spark):
    df = frame(spark, [line(1, None, sales=-1)]).drop("store", "qty")
    out = quality.quality_report(df).collect()
    assert [(r.severity, r.check, r["count"]) for r in out] == [("ERROR", "missing_required_columns", 2)]


def test_rules_in_order_with_counts(spark):
    rows = [
        line(1, None, store=None),
        line(2, "2026-01-05 10:00:00", sales=-300, cost=-200, qty=-1),  # a return: cost above sales
        line(3, "2026-01-05 10:00:00", txn=None, product=None),
        line(4, "2026-01-05 10:00:00", txn=None, product=None),  # same null key as line 3
    ]
    assert _found(quality.quality_report(frame(spark, rows))) == [
        ("WARN", "datetime_parse_failed", 1),
        ("WARN", "missing_datetime", 1),
        ("WARN", "missing_store", 1),
        ("WARN", "negative_qty", 1),
        ("WARN", "negative_sales_yen", 1),
        ("WARN", "negative_cost_yen", 1),
        ("WARN", "cost_gt_sales", 1),
        ("INFO", "possible_duplicates", 2),
    ]


def test_all_times_unreadable_is_an_error_and_the_gate_stops(spark):
    findings = quality.quality_report(frame(spark, [line(1, None), line(2, None, txn="T2")]))
    assert _found(findings)[0] == ("ERROR", "datetime_parse_failed", 2)
    with pytest.raises(quality.QualityGateError):
        quality.quality_gate(findings)
    assert quality.release_verdict(findings).first().verdict == "blocked"


def test_missing_transaction_id_switches_duplicate_rule_off(spark):
    rows = [line(1, "2026-01-05 10:00:00"), line(2, "2026-01-05 10:00:00")]
    df = frame(spark, rows).drop("transaction_id", "discount_yen")
    assert _found(quality.quality_report(df)) == [("INFO", "ok", 0)]
    assert quality.release_verdict(quality.quality_report(df)).first().verdict == "release"


@pytest.mark.parametrize("bits", [1, 7, 40_000])
def test_every_repeated_key_passes_the_bitmap(spark, bits):
    rows = [line(i, f"2026-01-05 10:{i % 50:02d}:00", txn=f"T{i % 90}", product=["P1", None][i % 2]) for i in range(400)]
    rows += [line(1000 + i, None, txn=None) for i in range(3)] + [line(2000, "2026-01-06 10:00:00", txn="alone")]
    key = ["transaction_id", "datetime", "product_code"]
    found = quality.possible_repeats(frame(spark, rows).repartition(3), key, bits)
    assert quality.duplicate_line_count(found).first()[0] == quality.duplicate_line_count(frame(spark, rows)).first()[0]
    if bits == 40_000:  # with room in the bitmap, a key that stands alone is sorted out
        assert found.where("transaction_id = 'alone'").count() == 0
