from datetime import datetime

import pytest

from tillroll.sources import exports


def test_sale_time_formats(spark):
    texts = ["2026-01-05 09:30:00", " 2026/1/5 9:00 ", "2026/01/05 09:05", "46027", "46027.5", "####", "",
             "2026-02-30 10:00:00", "2026/13/1 9:00", None, "-46027"]
    df = spark.createDataFrame([(t,) for t in texts], "sold_at string")
    got = [r[0] for r in df.select(exports.parse_sale_time("sold_at")).collect()]
    assert got == [
        datetime(2026, 1, 5, 9, 30), datetime(2026, 1, 5, 9, 0), datetime(2026, 1, 5, 9, 5),
        datetime(2026, 1, 5, 0, 0), datetime(2026, 1, 5, 12, 0), None, None, None, None, None, None,
    ]


def test_integer_cells(spark):
    texts = ["1200", "1,200", " 1200 ", "1200.0", "-5", "NaN", "n/a", "", "12.5", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(exports.parse_integer("v")).collect()]
    assert got == [1200, 1200, 1200, 1200, -5, None, None, None, None, None]


def test_renames_are_simultaneous_and_reject_collisions():
    assert exports.rename_columns(["a", "b", "c"], {"a": "b", "b": "a"}) == ["b", "a", "c"]
    assert exports.rename_columns(["x", "Y"], {"y": "z", "x": "x"}) == ["x", "Y"]
    with pytest.raises(exports.ColumnMapError):
        exports.rename_columns(["a", "b"], {"a": "b"})
    with pytest.raises(exports.ColumnMapError):
        exports.rename_columns(["a", "b"], {"a": "c", "b": "c"})
