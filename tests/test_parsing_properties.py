"""Cell parsing agrees with a plain-Python reading of the same rules on generated text (made up by Hypothesis)."""

import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.sources.exports import parse_integer, parse_sale_time

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def integer_by_hand(text):
    if text is None:
        return None
    s = text.strip(" ").replace(",", "")
    if not re.fullmatch(r"-?[0-9]+(\.0+)?", s):
        return None
    value = int(s.split(".")[0])
    return value if -(2**63) <= value < 2**63 else None


def time_by_hand(text):
    if text is None:
        return None
    s = text.strip(" ")
    try:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", s)
        if m:
            y, mo, d, h, mi, sec = map(int, m.groups())
            return datetime(y, mo, d, h, mi, sec) if sec < 60 else None
        m = re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})", s)
        if m:
            return datetime(*map(int, m.groups()))
    except ValueError:
        return None
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?", s):
        days = Decimal(s)
        if days >= 2958466:
            return None
        seconds = int((days.quantize(Decimal("1e-12"), ROUND_HALF_UP) * 86400).quantize(Decimal(1), ROUND_HALF_UP))
        return datetime(1899, 12, 30) + timedelta(seconds=seconds)
    return None


number_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789,.- ", max_size=9),
    st.integers(min_value=-10**7, max_value=10**7).map(lambda n: f"{n:,}"),
    st.integers(min_value=0, max_value=10**5).map(lambda n: f" {n}.0 "),
    st.sampled_from(["NaN", "n/a", "", "1e3", "١٢", "99999999999999999999"]),
)
time_text = st.one_of(
    st.none(),
    st.datetimes(min_value=datetime(1990, 1, 1), max_value=datetime(2040, 1, 1)).map(
        lambda t: t.strftime("%Y-%m-%d %H:%M:%S")),
    st.datetimes(min_value=datetime(1990, 1, 1), max_value=datetime(2040, 1, 1)).map(
        lambda t: f" {t.year}/{t.month}/{t.day} {t.hour}:{t.minute:02d}"),
    st.decimals(min_value=0, max_value=60000, places=6).map(str),
    st.text(alphabet="0123456789/-: .", max_size=19),
    st.sampled_from(["####", "2026-02-30 10:00:00", "2026/13/1 9:00", "2026/1/5 24:00", "-46027"]),
)


@SETTINGS
@given(texts=st.lists(number_text, min_size=1, max_size=60))
def test_integer_cells(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_integer("v")).collect()]
    assert got == [integer_by_hand(t) for t in texts]


@SETTINGS
@given(texts=st.lists(time_text, min_size=1, max_size=60))
def test_sale_time_cells(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_sale_time("v")).collect()]
    assert got == [time_by_hand(t) for t in texts]
