"""Column expressions checked against plain-Python versions on generated values."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rostermill.functions import text as X

FORMS = [("%Y-%m-%d %H:%M:%S", True), ("%d.%m.%Y %H:%M:%S", True), ("%d/%m/%Y %H:%M:%S", True),
         ("%Y-%m-%d", False), ("%d.%m.%Y", False), ("%d/%m/%Y", False), ("%d-%m-%Y", False),
         ("%Y.%m.%d", False)]


def py_normalize_date(v):
    """The date rule written plainly: the first form that strptime accepts wins
    (its %Y takes exactly four digits, %d and %m one or two)."""
    if v is None:
        return None
    s = v.strip()
    if s == "":
        return None
    for fmt, timed in FORMS:
        probe = " ".join(s.split()) if timed else s
        try:
            return dt.datetime.strptime(probe, fmt).strftime("%d.%m.%Y")
        except ValueError:
            continue
    return s


def py_pad(v):
    parts = v.split(".")
    if len(parts) != 3:
        return v
    try:
        a, b = int(parts[0]), int(parts[1])
    except ValueError:
        return v
    return f"{a:02d}.{b:02d}.{parts[2]}"


dates = st.builds(lambda d, m, y, sep, pad, time_: (
    (f"{y}{sep}{m:02d}{sep}{d:02d}" if sep in "-." and y % 2 else
     f"{d:02d}{sep}{m:02d}{sep}{y}" if pad else f"{d}{sep}{m}{sep}{y}")
    + (" 10:11:12" if time_ else "")),
    st.integers(0, 32), st.integers(0, 13), st.integers(1990, 2030), st.sampled_from(".-/"), st.booleans(),
    st.booleans())


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(dates, min_size=1, max_size=30))
def test_normalize_date_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(X.normalize_date("v")).collect()]
    assert got == [py_normalize_date(v) for v in values]


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.builds(lambda a, b, c: f"{a}.{b}.{c}", st.integers(0, 150), st.integers(0, 150),
                          st.sampled_from(["2026", "26", "x", ""])), min_size=1, max_size=30))
def test_pad_date_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(X.pad_date("v")).collect()] == [py_pad(v) for v in values]
