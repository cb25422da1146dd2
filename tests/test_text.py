"""Column expressions on small hand-made values, odd ones included."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from rostermill.functions import text as X
from rostermill.operators.dedup import KEY_COLUMNS, KEY_SOURCES, with_record_key


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_normalize_date_forms(spark):
    got = one_col(spark, ["2026-03-01", "1.3.2026", "01/03/2026", "2026-03-01 00:00:00",
                          "1-3-2026", "2026.3.1", " 01.03.2026\xa0", "31.02.2026", "1.1.26",
                          "н/д", "   ", None, "2002-10-06  00:00:00"], X.normalize_date)
    assert got == ["01.03.2026", "01.03.2026", "01.03.2026", "01.03.2026", "01.03.2026",
                   "01.03.2026", "01.03.2026", "31.02.2026", "1.1.26", "н/д", None, None, "06.10.2002"]


def test_clean_cell(spark):
    got = one_col(spark, [" 12.0 \t", "7.00", "-3.0", "12.5", "N/A", "nan", "\xa0", "Иванов\xa0", None],
                  X.clean_cell)
    assert got == ["12", "7", "-3", "12.5", "N/A", "nan", None, "Иванов", None]


def test_pad_date(spark):
    got = one_col(spark, ["1.4.2026", "31.2.2026", "123.5.2026", "1.4", "a.4.2026", "01.04.2026"], X.pad_date)
    assert got == ["01.04.2026", "31.02.2026", "123.05.2026", "1.4", "a.4.2026", "01.04.2026"]


def test_escape_formula(spark):
    got = one_col(spark, ["-500", "-3.14", "-", "-500abc", "=1+1", "+7", "@x", "|a", "\tx", "plain", None],
                  X.escape_formula)
    assert got == ["-500", "-3.14", "'-", "'-500abc", "'=1+1", "'+7", "'@x", "'|a", "'\tx", "plain", ""]


def test_name_key_and_date_key(spark):
    df = spark.createDataFrame([("Ёлкин  Артём", "1.1.2020"), ("ЕЛКИН АРТЕМ", "01.01.2020"),
                                ("nan", "NaT")], "n string, d string")
    rows = df.select(X.name_key("n"), X.date_key("d")).collect()
    assert rows[0] == rows[1]
    assert tuple(rows[2]) == ("", "")


def test_strip_html(spark):
    got = one_col(spark, ["a<br>b<BR>c<br/>d<br />e &amp;quot; &nbsp;<b>x</b>"], X.strip_html)
    assert got == ['a\nbc\nd\ne &quot;  x']


def test_stored_name(spark):
    df = spark.createDataFrame([("dir/a:b?.xlsx", 7), ("x" * 300 + ".xlsx", 8)], "f string, u bigint")
    got = [r[0] for r in df.select(X.stored_name("f", "u")).collect()]
    assert got[0] == "7_a_b_.xlsx"
    assert got[1].startswith("8_") and got[1].endswith(".xlsx") and len(got[1]) == 202


def test_assemble_name(spark):
    df = spark.createDataFrame([("Иванов", "Иван", None), (None, None, None), ("А", " ", "Б")],
                               "a string, b string, c string")
    got = [r[0] for r in df.select(X.assemble_name("a", "b", "c")).collect()]
    assert got == ["Иванов Иван", "", "А  Б"]


def test_sender_address(spark):
    got = one_col(spark, ['"Отдел" <Lists@Ins.Example.com>', " bare@x.example "], X.sender_address)
    assert got == ["lists@ins.example.com", "bare@x.example"]


def test_plain_dates_stay_as_they_are(spark):
    plain = ["01.04.2026", "31.02.2026", "00.00.0000", "99.99.9999"]
    for rule in (X.pad_date, X.normalize_date):
        assert one_col(spark, plain, rule) == plain
    assert one_col(spark, ["01.04.2026\n", " 1.4.2026"], X.normalize_date) == ["01.04.2026"] * 2


def largest_method(df):
    """Bytes of the largest method that Spark generates for a frame."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:([0-9]+)", out.getvalue())))


def test_rules_stay_small_enough_to_be_compiled(spark, small):
    # The JVM never compiles methods of more than 8,000 bytes and runs them many times slower.
    master = spark.read.parquet(f"{small}/roster_master.parquet")
    rows = spark.read.parquet(f"{small}/sheet_rows.parquet")
    assert largest_method(with_record_key(master.select(*KEY_SOURCES)).select(*KEY_COLUMNS)) < 8000
    assert largest_method(master.select(*[X.normalize_date(c) for c in
                                          ("birth_date", "coverage_start", "coverage_end")])) < 8000
    assert largest_method(rows.select(*[X.clean_cell(F.get("cells", F.lit(i))) for i in range(11)])) < 8000


def test_padding_and_times_of_day(spark):
    assert one_col(spark, [" -5.+4.2026", "007.0.x", "1.2.3.4", "1.4."], X.pad_date) == \
        ["-5.04.2026", "07.00.x", "1.2.3.4", "01.04."]
    assert one_col(spark, ["1.3.2026 23:59:59", "1.3.2026 24:00:00", "1/3/2026\t7:5:0", "1-3-2026 10:00:00"],
                   X.normalize_date) == ["01.03.2026", "1.3.2026 24:00:00", "01.03.2026", "1-3-2026 10:00:00"]
