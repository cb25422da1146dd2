"""Restoring a master.  All rows are made up."""

import datetime as dt
import random

from rostermill.sinks.master import MASTER_SCHEMA, write_period_csv
from rostermill.sinks.restore import restore_master

ODD = ["a;b", 'say "hi"', "two\nlines", "cr\r\nlf", "\r", " outer ", "\tx", "+7", "'+7", "''+7", "-x", "-5", "'quoted", "'",
       "", None, "Ёж", "\\", "#"]


def expected(value):
    """The value without an apostrophe that protects what follows it from being read as a formula."""
    text = value or ""
    rest = text[1:]
    number = rest[1:].replace(".", "", 1).isdigit()
    risky = rest[:1] in tuple("=+@|\t\r\n") or (rest[:1] == "-" and not number)
    return rest if text[:1] == "'" and risky else text


def test_every_row_comes_back_once(spark, small, tmp_path):
    pick = random.Random(5)
    clinics = spark.read.parquet(f"{small}/clinic_rules.parquet")
    rows = [(f"N{k % 40}", *[pick.choice(ODD) for _ in range(6)], "no such clinic", "7", pick.choice(ODD), pick.choice(ODD),
             dt.date(2026, 2, 27) + dt.timedelta(days=k % 5), k % 4) for k in range(150)]
    rows += rows[:30]
    lost = spark.createDataFrame(rows, MASTER_SCHEMA)
    march = dt.date(2026, 3, 1)
    write_period_csv(lost.filter(lost.processed_date >= march), clinics, f"{tmp_path}/extracts", "day")
    backup = lost.filter((lost.processed_date < march) | (lost.batch_id % 2 == 0))
    got = restore_master(spark, backup, f"{tmp_path}/extracts", clinics, f"{tmp_path}/master")
    want = [(*[expected(v) for v in r[:8]], "", *[expected(v) for v in r[9:11]], r[11]) for r in rows]
    assert sorted(map(tuple, got.collect())) == sorted(want)
