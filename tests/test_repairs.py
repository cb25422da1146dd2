"""Corrections of stored tables and extracts.  All people and damage here are made up."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from rostermill.sinks import repair
from rostermill.sinks.master import MASTER_SCHEMA, read_period_csv, write_period_csv

ODD = ["a;b", 'say "hi"', "two\nlines", " outer ", "+7", "-x", "'quoted", "", None, "Ёж"]


@pytest.fixture(scope="module")
def clinics(spark, small):
    return spark.read.parquet(f"{small}/clinic_rules.parquet")


def master_rows(days):
    pick = random.Random(3)
    # The fourth day has no line feeds in values, so that its lines can be put in another order.
    return [(f"Имя {k % 7}", *[pick.choice(ODD if k % days != 3 else ODD[:2]) for _ in range(10)], dt.date(2026, 3, 1 + k % days), k % 3)
            for k in range(12 * days)]


def test_all_kinds_of_damage_are_found_and_mended(spark, clinics, tmp_path):
    master = spark.createDataFrame(master_rows(6), MASTER_SCHEMA)
    out = f"{tmp_path}/extracts"
    assert {r.state for r in repair.judge_extracts(master, clinics, out).collect()} == {"fresh"}
    write_period_csv(master, clinics, out, "day")
    files = [next(Path(out).glob(f"period=records_2026-03-0{d}/part-*.csv")) for d in range(1, 7)]
    for path in files:      # checksums would hide the changes below
        path.with_name(f".{path.name}.crc").unlink()
    whole = [f.read_bytes() for f in files]
    files[0].write_bytes(b"")
    files[1].write_bytes(whole[1][3:])
    head, rest = whole[2].split(b"\r\n", 1)
    files[2].write_bytes(head + b"\r\n" + rest + rest)
    files[3].write_bytes(head + b"\r\n" + b"\r\n".join(reversed(whole[3].split(b"\r\n")[1:-1])) + b"\r\n")
    files[4].write_bytes(whole[4].replace("Имя 1".encode(), "Имя 2".encode(), 1))
    found = {r.day.day: (r.state, r.rows) for r in repair.repair_extracts(master, clinics, out).collect()}
    assert found == {1: ("fresh", 12), 2: ("corrupt", 12), 3: ("stale", 12), 4: ("valid", 12), 5: ("stale", 12),
                     6: ("valid", 12)}
    assert files[5].read_bytes() == whole[5] and files[3].exists()
    before = {p: p.stat().st_mtime_ns for p in Path(out).rglob("part-*.csv")}
    assert {r.state for r in repair.repair_extracts(master, clinics, out).collect()} == {"valid"}
    assert {p: p.stat().st_mtime_ns for p in Path(out).rglob("part-*.csv")} == before


def test_failed_repair_leaves_old_extracts(spark, clinics, tmp_path):
    out = f"{tmp_path}/extracts"
    master = spark.createDataFrame(master_rows(2), MASTER_SCHEMA)
    write_period_csv(master, clinics, out, "day")
    old = sorted(map(str, read_period_csv(spark, out).collect()))
    broken = master.withColumn("insurer", F.raise_error(F.lit("disk full")).cast("string"))
    with pytest.raises(Exception, match="disk full"):
        write_period_csv(broken, clinics, out, "day")
    assert sorted(map(str, read_period_csv(spark, out).collect())) == old
