"""Appends, reads and compactions of the master table.  All rows are made up."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rostermill.sinks.master import MASTER_SCHEMA, append_master, read_master, write_batches
from rostermill.sinks.table import MasterTable

JUNE = dt.date(2026, 6, 1)


def batch(spark, number, rows):
    """Rows as (name, day of June)."""
    return spark.createDataFrame([(n, None, "1", None, None, "", "x", "", "", "", "f", JUNE.replace(day=d), number)
                                  for n, d in rows], MASTER_SCHEMA)


def content(df):
    return sorted(map(str, df.collect()))


def test_compaction_changes_files_but_no_row(spark, tmp_path):
    table = MasterTable(spark, str(tmp_path / "master"), rows_per_file=4)
    assert table.read().count() == 0 and table.compact(JUNE).count() == 0
    sent = [batch(spark, 1, [("a", 1), ("a", 1), ("b", 2)]), batch(spark, 2, [(f"c{k}", 1) for k in range(7)]),
            batch(spark, 3, [("d", 2), ("e", 3)])]
    for number, rows in enumerate(sent, 1):
        table.append(rows, number)
    whole = content(table.read())
    assert whole == sorted(sum(map(content, sent), []))
    closed = {r.day.day: r[1:] for r in table.compact(JUNE.replace(day=3)).collect()}
    assert closed == {1: (2, 9, 3), 2: (2, 2, 1)}
    assert content(table.read()) == whole
    for day, (_, _, files) in closed.items():
        assert len(list(Path(table.path).glob(f"closed/*/processed_date=2026-06-0{day}/*/*.parquet"))) == files
    before = set(Path(table.path).rglob("*"))
    assert {r.day.day: r[1:] for r in table.compact(JUNE.replace(day=3)).collect()} == closed
    assert set(Path(table.path).rglob("*")) == before       # nothing was written

    # A batch with a late row and one for an open day; its retry replaces both.
    table.append(batch(spark, 4, [("wrong", 2), ("wrong", 3)]), 4)
    late = batch(spark, 4, [("f", 2), ("g", 3)])
    table.append(late, 4)
    whole = sorted(whole + content(late))
    assert content(table.read()) == whole
    assert {r.day.day: r[1:] for r in table.compact(JUNE.replace(day=3)).collect()} == {1: (2, 9, 3), 2: (3, 3, 1)}
    assert content(table.read()) == whole
    # Days that close later join in; an earlier date opens none again.
    assert {r.day.day: r[1:] for r in table.compact(JUNE.replace(day=4)).collect()}[3] == (2, 2, 1)
    assert table.compact(JUNE).count() == 3 and content(table.read()) == whole


def test_failed_compaction_loses_no_row(spark, tmp_path, monkeypatch):
    from rostermill.sinks import table as module
    table = MasterTable(spark, str(tmp_path / "master"))
    table.append(batch(spark, 1, [("a", 1), ("b", 2)]), 1)
    whole = content(table.read())
    with monkeypatch.context() as patch:
        patch.setattr(module, "publish", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            table.compact(JUNE.replace(day=9))
    assert content(table.read()) == whole
    assert table.compact(JUNE.replace(day=9)).agg(F.sum("rows")).first()[0] == 2
    assert content(table.read()) == whole


def test_every_day_and_batch_has_one_file(spark, tmp_path):
    rows = batch(spark, 1, [(f"a{k}", 1 + k % 2) for k in range(40)]).repartition(4)
    append_master(rows, str(tmp_path / "appended"), 7)
    assert len(list((tmp_path / "appended").rglob("*.parquet"))) == 2
    many = rows.unionByName(rows.withColumn("batch_id", F.lit(2).cast("bigint")))
    write_batches(many, str(tmp_path / "written"))
    assert len(list((tmp_path / "written").rglob("*.parquet"))) == 4
    assert content(read_master(spark, str(tmp_path / "written"))) == content(many)
