"""Erasing people.  The people who ask and the master's rows are made up from records of the small tables."""

import datetime as dt
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from rostermill.plans import erasure
from rostermill.plans.ingest import Inputs, IngestRun
from rostermill.operators.normalize import normalize_rosters
from rostermill.sinks import parts
from rostermill.sinks.master import MASTER_SCHEMA, read_period_csv, write_period_csv

DAYS = [dt.date(2026, 5, d) for d in (1, 2, 3)]


def rows_of(df):
    return Counter(str(r) for r in df.drop("part").collect())


def test_erased_people_are_gone_everywhere_and_nobody_else(spark, small, tmp_path, monkeypatch):
    inputs = Inputs.from_folder(spark, small)
    formats = IngestRun(inputs, DAYS[0], 1).formats
    records = [r for r in normalize_rosters(inputs.sheet_rows, formats).collect()
               if r.birth_date and len(r.birth_date) == 10 and r.full_name]
    gone, stays = records[0], next(r for r in records if r.full_name != records[0].full_name)
    day, month, year = gone.birth_date.split(".")

    def row(name, birth, when):
        return (name, birth, *["x"] * 9, when, 1)
    erased = [row(gone.full_name, gone.birth_date, DAYS[0]), row(f" {gone.full_name.lower()}  ", f"{year}-{month}-{day}", DAYS[1]),
              row(gone.full_name, gone.birth_date, DAYS[2])]
    kept = [row(gone.full_name, None, DAYS[0]), row(gone.full_name, "01.01.1901", DAYS[0]), row(None, gone.birth_date, DAYS[0]),
            row(stays.full_name, stays.birth_date, DAYS[1]), row(stays.full_name, stays.birth_date, DAYS[1])]
    inputs = replace(inputs, master=spark.createDataFrame(erased + kept, MASTER_SCHEMA))
    out = f"{tmp_path}/extracts"
    write_period_csv(inputs.master, inputs.clinic_rules, out, "day")
    tables = erasure.store_erasable(inputs, f"{tmp_path}/tables", files_per_part=5)
    requests = spark.createDataFrame([(gone.full_name, gone.birth_date), (gone.full_name.lower(), gone.birth_date),
                                      ("Nobody", "02.02.1902"), ("", "02.02.1902"), (stays.full_name, "31.02.1999"),
                                      (None, None)], "full_name string, birth_date string")

    before = rows_of(tables.read("master")), rows_of(tables.read("sheet_rows"))
    assert before == (rows_of(inputs.master), rows_of(inputs.sheet_rows))
    with monkeypatch.context() as broken:
        def fail(*_):
            raise OSError("made-up failure of the storage")
        broken.setattr(parts, "publish", fail)
        with pytest.raises(OSError):
            erasure.erase_people(inputs, tables, requests, out)
    assert (rows_of(tables.read("master")), rows_of(tables.read("sheet_rows"))) == before

    found = {r.name: tuple(r)[1:] for r in erasure.erase_people(inputs, tables, requests, out).collect()}
    places = {(r.file_id, r.row_idx) for r in records if (r.full_name.replace("Ё", "Е"), r.birth_date)
              == (gone.full_name.replace("Ё", "Е"), gone.birth_date)}
    assert found == {gone.full_name.replace("Ё", "Е"): (gone.birth_date, 3, len(places), 3), "NOBODY": ("02.02.1902", 0, 0, 0)}
    assert rows_of(tables.read("master")) == rows_of(spark.createDataFrame(kept, MASTER_SCHEMA))
    old = {(r.file_id, r.sheet_idx, r.row_idx): r.cells for r in inputs.sheet_rows.collect()}
    new = {(r.file_id, r.sheet_idx, r.row_idx): r.cells for r in tables.read("sheet_rows").collect()}
    assert new == {k: [] if k[1] == 0 and (k[0], k[2]) in places else v for k, v in old.items()}
    assert Counter(r.period[-2:] for r in read_period_csv(spark, out).collect()) == {"01": 3, "02": 2}
    assert [len(p.read_bytes().splitlines()) for p in Path(f"{out}/period=records_2026-05-03").glob("*.csv")] == [1]
    assert all(Path(f).is_dir() for f in tables.superseded()) and len(tables.superseded()) >= 4

    version = tables.listed()
    assert {tuple(r)[2:] for r in erasure.erase_people(inputs, tables, requests, out).collect()} == {(0, 0, 0)}
    assert tables.listed() == version
