"""Extracts written as CSV and as workbooks read back equal the master rows."""

import datetime as dt
import tracemalloc

from rostermill.sinks import master as M
from rostermill.sinks import workbooks as W
from rostermill.sources.workbooks import decode_workbook

MASTER = ("full_name string, birth_date string, policy_no string, coverage_start string, coverage_end string, "
          "insurer string, policyholder string, clinic string, clinic_id string, policy_comment string, "
          "source_file string, processed_date date, batch_id bigint")
CLINICS = "priority int, name string, id string, keywords array<string>, extract_comment boolean"


def small_master(spark):
    d1, d2 = dt.date(2026, 4, 1), dt.date(2026, 4, 30)
    rows = [("ИВАНОВ", "01.01.1990", "007", "01.04.2026", None, "Щит", "ООО; Север", "Клиника А", None, "",
             "1_a.xlsx", d1, 1),
            ("=HYPERLINK()", None, "+7", None, None, None, None, "", None, "-5 дней", "b.xlsx", d2, 2),
            ("ПЕТРОВ", "", "-500", "", "", "Щит", "Юг", "Клиника А", None, None, "b.xlsx", d2, 2)]
    return spark.createDataFrame(rows, MASTER), spark.createDataFrame(
        [(0, "Клиника А ", "0042", ["а"], False)], CLINICS)


def test_month_workbooks_round_trip(spark):
    m, clinics = small_master(spark)
    books = W.period_workbooks(m, clinics, "month", rows_per_book=2).collect()
    assert sorted((b.period, b.rows) for b in books) in ([("master_2026-04", 1), ("master_2026-04", 2)],
                                                         [("master_2026-04", 3)])
    cells = [c for b in books for _, r, c in decode_workbook(bytes(b.content)) if r > 0]
    got = sorted(tuple(c + [None] * (11 - len(c))) for c in cells)
    want = sorted(tuple(v if v != "" else None for v in r) for r in
                  M.extract_rows(m, clinics, escape=True).drop("clinic_id").collect())
    assert got == want
    assert len(books) == 2   # three rows at two per book give two shards


def test_a_sheet_is_rendered_row_by_row():
    tracemalloc.start()
    book = W.render_book(W.BOOK_LABELS, ([f"{k}"] * 11 for k in range(20_000)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000 and sum(1 for _ in decode_workbook(book)) == 20_001


def test_day_csv_round_trip(spark, tmp_path):
    m, clinics = small_master(spark)
    out = str(tmp_path / "extracts")
    M.write_period_csv(m, clinics, out, "day")
    back = M.read_period_csv(spark, out)
    assert sorted(r.period for r in back.collect()) == ["records_2026-04-01", "records_2026-04-30",
                                                        "records_2026-04-30"]
    row = back.filter("period = 'records_2026-04-01'").first()
    assert (row.clinic_id, row.processed_date, row.policy_no) == ("0042", "01.04.2026", "007")
    esc = {r.full_name for r in back.collect()}
    assert "'=HYPERLINK()" in esc
    raw = open(next((tmp_path / "extracts").rglob("part-*.csv")), "rb").read()
    assert raw.startswith(M.BOM.encode()) and raw.count(M.BOM.encode()) == 1 and b"\r\n" in raw
