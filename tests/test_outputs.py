"""Reports, reconciliation files, streamed extracts and archives waiting for a password."""

import datetime as dt
from xml.etree import ElementTree as ET

from rostermill.operators import reconcile, reports
from rostermill.sinks.master import read_period_csv
from rostermill.sources import workbooks
from rostermill.sources.tables import  read_mail, read_table


def test_phonetic_text_is_no_cell_text():
    item = ET.fromstring(f'<si xmlns="{workbooks._NS["m"]}"><r><t>A</t></r><r><t>C</t></r><rPh><t>B</t></rPh></si>')
    assert workbooks._text_of(item) == "AC"


def test_numbers_keep_their_digits():
    texts = {"12345678901234567890": "12345678901234567890", "1.2E+19": "12000000000000000000",
             "7.0": "7", "-3": "-3", "0.1": "0.1"}
    assert {v: workbooks._number_text(v) for v in texts} == texts


def test_workbook_folder_takes_both_kinds_in_any_case(spark, tmp_path):
    for name in ("a.xls", "b.XLSX", "c.xlsm", "d.txt"):
        (tmp_path / name).write_bytes(b"x")
    found = workbooks.read_workbook_folder(spark, str(tmp_path)).collect()
    assert sorted(r.filename for r in found) == ["a.xls", "b.XLSX"]


def test_failed_run_reports_a_crash(spark):
    row = reports.report_or_crash(spark, lambda: spark.sql("SELECT raise_error('broken') AS files")).first()
    assert (row.status, row.report_due, row.files) == ("CRASH", True, None)


def test_reconciliation_lists_agree_with_the_counts(spark, small, tmp_path):
    out = str(tmp_path / "out")
    counts = reconcile.write_reconciliation(read_mail(spark, small), *[
        read_table(spark, small, t) for t in ("roster_master", "message_ledger", "filter_rules")], out).first()
    lists = {r["list"]: r["count"] for r in spark.read.parquet(f"{out}/attachments").groupBy("list").count().collect()}
    assert (lists.get("matched", 0), lists.get("missing", 0)) == (counts.matched, counts.missing)
    assert spark.read.parquet(f"{out}/orphaned").count() == counts.orphaned
    assert spark.read.parquet(f"{out}/unprocessed").count() == counts.unprocessed
