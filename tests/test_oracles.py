"""Jobs compared with SQL that states their expected result, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from rostermill import jobs
from rostermill.functions import text
from rostermill.operators import dedup, detect, enrich, files, mail, reconcile, reports
from rostermill.sinks import master

CASES = {
    "count_by_source": (jobs.count_by_source, reconcile.COUNT_BY_SOURCE_SQL),
    "find_unprocessed_messages": (jobs.find_unprocessed_messages, reconcile.FIND_UNPROCESSED_MESSAGES_SQL),
    "drop_seen_messages": (jobs.drop_seen_messages, mail.DROP_SEEN_MESSAGES_SQL),
    "retain_recent_ledger": (jobs.retain_recent_ledger, mail.RETAIN_RECENT_LEDGER_SQL),
    "slice_month_end": (jobs.slice_month_end, master.SLICE_MONTH_END_SQL),
    "flag_skipped_files": (jobs.flag_skipped_files, files.FLAG_SKIPPED_FILES_SQL),
    "prefer_xlsx": (jobs.prefer_xlsx, files.PREFER_XLSX_SQL),
    "explode_attachments": (jobs.explode_attachments, mail.EXPLODE_ATTACHMENTS_SQL),
    "merge_ledger": (jobs.merge_ledger, mail.MERGE_LEDGER_SQL),
    "find_orphan_sources": (jobs.find_orphan_sources, reconcile.FIND_ORPHAN_SOURCES_SQL),
    "describe_attachments": (jobs.describe_attachments, files.DESCRIBE_ATTACHMENTS_SQL),
    "strip_html": (jobs.strip_html, mail.STRIP_HTML_SQL),
    "sender_stats": (jobs.sender_stats, reconcile.SENDER_STATS_SQL),
    "insurer_month_volume": (jobs.insurer_month_volume, reports.INSURER_MONTH_VOLUME_SQL),
    "escape_formulas": (jobs.escape_formulas, text.ESCAPE_FORMULAS_SQL),
    "with_record_key": (jobs.with_record_key, dedup.WITH_RECORD_KEY_SQL),
    "master_repeated_keys": (jobs.master_repeated_keys, dedup.MASTER_REPEATED_KEYS_SQL),
    "load_master_keys": (jobs.load_master_keys, dedup.LOAD_MASTER_KEYS_SQL),
    "backfill_clinic_ids": (jobs.backfill_clinic_ids, enrich.BACKFILL_CLINIC_IDS_SQL),
    "month_end_export": (jobs.month_end_export, master.MONTH_END_EXPORT_SQL),
    "normalize_dates": (jobs.normalize_dates, text.NORMALIZE_DATES_SQL),
    "pad_dates": (jobs.pad_dates, text.PAD_DATES_SQL),
    "clean_cells": (jobs.clean_cells, text.CLEAN_CELLS_SQL),
    "route_by_sender": (jobs.route_by_sender, detect.ROUTE_BY_SENDER_SQL),
    "classify_by_content": (jobs.classify_by_content, detect.CLASSIFY_BY_CONTENT_SQL),
    "detect_formats": (jobs.detect_formats, detect.DETECT_FORMATS_SQL),
}
TABLES = ["roster_master", "mail_messages", "message_ledger", "landed_files", "filter_rules", "clinic_rules", "sheet_rows", "sender_rules",
          "content_rules"]


def norm(v):
    """A sortable form of one value: nulls first, timestamps without zone."""
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    return (v is not None, "" if v is None else str(v))


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    fn, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = sorted(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())
    got = sorted(tuple(norm(v) for v in r) for r in fn(spark, folder).collect())
    assert got == want
