"""Reports on small cases worked out by hand.  Files, people, mail and passwords are made up."""

import datetime as dt
from types import SimpleNamespace

from rostermill import jobs
from rostermill.operators import enrich, mail, reports
from rostermill.operators.layouts import COMMENT_HEADER_KEYWORDS, COMMENT_TEXT_KEYWORDS
from rostermill.sinks.master import MASTER_SCHEMA, slice_day
from rostermill.sources.tables import MAIL_SCHEMA

OUTCOMES = "file_id string, status string, new_records bigint, filename string, file_order bigint"


def outcomes(spark):
    return spark.createDataFrame([
        ("good", "processed", 3, "a.xlsx", 1), ("rule1", "skipped_rule", 0, "b.XLS", 2), ("rule2", "skipped_rule", 0, "b.pdf", 3),
        ("notice", "empty", 0, "11140 x.xls", 4), ("blank", "empty", 0, "c.xls", 5), ("odd", "unknown_format", 0, "d.xls", 6),
        ("broken", "convert_failed", 0, "e.xls", 7), ("twice", "all_duplicates", 0, "f.xls", 8),
        ("headless", "header_not_found", 0, "g.xls", 9), ("headless2", "header_not_found", 0, "h.xls", 10)], OUTCOMES)


def issues(spark):
    records = spark.createDataFrame([
        ("good", "B", None, None), ("good", "A", None, None), ("good", None, None, None), ("good", "C", "01.01.2026", None),
        ("twice", "D", None, "01.01.2026")], "file_id string, full_name string, coverage_start string, coverage_end string")
    attributes = spark.createDataFrame([
        ("good", enrich.UNKNOWN_CLINIC, False, ""), ("twice", "Clinic", True, ""), ("blank", "Clinic", True, "text"),
        ("rule1", enrich.UNKNOWN_CLINIC, True, "")], "file_id string, clinic string, extract_comment boolean, comment string")
    run = SimpleNamespace(records=records, attributes=attributes, eligible=outcomes(spark).filter("status <> 'skipped_rule'"))
    return reports.quality_issues(run, outcomes(spark))


def test_every_kind_of_issue(spark):
    assert {(r.file_id, r.kind): (r.n, r.names) for r in issues(spark).collect()} == {
        ("good", "no_dates"): (3, ["A", "B"]), ("good", "unmatched_clinic"): (1, []), ("twice", "missing_comment"): (1, []),
        ("broken", "file_error"): (1, []), ("odd", "unknown_format"): (1, [])}


def test_skips_by_reason(spark):
    assert {(r.reason, r.subtype): r.files for r in reports.skip_breakdown(outcomes(spark)).collect()} == {
        ("rule", "spreadsheet"): 1, ("rule", "other"): 1, ("empty", "notice"): 1, ("empty", "other"): 1,
        ("unknown", "all"): 1, ("total", "all"): 5}


def test_totals_and_status_of_a_run(spark):
    # A missing header is an error in one of these two layouts only.
    formats = spark.createDataFrame([("headless", "luchi"), ("headless2", "reso")], "file_id string, format string")
    assert tuple(reports.run_report(outcomes(spark), issues(spark), formats).first()) == (10, 1, 5, 2, 3, 1, 1, "FAIL", True)
    quiet = outcomes(spark).filter("status = 'all_duplicates'")
    assert tuple(reports.run_report(quiet, issues(spark).limit(0), formats).first()) == (1, 0, 0, 0, 0, 0, 0, "OK", False)


def test_first_issues_of_each_kind_in_file_order(spark):
    many = spark.createDataFrame([(f"f{k}", kind, k) for k in range(200) for kind in ("x", "y") if kind == "x" or k > 197],
                                 "file_id string, kind string, n bigint")
    order = spark.createDataFrame([(f"f{k}", 1000 - k) for k in range(200)], "file_id string, file_order bigint")
    got = sorted(map(tuple, reports.sample_issues(many, order, 3).collect()))
    assert got == [("x", 1, "f199", 199), ("x", 2, "f198", 198), ("x", 3, "f197", 197), ("y", 1, "f199", 199), ("y", 2, "f198", 198)]


def test_preview_reaches_across_chunks(spark):
    rows = [("long", k, f"N{k}") for k in (4095, 4096, 9000, 9001, 20000)] + [("short", 7, "S")]
    frame = spark.createDataFrame(rows, "file_id string, row_idx int, full_name string").selectExpr(
        "*", "'p' AS policy_no", "'c' AS clinic")
    assert sorted((r.file_id, r["rank"], r.full_name, r.remaining) for r in reports.preview_files(frame).collect()) == [
        ("long", 1, "N4095", 2), ("long", 2, "N4096", 2), ("long", 3, "N9000", 2), ("short", 1, "S", 0)]


def test_people_sent_again(spark):
    def sent(file, name, insurer="X"):
        return (file, name, "1", "01.01.2026", "31.12.2026", "c", insurer)
    rows = spark.createDataFrame([sent("a", "Ann"), sent("a", "Ann"), sent("b", "ANN "), sent("b", "Bob"), sent("b", "Bob"),
                                  sent("c", "Eve", " "), sent("b", "Eve", None)],
                                 "file_id string, full_name string, policy_no string, coverage_start string, "
                                 "coverage_end string, clinic string, insurer string")
    order = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "file_id string, file_order int")
    assert {r.insurer: (r["keys"], r.dropped_rows) for r in reports.resent_people(rows, order).collect()} == {
        "X": (1, 1), reports.UNKNOWN_INSURER: (1, 1)}


def test_policy_comment_of_each_file(spark):
    head, later = COMMENT_HEADER_KEYWORDS[0], COMMENT_HEADER_KEYWORDS[-1]
    prose = f"{COMMENT_TEXT_KEYWORDS[0]} and everything else that the policy holds"
    rows = spark.createDataFrame([
        ("headed", 0, 0, ["x", later.upper()]), ("headed", 0, 1, [None, "second choice"]), ("headed", 0, 2, [head]),
        ("headed", 0, 3, [" "]), ("headed", 0, 4, [None]), ("headed", 0, 5, [" under the heading "]), ("headed", 0, 6, [prose]),
        ("prose", 0, 0, [None, "x"]), ("prose", 0, 900, ["x", None, f" {prose} "]), ("prose", 0, 901, [prose + "!"]),
        ("second sheet", 0, 0, ["x"]), ("second sheet", 1, 3, [prose]),
        ("none", 0, 0, None), ("none", 0, 1, ["a long cell without any word that matters"]), ("none", 0, 19, [head])],
        "file_id string, sheet_idx int, row_idx int, cells array<string>")
    assert {r.file_id: r.comment for r in enrich.pick_policy_comments(rows).collect()} == {
        "headed": "under the heading", "prose": prose, "second sheet": prose, "none": ""}


def test_records_take_comment_and_clinic_of_their_file(spark):
    records = spark.createDataFrame([("a", "own"), ("a", " "), ("b", None), ("c", None)], "file_id string, row_comment string")
    files = spark.createDataFrame([("a", "A", "1", True, "file"), ("b", "B", "2", False, "file")],
                                  "file_id string, clinic string, clinic_id string, extract_comment boolean, comment string")
    assert sorted(map(tuple, enrich.enrich_records(records, files).collect())) == [
        ("a", "A", "1", "file"), ("a", "A", "1", "own"), ("b", "B", "2", ""), ("c", enrich.UNKNOWN_CLINIC, "", "")]


def test_passwords_in_the_order_they_are_tried(spark):
    rules = spark.createDataFrame([("archive_domain", "insurer.example"), ("notice_sender", "notice@x.example")],
                                  "rule_set string, value string")

    def message(box, uid, word):
        return (box, None, uid, "a@insurer.example", "", dt.datetime(2026, 3, uid), [("text/plain", f"Пароль: {word}")], [])
    messages = spark.createDataFrame([message("m", 3, "later-word"), message("m", 1, "first-word"), message("m", 5, "first-word"),
                                      message("n", 1, "other-word")], MAIL_SCHEMA)
    landed = spark.createDataFrame([("z1", "m", 1, "a.ZIP"), ("z2", "none", 1, "a.zip"), ("x", "m", 1, "a.xls"),
                                    ("z3", "m", None, "a.zip")], "file_id string, mailbox string, uid bigint, filename string")
    got = {r.file_id: (r.passwords, r.n_passwords) for r in mail.pair_archives_with_passwords(landed, messages, rules).collect()}
    assert got == {"z1": (["first-word", "later-word"], 2), "z2": ([], 0)}


def test_rows_of_one_day(spark):
    rows = [(f"N{k}", *["x"] * 10, dt.date(2026, 3, k), 1) for k in (1, 2, 2, 3)]
    assert [r.full_name for r in slice_day(spark.createDataFrame(rows, MASTER_SCHEMA), dt.date(2026, 3, 2)).collect()] == ["N2", "N2"]


def test_one_layout_equals_its_share_of_all(spark, small):
    formats = {r.file_id: r.format for r in jobs.detect_formats(spark, small).collect()}
    every = [tuple(r) for r in jobs.normalize_rosters(spark, small).collect()]
    for layout in ("reso", "alfa"):
        own = [r for r in every if formats[r[0]] == layout]
        assert own and sorted(map(str, own)) == sorted(str(tuple(r)) for r in jobs.normalized_layout(spark, small, layout).collect())
