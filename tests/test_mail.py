"""Mail filters and password reading.  All addresses, bodies and passwords here
are made up for the test."""

import datetime as dt

from rostermill.operators import mail

MSG = ("mailbox string, message_id string, uid bigint, sender string, subject string, received_at timestamp, "
       "bodies array<struct<content_type:string,text:string>>, "
       "parts array<struct<filename:string,size_bytes:bigint,file_id:string>>")
RULES = "rule_set string, value string"


def rules(spark):
    return spark.createDataFrame([
        ("allow_sender", "-ins.example.com"), ("subject_keyword", "спис"),
        ("archive_domain", "zip-ins.example.com"), ("notice_sender", "noreply@zip-ins.example.com"),
        ("own_report_subject", "Сводка загрузки"), ("days_back", "7"),
        ("skip_name", "счет"), ("skip_ext", ".pdf")], RULES)


def msg(uid, sender, subject, bodies, at=dt.datetime(2026, 6, 29, 10), mid=None, parts=()):
    return ("box", mid, uid, sender, subject, at, list(bodies), list(parts))


def test_passwords(spark):
    notice = ("Пароль действует в период с 01.06.2026 по 30.06.2026 .\n\n  Xy7!pass9  \nС уважением")
    rows = [msg(1, "noreply@zip-ins.example.com", "Пароль", [("text/plain", notice)]),
            msg(2, "a@zip-ins.example.com", "список", [("text/html", "Файл spisok.zip: <b>k3yZ</b>")]),
            msg(3, "a@zip-ins.example.com", "список", [("text/plain", "Пароль: ab")]),
            msg(4, "a@zip-ins.example.com", "список", [("text/plain", "Пароль поступит позже")]),
            msg(5, "a@zip-ins.example.com", "список", [("text/plain", "нет"), ("text/plain", "Пароль: Qwe1")])]
    m = spark.createDataFrame(rows, MSG)
    monthly = mail.extract_monthly_passwords(m, rules(spark)).collect()
    assert [(r.uid, r.password, r.valid_from, r.valid_to) for r in monthly] == \
        [(1, "Xy7!pass9", dt.date(2026, 6, 1), dt.date(2026, 6, 30))]
    per_msg = sorted((r.uid, r.password) for r in mail.extract_message_passwords(m, rules(spark)).collect())
    # the notice sender is also an archive sender, so its body's first "Пароль" word counts too
    assert per_msg == [(1, "действует"), (2, "k3yZ"), (5, "Qwe1")]


def test_filter_messages(spark):
    rows = [msg(1, "A@X-INS.EXAMPLE.COM", "Список", []),
            msg(2, "a@x-ins.example.com", "Сводка загрузки за день", []),
            msg(3, "a@other.example.com", "список", []),
            msg(4, "noreply@zip-ins.example.com", "Пароль", []),
            msg(5, "a@x-ins.example.com", "список", [], at=dt.datetime(2026, 6, 1))]
    m = spark.createDataFrame(rows, MSG)
    got = sorted((r.uid, r.use) for r in
                 mail.filter_messages(m, rules(spark), dt.datetime(2026, 6, 30, 23, 59, 59)).collect())
    assert got == [(1, "ingest"), (4, "password_only")]


def test_drop_seen_and_merge_ledger(spark):
    rows = [msg(1, "a@x", "s", [], mid="<m1>"), msg(2, "a@x", "s", [], mid="<m1>"),
            msg(3, "a@x", "s", [], mid=None), msg(4, "a@x", "s", [], mid="<old>")]
    m = spark.createDataFrame(rows, MSG)
    ledger = spark.createDataFrame([("<old>", dt.datetime(2025, 1, 1))], "message_id string, seen_at timestamp")
    got = sorted((r.uid, r.identity) for r in mail.drop_seen_messages(m, ledger).collect())
    assert got == [(1, "<m1>"), (3, "uid:3")]
    handled = spark.createDataFrame([("<old>",), ("<m1>",), ("<m1>",)], "message_id string")
    as_of = dt.datetime(2026, 6, 30)
    merged = mail.merge_ledger(ledger, handled, as_of)
    assert sorted((r.message_id, r.seen_at) for r in merged.collect()) == \
        [("<m1>", as_of), ("<old>", dt.datetime(2025, 1, 1))]
    again = mail.merge_ledger(merged, handled, dt.datetime(2026, 7, 1))
    assert sorted(again.collect()) == sorted(merged.collect())


def test_legacy_ledger_import(spark, tmp_path):
    path = tmp_path / "processed_ids.json"
    path.write_text('["<a@x>", "uid:17", "<a@x>"]')   # a made-up legacy id list
    ids = mail.legacy_ledger_ids(spark, str(path))
    ledger = spark.createDataFrame([("<a@x>", dt.datetime(2025, 1, 1))], "message_id string, seen_at timestamp")
    merged = mail.merge_ledger(ledger, ids, dt.datetime(2026, 6, 30))
    assert sorted((r.message_id, r.seen_at) for r in merged.collect()) == \
        [("<a@x>", dt.datetime(2025, 1, 1)), ("uid:17", dt.datetime(2026, 6, 30))]
