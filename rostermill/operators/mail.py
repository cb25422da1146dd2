"""Landed mail: which messages a run reads, archive passwords, attachments and the ledger.

Everything here is column expressions over the message table plus joins with
the small rule table; bodies are searched with regular expressions inside the
JVM.  Rule values are gathered into one single-row frame (a handful of short
strings) that is cross-joined, which Spark plans as a broadcast of that row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X

MAX_ATTACHMENT_BYTES = 50 * 1024 * 1024
PERIOD_PHRASE = "в период с"
PERIOD_RE = r"(?U)в период с\s+([0-9]{2}\.[0-9]{2}\.[0-9]{4})\s+по\s+([0-9]{2}\.[0-9]{2}\.[0-9]{4})"
# A password line of a notice: 4 to 30 printable ASCII characters, no space.
PASSWORD_LINE_RE = r"^[\x21-\x7e]{4,30}$"
# Words that show a "password" token is prose ("will follow", "from").
NOT_A_PASSWORD = ["поступит", "от"]


def rule_values(filter_rules: DataFrame) -> DataFrame:
    """One row: every rule set of filter_rules as an array column of its values."""
    sets = ["skip_name", "skip_ext", "allow_sender", "subject_keyword", "archive_domain",
            "notice_sender", "own_report_subject", "days_back"]
    return filter_rules.agg(*[
        F.coalesce(F.collect_list(F.when(F.col("rule_set") == s, F.col("value"))),
                   F.array().cast("array<string>")).alias(s) for s in sets])


def contains_any(text, values_col: str):
    return F.exists(F.col(values_col), lambda v: F.contains(text, F.lower(v)))


def passes_list(text, values_col: str):
    """True when the list is empty or some value occurs in text."""
    return (F.size(F.col(values_col)) == 0) | contains_any(text, values_col)


def filter_messages(messages: DataFrame, filter_rules: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Messages a run reads ('ingest') and notices read only for their password."""
    rules = rule_values(filter_rules)
    sender = F.lower(F.coalesce("sender", F.lit("")))
    subject = F.coalesce("subject", F.lit(""))
    days = F.coalesce(F.get(F.col("days_back"), 0).try_cast("int"), F.lit(7))
    start = F.date_sub(F.to_date(F.lit(as_of)), days).cast("timestamp")
    in_window = (F.col("received_at") >= start) & (F.col("received_at") <= F.lit(as_of))
    lists = passes_list(sender, "allow_sender") & passes_list(F.lower(subject), "subject_keyword")
    own = F.exists(F.col("own_report_subject"), lambda v: F.contains(subject, v))
    notice = contains_any(sender, "notice_sender")
    use = (F.when(in_window & lists & ~own, F.lit("ingest"))
           .when(in_window & notice & ~lists, F.lit("password_only")))
    return (messages.crossJoin(rules).select("mailbox", "uid", "message_id", use.alias("use"))
            .filter(F.col("use").isNotNull()))


def drop_seen_messages(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Messages not in the ledger, one per identity: the one with the smallest uid."""
    m = messages.select("mailbox", "uid", X.message_identity().alias("identity"))
    unseen = m.join(ledger.select(F.col("message_id").alias("identity")), "identity", "left_anti")
    first = unseen.groupBy("identity").agg(F.min("uid").alias("uid"))
    return unseen.join(first, ["identity", "uid"]).select("mailbox", "uid", "identity")


def body_texts():
    """Bodies as plain text, HTML bodies passed through strip_html, in order."""
    return F.transform(F.coalesce(F.col("bodies"), F.array()), lambda b: F.when(
        F.lower(b["content_type"]) == "text/html", X.strip_html(b["text"])).otherwise(b["text"]))


def _first_non_null(arr):
    return F.get(F.filter(arr, lambda v: v.isNotNull()), 0)


def monthly_password_of(text):
    """struct(password, valid_from, valid_to) read from one notice body, or null."""
    period = F.regexp_extract(text, PERIOD_RE, 0)
    lines = F.transform(F.split(text, "\n", -1), lambda ln: X.strip_ws(ln))
    idx = F.transform(lines, lambda ln, i: F.struct(i.alias("i"), ln.alias("ln")))
    first = F.array_min(F.transform(F.filter(idx, lambda p: p["ln"].contains(PERIOD_PHRASE)),
                                    lambda p: p["i"]))
    later = F.filter(idx, lambda p: (p["i"] > first) & ~p["ln"].contains(PERIOD_PHRASE)
                     & p["ln"].rlike(PASSWORD_LINE_RE))
    pw = F.get(later, 0)["ln"]
    valid_from = F.call_function("try_to_date", F.regexp_extract(text, PERIOD_RE, 1), F.lit("dd.MM.yyyy"))
    valid_to = F.call_function("try_to_date", F.regexp_extract(text, PERIOD_RE, 2), F.lit("dd.MM.yyyy"))
    return F.when((period != "") & pw.isNotNull(),
                  F.struct(pw.alias("password"), valid_from.alias("valid_from"), valid_to.alias("valid_to")))


def extract_monthly_passwords(messages: DataFrame, filter_rules: DataFrame) -> DataFrame:
    """Monthly archive passwords and their validity from the notice sender's mail."""
    rules = rule_values(filter_rules).select("notice_sender")
    m = messages.crossJoin(rules).filter(contains_any(F.lower(F.coalesce("sender", F.lit(""))),
                                                      "notice_sender"))
    found = _first_non_null(F.transform(body_texts(), monthly_password_of))
    return (m.select("mailbox", "uid", found.alias("p")).filter(F.col("p").isNotNull())
            .select("mailbox", "uid", "p.password", "p.valid_from", "p.valid_to"))


def word_after(text, marker: str, skipped: str = ""):
    """The first word behind the first ``marker``, after any blanks and ``skipped`` characters."""
    behind = F.get(F.split(text, marker, 2), F.lit(1))
    words = F.split(F.regexp_replace(F.coalesce(behind, F.lit("")), rf"(?U)^[\s{skipped}]+", ""), r"(?U)\s+", 2)
    return words[0]


def message_password_of(text):
    """A word behind an archive's name, else one behind the label "password"."""
    zip_token = word_after(text, r"\.zip", ":")
    label_token = word_after(text, "[Пп]ароль", ":")
    label_ok = (F.length(label_token) >= 3) & ~X.contains_any_literal(F.lower(label_token), NOT_A_PASSWORD)
    return F.when(F.length(zip_token) >= 4, zip_token).when(label_ok, label_token)


def extract_message_passwords(messages: DataFrame, filter_rules: DataFrame) -> DataFrame:
    """Per-message archive passwords from mail of the archive senders."""
    rules = rule_values(filter_rules).select("archive_domain")
    m = messages.crossJoin(rules).filter(contains_any(F.lower(F.coalesce("sender", F.lit(""))),
                                                      "archive_domain"))
    found = _first_non_null(F.transform(body_texts(), message_password_of))
    return (m.select("mailbox", "uid", found.alias("password"))
            .filter(F.col("password").isNotNull()))


def mailbox_passwords(messages: DataFrame, filter_rules: DataFrame) -> DataFrame:
    """All archive passwords of each mailbox with their try order (rank ascending):
    monthly ones newest first, then per-message ones in arrival order; a text
    already listed keeps its first place."""
    monthly = extract_monthly_passwords(messages, filter_rules).select(
        "mailbox", "uid", "password", F.lit(0).alias("kind"), (-F.col("uid")).alias("o"))
    per_msg = extract_message_passwords(messages, filter_rules).select(
        "mailbox", "uid", "password", F.lit(1).alias("kind"), F.col("uid").alias("o"))
    both = monthly.unionByName(per_msg)
    return (both.groupBy("mailbox", "password")
            .agg(F.min(F.struct("kind", "o")).alias("rank"), F.max("uid").alias("last_uid")))


def archive_files(landed_files: DataFrame) -> DataFrame:
    return landed_files.filter(F.lower("filename").endswith(".zip") & F.col("uid").isNotNull())


def pair_archives_with_passwords(landed_files: DataFrame, messages: DataFrame,
                                 filter_rules: DataFrame) -> DataFrame:
    """Each mailed archive with the ordered distinct passwords mailed to its mailbox."""
    pw = mailbox_passwords(messages, filter_rules)
    lists = (pw.groupBy("mailbox")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "password"))).alias("l"))
             .select("mailbox", F.transform("l", lambda s: s["password"]).alias("passwords")))
    return (archive_files(landed_files).select("file_id", "mailbox")
            .join(lists, "mailbox", "left")
            .select("file_id", F.coalesce("passwords", F.array().cast("array<string>")).alias("passwords"))
            .withColumn("n_passwords", F.size("passwords")))


def current_passwords(messages: DataFrame, filter_rules: DataFrame, as_of: dt.date) -> DataFrame:
    """Per mailbox, the latest monthly password still valid on ``as_of``."""
    monthly = extract_monthly_passwords(messages, filter_rules)
    valid = monthly.filter(F.col("valid_to").isNotNull() & (F.col("valid_to") >= F.lit(as_of)))
    return (valid.groupBy("mailbox")
            .agg(F.max_by(F.struct("password", "valid_to"), "uid").alias("p"))
            .select("mailbox", "p.password", "p.valid_to"))


def attachment_parts(messages: DataFrame) -> DataFrame:
    """One row per attachment part with its 0-based position."""
    return messages.select("mailbox", "uid", "sender", "message_id",
                           F.posexplode("parts").alias("part_idx", "p")) \
        .select("mailbox", "uid", "sender", "message_id", "part_idx",
                F.col("p.filename").alias("filename"), F.col("p.size_bytes").alias("size_bytes"),
                F.col("p.file_id").alias("file_id"))


def explode_attachments(messages: DataFrame, filter_rules: DataFrame) -> DataFrame:
    """Named parts up to the size limit, routed to 'sheet', 'archive' or 'ignored'."""
    rules = rule_values(filter_rules).select("archive_domain")
    parts = attachment_parts(messages).filter(
        F.col("filename").isNotNull() & (X.strip_ws("filename") != "")
        & (F.col("size_bytes") <= MAX_ATTACHMENT_BYTES))
    low = F.lower("filename")
    route = (F.when(low.rlike(r"\.(xlsx|xls)$"), F.lit("sheet"))
             .when(low.endswith(".zip") & contains_any(F.lower(F.coalesce("sender", F.lit(""))),
                                                       "archive_domain"), F.lit("archive"))
             .otherwise(F.lit("ignored")))
    return (parts.crossJoin(rules)
            .select("mailbox", "uid", "part_idx", "filename", "size_bytes", route.alias("route")))


def merge_ledger(ledger: DataFrame, handled_ids: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Ledger plus newly handled ids; an id already present keeps its first seen time."""
    new = (handled_ids.select("message_id").distinct()
           .join(ledger.select("message_id"), "message_id", "left_anti")
           .withColumn("seen_at", F.lit(as_of).cast("timestamp")))
    return ledger.select("message_id", "seen_at").unionByName(new)


def legacy_ledger_ids(spark, path: str) -> DataFrame:
    """Message ids of a legacy JSON ledger file holding one array of id strings."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.explode(F.from_json("value", "array<string>")).alias("message_id"))


def retain_recent_ledger(ledger: DataFrame, n: int = 5000) -> DataFrame:
    """The n most recently seen ledger ids (ties by id)."""
    return ledger.orderBy(F.desc("seen_at"), "message_id").limit(n)


# SQL stating the expected results over the input tables (registered as views under their names).
DROP_SEEN_MESSAGES_SQL = """
WITH m AS (SELECT mailbox, uid, coalesce(message_id, 'uid:' || CAST(uid AS VARCHAR)) AS identity
           FROM mail_messages),
unseen AS (SELECT * FROM m WHERE identity NOT IN (SELECT message_id FROM message_ledger))
SELECT mailbox, uid, identity FROM unseen u
WHERE uid = (SELECT min(uid) FROM unseen v WHERE v.identity = u.identity)
"""

RETAIN_RECENT_LEDGER_SQL = """
SELECT message_id, seen_at FROM message_ledger ORDER BY seen_at DESC, message_id LIMIT 5000
"""

EXPLODE_ATTACHMENTS_SQL = """
SELECT m.mailbox, m.uid, CAST(i AS INTEGER) AS part_idx, m.parts[i + 1].filename AS filename,
       m.parts[i + 1].size_bytes AS size_bytes,
       CASE WHEN regexp_matches(lower(m.parts[i + 1].filename), '\\.(xlsx|xls)$') THEN 'sheet'
            WHEN ends_with(lower(m.parts[i + 1].filename), '.zip') AND EXISTS (
                 SELECT 1 FROM filter_rules r WHERE r.rule_set = 'archive_domain'
                 AND contains(lower(coalesce(m.sender, '')), lower(r.value))) THEN 'archive'
            ELSE 'ignored' END AS route
FROM mail_messages m, range(len(m.parts)) AS t(i)
WHERE m.parts[i + 1].filename IS NOT NULL AND trim(m.parts[i + 1].filename) <> ''
  AND m.parts[i + 1].size_bytes <= 52428800
"""

MERGE_LEDGER_SQL = """
WITH handled AS (SELECT DISTINCT coalesce(message_id, 'uid:' || CAST(uid AS VARCHAR)) AS message_id
                 FROM mail_messages)
SELECT message_id, seen_at FROM message_ledger
UNION ALL
SELECT message_id, TIMESTAMPTZ '2026-06-30 23:59:59+00' AS seen_at FROM handled
WHERE message_id NOT IN (SELECT message_id FROM message_ledger)
"""

STRIP_HTML_SQL = """
SELECT m.mailbox, m.uid, CAST(i AS INTEGER) AS body_idx,
       replace(replace(replace(
         regexp_replace(regexp_replace(m.bodies[i + 1].text, '<br ?/?>', chr(10), 'g'), '<[^>]*>', '', 'g'),
         '&quot;', '"'), '&amp;', '&'), '&nbsp;', ' ') AS text
FROM mail_messages m, range(len(m.bodies)) AS t(i)
WHERE lower(m.bodies[i + 1].content_type) = 'text/html'
"""
