"""Deciding each file's layout: sender routing, content rules, then a generic header check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X
from ..sources.tables import bounded_broadcast

CONTENT_ROWS = 25   # top rows of sheet 0 read by the content rules
GENERIC_ROWS = 20   # top rows of sheet 0 read by the generic header check


def files_with_rows(sheet_rows: DataFrame) -> DataFrame:
    """Files that have a decoded grid.  Every sheet has a row 0, so this reads one row per sheet."""
    return sheet_rows.filter(F.col("row_idx") == 0).select("file_id").distinct()


def mail_files(landed_files: DataFrame, messages: DataFrame) -> DataFrame:
    """Landed files that came by mail with the sender and subject of their message."""
    msg = messages.select("mailbox", "uid", "sender", "subject")
    return (landed_files.filter(F.col("uid").isNotNull())
            .select("file_id", "mailbox", "uid")
            .join(msg, ["mailbox", "uid"], "left"))


def route_by_sender(landed_files: DataFrame, messages: DataFrame, sender_rules: DataFrame) -> DataFrame:
    """Format of the first sender rule (smallest priority) matching each mail file's address."""
    files = mail_files(landed_files, messages).select("file_id", X.sender_address("sender").alias("addr"))
    rules = bounded_broadcast(sender_rules.select(
        "priority", F.lower(F.trim("sender_key")).alias("key"), "format"))
    addr, key = F.col("addr"), F.col("key")
    has_at = key.contains("@")
    cond = ((has_at & (addr == key)) | addr.endswith(F.concat(F.lit("@"), key))
            | (~has_at & addr.contains(key)))
    return (files.join(rules, cond, "left")
            .groupBy("file_id").agg(F.min_by("format", "priority").alias("format")))


def top_text(sheet_rows: DataFrame, n_rows: int) -> DataFrame:
    """Per file: the non-null cells of the first n rows of sheet 0, joined by spaces, lower-cased."""
    rows = (sheet_rows.filter((F.col("sheet_idx") == 0) & (F.col("row_idx") < n_rows))
            .select("file_id", "row_idx", F.concat_ws(" ", "cells").alias("t"),
                    F.exists("cells", lambda c: c.isNotNull()).alias("has")))
    parts = F.array_sort(F.collect_list(F.when(F.col("has"), F.struct("row_idx", "t"))))
    return (rows.groupBy("file_id")
            .agg(F.lower(F.array_join(F.transform(parts, lambda p: p["t"]), " ")).alias("text")))


def classify_by_content(sheet_rows: DataFrame, content_rules: DataFrame) -> DataFrame:
    """Format of the first content rule whose keywords all occur in the file's top text."""
    rules = bounded_broadcast(content_rules.select(
        "priority", "format", F.transform("keywords", F.lower).alias("kw")))
    text = top_text(sheet_rows, CONTENT_ROWS)
    hits = (text.join(rules, X.contains_all("text", "kw"), "left")
            .groupBy("file_id").agg(F.min_by("format", "priority").alias("format")))
    return files_with_rows(sheet_rows).join(hits, "file_id", "left")


def generic_header_check(sheet_rows: DataFrame) -> DataFrame:
    """``generic_fio`` or ``generic_fio_split`` from the first of the top rows that looks like a header."""
    t = X.row_text("cells")
    kind = (F.when(t.contains("фио") & t.contains("полис"), F.lit("generic_fio"))
            .when(t.contains("фамилия") & t.contains("имя"), F.lit("generic_fio_split")))
    return (sheet_rows.filter((F.col("sheet_idx") == 0) & (F.col("row_idx") < GENERIC_ROWS))
            .select("file_id", "row_idx", kind.alias("kind"))
            .filter(F.col("kind").isNotNull())
            .groupBy("file_id").agg(F.min_by("kind", "row_idx").alias("format")))


def detect_formats(landed_files: DataFrame, messages: DataFrame, sheet_rows: DataFrame,
                   sender_rules: DataFrame, content_rules: DataFrame) -> DataFrame:
    """Each file's layout and the stage that decided it: sender, content, generic or unknown."""
    by_sender = route_by_sender(landed_files, messages, sender_rules).withColumnRenamed("format", "f_sender")
    by_content = classify_by_content(sheet_rows, content_rules).withColumnRenamed("format", "f_content")
    by_header = generic_header_check(sheet_rows).withColumnRenamed("format", "f_generic")
    d = (by_content.join(by_sender, "file_id", "left").join(by_header, "file_id", "left"))
    fmt = F.coalesce("f_sender", "f_content", "f_generic")
    stage = (F.when(F.col("f_sender").isNotNull(), "sender")
             .when(F.col("f_content").isNotNull(), "content")
             .when(F.col("f_generic").isNotNull(), "generic").otherwise("unknown"))
    return d.select("file_id", fmt.alias("format"), stage.alias("stage"))


# SQL stating the expected results (tables registered as views under their names).
ROUTE_BY_SENDER_SQL = """
WITH m AS (SELECT DISTINCT mailbox, uid, sender FROM mail_messages),
f AS (SELECT l.file_id,
             lower(trim(CASE WHEN regexp_matches(m.sender, '<[^>]*>') THEN regexp_extract(m.sender, '<([^>]*)>', 1)
                             ELSE m.sender END)) AS addr
      FROM landed_files l LEFT JOIN m ON l.mailbox = m.mailbox AND l.uid = m.uid WHERE l.uid IS NOT NULL),
r AS (SELECT priority, lower(trim(sender_key)) AS k, format FROM sender_rules)
SELECT f.file_id,
       (SELECT r.format FROM r
        WHERE (contains(r.k, '@') AND f.addr = r.k) OR ends_with(f.addr, '@' || r.k)
           OR (NOT contains(r.k, '@') AND contains(f.addr, r.k))
        ORDER BY r.priority LIMIT 1) AS format
FROM f
"""

CLASSIFY_BY_CONTENT_SQL = """
WITH rows AS (
  SELECT file_id, row_idx, array_to_string(list_filter(cells, lambda x: x IS NOT NULL), ' ') AS t
  FROM sheet_rows WHERE sheet_idx = 0 AND row_idx < 25 AND len(list_filter(cells, lambda x: x IS NOT NULL)) > 0),
texts AS (SELECT file_id, lower(string_agg(t, ' ' ORDER BY row_idx)) AS text FROM rows GROUP BY file_id),
files AS (SELECT DISTINCT file_id FROM sheet_rows WHERE row_idx = 0)
SELECT files.file_id,
       (SELECT c.format FROM content_rules c
        WHERE len(list_filter(c.keywords, lambda k: NOT contains(texts.text, lower(k)))) = 0
        ORDER BY c.priority LIMIT 1) AS format
FROM files LEFT JOIN texts USING (file_id)
"""

DETECT_FORMATS_SQL = """
WITH m AS (SELECT DISTINCT mailbox, uid, sender FROM mail_messages),
f AS (SELECT l.file_id,
             lower(trim(CASE WHEN regexp_matches(m.sender, '<[^>]*>') THEN regexp_extract(m.sender, '<([^>]*)>', 1)
                             ELSE m.sender END)) AS addr
      FROM landed_files l LEFT JOIN m ON l.mailbox = m.mailbox AND l.uid = m.uid WHERE l.uid IS NOT NULL),
r AS (SELECT priority, lower(trim(sender_key)) AS k, format FROM sender_rules),
by_sender AS (
  SELECT f.file_id,
         (SELECT r.format FROM r
          WHERE (contains(r.k, '@') AND f.addr = r.k) OR ends_with(f.addr, '@' || r.k)
             OR (NOT contains(r.k, '@') AND contains(f.addr, r.k))
          ORDER BY r.priority LIMIT 1) AS fmt
  FROM f),
rows AS (
  SELECT file_id, row_idx, lower(array_to_string(list_filter(cells, lambda x: x IS NOT NULL), ' ')) AS t
  FROM sheet_rows WHERE sheet_idx = 0 AND row_idx < 25 AND len(list_filter(cells, lambda x: x IS NOT NULL)) > 0),
texts AS (SELECT file_id, string_agg(t, ' ' ORDER BY row_idx) AS text FROM rows GROUP BY file_id),
files AS (SELECT DISTINCT file_id FROM sheet_rows WHERE row_idx = 0),
by_content AS (
  SELECT files.file_id,
         (SELECT c.format FROM content_rules c
          WHERE len(list_filter(c.keywords, lambda k: NOT contains(texts.text, lower(k)))) = 0
          ORDER BY c.priority LIMIT 1) AS fmt
  FROM files LEFT JOIN texts USING (file_id)),
generic AS (
  SELECT file_id, arg_min(kind, row_idx) AS fmt FROM (
    SELECT file_id, row_idx,
           CASE WHEN contains(t, 'фио') AND contains(t, 'полис') THEN 'generic_fio'
                WHEN contains(t, 'фамилия') AND contains(t, 'имя') THEN 'generic_fio_split' END AS kind
    FROM rows WHERE row_idx < 20) WHERE kind IS NOT NULL GROUP BY file_id)
SELECT files.file_id, coalesce(s.fmt, c.fmt, g.fmt) AS format,
       CASE WHEN s.fmt IS NOT NULL THEN 'sender' WHEN c.fmt IS NOT NULL THEN 'content'
            WHEN g.fmt IS NOT NULL THEN 'generic' ELSE 'unknown' END AS stage
FROM files LEFT JOIN by_sender s USING (file_id) LEFT JOIN by_content c USING (file_id)
     LEFT JOIN generic g USING (file_id)
"""
