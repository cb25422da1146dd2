"""Inbox against master: which attachments reached the master, which master
sources no mail accounts for, and which messages were never handled.

Master rows are first reduced to one count per source name (a partial
aggregate), so the joins below see one row per name, not per master row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X
from .files import flag_skipped_files
from .mail import attachment_parts

NUMERIC_PREFIX = r"^[0-9]+_"


def count_by_source(master: DataFrame) -> DataFrame:
    return (master.filter(F.col("source_file").isNotNull())
            .groupBy("source_file").agg(F.count("*").alias("rows")))


def source_names(master: DataFrame) -> DataFrame:
    """Each name a master source answers to (itself, and without a numeric prefix)
    with the master rows summed over the sources answering to it."""
    counts = count_by_source(master)
    names = counts.select(F.explode(F.array_distinct(F.array(
        F.col("source_file"),
        F.when(F.col("source_file").rlike(NUMERIC_PREFIX),
               F.regexp_replace("source_file", NUMERIC_PREFIX, ""))))).alias("name"), "rows")
    return names.filter(F.col("name").isNotNull()).groupBy("name").agg(F.sum("rows").alias("master_rows"))


def inbox_parts(messages: DataFrame, filter_rules: DataFrame) -> DataFrame:
    """Every attachment part with its skip flag."""
    parts = attachment_parts(messages).withColumn("pid", F.struct("mailbox", "uid", "part_idx"))
    flags = flag_skipped_files(parts, filter_rules, id_cols=("pid",))
    return parts.join(flags, "pid").drop("pid")


def ledger_ids(ledger: DataFrame) -> DataFrame:
    return ledger.select(F.col("message_id").alias("lid")).distinct()


def reconcile_attachments(messages: DataFrame, master: DataFrame, ledger: DataFrame,
                          filter_rules: DataFrame) -> DataFrame:
    parts = inbox_parts(messages, filter_rules).filter(~F.col("skipped"))
    names = source_names(master)
    ids = ledger_ids(ledger)
    identity = X.message_identity()
    handled = (parts.select("mailbox", "uid", "part_idx", identity.alias("lid"))
               .join(ids, "lid", "left_semi").select("mailbox", "uid", "part_idx")
               .withColumn("processed", F.lit(True)))
    return (parts.join(names, parts.filename == names.name, "left")
            .join(handled, ["mailbox", "uid", "part_idx"], "left")
            .select("mailbox", "uid", "part_idx", "filename",
                    F.col("master_rows").isNotNull().alias("matched"),
                    F.coalesce("master_rows", F.lit(0)).cast("bigint").alias("master_rows"),
                    F.coalesce("processed", F.lit(False)).alias("processed")))


def find_orphan_sources(master: DataFrame, messages: DataFrame, filter_rules: DataFrame) -> DataFrame:
    """Master sources whose name, with or without its numeric prefix, is no inbox
    attachment's name.  Two anti joins, since an OR condition would need a nested loop."""
    names = (inbox_parts(messages, filter_rules).filter(~F.col("skipped"))
             .select(F.col("filename").alias("n")).distinct())
    src = count_by_source(master).select("source_file", F.col("rows").alias("master_rows"),
                                          F.regexp_replace("source_file", NUMERIC_PREFIX, "").alias("bare"))
    return (src.join(names, src.source_file == names.n, "left_anti")
            .join(names, src.bare == names.n, "left_anti")
            .select("source_file", "master_rows"))


def find_unprocessed_messages(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    ids = ledger_ids(ledger)
    m = messages.withColumn("uid_id", F.concat(F.lit("uid:"), F.col("uid").cast("string")))
    return (m.join(ids, m.message_id == ids.lid, "left_anti")
            .join(ids, m.uid_id == ids.lid, "left_anti")
            .select("mailbox", "uid", "message_id", "sender",
                    F.substring("subject", 1, 80).alias("subject_80"), "received_at"))


def sender_stats(messages: DataFrame, filter_rules: DataFrame) -> DataFrame:
    """Per sender address: messages, attachments, processable and skipped parts."""
    addr = F.regexp_extract("sender", r"(?U)[\w.-]+@[\w.-]+", 0)
    address = F.when(addr != "", addr).otherwise(F.col("sender"))
    parts = inbox_parts(messages, filter_rules)
    per_msg = (parts.groupBy("mailbox", "uid")
               .agg(F.count("*").alias("n"), F.count_if("skipped").alias("s")))
    msgs = (messages.select("mailbox", "uid", address.alias("address"))
            .join(per_msg, ["mailbox", "uid"], "left"))
    return (msgs.groupBy("address")
            .agg(F.count("*").alias("messages"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("attachments"),
                 F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("skipped"))
            .select("address", "messages", "attachments",
                    (F.col("attachments") - F.col("skipped")).alias("processable"), "skipped"))


def reconcile_inbox_master(messages: DataFrame, master: DataFrame, ledger: DataFrame,
                           filter_rules: DataFrame) -> DataFrame:
    """The ten reconciliation counts as one row (one-row aggregates cross-joined)."""
    parts = inbox_parts(messages, filter_rules).agg(
        F.count("*").alias("attachments"), F.count_if("skipped").alias("skipped"))
    rec = reconcile_attachments(messages, master, ledger, filter_rules).agg(
        F.count_if("matched").alias("matched"), F.count_if(~F.col("matched")).alias("missing"))
    orphans = find_orphan_sources(master, messages, filter_rules).agg(F.count("*").alias("orphaned"))
    unproc = find_unprocessed_messages(messages, ledger).agg(F.count("*").alias("unprocessed"))
    msgs = messages.agg(F.count("*").alias("messages"))
    mast = master.agg(F.count("*").alias("master_rows"),
                      F.count_distinct("source_file").alias("distinct_sources"))
    out = msgs.crossJoin(parts).crossJoin(rec).crossJoin(orphans).crossJoin(unproc).crossJoin(mast)
    return out.select("messages", "attachments", "skipped",
                      (F.col("attachments") - F.col("skipped")).alias("processable"),
                      "matched", "missing", "orphaned", "unprocessed", "master_rows", "distinct_sources")


def write_reconciliation(messages: DataFrame, master: DataFrame, ledger: DataFrame, filter_rules: DataFrame,
                         folder: str) -> DataFrame:
    """Write the lists behind the counts (attachments as list=matched and list=missing, orphaned,
    unprocessed) and the counts themselves as JSON, and return the counts read back."""
    reconcile_attachments(messages, master, ledger, filter_rules) \
        .withColumn("list", F.when(F.col("matched"), "matched").otherwise("missing")) \
        .write.partitionBy("list").parquet(f"{folder}/attachments")
    find_orphan_sources(master, messages, filter_rules).write.parquet(f"{folder}/orphaned")
    find_unprocessed_messages(messages, ledger).write.parquet(f"{folder}/unprocessed")
    summary = reconcile_inbox_master(messages, master, ledger, filter_rules)
    summary.write.json(f"{folder}/summary")
    return summary.sparkSession.read.schema(summary.schema).json(f"{folder}/summary")


# SQL stating the expected results over the input tables (registered as views under their names).
COUNT_BY_SOURCE_SQL = """
SELECT source_file, count(*) AS rows
FROM roster_master WHERE source_file IS NOT NULL GROUP BY source_file
"""

FIND_UNPROCESSED_MESSAGES_SQL = """
SELECT mailbox, uid, message_id, sender, substr(subject, 1, 80) AS subject_80, received_at
FROM mail_messages m
WHERE NOT EXISTS (SELECT 1 FROM message_ledger l WHERE l.message_id = m.message_id)
  AND NOT EXISTS (SELECT 1 FROM message_ledger l WHERE l.message_id = 'uid:' || CAST(m.uid AS VARCHAR))
"""

FIND_ORPHAN_SOURCES_SQL = """
WITH parts AS (SELECT m.parts[i + 1].filename AS filename FROM mail_messages m, range(len(m.parts)) AS t(i)),
ok AS (
  SELECT DISTINCT filename FROM parts p
  WHERE filename IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM filter_rules r WHERE r.rule_set = 'skip_name'
                    AND contains(lower(p.filename), lower(r.value)))
    AND NOT EXISTS (SELECT 1 FROM filter_rules r WHERE r.rule_set = 'skip_ext'
                    AND ends_with(lower(p.filename), lower(r.value)))),
src AS (SELECT source_file, count(*) AS master_rows FROM roster_master
        WHERE source_file IS NOT NULL GROUP BY source_file)
SELECT source_file, master_rows FROM src
WHERE source_file NOT IN (SELECT filename FROM ok)
  AND regexp_replace(source_file, '^[0-9]+_', '') NOT IN (SELECT filename FROM ok)
"""

SENDER_STATS_SQL = """
WITH p AS (SELECT m.mailbox, m.uid, m.parts[i + 1].filename AS filename
           FROM mail_messages m, range(len(m.parts)) AS t(i)),
flag AS (
  SELECT mailbox, uid, count(*) AS n,
         count(*) FILTER (WHERE
           EXISTS (SELECT 1 FROM filter_rules r WHERE r.rule_set = 'skip_name'
                   AND contains(lower(p.filename), lower(r.value)))
           OR EXISTS (SELECT 1 FROM filter_rules r WHERE r.rule_set = 'skip_ext'
                   AND ends_with(lower(p.filename), lower(r.value)))) AS s
  FROM p GROUP BY mailbox, uid),
msg AS (SELECT mailbox, uid,
               coalesce(nullif(regexp_extract(sender, '[\\pL\\pN_.-]+@[\\pL\\pN_.-]+', 0), ''), sender) AS address
        FROM mail_messages)
SELECT address, count(*) AS messages, coalesce(sum(n), 0) AS attachments,
       coalesce(sum(n), 0) - coalesce(sum(s), 0) AS processable, coalesce(sum(s), 0) AS skipped
FROM msg LEFT JOIN flag USING (mailbox, uid) GROUP BY address
"""
