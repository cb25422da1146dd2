"""Landed files: skip rules, .xls/.xlsx twins, file order and stored names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X
from ..sources.tables import bounded_broadcast

SHEET_EXT = r"(?i)\.(xlsx|xls)$"


def ordered_rules(filter_rules: DataFrame, rule_set: str) -> DataFrame:
    """Values of one rule set with their position in the rule table (a small table
    read as one split, so its row order is the configured order)."""
    return (filter_rules.withColumn("rule_pos", F.monotonically_increasing_id())
            .filter(F.col("rule_set") == rule_set).select("rule_pos", "value"))


def flag_skipped_files(files: DataFrame, filter_rules: DataFrame, name_col: str = "filename",
                       id_cols=("file_id",)) -> DataFrame:
    """skipped and reason for each file: the first matching skip_name, else the first
    matching skip_ext, compared without case."""
    names = ordered_rules(filter_rules, "skip_name").select(
        F.lit(1).alias("kind"), "rule_pos", F.lower("value").alias("v"),
        F.concat(F.lit("name:"), "value").alias("why"))
    exts = ordered_rules(filter_rules, "skip_ext").select(
        F.lit(2).alias("kind"), "rule_pos", F.lower("value").alias("v"),
        F.concat(F.lit("ext:"), "value").alias("why"))
    rules = bounded_broadcast(names.unionByName(exts))
    low = F.lower(F.col(name_col))
    hit = F.when(F.col("kind") == 1, low.contains(F.col("v"))).otherwise(low.endswith(F.col("v")))
    ids = list(id_cols)
    hits = (files.select(*ids, name_col).join(rules, hit)
            .groupBy(*ids).agg(F.min_by("why", F.struct("kind", "rule_pos")).alias("reason")))
    return (files.select(*ids).join(hits, ids, "left")
            .select(*ids, F.col("reason").isNotNull().alias("skipped"), "reason"))


def stem_group():
    """Files that are twins of one workbook: same folder (or same message) and stem."""
    return [F.coalesce("folder_path", F.concat_ws(":", "mailbox", F.col("uid").cast("string"))).alias("g"),
            F.regexp_replace("filename", r"(?i)\.(xlsx|xls)$", "").alias("stem")]


def prefer_xlsx(files: DataFrame) -> DataFrame:
    """Workbook files kept after dropping every .xls that has an .xlsx twin."""
    books = files.filter(F.col("filename").rlike(SHEET_EXT)).select("*", *stem_group())
    is_xlsx = F.lower("filename").endswith(".xlsx")
    twins = books.groupBy("g", "stem").agg(F.max(is_xlsx.cast("int")).alias("has_xlsx"))
    return (books.join(twins, ["g", "stem"])
            .filter(is_xlsx | (F.col("has_xlsx") == 0))
            .select(*files.columns))


def file_order():
    """Order in which a run takes files: mail attachments by message and part, then
    archive members, then folder files by path; the landing id breaks ties."""
    phase = (F.when(F.col("member_idx").isNotNull(), F.lit(1))
             .when(F.col("uid").isNotNull(), F.lit(0)).otherwise(F.lit(2)))
    return F.struct(phase.alias("phase"), F.col("uid").alias("uid"), F.col("mailbox").alias("mailbox"),
                    F.coalesce("member_idx", "part_idx").alias("idx"),
                    F.col("folder_path").alias("folder"), F.col("filename").alias("name"),
                    F.col("file_id").alias("id"))


def source_file():
    """Name a file's records carry: ``<uid>_<safe name>`` for mail files, else the name."""
    return F.when(F.col("uid").isNotNull(), X.stored_name("filename", "uid")).otherwise(F.col("filename"))


def describe_attachments(landed_files: DataFrame) -> DataFrame:
    return (landed_files.filter(F.col("uid").isNotNull())
            .select("file_id", X.stored_name("filename", "uid").alias("stored_name"),
                    F.bround(F.col("size_bytes") / 1024.0, 1).alias("size_kib")))


def scan_workbook_files(landed_files: DataFrame, folder: str) -> DataFrame:
    """Workbooks directly inside one landing folder (no subfolders)."""
    return (landed_files.filter((F.col("folder_path") == folder)
                                & F.col("filename").rlike(SHEET_EXT)
                                & ~F.col("filename").contains("/"))
            .select("file_id", "filename", "size_bytes"))


def busiest_folder(landed_files: DataFrame) -> DataFrame:
    """The folder holding the most landed files (ties: the smallest path), as one row."""
    return (landed_files.filter(F.col("folder_path").isNotNull())
            .groupBy("folder_path").agg(F.count("*").alias("n"))
            .orderBy(F.desc("n"), "folder_path").limit(1).select("folder_path"))


# SQL stating the expected results over the input tables (registered as views under their names).
FLAG_SKIPPED_FILES_SQL = """
WITH r AS (SELECT rule_set, value, row_number() OVER () AS pos FROM filter_rules),
f AS (
  SELECT l.file_id,
         coalesce(
           (SELECT 'name:' || r.value FROM r WHERE r.rule_set = 'skip_name'
              AND contains(lower(l.filename), lower(r.value)) ORDER BY r.pos LIMIT 1),
           (SELECT 'ext:' || r.value FROM r WHERE r.rule_set = 'skip_ext'
              AND ends_with(lower(l.filename), lower(r.value)) ORDER BY r.pos LIMIT 1)) AS reason
  FROM landed_files l)
SELECT file_id, reason IS NOT NULL AS skipped, reason FROM f
"""

PREFER_XLSX_SQL = """
WITH b AS (
  SELECT file_id, filename,
         coalesce(folder_path, concat_ws(':', mailbox, CAST(uid AS VARCHAR))) AS g,
         regexp_replace(filename, '(?i)\\.(xlsx|xls)$', '') AS stem,
         ends_with(lower(filename), '.xlsx') AS is_xlsx
  FROM landed_files WHERE regexp_matches(filename, '(?i)\\.(xlsx|xls)$'))
SELECT file_id, filename FROM b
WHERE is_xlsx OR NOT EXISTS (
  SELECT 1 FROM b b2 WHERE b2.g IS NOT DISTINCT FROM b.g AND b2.stem = b.stem AND b2.is_xlsx)
"""

DESCRIBE_ATTACHMENTS_SQL = """
WITH b AS (
  SELECT file_id, uid, size_bytes,
         regexp_replace(regexp_extract(filename, '([^/\\\\]*)$', 1), '[\\x00-\\x1f<>:"/\\\\|?*]', '_', 'g') AS base
  FROM landed_files WHERE uid IS NOT NULL),
e AS (SELECT *, regexp_extract(base, '(\\.[^.]*)$', 1) AS ext FROM b)
SELECT file_id,
       CAST(uid AS VARCHAR) || '_' || CASE WHEN length(base) > 200
            THEN substr(substr(base, 1, length(base) - length(ext)), 1, 200 - length(ext)) || ext
            ELSE base END AS stored_name,
       round_even(CAST(size_bytes AS DOUBLE) / 1024, 1) AS size_kib
FROM e
"""
