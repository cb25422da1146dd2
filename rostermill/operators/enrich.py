"""Adding the clinic, clinic id and policy comment to each file's records.

Clinics are found by keyword in a file's top rows and its mail subject; the
comment comes from a program column or a program description in the sheet.
Rule tables are small configuration and are broadcast after a size check;
every per-file result is an aggregate with partial (map-side) combining, so a
file with very many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X
from ..sources.tables import bounded_broadcast
from .layouts import COMMENT_HEADER_KEYWORDS, COMMENT_TEXT_KEYWORDS

# Clinic given to files where no clinic keyword is found.
UNKNOWN_CLINIC = "⚠️ Не определено"
# Phrases of detachment letters; such files carry no clinic.
DETACHMENT_PHRASES = ["открепляем", "снятия с медицинского", "снять с медицинского"]
CLINIC_ROWS = 50          # top rows of every sheet searched for clinic keywords
COMMENT_HEADER_ROWS = 20  # top rows searched for a program column header
COMMENT_HEADER_MAX = 60   # a header cell is shorter than this
COMMENT_BELOW = 4         # cells below a program header that may hold the comment
COMMENT_TEXT_MIN = 20     # a program description is longer than this


def file_subjects(landed_files: DataFrame, messages: DataFrame) -> DataFrame:
    """Mail subject of each landed file that came by mail (archive members included)."""
    msg = messages.select("mailbox", "uid", "subject").dropDuplicates(["mailbox", "uid"])
    return (landed_files.filter(F.col("uid").isNotNull()).select("file_id", "mailbox", "uid")
            .join(msg, ["mailbox", "uid"]).select("file_id", "subject"))


def clinic_keywords(clinic_rules: DataFrame) -> DataFrame:
    return (clinic_rules.select("priority", "name", "extract_comment",
                                F.explode("keywords").alias("kw"))
            .select("priority", "name", "extract_comment", F.lower("kw").alias("kw"))
            .filter(F.col("kw") != ""))


def match_clinics(sheet_rows: DataFrame, landed_files: DataFrame, messages: DataFrame,
                  clinic_rules: DataFrame) -> DataFrame:
    """Clinic of each file with sheet rows: the longest keyword found in the top rows of
    any sheet or in the subject ('' for detachment letters, the sentinel for no hit)."""
    texts = (sheet_rows.filter(F.col("row_idx") < CLINIC_ROWS)
             .select("file_id", X.row_text("cells", "  ").alias("t"))
             .unionByName(file_subjects(landed_files, messages)
                          .select("file_id", F.lower("subject").alias("t")))
             .filter(F.col("t").isNotNull() & (F.col("t") != "")))
    files = sheet_rows.filter(F.col("row_idx") == 0).select("file_id").distinct()
    detach = (texts.filter(X.contains_any_literal("t", DETACHMENT_PHRASES))
              .select("file_id").distinct().withColumn("detached", F.lit(True)))
    kws = bounded_broadcast(clinic_keywords(clinic_rules))
    hits = (texts.join(kws, F.contains(F.col("t"), F.col("kw")))
            .groupBy("file_id")
            .agg(F.min_by(F.struct("name", "extract_comment"),
                          F.struct((-F.length("kw")).alias("l"), "priority")).alias("best")))
    return (files.join(detach, "file_id", "left").join(hits, "file_id", "left")
            .select("file_id",
                    F.when(F.col("detached"), F.lit(""))
                    .otherwise(F.coalesce(F.col("best.name"), F.lit(UNKNOWN_CLINIC))).alias("clinic"),
                    F.when(F.col("detached"), F.lit(False))
                    .otherwise(F.coalesce(F.col("best.extract_comment"), F.lit(False)))
                    .alias("extract_comment")))


def clinic_ids(clinic_rules: DataFrame) -> DataFrame:
    """Trimmed clinic name -> id; of two rules with one name the larger priority wins."""
    return (clinic_rules.select(X.strip_ws("name").alias("clinic_key"), "priority", "id")
            .groupBy("clinic_key").agg(F.max_by("id", "priority").alias("clinic_id")))


def with_clinic_id(df: DataFrame, clinic_rules: DataFrame, clinic_col: str = "clinic") -> DataFrame:
    """Set ``clinic_id`` from the clinic name; blank, sentinel and unknown names give ''."""
    ids = bounded_broadcast(clinic_ids(clinic_rules).withColumnRenamed("clinic_id", "_id"))
    order = df.columns if "clinic_id" in df.columns else df.columns + ["clinic_id"]
    return (df.withColumn("clinic_key", X.strip_ws(F.col(clinic_col)))
            .join(ids, "clinic_key", "left")
            .withColumn("clinic_id", F.coalesce("_id", F.lit("")))
            .select(*order))


def backfill_clinic_ids(master: DataFrame, clinic_rules: DataFrame) -> DataFrame:
    return with_clinic_id(master, clinic_rules)


def pick_policy_comments(sheet_rows: DataFrame) -> DataFrame:
    """Policy comment of each file with sheet rows.

    Per sheet, in sheet order: first a short cell of the top rows that names a
    program column, whose comment is the first non-blank of the cells below it
    (best keyword first, then the earliest row, then the leftmost cell); then the
    first long cell that reads like a program description.  Else ''.
    """
    spark = sheet_rows.sparkSession
    header_kws = bounded_broadcast(spark.createDataFrame(
        list(enumerate(COMMENT_HEADER_KEYWORDS, start=1)), "kw_rank int, kw string"))
    top = (sheet_rows.filter(F.col("row_idx") < COMMENT_HEADER_ROWS + COMMENT_BELOW)
           .select("file_id", "sheet_idx", "row_idx", F.posexplode("cells").alias("pos", "cell"))
           .withColumn("v", X.strip_ws(F.coalesce("cell", F.lit("")))))
    heads = (top.filter((F.col("row_idx") < COMMENT_HEADER_ROWS)
                        & (F.length("v") < COMMENT_HEADER_MAX) & (F.col("v") != ""))
             .join(header_kws, F.contains(F.lower("v"), F.col("kw")))
             .select("file_id", "sheet_idx", "row_idx", "pos", "kw_rank",
                     F.explode(F.sequence(F.lit(1), F.lit(COMMENT_BELOW))).alias("k")))
    below = top.filter(F.col("v") != "").select(
        "file_id", "sheet_idx", F.col("row_idx").alias("below_row"), "pos", F.col("v").alias("value"))
    s1 = (heads.withColumn("below_row", F.col("row_idx") + F.col("k"))
          .join(below, ["file_id", "sheet_idx", "below_row", "pos"])
          .select("file_id", "value",
                  F.struct("sheet_idx", F.lit(1).alias("strategy"), F.col("kw_rank").alias("a"),
                           F.col("row_idx").alias("b"), F.col("pos").alias("c"),
                           F.col("k").alias("d")).alias("o")))
    # Few rows hold a long cell; only those are taken apart.
    long_rows = sheet_rows.filter(F.exists("cells", lambda c: F.length(c) > COMMENT_TEXT_MIN))
    cells = (long_rows.select("file_id", "sheet_idx", "row_idx", F.posexplode("cells").alias("pos", "cell"))
             .filter(F.col("cell").isNotNull())
             .withColumn("v", X.strip_ws("cell")))
    s2 = (cells.filter((F.length("v") > COMMENT_TEXT_MIN)
                       & X.contains_any_literal(F.lower("v"), COMMENT_TEXT_KEYWORDS))
          .select("file_id", F.col("v").alias("value"),
                  F.struct("sheet_idx", F.lit(2).alias("strategy"), F.lit(0).alias("a"),
                           F.col("row_idx").alias("b"), F.col("pos").alias("c"),
                           F.lit(0).alias("d")).alias("o")))
    best = s1.unionByName(s2).groupBy("file_id").agg(F.min_by("value", "o").alias("comment"))
    files = sheet_rows.filter(F.col("row_idx") == 0).select("file_id").distinct()
    return files.join(best, "file_id", "left").select(
        "file_id", F.coalesce("comment", F.lit("")).alias("comment"))


def file_attributes(sheet_rows: DataFrame, landed_files: DataFrame, messages: DataFrame,
                    clinic_rules: DataFrame) -> DataFrame:
    """Per file: clinic, clinic_id, extract_comment and file comment."""
    clinics = with_clinic_id(match_clinics(sheet_rows, landed_files, messages, clinic_rules), clinic_rules)
    comments = pick_policy_comments(sheet_rows)
    return clinics.join(comments, "file_id", "left")


def enrich_records(records: DataFrame, attrs: DataFrame) -> DataFrame:
    """Copy each file's clinic, clinic id and comment onto its records.

    A record's own row comment wins; else the file comment if the clinic asks for
    comments; else ''.
    """
    row_comment = F.col("row_comment")
    comment = (F.when(row_comment.isNotNull() & (X.strip_ws(row_comment) != ""), row_comment)
               .when(F.col("extract_comment"), F.coalesce("comment", F.lit("")))
               .otherwise(F.lit("")))
    fields = [c for c in records.columns if c != "row_comment"]
    return (records.join(attrs, "file_id", "left")
            .select(*fields, F.coalesce("clinic", F.lit(UNKNOWN_CLINIC)).alias("clinic"),
                    F.coalesce("clinic_id", F.lit("")).alias("clinic_id"),
                    comment.alias("policy_comment")))



# SQL stating the expected result (tables registered as views under their names).  Whitespace
# is Java's Unicode white space plus U+001C..U+001F, spelled out for the SQL engine.
_WS = "[\\t\\n\\x{0b}\\f\\r\\x{1c}-\\x{1f}\\x{85}\\pZ]"
BACKFILL_CLINIC_IDS_SQL = f"""
WITH ids AS (SELECT regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g') AS k, arg_max(id, priority) AS cid
             FROM clinic_rules GROUP BY 1)
SELECT m.full_name, m.birth_date, m.policy_no, m.coverage_start, m.coverage_end, m.insurer, m.policyholder,
       m.clinic, coalesce(ids.cid, '') AS clinic_id, m.policy_comment, m.source_file, m.processed_date, m.batch_id
FROM roster_master m LEFT JOIN ids ON regexp_replace(m.clinic, '^{_WS}+|{_WS}+$', '', 'g') = ids.k
"""
