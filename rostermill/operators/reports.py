"""Run outcomes, data-quality issues and volume reports.

All are aggregates with partial (map-side) combining; per-file facts are
joined on ``file_id`` and per-run totals are one-row aggregates.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .dedup import KEY_COLUMNS, with_record_key
from .enrich import UNKNOWN_CLINIC
from .normalize import header_status

UNKNOWN_INSURER = "Неизвестно"
# Name start of empty notice files that insurers send on purpose.
NOTICE_PREFIX = "11140"


def count_by_insurer(new_rows: DataFrame) -> DataFrame:
    ins = F.when(F.col("insurer").isNull() | (F.trim("insurer") == ""), F.lit(UNKNOWN_INSURER)) \
        .otherwise(F.col("insurer"))
    return (new_rows.groupBy(ins.alias("insurer")).agg(F.count("*").alias("new_records"))
            .orderBy(F.desc("new_records"), "insurer"))


def insurer_month_volume(master: DataFrame) -> DataFrame:
    keyed = with_record_key(master).select(F.trunc("processed_date", "month").alias("month"), "insurer",
                                           "policyholder", "source_file",
                                           F.struct("k_name", "k_policy").alias("person"))
    return keyed.groupBy("month", "insurer", "policyholder").agg(
        F.count("*").alias("rows"), F.count_distinct("person").alias("people"),
        F.count_distinct("source_file").alias("sources"))


def master_repeated_keys(master: DataFrame) -> DataFrame:
    return (with_record_key(master).groupBy(*KEY_COLUMNS)
            .agg(F.count("*").alias("rows"), F.count_distinct("batch_id").alias("batches"),
                 F.count_distinct("source_file").alias("sources"))
            .filter(F.col("rows") > 1))


def detection_mix(formats: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    rows = sheet_rows.filter(F.col("sheet_idx") == 0).groupBy("file_id").agg(F.count("*").alias("n"))
    return (formats.join(rows, "file_id", "left").groupBy("format", "stage")
            .agg(F.count("*").alias("files"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows")))


def file_outcomes(run) -> DataFrame:
    """One status per file of the run, the first that applies, with its counts."""
    files = run.files.select("file_id", "filename", "read_error", "file_order")
    skipped = run.skip_flags.filter("skipped").select("file_id", F.lit(True).alias("rule_skip"))
    twins = run.twin_dropped.withColumn("twin", F.lit(True))
    fmt = run.formats.select("file_id", "stage")
    heads = header_status(run.rows, run.eligible_formats, run.profile).select("file_id", "header_found")
    parsed = run.records.groupBy("file_id").agg(F.count("*").alias("parsed"))
    new = run.new_records.groupBy("file_id").agg(F.count("*").alias("new_records"))
    d = (files.join(skipped, "file_id", "left").join(twins, "file_id", "left")
         .join(fmt, "file_id", "left").join(heads, "file_id", "left")
         .join(parsed, "file_id", "left").join(new, "file_id", "left"))
    p = F.coalesce("parsed", F.lit(0)).cast("bigint")
    n = F.coalesce("new_records", F.lit(0)).cast("bigint")
    status = (F.when(F.col("rule_skip") | F.col("twin"), F.lit("skipped_rule"))
              .when(F.col("read_error").isNotNull(), F.lit("convert_failed"))
              .when(F.col("stage").isNull() | (F.col("stage") == "unknown"), F.lit("unknown_format"))
              .when(~F.coalesce("header_found", F.lit(False)), F.lit("header_not_found"))
              .when(p == 0, F.lit("empty"))
              .when(n == 0, F.lit("all_duplicates"))
              .otherwise(F.lit("processed")))
    return d.select("file_id", status.alias("status"), p.alias("parsed"), (p - n).alias("duplicates"),
                    n.alias("new_records"), "filename", "read_error", "file_order")


def quality_issues(run, outcomes: DataFrame | None = None) -> DataFrame:
    """Issues of a run before dedup: one row per file and kind."""
    outcomes = outcomes if outcomes is not None else file_outcomes(run)
    rec = run.records
    no_dates = (rec.filter(F.col("coverage_start").isNull() & F.col("coverage_end").isNull())
                .groupBy("file_id")
                .agg(F.count("*").alias("n"), F.array_sort(F.collect_list("full_name")).alias("names"))
                .withColumn("kind", F.lit("no_dates")))
    # Every file that is read has a clinic to find, whether or not it gave records.
    attrs = run.attributes.join(run.eligible.select("file_id"), "file_id", "left_semi")
    empty = F.array().cast("array<string>")
    unmatched = attrs.filter(F.col("clinic") == UNKNOWN_CLINIC).select(
        "file_id", F.lit("unmatched_clinic").alias("kind"))
    missing = attrs.filter(F.col("extract_comment") & (F.col("comment") == "")).select(
        "file_id", F.lit("missing_comment").alias("kind"))
    errors = outcomes.filter(F.col("status").isin("convert_failed", "parse_error")).select(
        "file_id", F.lit("file_error").alias("kind"))
    unknown = outcomes.filter(F.col("status") == "unknown_format").select(
        "file_id", F.lit("unknown_format").alias("kind"))
    flags = (unmatched.unionByName(missing).unionByName(errors).unionByName(unknown)
             .select("file_id", "kind", F.lit(1).cast("bigint").alias("n"), empty.alias("names")))
    return no_dates.select("file_id", "kind", "n", "names").unionByName(flags)


def skip_breakdown(outcomes: DataFrame) -> DataFrame:
    low = F.lower("filename")
    reason = (F.when(F.col("status") == "skipped_rule", F.lit("rule"))
              .when(F.col("status") == "empty", F.lit("empty"))
              .when(F.col("status") == "unknown_format", F.lit("unknown")))
    subtype = (F.when(F.col("status") == "skipped_rule",
                      F.when(low.rlike(r"\.(xlsx|xls)$"), F.lit("spreadsheet")).otherwise(F.lit("other")))
               .when(F.col("status") == "empty",
                     F.when(F.col("filename").startswith(NOTICE_PREFIX), F.lit("notice"))
                     .otherwise(F.lit("other")))
               .otherwise(F.lit("all")))
    parts = (outcomes.select(reason.alias("reason"), subtype.alias("subtype"))
             .filter(F.col("reason").isNotNull())
             .groupBy("reason", "subtype").agg(F.count("*").alias("files")))
    total = parts.agg(F.coalesce(F.sum("files"), F.lit(0)).cast("bigint").alias("files")) \
        .select(F.lit("total").alias("reason"), F.lit("all").alias("subtype"), "files")
    return parts.unionByName(total)


SAMPLE_BUCKETS = 64


def sample_issues(issues: DataFrame, files: DataFrame, n: int = 20) -> DataFrame:
    """The first n issues of each kind in file order.

    A kind can hold very many issues, so the ranking is done in two steps: the
    first n of each (kind, hash bucket) are kept in parallel, and only those few
    rows per kind are ranked together.
    """
    ordered = issues.join(files.select("file_id", "file_order"), "file_id") \
        .withColumn("bucket", F.pmod(F.xxhash64("file_id"), F.lit(SAMPLE_BUCKETS)))
    local = Window.partitionBy("kind", "bucket").orderBy("file_order")
    firsts = ordered.withColumn("r", F.row_number().over(local)).filter(F.col("r") <= n)
    w = Window.partitionBy("kind").orderBy("file_order")
    return (firsts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("kind", "rank", "file_id", F.col("n").alias("n_affected")))


def run_report(outcomes: DataFrame, issues: DataFrame, formats: DataFrame) -> DataFrame:
    """Totals and status of one run, as one row."""
    raising = outcomes.join(formats.select("file_id", "format"), "file_id", "left")
    layout_raises = F.col("format").isin("luchi", "ingos")
    o = raising.agg(
        F.count("*").alias("files"),
        F.count_if(F.col("status") == "processed").alias("processed"),
        F.count_if(F.col("status").isin("skipped_rule", "unknown_format", "empty")).alias("skipped"),
        F.count_if(F.col("status").isin("convert_failed", "parse_error")
                   | ((F.col("status") == "header_not_found") & layout_raises)).alias("errors"),
        F.coalesce(F.sum("new_records"), F.lit(0)).cast("bigint").alias("new_records"),
        F.count_if(F.col("status") == "unknown_format").alias("unknown"))
    i = issues.agg(F.count_if(F.col("kind") == "unmatched_clinic").alias("unmatched_clinic"),
                   F.count_if(F.col("kind") == "missing_comment").alias("missing_comment"))
    r = o.crossJoin(i)
    fail = (F.col("errors") > 0) | (F.col("unknown") > 0) | (F.col("unmatched_clinic") > 0) \
        | (F.col("missing_comment") > 0)
    return r.select("files", "processed", "skipped", "errors", "new_records", "unmatched_clinic",
                    "missing_comment", F.when(fail, "FAIL").otherwise("OK").alias("status"),
                    ((F.col("new_records") > 0) | (F.col("unknown") > 0) | (F.col("errors") > 0))
                    .alias("report_due"))


REPORT_SCHEMA = ("files bigint, processed bigint, skipped bigint, errors bigint, new_records bigint, "
                 "unmatched_clinic bigint, missing_comment bigint, status string, report_due boolean")


def report_or_crash(spark: SparkSession, report: Callable[[], DataFrame]) -> DataFrame:
    """The report, computed now; if its run throws, a report that says CRASH and has no totals.
    The error itself goes to the log."""
    try:
        return materialize(report())
    except Exception:
        logging.getLogger(__name__).exception("the run failed")
        return spark.createDataFrame([(None,) * 7 + ("CRASH", True)], REPORT_SCHEMA)


PREVIEW_CHUNK = 4096


def preview_files(enriched: DataFrame, n: int = 3) -> DataFrame:
    """First n records of each file in row order and how many remain.

    A file can be very long, so the first n rows of every chunk of a file are
    kept in parallel and only those few rows per file are ranked together.
    """
    counts = enriched.groupBy("file_id").agg(F.count("*").alias("total"))
    chunked = enriched.withColumn("_chunk", F.floor(F.col("row_idx") / PREVIEW_CHUNK))
    local = Window.partitionBy("file_id", "_chunk").orderBy("row_idx")
    firsts = chunked.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= n)
    w = Window.partitionBy("file_id").orderBy("row_idx")
    ranked = firsts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return (ranked.join(counts, "file_id")
            .select("file_id", "rank", "full_name", "policy_no", "clinic",
                    F.greatest(F.col("total") - n, F.lit(0)).cast("bigint").alias("remaining")))


def resent_people(unknown_to_master: DataFrame, files: DataFrame) -> DataFrame:
    """Per insurer: keys sent in two or more files of the run, and rows dropped
    because an earlier file had them."""
    keyed = with_record_key(unknown_to_master).join(files.select("file_id", "file_order"), "file_id")
    per_key = keyed.groupBy(*KEY_COLUMNS).agg(F.count_distinct("file_id").alias("nfiles"),
                                              F.min("file_order").alias("first"))
    k = keyed.join(per_key, KEY_COLUMNS)
    ins = F.when(F.col("insurer").isNull() | (F.trim("insurer") == ""), F.lit(UNKNOWN_INSURER)) \
        .otherwise(F.col("insurer"))
    return (k.groupBy(ins.alias("insurer"))
            .agg(F.count_distinct(F.when(F.col("nfiles") >= 2, F.struct(*KEY_COLUMNS))).alias("keys"),
                 F.count_if(F.col("file_order") != F.col("first")).alias("dropped_rows")))


# SQL stating the expected result over the input tables (registered as views under their names).
# Whitespace is Java's Unicode white space plus U+001C..U+001F, spelled out for the SQL engine.
INSURER_MONTH_VOLUME_SQL = """
WITH k AS (
  SELECT *,
         trim(regexp_replace(full_name, '[\\t\\n\\x{0b}\\f\\r\\x{1c}-\\x{1f}\\x{85}\\pZ]+', ' ', 'g')) AS n0,
         trim(regexp_replace(policy_no, '[\\t\\n\\x{0b}\\f\\r\\x{1c}-\\x{1f}\\x{85}\\pZ]+', ' ', 'g')) AS p0
  FROM roster_master),
p AS (
  SELECT CAST(date_trunc('month', processed_date) AS DATE) AS month, insurer, policyholder, source_file,
         replace(upper(CASE WHEN n0 IS NULL OR n0 IN ('nan', 'None', 'NaT') THEN '' ELSE n0 END), 'Ё', 'Е') AS k_name,
         CASE WHEN p0 IS NULL OR p0 IN ('nan', 'None', 'NaT') THEN '' ELSE p0 END AS k_policy
  FROM k)
SELECT month, insurer, policyholder, count(*) AS rows, count(DISTINCT (k_name, k_policy)) AS people,
       count(DISTINCT source_file) AS sources
FROM p GROUP BY month, insurer, policyholder
"""
