"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder that holds the Parquet
tables (``mail_messages``, ``landed_files``, ``sheet_rows``, ``roster_master``,
``message_ledger`` and the four rule tables) and returns a DataFrame.  Jobs
that write (extracts, the dead-letter table) write under a fresh folder inside
the session's ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import text as X
from .operators import (coverage, dedup, detect, discovery, enrich, files, mail, mapping, normalize, people,
                        reconcile, reports, templates)
from .operators.layouts import SPLIT
from .plans import ingest as P
from .sinks import master as M
from .sources.tables import MASTER_COLUMNS, RECORD_FIELDS, materialize, read_mail, read_table, work_dir

# Dates the jobs are run for.
RUN_DATE = dt.date(2026, 6, 30)
RUN_TIME = dt.datetime(2026, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
FOLDER_BATCH_ID = 9_000_000_000
MAILBOX_BATCH_ID = 9_000_000_001
SLICE_DAY = dt.date(2026, 3, 2)
MONTH_END = dt.date(2026, 4, 30)
PASSWORD_DAY = dt.date(2026, 4, 15)
YEAR = (dt.date(2026, 1, 1), dt.date(2026, 12, 31))

NORMALIZED = ["file_id", "row_idx"] + RECORD_FIELDS
ENRICHED = NORMALIZED + ["clinic", "clinic_id", "policy_comment"]


def _inputs(spark, folder) -> P.Inputs:
    return P.Inputs.from_folder(spark, folder)


def _folder_run(spark, folder) -> P.IngestRun:
    """A run over what the folder holds now; its reports share its stages."""
    return P.IngestRun(_inputs(spark, folder), RUN_DATE, FOLDER_BATCH_ID)


def _formats(spark, folder) -> DataFrame:
    """Detected layout of every file with sheet rows."""
    return _folder_run(spark, folder).formats


# -- cleaning ------------------------------------------------------------------

def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    cells = read_table(spark, folder, "sheet_rows").select(F.explode("cells").alias("raw"))
    return cells.filter(F.col("raw").isNotNull()).distinct().select(
        "raw", X.normalize_date("raw").alias("normalized"))


def clean_cells(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "sheet_rows")
    return rows.select("file_id", "sheet_idx", "row_idx", X.clean_cells("cells").alias("cells"))


def pad_dates(spark: SparkSession, folder: str) -> DataFrame:
    m = read_table(spark, folder, "roster_master")
    vals = m.select(F.explode(F.array("coverage_start", "coverage_end", "birth_date")).alias("raw"))
    return vals.filter(F.col("raw").isNotNull()).distinct().select("raw", X.pad_date("raw").alias("padded"))


def escape_formulas(spark: SparkSession, folder: str) -> DataFrame:
    m = read_table(spark, folder, "roster_master")
    text_cols = [f.name for f in m.schema.fields if f.dataType.simpleString() == "string"]
    vals = m.select(F.explode(F.array(*text_cols)).alias("raw")).distinct()
    return vals.select("raw", X.escape_formula("raw").alias("escaped"))


def with_record_key(spark: SparkSession, folder: str) -> DataFrame:
    m = dedup.with_record_key(read_table(spark, folder, "roster_master"))
    return m.select("full_name", "policy_no", "coverage_start", "coverage_end", "clinic", "batch_id",
                    *dedup.KEY_COLUMNS)


def assemble_names(spark: SparkSession, folder: str) -> DataFrame:
    fields = project_records(spark, folder, with_mode=True)
    split = fields.filter(F.col("name_mode") == SPLIT)
    return split.select("file_id", "row_idx",
                        X.assemble_name("surname", "given_name", "patronymic").alias("full_name"))


def strip_html(spark: SparkSession, folder: str) -> DataFrame:
    m = read_mail(spark, folder)
    bodies = m.select("mailbox", "uid", F.posexplode("bodies").alias("body_idx", "b"))
    return (bodies.filter(F.lower("b.content_type") == "text/html")
            .select("mailbox", "uid", "body_idx", X.strip_html("b.text").alias("text")))


def describe_attachments(spark: SparkSession, folder: str) -> DataFrame:
    return files.describe_attachments(read_table(spark, folder, "landed_files"))


# -- files and mail ------------------------------------------------------------

def flag_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    return files.flag_skipped_files(read_table(spark, folder, "landed_files"),
                                    read_table(spark, folder, "filter_rules"))


def prefer_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    return files.prefer_xlsx(read_table(spark, folder, "landed_files")).select("file_id", "filename")


def scan_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    lf = read_table(spark, folder, "landed_files")
    busiest = files.busiest_folder(lf)
    return (lf.join(busiest, "folder_path", "left_semi")
            .filter(F.col("filename").rlike(files.SHEET_EXT) & ~F.col("filename").contains("/"))
            .select("file_id", "filename", "size_bytes"))


def filter_messages(spark: SparkSession, folder: str) -> DataFrame:
    return mail.filter_messages(read_mail(spark, folder), read_table(spark, folder, "filter_rules"), RUN_TIME)


def drop_seen_messages(spark: SparkSession, folder: str) -> DataFrame:
    return mail.drop_seen_messages(read_mail(spark, folder), read_table(spark, folder, "message_ledger"))


def extract_monthly_passwords(spark: SparkSession, folder: str) -> DataFrame:
    return mail.extract_monthly_passwords(read_mail(spark, folder), read_table(spark, folder, "filter_rules"))


def extract_message_passwords(spark: SparkSession, folder: str) -> DataFrame:
    return mail.extract_message_passwords(read_mail(spark, folder), read_table(spark, folder, "filter_rules"))


def pair_archives_with_passwords(spark: SparkSession, folder: str) -> DataFrame:
    return mail.pair_archives_with_passwords(read_table(spark, folder, "landed_files"),
                                             read_mail(spark, folder), read_table(spark, folder, "filter_rules"))


def current_passwords(spark: SparkSession, folder: str) -> DataFrame:
    return mail.current_passwords(read_mail(spark, folder), read_table(spark, folder, "filter_rules"),
                                  PASSWORD_DAY)


def explode_attachments(spark: SparkSession, folder: str) -> DataFrame:
    return mail.explode_attachments(read_mail(spark, folder), read_table(spark, folder, "filter_rules"))


def merge_ledger(spark: SparkSession, folder: str) -> DataFrame:
    handled = read_mail(spark, folder).select(X.message_identity().alias("message_id"))
    return mail.merge_ledger(read_table(spark, folder, "message_ledger"), handled, RUN_TIME)


def retain_recent_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return mail.retain_recent_ledger(read_table(spark, folder, "message_ledger"), 5000)


# -- layout detection and table discovery --------------------------------------

def route_by_sender(spark: SparkSession, folder: str) -> DataFrame:
    return detect.route_by_sender(read_table(spark, folder, "landed_files"), read_mail(spark, folder),
                                  read_table(spark, folder, "sender_rules"))


def classify_by_content(spark: SparkSession, folder: str) -> DataFrame:
    return detect.classify_by_content(read_table(spark, folder, "sheet_rows"),
                                      read_table(spark, folder, "content_rules"))


def detect_formats(spark: SparkSession, folder: str) -> DataFrame:
    return _formats(spark, folder)


def detection_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.detection_mix(_formats(spark, folder), read_table(spark, folder, "sheet_rows"))


def locate_headers(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "sheet_rows")
    return discovery.locate_headers(rows, _formats(spark, folder)).select("file_id", "header_row", "variant")


def resolve_columns(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "sheet_rows")
    headers = discovery.locate_headers(rows, _formats(spark, folder))
    return discovery.resolve_columns(rows, headers).select("file_id", "field", F.col("col_idx").cast("int"))


def _profile(spark, folder) -> DataFrame:
    """Per-file profile (header, columns, preamble) of every file of a known layout, as landed now."""
    return normalize.tabular_profile(read_table(spark, folder, "sheet_rows"), _formats(spark, folder))


def _tabular_rows(spark, folder) -> DataFrame:
    return normalize.data_rows(read_table(spark, folder, "sheet_rows"), _profile(spark, folder))


def select_data_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = _tabular_rows(spark, folder)
    kept = rows.filter(normalize.name_cell().isNotNull() & ~normalize.has_stop_word(normalize.name_cell()))
    return kept.select("file_id", "row_idx")


def select_numbered_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "sheet_rows")
    fmt = _formats(spark, folder).select("file_id", "format")
    ordinal = normalize.numbered(X.clean_cell(F.get(F.col("cells"), 0)))
    out = (rows.select("file_id", "sheet_idx", "row_idx", ordinal.alias("ordinal"))
           .filter(F.col("ordinal").isNotNull())
           .join(fmt, "file_id", "left"))
    return (out.filter(~F.coalesce(F.col("format") == "alfa", F.lit(False)) | (F.col("ordinal") >= 1))
            .select("file_id", "sheet_idx", "row_idx", "ordinal"))


def project_records(spark: SparkSession, folder: str, with_mode: bool = False) -> DataFrame:
    rows = _tabular_rows(spark, folder)
    kept = rows.filter(normalize.name_cell().isNotNull() & ~normalize.has_stop_word(normalize.name_cell()))
    split = F.col("name_mode") == SPLIT

    def cell(field):
        return F.col(f"f_{field}")
    cols = [F.when(~split, cell("name")).alias("name")]
    cols += [F.when(split, cell(f)).alias(f) for f in ("surname", "given_name", "patronymic")]
    cols += [cell(f).alias(f) for f in ("birth", "policy", "start", "end", "policyholder")]
    extra = ["name_mode"] if with_mode else []
    return kept.select("file_id", "row_idx", *cols, *extra)


def truncate_at_terminator(spark: SparkSession, folder: str) -> DataFrame:
    rows = _tabular_rows(spark, folder).filter(F.col("layout") == "zetta")
    ends = normalize.terminator_rows(rows)
    return (rows.join(ends, "file_id", "left")
            .filter(F.col("end_row").isNull() | (F.col("row_idx") < F.col("end_row")))
            .select("file_id", "row_idx"))


def resolve_stacked_headers(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "sheet_rows")
    out = discovery.resolve_stacked_headers(rows, discovery.file_layouts(_formats(spark, folder)))
    return out.drop("first_header")


def propose_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that the values of each file suggest, learned from files of other layouts."""
    rows, formats = read_table(spark, folder, "sheet_rows"), _formats(spark, folder)
    blocks = discovery.resolve_stacked_headers(rows, discovery.file_layouts(formats))
    known = mapping.known_columns(normalize.tabular_profile(rows, formats), blocks)
    return mapping.propose_mappings(rows, formats, known)


def template_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Header templates of each sender's mailed files, with what changed from one to the next."""
    rows, formats, landed = read_table(spark, folder, "sheet_rows"), _formats(spark, folder), \
        read_table(spark, folder, "landed_files")
    skipped = files.flag_skipped_files(landed, read_table(spark, folder, "filter_rules")).filter("skipped")
    mailed = detect.mail_files(landed, read_mail(spark, folder)).join(landed.select("file_id", "landed_at"), "file_id") \
        .join(skipped.select("file_id"), "file_id", "left_anti") \
        .withColumn("sender", X.sender_address("sender"))
    records = normalize.normalize_rosters(rows, formats)
    return templates.template_changes(
        mailed, templates.header_templates(rows, discovery.locate_headers(rows, formats)), records)


def extract_labelled_values(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.extract_labelled_values(read_table(spark, folder, "sheet_rows"), _formats(spark, folder))


def extract_coverage_periods(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.extract_coverage_periods(read_table(spark, folder, "sheet_rows"), _formats(spark, folder))


# -- normalization ---------------------------------------------------------------

def _records(spark, folder, layout: str | None = None) -> DataFrame:
    """Records of every file of a known layout, or of one layout (no skip rules)."""
    rows, formats = read_table(spark, folder, "sheet_rows"), _formats(spark, folder)
    if layout is not None:
        formats = formats.filter(discovery.layout_of("format") == layout)
    return materialize(normalize.normalize_rosters(rows, formats, normalize.tabular_profile(rows, formats)))


def normalize_rosters(spark: SparkSession, folder: str) -> DataFrame:
    return _records(spark, folder).select(*NORMALIZED)


def normalized_layout(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    """Records of the files of one layout."""
    return _records(spark, folder, layout).select(*NORMALIZED)


def normalize_reso(spark, folder):
    return normalized_layout(spark, folder, "reso")


def normalize_absolut(spark, folder):
    return normalized_layout(spark, folder, "absolut")


def normalize_vsk(spark, folder):
    return normalized_layout(spark, folder, "vsk")


def normalize_energogarant(spark, folder):
    return normalized_layout(spark, folder, "energogarant")


def normalize_sber(spark, folder):
    return normalized_layout(spark, folder, "sber")


def normalize_psb(spark, folder):
    return normalized_layout(spark, folder, "psb")


def normalize_yugoriya(spark, folder):
    return normalized_layout(spark, folder, "yugoriya")


def normalize_luchi(spark, folder):
    return normalized_layout(spark, folder, "luchi")


def normalize_kaplife(spark, folder):
    return normalized_layout(spark, folder, "kaplife")


def normalize_ingos(spark, folder):
    return normalized_layout(spark, folder, "ingos")


def normalize_soglasie(spark, folder):
    return normalized_layout(spark, folder, "soglasie")


def normalize_euroins(spark, folder):
    return normalized_layout(spark, folder, "euroins")


def normalize_renins(spark, folder):
    return normalized_layout(spark, folder, "renins")


def normalize_zetta(spark, folder):
    return normalized_layout(spark, folder, "zetta")


def normalize_alfa(spark, folder):
    return normalized_layout(spark, folder, "alfa")


def normalize_generic(spark, folder):
    return normalized_layout(spark, folder, "generic")


# -- enrichment and dedup ----------------------------------------------------------

def match_clinics(spark: SparkSession, folder: str) -> DataFrame:
    t = _inputs(spark, folder)
    return enrich.match_clinics(t.sheet_rows, t.landed_files, t.messages, t.clinic_rules)


def backfill_clinic_ids(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.backfill_clinic_ids(read_table(spark, folder, "roster_master"),
                                      read_table(spark, folder, "clinic_rules"))


def pick_policy_comments(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.pick_policy_comments(read_table(spark, folder, "sheet_rows"))


def _enriched_all(spark, folder) -> DataFrame:
    return enrich.enrich_records(_records(spark, folder), _folder_run(spark, folder).attributes)


def enrich_records(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched_all(spark, folder).select(*ENRICHED)


def load_master_keys(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.load_master_keys(read_table(spark, folder, "roster_master"))


def drop_known_records(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.drop_known_records(_enriched_all(spark, folder).select(*ENRICHED),
                                    read_table(spark, folder, "roster_master"))


def keep_first_file(spark: SparkSession, folder: str) -> DataFrame:
    return _folder_run(spark, folder).new_records.select(*ENRICHED)


def union_with_lineage(spark: SparkSession, folder: str) -> DataFrame:
    lf = read_table(spark, folder, "landed_files").select("file_id", files.source_file().alias("source_file"))
    return (_enriched_all(spark, folder).select(*ENRICHED).join(lf, "file_id", "left")
            .withColumn("processed_date", F.lit(RUN_DATE)))


# -- runs and their reports -----------------------------------------------------------

def ingest_folder_batch(spark: SparkSession, folder: str) -> DataFrame:
    """A committed folder run: its new master rows, read back from the master written."""
    return P.commit_with_reports(_folder_run(spark, folder), work_dir(spark, "folder-run"))


def count_by_insurer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_by_insurer(_folder_run(spark, folder).appended)


def file_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return _folder_run(spark, folder).outcomes.select("file_id", "status", "parsed", "duplicates", "new_records")


def quality_issues(spark: SparkSession, folder: str) -> DataFrame:
    run = _folder_run(spark, folder)
    return reports.quality_issues(run, run.outcomes)


def skip_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.skip_breakdown(_folder_run(spark, folder).outcomes)


def sample_issues(spark: SparkSession, folder: str) -> DataFrame:
    run = _folder_run(spark, folder)
    return reports.sample_issues(reports.quality_issues(run, run.outcomes), run.files, 20)


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Status and totals of a folder run, also of one that fails on the way."""
    def report():
        run = _folder_run(spark, folder)
        return reports.run_report(run.outcomes, reports.quality_issues(run, run.outcomes), run.formats)
    return reports.report_or_crash(spark, report)


def preview_files(spark: SparkSession, folder: str) -> DataFrame:
    run = _folder_run(spark, folder)
    readable = run.eligible.select("file_id")
    return reports.preview_files(run.enriched.join(readable, "file_id", "left_semi"), 3)


def resent_people(spark: SparkSession, folder: str) -> DataFrame:
    run = _folder_run(spark, folder)
    return reports.resent_people(run.unknown_to_master, run.files)


def quarantine_files(spark: SparkSession, folder: str) -> DataFrame:
    run = _folder_run(spark, folder)
    out = run.outcomes.filter(F.col("status").isin("convert_failed", "parse_error")).select(
        "file_id", "filename", "status", F.coalesce("read_error", F.lit("parse error")).alias("reason"))
    table = work_dir(spark, "dead-letters") + "/files"
    M.write_dead_letters(out, table)
    return spark.read.parquet(table)


# -- master, extracts and volume reports ------------------------------------------------

def count_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.count_by_source(read_table(spark, folder, "roster_master"))


def insurer_month_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.insurer_month_volume(read_table(spark, folder, "roster_master"))


def master_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reports.master_repeated_keys(read_table(spark, folder, "roster_master"))


def slice_day(spark: SparkSession, folder: str) -> DataFrame:
    return M.slice_day(read_table(spark, folder, "roster_master"), SLICE_DAY).select(*MASTER_COLUMNS)


def slice_month_end(spark: SparkSession, folder: str) -> DataFrame:
    return M.slice_month_end(read_table(spark, folder, "roster_master"), MONTH_END).select(*MASTER_COLUMNS)


def rebuild_day_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The day's rows; its extract file and its counts are written anew."""
    master, clinics = read_table(spark, folder, "roster_master"), read_table(spark, folder, "clinic_rules")
    out, day = work_dir(spark, "day-extract"), M.slice_day(master, SLICE_DAY)
    M.write_period_csv(day, clinics, f"{out}/extracts", "day")
    M.day_counts(day).write.mode("overwrite").json(f"{out}/counts")
    return M.rebuild_day_extract(master, clinics, SLICE_DAY)


def month_end_export(spark: SparkSession, folder: str) -> DataFrame:
    """The month's extract, written as CSV on the month's last day and read back."""
    master, out = read_table(spark, folder, "roster_master"), work_dir(spark, "month-extract")
    M.write_period_csv(M.slice_month_end(master, MONTH_END), read_table(spark, folder, "clinic_rules"), out, "month")
    return M.read_period_csv(spark, out).drop("period")


def export_period_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Daily extracts of the whole master, written and read back, beside a mirror of the master."""
    out = work_dir(spark, "extracts")
    master, clinics = read_table(spark, folder, "roster_master"), read_table(spark, folder, "clinic_rules")
    M.write_period_csv(master, clinics, out, "day")
    M.write_mirror_csv(master, work_dir(spark, "mirror") + "/master")
    return M.read_period_csv(spark, out)


def export_period_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly extracts of the whole master as workbooks (content left out of the result)."""
    from .sinks.workbooks import period_workbooks
    books = period_workbooks(read_table(spark, folder, "roster_master"), read_table(spark, folder, "clinic_rules"),
                             "month")
    return books.select("period", "part", "rows", F.length("content").alias("size_bytes"))


# -- people and their cover -------------------------------------------------------------

def link_people(spark: SparkSession, folder: str) -> DataFrame:
    return people.link_people(read_table(spark, folder, "roster_master"))


def current_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.current_coverage(read_table(spark, folder, "roster_master"), RUN_DATE)


def double_cover(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.double_cover(read_table(spark, folder, "roster_master"), *YEAR)


def covered_days(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.covered_days(read_table(spark, folder, "roster_master"), *YEAR)


# -- reconciliation ------------------------------------------------------------------------

def sender_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.sender_stats(read_mail(spark, folder), read_table(spark, folder, "filter_rules"))


def reconcile_attachments(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.reconcile_attachments(read_mail(spark, folder), read_table(spark, folder, "roster_master"),
                                           read_table(spark, folder, "message_ledger"),
                                           read_table(spark, folder, "filter_rules"))


def find_orphan_sources(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.find_orphan_sources(read_table(spark, folder, "roster_master"), read_mail(spark, folder),
                                         read_table(spark, folder, "filter_rules"))


def find_unprocessed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.find_unprocessed_messages(read_mail(spark, folder),
                                               read_table(spark, folder, "message_ledger"))


def reconcile_inbox_master(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciliation counts; they and the lists behind them are written as files."""
    return reconcile.write_reconciliation(read_mail(spark, folder), read_table(spark, folder, "roster_master"),
                                          read_table(spark, folder, "message_ledger"),
                                          read_table(spark, folder, "filter_rules"),
                                          work_dir(spark, "reconciliation"))


def days_back(filter_rules: DataFrame) -> int:
    """Days that a mailbox run looks back; 7 without a rule."""
    days = filter_rules.filter(F.col("rule_set") == "days_back").select(F.col("value").cast("int")).first()
    return int(days[0]) if days and days[0] is not None else 7


def retry_pending_archives(spark: SparkSession, folder: str) -> DataFrame:
    """When mailed archives became openable, worked out at once over all landed mail."""
    from .streaming.streams import retry_pending_archives as retry
    rules = read_table(spark, folder, "filter_rules")
    return retry(read_table(spark, folder, "landed_files"), read_mail(spark, folder), rules, days_back(rules))


def ingest_mailbox_batch(spark: SparkSession, folder: str) -> DataFrame:
    """A committed mailbox run: its new master rows, read back; the ledger is written last."""
    run, handled = P.ingest_mailbox_batch(_inputs(spark, folder), RUN_TIME, MAILBOX_BATCH_ID)
    return P.commit_with_reports(run, work_dir(spark, "mailbox-run"), handled, RUN_TIME)
