"""The whole ingestion run as one lazy plan: landed files in, new master rows out.

A run takes the landed files, drops those its skip rules name and the .xls
twins of .xlsx files, decides each file's layout, normalizes the rosters,
adds clinic and comment, drops records the master already holds, and gives
each remaining key to the first file in run order.  Every stage is a
DataFrame; nothing is collected, and the same frames feed the per-file
outcomes and the quality report, so a report and the append always agree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dedup, detect, enrich, files, normalize
from ..sources.tables import MASTER_COLUMNS, materialize, read_mail, read_table, stored

ARCHIVE_EXT = r"(?i)\.zip$"


@dataclass
class Inputs:
    """The tables one run reads."""
    messages: DataFrame
    landed_files: DataFrame
    sheet_rows: DataFrame
    master: DataFrame
    clinic_rules: DataFrame
    sender_rules: DataFrame
    content_rules: DataFrame
    filter_rules: DataFrame
    ledger: DataFrame | None = None
    # Keys of the master kept beside it (see commit_run); None computes them from the master.
    master_keys: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        def t(name):
            return read_table(spark, folder, name)
        return cls(messages=read_mail(spark, folder), landed_files=t("landed_files"),
                   sheet_rows=t("sheet_rows"), master=t("roster_master"),
                   clinic_rules=t("clinic_rules"), sender_rules=t("sender_rules"),
                   content_rules=t("content_rules"), filter_rules=t("filter_rules"),
                   ledger=t("message_ledger"))


class IngestRun:
    """One ingestion run over a set of landed files.

    ``file_ids`` (a one-column frame) restricts the run to some files, as the
    mailbox run does; by default every landed file that is not an archive is taken.
    """

    def __init__(self, inputs: Inputs, as_of: dt.date, batch_id: int,
                 file_ids: DataFrame | None = None):
        self.t = inputs
        self.as_of = as_of
        self.batch_id = batch_id
        self.file_ids = file_ids

    @cached_property
    def rows(self) -> DataFrame:
        """Sheet rows of the run's files only (a semi join with the run's file list,
        broadcast when that list is small, so rows of other files are never shuffled).
        They are stored, since each stage of the run reads them again."""
        if self.file_ids is None:
            return self.t.sheet_rows
        return stored(self.t.sheet_rows.join(self.files.select("file_id"), "file_id", "left_semi"), "run-rows")

    # -- files ---------------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        """Files of the run with their order and source name."""
        lf = self.t.landed_files.filter(~F.col("filename").rlike(ARCHIVE_EXT))
        if self.file_ids is not None:
            lf = lf.join(self.file_ids.select("file_id").distinct(), "file_id", "left_semi")
        return materialize(lf.select("file_id", "filename", "folder_path", "mailbox", "uid", "part_idx",
                         "member_idx", "read_error", files.file_order().alias("file_order"),
                         files.source_file().alias("source_file")))

    @cached_property
    def skip_flags(self) -> DataFrame:
        return files.flag_skipped_files(self.files, self.t.filter_rules)

    @cached_property
    def twin_dropped(self) -> DataFrame:
        """Workbooks dropped because an .xlsx twin exists."""
        books = self.files.filter(F.col("filename").rlike(files.SHEET_EXT))
        kept = files.prefer_xlsx(books)
        return books.select("file_id").join(kept.select("file_id"), "file_id", "left_anti")

    @cached_property
    def eligible(self) -> DataFrame:
        """Files that are read: not skipped by a rule, not an .xls twin, readable."""
        skipped = self.skip_flags.filter("skipped").select("file_id")
        return (self.files.filter(F.col("read_error").isNull())
                .join(skipped, "file_id", "left_anti")
                .join(self.twin_dropped, "file_id", "left_anti"))

    # -- layout, records -------------------------------------------------------
    @cached_property
    def formats(self) -> DataFrame:
        """Detected layout of each file that has sheet rows (all files, eligible or not)."""
        return materialize(detect.detect_formats(self.t.landed_files, self.t.messages, self.rows,
                                                 self.t.sender_rules, self.t.content_rules))

    @cached_property
    def eligible_formats(self) -> DataFrame:
        return self.formats.join(self.eligible.select("file_id"), "file_id", "left_semi")

    @cached_property
    def profile(self) -> DataFrame:
        """Header row, column indexes and preamble values of each eligible file."""
        return normalize.tabular_profile(self.rows, self.eligible_formats)

    @cached_property
    def records(self) -> DataFrame:
        """Normalized records of the eligible files, with each row's own comment."""
        return materialize(normalize.normalize_rosters(self.rows, self.eligible_formats, self.profile))

    @cached_property
    def attributes(self) -> DataFrame:
        return materialize(enrich.file_attributes(self.rows, self.t.landed_files,
                                                  self.t.messages, self.t.clinic_rules))

    @cached_property
    def enriched(self) -> DataFrame:
        return materialize(enrich.enrich_records(self.records, self.attributes))

    @cached_property
    def unknown_to_master(self) -> DataFrame:
        return materialize(dedup.drop_known_records(self.enriched, self.t.master, self.t.master_keys))

    @cached_property
    def new_records(self) -> DataFrame:
        """Records the run appends, with file_id, row_idx and file order kept."""
        ordered = self.unknown_to_master.join(
            self.files.select("file_id", "file_order", "source_file"), "file_id")
        return dedup.keep_first_file(ordered)

    @cached_property
    def outcomes(self) -> DataFrame:
        """One status per file of the run with parsed, duplicate and new counts."""
        from ..operators.reports import file_outcomes
        return materialize(file_outcomes(self))

    @cached_property
    def appended(self) -> DataFrame:
        """The new master rows of this run, in master column order."""
        return self.stamped(self.new_records).select(*MASTER_COLUMNS)

    def stamped(self, records: DataFrame) -> DataFrame:
        """Records with the run's date and batch number."""
        return (records.withColumn("processed_date", F.lit(self.as_of).cast("date"))
                .withColumn("batch_id", F.lit(self.batch_id).cast("bigint")))


def ingest_folder_batch(inputs: Inputs, as_of: dt.date, batch_id: int) -> DataFrame:
    """Rows a folder run appends to the master (a dry run: nothing is written)."""
    return IngestRun(inputs, as_of, batch_id).appended


def mailbox_file_ids(inputs: Inputs, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Files a mailbox run reads, and the messages it handles.

    Messages are those the filters keep and the ledger has not seen; of notices kept for
    their password alone no file is read.  The landed parts of the others are read, and so are the members of their archives when
    the mailbox has at least one password for the archive.  Returns
    ``(file_ids, messages)`` where messages carry ``pending`` = an archive of the
    message still lacks a password.
    """
    from ..operators import mail
    t = inputs
    kept = (mail.filter_messages(t.messages, t.filter_rules, as_of).select("mailbox", "uid", "use")
            .join(mail.drop_seen_messages(t.messages, t.ledger), ["mailbox", "uid"]))
    parts = (t.messages.join(kept.select("mailbox", "uid", "use"), ["mailbox", "uid"])
             .select("mailbox", "uid", "use", F.explode("parts").alias("p"))
             .select("mailbox", "uid", "use", F.col("p.file_id").alias("file_id"))
             .filter(F.col("file_id").isNotNull()))
    paired = mail.pair_archives_with_passwords(t.landed_files, t.messages, t.filter_rules)
    archives = (parts.join(paired, "file_id")
                .select("mailbox", "uid", "use", F.col("file_id").alias("archive_file_id"), "n_passwords"))
    openable = archives.filter((F.col("n_passwords") > 0) & (F.col("use") == "ingest")).select("archive_file_id")
    members = (t.landed_files.join(openable, "archive_file_id", "left_semi").select("file_id"))
    file_ids = parts.filter(F.col("use") == "ingest").select("file_id").unionByName(members).distinct()
    pending = (archives.filter(F.col("n_passwords") == 0).select("mailbox", "uid").distinct()
               .withColumn("pending", F.lit(True)))
    msgs = (kept.join(pending, ["mailbox", "uid"], "left")
            .select("mailbox", "uid", "identity", F.coalesce("pending", F.lit(False)).alias("pending")))
    return file_ids, msgs


def mailbox_run(inputs: Inputs, as_of: dt.datetime, batch_id: int) -> tuple[IngestRun, DataFrame, DataFrame]:
    """The mailbox run, the ledger ids it may record once the master append has
    succeeded (messages without a pending archive), and its messages with their
    ``pending`` flag."""
    file_ids, msgs = mailbox_file_ids(inputs, as_of)
    file_ids, msgs = materialize(file_ids), materialize(msgs)
    run = IngestRun(inputs, as_of.date(), batch_id, file_ids=file_ids)
    handled = msgs.filter(~F.col("pending")).select(F.col("identity").alias("message_id"))
    return run, handled, msgs


def ingest_mailbox_batch(inputs: Inputs, as_of: dt.datetime, batch_id: int) -> tuple[IngestRun, DataFrame]:
    """The mailbox run and the ledger ids it may record after the master append."""
    run, handled, _ = mailbox_run(inputs, as_of, batch_id)
    return run, handled


def commit_run(run: IngestRun, master_path: str, handled: DataFrame | None = None,
               ledger_path: str | None = None, seen_at: dt.datetime | None = None,
               keys_path: str | None = None, append: Callable[[DataFrame, str, int], None] | None = None) -> None:
    """Write a run: the master append first, the ledger only after it succeeded.

    A failure between the two leaves the messages unrecorded, so the next run
    reads them again and the record dedup absorbs the replay.  The merged ledger
    is written to ``ledger_path`` as a new table (the input ledger is not touched).
    With ``keys_path`` the batch's record keys are kept in a key table beside the
    master, which later runs read (``Inputs.master_keys``) instead of
    re-normalizing the whole master history.  ``append`` writes the rows of a batch to the master
    table; ``append_master`` by default.
    """
    from ..operators.mail import merge_ledger
    from ..sinks.master import append_master
    rows = materialize(run.appended)
    (append or append_master)(rows.drop("batch_id"), master_path, run.batch_id)
    if keys_path is not None:
        # The batch's keys, in their own batch partition, so a retry replaces them too.
        (dedup.batch_keys(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(keys_path))
    if handled is not None and ledger_path is not None:
        seen = seen_at or dt.datetime.combine(run.as_of, dt.time())
        merged = merge_ledger(run.t.ledger, handled, seen)
        merged.write.mode("overwrite").parquet(ledger_path)


def commit_with_reports(run: IngestRun, folder: str, handled: DataFrame | None = None,
                        seen_at: dt.datetime | None = None, master_path: str | None = None,
                        keys_path: str | None = None,
                        append: Callable[[DataFrame, str, int], None] | None = None) -> DataFrame:
    """Commit a run with everything that goes with it, and return its master rows read back.

    Under ``folder`` come, in this order: master, outcomes, issues, dead_letters and
    extracts of the run's day, and last the ledger with the ``handled`` messages.  A failure on the
    way leaves the ledger as it was, so the next run reads the same mail again; each
    part replaces that of an earlier attempt.  For a dry run read ``run.appended`` instead.
    Runs that share a master name it in ``master_path``; for the last two see ``commit_run``.
    """
    from ..operators.mail import merge_ledger
    from ..operators.reports import quality_issues
    from ..sinks import master as M
    master_path = master_path or f"{folder}/master"
    commit_run(run, master_path, keys_path=keys_path, append=append)
    outcomes = run.outcomes
    outcomes.write.mode("overwrite").parquet(f"{folder}/outcomes")
    quality_issues(run, outcomes).write.mode("overwrite").parquet(f"{folder}/issues")
    M.write_dead_letters(outcomes.filter(F.col("status").isin("convert_failed", "parse_error"))
                         .select("file_id", "filename", "status", "read_error"), f"{folder}/dead_letters")
    written = M.read_master(outcomes.sparkSession, master_path)
    appended = written.filter(F.col("batch_id") == run.batch_id)
    # The day's extract also holds what earlier runs of the day appended.
    earlier = M.slice_day(run.t.master, run.as_of).select(*MASTER_COLUMNS) \
        .filter(~F.col("batch_id").eqNullSafe(F.lit(run.batch_id)))
    M.write_period_csv(earlier.unionByName(M.slice_day(appended, run.as_of)), run.t.clinic_rules,
                       f"{folder}/extracts", "day")
    if handled is not None:
        merge_ledger(run.t.ledger, handled, seen_at or dt.datetime.combine(run.as_of, dt.time())) \
            .write.mode("overwrite").parquet(f"{folder}/ledger")
    return appended
