"""Catch up on mail that missed runs left behind."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dedup, reports
from ..sinks import master as M
from ..sources.tables import MASTER_COLUMNS, read_or_empty, stored
from .ingest import Inputs, commit_with_reports, mailbox_run

LOG_SCHEMA = ("run_day date, attempt int, status string, handled bigint, new_records bigint, master_rows bigint, "
              "ledger_rows bigint, day_rows bigint, month_rows bigint, committed boolean")
KEYS_SCHEMA = ", ".join(f"{k} string" for k in dedup.KEY_COLUMNS) + ", batch_id bigint"
FAILED_STATUS = "CRASH"     # as a run's own report says it


def with_days_back(filter_rules: DataFrame, days: int) -> DataFrame:
    """The rules with another number of days that a run looks back."""
    rule = filter_rules.sparkSession.createDataFrame([("days_back", str(days))], "rule_set string, value string")
    return filter_rules.select("rule_set", "value").filter("rule_set <> 'days_back'").unionByName(rule)


def month_ends(first: dt.date, months: int) -> list[dt.datetime]:
    """The last second, in UTC, of each of so many months from that of ``first`` on."""
    starts = [dt.datetime(first.year + (first.month - 1 + k) // 12, (first.month - 1 + k) % 12 + 1, 1,
                          tzinfo=dt.timezone.utc) for k in range(1, months + 1)]
    return [s - dt.timedelta(seconds=1) for s in starts]


def extract_size(spark: SparkSession, folder: str) -> int:
    """Data rows of the extracts under a folder; none if nothing was written there."""
    try:
        return M.read_period_csv(spark, folder).count()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def catch_up(inputs: Inputs, folder: str, run_times: list[dt.datetime], first_batch_id: int, attempts: int = 2,
             append: Callable[[DataFrame, str, int], None] | None = None) -> DataFrame:
    """One committed mailbox run per time, each on the master and ledger that the one before left.

    A run reads no mail received after its time.  Under ``folder`` come the appended rows (``master``),
    their keys, a log (``runs``) with one row per attempt, and per run its outcomes, issues, dead
    letters, report, ledger and the extracts of its day and month.  A run that fails appends nothing,
    leaves the ledger alone and is repeated; after ``attempts`` failures the catch-up stops with an
    error.  Started again on the same folder, it goes on behind the last committed run.

    Returns the log.  Its status is FAIL if the attempt failed, an archive has no password yet, or
    the run's report says so.
    """
    spark = inputs.master.sparkSession
    master_path, keys_path, log_path = f"{folder}/master", f"{folder}/keys", f"{folder}/runs"
    base_rows = inputs.master.count()
    base_keys = stored(dedup.load_master_keys(inputs.master), "master-keys")
    log = read_or_empty(spark, log_path, LOG_SCHEMA).collect()      # a row per attempt
    committed = {r.run_day for r in log if r.committed}
    ledger = inputs.ledger.select("message_id", "seen_at")
    for number, as_of in enumerate(run_times):
        day = as_of.date()
        place = f"{folder}/days/{day}"
        if day in committed:
            ledger = spark.read.parquet(f"{place}/ledger")
            continue
        # Rows that this run appended before it was stopped are written anew.
        others = F.col("batch_id") != first_batch_id + number
        appended = read_or_empty(spark, master_path, M.MASTER_SCHEMA).filter(others).select(*MASTER_COLUMNS)
        keys = read_or_empty(spark, keys_path, KEYS_SCHEMA).filter(others).select(*dedup.KEY_COLUMNS)
        now = replace(inputs, messages=inputs.messages.filter(F.col("received_at") <= F.lit(as_of)), ledger=ledger,
                      master=inputs.master.select(*MASTER_COLUMNS).unionByName(appended),
                      master_keys=base_keys.unionByName(keys))
        run, handled, messages = mailbox_run(now, as_of, first_batch_id + number)
        waiting = not messages.filter("pending").isEmpty()
        known, earlier = ledger.count(), sum(r.run_day == day for r in log)

        def commit() -> DataFrame:
            rows = commit_with_reports(run, place, handled, as_of, master_path, keys_path, append)
            whole = now.master.unionByName(rows)
            M.write_period_csv(M.slice_month_end(whole, day), inputs.clinic_rules, f"{place}/month", "month")
            return reports.run_report(run.outcomes, spark.read.parquet(f"{place}/issues"), run.formats)

        for attempt in range(earlier + 1, earlier + attempts + 1):
            report = reports.report_or_crash(spark, commit)
            report.write.mode("overwrite").parquet(f"{place}/report/attempt={attempt}")
            said = report.first().status
            done = said != FAILED_STATUS
            if done:
                ledger = spark.read.parquet(f"{place}/ledger")
            written = read_or_empty(spark, master_path, M.MASTER_SCHEMA)
            seen = ledger.count()
            row = (day, attempt, "FAIL" if waiting or said != "OK" else "OK", seen - known,
                   written.filter(F.col("batch_id") == run.batch_id).count() if done else 0,
                   base_rows + written.count(), seen,
                   extract_size(spark, f"{place}/extracts") if done else 0,
                   extract_size(spark, f"{place}/month") if done else 0, done)
            spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
            if done:
                break
        else:
            raise RuntimeError(f"the run of {day} failed {attempts} times")
    return read_or_empty(spark, log_path, LOG_SCHEMA)
