"""Laws of a folder run over the smallest tables."""

import datetime as dt
import os
from dataclasses import replace

from pyspark.sql import functions as F

from rostermill.operators import reports
from rostermill.plans.ingest import Inputs, IngestRun, commit_run
from rostermill.sinks.master import read_master, read_period_csv
from rostermill.sources.tables import MASTER_COLUMNS, work_dir


def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_second_run_appends_nothing(spark):
    base = Inputs.from_folder(spark, folder())
    first = IngestRun(base, dt.date(2026, 6, 30), 1)
    table = work_dir(spark, "master-law") + "/master"
    base.master.select(*MASTER_COLUMNS).write.partitionBy("processed_date", "batch_id").parquet(table)
    commit_run(first, table)
    commit_run(first, table)   # a retried commit replaces its own batch
    stored = read_master(spark, table)
    assert stored.count() == base.master.count() + first.appended.count()
    again = IngestRun(Inputs(**{**base.__dict__, "master": stored}), dt.date(2026, 6, 30), 2)
    assert again.appended.count() == 0


def test_each_file_has_one_outcome_and_counts_add_up(spark):
    run = IngestRun(Inputs.from_folder(spark, folder()), dt.date(2026, 6, 30), 1)
    out = reports.file_outcomes(run)
    assert out.count() == run.files.count() == out.select("file_id").distinct().count()
    bad = out.filter(F.col("parsed") != F.col("duplicates") + F.col("new_records")).count()
    assert bad == 0
    assert out.agg(F.sum("new_records")).first()[0] == run.appended.count()


def test_key_table_gives_the_same_dedup(spark):
    base = Inputs.from_folder(spark, folder())
    keys_path = work_dir(spark, "keys") + "/keys"
    from rostermill.operators import dedup
    (dedup.batch_keys(base.master).write.partitionBy("batch_id").parquet(keys_path))
    with_table = IngestRun(Inputs(**{**base.__dict__, "master_keys": spark.read.parquet(keys_path)}),
                           dt.date(2026, 6, 30), 1)
    plain = IngestRun(base, dt.date(2026, 6, 30), 1)
    assert sorted(with_table.appended.collect()) == sorted(plain.appended.collect())


def test_failed_master_write_leaves_the_ledger_alone(spark, monkeypatch):
    import pytest

    from rostermill.plans.ingest import commit_with_reports, ingest_mailbox_batch
    from rostermill.sinks import master
    base = Inputs.from_folder(spark, folder())
    today = base.master.limit(5).withColumn("processed_date", F.lit(dt.date(2026, 6, 30)))
    run, handled = ingest_mailbox_batch(replace(base, master=base.master.unionByName(today)),
                                        dt.datetime(2026, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc), 7)
    out = work_dir(spark, "commit")
    with monkeypatch.context() as patch:
        patch.setattr(master, "append_master", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            commit_with_reports(run, out, handled)
    local = out.removeprefix("file:")
    assert not os.path.exists(f"{local}/ledger")
    rows = commit_with_reports(run, out, handled)
    assert sorted(map(str, rows.collect())) == sorted(map(str, run.appended.collect()))
    assert {"master", "outcomes", "issues", "dead_letters", "extracts", "ledger"} <= set(os.listdir(local))
    # The extract holds all rows of the day, those of earlier runs too.
    assert read_period_csv(spark, f"{out}/extracts").count() == rows.count() + 5
    before = {r.message_id for r in run.t.ledger.collect()}
    after = {r.message_id for r in spark.read.parquet(f"{out}/ledger").collect()}
    assert after == before | {r.message_id for r in handled.collect()}


def test_sheet_rows_of_a_run_are_picked_out_once(spark, small):
    inputs = Inputs.from_folder(spark, small)
    some = inputs.sheet_rows.select("file_id").distinct().orderBy("file_id").limit(3)
    run = IngestRun(inputs, dt.date(2026, 6, 30), 1, file_ids=some)
    wanted = inputs.sheet_rows.join(run.files.select("file_id"), "file_id", "left_semi")
    assert sorted(map(str, run.rows.collect())) == sorted(map(str, wanted.select(*run.rows.columns).collect()))
    assert "Join" in wanted._jdf.queryExecution().toString()
    assert "Join" not in run.rows._jdf.queryExecution().toString()
