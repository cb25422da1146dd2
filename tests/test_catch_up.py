"""Monthly runs over mail that was left behind.  The storage failures are made up."""

import datetime as dt
import os
from dataclasses import replace

import pytest

from rostermill.operators.dedup import KEY_COLUMNS, with_record_key
from rostermill.plans import catch_up
from rostermill.plans.ingest import Inputs
from rostermill.sinks.master import MASTER_SCHEMA, append_master
from rostermill.sources.tables import work_dir


def test_month_ends():
    ends = catch_up.month_ends(dt.date(2025, 12, 5), 3)
    assert [e.isoformat() for e in ends] == ["2025-12-31T23:59:59+00:00", "2026-01-31T23:59:59+00:00",
                                             "2026-02-28T23:59:59+00:00"]


def test_stopped_catch_up_goes_on_where_it_was(spark):
    base = Inputs.from_folder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    base = replace(base, ledger=base.ledger.limit(0), master=base.master.limit(0), filter_rules=catch_up.with_days_back(base.filter_rules, 31))
    out, times = work_dir(spark, "catch-up"), catch_up.month_ends(dt.date(2026, 5, 1), 2)

    def full_in_june(rows, path, batch_id):
        if batch_id == 8:
            raise OSError("disk full")
        append_master(rows, path, batch_id)
    with pytest.raises(RuntimeError, match="2026-06-30 failed 2 times"):
        catch_up.catch_up(base, out, times, 7, append=full_in_june)
    log = sorted(catch_up.catch_up(base, out, times, 7).collect())
    assert [(r.run_day.month, r.attempt, r.committed) for r in log] == \
        [(5, 1, True), (6, 1, False), (6, 2, False), (6, 3, True)]
    may, failed, _, june = log
    assert (failed.status, failed.handled, failed.new_records, failed.day_rows, failed.month_rows) == ("FAIL", 0, 0, 0, 0)
    assert (failed.master_rows, failed.ledger_rows) == (may.master_rows, may.ledger_rows)
    assert may.handled > 0 and june.handled > 0 and june.new_records > 0
    assert june.master_rows == may.new_records + june.new_records
    assert june.ledger_rows == may.handled + june.handled
    assert june.month_rows >= june.day_rows >= june.new_records
    # No run appends a record that an earlier one has appended.
    keyed = with_record_key(spark.read.schema(MASTER_SCHEMA).parquet(f"{out}/master"))
    assert keyed.select(*KEY_COLUMNS, "batch_id").distinct().count() == keyed.select(*KEY_COLUMNS).distinct().count()
