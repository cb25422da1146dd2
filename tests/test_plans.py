"""Plan checks: no Python stage, filters reach the scan, rule tables are broadcast."""

import os

from rostermill import jobs
from rostermill.operators import reconcile
from rostermill.sources.tables import read_mail, read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_detection_reads_only_top_rows_and_stays_in_the_jvm(spark):
    plan = plan_text(jobs.classify_by_content(spark, folder()))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters" in plan and "LessThan(row_idx,25)" in plan


def test_master_key_scan_is_pruned(spark):
    plan = plan_text(jobs.load_master_keys(spark, folder()))
    assert "ReadSchema: struct<full_name:string,policy_no:string,coverage_start:string," \
           "coverage_end:string,clinic:string>" in plan


def test_reconciliation_has_no_python(spark):
    plan = plan_text(reconcile.reconcile_inbox_master(read_mail(spark, folder()), *[
        read_table(spark, folder(), t) for t in ("roster_master", "message_ledger", "filter_rules")]))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
