"""Dedup rules: master keys, first file wins, repeats inside a file stay."""

import pytest

from rostermill.operators import dedup

REC = "file_id string, row_idx int, full_name string, policy_no string, coverage_start string, " \
      "coverage_end string, clinic string, file_order int"


def rec(spark, rows):
    return spark.createDataFrame(rows, REC)


def test_keep_first_file_example(spark):
    # master has k1; file A has k1, k2, k2; file B has k2, k3
    rows = [("A", 1, "k1", "1", None, None, "c", 1), ("A", 2, "k2", "2", None, None, "c", 1),
            ("A", 3, "k2", "2", None, None, "c", 1), ("B", 1, "k2", "2", None, None, "c", 2),
            ("B", 2, "k3", "3", None, None, "c", 2)]
    master = spark.createDataFrame([("K1", "1", "", "", "C")],
                                   "full_name string, policy_no string, coverage_start string, "
                                   "coverage_end string, clinic string")
    fresh = dedup.drop_known_records(rec(spark, rows), master)
    kept = dedup.keep_first_file(fresh)
    got = sorted((r.file_id, r.full_name) for r in kept.collect())
    assert got == [("A", "k2"), ("A", "k2"), ("B", "k3")]


def test_key_normalization_matches_master(spark):
    rows = [("A", 1, " ёлкин  артём ", "007", "1.2.2026", None, "клиника", 1)]
    master = spark.createDataFrame([("ЕЛКИН АРТЕМ", "007", "01.02.2026", "nan", "КЛИНИКА")],
                                   "full_name string, policy_no string, coverage_start string, "
                                   "coverage_end string, clinic string")
    assert dedup.drop_known_records(rec(spark, rows), master).count() == 0


def test_policy_is_case_sensitive(spark):
    rows = [("A", 1, "x", "ab1", None, None, "c", 1)]
    master = spark.createDataFrame([("X", "AB1", None, None, "C")],
                                   "full_name string, policy_no string, coverage_start string, "
                                   "coverage_end string, clinic string")
    assert dedup.drop_known_records(rec(spark, rows), master).count() == 1


def test_master_without_key_column_is_an_error(spark):
    master = spark.createDataFrame([("X",)], "full_name string")
    with pytest.raises(ValueError):
        dedup.load_master_keys(master)


def test_result_ignores_partitioning(spark):
    rows = [(f"F{i % 5}", i, f"n{i % 7}", str(i % 3), None, None, "c", i % 5) for i in range(200)]
    a = dedup.keep_first_file(rec(spark, rows)).select("file_id", "row_idx")
    b = dedup.keep_first_file(rec(spark, rows).repartition(7)).select("file_id", "row_idx")
    assert sorted(a.collect()) == sorted(b.collect())
