"""Proposed columns against the true ones, and what a file's own layout may not teach."""

import os

import pytest
from pyspark.sql import functions as F

from rostermill import jobs
from rostermill.operators import discovery, mapping, normalize
from rostermill.sources.tables import materialize, read_table


@pytest.fixture(scope="module")
def learned(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows, formats = read_table(spark, folder, "sheet_rows"), materialize(jobs.detect_formats(spark, folder))
    blocks = discovery.resolve_stacked_headers(rows, discovery.file_layouts(formats))
    return rows, formats, materialize(mapping.known_columns(normalize.tabular_profile(rows, formats), blocks))


def test_nine_of_ten_true_columns_are_found(learned):
    rows, formats, known = learned
    found = materialize(mapping.propose_mappings(rows, formats, known))
    files = rows.filter("sheet_idx = 0").select("file_id").distinct().count()
    assert found.count() == files * len(mapping.PLACES)
    assert found.filter("(col_idx IS NULL) <> (score IS NULL) OR score NOT BETWEEN 0 AND 1").count() == 0
    taken = found.filter("col_idx IS NOT NULL").select("file_id", "col_idx")
    assert taken.count() == taken.distinct().count()
    true = known.withColumnRenamed("col_idx", "true_idx") \
        .join(normalize.normalize_rosters(rows, formats).select("file_id").distinct(), "file_id") \
        .join(found, ["file_id", "field"], "left")
    pairs, right = true.agg(F.count("*"), F.count_if(F.col("col_idx") == F.col("true_idx"))).first()
    assert pairs > 400 and right >= 0.9 * pairs


def test_own_layout_teaches_nothing(learned):
    rows, formats, known = learned
    own = formats.filter("format = 'reso'").select("file_id")
    # Wrong places for one layout's files must not change what these files get.
    wrong = known.join(own, "file_id", "left_anti").unionByName(
        known.join(own, "file_id", "left_semi").withColumn("col_idx", F.lit(0)))

    def proposals(truth):
        found = mapping.propose_mappings(rows, formats, truth).join(own, "file_id", "left_semi")
        return sorted((r.file_id, r.field, r.col_idx) for r in found.collect())
    assert proposals(known) == proposals(wrong)


def test_dates_of_every_form(spark):
    texts = ["23.04.59", "1.4.26", "2026-04-01 00:00:00", "12/12/1978", "31.02.2026", "5033342139", "Ж", None]
    rows = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [str(r[0]) for r in rows.select(mapping.any_date(F.col("v"))).collect()]
    assert got == ["1959-04-23", "2026-04-01", "2026-04-01", "1978-12-12", "None", "None", "None", "None"]
