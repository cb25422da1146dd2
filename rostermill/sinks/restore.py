"""Rebuild a lost master from an old backup and the daily extracts written since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as X
from ..operators.enrich import with_clinic_id
from ..sources.tables import EXTRACT_COLUMNS, stored
from .master import read_period_csv
from .versions import publish, read_current

TEXT_COLUMNS = EXTRACT_COLUMNS[:-1]
RESTORED_SCHEMA = ", ".join(f"{c} string" for c in TEXT_COLUMNS) + ", processed_date date"


def unescape_formula(c) -> Column:
    """Drop the apostrophe that ``escape_formula`` puts before a value; null gives ''."""
    v = F.coalesce(F.col(c), F.lit(""))
    rest = F.substring(v, 2, 2**31 - 1)
    return F.when(v.startswith("'") & (X.escape_formula(rest) != rest), rest).otherwise(v)


def plain_rows(rows: DataFrame) -> DataFrame:
    """Rows as an extract and a backup agree on them: texts without escapes or nulls."""
    return rows.select(*[unescape_formula(c).alias(c) for c in TEXT_COLUMNS], "processed_date")


def restored_rows(backup: DataFrame, extracts: DataFrame) -> DataFrame:
    """Rows of a backup and of extracts together; a row that stands in both comes back once.

    Repeats stay: a row comes back as often as the side that has it more often.  Days without an
    extract are taken from the backup as they are, and only the others are compared.
    """
    written = extracts.select("processed_date").distinct()
    alone = backup.join(written, "processed_date", "left_anti").select(*EXTRACT_COLUMNS)
    both = backup.join(written, "processed_date", "left_semi").select(*EXTRACT_COLUMNS, F.lit(1).alias("b"), F.lit(0).alias("e")) \
        .unionByName(extracts.select(*EXTRACT_COLUMNS, F.lit(0).alias("b"), F.lit(1).alias("e")))
    times = both.groupBy(*EXTRACT_COLUMNS).agg(F.greatest(F.sum("b"), F.sum("e")).cast("int").alias("times"))
    return alone.unionByName(times.select(*EXTRACT_COLUMNS, F.explode(F.array_repeat(F.lit(1), F.col("times"))).alias("_"))
                             .drop("_"))


def restore_master(spark: SparkSession, backup: DataFrame, extracts: str, clinic_rules: DataFrame,
                   table: str) -> DataFrame:
    """Publish the restored master as the next version of ``table``, all or nothing, and return it.

    ``extracts`` is the folder of the daily extracts.  Batch numbers are not in them and are not
    restored; clinic ids are looked up by the clinic's name.
    """
    day = F.call_function("try_to_date", F.col("processed_date"), F.lit("dd.MM.yyyy"))
    since = stored(plain_rows(read_period_csv(spark, extracts).withColumn("processed_date", day)), "extract-rows")
    rows = restored_rows(plain_rows(with_clinic_id(backup, clinic_rules)), since)
    publish(rows, table, ("processed_date",))
    return read_current(spark, table, RESTORED_SCHEMA).select(*EXTRACT_COLUMNS)
