"""Check daily extracts against the master and write faulty ones anew."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.enrich import with_clinic_id
from ..sources.tables import EXTRACT_COLUMNS, stored
from .master import labelled_columns, period_name, read_period_csv, write_period_csv

BOM_BYTES = 3


def content_digest(rows: DataFrame, columns: list) -> DataFrame:
    """Per period, a digest of its rows that ignores their order but counts repeats."""
    return rows.select("period", F.array(*columns).alias("values")).groupBy("period").agg(F.struct(
        F.count("*").alias("rows"),
        *[F.sum(F.xxhash64("values", F.lit(seed)).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    ).alias("digest"))


def file_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Per period with any content, whether each of its files starts with a byte-order mark.

    Spark's readers drop that mark, so it shows only as bytes that no line accounts for.
    """
    lines = spark.read.schema("value string, period string").option("lineSep", "\r\n").text(folder)
    files = lines.groupBy("period", F.col("_metadata.file_path").alias("path")).agg(
        (F.max("_metadata.file_size") - F.sum(F.octet_length("value") + 2)).alias("unseen"))
    # The last line may lack its line end.
    return files.groupBy("period").agg(F.min(F.col("unseen").isin(BOM_BYTES, BOM_BYTES - 2)).alias("marked"))


def judge_extracts(master: DataFrame, clinic_rules: DataFrame, folder: str) -> DataFrame:
    """State of each processing day's extract under ``folder``: period, day and state.

    fresh: no file, or an empty one; corrupt: no byte-order mark; stale: other rows than the
    master's, where repeats count and order does not; valid otherwise.
    """
    spark = master.sparkSession
    rows = with_clinic_id(master, clinic_rules).withColumn("period", period_name("day"))
    wanted = content_digest(rows, labelled_columns(EXTRACT_COLUMNS)).withColumnRenamed("digest", "wanted")
    days = master.select(period_name("day").alias("period"), F.col("processed_date").alias("day")).distinct()
    judged = days.join(wanted, "period")
    try:
        judged = judged.join(file_starts(spark, folder), "period", "left") \
            .join(content_digest(read_period_csv(spark, folder), EXTRACT_COLUMNS), "period", "left")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        judged = judged.withColumn("marked", F.lit(None).cast("boolean")).withColumn("digest", F.col("wanted"))
    state = F.when(F.col("marked").isNull(), "fresh").when(~F.col("marked"), "corrupt") \
        .when(~F.col("digest").eqNullSafe(F.col("wanted")), "stale").otherwise("valid")
    return judged.select("period", "day", state.alias("state"))


def repair_extracts(master: DataFrame, clinic_rules: DataFrame, folder: str) -> DataFrame:
    """Rewrite faulty daily extracts from the master; day, state found, and data rows read back.

    Valid files are not touched, and a failed write leaves the old files in place.
    """
    judged = stored(judge_extracts(master, clinic_rules, folder), "judged-extracts")
    faulty = judged.filter("state <> 'valid'").select(F.col("day").alias("processed_date"))
    if not faulty.isEmpty():
        write_period_csv(master.join(F.broadcast(faulty), "processed_date", "left_semi"), clinic_rules, folder, "day")
    rows = read_period_csv(master.sparkSession, folder).groupBy("period").agg(F.count("*").alias("rows"))
    return judged.join(rows, "period", "left").select("day", "state", F.coalesce("rows", F.lit(0)).alias("rows"))
