"""Reading the engine's input tables and the small helpers every job shares."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas of the landed tables, so streaming reads and batch reads agree.
MAIL_SCHEMA = T.StructType([
    T.StructField("mailbox", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("uid", T.LongType()),
    T.StructField("sender", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("bodies", T.ArrayType(T.StructType([
        T.StructField("content_type", T.StringType()),
        T.StructField("text", T.StringType())]))),
    T.StructField("parts", T.ArrayType(T.StructType([
        T.StructField("filename", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("file_id", T.StringType())]))),
])

MASTER_COLUMNS = ["full_name", "birth_date", "policy_no", "coverage_start", "coverage_end",
                  "insurer", "policyholder", "clinic", "clinic_id", "policy_comment",
                  "source_file", "processed_date", "batch_id"]
RECORD_FIELDS = ["full_name", "birth_date", "policy_no", "coverage_start", "coverage_end",
                 "insurer", "policyholder"]
ENRICHED_COLUMNS = ["file_id", "row_idx"] + RECORD_FIELDS + ["clinic", "clinic_id", "policy_comment"]
# The 12-column extract: the master without batch_id, processed_date as text.
EXTRACT_COLUMNS = MASTER_COLUMNS[:-1]

# Rule tables are configuration; a broadcast of them is checked against this many rows.
RULE_TABLE_MAX_ROWS = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_mail(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MAIL_SCHEMA).parquet(f"{folder.rstrip('/')}/mail_messages.parquet")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A state table, or an empty frame of its schema before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


_SIZES: dict[tuple[str, int], int] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = RULE_TABLE_MAX_ROWS) -> DataFrame:
    """Broadcast a rule table only after checking that it is small; otherwise leave it to
    the planner (AQE still converts to a broadcast at run time when the data is small).

    The row count of a plan is remembered per application, so a rule table used by
    several stages is counted once.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash())
    if key not in _SIZES:
        _SIZES[key] = df.count()
    return F.broadcast(df) if _SIZES[key] <= max_rows else df


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for written tables under the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is shared by every executor, so
    jobs that cut lineage or write intermediate tables stay restartable.  Without
    that setting the session's warehouse folder (``spark.sql.warehouse.dir``),
    also shared storage on a cluster, is used.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    path = f"{base.rstrip('/')}/rostermill/{purpose}-{uuid.uuid4().hex[:12]}"
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local:
        os.makedirs(local, exist_ok=True)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame as Parquet to the shared work folder and read it back, so that later steps
    neither recompute it nor need the executors that made it."""
    path = work_dir(df.sparkSession, purpose) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage, so that later stages of a job that
    read it again neither recompute nor re-plan it.

    The frame is checkpointed to the folder the session names in
    ``spark.checkpoint.dir`` (shared by all executors, so a lost executor does not
    lose it).  Without that setting the frame is persisted to memory and local
    disk instead, which still avoids recomputation but keeps the lineage.
    """
    from pyspark import StorageLevel
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        # Persist first: writing a checkpoint re-runs the plan unless its rows are cached.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    return df.persist(StorageLevel.MEMORY_AND_DISK)
