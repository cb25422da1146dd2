"""The master table and its extracts.

The master is Parquet partitioned by ``processed_date`` and ``batch_id``.  An
append writes only its own batch's partitions with dynamic partition
overwrite, so a retried batch replaces itself and never doubles, and earlier
batches are never rewritten.  Extracts are semicolon CSV files, one per day or
month, written by Spark with one task per period file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as X
from ..operators.enrich import with_clinic_id
from ..sources.tables import EXTRACT_COLUMNS, MASTER_COLUMNS

BOM = "\ufeff"  # byte-order mark that spreadsheet tools expect
# Export labels of the extract columns, in extract order.
EXTRACT_LABELS = ["ФИО", "Дата рождения", "№ полиса", "Начало обслуживания", "Конец обслуживания",
                  "Страховая компания", "Страхователь", "Клиника", "ID Клиники", "Комментарий в полис",
                  "Источник файла", "Дата обработки"]
# The mirror of the master has the extract's columns without the clinic id.
MIRROR_COLUMNS = [c for c in EXTRACT_COLUMNS if c != "clinic_id"]


def slice_day(master: DataFrame, day: dt.date) -> DataFrame:
    """Master rows processed on one day (a partition filter on a partitioned master)."""
    return master.filter(F.col("processed_date") == F.lit(day))


def slice_month_end(master: DataFrame, as_of: dt.date) -> DataFrame:
    """All rows of as_of's month when as_of is the month's last day, else none.
    A master without the date column yields every row."""
    if "processed_date" not in master.columns:
        return master
    last = F.last_day(F.lit(as_of))
    first = F.trunc(F.lit(as_of), "month")
    return master.filter((F.lit(as_of) == last) & (F.col("processed_date") >= first)
                         & (F.col("processed_date") <= last))


def extract_rows(master: DataFrame, clinic_rules: DataFrame, escape: bool) -> DataFrame:
    """The 12 extract columns: clinic id restored, nulls as '', date as dd.MM.yyyy,
    values escaped against formula injection when ``escape``."""
    m = with_clinic_id(master, clinic_rules)
    cols = []
    for c in EXTRACT_COLUMNS:
        v = F.date_format(c, "dd.MM.yyyy") if c == "processed_date" else F.col(c)
        v = X.escape_formula(v) if escape else F.coalesce(v, F.lit(""))
        cols.append(v.alias(c))
    return m.select(*cols)


def rebuild_day_extract(master: DataFrame, clinic_rules: DataFrame, day: dt.date) -> DataFrame:
    return extract_rows(slice_day(master, day), clinic_rules, escape=False)


def month_end_export(master: DataFrame, clinic_rules: DataFrame, as_of: dt.date) -> DataFrame:
    return extract_rows(slice_month_end(master, as_of), clinic_rules, escape=True)


def day_counts(rows: DataFrame) -> DataFrame:
    """Rows and distinct source files of a day's extract."""
    return rows.agg(F.count("*").alias("rows"), F.count_distinct("source_file").alias("source_files"))


def period_name(kind: str):
    if kind == "day":
        return F.concat(F.lit("records_"), F.date_format("processed_date", "yyyy-MM-dd"))
    if kind == "month":
        return F.concat(F.lit("master_"), F.date_format("processed_date", "yyyy-MM"))
    raise ValueError(f"unknown period kind {kind!r}")


CSV_OPTIONS = dict(sep=";", lineSep="\r\n", quote='"', escape='"', emptyValue="", header=True,
                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, encoding="UTF-8")


def labelled_columns(columns: list[str]) -> list:
    """Export columns as escaped text under their labels; the first label carries the byte-order mark."""
    labels = dict(zip(EXTRACT_COLUMNS, EXTRACT_LABELS))
    texts = [F.date_format(c, "dd.MM.yyyy") if c == "processed_date" else F.col(c) for c in columns]
    return [X.escape_formula(v).alias(BOM * (i == 0) + labels[c]) for i, (c, v) in enumerate(zip(columns, texts))]


def write_mirror_csv(master: DataFrame, folder: str) -> None:
    """The whole master as CSV files without the clinic id, one per task, each with its header."""
    master.select(*labelled_columns(MIRROR_COLUMNS)).write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def write_period_csv(master: DataFrame, clinic_rules: DataFrame, folder: str, kind: str,
                     columns: list[str] | None = None) -> None:
    """Write one semicolon CSV file per period under ``folder``.

    Rows are shuffled by period so that each period is written by one task as a
    single file, ``<folder>/period=<name>/part-*.csv``; a period with no rows
    gets no file.  The first header name carries the byte-order mark, so each
    file starts with one BOM and one header line.  Only the periods written are
    replaced (dynamic partition overwrite).
    """
    columns = columns or EXTRACT_COLUMNS
    data = with_clinic_id(master, clinic_rules).withColumn("period", period_name(kind))
    (data.select("period", *labelled_columns(columns)).repartition("period")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period").options(**CSV_OPTIONS).csv(folder))


def write_empty_day(spark: SparkSession, folder: str, day: dt.date) -> None:
    """Replace a day's extract by its heading alone, for a day that has no rows any more."""
    none = spark.createDataFrame([], MASTER_SCHEMA).select(*labelled_columns(EXTRACT_COLUMNS))
    none.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{folder}/period=records_{day:%Y-%m-%d}")


def read_period_csv(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Read written extracts back, one row per data line, with the period name.

    The writer turns each line feed inside a value into the file's line end; here it is one again.
    """
    columns = columns or EXTRACT_COLUMNS
    schema = ", ".join(f"`{c}` string" for c in columns) + ", period string"
    df = (spark.read.options(**CSV_OPTIONS).schema(schema).option("enforceSchema", True)
          .option("multiLine", True).csv(folder))
    return df.select("period", *[
        F.replace(F.coalesce(F.col(c), F.lit("")), F.lit("\r\n"), F.lit("\n")).alias(c) for c in columns])


def write_batches(records: DataFrame, path: str) -> None:
    """Write rows of many batches as a new master, with one file per day and batch.

    Opening files takes most of the time, so the rows are dealt to all shuffle partitions, however few bytes they are.
    """
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (records.select(*MASTER_COLUMNS).repartition(tasks, "processed_date", "batch_id")
     .write.partitionBy("processed_date", "batch_id").parquet(path))


def append_master(records: DataFrame, path: str, batch_id: int) -> None:
    """Append one run's rows as batch ``batch_id``: all or nothing, creating the
    master if needed.  Only the partitions of this batch are (over)written, so a
    retry of the same batch replaces its own earlier attempt.  Rows of one day are brought
    together first, so that not every task leaves a file in every day."""
    rows = records.withColumn("batch_id", F.lit(batch_id).cast("bigint")).select(*MASTER_COLUMNS)
    (rows.hint("rebalance", "processed_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("processed_date", "batch_id").parquet(path))


_TYPES = {"processed_date": "date", "batch_id": "bigint"}
MASTER_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in MASTER_COLUMNS)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MASTER_SCHEMA).parquet(path).select(*MASTER_COLUMNS)


# Column layouts of older masters and extracts, by column count.
LEGACY_LAYOUTS = {
    9: ["full_name", "birth_date", "policy_no", "coverage_start", "coverage_end", "insurer",
        "policyholder", "source_file", "processed_date"],
    11: ["full_name", "birth_date", "policy_no", "coverage_start", "coverage_end", "insurer",
         "policyholder", "clinic", "policy_comment", "source_file", "processed_date"],
}


def upgrade_legacy_master(old: DataFrame) -> DataFrame:
    """Rows of a 9- or 11-column legacy table in the current 13-column schema: absent
    text columns become '', batch_id null, the text date parsed after padding."""
    cols = []
    for c in MASTER_COLUMNS:
        if c == "processed_date":
            padded = X.pad_date(X.strip_ws(F.col("processed_date")))
            cols.append(F.call_function("try_to_date", padded, F.lit("dd.MM.yyyy")).alias(c))
        elif c == "batch_id":
            cols.append(F.lit(None).cast("bigint").alias(c))
        elif c in old.columns:
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(F.lit("").alias(c))
    return old.select(*cols)


def legacy_layout(columns: list[str]) -> int | None:
    for n, names in LEGACY_LAYOUTS.items():
        if list(columns) == names:
            return n
    return None


def upgrade_legacy_tables(tables: dict[str, DataFrame]) -> tuple[DataFrame | None, list[str]]:
    """Upgrade every legacy table of a known layout; return the union and the names
    of tables left unmigrated because their column layout is unknown."""
    upgraded, left = None, []
    for name, df in tables.items():
        if legacy_layout(df.columns) is None:
            left.append(name)
            continue
        u = upgrade_legacy_master(df)
        upgraded = u if upgraded is None else upgraded.unionByName(u)
    return upgraded, left


def write_dead_letters(files: DataFrame, path: str) -> None:
    """Write a run's failed files (with their bytes when present); a retried run replaces its own."""
    files.write.mode("overwrite").parquet(path)




# SQL stating the expected month-end slice of 2026-04-30 over the input tables.
SLICE_MONTH_END_SQL = """
SELECT full_name, birth_date, policy_no, coverage_start, coverage_end, insurer, policyholder, clinic,
       clinic_id, policy_comment, source_file, processed_date, batch_id
FROM roster_master
WHERE DATE '2026-04-30' = last_day(DATE '2026-04-30')
  AND processed_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
"""

_WS = "[\\t\\n\\x{0b}\\f\\r\\x{1c}-\\x{1f}\\x{85}\\pZ]"
_ESC = ("CASE WHEN {v} IS NULL THEN '' WHEN regexp_matches({v}, '^[=+@|\\t\\r\\n]') OR (starts_with({v}, '-') "
        "AND NOT regexp_matches({v}, '^-?[0-9]+(\\.[0-9]+)?$')) THEN '''' || {v} ELSE {v} END")
_EXTRACT_COLS = ["full_name", "birth_date", "policy_no", "coverage_start", "coverage_end", "insurer",
                 "policyholder", "clinic", "clinic_id", "policy_comment", "source_file", "processed_date"]
# SQL stating the expected month-end export of 2026-04-30 (tables registered as views by name).
MONTH_END_EXPORT_SQL = f"""
WITH ids AS (SELECT regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g') AS k, arg_max(id, priority) AS cid
             FROM clinic_rules GROUP BY 1),
m AS (
  SELECT r.full_name, r.birth_date, r.policy_no, r.coverage_start, r.coverage_end, r.insurer, r.policyholder,
         r.clinic, coalesce(ids.cid, '') AS clinic_id, r.policy_comment, r.source_file,
         strftime(r.processed_date, '%d.%m.%Y') AS processed_date
  FROM roster_master r LEFT JOIN ids ON regexp_replace(r.clinic, '^{_WS}+|{_WS}+$', '', 'g') = ids.k
  WHERE DATE '2026-04-30' = last_day(DATE '2026-04-30')
    AND r.processed_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30')
SELECT {", ".join(_ESC.format(v=c) + " AS " + c for c in _EXTRACT_COLS)} FROM m
"""
