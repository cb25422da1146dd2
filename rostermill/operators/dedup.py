"""Record keys and the two dedup rules: drop what the master already holds, and
within a run give each key to the first file that has it.

Dedup is "first file wins, repeats inside that file stay", so neither rule is
``dropDuplicates``.  Both are planned as aggregates plus joins rather than
windows over the key, so a key held by very many rows is combined map-side
instead of being sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X

KEY_COLUMNS = ["k_name", "k_policy", "k_start", "k_end", "k_clinic"]
# Master columns that make up the record key.
KEY_SOURCES = ["full_name", "policy_no", "coverage_start", "coverage_end", "clinic"]


def key_columns():
    """The five normalized key parts as column expressions (for one-off use; jobs over
    many rows use ``with_record_key``, which computes shared parts once)."""
    parts = [(X.name_key("full_name"), "k_name"), (X.key_part("policy_no"), "k_policy"),
             (X.date_key("coverage_start"), "k_start"), (X.date_key("coverage_end"), "k_end"),
             (F.upper(X.key_part("clinic")), "k_clinic")]
    return [F.coalesce(e, F.lit("")).alias(name) for e, name in parts]


def with_record_key(df: DataFrame) -> DataFrame:
    """df plus the five key parts.

    The trimmed values are computed in one projection and padded in the next, so
    each value's regular expression runs once and the generated code stays small.
    Each part is never null; saying so (``coalesce``) keeps the planner from adding
    a not-null filter that would evaluate the key a second time before a join.
    """
    trimmed = df.select("*", X.key_part("full_name").alias("_kn"), X.key_part("policy_no").alias("_kp"),
                        X.key_part("coverage_start").alias("_ks"), X.key_part("coverage_end").alias("_ke"),
                        X.key_part("clinic").alias("_kc"))
    keyed = trimmed.select(
        *df.columns,
        F.coalesce(F.replace(F.upper("_kn"), F.lit("Ё"), F.lit("Е")), F.lit("")).alias("k_name"),
        F.coalesce("_kp", F.lit("")).alias("k_policy"),
        F.coalesce(X.pad_date("_ks"), F.lit("")).alias("k_start"),
        F.coalesce(X.pad_date("_ke"), F.lit("")).alias("k_end"),
        F.coalesce(F.upper("_kc"), F.lit("")).alias("k_clinic"))
    return keyed


def load_master_keys(master: DataFrame) -> DataFrame:
    """Distinct normalized keys of the master.  A master without a key column is an
    error, not an empty key set."""
    missing = [c for c in KEY_SOURCES if c not in master.columns]
    if missing:
        raise ValueError(f"master lacks key columns: {missing}")
    return with_record_key(master.select(*KEY_SOURCES)).select(*KEY_COLUMNS).distinct()


def master_key_rows(master: DataFrame, key_table: DataFrame | None = None) -> DataFrame:
    """Every master row's key: read from the key table kept beside the master when
    there is one, else computed from the master's five key columns."""
    if key_table is not None:
        return key_table.select(*KEY_COLUMNS)
    missing = [c for c in KEY_SOURCES if c not in master.columns]
    if missing:
        raise ValueError(f"master lacks key columns: {missing}")
    return with_record_key(master.select(*KEY_SOURCES)).select(*KEY_COLUMNS)


def known_keys(master: DataFrame, records_keyed: DataFrame, key_table: DataFrame | None = None) -> DataFrame:
    """Master keys that also occur among the run's records.

    The run's distinct keys are far fewer than the master's rows, so the master
    keys are semi-joined with them first (a broadcast at run time when small) and
    only the hits are de-duplicated; the master itself is never shuffled whole
    when the run is small.
    """
    run_keys = records_keyed.select(*KEY_COLUMNS).distinct()
    return master_key_rows(master, key_table).join(run_keys, KEY_COLUMNS, "left_semi").distinct()


def drop_known_records(records: DataFrame, master: DataFrame, key_table: DataFrame | None = None) -> DataFrame:
    """Records whose key is not in the master; the whole master history counts."""
    keyed = with_record_key(records)
    known = known_keys(master, keyed, key_table)
    return keyed.join(known, KEY_COLUMNS, "left_anti").select(*records.columns)


def batch_keys(rows: DataFrame) -> DataFrame:
    """Distinct keys of one appended batch, to keep in the key table beside the master
    so later runs compare against short keys instead of re-normalizing history."""
    return with_record_key(rows).select(*KEY_COLUMNS, "batch_id").distinct()


def keep_first_file(records: DataFrame, order_col: str = "file_order") -> DataFrame:
    """Records of the earliest file (by ``order_col``) holding their key; all of that
    file's rows with the key stay."""
    keyed = with_record_key(records)
    first = keyed.groupBy(*KEY_COLUMNS).agg(F.min(order_col).alias("_first"))
    return (keyed.join(first, KEY_COLUMNS)
            .filter(F.col(order_col) == F.col("_first"))
            .select(*records.columns))


# SQL stating the expected keys (tables registered as views under their names).  Whitespace
# is Java's Unicode white space plus U+001C..U+001F, spelled out for the SQL engine.
_KEYED_SQL = """
WITH t AS (
  SELECT *,
    trim(regexp_replace(full_name, '[\\t\\n\\x{0b}\\f\\r\\x{1c}-\\x{1f}\\x{85}\\pZ]+', ' ', 'g')) AS n0,
    trim(regexp_replace(policy_no, '[\\t\\n\\x{0b}\\f\\r\\x{1c}-\\x{1f}\\x{85}\\pZ]+', ' ', 'g')) AS p0,
    trim(regexp_replace(coverage_start, '[\\t\\n\\x{0b}\\f\\r\\x{1c}-\\x{1f}\\x{85}\\pZ]+', ' ', 'g')) AS s0,
    trim(regexp_replace(coverage_end, '[\\t\\n\\x{0b}\\f\\r\\x{1c}-\\x{1f}\\x{85}\\pZ]+', ' ', 'g')) AS e0,
    trim(regexp_replace(clinic, '[\\t\\n\\x{0b}\\f\\r\\x{1c}-\\x{1f}\\x{85}\\pZ]+', ' ', 'g')) AS c0
  FROM roster_master),
u AS (
  SELECT *,
    CASE WHEN n0 IS NULL OR n0 IN ('nan', 'None', 'NaT') THEN '' ELSE n0 END AS n1,
    CASE WHEN p0 IS NULL OR p0 IN ('nan', 'None', 'NaT') THEN '' ELSE p0 END AS p1,
    CASE WHEN s0 IS NULL OR s0 IN ('nan', 'None', 'NaT') THEN '' ELSE s0 END AS s1,
    CASE WHEN e0 IS NULL OR e0 IN ('nan', 'None', 'NaT') THEN '' ELSE e0 END AS e1,
    CASE WHEN c0 IS NULL OR c0 IN ('nan', 'None', 'NaT') THEN '' ELSE c0 END AS c1
  FROM t),
d AS (SELECT *, string_split(s1, '.') AS sp, string_split(e1, '.') AS ep FROM u),
keyed AS (
  SELECT full_name, policy_no, coverage_start, coverage_end, clinic, batch_id, source_file,
    replace(upper(n1), 'Ё', 'Е') AS k_name, p1 AS k_policy,
    CASE WHEN len(sp) = 3 AND regexp_full_match(sp[1], '\\s*[+-]?[0-9]{1,18}\\s*')
              AND regexp_full_match(sp[2], '\\s*[+-]?[0-9]{1,18}\\s*')
         THEN printf('%02d', CAST(trim(sp[1]) AS BIGINT)) || '.' || printf('%02d', CAST(trim(sp[2]) AS BIGINT))
              || '.' || sp[3]
         ELSE s1 END AS k_start,
    CASE WHEN len(ep) = 3 AND regexp_full_match(ep[1], '\\s*[+-]?[0-9]{1,18}\\s*')
              AND regexp_full_match(ep[2], '\\s*[+-]?[0-9]{1,18}\\s*')
         THEN printf('%02d', CAST(trim(ep[1]) AS BIGINT)) || '.' || printf('%02d', CAST(trim(ep[2]) AS BIGINT))
              || '.' || ep[3]
         ELSE e1 END AS k_end,
    upper(c1) AS k_clinic
  FROM d)
"""

WITH_RECORD_KEY_SQL = _KEYED_SQL + """
SELECT full_name, policy_no, coverage_start, coverage_end, clinic, batch_id, k_name, k_policy, k_start, k_end, k_clinic
FROM keyed
"""

MASTER_REPEATED_KEYS_SQL = _KEYED_SQL + """
SELECT k_name, k_policy, k_start, k_end, k_clinic, count(*) AS rows, count(DISTINCT batch_id) AS batches,
       count(DISTINCT source_file) AS sources
FROM keyed GROUP BY k_name, k_policy, k_start, k_end, k_clinic HAVING count(*) > 1
"""

LOAD_MASTER_KEYS_SQL = _KEYED_SQL + """
SELECT DISTINCT k_name, k_policy, k_start, k_end, k_clinic FROM keyed
"""
