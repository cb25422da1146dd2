"""Turning located tables into seven-field roster records.

One plan serves every layout: a small profile per file (header row, column
indexes, preamble values, layout rules) is joined back to the file's grid on
``file_id``, and every layout rule becomes a column expression that reads the
profile's values.  The block layout (alfa), whose header repeats down the
sheet, has its own branch that is unioned in.

The profile has one row per file, so the join is planned as a broadcast when it
is small enough (Spark checks the measured size at run time under AQE) and as
a sort-merge join otherwise; a file holding a large share of all rows is split
by AQE's skew-join handling because the profile side is a single row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as X
from ..sources.tables import RECORD_FIELDS, bounded_broadcast, materialize
from .discovery import (column_profile, file_layouts, locate_headers, preamble_values,
                        resolve_stacked_headers, sheet0, stacked_header_rows)
from .layouts import SPLIT, STACKED_DEFAULTS, header_specs

# Rows of one file are cut into chunks of this many rows when a row needs the
# last block header above it; a chunk bounds the work of one window partition.
ROW_CHUNK = 4096

# Words that mark a block layout's row comment as a deductible clause.
DEDUCTIBLE_WORD = "франшиза"

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

RECORD_COLUMNS = ["file_id", "row_idx"] + RECORD_FIELDS


def _cell(idx_col: str):
    """The cleaned cell at a profile column index (null when unresolved or out of range)."""
    return X.clean_cell(F.get(F.col("cells"), F.col(idx_col)))


# Fields read from a data row; each is cleaned once into a ``f_<field>`` column.
ROW_FIELDS = ["name", "surname", "given_name", "patronymic", "birth", "policy", "start", "end",
              "policyholder", "insurer"]


def tabular_profile(sheet_rows: DataFrame, formats: DataFrame) -> DataFrame:
    """One row per file of a single-header layout: header row, variant, column
    indexes, preamble values and the layout's row rules."""
    spark = sheet_rows.sparkSession
    tabular = formats.filter(F.col("format").isNotNull())
    headers = materialize(locate_headers(sheet_rows, tabular).filter(F.col("layout") != "alfa"))
    cols = column_profile(sheet_rows, headers)
    pre = preamble_values(sheet_rows, file_layouts(tabular))
    specs = bounded_broadcast(header_specs(spark).drop("header_keywords", "row_limit", "row_first"))
    return materialize(headers.join(specs, ["layout", "variant"])
                       .join(cols, "file_id", "left")
                       .join(pre, "file_id", "left"))


def data_rows(sheet_rows: DataFrame, profile: DataFrame) -> DataFrame:
    """Sheet-0 rows below each file's header with cleaned cells and the file's profile."""
    rows = sheet0(sheet_rows).join(profile, "file_id")
    fields = [_cell(f"{f}_idx").alias(f"f_{f}") for f in ROW_FIELDS]
    first = X.clean_cell(F.get(F.col("cells"), F.lit(0))).alias("f_first")
    keep = [c for c in profile.columns if c != "file_id"]
    return (rows.filter(F.col("row_idx") > F.col("header_row"))
            .select("file_id", "row_idx", *keep, *fields, first))


def name_cell():
    """The cell that stop words and blanks are tested on: the surname in split layouts."""
    return F.when(F.col("name_mode") == SPLIT, F.col("f_surname")).otherwise(F.col("f_name"))


def has_stop_word(text, words_col: str = "stop_words"):
    low = F.lower(text)
    return F.exists(F.col(words_col), lambda w: F.contains(low, w))


def terminator_rows(rows: DataFrame) -> DataFrame:
    """First terminator row of each file whose layout ends its table at one."""
    term = (F.col("terminator") & name_cell().isNull()
            & F.lower(F.coalesce(F.col("f_first"), F.lit(""))).contains("клиентов"))
    return rows.filter(term).groupBy("file_id").agg(F.min("row_idx").alias("end_row"))


def selected_rows(rows: DataFrame) -> DataFrame:
    """Rows that carry a person: a non-blank name cell with no stop word, above any terminator."""
    ends = terminator_rows(rows)
    kept = rows.filter(name_cell().isNotNull() & ~has_stop_word(name_cell()))
    return (kept.join(ends, "file_id", "left")
            .filter(F.col("end_row").isNull() | (F.col("row_idx") < F.col("end_row"))))


def numbered(c):
    """The cell as a number when it is a plain decimal, else null."""
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def project(rows: DataFrame) -> DataFrame:
    """Record fields of each kept row, from the cleaned cells of the profile's columns."""
    split = X.assemble_name("f_surname", "f_given_name", "f_patronymic")
    full_name = F.upper(F.when(F.col("name_mode") == SPLIT, split).otherwise(F.col("f_name")))
    start = F.when(F.col("start_idx").isNotNull(), F.col("f_start")).otherwise(F.col("pre_start"))
    end = F.when(F.col("end_idx").isNotNull(), F.col("f_end")).otherwise(F.col("pre_end"))
    out = rows.select(
        "file_id", "row_idx",
        full_name.alias("full_name"),
        X.normalize_date("f_birth").alias("birth_date"),
        F.col("f_policy").alias("policy_no"),
        X.normalize_date(start).alias("coverage_start"), X.normalize_date(end).alias("coverage_end"),
        F.coalesce("f_insurer", "insurer_label").alias("insurer"),
        F.coalesce("f_policyholder", "pre_policyholder").alias("policyholder"),
        F.lit(None).cast("string").alias("row_comment"),
        (F.col("need_policy") & F.col("f_policy").isNull()).alias("_no_policy"),
        "min_name_len",
        (F.col("numbered") & numbered(F.col("f_first")).isNull()).alias("_not_numbered"),
    )
    ok = (F.col("full_name") != "") & ~F.col("_no_policy") & ~F.col("_not_numbered") \
        & (F.length("full_name") >= F.col("min_name_len"))
    return out.filter(ok).select(*RECORD_COLUMNS, "row_comment")


def tabular_records(sheet_rows: DataFrame, formats: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    profile = profile if profile is not None else tabular_profile(sheet_rows, formats)
    return project(selected_rows(data_rows(sheet_rows, profile)))


# ---------------------------------------------------------------------------
# Block layout: a header repeats above each group of rows
# ---------------------------------------------------------------------------

def last_header_above(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """For every row, the last block header at or above it (``block_row``), else null.

    Rows are cut into chunks of ROW_CHUNK rows; a window inside each chunk finds
    the last header within the chunk, and a window over the much smaller table of
    per-chunk last headers carries a header across chunk borders.  No window ever
    holds more than one chunk of rows, however long a sheet is.
    """
    chunk = F.floor(F.col("row_idx") / ROW_CHUNK).cast("long")
    marked = (rows.join(headers.select("file_id", F.col("header_row").alias("row_idx"),
                                       F.lit(True).alias("is_header")), ["file_id", "row_idx"], "left")
              .withColumn("chunk", chunk))
    within = Window.partitionBy("file_id", "chunk").orderBy("row_idx").rowsBetween(
        Window.unboundedPreceding, 0)
    marked = marked.withColumn("local_header", F.max(F.when(F.col("is_header"), F.col("row_idx"))).over(within))
    per_chunk = (headers.withColumn("chunk", F.floor(F.col("header_row") / ROW_CHUNK).cast("long"))
                 .groupBy("file_id", "chunk").agg(F.max("header_row").alias("chunk_last")))
    # One row per chunk of each file; a window over this small table carries the
    # last header of earlier chunks into chunks that start without one.
    before = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry_all = (marked.select("file_id", "chunk").distinct()
                 .join(per_chunk, ["file_id", "chunk"], "left")
                 .select("file_id", "chunk", F.max("chunk_last").over(before).alias("carried")))
    return (marked.join(carry_all, ["file_id", "chunk"], "left")
            .withColumn("block_row", F.coalesce("local_header", "carried"))
            .drop("is_header", "chunk", "local_header", "carried"))


def block_records(sheet_rows: DataFrame, formats: DataFrame) -> DataFrame:
    """Records of block-layout files: every numbered row read with the roles of the
    block header above it (the first block's roles for rows above the first header)."""
    spark = sheet_rows.sparkSession
    layouts = file_layouts(formats).filter(F.col("layout") == "alfa")
    roles = materialize(resolve_stacked_headers(sheet_rows, layouts))
    spec = bounded_broadcast(header_specs(spark).filter(F.col("layout") == "alfa")
                             .select("stop_words", "insurer_label"))
    files = roles.select("file_id", "first_header").distinct()
    rows = sheet0(sheet_rows).join(files, "file_id")
    rows = last_header_above(rows, roles.select("file_id", "header_row"))
    rows = rows.withColumn("block_row", F.coalesce("block_row", "first_header"))
    role_cols = [f"{r}_idx" for r in STACKED_DEFAULTS] + ["comment_idx"]
    rows = (rows.join(roles.select("file_id", F.col("header_row").alias("block_row"), *role_cols),
                      ["file_id", "block_row"])
            .crossJoin(spec))
    roles = ["ordinal", "policy", "name", "birth", "group", "start", "end", "comment"]
    rows = rows.select("file_id", "row_idx", "stop_words", "insurer_label",
                       *[_cell(f"{r}_idx").alias(f"f_{r}") for r in roles])
    ordinal = numbered(F.col("f_ordinal"))
    name = F.col("f_name")
    group = F.col("f_group")
    holder = F.when(F.size(F.split(group, ";", -1)) >= 2,
                    X.strip_ws(F.substring_index(group, ";", -1))).otherwise(group)
    comment = F.col("f_comment")
    kept = rows.filter((ordinal >= 1) & name.isNotNull() & ~has_stop_word(name))
    return kept.select(
        "file_id", "row_idx",
        F.upper(name).alias("full_name"),
        X.normalize_date("f_birth").alias("birth_date"),
        F.col("f_policy").alias("policy_no"),
        X.normalize_date("f_start").alias("coverage_start"),
        X.normalize_date("f_end").alias("coverage_end"),
        F.col("insurer_label").alias("insurer"),
        holder.alias("policyholder"),
        F.when(F.lower(comment).contains(DEDUCTIBLE_WORD), comment).alias("row_comment"))


def normalize_rosters(sheet_rows: DataFrame, formats: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Records of every file of a known layout, one per data row of sheet 0.

    ``formats`` is (file_id, format) as layout detection gives it.  The result
    carries the seven record fields plus ``row_comment``, a per-row policy
    comment that only the block layout fills.
    """
    return tabular_records(sheet_rows, formats, profile).unionByName(block_records(sheet_rows, formats))


def header_status(sheet_rows: DataFrame, formats: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Per file of a known layout: whether a header (and name column) was found,
    and whether its layout treats a missing header as an error."""
    spark = sheet_rows.sparkSession
    known = file_layouts(formats)
    profile = profile if profile is not None else tabular_profile(sheet_rows, formats)
    tab = profile.select(
        "file_id", F.when(F.col("name_mode") == SPLIT, F.col("surname_idx"))
        .otherwise(F.col("name_idx")).isNotNull().alias("has_name"))
    blocks = stacked_header_rows(sheet_rows, known).select("file_id").distinct() \
        .withColumn("has_name", F.lit(True))
    found = tab.unionByName(blocks)
    raises = bounded_broadcast(header_specs(spark).groupBy("layout").agg(F.max("raises").alias("raises")))
    return (known.join(found, "file_id", "left").join(raises, "layout", "left")
            .select("file_id", "layout", F.coalesce("has_name", F.lit(False)).alias("header_found"),
                    F.coalesce("raises", F.lit(False)).alias("raises")))
