"""Finding the table inside each sheet: header row, column of each field, preamble values.

All of these read only the top rows of sheet 0 (a pushed-down ``row_idx`` filter),
so they cost a bounded amount per file however long the roster is.  Their
results are one small row per file (a "profile") that the normalization job
joins back to the full grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X
from ..sources.tables import bounded_broadcast, materialize
from .layouts import (COMMENT_HEADER_KEYWORDS, FIELDS, MAX_HEADER_SCAN, PREAMBLE_ROWS,
                      STACKED_DEFAULTS, field_specs, header_specs, layout_of)

_ORDER_SCALE = 1_000_000


def file_layouts(formats: DataFrame) -> DataFrame:
    """file_id -> layout code, for files whose format is known."""
    return (formats.filter(F.col("format").isNotNull())
            .select("file_id", layout_of("format").alias("layout")))


def sheet0(sheet_rows: DataFrame, below: int | None = None) -> DataFrame:
    cond = F.col("sheet_idx") == 0
    if below is not None:
        cond = cond & (F.col("row_idx") < below)
    return sheet_rows.filter(cond).select("file_id", "row_idx", "cells")


def locate_headers(sheet_rows: DataFrame, formats: DataFrame) -> DataFrame:
    """First row within the layout's limit whose text holds every header keyword.

    A fallback keyword set is tried only when the first matches nowhere, except
    for the generic layout, where the earliest row wins and the whole-name set
    wins a tie.
    """
    spark = sheet_rows.sparkSession
    specs = bounded_broadcast(header_specs(spark).select(
        "layout", "variant", "header_keywords", "row_limit", "row_first"))
    rows = (sheet0(sheet_rows, MAX_HEADER_SCAN)
            .join(file_layouts(formats), "file_id")
            .select("file_id", "layout", "row_idx", X.row_text("cells").alias("text")))
    hits = (rows.join(specs, "layout")
            .filter((F.col("row_idx") < F.col("row_limit"))
                    & X.contains_all("text", "header_keywords")))
    first = F.when(F.col("row_first"), F.col("row_idx")).otherwise(F.col("variant"))
    second = F.when(F.col("row_first"), F.col("variant")).otherwise(F.col("row_idx"))
    best = F.min(F.struct(first.alias("a"), second.alias("b"), "row_idx", "variant"))
    return (hits.groupBy("file_id", "layout").agg(best.alias("m"))
            .select("file_id", "layout", F.col("m.row_idx").alias("header_row"),
                    F.col("m.variant").alias("variant")))


def header_cells(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct header texts of each located header row with their first and last column."""
    hrow = (sheet0(sheet_rows, MAX_HEADER_SCAN)
            .join(headers.withColumnRenamed("header_row", "row_idx"), ["file_id", "row_idx"]))
    cells = hrow.select("file_id", "layout", "variant",
                        F.posexplode("cells").alias("pos", "cell"))
    return (cells.select("file_id", "layout", "variant", "pos", X.header_text("cell").alias("h"))
            .filter(F.col("h").isNotNull() & (F.col("h") != ""))
            .groupBy("file_id", "layout", "variant", "h")
            .agg(F.min("pos").alias("first_idx"), F.max("pos").alias("last_idx")))


def resolve_columns(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Column index of each record field, one row per (file, field) of the layout.

    Keyword sets are tried in order; among headers matching the winning set the
    leftmost distinct text wins, and a text repeated in several cells resolves to
    its last column.
    """
    spark = sheet_rows.sparkSession
    fields = bounded_broadcast(field_specs(spark))
    cells = header_cells(sheet_rows, headers)
    hits = (cells.join(fields, ["layout", "variant"])
            .filter(X.contains_all("h", "keywords"))
            .groupBy("file_id", "field")
            .agg(F.min_by("last_idx", F.struct("set_rank", "first_idx")).alias("col_idx")))
    wanted = headers.join(fields.select("layout", "variant", "field").distinct(), ["layout", "variant"])
    return wanted.select("file_id", "field").join(hits, ["file_id", "field"], "left")


def column_profile(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """resolve_columns pivoted to one row per file with an ``<field>_idx`` column per field."""
    cols = resolve_columns(sheet_rows, headers)
    aggs = [F.max(F.when(F.col("field") == f, F.col("col_idx"))).alias(f"{f}_idx") for f in FIELDS]
    return cols.groupBy("file_id").agg(*aggs)


# ---------------------------------------------------------------------------
# Preamble values (policyholder and coverage dates stated above the table)
# ---------------------------------------------------------------------------

def _next_cells(k=None):
    """Cells to the right of the current one (k of them, or all)."""
    start = F.col("pos") + 2
    length = F.size("cells") if k is None else F.lit(k)
    return F.slice("cells", start, length)


def _first_nonblank(arr):
    return X.strip_ws(F.get(F.filter(arr, lambda c: X.strip_ws(c) != ""), 0))


def _first_nonnull(arr):
    return F.get(F.filter(arr, lambda c: c.isNotNull()), 0)


def _after_colon(v):
    """Text after the first colon, trimmed."""
    return X.strip_ws(F.regexp_extract(v, r"(?s)^[^:]*:(.*)\z", 1))


def _dates_of_array(arr):
    return F.flatten(F.transform(F.filter(arr, lambda c: c.isNotNull()), X.dmy_dates))


def preamble_candidates(sheet_rows: DataFrame, file_layout: DataFrame) -> DataFrame:
    """Every preamble hit: (file_id, field, value, key) where the smallest key wins.

    ``key`` encodes the scan position (row, then column, then rule order); for
    layouts where the last hit wins it is negated.
    """
    cells = (sheet0(sheet_rows, max(PREAMBLE_ROWS.values()))
             .join(file_layout.filter(F.col("layout").isin(*PREAMBLE_ROWS)), "file_id")
             .select("file_id", "layout", "row_idx", "cells",
                     F.posexplode("cells").alias("pos", "cell")))
    limit = F.create_map(*[x for k, v in PREAMBLE_ROWS.items() for x in (F.lit(k), F.lit(v))])
    cells = cells.filter(F.col("cell").isNotNull() & (F.col("row_idx") < limit[F.col("layout")]))
    v = X.strip_ws("cell")
    low = F.lower(v)
    dates = X.dmy_dates(v)
    lay = F.col("layout")

    def cand(field, cond, value, seq, last):
        base = F.col("row_idx").cast("long") * _ORDER_SCALE + F.col("pos") * 10 + seq
        key = -base if last else base
        return F.when(cond & value.isNotNull() & (value != ""),
                      F.struct(F.lit(field).alias("field"), value.alias("value"), key.alias("key")))

    c = []
    # ingos: text after "страхователь:" on the same line; last hit wins.
    label = F.regexp_extract(v, r"(?iu)страхователь:\s*(.+)", 1)
    c.append(cand("policyholder", (lay == "ingos") & low.contains("страхователь:"),
                  X.strip_ws(label), 1, True))
    # soglasie and generic: "организация:" value after the colon, else the next 2 cells.
    org = low.contains("организация") & v.contains(":")
    org_value = F.when(_after_colon(v) != "", _after_colon(v)).otherwise(_first_nonblank(_next_cells(2)))
    c.append(cand("policyholder", (lay == "soglasie") & org, org_value, 1, True))
    c.append(cand("policyholder", (lay == "generic") & org, org_value, 1, True))
    c.append(cand("policyholder", (lay == "generic") & low.contains("страхователь") & v.contains(":"),
                  _after_colon(v), 2, True))
    # soglasie dates: the cell and the next 3; detachment sets the end, attachment start and end;
    # the first hit wins per field.
    sog = lay == "soglasie"
    sog_dates = F.concat(dates, _dates_of_array(_next_cells(3)))
    is_otkr = low.contains("открепление")
    is_prikr = low.contains("прикрепление")
    c.append(cand("end", sog & is_otkr, F.get(sog_dates, 0), 1, False))
    c.append(cand("start", sog & ~is_otkr & is_prikr, F.get(sog_dates, 0), 1, False))
    c.append(cand("end", sog & ~is_otkr & is_prikr, F.get(sog_dates, 1), 2, False))
    # euroins: dates in the cell itself; a lone date is the start; the last hit wins.
    eur = (lay == "euroins") & (is_prikr | is_otkr)
    c.append(cand("start", eur, F.get(dates, 0), 1, True))
    c.append(cand("end", eur, F.get(dates, 1), 2, True))
    # renins: the company after "сотрудников"; the period cell plus the next 2; last wins.
    ren = lay == "renins"
    c.append(cand("policyholder", ren & low.contains("сотрудников"), _first_nonblank(_next_cells(2)), 1, True))
    period = low.contains("на срок") | (v.contains("с ") & v.contains(" по ") & (F.size(dates) > 0))
    combined = F.concat(dates, _dates_of_array(_next_cells(2)))
    c.append(cand("start", ren & period, F.get(combined, 0), 2, True))
    c.append(cand("end", ren & period & (F.size(combined) >= 2), F.get(combined, 1), 3, True))
    # zetta: company right of "организация:"; "срок действия" period from the first filled cell to
    # its right; "дата открепления:" end date in the cell or the first filled cell to its right.
    zet = lay == "zetta"
    c.append(cand("policyholder", zet & org, _first_nonblank(_next_cells()), 1, True))
    srok = zet & low.contains("срок действия")
    srok_dates = X.dmy_dates(X.strip_ws(_first_nonnull(_next_cells())))
    c.append(cand("start", srok, F.get(srok_dates, 0), 2, True))
    c.append(cand("end", srok, F.get(srok_dates, 1), 3, True))
    otkr = zet & low.contains("дата открепления") & v.contains(":")
    otkr_dates = F.when(F.size(dates) > 0, dates).otherwise(X.dmy_dates(_first_nonnull(_next_cells())))
    c.append(cand("end", otkr, F.get(otkr_dates, 0), 4, True))
    # generic: a dated cell about attachment, service or validity; first hit wins per field.
    gen = (lay == "generic") & (F.size(dates) > 0) & X.contains_any_literal(
        low, ["прикрепл", "обслуж", "действ", "срок"])
    c.append(cand("start", gen, F.get(dates, 0), 3, False))
    c.append(cand("end", gen, F.get(dates, 1), 4, False))

    hits = cells.select("file_id", F.explode(F.array(*c)).alias("h")).filter(F.col("h").isNotNull())
    return hits.select("file_id", "h.field", "h.value", "h.key")


def preamble_values(sheet_rows: DataFrame, file_layout: DataFrame) -> DataFrame:
    """One row per preamble-reading file: pre_policyholder, pre_start, pre_end."""
    cands = preamble_candidates(sheet_rows, file_layout)
    best = cands.groupBy("file_id", "field").agg(F.min_by("value", "key").alias("value"))
    return best.groupBy("file_id").agg(
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f"pre_{f}")
          for f in ("policyholder", "start", "end")])


def extract_labelled_values(sheet_rows: DataFrame, formats: DataFrame) -> DataFrame:
    pre = preamble_values(sheet_rows, file_layouts(formats))
    return (pre.filter(F.col("pre_policyholder").isNotNull())
            .select("file_id", F.col("pre_policyholder").alias("policyholder")))


def extract_coverage_periods(sheet_rows: DataFrame, formats: DataFrame) -> DataFrame:
    layouts = file_layouts(formats).filter(
        F.col("layout").isin("soglasie", "euroins", "renins", "zetta", "generic"))
    pre = preamble_values(sheet_rows, layouts)
    return (layouts.join(pre, "file_id", "left")
            .select("file_id", F.col("pre_start").alias("coverage_start"),
                    F.col("pre_end").alias("coverage_end")))


# ---------------------------------------------------------------------------
# Stacked block headers (a header row plus "с" / "по" sub-headers below it)
# ---------------------------------------------------------------------------

STACKED_FIRST_LIMIT = 30


def stacked_header_rows(sheet_rows: DataFrame, file_layout: DataFrame) -> DataFrame:
    """Every block header row of stacked-layout files whose first block starts within the limit."""
    rows = (sheet0(sheet_rows).join(file_layout.filter(F.col("layout") == "alfa"), "file_id")
            .select("file_id", "row_idx", "cells"))
    t = X.row_text(F.transform("cells", lambda c: X.strip_ws(c)))
    heads = rows.filter(t.contains("фио") & t.contains("полис"))
    first = heads.groupBy("file_id").agg(F.min("row_idx").alias("first_header"))
    return (heads.join(first.filter(F.col("first_header") < STACKED_FIRST_LIMIT), "file_id")
            .select("file_id", F.col("row_idx").alias("header_row"), "cells", "first_header"))


def resolve_stacked_headers(sheet_rows: DataFrame, file_layout: DataFrame) -> DataFrame:
    """Column roles of each block header; the rightmost cell wins a role and sub-headers
    ``с`` / ``по`` in the next row override start and end."""
    heads = materialize(stacked_header_rows(sheet_rows, file_layout))
    cells = heads.select("file_id", "header_row", F.posexplode("cells").alias("pos", "cell"))
    h = F.lower(X.strip_ws("cell"))
    dated = h.contains("дата") | h.contains("период")
    role = (F.when(h.contains("п/п"), "ordinal")
            .when(h.contains("полис"), "policy")
            .when(h.contains("фио"), "name")
            .when(h.contains("дата") & h.contains("рожд"), "birth")
            .when(h.contains("группа") | h.contains("договор") | h.contains("организац"), "group")
            .when(dated & h.endswith(" с"), "start")
            .when(dated & h.endswith(" по"), "end")
            .when(h.contains("дата") & h.contains("откреплен"), "end")
            .when(h.contains("дата") & h.contains("прикреплен"), "start")
            .when(X.contains_any_literal(h, COMMENT_HEADER_KEYWORDS), "comment"))
    roles = (cells.filter(F.col("cell").isNotNull())
             .select("file_id", "header_row", "pos", role.alias("role"))
             .filter(F.col("role").isNotNull())
             .groupBy("file_id", "header_row")
             .agg(*[F.max(F.when(F.col("role") == r, F.col("pos"))).alias(f"m_{r}")
                    for r in list(STACKED_DEFAULTS) + ["comment"]]))
    sub_rows = (sheet0(sheet_rows)
                .join(heads.select("file_id", (F.col("header_row") + 1).alias("row_idx")),
                      ["file_id", "row_idx"])
                .select("file_id", (F.col("row_idx") - 1).alias("header_row"),
                        F.posexplode("cells").alias("pos", "cell")))
    sh = F.lower(X.strip_ws("cell"))
    subs = (sub_rows.groupBy("file_id", "header_row")
            .agg(F.max(F.when(sh == "с", F.col("pos"))).alias("s_start"),
                 F.max(F.when(sh == "по", F.col("pos"))).alias("s_end")))
    out = (heads.select("file_id", "header_row", "first_header")
           .join(roles, ["file_id", "header_row"], "left")
           .join(subs, ["file_id", "header_row"], "left"))
    cols = []
    for r, default in STACKED_DEFAULTS.items():
        value = F.coalesce(F.col(f"m_{r}"), F.lit(default))
        if r in ("start", "end"):
            value = F.coalesce(F.col(f"s_{r}"), value)
        cols.append(value.cast("int").alias(f"{r}_idx"))
    return out.select("file_id", "header_row", "first_header", *cols,
                      F.col("m_comment").cast("int").alias("comment_idx"))
