"""Decoding landed .xlsx workbooks into string grids on the executors.

A workbook is a zip of XML parts.  Each file is decoded inside a
``mapInPandas`` task with the standard library only (``zipfile`` and
``xml.etree``): shared and inline strings, sparse cell references, blank rows,
sheet order, number cells (whole numbers without ``.0``), date-styled cells
rendered as ``dd.MM.yyyy`` text, and both date epochs.  One task decodes the
files of its partition one at a time, so a task holds at most one workbook's
grid in memory (workbooks are bounded by the attachment size limit).  A file
that cannot be decoded gives one error row instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame

SHEET_ROWS_SCHEMA = "file_id string, sheet_idx int, row_idx int, cells array<string>, error string"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that show a date or time.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_DATE_TOKENS = re.compile(r"[dmyhs]", re.IGNORECASE)
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]')
ROWS_PER_BATCH = 10_000


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    """All text of a string item, rich-text runs concatenated, phonetic runs skipped."""
    return "".join(t.text or "" for t in el.findall("m:t", _NS) + el.findall("m:r/m:t", _NS))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.findall("m:si", _NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in root.findall("m:numFmts/m:numFmt", _NS):
        code = _QUOTED.sub("", nf.get("formatCode", ""))
        custom[int(nf.get("numFmtId"))] = bool(_DATE_TOKENS.search(code))
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _sheet_paths(z: zipfile.ZipFile) -> tuple[list[str], bool]:
    """Worksheet part names in workbook order, and whether dates count from 1904."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904", "0") in ("1", "true")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    paths = []
    for s in wb.findall("m:sheets/m:sheet", _NS):
        t = targets.get(s.get(_REL_ID), "")
        t = t.lstrip("/")
        paths.append(t if t.startswith("xl/") else f"xl/{t}")
    return paths, date1904


def _number_text(v: str) -> str:
    """A number as text: whole ones with all the digits stored, others in shortest form."""
    x = Decimal(v.strip())
    return str(int(x)) if x == x.to_integral_value() else repr(float(x))


def _date_text(v: str, date1904: bool) -> str:
    x = float(v)
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    when = base + dt.timedelta(days=x)
    if when.time() == dt.time(0):
        return when.strftime("%d.%m.%Y")
    return when.strftime("%Y-%m-%d %H:%M:%S")


def _cell_text(c, shared: list[str], dates: set[int], date1904: bool) -> str | None:
    kind = c.get("t", "n")
    v = c.find("m:v", _NS)
    if kind == "inlineStr":
        is_ = c.find("m:is", _NS)
        return _text_of(is_) if is_ is not None else None
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return "True" if v.text.strip() == "1" else "False"
    style = int(c.get("s", "0"))
    if style in dates:
        return _date_text(v.text, date1904)
    return _number_text(v.text)


def decode_workbook(content: bytes) -> Iterator[tuple[int, int, list]]:
    """(sheet_idx, row_idx, cells) of every sheet, rows gap-free from 0, trailing blanks dropped."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        dates = _date_styles(z)
        paths, date1904 = _sheet_paths(z)
        for sheet_idx, path in enumerate(paths):
            root = ET.fromstring(z.read(path))
            rows: dict[int, dict[int, str]] = {}
            for r_pos, row in enumerate(root.findall("m:sheetData/m:row", _NS)):
                r = int(row.get("r", r_pos + 1)) - 1
                cells = rows.setdefault(r, {})
                for c_pos, c in enumerate(row.findall("m:c", _NS)):
                    ref = c.get("r")
                    col = _column_index(_CELL_REF.match(ref).group(1)) if ref else c_pos
                    text = _cell_text(c, shared, dates, date1904)
                    if text is not None:
                        cells[col] = text
            last = max(rows) if rows else -1
            for r in range(last + 1):
                cells = rows.get(r, {})
                width = max(cells) + 1 if cells else 0
                yield sheet_idx, r, [cells.get(i) for i in range(width)]


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out: list[tuple] = []
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["content"]):
            try:
                rows = [(file_id, s, r, cells, None) for s, r, cells in decode_workbook(bytes(content))]
            except Exception as e:  # an unreadable file becomes an error row
                rows = [(file_id, -1, -1, [], f"{type(e).__name__}: {e}")]
            out.extend(rows)
            if len(out) >= ROWS_PER_BATCH:
                yield pd.DataFrame(out, columns=["file_id", "sheet_idx", "row_idx", "cells", "error"])
                out = []
    if out:
        yield pd.DataFrame(out, columns=["file_id", "sheet_idx", "row_idx", "cells", "error"])


def read_sheet_rows(files: DataFrame) -> DataFrame:
    """Decode ``files(file_id, content binary)`` into sheet rows with an ``error`` column.

    Only the two needed columns enter the Python stage, and the binary column is
    dropped right after decoding, before any shuffle.
    """
    return files.select("file_id", "content").mapInPandas(_decode_batches, SHEET_ROWS_SCHEMA)


def read_workbook_folder(spark, folder: str) -> DataFrame:
    """Workbooks directly inside one folder (no recursion), as (file_id, filename, content).

    The landing path is the file id; names starting with '_' or '.' are hidden
    from Spark's file listing, so landing should give files generated names.
    """
    from pyspark.sql import functions as F
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", "{*.[xX][lL][sS],*.[xX][lL][sS][xX]}")
           .option("recursiveFileLookup", "false").load(folder))
    return raw.select(F.col("path").alias("file_id"),
                      F.regexp_extract("path", r"([^/]*)$", 1).alias("filename"), "content")
