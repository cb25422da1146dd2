"""Day and month extracts as .xlsx workbooks (sheet ``Данные``), built on the executors.

Rows are brought together by period and by a shard number; a period with more rows
than fit one workbook is split into several shards.  The shard count of each period
comes from a small per-period count, so shards stay balanced whatever the period sizes.
Rows are rendered as they arrive, so a task holds one batch of rows and the compressed
workbook, never a sheet's text.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X
from ..operators.enrich import with_clinic_id
from ..sources.tables import EXTRACT_COLUMNS
from .master import EXTRACT_LABELS, MIRROR_COLUMNS, period_name

SHEET_NAME = "Данные"
ROWS_PER_BOOK = 500_000   # well under the 1,048,576 rows a sheet can hold
# Labels of the workbook columns: the extract's labels without the clinic id.
BOOK_LABELS = [label for label, col in zip(EXTRACT_LABELS, EXTRACT_COLUMNS) if col != "clinic_id"]

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(i: int) -> str:
    s, i = "", i + 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _row_xml(r: int, values) -> str:
    cells = "".join(f'<c r="{_col(i)}{r}" t="inlineStr"><is><t xml:space="preserve">{escape(str(v))}</t></is></c>'
                    for i, v in enumerate(values) if v is not None and v != "")
    return f'<row r="{r}">{cells}</row>'


def render_book(header: list[str], rows: Iterable) -> bytes:
    """One workbook with a single sheet: a header row, then the rows, all as text cells."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml",
                   '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/'
                   'package/2006/content-types"><Default Extension="rels" ContentType="application/'
                   'vnd.openxmlformats-package.relationships+xml"/><Default Extension="xml" '
                   'ContentType="application/xml"/><Override PartName="/xl/workbook.xml" ContentType="'
                   'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/><Override '
                   'PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-'
                   'officedocument.spreadsheetml.worksheet+xml"/></Types>')
        z.writestr("_rels/.rels", f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{_PKG}">'
                   f'<Relationship Id="rId1" Type="{_REL}/officeDocument" Target="xl/workbook.xml"/>'
                   '</Relationships>')
        z.writestr("xl/workbook.xml", f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{_MAIN}" '
                   f'xmlns:r="{_REL}"><sheets><sheet name="{SHEET_NAME}" sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0" encoding="UTF-8"?><Relationships '
                   f'xmlns="{_PKG}"><Relationship Id="rId1" Type="{_REL}/worksheet" '
                   'Target="worksheets/sheet1.xml"/></Relationships>')
        with z.open("xl/worksheets/sheet1.xml", "w") as out:
            out.write(f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{_MAIN}"><sheetData>'.encode())
            for i, row in enumerate(chain([header], rows), start=1):
                out.write(_row_xml(i, row).encode())
            out.write(b"</sheetData></worksheet>")
    return buf.getvalue()


def _render_books(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A workbook for each run of rows with the same period and shard."""
    rows = (r for pdf in batches for r in pdf[["period", "shard", *MIRROR_COLUMNS]].itertuples(index=False, name=None))
    for (period, shard), book in groupby(rows, key=lambda r: r[:2]):
        count = 0

        def values():
            nonlocal count
            for count, row in enumerate(book, start=1):
                yield row[2:]
        content = render_book(BOOK_LABELS, values())
        yield pd.DataFrame({"period": [period], "part": [shard], "rows": [count], "content": [content]})


def period_workbooks(master: DataFrame, clinic_rules: DataFrame, kind: str,
                     rows_per_book: int = ROWS_PER_BOOK) -> DataFrame:
    """(period, part, rows, content) with one workbook per period and shard."""
    data = with_clinic_id(master, clinic_rules).withColumn("period", period_name(kind))
    cols = [X.escape_formula(F.date_format(c, "dd.MM.yyyy") if c == "processed_date" else F.col(c)).alias(c)
            for c in MIRROR_COLUMNS]
    rows = data.select("period", *cols)
    sizes = rows.groupBy("period").agg(F.ceil(F.count("*") / F.lit(rows_per_book)).cast("int").alias("shards"))
    # A per-row salt spreads even identical rows over the period's shards.
    order = F.xxhash64(*MIRROR_COLUMNS, F.monotonically_increasing_id())
    sharded = (rows.join(sizes, "period")
               .withColumn("_order", order)
               .withColumn("shard", F.pmod(F.col("_order"), F.col("shards")).cast("int"))
               .drop("shards"))
    in_order = sharded.repartition("period", "shard") \
        .sortWithinPartitions("period", "shard", "source_file", "full_name", "_order")
    return in_order.select("period", "shard", *MIRROR_COLUMNS).mapInPandas(
        _render_books, "period string, part int, rows long, content binary")
