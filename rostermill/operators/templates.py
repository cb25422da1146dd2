"""Noticing that a sender has changed its file template."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as X
from ..sources.tables import stored
from .discovery import sheet0


def header_templates(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """The sorted set of texts in each file's header row; an empty one for files without a header.

    Column order, case and white space do not count.
    """
    texts = F.transform("cells", lambda c: F.trim(X.collapse_ws(F.lower(c))))
    found = sheet0(sheet_rows).join(headers.select("file_id", F.col("header_row").alias("row_idx")), ["file_id", "row_idx"]) \
        .select("file_id", F.array_sort(F.array_distinct(F.filter(texts, lambda t: t != ""))).alias("template"))
    return sheet0(sheet_rows, 1).select("file_id").distinct().join(found, "file_id", "left") \
        .withColumn("template", F.coalesce("template", F.array().cast("array<string>")))


def with_previous(files: DataFrame) -> DataFrame:
    """Each file with the template of the sender's file just before it (``previous``).

    Files are put in order day by day, and the last template of each day is carried on, so that
    no task sorts all files of a busy sender.
    """
    files = files.withColumn("day", F.to_date("landed_at"))
    last = files.groupBy("sender", "day").agg(F.max_by("template", F.struct("landed_at", "file_id")).alias("last"))
    days = last.select("sender", "day", F.lag("last").over(Window.partitionBy("sender").orderBy("day")).alias("carried"))
    in_day = Window.partitionBy("sender", "day").orderBy("landed_at", "file_id")
    return files.withColumn("earlier", F.lag("template").over(in_day)).join(days, ["sender", "day"]) \
        .withColumn("previous", F.coalesce("earlier", "carried")).drop("day", "earlier", "carried")


def template_changes(files: DataFrame, templates: DataFrame, records: DataFrame) -> DataFrame:
    """One row per sender and template: when it was used, what it gave, and what its first file changed.

    ``files`` are mailed files with sender and landed_at; ``records`` what was read from them.  A
    template whose files give no records is a roster lost unseen.  ``added`` and ``removed`` compare with
    the sender's file just before; both are null for a sender's first file.
    """
    counts = records.groupBy("file_id").agg(F.count("*").alias("n"))
    used = stored(files.filter("sender <> ''").select("file_id", "sender", "landed_at").join(templates, "file_id")
                  .join(counts, "file_id", "left"), "file-templates")
    first = F.min_by(F.struct("file_id", "previous"), F.struct("landed_at", "file_id"))
    rows = with_previous(used).groupBy("sender", "template").agg(
        first.alias("first"), F.max("landed_at").alias("last_seen"), F.count("*").alias("files"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"))
    return rows.select("sender", "template", F.col("first.file_id").alias("first_file"), "last_seen", "files", "records",
                       F.array_except("template", "first.previous").alias("added"),
                       F.array_except("first.previous", "template").alias("removed"))
