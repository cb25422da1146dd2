"""Erase people from the master, the stored sheets and the daily extracts.

No name is written to a log, a query plan or a work folder: requests are joined as a table, and stored
steps hold only hashes of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as X
from ..operators import detect, normalize
from ..sinks.master import MASTER_SCHEMA, write_empty_day, write_period_csv
from ..sinks.parts import TableSet
from ..sources.tables import bounded_broadcast, stored
from .ingest import Inputs

SHEET_SCHEMA = "file_id string, sheet_idx int, row_idx int, cells array<string>"
SHEET_ROW = ["file_id", "row_idx"]
FILES_PER_PART = 2_000


def erasable_tables(spark: SparkSession, path: str) -> TableSet:
    return TableSet(spark, path, {"master": MASTER_SCHEMA, "sheet_rows": SHEET_SCHEMA})


def store_erasable(inputs: Inputs, path: str, files_per_part: int = FILES_PER_PART) -> TableSet:
    """Store master and sheets so that people can be erased from them: the master by day, sheets by groups of files."""
    tables = erasable_tables(inputs.master.sparkSession, path)
    groups = inputs.landed_files.count() // files_per_part + 1
    parts = {"master": (inputs.master, F.col("processed_date").cast("string")),
             "sheet_rows": (inputs.sheet_rows, F.pmod(F.xxhash64("file_id"), F.lit(groups)).cast("string"))}
    tables.switch({name: (tables.write(name, rows.withColumn("part", part)), ()) for name, (rows, part) in parts.items()})
    return tables


def asked_people(requests: DataFrame) -> DataFrame:
    """Distinct name and birth date of the requests (full_name, birth_date), in the forms that are compared.

    Requests without a name or without a birth date of the calendar are left out.
    """
    people = requests.select(X.name_key("full_name").alias("name"),
                             F.date_format(X.calendar_date("birth_date"), "dd.MM.yyyy").alias("birth_date"))
    return people.filter("name <> '' AND birth_date IS NOT NULL").distinct() \
        .withColumn("request", F.xxhash64("name", "birth_date"))


def with_request(rows: DataFrame, people: DataFrame) -> DataFrame:
    """Rows with the ``request`` that asks for their person, or null.

    Rows meet the requests by name alone, so birth dates are worked out for namesakes only.
    """
    asked = people.groupBy(F.col("name").alias("asked_name")).agg(
        F.map_from_entries(F.collect_list(F.struct("birth_date", "request"))).alias("asked_dates"))
    birth = F.date_format(X.calendar_date("birth_date"), "dd.MM.yyyy")
    return rows.withColumn("asked_name", X.name_key("full_name")).join(bounded_broadcast(asked), "asked_name", "left") \
        .withColumn("request", F.when(F.col("asked_dates").isNotNull(), F.try_element_at("asked_dates", birth))) \
        .drop("asked_name", "asked_dates")


def distinct_values(df: DataFrame, column: str) -> set:
    """Values of a column with few of them: parts or days."""
    return {r[0] for r in df.select(column).distinct().collect()}


def erase_people(inputs: Inputs, tables: TableSet, requests: DataFrame, extracts: str) -> DataFrame:
    """Erase the people of ``requests`` and return what was found of each.

    Master rows with their name and birth date go, sheet rows that give a record of them lose their
    cells, and the daily extracts of the days concerned are written anew.  Namesakes with another
    birth date or none stay.  Only parts that hold such rows are rewritten.  Master and sheets change
    at the same moment, after the extracts; a run that fails before it can simply be repeated.  The
    old parts still hold the people until the folders that ``tables.superseded()`` names are removed.

    Of ``inputs``, the master and the sheets are not read but taken from ``tables``.
    """
    people = asked_people(requests)
    master, sheets = tables.read("master"), tables.read("sheet_rows")
    removed = stored(with_request(master, people).filter("request IS NOT NULL")
                     .groupBy("request", "part", "processed_date").agg(F.count("*").alias("rows")), "erased-master-rows")
    formats = stored(detect.detect_formats(inputs.landed_files, inputs.messages, sheets.drop("part"), inputs.sender_rules,
                                           inputs.content_rules), "formats")
    records = normalize.normalize_rosters(sheets.drop("part"), formats)
    named = stored(with_request(records.select(*SHEET_ROW, "full_name", "birth_date"), people)
                   .filter("request IS NOT NULL").select(*SHEET_ROW, "request").distinct(), "erased-sheet-rows")
    emptied = stored(sheets.filter("sheet_idx = 0").join(named, SHEET_ROW)
                     .groupBy("request", "part").agg(F.count("*").alias("rows")), "erased-sheet-parts")
    changes = {}
    if parts := distinct_values(emptied, "part"):
        hit = (F.col("sheet_idx") == 0) & F.col("request").isNotNull()
        rows = tables.read("sheet_rows", parts).join(named, SHEET_ROW, "left") \
            .withColumn("cells", F.when(hit, F.array().cast("array<string>")).otherwise(F.col("cells"))).drop("request")
        changes["sheet_rows"] = tables.write("sheet_rows", rows), parts
    if parts := distinct_values(removed, "part"):
        rows = with_request(tables.read("master", parts), people).filter("request IS NULL").drop("request")
        changes["master"] = tables.write("master", rows), parts
        days = distinct_values(removed, "processed_date")
        left = tables.written("master", changes["master"][0]).drop("part").filter(F.col("processed_date").isin(*days))
        write_period_csv(left, inputs.clinic_rules, extracts, "day")
        for day in days - distinct_values(left, "processed_date"):
            write_empty_day(left.sparkSession, extracts, day)
    if changes:
        tables.switch(changes)
    found = removed.groupBy("request").agg(F.sum("rows").alias("master_rows"),
                                           F.count_distinct("processed_date").alias("extracts"))
    cells = emptied.groupBy("request").agg(F.sum("rows").alias("sheet_rows"))
    return people.join(found, "request", "left").join(cells, "request", "left").select("name", "birth_date", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("master_rows", "sheet_rows", "extracts")])
