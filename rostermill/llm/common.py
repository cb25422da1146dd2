"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.sources.tables import work_dir

# Word separators: space and the ASCII controls from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame as Parquet to the shared work folder and read it back.

    Later steps neither recompute it nor depend on the executors that made it, and
    the planner knows its true size, so it broadcasts the table only when it is small.
    """
    path = work_dir(df.sparkSession, purpose) + "/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", number: str = "_row") -> DataFrame:
    """Documents with a number that no two rows share, ascending by id.

    Where every row has an id of its own, that id is the number.  Otherwise one row of each id
    and text stays, and rows are numbered by id, then by a digest of the text; those without
    an id come last.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct(id_col)).first()
    if rows == ids:
        return docs.withColumn(number, F.col(id_col))
    digest = F.sha2(F.col(text_col).cast("binary"), 256)
    once = docs.withColumn(number, digest).dropDuplicates([id_col, number])
    # Stored, because the numbers depend on how the sorted rows are split.
    return stored(once.orderBy(F.col(id_col).asc_nulls_last(), number)
                  .withColumn(number, F.monotonically_increasing_id()), "numbered")


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def word_array(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACES))
