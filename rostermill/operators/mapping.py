"""Proposing which column holds which field, from the values alone.

Files whose layout is known show what each field's values look like: their shape, their word
endings, their decade, and the place of a date column among the file's other dates.  Every
column of a file is compared with these profiles, and each field gets the column that looks
most like it.  Header texts are never read, so files of a new or changed layout get a
proposal too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as X
from ..sources.tables import stored
from .discovery import sheet0
from .layouts import SPLIT

# Proposed fields and the profile columns that hold their true place.
PLACES = {"name": "name_idx", "birth_date": "birth_idx", "policy_no": "policy_idx",
          "coverage_start": "start_idx", "coverage_end": "end_idx"}
SHAPE_LENGTH = 24       # longer shapes are told apart by their beginning
SMOOTHING = 0.02        # share of a column that each profile adds to every trait
OLDEST_SHORT_YEAR = 40  # two-digit years from here on lie in the last century


def known_columns(profile: DataFrame, stacked: DataFrame) -> DataFrame:
    """True column of each field in files of known layouts: file_id, field, col_idx.

    ``profile`` is that of files with one header, ``stacked`` holds the roles of block headers, of
    which the first counts.  Where names are split, the surname's column is the name's.
    """
    name = F.when(F.col("name_mode") == SPLIT, F.col("surname_idx")).otherwise(F.col("name_idx"))
    single = profile.withColumn("name_idx", name).select("file_id", *PLACES.values())
    blocks = stacked.filter("header_row = first_header").select("file_id", *PLACES.values())
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).cast("int").alias("col_idx"))
                      for f, c in PLACES.items()])
    return single.unionByName(blocks).select("file_id", F.inline(pairs)).filter(F.col("col_idx").isNotNull())


def any_date(v: Column) -> Column:
    """The date that a cell names, also one with a two-digit year."""
    short = F.call_function("try_to_date", v, F.lit("d.M.yy"))
    short = F.when(F.year(short) % 100 >= OLDEST_SHORT_YEAR, F.add_months(short, -1200)).otherwise(short)
    return F.when(v.rlike(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{2}$"), short) \
        .when(v.rlike(r"^[0-9]{1,4}[-./][0-9]{1,2}[-./][0-9]{2,4}"), X.calendar_date(v))


def table_cells(sheet_rows: DataFrame) -> DataFrame:
    """Non-blank cells of the rows that look like data: file_id, col_idx, v and the date in it.

    Such a row is at least half as full as the file's fullest one and has a digit somewhere, which
    titles, letters and header rows lack.
    """
    rows = sheet0(sheet_rows).select("file_id", X.clean_cells("cells").alias("cells")) \
        .withColumn("filled", F.size(F.filter("cells", lambda c: c.isNotNull()))) \
        .filter(F.exists("cells", lambda c: c.rlike("[0-9]")))
    fullest = rows.groupBy("file_id").agg(F.max("filled").alias("most"))
    cells = rows.join(fullest, "file_id").filter("2 * filled >= most") \
        .select("file_id", F.posexplode("cells").alias("col_idx", "v")).filter("v IS NOT NULL")
    return cells.withColumn("date", any_date(F.col("v")))


def column_traits(sheet_rows: DataFrame) -> DataFrame:
    """What each column's values look like: file_id, col_idx, trait and the share of cells that have it."""
    v = F.lower(X.collapse_ws("v"))
    shape = F.regexp_replace(F.regexp_replace(v, "[0-9]", "9"), r"\p{L}+", "a")
    shape = F.when(F.col("date").isNotNull(), "date").otherwise(F.substring(shape, 1, SHAPE_LENGTH))
    words = F.split(v, " ")

    def ending(word):
        return F.when(word.rlike(r"^\p{L}+$"), F.right(word, F.lit(2))).otherwise("")
    decade = F.coalesce(F.floor(F.year("date") / 10).cast("string"), F.lit(""))
    traits = F.array(F.concat(F.lit("shape "), shape), F.concat(F.lit("first "), ending(F.get(words, F.lit(0)))),
                     F.concat(F.lit("last "), ending(F.element_at(words, -1))), F.concat(F.lit("decade "), decade))
    # Map-side aggregation leaves one row per column and trait before anything is shuffled.
    counts = stored(table_cells(sheet_rows).select("file_id", "col_idx", "date", F.explode(traits).alias("trait"))
                    .groupBy("file_id", "col_idx", "trait")
                    .agg(F.count("*").alias("n"), F.count("date").alias("dates"),
                         F.sum(F.datediff("date", F.lit("1900-01-01").cast("date"))).alias("days")), "column-traits")
    sizes = counts.filter(F.col("trait").startswith("shape ")).groupBy("file_id", "col_idx") \
        .agg(F.sum("n").alias("cells"), F.sum("dates").alias("dates"), F.sum("days").alias("days"))
    in_time = Window.partitionBy("file_id").orderBy(F.col("days") / F.col("dates"), "col_idx")
    of_file = Window.partitionBy("file_id")
    order = sizes.filter("2 * dates > cells").select(
        "file_id", "col_idx", F.concat(F.lit("order "), F.row_number().over(in_time).cast("string"), F.lit(" of "),
                                       F.count("*").over(of_file).cast("string")).alias("trait"), F.lit(1.0).alias("share"))
    return counts.join(sizes.select("file_id", "col_idx", "cells"), ["file_id", "col_idx"]) \
        .select("file_id", "col_idx", "trait", (F.col("n") / F.col("cells")).alias("share")).unionByName(order)


def trait_profiles(traits: DataFrame, known: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per layout, field and trait, how many columns of that field (``yes``) and of others (``no``) have it.

    Every column counts as one, however long its file is.  Files without a true column for a
    field say nothing about it.
    """
    labelled = traits.join(layouts, "file_id").join(known.withColumnRenamed("col_idx", "true_idx"), "file_id")
    is_field = F.col("col_idx") == F.col("true_idx")
    return labelled.groupBy("layout", "field", "trait").agg(
        F.sum(F.when(is_field, F.col("share")).otherwise(0.0)).alias("yes"),
        F.sum(F.when(is_field, 0.0).otherwise(F.col("share"))).alias("no"))


def score_columns(traits: DataFrame, profiles: DataFrame, layouts: DataFrame) -> DataFrame:
    """How much more each column looks like each field than like other columns (``odds``, a logarithm).

    What the file's own layout taught is taken out of the profiles first.
    """
    kind = F.substring_index("trait", " ", 1)
    whole = stored(profiles, "trait-profiles")
    sums = [F.sum("yes").alias("yes"), F.sum("no").alias("no")]
    total, own = whole.groupBy("field", "trait").agg(*sums), whole.select(
        "layout", "field", "trait", F.col("yes").alias("own_yes"), F.col("no").alias("own_no"))
    # Number of columns behind each kind of trait, in all and of the own layout.
    size = whole.groupBy("field", kind.alias("kind")).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    own_size = whole.groupBy("layout", "field", kind.alias("kind")) \
        .agg(F.sum("yes").alias("layout_yes"), F.sum("no").alias("layout_no"))
    seen = traits.withColumn("kind", kind).join(layouts, "file_id", "left") \
        .join(size, "kind").join(total, ["field", "trait"], "left") \
        .join(own, ["layout", "field", "trait"], "left").join(own_size, ["layout", "field", "kind"], "left")

    def chance(side):
        zero = F.lit(0.0)
        having = F.greatest(F.coalesce(side, zero) - F.coalesce(f"own_{side}", zero), zero)
        columns = F.greatest(F.col(f"all_{side}") - F.coalesce(f"layout_{side}", zero), zero)
        return (having + SMOOTHING) / (columns + 1)
    return seen.groupBy("file_id", "col_idx", "field") \
        .agg(F.sum(F.col("share") * (F.log(chance("yes")) - F.log(chance("no")))).alias("odds"))


def propose_mappings(sheet_rows: DataFrame, formats: DataFrame, known: DataFrame) -> DataFrame:
    """A column for each field of every file with rows: file_id, field, col_idx and score.

    The surest pair of column and field is taken first, then the surest of what is left, so
    no column serves two fields.  A field that no column resembles more than not stays null.
    ``formats`` gives each file's layout, from whose files nothing is learned for it; ``known`` is
    that of ``known_columns``.
    """
    from .discovery import file_layouts
    layouts = file_layouts(formats)
    traits = stored(column_traits(sheet_rows), "traits")
    odds = score_columns(traits, trait_profiles(traits, known, layouts), layouts).filter("odds > 0")
    # Per file at most one entry for each of its columns and each field.
    ranked = odds.groupBy("file_id").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("odds")).alias("against"), "col_idx", "field"))).alias("ranked"))
    nothing = F.filter("ranked", lambda _: F.lit(False))
    chosen = F.aggregate("ranked", nothing, lambda done, p: F.when(
        F.exists(done, lambda d: (d["field"] == p["field"]) | (d["col_idx"] == p["col_idx"])), done)
        .otherwise(F.array_append(done, p)))
    picks = ranked.select("file_id", F.inline(chosen)).select(
        "file_id", "field", "col_idx", (1 / (1 + F.exp("against"))).alias("score"))
    wanted = sheet0(sheet_rows).select("file_id").distinct() \
        .select("file_id", F.explode(F.array(*[F.lit(f) for f in PLACES])).alias("field"))
    return wanted.join(picks, ["file_id", "field"], "left")
