"""Who the people of the master are: rows that name one person in different ways."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X
from ..sources.tables import stored
from .dedup import with_record_key
from .graph import connected, star_edges

MARKS = ["name", "birth_date", "policy_no"]


def identities(master: DataFrame) -> DataFrame:
    """Distinct marks of the master's rows (name, birth date, policy number) with their number of rows.

    Names and policy numbers are compared as in record keys; empty ones and birth dates that no
    calendar has are null.
    """
    keyed = with_record_key(master.select("full_name", "birth_date", "policy_no", "coverage_start",
                                          "coverage_end", "clinic"))
    return keyed.select(F.nullif("k_name", F.lit("")).alias("name"),
                        F.date_format(X.calendar_date("birth_date"), "dd.MM.yyyy").alias("birth_date"),
                        F.nullif("k_policy", F.lit("")).alias("policy_no")) \
        .groupBy(*MARKS).agg(F.count("*").alias("rows"))


def link_people(master: DataFrame) -> DataFrame:
    """Each identity with the person it belongs to.

    Two identities are one person when two of their three marks agree, or when a chain of such
    pairs connects them: a changed surname, a typing error, a new policy or a missing birth
    date leaves two marks as they were.  Every pair of marks is a hub of the identities that
    share it, so common values cost no more than their rows.  A person is named after the first
    of its identities.
    """
    found = stored(identities(master).withColumn("node", F.monotonically_increasing_id()), "identities")
    pairs = [F.struct(F.lit(kind).alias("kind"), F.col(first).alias("first"), F.col(second).alias("second"))
             for kind, (first, second) in enumerate(combinations(MARKS, 2))]
    hubs = found.select("node", F.explode(F.array(*pairs)).alias("pair")).select("node", "pair.*") \
        .filter(F.col("first").isNotNull() & F.col("second").isNotNull())
    groups = connected(star_edges(hubs, "node", ["kind", "first", "second"]))
    label = F.concat_ws("|", *[F.coalesce(m, F.lit("")) for m in MARKS])
    placed = found.join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    people = placed.groupBy("label").agg(F.min(label).alias("person"), F.count("*").alias("identities"))
    return placed.join(people, "label").select(*MARKS, "rows", "person", "identities")
