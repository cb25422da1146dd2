"""Who is insured when: days of cover after all attachments and detachments in the master.

Rows with a clinic attach a person to it, rows without one end cover.  A spell is the days from
``first`` to ``last`` that one attachment covers, both included; null leaves that side open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as X
from .dedup import with_record_key

CONTRACT = ["k_name", "k_policy", "insurer"]
# Every step after the first holds the rows of its task once more, so a task gets no more than about these.
ROWS_PER_TASK = 100_000


def spells(master: DataFrame) -> DataFrame:
    """The days that each distinct attachment covers: name, policy, clinic (as in record keys),
    insurer, birth_date, first and last.

    Cover ends with the attachment's own end or, if that is earlier, with the earliest end that a
    detachment of the same name, policy and insurer gives, processed at the same time or later.
    That is a running minimum from the newest row back.  Repeated rows are dropped before
    rows are brought together, so copies of one record never fill a task.
    """
    keyed = with_record_key(master)
    rows = keyed.select(*CONTRACT, "k_clinic", "processed_date", "batch_id",
                        X.calendar_date("birth_date").alias("birth_date"),
                        X.calendar_date("coverage_start").alias("first"),
                        X.calendar_date("coverage_end").alias("last")).distinct()
    detached = F.when(F.col("k_clinic") == "", F.coalesce("last", "first", "processed_date"))
    rows = rows.repartition(master.count() // ROWS_PER_TASK + 1, *CONTRACT)
    newest_first = Window.partitionBy(*CONTRACT).orderBy(F.desc("processed_date"), F.desc("batch_id"))
    # Rows processed at the same time are peers of this window, so they count as well.
    ended = F.min(detached).over(newest_first.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("ended", ended).filter("k_clinic <> ''") \
        .select(*CONTRACT, "k_clinic", "birth_date", "first", F.least("last", "ended").alias("last")).distinct()


def current_coverage(master: DataFrame, as_of: dt.date) -> DataFrame:
    """Everyone covered on ``as_of``, by name, policy, insurer and clinic, with the last day of cover
    (null if it is open)."""
    day = F.lit(as_of)
    covering = spells(master).filter((F.coalesce("first", day) <= day) & (F.coalesce("last", day) >= day))
    return covering.groupBy(*CONTRACT, "k_clinic") \
        .agg(F.when(F.count("*") == F.count("last"), F.max("last")).alias("covered_until")) \
        .select(F.col("k_name").alias("full_name"), F.col("k_policy").alias("policy_no"), "insurer",
                F.col("k_clinic").alias("clinic"), "covered_until")


def within(found: DataFrame, since: dt.date, until: dt.date) -> DataFrame:
    """Spells cut to a period, whose limits also close open sides."""
    return found.withColumn("first", F.greatest("first", F.lit(since))) \
        .withColumn("last", F.least("last", F.lit(until))).filter("first <= last")


def merged_spells(found: DataFrame, owner: list[str]) -> DataFrame:
    """Spells of each owner with overlapping and adjoining ones made one, so that no day counts twice."""
    in_order = Window.partitionBy(*owner).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(reached.isNull() | (F.col("first") > F.date_add(reached, 1)), 1).otherwise(0)
    return found.select(*owner, "first", "last").distinct().withColumn("apart", apart) \
        .withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*owner, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def days(first: str, last: str):
    return (F.datediff(last, first) + 1).cast("bigint")


def double_cover(master: DataFrame, since: dt.date, until: dt.date) -> DataFrame:
    """People whom two insurers cover on common days of a period, with how many and which.

    A person is a name with a birth date; rows without both, or without an insurer, don't count.
    Merged spells of one insurer are apart, so a person has at most one for every two days.
    """
    known = spells(master).filter("k_name <> '' AND birth_date IS NOT NULL AND insurer IS NOT NULL")
    person = ["k_name", "birth_date"]
    merged = merged_spells(within(known, since, until), person + ["insurer"])
    a, b = (merged.select(*person, *[F.col(c).alias(f"{c}_{x}") for c in ("insurer", "first", "last")]) for x in "ab")
    common = a.join(b, person).filter("insurer_a < insurer_b") \
        .withColumn("first", F.greatest("first_a", "first_b")).withColumn("last", F.least("last_a", "last_b"))
    return common.filter("first <= last").groupBy(*person, "insurer_a", "insurer_b").agg(
        F.sum(days("first", "last")).alias("days"), F.min("first").alias("first_day"), F.max("last").alias("last_day")) \
        .withColumnRenamed("k_name", "full_name")


def covered_days(master: DataFrame, since: dt.date, until: dt.date) -> DataFrame:
    """People and days of cover per month, clinic and insurer of a period.

    A person is a name with a policy number, and has at most one row a month here before people are counted.
    """
    owner = ["k_name", "k_policy", "k_clinic", "insurer"]
    merged = merged_spells(within(spells(master), since, until), owner)
    month = F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH")))
    monthly = merged.withColumn("month", month) \
        .withColumn("first", F.greatest("first", "month")) \
        .withColumn("last", F.least("last", F.last_day("month"))) \
        .groupBy(*owner, "month").agg(F.sum(days("first", "last")).alias("days"), F.max("last").alias("last"))
    return monthly.groupBy("month", F.col("k_clinic").alias("clinic"), "insurer").agg(
        F.count("*").alias("people"), F.sum("days").alias("days"),
        F.count_if(F.col("last") == F.last_day("month")).alias("at_end"))
