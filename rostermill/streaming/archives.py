"""Mailed archives that wait for their password, as a stream over landed mail."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mail
from ..sources.tables import read_or_empty, stored
from .streams import MONTHLY_LOOK_BACK, mail_stream, run_available, write_trigger

LATEST_DELIVERY = dt.timedelta(days=35)     # how long after its look-back an archive still waits for late mail
PASSWORDS_SCHEMA = "mailbox string, uid bigint, received_at timestamp, monthly boolean, trigger bigint"
PENDING_SCHEMA = "file_id string, mailbox string, uid bigint, since timestamp, until timestamp, trigger bigint"
OPENED_SCHEMA = "file_id string, resolved_uid bigint, trigger bigint"


def interval(span: dt.timedelta):
    return F.make_interval(secs=F.lit(int(span.total_seconds())))


def first_password(archives: DataFrame, passwords: DataFrame) -> DataFrame:
    """Archives with ``known_uid``, the first message that gave their mailbox a password they can use.

    Monthly passwords count when mailed up to 35 days before the archive.  They are reduced to one
    per mailbox and day, except on the day where the look-back begins.
    """
    own = passwords.filter("NOT monthly").groupBy("mailbox").agg(F.min("uid").alias("own_uid"))
    monthly = passwords.filter("monthly").withColumn("day", F.to_date("received_at"))
    days = monthly.groupBy("mailbox", "day").agg(F.min("uid").alias("uid")) \
        .groupBy("mailbox").agg(F.collect_list(F.struct("day", "uid")).alias("days"))
    asked = archives.withColumn("start", F.col("since") - interval(MONTHLY_LOOK_BACK)) \
        .withColumn("day", F.to_date("start"))
    border = asked.select("file_id", "mailbox", "day", "start") \
        .join(monthly.select("mailbox", "day", "received_at", "uid"), ["mailbox", "day"]) \
        .filter("received_at >= start").groupBy("file_id").agg(F.min("uid").alias("border_uid"))
    later = F.array_min(F.transform(F.filter("days", lambda d: d["day"] > F.col("day")), lambda d: d["uid"]))
    return asked.join(own, "mailbox", "left").join(days, "mailbox", "left").join(border, "file_id", "left") \
        .select(*archives.columns, F.least("own_uid", later, "border_uid").alias("known_uid"))


def retry_pending_archives(spark: SparkSession, landing: str, warehouse: str, landed_files: DataFrame,
                           filter_rules: DataFrame, days_back: int) -> DataFrame:
    """When each mailed archive became openable, with mail read trigger by trigger in uid order.

    An archive without a usable password stays pending and is tried again on each later message of
    its mailbox that arrived within ``days_back`` days after it.  Only pending archives and the mail
    that carried passwords are kept between triggers, never the passwords themselves.  An archive
    expires for good once mail is 35 days past its look-back.
    """
    passwords_path, pending_path, opened_path = (f"{warehouse}/{n}" for n in ("passwords", "pending", "opened"))

    def handle(batch: DataFrame, trigger: int) -> None:
        s = batch.sparkSession
        arrivals = batch.select("mailbox", "uid", "received_at").dropDuplicates(["mailbox", "uid"])
        monthly = mail.extract_monthly_passwords(batch, filter_rules).select("mailbox", "uid", F.lit(True).alias("monthly"))
        own = mail.extract_message_passwords(batch, filter_rules).select("mailbox", "uid", F.lit(False).alias("monthly"))
        write_trigger(monthly.unionByName(own).join(arrivals, ["mailbox", "uid"]), passwords_path, trigger)
        passwords = read_or_empty(s, passwords_path, PASSWORDS_SCHEMA).filter(F.col("trigger") <= trigger)
        fresh = mail.archive_files(landed_files).select("file_id", "mailbox", "uid").join(arrivals, ["mailbox", "uid"]) \
            .select("file_id", "mailbox", "uid", F.col("received_at").alias("since"),
                    (F.col("received_at") + F.make_interval(days=F.lit(days_back))).alias("until"))
        pending = read_or_empty(s, pending_path, PENDING_SCHEMA).filter(F.col("trigger") == trigger - 1).drop("trigger")
        waiting = stored(first_password(fresh.unionByName(pending), passwords), "waiting-archives")
        at_once = waiting.filter("known_uid <= uid").select("file_id", F.col("uid").alias("resolved_uid"))
        days = F.explode(F.sequence(F.to_date("since"), F.to_date("until"))).alias("day")
        later = waiting.filter("known_uid > uid").select("file_id", "mailbox", "known_uid", "since", "until", days) \
            .join(arrivals.withColumn("day", F.to_date("received_at")), ["mailbox", "day"]) \
            .filter("uid >= known_uid AND received_at BETWEEN since AND until") \
            .groupBy("file_id").agg(F.min("uid").alias("resolved_uid"))
        opened = stored(at_once.unionByName(later), "opened-archives")
        write_trigger(opened, opened_path, trigger)
        newest = arrivals.agg(F.max("received_at").alias("newest"))
        alive = waiting.join(opened, "file_id", "left_anti").crossJoin(F.broadcast(newest)) \
            .filter(F.col("until") + interval(LATEST_DELIVERY) >= F.col("newest"))
        write_trigger(alive.select("file_id", "mailbox", "uid", "since", "until"), pending_path, trigger)

    run_available(mail_stream(spark, landing), handle, f"{warehouse}/_checkpoint")
    opened = read_or_empty(spark, opened_path, OPENED_SCHEMA).select("file_id", "resolved_uid")
    return mail.archive_files(landed_files).select("file_id").join(opened, "file_id", "left").withColumn(
        "status", F.when(F.col("resolved_uid").isNotNull(), "resolved").otherwise("expired"))
