"""A master table that many small appends do not slow down.

Runs append to it every half hour, which leaves a small file per day and batch.  ``compact`` gives
each closed day few large files instead.  Readers follow a list of the closed days' folders that is
published as a whole, so they see a day's old files or its new ones.  One writer at a time.

Layout: ``open`` holds the batches of days that are not closed, ``late-<n>`` those that arrived for
a closed day since the n-th compaction, ``closed`` the merged days, ``days`` the published lists.
Files that no list names any more stay until someone removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import MASTER_COLUMNS, read_or_empty
from .master import MASTER_SCHEMA, append_master
from .versions import newest_version, publish, read_current

ROWS_PER_FILE = 2_000_000
DAYS_SCHEMA = "day date, folder string, batches bigint, rows bigint, files bigint, closed_before date"


class MasterTable:
    """The master under ``path``, with its appends, reads and compactions."""

    def __init__(self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE):
        self.spark, self.path, self.rows_per_file = spark, path, rows_per_file

    def closed_days(self) -> tuple[int, list]:
        """Number of the published list and its entries, one per closed day; 0 and none at first."""
        version, data = newest_version(self.spark, f"{self.path}/days")
        return version, read_current(self.spark, f"{self.path}/days", DAYS_SCHEMA).collect() if data else []

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch; a retry replaces the batch's earlier attempt, on closed days until the next compaction."""
        version, days = self.closed_days()
        if not days:
            return append_master(rows, f"{self.path}/open", batch_id)
        closed = F.col("processed_date") < F.lit(days[0].closed_before)
        late, timely = rows.filter(closed), rows.filter(~closed)
        for part, folder in ((late, f"late-{version}"), (timely, "open")):
            if not part.isEmpty():
                append_master(part, f"{self.path}/{folder}", batch_id)

    def _unmerged(self, version: int, days: list) -> DataFrame:
        """Rows that lie in files of their batch."""
        rows = read_or_empty(self.spark, f"{self.path}/open", MASTER_SCHEMA).select(*MASTER_COLUMNS)
        if not days:
            return rows
        late = read_or_empty(self.spark, f"{self.path}/late-{version}", MASTER_SCHEMA).select(*MASTER_COLUMNS)
        return rows.filter(F.col("processed_date") >= F.lit(days[0].closed_before)).unionByName(late)

    def _merged(self, days: list) -> DataFrame:
        """Rows of these closed days, each read from its own folder."""
        if not days:
            return self.spark.createDataFrame([], MASTER_SCHEMA)
        parts = [f"{self.path}/closed/{d.folder}/processed_date={d.day}" for d in days]
        return self.spark.read.schema(MASTER_SCHEMA).option("basePath", f"{self.path}/closed").parquet(*parts).select(*MASTER_COLUMNS)

    def read(self) -> DataFrame:
        """All rows of the master."""
        version, days = self.closed_days()
        return self._unmerged(version, days).unionByName(self._merged(days))

    def compact(self, as_of: dt.date) -> DataFrame:
        """Merge the files of all days before ``as_of`` and return those days: day, batches, rows and files.

        Days without new batches since the last compaction keep their files.  Days from ``as_of`` on stay
        as they are, so that their batches can still be retried.  A failure leaves the old files in use.
        """
        version, days = self.closed_days()
        before = max([as_of] + [d.closed_before for d in days])
        fresh = self._unmerged(version, days).filter(F.col("processed_date") < F.lit(before))
        expected = dict(fresh.groupBy("processed_date").agg(F.count("*")).collect())   # one row per day
        if not expected:
            return self._report(days)
        touched = [d for d in days if d.day in expected]
        # Rows of merged days were counted when they were merged, so each small file is opened once to count.
        expected |= {d.day: expected[d.day] + d.rows for d in touched}
        rows = fresh.unionByName(self._merged(touched))
        sizes = self.spark.createDataFrame(list(expected.items()), "processed_date date, day_rows bigint").coalesce(1)
        # Each part of a day is one file; rows are dealt in turn, so parts are equally large.
        part = F.monotonically_increasing_id() % F.ceil(F.col("day_rows") / self.rows_per_file)
        folder = f"merge=m{uuid.uuid4().hex[:12]}"
        rows.join(F.broadcast(sizes), "processed_date").withColumn("part", part).drop("day_rows") \
            .repartition("processed_date", "part").write.partitionBy("processed_date", "part") \
            .parquet(f"{self.path}/closed/{folder}")
        written = self.spark.read.schema(MASTER_SCHEMA + ", part int").parquet(f"{self.path}/closed/{folder}") \
            .groupBy("processed_date", "part", "batch_id").agg(F.count("*").alias("n")).groupBy("processed_date") \
            .agg(F.count_distinct("batch_id").alias("batches"), F.sum("n").alias("rows"),
                 F.count_distinct("part").alias("files")).collect()
        if {r.processed_date: r.rows for r in written} != expected:
            raise RuntimeError("the merged files do not hold the rows of their days; the old files stay in use")
        listed = [(d.day, d.folder, d.batches, d.rows, d.files, before) for d in days if d.day not in expected] \
            + [(r.processed_date, folder, r.batches, r.rows, r.files, before) for r in written]
        publish(self.spark.createDataFrame(listed, DAYS_SCHEMA).coalesce(1), f"{self.path}/days")
        return self._report(self.closed_days()[1])

    def _report(self, days: list) -> DataFrame:
        return self.spark.createDataFrame(days, DAYS_SCHEMA).select("day", "batches", "rows", "files")
