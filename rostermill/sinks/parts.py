"""Tables that change together, where a change rewrites only the parts it concerns.

Each table is dealt into parts, such as the days of a master.  A list of the folders that hold the
current parts of all tables is published as a whole, so readers see every table before a change or
every table after it.  One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from .versions import newest_version, publish, read_current

LIST_SCHEMA = "name string, part string, folder string"


class TableSet:
    """Tables under ``path``; ``schemas`` holds the columns of each.  Their rows also carry a ``part``."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str]):
        self.spark, self.path, self.schemas = spark, path, schemas

    def listed(self) -> list:
        """The current parts: table, part and folder."""
        lists = f"{self.path}/lists"
        return read_current(self.spark, lists, LIST_SCHEMA).collect() if newest_version(self.spark, lists)[1] else []

    def _load(self, name: str, folders: list[str]) -> DataFrame:
        schema = f"{self.schemas[name]}, part string"
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.path}/{name}"
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{f}" for f in folders])
        return rows.drop("change")

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """A table's current rows, or those of some parts."""
        return self._load(name, [f"{r.folder}/part={r.part}" for r in self.listed()
                                 if r.name == name and (parts is None or r.part in parts)])

    def write(self, name: str, rows: DataFrame) -> str:
        """Write new parts, which readers do not see before ``switch``, and return their folder."""
        folder = f"change={uuid.uuid4().hex[:12]}x"
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.path}/{name}/{folder}")
        return folder

    def written(self, name: str, folder: str) -> DataFrame:
        """Rows of a folder that ``write`` returned."""
        return self._load(name, [folder])

    def switch(self, changes: dict[str, tuple[str, Collection[str]]]) -> None:
        """Put new folders in use, all at once.

        ``changes`` names for each table the new folder and the parts that it replaces.  A replaced part
        without rows in the new folder is gone.
        """
        listed = [tuple(r) for r in self.listed() if r.name not in changes or r.part not in changes[r.name][1]]
        for name, (folder, _) in changes.items():
            parts = self.written(name, folder).select("part").distinct().collect()     # one row per part
            listed += [(name, r.part, folder) for r in parts]
        publish(self.spark.createDataFrame(listed, LIST_SCHEMA).coalesce(1), f"{self.path}/lists")

    def superseded(self) -> list[str]:
        """Folders of parts that were in use once and are no longer; they stay until someone removes them."""
        lists = self.spark.read.schema(LIST_SCHEMA).option("recursiveFileLookup", True) \
            .option("pathGlobFilter", "*.parquet").parquet(f"{self.path}/lists").dropna().distinct().collect()
        current = set(map(tuple, self.listed()))
        return sorted(f"{self.path}/{r.name}/{r.folder}/part={r.part}" for r in lists if tuple(r) not in current)
