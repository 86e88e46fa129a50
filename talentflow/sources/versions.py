"""Versions of a set of tables that are published together.

The folder ``versions`` below a root holds one small list per version, naming the
Parquet folders that make up each table.  Rows are written first and the list last, so
a run that stops midway leaves the last version as it was, and readers never see half
of a change.  A table grows by folders: appended rows and changed rows are written next
to what is there, which no later version rewrites until many changes have piled up.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talentflow.operators import merge
from talentflow.sources.workspace import finished_folders, folder_exists

#: How a folder relates to the ones before it: new keys only, or rows that replace those with the same key.
APPENDED, CHANGED = "appended", "changed"
#: A table with more folders of changed rows than this is written anew.
MOST_CHANGES = 8
LISTED = "table string, position int, folder string, kind string"


class StaleVersion(RuntimeError):
    """Another run has published a version since the one that this change starts from."""


def is_published(spark: SparkSession, root: str) -> bool:
    return folder_exists(spark, os.path.join(root, "versions"))


class TableVersions:
    """The tables below one root; ``schemas`` and ``keys`` name their columns and key columns."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType], keys: dict[str, str]):
        self.spark = spark
        self.root = root
        self.schemas = schemas
        self.keys = keys

    def _lists(self) -> dict[str, str]:
        return finished_folders(self.spark, os.path.join(self.root, "versions"))

    @property
    def latest(self) -> int:
        """The number of the last published version, 0 when there is none."""
        return max(map(int, self._lists()), default=0)

    def folders(self, version: int) -> dict[str, list[tuple[str, str]]]:
        """``(folder, kind)`` of each table in order.  Their number doesn't grow with the rows."""
        listed: dict[str, list[tuple[str, str]]] = {}
        if version:
            rows = self.spark.read.schema(LISTED).parquet(self._lists()[f"{version:08d}"])
            for row in rows.orderBy("table", "position").collect():
                listed.setdefault(row["table"], []).append((row["folder"], row["kind"]))
        return listed

    def table(self, name: str, version: int | None = None) -> DataFrame:
        """A table as of a version, by default the latest; empty when it was never written."""
        return self._read(name, self.folders(version or self.latest).get(name, []))

    def _read(self, name: str, folders: list[tuple[str, str]]) -> DataFrame:
        schema = self.schemas[name]

        def rows(some: list[tuple[str, str]]) -> DataFrame:
            paths = [os.path.join(self.root, folder) for folder, _ in some]
            return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

        if not folders:
            return self.spark.createDataFrame([], schema)
        first = next((i for i, (_, kind) in enumerate(folders) if kind == CHANGED), len(folders))
        if first == len(folders):
            return rows(folders)
        later = None
        for number, folder in enumerate(folders[first:]):
            layer = rows([folder]).withColumn("_layer", F.lit(number))
            later = layer if later is None else later.unionByName(layer)
        newest = merge.latest_by_key(later, self.keys[name], "_layer")
        return merge.upsert(rows(folders[:first]), newest, self.keys[name]) if first else newest

    def publish(
        self,
        base: int,
        replaced: dict[str, DataFrame] | None = None,
        appended: dict[str, DataFrame] | None = None,
        changed: dict[str, DataFrame] | None = None,
    ) -> int:
        """Publish the version after ``base`` and return its number; other tables stay as they are.

        ``replaced`` tables get new rows altogether.  ``appended`` rows must have new
        keys, else :class:`merge.KeyConflict` is raised and nothing changes.  ``changed``
        rows, one per key, replace those with the same key or are added.
        """
        if base != self.latest:
            raise StaleVersion(f"version {base} of {self.root} is not the latest")
        listed = self.folders(base)
        for name, rows in (appended or {}).items():
            merge.require_new_keys(self._read(name, listed.get(name, [])), rows, self.keys[name])
        for name, rows in (replaced or {}).items():
            listed[name] = [(self._write(name, rows), APPENDED)]
        for name, rows in (appended or {}).items():
            listed[name] = [*listed.get(name, []), (self._write(name, rows), APPENDED)]
        for name, rows in (changed or {}).items():
            listed[name] = [*listed.get(name, []), (self._write(name, rows), CHANGED)]
            if sum(kind == CHANGED for _, kind in listed[name]) > MOST_CHANGES:
                listed[name] = [(self._write(name, self._read(name, listed[name])), APPENDED)]
        return self._list(base + 1, listed)

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = os.path.join("data", f"{name}-{uuid.uuid4().hex}")
        columns = self.schemas[name].fieldNames()
        rows.select(*columns).write.mode("errorifexists").parquet(os.path.join(self.root, folder))
        return folder

    def _list(self, version: int, listed: dict[str, list[tuple[str, str]]]) -> int:
        rows = [(t, i, folder, kind) for t, own in listed.items() for i, (folder, kind) in enumerate(own)]
        name = own = f"{version:08d}"
        if folder_exists(self.spark, os.path.join(self.root, "versions", name)):
            # A stopped run left it half written, or another run was faster; a finished one counts.
            own = f"{name}.retry-{uuid.uuid4().hex}"
        self.spark.createDataFrame(rows, LISTED).coalesce(1).write.parquet(os.path.join(self.root, "versions", own))
        if os.path.basename(self._lists()[name]) != own:
            raise StaleVersion(f"version {version} of {self.root} was published by another run")
        return version
