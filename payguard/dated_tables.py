"""Tables kept by date whose changes take effect together.

A change writes its rows to a new folder and then one small file, the manifest, that
says which dates of which folders are live, for all tables. Readers see the tables as
they were before or as they are after; a run that fails half-way leaves nothing visible
and can be repeated. No file is altered or deleted, so a reader keeps what it has opened,
and rows of a date that a later change covers are simply passed over. One writer works
at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "version long, name string, run string, column string, day string, note string"


class Change(NamedTuple):
    """Rows written for a table but not shown yet.

    They replace the table's rows of ``days`` by date ``column`` (None: no date). Without
    a column they are added to the table, or take its place if ``whole``.
    """

    name: str
    run: str
    column: str | None
    days: frozenset[str | None]
    whole: bool


class DatedTables:
    """The tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @staticmethod
    def create(spark: SparkSession, folder: str) -> DatedTables:
        """A new set of empty tables in an unused folder."""
        tables = DatedTables(spark, folder)
        tables._write_manifest([(0, None, None, None, None, None)])
        return tables

    def _write_manifest(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.folder}/manifest")

    def manifest(self) -> list:
        """One row per live date of each table, and one with the note."""
        known = self.spark.read.schema(MANIFEST).parquet(f"{self.folder}/manifest")
        latest = known.agg(F.max("version")).first()[0]
        return known.where(F.col("version") == latest).collect()

    @property
    def note(self) -> str | None:
        """What the last change left for the next one, such as how far it had read."""
        return next(row.note for row in self.manifest() if row.name is None)

    def read(self, name: str, schema: T.StructType, days: Iterable[str | None] | None = None) -> DataFrame:
        """The live rows of a table, of certain dates only if ``days`` is given."""
        live = [row for row in self.manifest() if row.name == name]
        if days is not None:
            days = set(days)
            live = [row for row in live if row.day in days]
        if not live:
            return self.spark.createDataFrame([], schema)
        paths = sorted({f"{self.folder}/{name}/run={row.run}" for row in live})
        rows = self.spark.read.schema(schema).option("basePath", f"{self.folder}/{name}").parquet(*paths)
        if live[0].column is not None:
            day = F.col(live[0].column)
            # On date folders both conditions choose folders; elsewhere the second one skips parts of files.
            place = F.concat(F.col("run"), F.coalesce(day.cast("string"), F.lit("")))
            rows = rows.where(place.isin([row.run + (row.day or "") for row in live]))
            if days is not None:
                rows = rows.where(day.isin([date.fromisoformat(d) for d in days if d]) | (day.isNull() if None in days else F.lit(False)))
        return rows.select(*schema.names)

    def _new_run(self, name: str) -> tuple[str, str]:
        run = f"r{uuid.uuid4().hex[:12]}"
        return run, f"{self.folder}/{name}/run={run}"

    def write(self, name: str, rows: DataFrame, column: str, days: Iterable[str | None], folders: bool = False) -> Change:
        """Writes all rows that the table is to have for ``days``; ``commit`` shows them.

        A large table gets date ``folders``, so that readers of a few dates open no other files.
        """
        run, path = self._new_run(name)
        if folders:
            rows.hint("rebalance", column).write.partitionBy(column).parquet(path)
        else:
            rows.repartitionByRange(column).sortWithinPartitions(column).write.parquet(path)
        return Change(name, run, column, frozenset(days), False)

    def add(self, name: str, rows: DataFrame, whole: bool = False) -> Change:
        """Writes rows to be added to a table without dates, or to be the ``whole`` of it."""
        run, path = self._new_run(name)
        rows.write.parquet(path)
        return Change(name, run, None, frozenset([None]), whole)

    def staged(self, change: Change, schema: T.StructType) -> DataFrame:
        """The rows that a change brings."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{change.name}/run={change.run}")

    def commit(self, changes: list[Change], note: str | None = None) -> None:
        """Makes all ``changes`` visible at once."""
        live = self.manifest()
        covered = {(c.name, day) for c in changes if c.column for day in c.days}
        emptied = {c.name for c in changes if c.whole}
        kept = [tuple(row)[1:] for row in live if row.name is not None and (row.name, row.day) not in covered and row.name not in emptied]
        new = [(c.name, c.run, c.column, day, None) for c in changes for day in c.days]
        version = live[0].version + 1
        self._write_manifest([(version, None, None, None, None, note), *((version, *entry) for entry in kept + new)])
