"""A current state made of several tables, kept consistent by commit records.

Parquet has no transaction over several tables. Here a job writes its new
tables to folders of its own and then publishes one small record that names the
folders of every table. Whoever reads the latest record sees one consistent
state; folders that no record names (a job was stopped half-way) are never seen.
One job at a time changes a state.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tolvane.schemas import SCHEMAS
from tolvane.sources.sinks import _fs, is_complete


@dataclass(frozen=True)
class Commit:
    """One consistent set of table versions.

    ``through`` is the highest arrival number taken in, and ``first_ids`` holds
    numbers above which new rows of a table are numbered, so that a row's id does
    not depend on the batch that brings it.
    """

    number: int
    through: int
    tables: dict[str, list[str]]
    first_ids: dict[str, int] = field(default_factory=dict)


def published(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of all records begun in a state's folder, complete or not, in ascending order."""
    fs, path = _fs(spark, f"{folder}/commits")
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(path)) if fs.exists(path) else []


def latest_commit(spark: SparkSession, folder: str) -> Commit | None:
    """The last complete record, or None for a state that has none yet."""
    for number in reversed(published(spark, folder)):
        record = f"{folder}/commits/{number:010d}"
        if is_complete(spark, record):
            return Commit(**json.loads(spark.read.text(record, wholetext=True).first()[0]))
    return None


def publish(spark: SparkSession, folder: str, commit: Commit) -> Commit:
    """Make a set of tables the current one. The record counts from the moment it is complete."""
    commit = replace(commit, number=max(published(spark, folder), default=-1) + 1)
    record = spark.createDataFrame([(json.dumps(asdict(commit)),)], "record string").coalesce(1)
    record.write.mode("errorifexists").text(f"{folder}/commits/{commit.number:010d}")
    return commit


def read_table(spark: SparkSession, commit: Commit, table: str) -> DataFrame:
    """A table as the record names it: the rows of all its folders."""
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(*commit.tables[table])


class Batch:
    """The new tables of one job on top of a commit. Nothing is visible before ``publish``."""

    def __init__(self, spark: SparkSession, folder: str, base: Commit) -> None:
        self._spark, self._folder, self._base = spark, folder, base
        self._own = f"{folder}/batches/{uuid.uuid4().hex}"
        self._tables = dict(base.tables)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a new version of a table; returns the written rows."""
        return self._write(table, rows, [])

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Write rows that join those the table has; returns the written rows alone."""
        return self._write(table, rows, self._tables.get(table, []))

    def _write(self, table: str, rows: DataFrame, kept: list[str]) -> DataFrame:
        path = f"{self._own}/{table}"
        rows.write.mode("errorifexists").parquet(path)
        self._tables[table] = [*kept, path]
        return self._spark.read.schema(rows.schema).parquet(path)

    def publish(self, through: int) -> Commit:
        return publish(self._spark, self._folder, replace(self._base, through=through, tables=self._tables))
