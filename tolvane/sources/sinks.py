"""Writing results: an append-only readings store and versioned table snapshots.

Parquet has no multi-table transaction, so the layout is built for safe
reruns instead:

* readings are appended to a store partitioned by calendar month, and an
  append skips ids already present, so rerunning a batch adds nothing;
* every other table is written as a new snapshot folder
  ``<table>/v=<version>``; a folder being read is never overwritten, and a
  completed snapshot (one with ``_SUCCESS``) is not written again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.functions.dates import month_start

#: Readings that one task of an append sorts and writes.
ROWS_PER_TASK = 500_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, folder.rstrip("/") + "/_SUCCESS")


def path_token(*parts: str) -> str:
    """A short stable name for a place, for streams that go on when files arrive there."""
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:12]


def input_token(root: str, *parts: str) -> str:
    """A short name for a folder's present files and a job's other arguments.

    It covers each file's path, length and time of change, so changed input gets
    new output and unchanged input finds what an earlier run wrote.
    """
    fs, p = _fs(SparkSession.active(), root)
    files = []
    found = fs.listFiles(p, True)
    while found.hasNext():
        f = found.next()
        files.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return path_token(root, *parts, *sorted(files))


def write_snapshot(df: DataFrame, folder: str, table: str, version: str) -> str:
    """Write ``df`` as ``<folder>/<table>/v=<version>`` unless that snapshot is already complete.

    A leftover incomplete folder from an interrupted run is not touched; the
    snapshot goes to the next free ``v=<version>-r<n>`` instead.
    """
    spark = df.sparkSession
    base = f"{folder.rstrip('/')}/{table}/v={version}"
    target, n = base, 0
    while path_exists(spark, target):
        if is_complete(spark, target):
            return target
        n += 1
        target = f"{base}-r{n}"
    df.write.mode("errorifexists").parquet(target)
    return target


def latest_snapshot(spark: SparkSession, folder: str, table: str, version: str) -> str:
    """Path of the completed snapshot of ``version`` (the first complete attempt)."""
    base = f"{folder.rstrip('/')}/{table}/v={version}"
    target, n = base, 0
    while path_exists(spark, target):
        if is_complete(spark, target):
            return target
        n += 1
        target = f"{base}-r{n}"
    raise FileNotFoundError(base)


def complete_versions(spark: SparkSession, folder: str, table: str) -> list[tuple[str, str]]:
    """``(version, path)`` of every completed snapshot of a table, first complete attempt per version."""
    fs, p = _fs(spark, f"{folder.rstrip('/')}/{table}")
    if not fs.exists(p):
        return []
    found: dict[str, str] = {}
    for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("v=")):
            continue
        version = name[2:].split("-r")[0]
        path = st.getPath().toString()
        if version not in found and is_complete(spark, path):
            found[version] = path
    return sorted(found.items())


def append_readings(readings: DataFrame, store: str) -> None:
    """Append readings to ``store`` partitioned by month, skipping ids the store already holds."""
    spark = readings.sparkSession
    rows = readings.withColumn("month", month_start(F.col("measurement_date")))
    if path_exists(spark, store):
        held = spark.read.parquet(store).select("id")
        rows = rows.join(held, "id", "left_anti")
    # The writer sorts what a task has by month, so a task gets a bounded run of rows from one month or a few.
    tasks = readings.count() // ROWS_PER_TASK + 1
    rows.repartitionByRange(tasks, "month", "id").write.mode("append").partitionBy("month").parquet(store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store)


def write_json_documents(df: DataFrame, folder: str) -> None:
    """One JSON document per row, as JSON-lines files."""
    df.write.mode("errorifexists").json(folder)
