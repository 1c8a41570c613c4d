"""Streaming scans of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tolvane.schemas import SCHEMAS
from tolvane.sources.sinks import path_exists


def stream_table(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over ``<root>/<table>.parquet``: a folder of files, or one file inside ``root``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{root.rstrip('/')}/{table}.parquet"
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, path) and fs.getFileStatus(hp).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)
