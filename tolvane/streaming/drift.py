"""Drift alarms kept current while readings arrive, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tolvane.operators.drift import drift_alarms, reading_sides
from tolvane.operators.ordered import order_bucket_width
from tolvane.session import job_folder
from tolvane.sources.sinks import complete_versions, path_token, write_snapshot
from tolvane.sources.tables import tables
from tolvane.streaming.sources import stream_table

ALARMS = "id long, dimension_id long, side string, first_id long, measurement_date timestamp_ntz"


class DriftStream:
    """The sides of all readings so far, one snapshot per batch, and the alarm table after each batch.

    A late reading can break a run or complete one, so the alarms of every
    dimension that a batch touches are found anew; all others are carried over.
    """

    def __init__(self, spark: SparkSession, dimensions: DataFrame, folder: str) -> None:
        self.spark, self.dimensions, self.folder = spark, dimensions, folder

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:010d}"
        if version in dict(complete_versions(self.spark, self.folder, "alarms")):
            return
        write_snapshot(reading_sides(batch, self.dimensions), self.folder, "sides", version)
        sides = {v: p for v, p in complete_versions(self.spark, self.folder, "sides") if v <= version}
        touched = self.spark.read.parquet(sides[version]).select("dimension_id").distinct()
        rows = self.spark.read.parquet(*sides.values()).join(touched, "dimension_id", "left_semi")
        alarms = drift_alarms(rows, order_bucket_width(rows, "id"))
        write_snapshot(alarms.unionByName(self.alarms(version).join(touched, "dimension_id", "left_anti")), self.folder, "alarms", version)

    def alarms(self, before: str = "~") -> DataFrame:
        """The alarm table of the last batch before ``before``."""
        done = [p for v, p in complete_versions(self.spark, self.folder, "alarms") if v < before]
        return self.spark.read.schema(ALARMS).parquet(done[-1]) if done else self.spark.createDataFrame([], ALARMS)


def stream_drift_alarms(spark: SparkSession, root: str, out: str | None = None, source_root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the readings stream of ``source_root`` (default ``root``) and return the alarms as they stand."""
    source = source_root or root
    folder = f"{job_folder(spark, 'stream_drift_alarms', out)}/{path_token(root, source)}"
    state = DriftStream(spark, tables(spark, root).dimensions, folder)
    query = (stream_table(spark, source, "measurements", max_files_per_trigger).writeStream.foreachBatch(state.process)
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return state.alarms()
