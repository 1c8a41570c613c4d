"""Verdicts for readings arriving on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.functions.tolerance import in_tolerance
from tolvane.session import job_folder
from tolvane.sources.sinks import path_token
from tolvane.sources.tables import tables
from tolvane.streaming.sources import stream_table


def judge_stream(readings: DataFrame, dimensions: DataFrame, products: DataFrame) -> DataFrame:
    """Stream-static inner joins to the spec and product name, then the verdict."""
    spec = dimensions.select(F.col("id").alias("dimension_id"), "dimension_name", "nominal_value",
                             "tolerance_minus", "tolerance_plus")
    prods = products.select(F.col("id").alias("product_id"), "product_name")
    return readings.join(spec, "dimension_id").join(prods, "product_id").select(
        "id", "product_name", "dimension_name", "measured_value", in_tolerance().alias("in_tolerance"))


def stream_tolerance_check(spark: SparkSession, root: str, out: str | None = None,
                           source_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge the readings stream of ``source_root`` (default ``root``) into a file sink; return the sink.

    The file sink commits each micro-batch through its metadata log, so the
    sink holds every joined reading exactly once across restarts.
    """
    t = tables(spark, root)
    folder = job_folder(spark, "stream_tolerance_check", out) + "/" + path_token(root, source_root or root)
    readings = stream_table(spark, source_root or root, "measurements", max_files_per_trigger)
    q = (judge_stream(readings, t.dimensions, t.products).writeStream.format("parquet")
         .option("path", folder + "/sink").option("checkpointLocation", folder + "/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(folder + "/sink")
