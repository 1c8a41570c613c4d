"""The catalog job: waiting product, dimension and document requests applied in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.operators import catalog_log as log
from tolvane.session import job_folder, work_root
from tolvane.sources.commits import Batch, Commit, latest_commit, publish, read_table
from tolvane.sources.sinks import input_token
from tolvane.sources.tables import table_path, tables

STATE = ("products", "dimensions", "measurements", "molds")
NOTHING_YET = -(1 << 63)


def current_products(spark: SparkSession, root: str) -> DataFrame:
    """The product list as it stands after the waiting requests, with the number of each product's dimensions. Writes nothing."""
    t = tables(spark, root)
    work_root(spark)
    done = log.judge_requests(t.catalog_requests, t.products, t.dimensions, t.molds).where("status = 'ok'").checkpoint()
    counts = log.dimensions_after(done, t.dimensions).groupBy(F.col("product_id").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    return log.products_after(done, t.products).join(counts, "id", "left").select(
        "id", "added_seq", "product_name", "drawing_number", "drawing_path", "drawing_path_2", "comments",
        F.coalesce("_n", F.lit(0)).alias("dimensions"))


def open_catalog(spark: SparkSession, root: str, folder: str) -> Commit:
    """The catalog state kept in ``folder``; a new one starts from the tables of ``root``.

    New products and molds are numbered above every id that a table or a request
    names: a reused product id would take over what a deleted product left behind.
    """
    known = latest_commit(spark, folder)
    if known:
        return known
    t = tables(spark, root)
    cited = {"products": [(t.products, "id"), *((x, "product_id") for x in (t.dimensions, t.measurements, t.molds, t.catalog_requests))],
             "dimensions": [(t.dimensions, "id"), (t.measurements, "dimension_id"), (t.catalog_requests, "dimension_id")],
             "molds": [(t.molds, "id"), (t.catalog_requests, "mold_id"), (t.rework_history, "mold_id"),
                       (t.maintenance_schedule, "mold_id"), (t.mold_problems, "mold_id")]}
    first = {name: max(int(rows.agg(F.max(c)).first()[0] or 0) for rows, c in of) for name, of in cited.items()}
    return publish(spark, folder, Commit(0, NOTHING_YET, {name: [table_path(root, name)] for name in STATE}, first))


def take_in_requests(spark: SparkSession, folder: str, requests: DataFrame, through: int) -> Commit:
    """Apply the requests that arrived up to ``through`` and were not applied before, on the state in ``folder``.

    Writes products, dimensions, molds, the readings that stay, and the outcome of every request.
    """
    base = latest_commit(spark, folder)
    if base is None:
        raise ValueError(f"no catalog state in {folder}")
    if through <= base.through:
        return base
    products, dimensions, measurements, molds = (read_table(spark, base, name) for name in STATE)
    waiting = requests.where((F.col("seq") > base.through) & (F.col("seq") <= through))
    batch = Batch(spark, folder, base)
    judged = batch.replace("judged_requests", log.judge_requests(waiting, products, dimensions, molds))
    done = judged.where("status = 'ok'")

    gone = batch.replace("removed_dimensions", log.removed_dimensions(done, dimensions))
    removed = measurements.groupBy("dimension_id").agg(F.count(F.lit(1)).alias("_n")).join(gone, "dimension_id").groupBy("seq").agg(
        F.sum("_n").alias("readings_removed"))
    batch.append("request_outcomes", judged.join(removed, "seq", "left").select(
        "seq", "action", "status", F.coalesce("readings_removed", F.lit(0)).alias("readings_removed")))
    if not gone.isEmpty():
        batch.replace("measurements", measurements.join(gone, "dimension_id", "left_anti").select(measurements.columns))
    batch.replace("products", log.numbered(log.products_after(done, products), base.first_ids["products"]))
    batch.replace("dimensions", log.numbered(log.dimensions_after(done, dimensions), base.first_ids["dimensions"]))
    batch.replace("molds", log.molds_after(done, molds, base.first_ids["products"], base.first_ids["molds"]))
    return batch.publish(through)


def apply_catalog_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply a folder's waiting requests; returns the outcome of each and the number of readings it removed.

    Run again on the same input, it finds all requests applied and only reads.
    """
    folder = f"{job_folder(spark, 'apply_catalog_requests', out)}/{input_token(root)}"
    state, t = open_catalog(spark, root, folder), tables(spark, root)
    last = t.catalog_requests.agg(F.max("seq")).first()[0]
    if last is None:
        return spark.createDataFrame([], "seq long, action string, status string, readings_removed long")
    state = take_in_requests(spark, folder, t.catalog_requests, last)
    return read_table(spark, state, "request_outcomes")
