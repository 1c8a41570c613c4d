"""The catalog clean-up: products registered twice are folded into the first one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.operators import merging as mg
from tolvane.session import job_folder
from tolvane.sources.commits import Batch, Commit, latest_commit, publish, read_table
from tolvane.sources.sinks import input_token
from tolvane.sources.tables import table_path

#: Tables that cite products, with the column that does.
CITING = {"measurements": "product_id", "molds": "product_id", "machine_last_product": "last_product_id"}


def merge_state(spark: SparkSession, folder: str) -> Commit:
    """Merge the repeated products of the state in ``folder`` and publish all changed tables at once.

    ``merged_products`` and ``merged_dimensions`` record what went and what took its
    place. A state without repeated products stays as it is.
    """
    base = latest_commit(spark, folder)
    if base is None:
        raise ValueError(f"no state in {folder}")
    products, dimensions = read_table(spark, base, "products"), read_table(spark, base, "dimensions")
    batch = Batch(spark, folder, base)
    merged = batch.append("merged_products", mg.merged_products(products))
    if "merged_products" in base.tables and merged.isEmpty():
        return base
    gathered = batch.replace("gathered_dimensions", mg.gathered_dimensions(dimensions, merged))
    folded = batch.append("merged_dimensions", mg.merged_dimensions(gathered))
    batch.replace("products", products.join(merged, products["id"] == merged["removed_id"], "left_anti"))
    batch.replace("dimensions", mg.dimensions_after_merge(gathered, dimensions.columns))
    for table, column in CITING.items():
        rows = mg.cite_kept(read_table(spark, base, table), merged, column)
        batch.replace(table, mg.cite_kept(rows, folded, "dimension_id") if table == "measurements" else rows)
    return batch.publish(base.through)


def merge_duplicate_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge a folder's repeated products; returns the dimensions left, with those folded into each and its readings.

    The tables of ``root`` stay; the merged ones are written beside the job's commit record.
    """
    folder = f"{job_folder(spark, 'merge_duplicate_products', out)}/{input_token(root)}"
    if latest_commit(spark, folder) is None:
        publish(spark, folder, Commit(0, 0, {name: [table_path(root, name)] for name in ("products", "dimensions", *CITING)}))
    state = merge_state(spark, folder)
    count = lambda table, column, name: read_table(spark, state, table).groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias(name))
    return read_table(spark, state, "dimensions").join(count("merged_dimensions", "kept_id", "_merged"), "id", "left").join(
        count("measurements", "dimension_id", "_readings"), "id", "left").select(
        "id", "product_id", "dimension_name", F.coalesce("_merged", F.lit(0)).alias("merged"), F.coalesce("_readings", F.lit(0)).alias("readings"))
