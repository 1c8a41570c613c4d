"""Products registered twice become one, with their dimensions and all that cites them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tolvane.operators.catalog import find_duplicate_products

#: Dimensions of one product that agree in these are one dimension.
SAME_DIMENSION = ("product_id", "dimension_name", "nominal_value", "tolerance_minus", "tolerance_plus")


def merged_products(products: DataFrame) -> DataFrame:
    """``(removed_id, kept_id)`` of every product that repeats one with a lower id."""
    return find_duplicate_products(products).select(F.col("id").alias("removed_id"), F.col("duplicate_of").alias("kept_id"))


def cite_kept(rows: DataFrame, merged: DataFrame, column: str) -> DataFrame:
    """The rows, with ``column`` naming the kept id where it named a removed one."""
    ids = merged.select(F.col("removed_id").alias("_removed"), F.col("kept_id").alias("_kept"))
    changed = rows.join(ids, F.col(column) == F.col("_removed"), "left").withColumn(column, F.coalesce("_kept", column))
    return changed.select(rows.columns)


def gathered_dimensions(dimensions: DataFrame, merged: DataFrame) -> DataFrame:
    """Dimensions under their products after the merge, with ``kept_id``: the lowest id of those that are the same.

    Products that took in no other keep theirs as they are.
    """
    took_in = merged.select(F.col("kept_id").alias("product_id")).distinct().withColumn("_took_in", F.lit(True))
    moved = cite_kept(dimensions, merged, "product_id").join(took_in, "product_id", "left")
    # Untouched dimensions are alone in their group, so no product's own repeats meet.
    alone = F.when(F.col("_took_in").isNull(), F.col("id"))
    return moved.withColumn("_alone", alone).withColumn("kept_id", F.min("id").over(Window.partitionBy(*SAME_DIMENSION, "_alone"))).select(
        *dimensions.columns, "kept_id", F.col("_took_in").isNotNull().alias("took_in"))


def merged_dimensions(gathered: DataFrame) -> DataFrame:
    """``(removed_id, kept_id)`` of every dimension folded into another."""
    return gathered.where("id != kept_id").select(F.col("id").alias("removed_id"), "kept_id")


def dimensions_after_merge(gathered: DataFrame, columns: list[str]) -> DataFrame:
    """The dimensions left. Where names of different dimensions now clash, all but the lowest id carry their id in the name."""
    first = F.min("id").over(Window.partitionBy("product_id", "dimension_name"))
    clash = F.col("took_in") & (F.col("id") != F.col("_first"))
    return gathered.where("id = kept_id").withColumn("_first", first).withColumn(
        "dimension_name", F.when(clash, F.concat("dimension_name", F.lit(" #"), F.col("id"))).otherwise(F.col("dimension_name"))).select(columns)
