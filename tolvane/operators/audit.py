"""Checks over whole tables: row counts and references that point nowhere."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, duplicates included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing_parent(child: DataFrame, fk: str, parent: DataFrame, name: str) -> DataFrame:
    ids = parent.select(F.col("id").alias("_pid")).distinct()
    rows = child.select(fk).join(ids, F.col(fk) == F.col("_pid"), "left_anti")
    return rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("check_name"), "rows")


def orphan_audit(measurements: DataFrame, dimensions: DataFrame, products: DataFrame, molds: DataFrame,
                 rework: DataFrame, maintenance: DataFrame, problems: DataFrame,
                 assignments: DataFrame) -> DataFrame:
    """Rows whose parent is missing or mismatched, one row per kind of reference.

    The three reading checks share one pass over ``measurements``: two left
    joins and a single aggregate.
    """
    prod_ids = products.select(F.col("id").alias("_p")).distinct()
    dims = dimensions.select(F.col("id").alias("_d"), F.col("product_id").alias("_dp"))
    r = (measurements.select("product_id", "dimension_id")
         .join(prod_ids, F.col("product_id") == F.col("_p"), "left")
         .join(dims, F.col("dimension_id") == F.col("_d"), "left"))
    readings = r.agg(
        F.count_if(F.col("_p").isNull()).alias("reading_without_product"),
        F.count_if(F.col("_d").isNull()).alias("reading_without_dimension"),
        F.count_if(F.col("_d").isNotNull() & ~F.col("_dp").eqNullSafe(F.col("product_id"))).alias(
            "reading_foreign_dimension"),
    )
    reading_rows = readings.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).alias("rows")) for c in readings.columns])).alias("x")
    ).select("x.*")
    parts = [
        reading_rows,
        _missing_parent(dimensions, "product_id", products, "dimension_without_product"),
        _missing_parent(molds, "product_id", products, "mold_without_product"),
        _missing_parent(rework, "mold_id", molds, "rework_without_mold"),
        _missing_parent(maintenance, "mold_id", molds, "maintenance_without_mold"),
        _missing_parent(problems, "mold_id", molds, "problem_without_mold"),
        _missing_parent(assignments, "mold_id", molds, "assignment_without_mold"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
