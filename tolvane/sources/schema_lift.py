"""Lifting older extracts of the readings table to the current layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolvane.schemas import COLUMN_DEFAULTS, SCHEMAS


def conform_schema(df: DataFrame, table: str = "measurements") -> DataFrame:
    """Rename the old machine column, add missing columns with defaults, fix column order and types.

    For readings: ``batch_number`` becomes ``machine_number`` when only the
    old name exists and is dropped otherwise; a missing ``date_only`` is
    false and any other missing column NULL. Present values are unchanged.
    """
    cols = set(df.columns)
    if table == "measurements" and "batch_number" in cols:
        if "machine_number" in cols:
            df = df.drop("batch_number")
        else:
            df = df.withColumnRenamed("batch_number", "machine_number")
        cols = set(df.columns)
    defaults = COLUMN_DEFAULTS.get(table, {})
    out = []
    for field in SCHEMAS[table].fields:
        if field.name in cols:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*out)
