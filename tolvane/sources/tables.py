"""Typed scans of the shop's tables.

Every read passes the declared schema, so a file whose column types disagree
fails at scan time instead of being silently reinterpreted. Filters and
projections applied later reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.schemas import ARRIVAL_LOGS, DOMAIN_TABLES, SCHEMAS

_EXTENSIONS = {"parquet": "parquet", "csv": "csv", "json": "json", "orc": "orc"}


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{table}.{_EXTENSIONS.get(fmt, fmt)}"


def load_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table from ``<root>/<table>.<fmt>`` with its declared schema."""
    schema = SCHEMAS[table]
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "FAILFAST")
    elif fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    return reader.load(table_path(root, table, fmt))


@dataclass
class Tables:
    """Lazy handles on every table of one data folder."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def __getattr__(self, table: str) -> DataFrame:
        if table in SCHEMAS:
            return load_table(self.spark, self.root, table, self.fmt)
        raise AttributeError(table)

    def get(self, table: str) -> DataFrame:
        return load_table(self.spark, self.root, table, self.fmt)


def tables(spark: SparkSession, root: str, fmt: str = "parquet") -> Tables:
    return Tables(spark, root, fmt)


def key_column(table: str) -> str:
    """The first declared column, which identifies a row (or an arrival, for logs)."""
    return SCHEMAS[table].fields[0].name


def with_key(df: DataFrame, table: str) -> DataFrame:
    """Rows whose key is present; rows with a NULL key are quarantined by ``null_keys``."""
    return df.filter(F.col(key_column(table)).isNotNull())


def null_keys(df: DataFrame, table: str) -> DataFrame:
    return df.filter(F.col(key_column(table)).isNull())


def intake_report(df: DataFrame, table: str) -> DataFrame:
    """One row of load figures for a table: rows, NULL keys and repeated keys.

    ``repeated_key_rows`` counts rows beyond the first for each non-NULL key,
    which in the arrival logs are replayed messages.
    """
    key = F.col(key_column(table))
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(key.isNull()).alias("null_key_rows"),
        F.count_distinct(key).alias("distinct_keys"),
    ).select(
        F.lit(table).alias("table_name"),
        "row_count",
        "null_key_rows",
        (F.col("row_count") - F.col("null_key_rows") - F.col("distinct_keys")).alias("repeated_key_rows"),
    )


def check_schema(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> None:
    """Fail, naming table and column, if files that carry types lack a declared column or have another type for it."""
    if fmt not in ("parquet", "orc"):
        return
    found = {f.name: f.dataType for f in spark.read.format(fmt).load(table_path(root, table, fmt)).schema.fields}
    for field in SCHEMAS[table].fields:
        if field.name not in found:
            raise ValueError(f"table {table} has no column {field.name}")
        if found[field.name].simpleString() != field.dataType.simpleString():
            raise ValueError(f"column {field.name} of table {table} is {found[field.name].simpleString()}, "
                             f"not {field.dataType.simpleString()}")


def load_domain_tables(spark: SparkSession, root: str, fmt: str = "parquet",
                       names: tuple[str, ...] = DOMAIN_TABLES + ARRIVAL_LOGS) -> DataFrame:
    """Typed load of every table with one intake-report row per table."""
    for t in names:
        check_schema(spark, root, t, fmt)
    reports = [intake_report(load_table(spark, root, t, fmt), t) for t in names]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def first_arrival(log: DataFrame) -> DataFrame:
    """One row per ``seq`` of an arrival log.

    Replays of a message carry the same ``seq`` and the same content, so any
    representative will do; ``dropDuplicates`` keeps the choice map-side
    combinable instead of collecting a group.
    """
    return log.filter(F.col("seq").isNotNull()).dropDuplicates(["seq"])


def empty_text(c: Column) -> Column:
    """NULL or the empty string."""
    return c.isNull() | (c == F.lit(""))
