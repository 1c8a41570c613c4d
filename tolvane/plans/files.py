"""Table loading, schema lifting, snapshots and document jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.operators import documents as docs
from tolvane.operators.paging import paginate
from tolvane.session import job_folder
from tolvane.sources import documents as srcdocs
from tolvane.sources.schema_lift import conform_schema as lift
from tolvane.sources.sinks import append_readings, input_token, write_snapshot
from tolvane.sources.tables import load_domain_tables as load_all, table_path, tables


def load_domain_tables(spark: SparkSession, root: str, out: str | None = None, token: str = "load") -> DataFrame:
    """Typed load of every table: the intake report, with NULL-key rows quarantined per table."""
    from tolvane.schemas import ARRIVAL_LOGS, DOMAIN_TABLES
    from tolvane.sources.tables import load_table, null_keys

    folder = job_folder(spark, "load_domain_tables", out) + "/" + input_token(root)
    for name in DOMAIN_TABLES + ARRIVAL_LOGS:
        write_snapshot(null_keys(load_table(spark, root, name), name), folder + "/quarantine", name, token)
    return load_all(spark, root)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """The readings of an extract of any age, read with the schema of its own files, in the current layout."""
    return lift(spark.read.parquet(table_path(root, "measurements")), "measurements")


def snapshot_tables(spark: SparkSession, root: str, out: str | None = None, token: str = "snapshot") -> DataFrame:
    """Persist readings into a month-partitioned store and molds as a new snapshot; rows per month."""
    t = tables(spark, root)
    folder = job_folder(spark, "snapshot_tables", out) + "/" + input_token(root)
    store = folder + "/measurements"
    append_readings(t.measurements, store)
    write_snapshot(t.molds, folder, "molds", token)
    written = spark.read.parquet(store)
    return written.groupBy("month").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("month").cast("date").alias("month"), "rows")


def document_catalog(spark: SparkSession, root: str) -> DataFrame:
    return srcdocs.document_catalog(tables(spark, root).file_listing)


def documents_page(spark: SparkSession, root: str, page: int = 1, per_page: int = 50) -> DataFrame:
    files = srcdocs.pdf_files(tables(spark, root).file_listing)
    return paginate(files, srcdocs.catalog_order(), page, per_page).select("seq", "rank", "name")


def screen_documents(spark: SparkSession, root: str) -> DataFrame:
    return srcdocs.screen_documents(tables(spark, root).file_listing).select("seq", "kind", "status", "stored_name")


def link_documents(spark: SparkSession, root: str, out: str | None = None, token: str = "uploads") -> DataFrame:
    """Links of admitted uploads; writes new products and molds snapshots and the rejected uploads."""
    t = tables(spark, root)
    res = docs.link_documents(t.file_listing, t.products, t.molds)
    folder = job_folder(spark, "link_documents", out) + "/" + input_token(root)
    links_path = write_snapshot(res["links"], folder, "links", token)
    for name in ("rejected", "products", "molds"):
        write_snapshot(res[name], folder, name, token)
    return spark.read.parquet(links_path)




# Reference SQL (DuckDB dialect), used by the tests.
_PDF = "name <> '' AND lower(right(name, 4)) = '.pdf'"

DOCUMENT_CATALOG_SQL = f"""
SELECT seq, row_number() OVER (ORDER BY name, seq) AS rank, name, length FROM file_listing WHERE {_PDF}
"""

DOCUMENTS_PAGE_SQL = f"""
SELECT seq, rank, name FROM ({DOCUMENT_CATALOG_SQL}) WHERE rank BETWEEN 1 AND 50
"""

CONFORM_SCHEMA_SQL = """
SELECT id, product_id, dimension_id, measured_value, measurement_date, machine_number, count, inspector, shift,
       submission_id, date_only FROM measurements
"""

LOAD_DOMAIN_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE {k} IS NULL) AS null_key_rows, "
    f"count(*) - count(*) FILTER (WHERE {k} IS NULL) - count(DISTINCT {k}) AS repeated_key_rows FROM {t}"
    for t, k in (("products", "id"), ("dimensions", "id"), ("measurements", "id"), ("molds", "id"),
                 ("rework_history", "id"), ("maintenance_schedule", "id"), ("mold_problems", "id"),
                 ("machine_last_product", "machine_number"), ("machine_mold_assignments", "id"),
                 ("submissions", "seq"), ("mold_requests", "seq"), ("file_listing", "seq")))
