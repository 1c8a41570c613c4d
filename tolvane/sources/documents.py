"""Uploaded documents: the PDF catalog and admission of uploads.

Only metadata is handled: names, sizes, owners. The PDF bytes are never
read; a directory of real files is listed through Spark's ``binaryFile``
source with the content column pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.functions.text import is_empty, is_pdf_name
from tolvane.operators.ordered import global_rank

DRAWING_LIMIT = 10 * 1024 * 1024
TOLERANCE_TABLE_LIMIT = 50 * 1024 * 1024


def catalog_order() -> list:
    """File name in binary order, then ``seq``."""
    return [F.col("name").asc(), F.col("seq").asc()]


def pdf_files(file_listing: DataFrame) -> DataFrame:
    return file_listing.filter(is_pdf_name(F.col("name")))


def document_catalog(file_listing: DataFrame) -> DataFrame:
    """Every listed file with a PDF name, ranked by name (binary order) then ``seq``."""
    return global_rank(pdf_files(file_listing), catalog_order()).select("seq", "rank", "name", "length")


def list_pdf_files(spark: SparkSession, folder: str) -> DataFrame:
    """``name, path, length`` of the PDF files (any letter case) in a folder, sorted by name.

    A missing folder gives no rows. Only file metadata is scanned.
    """
    schema = "name string, path string, length bigint"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[pP][dD][fF]")
             .option("recursiveFileLookup", "false").load(folder).select("path", "length"))
    return files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "path", "length").orderBy("name")


def screen_documents(file_listing: DataFrame) -> DataFrame:
    """Admit or reject each upload: ``no_file``, ``no_owner``, ``not_pdf``, ``too_large`` or ``ok``.

    Admitted files get a stored name: drawings ``<stem>_<8 hex>.pdf``,
    tolerance tables ``<stem>_<yyyyMMdd_HHmmss>.pdf`` and mold specs
    ``mold_specs_<mold id>_<epoch seconds><ext>``.
    """
    kind, name, length = F.col("kind"), F.col("name"), F.col("length")
    status = (F.when(is_empty(name), F.lit("no_file"))
              .when((kind == F.lit("mold_spec")) & F.col("mold_id").isNull(), F.lit("no_owner"))
              .when(~is_pdf_name(name), F.lit("not_pdf"))
              .when((kind == F.lit("drawing")) & (length > DRAWING_LIMIT), F.lit("too_large"))
              .when((kind == F.lit("tolerance_table")) & (length > TOLERANCE_TABLE_LIMIT), F.lit("too_large"))
              .otherwise(F.lit("ok")))
    ext = F.substring(name, -4, 4)
    stem = F.regexp_replace(F.expr("substring(name, 1, char_length(name) - 4)"), r"[^\w.-]+", "_")
    epoch = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("received_at"))
    stored = (F.when(kind == F.lit("mold_spec"), F.concat(F.lit("mold_specs_"), F.col("mold_id").cast("string"),
                                                          F.lit("_"), epoch.cast("string"), ext))
              .when(kind == F.lit("tolerance_table"),
                    F.concat(stem, F.lit("_"), F.date_format("received_at", "yyyyMMdd_HHmmss"), F.lit(".pdf")))
              .otherwise(F.concat(stem, F.lit("_"), F.substring(F.sha2(F.col("seq").cast("string"), 256), 1, 8),
                                  F.lit(".pdf"))))
    return file_listing.select("seq", "kind", status.alias("status"),
                               F.when(status == F.lit("ok"), stored).alias("stored_name"),
                               "product_id", "mold_id", "slot", "received_at", "name", "length")
