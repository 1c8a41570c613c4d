"""Sources and sinks: PDF listing, legacy extracts, snapshots and the readings store."""

import datetime as dt
import os

from pyspark.sql import functions as F
from tolvane.schemas import LEGACY_MEASUREMENTS
from tolvane.sources.documents import list_pdf_files
from tolvane.sources.schema_lift import conform_schema
from tolvane.sources.sinks import append_readings, complete_versions, write_snapshot
from tolvane.sources.tables import load_domain_tables


def test_pdf_listing_any_case_and_missing_folder(spark, scratch):
    # Made-up files for the test; the bytes are never parsed.
    for name, size in (("b.PDF", 3), ("a.pdf", 2), ("c.docx", 4), ("d.pdf.exe", 5)):
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(b"x" * size)
    got = [(r.name, r.length) for r in list_pdf_files(spark, scratch).collect()]
    assert got == [("a.pdf", 2), ("b.PDF", 3)]
    assert list_pdf_files(spark, os.path.join(scratch, "absent")).count() == 0


def test_legacy_extract_is_lifted(spark):
    rows = [(1, 1, 1, 1.5, dt.datetime(2023, 1, 2), "Batch 7", "qc1")]
    out = conform_schema(spark.createDataFrame(rows, LEGACY_MEASUREMENTS))
    r = out.first()
    assert out.columns[5] == "machine_number" and r.machine_number == "Batch 7"
    assert r.date_only is False and r["count"] is None and r.submission_id is None


def test_snapshots_and_store_are_idempotent(spark, scratch):
    df = spark.range(5).select(F.col("id"), F.lit(dt.datetime(2024, 3, 5)).alias("measurement_date"))
    p1 = write_snapshot(df, scratch, "t", "1")
    p2 = write_snapshot(df, scratch, "t", "1")
    assert p1 == p2 and [v for v, _ in complete_versions(spark, scratch, "t")] == ["1"]
    append_readings(df, scratch + "/store")
    append_readings(df, scratch + "/store")
    store = spark.read.parquet(scratch + "/store")
    assert store.count() == 5 and "month" in store.columns


def test_load_report_counts_replays(spark, sf001):
    rows = {r.table_name: r for r in load_domain_tables(spark, sf001).collect()}
    assert rows["products"].repeated_key_rows == 0
    assert rows["submissions"].row_count >= rows["submissions"].repeated_key_rows > 0


def test_an_append_writes_a_bounded_number_of_readings_in_a_task(spark, scratch, monkeypatch):
    from tolvane.sources import sinks

    monkeypatch.setattr(sinks, "ROWS_PER_TASK", 100)
    rows = spark.range(0, 2000, 1, 1).selectExpr("id", "timestamp_ntz'2024-01-15' + make_interval(0, int(id % 3)) measurement_date")
    append_readings(rows, scratch + "/bounded")
    files = spark.read.parquet(scratch + "/bounded").selectExpr("input_file_name() f").groupBy("f").count().collect()
    assert sum(r["count"] for r in files) == 2000 and max(r["count"] for r in files) < 400
