"""The nightly job: waiting forms taken in, then the quality report over stored and new readings together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.operators import intake as it
from tolvane.operators.inspection import filter_period, judged
from tolvane.plans.intake import READING_COLUMNS
from tolvane.session import job_folder
from tolvane.sources.commits import Batch, Commit, latest_commit, publish, read_table
from tolvane.sources.sinks import input_token
from tolvane.sources.tables import table_path, tables

START, END = "2024-10-01", "2025-03-31"
NOTHING_YET = -(1 << 63)


def report_totals(measurements: DataFrame, dimensions: DataFrame, start: str, end: str) -> DataFrame:
    """Judged readings of a period by product and machine. Totals of several sets of readings add up."""
    rows = judged(filter_period(measurements, start, end), dimensions)
    return rows.groupBy("product_id", "machine_number").agg(
        F.count(F.lit(1)).alias("readings"), F.lit(0).cast("long").alias("new_readings"), F.count_if(~F.col("in_tolerance")).alias("out_count"))


def quality_report(totals: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product. Each machine has one row of totals, so machines are counted without their readings."""
    named = ~F.coalesce(F.col("machine_number") == "", F.lit(True))
    out = totals.groupBy("product_id").agg(
        *(F.sum(c).alias(c) for c in ("readings", "new_readings", "out_count")), F.count_if(named).alias("machines"))
    names = products.select(F.col("id").alias("product_id"), "product_name")
    return out.join(names, "product_id", "left").select(
        "product_id", "product_name", "readings", "new_readings", "out_count", (F.col("out_count") / F.col("readings")).alias("out_rate"), "machines")


def add_to_report(spark: SparkSession, folder: str, root: str, submissions: DataFrame, through: int, start: str = START, end: str = END) -> Commit:
    """Take in the forms that arrived up to ``through`` and add their readings to the report's totals.

    The stored readings are judged once, when the state is new. Later runs judge
    the readings that they bring, whatever day these were entered for.
    """
    base, t = latest_commit(spark, folder), tables(spark, root)
    if base is None:
        first = Commit(0, NOTHING_YET, {"measurements": [table_path(root, "measurements")]}, {"measurements": it.highest_id(t.measurements)})
        opening = Batch(spark, folder, first)
        opening.replace("report_totals", report_totals(t.measurements, t.dimensions, start, end))
        base = opening.publish(NOTHING_YET)
    if "report" in base.tables and through <= base.through:
        return base
    measurements, batch = read_table(spark, base, "measurements"), Batch(spark, folder, base)
    valid = batch.replace("valid_forms", it.validate_submissions(
        submissions.where((F.col("seq") > base.through) & (F.col("seq") <= through))))
    guard = it.guard_duplicates(valid, it.near_history(measurements, valid)).select("seq", "accepted")
    decided = batch.replace("decided_forms", valid.join(guard, "seq", "left"))
    batch.append("rejected_forms", decided.where("accepted is not true").withColumn("reason", F.coalesce("reason", F.lit("duplicate"))).drop(
        "valid", "accepted"))
    readings = it.reading_ids(it.explode_readings(decided.withColumn("valid", F.coalesce("accepted", F.lit(False)))), base.first_ids["measurements"])
    new = batch.append("measurements", readings.withColumn("date_only", F.lit(False)).select(READING_COLUMNS))

    added = report_totals(new, t.dimensions, start, end).withColumn("new_readings", F.col("readings"))
    totals = batch.replace("report_totals", read_table(spark, base, "report_totals").unionByName(added).groupBy(
        "product_id", "machine_number").agg(*(F.sum(c).alias(c) for c in ("readings", "new_readings", "out_count"))))
    batch.replace("report", quality_report(totals, t.products))
    return batch.publish(max(through, base.through))


def intake_to_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Take in a folder's waiting forms and report on all readings of the period. Run again, it gives the same report."""
    folder = f"{job_folder(spark, 'intake_to_report', out)}/{input_token(root)}"
    forms = tables(spark, root).submissions
    last = forms.agg(F.max("seq")).first()[0]
    state = add_to_report(spark, folder, root, forms, NOTHING_YET if last is None else last)
    return read_table(spark, state, "report")
