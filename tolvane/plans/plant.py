"""The daily run: waiting forms and mold requests taken in, batch by batch, on a state that is kept.

The state is a set of tables named by commit records. Each batch starts from
the tables that the one before it left, and takes what arrived after it. Rows
are numbered by arrival, so the tables come out the same wherever the logs are
cut, and a batch that was taken in already changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.operators import cycles as cyc, intake as it, molds as md, service as sv
from tolvane.plans.intake import READING_COLUMNS
from tolvane.session import job_folder
from tolvane.sources.commits import Batch, Commit, latest_commit, publish, read_table
from tolvane.sources.sinks import input_token
from tolvane.sources.tables import table_path, tables

#: The tables of the state, and the request column that cites their rows.
STATE = {"measurements": None, "molds": None, "rework_history": "rework_id", "maintenance_schedule": "maintenance_id",
         "mold_problems": "problem_id", "machine_last_product": None, "machine_mold_assignments": None}
NOTHING_YET = -(1 << 63)


def open_state(spark: SparkSession, root: str, folder: str) -> Commit:
    """The current state kept in ``folder``; a new one starts from the tables of ``root``.

    New rows are numbered above every id that a table or a waiting request
    names, so that no request can meet a row that came after it was written.
    """
    known = latest_commit(spark, folder)
    if known:
        return known
    t, first = tables(spark, root), {}
    for table, cited in STATE.items():
        if "id" in t.get(table).columns:
            highest = [t.get(table).agg(F.max("id")), *([t.mold_requests.agg(F.max(cited))] if cited else [])]
            first[table] = max(int(h.first()[0] or 0) for h in highest)
    return publish(spark, folder, Commit(0, NOTHING_YET, {name: [table_path(root, name)] for name in STATE}, first))


def take_in(spark: SparkSession, folder: str, submissions: DataFrame, mold_requests: DataFrame, through: int) -> Commit:
    """Take in all forms and mold requests that arrived up to ``through`` and were not taken in before.

    Writes accepted readings, the current molds, service records, machine state
    and assignments, and the outcome of every form and request with its reason.
    """
    base = latest_commit(spark, folder)
    if base is None:
        raise ValueError(f"no state in {folder}")
    if through <= base.through:
        return base
    now = {name: read_table(spark, base, name) for name in STATE}
    forms, requests = (log.where((F.col("seq") > base.through) & (F.col("seq") <= through)) for log in (submissions, mold_requests))
    batch = Batch(spark, folder, base)

    valid = batch.replace("valid_forms", it.validate_submissions(forms))
    guard = it.guard_duplicates(valid, it.near_history(now["measurements"], valid)).select("seq", "accepted")
    reason = F.when(F.col("valid") & ~F.col("accepted"), F.lit("duplicate")).otherwise(F.col("reason"))
    judged = batch.append("form_outcomes", valid.join(guard, "seq", "left").withColumn("reason", reason).drop("valid"))
    judged = judged.withColumn("valid", F.col("reason").isNull())
    accepted = it.accepted_forms(judged, judged.select("seq", F.col("valid").alias("accepted")))
    readings = it.reading_ids(it.explode_readings(judged), base.first_ids["measurements"])
    last_ids = readings.select("seq", "id")
    batch.append("measurements", readings.withColumn("date_only", F.lit(False)).select(READING_COLUMNS))

    credits = it.changeover_credits(accepted, now["molds"], now["machine_last_product"])
    resets = cyc.mold_resets(requests, now["maintenance_schedule"])
    cycles = cyc.recompute_mold_cycles(now["molds"], credits, resets)
    batch.replace("molds", sv.updated_molds(now["molds"], requests, now["maintenance_schedule"], cycles))
    batch.replace("machine_last_product", it.machine_state(accepted, last_ids, now["machine_last_product"]))
    batch.replace("machine_mold_assignments", it.machine_assignments(
        accepted, now["molds"], now["machine_mold_assignments"], base.first_ids["machine_mold_assignments"]))

    batch.append("request_outcomes", sv.request_status(requests, now["maintenance_schedule"], now["mold_problems"]))
    records = sv.service_records(requests, now["rework_history"], now["maintenance_schedule"], now["mold_problems"], base.first_ids)
    for table, rows in records.items():
        batch.replace(table, rows)
    return batch.publish(through)


def plant_overview(spark: SparkSession, state: Commit) -> DataFrame:
    """Every mold of a state with its counter, maintenance status, number of problems and machines it runs on."""
    molds = read_table(spark, state, "molds").withColumn("maintenance_status", md.status_of(md.remaining()))
    problems = read_table(spark, state, "mold_problems").groupBy("mold_id").agg(F.count(F.lit(1)).alias("_problems"))
    machines = read_table(spark, state, "machine_mold_assignments").where("status = 'active'").groupBy("mold_id").agg(
        F.count_distinct("machine_number").alias("_machines"))
    for counts in (problems, machines):
        molds = molds.join(counts, molds["id"] == counts["mold_id"], "left").drop("mold_id")
    return molds.select(
        "id", "total_cycles", "maintenance_threshold", "maintenance_status", "comment", "last_maintenance_date",
        F.coalesce("_problems", F.lit(0)).alias("problems"), F.coalesce("_machines", F.lit(0)).alias("machines"))


def update_plant_state(spark: SparkSession, root: str, out: str | None = None, batches: int = 3) -> DataFrame:
    """Take in the waiting logs of a folder in several batches of like size; returns the plant as it then is.

    Run again on the same input, it finds all batches taken in and only reads.
    """
    folder = f"{job_folder(spark, 'update_plant_state', out)}/{input_token(root)}"
    state, t = open_state(spark, root, folder), tables(spark, root)
    arrived = t.submissions.select("seq").unionByName(t.mold_requests.select("seq"))
    shares = [n / batches for n in range(1, batches)]
    cuts = arrived.agg(F.max("seq"), *([F.percentile_approx("seq", shares)] if shares else [])).first()
    for through in [*(cuts[1] or [] if shares else []), cuts[0]]:
        if through is not None:
            state = take_in(spark, folder, t.submissions, t.mold_requests, through)
    return plant_overview(spark, state)
