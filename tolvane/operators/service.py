"""Mold service requests: rework, maintenance, thresholds, problems and comments.

The request log (``mold_requests``) is taken once per ``seq`` and applied in
arrival order. Where several requests target one record, the highest
``seq`` wins. Each operator returns one outcome row per request or per
affected record, and the tables to persist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolvane.functions.dates import parse_loose_date
from tolvane.functions.numbers import parse_decimal, parse_positive_integer
from tolvane.functions.text import is_empty, strip_ws
from tolvane.operators.cycles import mold_resets, recompute_mold_cycles
from tolvane.sources.tables import first_arrival


def requests(mold_requests: DataFrame, action: str | None = None) -> DataFrame:
    req = first_arrival(mold_requests)
    return req if action is None else req.filter(F.col("action") == F.lit(action))


def record_rework(mold_requests: DataFrame) -> DataFrame:
    """One row per rework request; accepted ones get a parsed cost (0 when absent or unparsable)."""
    req = requests(mold_requests, "add_rework")
    missing = F.col("mold_id").isNull() | is_empty(F.col("kind")) | is_empty(F.col("actor"))
    ok = ~missing
    cost = F.coalesce(parse_decimal(F.col("value")), F.lit(0.0))
    return req.select(
        "seq", "mold_id", F.when(missing, F.lit("missing_field")).otherwise(F.lit("ok")).alias("status"),
        F.when(ok, cost).alias("cost"), F.col("kind").alias("rework_type"),
        F.col("actor").alias("technician"), F.when(ok, F.col("received_at")).alias("rework_date"),
        "description", "received_at")


def new_rework_rows(recorded: DataFrame, high_water: int) -> DataFrame:
    """Rework-history rows for accepted rework requests, numbered above ``high_water`` by arrival."""
    ok = recorded.filter(F.col("status") == F.lit("ok"))
    return ok.select(
        (F.lit(high_water) + F.col("seq")).alias("id"), "mold_id", "rework_type", "rework_date", "technician",
        "description", F.lit(None).cast("string").alias("before_photo_path"),
        F.lit(None).cast("string").alias("after_photo_path"), F.lit(None).cast("string").alias("parts_replaced"),
        "cost", F.lit(None).cast("timestamp_ntz").alias("completed_date"))


def complete_rework(mold_requests: DataFrame, rework: DataFrame) -> DataFrame:
    """Each repair's completion date after admin completion requests (the highest ``seq`` wins)."""
    req = requests(mold_requests, "complete_rework").filter(
        (F.col("role") == F.lit("admin")) & F.col("rework_id").isNotNull())
    last = req.groupBy("rework_id").agg(F.max_by("received_at", F.col("seq")).alias("_done"))
    out = rework.join(last, rework["id"] == last["rework_id"], "left")
    changed = F.col("rework_id").isNotNull()
    return out.select("id", F.when(changed, F.col("_done")).otherwise(F.col("completed_date")).alias("completed_date"),
                      changed.alias("changed"))


def normalize_dates(mold_requests: DataFrame) -> DataFrame:
    """Typed scheduled dates of maintenance requests as dates, with a validity flag."""
    req = requests(mold_requests, "add_maintenance").filter(F.col("value").isNotNull())
    parsed = parse_loose_date(F.col("value"))
    return req.select("seq", "value", parsed.alias("parsed"), parsed.isNotNull().alias("valid"))


def schedule_maintenance(mold_requests: DataFrame) -> DataFrame:
    """One row per maintenance request: ``missing_field``, ``bad_date`` or ``ok`` with the date."""
    req = requests(mold_requests, "add_maintenance")
    missing = F.col("mold_id").isNull() | is_empty(F.col("kind")) | is_empty(F.col("value"))
    day = parse_loose_date(F.col("value"))
    status = F.when(missing, F.lit("missing_field")).when(day.isNull(), F.lit("bad_date")).otherwise(F.lit("ok"))
    return req.select("seq", "mold_id", status.alias("status"),
                      F.when(status == F.lit("ok"), day).alias("scheduled_date"),
                      F.col("kind").alias("maintenance_type"), "description", "received_at")


def new_schedule_rows(scheduled: DataFrame, high_water: int) -> DataFrame:
    ok = scheduled.filter(F.col("status") == F.lit("ok"))
    return ok.select(
        (F.lit(high_water) + F.col("seq")).alias("id"), "mold_id", "maintenance_type", "scheduled_date",
        F.lit(None).cast("timestamp_ntz").alias("completed_date"), F.lit(None).cast("string").alias("technician"),
        F.lit(None).cast("string").alias("checklist_items"), F.col("description").alias("notes"),
        F.lit(None).cast("string").alias("technician_notes"), F.lit("scheduled").alias("status"))


def complete_maintenance(mold_requests: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per completion request: ``not_found`` for an unknown record, else the record's mold."""
    req = requests(mold_requests, "complete_maintenance")
    rec = schedule.select(F.col("id").alias("_rid"), F.col("mold_id").alias("_rmold"))
    out = req.join(rec, req["maintenance_id"] == rec["_rid"], "left")
    found = F.col("_rid").isNotNull()
    return out.select(
        "seq", "maintenance_id", F.when(found, F.lit("ok")).otherwise(F.lit("not_found")).alias("status"),
        F.when(found, F.col("_rmold")).alias("mold_id"), F.when(found, F.col("received_at")).alias("completed_date"),
        "actor", "description")


def apply_completions(schedule: DataFrame, completed: DataFrame) -> DataFrame:
    """The schedule after completions: the highest-``seq`` completion of each record wins."""
    ok = completed.filter(F.col("status") == F.lit("ok"))
    last = ok.groupBy("maintenance_id").agg(
        F.max_by(F.struct("completed_date", "actor", "description"), F.col("seq")).alias("c"))
    out = schedule.join(last, schedule["id"] == last["maintenance_id"], "left")
    hit = F.col("maintenance_id").isNotNull()
    cols = []
    for c in schedule.columns:
        if c == "completed_date":
            cols.append(F.when(hit, F.col("c.completed_date")).otherwise(F.col(c)).alias(c))
        elif c == "technician":
            cols.append(F.when(hit, F.coalesce(F.col("c.actor"), F.lit(""))).otherwise(F.col(c)).alias(c))
        elif c == "technician_notes":
            cols.append(F.when(hit, F.col("c.description")).otherwise(F.col(c)).alias(c))
        elif c == "status":
            cols.append(F.when(hit, F.lit("completed")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def set_thresholds(mold_requests: DataFrame, molds: DataFrame) -> DataFrame:
    """Each mold's threshold after valid requests (positive integers), the highest ``seq`` winning."""
    req = requests(mold_requests, "set_threshold").withColumn("_v", parse_positive_integer(F.col("value")))
    valid = req.filter(F.col("mold_id").isNotNull() & F.col("_v").isNotNull())
    last = valid.groupBy("mold_id").agg(F.max_by("_v", F.col("seq")).alias("_t"))
    out = molds.join(last, molds["id"] == last["mold_id"], "left")
    changed = F.col("mold_id").isNotNull()
    return out.select("id", F.when(changed, F.col("_t")).otherwise(F.col("maintenance_threshold")).alias(
        "maintenance_threshold"), changed.alias("changed"))


def report_problems(mold_requests: DataFrame) -> DataFrame:
    """One row per problem report; accepted ones are recorded as ``open``."""
    req = requests(mold_requests, "add_problem")
    missing = F.col("mold_id").isNull() | is_empty(F.col("kind"))
    ok = ~missing
    return req.select(
        "seq", "mold_id", F.when(missing, F.lit("missing_field")).otherwise(F.lit("ok")).alias("status"),
        F.col("kind").alias("problem_type"), F.col("actor").alias("inspector"),
        F.col("received_at").alias("report_date"), F.when(ok, F.lit("open")).alias("problem_status"),
        "description", F.col("value").alias("comments"))


def new_problem_rows(reported: DataFrame, high_water: int) -> DataFrame:
    ok = reported.filter(F.col("status") == F.lit("ok"))
    return ok.select(
        (F.lit(high_water) + F.col("seq")).alias("id"), "mold_id", "problem_type", "description", "inspector",
        "report_date", "comments", F.col("problem_status").alias("status"))


def _problem_requests(mold_requests: DataFrame, problems: DataFrame) -> DataFrame:
    req = first_arrival(mold_requests).filter(F.col("action").isin("edit_problem", "delete_problem"))
    owner = problems.select(F.col("id").alias("_pid"), F.col("inspector").alias("_owner"))
    out = req.join(owner, req["problem_id"] == owner["_pid"], "left")
    allowed = F.col("actor").eqNullSafe(F.col("_owner")) | F.coalesce(F.col("role") == F.lit("admin"), F.lit(False))
    return out.withColumn("_found", F.col("_pid").isNotNull()).withColumn("_allowed", allowed)


def authorize_problem_changes(mold_requests: DataFrame, problems: DataFrame) -> DataFrame:
    """``not_found``, ``forbidden`` or ``ok`` for each edit or delete, against the stored problems."""
    out = _problem_requests(mold_requests, problems)
    decision = F.when(~F.col("_found"), F.lit("not_found")).when(~F.col("_allowed"), F.lit("forbidden")).otherwise(
        F.lit("ok"))
    return out.select("seq", "problem_id", decision.alias("decision"))


def problem_change_status(mold_requests: DataFrame, problems: DataFrame) -> DataFrame:
    """Outcome of each edit or delete in arrival order.

    The first authorized delete of a problem removes it; every later request
    for it is ``not_found``. Computed with one aggregate per problem rather
    than a replay.
    """
    out = _problem_requests(mold_requests, problems)
    is_delete = F.col("action") == F.lit("delete_problem")
    deletes = out.filter(is_delete & F.col("_found") & F.col("_allowed")).groupBy("problem_id").agg(
        F.min("seq").alias("_deleted_at"))
    out = out.join(deletes, "problem_id", "left")
    missing = ~is_delete & is_empty(F.col("kind"))
    gone = ~F.col("_found") | (F.col("_deleted_at").isNotNull() & (F.col("seq") > F.col("_deleted_at")))
    status = (F.when(missing, F.lit("missing_field")).when(gone, F.lit("not_found"))
              .when(~F.col("_allowed"), F.lit("forbidden")).otherwise(F.lit("ok")))
    return out.select("seq", "action", "problem_id", status.alias("status"), "kind", "description", "value",
                      "_deleted_at")


def change_problems(mold_requests: DataFrame, problems: DataFrame) -> dict[str, DataFrame]:
    """Apply authorized edits and deletes; returns per-request ``status``, touched ``rows`` and the new table."""
    st = problem_change_status(mold_requests, problems)
    ok_edits = st.filter((F.col("status") == F.lit("ok")) & (F.col("action") == F.lit("edit_problem")))
    last_edit = ok_edits.groupBy("problem_id").agg(
        F.max_by(F.struct("kind", "description", "value"), F.col("seq")).alias("e"))
    deleted = st.filter((F.col("status") == F.lit("ok")) & (F.col("action") == F.lit("delete_problem"))).select(
        "problem_id").distinct().withColumn("_del", F.lit(True))
    targeted = st.select("problem_id").distinct()
    base = problems.join(last_edit, problems["id"] == last_edit["problem_id"], "left").drop("problem_id").join(
        deleted, problems["id"] == deleted["problem_id"], "left").drop("problem_id")
    edited = F.col("e").isNotNull()
    final = base.select(
        "id", "mold_id",
        F.when(edited, F.col("e.kind")).otherwise(F.col("problem_type")).alias("problem_type"),
        F.when(edited, F.col("e.description")).otherwise(F.col("description")).alias("description"),
        "inspector", "report_date",
        F.when(edited, F.col("e.value")).otherwise(F.col("comments")).alias("comments"),
        "status", F.coalesce("_del", F.lit(False)).alias("deleted"))
    rows = final.join(targeted, final["id"] == targeted["problem_id"], "left_semi").select(
        "id", "deleted",
        *[F.when(F.col("deleted"), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
          for c in ("problem_type", "description", "comments")])
    table = final.filter(~F.col("deleted")).drop("deleted")
    return {"status": st.select("seq", "action", "problem_id", "status"), "rows": rows, "problems": table}


def comment_requests(mold_requests: DataFrame) -> DataFrame:
    """Applying comment requests: set (stripped, NULL value gives '') and admin clear (NULL)."""
    req = first_arrival(mold_requests).filter(F.col("mold_id").isNotNull())
    sets = req.filter(F.col("action") == F.lit("set_mold_comment")).select(
        "seq", "mold_id", F.coalesce(strip_ws(F.col("value")), F.lit("")).alias("comment"))
    clears = req.filter((F.col("action") == F.lit("clear_mold_comment")) & (F.col("role") == F.lit("admin"))).select(
        "seq", "mold_id", F.lit(None).cast("string").alias("comment"))
    return sets.unionByName(clears)


def set_comments(mold_requests: DataFrame, molds: DataFrame) -> DataFrame:
    """Each targeted mold's comment after its highest-``seq`` applying request.

    ``max_by`` over a struct keeps a NULL comment (a clear), which
    ``coalesce`` could not write.
    """
    last = comment_requests(mold_requests).groupBy("mold_id").agg(
        F.max_by(F.struct("comment"), F.col("seq")).alias("c"))
    return molds.join(last, molds["id"] == last["mold_id"]).select("id", F.col("c.comment").alias("comment"))


def request_status(mold_requests: DataFrame, schedule: DataFrame, problems: DataFrame) -> DataFrame:
    """``seq, action, status`` for every request of the log: 'ok' or the reason it was refused."""
    req = first_arrival(mold_requests)
    rec = schedule.select(F.col("id").alias("_rid")).distinct()
    req = req.join(rec, req["maintenance_id"] == rec["_rid"], "left")
    a = F.col("action")
    admin = F.col("role") == F.lit("admin")
    status = (
        F.when(a == "add_rework", F.when(F.col("mold_id").isNull() | is_empty(F.col("kind")) | is_empty(F.col("actor")),
                                         F.lit("missing_field")))
        .when(a == "complete_rework", F.when(~F.coalesce(admin, F.lit(False)), F.lit("forbidden")).when(
            F.col("rework_id").isNull(), F.lit("missing_field")))
        .when(a == "clear_mold_comment", F.when(~F.coalesce(admin, F.lit(False)), F.lit("forbidden")).when(
            F.col("mold_id").isNull(), F.lit("missing_field")))
        .when(a == "add_maintenance", F.when(
            F.col("mold_id").isNull() | is_empty(F.col("kind")) | is_empty(F.col("value")), F.lit("missing_field")
        ).when(parse_loose_date(F.col("value")).isNull(), F.lit("bad_date")))
        .when(a == "complete_maintenance", F.when(F.col("_rid").isNull(), F.lit("not_found")))
        .when(a == "set_threshold", F.when(F.col("mold_id").isNull(), F.lit("missing_field")).when(parse_positive_integer(F.col("value")).isNull(), F.lit("bad_threshold")))
        .when(a == "add_problem", F.when(F.col("mold_id").isNull() | is_empty(F.col("kind")), F.lit("missing_field")))
        .when(a == "set_mold_comment", F.when(F.col("mold_id").isNull(), F.lit("missing_field")))
    )
    simple = req.select("seq", "action", F.coalesce(status, F.lit("ok")).alias("status"))
    edits = problem_change_status(mold_requests, problems).select("seq", F.col("status").alias("_pst"))
    out = simple.join(edits, "seq", "left")
    return out.select("seq", "action", F.coalesce("_pst", "status").alias("status"))


def updated_molds(molds: DataFrame, mold_requests: DataFrame, schedule: DataFrame, cycles: DataFrame | None = None) -> DataFrame:
    """Molds after the log: cycles, thresholds, comments and last maintenance date.

    ``cycles`` has the counter of every mold (``id, total_cycles``) where credits
    and resets were counted together; without it, a reset mold's counter is 0.
    """
    if cycles is None:
        cycles = recompute_mold_cycles(molds, molds.select(F.col("id").alias("mold_id"), F.lit(0).alias("seq"), F.lit(0).alias("credit")).limit(0),
                                       mold_resets(mold_requests, schedule))
    done = complete_maintenance(mold_requests, schedule).filter(F.col("status") == F.lit("ok")).groupBy(
        "mold_id").agg(F.max_by("completed_date", F.col("seq")).alias("_maint"))
    thr = set_thresholds(mold_requests, molds).select(F.col("id").alias("_tid"), F.col(
        "maintenance_threshold").alias("_thr"))
    com = comment_requests(mold_requests).groupBy("mold_id").agg(
        F.max_by(F.struct("comment"), F.col("seq")).alias("_c"))
    counted = cycles.select(F.col("id").alias("_cid"), F.col("total_cycles").alias("_cycles"))
    out = (molds.join(counted, molds["id"] == counted["_cid"], "left")
           .join(done, molds["id"] == done["mold_id"], "left").drop("mold_id")
           .join(thr, molds["id"] == thr["_tid"], "left")
           .join(com, molds["id"] == com["mold_id"], "left").drop("mold_id"))
    cols = []
    for c in molds.columns:
        if c == "total_cycles":
            cols.append(F.col("_cycles").alias(c))
        elif c == "maintenance_threshold":
            cols.append(F.col("_thr").alias(c))
        elif c == "last_maintenance_date":
            cols.append(F.coalesce(F.col("_maint"), F.col(c)).alias(c))
        elif c == "comment":
            cols.append(F.when(F.col("_c").isNotNull(), F.col("_c.comment")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def service_records(mold_requests: DataFrame, rework: DataFrame, schedule: DataFrame, problems: DataFrame,
                    highest: dict[str, int]) -> dict[str, DataFrame]:
    """The rework, maintenance and problem tables after the log, by name. New rows are numbered above ``highest``."""
    done = complete_rework(mold_requests, rework).select("id", F.col("completed_date").alias("_done"))
    repaired = rework.join(done, "id").withColumn("completed_date", F.col("_done")).select(rework.columns)
    serviced = apply_completions(schedule, complete_maintenance(mold_requests, schedule))
    return {
        "rework_history": repaired.unionByName(new_rework_rows(record_rework(mold_requests), highest["rework_history"])),
        "maintenance_schedule": serviced.unionByName(new_schedule_rows(schedule_maintenance(mold_requests), highest["maintenance_schedule"])),
        "mold_problems": change_problems(mold_requests, problems)["problems"].unionByName(
            new_problem_rows(report_problems(mold_requests), highest["mold_problems"])),
    }
