"""Service-record jobs over the mold request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.operators import service as sv
from tolvane.session import job_folder
from tolvane.sources.sinks import input_token, write_snapshot
from tolvane.sources.tables import tables


def record_rework(spark: SparkSession, root: str) -> DataFrame:
    r = sv.record_rework(tables(spark, root).mold_requests)
    return r.select("seq", "mold_id", "status", "cost", "rework_type", "technician", "rework_date")


def complete_rework(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return sv.complete_rework(t.mold_requests, t.rework_history)


def schedule_maintenance(spark: SparkSession, root: str) -> DataFrame:
    s = sv.schedule_maintenance(tables(spark, root).mold_requests)
    return s.select("seq", "mold_id", "status", "scheduled_date", "maintenance_type")


def complete_maintenance(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    c = sv.complete_maintenance(t.mold_requests, t.maintenance_schedule)
    return c.select("seq", "maintenance_id", "status", "mold_id", "completed_date")


def set_thresholds(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return sv.set_thresholds(t.mold_requests, t.molds)


def report_problems(spark: SparkSession, root: str) -> DataFrame:
    r = sv.report_problems(tables(spark, root).mold_requests)
    return r.select("seq", "mold_id", "status", "problem_type", "inspector", "report_date", "problem_status")


def authorize_problem_changes(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return sv.authorize_problem_changes(t.mold_requests, t.mold_problems)


def change_problems(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return sv.change_problems(t.mold_requests, t.mold_problems)["rows"]


def set_comments(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return sv.set_comments(t.mold_requests, t.molds)


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    return sv.normalize_dates(tables(spark, root).mold_requests)


def mold_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """``seq, action, status`` of every request of the log, without writing anything."""
    t = tables(spark, root)
    return sv.request_status(t.mold_requests, t.maintenance_schedule, t.mold_problems)


def apply_mold_requests(spark: SparkSession, root: str, out: str | None = None, token: str = "requests") -> DataFrame:
    """Apply the whole request log and write new mold, rework, maintenance and problem tables.

    Writes, under ``<work>/apply_mold_requests/<input>``: the per-request
    status, the rejected requests with reason, and snapshots of ``molds``,
    ``rework_history``, ``maintenance_schedule`` and ``mold_problems``.
    Returns one ``seq, action, status`` row per request.
    """
    t = tables(spark, root)
    folder = job_folder(spark, "apply_mold_requests", out) + "/" + input_token(root)
    req = t.mold_requests
    status_path = write_snapshot(sv.request_status(req, t.maintenance_schedule, t.mold_problems), folder, "status",
                                 token)
    status = spark.read.parquet(status_path)
    write_snapshot(status.filter(F.col("status") != F.lit("ok")).join(
        sv.requests(req).drop("action"), "seq"), folder, "rejected_requests", token)

    kept = {name: t.get(name) for name in ("rework_history", "maintenance_schedule", "mold_problems")}
    highest = {name: rows.agg(F.max("id")).first()[0] or 0 for name, rows in kept.items()}
    for name, rows in sv.service_records(req, *kept.values(), highest).items():
        write_snapshot(rows, folder, name, token)
    write_snapshot(sv.updated_molds(t.molds, req, t.maintenance_schedule), folder, "molds", token)
    return status


# Reference SQL (DuckDB dialect) for the request outcomes, used by the tests.
_REQ = "(SELECT DISTINCT ON (seq) * FROM mold_requests ORDER BY seq)"

COMPLETE_REWORK_SQL = f"""
WITH a AS (SELECT rework_id, arg_max(received_at, seq) AS done FROM {_REQ}
           WHERE action = 'complete_rework' AND role = 'admin' AND rework_id IS NOT NULL GROUP BY rework_id)
SELECT r.id, CASE WHEN a.rework_id IS NOT NULL THEN a.done ELSE r.completed_date END AS completed_date,
       a.rework_id IS NOT NULL AS changed
FROM rework_history r LEFT JOIN a ON a.rework_id = r.id
"""

COMPLETE_MAINTENANCE_SQL = f"""
SELECT q.seq, q.maintenance_id, CASE WHEN s.id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       s.mold_id, CASE WHEN s.id IS NOT NULL THEN q.received_at END AS completed_date
FROM {_REQ} q LEFT JOIN maintenance_schedule s ON s.id = q.maintenance_id
WHERE q.action = 'complete_maintenance'
"""

SET_THRESHOLDS_SQL = f"""
WITH v AS (SELECT mold_id, arg_max(CAST(trim(value) AS BIGINT), seq) AS t FROM {_REQ}
           WHERE action = 'set_threshold' AND mold_id IS NOT NULL
             AND regexp_matches(value, '^\\s*\\+?[0-9]+\\s*$') AND CAST(trim(value) AS HUGEINT) > 0
           GROUP BY mold_id)
SELECT o.id, CASE WHEN v.mold_id IS NOT NULL THEN v.t ELSE o.maintenance_threshold END AS maintenance_threshold,
       v.mold_id IS NOT NULL AS changed
FROM molds o LEFT JOIN v ON v.mold_id = o.id
"""

REPORT_PROBLEMS_SQL = f"""
SELECT seq, mold_id,
       CASE WHEN mold_id IS NULL OR coalesce(kind, '') = '' THEN 'missing_field' ELSE 'ok' END AS status,
       kind AS problem_type, actor AS inspector, received_at AS report_date,
       CASE WHEN mold_id IS NOT NULL AND coalesce(kind, '') <> '' THEN 'open' END AS problem_status
FROM {_REQ} WHERE action = 'add_problem'
"""

AUTHORIZE_PROBLEM_CHANGES_SQL = f"""
SELECT q.seq, q.problem_id,
       CASE WHEN p.id IS NULL THEN 'not_found'
            WHEN q.actor IS DISTINCT FROM p.inspector AND coalesce(q.role, '') <> 'admin' THEN 'forbidden'
            ELSE 'ok' END AS decision
FROM {_REQ} q LEFT JOIN mold_problems p ON p.id = q.problem_id
WHERE q.action IN ('edit_problem', 'delete_problem')
"""

SET_COMMENTS_SQL = f"""
WITH a AS (
  SELECT seq, mold_id, coalesce(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), '') AS comment FROM {_REQ}
  WHERE action = 'set_mold_comment' AND mold_id IS NOT NULL
  UNION ALL
  SELECT seq, mold_id, NULL FROM {_REQ}
  WHERE action = 'clear_mold_comment' AND role = 'admin' AND mold_id IS NOT NULL),
w AS (SELECT mold_id, arg_max(comment, seq) AS comment, max(seq) AS s FROM a GROUP BY mold_id)
SELECT o.id, (SELECT a.comment FROM a WHERE a.mold_id = o.id ORDER BY a.seq DESC LIMIT 1) AS comment
FROM molds o WHERE o.id IN (SELECT mold_id FROM w)
"""

RECORD_REWORK_SQL = f"""
SELECT seq, mold_id,
  CASE WHEN mold_id IS NULL OR coalesce(kind, '') = '' OR coalesce(actor, '') = '' THEN 'missing_field'
       ELSE 'ok' END AS status,
  CASE WHEN mold_id IS NULL OR coalesce(kind, '') = '' OR coalesce(actor, '') = '' THEN NULL
       WHEN regexp_matches(value, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
            AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN CAST(trim(value) AS DOUBLE)
       ELSE 0.0 END AS cost,
  kind AS rework_type, actor AS technician,
  CASE WHEN mold_id IS NOT NULL AND coalesce(kind, '') <> '' AND coalesce(actor, '') <> '' THEN received_at END
    AS rework_date
FROM {_REQ} WHERE action = 'add_rework'
"""

_LOOSE_DATE = r"""coalesce(
  CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
       THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$')
       THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END)"""

NORMALIZE_DATES_SQL = f"""
SELECT seq, value, {_LOOSE_DATE.format(c='value')} AS parsed, {_LOOSE_DATE.format(c='value')} IS NOT NULL AS valid
FROM {_REQ} WHERE action = 'add_maintenance' AND value IS NOT NULL
"""

SCHEDULE_MAINTENANCE_SQL = f"""
SELECT seq, mold_id,
  CASE WHEN mold_id IS NULL OR coalesce(kind, '') = '' OR coalesce(value, '') = '' THEN 'missing_field'
       WHEN {_LOOSE_DATE.format(c='value')} IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
  CASE WHEN mold_id IS NOT NULL AND coalesce(kind, '') <> '' AND coalesce(value, '') <> ''
       THEN {_LOOSE_DATE.format(c='value')} END AS scheduled_date,
  kind AS maintenance_type
FROM {_REQ} WHERE action = 'add_maintenance'
"""

CHANGE_PROBLEMS_SQL = f"""
WITH a AS (
  SELECT q.*, p.id IS NOT NULL AS found,
         (q.actor IS NOT DISTINCT FROM p.inspector OR coalesce(q.role, '') = 'admin') AS allowed
  FROM {_REQ} q LEFT JOIN mold_problems p ON p.id = q.problem_id
  WHERE q.action IN ('edit_problem', 'delete_problem')),
d AS (SELECT problem_id, min(seq) AS del FROM a WHERE action = 'delete_problem' AND found AND allowed
      GROUP BY problem_id),
s AS (
  SELECT a.*, CASE WHEN a.action = 'edit_problem' AND coalesce(a.kind, '') = '' THEN 'missing_field'
                   WHEN NOT a.found OR (d.del IS NOT NULL AND a.seq > d.del) THEN 'not_found'
                   WHEN NOT a.allowed THEN 'forbidden' ELSE 'ok' END AS status
  FROM a LEFT JOIN d ON d.problem_id = a.problem_id),
w AS (SELECT problem_id, arg_max(struct_pack(k := kind, d := description, v := value), seq) AS x, count(*) AS n
      FROM s WHERE status = 'ok' AND action = 'edit_problem' GROUP BY problem_id),
e AS (SELECT problem_id, x.k AS kind, x.d AS description, x.v AS value, n FROM w)
SELECT p.id, d.del IS NOT NULL AS deleted,
  CASE WHEN d.del IS NOT NULL THEN NULL WHEN e.n IS NOT NULL THEN e.kind ELSE p.problem_type END AS problem_type,
  CASE WHEN d.del IS NOT NULL THEN NULL WHEN e.n IS NOT NULL THEN e.description ELSE p.description END
    AS description,
  CASE WHEN d.del IS NOT NULL THEN NULL WHEN e.n IS NOT NULL THEN e.value ELSE p.comments END AS comments
FROM mold_problems p
LEFT JOIN d ON d.problem_id = p.id LEFT JOIN e ON e.problem_id = p.id
WHERE p.id IN (SELECT problem_id FROM s WHERE problem_id IS NOT NULL)
"""
