"""Mold monitoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.functions.labels import maintenance_label
from tolvane.functions.text import is_pdf_name
from tolvane.operators import cycles as cyc, molds as mo
from tolvane.operators.paging import paginate, page_info as paging_figures
from tolvane.session import job_folder
from tolvane.sources.sinks import input_token, is_complete, path_exists, write_json_documents
from tolvane.sources.tables import tables


def mold_status(spark: SparkSession, root: str) -> DataFrame:
    return mo.mold_status(tables(spark, root).molds)


def mold_usage(spark: SparkSession, root: str) -> DataFrame:
    return mo.mold_usage(tables(spark, root).molds)


def mold_overview(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return mo.mold_overview(t.molds, t.products)


def filter_molds(spark: SparkSession, root: str, status: str = "due_soon", term: str = "cap") -> DataFrame:
    t = tables(spark, root)
    return mo.filter_molds(t.molds, t.products, status, term)


def mold_details(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return mo.mold_details(t.molds, t.products)


def mold_history(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return mo.mold_history(t.molds, t.products, t.rework_history, t.maintenance_schedule, t.mold_problems)


def mold_dashboard(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return mo.mold_dashboard(t.molds, t.products, t.mold_problems)


def molds_page(spark: SparkSession, root: str, page: int = 3, per_page: int = 50) -> DataFrame:
    t = tables(spark, root)
    return paginate(mo.overview_rows(t.molds, t.products), mo.newest_first(), page, per_page).select(
        "id", "rank", "mold_name", "product_name", "maintenance_status")


def page_info(spark: SparkSession, root: str, page: int = 2, per_page: int = 50) -> DataFrame:
    t = tables(spark, root)
    totals = (t.products.agg(F.count(F.lit(1)).alias("total")).select(F.lit("products").alias("listing"), "total")
              .unionByName(t.molds.agg(F.count_distinct("id").alias("total")).select(
                  F.lit("molds").alias("listing"), "total"))
              .unionByName(t.file_listing.filter(is_pdf_name(F.col("name"))).agg(
                  F.count(F.lit(1)).alias("total")).select(F.lit("documents").alias("listing"), "total")))
    return paging_figures(totals, page, per_page)


def format_molds(spark: SparkSession, root: str) -> DataFrame:
    return mo.format_molds(tables(spark, root).molds)


def label_maintenance(spark: SparkSession, root: str) -> DataFrame:
    s = tables(spark, root).maintenance_schedule
    return s.select("id", "maintenance_type", maintenance_label(F.col("maintenance_type")).alias("label"))


def active_assignments(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return mo.active_assignments(t.machine_mold_assignments, t.molds, t.products)


def recent_machine_activity(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = tables(spark, root)
    return mo.recent_machine_activity(t.machine_last_product, t.products, t.molds, k)


def recent_problems(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    t = tables(spark, root)
    return mo.recent_problems(t.mold_problems, t.molds, t.products, k)


def mold_problem_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The nested documents, also written once per input as JSON lines (one document per mold)."""
    t = tables(spark, root)
    docs = mo.mold_problem_documents(t.molds, t.products, t.mold_problems)
    folder = job_folder(spark, "mold_problem_documents", out) + "/" + input_token(root)
    if not is_complete(spark, folder):
        target, n = folder, 0
        while path_exists(spark, target):
            n += 1
            target = f"{folder}-r{n}"
        write_json_documents(docs, target)
    return docs


def maintenance_backlog(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    t = tables(spark, root)
    return mo.maintenance_backlog(t.maintenance_schedule, t.molds, as_of)


def rebuild_cycles_from_history(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return mo.rebuild_cycles_from_history(t.measurements, t.molds)


def maintenance_forecast(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    t = tables(spark, root)
    return mo.maintenance_forecast(t.molds, t.measurements, as_of)


def _credits_and_resets(spark: SparkSession, root: str):
    from tolvane.plans.intake import intake_steps

    t = tables(spark, root)
    steps = intake_steps(spark, root)
    resets = cyc.mold_resets(t.mold_requests, t.maintenance_schedule)
    return t, steps["credits"], resets


def recompute_mold_cycles(spark: SparkSession, root: str) -> DataFrame:
    t, credits, resets = _credits_and_resets(spark, root)
    return cyc.recompute_mold_cycles(t.molds, credits, resets)


def mold_cycle_ledger(spark: SparkSession, root: str) -> DataFrame:
    t, credits, resets = _credits_and_resets(spark, root)
    return cyc.mold_cycle_ledger(t.molds, credits, resets)


# Reference SQL (DuckDB dialect) for the mold views, used by the tests.
_STATUS = """CASE WHEN maintenance_threshold - total_cycles <= 0 THEN 'overdue'
                  WHEN maintenance_threshold - total_cycles <= 5000 THEN 'due_soon'
                  WHEN maintenance_threshold - total_cycles IS NOT NULL THEN 'ok' END"""

MOLD_STATUS_SQL = f"""
SELECT id, maintenance_threshold - total_cycles AS cycles_remaining, {_STATUS} AS maintenance_status,
       CASE {_STATUS} WHEN 'overdue' THEN 'red' WHEN 'due_soon' THEN 'orange' WHEN 'ok' THEN 'green' END
         AS status_color
FROM molds
"""

MOLD_USAGE_SQL = """
SELECT id,
  CASE WHEN maintenance_threshold <> 0 THEN 100.0 * total_cycles / maintenance_threshold END AS usage_pct,
  CASE WHEN total_cycles IS NULL OR maintenance_threshold IS NULL OR maintenance_threshold = 0 THEN NULL
       WHEN 100 * total_cycles < 70 * maintenance_threshold THEN 'green'
       WHEN 100 * total_cycles < 90 * maintenance_threshold THEN 'yellow' ELSE 'red' END AS band
FROM molds
"""

_OVERVIEW = f"""
SELECT o.id, row_number() OVER (ORDER BY o.created_date DESC, o.id DESC) AS rank, o.mold_name, o.mold_number,
       p.product_name, o.total_cycles, o.maintenance_threshold,
       o.maintenance_threshold - o.total_cycles AS cycles_remaining,
       {_STATUS.replace('maintenance_threshold', 'o.maintenance_threshold').replace('total_cycles', 'o.total_cycles')}
         AS maintenance_status,
       o.created_date
FROM molds o JOIN products p ON o.product_id = p.id
"""

MOLD_OVERVIEW_SQL = _OVERVIEW

FILTER_MOLDS_SQL = f"""
SELECT id, row_number() OVER (ORDER BY cycles_remaining, id) AS rank, mold_name, product_name, cycles_remaining
FROM ({_OVERVIEW})
WHERE maintenance_status = 'due_soon'
  AND (contains(lower(mold_name), 'cap') OR contains(lower(product_name), 'cap'))
"""

MOLDS_PAGE_SQL = f"""
SELECT id, rank, mold_name, product_name, maintenance_status FROM ({_OVERVIEW}) WHERE rank BETWEEN 101 AND 150
"""

MOLD_DETAILS_SQL = """
SELECT o.id, o.product_id, p.product_name, o.mold_name, o.mold_number, o.total_cycles, o.maintenance_threshold,
       o.last_maintenance_date, o.status, o.created_date, o.specifications_pdf, o.comment
FROM molds o JOIN products p ON o.product_id = p.id
"""

MOLD_HISTORY_SQL = """
WITH known AS (SELECT o.id FROM molds o JOIN products p ON o.product_id = p.id),
h AS (
  SELECT mold_id, 'rework' AS kind, id AS record_id, rework_date AS event_date, rework_type AS type,
         CAST(NULL AS VARCHAR) AS status FROM rework_history
  UNION ALL
  SELECT mold_id, 'maintenance', id, CAST(scheduled_date AS TIMESTAMP), maintenance_type, status
  FROM maintenance_schedule
  UNION ALL
  SELECT mold_id, 'problem', id, report_date, problem_type, status FROM mold_problems)
SELECT mold_id, kind, record_id,
       row_number() OVER (PARTITION BY mold_id, kind ORDER BY event_date DESC, record_id DESC) AS rank,
       event_date, type, status
FROM h WHERE mold_id IN (SELECT id FROM known)
"""

MOLD_DASHBOARD_SQL = """
WITH c AS (SELECT mold_id, count(*) AS n FROM mold_problems GROUP BY mold_id),
t AS (SELECT count(DISTINCT id) AS total FROM molds),
r AS (
  SELECT o.id, row_number() OVER (ORDER BY o.created_date DESC, o.id DESC) AS rank, o.mold_name, p.product_name,
         coalesce(c.n, 0) AS problem_count
  FROM molds o JOIN products p ON o.product_id = p.id LEFT JOIN c ON c.mold_id = o.id)
SELECT r.id, r.rank, CAST(ceil(r.rank / 50.0) AS BIGINT) AS page, r.mold_name, r.product_name, r.problem_count,
       t.total, CAST(ceil(t.total / 50.0) AS BIGINT) AS total_pages
FROM r, t
"""

PAGE_INFO_SQL = """
WITH t AS (
  SELECT 'products' AS listing, count(*) AS total FROM products
  UNION ALL SELECT 'molds', count(DISTINCT id) FROM molds
  UNION ALL SELECT 'documents', count(*) FROM file_listing
    WHERE name <> '' AND lower(right(name, 4)) = '.pdf')
SELECT listing, total, CAST(ceil(total / 50.0) AS BIGINT) AS total_pages, true AS has_prev,
       2 < CAST(ceil(total / 50.0) AS BIGINT) AS has_next
FROM t
"""

FORMAT_MOLDS_SQL = """
SELECT id, format('{:,}', total_cycles) AS cycles_text, format('{:,}', maintenance_threshold) AS threshold_text,
       CASE WHEN maintenance_threshold - total_cycles > 0 THEN format('{:,}', maintenance_threshold - total_cycles)
            END AS remaining_text,
       CASE WHEN maintenance_threshold - total_cycles <= 0
            THEN format('{:,}', abs(maintenance_threshold - total_cycles)) END AS exceeded_text
FROM molds WHERE total_cycles IS NOT NULL AND maintenance_threshold IS NOT NULL
"""

LABEL_MAINTENANCE_SQL = """
SELECT id, maintenance_type, coalesce(CASE maintenance_type
  WHEN 'preventive' THEN 'Профилактична' WHEN 'corrective' THEN 'Корективна' WHEN 'emergency' THEN 'Аварийна'
  WHEN 'scheduled' THEN 'Планирана' WHEN 'technical' THEN 'Техническо обслужване' WHEN 'polishing' THEN 'Полиране'
  WHEN 'part_replacement' THEN 'Смяна на части' WHEN 'cleaning' THEN 'Почистване'
  WHEN 'adjustment' THEN 'Регулиране' WHEN 'repair' THEN 'Ремонт' WHEN 'other' THEN 'Друго' END,
  maintenance_type) AS label
FROM maintenance_schedule
"""

ACTIVE_ASSIGNMENTS_SQL = """
SELECT a.id, row_number() OVER (ORDER BY a.assigned_date DESC, a.id DESC) AS rank, a.machine_number, a.mold_id,
       o.mold_name, o.mold_number, p.product_name, a.assigned_date, a.assigned_by
FROM machine_mold_assignments a JOIN molds o ON a.mold_id = o.id JOIN products p ON o.product_id = p.id
WHERE a.status = 'active'
"""

RECENT_MACHINE_ACTIVITY_SQL = """
SELECT row_number() OVER (ORDER BY s.last_update DESC, s.machine_number DESC, o.id DESC NULLS LAST) AS rank,
       s.machine_number, p.product_name, s.last_count, s.last_update, o.id AS mold_id, o.mold_number
FROM machine_last_product s JOIN products p ON s.last_product_id = p.id LEFT JOIN molds o ON o.product_id = p.id
WHERE s.last_update IS NOT NULL
ORDER BY s.last_update DESC, s.machine_number DESC, o.id DESC NULLS LAST
LIMIT 10
"""

RECENT_PROBLEMS_SQL = """
SELECT q.id, row_number() OVER (ORDER BY q.report_date DESC, q.id DESC) AS rank, q.mold_id, o.mold_name,
       p.product_name, q.problem_type, q.report_date
FROM mold_problems q JOIN molds o ON q.mold_id = o.id JOIN products p ON o.product_id = p.id
ORDER BY q.report_date DESC, q.id DESC
LIMIT 5
"""

MAINTENANCE_BACKLOG_SQL = """
SELECT s.mold_id, count(*) AS overdue, min(s.scheduled_date) AS oldest_due,
       bool_or(o.id IS NOT NULL) AS known_mold
FROM maintenance_schedule s LEFT JOIN (SELECT DISTINCT id FROM molds) o ON o.id = s.mold_id
WHERE s.status = 'scheduled' AND s.completed_date IS NULL AND s.scheduled_date < DATE '2025-01-01'
GROUP BY s.mold_id
"""

REBUILD_CYCLES_FROM_HISTORY_SQL = """
WITH r AS (SELECT * FROM measurements
           WHERE submission_id IS NOT NULL AND machine_number IS NOT NULL AND count IS NOT NULL),
f AS (SELECT submission_id, min(id) AS form_order, arg_min(machine_number, id) AS machine_number,
             arg_min(product_id, id) AS product_id, arg_min(count, id) AS count FROM r GROUP BY submission_id),
l AS (SELECT *, lag(product_id) OVER (PARTITION BY machine_number ORDER BY form_order) AS prev_product,
             lag(count) OVER (PARTITION BY machine_number ORDER BY form_order) AS prev_count FROM f),
c AS (SELECT prev_product, sum(prev_count) AS s, count(*) AS n FROM l
      WHERE prev_product IS NOT NULL AND prev_product <> product_id GROUP BY prev_product)
SELECT o.id, CAST(coalesce(c.s, 0) AS BIGINT) AS history_cycles, CAST(coalesce(c.n, 0) AS BIGINT) AS changeovers
FROM molds o LEFT JOIN c ON c.prev_product = o.product_id
"""

MAINTENANCE_FORECAST_SQL = """
WITH f AS (
  SELECT min(id) AS place, arg_min(struct_pack(m := machine_number, p := product_id, c := count, t := measurement_date), id) AS h
  FROM measurements WHERE submission_id IS NOT NULL AND machine_number IS NOT NULL AND count IS NOT NULL GROUP BY submission_id),
c AS (
  SELECT h.p AS product_id, CAST(h.t AS DATE) AS day, lag(h.p) OVER (PARTITION BY h.m ORDER BY place) AS before,
         lag(h.c) OVER (PARTITION BY h.m ORDER BY place) AS credit
  FROM f),
r AS (SELECT before, sum(credit) AS n FROM c
      WHERE before <> product_id AND day BETWEEN DATE '2024-10-03' AND DATE '2024-12-31' GROUP BY before),
m AS (SELECT id, maintenance_threshold - total_cycles AS rest, CAST(coalesce(n, 0) AS BIGINT) AS n
      FROM molds LEFT JOIN r ON r.before = product_id)
SELECT id, rest AS cycles_remaining, n AS recent_cycles,
       CASE WHEN rest <= 0 THEN 0 WHEN n > 0 THEN (90 * rest) // n + CASE WHEN (90 * rest) % n > 0 THEN 1 ELSE 0 END END AS days_left
FROM m
"""
