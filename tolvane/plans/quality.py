"""Quality jobs: suspect production, capable processes, and whether repairs help."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tolvane.operators import quality as ql
from tolvane.sources.tables import tables


def containment_windows(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ql.containment_windows(t.measurements, t.dimensions)


def rework_effect(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ql.rework_effect(t.rework_history, t.molds, t.measurements, t.dimensions)


def process_capability(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ql.process_capability(t.measurements, t.dimensions)


def mold_service_costs(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ql.mold_service_costs(t.molds, t.rework_history, t.maintenance_schedule)


def inspection_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ql.inspection_coverage(t.measurements, t.dimensions)


def quality_by_wear(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ql.quality_by_wear(t.measurements, t.dimensions, t.molds, t.rework_history, t.maintenance_schedule)


def reject_drivers(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ql.reject_drivers(t.measurements, t.dimensions)


# Reference SQL (DuckDB dialect), used by the tests.
_PASS = "(d.nominal_value - d.tolerance_minus <= m.measured_value AND m.measured_value <= d.nominal_value + d.tolerance_plus)"

CONTAINMENT_WINDOWS_SQL = f"""
WITH f AS (
  SELECT submission_id, arg_min(struct_pack(a := machine_number, b := m.product_id, c := measurement_date), m.id) AS h,
         min(m.id) AS place, count({_PASS}) AS judged, count(*) FILTER (WHERE NOT {_PASS}) AS bad
  FROM measurements m LEFT JOIN dimensions d ON d.id = m.dimension_id
  WHERE submission_id IS NOT NULL GROUP BY submission_id),
g AS (SELECT submission_id, h.a AS machine_number, h.b AS product_id, h.c AS t, place, bad > 0 AS bad FROM f WHERE judged > 0),
r AS (
  SELECT *, count(*) FILTER (WHERE NOT bad) OVER (PARTITION BY machine_number, product_id ORDER BY t, place) AS run,
    max(CASE WHEN NOT bad THEN t END) OVER (PARTITION BY machine_number, product_id ORDER BY t, place) AS good_before,
    min(CASE WHEN NOT bad THEN t END) OVER (PARTITION BY machine_number, product_id ORDER BY t DESC, place DESC) AS good_after
  FROM g)
SELECT arg_min(submission_id, struct_pack(x := t, y := place)) AS first_bad, machine_number, product_id, min(t) AS first_bad_date,
       count(*) AS bad_forms, any_value(good_before) AS last_good_date, any_value(good_after) AS next_good_date
FROM r WHERE bad GROUP BY machine_number, product_id, run
"""

REWORK_EFFECT_SQL = f"""
WITH j AS (SELECT m.product_id, CAST(measurement_date AS DATE) AS day, {_PASS} AS pass
           FROM measurements m JOIN dimensions d ON d.id = m.dimension_id),
w AS (
  SELECT r.id, r.mold_id, count(*) FILTER (WHERE day BETWEEN CAST(rework_date AS DATE) - 30 AND CAST(rework_date AS DATE) - 1) AS b,
    count(*) FILTER (WHERE NOT pass AND day BETWEEN CAST(rework_date AS DATE) - 30 AND CAST(rework_date AS DATE) - 1) AS bo,
    count(*) FILTER (WHERE day BETWEEN CAST(rework_date AS DATE) + 1 AND CAST(rework_date AS DATE) + 30) AS a,
    count(*) FILTER (WHERE NOT pass AND day BETWEEN CAST(rework_date AS DATE) + 1 AND CAST(rework_date AS DATE) + 30) AS ao
  FROM rework_history r JOIN molds o ON o.id = r.mold_id LEFT JOIN j ON j.product_id = o.product_id GROUP BY r.id, r.mold_id)
SELECT id AS rework_id, mold_id, b AS before_readings, bo AS before_out, CASE WHEN b > 0 THEN bo / b END AS before_rate,
       a AS after_readings, ao AS after_out, CASE WHEN a > 0 THEN ao / a END AS after_rate
FROM w
"""

MOLD_SERVICE_COSTS_SQL = """
WITH e AS (
  SELECT mold_id, year(rework_date) AS year, 1 AS r, coalesce(cost, 0) AS c, (completed_date IS NULL)::INT AS o, 0 AS s, 0 AS l
  FROM rework_history
  UNION ALL
  SELECT mold_id, year(completed_date), 0, 0, 0, 1, coalesce(CAST(completed_date AS DATE) > scheduled_date, false)::INT
  FROM maintenance_schedule WHERE status = 'completed' AND completed_date IS NOT NULL)
SELECT mold_id, CAST(year AS INT) AS year, CAST(sum(r) AS BIGINT) AS reworks, sum(c) AS cost, CAST(sum(o) AS BIGINT) AS open_reworks,
       CAST(sum(s) AS BIGINT) AS services, CAST(sum(l) AS BIGINT) AS late_services
FROM e WHERE mold_id IN (SELECT id FROM molds) GROUP BY 1, 2
"""

INSPECTION_COVERAGE_SQL = """
WITH f AS (SELECT submission_id, arg_min(product_id, id) AS product_id FROM measurements WHERE submission_id IS NOT NULL GROUP BY 1),
n AS (SELECT product_id, count(*) AS forms FROM f GROUP BY 1),
m AS (SELECT dimension_id, f.product_id, count(DISTINCT submission_id) AS forms FROM measurements JOIN f USING (submission_id) GROUP BY 1, 2),
l AS (SELECT dimension_id, max(measurement_date) AS last_measured FROM measurements GROUP BY 1)
SELECT d.id, d.product_id, coalesce(n.forms, 0) AS forms, coalesce(m.forms, 0) AS measured_forms,
       CASE WHEN n.forms > 0 THEN coalesce(m.forms, 0) / n.forms END AS coverage, last_measured
FROM dimensions d LEFT JOIN n ON n.product_id = d.product_id
  LEFT JOIN m ON m.product_id = d.product_id AND m.dimension_id = d.id LEFT JOIN l ON l.dimension_id = d.id
"""

QUALITY_BY_WEAR_SQL = f"""
WITH h AS (
  SELECT min(id) AS place, arg_min(struct_pack(m := machine_number, p := product_id, c := count, t := measurement_date), id) AS h
  FROM measurements WHERE submission_id IS NOT NULL AND machine_number IS NOT NULL AND count IS NOT NULL GROUP BY submission_id),
l AS (SELECT h.p AS product_id, h.t AS moment, lag(h.p) OVER w AS before, lag(h.c) OVER w AS credit FROM h WINDOW w AS (PARTITION BY h.m ORDER BY place)),
c AS (SELECT o.id AS mold_id, moment, credit FROM l JOIN molds o ON o.product_id = l.before WHERE l.before <> l.product_id),
s AS (SELECT mold_id, rework_date AS moment FROM rework_history WHERE rework_date IS NOT NULL
      UNION ALL SELECT mold_id, completed_date FROM maintenance_schedule WHERE status = 'completed' AND completed_date IS NOT NULL),
j AS (SELECT o.id AS mold_id, measurement_date AS moment, count(*) AS n, count(*) FILTER (WHERE NOT {_PASS}) AS bad
      FROM measurements m JOIN dimensions d ON d.id = m.dimension_id JOIN molds o ON o.product_id = m.product_id GROUP BY 1, 2),
t AS (SELECT j.mold_id, j.moment, any_value(n) AS n, any_value(bad) AS bad, max(s.moment) AS since
      FROM j LEFT JOIN s ON s.mold_id = j.mold_id AND s.moment <= j.moment GROUP BY 1, 2),
w AS (SELECT t.mold_id, t.moment, any_value(n) AS n, any_value(bad) AS bad, any_value(since) AS since, coalesce(sum(credit), 0) AS wear
      FROM t LEFT JOIN c ON c.mold_id = t.mold_id AND c.moment > t.since AND c.moment <= t.moment GROUP BY 1, 2)
SELECT mold_id, CASE WHEN since IS NOT NULL THEN CAST(floor(wear / 5000) AS BIGINT) END AS step, CAST(sum(n) AS BIGINT) AS readings,
       CAST(sum(bad) AS BIGINT) AS out_count, sum(bad) / sum(n) AS out_rate
FROM w GROUP BY 1, 2
"""
