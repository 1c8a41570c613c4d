"""Inspection report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tolvane.operators import audit, inspection as ins
from tolvane.schemas import DOMAIN_TABLES
from tolvane.session import job_folder
from tolvane.sources.sinks import input_token, is_complete, path_exists
from tolvane.sources.tables import tables

REPORT_START, REPORT_END = "2024-01-01", "2024-06-30"


def tolerance_check(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ins.tolerance_check(t.measurements, t.dimensions)


def filter_period(spark: SparkSession, root: str, start="2024-03-01", end="2024-03-31",
                  product_id: int | None = None) -> DataFrame:
    return ins.filter_period(tables(spark, root).measurements, start, end, product_id)


def measurement_report(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END,
                       product_id: int | None = None) -> DataFrame:
    t = tables(spark, root)
    return ins.measurement_report(t.measurements, t.dimensions, t.products, start, end, product_id)


def detailed_report(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END,
                    product_id: int | None = None) -> DataFrame:
    t = tables(spark, root)
    return ins.detailed_report(t.measurements, t.dimensions, t.products, start, end, product_id)


def format_report(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END,
                  product_id: int | None = None) -> DataFrame:
    t = tables(spark, root)
    return ins.format_report(ins.report_rows(t.measurements, t.dimensions, t.products, start, end, product_id))


def written_export(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END, product_id: int | None = None,
                   out: str | None = None) -> str:
    """Folder of the export's CSV files. Changed tables or another period get a folder of their own, the same ones are found again."""
    folder = job_folder(spark, "export_measurements", out) + "/" + input_token(root, str(start), str(end), str(product_id))
    target, n = folder, 0
    while path_exists(spark, target):
        if is_complete(spark, target):
            return target
        n += 1
        target = f"{folder}-r{n}"
    t = tables(spark, root)
    ins.write_export(ins.report_rows(t.measurements, t.dimensions, t.products, start, end, product_id), target)
    return target


def export_measurements(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END,
                        product_id: int | None = None, out: str | None = None) -> DataFrame:
    """The export dataset, also written as CSV files with a header of labels."""
    t = tables(spark, root)
    written_export(spark, root, start, end, product_id, out)
    return ins.export_rows(t.measurements, t.dimensions, t.products, start, end, product_id)


def readings_export_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The export as a recipient reads it: rows, labels and display text taken from the written files alone."""
    return ins.read_export(spark, written_export(spark, root, out=out))


def recent_measurements(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = tables(spark, root)
    return ins.recent_measurements(t.measurements, t.dimensions, t.products, k)


def dimension_summary(spark: SparkSession, root: str, start="2024-01-01", end="2024-12-31") -> DataFrame:
    t = tables(spark, root)
    return ins.dimension_summary(t.measurements, t.dimensions, start, end)


def tolerance_rates_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ins.tolerance_rates_monthly(t.measurements, t.dimensions)


def machine_shift_quality(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ins.machine_shift_quality(t.measurements, t.dimensions)


def inspector_activity(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ins.inspector_activity(t.measurements, t.dimensions)


def deviation_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ins.deviation_quantiles(t.measurements, t.dimensions)


def reentered_forms(spark: SparkSession, root: str) -> DataFrame:
    return ins.reentered_forms(tables(spark, root).measurements)


def distinct_machines(spark: SparkSession, root: str) -> DataFrame:
    return ins.distinct_machines(tables(spark, root).measurements)


def measurement_dates(spark: SparkSession, root: str) -> DataFrame:
    return ins.measurement_dates(tables(spark, root).measurements)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return audit.table_counts({name: t.get(name) for name in DOMAIN_TABLES})


def orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return audit.orphan_audit(t.measurements, t.dimensions, t.products, t.molds, t.rework_history,
                              t.maintenance_schedule, t.mold_problems, t.machine_mold_assignments)


# Reference SQL (DuckDB dialect) over views named after the tables: an
# independent statement of what each report returns, used by the tests.
_JUDGED = """(d.nominal_value - d.tolerance_minus <= m.measured_value
      AND m.measured_value <= d.nominal_value + d.tolerance_plus)"""

TOLERANCE_CHECK_SQL = f"""
SELECT m.id, m.dimension_id, m.measured_value,
       d.nominal_value - d.tolerance_minus AS lower_limit,
       d.nominal_value + d.tolerance_plus AS upper_limit,
       {_JUDGED} AS in_tolerance
FROM measurements m JOIN dimensions d ON m.dimension_id = d.id
"""

FILTER_PERIOD_SQL = """
SELECT * FROM measurements
WHERE CAST(measurement_date AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

_REPORT_ROWS = """
FROM measurements m
JOIN dimensions d ON m.dimension_id = d.id
JOIN products p ON m.product_id = p.id
WHERE CAST(m.measurement_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
"""

MEASUREMENT_REPORT_SQL = f"""
SELECT m.id,
       row_number() OVER (ORDER BY p.product_name, d.dimension_name, m.measurement_date DESC, m.id DESC) AS rank,
       m.product_id, p.product_name, d.dimension_name, d.nominal_value, d.tolerance_minus, d.tolerance_plus,
       m.measured_value, m.measurement_date, m.inspector, m.machine_number, m.count, m.shift
{_REPORT_ROWS}
"""

DETAILED_REPORT_SQL = f"""
SELECT m.id,
       row_number() OVER (ORDER BY p.product_name, d.dimension_name, m.measurement_date DESC, m.id DESC) AS rank,
       m.product_id, p.product_name, d.dimension_name, d.nominal_value, d.tolerance_minus, d.tolerance_plus,
       m.measured_value, m.measurement_date, m.inspector, m.machine_number, m.count, m.shift,
       {_JUDGED} AS in_tolerance
{_REPORT_ROWS}
"""

RECENT_MEASUREMENTS_SQL = f"""
SELECT m.id, row_number() OVER (ORDER BY m.measurement_date DESC, m.id DESC) AS rank,
       p.product_name, d.dimension_name, m.measured_value, m.measurement_date, {_JUDGED} AS in_tolerance
FROM measurements m JOIN dimensions d ON m.dimension_id = d.id JOIN products p ON m.product_id = p.id
ORDER BY m.measurement_date DESC, m.id DESC
LIMIT 10
"""

DIMENSION_SUMMARY_SQL = f"""
SELECT m.product_id, m.dimension_id, any_value(d.nominal_value) AS nominal_value,
       any_value(d.tolerance_minus) AS tolerance_minus, any_value(d.tolerance_plus) AS tolerance_plus,
       count(*) AS n, avg(m.measured_value) AS mean_value, min(m.measured_value) AS min_value,
       max(m.measured_value) AS max_value,
       count(*) FILTER (WHERE {_JUDGED}) AS in_count, count(*) FILTER (WHERE NOT {_JUDGED}) AS out_count
FROM measurements m JOIN dimensions d ON m.dimension_id = d.id
WHERE CAST(m.measurement_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY m.product_id, m.dimension_id
"""

TOLERANCE_RATES_MONTHLY_SQL = f"""
SELECT m.product_id, CAST(date_trunc('month', m.measurement_date) AS DATE) AS month, count(*) AS readings,
       count(*) FILTER (WHERE NOT {_JUDGED}) AS out_count,
       count(*) FILTER (WHERE NOT {_JUDGED}) / count(*) AS out_rate,
       count(DISTINCT m.submission_id) AS forms
FROM measurements m JOIN dimensions d ON m.dimension_id = d.id
GROUP BY 1, 2
"""

MACHINE_SHIFT_QUALITY_SQL = f"""
SELECT m.machine_number, m.shift, CAST(date_trunc('month', m.measurement_date) AS DATE) AS month,
       count(*) AS readings, count(*) FILTER (WHERE NOT {_JUDGED}) AS out_count,
       count(*) FILTER (WHERE NOT {_JUDGED}) / count(*) AS out_rate
FROM measurements m JOIN dimensions d ON m.dimension_id = d.id
GROUP BY 1, 2, 3
"""

INSPECTOR_ACTIVITY_SQL = f"""
SELECT m.inspector, CAST(date_trunc('month', m.measurement_date) AS DATE) AS month,
       count(DISTINCT m.submission_id) AS forms, count(*) AS readings,
       count(*) FILTER (WHERE NOT {_JUDGED}) AS out_count,
       count(*) FILTER (WHERE NOT {_JUDGED}) / count(*) AS out_rate
FROM measurements m JOIN dimensions d ON m.dimension_id = d.id
GROUP BY 1, 2
"""

DISTINCT_MACHINES_SQL = """
SELECT DISTINCT machine_number FROM measurements WHERE machine_number IS NOT NULL AND machine_number <> ''
"""

MEASUREMENT_DATES_SQL = """
SELECT measurement_date, row_number() OVER (ORDER BY measurement_date) AS rank
FROM (SELECT DISTINCT measurement_date FROM measurements)
"""

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in DOMAIN_TABLES)

ORPHAN_AUDIT_SQL = """
SELECT 'reading_without_product' AS check_name, count(*) AS rows FROM measurements m
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = m.product_id)
UNION ALL SELECT 'reading_without_dimension', count(*) FROM measurements m
  WHERE NOT EXISTS (SELECT 1 FROM dimensions d WHERE d.id = m.dimension_id)
UNION ALL SELECT 'reading_foreign_dimension', count(*) FROM measurements m JOIN dimensions d ON d.id = m.dimension_id
  WHERE d.product_id IS DISTINCT FROM m.product_id
UNION ALL SELECT 'dimension_without_product', count(*) FROM dimensions d
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = d.product_id)
UNION ALL SELECT 'mold_without_product', count(*) FROM molds o
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = o.product_id)
UNION ALL SELECT 'rework_without_mold', count(*) FROM rework_history r
  WHERE NOT EXISTS (SELECT 1 FROM molds o WHERE o.id = r.mold_id)
UNION ALL SELECT 'maintenance_without_mold', count(*) FROM maintenance_schedule s
  WHERE NOT EXISTS (SELECT 1 FROM molds o WHERE o.id = s.mold_id)
UNION ALL SELECT 'problem_without_mold', count(*) FROM mold_problems q
  WHERE NOT EXISTS (SELECT 1 FROM molds o WHERE o.id = q.mold_id)
UNION ALL SELECT 'assignment_without_mold', count(*) FROM machine_mold_assignments a
  WHERE NOT EXISTS (SELECT 1 FROM molds o WHERE o.id = a.mold_id)
"""

_PLAIN = "CASE WHEN contains(CAST({c} AS VARCHAR), '.') THEN CAST({c} AS VARCHAR) ELSE CAST({c} AS VARCHAR) || '.0' END"
_TOLERANCE = "'+' || " + _PLAIN.format(c="d.tolerance_plus") + " || '/-' || " + _PLAIN.format(c="d.tolerance_minus")
_DISPLAY = """CASE WHEN m.date_only THEN strftime(m.measurement_date, '%d-%m-%Y')
                  ELSE strftime(m.measurement_date, '%d-%m-%Y %H:%M') END"""

FORMAT_REPORT_SQL = f"""
SELECT m.id, {_DISPLAY} AS measurement_date, {_TOLERANCE} AS tolerance, {_JUDGED} AS in_tolerance
{_REPORT_ROWS}
"""

EXPORT_MEASUREMENTS_SQL = f"""
SELECT m.id,
       row_number() OVER (ORDER BY p.product_name, d.dimension_name, m.measurement_date DESC, m.id DESC) AS rank,
       p.product_name, d.dimension_name, d.nominal_value, {_TOLERANCE} AS tolerance,
       round(CAST(CAST(m.measured_value AS VARCHAR) AS DECIMAL(38, 18)), 3)::DOUBLE AS measured_value,
       {_DISPLAY} AS measurement_date, m.inspector, m.machine_number, m.count, m.shift
{_REPORT_ROWS}
"""

REENTERED_FORMS_SQL = """
WITH f AS (
  SELECT submission_id, min(id) AS first_id, min(measurement_date) AS first_ts,
         arg_min(struct_pack(p := product_id, m := machine_number, i := inspector,
                             d := CAST(measurement_date AS DATE)), id) AS h,
         list_sort(list(struct_pack(dim := dimension_id, v := measured_value))) AS readings
  FROM measurements WHERE submission_id IS NOT NULL GROUP BY submission_id),
k AS (SELECT submission_id, first_id, first_ts, struct_pack(h := h, r := readings) AS sig FROM f),
g AS (SELECT sig, arg_min(struct_pack(s := submission_id, t := first_ts), first_id) AS o, min(first_id) AS o_first
      FROM k GROUP BY sig HAVING count(*) > 1)
SELECT k.submission_id, g.o.s AS original_id, date_diff('second', g.o.t, k.first_ts) AS gap_seconds
FROM k JOIN g ON k.sig = g.sig
WHERE k.first_id > g.o_first
"""
