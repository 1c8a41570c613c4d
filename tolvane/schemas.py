"""Declared schemas of the shop's tables.

Every scan uses these types; nothing is inferred. Timestamps are zone-less
plant-local time (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

L, D, S, B, TS, DT, I = LongType(), DoubleType(), StringType(), BooleanType(), TimestampNTZType(), DateType(), IntegerType()


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


PRODUCTS = _struct(
    ("id", L), ("product_name", S), ("drawing_number", S), ("drawing_path", S),
    ("drawing_path_2", S), ("comments", S),
)

DIMENSIONS = _struct(
    ("id", L), ("product_id", L), ("dimension_name", S), ("nominal_value", D),
    ("tolerance_minus", D), ("tolerance_plus", D),
)

MEASUREMENTS = _struct(
    ("id", L), ("product_id", L), ("dimension_id", L), ("measured_value", D),
    ("measurement_date", TS), ("machine_number", S), ("count", L), ("inspector", S),
    ("shift", S), ("submission_id", S), ("date_only", B),
)

MOLDS = _struct(
    ("id", L), ("product_id", L), ("mold_name", S), ("mold_number", S), ("total_cycles", L),
    ("maintenance_threshold", L), ("last_maintenance_date", TS), ("status", S),
    ("created_date", TS), ("specifications_pdf", S), ("comment", S),
)

REWORK_HISTORY = _struct(
    ("id", L), ("mold_id", L), ("rework_type", S), ("rework_date", TS), ("technician", S),
    ("description", S), ("before_photo_path", S), ("after_photo_path", S),
    ("parts_replaced", S), ("cost", D), ("completed_date", TS),
)

MAINTENANCE_SCHEDULE = _struct(
    ("id", L), ("mold_id", L), ("maintenance_type", S), ("scheduled_date", DT),
    ("completed_date", TS), ("technician", S), ("checklist_items", S), ("notes", S),
    ("technician_notes", S), ("status", S),
)

MOLD_PROBLEMS = _struct(
    ("id", L), ("mold_id", L), ("problem_type", S), ("description", S), ("inspector", S),
    ("report_date", TS), ("comments", S), ("status", S),
)

MACHINE_LAST_PRODUCT = _struct(
    ("machine_number", S), ("last_product_id", L), ("last_count", L),
    ("last_measurement_id", L), ("last_update", TS),
)

MACHINE_MOLD_ASSIGNMENTS = _struct(
    ("id", L), ("machine_number", S), ("mold_id", L), ("assigned_date", TS),
    ("assigned_by", S), ("status", S),
)

SUBMISSIONS = _struct(
    ("seq", L), ("received_at", TS), ("product_id", S), ("machine_number", S), ("count", S),
    ("measurement_date", S), ("shift", S), ("inspector", S),
    ("fields", MapType(S, S, True)),
)

MOLD_REQUESTS = _struct(
    ("seq", L), ("received_at", TS), ("action", S), ("mold_id", L), ("rework_id", L),
    ("maintenance_id", L), ("problem_id", L), ("actor", S), ("role", S), ("kind", S),
    ("description", S), ("value", S),
)

FILE_LISTING = _struct(
    ("seq", L), ("received_at", TS), ("kind", S), ("name", S), ("length", L),
    ("product_id", L), ("mold_id", L), ("slot", I),
)

CATALOG_REQUESTS = _struct(
    ("seq", L), ("received_at", TS), ("action", S), ("role", S), ("product_id", L), ("dimension_id", L), ("mold_id", L),
    ("slot", I), ("name", S), ("drawing_number", S), ("drawing_path", S), ("drawing_path_2", S), ("nominal_value", S),
    ("tolerance_minus", S), ("tolerance_plus", S), ("comments", S),
)

# Older extracts of readings: the machine column had another name and the
# submission header columns did not exist yet.
LEGACY_MEASUREMENTS = _struct(
    ("id", L), ("product_id", L), ("dimension_id", L), ("measured_value", D),
    ("measurement_date", TS), ("batch_number", S), ("inspector", S),
)

SCHEMAS: dict[str, StructType] = {
    "products": PRODUCTS,
    "dimensions": DIMENSIONS,
    "measurements": MEASUREMENTS,
    "molds": MOLDS,
    "rework_history": REWORK_HISTORY,
    "maintenance_schedule": MAINTENANCE_SCHEDULE,
    "mold_problems": MOLD_PROBLEMS,
    "machine_last_product": MACHINE_LAST_PRODUCT,
    "machine_mold_assignments": MACHINE_MOLD_ASSIGNMENTS,
    "submissions": SUBMISSIONS,
    "mold_requests": MOLD_REQUESTS,
    "file_listing": FILE_LISTING,
    "catalog_requests": CATALOG_REQUESTS,
}

# The nine stored tables, as opposed to the arrival logs.
DOMAIN_TABLES = (
    "products", "dimensions", "measurements", "molds", "rework_history",
    "maintenance_schedule", "mold_problems", "machine_last_product",
    "machine_mold_assignments",
)

ARRIVAL_LOGS = ("submissions", "mold_requests", "file_listing")

# Defaults the table definitions apply to columns a writer leaves out.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "measurements": {"date_only": False},
    "molds": {"total_cycles": 0, "maintenance_threshold": 50000, "status": "active"},
    "maintenance_schedule": {"status": "scheduled"},
    "mold_problems": {"status": "open"},
    "machine_mold_assignments": {"status": "active"},
}
