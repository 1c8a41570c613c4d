"""Index of the reference SQL kept beside the jobs.

Each job module states, for the queries SQL can express exactly, a DuckDB
query named ``<QUERY>_SQL`` over views named after the tables. This module
gathers them by that convention.
"""

from __future__ import annotations

import importlib

JOB_MODULES = ("reports", "catalog", "molds", "files", "service", "intake", "quality")


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for name in JOB_MODULES:
        mod = importlib.import_module(f"tolvane.plans.{name}")
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                out[attr[: -len("_SQL")].lower()] = value
    return out
