"""Display labels of maintenance type codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eleven maintenance type codes and their Bulgarian display labels, as
# the shop's screens show them. Matching is exact and case-sensitive.
MAINTENANCE_LABELS = {
    "preventive": "Профилактична",
    "corrective": "Корективна",
    "emergency": "Аварийна",
    "scheduled": "Планирана",
    "technical": "Техническо обслужване",
    "polishing": "Полиране",
    "part_replacement": "Смяна на части",
    "cleaning": "Почистване",
    "adjustment": "Регулиране",
    "repair": "Ремонт",
    "other": "Друго",
}


def maintenance_label(code: Column) -> Column:
    """The label of a known code; any other value (and NULL) passes through."""
    pairs = [F.lit(x) for kv in MAINTENANCE_LABELS.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code), code)
