"""Mold monitoring: maintenance status, usage bands, overviews, histories and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tolvane.functions.numbers import thousands
from tolvane.functions.text import contains_unicode_ci
from tolvane.operators.ordered import global_rank, previous_in_order
from tolvane.operators.paging import PER_PAGE, page_of_rank, total_pages

DUE_SOON_CYCLES = 5000
def newest_first() -> list:
    return [F.col("created_date").desc(), F.col("id").desc()]


def remaining():
    """Cycles left before maintenance: threshold minus counter."""
    return F.col("maintenance_threshold") - F.col("total_cycles")


def status_of(rem, due_soon: int = DUE_SOON_CYCLES):
    """'overdue' at 0 or below, 'due_soon' up to ``due_soon``, else 'ok'; NULL stays NULL."""
    return F.when(rem <= 0, F.lit("overdue")).when(rem <= due_soon, F.lit("due_soon")).when(
        rem.isNotNull(), F.lit("ok"))


def color_of(status):
    return F.when(status == "overdue", F.lit("red")).when(status == "due_soon", F.lit("orange")).when(
        status == "ok", F.lit("green"))


def mold_status(molds: DataFrame, due_soon: int = DUE_SOON_CYCLES) -> DataFrame:
    rem = remaining()
    st = status_of(rem, due_soon)
    return molds.select("id", rem.alias("cycles_remaining"), st.alias("maintenance_status"),
                        color_of(st).alias("status_color"))


def mold_usage(molds: DataFrame) -> DataFrame:
    """Cycles as a percentage of the threshold and a green/yellow/red band judged on integers."""
    c, t = F.col("total_cycles"), F.col("maintenance_threshold")
    pct = F.when(t != 0, F.lit(100.0) * c.cast("double") / t.cast("double"))
    band = (F.when(pct.isNull(), None)
            .when(F.lit(100) * c < F.lit(70) * t, F.lit("green"))
            .when(F.lit(100) * c < F.lit(90) * t, F.lit("yellow"))
            .otherwise(F.lit("red")))
    return molds.select("id", pct.alias("usage_pct"), band.alias("band"))


def _with_product(molds: DataFrame, products: DataFrame) -> DataFrame:
    prods = products.select(F.col("id").alias("_pid"), "product_name")
    return molds.join(prods, molds["product_id"] == prods["_pid"]).drop("_pid")


def overview_rows(molds: DataFrame, products: DataFrame) -> DataFrame:
    rem = remaining()
    return _with_product(molds, products).withColumn("cycles_remaining", rem).withColumn(
        "maintenance_status", status_of(rem)).withColumn("status_color", color_of(F.col("maintenance_status")))


def mold_overview(molds: DataFrame, products: DataFrame) -> DataFrame:
    """Molds of existing products with status, newest first."""
    rows = overview_rows(molds, products)
    return global_rank(rows, newest_first()).select(
        "id", "rank", "mold_name", "mold_number", "product_name", "total_cycles", "maintenance_threshold",
        "cycles_remaining", "maintenance_status", "created_date")


def filter_molds(molds: DataFrame, products: DataFrame, status: str | None = None, term: str = "",
                 sort_by: str = "cycles_remaining", descending: bool = False) -> DataFrame:
    """Overview rows by status and a literal, Unicode case-insensitive term on mold or product name."""
    rows = overview_rows(molds, products)
    if status is not None:
        rows = rows.filter(F.col("maintenance_status") == F.lit(status))
    if term:
        rows = rows.filter(contains_unicode_ci(F.col("mold_name"), term)
                           | contains_unicode_ci(F.col("product_name"), term))
    key = F.col(sort_by).desc() if descending else F.col(sort_by).asc()
    idk = F.col("id").desc() if descending else F.col("id").asc()
    return global_rank(rows, [key, idk]).select("id", "rank", "mold_name", "product_name", "cycles_remaining")


def mold_details(molds: DataFrame, products: DataFrame) -> DataFrame:
    """Every mold column plus product name; molds of deleted products are absent."""
    return _with_product(molds, products).select(
        "id", "product_id", "product_name", "mold_name", "mold_number", "total_cycles", "maintenance_threshold",
        "last_maintenance_date", "status", "created_date", "specifications_pdf", "comment")


def mold_history(molds: DataFrame, products: DataFrame, rework: DataFrame, maintenance: DataFrame,
                 problems: DataFrame) -> DataFrame:
    """Rework, maintenance and problem rows of molds that have a product, ranked per mold and kind."""
    known = _with_product(molds, products).select(F.col("id").alias("mold_id"))
    parts = [
        rework.select("mold_id", F.lit("rework").alias("kind"), F.col("id").alias("record_id"),
                      F.col("rework_date").alias("event_date"), F.col("rework_type").alias("type"),
                      F.lit(None).cast("string").alias("status")),
        maintenance.select("mold_id", F.lit("maintenance").alias("kind"), F.col("id").alias("record_id"),
                           F.col("scheduled_date").cast("timestamp_ntz").alias("event_date"),
                           F.col("maintenance_type").alias("type"), "status"),
        problems.select("mold_id", F.lit("problem").alias("kind"), F.col("id").alias("record_id"),
                        F.col("report_date").alias("event_date"), F.col("problem_type").alias("type"), "status"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).join(known, "mold_id", "left_semi")
    ranked = global_rank(rows, [F.col("event_date").desc(), F.col("record_id").desc()],
                         partition_by=["mold_id", "kind"])
    return ranked.select("mold_id", "kind", "record_id", "rank", "event_date", "type", "status")


def mold_dashboard(molds: DataFrame, products: DataFrame, problems: DataFrame,
                   per_page: int = PER_PAGE) -> DataFrame:
    """Molds with product name and problem count, newest first, with page figures.

    Problems are counted per mold before the join. The total counts distinct
    mold ids before the product join, so molds of deleted products count.
    """
    counts = problems.groupBy("mold_id").agg(F.count(F.lit(1)).alias("problem_count"))
    rows = _with_product(molds, products).join(counts, molds["id"] == counts["mold_id"], "left")
    rows = rows.withColumn("problem_count", F.coalesce("problem_count", F.lit(0)).cast("bigint"))
    total = molds.agg(F.count_distinct("id")).first()[0] or 0
    ranked = global_rank(rows, newest_first())
    return ranked.select(
        "id", "rank", page_of_rank(F.col("rank"), per_page).alias("page"), "mold_name", "product_name",
        "problem_count", F.lit(total).cast("bigint").alias("total"),
        F.lit(total_pages(total, per_page)).cast("bigint").alias("total_pages"))


def format_molds(molds: DataFrame) -> DataFrame:
    """Cycle figures as display text: thousands separators, remaining or exceeded."""
    rows = molds.filter(F.col("total_cycles").isNotNull() & F.col("maintenance_threshold").isNotNull())
    r = remaining()
    return rows.select(
        "id", thousands(F.col("total_cycles")).alias("cycles_text"),
        thousands(F.col("maintenance_threshold")).alias("threshold_text"),
        F.when(r > 0, thousands(r)).alias("remaining_text"),
        F.when(r <= 0, thousands(F.abs(r))).alias("exceeded_text"))


def active_assignments(assignments: DataFrame, molds: DataFrame, products: DataFrame) -> DataFrame:
    """Active machine-to-mold rows with mold and product names, latest first."""
    m = molds.select(F.col("id").alias("mold_id"), F.col("product_id").alias("_mp"), "mold_name", "mold_number")
    p = products.select(F.col("id").alias("_mp"), "product_name")
    rows = assignments.filter(F.col("status") == F.lit("active")).join(m, "mold_id").join(p, "_mp")
    ranked = global_rank(rows, [F.col("assigned_date").desc(), F.col("id").desc()])
    return ranked.select("id", "rank", "machine_number", "mold_id", "mold_name", "mold_number", "product_name",
                         "assigned_date", "assigned_by")


def recent_machine_activity(machine_state: DataFrame, products: DataFrame, molds: DataFrame,
                            k: int = 10) -> DataFrame:
    """The ``k`` latest machine updates with product and every mold of it (limit after the joins)."""
    p = products.select(F.col("id").alias("last_product_id"), "product_name")
    m = molds.select(F.col("id").alias("mold_id"), F.col("product_id").alias("_mp"), "mold_number")
    rows = machine_state.filter(F.col("last_update").isNotNull()).join(p, "last_product_id").join(
        m, F.col("last_product_id") == F.col("_mp"), "left")
    order = [F.col("last_update").desc(), F.col("machine_number").desc(), F.col("mold_id").desc_nulls_last()]
    top = rows.orderBy(*order).limit(k)
    # ``k`` rows after the limit: numbering them in one partition is free.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                      "machine_number", "product_name", "last_count", "last_update", "mold_id", "mold_number")


def recent_problems(problems: DataFrame, molds: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` latest problems with mold and product names."""
    m = molds.select(F.col("id").alias("mold_id"), F.col("product_id").alias("_mp"), "mold_name")
    p = products.select(F.col("id").alias("_mp"), "product_name")
    rows = problems.join(m, "mold_id").join(p, "_mp")
    order = [F.col("report_date").desc(), F.col("id").desc()]
    top = rows.orderBy(*order).limit(k)
    return top.select("id", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "mold_id",
                      "mold_name", "product_name", "problem_type", "report_date")


PROBLEM_FIELDS = ["id", "problem_type", "description", "inspector", "report_date", "comments", "status"]


def mold_problem_documents(molds: DataFrame, products: DataFrame, problems: DataFrame) -> DataFrame:
    """One nested document per mold: name, number, product and its problems newest first.

    The list of one mold is the document itself, so it is gathered per
    mold; only the problem columns travel, sorted by (report_date, id).
    """
    entry = F.struct(F.col("report_date").alias("_d"), F.col("id").alias("_i"),
                     F.struct(*PROBLEM_FIELDS).alias("p"))
    lists = problems.groupBy("mold_id").agg(F.sort_array(F.collect_list(entry), asc=False).alias("_l"))
    lists = lists.select("mold_id", F.transform("_l", lambda e: e["p"]).alias("problems"))
    p = products.select(F.col("id").alias("_pid"), "product_name")
    base = molds.join(p, molds["product_id"] == p["_pid"], "left")
    out = base.join(lists, base["id"] == lists["mold_id"], "left")
    empty = F.array().cast(lists.schema["problems"].dataType)
    return out.select(F.col("id").alias("mold_id"), "mold_name", "mold_number", "product_name",
                      F.coalesce(F.col("problems"), empty).alias("problems"))


def maintenance_backlog(schedule: DataFrame, molds: DataFrame, as_of) -> DataFrame:
    """Per mold, planned maintenance past due as of a date, with the oldest due date."""
    due = schedule.filter((F.col("status") == F.lit("scheduled")) & F.col("completed_date").isNull()
                          & (F.col("scheduled_date") < F.lit(as_of).cast("date")))
    agg = due.groupBy("mold_id").agg(F.count(F.lit(1)).alias("overdue"), F.min("scheduled_date").alias("oldest_due"))
    ids = molds.select(F.col("id").alias("_mid")).distinct().withColumn("_known", F.lit(True))
    out = agg.join(ids, agg["mold_id"] == ids["_mid"], "left")
    return out.select("mold_id", "overdue", "oldest_due", F.coalesce("_known", F.lit(False)).alias("known_mold"))


def history_forms(measurements: DataFrame) -> DataFrame:
    """Stored forms: readings sharing a submission id, ordered by their smallest reading id, with that reading's header."""
    rows = measurements.filter(F.col("submission_id").isNotNull() & F.col("machine_number").isNotNull()
                               & F.col("count").isNotNull())
    return rows.groupBy("submission_id").agg(
        F.min("id").alias("form_order"),
        F.min_by(F.struct("machine_number", "product_id", "count", "measurement_date"), F.col("id")).alias("f"),
    ).select("form_order", "f.*")


def history_credits(measurements: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """``(product_id, credit, credited_at)`` of every changeover in the stored history, dated by the form that triggers it."""
    from tolvane.operators.ordered import order_bucket_width

    forms = history_forms(measurements)
    width = bucket_width or order_bucket_width(forms, "form_order")
    prev = previous_in_order(forms, ["machine_number"], "form_order", ["product_id", "count"], width)
    credits = prev.filter(F.col("prev_product_id").isNotNull() & (F.col("product_id") != F.col("prev_product_id")))
    return credits.select(F.col("prev_product_id").alias("product_id"), F.col("prev_count").alias("credit"),
                          F.col("measurement_date").alias("credited_at"))


def maintenance_forecast(molds: DataFrame, measurements: DataFrame, as_of: str, days: int = 90) -> DataFrame:
    """Days until each mold reaches its threshold if it goes on as in the ``days`` calendar days before ``as_of``.

    0 for a mold that has reached it, NULL for one that gains no cycles.
    """
    day, end = F.to_date("credited_at"), F.lit(as_of).cast("date")
    recent = history_credits(measurements).where((day >= F.date_sub(end, days)) & (day < end)).groupBy(
        F.col("product_id").alias("_product")).agg(F.sum("credit").alias("_sum"))
    out = molds.join(recent, F.col("product_id") == F.col("_product"), "left").select(
        "id", remaining().alias("cycles_remaining"), F.coalesce("_sum", F.lit(0)).alias("recent_cycles"))
    return out.withColumn("days_left", F.expr(
        f"CASE WHEN cycles_remaining <= 0 THEN 0 WHEN recent_cycles > 0 THEN ({days} * cycles_remaining + recent_cycles - 1) div recent_cycles END"))


def rebuild_cycles_from_history(measurements: DataFrame, molds: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Cycles each mold accrued from the stored history, replaying changeovers per machine."""
    per_product = history_credits(measurements, bucket_width).groupBy(F.col("product_id").alias("_cp")).agg(
        F.sum("credit").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    out = molds.select("id", "product_id").join(per_product, F.col("product_id") == F.col("_cp"), "left")
    return out.select("id", F.coalesce("_sum", F.lit(0)).cast("bigint").alias("history_cycles"),
                      F.coalesce("_n", F.lit(0)).cast("bigint").alias("changeovers"))
