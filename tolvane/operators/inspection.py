"""Inspection reports: verdicts, period reports, exports and quality rollups.

Readings join their dimension on ``dimension_id`` alone (a reading may cite
another product's dimension) and their product on the reading's own
``product_id``. Reports always use the current spec.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tolvane.functions.dates import display_timestamp, month_start
from tolvane.functions.numbers import plain_number
from tolvane.functions.tolerance import in_tolerance, lower_limit, upper_limit
from tolvane.operators.ordered import global_rank

DEFAULT_PERIOD_DAYS = 30


def _spec(dimensions: DataFrame) -> DataFrame:
    return dimensions.select(
        F.col("id").alias("dimension_id"), F.col("product_id").alias("spec_product_id"), "dimension_name",
        "nominal_value", "tolerance_minus", "tolerance_plus")


def judged(measurements: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Readings with their dimension's spec and verdict (inner join on ``dimension_id``)."""
    return measurements.join(_spec(dimensions), "dimension_id").withColumn("in_tolerance", in_tolerance())


def tolerance_check(measurements: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Every reading with a known dimension, its band limits and verdict."""
    return judged(measurements, dimensions).select(
        "id", "dimension_id", "measured_value",
        lower_limit().alias("lower_limit"), upper_limit().alias("upper_limit"), "in_tolerance")


def _as_date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


def filter_period(measurements: DataFrame, start=None, end=None, product_id: int | None = None,
                  as_of=None) -> DataFrame:
    """Readings whose calendar day lies in ``[start, end]``; by default the 31 days ending ``as_of``.

    The day test is also stated as a timestamp range so the Parquet scan can
    skip row groups and month partitions.
    """
    if start is None or end is None:
        if as_of is None:
            raise ValueError("give start and end, or as_of for the default period")
        end = _as_date(as_of)
        start = end - _dt.timedelta(days=DEFAULT_PERIOD_DAYS)
    start, end = _as_date(start), _as_date(end)
    lo = _dt.datetime.combine(start, _dt.time())
    hi = _dt.datetime.combine(end + _dt.timedelta(days=1), _dt.time())
    ts = F.col("measurement_date")
    out = measurements.filter((ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz")))
    out = out.filter(F.to_date(ts).between(F.lit(start), F.lit(end)))
    if product_id is not None:
        out = out.filter(F.col("product_id") == F.lit(product_id))
    return out


def report_order() -> list:
    """Product name, dimension name (binary order), newest first, then id descending."""
    return [F.col("product_name").asc(), F.col("dimension_name").asc(),
            F.col("measurement_date").desc(), F.col("id").desc()]


def report_rows(measurements: DataFrame, dimensions: DataFrame, products: DataFrame, start, end,
                product_id: int | None = None) -> DataFrame:
    """Period readings with spec, product name and header, before ranking (keeps ``date_only``)."""
    period = filter_period(measurements, start, end, product_id)
    prods = products.select(F.col("id").alias("product_id"), "product_name")
    return period.join(_spec(dimensions), "dimension_id").join(prods, "product_id").select(
        "id", "product_id", "product_name", "dimension_name", "nominal_value", "tolerance_minus",
        "tolerance_plus", "measured_value", "measurement_date", "inspector", "machine_number", "count",
        "shift", "date_only")


REPORT_COLUMNS = ["id", "rank", "product_id", "product_name", "dimension_name", "nominal_value",
                  "tolerance_minus", "tolerance_plus", "measured_value", "measurement_date", "inspector",
                  "machine_number", "count", "shift"]


def measurement_report(measurements: DataFrame, dimensions: DataFrame, products: DataFrame, start, end,
                       product_id: int | None = None) -> DataFrame:
    """The period report, ranked by product name, dimension name, newest first."""
    rows = report_rows(measurements, dimensions, products, start, end, product_id)
    return global_rank(rows, report_order()).select(*REPORT_COLUMNS)


def detailed_report(measurements: DataFrame, dimensions: DataFrame, products: DataFrame, start, end,
                    product_id: int | None = None) -> DataFrame:
    """The period report plus the verdict on the unrounded reading."""
    rows = report_rows(measurements, dimensions, products, start, end, product_id)
    rows = rows.withColumn("in_tolerance", in_tolerance())
    return global_rank(rows, report_order()).select(*REPORT_COLUMNS, "in_tolerance")


def tolerance_text(plus=None, minus=None):
    """'+<plus>/-<minus>' in plain decimal notation (columns default to the spec's tolerances)."""
    plus = F.col("tolerance_plus") if plus is None else plus
    minus = F.col("tolerance_minus") if minus is None else minus
    return F.concat(F.lit("+"), plain_number(plus), F.lit("/-"), plain_number(minus))


def format_report(rows: DataFrame) -> DataFrame:
    """Display form of report rows: date text, tolerance text and verdict."""
    return rows.select(
        "id", display_timestamp(F.col("measurement_date"), F.col("date_only")).alias("measurement_date"),
        tolerance_text().alias("tolerance"), in_tolerance().alias("in_tolerance"))


def export_columns() -> list:
    """Report rows as the export shows them: the reading rounded to 3 places, tolerance and date as text, no verdict."""
    return ["product_name", "dimension_name", "nominal_value", tolerance_text().alias("tolerance"),
            F.round("measured_value", 3).alias("measured_value"),
            display_timestamp(F.col("measurement_date"), F.col("date_only")).alias("measurement_date"),
            "inspector", "machine_number", "count", "shift"]


def export_rows(measurements: DataFrame, dimensions: DataFrame, products: DataFrame, start, end,
                product_id: int | None = None) -> DataFrame:
    """The export dataset with each row's id and place in the report."""
    rows = report_rows(measurements, dimensions, products, start, end, product_id)
    return global_rank(rows, report_order()).select("id", "rank", *export_columns())


#: The fields of an export file in their order, with their labels.
EXPORT_LABELS = {
    "product_name": "Product", "dimension_name": "Dimension", "measured_value": "Measured Value",
    "nominal_value": "Nominal", "tolerance": "Tolerance (+/-)", "measurement_date": "Measurement Date",
    "inspector": "Inspector", "machine_number": "Machine", "count": "Count", "shift": "Shift",
}
#: Quotes inside a field are doubled and white space stays, so that every text survives. NULL and '' are empty fields.
_FILE_FORM = {"escape": '"', "emptyValue": "", "nullValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_export(rows: DataFrame, folder: str) -> None:
    """Write report rows as CSV files with a header of labels, in report order within and across files."""
    shown = rows.orderBy(*report_order()).select(*export_columns())
    labelled = shown.select(*(F.col(c).alias(label) for c, label in EXPORT_LABELS.items()))
    labelled.write.mode("errorifexists").options(header=True, **_FILE_FORM).csv(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of written export files as their reader gets them, each with the ``labels`` that its own file has.

    A file's first record is its header, whatever the data says. Fields can hold
    line breaks, so each file is read by one task.
    """
    fields = ", ".join(f"{c} string" for c in EXPORT_LABELS)
    records = spark.read.schema(fields).options(header=False, multiLine=True, **_FILE_FORM).csv(folder).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_place"))
    headers = records.groupBy("_file").agg(F.min("_place").alias("_first"), F.min_by(F.array(*EXPORT_LABELS), "_place").alias("labels"))
    kinds = {"measured_value": "double", "nominal_value": "double", "count": "bigint"}
    return records.join(headers, "_file").where("_place > _first").select(
        "labels", *(F.col(c).cast(kinds.get(c, "string")).alias(c) for c in EXPORT_LABELS))


def recent_measurements(measurements: DataFrame, dimensions: DataFrame, products: DataFrame,
                        k: int = 10) -> DataFrame:
    """The ``k`` latest readings with product, spec and verdict (limit after the joins)."""
    prods = products.select(F.col("id").alias("product_id"), "product_name")
    rows = measurements.join(_spec(dimensions), "dimension_id").join(prods, "product_id")
    top = rows.orderBy(F.col("measurement_date").desc(), F.col("id").desc()).limit(k)
    top = top.withColumn("in_tolerance", in_tolerance())
    return top.select(
        # ``k`` rows after the limit: numbering them in one partition is free.
        "id", F.row_number().over(Window.orderBy(F.col("measurement_date").desc(), F.col("id").desc()))
        .cast("bigint").alias("rank"),
        "product_name", "dimension_name", "measured_value", "measurement_date", "in_tolerance")


def dimension_summary(measurements: DataFrame, dimensions: DataFrame, start, end) -> DataFrame:
    """Per (reading's product, dimension) over a period: count, mean, extremes, in/out counts."""
    rows = judged(filter_period(measurements, start, end), dimensions)
    return rows.groupBy("product_id", "dimension_id").agg(
        F.first("nominal_value").alias("nominal_value"),
        F.first("tolerance_minus").alias("tolerance_minus"),
        F.first("tolerance_plus").alias("tolerance_plus"),
        F.count(F.lit(1)).alias("n"),
        F.avg("measured_value").alias("mean_value"),
        F.min("measured_value").alias("min_value"),
        F.max("measured_value").alias("max_value"),
        F.count_if(F.col("in_tolerance")).alias("in_count"),
        F.count_if(~F.col("in_tolerance")).alias("out_count"),
    )


def _rates(rows: DataFrame, keys: list, with_forms: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("readings"), F.count_if(~F.col("in_tolerance")).alias("out_count")]
    if with_forms:
        aggs.append(F.count_distinct("submission_id").alias("forms"))
    out = rows.groupBy(*keys).agg(*aggs)
    return out.withColumn("out_rate", F.col("out_count") / F.col("readings"))


def tolerance_rates_monthly(measurements: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Per (reading's product, month): judged readings, out-of-tolerance count and rate, forms."""
    rows = judged(measurements, dimensions).withColumn("month", month_start(F.col("measurement_date")))
    return _rates(rows, ["product_id", "month"], True).select(
        "product_id", "month", "readings", "out_count", "out_rate", "forms")


def machine_shift_quality(measurements: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Per (machine, shift, month): judged readings and out-of-tolerance count and rate."""
    rows = judged(measurements, dimensions).withColumn("month", month_start(F.col("measurement_date")))
    return _rates(rows, ["machine_number", "shift", "month"], False).select(
        "machine_number", "shift", "month", "readings", "out_count", "out_rate")


def inspector_activity(measurements: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Per (inspector, month): forms entered, judged readings and the share out of tolerance."""
    rows = judged(measurements, dimensions).withColumn("month", month_start(F.col("measurement_date")))
    return _rates(rows, ["inspector", "month"], True).select(
        "inspector", "month", "forms", "readings", "out_count", "out_rate")


def deviation_quantiles(measurements: DataFrame, dimensions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per dimension: exact count and extremes of reading minus nominal, approximate median and p95.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so a hot dimension does not gather its rows.
    """
    rows = measurements.join(_spec(dimensions), "dimension_id").withColumn(
        "deviation", F.col("measured_value") - F.col("nominal_value"))
    q = F.percentile_approx("deviation", [0.5, 0.95], accuracy)
    return rows.groupBy("dimension_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("deviation").alias("min_dev"), F.max("deviation").alias("max_dev"),
        q.alias("q"),
    ).select("dimension_id", "n", "min_dev", "max_dev", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def rejudge_after_spec_change(measurements: DataFrame, old_dimensions: DataFrame,
                              new_dimensions: DataFrame) -> DataFrame:
    """Readings whose verdict flips between the old and the new spec of their dimension."""
    old = _spec(old_dimensions).select("dimension_id", *[F.col(c).alias("old_" + c) for c in (
        "nominal_value", "tolerance_minus", "tolerance_plus")])
    new = _spec(new_dimensions).select("dimension_id", *[F.col(c).alias("new_" + c) for c in (
        "nominal_value", "tolerance_minus", "tolerance_plus")])
    specs = old.join(new, "dimension_id")
    v = F.col("measured_value")
    old_v = in_tolerance(v, F.col("old_nominal_value"), F.col("old_tolerance_minus"), F.col("old_tolerance_plus"))
    new_v = in_tolerance(v, F.col("new_nominal_value"), F.col("new_tolerance_minus"), F.col("new_tolerance_plus"))
    rows = measurements.select("id", "dimension_id", "measured_value").join(specs, "dimension_id")
    return rows.select("id", "dimension_id", old_v.alias("old_in_tolerance"), new_v.alias("new_in_tolerance")).filter(
        F.col("old_in_tolerance") != F.col("new_in_tolerance"))


def reentered_forms(measurements: DataFrame) -> DataFrame:
    """Stored forms entered again: same product, machine, inspector, day and readings, other id.

    Each form collapses to one row holding its sorted readings; forms are
    then grouped by that signature, and every form but the earliest is
    reported against it.
    """
    rows = measurements.filter(F.col("submission_id").isNotNull())
    forms = rows.groupBy("submission_id").agg(
        F.min("id").alias("first_id"),
        F.min_by(F.struct("product_id", "machine_number", "inspector"), F.col("id")).alias("h"),
        F.min("measurement_date").alias("first_ts"),
        F.min_by(F.to_date("measurement_date"), F.col("id")).alias("day"),
        F.array_sort(F.collect_list(F.struct("dimension_id", "measured_value"))).alias("readings"),
    )
    sig = [F.col("h.product_id"), F.col("h.machine_number"), F.col("h.inspector"), F.col("day"), F.col("readings")]
    keyed = forms.select("submission_id", "first_id", "first_ts", F.struct(*sig).alias("signature"))
    originals = keyed.groupBy("signature").agg(
        F.min_by(F.struct("submission_id", "first_ts"), F.col("first_id")).alias("o"),
        F.min("first_id").alias("o_first"), F.count(F.lit(1)).alias("n"),
    ).filter(F.col("n") > 1)
    return keyed.join(originals, "signature").filter(F.col("first_id") > F.col("o_first")).select(
        "submission_id", F.col("o.submission_id").alias("original_id"),
        F.timestamp_diff("SECOND", F.col("o.first_ts"), F.col("first_ts")).alias("gap_seconds"))


def distinct_machines(measurements: DataFrame) -> DataFrame:
    """Machines that have readings, exact text, without NULL or ''."""
    m = F.col("machine_number")
    return measurements.filter(m.isNotNull() & (m != F.lit(""))).select("machine_number").distinct()


def measurement_dates(measurements: DataFrame) -> DataFrame:
    """Distinct stored reading times, ranked ascending."""
    d = measurements.select("measurement_date").distinct()
    return global_rank(d, [F.col("measurement_date").asc()]).select("measurement_date", "rank")
