"""What inspection results say about machines, processes and repairs.

Verdicts are those of the inspection reports. One machine or product may hold
most readings, so ordered state runs over calendar days first and over the
forms of a day after that.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tolvane.functions.tolerance import in_tolerance, lower_limit, upper_limit
from tolvane.operators.effects import level_effects
from tolvane.operators.inspection import judged
from tolvane.operators.molds import history_credits
from tolvane.operators.ordered import dealt

#: Days before and after a repair whose readings are compared.
EFFECT_DAYS = 30
#: Cycles in one step of wear.
WEAR_STEP = 5000


def judged_forms(measurements: DataFrame, dimensions: DataFrame) -> DataFrame:
    """One row per stored form with judged readings: its header, its smallest reading id as ``place``, and whether it is ``bad``."""
    spec = dimensions.select(F.col("id").alias("dimension_id"), "nominal_value", "tolerance_minus", "tolerance_plus")
    rows = measurements.where("submission_id is not null").join(spec, "dimension_id", "left").withColumn("_pass", in_tolerance())
    forms = rows.groupBy("submission_id").agg(
        F.min_by(F.struct("machine_number", "product_id", "measurement_date"), "id").alias("h"), F.min("id").alias("place"),
        F.count("_pass").alias("judged"), F.count_if(~F.col("_pass")).alias("out"))
    return forms.where("judged > 0").select("submission_id", "h.*", "place", (F.col("out") > 0).alias("bad"))


def containment_windows(measurements: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Every unbroken run of bad forms of a machine and product, between the good form before it and the one after.

    All forms of a run have the same last good form before them, which therefore
    names the run. It is looked for among the forms of the same day, and, where
    that day has none, taken from the days before; the next good one likewise.
    """
    at = F.struct("measurement_date", "place")
    forms = judged_forms(measurements, dimensions).withColumn("at", at).withColumn("day", F.to_date("measurement_date"))
    forms = forms.withColumn("good", F.when(~F.col("bad"), at))
    key = ["machine_number", "product_id"]
    days = Window.partitionBy(*key).orderBy("day")
    carried = forms.groupBy(*key, "day").agg(F.max("good").alias("last"), F.min("good").alias("first")).select(
        *(F.col(c).alias(f"_{c}") for c in [*key, "day"]),
        F.max("last").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("from_before"),
        F.min("first").over(days.rowsBetween(1, Window.unboundedFollowing)).alias("from_after"))
    today = Window.partitionBy(*key, "day").orderBy("at")
    forms = forms.withColumn("before", F.max("good").over(today.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        "after", F.min("good").over(today.rowsBetween(1, Window.unboundedFollowing))).where("bad")
    same = [forms[c].eqNullSafe(carried[f"_{c}"]) for c in [*key, "day"]]
    runs = forms.join(carried, same).withColumn("before", F.coalesce("before", "from_before")).withColumn(
        "after", F.coalesce("after", "from_after"))
    return runs.groupBy(*key, "before").agg(
        F.min_by("submission_id", "at").alias("first_bad"), F.min("measurement_date").alias("first_bad_date"),
        F.count(F.lit(1)).alias("bad_forms"), F.max("after").alias("after")).select(
        "first_bad", *key, "first_bad_date", "bad_forms", F.col("before.measurement_date").alias("last_good_date"),
        F.col("after.measurement_date").alias("next_good_date"))


def rework_effect(rework: DataFrame, molds: DataFrame, measurements: DataFrame, dimensions: DataFrame,
                  days: int = EFFECT_DAYS) -> DataFrame:
    """Share of readings out of tolerance in the days before and after each repair of a product's mold.

    Readings are counted once, by product and day. A repair then takes the
    difference of two running totals for each side, however many repairs overlap.
    """
    day = F.to_date("measurement_date")
    daily = judged(measurements, dimensions).groupBy("product_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(~F.col("in_tolerance")).alias("out"))
    repairs = rework.select(F.col("id").alias("rework_id"), "mold_id", F.to_date("rework_date").alias("d")).join(
        molds.select(F.col("id").alias("mold_id"), "product_id"), "mold_id")
    # The running totals at the end of these days, counted from the day of the repair.
    edges = {"before_from": -days - 1, "before_to": -1, "after_from": 0, "after_to": days}
    asked = repairs.select("rework_id", "mold_id", "product_id", F.explode(F.array(
        *(F.struct(F.lit(name).alias("edge"), F.date_add("d", shift).alias("day")) for name, shift in edges.items()))).alias("e")).select(
        "rework_id", "mold_id", "product_id", "e.*")
    points = asked.select("product_id", "day").distinct().select("*", F.lit(0).alias("readings"), F.lit(0).alias("out"))
    until = Window.partitionBy("product_id").orderBy("day")
    totals = daily.unionByName(points).groupBy("product_id", "day").agg(F.sum("readings").alias("n"), F.sum("out").alias("bad")).select(
        "product_id", "day", *(F.sum(c).over(until).alias(c) for c in ("n", "bad")))
    found = asked.join(totals, ["product_id", "day"], "left").groupBy("rework_id", "mold_id").agg(
        *(F.coalesce(F.max(F.when(F.col("edge") == name, F.col(c))), F.lit(0)).alias(f"{name}_{c}") for name in edges for c in ("n", "bad")))
    sides = []
    for side in ("before", "after"):
        n, bad = (F.col(f"{side}_to_{c}") - F.col(f"{side}_from_{c}") for c in ("n", "bad"))
        sides += [n.alias(f"{side}_readings"), bad.alias(f"{side}_out"), F.when(n > 0, bad / n).alias(f"{side}_rate")]
    return found.select("rework_id", "mold_id", *sides)


def process_capability(measurements: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Capability of every dimension with two readings or more: mean, spread, ``cp`` and ``cpk``.

    Moments are taken of the distance to the nominal value, which is small where
    the value itself may be large, so partial results merge without losing digits.
    """
    spec = dimensions.select(F.col("id").alias("dimension_id"), "nominal_value", "tolerance_minus", "tolerance_plus")
    off = F.col("measured_value") - F.col("nominal_value")
    found = measurements.join(spec, "dimension_id").groupBy("dimension_id", "nominal_value", "tolerance_minus", "tolerance_plus").agg(
        F.count(F.lit(1)).alias("n"), F.avg(off).alias("off"), F.stddev_samp(off).alias("spread"),
        F.min("measured_value").alias("low"), F.max("measured_value").alias("high")).where("n > 1")
    equal = F.col("low") == F.col("high")
    found = found.withColumn("mean_value", F.when(equal, F.col("low")).otherwise(F.col("nominal_value") + F.col("off"))).withColumn(
        "std_dev", F.when(equal, F.lit(0.0)).otherwise(F.col("spread")))
    mean, spread = F.col("mean_value"), F.when(F.col("std_dev") > 0, F.col("std_dev"))
    return found.select(
        "dimension_id", "n", "mean_value", "std_dev", F.round((upper_limit() - lower_limit()) / (6 * spread), 4).alias("cp"),
        F.round(F.least(upper_limit() - mean, mean - lower_limit()) / (3 * spread), 4).alias("cpk"))


def mold_service_costs(molds: DataFrame, rework: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Repairs with their cost, and completed services, of every known mold and calendar year that has any."""
    none = F.lit(0)
    repairs = rework.select(
        "mold_id", F.year("rework_date").alias("year"), F.lit(1).alias("reworks"), F.coalesce("cost", F.lit(0.0)).alias("cost"),
        F.col("completed_date").isNull().cast("int").alias("open_reworks"), none.alias("services"), none.alias("late_services"))
    services = maintenance.where("status = 'completed' and completed_date is not null").select(
        "mold_id", F.year("completed_date").alias("year"), none.alias("reworks"), F.lit(0.0).alias("cost"), none.alias("open_reworks"),
        F.lit(1).alias("services"), F.coalesce(F.to_date("completed_date") > F.col("scheduled_date"), F.lit(False)).cast("int").alias("late_services"))
    sums = ("reworks", "cost", "open_reworks", "services", "late_services")
    known = molds.select(F.col("id").alias("mold_id"))
    return repairs.unionByName(services).join(known, "mold_id", "left_semi").groupBy("mold_id", "year").agg(
        *(F.sum(c).alias(c) for c in sums))


def inspection_coverage(measurements: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Of the forms of a dimension's product, the share that measured the dimension, and when it was last measured.

    A form belongs to the product of its smallest reading id. Readings are dealt
    out by form once; what is joined after that has one row per product and dimension.
    """
    form = Window.partitionBy("submission_id").orderBy("first_id")
    rows = measurements.where("submission_id is not null").select("submission_id", "dimension_id", "product_id", "id")
    pairs = dealt(rows, "submission_id").groupBy("submission_id", "dimension_id").agg(F.min("id").alias("first_id"), F.min_by("product_id", "id").alias("p"))
    seen = pairs.select("dimension_id", F.first("p").over(form).alias("product_id"), (F.row_number().over(form) == 1).alias("opens")).groupBy(
        "product_id", "dimension_id").agg(F.count(F.lit(1)).alias("measured"), F.count_if("opens").alias("opened"))
    forms = seen.groupBy("product_id").agg(F.sum("opened").alias("forms"))
    last = measurements.groupBy(F.col("dimension_id").alias("id")).agg(F.max("measurement_date").alias("last_measured"))
    measured = seen.select(F.col("dimension_id").alias("id"), "product_id", "measured")
    return dimensions.select("id", "product_id").join(forms, "product_id", "left").join(measured, ["id", "product_id"], "left").join(
        last, "id", "left").select(
        "id", "product_id", F.coalesce("forms", F.lit(0)).alias("forms"), F.coalesce("measured", F.lit(0)).alias("measured_forms"),
        F.when(F.col("forms") > 0, F.coalesce("measured", F.lit(0)) / F.col("forms")).alias("coverage"), "last_measured")


def quality_by_wear(measurements: DataFrame, dimensions: DataFrame, molds: DataFrame, rework: DataFrame, maintenance: DataFrame,
                    step: int = WEAR_STEP) -> DataFrame:
    """Share of readings out of tolerance by the cycles that a mold ran since its last service.

    Wear is the difference of two running totals of the mold's credits: at the
    reading and at the service before it. Both run over the moments of one day,
    and start from what the days before have left.
    """
    readings = judged(measurements, dimensions).groupBy("product_id", F.col("measurement_date").alias("at")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(~F.col("in_tolerance")).alias("out"))
    credits = history_credits(measurements).select("product_id", F.col("credited_at").alias("at"), "credit")
    services = rework.select("mold_id", F.col("rework_date").alias("at")).unionByName(
        maintenance.where("status = 'completed'").select("mold_id", F.col("completed_date").alias("at"))).where("at is not null")
    moments = readings.unionByName(credits, allowMissingColumns=True).join(
        molds.select(F.col("id").alias("mold_id"), "product_id"), "product_id").drop("product_id").unionByName(
        services.withColumn("serviced", F.lit(True)), allowMissingColumns=True).groupBy("mold_id", "at", F.to_date("at").alias("day")).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("readings", "out", "credit")), F.max("serviced").alias("serviced"))
    today = Window.partitionBy("mold_id", "day").orderBy("at")
    moments = moments.withColumn("run", F.sum("credit").over(today))
    service = F.max(F.when(F.col("serviced"), F.struct("at", "run")))
    earlier = Window.partitionBy("mold_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("mold_id", "day").agg(F.sum("credit").alias("total"), service.alias("last")).withColumn(
        "before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    days = days.select("mold_id", "day", "before", F.max(F.when(F.col("last").isNotNull(), F.struct(
        F.col("last.at").alias("at"), (F.col("before") + F.col("last.run")).alias("run")))).over(earlier).alias("carried"))
    wear = F.coalesce(F.col("run") - F.col("last.run"), F.col("before") + F.col("run") - F.col("carried.run"))
    return moments.withColumn("last", service.over(today)).where("readings > 0").join(days, ["mold_id", "day"]).groupBy(
        "mold_id", F.floor(wear / step).alias("step")).agg(F.sum("readings").alias("readings"), F.sum("out").alias("out_count")).withColumn(
        "out_rate", F.col("out_count") / F.col("readings"))


def reject_drivers(measurements: DataFrame, dimensions: DataFrame, factors: tuple[str, ...] = ("machine_number", "shift", "inspector")) -> DataFrame:
    """How much each machine, shift and inspector raises the odds of a reading out of tolerance, net of each other and the dimension.

    A logistic regression with one effect per level and a penalty of half the sum
    of squared effects. Readings alike in all factors are counted first. The driver
    holds one text and a few numbers for each level of the factors; the effects of
    dimensions stay in the tasks.
    """
    text = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-"))
    cells = judged(measurements, dimensions).groupBy("dimension_id", *(text(c).alias(c) for c in factors)).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("in_tolerance")).alias("hits")).persist()
    alike = cells.groupBy(*factors).agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    found = alike.select("n", "hits", F.explode(F.array(*(F.struct(F.lit(c).alias("factor"), F.col(c).alias("level")) for c in factors))).alias("of")).groupBy(
        "of.factor", "of.level").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).orderBy("level").collect()
    levels = {c: [r for r in found if r.factor == c] for c in factors}
    total, hits = (sum(r[c] for r in levels[factors[0]]) for c in ("n", "hits"))
    effects = [[0.0] * len(of) for of in levels.values()]
    if 0 < hits < total:
        placed = cells
        for c, of in levels.items():
            places = cells.sparkSession.createDataFrame([(r.level, i) for i, r in enumerate(of)], f"`{c}` string, `{c}_place` int")
            placed = placed.join(F.broadcast(places), c).drop(c)
        effects = level_effects(placed, "dimension_id", {f"{c}_place": len(of) for c, of in levels.items()}, hits / total)
    cells.unpersist()
    rows = [(c, None if r.level == "-" else r.level[1:], r.n, r.hits, math.exp(x)) for (c, of), own in zip(levels.items(), effects) for r, x in zip(of, own)]
    return cells.sparkSession.createDataFrame(rows, "factor string, level string, readings long, out_count long, odds_ratio double")
