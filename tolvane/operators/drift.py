"""Early warning: a dimension whose readings all fall on one side of its tolerance band's centre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tolvane.operators.ordered import dealt

#: Readings in a row on one side that raise an alarm.
ALARM_LENGTH = 8


def reading_sides(measurements: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Each reading's side of the band's centre, NULL on the centre itself."""
    centre = F.col("nominal_value") + (F.col("tolerance_plus") - F.col("tolerance_minus")) / 2
    spec = dimensions.select(F.col("id").alias("dimension_id"), centre.alias("centre"))
    side = F.when(F.col("measured_value") > F.col("centre"), "above").when(F.col("measured_value") < F.col("centre"), "below")
    return measurements.join(spec, "dimension_id").select("dimension_id", "id", side.alias("side"), "measurement_date")


def drift_alarms(sides: DataFrame, bucket_width: int, length: int = ALARM_LENGTH) -> DataFrame:
    """One row per unbroken run of ``length`` readings or more on one side, in id order.

    Runs are found within buckets of ids, so a dimension with very many readings is
    the work of many tasks. Only runs at the edges of a bucket, and those long enough
    alone, go on to the second step, which joins a run that goes over an edge.
    """
    part = ["dimension_id", "bucket"]
    here = Window.partitionBy(*part).orderBy("id")
    rows = dealt(sides.withColumn("bucket", F.floor(F.col("id") / bucket_width)), *part).withColumn(
        "turn", (~F.col("side").eqNullSafe(F.lag("side").over(here))).cast("int"))
    rows = rows.withColumn("run", F.sum("turn").over(here)).withColumn("place", F.row_number().over(Window.partitionBy(*part, "run").orderBy("id")))
    head = F.when(F.col("place") <= length, F.struct("id", "measurement_date"))
    runs = rows.groupBy(*part, "run", "side").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"),
                                                  F.sort_array(F.collect_list(head)).alias("heads"))
    whole = Window.partitionBy(*part)
    runs = runs.withColumn("opens", F.col("run") == F.min("run").over(whole)).withColumn("closes", F.col("run") == F.max("run").over(whole)).where(
        F.col("opens") | F.col("closes") | (F.col("n") >= length))
    order = Window.partitionBy("dimension_id").orderBy("bucket", "run")
    goes_on = F.col("opens") & F.coalesce(F.col("side") == F.lag("side").over(order), F.lit(False))
    runs = runs.withColumn("starts", (~goes_on).cast("int")).withColumn("chain", F.sum("starts").over(order))
    chain = Window.partitionBy("dimension_id", "chain").orderBy("bucket", "run")
    runs = runs.withColumn("before", F.sum("n").over(chain) - F.col("n")).withColumn("first_id", F.first("first_id").over(chain))
    reached = runs.where(F.col("side").isNotNull() & (F.col("before") < length) & (F.col("before") + F.col("n") >= length))
    alarm = F.element_at("heads", (length - F.col("before")).cast("int"))
    return reached.select(alarm["id"].alias("id"), "dimension_id", "side", "first_id", alarm["measurement_date"].alias("measurement_date"))
