"""Ordered state without funnelling a hot key into one task.

The shop has few machines and one hot product, so "previous form of this
machine" or "running counter of this mold" cannot be a window partitioned by
the key alone: one task would sort a third of the data. These helpers split
each key's sequence into order buckets, solve every bucket in parallel, and
stitch buckets together through a small per-(key, bucket) summary table.

``global_rank`` gives a gap-free 1-based position in a total order without a
single-partition window: rows are range-partitioned on the sort key, counted
per partition, and offset by the counts of earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_rank(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
                name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (within ``partition_by`` groups).

    ``order`` must be a total order (end it with a unique column). The
    result is computed with one range shuffle; a group larger than a
    partition is split across tasks like any other range.
    """
    n = num_partitions or _shuffle_partitions(df)
    keys = [F.col(c).asc() for c in partition_by] + list(order)
    # The positions and the per-partition counts must see the same range
    # split. Two branches over the same input would be planned with their
    # own exchanges (column pruning differs) and sample their own bounds, so
    # the split is built once and checkpointed to the shared folder; both
    # branches read that copy, which also survives executor loss.
    from tolvane.session import work_root

    work_root(df.sparkSession)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    ).checkpoint(eager=False)
    grp = ["_pid", *partition_by]
    counts = tagged.groupBy(*grp).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = counts.select(*grp, "_first", "_before")
    if not partition_by:
        # One row per range partition: bounded by ``n``, safe to broadcast.
        offsets = F.broadcast(offsets)
    joined = tagged.join(offsets, on=[tagged[c].eqNullSafe(offsets[c]) for c in grp])
    for c in grp:
        joined = joined.drop(offsets[c])
    return joined.withColumn(name, F.col("_mid") - F.col("_first") + F.col("_before") + 1).drop(
        "_pid", "_mid", "_first", "_before")


def dealt(df: DataFrame, *keys: str | Column, rows_per_task: int = 500_000) -> DataFrame:
    """Rows dealt out by ``keys`` to as many tasks as there are rows for, so that a task's memory does not grow with the table."""
    tasks = -(-df.count() // rows_per_task)
    return df.repartition(tasks, *keys) if tasks > _shuffle_partitions(df) else df.repartition(*keys)


def order_bucket_width(df: DataFrame, order_col: str, rows_per_bucket: int = 2_000_000) -> int:
    """A bucket width over ``order_col`` giving about ``rows_per_bucket`` rows per bucket.

    One aggregate over the column; the driver receives three numbers.
    """
    r = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(order_col).alias("n")).first()
    if r is None or r["n"] == 0 or r["lo"] is None:
        return 1
    span = int(r["hi"]) - int(r["lo"]) + 1
    buckets = max(1, -(-int(r["n"]) // rows_per_bucket))
    return max(1, -(-span // buckets))


def previous_in_order(df: DataFrame, keys: Sequence[str], order_col: str, carry: Sequence[str],
                      bucket_width: int, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the same key.

    Rows are ordered by ``order_col`` (unique within a key). Keys must be
    non-NULL. The first row of a key gets NULLs.
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width))
    d = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    d = d.withColumn("_has_prev", F.lag(F.lit(True)).over(w))
    for c in carry:
        d = d.withColumn(prefix + c, F.lag(c).over(w))

    # The last row of each (key, bucket), handed to the first row of the next non-empty bucket.
    last = df.withColumn("_bucket", bucket).groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.col(order_col)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    carry_in = last.withColumn("_carry", F.lag("_last").over(wb)).select(
        *[F.col(k).alias("_k_" + k) for k in keys], F.col("_bucket").alias("_k_bucket"), "_carry")
    cond = [d[k] == carry_in["_k_" + k] for k in keys] + [d["_bucket"] == carry_in["_k_bucket"]]
    out = d.join(carry_in, on=cond, how="left")
    for c in carry:
        out = out.withColumn(
            prefix + c,
            F.when(F.col("_has_prev").isNotNull(), F.col(prefix + c)).otherwise(F.col("_carry." + c)),
        )
    return out.drop("_bucket", "_has_prev", "_carry", *["_k_" + k for k in keys], "_k_bucket")


def running_total_with_resets(df: DataFrame, key: str, order_col: str, amount: str, is_reset: str,
                              start: str, bucket_width: int, name: str = "balance") -> DataFrame:
    """Add ``name``: a per-key counter after each row, in ``order_col`` order.

    The counter begins at the row's ``start`` value (the same on every row of
    a key), a reset row sets it to 0, and any other row adds ``amount``. A
    NULL amount (or NULL start) makes the counter NULL until the next reset.
    Computed as a two-level scan: within order buckets, then across the
    small per-(key, bucket) summary.
    """
    amt = F.col(amount)
    reset = F.col(is_reset)
    d = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    upto = Window.partitionBy(key, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_resets", F.sum(reset.cast("int")).over(upto))
    seg = Window.partitionBy(key, "_bucket", "_resets").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    add = F.when(reset, F.lit(0)).otherwise(F.coalesce(amt, F.lit(0)))
    bad = F.when(reset, F.lit(0)).otherwise(amt.isNull().cast("int"))
    d = d.withColumn("_seg_sum", F.sum(add).over(seg)).withColumn("_seg_bad", F.sum(bad).over(seg))

    # Per bucket: whether it resets, its total and NULL count after the last reset (or overall).
    summary = d.groupBy(key, "_bucket").agg(
        F.max(reset.cast("int")).alias("_has_reset"),
        F.max_by(F.struct("_seg_sum", "_seg_bad"), F.col(order_col)).alias("_tail"),
        F.first(F.col(start)).alias("_start"),
    )
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn("_reset_mark", F.when(F.col("_has_reset") == 1, F.col("_bucket")))
    summary = summary.withColumn("_last_reset", F.max("_reset_mark").over(wb))
    # Cumulative sums of bucket tails, used to add up buckets since the last reset.
    summary = summary.withColumn("_cum_sum", F.sum("_tail._seg_sum").over(wb)).withColumn(
        "_cum_bad", F.sum("_tail._seg_bad").over(wb))
    # The cumulative sums and the tail at the last reset bucket, carried forward.
    at_reset = F.when(F.col("_has_reset") == 1, F.struct("_cum_sum", "_cum_bad"))
    summary = summary.withColumn("_at_last_reset", F.last(at_reset, ignorenulls=True).over(wb))
    reset_tail = F.when(F.col("_has_reset") == 1, F.col("_tail"))
    summary = summary.withColumn("_tail_at_reset", F.last(reset_tail, ignorenulls=True).over(wb))
    # State at the end of a bucket: since the last reset (its tail plus whole buckets after it),
    # or from the start value when the key has not been reset yet.
    start_bad = F.col("_start").isNull().cast("int")
    no_reset = F.col("_last_reset").isNull()
    end_sum = F.when(no_reset, F.coalesce(F.col("_start"), F.lit(0)) + F.col("_cum_sum")).otherwise(
        F.col("_cum_sum") - F.col("_at_last_reset._cum_sum") + F.col("_tail_at_reset._seg_sum"))
    end_bad = F.when(no_reset, start_bad + F.col("_cum_bad")).otherwise(
        F.col("_cum_bad") - F.col("_at_last_reset._cum_bad") + F.col("_tail_at_reset._seg_bad"))
    summary = summary.withColumn("_end_sum", end_sum).withColumn("_end_bad", end_bad)
    prev = Window.partitionBy(key).orderBy("_bucket")
    carry = summary.select(
        F.col(key).alias("_c_key"), F.col("_bucket").alias("_c_bucket"),
        F.lag("_end_sum").over(prev).alias("_in_sum"), F.lag("_end_bad").over(prev).alias("_in_bad"),
        F.lag("_bucket").over(prev).alias("_in_from"),
    )
    out = d.join(carry, on=[d[key] == carry["_c_key"], d["_bucket"] == carry["_c_bucket"]], how="left")
    start_sum = F.coalesce(F.col(start), F.lit(0))
    in_sum = F.when(F.col("_in_from").isNull(), start_sum).otherwise(F.col("_in_sum"))
    in_bad = F.when(F.col("_in_from").isNull(), F.col(start).isNull().cast("int")).otherwise(F.col("_in_bad"))
    total = F.when(F.col("_resets") > 0, F.col("_seg_sum")).otherwise(in_sum + F.col("_seg_sum"))
    total_bad = F.when(F.col("_resets") > 0, F.col("_seg_bad")).otherwise(in_bad + F.col("_seg_bad"))
    out = out.withColumn(name, F.when(total_bad == 0, total))
    return out.drop("_bucket", "_resets", "_seg_sum", "_seg_bad", "_c_key", "_c_bucket", "_in_sum", "_in_bad", "_in_from")
