"""Helpers that several corpus operators share: word sizes, gap-free numbering, components, table access."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tolvane.session import work_root

#: A word is a run of bytes other than space and the controls 0x09 to 0x0D.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows that may be sent to every executor: at this number, some 10 MB.
SMALL = 500_000

#: Links that a task holds at once when components are searched, and the fewest tasks that share them.
LINKS, TASKS = 300_000, 8


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there on."""
    work_root(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of words; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def folded(key: Column, n: int) -> Column:
    """A number below ``n`` that depends on the key's text alone."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(n))


def match_nulls(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition on equal keys in which NULL equals NULL."""
    return reduce(lambda a, b: a & b, (left[k].eqNullSafe(right[k]) for k in keys))


def number_rows(rows: DataFrame, groups: list[str], cells: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, ordered by ``cells`` and then ``order``.

    A group may hold most of the table, so no task ever sorts a whole group:
    rows are numbered inside small cells, and each cell starts where the
    counts of the cells before it end. ``rows`` is read twice, so pass stored
    rows when they are costly to make.
    """
    keys = groups + cells
    before = Window.partitionBy(*groups).orderBy(*cells).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    inside = rows.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    joined = inside.join(starts, match_nulls(inside, starts, keys))
    return joined.select(*(inside[c] for c in rows.columns), (F.col("_start") + F.col("_place")).alias(name))


def small_side(rows: DataFrame) -> DataFrame:
    """Rows of two or three numbers for a join: sent to every executor if they are few, else left to a shuffle."""
    return F.broadcast(rows) if rows.count() <= SMALL else rows


def with_equal(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys in which NULL equals NULL, with one column for each key.

    ``right`` may come from ``left``'s own rows. It is counted before the join, so pass few or stored rows.
    """
    other = small_side(right.select(*(F.col(c).alias(f"_{c}_") if c in keys else F.col(c) for c in right.columns)))
    return left.join(other, reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}_")) for k in keys)), how).drop(*(f"_{k}_" for k in keys))


def without_keys(docs: DataFrame, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose key is not among ``keys``. A NULL key is never among them."""
    return docs.join(small_side(stored(keys.select(key).distinct())), key, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def hung(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links, and the smallest node that it is connected with."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, low = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while True:
        new = low.copy()
        for side in (low[a], low[b]):
            np.minimum.at(new, side, np.minimum(low[a], low[b]))
        while (new[new] != new).any():
            new = new[new]
        if (new == low).all():
            return nodes, nodes[low]
        low = new


def fewer_links(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes: those that one task reads are replaced by one for each of their nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = b = np.zeros(0, np.int64)
        for batch in batches:
            a, b = np.concatenate([a, batch.column(0).to_numpy()]), np.concatenate([b, batch.column(1).to_numpy()])
            if len(a) > LINKS:
                a, b = hung(a, b)
                a, b = a[a != b], b[a != b]
                if len(a) > LINKS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
                    a = b = np.zeros(0, np.int64)
        a, b = hung(a, b)
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return links.select("a", "b").mapInArrow(run, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node, as ``(node, component)``.

    ``links`` has long columns ``a`` and ``b``. Every task first connects the links
    that it has. Each pass then hangs every node on the smallest neighbour of its
    neighbours, which shortens all paths, until a pass changes nothing. Only
    narrow rows are shuffled, minima combine before the shuffle, and each pass is
    written to the shared checkpoint folder. The number of tasks follows the
    number of links, so that a pass over few of them costs little.
    """
    # Stored first: links that come from Python would otherwise keep two Python workers busy in every task.
    down, mark = stored(fewer_links(stored(links.select("a", "b").where("a != b")))), None
    while True:
        now = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark, tasks = now, max(TASKS, now[0] * 4 // LINKS)
        # Large star: neighbours above a node hang on its smallest neighbour.
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).coalesce(tasks)
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").coalesce(tasks)
        # Small star: a node and its lower neighbours hang on the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("m")).coalesce(tasks)
        small = large.join(low, "a").coalesce(tasks)
        down = stored(fewer_links(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                                  .unionByName(small.select("a", F.col("m").alias("b"))).where("a != b")).distinct().coalesce(tasks))
    roots = down.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).distinct()
