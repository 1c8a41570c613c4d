"""Shards by weighted rendezvous hashing of stable record keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.llm.rows import documents, folded, number_rows, stored

SHARDS = 8
#: Cells in which the rows of one shard are numbered side by side.
CELLS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard in which the key's draw is highest.

    Every shard draws a number from the key and its own index, scaled so that
    it wins in proportion to its weight. A draw depends on nothing else, so a
    new shard only takes rows into itself and a changed weight only moves rows
    to or from that shard. A NULL key counts as one more key.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight <= 0:
            continue
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double")
        draws.append(F.struct((F.lit(-float(weight)) / F.log((bits + 0.5) / float(1 << 53))).alias("draw"),
                              F.lit(-shard).alias("shard")))
    if not draws:
        raise ValueError("at least one shard needs a positive weight")
    best = draws[0] if len(draws) == 1 else F.greatest(*draws)
    return (-best["shard"]).cast("int")


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, key: str = "doc_id",
                    name: str = "shard") -> DataFrame:
    """The documents with their shard, in a column that replaces any of the same name. Needs no shuffle."""
    return docs.withColumn(name, rendezvous_shard(F.col(key), weights))


def shard_manifest(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: size, checksum, shard, place in the shard, and the shard after adding one more.

    ``size`` is the text's bytes and one more, a NULL text counting as empty.
    ``slot`` numbers the rows of a shard from 0 without gaps in an order that
    depends on the rows alone. Repeated rows each get a slot of their own.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = stored(docs.select(
        F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(F.col(key), (1.0,) * shards).alias("shard"),
        rendezvous_shard(F.col(key), (1.0,) * (shards + 1)).alias("grown_shard"), folded(F.col(key), CELLS).alias("_cell")))
    placed = number_rows(rows, ["shard"], ["_cell"], [key, "size", "text_crc32"], "slot")
    return placed.select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where every document of the corpus is stored when it is cut into eight shards."""
    return shard_manifest(documents(spark, root))
