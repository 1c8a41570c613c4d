"""Near duplicates by 64-bit similarity fingerprints, found through an index of byte positions.

Two fingerprints that differ in at most two bits differ in at most two of their
eight bytes, so they share six bytes in their places or more. A list for every
single byte and place would bring a 256th of the corpus together. The index
therefore has one list for every six bytes and their places: a pair that meets
in a list has reached the least count of shared bytes, whatever the corpus
holds, and its remaining two bytes are compared bit by bit. A list has 65,536
fingerprints at most, since all of them differ in those two bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.llm.rows import connected_components, documents, stored

WORDS = 3
HASH_SEED = 42
#: Bits in which linked fingerprints may differ.
APART = 2
#: The places of the two bytes that a list leaves free.
FREE = list(combinations(range(8), APART))
#: What two fingerprints of a list may differ by: one or two of 16 bits.
_FLIPS = [sum(1 << i for i in bits) for n in range(1, APART + 1) for bits in combinations(range(16), n)]
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes | None) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word runs, repeats included."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= WORDS:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-WORDS].tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[WORDS - 1 :] - 1).tolist())],
                      dtype=np.uint64)
    # Eight counters lie in one number; each is read before it can reach 256.
    blocks, found = np.arange(0, len(hashes), 255), 0
    for bit in range(8):
        counts = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, blocks).view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        found |= sum(1 << (8 * place + bit) for place in np.flatnonzero(2 * counts > len(hashes)).tolist())
    return found


def near_pairs(lists: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with the same list number whose fingerprints differ in one or two bits. Needs the rows of whole lists."""
    several = np.bincount(lists)[lists] > 1
    rows = np.flatnonzero(several)
    if not len(rows):
        return rows, rows
    lists, marks = lists[rows], marks[rows]
    # The two free bytes are the only ones that differ inside a list.
    codes = (lists.astype(np.int64) << 16) | marks
    order = np.argsort(codes, kind="stable")
    codes, rows, found = codes[order], rows[order], []
    for flip in _FLIPS:
        wanted = codes ^ flip
        at = np.searchsorted(codes, wanted)
        at[at == len(codes)] = 0
        low = np.flatnonzero((codes[at] == wanted) & (codes < wanted))
        found.append((rows[low], rows[at[low]]))
    return tuple(np.concatenate(side) for side in zip(*found))


def near_fingerprints(marks: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints, given as a long column ``mark``, that differ in two bits or fewer."""
    def kept(free: tuple[int, ...]) -> int:
        mask = ~sum(255 << (8 * place) for place in free) & ((1 << 64) - 1)
        return mask - (1 << 64) if mask >> 63 else mask

    lists = F.explode(F.array(*(F.struct(F.lit(i).alias("free"), F.col("mark").bitwiseAND(F.lit(kept(free))).alias("kept"))
                                for i, free in enumerate(FREE))))
    entries = marks.select("mark", lists.alias("list")).select("list.free", "list.kept", "mark")
    shifts = np.array(FREE, dtype=np.uint64) * np.uint64(8)

    def links(free: np.ndarray, kept: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        new = np.ones(len(own), dtype=bool)
        new[1:] = (free[1:] != free[:-1]) | (kept[1:] != kept[:-1])
        low, high = (((own.view(np.uint64) >> shifts[free, i]) & np.uint64(255)).astype(np.int64) for i in (0, 1))
        a, b = near_pairs(np.cumsum(new) - 1, (high << 8) | low)
        return pa.RecordBatch.from_arrays([pa.array(own[a]), pa.array(own[b])], names=["a", "b"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            # The last list may go on in the next batch.
            open_rows = (rows[0] == rows[0][-1:]) & (rows[1] == rows[1][-1:])
            held = [r[open_rows] for r in rows]
            yield links(*(r[~open_rows] for r in rows))
        yield links(*held)

    together = entries.repartition("free", "kept").sortWithinPartitions("free", "kept")
    return together.mapInArrow(meet, "a long, b long")


def fingerprint_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, mark, component_id)`` for every document: its fingerprint and the smallest key that links lead to.

    Equal fingerprints are one row before anything is compared, so copies cost
    nothing more. Texts without words have fingerprint 0 and are linked like any
    others. Keys are integers; a row with a NULL key takes its component from its text.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py()) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=["id", "mark"])

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    rows = stored(texts.mapInArrow(mark, "id long, mark long"))
    marks = stored(rows.groupBy("mark").agg(F.min("id").alias("first")))
    found = connected_components(near_fingerprints(marks.select("mark")))
    placed = marks.join(found, F.col("mark") == F.col("node"), "left").select("mark", "first", F.coalesce("component", "mark").alias("group"))
    least = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    classes = placed.join(least, "group").select("mark", "component_id")
    return rows.join(classes, "mark").select(F.col("id").alias(key), "mark", "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document of the corpus."""
    groups = fingerprint_groups(documents(spark, root))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
