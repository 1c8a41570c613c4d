"""Removing passages that an earlier document already has, with suffix arrays.

Every 50-byte string belongs to one anchor, the smallest hash of the short
strings inside it, so equal strings meet under the same anchor wherever they
stand. Anchors that only one document has are told apart first, by short marks.
The text around the others is dealt into shards by anchor. There a suffix array
brings equal strings together. Text travels compressed.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.llm.rows import SMALL, documents, small_side, stored

LENGTH = 50
#: Bytes of the strings whose hashes make anchors.
GRAM = 32
#: Bytes that a 50-byte string has beside its anchor; none reaches farther from it to either side.
BESIDE = LENGTH - GRAM
#: Bytes of text for each shard that anchors are dealt into.
SHARD = 8_000_000
#: Bytes of text for each shard in which anchors are counted.
MARKED = 20_000_000
#: Parts that a task gathers before it sends them on.
PARTS = 400_000
#: A part: its document, where it starts there, the bytes before its anchor, its 50-byte strings, and its text with the anchor in the middle.
PART = {"id": "<i8", "start": "<i8", "before": "u1", "strings": "u1", "text": f"V{LENGTH + BESIDE}"}


def suffix_array(s: list[int] | np.ndarray, size: int, depth: int | None = None) -> list[int]:
    """Suffix array of numbers below ``size`` that end with a single 0, by prefix doubling.

    Suffixes are ranked by as many letters as fit into one number, then by twice
    as many, until all differ or ``depth`` letters are sorted.
    """
    letter = size.bit_length()
    known = max(1, 62 // letter)
    padded = np.concatenate([np.asarray(s, dtype=np.int64), np.zeros(known, np.int64)])
    rank = np.zeros(len(s), dtype=np.int64)
    for i in range(known):
        rank = rank << letter | padded[i : i + len(s)]
    while True:
        order = np.argsort(rank, kind="stable")
        new = np.diff(rank[order], prepend=-1) != 0
        if new.all() or depth and known >= depth:
            return order.tolist()
        rank[order] = np.cumsum(new)
        after = np.zeros(len(s), dtype=np.int64)
        after[:-known] = rank[known:]
        rank, known = rank * (len(s) + 1) + after, 2 * known


def anchored_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, their places, and first and last starts of the runs of 50-byte strings that have one anchor."""
    if len(text) < LENGTH:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    places = len(text) - GRAM + 1
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    hashes = np.zeros(places, dtype=np.uint64)
    for i in (*range(0, GRAM - 8, 8), GRAM - 8):
        hashes = (hashes ^ eight[i : i + places]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    low = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(places, dtype=np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchor, prepend=-1))
    return hashes[anchor[starts]], anchor[starts], starts, np.append(starts[1:] - 1, len(anchor) - 1)


def short_marks(anchors: np.ndarray) -> np.ndarray:
    """Four bytes of each anchor. The smallest hash wins, so its upper bits vary little: mix in the lower ones."""
    return ((anchors * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)


def shared_anchors(fresh: DataFrame, shards: int) -> DataFrame:
    """``(id, marks)``: packed short marks of a document's anchors that other documents have too.

    Only marks and keys travel, a fraction of the text. Two anchors with one
    mark make a document look up some text in vain, and change no result.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.unique(anchored_runs(t.as_py())[0]) for t in batch.column(1)]
            anchors = np.concatenate([*own, np.zeros(0, np.uint64)])
            ids = np.repeat(batch.column(0).to_numpy(), [len(a) for a in own])
            shard = (anchors % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            marks, ids = short_marks(anchors[order]), ids[order]
            here, first = np.unique(shard[order], return_index=True)
            ends = [*first[1:].tolist(), len(order)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(here), pa.array([ids[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
                 pa.array([marks[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())], names=["shard", "ids", "marks"])

    def repeated(group: pa.Table) -> pa.Table:
        ids, marks = (np.frombuffer(b"".join(group[c].to_pylist()), kind) for c, kind in (("ids", np.int64), ("marks", np.uint32)))
        order = np.argsort(marks, kind="stable")
        ids, marks = ids[order], marks[order]
        first = np.flatnonzero(np.diff(marks.astype(np.int64), prepend=-1))
        several = np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first)
        several = np.repeat(several, np.diff(np.append(first, len(ids))))
        ids, marks = ids[several], marks[several]
        order = np.argsort(ids, kind="stable")
        marks = marks[order]
        own, first = np.unique(ids[order], return_index=True)
        ends = [*first[1:].tolist(), len(marks)]
        return pa.table({"id": pa.array(own, pa.int64()), "marks": pa.array([marks[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())})

    packed = fresh.mapInArrow(mark, "shard long, ids binary, marks binary")
    return packed.groupBy("shard").applyInArrow(repeated, "id long, marks binary").groupBy("id").agg(F.collect_list("marks").alias("marks"))


def packed(parts: dict[str, np.ndarray]) -> bytes:
    return zlib.compress(b"".join(parts[name].tobytes() for name in PART), 1)


def unpacked(data: list[bytes]) -> dict[str, np.ndarray]:
    columns: dict[str, list[np.ndarray]] = {name: [] for name in PART}
    for one in map(zlib.decompress, data):
        count, at = len(one) // sum(np.dtype(kind).itemsize for kind in PART.values()), 0
        for name, kind in PART.items():
            columns[name].append(np.frombuffer(one, kind, count, at))
            at += columns[name][-1].nbytes
    return {name: np.concatenate(of) for name, of in columns.items()}


def cut_parts(text: bytes, own: int, runs: tuple[np.ndarray, ...]) -> dict[str, np.ndarray]:
    """The text's parts for these runs of 50-byte strings, given as ``anchored_runs`` gives them."""
    _, at, first, last = runs
    padded = bytes(BESIDE) + text + bytes(BESIDE)
    wide = np.ndarray((len(text) - GRAM + 1, LENGTH + BESIDE), np.uint8, padded, strides=(1, 1))[at]
    # Bytes beside the part's own strings become zero.
    beside = np.arange(BESIDE)
    wide[:, :BESIDE] *= beside >= (BESIDE - (at - first))[:, None]
    wide[:, BESIDE + GRAM :] *= beside < (last + BESIDE - at)[:, None]
    return {"id": np.full(len(at), own), "start": first, "before": (at - first).astype(np.uint8),
            "strings": (last - first + 1).astype(np.uint8), "text": wide.view(PART["text"]).ravel()}


def numbered(*columns: np.ndarray) -> np.ndarray:
    """A number for each row of bytes; equal rows have the same."""
    rows = np.ascontiguousarray(np.column_stack(columns))
    return np.unique(rows.view(f"V{rows.shape[1]}").ravel(), return_inverse=True)[1]


def least_holders(text: np.ndarray, before: np.ndarray, strings: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """For each 50-byte string of different parts, the smallest document that has it.

    Only parts that agree with another one in the anchor and half of the other
    bytes of a string, before or after it, can share a string. They are
    sorted, with the anchor as one letter.
    """
    least = np.repeat(holders[:, None], BESIDE + 1, axis=1)
    half, several = BESIDE // 2, np.zeros(len(text), dtype=bool)
    for side, long in ((text[:, half : BESIDE + GRAM], before >= half), (text[:, BESIDE : BESIDE + GRAM + half], before + half < strings + BESIDE)):
        rows = np.flatnonzero(long)
        same = numbered(side[rows])
        several[rows[np.bincount(same)[same] > 1]] = True
    chosen = np.flatnonzero(several)
    if not len(chosen):
        return least
    text, before, strings = text[chosen].astype(np.int64), before[chosen], strings[chosen]
    anchor = numbered(text[:, BESIDE : BESIDE + GRAM].astype(np.uint8)) + 257
    width = 2 * BESIDE + 1
    letters = np.column_stack([text[:, :BESIDE] + 1, anchor, text[:, BESIDE + GRAM :] + 1]).ravel()
    order = np.array(suffix_array(np.append(letters, 0), int(anchor.max()) + 1, BESIDE + 1))
    part, place = np.divmod(order, width)
    part[part == len(chosen)] = 0
    string = place - (BESIDE - before[part])
    real = (order < len(letters)) & (string >= 0) & (string < strings[part])
    order, part, string = order[real], part[real], string[real]
    windows = np.lib.stride_tricks.sliding_window_view(letters, BESIDE + 1)
    first = np.flatnonzero(np.append(True, (windows[order[1:]] != windows[order[:-1]]).any(axis=1)))
    low = np.minimum.reduceat(holders[chosen][part], first)
    least[chosen[part], string] = np.repeat(low, np.diff(np.append(first, len(order))))
    return least


def repeated_spans(parts: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents and the spans in them that a document with a smaller key has too, from all parts of some anchors."""
    ids, before, strings = parts["id"], parts["before"].astype(np.int64), parts["strings"].astype(np.int64)
    text = parts["text"].view(np.uint8).reshape(len(ids), -1)
    same = numbered(text, parts["before"], parts["strings"])
    example = np.unique(same, return_index=True)[1]
    holders = np.full(len(example), np.iinfo(np.int64).max)
    np.minimum.at(holders, same, ids)
    least = least_holders(text[example], before[example], strings[example], holders)
    gone = (least[same] < ids[:, None]) & (np.arange(BESIDE + 1) < strings[:, None])
    some = np.flatnonzero(gone.any(axis=1))
    # The strings of a part overlap, so what goes of it is one span.
    start, gone = parts["start"][some], gone[some]
    a, b = start + gone.argmax(axis=1), start + BESIDE - gone[:, ::-1].argmax(axis=1) + LENGTH
    order = np.lexsort((a, ids[some]))
    own, a, b = ids[some][order], a[order], b[order]
    # Spans of a document are joined where they touch: each document's places lie behind those of the one before.
    shift = np.cumsum(np.diff(own, prepend=own[:1]) != 0) * (int(b.max(initial=0)) + 1)
    reach = np.maximum.accumulate(b + shift)
    first = np.flatnonzero(np.append(True, (a + shift)[1:] > reach[:-1]) | (np.diff(own, prepend=own[:1]) != 0)) if len(own) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(own))[: len(first)] - 1
    return own[first], a[first], (reach - shift)[last]


def merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Sorted spans with those that touch or overlap made one."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: bytes, removed bytes and runs, the kept text's SHA-256, and the kept bytes themselves.

    A byte goes when a 50-byte string over it also starts in a document with a
    smaller key. Equal texts are settled first by their checksum: all but the first
    lose everything. A NULL text is empty, a text under 50 bytes stays. Rows with
    a NULL key neither lose nor cause anything; rows that repeat a key count as one document.
    """
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(key).cast("long").alias("id"), body.alias("body")).withColumn("short", F.xxhash64("body"))
    sums = rows.where("id is not null").select("id", "short", F.unhex(F.sha2("body", 256)).alias("same"))
    firsts = sums.groupBy("same").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = stored(sums.join(firsts, "same").where("id > first").select("id", "short").distinct())
    known = rows.join(small_side(copies.withColumn("copy", F.lit(True))), ["id", "short"], "left")
    fresh = known.where("id is not null and copy is null").select("id", "body")
    size = rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    shards = max(16, size // SHARD)

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(1, "body", pa.array([zlib.compress(t.as_py(), 1) for t in batch.column(1)], pa.binary()))

    def dealt(parts: list[dict[str, np.ndarray]], shard: list[np.ndarray]) -> pa.RecordBatch:
        where = np.concatenate([*shard, np.zeros(0, np.int64)])
        order = np.argsort(where, kind="stable")
        here, first = np.unique(where[order], return_index=True)
        columns = {name: np.concatenate([p[name] for p in parts])[order] for name in PART} if parts else {}
        data = [packed({name: of[a:b] for name, of in columns.items()}) for a, b in zip(first, [*first[1:], len(order)])]
        return pa.RecordBatch.from_arrays([pa.array(here, pa.int64()), pa.array(data, pa.binary())], names=["shard", "parts"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, shard, held = [], [], 0
        for batch in batches:
            for own, t, marks in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                t = zlib.decompress(t.as_py())
                runs = anchored_runs(t)
                shared = np.isin(short_marks(runs[0]), np.frombuffer(b"".join(marks), np.uint32))
                # A long text is cut piece by piece, so that its parts never lie in memory all at once.
                shared = np.flatnonzero(shared)
                for at in (shared[i : i + PARTS] for i in range(0, len(shared), PARTS)):
                    parts.append(cut_parts(t, own, tuple(c[at] for c in runs)))
                    shard.append((runs[0][at] % np.uint64(shards)).astype(np.int64))
                    held += len(at)
                    if held > PARTS:
                        yield dealt(parts, shard)
                        parts, shard, held = [], [], 0
        yield dealt(parts, shard)

    def match(group: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("id", "a", "b"), map(pa.array, repeated_spans(unpacked(group["parts"].to_pylist()))))))

    shared = shared_anchors(fresh, max(16, size // MARKED))
    parts = fresh.mapInArrow(squeeze, fresh.schema).join(shared, "id").mapInArrow(cut, "shard long, parts binary")
    found = stored(parts.groupBy("shard").applyInArrow(match, "id long, a long, b long"))
    spans = found.groupBy("id").agg(F.collect_list(F.struct("a", "b")).alias("spans"))
    travels = found.count() > SMALL
    whole = known.select("id", "body", "copy")
    whole, spans = (whole.mapInArrow(squeeze, whole.schema), spans) if travels else (whole, F.broadcast(spans))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t, copy, of in zip(*(c.to_pylist() for c in batch.columns[1:])):
                t = zlib.decompress(t) if travels else t
                gone = [[0, len(t)]] if copy and len(t) >= LENGTH else merged([(s["a"], s["b"]) for s in of or []])
                edges = [0, *(e for span in gone for e in span), len(t)]
                kept = b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(t), len(t) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 5, kinds))],
                                             names=[key, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    joined = whole.join(spans, "id", "left").select("id", "body", "copy", "spans")
    return joined.mapInArrow(keep, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What each document of the corpus keeps once passages of earlier documents are removed."""
    return remove_repeats(documents(spark, root)).drop("kept")
