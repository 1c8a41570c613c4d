"""Fill-in-the-middle training examples, cut between lines.

Finding the line where a text is cut needs the number of lines before every
place. A rolling hash chunks each text at places that its content alone
decides, so texts with the same passages have the same chunks. Each chunk's
line and character counts are kept under the chunk's own bytes; the counts of a
text's chunks add up to where its cuts are, and only the chunk that holds a cut
is looked at again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.llm.rows import documents

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 7
#: Of a hundred texts, so many are rearranged, and of these so many with the suffix first.
RATE, SUFFIX_FIRST = 100, 50
#: A chunk ends where the hash of its last 16 bytes has this many zero bits in front, but not before it has ``SHORTEST`` bytes.
ZERO_BITS, SHORTEST = 10, 64
#: Bytes of chunks that a Python worker remembers before it starts anew.
REMEMBERED = 64_000_000
_BYTE_HASHES = np.random.default_rng(13).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end. The places depend on the 16 bytes before them alone."""
    hashes = _BYTE_HASHES[np.frombuffer(text, np.uint8)]
    for step in (1, 2, 4, 8):
        wider = hashes.copy()
        wider[step:] += hashes[:-step] << np.uint32(step)
        hashes = wider
    ends, last = [], 0
    for end in (np.flatnonzero(hashes < np.uint32(1 << (32 - ZERO_BITS))) + 1).tolist():
        if end - last >= SHORTEST:
            ends.append(end)
            last = end
    return ends if last == len(text) else [*ends, len(text)]


def characters(text: bytes) -> int:
    """Code points of UTF-8 text, or of any part of it: all bytes but those that continue a character."""
    return int(np.count_nonzero(np.frombuffer(text, np.int8) >= -64))


class ChunkCounts:
    """Line ends and characters of chunks, kept under the chunk's bytes, so that equal chunks are counted once."""

    def __init__(self) -> None:
        self._known: dict[bytes, tuple[int, int]] = {}
        self._size = 0

    def of(self, chunk: bytes) -> tuple[int, int]:
        counts = self._known.get(chunk)
        if counts is None:
            counts = chunk.count(b"\n"), characters(chunk)
            if self._size > REMEMBERED:
                self._known.clear()
                self._size = 0
            self._known[chunk] = counts
            self._size += len(chunk)
        return counts


class Lines:
    """A text's number of lines, and where each line ends, from the counts of its chunks."""

    def __init__(self, text: bytes, counts: ChunkCounts) -> None:
        self._text = text
        self._ends = [0, *chunk_ends(text)]
        each = [counts.of(text[a:b]) for a, b in zip(self._ends, self._ends[1:])]
        self._before = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(np.array(each, np.int64).reshape(-1, 2), axis=0)])
        self.number = int(self._before[-1, 0]) + (not text.endswith(b"\n") and text != b"")

    def end(self, line: int) -> tuple[int, int]:
        """Bytes and characters of the text's first ``line`` lines."""
        if line <= 0:
            return 0, 0
        if line > self._before[-1, 0]:
            return len(self._text), int(self._before[-1, 1])
        chunk = int(np.searchsorted(self._before[:, 0], line)) - 1
        at = self._ends[chunk]
        for _ in range(line - int(self._before[chunk, 0])):
            at = self._text.index(b"\n", at) + 1
        return at, int(self._before[chunk, 1]) + characters(self._text[self._ends[chunk] : at])


def rearranged(text: bytes, key: object, counts: ChunkCounts, rate: int = RATE, suffix_first: int = SUFFIX_FIRST,
               seed: int = SEED) -> tuple[int, str, int | None, int | None, bytes]:
    """Lines, form, characters of prefix and middle, and the training example of one text.

    The key decides the two cuts and the form, so reruns agree. The form is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``.
    """
    lines = Lines(text, counts)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    one, two, three, four = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or three % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return lines.number, "plain", None, None, text
    (a, before), (b, until) = (lines.end(n) for n in sorted((one % (lines.number + 1), two % (lines.number + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if four % 100 < suffix_first:
        return lines.number, "spm", before, until - before, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return lines.number, "psm", before, until - before, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def infill(docs: DataFrame, rate: int = RATE, suffix_first: int = SUFFIX_FIRST, seed: int = SEED,
           key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n, form, prefix_chars, middle_chars, output)`` for every document, without a shuffle.

    A NULL text counts as empty. An empty text, and one that holds a marker
    itself, stays as it is (``plain``, with NULL for both lengths). Repeated rows
    give equal rows, and a NULL key is one more key.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        for batch in batches:
            out = [rearranged(t.as_py() or b"", own, counts, rate, suffix_first, seed)
                   for own, t in zip(batch.column(0).to_pylist(), batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 5, kinds))],
                names=[key, "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(key), F.col(text).cast("binary").alias("_text"))
    made = rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, n long, form string, "
                                "prefix_chars long, middle_chars long, output binary")
    return made.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that a training example was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    text = {name: F.concat(*(F.get(parts, F.lit(i)) for i in places)) for name, places in order.items()}
    return F.when(form == "psm", text["psm"]).when(form == "spm", text["spm"]).otherwise(output)


def document_infills(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, with checksums of the example and of the text it gives back."""
    return infill(documents(spark, root)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
