"""Finding benchmark items that leaked into training documents.

The benchmark is the index and the corpus asks the queries: every passage of
every document is scored against the items by BM25. Block-max WAND skips items
whose upper bound stays below the threshold, and all that reach it are kept. A
match counts when both the item's question and its answer stand in the passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.llm.rows import documents, stored

K1, B = 1.2, 0.75
#: Share of an item's own BM25 score that a passage must reach.
THRESHOLD = 0.5
#: Share of the word pairs of the question, and of the answer, that must stand in the passage.
OVERLAP = 0.6
#: Items in one index; a larger benchmark is searched in several parts.
PART = 1_000
BLOCK = 4
SHORTEST_STEP = 32
_CLEAN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words(text: bytes) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return text.translate(_CLEAN).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's last sentence is its answer; an item of one sentence ends with it in its last quarter."""
    parts = [p for p in re.split(r"(?<=[.?!])\s+", text.strip()) if words(p.encode())]
    if len(parts) > 1:
        return words(" ".join(parts[:-1]).encode()), words(parts[-1].encode())
    every = words(text.encode())
    cut = len(every) - max(1, len(every) // 4)
    return every[:cut], every[cut:]


def pairs(of: list[bytes]) -> set:
    """Neighbouring words; a single word stands for itself."""
    return set(zip(of, of[1:])) if len(of) > 1 else set(of)


@dataclass
class TermCounts:
    """What BM25 needs to know of the whole benchmark: items, their words, and how many items hold each term."""

    items: int = 0
    words: int = 0
    held: Counter = field(default_factory=Counter)

    def add(self, texts: Iterable[str]) -> None:
        for text in texts:
            of = words(text.encode())
            self.items += bool(of)
            self.words += len(of)
            self.held.update(set(of))


def step_for(item: tuple) -> int:
    """Half the length of the passages in which an item is looked for: the next power of two of its own length."""
    return max(SHORTEST_STEP, 1 << (len(item[1]) + len(item[2]) - 1).bit_length())


class ItemIndex:
    """Postings by term of items of like length, with each term's highest impact in every block of items.

    Impacts are shares of the item's own score, so one threshold serves items of all lengths.
    """

    def __init__(self, items: list[tuple], terms: dict[bytes, int], counts: TermCounts) -> None:
        self.items, self.terms = items, terms
        bags = [Counter(q + a) for _, q, a in items]
        mean = counts.words / max(counts.items, 1)
        self.step = step_for(items[0])
        self.block_most = np.zeros((len(terms), -(-len(bags) // BLOCK)), dtype=np.float32)
        self.blocks = []
        for start in range(0, len(bags), BLOCK):
            own = bags[start : start + BLOCK]
            here = np.array(sorted({terms[t] for bag in own for t in bag}))
            line = np.zeros((len(here), len(own)))
            for n, bag in enumerate(own):
                impacts = {terms[t]: math.log(1 + (counts.items - counts.held[t] + 0.5) / (counts.held[t] + 0.5)) * f * (K1 + 1)
                           / (f + K1 * (1 - B + B * bag.total() / mean)) for t, f in bag.items()}
                line[np.searchsorted(here, list(impacts)), n] = np.array(list(impacts.values())) / sum(impacts.values())
            self.blocks.append((here, line))
            self.block_most[here, start // BLOCK] = line.max(axis=1) * 1.00001
        self.most = self.block_most.max(axis=1, initial=0)

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All items whose score from these distinct terms reaches the threshold.

        The pivots of block-max WAND: only a block in which the terms' highest
        impacts add up to the threshold can hold such an item, so only its
        postings are opened and added up.
        """
        found = []
        for block in np.flatnonzero(self.block_most[terms].sum(axis=0) >= threshold):
            here, line = self.blocks[block]
            place = np.minimum(np.searchsorted(terms, here), len(terms) - 1)
            scores = line[terms[place] == here].sum(axis=0)
            found += [(int(block) * BLOCK + int(n), float(scores[n])) for n in np.flatnonzero(scores >= threshold)]
        return found

    def passages(self, ids: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
        """Passages that may reach the threshold, with their distinct terms.

        A passage is two steps long and starts at every step, so any item lies
        whole in one. ``ids`` has the term of each word, or -1.
        """
        place = np.flatnonzero(ids >= 0)
        if not len(place):
            return
        step = place // self.step
        last = max((len(ids) - 1) // self.step - 1, 0)
        keys = np.concatenate([np.minimum(step, last), np.clip(step - 1, 0, last)]) * len(self.terms) + np.tile(ids[place], 2)
        keys = np.unique(keys)
        passage, term = np.divmod(keys, len(self.terms))
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        ends = np.append(starts[1:], len(keys))
        for i in np.flatnonzero(np.add.reduceat(self.most[term], starts) >= threshold):
            yield int(passage[starts[i]]), term[starts[i] : ends[i]]

    def matches(self, of: list[bytes], ids: np.ndarray, threshold: float, overlap: float) -> dict[object, tuple[float, float, float]]:
        """Best ``(score, question share, answer share)`` of each item found in a text's words, by item id."""
        ids = np.where((ids >= 0) & (self.most[ids] > 0), ids, -1)
        best: dict[object, tuple[float, float, float]] = {}
        for passage, terms in self.passages(ids, threshold):
            found = self.search(terms, threshold)
            if found:
                near = of[passage * self.step : (passage + 2) * self.step]
                there = pairs(near) | set(near)
                for n, score in found:
                    item, question, answer = self.items[n]
                    q, a = (len(x & there) / len(x) if x else 1.0 for x in (pairs(question), pairs(answer)))
                    if q >= overlap and a >= overlap:
                        best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (score, q, a))
        return best


class Benchmark:
    """An index for every length of items, so that no item decides in what passages another one is looked for."""

    def __init__(self, items: list[tuple[object, str]], counts: TermCounts) -> None:
        split = sorted(((i, *question_and_answer(t)) for i, t in items if words(t.encode())), key=step_for)
        self.terms = {t: n for n, t in enumerate(sorted({t for _, q, a in split for t in q + a}))}
        self.indexes = [ItemIndex(list(of), self.terms, counts) for _, of in groupby(split, step_for)]

    def matches(self, text: bytes, threshold: float, overlap: float) -> dict[object, tuple[float, float, float]]:
        of, known = words(text), self.terms.get
        ids = np.fromiter([known(w, -1) for w in of], dtype=np.int64, count=len(of))
        return {i: best for index in self.indexes for i, best in index.matches(of, ids, threshold, overlap).items()}


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP,
               key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(key, item_id, score, question_overlap, answer_overlap)`` for each item found in each document.

    Documents that hold no item give no row; nor do NULL or empty texts on
    either side. Repeated documents are reported each. A large benchmark is read
    and searched in parts of about ``PART`` items, one after the other; term
    weights always come from all items, so parts change no result.
    """
    rows = docs.select(F.col(key), F.col(text).cast("binary").alias("_text")).where("_text is not null")
    kind, item_kind = rows.schema[0].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    parts = -(-benchmark.count() // PART)
    schema = f"`{key}` {kind}, item_id {item_kind}, score double, question_overlap double, answer_overlap double"

    def items(part: int) -> list[tuple]:
        own = benchmark.where(F.col(item_text).isNotNull() & (F.crc32(F.col(item_text).cast("binary")) % parts == part))
        return [(r[0], r[1]) for r in own.select(item, item_text).collect()]

    def search(shared: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, out = batch.column(0), []
                for i, t in enumerate(batch.column(1)):
                    out += [(i, item, *x) for item, x in shared.value.matches(t.as_py(), threshold, overlap).items()]
                at, *rest = zip(*out) if out else ([], [], [], [], [])
                kinds = [pa.from_numpy_dtype(np.int64) if item_kind == "bigint" else None, *[pa.float64()] * 3]
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(at, pa.int64())), *map(pa.array, rest, kinds)],
                                                 names=[key, "item_id", "score", "question_overlap", "answer_overlap"])

        return rows.mapInArrow(run, schema)

    counts, found = TermCounts(), docs.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        counts.add(t for _, t in items(part))
    for part in range(parts):
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark(items(part), counts))
        if parts == 1:
            return search(shared)
        found = found.unionByName(stored(search(shared)))
        shared.unpersist()
    return found


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the corpus that hold benchmark items."""
    return find_leaks(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
