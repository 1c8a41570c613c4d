"""Effects of many conditions on the odds of an outcome, each net of the others.

The model is a logistic regression with a penalty of half the sum of squared
effects. One kind of condition, the group, may have millions of levels. Given
all other effects, each group's own effect follows from its rows alone, so the
tasks find it and only the other levels are held by the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolvane.session import work_root

#: Rows of counts in one block; a group's rows lie in one block.
BLOCK = 250_000
#: Largest step of an effect at which the search ends.
EXACT = 1e-7
#: Steps that the search remembers.
REMEMBERED = 20


def blocks_of(cells: DataFrame, group: str, levels: list[str]) -> DataFrame:
    """The cells packed into arrays, with all cells of a group in one block, written once and read in every pass."""
    def pack(rows: pa.Table) -> pa.Table:
        own = np.unique(rows[group].to_numpy(), return_inverse=True)[1].astype(np.int32)
        held = np.stack([rows[c].to_numpy() for c in levels]).astype(np.int32)
        return pa.table({"own": [own.tobytes()], "held": [held.tobytes()], "n": [rows["n"].to_numpy().astype(float).tobytes()],
                         "hits": [rows["hits"].to_numpy().astype(float).tobytes()]})

    work_root(cells.sparkSession)
    place = F.pmod(F.xxhash64(group), F.lit(cells.count() // BLOCK + 1))
    return cells.groupBy(place).applyInArrow(pack, "own binary, held binary, n binary, hits binary").checkpoint()


def summed(blocks: DataFrame, size: int, of: Callable[..., np.ndarray]) -> np.ndarray:
    """Sum over all blocks of what ``of`` gives for one, ``size`` numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for own, held, n, hits in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.frombuffer(own, np.int32)
                total += of(own, np.frombuffer(held, np.int32).reshape(-1, len(own)), np.frombuffer(n), np.frombuffer(hits))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    return sum((np.frombuffer(r.total) for r in blocks.mapInArrow(run, "total binary").collect()), np.zeros(size))


def group_effects(own: np.ndarray, odds: np.ndarray, n: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Each group's best effect, given the log-odds of its rows without it."""
    effect, found = np.zeros(own.max() + 1), np.bincount(own, hits)
    for _ in range(200):
        p = 1 / (1 + np.exp(-odds - effect[own]))
        step = (np.bincount(own, n * p) - found + effect) / (np.bincount(own, n * p * (1 - p)) + 1)
        effect -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return effect


def level_effects(cells: DataFrame, group: str, levels: dict[str, int], rate: float) -> list[np.ndarray]:
    """Effect of every level of the columns ``levels``, net of each other and of ``group``.

    ``cells`` has counts ``n`` and ``hits``, and numbers the levels of each column
    from 0 up to the given count. ``rate`` is the share of hits, neither 0 nor 1.
    The search is a quasi-Newton one, scaled by how much each level tells beyond
    the groups it occurs in, so its passes over the data are few.
    """
    blocks, ends = blocks_of(cells, group, list(levels)), np.cumsum([1, *levels.values()])
    size = int(ends[-1])
    centred = lambda x: [x[a:b] - x[a:b].mean() for a, b in zip(ends, ends[1:])]

    def told(own: np.ndarray, held: np.ndarray, n: np.ndarray, hits: np.ndarray) -> np.ndarray:
        weight, out = n * rate * (1 - rate), np.zeros(size)
        groups = np.bincount(own, weight)
        out[0] = (groups / (1 + groups)).sum()
        for level, start, end in zip(held, ends, ends[1:]):
            pairs, at = np.unique(own.astype(np.int64) * (end - start) + level, return_inverse=True)
            both = np.bincount(at, weight)
            out[start:end] = np.bincount(pairs % (end - start), both - both**2 / (1 + groups[pairs // (end - start)]), end - start)
        return out

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        def of(own: np.ndarray, held: np.ndarray, n: np.ndarray, hits: np.ndarray) -> np.ndarray:
            odds = x[0] + sum(x[start + level] for level, start in zip(held, ends))
            effect = group_effects(own, odds, n, hits)
            odds = odds + effect[own]
            off = n / (1 + np.exp(-odds)) - hits
            sums = [np.bincount(level, off, end - start) for level, start, end in zip(held, ends, ends[1:])]
            return np.concatenate([[(n * np.logaddexp(0, odds) - hits * odds).sum() + effect @ effect / 2, off.sum()], *sums])

        # Moving all levels of a column and the base against each other changes no odds, so only distances from the mean are penalised.
        found, effects = summed(blocks, size + 1, of), np.concatenate(centred(x))
        return found[0] + effects @ effects / 2, found[1:] + np.concatenate([[0.0], effects])

    scale = summed(blocks, size, told) + np.concatenate([[1e-9], np.ones(size - 1)])
    x, past = np.zeros(size), []
    x[0] = np.log(rate / (1 - rate))
    value, slope = loss(x)
    while np.abs(slope / scale).max() > EXACT:
        step, used = -slope, []
        for moved, turned in reversed(past):
            used.append(moved @ step / (moved @ turned))
            step = step - used[-1] * turned
        step = step / scale
        for (moved, turned), share in zip(past, reversed(used)):
            step = step + moved * (share - turned @ step / (moved @ turned))
        length = min(1.0, 4 / np.abs(step).max())
        while True:
            new, new_slope = loss(x + length * step)
            if new <= value + 1e-4 * length * (slope @ step) + 1e-12 * abs(value) or length < 1e-6:
                break
            length /= 4
        moved, turned = length * step, new_slope - slope
        if moved @ turned <= 0 or length < 1e-6:
            break
        past, x, value, slope = [*past, (moved, turned)][-REMEMBERED:], x + moved, new, new_slope
    return centred(x)
