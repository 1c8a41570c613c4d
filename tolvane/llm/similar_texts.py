"""Similarity join of texts on their word n-grams, with prefix trees.

A text is the set of its five-word runs; two texts are linked when the shared
part of their sets is three quarters of all or more. Min-hash values only cut
the corpus into blocks of texts that may be linked. Inside a block the sets, in
one global order with rare n-grams first, lie in a prefix tree. Linked texts
share one of their rarest n-grams, so a query walks only the branches to texts
that do. Texts with a common beginning share the overlap counted so far, and a
branch is left as soon as its remaining length cannot reach the overlap that a
link needs.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.llm.rows import connected_components, documents, small_side, stored, without_keys

WORDS = 5
#: Shared part of two sets that links them, in hundredths of all their n-grams.
SIMILAR = 75
#: Two linked texts agree in all hashes of none of the bands with a probability below 3 in 100 million.
BANDS, BAND = 32, 3
#: Estimated similarity below which texts that share a band are no candidates.
UNLIKE = 0.25
#: N-grams in one tree; larger blocks are cut into parts, and every two parts meet in a tree.
TREE = 1_000_000
#: Texts of a band that are compared in one task; larger bands are cut into parts, and every two parts meet.
COMPARED = 4096
_random = np.random.default_rng(5)
_FACTORS = _random.integers(1, 1 << 32, BANDS * BAND, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * BAND, dtype=np.uint32)


def ngrams(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams; a shorter text is one n-gram, and one without words has none."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(WORDS, len(words))
    if not width:
        return hashes
    mixed = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def min_hashes(grams: np.ndarray) -> np.ndarray:
    low = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(grams), 2048):
        part = (grams[at : at + 2048] >> np.uint64(32)).astype(np.uint32)
        low = np.minimum(low, (part[:, None] * _FACTORS + _SHIFTS).min(axis=0))
    return low


@dataclass
class Branch:
    """A run of n-grams that all texts below it have: places ``start`` to ``end`` of the set ``of``.

    In the order of the tree, the texts below it are those from ``first`` on, up to the next branch.
    """

    of: int
    start: int
    end: int
    below: list[Branch] = field(default_factory=list)
    texts: list[int] = field(default_factory=list)
    shortest: int = 0
    longest: int = 0
    first: int = 0
    firsts: list[int] = field(default_factory=list)


def prefix_tree(sets: list[np.ndarray]) -> tuple[Branch, list[int]]:
    """Tree of sets of sorted ranks, and the sets in its order; branches without a fork are one run."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
    root, last = Branch(0, 0, 0), None
    path, made = [root], [root]
    for place, i in enumerate(order):
        own, common = sets[i], 0
        if last is not None:
            n = min(len(last), len(own))
            differ = np.flatnonzero(last[:n] != own[:n])
            common = int(differ[0]) if len(differ) else n
        cut = None
        while path[-1].end > common:
            cut = path.pop()
        if cut is not None and path[-1].end < common:
            fork = Branch(cut.of, cut.start, common, [cut], first=cut.first)
            path[-1].below[-1] = fork
            cut.start = common
            path.append(fork)
        if len(own) > common:
            leaf = Branch(i, common, len(own), first=place)
            path[-1].below.append(leaf)
            path.append(leaf)
        path[-1].texts.append(i)
        last = own
    todo, ordered = [root], []
    while todo:
        ordered.append(todo.pop())
        todo += ordered[-1].below
    for b in reversed(ordered):
        sizes = [b.end] * bool(b.texts) + [x.shortest for x in b.below]
        b.shortest, b.longest = min(sizes, default=0), max([b.end, *(x.longest for x in b.below)])
        b.firsts = [x.first for x in b.below]
    return root, order


def needed(a: int, b: int) -> int:
    """Smallest overlap that links sets of these sizes."""
    return -(-SIMILAR * (a + b) // (100 + SIMILAR))


def sharing_rare(sets: list[np.ndarray], order: list[int]) -> Callable[[int], np.ndarray]:
    """Finds the places in ``order`` of all sets that may be linked with a set.

    Linked sets share ``SIMILAR`` hundredths of each. So many cannot all lie
    behind the beginnings taken here, which hold the rarest n-grams. Where these
    are common too, as among copies with many changes, they name about every
    set, and ``sharing_enough`` alone tells which ones to compare.
    """
    rare = [s[: len(s) - -(-SIMILAR * len(s) // 100) + 1] for s in sets]
    ranks = np.concatenate([rare[i] for i in order])
    places = np.repeat(np.arange(len(order)), [len(rare[i]) for i in order])
    by_rank = np.argsort(ranks, kind="stable")
    ranks, places = ranks[by_rank], places[by_rank]
    everywhere, enough = np.arange(len(order)), sharing_enough(sets, order)

    def find(query: int) -> np.ndarray:
        starts, ends = (np.searchsorted(ranks, rare[query], side=side) for side in ("left", "right"))
        if (ends - starts).sum() > len(order):
            return enough(query, everywhere)
        return enough(query, np.unique(np.concatenate([places[a:b] for a, b in zip(starts, ends)])))

    return find


def sharing_enough(sets: list[np.ndarray], order: list[int]) -> Callable[[int, np.ndarray], np.ndarray]:
    """Keeps those places in ``order`` whose sets can share enough with a set to be linked with it.

    Each set is drawn as a row of bits, one for each n-gram that other sets have
    too; some n-grams fall on one bit. Two sets share at most the bits that both
    have and what one of them has beyond its bits.
    """
    sizes, flat = np.array([len(sets[i]) for i in order]), np.concatenate([sets[i] for i in order])
    several = np.bincount(flat)[flat] > 1
    rows, flat = np.repeat(np.arange(len(order)), sizes)[several], flat[several]
    words = len(flat) // (16 * len(order)) + 1
    bits = np.zeros(len(order) * words, dtype=np.uint64)
    np.bitwise_or.at(bits, rows * words + flat // 64 % words, np.uint64(1) << (flat % 64).astype(np.uint64))
    bits = bits.reshape(len(order), words)
    beyond = np.bincount(rows, minlength=len(order)) - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    place = np.argsort(order)

    def keep(query: int, places: np.ndarray) -> np.ndarray:
        own = place[query]
        both = np.bitwise_count(bits[places] & bits[own]).sum(axis=1, dtype=np.int64)
        return places[both + np.minimum(beyond[places], beyond[own]) >= needed(len(sets[query]), sizes[places])]

    return keep


def linked(tree: Branch, sets: list[np.ndarray], query: int, held: np.ndarray, places: list[int]) -> Iterator[int]:
    """Texts linked with the query, of those at ``places`` in the tree's order. ``held`` is a scratch array of False for every rank."""
    own = sets[query]
    held[own] = True
    todo = [(tree, 0, places)]
    while todo:
        above, shared, places = todo.pop()
        at = bisect_left(places, above.firsts[0]) if above.below else len(places)
        while at < len(places):
            child = bisect_right(above.firsts, places[at]) - 1
            branch, start = above.below[child], at
            at = bisect_left(places, above.firsts[child + 1], at) if child + 1 < len(above.below) else len(places)
            run = sets[branch.of][branch.start : branch.end]
            overlap = shared + int(np.count_nonzero(held[run]))
            left = min(len(own) - int(np.searchsorted(own, run[-1], side="right")), branch.longest - branch.end)
            if branch.texts and overlap >= needed(len(own), branch.end):
                yield from branch.texts
            if overlap + left >= needed(len(own), branch.shortest):
                todo.append((branch, overlap, places[start:at]))
    held[own] = False


def connecting_links(groups: np.ndarray, ask: Callable[[int, np.ndarray], Iterable[int]]) -> list[tuple[int, int]]:
    """Links that connect whatever ``ask`` connects, for texts that are in ``groups`` already.

    A link between two components has an end outside the largest one, so texts
    inside the largest never ask. A dense block is done after a few queries.
    ``ask`` also gets the mask of the texts that the query is not connected with yet.
    """
    component = np.unique(groups, return_inverse=True)[1]
    size, asked, links = np.bincount(component), np.zeros(len(groups), dtype=bool), []
    while True:
        open_texts = np.flatnonzero(~asked & (component != size.argmax()))
        if not len(open_texts):
            return links
        query = int(open_texts[0])
        asked[query] = True
        for other in ask(query, component != component[query]):
            a, b = component[query], component[other]
            if a != b:
                a, b = (a, b) if size[a] >= size[b] else (b, a)
                component[component == b] = a
                size[a], size[b] = size[a] + size[b], 0
                links.append((query, int(other)))


def join_block(grams: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever is connected in a block."""
    ranks, places, often = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    rank = np.empty(len(ranks), dtype=np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(ranks))
    sets = [np.sort(r) for r in np.split(rank[places], np.cumsum([len(g) for g in grams])[:-1])]
    (tree, order), held = prefix_tree(sets), np.zeros(len(ranks), dtype=bool)
    find, text_at = sharing_rare(sets, order), np.array(order)

    def ask(query: int, apart: np.ndarray) -> Iterator[int]:
        places = find(query)
        return linked(tree, sets, query, held, places[apart[text_at[places]]].tolist())

    return connecting_links(np.arange(len(sets)), ask)


def join_band(groups: np.ndarray, low: np.ndarray) -> list[tuple[int, int]]:
    """Links between the groups of a band whose texts may be similar by their min-hashes."""
    low = np.ascontiguousarray(low.T)

    def ask(query: int, _: np.ndarray) -> np.ndarray:
        same = (low == low[:, query, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
        return np.flatnonzero(same >= UNLIKE * BANDS * BAND)

    return connecting_links(groups, ask)


def in_pairs_of_parts(rows: DataFrame, key: str, parts: Column) -> DataFrame:
    """Each row once for every part that its own meets, as ``first`` and ``second``; any two rows meet somewhere."""
    own, other = F.pmod(F.xxhash64(key), parts), F.col("_other")
    return rows.withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        *rows.columns, F.least(own, other).alias("first"), F.greatest(own, other).alias("second"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` for every document.

    ``component_id`` is the smallest key that links lead to. Texts with equal
    sets are joined first, so that copies cost one row each. A NULL text, an
    empty one and one of white space alone have no n-grams and no links. Keys are
    integers; rows with a NULL key belong to a component only through their text.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngrams(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([min_hashes(s).view(np.int32) if len(s) else None for s in sets], pa.list_(pa.int32()))],
                names=["id", "n", "same", "low"])

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    rows = stored(texts.mapInArrow(sketch, "id long, n long, same binary, low array<int>"))
    nodes = stored(rows.where("same is not null and id is not null").groupBy("same").agg(F.min("id").alias("node"), F.first("low").alias("low")))

    # Texts of a band hang on the smallest and the largest node in it, if they are like it.
    places = [F.xxhash64(F.lit(i), *(F.col("low")[i * BAND + j] for j in range(BAND))) for i in range(BANDS)]
    banded = nodes.select("node", F.explode(F.array(*places)).alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b")
    near = banded.join(hubs, "band").select("node", F.explode(F.array("a", "b")).alias("hub")).where("node != hub").distinct()
    low = nodes.select("node", "low")
    near = near.join(low, "node").join(low.select(F.col("node").alias("hub"), F.col("low").alias("hub_low")), "hub")
    same = F.size(F.filter(F.zip_with("low", "hub_low", lambda a, b: a == b), lambda x: x))
    hung = connected_components(near.where(same >= UNLIKE * BANDS * BAND).select(F.col("node").alias("a"), F.col("hub").alias("b")))

    # Where that leaves a band in several groups, all its texts are compared. Up to three have all met above.
    placed = banded.join(hung, "node", "left").select("band", "node", F.coalesce("component", "node").alias("group"))
    split = placed.groupBy("band").agg(F.count(F.lit(1)).alias("texts"), F.min("group").alias("a"), F.max("group").alias("b"))
    split = split.where("texts > 3 and a != b").select("band", F.ceil(F.col("texts") / COMPARED).cast("int").alias("parts"))
    compared = in_pairs_of_parts(placed.join(split, "band"), "node", F.col("parts")).join(low, "node")

    def compare(group: pa.Table) -> pa.Table:
        nodes, low = group["node"].to_numpy(), group["low"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        links = np.array(join_band(group["group"].to_numpy(), low), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    alike = compared.groupBy("band", "first", "second").applyInArrow(compare, "a long, b long")
    blocks = connected_components(hung.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(alike))

    # The texts of each block meet in one tree, or in one for every two parts of a large block.
    sized = blocks.join(rows.select(F.col("id").alias("node"), "n").dropDuplicates(["node"]), "node")
    parts = sized.groupBy("component").agg(F.ceil(F.sum("n") * 2 / TREE).cast("int").alias("parts"))
    dealt = stored(sized.join(parts, "component").select(F.col("node").alias("id"), F.col("component").alias("block"), "parts"))
    met = texts.join(small_side(dealt), "id")
    met = in_pairs_of_parts(met.select("id", "text", "block", "parts"), "id", F.col("parts")).drop("parts")

    def join(group: pa.Table) -> pa.Table:
        ids = group["id"].to_pylist()
        links = join_block([ngrams(t.as_py()) for t in group["text"]]) if len(ids) > 1 else []
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})

    found = connected_components(met.groupBy("block", "first", "second").applyInArrow(join, "a long, b long"))
    classes = nodes.select("same", "node").join(found, "node", "left").select("same", F.coalesce("component", "node").alias("component"))
    return rows.join(classes, "same", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest key of each group; all their columns stay. Rows that repeat a key stay together."""
    return without_keys(docs, similar_groups(docs, key, text).where(f"component_id != `{key}`"), key)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents of the corpus."""
    return similar_groups(documents(spark, root))
