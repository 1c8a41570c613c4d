"""Alignment of two tokenizers over the same texts, with an inverted index of token pairs.

A byte-level vocabulary (A) and one of word pieces (B) cut the same bytes. Where
tokens of both end together, they are linked. For every linked pair of tokens
the index holds in which documents, and how often, the link stands: bitmaps over
the documents of a block, one for each binary digit of the number of links.
Merged and counted, the bitmaps say how common a pair is in the corpus; read
again with that score, they give it to the documents.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.llm.rows import documents
from tolvane.session import job_folder

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text and number of documents that close a block.
BLOCK, BLOCK_ROWS = 2_000_000, 1 << 16
#: Parts of text that a Python worker remembers before it starts anew.
REMEMBERED = 300_000
#: Parts of text that the tokenizers get at once.
AT_ONCE = 20_000
_BLANK = "\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANK_BUT_SPACE = _BLANK.replace("\x20", "")
#: Parts begin at a space behind a visible character. No token of either vocabulary reaches over such a place.
_PART = re.compile(f" [{_BLANK}]*[^{_BLANK}]*(?:[{_BLANK_BUT_SPACE}][{_BLANK}]*[^{_BLANK}]*)*")
#: A word of a bitmap has 16 bits, its place 12 and its binary digit the ones above.
_WORD, _PLACE = 16, 12


def byte_spelling() -> dict[str, int]:
    """The characters with which a byte-level vocabulary writes bytes: printable ones as themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, so many as its length says, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class AlignedParts:
    """Both tokenizations of parts of text and the links between them. A part that returns is looked up."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_path)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=piece_path)
        spelled = byte_spelling()
        self._a_bytes = [b""] * (max(self._a.get_vocab().values()) + 1)
        for entry, i in self._a.get_vocab().items():
            self._a_bytes[i] = bytes(spelled[c] for c in entry) if all(c in spelled for c in entry) else entry.encode()
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("pieces reach from one word into the next")
        self._b_bytes = [bytes([int(p[1:-1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._space = self._b.piece_to_id("▁")
        self._a_size, self._b_size = (np.array([len(t) for t in of]) for of in (self._a_bytes, self._b_bytes))
        #: Each id as text, with the sign behind a token inside a group and behind the last one of its vocabulary.
        self._written = [b"%d%c" % (i, sign) for of, signs in ((self._a_bytes, b",|"), (self._b_bytes, b",;")) for i in range(len(of)) for sign in signs]
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        #: Each part's groups of token ids as text, and its tokens of A, tokens of B and links; -1 where bytes were changed.
        self.groups: list[bytes] = []
        self.counts = np.zeros((0, 3), np.int64)
        #: All links, part by part, as the id of A in the upper half and that of B in the lower.
        self.pairs = np.zeros(0, np.int64)

    @staticmethod
    def _joined(ids: list[list[int]], tokens: list[bytes]) -> bytes:
        return b"".join(map(tokens.__getitem__, chain.from_iterable(ids)))

    def add(self, parts: list[str]) -> None:
        a = [e.ids for e in self._a.encode_batch_fast(parts, add_special_tokens=False)]
        b = [ids or [self._space] for ids in self._b.encode([p[1:] for p in parts], num_threads=1)]
        exact = np.ones(len(parts), bool)
        if not self._joined(a, self._a_bytes) == "".join(parts).encode() == self._joined(b, self._b_bytes):
            exact[:] = [self._joined([x], self._a_bytes) == p.encode() == self._joined([y], self._b_bytes) for p, x, y in zip(parts, a, b)]
        kept = np.flatnonzero(exact).tolist()
        a, b = [a[k] for k in kept], [b[k] for k in kept]
        a_counts, b_counts = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a, b))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a, a_counts), (b, b_counts)))
        a_ends, b_ends = np.cumsum(self._a_size[a_ids]), np.cumsum(self._b_size[b_ids])
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_last, b_last = np.searchsorted(a_ends, shared), np.searchsorted(b_ends, shared)

        # Tokens as text, group by group: those of A before those of B, each with the sign that follows it.
        a_place = np.arange(len(a_ids)) + np.append(0, b_last + 1)[np.searchsorted(shared, a_ends)]
        b_place = np.arange(len(b_ids)) + (a_last + 1)[np.searchsorted(shared, b_ends)]
        written = np.empty(len(a_ids) + len(b_ids), np.int64)
        written[a_place], written[b_place] = 2 * a_ids, 2 * (len(self._a_bytes) + b_ids)
        written[a_place[a_last]] += 1
        written[b_place[b_last]] += 1
        text = list(map(self._written.__getitem__, written.tolist()))

        part_ends = np.cumsum(a_counts) + np.cumsum(b_counts)
        links = np.diff(np.searchsorted(a_last, np.cumsum(a_counts)), prepend=0)
        counts, groups = np.full((len(parts), 3), -1), [b""] * len(parts)
        counts[exact] = np.stack([a_counts, b_counts, links], axis=1)
        for k, low, high in zip(kept, [0, *part_ends.tolist()], part_ends.tolist()):
            groups[k] = b"".join(text[low:high])
        self.known.update(zip(parts, range(len(self.groups), len(self.groups) + len(parts))))
        self.groups += groups
        self.counts = np.concatenate([self.counts, counts])
        self.pairs = np.concatenate([self.pairs, (a_ids[a_last] << 32) | b_ids[b_last]])


def bitmaps(pairs: np.ndarray, rows: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs, where each pair's words begin, and the words of its bitmaps that are not zero.

    ``pairs`` are sorted; with each comes a row of the block and how often the pair is linked there.
    """
    own, first = np.unique(pairs, return_index=True)
    number = np.repeat(np.arange(len(own)), np.diff([*first, len(pairs)]))
    keys, bits = [], []
    for digit in range(int(times.max(initial=0)).bit_length()):
        has = np.flatnonzero((times >> digit) & 1)
        keys.append((number[has] << 32) | (digit << _PLACE) | (rows[has] >> 4))
        bits.append(1 << (rows[has] & 15))
    keys, bits = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (keys, bits))
    order = np.argsort(keys, kind="stable")
    keys, start = np.unique(keys[order], return_index=True)
    words = np.bitwise_or.reduceat(bits[order], start) if len(start) else bits
    return own, np.searchsorted(keys >> 32, np.arange(len(own) + 1)), ((keys & 0xFFFFFFFF) << _WORD) | words


def popcounts(starts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and links of each pair: its bitmaps merged and counted, and counted by the worth of their digit."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bits, place = words & 0xFFFF, (words >> _WORD) & ((1 << _PLACE) - 1)
    links = np.add.reduceat(np.bitwise_count(bits).astype(np.int64) << (words >> (_WORD + _PLACE)), starts[:-1])
    key = (np.repeat(np.arange(len(starts) - 1), np.diff(starts)) << _PLACE) | place
    order = np.argsort(key, kind="stable")
    key, first = np.unique(key[order], return_index=True)
    merged = np.bitwise_count(np.bitwise_or.reduceat(bits[order], first)).astype(np.int64)
    return np.bincount(key >> _PLACE, merged, len(starts) - 1).astype(np.int64), links


def scores_by_row(starts: np.ndarray, words: np.ndarray, worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the pairs of a block are worth to each row of it: rows, and one sum for each column of ``worth``."""
    worth = np.repeat(worth, np.diff(starts), axis=0) << (words >> (_WORD + _PLACE))[:, None]
    place = (words >> _WORD) & ((1 << _PLACE) - 1)
    sums = np.zeros(((int(place.max(initial=0)) + 1) * 16, worth.shape[1]), np.int64)
    for bit in range(16):
        has = np.flatnonzero((words >> bit) & 1)
        np.add.at(sums, place[has] * 16 + bit, worth[has])
    rows = np.flatnonzero(sums.any(axis=1))
    return rows, sums[rows]


_aligned: dict[tuple[str, str], AlignedParts] = {}
_INDEX = pa.schema([("block", pa.int64()), ("row", pa.int64()), ("key", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                    ("n_groups", pa.int64()), ("groups_sha256", pa.string()), ("a", pa.int64()), ("b", pa.int64()),
                    ("docs", pa.int64()), ("links", pa.int64()), ("words", pa.list_(pa.int64()))])


def index_block(aligned: AlignedParts, block: int, keys: list, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The rows of a block, then the bitmaps of its pairs."""
    parts, sizes = [], []
    for text in texts:
        try:
            own = _PART.findall(" " + text.decode()) if text else []
        except UnicodeDecodeError:
            own = []
        parts += own
        sizes.append(len(own))
    if len(aligned.known) > REMEMBERED:
        aligned.clear()
    new = [p for p in dict.fromkeys(parts) if p not in aligned.known]
    for i in range(0, len(new), AT_ONCE):
        aligned.add(new[i : i + AT_ONCE])
    at = np.fromiter(map(aligned.known.__getitem__, parts), np.int64, len(parts))
    ends, places = np.cumsum(sizes), at.tolist()
    row = np.repeat(np.arange(len(texts)), sizes)
    counts = aligned.counts[at]
    changed = np.zeros(len(texts), bool)
    changed[row[counts[:, 0] < 0]] = True
    empty = changed | (np.array(sizes) == 0)
    sums = [np.where(empty, 0, np.bincount(row, c, len(texts)).astype(np.int64)) for c in counts.T]
    digests = ["" if none else hashlib.sha256(b"".join([aligned.groups[i] for i in places[end - n : end]])[:-1]).hexdigest()
               for none, n, end in zip(empty.tolist(), sizes, ends.tolist())]
    yield _rows(len(texts), block=np.full(len(texts), block), row=np.arange(len(texts)), key=keys, n_a=sums[0], n_b=sums[1],
                n_groups=sums[2], groups_sha256=digests)

    own, times = np.unique((at[~empty[row]] << 16) | row[~empty[row]], return_counts=True)
    links = aligned.counts[:, 2].clip(0)
    part, here = own >> 16, own & 0xFFFF
    pairs = aligned.pairs[ranges((np.cumsum(links) - links)[part], links[part])]
    here, times = np.repeat(here, links[part]), np.repeat(times, links[part])
    order = np.lexsort((here, pairs))
    pairs, here, times = pairs[order], here[order], times[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(here, prepend=-1))
    if len(first):
        own, starts, words = bitmaps(pairs[first], here[first], np.add.reduceat(times, first))
        docs, links = popcounts(starts, words)
        yield _rows(len(own), block=np.full(len(own), block), a=own >> 32, b=own & 0xFFFFFFFF, docs=docs, links=links,
                    words=pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(words)))


def _rows(n: int, **columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.nulls(n, f.type) if (c := columns.get(f.name)) is None else c if isinstance(c, pa.Array) else pa.array(c, f.type)
        for f in _INDEX], schema=_INDEX)


def index_pairs(docs: DataFrame, byte_path: str, piece_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The written index: one row per document with its token counts (``a`` is NULL), and one per block and linked pair.

    Texts are read once, whole. It is kept in the shared folder, since scores need it twice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (byte_path, piece_path) not in _aligned:
            _aligned[byte_path, piece_path] = AlignedParts(byte_path, piece_path)
        aligned, block = _aligned[byte_path, piece_path], TaskContext.get().partitionId() << 32
        keys, texts, size = [], [], 0
        for batch in batches:
            for own, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(own)
                texts.append(t.as_py() or b"")
                size += len(texts[-1])
                if size >= BLOCK or len(texts) == BLOCK_ROWS:
                    yield from index_block(aligned, block, keys, texts)
                    keys, texts, size, block = [], [], 0, block + 1
        if texts:
            yield from index_block(aligned, block, keys, texts)

    rows = docs.select(F.col(key).cast("long"), F.col(text).cast("binary").alias("_text"))
    path = job_folder(docs.sparkSession, f"token_alignment/{uuid.uuid4().hex}")
    rows.mapInArrow(run, "block long, row long, key long, n_a long, n_b long, n_groups long, groups_sha256 string, a long, b long, "
                         "docs long, links long, words array<long>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def pair_counts(index: DataFrame) -> DataFrame:
    """``(a, b, docs, links, best)``: in how many documents, and how often, two tokens are linked in the whole corpus.

    ``best`` tells whether no other token of A is linked with ``b`` more often.
    """
    pairs = index.where("a is not null").groupBy("a", "b").agg(F.sum("docs").alias("docs"), F.sum("links").alias("links"))
    top = pairs.groupBy("b").agg(F.max("links").alias("_top"))
    return pairs.join(top, "b").select("a", "b", "docs", "links", (F.col("links") == F.col("_top")).alias("best"))


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: tokens of both vocabularies, groups, links, and how common its links are in the corpus.

    ``n_best`` counts the links to a piece's most common partner, ``count_sum``
    adds up how often each link's pair is linked anywhere. A NULL or empty text,
    and one whose bytes a tokenizer changes, has no tokens. Repeated rows count
    each; keys are integers and may be NULL.
    """
    index = index_pairs(docs, byte_path, piece_path, key, text)
    worth = pair_counts(index).select("a", "b", F.col("best").cast("long").alias("best"), F.col("links").alias("count"))
    postings = index.where("a is not null").select("block", "a", "b", "words").join(worth, ["a", "b"])

    def give(group: pa.Table) -> pa.Table:
        words = group["words"].combine_chunks()
        starts = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
        rows, sums = scores_by_row(starts, words.flatten().to_numpy(), np.stack([group[c].to_numpy() for c in ("best", "count")], axis=1))
        return pa.table({"block": np.full(len(rows), group["block"][0].as_py()), "row": rows, "n_best": sums[:, 0], "count_sum": sums[:, 1]})

    scores = postings.select("block", "words", "best", "count").groupBy("block").applyInArrow(
        give, "block long, row long, n_best long, count_sum long")
    return index.where("a is null").join(scores, ["block", "row"], "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the two vocabularies in the folder that TOKENIZER_DIR names line up over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(documents(spark, root), os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))
