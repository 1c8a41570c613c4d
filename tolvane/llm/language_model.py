"""Text scores from a log-bilinear language model.

A word's log-probability is bilinear in its own vector and the vectors of the
two words before it. The most frequent words have vectors of their own. Any other
word, however many the corpus has, is modelled by its ending: words that end alike
share a vector, and among them their corpus counts decide. It is trained with
noise-contrastive estimation, one learner for each task over its own documents,
and the learners' parameters are averaged.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.llm.rows import documents, stored

#: Words with vectors of their own, the end of a text among them, and endings with one.
WORDS = 1536
ENDINGS = 511
#: Bytes of an ending; there can be 65,536 endings of two bytes, and 256 words of one.
ENDING = 2
WIDTH = 16
NOISE = 48
BATCH = 4096
RATE = 0.05
#: Every task holds the counts of words with at least this share of all tokens, of which there
#: can be a million at most. Counts of the rest are joined.
FREQUENT = 1e-6
#: Distinct words that a task counts before it sends what it has.
COUNTED = 500_000
END = b""
SEED = 7


def tokens(text: bytes | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end."""
    return [*(text or b"").lower().split(), END]


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)`` over all documents; the empty word is the end of a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sums() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                              names=["word", "n"])

        seen: Counter[bytes] = Counter()
        for batch in batches:
            for t in batch.column(0):
                seen.update(tokens(t.as_py()))
                if len(seen) >= COUNTED:
                    yield sums()
                    seen.clear()
        yield sums()

    rows = docs.select(F.col(text).cast("binary")).mapInArrow(count, "word binary, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Corpus totals, the frequent words, and ``(tokens, distinct words)`` of every ending.

    Class 0 holds words with a rare ending, then come the words with a class each, then the endings.
    """

    counts: dict[bytes, int]
    total: int
    distinct: int
    endings: dict[bytes, tuple[int, int]]

    def __post_init__(self) -> None:
        ranked = list(self.counts)[:WORDS]
        if END not in ranked:
            ranked = [END, *ranked[: WORDS - 1]]
        self.classes = {w: i for i, w in enumerate(ranked, 1)}
        own = np.array([self.counts.get(w, 0) for w in ranked], dtype=float)
        left = {e: list(of) for e, of in self.endings.items()}
        for w in ranked:
            if w in self.counts:
                left[w[-ENDING:]][0] -= self.counts[w]
                left[w[-ENDING:]][1] -= 1
        common = sorted((e for e, (n, _) in left.items() if n), key=lambda e: (-left[e][0], e))[:ENDINGS]
        self.by_ending = {e: i for i, e in enumerate(common, len(ranked) + 1)}
        shared = np.array([left.pop(e) for e in common], dtype=float).reshape(-1, 2)
        rest = np.array([*left.values()], dtype=float).reshape(-1, 2).sum(axis=0)
        self.share = np.concatenate([rest[:1], own, shared[:, 0]]) + 0.5
        self.share /= self.share.sum()
        #: Whether words share the class, and the log of what then divides a word's smoothed count: one new word has a place in each.
        self.joint = np.ones(len(self.share), dtype=bool)
        self.joint[1 : len(ranked) + 1] = False
        self.log_sum = np.zeros(len(self.share))
        sums = np.vstack([rest, shared])
        self.log_sum[self.joint] = np.log10(sums[:, 0] + 0.5 * (sums[:, 1] + 1))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        known, ending = self.classes.get, self.by_ending.get
        return np.fromiter([known(w) or ending(w[-ENDING:], 0) for w in words], dtype=np.int32, count=len(words))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    rows = [(bytes(r.word), r.n) for r in counts.where(F.col("n") >= total * FREQUENT).collect()]
    ending = F.when(F.length("word") > ENDING, F.expr(f"substr(word, -{ENDING})")).otherwise(F.col("word"))
    endings = {bytes(r.ending): (r.tokens, r.words) for r in counts.groupBy(ending.alias("ending")).agg(
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words")).collect()}
    return Vocabulary(dict(sorted(rows, key=lambda r: (-r[1], r[0]))), total, distinct, endings)


class LogBilinear:
    """Parameters in one flat array: context vectors, word vectors, biases and one matrix for each context place."""

    def __init__(self, share: np.ndarray, flat: np.ndarray | None = None) -> None:
        n, d = len(share), WIDTH
        if flat is None:
            random = np.random.default_rng(SEED)
            flat = np.concatenate([random.normal(0, 0.1, 2 * n * d), np.log(share), np.tile(np.eye(d).ravel(), 2)])
        self.share, self.flat = share, flat.astype(np.float32)
        self.context, self.word, self.bias, self.places = self.parts(self.flat)
        self.squares = np.full(len(self.flat), 1e-6, dtype=np.float32)

    def parts(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        n, d = len(self.share), WIDTH
        context, word, bias, places = np.split(flat, [n * d, 2 * n * d, 2 * n * d + n])
        return context.reshape(n, d), word.reshape(n, d), bias, places.reshape(2, d, d)

    def learn(self, one: np.ndarray, two: np.ndarray, word: np.ndarray, noise: np.ndarray) -> None:
        """One step: tell the words that came from words drawn as noise, after contexts ``two``, ``one``."""
        r1, r2 = self.context[one], self.context[two]
        guess = r1 @ self.places[0] + r2 @ self.places[1]
        own, others = self.word[word], self.word[noise]
        log_noise = np.log(self.share * len(noise)).astype(np.float32)
        odds = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
        miss = odds((guess * own).sum(axis=1) + self.bias[word] - log_noise[word]) - 1
        false = odds(guess @ others.T + self.bias[noise] - log_noise[noise])
        back = miss[:, None] * own + false @ others
        spread = lambda at, rows: np.stack([np.bincount(at, c, len(self.share)) for c in rows.T], axis=1)
        slope = np.zeros(len(self.flat))
        context_slope, word_slope, bias_slope, places_slope = self.parts(slope)
        context_slope += spread(one, back @ self.places[0].T) + spread(two, back @ self.places[1].T)
        word_slope += spread(word, miss[:, None] * guess) + spread(noise, false.T @ guess)
        bias_slope += np.bincount(word, miss, len(self.share)) + np.bincount(noise, false.sum(axis=0), len(self.share))
        places_slope += np.stack([r1.T @ back, r2.T @ back])
        self.squares += np.square(slope)
        self.flat -= RATE * slope / np.sqrt(self.squares)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of every word after each last and each second last word, and the log normaliser of every context.

        The sum over all words of the product of two exponentials is one matrix
        product for all contexts at once, so every probability is normalised exactly.
        """
        one = self.context @ self.places[0] @ self.word.T + self.bias
        two = self.context @ self.places[1] @ self.word.T
        top1, top2 = one.max(axis=1, keepdims=True), two.max(axis=1, keepdims=True)
        norm = np.log(np.maximum(np.exp(one - top1) @ np.exp(two - top2).T, 1e-30)) + top1 + top2.T
        return one, two, norm


def contexts(ids: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The last and second last class before each token of one text; the end stands before its first."""
    padded = np.concatenate([[start, start], ids[:-1]]).astype(np.int32)
    return padded[1:], padded[:-1]


def train(docs: DataFrame, vocabulary: Broadcast, text: str = "text") -> np.ndarray:
    """Average of the parameters that the tasks learn from their own documents, weighted by tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        model, random = LogBilinear(words.share), np.random.default_rng(SEED)
        noise = random.choice(len(words.share), (1024, NOISE), p=words.share)
        waiting, size, seen = [], 0, 0
        for batch in batches:
            for t in batch.column(0):
                ids = words.numbers(tokens(t.as_py()))
                waiting.append((*contexts(ids, words.classes[END]), ids))
                size += len(ids)
                if size >= 16 * BATCH:
                    one, two, word = map(np.concatenate, zip(*waiting))
                    order = random.permutation(size)
                    for at in range(0, size, BATCH):
                        part = order[at : at + BATCH]
                        model.learn(one[part], two[part], word[part], noise[(seen + at) // BATCH % 1024])
                    seen, waiting, size = seen + size, [], 0
        if size:
            model.learn(*map(np.concatenate, zip(*waiting)), noise[0])
            seen += size
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(model.flat))), pa.array(model.flat.astype(float) * seen),
                                              pa.array(np.full(len(model.flat), seen))], names=["i", "x", "n"])

    rows = docs.select(F.col(text).cast("binary")).mapInArrow(run, "i long, x double, n long")
    mean = rows.groupBy("i").agg((F.sum("x") / F.sum("n")).alias("x")).toPandas().sort_values("i")
    return mean.x.to_numpy() if len(mean) else LogBilinear(vocabulary.value.share).flat


#: Tables of the model last used in this Python worker.
_tables: dict[str, tuple] = {}


def score_texts(docs: DataFrame, learned_from: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its tokens, how many of them the training texts hold, their total, and two log10 probabilities.

    ``score`` is the model's and ``base_score`` that of smoothed word counts. A
    NULL or empty text is its end alone. Repeated rows are scored each. Without any
    training text all words are new ones.
    """
    counts = stored(word_counts(learned_from, text))
    vocabulary = read_vocabulary(counts)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    model = context.broadcast((uuid.uuid4().hex, train(learned_from, shared, text)))
    total, base_sum = vocabulary.total, vocabulary.total + 0.5 * (vocabulary.distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        name, flat = model.value
        if name not in _tables:
            _tables.clear()
            _tables[name] = LogBilinear(words.share, flat).tables()
        one, two, norm = _tables[name]
        complete = len(words.counts) == words.distinct
        logs = {w: math.log10(n + 0.5) for w, n in words.counts.items()}
        for batch in batches:
            out = []
            for i, t in enumerate(batch.column(2)):
                of = tokens(t.as_py())
                ids = words.numbers(of)
                last, before = contexts(ids, words.classes[END])
                score = float((one[last, ids] + two[before, ids] - norm[last, before]).sum(dtype=float)) / math.log(10)
                known = [logs.get(w) for w in of]
                held = np.array([x or 0.0 for x in known])
                rare = Counter(w for w, x in zip(of, known) if x is None)
                found = len(of) - rare.total()
                score += float(held[words.joint[ids]].sum() - words.log_sum[ids].sum())
                out.append((i, None, len(of), found, float(held.sum()) - len(of) * math.log10(base_sum), score))
                if complete:
                    new = rare.total()
                    out[-1] = (*out[-1][:4], out[-1][4] + new * math.log10(0.5), score + new * math.log10(0.5))
                else:
                    out += [(i, w, n, 0, 0.0, 0.0) for w, n in rare.items()]
            at, *rest = zip(*out) if out else [()] * 6
            at = pa.array(at, pa.int64())
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *map(pa.array, rest, kinds)],
                                             names=["key", "row", "word", "n", "found", "base", "score"])

    rows = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    parts = rows.mapInArrow(run, f"key {kind}, row long, word binary, n long, found long, base double, score double")
    # A text's own row has no word; the others bring a rare word each, whose count is joined. The former
    # are spread by a key that no word can be, as words hold no blank.
    found = F.coalesce("word", F.concat(F.lit(" "), F.col("row").cast("string")).cast("binary"))
    joined = parts.withColumn("sought", found).join(counts.select(F.col("word").alias("sought"), F.col("n").alias("c")), "sought", "left")
    whole, rare = F.col("word").isNull(), F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)
    sums = joined.groupBy("key", "row").agg(
        F.sum(F.when(whole, F.col("n"))).alias("n_tokens"),
        F.sum(F.when(whole, F.col("found")).when(F.col("c").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.when(whole, F.col("base")).otherwise(rare)).alias("base_score"),
        F.sum(F.when(whole, F.col("score")).otherwise(rare)).alias("score"))
    return sums.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them; the rest are marked ``held_out``."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
