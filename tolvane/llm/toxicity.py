"""Toxicity scores for texts whose writers disguise words.

A disguised word is read as a noisy copy of a plain one: letters may be written
as digits or signs, repeated, or set apart by dots and blanks. Viterbi decoding
under a letter model of the corpus finds the likeliest plain word, and the
restored words are scored with weights learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.llm.language import BITS, CODES, chunks, letter_classes, ngram_codes
from tolvane.llm.rows import documents, stored

#: Labelled documents that the weights are learned from, at most; every document is scored.
LEARNED = 30_000
#: Evidence that a feature needs: toxic documents holding it times its log-odds.
EVIDENCE = 14.0
LOG_ODDS = 2.5
FEATURES = 20_000
#: Evidence beyond this makes no text surer.
MOST_EVIDENCE = 12.0
#: Letters that a digit or sign may stand for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "li", "+": "t", "€": "e"}
EDGE = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "…«»“”„’¡¿"
#: Cost of reading a sign as a letter, of skipping a sign, and of skipping a digit.
READ, SKIP, SKIP_DIGIT = 0.5, 1.0, 6.0
#: Cost of skipping a letter that repeats the one before, in a run of two and in a longer one.
DOUBLE, REPEAT = 2.5, 0.2
REMEMBERED = 300_000
#: Letters that no single word has.
LONG_WORD = 24
#: Signs that stand for no letter.
_SIGNS = re.compile(r"[^\w@$!|+€]+|_+")
_REPEATED = re.compile(r"(\w)\1\1")
_SPACED = re.compile(r"(?<!\S)\S(?:[ \t]\S){3,}(?!\S)")


@dataclass
class Reader:
    """Letter model, feature weights and what a Python worker has already read."""

    letters: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -2.0
    slope: float = 1.0
    read: dict[str, str | float] = field(default_factory=dict)

    def restore(self, word: str) -> str:
        """The plain word behind a lower-case word; a plain word is itself.

        The lattice has the readings of each character, a state is the last two
        letters, and the best path to each state is kept.
        """
        core = word.strip(EDGE)
        if core.isalpha() and not _REPEATED.search(core) and (word[0] not in DISGUISES or len(core) < 3):
            return core
        # A path is its last letter and the path before it, so long words cost no more for each letter than short ones.
        classes, paths = letter_classes(), {(0, 0): (0.0, ())}
        tripled = {c for c in set(word) if c * 3 in word}
        for i, c in enumerate(word):
            steps: dict[tuple[int, int], tuple[float, tuple]] = {}
            again = i > 0 and word[i - 1] == c
            price = REPEAT if again and c in tripled else DOUBLE
            readings = [(c, 0.0)] if c.isalpha() else [(r, READ) for r in DISGUISES.get(c, "")]
            skip = (price if again else None) if c.isalpha() else SKIP_DIGIT if c.isdigit() else SKIP
            for (a, b), (cost, path) in paths.items():
                moves = [((b, k := int(classes[ord(r)])), cost + own + self.letters[a, b, k], (r, path)) for r, own in readings]
                if skip is not None:
                    moves.append(((a, b), cost + skip, path))
                for state, total, grown in moves:
                    if state not in steps or total < steps[state][0]:
                        steps[state] = total, grown
            paths = steps or paths
        _, path = min(((cost + self.letters[a, b, 0], path) for (a, b), (cost, path) in paths.items()), key=lambda end: end[0])
        letters = []
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters))

    def features(self, word: str) -> list[str]:
        """A restored word, and its beginnings, which inflected forms share; the same of its parts between signs."""
        parts = [p for p in _SIGNS.split(word) if len(p) > 2]
        plain = [self.restore(p) for p in ([word, *parts] if parts != [word] else parts)]
        return [f for p in plain if len(p) > 2 for f in (f"={p}", *(p[:n] for n in (4, 5, 6) if len(p) >= n))]

    def words(self, text: str) -> set[str]:
        """Distinct lower-case words; a word set apart letter by letter is joined again."""
        lower = text.lower()
        found = set(lower.split())
        for run in _SPACED.findall(lower):
            joined = self.restore("".join(run.split()))
            found |= {joined[i:j] for i in range(len(joined)) for j in range(i + 4, min(i + 13, len(joined) + 1))}
        return found

    def evidence(self, word: str) -> float:
        known = self.read.get(word)
        if known is None:
            features = self.features(word)
            # A run too long for a word may be several, written without blanks.
            inside = (f"={f[i:j]}" for f in features if len(f) > LONG_WORD for i in range(1, len(f)) for j in range(i + 4, min(i + 13, len(f) + 1)))
            known = max((self.weights.get(f, 0.0) for f in chain(features, inside)), default=0.0)
            if len(self.read) >= REMEMBERED:
                self.read.clear()
            if len(word) <= 64:
                self.read[word] = known
        return known

    def total(self, text: str | None) -> float:
        """Evidence of a text's distinct words."""
        known = self.read.get
        return sum([x if (x := known(w)) is not None else self.evidence(w) for w in self.words(text or "")])

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        return 1 / (1 + math.exp(-min(max(self.bias + self.slope * self.total(text), -30.0), 30.0)))

    def fit(self, totals: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression of the label on the evidence, by Newton steps that are halved until they help."""
        x = np.stack([np.ones(len(totals)), np.minimum(totals, MOST_EVIDENCE)], axis=1)
        loss = lambda at: np.logaddexp(0, np.where(toxic == 1, -1, 1) * (x @ at)).sum() + 0.05 * at @ at
        at = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ at))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - toxic) + 0.1 * at)
            while loss(at - step) > loss(at) and np.abs(step).max() > 1e-9:
                step /= 2
            at = at - step
        self.bias, self.slope = min(float(at[0]), -0.5), max(float(at[1]), 0.1)


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Cost of each letter class after two others, from the n-grams of the whole corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CODES, dtype=np.int64)
        for batch in batches:
            for _, run in chunks(batch.column(0).to_pylist()):
                sums += np.bincount(ngram_codes(run)[0], minlength=CODES)
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[seen])], names=["code", "n"])

    rows = docs.select(text).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    sums = np.zeros(CODES)
    sums[found.code] = found.n
    size = 1 << BITS
    one, two, three = np.split(sums, [size, size + size * size])
    two, three = two.reshape(size, size), three.reshape(size, size, size)
    after = (one + 1) / (one + 1).sum()
    after = (two + 50 * after) / (two.sum(axis=1, keepdims=True) + 50)
    after = (three + 20 * after) / (three.sum(axis=2, keepdims=True) + 20)
    return -np.log(after).astype(np.float32)


def one_of_each_text(taught: DataFrame) -> DataFrame:
    """Labelled texts without most of their near copies, whose chance words would look like evidence.

    Near copies mostly agree in the smallest or the largest hash of their long words.
    """
    long = F.filter(F.split("_text", r"\s+"), lambda w: F.length(w) >= 8)
    hashes = F.transform(long, lambda w: F.xxhash64(w))
    keyed = taught.select("*", F.coalesce(F.array_min(hashes), F.xxhash64("_text")).alias("_low"),
                          F.coalesce(F.array_max(hashes), F.xxhash64("_text")).alias("_high"))
    return keyed.dropDuplicates(["_toxic", "_low"]).dropDuplicates(["_toxic", "_high"]).select("_toxic", "_text")


def learn_reader(docs: DataFrame, labels: DataFrame, letters: np.ndarray, key: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> Reader:
    """Weights of the features that toxic documents hold much more often than others.

    Learns from at most about ``LEARNED`` labelled documents, chosen by their
    key's hash. Features are counted by document. A label other than 0 or 1 teaches nothing.
    """
    context = docs.sparkSession.sparkContext
    marks = labels.select(F.col(key), F.col(label).cast("int").alias("_toxic")).where("_toxic in (0, 1)").dropDuplicates([key])
    marks = marks.join(docs.select(key).distinct(), key, "left_semi")
    share = min(1.0, LEARNED / max(marks.count(), 1))
    marks = marks.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(2 * LEARNED)
    taught = docs.select(F.col(key), F.col(text).alias("_text")).join(F.broadcast(marks), key).select("_toxic", "_text")
    taught = stored(one_of_each_text(taught))
    sizes = dict(taught.groupBy("_toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    reader = context.broadcast(Reader(letters))

    def counted(rows: DataFrame, only: set[str] | None) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = reader.value
            for batch in batches:
                seen: Counter[str] = Counter()
                for t in batch.column(0).to_pylist():
                    held = {f for w in own.words(t or "") for f in own.features(w)}
                    seen.update(held if only is None else held & only)
                yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                                 names=["feature", "n"])

        return rows.select("_text").mapInArrow(run, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))

    often = counted(taught.where("_toxic = 1"), None).where(F.col("n") >= 3).orderBy(F.desc("n"), "feature").limit(5 * FEATURES)
    often = {r.feature: r.n for r in often.collect()}
    others = {r.feature: r.n for r in counted(taught.where("_toxic = 0"), set(often)).collect()} if often else {}
    odds = {f: math.log((n + 0.5) / (toxic + 1)) - math.log((others.get(f, 0) + 0.5) / (clean + 1)) for f, n in often.items()}
    strong = sorted((f for f, x in odds.items() if x >= LOG_ODDS and x * often[f] >= EVIDENCE), key=lambda f: (-odds[f] * often[f], f))
    learned = Reader(letters, {f: odds[f] for f in strong[:FEATURES]})
    shared = context.broadcast(learned)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([shared.value.total(t.as_py()) for t in batch.column(1)], pa.float64())],
                                             names=["toxic", "total"])

    pairs = taught.mapInArrow(total, "toxic int, total double").toPandas()
    if toxic and clean:
        learned.fit(pairs.total.to_numpy(), pairs.toxic.to_numpy())
    return learned


def score_toxicity(docs: DataFrame, reader: Reader, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, score, predicted)`` for every document; a NULL or empty text has the score of a text without evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(reader)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            scores = [own.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()),
                                              pa.array([int(x >= 0.5) for x in scores], pa.int32())], names=[key, "score", "predicted"])

    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, score double, predicted int")


def without_toxic(docs: DataFrame, reader: Reader, text: str = "text") -> DataFrame:
    """The documents that are not predicted toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(reader)
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(t.as_py()) < 0.5 for t in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest are marked ``held_out``."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    reader = learn_reader(docs.where(~held_out), labels, letter_model(docs))
    return score_toxicity(docs, reader).select("doc_id", held_out.alias("held_out"), "score", "predicted")
