"""Language identification by rank-order profiles of letter n-grams.

Each language's profile ranks its most frequent n-grams of one to three
letters. A document goes to the language whose ranks are nearest to its own:
the distance adds up how far out of place each of its n-grams is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tolvane.llm.rows import documents

PROFILE = 400
UNKNOWN = "und"
#: Letters are folded into 127 classes, so an n-gram's code has 7 bits a letter. Class 0 is everything else.
BITS = 7
CODES = (1 << BITS) + (1 << 2 * BITS) + (1 << 3 * BITS)
#: Characters looked at together.
CHUNK = 1_000_000


@cache
def letter_classes() -> np.ndarray:
    """Class of each code point: a to z have their own, other letters share 101 by code point."""
    classes = np.zeros(0x110000, dtype=np.uint8)
    for point in range(0x110000):
        if chr(point).isalpha():
            classes[point] = point - 96 if 97 <= point <= 122 else 27 + point % 101
    return classes


def ngram_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams within words of lower-cased texts, with the index of the text of each.

    A trigram or bigram may begin or end with a word's edge; none reaches over it.
    """
    points = np.frombuffer("\n".join([*texts, ""]).lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = letter_classes()[points].astype(np.int32)
    lengths = np.fromiter((len(t.lower()) + 1 for t in texts), dtype=np.int64, count=len(texts))
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    one = np.flatnonzero(letters)
    a, b = letters[:-1], letters[1:]
    two = np.flatnonzero(a | b)
    three = np.flatnonzero(letters[1:-1] * (a[:-1] | b[1:]))
    codes = [letters[one], (1 << BITS) + (a[two] << BITS) + b[two],
             (1 << BITS) + (1 << 2 * BITS) + (letters[three] << 2 * BITS) + (letters[three + 1] << BITS) + letters[three + 2]]
    # An n-gram that begins at a text's closing line break belongs to the next text.
    owners = [owner[one], owner[two + (a[two] == 0)], owner[three + 1]]
    return np.concatenate(codes), np.concatenate(owners)


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about CHUNK characters at most, with the index of their first; long texts stand alone."""
    start, run, size = 0, [], 0
    for i, t in enumerate(texts):
        if run and size + len(t or "") > CHUNK:
            yield start, run
            start, run, size = i, [], 0
        run.append(t or "")
        size += len(t or "")
    if run:
        yield start, run


def language_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE) -> DataFrame:
    """``(lang, code, rank)``: the ``size`` most frequent n-grams of each language, ranked from 0; ties by code.

    Rows without text or language teach nothing. Each task sends sums by n-gram only.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for name, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang.setdefault(name, []).append(t)
            for name, texts in by_lang.items():
                for _, run in chunks(texts):
                    sums = np.bincount(ngram_codes(run)[0], minlength=CODES)
                    seen = np.flatnonzero(sums)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(sums[seen], pa.int64())],
                        names=["lang", "code", "n"])

    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sums = rows.mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "code")) - 1
    return sums.withColumn("rank", place).where(F.col("rank") < size).select("lang", "code", "rank")


def identify_language(docs: DataFrame, profiles: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, lang_pred, score)`` for every document.

    The document's ranks are taken over the n-grams that any profile holds. An
    n-gram that a language's profile lacks is out of place by the profile's
    size. ``score`` is 1 for a document that orders them as the profile does and
    0 if it has none of them. A NULL text or one without letters is ``und`` with score 0; equal
    distances go to the first language by name. Profiles are collected: a few hundred rows a language.
    """
    known = sorted((r.lang, r.code, r.rank) for r in profiles.collect())
    langs = sorted({k[0] for k in known})
    grams = sorted({k[1] for k in known})
    place = {g: i for i, g in enumerate(grams)}
    worst = max((k[2] for k in known), default=0) + 1
    ranks = np.full((len(langs), len(grams)), worst, dtype=np.int32)
    for name, gram, rank in known:
        ranks[langs.index(name), place[gram]] = rank

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = np.full(CODES, -1, dtype=np.int32)
        columns[grams] = np.arange(len(grams))
        for batch in batches:
            names, scores = [], []
            for _, texts in chunks(batch.column(1).to_pylist()):
                codes, owners = ngram_codes(texts)
                lettered = np.bincount(owners, minlength=len(texts)) > 0
                column = columns[codes]
                held = column >= 0
                for at in range(0, len(texts), 1024):
                    part = held & (owners >= at) & (owners < at + 1024) if len(texts) > 1024 else held
                    rows = min(1024, len(texts) - at)
                    sums = np.bincount((owners[part] - at).astype(np.int64) * len(grams) + column[part],
                                       minlength=rows * len(grams)).reshape(rows, len(grams))
                    order = np.argsort(-sums, axis=1, kind="stable")
                    own = np.empty_like(order)
                    np.put_along_axis(own, order, np.broadcast_to(np.arange(len(grams)), order.shape), axis=1)
                    used = (sums > 0) & (own < worst)
                    far = np.stack([np.where(used, np.where(r == worst, worst, np.minimum(np.abs(own - r), worst)), 0).sum(axis=1)
                                    for r in ranks], axis=1)
                    best = far.argmin(axis=1)
                    near = 1 - far[np.arange(rows), best] / np.maximum(used.sum(axis=1) * worst, 1)
                    for i in range(rows):
                        names.append(langs[best[i]] if lettered[at + i] else UNKNOWN)
                        scores.append(float(near[i]) if used[i].any() else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[key, "lang_pred", "score"])

    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    if not langs:
        return rows.select(key, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them; the rest are marked ``held_out``."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_language(docs, language_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
