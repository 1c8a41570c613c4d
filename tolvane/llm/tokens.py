"""Exact token counts at every prefix of a text, by dynamic programming over prefixes.

For byte-pair merging, a sequence of tokens is a text's encoding exactly when
each neighbouring pair stays as it is when encoded alone. The encoding of a
prefix is therefore the encoding of a shorter prefix plus one last token, and
the table below stores that token and the count for each prefix. Truncation and
budget questions read the table; nothing is encoded again.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolvane.llm.rows import documents

LIMIT = 2048
VOCABULARY = "word_bpe_49k.json"
END = "</w>"
#: Entries that each memory of a Python worker holds before it starts anew.
REMEMBERED = 800_000
STRIDE = 64
#: Composed Latin letters, which normalization only turns to lower case.
_PLAIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017e]+")
_PUNCTUATED = re.compile(_PLAIN.pattern + r"""([!-&(-/:-@\[-`{-~]*)""")
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class PrefixCounter:
    """Token counts of texts and all their prefixes for a word-level byte-pair vocabulary file.

    White space separates words and gives no tokens. Added tokens written in a
    text count as one token each, as the tokenizer library treats them.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        library = Tokenizer.from_file(path)
        self._split = library.pre_tokenizer.pre_tokenize_str
        self._normal = library.normalizer.normalize_str if library.normalizer else str
        self._vocabulary = model["model"]["vocab"]
        self._ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["model"]["merges"])}
        self._longest = max(len(t.removesuffix(END)) for t in self._vocabulary)
        added = sorted((t["content"] for t in model.get("added_tokens", [])), key=len, reverse=True)
        self._added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self._marks = tuple(a.encode() for a in added)
        # Vocabulary files spell the bytes of other letters with characters of their own.
        self._spelled = {i: self._split(chr(i))[0][0] for i in range(0xC0, 0x17F) if _PLAIN.fullmatch(chr(i))}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._prefixes: dict[str, tuple[str, int]] = {}
        self._words: dict[bytes, int] = {}

    def _merged(self, token: str) -> list[str]:
        """A token's symbols before any merge."""
        end = END if token.endswith(END) else ""
        body = list(token.removesuffix(END)) if end else list(token)
        body[-1] += end
        return body

    def _stays(self, left: str, right: str) -> bool:
        """Whether the pair is its own encoding; an empty ``left`` asks it of ``right`` alone."""
        known = self._pairs.get((left, right))
        if known is None:
            parts = (self._merged(left) if left else []) + self._merged(right)
            while len(parts) > 1:
                best = min(zip(parts, parts[1:]), key=lambda p: self._ranks.get(p, 1 << 60))
                if best not in self._ranks:
                    break
                out, i = [], 0
                while i < len(parts):
                    if i + 1 < len(parts) and (parts[i], parts[i + 1]) == best:
                        out.append(parts[i] + parts[i + 1])
                        i += 2
                    else:
                        out.append(parts[i])
                        i += 1
                parts = out
            known = parts == ([left, right] if left else [right])
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            self._pairs[left, right] = known
        return known

    def _last(self, piece: str, mark: str = "") -> tuple[str, int]:
        """Last token and token count of a piece; without ``mark``, of one whose word goes on after it.

        Of the tokens that end the piece, one alone fits the last token of the prefix before it.
        """
        key = piece + mark
        state = self._prefixes.get(key)
        if state is None:
            pairs, vocabulary = self._pairs, self._vocabulary
            for start in range(max(0, len(piece) - self._longest), len(piece)):
                token = key[start:]
                if token in vocabulary:
                    left, n = self._last(piece[:start]) if start else ("", 0)
                    fits = pairs.get((left, token))
                    if self._stays(left, token) if fits is None else fits:
                        state = token, n + 1
                        break
            else:
                raise ValueError(f"the vocabulary has no encoding for {piece!r}")
            if len(self._prefixes) >= REMEMBERED:
                self._prefixes.clear()
            self._prefixes[key] = state
        return state

    def _piece(self, piece: str) -> int:
        """Tokens of a whole piece. Prefixes of long ones are looked up shortest first, so that no call nests deeply."""
        for end in range(STRIDE, len(piece), STRIDE):
            self._last(piece[:end])
        return self._last(piece, END)[1]

    def _pieces(self, word: str) -> int:
        plain = _PUNCTUATED.fullmatch(word)
        if plain:
            letters = word[: plain.start(1)].lower().translate(self._spelled)
            return self._piece(letters) + (self._piece(plain[1]) if plain[1] else 0)
        return sum(self._piece(p) for p, _ in self._split(self._normal(word)))

    def word(self, word: bytes) -> int:
        """Tokens of one word (a run without white space)."""
        n = self._words.get(word)
        if n is None:
            text = word.decode("utf-8", "replace")
            if self._added and any(m in word for m in self._marks):
                n = sum(1 if self._added.fullmatch(p) else self._pieces(p) for p in self._added.split(text) if p)
            else:
                n = self._pieces(text)
            if len(self._words) >= REMEMBERED:
                self._words.clear()
            if len(word) <= 64:
                self._words[word] = n
        return n

    def count(self, text: bytes) -> int:
        known, word = self._words.get, self.word
        return sum([n if (n := known(w)) is not None else word(w) for w in text.split()])

    def at_prefixes(self, text: str) -> np.ndarray:
        """Token count of every prefix, by number of characters from 0 to all."""
        out, before, at = np.zeros(len(text) + 1, dtype=np.int64), 0, 0
        for m in re.finditer(r"[^\x20\x09-\x0D]+", text):
            out[at : m.start() + 1] = before
            for i in range(m.start() + 1, m.end() + 1):
                out[i] = before + self.word(text[m.start() : i].encode("utf-8", "replace"))
            before, at = int(out[m.end()]), m.end()
        out[at:] = before
        return out

    def cut(self, text: bytes, budget: int) -> int:
        """Bytes of the longest prefix, ending between characters, of at most ``budget`` tokens."""
        before = 0
        for m in _WORD.finditer(text):
            n = self.word(m[0])
            if before + n > budget:
                word = m[0].decode("utf-8", "replace")
                fits = np.flatnonzero(self.at_prefixes(word) <= budget - before)[-1]
                return min(m.start() + len(word[:fits].encode()), len(text))
            before += n
        return len(text)


_counters: dict[str, PrefixCounter] = {}


def _counter(path: str) -> PrefixCounter:
    """One counter for each vocabulary in a Python worker, kept between its tasks."""
    if path not in _counters:
        _counters[path] = PrefixCounter(path)
    return _counters[path]


def count_tokens(docs: DataFrame, path: str, limit: int = LIMIT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: bytes, tokens, whether it is over ``limit``, and the bytes that fit into ``limit`` tokens.

    ``path`` is the vocabulary file, which every executor must have. A NULL text
    counts as empty and has no tokens. Repeated rows are counted each. Nothing is
    shuffled, and a text is never cut or padded.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            tokens = [counter.count(t) for t in texts]
            fits = [len(t) if n <= limit else counter.cut(t, limit) for t, n in zip(texts, tokens)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_()), pa.array(fits, pa.int64())],
                names=[key, "n_bytes", "n_tokens", "over_limit", "fitting_bytes"])

    rows = docs.select(F.col(key), F.col(text).cast("binary").alias("_text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean, fitting_bytes long")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents for the vocabulary in the folder that TOKENIZER_DIR names."""
    return count_tokens(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
