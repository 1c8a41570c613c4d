"""The language model against plain counts. All texts are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np

from tolvane.llm import language_model as lm


def corpus(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_base_scores_equal_plain_counts(spark, monkeypatch):
    """Also when tasks hold the frequent words only, and the counts of all others are joined."""
    random.seed(2)
    words = ["".join(random.choices("abcdeé", k=random.randint(1, 5))) for _ in range(400)]
    learned = [" ".join(random.choices(words, range(400, 0, -1), k=60)) for _ in range(50)]
    asked = [None, "", "new newer", *learned[:5], learned[0].upper(), " ".join(words) + " unseen", learned[0]]
    tokens = lambda t: [*"".join(c.lower() if c.isascii() else c for c in t or "").split(), ""]
    count = Counter(w for t in learned for w in tokens(t))
    total, size = count.total(), len(count)
    want = [sum(math.log10((count[w] + 0.5) / (total + 0.5 * (size + 1))) for w in tokens(t)) for t in asked]
    for share in (lm.FREQUENT, 0.004):
        monkeypatch.setattr(lm, "FREQUENT", share)
        got = sorted(lm.score_texts(corpus(spark, asked), corpus(spark, learned)).collect())
        assert np.allclose([r.base_score for r in got], want) and all(math.isfinite(r.score) and r.score < 0 for r in got)
        assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [
            (len(tokens(t)), sum(w in count for w in tokens(t)), total) for t in asked]


def test_every_word_has_its_place_however_many_there_are(spark):
    """The probabilities of all words and one new word in each shared class add up to 1 after any context."""
    random.seed(4)
    words = sorted({"".join(random.choices("abcdefghijkl", k=random.randint(1, 7))) for _ in range(9000)})
    texts = [" ".join(words[i::30]) + " " + " ".join(words[:700]) for i in range(30)]
    vocabulary = lm.read_vocabulary(lm.word_counts(corpus(spark, texts)))
    all_words = [lm.END, *(w.encode() for w in words)]
    ids = vocabulary.numbers(all_words)
    assert vocabulary.distinct == len(all_words) and vocabulary.joint[ids].sum() == len(all_words) - lm.WORDS
    inside = np.zeros(len(vocabulary.share))
    for w, i in zip(all_words, ids):
        inside[i] += (vocabulary.counts[w] + 0.5) / 10 ** vocabulary.log_sum[i] if vocabulary.joint[i] else 1
    inside[vocabulary.joint] += 0.5 / 10 ** vocabulary.log_sum[vocabulary.joint]
    assert np.allclose(inside, 1)
    one, two, norm = lm.LogBilinear(vocabulary.share).tables()
    for last, before in ((0, 0), (5, 1600), (len(inside) - 1, 3)):
        assert math.isclose(np.exp(one[last] + two[before] - norm[last, before]).sum(), 1, rel_tol=1e-4)


def test_rare_words_are_modelled_by_their_context(spark):
    """Two made-up languages of words that hardly repeat; new texts score better than plain counts tell, which know none of their words."""
    random.seed(6)
    stem = lambda: "".join(random.choices("bcdfgklmnprst", k=6))
    text = lambda ending: " ".join(stem() + ending for _ in range(60))
    learned = [text(random.choice(["ae", "io"])) for _ in range(8000)]
    got = lm.score_texts(corpus(spark, [text("ae"), text("io")]), corpus(spark, learned)).collect()
    gains = [(r.score - r.base_score) / r.n_tokens for r in got]
    assert min(gains) > 0.05, gains
