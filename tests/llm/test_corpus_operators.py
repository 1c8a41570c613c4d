"""Corpus operators against brute force. All texts and labels are made up for the tests."""

import os
import random
import time

import numpy as np
import pandas as pd
import pytest

from tolvane.llm import (decontamination, language, language_model, mixing, neighbours, repeated_passages, sharding,
                         similar_texts, tokens, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string"


@pytest.fixture(scope="module")
def texts():
    random.seed(3)
    words = ["".join(random.choices("abcdefgh", k=random.randint(2, 7))) for _ in range(300)]
    long = [" ".join(random.choices(words, k=120)) for _ in range(12)]
    near = long[0].split()
    near[60] = "changed"
    return [None, "", " \t\n", "One", "one", *long, long[0], " ".join(near), "Xy" * 3000, long[1] + " " + long[2]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no key", None, None, None, None)], SCHEMA)


OPERATORS = {
    "shards": sharding.shard_manifest,
    "mix": mixing.mix_documents,
    "mixed": mixing.mixed_documents,
    "groups": similar_texts.similar_groups,
    "repeats": repeated_passages.remove_repeats,
    "languages": lambda d: language.identify_language(d, language.language_profiles(d)),
    "scores": lambda d: language_model.score_texts(d, d),
    "tokens": lambda d: tokens.count_tokens(d, os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)),
    "leaks": lambda d: decontamination.find_leaks(d, d.selectExpr("doc_id item_id", "text")),
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.learn_reader(
        d, d.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic"), toxicity.letter_model(d))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(docs, name):
    rows = OPERATORS[name](docs.unionByName(docs)).collect()
    if name not in ("mixed", "leaks"):
        assert len(rows) == 2 * docs.count()
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_similar_groups_equal_brute_force(docs, texts):
    sets = [{tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if (w := (t or "").lower().split()) else set() for t in texts]
    want = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if x == high else x for x in want]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_groups(docs).collect()}
    assert all(got[i] == (len(s), want[i]) for i, s in enumerate(sets))


def test_near_copies_are_found_among_long_texts_that_quote_them(spark):
    """In every band that two short texts share, the smallest and the largest id belong to long texts unlike them."""
    notice = [f"notice{i}" for i in range(24)]
    rows = [(1000, " ".join([*notice, "one", "two"])), (1001, " ".join([*notice, "three", "four"]))]
    low = [similar_texts.min_hashes(similar_texts.ngrams(t.encode())).reshape(similar_texts.BANDS, -1) for _, t in rows]
    for band in np.flatnonzero((low[0] == low[1]).all(axis=1)):
        for key in (band, 2000 + band):
            text, word = notice[:], 0
            while len(text) < 200:
                word += 1
                added = similar_texts.min_hashes(similar_texts.ngrams(" ".join([*text[-4:], f"w{key}x{word}"]).encode()))
                if (added.reshape(similar_texts.BANDS, -1)[band] > low[0][band]).all():
                    text.append(f"w{key}x{word}")
            rows.append((int(key), " ".join(text)))
    groups = similar_texts.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in groups.where("component_id != doc_id").collect()] == [(1001, 22, 1000)]


def test_repeats_equal_brute_force(docs, texts):
    got, seen = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}, set()
    for i, t in enumerate(texts):
        data = (t or "").encode()
        parts = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, p in enumerate(parts) if p in seen for j in range(50)}
        seen.update(parts)
        assert bytes(got[i].kept) == bytes(c for k, c in enumerate(data) if k not in gone)


def test_repeats_are_the_same_when_texts_are_shuffled(docs, monkeypatch):
    few = sorted(map(str, repeated_passages.remove_repeats(docs).collect()))
    monkeypatch.setattr(repeated_passages, "SMALL", -1)
    assert sorted(map(str, repeated_passages.remove_repeats(docs).collect())) == few


def test_suffix_array_is_sorted():
    random.seed(5)
    for _ in range(200):
        s = [random.randint(1, 3) for _ in range(random.randint(0, 40))] + [0]
        assert repeated_passages.suffix_array(s, 4) == sorted(range(len(s)), key=lambda i: s[i:])


def test_prefix_counts_equal_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    library, text = Tokenizer.from_file(path), "Don't  stop ñandú!! 12ab <|endoftext|>x 中文 aaaaaaaaaaaa"
    want = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
    assert tokens.PrefixCounter(path).at_prefixes(text).tolist() == want


def test_new_shard_only_takes_rows(spark):
    rows = sharding.shard_manifest(spark.range(5000).selectExpr("id doc_id", "cast(id as string) text")).toPandas()
    moved = rows[rows.shard != rows.grown_shard]
    assert set(moved.grown_shard) == {8} and 0.07 < len(moved) / len(rows) < 0.15
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))


def test_targets_stop_at_their_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 30 and got[None] == 0 and got["b"] == pytest.approx(970 * 2 / 3) and sum(got.values()) == pytest.approx(1000)


def test_neighbours_find_nine_of_ten(spark):
    points = np.random.default_rng(1).normal(size=(3000, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).toPandas()
    hits = 0
    for q in range(0, 3000, 100):
        far = np.linalg.norm(points - points[q], axis=1)
        hits += len(set(np.argsort(far)[1:11]) & set(got[got.query_id == q].vec_id))
    assert hits >= 270 and set(got.vec_id) <= set(range(3000))
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).collect() == []


def test_neighbours_are_found_in_a_larger_table(spark):
    points = np.random.default_rng(2).normal(size=(40_000, 64))
    vectors = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(points)), "embedding": list(points)}))
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 1000 = 0")).toPandas()
    hits = 0
    for q in range(0, len(points), 1000):
        far = np.linalg.norm(points - points[q], axis=1)
        hits += len(set(np.argsort(far)[1:11]) & set(got[got.query_id == q].vec_id))
    assert hits >= 360


def test_disguised_words_are_restored(spark):
    plain = spark.createDataFrame([(i, "the idiot and the stupid moron went home") for i in range(50)], "doc_id long, text string")
    reader = toxicity.Reader(toxicity.letter_model(plain))
    assert [reader.restore(w) for w in ("1d10t", "$tup1d", "m.o.r.o.n", "idiooot", "home!!")] == [
        "idiot", "stupid", "moron", "idiot", "home"]


def test_whole_words_are_read_for_toxicity(spark):
    """The insult stands behind many signs, between signs, and in a run without blanks."""
    plain = spark.createDataFrame([(i, "the idiot and the stupid moron went home") for i in range(50)], "doc_id long, text string")
    reader = toxicity.Reader(toxicity.letter_model(plain), {"=idiot": 5.0})
    hidden = ["!" * 64 + "idiot", "$" * 5000 + "1d10t", "i" * 3000 + "diot", "hello.idiot", "you/idiot/home", "thestupidmoronandtheidiotwenthome", "idiot"]
    assert [reader.evidence(w) for w in hidden] == [5.0] * len(hidden)
    assert reader.evidence("home") == reader.evidence("!" * 5000) == 0


def test_items_do_not_change_how_others_are_judged(spark):
    random.seed(12)
    word = lambda: "".join(random.choices("abcdefghijklmnop", k=6))
    item = (1, "What colour does the " + " ".join(word() for _ in range(12)) + " have at night? It is " + " ".join(word() for _ in range(5)) + ".")
    scattered = item[1].split()
    random.shuffle(scattered)
    docs = spark.createDataFrame([(1, "before " * 300 + item[1] + " after" * 300), (2, " ".join(w + " " + " ".join(word() for _ in range(60)) for w in scattered)),
                                  (3, " ".join(word() for _ in range(3000)))], "doc_id long, text string")
    long = (2, " ".join(word() for _ in range(3000)) + ". " + word())
    others = [(i, " ".join(word() for _ in range(20)) + "? " + word()) for i in range(3, 1004)]
    for benchmark in ([item], [item, long], [item, long, *others]):
        found = decontamination.find_leaks(docs, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
        assert [(r.doc_id, r.item_id, round(r.score, 6)) for r in found] == [(1, 1, 1.0)], len(benchmark)


def test_rates_are_tilted_by_size_as_a_plain_solver_finds(spark):
    rng = np.random.default_rng(3)
    sizes = {"a": rng.integers(1, 400, 900), "b": rng.integers(0, 3000, 500), "c": np.full(40, 7), None: rng.integers(1, 30, 300)}
    rows = [(i, " ".join(["w"] * int(n)), s) for i, (s, n) in enumerate((s, n) for s, of in sizes.items() for n in of)]
    got = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)).toPandas()
    got["source"] = [rows[i][2] or "-" for i in got.doc_id]
    assert len(got) == len(rows) and (got.taken == got.copies * got["size"]).all() and got.copies.max() <= 3
    for source, own in got.groupby("source"):
        target, size = own.target.iloc[0], own["size"].to_numpy(float)
        taken = lambda m: (size * np.minimum(3, np.exp(np.minimum(m * size, 50)))).sum()
        low, high = -50.0, 50.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if taken(middle) < target else (low, middle)
        want = np.where(size > 0, np.minimum(3, np.exp(np.minimum(high * size, 50))), 1)
        assert np.allclose(own.rate, want, rtol=1e-5), source
        assert abs(own.taken.sum() - target) <= max(size[size > 0].min(), 0.001 * target)


def test_columns_with_dots_stay(spark):
    docs = spark.createDataFrame([(i, "one two three", "s", i) for i in range(9)], "doc_id long, text string, source string, `a.b` long")
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert similar_texts.one_of_each_group(docs).collect() == [(0, "one two three", "s", 0)]


def test_short_texts_with_a_common_notice_cost_no_comparison_of_all():
    """Six thousand texts that are half the same notice, two of them near copies, are joined in seconds, not minutes."""
    notice = [f"notice{i}" for i in range(14)]
    texts = [" ".join([*notice, *(f"w{i}x{k}" for k in range(14))]) for i in range(6000)]
    texts.append(texts[1234] + " more")
    start = time.process_time()
    links = similar_texts.join_block([similar_texts.ngrams(t.encode()) for t in texts])
    assert [sorted(x) for x in links] == [[1234, 6000]] and time.process_time() - start < 30


def test_copies_with_too_many_changes_cost_no_comparison_of_all():
    """Each text changes 14 words of one original, too many for a link; one text has a near copy."""
    rng, original, texts = np.random.default_rng(8), [f"w{i}" for i in range(300)], []
    for i in range(2000):
        words = original[:]
        for k in rng.choice(300, 14, replace=False):
            words[k] = f"n{i}x{k}"
        texts.append(" ".join(words))
    texts.append(texts[1234] + " more")
    start = time.process_time()
    links = similar_texts.join_block([similar_texts.ngrams(t.encode()) for t in texts])
    assert [sorted(x) for x in links] == [[1234, 2000]] and time.process_time() - start < 6


def test_parts_travel_in_a_fraction_of_their_bytes_and_match_exactly():
    """Made-up texts that share long passages, zero bytes included; all their parts are matched at once."""
    rng = random.Random(1)
    base = bytes(rng.choice(b"abcd \0") for _ in range(3000))
    texts = []
    for _ in range(12):
        text = bytearray(base[rng.randint(0, 1000) : rng.randint(1500, 3000)])
        for _ in range(rng.randint(0, 9)):
            text[rng.randrange(len(text))] = rng.choice(b"abx\0")
        texts.append(bytes(text))
    parts = [repeated_passages.cut_parts(t, i, repeated_passages.anchored_runs(t)) for i, t in enumerate(texts)]
    packed = repeated_passages.packed({name: np.concatenate([p[name] for p in parts]) for name in repeated_passages.PART})
    assert len(packed) < 0.5 * sum(int(p["strings"].sum()) + 49 * len(p["strings"]) for p in parts)
    ids, starts, ends = repeated_passages.repeated_spans(repeated_passages.unpacked([packed]))
    seen = set()
    for i, text in enumerate(texts):
        strings = [text[k : k + 50] for k in range(len(text) - 49)]
        want = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        assert {k for own, a, b in zip(ids, starts, ends) if own == i for k in range(a, b)} == want
