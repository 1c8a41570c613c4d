"""Similarity fingerprints and their groups against brute force. All texts are made up for the tests."""

import random

import numpy as np
import xxhash

from tolvane.llm import fingerprints
from tolvane.llm.rows import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(marks):
    group = list(range(len(marks)))
    for b in range(len(marks)):
        for a in range(b):
            if (marks[a] ^ marks[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_brute_force(spark):
    random.seed(4)
    words = ["".join(random.choices("abcdefgh", k=5)) for _ in range(200)]
    base = random.choices(words, k=400)
    texts = [None, "", " \t", "One", "one", "ONE two", "a b c", "É b c", "x " * 2000]
    for _ in range(300):
        near = base[:]
        for _ in range(random.randint(0, 4)):
            near[random.randrange(len(near))] = random.choice(words)
        texts.append(" ".join(near))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "One", "x"), (3, "One", "x")]
    got = fingerprints.fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string, mark string")).collect()
    marks = [plain_fingerprint(t) for t in texts]
    group = brute_groups(marks)
    want = [(i, marks[i], group[i]) for i in range(len(texts))] + [(None, marks[3], 3), (3, marks[3], 3)]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r[0], r[1] % (1 << 64), r[2]) for r in got), key=key) == sorted(want, key=key)
    assert len(set(group)) < len(group) - 50
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.fingerprint_groups(empty).collect() == []


def test_all_pairs_within_two_bits_are_linked(spark):
    random.seed(6)
    centre = random.getrandbits(64)
    marks = {centre ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 4))) for _ in range(3000)}
    marks |= {random.getrandbits(64) for _ in range(500)}
    signed = np.array(sorted(marks), dtype=np.uint64).view(np.int64).tolist()
    links = fingerprints.near_fingerprints(spark.createDataFrame([(m,) for m in signed], "mark long")).distinct().collect()
    got = {frozenset((a % (1 << 64), b % (1 << 64))) for a, b in links}
    near = {frozenset((m, m ^ f)) for m in marks for i in range(64) for j in range(i, 64)
            if (f := (1 << i) | (1 << j)) and m ^ f in marks}
    assert got == near and len(near) > 1000


def test_components_of_chains_stars_and_repeated_links(spark):
    random.seed(2)
    links = [(i, i + 1) for i in range(100, 600)] + [(1000, i) for i in range(1001, 3000)] + [(5, 5), (7, 8), (8, 7), (-4, 8)]
    random.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 601)} | {i: 1000 for i in range(1000, 3000)} | {-4: -4, 7: -4, 8: -4}
    assert got == want
