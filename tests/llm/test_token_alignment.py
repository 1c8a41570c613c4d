"""The alignment of two tokenizers against a plain version. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

from tolvane.llm import token_alignment as ta

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (ta.BYTE_VOCABULARY, ta.PIECE_VOCABULARY)]


def plain_groups(text, a_library, b_library, spelled):
    """Groups of a text's tokens, each with the ids of both vocabularies; none where bytes are changed."""
    if not text:
        return []
    a = [(i, bytes(spelled[c] for c in a_library.id_to_token(i))) for i in a_library.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[1:-1], 16)]) if b_library.is_byte(i) else p.replace("▁", " ").encode())
         for i in b_library.encode(text) if (p := b_library.id_to_piece(i))]
    if not b"".join(t for _, t in a) == (" " + text).encode() == b"".join(t for _, t in b):
        return []
    groups, own, other, ends = [], [], [], [0, 0]
    while a or b:
        side = 0 if a and (ends[0] <= ends[1] or not b) else 1
        i, token = (a, b)[side].pop(0)
        (own, other)[side].append(i)
        ends[side] += len(token)
        if ends[0] == ends[1]:
            groups.append((own, other))
            own, other = [], []
    return groups


def test_alignment_equals_a_plain_version(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    random.seed(1)
    a_library, b_library = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a_library.encode_special_tokens = True
    words = ["the", "molding", "shop", "Werkzeug", "niño", "x1", "!!", "中文", "café", "it's", "<|endoftext|>", "<s>", "\t", "\n", ";\r\n", " ", "", "", "\x00", "\x1f", " "]
    texts = [None, "", " ", "  ", "a ", " a", "a▁b c", "ﬁ", "the " * 5000, "\n\n x", "a \n b"]
    texts += [random.choice(["", " "]).join([w + random.choice([" ", " ", " ", "", "\n"]) for w in random.choices(words, k=random.randint(1, 60))]) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "the shop", "x"), (8, texts[8], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(5)
    got = {(r.doc_id, r.groups_sha256): tuple(r)[1:7] for r in ta.align_tokenizers(docs, *PATHS).collect()}

    spelled = ta.byte_spelling()
    groups = [plain_groups(t, a_library, b_library, spelled) for _, t, _ in rows]
    count = Counter((a[-1], b[-1]) for of in groups for a, b in of)
    top = {}
    for (_, b), n in count.items():
        top[b] = max(top.get(b, 0), n)
    for (i, text, _), of in zip(rows, groups):
        told = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in of)
        links = [(a[-1], b[-1]) for a, b in of]
        want = (sum(len(a) for a, _ in of), sum(len(b) for _, b in of), len(of), len(of),
                sum(count[x] == top[x[1]] for x in links), sum(count[x] for x in links))
        assert got[i, hashlib.sha256(told.encode()).hexdigest() if of else ""] == want, repr(text)
    assert ta.align_tokenizers(docs.limit(0), *PATHS).collect() == []


def test_pair_counts_hold_documents_and_links(spark):
    docs = spark.createDataFrame([(i, "the shop " * (i % 3)) for i in range(50)], "doc_id long, text string").repartition(4)
    found = ta.pair_counts(ta.index_pairs(docs, *PATHS)).orderBy("links", ascending=False).collect()
    assert (found[0].docs, found[0].links) == (33, 49) and all(r.docs <= r.links for r in found)
