"""Fill-in-the-middle examples against a plain version. All texts are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tolvane.llm import infilling


def plain_version(key, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), output


def test_examples_equal_a_plain_version_and_give_the_text_back(spark):
    random.seed(8)
    passage = "".join(random.choices("abcdé 中\n", k=5000))
    texts = [None, "", "\n", "\n\n\n", "one", "one\n", "a <S> b\nc", "<\n<\nS>", "é\n" * 3000, "x" * 200_000, passage, "y\n" + passage]
    texts += ["".join(random.choices("ab\n<é", k=random.randint(1, 300))) for _ in range(200)]
    rows = [(i, t, "z") for i, t in enumerate(texts)] + [(None, "no key\nhere", "z"), (10, passage, "z")]
    made = infilling.infill(spark.createDataFrame(rows, "doc_id long, text string, output string"))
    got = made.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert [tuple(r)[1:6] for r in got] == [plain_version(i, t or "") for i, t, _ in rows]
    assert [r.back for r in got] == [t or "" for _, t, _ in rows]
    assert infilling.infill(made.limit(0).withColumn("text", F.lit(""))).collect() == []


def test_chunks_after_an_insertion_stay_the_same():
    random.seed(9)
    text = bytes(random.choices(range(97, 123), k=60_000))
    chunks = [{t[a:b] for a, b in zip([0, *ends], ends)} for t in (text, b"new words " + text) if (ends := infilling.chunk_ends(t))]
    assert len(chunks[0]) > 20 and len(chunks[0] - chunks[1]) <= 2
