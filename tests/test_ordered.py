"""Skew-proof ordering helpers against plain pandas, with many small buckets."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tolvane.operators.ordered import global_rank, previous_in_order, running_total_with_resets


def _random_log(seed, n=400, keys=3):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(1, 10 * n), n)
    # One key gets most rows, like a hot machine or mold.
    return [(s, rnd.choice(["hot"] * 5 + [f"k{i}" for i in range(keys)]), rnd.randint(1, 4),
             rnd.choice([None] + [rnd.randint(1, 50)] * 12), rnd.random() < 0.1, rnd.choice([None, 100, 0]))
            for s in seqs]


SCHEMA = "seq bigint, key string, product bigint, amount bigint, reset boolean, start bigint"


@pytest.mark.parametrize("seed,width", [(1, 7), (2, 50), (3, 1000), (4, 100000)])
def test_previous_in_order_matches_shift(spark, seed, width):
    rows = _random_log(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = previous_in_order(df, ["key"], "seq", ["product", "amount"], width).toPandas()
    pdf = pd.DataFrame(rows, columns=["seq", "key", "product", "amount", "reset", "start"]).sort_values("seq")
    pdf["want_p"] = pdf.groupby("key").product.shift(1)
    pdf["want_a"] = pdf.groupby("key").amount.shift(1)
    m = got.merge(pdf, on="seq")
    assert len(m) == len(rows)
    same = lambda a, b: (pd.isna(a) and pd.isna(b)) or a == b
    assert all(same(a, b) for a, b in zip(m.prev_product, m.want_p))
    assert all(same(a, b) for a, b in zip(m.prev_amount, m.want_a))


@pytest.mark.parametrize("seed,width", [(5, 7), (6, 60), (7, 100000)])
def test_running_total_with_resets_matches_replay(spark, seed, width):
    rows = _random_log(seed)
    starts = {"hot": 100, "k0": None, "k1": 0, "k2": 5}
    rows = [(s, k, p, a, r, starts[k]) for s, k, p, a, r, _ in rows]
    df = spark.createDataFrame(rows, SCHEMA)
    got = running_total_with_resets(df, "key", "seq", "amount", "reset", "start", width).toPandas()
    want = {}
    state = dict(starts)
    for s, k, _, a, r, _ in sorted(rows):
        if r:
            state[k] = 0
        elif state[k] is not None:
            state[k] = None if a is None else state[k] + a
        want[s] = state[k]
    for s, bal in zip(got.seq, got.balance):
        assert (None if pd.isna(bal) else int(bal)) == want[s]


def test_global_rank_gap_free_within_groups(spark):
    rows = _random_log(9, n=1000)
    df = spark.createDataFrame(rows, SCHEMA)
    flat = global_rank(df, [F.col("product").desc(), F.col("seq").asc()], num_partitions=7).toPandas()
    want = sorted(rows, key=lambda r: (-r[2], r[0]))
    assert [r[0] for r in want] == list(flat.sort_values("rank").seq)
    assert sorted(flat["rank"]) == list(range(1, len(rows) + 1))
    grouped = global_rank(df, [F.col("seq").desc()], partition_by=["key"], num_partitions=5).toPandas()
    for key, part in grouped.groupby("key"):
        assert list(part.sort_values("rank").seq) == sorted(part.seq, reverse=True)
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))


def test_tasks_follow_the_number_of_rows(spark):
    from tolvane.operators.ordered import dealt

    rows = spark.range(2000).selectExpr("id", "id % 500 k")
    spread = dealt(rows, "k", rows_per_task=50)
    held = spread.selectExpr("k", "spark_partition_id() p").distinct().collect()
    assert spread.rdd.getNumPartitions() == 40 and len(held) == 500 and sorted(spread.collect()) == sorted(rows.collect())
