"""Drift alarms against a walk over all readings, with the stream cut and mixed up."""

import os
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tolvane.operators.drift import drift_alarms
from tolvane.streaming.drift import stream_drift_alarms


def walk(sides):
    """``(dimension_id, id, side)`` in id order, one reading after the other."""
    runs, found = {}, []
    for d, i, side in sorted(sides):
        before, first, n = runs.get(d, (None, None, 0))
        runs[d] = (side, first, n + 1) if side == before else (side, i, 1)
        if side and runs[d][2] == 8:
            found.append((i, d, side, runs[d][1]))
    return sorted(found)


@pytest.mark.parametrize("width", [1, 3, 7, 50, 10_000])
def test_runs_go_over_bucket_edges(spark, width):
    random.seed(width)
    rows, side = [], "above"
    for i in random.sample(range(6000), 3000):
        rows.append([random.choice([1, 1, 1, 2]), i, None])
    for r in sorted(rows, key=lambda r: r[1]):
        side = random.choice(["above", "below", None]) if random.random() < 0.15 else side
        r[2] = side
    frame = spark.createDataFrame(rows, "dimension_id long, id long, side string").selectExpr("*", "timestamp_ntz'2024-01-01' measurement_date")
    got = drift_alarms(frame, width).collect()
    assert sorted((r.id, r.dimension_id, r.side, r.first_id) for r in got) == walk([tuple(r) for r in rows]) != []


def test_stream_does_not_depend_on_order_cuts_or_restart(spark, tmp_path):
    root = data_dir("sf0.001")
    data = pq.read_table(f"{root}/measurements.parquet")
    m = data.to_pandas().merge(pd.read_parquet(f"{root}/dimensions.parquet"), left_on="dimension_id", right_on="id", suffixes=("", "_d"))
    off = m.measured_value - (m.nominal_value + (m.tolerance_plus - m.tolerance_minus) / 2)
    want = walk(zip(m.dimension_id, m.id, ["above" if x > 0 else "below" if x < 0 else None for x in off]))
    found = lambda df: sorted((r.id, r.dimension_id, r.side, r.first_id) for r in df.collect())
    assert found(stream_drift_alarms(spark, root, str(tmp_path / "whole"))) == want != []

    order = list(range(data.num_rows))
    random.Random(4).shuffle(order)
    folder = tmp_path / "source" / "measurements.parquet"
    os.makedirs(folder)
    for k in range(4):
        if k == 2:
            stream_drift_alarms(spark, root, str(tmp_path / "cut"), str(tmp_path / "source"), 1)
        pq.write_table(data.take(order[k::4]), folder / f"{k}.parquet")
    assert found(stream_drift_alarms(spark, root, str(tmp_path / "cut"), str(tmp_path / "source"), 1)) == want


def test_tasks_follow_the_number_of_readings(spark, monkeypatch):
    from tolvane.operators import drift, ordered

    monkeypatch.setattr(drift, "dealt", lambda df, *keys: ordered.dealt(df, *keys, rows_per_task=50))
    rows = spark.range(2000).selectExpr("id % 40 dimension_id", "id", "'above' side", "timestamp_ntz'2024-01-01' measurement_date")
    found = drift_alarms(rows, 100)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString() and found.count() == 40
