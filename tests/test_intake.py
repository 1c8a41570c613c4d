"""Intake against the sequential model, plus hand-derived cases."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.sequential_model import replay_cycles, replay_intake
from tolvane.schemas import MACHINE_LAST_PRODUCT, MEASUREMENTS, SUBMISSIONS
from tolvane.sources.tables import tables


def _pandas(root):
    read = lambda t: pd.read_parquet(f"{root}/{t}.parquet")
    return {t: read(t) for t in ("submissions", "measurements", "machine_last_product", "molds", "mold_requests",
                                 "maintenance_schedule")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = data_dir(request.param)
    p = _pandas(root)
    model = replay_intake(p["submissions"], p["measurements"], p["machine_last_product"], p["molds"])
    return root, p, model


def test_recomputed_cycles_match_model(spark, case):
    root, p, model = case
    req = p["mold_requests"].drop_duplicates("seq")
    sched_ids = dict(zip(p["maintenance_schedule"].id, p["maintenance_schedule"].mold_id))
    resets = []
    for r in req.itertuples():
        empty = lambda v: v is None or (isinstance(v, float) and pd.isna(v)) or v == ""
        if r.action == "add_rework" and not pd.isna(r.mold_id) and not empty(r.kind) and not empty(r.actor):
            resets.append((int(r.mold_id), r.seq))
        if r.action == "complete_maintenance" and not pd.isna(r.maintenance_id) and int(r.maintenance_id) in sched_ids:
            resets.append((int(sched_ids[int(r.maintenance_id)]), r.seq))
    want = replay_cycles(p["molds"], model["credits"], resets)
    from tolvane.plans import molds as mold_jobs

    got = {r.id: r.total_cycles for r in mold_jobs.recompute_mold_cycles(spark, root).collect()}
    assert got == want
    ledger = mold_jobs.mold_cycle_ledger(spark, root).toPandas()
    last = ledger.sort_values("seq").groupby("mold_id").balance.last()
    for mold, bal in last.items():
        assert (None if pd.isna(bal) else int(bal)) == want[mold]


def _forms(spark, rows):
    """Made-up forms for the test: (seq, seconds after a base time, product, machine, inspector, day)."""
    base = dt.datetime(2024, 3, 5, 10, 0, 0)
    data = []
    for seq, secs, product, machine, inspector, day, count in rows:
        at = base + dt.timedelta(seconds=secs)
        data.append((seq, at, str(product), machine, str(count), day, "", inspector, {"measured_value_1": "1.0"}))
    return spark.createDataFrame(data, SUBMISSIONS)
