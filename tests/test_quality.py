"""Quality jobs on readings made up for the tests, and the written export read back."""

import datetime as dt
import math
import random
import statistics

import pytest

from tolvane.operators import inspection as ins, quality as ql
from tolvane.plans import quality, reports
from tolvane.schemas import DIMENSIONS, MEASUREMENTS

from .conftest import data_dir


def readings(spark, rows):
    """``(dimension_id, value, time, machine, form)`` as stored readings, numbered in order."""
    return spark.createDataFrame([(i, 1, d, float(v), at, machine, 1, "x", "", form, False) for i, (d, v, at, machine, form) in enumerate(rows, 1)],
                                 MEASUREMENTS)


def test_capability_keeps_digits_of_large_values(spark):
    random.seed(3)
    spec = spark.createDataFrame([(1, 1, "a", 1e9, 0.01, 0.01), (2, 1, "b", 0.3, 0.1, 0.1), (3, 1, "c", 5.0, 1.0, 1.0)], DIMENSIONS)
    large = [1e9 + random.gauss(0, 0.002) for _ in range(3000)]
    rows = [*((1, v) for v in large), *((2, 0.1) for _ in range(1000)), (3, 5.0)]
    at = dt.datetime(2024, 1, 1)
    got = {r.dimension_id: r for r in ql.process_capability(readings(spark, [(*r, at, "M", "f") for r in rows]).repartition(13), spec).collect()}
    spread = statistics.stdev(v - 1e9 for v in large)
    assert math.isclose(got[1].std_dev, spread, rel_tol=1e-9) and math.isclose(got[1].cp, 0.02 / (6 * spread), abs_tol=1e-4)
    assert (got[2].mean_value, got[2].std_dev, got[2].cp, got[2].cpk) == (0.1, 0.0, None, None) and 3 not in got


def test_capability_equals_plain_statistics(spark, sf001):
    import pandas as pd

    values = pd.read_parquet(f"{sf001}/measurements.parquet").merge(
        pd.read_parquet(f"{sf001}/dimensions.parquet"), left_on="dimension_id", right_on="id").groupby("dimension_id").measured_value
    want, got = values.agg(["count", "mean", "std"]), quality.process_capability(spark, sf001).toPandas().set_index("dimension_id")
    want = want[want["count"] > 1]
    assert sorted(got.index) == sorted(want.index) and (got.n == want["count"].reindex(got.index)).all()
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got.mean_value, want["mean"].reindex(got.index)))


def test_runs_reach_over_days_and_one_machine_holds_most(spark):
    random.seed(5)
    spec = spark.createDataFrame([(1, 1, "a", 1.0, 0.1, 0.1)], DIMENSIONS)
    start, rows = dt.datetime(2024, 1, 1), []
    for i in range(2000):
        machine = random.choice(["M"] * 9 + [None, "N"])
        at = start + dt.timedelta(hours=random.randint(0, 2400))
        rows.append((random.choice([1, 1, 1, 9]), random.choice([1, 5, 5, 5]), at, machine, f"f{i}"))
    want, forms = [], {}
    for i, (d, v, at, machine, form) in enumerate(rows):
        if d == 1:
            forms.setdefault(machine, []).append((at, i, form, v != 1))
    for machine, of in forms.items():
        good, run = None, []
        for at, _, form, bad in [*sorted(of), (None, 0, None, False)]:
            if bad:
                run.append((form, at))
            else:
                if run:
                    want.append((run[0][0], machine, 1, run[0][1], len(run), good, at))
                good, run = at, []
    got = [tuple(r) for r in ql.containment_windows(readings(spark, rows), spec).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and max(r[4] for r in want) > 8


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_files_give_every_text_back(spark, tmp_path, scale):
    root = data_dir(scale)
    export = reports.export_measurements(spark, root, out=str(tmp_path)).toPandas()
    back = reports.readings_export_files(spark, root, str(tmp_path)).toPandas()
    assert {tuple(x) for x in back.labels} == {tuple(ins.EXPORT_LABELS.values())} and len(back) == len(export) > 100
    plain = [sorted(map(str, f[list(ins.EXPORT_LABELS)].astype(object).where(f[list(ins.EXPORT_LABELS)].notna(), None).replace({"": None})
                        .itertuples(index=False, name=None))) for f in (export, back)]
    assert plain[0] == plain[1]


def test_export_keeps_quotes_breaks_and_outer_space(spark, tmp_path):
    texts = ['a "quoted", one', " leading\tand trailing \t", "two\nlines", "back\\slash\\", '"', "\\\"", "Дължина", "Product", "", None, "'", "#x", "two\r\nlines"]
    products = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, product_name string")
    spec = spark.createDataFrame([(1, 1, "\n a ", 1.0, 0.1, 0.1)], DIMENSIONS)
    rows = readings(spark, [(1, 0.0005, dt.datetime(2024, 1, 1), "M ", "f")] * len(texts)).withColumn("product_id", ins.F.col("id") - 1)
    ins.write_export(ins.report_rows(rows, spec, products, "2024-01-01", "2024-01-02"), f"{tmp_path}/export")
    got = ins.read_export(spark, f"{tmp_path}/export").collect()
    assert sorted((r.product_name or "") for r in got) == sorted(t or "" for t in texts)
    assert {(r.dimension_name, r.machine_number, r.measured_value) for r in got} == {("\n a ", "M ", 0.001)}


def test_reject_drivers_equal_a_plain_solver(spark):
    """One machine and one inspector raise rejects; some texts are empty or missing."""
    import numpy as np

    random.seed(8)
    spec = spark.createDataFrame([(i, 1, "a", 1.0, 0.1, 0.1) for i in range(1, 6)], DIMENSIONS)
    rows = []
    for i in range(3000):
        d, machine, shift, who = random.randint(1, 5), random.choice(["M", "m", "", None]), random.choice(["1", "2", ""]), random.choice("abc")
        bad = random.random() < 0.05 + 0.1 * (machine == "M") + 0.2 * (who == "b") + 0.03 * d
        rows.append((i, 1, d, 9.0 if bad else 1.0, dt.datetime(2024, 1, 1), machine, 1, who, shift, "f", False))
    levels = sorted({(k, r[c]) for r in rows for k, c in enumerate((5, 8, 7, 2))}, key=str)
    x = np.array([[1.0] + [r[(5, 8, 7, 2)[k]] == v for k, v in levels] for r in rows], dtype=float)
    y, w, penalty = np.array([r[3] > 2 for r in rows], dtype=float), np.zeros(len(levels) + 1), np.diag([0.0] + [1.0] * len(levels))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
    want = {(("machine_number", "shift", "inspector")[k], v): math.exp(e) for (k, v), e in zip(levels, w[1:]) if k < 3}
    table = spark.createDataFrame(rows, MEASUREMENTS)
    got = {(r.factor, r.level): r for r in ql.reject_drivers(table, spec).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k].odds_ratio, want[k], rel_tol=1e-3) for k in want)
    assert got["machine_number", None].readings == sum(r[5] is None for r in rows)
    assert got["inspector", "b"].out_count == sum(r[7] == "b" and r[3] > 2 for r in rows)
    alike = ql.reject_drivers(table.where("measured_value = 1"), spec).collect()
    assert {r.odds_ratio for r in alike} == {1.0} and ql.reject_drivers(table.limit(0), spec).collect() == []


def test_reject_drivers_take_few_passes(spark):
    """Twenty thousand made-up readings of 900 dimensions, each measured on few machines."""
    rows = spark.range(20_000).selectExpr(
        "id", "1L product_id", "id % 900 dimension_id", "if(xxhash64(id) % 19 = 0 or xxhash64(id, 1) % 23 = id % 3, 9D, 1D) measured_value",
        "timestamp_ntz'2024-01-01' measurement_date", "concat('M', id % 900 % 30 + xxhash64(id, 2) % 2) machine_number", "1 count",
        "concat('i', xxhash64(id, 3) % 20) inspector", "string(xxhash64(id, 4) % 3) shift", "'f' submission_id", "false date_only")
    spec = spark.range(900).selectExpr("id", "1L product_id", "'a' dimension_name", "1D nominal_value", "0.1D tolerance_plus", "0.1D tolerance_minus")
    spark.sparkContext.setJobGroup("reject drivers", "count the jobs")
    found = ql.reject_drivers(rows, spec).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("reject drivers")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(found) > 70 and 0 < len(jobs) < 100
