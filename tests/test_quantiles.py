"""Approximate quantiles stay within 1% of the exact rank, and are actual deviations."""

import math

import pandas as pd

from tolvane.plans import reports


def test_deviation_quantiles_rank_error(spark, sf001):
    got = reports.deviation_quantiles(spark, sf001).toPandas().set_index("dimension_id")
    m = pd.read_parquet(f"{sf001}/measurements.parquet")
    d = pd.read_parquet(f"{sf001}/dimensions.parquet").rename(columns={"id": "dimension_id"})
    j = m.merge(d[["dimension_id", "nominal_value"]], on="dimension_id")
    j["dev"] = j.measured_value - j.nominal_value
    for dim, grp in j.groupby("dimension_id"):
        devs = sorted(grp.dev)
        n = len(devs)
        row = got.loc[dim]
        assert row.n == n and row.min_dev == devs[0] and row.max_dev == devs[-1]
        for p, col in ((0.5, "p50"), (0.95, "p95")):
            v = row[col]
            assert v in devs
            lo = devs.index(v) + 1
            hi = n - devs[::-1].index(v)
            target = math.ceil(p * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
