"""Merged products against a plain model, and a second run."""

from pathlib import Path

import pandas as pd
import pytest

from tests.conftest import data_dir
from tolvane.plans import merging
from tolvane.schemas import SCHEMAS
from tolvane.sources.commits import latest_commit, read_table

STRIP = " \t\n\r\x0b\x0c"


def plain_merge(root):
    """The merged dimensions of a folder, one row at a time."""
    products, dims = (pd.read_parquet(f"{root}/{t}.parquet").sort_values("id") for t in ("products", "dimensions"))
    first, kept = {}, {}
    lower = lambda s: "".join(c.lower() if c.isascii() else c for c in s.strip(STRIP))
    for p in products.itertuples():
        kept[p.id] = first.setdefault((lower(p.product_name), lower(p.drawing_number)), p.id)
    took_in = {k for i, k in kept.items() if i != k}
    same, names, left, into = {}, set(), {}, {}
    for d in dims.itertuples():
        product, name = kept.get(d.product_id, d.product_id), d.dimension_name
        into[d.id] = d.id
        if product in took_in:
            into[d.id] = same.setdefault((product, name, d.nominal_value, d.tolerance_minus, d.tolerance_plus), d.id)
            if into[d.id] != d.id:
                left[into[d.id]][2] += 1
                continue
            if (product, name) in names:
                name = f"{name} #{d.id}"
            names.add((product, d.dimension_name))
        left[d.id] = [product, name, 0]
    return kept, into, left


@pytest.fixture(params=["sf0.01", "odd", "made up"])
def root(request, spark, tmp_path):
    """A folder of tables. In the made-up one, three products are one and share dimensions; another has repeats of its own."""
    if request.param != "made up":
        return data_dir(request.param)
    names = [(1, "Cap"), (2, "cap "), (3, "Lid"), (5, "\tCAP"), (6, "lid 2")]
    spec = [(1, 1, "Length", 1.0), (2, 2, "Length", 1.0), (3, 5, "Length", 2.0), (4, 5, "length", 1.0), (5, 5, "Length", 2.0), (6, 1, "Length #3", 1.0),
            (7, 3, "Width", 1.0), (8, 3, "Width", 1.0), (9, 77, "Width", 1.0), (10, 77, "Width", 1.0)]
    rows = {
        "products": [(i, n, "D-1", None, None, None) for i, n in names],
        "dimensions": [(*d, 0.1, 0.1) for d in spec],
        "measurements": [(i, [1, 2, 5, 3, 77, 99][i % 6], i % 12, 1.0, None, "M", 1, "x", "", "f", False) for i in range(200)],
        "molds": [(i, p, "m", "1", 0, 1, None, "", None, None, None) for i, p in enumerate([1, 2, 5, 3, 77, None])],
        "machine_last_product": [(f"M{p}", p, 1, 1, None) for p in (1, 2, 5, 3, 77, None)],
    }
    for table, of in rows.items():
        spark.createDataFrame(of, SCHEMAS[table]).coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def test_merge_equals_plain_model_and_runs_once(spark, scratch, root):
    kept, into, left = plain_merge(root)
    readings = pd.read_parquet(f"{root}/measurements.parquet")
    count = readings.dimension_id.map(lambda i: into.get(i, i)).value_counts()
    want = sorted((i, *d, int(count.get(i, 0))) for i, d in left.items())
    got = sorted(tuple(r) for r in merging.merge_duplicate_products(spark, root, scratch).collect())
    assert got == want and any(i != k for i, k in kept.items())

    folder = next(Path(scratch).iterdir())
    state = latest_commit(spark, str(folder))
    after = read_table(spark, state, "measurements").toPandas()
    assert sorted(zip(after.id, after.product_id, after.dimension_id)) == sorted(
        (r.id, kept.get(r.product_id, r.product_id), into.get(r.dimension_id, r.dimension_id)) for r in readings.itertuples())
    for table, column in (("molds", "product_id"), ("machine_last_product", "last_product_id")):
        before, rows = pd.read_parquet(f"{root}/{table}.parquet"), read_table(spark, state, table).toPandas()
        assert sorted(rows[column].dropna()) == sorted(kept.get(x, x) for x in before[column].dropna()) and len(rows) == len(before)
    assert sorted(r.id for r in read_table(spark, state, "products").collect()) == sorted(set(kept.values()))
    assert merging.merge_state(spark, str(folder)) == state
    assert sorted(tuple(r) for r in merging.merge_duplicate_products(spark, root, scratch).collect()) == want
