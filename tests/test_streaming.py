"""Streams equal their batch twins however the input is cut, and across a restart."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tolvane.streaming.tolerance import stream_tolerance_check


def split_log(src_root: str, table: str, dest_root: str, parts: int, replay: bool = True, late: bool = False) -> str:
    """Copy a log into ``parts`` files in ``seq`` order; one row is replayed late.

    With ``late``, the files arrive newest first, so every later one holds forms that are overdue.
    """
    data = pq.read_table(f"{src_root}/{table}.parquet").sort_by("seq")
    folder = f"{dest_root}/{table}.parquet"
    os.makedirs(folder)
    n = data.num_rows
    step = -(-n // parts)
    for i in range(parts):
        chunk = data.slice(i * step, step)
        if replay and i == parts - 1 and n > 0:
            # A client retry: the first message delivered again after later ones.
            chunk = __import__("pyarrow").concat_tables([chunk, data.slice(0, 1)])
        path = f"{folder}/part-{i:04d}.parquet"
        pq.write_table(chunk, path)
        age = -i if late else i
        os.utime(path, (1_000_000 + age, 1_000_000 + age))
    return dest_root


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_tolerance_check_restart(spark, small, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    data = pq.read_table(f"{small}/measurements.parquet")
    folder = f"{src}/measurements.parquet"
    os.makedirs(folder)
    half = data.num_rows // 2
    pq.write_table(data.slice(0, half), f"{folder}/a.parquet")
    out = str(tmp_path / "out")
    first = stream_tolerance_check(spark, small, out=out, source_root=src).count()
    pq.write_table(data.slice(half), f"{folder}/b.parquet")
    both = stream_tolerance_check(spark, small, out=out, source_root=src)
    from tolvane.plans import reports

    batch = reports.tolerance_check(spark, small)
    prods = spark.read.parquet(f"{small}/products.parquet").select("id")
    m = spark.read.parquet(f"{small}/measurements.parquet")
    joined = m.join(prods, m.product_id == prods.id, "left_semi").select("id")
    want = batch.join(joined, "id", "left_semi")
    assert both.count() == want.count() >= first
    assert _rows(both, ["id", "in_tolerance"]) == _rows(want, ["id", "in_tolerance"])
