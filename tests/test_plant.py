"""The kept plant state: the same tables wherever the logs are cut, and equal to the jobs that take everything at once."""

import pandas as pd
from pyspark.sql import functions as F
from tolvane.plans import plant
from tolvane.sources.commits import latest_commit, read_table
from tolvane.sources.tables import tables

from .conftest import data_dir


def rows(df):
    """A table's rows in an order of their own, NULLs alike."""
    frame = df.toPandas().astype(object)
    return sorted(map(str, frame.where(frame.notna(), None).itertuples(index=False, name=None)))


def kept_state(spark, folder):
    (inner,) = [f.getPath().toString() for f in _children(spark, folder)]
    return inner, latest_commit(spark, inner)


def _children(spark, folder):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)


def test_tables_do_not_depend_on_the_cuts(spark, tmp_path):
    root = data_dir("odd")
    overview = {n: rows(plant.update_plant_state(spark, root, f"{tmp_path}/{n}", n)) for n in (1, 3)}
    assert overview[1] == overview[3]
    states = {n: kept_state(spark, f"{tmp_path}/{n}") for n in (1, 3)}
    for table in [*plant.STATE, "form_outcomes", "request_outcomes"]:
        one, three = (read_table(spark, state, table) for _, state in states.values())
        assert rows(one.select(sorted(one.columns))) == rows(three.select(sorted(three.columns))), table

    # Another run, and a single batch delivered again, change nothing.
    folder, before = states[3]
    t = tables(spark, root)
    assert rows(plant.update_plant_state(spark, root, f"{tmp_path}/3", 3)) == overview[3]
    assert plant.take_in(spark, folder, t.submissions, t.mold_requests, before.through) == before == latest_commit(spark, folder)
