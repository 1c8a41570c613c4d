"""Drawings and specifications taken off again, and pages of ordered listings. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tolvane.operators.documents import clear_documents, link_documents
from tolvane.operators.paging import paginate
from tolvane.schemas import SCHEMAS

PRODUCTS = "id bigint, product_name string, drawing_path string, drawing_path_2 string"
MOLDS = "id bigint, specifications_pdf string"


def test_clear_documents(spark):
    products = spark.createDataFrame([(1, "a", "p1", "q1"), (2, "b", "p2", "q2"), (3, "c", None, "q3")], PRODUCTS)
    molds = spark.createDataFrame([(1, "s1"), (2, "s2"), (3, None)], MOLDS)
    requests = spark.createDataFrame(
        [("product", 1, 2), ("product", 1, 2), ("product", 2, 1), ("product", 2, 2), ("product", 3, None),
         ("product", 9, 1), ("mold", 2, None), ("mold", None, None)], "target string, owner_id bigint, slot int")
    got = clear_documents(requests, products, molds)
    assert sorted(map(tuple, got["products"].collect())) == [(1, "a", "p1", None), (2, "b", None, None), (3, "c", None, "q3")]
    assert sorted(map(tuple, got["molds"].collect()), key=lambda r: r[0]) == [(1, "s1"), (2, None), (3, None)]


@pytest.mark.parametrize("page,want", [(1, [0, 1, 2, 3]), (3, [8, 9]), (4, [])])
def test_page_holds_its_rows_and_their_positions(spark, page, want):
    rows = spark.range(10).withColumn("name", F.lit("same"))
    got = paginate(rows, [F.col("name").asc(), F.col("id").asc()], page, 4).collect()
    assert [(r.id, r["rank"]) for r in got] == [(i, i + 1) for i in want]


def test_latest_admitted_upload_is_linked(spark):
    columns = SCHEMAS["file_listing"].fieldNames()
    base = {"length": 1000, "name": "plan.pdf"}
    uploads = [
        {"seq": 1, "kind": "drawing", "product_id": 1, "slot": 1}, {"seq": 2, "kind": "drawing", "product_id": 1, "slot": 1},
        {"seq": 3, "kind": "drawing", "product_id": 1, "slot": 2}, {"seq": 4, "kind": "drawing", "product_id": 9, "slot": 1},
        {"seq": 5, "kind": "mold_spec", "mold_id": 7}, {"seq": 6, "kind": "mold_spec", "mold_id": 8}]
    listing = spark.createDataFrame([tuple((base | u).get(c) for c in columns) for u in uploads], SCHEMAS["file_listing"])
    products = spark.createDataFrame([(1, "a", "old", None), (2, "b", "kept", None)], PRODUCTS)
    got = link_documents(listing, products, spark.createDataFrame([(7, "old")], MOLDS))
    links = {(r.target, r.owner_id, r.slot): r.seq for r in got["links"].collect()}
    assert links == {("product", 1, 1): 2, ("product", 1, 2): 3, ("mold", 7, 0): 5}
    assert {(r.seq, r.reason) for r in got["rejected"].collect()} == {(4, "unknown_product"), (6, "unknown_mold")}
    after = {r.id: r for r in got["products"].collect()}
    assert after[2].drawing_path == "kept" and after[1].drawing_path.startswith("drawings/") and after[1].drawing_path_2
