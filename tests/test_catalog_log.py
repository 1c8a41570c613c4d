"""Catalog requests against a plain model that takes one after the other. The requests are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from tolvane.operators import catalog_log as log
from tolvane.plans import catalog_log as jobs
from tolvane.schemas import CATALOG_REQUESTS, DIMENSIONS, MOLDS, PRODUCTS
from tolvane.sources.tables import tables

from .conftest import data_dir


def number(text):
    return float(text) if text and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text) else None


def key(name, drawing):
    return tuple(re.sub("[A-Z]", lambda m: m[0].lower(), (x or "").strip()) for x in (name, drawing))


def path(p):
    return p or "" if not p or p.startswith(("http", "drawings/")) else "drawings/" + p


def one_by_one(requests, products, dimensions, molds, readings):
    """Outcomes of all requests, and the products and dimensions that are left. Readings are counts by dimension."""
    products, dimensions = {p["id"]: dict(p) for p in products}, {d["id"]: dict(d) for d in dimensions}
    specs, readings, out = {m["id"]: m["specifications_pdf"] for m in molds}, dict(readings), {}
    for r in sorted({r["seq"]: r for r in requests}.values(), key=lambda r: r["seq"]):
        a, status, removed = r["action"], "ok", 0
        numbers = [number(r[c]) for c in log.NUMBERS]
        names = {(d["product_id"], d["dimension_name"]): i for i, d in dimensions.items()}
        if r["role"] != "admin" and a != "clear_mold_spec":
            status = "forbidden"
        elif a == "add_product":
            own = key(r["name"], r["drawing_number"])
            if not all(own):
                status = "missing_field"
            elif own in {key(p["product_name"], p["drawing_number"]) for p in products.values()}:
                status = "duplicate"
            else:
                products[-r["seq"]] = {"product_name": r["name"].strip(), "drawing_number": r["drawing_number"].strip(), "comments": None,
                                       "drawing_path": path(r["drawing_path"]), "drawing_path_2": path(r["drawing_path_2"])}
        elif a == "add_dimension":
            if r["product_id"] is None or not all([r["name"], *(r[c] for c in log.NUMBERS)]):
                status = "missing_field"
            elif None in numbers:
                status = "not_numeric"
            elif (r["product_id"], r["name"]) in names:
                status = "name_taken"
            else:
                dimensions[-r["seq"]] = {"product_id": r["product_id"], "dimension_name": r["name"]} | dict(zip(log.NUMBERS, numbers))
        elif a == "update_dimension":
            d = dimensions.get(r["dimension_id"])
            if None in numbers:
                status = "not_numeric"
            elif d and r["name"] is not None and names.get((d["product_id"], r["name"]), r["dimension_id"]) != r["dimension_id"]:
                status = "name_taken"
            elif d:
                d.update(zip(log.NUMBERS, numbers), dimension_name=d["dimension_name"] if r["name"] is None else r["name"])
        elif a == "clear_drawing":
            if not r["drawing_path"]:
                status = "missing_field"
            elif r["product_id"] in products:
                products[r["product_id"]]["drawing_path_2" if r["slot"] == 2 else "drawing_path"] = None
        elif a == "clear_mold_spec":
            status = "missing_field" if r["mold_id"] is None else "ok" if specs.get(r["mold_id"]) else "not_found"
            specs[r["mold_id"]] = None
        elif a == "set_product_comment" and r["product_id"] in products:
            products[r["product_id"]]["comments"] = r["comments"] or ""
        elif a == "delete_dimension":
            removed = readings.pop(r["dimension_id"], 0)
            dimensions.pop(r["dimension_id"], None)
        elif a == "delete_product" and r["product_id"] is not None:
            products.pop(r["product_id"], None)
            for i in [i for i, d in dimensions.items() if d["product_id"] == r["product_id"]]:
                removed += readings.pop(i, 0)
                del dimensions[i]
        out[r["seq"]] = (a, status, removed)
    return out, products, dimensions


def listed(df, added):
    """Rows by id; new ones by the negative number of their request, as in the model."""
    return {r["id"] if r["id"] is not None else -r[added]: {k: v for k, v in r.asDict().items() if k not in ("id", added)} for r in df.collect()}


def test_names_freed_and_taken_again_equal_the_model(spark):
    random.seed(11)
    products = [{"id": i, "product_name": f"P{i // 2}", "drawing_number": "D", "drawing_path": "a.pdf", "drawing_path_2": None, "comments": "c"}
                for i in range(8)]
    dimensions = [{"id": 10 * p + i, "product_id": p, "dimension_name": "ABCD"[i], "nominal_value": 1.0, "tolerance_minus": 0.1, "tolerance_plus": 0.1}
                  for p in range(9) for i in range(3)]
    molds = [{"id": i, "product_id": i, "specifications_pdf": random.choice([None, "", "s.pdf"])} for i in range(6)]
    actions = ["add_product", "delete_product", "set_product_comment", "clear_drawing", *["add_dimension", "update_dimension"] * 6,
               "delete_dimension", "clear_mold_spec"]
    requests = []
    for seq in range(1, 1500):
        a, product = random.choice(actions), random.choice([None, *range(10)] if random.random() < 0.3 else [1])
        name = f" p{random.randint(0, 9)}\t" if a == "add_product" else random.choice(["A", "B", "C", "D", "E", "a", "", None])
        requests.append({"seq": seq, "received_at": None, "action": a, "role": random.choice(["admin"] * 9 + [None]), "product_id": product,
                         "dimension_id": random.choice([10, 11, 12, random.randint(0, 99)]), "mold_id": random.choice([None, *range(8)]),
                         "slot": random.choice([None, 1, 2]), "name": name, "drawing_number": random.choice(["D", "d", "E"]),
                         "drawing_path": random.choice([None, "", "x.pdf", "http://x"]), "drawing_path_2": None,
                         "nominal_value": random.choice(["1", " 2.5 ", "3e1", "1,5"] if random.random() < 0.2 else ["7"]),
                         "tolerance_minus": "0.1", "tolerance_plus": "0.2", "comments": random.choice([None, "", " new "])})
    requests += random.sample(requests, 100)
    # Deleting the busy product now and then is enough to free all its names.
    requests = [r for r in requests if r["action"] != "delete_product" or r["product_id"] != 1 or r["seq"] % 5 == 0]
    tables = {name: spark.createDataFrame([{f.name: r.get(f.name) for f in schema} for r in of], schema) for name, of, schema in (
        ("requests", requests, CATALOG_REQUESTS), ("products", products, PRODUCTS), ("dimensions", dimensions, DIMENSIONS), ("molds", molds, MOLDS))}
    want, left, sizes = one_by_one(requests, products, dimensions, molds, {})
    judged = log.judge_requests(*tables.values()).checkpoint()
    assert {r.seq: (r.action, r.status) for r in judged.collect()} == {seq: x[:2] for seq, x in want.items()}
    assert {"name_taken", "duplicate", "not_found", "forbidden", "missing_field", "not_numeric"} <= {x[1] for x in want.values()}
    done = judged.where("status = 'ok'")
    assert listed(log.products_after(done, tables["products"]), "added_seq") == {i: {k: v for k, v in p.items() if k != "id"} for i, p in left.items()}
    assert listed(log.dimensions_after(done, tables["dimensions"]), "added_seq") == {
        i: {k: v for k, v in d.items() if k != "id"} for i, d in sizes.items()}


def test_job_equals_the_model_and_writes_once(spark, tmp_path):
    root = data_dir("sf0.01")
    t = tables(spark, root)
    plain = [[r.asDict() for r in t.get(name).collect()] for name in ("catalog_requests", "products", "dimensions", "molds")]
    readings = {r[0]: r[1] for r in t.measurements.groupBy("dimension_id").count().collect()}
    want, left, sizes = one_by_one(*plain, readings)
    got = jobs.apply_catalog_requests(spark, root, str(tmp_path)).collect()
    assert {r.seq: tuple(r)[1:] for r in got} == want and sum(x[2] for x in want.values()) > 0
    files = sorted(str(p) for p in tmp_path.rglob("*"))
    assert jobs.apply_catalog_requests(spark, root, str(tmp_path)).count() == len(want)
    assert sorted(str(p) for p in tmp_path.rglob("*")) == files

    folder = next(str(p) for p in tmp_path.iterdir())
    state = jobs.latest_commit(spark, folder)
    kept = {name: jobs.read_table(spark, state, name) for name in jobs.STATE}
    assert kept["measurements"].count() == sum(readings.values()) - sum(x[2] for x in want.values())
    new = [i for i in left if i < 0]
    assert kept["products"].count() == len(left) and kept["molds"].count() == len(plain[3]) + len(new) > len(plain[3])
    assert kept["molds"].join(kept["products"].where(F.col("id") > state.first_ids["products"]).select(F.col("id").alias("product_id")),
                              "product_id").count() == len(new)

    now = {r["id"] if r["id"] is not None else -r["added_seq"]: r for r in jobs.current_products(spark, root).collect()}
    for i, p in left.items():
        assert {c: now[i][c] for c in p if c != "id"} == {c: v for c, v in p.items() if c != "id"}
        assert now[i].dimensions == sum(d["product_id"] == i for d in sizes.values())
    assert len(now) == len(left)
