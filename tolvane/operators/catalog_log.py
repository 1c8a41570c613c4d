"""The catalog request log, applied in arrival order.

Requests meet what earlier ones left: a name is free again once its holder was
renamed or deleted, and a product registered before is a duplicate only while it
exists. Most of this follows from a few aggregates, because new rows get ids that
no request knows: a product's key is free from its last deletion on, and the
first registration after that takes it for good. Only the names of dimensions
depend on each other request by request, so they are replayed for each product.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tolvane.functions.numbers import parse_decimal
from tolvane.functions.text import is_empty, strip_ws
from tolvane.operators.catalog import DEFAULT_THRESHOLD, mold_number, normalize_path, product_key
from tolvane.sources.tables import first_arrival

NUMBERS = ("nominal_value", "tolerance_minus", "tolerance_plus")


def _is(action: str) -> Column:
    return F.col("action") == F.lit(action)


def refused_at_sight(requests: DataFrame) -> DataFrame:
    """Distinct requests with the reason to refuse them that needs no other row, as ``reason``."""
    no_number = F.lit(False)
    for c in NUMBERS:
        no_number = no_number | parse_decimal(F.col(c)).isNull()
    incomplete = F.col("product_id").isNull() | is_empty(F.col("name"))
    for c in NUMBERS:
        incomplete = incomplete | is_empty(F.col(c))
    missing = (
        (_is("add_product") & (is_empty(strip_ws(F.col("name"))) | is_empty(strip_ws(F.col("drawing_number")))))
        | (_is("add_dimension") & incomplete)
        | (_is("clear_drawing") & is_empty(F.col("drawing_path")))
        | (_is("clear_mold_spec") & F.col("mold_id").isNull()))
    outsider = ~F.coalesce(F.col("role") == F.lit("admin"), F.lit(False))
    return first_arrival(requests).withColumn("reason", F.when(outsider & ~_is("clear_mold_spec"), F.lit("forbidden"))
                                              .when(missing, F.lit("missing_field"))
                                              .when((_is("add_dimension") | _is("update_dimension")) & no_number, F.lit("not_numeric")))


def taken_keys(open_requests: DataFrame, products: DataFrame) -> DataFrame:
    """``seq`` of every registration that repeats a product present at its time.

    Stored products hold their key until the last of them is deleted. The first
    registration after that holds it for good.
    """
    deleted = open_requests.where(_is("delete_product")).groupBy("product_id").agg(F.min("seq").alias("gone"))
    held = products.join(deleted, products["id"] == deleted["product_id"], "left").groupBy(
        product_key(F.col("product_name"), F.col("drawing_number")).alias("key")).agg(
        F.when(F.count("gone") == F.count(F.lit(1)), F.max("gone")).alias("free_from"), F.lit(True).alias("held"))
    added = open_requests.where(_is("add_product")).select("seq", product_key(F.col("name"), F.col("drawing_number")).alias("key"))
    added = added.join(held, "key", "left").withColumn("free", F.col("held").isNull() | (F.col("seq") > F.col("free_from")))
    first = added.where("free").groupBy("key").agg(F.min("seq").alias("first"))
    return added.join(first, "key", "left").where("free is not true or seq > first").select("seq")


def taken_names(open_requests: DataFrame, dimensions: DataFrame) -> DataFrame:
    """``seq`` of every new or changed dimension whose exact name another dimension of its product has at that time.

    Each product's requests are read in arrival order, streamed from the sorted
    shuffle, so a task holds the names of one product and never its requests.
    """
    stored = dimensions.select("product_id", F.col("id").alias("dimension_id"), F.col("dimension_name").alias("name"))
    own = stored.select("dimension_id", F.col("product_id").alias("_product"))
    asked = open_requests.where(F.col("action").isin("add_dimension", "update_dimension", "delete_dimension", "delete_product"))
    asked = asked.select("seq", "action", "product_id", "dimension_id", "name").join(own.dropDuplicates(["dimension_id"]), "dimension_id", "left")
    by_id = F.col("action").isin("update_dimension", "delete_dimension")
    asked = asked.withColumn("product_id", F.when(by_id, F.col("_product")).otherwise(F.col("product_id"))).where("product_id is not null")
    before = stored.join(asked.select("product_id").distinct(), "product_id", "left_semi").withColumn("seq", F.lit(None).cast("long"))
    events = before.withColumn("action", F.lit("stored")).unionByName(asked.drop("_product"))

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, name_of, holders = None, {}, defaultdict(set)
        for batch in batches:
            taken = []
            for of, seq, action, dimension, name in zip(*(c.to_pylist() for c in batch.columns)):
                if of != product:
                    product, name_of, holders = of, {}, defaultdict(set)
                # A new dimension has no id that requests could name; its arrival stands for it.
                own = ("new", seq) if action == "add_dimension" else dimension
                if action == "delete_product":
                    name_of, holders = {}, defaultdict(set)
                elif action == "delete_dimension":
                    holders[name_of.pop(own, None)].discard(own)
                elif action == "update_dimension" and (own not in name_of or name is None):
                    continue
                elif action != "stored" and holders[name] - {own}:
                    taken.append(seq)
                else:
                    holders[name_of.get(own)].discard(own)
                    name_of[own] = name
                    holders[name].add(own)
            yield pa.RecordBatch.from_arrays([pa.array(taken, pa.int64())], names=["seq"])

    ordered = events.select("product_id", "seq", "action", "dimension_id", "name").repartition("product_id").sortWithinPartitions(
        "product_id", F.col("seq").asc_nulls_first())
    return ordered.mapInArrow(replay, "seq long")


def judge_requests(requests: DataFrame, products: DataFrame, dimensions: DataFrame, molds: DataFrame) -> DataFrame:
    """Every distinct request with its ``status``: 'ok', or the reason why it is refused."""
    seen = refused_at_sight(requests)
    waiting = seen.where("reason is null")
    repeated = taken_keys(waiting, products).withColumn("late", F.lit("duplicate"))
    repeated = repeated.unionByName(taken_names(waiting, dimensions).withColumn("late", F.lit("name_taken")))
    # The first request to clear a specification finds it, all others find nothing.
    clears = waiting.where(_is("clear_mold_spec")).select("seq", "mold_id")
    present = molds.where(~is_empty(F.col("specifications_pdf"))).select(F.col("id").alias("mold_id"))
    found = clears.join(present, "mold_id", "left_semi").groupBy("mold_id").agg(F.min("seq").alias("seq")).select("seq")
    repeated = repeated.unionByName(clears.select("seq").join(found, "seq", "left_anti").withColumn("late", F.lit("not_found")))
    return seen.join(repeated, "seq", "left").withColumn("status", F.coalesce("reason", "late", F.lit("ok"))).drop("reason", "late")


def removed_dimensions(done: DataFrame, dimensions: DataFrame) -> DataFrame:
    """``(dimension_id, seq)``: the request that removed a dimension's readings, and the dimension if there was one."""
    alone = done.where(_is("delete_dimension")).select("dimension_id", "seq")
    products = done.where(_is("delete_product")).groupBy("product_id").agg(F.min("seq").alias("seq"))
    along = dimensions.join(products, "product_id").select(F.col("id").alias("dimension_id"), "seq")
    return alone.unionByName(along).where("dimension_id is not null").groupBy("dimension_id").agg(F.min("seq").alias("seq"))


def products_after(done: DataFrame, products: DataFrame) -> DataFrame:
    """Stored products that stay, changed, and new ones with a NULL ``id`` and their request's ``seq`` as ``added_seq``."""
    gone = done.where(_is("delete_product")).select(F.col("product_id").alias("id"))
    second = F.coalesce(F.col("slot") == 2, F.lit(False))
    changes = done.where(F.col("action").isin("set_product_comment", "clear_drawing")).groupBy(F.col("product_id").alias("id")).agg(
        F.max_by(F.struct(F.coalesce("comments", F.lit("")).alias("text")), F.when(_is("set_product_comment"), F.col("seq"))).alias("_comment"),
        F.coalesce(F.bool_or(_is("clear_drawing") & ~second), F.lit(False)).alias("_first"),
        F.coalesce(F.bool_or(_is("clear_drawing") & second), F.lit(False)).alias("_second"))
    kept = products.join(gone, "id", "left_anti").join(changes, "id", "left")
    kept = kept.select(
        "id", F.lit(None).cast("long").alias("added_seq"), "product_name", "drawing_number",
        F.when(~F.coalesce("_first", F.lit(False)), F.col("drawing_path")).alias("drawing_path"),
        F.when(~F.coalesce("_second", F.lit(False)), F.col("drawing_path_2")).alias("drawing_path_2"),
        F.coalesce("_comment.text", "comments").alias("comments"))
    return kept.unionByName(done.where(_is("add_product")).select(
        F.lit(None).cast("long").alias("id"), F.col("seq").alias("added_seq"), strip_ws(F.col("name")).alias("product_name"),
        strip_ws(F.col("drawing_number")).alias("drawing_number"),
        *(F.coalesce(normalize_path(F.col(c)), F.lit("")).alias(c) for c in ("drawing_path", "drawing_path_2")),
        F.lit(None).cast("string").alias("comments")))


def dimensions_after(done: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Stored dimensions that stay, changed, and new ones with a NULL ``id`` and their request's ``seq`` as ``added_seq``."""
    numbers = [parse_decimal(F.col(c)).alias(c) for c in NUMBERS]
    gone = removed_dimensions(done, dimensions).select(F.col("dimension_id").alias("id"))
    last = done.where(_is("update_dimension")).groupBy(F.col("dimension_id").alias("id")).agg(
        F.max_by(F.struct(*numbers), F.col("seq")).alias("_new"),
        F.max_by("name", F.when(F.col("name").isNotNull(), F.col("seq"))).alias("_name"))
    kept = dimensions.join(gone, "id", "left_anti").join(last, "id", "left").select(
        "id", F.lit(None).cast("long").alias("added_seq"), "product_id", F.coalesce("_name", "dimension_name").alias("dimension_name"),
        *(F.coalesce(f"_new.{c}", c).alias(c) for c in NUMBERS))
    cleared = done.where(_is("delete_product")).groupBy("product_id").agg(F.max("seq").alias("_cleared"))
    added = done.where(_is("add_dimension")).join(cleared, "product_id", "left").where("_cleared is null or seq > _cleared")
    return kept.unionByName(added.select(F.lit(None).cast("long").alias("id"), F.col("seq").alias("added_seq"), "product_id",
                                         F.col("name").alias("dimension_name"), *numbers))


def numbered(rows: DataFrame, highest: int) -> DataFrame:
    """New rows with an id above ``highest``, by the arrival of their request."""
    return rows.withColumn("id", F.coalesce("id", F.lit(highest) + F.col("added_seq"))).drop("added_seq")


def molds_after(done: DataFrame, molds: DataFrame, highest_product: int, highest_mold: int) -> DataFrame:
    """Molds without the specifications that were cleared, and one new mold for each new product."""
    cleared = done.where(_is("clear_mold_spec")).select(F.col("mold_id").alias("id"), F.lit(True).alias("_cleared"))
    kept = molds.join(cleared, "id", "left").withColumn(
        "specifications_pdf", F.when(F.col("_cleared").isNull(), F.col("specifications_pdf"))).select(molds.columns)
    product = F.lit(highest_product) + F.col("seq")
    fresh = {"id": F.lit(highest_mold) + F.col("seq"), "product_id": product, "mold_name": F.concat(F.lit("Mold for "), strip_ws(F.col("name"))),
             "mold_number": mold_number(product), "total_cycles": F.lit(0), "maintenance_threshold": F.lit(DEFAULT_THRESHOLD),
             "status": F.lit("active"), "created_date": F.col("received_at")}
    return kept.unionByName(done.where(_is("add_product")).select(
        *(fresh.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in molds.schema)))
