"""Linking admitted uploads to product drawing slots and mold specifications, and clearing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolvane.sources.documents import screen_documents


def link_documents(file_listing: DataFrame, products: DataFrame, molds: DataFrame) -> dict[str, DataFrame]:
    """Attach admitted drawings to product slots and specs to molds; the latest upload wins.

    Returns ``links`` (one row per target, owner and slot), ``rejected``
    uploads with a reason, and the new ``products`` and ``molds`` tables.
    """
    screened = screen_documents(file_listing)
    ok = screened.filter(F.col("status") == F.lit("ok"))
    prod_ids = products.select(F.col("id").alias("_p")).distinct()
    mold_ids = molds.select(F.col("id").alias("_m")).distinct()
    drawings = ok.filter(F.col("kind") == F.lit("drawing")).join(
        prod_ids, F.col("product_id") == F.col("_p"), "left")
    specs = ok.filter(F.col("kind") == F.lit("mold_spec")).join(mold_ids, F.col("mold_id") == F.col("_m"), "left")
    d_ok = drawings.filter(F.col("_p").isNotNull()).select(
        F.lit("product").alias("target"), F.col("product_id").alias("owner_id"),
        F.when(F.col("slot") == 2, F.lit(2)).otherwise(F.lit(1)).alias("slot"), "seq",
        F.concat(F.lit("drawings/"), F.col("stored_name")).alias("path"))
    s_ok = specs.filter(F.col("_m").isNotNull()).select(
        F.lit("mold").alias("target"), F.col("mold_id").alias("owner_id"), F.lit(0).alias("slot"), "seq",
        F.concat(F.lit("static/drawings/"), F.col("stored_name")).alias("path"))
    links = d_ok.unionByName(s_ok).groupBy("target", "owner_id", "slot").agg(
        F.max_by(F.struct("seq", "path"), F.col("seq")).alias("w")).select(
        "target", "owner_id", F.col("slot").cast("int").alias("slot"), F.col("w.seq").alias("seq"),
        F.col("w.path").alias("path"))
    rejected = screened.filter(F.col("status") != F.lit("ok")).select("seq", "kind", F.col("status").alias("reason"))
    rejected = rejected.unionByName(drawings.filter(F.col("_p").isNull()).select(
        "seq", "kind", F.lit("unknown_product").alias("reason"))).unionByName(
        specs.filter(F.col("_m").isNull()).select("seq", "kind", F.lit("unknown_mold").alias("reason")))

    pl = links.filter(F.col("target") == F.lit("product"))
    s1 = pl.filter(F.col("slot") == 1).select(F.col("owner_id").alias("_o1"), F.col("path").alias("_p1"))
    s2 = pl.filter(F.col("slot") == 2).select(F.col("owner_id").alias("_o2"), F.col("path").alias("_p2"))
    new_products = products.join(s1, products["id"] == s1["_o1"], "left").join(
        s2, products["id"] == s2["_o2"], "left").select(
        *[F.coalesce("_p1", "drawing_path").alias(c) if c == "drawing_path" else
          F.coalesce("_p2", "drawing_path_2").alias(c) if c == "drawing_path_2" else F.col(c)
          for c in products.columns])
    ml = links.filter(F.col("target") == F.lit("mold")).select(F.col("owner_id").alias("_om"),
                                                               F.col("path").alias("_pm"))
    new_molds = molds.join(ml, molds["id"] == ml["_om"], "left").select(
        *[F.coalesce("_pm", "specifications_pdf").alias(c) if c == "specifications_pdf" else F.col(c)
          for c in molds.columns])
    return {"links": links, "rejected": rejected, "products": new_products, "molds": new_molds}


def clear_documents(requests: DataFrame, products: DataFrame, molds: DataFrame) -> dict[str, DataFrame]:
    """Take drawings off products and specifications off molds; the new ``products`` and ``molds`` tables.

    ``requests`` has ``target`` ('product' or 'mold'), ``owner_id`` and, for
    products, ``slot``: 2 clears the second drawing, anything else the first.
    Unknown owners, empty slots and repeated requests change nothing.
    """
    slot = F.when(F.col("target") == F.lit("mold"), "specifications_pdf").when(
        F.col("slot") == 2, "drawing_path_2").otherwise("drawing_path")
    asked = requests.groupBy("target", "owner_id").agg(F.collect_set(slot).alias("_clear"))

    def cleared(table: DataFrame, target: str, columns: tuple[str, ...]) -> DataFrame:
        own = asked.filter(F.col("target") == F.lit(target)).select(F.col("owner_id").alias("_owner"), "_clear")
        keep = {c: F.when(~F.coalesce(F.array_contains("_clear", c), F.lit(False)), F.col(c)).alias(c) for c in columns}
        return table.join(own, table["id"] == own["_owner"], "left").select(*[keep.get(c, F.col(c)) for c in table.columns])

    return {"products": cleared(products, "product", ("drawing_path", "drawing_path_2")),
            "molds": cleared(molds, "mold", ("specifications_pdf",))}
