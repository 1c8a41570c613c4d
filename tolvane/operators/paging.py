"""1-based pages of ordered listings and their paging figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PER_PAGE = 50


def page_bounds(page: int, per_page: int = PER_PAGE) -> tuple[int, int]:
    if page < 1:
        raise ValueError(f"page must be 1 or more, got {page}")
    if per_page < 1:
        raise ValueError(f"per_page must be 1 or more, got {per_page}")
    return (page - 1) * per_page + 1, page * per_page


def paginate(df: DataFrame, order: Sequence[Column], page: int, per_page: int = PER_PAGE,
             rank_col: str = "rank") -> DataFrame:
    """Rows ``(page-1)*per_page + 1`` to ``page*per_page`` of ``order``, with their position as ``rank_col``.

    ``order`` must be a total order. Every task keeps only the rows up to the
    page's end, and only the page itself is numbered.
    """
    lo, _ = page_bounds(page, per_page)
    rows = df.orderBy(*order).offset(lo - 1).limit(per_page)
    return rows.withColumn(rank_col, (F.row_number().over(Window.orderBy(*order)) + (lo - 1)).cast("bigint"))


def page_info(totals: DataFrame, page: int, per_page: int = PER_PAGE) -> DataFrame:
    """Paging figures from a frame of ``listing, total`` rows."""
    page_bounds(page, per_page)
    pages = F.when(F.col("total") <= 0, F.lit(0)).otherwise(
        F.floor((F.col("total") + F.lit(per_page - 1)) / F.lit(per_page))).cast("bigint")
    return totals.select(
        "listing", F.col("total").cast("bigint").alias("total"), pages.alias("total_pages"),
        F.lit(page > 1).alias("has_prev"), (F.lit(page) < pages).alias("has_next"))


def page_of_rank(rank: Column, per_page: int = PER_PAGE) -> Column:
    return F.ceil(rank / F.lit(per_page)).cast("bigint")


def total_pages(total: int, per_page: int = PER_PAGE) -> int:
    return 0 if total <= 0 else -(-total // per_page)
