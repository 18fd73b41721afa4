"""Total orders and top-k with ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc(c: str) -> Column:
    """Descending, NULL last."""
    return F.col(c).desc_nulls_last()


def asc(c: str) -> Column:
    """Ascending (strings by code point), NULL last."""
    return F.col(c).asc_nulls_last()


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank column in front.

    ``orderBy().limit()`` plans as a single TakeOrderedAndProject: each task keeps
    its own best ``k`` rows and only those reach the final merge, so nothing is
    fully sorted or gathered. The rank is then numbered over the ``k`` survivors.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int | None, rank_col: str = "rank"
) -> DataFrame:
    """Rank rows within each group by ``order`` and keep ranks 1..k (all when k is None).

    A row_number filter is planned with a partial WindowGroupLimit before the
    shuffle, so each task forwards at most ``k`` rows per group and a group that
    holds a large share of the rows does not land whole on one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked
