"""Conversations as rows of turns: their order and missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one conversation in order; those that share a turn number follow by role, then text.
TURN_ORDER = ("turn", "role", "text")


def turn_rows(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) of all rows; a missing role or text is empty.

    Rows without a conversation id belong to no conversation and are left out.
    Other columns are not read.
    """
    text: list[Column] = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    return turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text)
