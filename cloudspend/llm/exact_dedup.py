"""Exact duplicates of texts, merged in stages so that no group meets in one task.

Rows are first combined where they are read, then by text and salt, and last
the winners of the salts are compared. Every stage groups by the text itself
beside its SHA-256 digest, so equality never rests on the digest alone. A group
that holds a third of all rows leaves each stage as one row per task or salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which the copies of one text are dealt before they are combined.
SALTS = 16


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def _digest(text_col: str) -> Column:
    return F.sha2(_text(text_col).cast("binary"), 256)


def _salt(id_col: str) -> Column:
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(SALTS)).cast("int")


def _salt_winners(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per text and salt, with the whole group's ``keep_id`` and ``group_size``."""
    rows = docs.select(
        _digest(text_col).alias("digest"), _text(text_col).alias("content"),
        _salt(id_col).alias("salt"), F.col(id_col).alias("id"),
    )
    # Spark also combines equal keys within each task before it shuffles them.
    salted = rows.groupBy("digest", "content", "salt").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))
    same_text = Window.partitionBy("digest", "content")
    return salted.repartition("digest").select(
        "digest", "content", "salt", "id",
        F.max("id").over(same_text).alias("keep_id"), F.sum("n").over(same_text).alias("group_size"),
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest id is kept; a null text counts as
    empty and a null id is smaller than any other. Rows that repeat both id and
    text share one decision. An empty table gives no rows. Other columns are
    not read, whatever their names.
    """
    winners = _salt_winners(docs, id_col, text_col).groupBy("digest", "salt").agg(
        F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
    )
    # Two texts with one SHA-256 digest are not known to exist; if they come up, the job says so.
    checked = winners.withColumn(
        "group_size",
        F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
            F.raise_error(F.lit("two different texts have one SHA-256 digest")).cast("long")
        ),
    )
    rows = docs.select(F.col(id_col).alias("id"), _digest(text_col).alias("digest"), _salt(id_col).alias("salt"))
    return rows.join(checked, ["digest", "salt"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, the one with the largest id.

    Null and empty texts are one group, which keeps one row, and that row's text
    is returned as empty. Of rows that also repeat the id, any one is kept. All
    columns are returned in their order; an empty table stays empty.
    """
    winners = _salt_winners(docs, id_col, text_col).where(F.col("id").eqNullSafe(F.col("keep_id")))
    texts = winners.select("digest", "content")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    # Copies are reduced to one row within each task, without their text.
    rest = docs.select(
        _digest(text_col).alias("digest"), F.struct(F.col(id_col)).alias("rank"), F.struct(*others).alias("row")
    ).groupBy("digest").agg(F.max_by("row", "rank").alias("row"))
    return texts.join(rest, "digest").select(
        *[F.col("content").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    )
