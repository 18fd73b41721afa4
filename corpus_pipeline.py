"""From raw documents to token ids: clean, deduplicate, mix and encode a corpus.

Each stage takes the session, the documents that the stage before it kept and the
folder of tables, and returns a DataFrame that is written and read again for the
next one. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.llm import bpe, exact_dedup, mixing, ngram_join, toxicity
from cloudspend.llm.frames import written
from cloudspend.llm.queries import RANK_FILE
from cloudspend.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier doesn't take for toxic; it learns from the table of labels."""
    model = toxicity.learn(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts, the one with the smallest id."""
    return ngram_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, ordered so that every stretch of a file holds the sources by their target weights."""
    return mixing.in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document in place of its text, and its place in the mix.

    Files and rows are read in any order, so ``mix_position`` names the file and
    the row where the mixed document stood; sorted by it, the mix is restored.
    """
    place = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    docs = docs.withColumn("mix_position", place)
    ranks = bpe.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    return bpe.encode(docs, ranks).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; what each one keeps is written before the next starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
