"""Jobs over a folder of corpus tables; each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.llm import bpe, class_lm, exact_dedup, language_id, mixing, ngram_join, ranked_search, repeated_spans, toxicity, url_filter, vector_graph
from cloudspend.llm.frames import fold
from cloudspend.sources.tables import read_table

#: Rank file of the tokeniser within the folder of vocabularies.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Sites whose pages are taken or left without asking the model.
URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one in five is held out of training to measure the scores."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.learn(docs, labels.where(fold(F.col("doc_id")) != 0))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = bpe.read_ranks(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.round_trip(docs, ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one in five is held out of training to measure the result."""
    docs = read_table(spark, data_dir, "documents")
    trees = language_id.learn(docs.where(fold(F.col("doc_id")) != 0))
    found = language_id.identify(docs, trees)
    return found.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix that lifts small sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix(docs)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked."""
    return url_filter.judge(read_table(spark, data_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = vector_graph.usable_vectors(read_table(spark, data_dir, "embeddings"))
    return vector_graph.nearest(vectors, vectors.where(F.col("id") % 20 == 0))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a class-based model; one in five is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (fold(F.col("doc_id")) == 1).alias("held_out")
    scored = class_lm.learn_and_score(docs, ~held_out)
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicate documents that each document belongs to."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long strings that occur more than once."""
    cleaned = repeated_spans.remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to see which items the corpus holds."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
