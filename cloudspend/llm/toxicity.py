"""Toxicity scores learned by weak supervision.

Words, word beginnings and writing patterns that stand out in toxic training
texts become voters; given labels serve only to choose them and to tell the share
of toxic texts. A generative label model estimates from the votes alone how often
each voter is right and which voters only repeat each other, and gives every
training text a probability of being toxic. A sparse logistic classifier over
words and word beginnings is trained on those probabilities and scores all texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.llm.frames import written

#: Labelled texts from which the voters, the label model and the classifier are learned, at most.
TRAINING_TEXTS = 20_000

#: Terms with a weight in the classifier, and those of them that vote, at most.
FEATURES, VOTERS = 2_000, 200

#: Log-likelihood ratio from which a term's link with a class is far beyond chance, and the
#: share of its labelled texts that must be toxic for it to vote.
CLEAR, TELLING = 15.0, 0.9

#: How often a voter is taken to be right before the votes are compared, and the
#: correlation within a class from which two voters are taken to repeat each other.
FIRST_ACCURACY, CORRELATED = 0.75, 0.6

#: Strength of the penalty that keeps the classifier's weights few and small.
REGULARISATION = 0.002

#: Letters of a word's beginning; in inflected languages it stands for the word's forms.
STEM = 5

#: Writing patterns that count as terms, under names that no word has.
PATTERNS = {
    "<exclamations>": re.compile(r"!!"),
    "<masked word>": re.compile(r"[^\W\d_][*#@$%]{2,}[^\W\d_]"),
    "<shouting>": re.compile(r"[A-Z]{3,}\W+[A-Z]{3,}\W+[A-Z]{3,}"),
}

_WORDS = re.compile(r"[^\W\d_]{2,}")


def terms(text: str) -> set[str]:
    """Words of a text in lower case, the beginnings of the longer ones, marked with ``~``, and its patterns."""
    words = set(_WORDS.findall(text.lower()))
    patterns = {name for name, pattern in PATTERNS.items() if pattern.search(text)}
    return words | {word[:STEM] + "~" for word in words if len(word) >= STEM} | patterns


def _terms(texts: pd.Series) -> pd.Series:
    return pd.Series([sorted(terms(text or "")) for text in texts], dtype=object)


def _log_odds(p: np.ndarray | float) -> np.ndarray:
    return np.log(p) - np.log1p(-np.asarray(p))


def _logistic(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass
class LabelModel:
    """What the votes tell of each other: how often each voter is right, and its weight."""

    share: float  # of toxic texts
    accuracy: np.ndarray
    weight: np.ndarray
    silent: float  # probability that a text without any vote is toxic

    @property
    def gain(self) -> np.ndarray:
        """What each vote adds to the log-odds."""
        return self.weight * (_log_odds(self.accuracy) - _log_odds(self.share))

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        return np.where(votes.any(1), _logistic(_log_odds(self.share) + votes @ self.gain), self.silent)


def _repeated(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each pair of voters 1 if they fire together within the classes, else 0."""
    rates = [(votes.T @ q + 0.1) / (q.sum() + 0.2) for q in (toxic, 1 - toxic)]
    rest = votes - np.outer(toxic, rates[0]) - np.outer(1 - toxic, rates[1])
    spread = np.sqrt((rest**2).sum(0)) + 1e-9
    together = rest.T @ rest / np.outer(spread, spread)
    np.fill_diagonal(together, 1)
    return (together >= CORRELATED).astype(np.float64)


def fit_label_model(votes: np.ndarray, share: float, steps: int = 30) -> LabelModel:
    """Estimates from 0/1 votes (texts, voters) alone, given only the ``share`` of toxic texts.

    A voter that doesn't fire abstains. Voters that fire together count as one.
    How often a voter is right is judged by the other votes of the texts where it
    fires; one that meets none but those that repeat it keeps :data:`FIRST_ACCURACY`.
    Texts without a vote get what the others leave of the share.
    """
    fired = votes.any(1)
    toxic = np.where(fired, FIRST_ACCURACY, share / 2)
    accuracy, silent = np.full(votes.shape[1], FIRST_ACCURACY), share / 2
    for _ in range(steps):
        same = _repeated(votes, toxic)
        model = LabelModel(share, accuracy, 1 / same.sum(0), silent)
        others = _logistic(_log_odds(share) + (votes @ model.gain)[:, None] - votes * model.gain)
        met = (votes * (votes @ (1 - same))).any(0)
        judged = ((votes * others).sum(0) + share) / (votes.sum(0) + 1)
        accuracy = np.where(met, np.clip(judged, 0.01, 0.99), FIRST_ACCURACY)
        toxic = model.probability(votes)
        silent = float(np.clip((share * len(votes) - toxic[fired].sum()) / max(1, (~fired).sum()), 0.001, share))
    return LabelModel(share, accuracy, 1 / same.sum(0), silent)


@dataclass
class Classifier:
    """Log-odds of a text being toxic: the start value and what each known term adds."""

    start: float
    weights: dict[str, float]

    def score(self, text: str) -> float:
        odds = self.start + sum(self.weights[term] for term in self.weights.keys() & terms(text))
        return 1 / (1 + math.exp(-min(max(odds, -30.0), 30.0)))


def training_sample(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> DataFrame:
    """Up to ``limit`` labelled texts, picked by a hash of the id: ``row``, ``toxic``, ``terms``."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    picked = known.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "toxic").limit(limit)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most ``limit`` short rows
    found = F.pandas_udf(_terms, "array<string>")("text")
    return written(texts.select(F.monotonically_increasing_id().alias("row"), "toxic", found.alias("terms")), "toxicity-training")


def telling_terms(sample: DataFrame, toxic_texts: int, clean_texts: int) -> tuple[list[str], list[str]]:
    """Terms with the highest log-likelihood ratio between the classes, and those that mark toxic texts clearly."""
    counts = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("toxic").cast("double").alias("t"), F.sum(1 - F.col("toxic")).cast("double").alias("c")
    )
    share = toxic_texts / (toxic_texts + clean_texts)

    def part(count: str, expected_share: float):
        expected = (F.col("t") + F.col("c")) * expected_share
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / expected)).otherwise(0.0)

    rows = (
        counts.where("t + c >= 3").withColumn("ratio", 2 * (part("t", share) + part("c", 1 - share)))
        .orderBy(F.desc("ratio"), "term").limit(FEATURES).collect()
    )
    marks = [r["term"] for r in rows if r["ratio"] >= CLEAR and r["t"] >= TELLING * (r["t"] + r["c"])]
    return [r["term"] for r in rows], marks[:VOTERS]


def posterior_labels(sample: DataFrame, lexicon: list[str], share: float) -> DataFrame:
    """The label model's probability ``p`` for each ``row`` of the training sample, from its votes alone."""
    known = F.array(*map(F.lit, lexicon)) if lexicon else F.array().cast("array<string>")
    rows = sample.select("row", F.array_intersect("terms", known).alias("found")).collect()
    place = {term: i for i, term in enumerate(lexicon)}
    votes = np.zeros((len(rows), len(lexicon)))
    for i, row in enumerate(rows):
        votes[i, [place[t] for t in row["found"]]] = 1
    p = fit_label_model(votes, share).probability(votes)
    return sample.sparkSession.createDataFrame(
        [(row["row"], float(q)) for row, q in zip(rows, p, strict=True)], "row long, p double"
    )


def learn(docs: DataFrame, labels: DataFrame) -> Classifier:
    """The classifier for ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic of 0 or 1).

    Where the labels don't name both classes, every text gets the share of toxic labels.
    """
    sample = training_sample(docs, labels)
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Classifier(30.0 if 1 in sizes else -30.0, {})
    features, lexicon = telling_terms(sample, sizes[1], sizes[0])
    vectors = CountVectorizerModel.from_vocabulary(features, inputCol="terms", outputCol="features").setBinary(True)
    share = sizes[1] / (sizes[0] + sizes[1])
    judged = vectors.transform(sample.join(F.broadcast(posterior_labels(sample, lexicon, share)), "row"))
    halves = [
        judged.select("features", F.lit(label).alias("label"), weight.alias("weight"))
        for label, weight in ((1.0, F.col("p")), (0.0, 1 - F.col("p")))
    ]
    rows = halves[0].union(halves[1]).where("weight > 0.001").coalesce(6).persist()
    try:
        model = LogisticRegression(weightCol="weight", regParam=REGULARISATION, elasticNetParam=1.0, maxIter=50).fit(rows)
    finally:
        rows.unpersist()
    weights = {term: float(w) for term, w in zip(features, model.coefficients.toArray(), strict=True) if w}
    return Classifier(float(model.intercept), weights)


def probability(spark: SparkSession, model: Classifier, text: Column) -> Column:
    """Probability that a whole text is toxic; null and empty texts get that of a text without known words."""
    shared = spark.sparkContext.broadcast(model)  # at most FEATURES terms

    @F.pandas_udf("double")
    def toxic(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for batch in batches:
            yield pd.Series([own.score(text or "") for text in batch], dtype="float64")

    return toxic(text)


def score(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.5.

    Repeated rows are scored each by itself and an empty table gives no rows.
    Other columns are not read, whatever their names.
    """
    score_col = probability(docs.sparkSession, model, F.col(text_col)).alias("score")
    scored = docs.select(F.col(id_col).alias("id"), score_col)
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: Classifier, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that score 0.5 or more; all columns stay."""
    return docs.where(probability(docs.sparkSession, model, F.col(text_col)) < 0.5)
