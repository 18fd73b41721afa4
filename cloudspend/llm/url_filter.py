"""URL filter: explicit rules first, then a language model of characters.

The URLs that a rule allows or blocks train one variable-order Markov model
each. A URL without a rule is judged by the difference of its log-likelihoods
under the two models per character, against a threshold calibrated on URLs with
a rule that the models did not see.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.llm.frames import fold

#: Characters of context, at most, and how often a context must occur to be kept.
ORDER, SEEN = 4, 5

#: Contexts with their next characters in the models, at most; the most frequent stay.
MODEL_SIZE = 200_000

#: Decimals of the scores among which the threshold is chosen.
SCORE_DECIMALS = 4

START = "\n"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def address(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    found = F.instr(url, "://")
    rest = F.when(found > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def first_rule(rules: Sequence[Rule]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits ``host`` and ``path``, else null."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fits = host & F.col("path").startswith(rule.path)
        choice = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


@dataclass
class UrlModel:
    """Counts of characters after their contexts, for allowed and for blocked URLs."""

    nexts: dict[str, dict[str, tuple[int, int]]] = field(default_factory=dict)
    threshold: float = 0.0

    def __post_init__(self) -> None:
        self._totals = {
            context: tuple((sum(n[k] for n in found.values()), sum(n[k] > 0 for n in found.values())) for k in (0, 1))
            for context, found in self.nexts.items()
        }
        self._known: dict[str, float] = {}

    def _gain(self, context: str, char: str) -> float:
        """Log of how much likelier the character is under allowed URLs."""
        odds = [1 / 256, 1 / 256]
        for size in range(len(context) + 1):
            part = context[len(context) - size :]
            if part not in self.nexts:
                break
            seen = self.nexts[part].get(char, (0, 0))
            for k, (total, kinds) in enumerate(self._totals[part]):
                if total:  # the more kinds of characters follow, the more the shorter context counts
                    odds[k] = (seen[k] + kinds * odds[k]) / (total + kinds)
        return math.log(odds[0] / odds[1])

    def score(self, url: str) -> float:
        """Difference of the log-likelihoods per character; higher for URLs like the allowed ones."""
        text = START * ORDER + url + START
        total = 0.0
        for i in range(ORDER, len(text)):
            gram = text[i - ORDER : i + 1]
            gain = self._known.get(gram)
            if gain is None:
                gain = self._gain(gram[:-1], gram[-1])
                if len(self._known) < MODEL_SIZE:
                    self._known[gram] = gain
            total += gain
        return total / (len(url) + 1)


def learn(judged: DataFrame) -> UrlModel:
    """Models and threshold from rows of ``url`` and the ``verdict`` of their rule.

    Where the rules don't give both verdicts, every other URL is allowed.
    """
    known = judged.where("verdict is not null").withColumn("fold", fold(F.col("url")))
    text = F.concat(F.lit(START * ORDER), F.col("url"), F.lit(START))
    ends = known.where("fold != 0").select("verdict", text.alias("t")).select(
        "verdict", "t", F.explode(F.sequence(F.lit(ORDER + 1), F.length("t"))).alias("i")
    )
    grams = ends.select("verdict", F.expr(f"substring(t, i - {ORDER}, {ORDER} + 1)").alias("gram"))
    whole = grams.groupBy("gram").agg(
        F.sum((F.col("verdict") == "allow").cast("long")).alias("allowed"),
        F.sum((F.col("verdict") == "block").cast("long")).alias("blocked"),
    )
    parts = whole.select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(ORDER + 1)), lambda n: F.right("gram", n))).alias("part"), "allowed", "blocked")
    counts = parts.groupBy("part").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    kept = counts.where((F.length("part") == 1) | (F.col("allowed") + F.col("blocked") >= SEEN))
    nexts: dict[str, dict[str, tuple[int, int]]] = {}
    for row in kept.orderBy(F.desc(F.col("allowed") + F.col("blocked")), "part").limit(MODEL_SIZE).collect():
        nexts.setdefault(row["part"][:-1], {})[row["part"][-1]] = (row["allowed"], row["blocked"])
    model = UrlModel(nexts)
    held = known.where("fold = 0").select("verdict", F.round(scorer(judged.sparkSession, model)("url"), SCORE_DECIMALS).alias("score"))
    at_score = held.groupBy("score").agg(F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked"))
    rows = at_score.orderBy("score").collect()  # one row per rounded score, however many URLs there are
    model.threshold = best_threshold(*(np.array([row[c] for row in rows], float) for c in at_score.columns))
    return model


def scorer(spark: SparkSession, model: UrlModel) -> Callable[[str], Column]:
    """The model's score of a URL column."""
    shared = spark.sparkContext.broadcast(model.nexts)  # at most MODEL_SIZE entries

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = UrlModel(shared.value)
        for batch in batches:
            yield pd.Series([own.score(url) for url in batch], dtype="float64")

    return score


def best_threshold(scores: np.ndarray, allowed: np.ndarray, blocked: np.ndarray) -> float:
    """The threshold with the fewest errors when both verdicts count alike.

    ``allowed`` and ``blocked`` count the URLs at each of the ascending scores.
    """
    if not allowed.any() or not blocked.any():
        return -math.inf
    errors = np.concatenate([[0], np.cumsum(allowed) / allowed.sum() - np.cumsum(blocked) / blocked.sum()])
    cut = int(errors.argmin())
    return float((scores[max(cut - 1, 0)] + scores[min(cut, len(scores) - 1)]) / 2)


def judge(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score``.

    The longest rule that fits decides; without one, ``rule`` is null and the
    model's score does. A null URL counts as empty. Other columns are not read.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"))
    host, path = address(F.col("url"))
    ruled = urls.select("id", "url", host.alias("host"), path.alias("path")).withColumn("found", first_rule(rules))
    model = learn(ruled.select("url", "found.verdict"))
    scored = ruled.withColumn("score", scorer(pages.sparkSession, model)("url"))
    by_model = F.when(F.col("score") >= F.lit(model.threshold), "allow").otherwise("block")
    return scored.select(
        F.col("id").alias(id_col), "host", "path", "found.rule",
        F.coalesce("found.verdict", by_model).alias("verdict"), "score",
    )
