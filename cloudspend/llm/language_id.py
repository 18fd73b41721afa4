"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to two bytes long. A text's code
length under a language is the exact number of bits that its statistics need,
escapes to shorter contexts included; the language with the shortest code wins.
The statistics are frozen after training, so every text is judged alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts per language from which the context trees are learned, and languages, at most.
TRAINING_TEXTS, LANGUAGES = 2_000, 200

#: Texts of one slice when code lengths are summed, in bytes.
SLICE_BYTES = 4_000_000

#: Byte values that the trees tell apart, the most frequent first; the others count as one.
SYMBOLS = 127

UNDETERMINED = "und"


@dataclass
class ContextTrees:
    """Bits for each (two bytes of context, next byte) under each language."""

    languages: list[str]
    symbols: np.ndarray  # byte value -> symbol; 0 stands for all other bytes
    bits: np.ndarray  # (symbols ** 3, languages)


def _order_bits(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Code lengths of one order: seen bytes cost their share, the others an escape and the lower order.

    ``counts`` holds the next byte on its last axis. The escape has the weight of
    the number of different bytes seen; the lower order excludes those.
    """
    total = counts.sum(-1, keepdims=True)
    kinds = (counts > 0).sum(-1, keepdims=True)
    left = np.where(counts > 0, 0.0, np.exp2(-lower)).sum(-1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        seen = -np.log2(counts / (total + kinds))
        escaped = lower + np.log2(np.maximum(left, 1e-300)) - np.log2(kinds / (total + kinds))
    return np.where(total == 0, lower, np.where(counts > 0, seen, escaped))


def train(texts: dict[str, list[bytes]]) -> ContextTrees:
    """Context trees of each language's texts."""
    languages = sorted(texts)
    joined = {k: np.frombuffer(b"\n\n" + b"\n\n".join(texts[k]), np.uint8) for k in languages}
    seen = sum((np.bincount(data, minlength=256) for data in joined.values()), np.zeros(256, np.int64))
    frequent = [b for b in np.argsort(-seen, kind="stable")[:SYMBOLS] if seen[b]]
    symbols = np.zeros(256, np.int64)
    symbols[frequent] = np.arange(1, len(frequent) + 1)
    n = len(frequent) + 1
    bits = np.empty((n**3, len(languages)), np.float32)
    for column, language in enumerate(languages):
        s = symbols[joined[language]]
        grams = np.bincount((s[:-2] * n + s[1:-1]) * n + s[2:], minlength=n**3).reshape(n, n, n).astype(np.float64)
        uniform = np.full(n, np.log2(n))
        order0 = _order_bits(grams.sum((0, 1)), uniform)
        order1 = _order_bits(grams.sum(0), order0[None, :])
        bits[:, column] = _order_bits(grams, order1[None, :, :]).reshape(-1)
    return ContextTrees(languages, symbols, bits)


def code_lengths(trees: ContextTrees, texts: list[bytes]) -> np.ndarray:
    """Bits of each whole text under each language; the start counts as following two line ends."""
    n = round(len(trees.bits) ** (1 / 3))
    out = np.zeros((len(texts), len(trees.languages)))
    for row, text in enumerate(texts):
        for start in range(0, len(text), SLICE_BYTES):
            part = text[max(0, start - 2) : start + SLICE_BYTES] if start else b"\n\n" + text[:SLICE_BYTES]
            s = trees.symbols[np.frombuffer(part, np.uint8)]
            out[row] += trees.bits[(s[:-2] * n + s[1:-1]) * n + s[2:]].sum(0, dtype=np.float64)
    return out


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = TRAINING_TEXTS) -> ContextTrees:
    """Trees from labelled texts, about ``per_language`` of each language picked by a hash of the text."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    if not sizes:
        return ContextTrees([], np.zeros(256, np.int64), np.zeros((1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, per_language / r["count"]))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    texts: dict[str, list[bytes]] = {}
    for row in rows.where(place < share[F.col("lang")]).toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"].encode())
    return train(texts)


def identify(docs: DataFrame, trees: ContextTrees, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, ``lang_pred`` and ``score``.

    ``score`` is the language's share of the probability that all languages give
    the text. A text that is null or has no letter is ``und`` with score 0, as is
    every text if no language was learned. Equal code lengths go to the language
    that is first in the alphabet. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        names = np.array(own.languages, dtype=object)
        for batch in batches:
            bits = code_lengths(own, list(batch))
            shortest = bits.argmin(1)
            share = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
            yield pd.DataFrame({"lang_pred": pd.Series(names[shortest], dtype=object), "score": share})

    rows = docs.select(
        F.col(id_col).alias("id"), F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).cast("binary").alias("content")
    )
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = nothing
    if trees.languages:
        found = F.when(F.col("content").isNull(), nothing).otherwise(best(F.coalesce("content", F.lit(b""))))
    return rows.select(F.col("id").alias(id_col), found.alias("found")).select(id_col, "found.lang_pred", "found.score")
