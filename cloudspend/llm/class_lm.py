"""Language-model scores from a class-based bigram model.

The most frequent words are sorted into classes by exchange: each word in turn
moves to the class that makes the corpus likeliest. Every other word that occurs
a few times then joins the class that fits the classes around it best, however
many such words there are. A text's probability is the product of class
transitions and of each word's share of its class. Words seen less often form one
class; after them the last classed word's class stays the context.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.frames import written

#: Words that get a class by exchange, and the number of their classes.
CLASSED_WORDS, CLASSES = 2_000, 48

#: Occurrences from which on any other word gets a class too.
CLASSED_COUNT = 3

#: Words whose classes and counts every task knows; those of all others are joined.
COMMON_WORDS = 100_000

#: Passes of the exchange over all classed words.
PASSES = 8

#: Word counts that a task holds before it hands them on.
HELD_WORDS = 500_000

#: The token after each text. It holds a space, so no word equals it.
END = "end of text"

#: Code of a word whose class is still to be joined.
OPEN = 255


def words_of(text: bytes | None) -> list[bytes]:
    """Tokens of a text: A-Z in lower case, split at ASCII white space, without the end."""
    return text.lower().split() if text else []


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all rows of ``text``, one :data:`END` per row included."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(words_of(text.as_py()))
                held[END.encode()] += 1
                if len(held) > HELD_WORDS:
                    yield _counts(held)
                    held.clear()
        yield _counts(held)

    parts = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(counted, "word string, count long")
    return parts.groupBy("word").agg(F.sum("count").alias("count"))


def _counts(held: Counter[bytes]) -> pa.RecordBatch:
    found = [pa.array([w.decode() for w in held], pa.string()), pa.array(held.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(found, ["word", "count"])


def count_pairs(texts: DataFrame, classed: list[str]) -> np.ndarray:
    """How often each classed word or rare word follows each classed word, as a matrix.

    Row and column 0 stand for the text's end, which is also the context of its
    first word; the last column stands for all rare words.
    """
    index = texts.sparkSession.sparkContext.broadcast({w.encode(): i + 1 for i, w in enumerate(classed)})
    size = len(classed) + 2

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = index.value
        for batch in batches:
            codes = np.concatenate([_pair_codes(known, size, words_of(text)) for text in batch["text"]] or [np.empty(0, int)])
            pairs, n = np.unique(codes, return_counts=True)
            yield pd.DataFrame({"pair": pairs.astype(np.int32), "count": n})

    parts = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(counted, "pair int, count long")
    matrix = np.zeros(size * size)
    found = parts.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()  # at most the words squared
    matrix[found["pair"].to_numpy()] = found["count"].to_numpy()
    return matrix.reshape(size, size)


def _contexts(nexts: np.ndarray, rare: int) -> np.ndarray:
    """The last token before each one that isn't rare; the start counts as an end (0)."""
    place = np.where(nexts == rare, -1, np.arange(len(nexts)))
    last = np.maximum.accumulate(place)[:-1]
    return np.concatenate([[0], np.where(last < 0, 0, nexts[last])])


def _pair_codes(known: dict[bytes, int], size: int, tokens: list[bytes]) -> np.ndarray:
    rare = size - 1
    nexts = np.array([known.get(w, rare) for w in tokens] + [0], np.int64)
    return _contexts(nexts, rare) * size + nexts


def _transitions(table: np.ndarray) -> np.ndarray:
    """Log10 of each class's chance after each other; contexts seen rarely lean on how frequent the classes are overall."""
    overall = (table.sum(0) + 1) / (table.sum() + len(table))
    return np.log10((table + 5 * overall) / (table.sum(1, keepdims=True) + 5))


def place_words(texts: DataFrame, known: dict[bytes, int], table: np.ndarray) -> DataFrame:
    """``word``, ``count`` and ``class`` of every word that isn't ``known``.

    ``table`` counts how often each class of the known words follows each other.
    A word joins the class with the highest likelihood between the known words
    right beside it; below :data:`CLASSED_COUNT` it gets the last class.
    """
    classes, rare = len(table), len(table) - 1
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[bytes, array] = defaultdict(lambda: array("H"))
        for batch in batches:
            for text in batch["text"]:
                tokens = words_of(text.as_py())
                codes = np.array([0, *[shared.value.get(w, rare) for w in tokens], 0], np.int64)
                others = np.flatnonzero(codes[1:-1] == rare)
                sides = codes[others] * classes + codes[others + 2]
                for i, side in zip(others.tolist(), sides.tolist(), strict=True):
                    held[tokens[i]].append(side)
                if len(held) > HELD_WORDS:
                    yield _sides(held)
                    held.clear()
        yield _sides(held)

    logs = _transitions(table)
    before, after = logs - np.log10((table.sum(0) + 1) / (table.sum() + classes)), logs.T.copy()
    before[rare] = after[rare] = 0  # a neighbour without a class says nothing
    fit = (before[:, None, :] + after[None, :, :]).reshape(classes * classes, classes)
    fit[:, [0, rare]] = -np.inf

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for parts in batch["sides"]:
                sides = np.frombuffer(b"".join(parts), np.uint16)
                if len(sides) < CLASSED_COUNT or rare < 2:
                    found.append((len(sides), rare))
                elif len(sides) < len(fit):
                    found.append((len(sides), int(fit[sides].sum(0).argmax())))
                else:
                    times = np.bincount(sides, minlength=len(fit))
                    found.append((len(sides), int((times[times > 0] @ fit[times > 0]).argmax())))
            yield pd.DataFrame({"word": batch["word"], "count": [n for n, _ in found], "class": [c for _, c in found]})

    parts = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(around, "word string, sides binary")
    return parts.groupBy("word").agg(F.collect_list("sides").alias("sides")).mapInPandas(chosen, "word string, count long, class int")


def _sides(held: dict[bytes, array]) -> pa.RecordBatch:
    found = [pa.array([w.decode() for w in held], pa.string()), pa.array([x.tobytes() for x in held.values()], pa.binary())]
    return pa.RecordBatch.from_arrays(found, ["word", "sides"])


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, passes: int = PASSES) -> np.ndarray:
    """Class of each word, from 0, given how often each word follows each other (square matrix).

    Words start in turn over the classes by rank. Each then moves to the class
    with the highest corpus likelihood, until a pass moves none.
    """
    n = len(pairs)
    member = np.arange(n) % classes
    one = np.eye(classes)[member]
    table = one.T @ pairs @ one
    for _ in range(passes):
        moved = 0
        for w in range(n):
            own, itself = member[w], pairs[w, w]
            after, before = np.bincount(member, pairs[w], classes), np.bincount(member, pairs[:, w], classes)
            after[own] -= itself
            before[own] -= itself
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= itself
            rows, columns, corner = table + after, table + before[:, None], np.diagonal(table)
            gain = (_xlogx(rows) - _xlogx(table)).sum(1) + (_xlogx(columns) - _xlogx(table)).sum(0)
            gain += _xlogx(corner + after + before + itself) - _xlogx(corner + after) - _xlogx(corner + before) + _xlogx(corner)
            for side, extra in ((table.sum(1), after.sum() + itself), (table.sum(0), before.sum() + itself)):
                gain -= _xlogx(side + extra) - _xlogx(side)
            best = int(gain.argmax())
            table[best] += after
            table[:, best] += before
            table[best, best] += itself
            moved += best != own
            member[w] = best
        if not moved:
            break
    return member


@dataclass
class Words:
    """Counts and classes of the training words; class 0 is the end and the last class all rare words."""

    lexicon: DataFrame  # word, count, class
    places: dict[bytes, int]  # of the most common words, in the next two
    kinds: np.ndarray
    counts: np.ndarray
    classes: int
    train_tokens: int
    distinct: int


@dataclass
class ClassModel:
    """Logs (base 10) of the model."""

    words: Words
    transitions: np.ndarray
    emissions: np.ndarray  # log of each class's total, the rare one smoothed


def learn_words(texts: DataFrame) -> Words:
    """The count and class of every word in all rows of ``text``."""
    spark = texts.sparkSession
    counts = written(count_words(texts), "word-counts")
    size = counts.agg(F.sum("count"), F.count(F.lit(1))).first()
    top = counts.where(F.col("word") != END).orderBy(F.desc("count"), "word").limit(CLASSED_WORDS).toArrow()
    classed = top["word"].to_pylist()
    pairs = count_pairs(texts, classed)
    member = np.concatenate([[0], 1 + exchange(pairs[1:-1, 1:-1])]) if classed else np.zeros(1, np.int64)
    classes = int(member.max()) + 2
    one = np.eye(classes)[np.append(member, classes - 1)]
    known = {word.encode(): int(member[i + 1]) for i, word in enumerate(classed)}
    placed = place_words(texts, known, one.T @ pairs @ one)
    first = list(zip([END, *classed], [int(pairs[:, 0].sum()), *top["count"].to_pylist()], member.tolist(), strict=True))
    lexicon = written(placed.union(spark.createDataFrame(first, placed.schema)), "word-classes")

    top = lexicon.where(F.col("word") != END).orderBy(F.desc("count"), "word").limit(COMMON_WORDS).toArrow()
    places = {word.encode(): i + 1 for i, word in enumerate(top["word"].to_pylist())}
    kinds, times = np.append([0], top["class"].to_numpy()), np.append([first[0][1]], top["count"].to_numpy())
    return Words(lexicon, places, kinds.astype(np.int64), times.astype(np.int64), classes, int(size[0] or 0), int(size[1]))


def learn_order(texts: DataFrame, words: Words) -> ClassModel:
    """The model of ``words`` whose classes follow each other as in the :func:`coded` training texts."""
    table = count_classes(texts, words.classes)
    totals = table.sum(0)
    rare_words = words.lexicon.where(F.col("class") == words.classes - 1).count()
    emissions = np.log10(np.maximum(totals, 1))
    emissions[-1] = np.log10(totals[-1] + 0.5 * (rare_words + 1))
    return ClassModel(words, _transitions(table), emissions)


def learn(texts: DataFrame) -> ClassModel:
    """The model of all rows of ``text``."""
    words = learn_words(texts)
    return learn_order(coded(texts.select("text"), words), words)


def coded(rows: DataFrame, words: Words) -> DataFrame:
    """``rows`` with the class of every token of their ``text`` in its place, and with the counts of its words.

    ``codes`` has a byte for each token and the end, :data:`OPEN` where the class
    is the next one of ``joined``. ``logs`` sums the logs of smoothed counts and
    ``shares`` those of the counts that the class model divides by class totals.
    """
    # At most COMMON_WORDS words; the last entries stand for a word that isn't among them.
    kinds, counts = np.append(words.kinds, OPEN), np.append(words.counts, 0)
    logs, rare = np.log10(counts + 0.5), words.classes - 1
    shares = np.where(kinds == rare, logs, np.log10(np.maximum(counts, 1)))
    logs[-1] = shares[-1] = 0
    shared = rows.sparkSession.sparkContext.broadcast((words.places, kinds.astype(np.uint8), counts > 0, logs, shares))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("text", F.col("text").cast("binary"))
    kept = [name for name in rows.columns if name != "text"]

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, kinds, known, logs, shares = shared.value
        for batch in batches:
            found = []
            for text in batch["text"]:
                tokens = words_of(text.as_py())
                own = np.array([places.get(w, -1) for w in tokens] + [0], np.int64)
                others = [tokens[i].decode() for i in np.flatnonzero(own < 0).tolist()]
                found.append((kinds[own].tobytes(), int(known[own].sum()), float(logs[own].sum()), float(shares[own].sum()), others))
            types = [pa.binary(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.string())]
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch[name] for name in kept] + columns, [*kept, "codes", "n_known", "logs", "shares", "others"])

    types = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in kept)
    parts = rows.mapInArrow(looked_up, f"{types}, codes binary, n_known long, logs double, shares double, others array<string>")
    parts = written(parts, "text-classes")
    others = parts.select("row", F.posexplode("others").alias("place", "word"))
    count, kind = F.coalesce("count", F.lit(0)), F.coalesce("class", F.lit(rare))
    found = others.join(words.lexicon, "word", "left").groupBy("row").agg(
        F.sum((count > 0).cast("long")).alias("known"),
        F.sum(F.log10(count + 0.5)).alias("more_logs"),
        F.sum(F.log10(F.when(kind == rare, count + 0.5).otherwise(count))).alias("more_shares"),
        F.transform(F.sort_array(F.collect_list(F.struct("place", kind.alias("class"))))["class"], lambda c: c.cast("tinyint")).alias("joined"),
    )
    more = lambda name, extra: (F.col(name) + F.coalesce(extra, F.lit(0))).alias(name)
    return parts.join(found, "row", "left").select(
        *[name for name in kept if name != "row"], "codes", "joined", more("n_known", "known"), more("logs", "more_logs"), more("shares", "more_shares"),
    )


def _classes_of(codes: bytes, joined: np.ndarray | None) -> np.ndarray:
    own = np.frombuffer(codes, np.uint8).astype(np.int64)
    if joined is not None:
        own[own == OPEN] = joined
    return own


def count_classes(texts: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other in coded texts, as a matrix."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(classes * classes, np.int64)
        for batch in batches:
            for codes, joined in zip(batch["codes"], batch["joined"], strict=True):
                own = _classes_of(codes, joined)
                table += np.bincount(_contexts(own, classes - 1) * classes + own, minlength=len(table))
        yield pd.DataFrame({"pair": np.flatnonzero(table), "count": table[table > 0]})

    table = np.zeros(classes * classes)
    found = texts.select("codes", "joined").mapInPandas(counted, "pair int, count long").groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    table[found["pair"].to_numpy()] = found["count"].to_numpy()
    return table.reshape(classes, classes)


def _scores(texts: DataFrame, model: ClassModel) -> DataFrame:
    """Scores of :func:`coded` texts under the model; see :func:`score`."""
    transitions, emissions = model.transitions, model.emissions

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for codes, joined in zip(batch["codes"].to_pylist(), batch["joined"], strict=True):
                own = _classes_of(codes, joined.values.to_numpy() if joined.is_valid else None)
                found.append(float(transitions[_contexts(own, len(emissions) - 1), own].sum() - emissions[own].sum()))
                sizes.append(len(codes))
            score = batch["shares"].to_numpy() + np.array(found, float)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), batch["n_known"], batch["logs"], pa.array(score)], ["id", "n_tokens", "n_known", "logs", "score"]
            )

    words = model.words
    per_token = float(np.log10(words.train_tokens + 0.5 * (words.distinct + 1)))
    texts = texts.select("id", "codes", "joined", "n_known", "logs", "shares")
    found = texts.mapInArrow(scored, f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, logs double, score double")
    return found.select(
        "id", "n_tokens", "n_known", F.lit(words.train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * per_token).alias("base_score"), "score",
    )


def score(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text with its end under the
    class model and ``base_score`` that under smoothed word frequencies. A null
    or empty text is only an end. Rows that repeat an id are scored each by
    itself. If nothing was learned, every word is unknown. An empty table gives
    no rows. Other columns are not read.
    """
    texts = coded(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), model.words)
    return _scores(texts, model).withColumnRenamed("id", id_col)


def learn_and_score(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`score` of all ``docs`` under a model of those where ``training`` is true.

    Gives what :func:`learn` and :func:`score` give, but looks up every text only once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), training.alias("training"))
    words = learn_words(rows.where("training").select("text"))
    texts = written(coded(rows, words), "coded-texts")
    return _scores(texts, learn_order(texts.where("training"), words)).withColumnRenamed("id", id_col)
