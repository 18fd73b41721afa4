"""Removal of long byte strings that occur more than once in a corpus.

Suffixes are ordered only as far as the length that counts as a repeat, most
significant digit first. The first digit of a suffix is the 100-byte string with
the smallest hash among those in its first 200 bytes: equal suffixes share it, and
neighbouring suffixes mostly do, so they are sorted as one run. Runs alone with
their digit leave; equal runs are repeated as they stand. The second digit, all 200
bytes, is sorted only for runs that share the first one but differ. Strings are
compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.frames import blocks_of, written
from cloudspend.llm.hashing import mixed

#: Length of the first digit in bytes, and that from which a repeated string is removed: two digits.
DIGIT = 100
REPEAT = 2 * DIGIT

#: Bytes of the texts that are sorted together, and of the part of them that is hashed
#: at once, whose arrays fit a processor's cache.
CHUNK, SLICE = 1_000_000, 65_536

#: Bytes of the corpus for which one task sorts the digits.
SORTED = 50_000_000

#: What the first digit says about a run: alone, repeated, repeated and to be compared, or open.
ALONE, REPEATED, COMPARED, OPEN = range(4)

_BYTES = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of each string whose two parts have the given hashes."""
    return mixed(first * np.uint64(0x2545F4914F6CDD1D) + second)


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the string of ``length`` bytes that starts at each byte, by doubling."""
    power, step, out, covered = _BYTES[data], 1, None, 0
    while step <= length:
        if length & step:
            part = power[covered:]
            out = part if out is None else _joined(out[: len(part)], part[: len(out)])
            covered += step
        if 2 * step <= length:
            power = _joined(power[:-step], power[step:])
        step *= 2
    return out


def _of_neighbours(choose: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """Smallest or largest of each ``width`` neighbours, as ``choose`` is the minimum or the maximum."""
    step = 1
    while 2 * step <= width:
        x, step = choose(x[:-step], x[step:]), 2 * step
    return choose(x[: len(x) - (width - step)], x[width - step :]) if width > step else x


class Chunk:
    """Some whole texts and the runs of suffixes in them."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        data = np.frombuffer(b"".join(texts), np.uint8)
        lengths = [len(t) for t in texts]
        text_of, end_of = np.repeat(np.arange(len(texts)), lengths), np.repeat(np.cumsum(lengths), lengths)
        starts, hashes, runs, digits, sums, twice = [], [], [], [], [], []
        for first in range(0, len(data), SLICE):
            part = data[first : first + SLICE + REPEAT - 1]
            if len(part) < REPEAT:
                break
            grams = _hashes(part, DIGIT)
            whole = _joined(grams[:-DIGIT], grams[DIGIT:])
            reach = REPEAT - DIGIT + 1
            least = _of_neighbours(np.minimum, grams, reach)
            at = np.arange(first, first + len(whole))
            text = text_of[first : first + len(whole)]
            inside = np.flatnonzero(at + REPEAT <= end_of[first : first + len(whole)])
            if not len(inside):
                continue
            padded = np.concatenate([np.zeros(reach - 1, np.uint64), least, np.zeros(reach - 1, np.uint64)])
            chosen = _of_neighbours(np.maximum, padded, reach) == grams  # the first digit of some suffix
            least, whole, at, text = least[inside], whole[inside], at[inside], text[inside]
            new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])])
            first_digit, fresh = least[new], np.zeros(len(at), np.int64)
            fresh[new] = 1
            starts.append(at)
            hashes.append(whole)
            runs.append(fresh)
            digits.append(mixed(first_digit))  # smallest hashes are small numbers; these are even
            sums.append(np.add.reduceat(mixed(whole), new) + np.diff(np.r_[new, len(at)]).astype(np.uint64))
            # A first digit that comes twice within reach can repeat a suffix inside one run.
            here = np.flatnonzero(chosen)
            close = (grams[here[1:]] == grams[here[:-1]]) & (np.diff(here) <= REPEAT)
            twice.append(np.isin(first_digit, grams[here[1:]][close]))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
        self.starts = join(starts, np.int64)
        self.hashes = join(hashes, np.uint64)
        self.run = np.cumsum(join(runs, np.int64)) - 1
        self.digit, self.sum, self.twice = join(digits, np.uint64), join(sums, np.uint64), join(twice, bool)

    def run_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (first digit, run, may repeat within) with their counts, and each run's place among them."""
        table = np.rec.fromarrays([self.digit, self.sum, self.twice.astype(np.uint64)], names="digit,sum,twice")
        order = np.lexsort((self.twice, self.sum, self.digit))
        ordered = table[order]
        new = np.r_[True, ordered[1:] != ordered[:-1]] if len(order) else np.empty(0, bool)
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        keys = ordered[new]
        counts = np.bincount(place, minlength=len(keys)).astype(np.uint64)
        return np.stack([keys["digit"], keys["sum"], keys["twice"], counts], 1) if len(keys) else np.empty((0, 4), np.uint64), place

    def suffix_keys(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes of the suffixes to compare, whether each comes twice here, and the place of every suffix."""
        chosen = states[self.run] >= COMPARED if len(self.run) else np.empty(0, bool)
        keys, place, counts = np.unique(self.hashes[chosen], return_inverse=True, return_counts=True)
        every = np.full(len(chosen), -1)
        every[chosen] = place
        return keys, counts > 1, every


def _parts(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Slices of sorted 64-bit ``keys`` by the part of the number range that they lie in."""
    if not len(keys):
        return
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    new = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    for start, end in zip(new, [*new[1:], len(part)], strict=True):
        yield int(part[start]), slice(start, end)


def _judged_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """State of each run of one part of the digits, for the chunks that hold it."""
    keys = [np.frombuffer(k, np.uint64).reshape(-1, 4) for k in rows["keys"]]
    table = np.concatenate(keys)
    order = np.lexsort((table[:, 1], table[:, 0]))
    digit, run, twice, count = table[order].T
    new_digit = np.r_[True, digit[1:] != digit[:-1]]
    new_run = new_digit | np.r_[True, run[1:] != run[:-1]]
    run_of, digit_of = np.cumsum(new_run) - 1, np.cumsum(new_digit) - 1
    copies = np.bincount(run_of, count)[run_of]
    mixed_digit = (np.bincount(digit_of, new_run)[digit_of] > 1) | (np.bincount(digit_of, twice)[digit_of] > 0)
    state = np.where(copies > 1, np.where(mixed_digit & new_run, COMPARED, REPEATED), np.where(mixed_digit, OPEN, ALONE))
    states = np.empty(len(order), np.uint8)
    states[order] = state
    ends = np.cumsum([len(k) for k in keys])
    return pd.DataFrame({"chunk": rows["chunk"], "part": rows["part"], "found": [s.tobytes() for s in np.split(states, ends[:-1])]})


def _judged_suffixes(rows: pd.DataFrame) -> pd.DataFrame:
    """Whether each suffix of one part of the hashes is repeated, for the chunks that hold it."""
    keys = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
    twice = [np.frombuffer(k, np.uint8) for k in rows["twice"]]
    _, place, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    repeated = (counts[place] > 1) | np.concatenate(twice).astype(bool)
    ends = np.cumsum([len(k) for k in keys])
    return pd.DataFrame({"chunk": rows["chunk"], "part": rows["part"], "found": [np.packbits(r).tobytes() for r in np.split(repeated, ends[:-1])]})


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with some texts each; the texts are compressed, since they are read three times."""
    for batch in batches:
        ids, texts = batch["id"], [text.as_py() or b"" for text in batch["text"]]
        start, size = 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= CHUNK or end == len(texts):
                joined, lengths = b"".join(texts[start:end]), [len(t) for t in texts[start:end]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[start:end].to_pylist()], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                        pa.array([pa.compress(joined, "zstd", asbytes=True)], pa.binary()),
                    ],
                    ["ids", "lengths", "content"],
                )
                start, size = end, 0


def _texts(lengths: list[int], content: bytes) -> list[bytes]:
    joined = pa.decompress(content, sum(lengths), "zstd", asbytes=True)
    ends = np.cumsum(lengths).tolist()
    return [joined[end - n : end] for n, end in zip(lengths, ends, strict=True)]


def _states(chunk: Chunk, found: list[dict] | None) -> np.ndarray:
    by_part = b"".join(f["found"] for f in sorted(found or [], key=lambda f: f["part"]))
    return np.frombuffer(by_part, np.uint8)[chunk.run_keys()[1]]


def _cleaned(text: bytes, covered: np.ndarray) -> tuple[int, int, bytes]:
    edges = np.diff(np.r_[False, covered, False].astype(np.int8))
    return int(covered.sum()), int((edges == 1).sum()), np.frombuffer(text, np.uint8)[~covered].tobytes()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    Every byte goes that lies in a 200-byte string which also starts anywhere
    else in the corpus, in the same document too; repeats may overlap and never
    cross documents. ``n_spans`` counts the runs of removed bytes and ``kept``
    holds the bytes that remain, in order. A null text counts as empty, and
    shorter texts stay whole. Repeated ids are separate documents. Ids are whole
    numbers. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    packed = rows.mapInArrow(_packed, "ids array<long>, lengths array<long>, content binary")
    chunks = written(packed.withColumn("chunk", F.monotonically_increasing_id()), "text-chunks")
    size = chunks.select(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    parts = blocks_of(size, SORTED) * 8
    tables = ["chunk long, part long, keys binary", "chunk long, part long, keys binary, twice binary", "chunk long, part long, found binary"]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys = Chunk(_texts(row["lengths"], row["content"])).run_keys()[0]
            found = [(part, keys[own].tobytes()) for part, own in _parts(keys[:, 0], parts)]
            yield _batch(row["chunk"], found, ["part", "keys"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            chunk = Chunk(_texts(row["lengths"], row["content"]))
            keys, twice, _ = chunk.suffix_keys(_states(chunk, row["runs"]))
            found = [(part, keys[own].tobytes(), twice[own].astype(np.uint8).tobytes()) for part, own in _parts(keys, parts)]
            yield _batch(row["chunk"], found, ["part", "keys", "twice"])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            chunk = Chunk(_texts(row["lengths"], row["content"]))
            states = _states(chunk, row["runs"])
            keys, _, place = chunk.suffix_keys(states)
            bits = {f["part"]: f["found"] for f in row["suffixes"] or []}
            own = [np.unpackbits(np.frombuffer(bits[p], np.uint8), count=s.stop - s.start) for p, s in _parts(keys, parts)]
            repeated = np.isin(states[chunk.run], (REPEATED, COMPARED)) if len(chunk.run) else np.empty(0, bool)
            if own:
                repeated |= (place >= 0) & np.concatenate(own).astype(bool)[place]
            change = np.zeros(sum(row["lengths"]) + 1, np.int32)
            change[chunk.starts[repeated]] = 1  # no two suffixes start at one byte
            change[chunk.starts[repeated] + REPEAT] -= 1
            covered = np.cumsum(change[:-1]) > 0
            ends = np.cumsum(row["lengths"])
            found = [_cleaned(t, covered[end - len(t) : end]) for t, end in zip(chunk.texts, ends, strict=True)]
            removed, spans, kept = zip(*found, strict=True)
            columns = [row["ids"], row["lengths"], removed, spans]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns] + [pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    def told(found: DataFrame, name: str) -> DataFrame:
        return found.groupBy("chunk").agg(F.collect_list(F.struct("part", "found")).alias(name))

    asked = chunks.select("chunk", "lengths", "content").mapInArrow(runs, tables[0])
    judged = written(told(asked.groupBy("part").applyInPandas(_judged_runs, tables[2]), "runs"), "run-states")
    open_runs = chunks.select("chunk", "lengths", "content").join(judged, "chunk").mapInArrow(suffixes, tables[1])
    compared = told(open_runs.groupBy("part").applyInPandas(_judged_suffixes, tables[2]), "suffixes")
    answers = written(judged.join(compared, "chunk", "left"), "suffix-states")
    result = chunks.join(answers, "chunk", "left").select("ids", "lengths", "content", "runs", "suffixes")
    return result.mapInArrow(cleaned, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def _batch(chunk: int, rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    kinds = [pa.int64()] + [pa.binary()] * (len(names) - 1)
    return pa.RecordBatch.from_arrays(
        [pa.array([chunk] * len(rows), pa.int64())] + [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["chunk", *names]
    )
