"""Byte-level BPE encoding and decoding with the tiktoken library and a rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The split pattern that goes with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The characters that the split pattern takes as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0                　"

#: Parts of a text that can be encoded alone. Where white space follows a visible
#: character, every match of the split pattern ends, and none looks further back.
_PARTS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

#: The split pattern's search through white space takes stack in step with its length,
#: so a run from this length on is given to the tokeniser as the one match it is.
LONG_GAP = 1000

#: Texts of up to so many characters are given to the tokeniser whole, longer ones in parts.
WHOLE_CHARS = 100_000

#: Rows whose ids a task holds at once.
ROWS_AT_ONCE = 200


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """Content of a rank file: base64 token and rank on each line.

    A vocabulary has a fixed size whatever the corpus. Spark reads the file, so
    it may lie in any store that the session can open.
    """
    rows = spark.read.format("binaryFile").load(path).select("content").collect()
    return bytes(rows[0]["content"])


class Tokenizer:
    """tiktoken over one rank file; texts of any length and content are encoded."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._ranks = vocabulary
        self._split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=self._ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text; the strings of special tokens are ordinary text."""
        if len(text) <= WHOLE_CHARS:
            return self._split.encode_ordinary(text)
        return [i for part in _PARTS.findall(text) for i in self._encode_part(part)]

    def _encode_part(self, part: str) -> list[int]:
        gap = len(part) - len(part.lstrip(WHITE_SPACE))
        if gap < LONG_GAP:
            return self._split.encode_ordinary(part)
        # The last character of the run belongs to the visible text after it, if there is any.
        cut = gap - (gap < len(part))
        return self._whole.encode_ordinary(part[:cut]) + self._split.encode_ordinary(part[cut:])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for, valid UTF-8 or not."""
        return self._split.decode_bytes(ids)


@lru_cache(maxsize=1)
def tokenizer(ranks: bytes) -> Tokenizer:
    """The tokeniser for a rank file's content, built once per process."""
    return Tokenizer(ranks)


def _lists(rows: list[list[int]]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.fromiter((i for row in rows for i in row), np.int32, int(ends[-1]))
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _mapped(docs: DataFrame, ranks: bytes, source: str, added: T.StructType, work: Callable[[Tokenizer, list], list[pa.Array]]) -> DataFrame:
    """``docs`` with the ``added`` columns, which ``work`` makes from ``source``, a few rows at a time."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = [name for name in docs.columns if name not in added.names]
    place = docs.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                columns = [part.column(i) for i, name in enumerate(part.schema.names) if name in kept]
                yield pa.RecordBatch.from_arrays(columns + work(own, part.column(place).to_pylist()), kept + added.names)

    return docs.mapInArrow(run, T.StructType([docs.schema[name] for name in kept] + added.fields))


def encode(docs: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in the column ``ids_col``.

    A null or empty text has no ids. All other columns stay, whatever their
    names; a column that is already called ``ids_col`` is replaced.
    """
    added = T.StructType().add(ids_col, T.ArrayType(T.IntegerType()))
    return _mapped(docs, ranks, text_col, added, lambda own, texts: [_lists([own.encode(text or "") for text in texts])])


def decode(docs: DataFrame, ranks: bytes, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each row's ids stand for in ``bytes_col``.

    Bytes are returned as they are, since a cut sequence of ids need not be
    valid UTF-8. Null and empty sequences give no bytes.
    """
    added = T.StructType().add(bytes_col, T.BinaryType())
    return _mapped(docs, ranks, ids_col, added, lambda own, rows: [pa.array([own.decode(ids or []) for ids in rows], pa.binary())])


def round_trip(docs: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the columns of :func:`encode` and :func:`decode`, made in one pass over the texts."""

    def both(own: Tokenizer, texts: list) -> list[pa.Array]:
        ids = [own.encode(text or "") for text in texts]
        return [_lists(ids), pa.array([own.decode(row) for row in ids], pa.binary())]

    added = T.StructType().add(ids_col, T.ArrayType(T.IntegerType())).add(bytes_col, T.BinaryType())
    return _mapped(docs, ranks, text_col, added, both)
