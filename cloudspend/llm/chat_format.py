"""Conversations as single texts for training, with the parts that a model learns to write.

Turns are marked by control strings. Where a role or text holds something that
looks like one, a backslash is put into it, so the formatted text can always be
split back into the very same turns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.conversations import TURN_ORDER, turn_rows
from cloudspend.llm.templates import compile_template

#: Every turn between control strings; a model learns the text of the assistant.
TURNS_TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | one_line | escape }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)

#: Conversations of one batch of results.
BATCH = 500

_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_TURN = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_MARKED = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    r"""``text`` without the start ``<|`` of a control string: it becomes ``<\|``, and ``<\|`` becomes ``<\\|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def one_line(text: str) -> str:
    """``text`` with its line ends written as a backslash and n."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def lines_again(text: str) -> str:
    """The text that :func:`one_line` was given."""
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "one_line": one_line}


def format_conversations(turns: DataFrame, template: str = TURNS_TEMPLATE) -> DataFrame:
    """One row per conversation in ``turns`` (conv_id, turn, role, text): conv_id, ``formatted`` and ``generated``.

    ``generated`` lists the spans (start, end, in code points) that the template
    marks for generation. The template sees ``turns``, each with a role and a text,
    and the filters of this module.

    Turns go by number, those without one first, equal numbers by role and text;
    repeated rows are repeated turns. A missing role or text is empty; a row
    without conversation id is left out; an empty table gives no rows. Turns
    stream through a task in order, and one conversation is held at a time.
    """
    compile_template(template, FILTERS)  # a faulty template fails here, not in a task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, FILTERS)
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True))
        done: list[tuple] = []
        for conv_id, own in groupby(rows, key=itemgetter(0)):
            text, spans = render(turns=[{"role": role, "text": text} for _, role, text in own])
            done.append((conv_id, text, [{"start": start, "end": end} for start, end in spans]))
            if len(done) == BATCH:
                yield _batch(done)
                done = []
        if done:
            yield _batch(done)

    def _batch(done: list[tuple]) -> pa.RecordBatch:
        ids, texts, spans = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(spans, _SPAN)], ["conv_id", "formatted", "generated"])

    order = [F.col(c).asc_nulls_first() for c in TURN_ORDER]
    ordered = turn_rows(turns).repartition("conv_id").sortWithinPartitions("conv_id", *order)
    return ordered.mapInArrow(run, "conv_id long, formatted string, generated array<struct<start: long, end: long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that :data:`TURNS_TEMPLATE` wrote."""
    return [(lines_again(unescape(role)), unescape(text)) for role, text in _MARKED.findall(formatted)]


def read_back(formatted: DataFrame) -> DataFrame:
    """Formatted conversations (see :data:`TURNS_TEMPLATE`) with their ``turns`` and what is ``learned``.

    ``turns`` are read from the text alone, ``learned`` joins the texts in the generated spans, all as they were before escaping.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned = [], []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["generated"].to_pylist(), strict=True):
                turns.append([{"role": role, "text": own} for role, own in read_turns(text)])
                learned.append("".join(unescape(text[span["start"] : span["end"]]) for span in spans))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(turns, _TURN), pa.array(learned, pa.string())], [*batch.schema.names, "turns", "learned"])

    shown = formatted.select("conv_id", "formatted", "generated")
    return shown.mapInArrow(run, "conv_id long, formatted string, generated array<struct<start: long, end: long>>, turns array<struct<role: string, text: string>>, learned string")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of what the formatted conversations say, read back from them."""
    whole = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read_back(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
