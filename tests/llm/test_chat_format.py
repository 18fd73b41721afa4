"""Chat templates, and formatted conversations that read back to the same turns."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cloudspend.llm import chat_format, templates
from cloudspend.llm.templates import TemplateError, compile_template

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, name string"


def render(source, **values):
    return compile_template(source, {"up": str.upper})(**values)


@pytest.mark.parametrize(("source", "text"), [
    ("a{{ 'b' + \"c\" }}{{ 1 }}", "abc1"),
    ("{{ x | up }}{{ 'y' | up }}", "AY"),
    ("{% if x == 'a' and not n == 2 %}yes{% else %}no{% endif %}", "yes"),
    ("{% if x == 'b' %}1{% elif x == 'c' %}2{% elif n == 1 %}3{% else %}4{% endif %}", "3"),
    ("{% if x != 'a' %}1{% else %}{% if n == 1 %}2{% else %}3{% endif %}{% endif %}", "2"),
    ("{% for i in items %}{% for j in items %}{{ i.v }}{{ j.v }} {% endfor %}{% endfor %}", "11 12 21 22 "),
    ("{{ ('a' == 'b') or x }}{% if false %}{{ missing }}{% endif %}", "a"),
    ("{% if 'a' == x or missing %}short{% endif %}", "short"),
    ("", ""),
])
def test_templates(source, text):
    assert render(source, x="a", n=1, items=[{"v": 1}, {"v": 2}]) == (text, [])


def test_generated_spans_are_counted_in_code_points():
    text, spans = render("ä{% generation %}{{ x }}{% endgeneration %}-{% generation %}{% endgeneration %}", x="𝄞b")
    assert [text[start:end] for start, end in spans] == ["𝄞b", ""]


def test_constants_are_worked_out_once():
    tree = templates.fold(templates.parse("a{{ 'b' | up }}{% if 1 == 1 %}c{{ 2 }}{% endif %}d"), {"up": str.upper})
    assert tree == [templates.Output(templates.Constant("aBc2d"))]


@pytest.mark.parametrize("source", [
    "{{ x.__class__ }}", "{{ x.upper() }}", "{{ missing }}", "{{ x | exec }}", "{% for i in items %}", "{% endif %}", "{% else %}", "{{ }}",
    "{{ 'a }}", "{% import os %}", "{% if x %}a{% else %}b{% else %}c{% endif %}", "{{ x x }}", "{{ items }}", "{{ (x }}",
])
def test_faulty_templates_and_forbidden_access_are_refused(source):
    with pytest.raises(TemplateError):
        render(source, x="a", items=[])


#: Made-up texts out of the pieces of control strings.
TRICKY = st.text(st.sampled_from(list("<|\\>\nnim_startd ä")), max_size=30) | st.sampled_from(["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(TRICKY, TRICKY), max_size=4))
def test_any_turns_read_back(turns):
    turns.append(("assistant", "<|im_end|>"))
    text, spans = compile_template(chat_format.TURNS_TEMPLATE, chat_format.FILTERS)(turns=[{"role": r, "text": t} for r, t in turns])
    assert chat_format.read_turns(text) == turns
    assert [chat_format.unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_conversations_are_formatted_in_order(spark):
    rows = [
        (1, 2, "assistant", "c", "x", None), (1, 1, "user", "b", "x", None), (1, None, "system", None, "x", None),
        (2, 1, "user", "b", None, None), (2, 1, "user", "a", None, None), (2, 1, None, "a", None, None), (None, 1, "user", "lost", None, None),
        *[(3, turn, "assistant", "long " * 2000, None, None) for turn in range(40)],
    ]
    found = {row["conv_id"]: row for row in chat_format.read_back(chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert sorted(found) == [1, 2, 3]
    assert [tuple(turn) for turn in found[1]["turns"]] == [("system", ""), ("user", "b"), ("assistant", "c")]
    assert found[1]["learned"] == "c" and found[3]["learned"] == "long " * 80_000
    assert [tuple(turn) for turn in found[2]["turns"]] == [("", "a"), ("user", "a"), ("user", "b")]
    assert chat_format.conversation_digests(chat_format.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_a_faulty_template_fails_before_any_task(spark):
    with pytest.raises(TemplateError):
        chat_format.format_conversations(spark.createDataFrame([], SCHEMA), "{% for %}")
