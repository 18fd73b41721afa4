"""A small template language for chat formats, compiled to Python closures.

A template is text with ``{{ value }}`` and the blocks ``{% if %}``, ``{% elif %}``,
``{% else %}``, ``{% for name in list %}`` and ``{% generation %}``, each ended by
``{% end... %}``. Text inside a generation block is what a model learns to write.
Values are names, fields of dictionaries (``turn.role``), strings, whole numbers,
``==``, ``!=``, ``and``, ``or``, ``not``, ``+`` for strings, parentheses and filters
(``text | trim``). Nothing else can be reached: a field is looked up in a dictionary
only, and no Python attribute, call or import exists. Parts without names are
worked out once, when the template is compiled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

_BLOCKS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:(?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[|.+()]))""")
_ESCAPES = {"\\n": "\n", "\\t": "\t", "\\\\": "\\", "\\'": "'", '\\"': '"'}
_WORDS = {"and", "or", "not", "in", "true", "false"}

Scope = dict[str, Any]
Value = Callable[[Scope], Any]


class TemplateError(ValueError):
    """A template that can't be compiled, or a value that it lacks."""


@dataclass
class Rendered:
    """Pieces of the output and the places, in code points, of generated text."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


# The syntax tree. Expressions: Constant, Name, Field, Filter, Binary, Not. Statements: Output, If, For, Generation.


@dataclass
class Constant:
    value: Any


@dataclass
class Name:
    name: str


@dataclass
class Field:
    of: Any
    name: str


@dataclass
class Filter:
    of: Any
    name: str


@dataclass
class Not:
    of: Any


@dataclass
class Binary:
    sign: str
    left: Any
    right: Any


@dataclass
class Output:
    value: Any


@dataclass
class If:
    condition: Any
    then: list
    otherwise: list


@dataclass
class For:
    name: str
    items: Any
    body: list


@dataclass
class Generation:
    body: list


def _text(value: Any) -> str:
    if isinstance(value, str):
        return value
    if isinstance(value, int) and not isinstance(value, bool):
        return str(value)
    raise TemplateError(f"can't write a {type(value).__name__}")


_SIGNS: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: _text(a) + _text(b),
}


class _Expression:
    """Parser of one expression; each level binds closer than the one before."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()

    def take(self, *texts: str) -> str | None:
        """The next token if it is one of ``texts``."""
        if self.tokens and self.tokens[0][0] in ("sign", "name") and self.tokens[0][1] in texts:
            return self.tokens.pop(0)[1]
        return None

    def name(self) -> str:
        if not self.tokens or self.tokens[0][0] != "name" or self.tokens[0][1] in _WORDS:
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)[1]

    def end(self, found: Any) -> Any:
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return found

    def value(self, level: int = 0) -> Any:
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if level == 2 and self.take("not"):
            return Not(self.value(2))
        if level == len(levels):
            return self.piped()
        left = self.value(level + 1)
        while sign := self.take(*levels[level]):
            left = Binary(sign, left, self.value(level + 1))
        return left

    def piped(self) -> Any:
        found = self.single()
        while sign := self.take(".", "|"):
            found = (Field if sign == "." else Filter)(found, self.name())
        return found

    def single(self) -> Any:
        if self.take("("):
            found = self.value()
            if not self.take(")"):
                raise TemplateError("a closing parenthesis is missing")
            return found
        for word, value in (("true", True), ("false", False)):
            if self.take(word):
                return Constant(value)
        kind, text = self.tokens[0] if self.tokens else (None, "")
        if kind in ("string", "number"):
            self.tokens.pop(0)
            return Constant(int(text) if kind == "number" else re.sub(r"\\.", lambda m: _ESCAPES.get(m[0], m[0]), text[1:-1], flags=re.DOTALL))
        return Name(self.name())


def parse(source: str) -> list:
    """The syntax tree of a template: a list of statements."""
    top: list = []
    body, at = top, 0
    opened: list[tuple[str, list, If | None]] = []  # word that ends the block, body around it, branch that may go on
    for found in _BLOCKS.finditer(source):
        if found.start() > at:
            body.append(Output(Constant(source[at : found.start()])))
        at = found.end()
        if found[2] is None:
            expression = _Expression(found[1])
            body.append(Output(expression.end(expression.value())))
            continue
        inside = _Expression(found[2])
        word = inside.take("if", "elif", "else", "for", "generation", "endif", "endfor", "endgeneration")
        if word == "for":
            name = inside.name()
            if not inside.take("in"):
                raise TemplateError("'in' is missing")
            body.append(For(name, inside.value(), []))
            opened.append(("endfor", body, None))
            body = body[-1].body
        elif word == "generation":
            body.append(Generation([]))
            opened.append(("endgeneration", body, None))
            body = body[-1].body
        elif word == "if":
            body.append(If(inside.value(), [], []))
            opened.append(("endif", body, body[-1]))
            body = body[-1].then
        elif word in ("elif", "else"):
            end, around, branch = opened.pop() if opened else ("", body, None)
            if branch is None:
                raise TemplateError(f"{word} without if")
            body, further = branch.otherwise, None
            if word == "elif":
                further = If(inside.value(), [], [])
                body.append(further)
                body = further.then
            opened.append((end, around, further))
        elif word and opened and opened[-1][0] == word:
            body = opened.pop()[1]
        else:
            raise TemplateError(f"unexpected block {found[0]!r}")
        inside.end(None)
    if opened:
        raise TemplateError(f"{opened[-1][0]} is missing")
    if at < len(source):
        top.append(Output(Constant(source[at:])))
    return top


def _folded_value(node: Any, filters: Mapping[str, Callable[[str], str]]) -> Any:
    match node:
        case Field():
            return Field(_folded_value(node.of, filters), node.name)
        case Filter():
            if node.name not in filters:
                raise TemplateError(f"no filter {node.name!r}")
            of = _folded_value(node.of, filters)
            return Constant(filters[node.name](_text(of.value))) if isinstance(of, Constant) else Filter(of, node.name)
        case Not():
            of = _folded_value(node.of, filters)
            return Constant(not of.value) if isinstance(of, Constant) else Not(of)
        case Binary():
            left, right = _folded_value(node.left, filters), _folded_value(node.right, filters)
            if isinstance(left, Constant) and node.sign in ("and", "or"):
                return right if bool(left.value) == (node.sign == "and") else left
            if isinstance(left, Constant) and isinstance(right, Constant):
                return Constant(_SIGNS[node.sign](left.value, right.value))
            return Binary(node.sign, left, right)
    return node


def fold(nodes: list, filters: Mapping[str, Callable[[str], str]]) -> list:
    """The tree with constant values worked out, decided branches chosen and neighbouring text joined."""
    folded: list = []
    for node in nodes:
        match node:
            case Output():
                value = _folded_value(node.value, filters)
                if isinstance(value, Constant):
                    text = _text(value.value)
                    if folded and isinstance(folded[-1], Output) and isinstance(folded[-1].value, Constant):
                        text = folded.pop().value.value + text
                    value = Constant(text)
                folded.append(Output(value))
            case If():
                condition = _folded_value(node.condition, filters)
                then, otherwise = fold(node.then, filters), fold(node.otherwise, filters)
                if isinstance(condition, Constant):
                    folded = fold(folded + (then if condition.value else otherwise), filters)
                else:
                    folded.append(If(condition, then, otherwise))
            case For():
                folded.append(For(node.name, _folded_value(node.items, filters), fold(node.body, filters)))
            case Generation():
                folded.append(Generation(fold(node.body, filters)))
    return folded


def _field(of: Any, name: str) -> Any:
    if not isinstance(of, dict) or name not in of:
        raise TemplateError(f"no field {name!r}")
    return of[name]


def _name(scope: Scope, name: str) -> Any:
    if name not in scope:
        raise TemplateError(f"no value {name!r}")
    return scope[name]


def _value(node: Any, filters: Mapping[str, Callable[[str], str]]) -> Value:
    match node:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return lambda scope: _name(scope, name)
        case Field(of, name):
            inner = _value(of, filters)
            return lambda scope: _field(inner(scope), name)
        case Filter(of, name):
            inner, work = _value(of, filters), filters[name]
            return lambda scope: work(_text(inner(scope)))
        case Not(of):
            inner = _value(of, filters)
            return lambda scope: not inner(scope)
    left, right = _value(node.left, filters), _value(node.right, filters)
    if node.sign == "and":
        return lambda scope: left(scope) and right(scope)
    if node.sign == "or":
        return lambda scope: left(scope) or right(scope)
    sign = _SIGNS[node.sign]
    return lambda scope: sign(left(scope), right(scope))


def _statement(node: Any, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Scope, Rendered], None]:
    match node:
        case Output(Constant(text)):
            return lambda scope, out: out.add(text)
        case Output(value):
            written = _value(value, filters)
            return lambda scope, out: out.add(_text(written(scope)))
        case If():
            condition, then, otherwise = _value(node.condition, filters), _body(node.then, filters), _body(node.otherwise, filters)
            return lambda scope, out: (then if condition(scope) else otherwise)(scope, out)
        case For():
            items, body, name = _value(node.items, filters), _body(node.body, filters), node.name

            def repeat(scope: Scope, out: Rendered) -> None:
                for item in items(scope):
                    body(scope | {name: item}, out)

            return repeat
    body = _body(node.body, filters)

    def generate(scope: Scope, out: Rendered) -> None:
        start = out.length
        body(scope, out)
        out.generated.append((start, out.length))

    return generate


def _body(nodes: list, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Scope, Rendered], None]:
    parts = [_statement(node, filters) for node in nodes]

    def run(scope: Scope, out: Rendered) -> None:
        for part in parts:
            part(scope, out)

    return run


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]] | None = None) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function that takes the template's names as arguments and returns the text and its generated spans.

    ``filters`` are the functions from text to text that the template may use.
    """
    filters = filters or {}
    run = _body(fold(parse(source), filters), filters)

    def render(**values: str | int | dict | Iterable) -> tuple[str, list[tuple[int, int]]]:
        out = Rendered()
        run(values, out)
        return "".join(out.pieces), out.generated

    return render
