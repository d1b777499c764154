"""A small sandboxed template language for conversations, compiled to closures.

    {{ expression }}                             text
    {% for message in messages %} {% endfor %}   loop
    {% if test %} {% elif test %} {% else %} {% endif %}
    {% generation %} {% endgeneration %}         text that a model learns to write

Expressions are strings, whole numbers, names, ``name.key``, ``==``, ``!=``,
``+``, ``and``, ``or``, ``not``, parentheses and ``value | filter``. A template sees only the
names it is given, reads only mapping keys, and calls only the given filters.

The template is parsed to a syntax tree, constant parts are folded, and each node
becomes a Python generator function. Loops pull one message at a time, so a long
conversation is never held as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

Piece = tuple[str, bool]
Scope = dict[str, object]


class TemplateError(ValueError):
    """The template is not valid; raised before anything is rendered."""


@dataclass
class Const:
    value: object


@dataclass
class Name:
    name: str


@dataclass
class Key:
    of: object
    key: str


@dataclass
class Filter:
    name: str
    of: object


@dataclass
class Operation:
    sign: str
    parts: list


@dataclass
class Text:
    value: object


@dataclass
class Loop:
    name: str
    items: object
    body: list


@dataclass
class Branch:
    cases: list = field(default_factory=list)


@dataclass
class Generation:
    body: list


_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|.()]))""")
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class _Expression:
    """Recursive descent over one expression's tokens."""

    def __init__(self, source: str) -> None:
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            if not (match := _TOKEN.match(source, at)):
                raise TemplateError(f"unreadable expression: {source[at:]!r}")
            self.tokens.append((match.lastindex, match[match.lastindex]))
            at = match.end()

    def parse(self) -> object:
        tree = self._any("or", lambda: self._any("and", self._negated))
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def _take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != 1 and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def _any(self, sign: str, part: Callable[[], object]) -> object:
        parts = [part()]
        while self._take(sign):
            parts.append(part())
        return parts[0] if len(parts) == 1 else Operation(sign, parts)

    def _negated(self) -> object:
        return Operation("not", [self._negated()]) if self._take("not") else self._compared()

    def _compared(self) -> object:
        left = self._any("+", self._filtered)
        sign = self._take("==", "!=")
        return Operation(sign, [left, self._any("+", self._filtered)]) if sign else left

    def _filtered(self) -> object:
        tree = self._atom()
        while sign := self._take("|", "."):
            if not self.tokens or self.tokens[0][0] != 3:
                raise TemplateError(f"a name must follow {sign!r}")
            name = self.tokens.pop(0)[1]
            tree = Filter(name, tree) if sign == "|" else Key(tree, name)
        return tree

    def _atom(self) -> object:
        if self._take("("):
            tree = self._any("or", lambda: self._any("and", self._negated))
            if not self._take(")"):
                raise TemplateError("a parenthesis is not closed")
            return tree
        if not self.tokens or self.tokens[0][0] == 4:
            raise TemplateError("an expression is not complete")
        kind, word = self.tokens.pop(0)
        if kind == 1:
            return Const(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), word[1:-1], flags=re.S))
        return Const(int(word)) if kind == 2 else Name(word)


def parse(source: str) -> list:
    """The syntax tree of a template."""
    root: list = []
    open_: list[tuple[str, object, list]] = [("", None, root)]
    at = 0
    for tag in _TAG.finditer(source):
        if tag.start() > at:
            open_[-1][2].append(Text(Const(source[at : tag.start()])))
        at = tag.end()
        if tag[1] is not None:
            open_[-1][2].append(Text(_Expression(tag[1]).parse()))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        kind, node, body = open_[-1]
        if word == "for" and (match := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
            node = Loop(match[1], _Expression(match[2]).parse(), [])
            body.append(node)
            open_.append(("for", node, node.body))
        elif word == "if":
            node = Branch([(_Expression(rest).parse(), [])])
            body.append(node)
            open_.append(("if", node, node.cases[-1][1]))
        elif word in ("elif", "else") and kind == "if":
            node.cases.append((_Expression(rest).parse() if word == "elif" else Const(True), []))
            open_[-1] = ("if", node, node.cases[-1][1])
        elif word == "generation":
            node = Generation([])
            body.append(node)
            open_.append(("generation", node, node.body))
        elif word == f"end{kind}" and kind:
            open_.pop()
        else:
            raise TemplateError(f"unexpected tag: {tag[0]}")
    if len(open_) > 1:
        raise TemplateError(f"{open_[-1][0]} is not closed")
    if at < len(source):
        root.append(Text(Const(source[at:])))
    return root


Filters = Mapping[str, Callable[[str], str]]


def _shown(value: object) -> str:
    return "" if value is None else str(value)


def _operate(sign: str, values: Iterator[object]) -> object:
    if sign == "or":
        return any(map(bool, values))
    if sign == "and":
        return all(map(bool, values))
    first = next(values)
    if sign == "not":
        return not first
    if sign == "+":
        return _shown(first) + "".join(map(_shown, values))
    return (first == next(values)) == (sign == "==")


def fold(node: object, filters: Filters) -> object:
    """An expression with its constant parts computed."""
    if isinstance(node, Filter):
        if node.name not in filters:
            raise TemplateError(f"unknown filter: {node.name}")
        of = fold(node.of, filters)
        return Const(filters[node.name](_shown(of.value))) if isinstance(of, Const) else Filter(node.name, of)
    if isinstance(node, Key):
        return Key(fold(node.of, filters), node.key)
    if isinstance(node, Operation):
        parts = [fold(part, filters) for part in node.parts]
        if all(isinstance(part, Const) for part in parts):
            return Const(_operate(node.sign, iter([part.value for part in parts])))
        return Operation(node.sign, parts)
    return node


def fold_body(body: list, filters: Filters) -> list:
    """A body with constants folded, neighbouring texts joined and dead branches gone."""
    out: list = []
    for node in body:
        new = [node]
        if isinstance(node, Text):
            new = [Text(fold(node.value, filters))]
        elif isinstance(node, Loop):
            new = [Loop(node.name, fold(node.items, filters), fold_body(node.body, filters))]
        elif isinstance(node, Generation):
            new = [Generation(fold_body(node.body, filters))]
        elif isinstance(node, Branch):
            cases = [(fold(test, filters), fold_body(inner, filters)) for test, inner in node.cases]
            cases = [case for case in cases if not (isinstance(case[0], Const) and not case[0].value)]
            certain = next((i for i, (test, _) in enumerate(cases) if isinstance(test, Const)), len(cases))
            cases = cases[: certain + 1]
            new = cases[0][1] if certain == 0 and cases else [Branch(cases)] if cases else []
        for item in new:
            last = out[-1] if out else None
            if all(isinstance(x, Text) and isinstance(x.value, Const) for x in (item, last)):
                out[-1] = Text(Const(_shown(last.value.value) + _shown(item.value.value)))
            else:
                out.append(item)
    return out


def _value(node: object, filters: Filters) -> Callable[[Scope], object]:
    if isinstance(node, Const):
        return lambda scope: node.value
    if isinstance(node, Name):
        return lambda scope: scope.get(node.name)
    if isinstance(node, Key):
        of = _value(node.of, filters)
        return lambda scope: found.get(node.key) if isinstance(found := of(scope), Mapping) else None
    if isinstance(node, Filter):
        of, call = _value(node.of, filters), filters[node.name]
        return lambda scope: call(_shown(of(scope)))
    parts = [_value(part, filters) for part in node.parts]
    return lambda scope: _operate(node.sign, (part(scope) for part in parts))


def _writer(node: object, filters: Filters) -> Callable[[Scope, bool], Iterator[Piece]]:
    if isinstance(node, Text):
        value = _value(node.value, filters)
        return lambda scope, learned: iter([(_shown(value(scope)), learned)])
    if isinstance(node, Branch):
        cases = [(_value(test, filters), _body(inner, filters)) for test, inner in node.cases]

        def branch(scope: Scope, learned: bool) -> Iterator[Piece]:
            for test, inner in cases:
                if test(scope):
                    return inner(scope, learned)
            return iter(())

        return branch
    inner = _body(node.body, filters)
    if isinstance(node, Generation):
        return lambda scope, learned: inner(scope, True)
    items = _value(node.items, filters)

    def loop(scope: Scope, learned: bool) -> Iterator[Piece]:
        for item in items(scope) or ():
            yield from inner({**scope, node.name: item}, learned)

    return loop


def _body(body: list, filters: Filters) -> Callable[[Scope, bool], Iterator[Piece]]:
    writers = [_writer(node, filters) for node in body]

    def write(scope: Scope, learned: bool) -> Iterator[Piece]:
        for writer in writers:
            yield from writer(scope, learned)

    return write


def compile_template(source: str, filters: Filters | None = None) -> Callable[[Iterable[Mapping]], Iterator[Piece]]:
    """A function from messages to the formatted text's pieces, each marked learned or not."""
    filters = dict(filters or {})
    write = _body(fold_body(parse(source), filters), filters)
    return lambda messages: write({"messages": messages}, False)
