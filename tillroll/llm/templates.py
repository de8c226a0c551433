"""Compile text templates to Python closures.

A template is text with ``{{ value }}`` and these blocks::

    {% for turn in turns %} ... {% endfor %}      loop.index, loop.first and loop.last inside
    {% if value %} ... {% elif value %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}      marks what it writes

Values are names, 'text', numbers, ``turn.role``, ``==``, ``!=``, ``+``,
``not``, ``and``, ``or``, brackets, and filters behind ``|``.  Nothing else can
be reached: a dot looks up a key of the data and never a Python attribute, and
only the given filters can be called.  Parts without variables are worked out
when the template is compiled.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

_PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:('[^']*'|"[^"]*"|\d+)|(\w+|==|!=|[-+|.()])|(\S))""")
_WORDS = {"and", "or", "not", "in"}


class TemplateError(ValueError):
    """The template cannot be compiled."""


class Rendered(NamedTuple):
    """The text written, and the bounds (in characters) of what stands inside ``generation`` blocks."""

    text: str
    marked: list[tuple[int, int]]


class Literal(NamedTuple):
    value: object


class Name(NamedTuple):
    name: str


class Call(NamedTuple):
    function: Callable
    arguments: tuple


class Loop(NamedTuple):
    name: str
    over: object
    body: list


class Choice(NamedTuple):
    test: object
    yes: list
    no: list


class Marked(NamedTuple):
    body: list


def _call(function: Callable, *arguments):
    """A call, or its result if nothing in it varies."""
    known = all(isinstance(a, Literal) for a in arguments)
    return Literal(function(*(a.value for a in arguments))) if known else Call(function, arguments)


def _field(of, key: str):
    return of.get(key) if isinstance(of, dict) else None


def _text(value) -> str:
    return "" if value is None else str(value)


def _join(a, b):
    return a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b)


_COMPARE = {"==": operator.eq, "!=": operator.ne}


class _Expression:
    """Reads one expression; ``names`` are the variables it may use."""

    def __init__(self, source: str, names: frozenset[str], filters: Mapping[str, Callable]):
        self.source, self.names, self.filters = source, names, filters
        self.tokens = [m.groups() for m in _TOKENS.finditer(source)]

    def whole(self):
        found = self.either()
        if self.tokens:
            raise self.wrong()
        return found

    def wrong(self) -> TemplateError:
        return TemplateError(f"cannot read {self.source.strip()!r}")

    def accept(self, *wanted: str) -> str | None:
        return self.tokens.pop(0)[1] if self.tokens and self.tokens[0][1] in wanted else None

    def word(self) -> str:
        if not self.tokens or not (self.tokens[0][1] or "").isidentifier() or self.tokens[0][1] in _WORDS:
            raise self.wrong()
        return self.tokens.pop(0)[1]

    def either(self):
        found = self.both()
        while self.accept("or"):
            found = _call(lambda a, b: a or b, found, self.both())
        return found

    def both(self):
        found = self.negated()
        while self.accept("and"):
            found = _call(lambda a, b: a and b, found, self.negated())
        return found

    def negated(self):
        if self.accept("not"):
            return _call(operator.not_, self.negated())
        found = self.joined()
        while sign := self.accept("==", "!="):
            found = _call(_COMPARE[sign], found, self.joined())
        return found

    def joined(self):
        found = self.filtered()
        while self.accept("+"):
            found = _call(_join, found, self.filtered())
        return found

    def filtered(self):
        found = self.single()
        while sign := self.accept(".", "|"):
            word = self.word()
            if sign == ".":
                found = _call(_field, found, Literal(word))
            elif word in self.filters:
                found = _call(self.filters[word], _call(_text, found))
            else:
                raise TemplateError(f"no filter is called {word}")
        return found

    def single(self):
        if self.accept("("):
            found = self.either()
            if not self.accept(")"):
                raise self.wrong()
            return found
        if self.tokens and (constant := self.tokens[0][0]):
            self.tokens.pop(0)
            return Literal(int(constant) if constant.isdecimal() else constant[1:-1])
        if (name := self.word()) not in self.names:
            raise TemplateError(f"nothing is called {name}")
        return Name(name)


class _Template:
    """Reads the blocks of a template into a tree."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.parts, self.filters = _PARTS.split(source), filters

    def value(self, source: str, names: frozenset[str]):
        return _Expression(source, names, self.filters).whole()

    def body(self, names: frozenset[str], *ends: str) -> tuple[list, str]:
        """The nodes up to one of the block words ``ends``, and that block's text."""
        nodes: list = []
        while self.parts:
            part = self.parts.pop(0)
            if part.startswith("{%"):
                said = part[2:-2].strip()
                if said.split(" ")[0] in ends:
                    return nodes, said
                nodes += self.block(said, names)
            else:
                node = _call(_text, self.value(part[2:-2], names)) if part.startswith("{{") else Literal(part)
                if isinstance(node, Literal) and nodes and isinstance(nodes[-1], Literal):
                    node = Literal(nodes.pop().value + node.value)
                nodes.append(node)
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return nodes, ""

    def block(self, said: str, names: frozenset[str]) -> list:
        kind, _, rest = said.partition(" ")
        if kind == "for" and (named := re.fullmatch(r"\s*([^\W\d]\w*)\s+in\s(.*)", rest, re.DOTALL)):
            over = self.value(named[2], names)
            return [Loop(named[1], over, self.body(names | {named[1], "loop"}, "endfor")[0])]
        if kind == "generation" and not rest:
            return [Marked(self.body(names, "endgeneration")[0])]
        if kind in ("if", "elif"):
            test = self.value(rest, names)
            yes, end = self.body(names, "elif", "else", "endif")
            no = self.block(end, names) if end.startswith("elif") else self.body(names, "endif")[0] if end == "else" else []
            return [Choice(test, yes, no)] if isinstance(test, Call | Name) else yes if test.value else no
        raise TemplateError(f"cannot read {said!r}")


class _Page:
    """What has been written so far."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.marked: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _reader(node) -> Callable[[dict], object]:
    """A closure that gives the expression's value, given the variables."""
    match node:
        case Literal(value):
            return lambda names: value
        case Name(name):
            return lambda names: names[name]
        case Call(function, (one,)):
            read = _reader(one)
            return lambda names: function(read(names))
        case Call(function, (one, Literal(value))):
            read = _reader(one)
            return lambda names: function(read(names), value)
        case Call(function, (one, two)):
            first, second = _reader(one), _reader(two)
            return lambda names: function(first(names), second(names))


def _writer(nodes: list) -> Callable[[dict, _Page], None]:
    """A closure that writes the nodes to a page, given the variables."""
    steps = [_step(n) for n in nodes]

    def write(names: dict, page: _Page) -> None:
        for step in steps:
            step(names, page)

    return steps[0] if len(steps) == 1 else write


def _step(node) -> Callable[[dict, _Page], None]:
    match node:
        case Loop(name, over, body):
            read, write = _reader(over), _writer(body)

            def repeat(names: dict, page: _Page) -> None:
                items = read(names) or []
                for i, item in enumerate(items, 1):
                    write({**names, name: item, "loop": {"index": i, "first": i == 1, "last": i == len(items)}}, page)

            return repeat
        case Choice(test, yes, no):
            holds, then, other = _reader(test), _writer(yes), _writer(no)
            return lambda names, page: (then if holds(names) else other)(names, page)
        case Marked(body):
            write = _writer(body)

            def mark(names: dict, page: _Page) -> None:
                start = page.length
                write(names, page)
                page.marked.append((start, page.length))

            return mark
        case Literal(value):
            return lambda names, page: page.write(value)
        case _:
            read = _reader(node)
            return lambda names, page: page.write(read(names))


def compile_template(source: str, names: tuple[str, ...], filters: Mapping[str, Callable[[str], str]]) -> Callable[..., Rendered]:
    """A function that renders the template, taking the variables ``names`` as keyword arguments."""
    write = _writer(_Template(source, filters).body(frozenset(names))[0])

    def render(**given) -> Rendered:
        page = _Page()
        write(given, page)
        return Rendered("".join(page.pieces), page.marked)

    return render
