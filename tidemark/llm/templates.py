"""A small template language for chat formats, compiled to Python closures.

A template is text with ``{{ value }}`` and these statements::

    {% for item in list %} ... {% endfor %}
    {% if condition %} ... {% elif condition %} ... {% else %} ... {% endif %}
    {% set name = value %}
    {% generation %} ... {% endgeneration %}

Values are names, strings, whole numbers, ``true``, ``false``, ``none``, fields
(``a.b``, ``a['b']``, ``a[0]``), ``+``, ``==``, ``!=``, ``in``, ``not``, ``and``,
``or`` and filters (``text | trim``). Inside a loop, ``loop.first``, ``loop.last``
and ``loop.index0`` tell where it is. A ``-`` beside the percent sign of a
statement removes the white space on that side.

Templates are sandboxed: they see the variables given to them, the fields of
dictionaries and lists, and the filters that the caller names, and can call
nothing else. Text inside ``generation`` is marked, so that a training loss can
be limited to it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field


class TemplateError(ValueError):
    """The template can't be parsed, or asks for something that isn't there."""


@dataclass
class Rendered:
    """Text in pieces, its length so far and the marked spans in code points."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


# Syntax tree: values first, then statements.


@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A pure function of other values."""

    function: Callable
    values: tuple


@dataclass(frozen=True)
class Choice:
    """``and`` and ``or``: the second value counts only if the first asks for it."""

    stop_at: bool
    first: object
    second: object


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class For:
    name: str
    values: object
    body: tuple


@dataclass(frozen=True)
class If:
    condition: object
    body: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Set:
    name: str
    value: object


@dataclass(frozen=True)
class Generation:
    body: tuple


def _field(of: object, key: object) -> object:
    if isinstance(of, dict) and key in of:
        return of[key]
    if isinstance(of, (list, tuple)) and type(key) is int and -len(of) <= key < len(of):
        return of[key]
    raise TemplateError(f"no field {key!r}")


def _shown(value: object) -> str:
    return value if isinstance(value, str) else "" if value is None else str(value)


def _added(a: object, b: object) -> object:
    return a + b if type(a) is int and type(b) is int else _shown(a) + _shown(b)


BUILT_IN = {"trim": lambda v: _shown(v).strip(), "upper": lambda v: _shown(v).upper(), "lower": lambda v: _shown(v).lower(), "length": len}
_BLOCK = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"\s*(?:(\d+)|'((?:[^'\\]|\\.)*)'|\"((?:[^\"\\]|\\.)*)\"|([A-Za-z_]\w*)|(==|!=|[-+|.\[\]()=]))")
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_WORDS = {"true": True, "false": False, "none": None}


class _Values:
    """Parser of the values inside one pair of braces, by descending precedence."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.source, self.filters, self.tokens, at = source, filters, [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            number, single, double, word, sign = found.groups()
            quoted = single if single is not None else double
            if quoted is not None:
                self.tokens.append(("value", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), quoted, flags=re.S)))
            elif number:
                self.tokens.append(("value", int(number)))
            else:
                self.tokens.append(("word", word) if word else ("sign", sign))
            at = found.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        """The next token if it is one of these words or signs."""
        if self.at < len(self.tokens) and self.tokens[self.at][0] != "value" and self.tokens[self.at][1] in wanted:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def need(self, sign: str) -> None:
        if not self.take(sign):
            raise TemplateError(f"{sign!r} is missing in {self.source!r}")

    def name(self) -> str:
        if self.at == len(self.tokens) or self.tokens[self.at][0] != "word":
            raise TemplateError(f"a name is missing in {self.source!r}")
        self.at += 1
        return self.tokens[self.at - 1][1]

    def end(self) -> None:
        if self.at < len(self.tokens):
            raise TemplateError(f"{self.tokens[self.at][1]!r} is left over in {self.source!r}")

    def whole(self) -> object:
        value = self.either()
        self.end()
        return value

    def either(self) -> object:
        value = self.both()
        while self.take("or"):
            value = Choice(True, value, self.both())
        return value

    def both(self) -> object:
        value = self.negated()
        while self.take("and"):
            value = Choice(False, value, self.negated())
        return value

    def negated(self) -> object:
        if self.take("not"):
            return Apply(lambda v: not v, (self.negated(),))
        value = self.sum()
        while sign := self.take("==", "!=", "in"):
            compare = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: a in b}[sign]
            value = Apply(compare, (value, self.sum()))
        return value

    def sum(self) -> object:
        value = self.filtered()
        while self.take("+"):
            value = Apply(_added, (value, self.filtered()))
        return value

    def filtered(self) -> object:
        value = self.single()
        while sign := self.take(".", "[", "|"):
            if sign == "|":
                name = self.name()
                if name not in self.filters:
                    raise TemplateError(f"no filter {name!r}")
                value = Apply(self.filters[name], (value,))
            elif sign == ".":
                value = Apply(_field, (value, Const(self.name())))
            else:
                value = Apply(_field, (value, self.either()))
                self.need("]")
        return value

    def single(self) -> object:
        if self.take("("):
            value = self.either()
            self.need(")")
            return value
        if self.at == len(self.tokens) or self.tokens[self.at][0] == "sign":
            raise TemplateError(f"a value is missing in {self.source!r}")
        kind, value = self.tokens[self.at]
        self.at += 1
        return Const(value) if kind == "value" else Const(_WORDS[value]) if value in _WORDS else Name(value)


def parse(template: str, filters: dict[str, Callable] | None = None) -> tuple:
    """The statements of a template as a syntax tree."""
    filters = BUILT_IN | (filters or {})
    parts = _BLOCK.split(template)
    for i in range(1, len(parts), 2):
        if parts[i].startswith("{%-"):
            parts[i - 1] = parts[i - 1].rstrip()
        if parts[i].endswith("-%}"):
            parts[i + 1] = parts[i + 1].lstrip()
    at = 0

    def block(*ends: str) -> tuple[tuple, str, _Values | None]:
        """Statements up to one of the words ``ends``, that word, and what follows it."""
        nonlocal at
        out = []
        while at < len(parts):
            part, inside = parts[at], at % 2
            at += 1
            if not inside:
                out.append(Output(Const(part)))
                continue
            values = _Values(part[2:-2].removeprefix("-").removesuffix("-") if part[1] == "%" else part[2:-2], filters)
            if part[1] == "{":
                out.append(Output(values.whole()))
                continue
            word = values.name()
            if word in ends:
                return tuple(out), word, values
            out.append(statement(word, values))
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return tuple(out), "", None

    def branches(values: _Values) -> If:
        condition = values.whole()
        body, word, rest = block("elif", "else", "endif")
        if word == "elif":
            return If(condition, body, (branches(rest),))
        rest.end()
        return If(condition, body, closed("endif") if word == "else" else ())

    def closed(end: str) -> tuple:
        body, _, rest = block(end)
        rest.end()
        return body

    def statement(word: str, values: _Values) -> object:
        if word == "if":
            return branches(values)
        if word == "for":
            name = values.name()
            values.need("in")
            return For(name, values.whole(), closed("endfor"))
        if word == "set":
            name = values.name()
            values.need("=")
            return Set(name, values.whole())
        if word == "generation":
            values.end()
            return Generation(closed("endgeneration"))
        raise TemplateError(f"unknown statement {word!r}")

    return block()[0]


def fold(node: object) -> object:
    """The same value with everything computed that needs no variable."""
    if isinstance(node, Apply):
        values = tuple(map(fold, node.values))
        if all(isinstance(v, Const) for v in values):
            return Const(node.function(*(v.value for v in values)))
        return Apply(node.function, values)
    if isinstance(node, Choice):
        first, second = fold(node.first), fold(node.second)
        if isinstance(first, Const):
            return first if bool(first.value) == node.stop_at else second
        return Choice(node.stop_at, first, second)
    return node


def fold_block(nodes: tuple) -> tuple:
    """The same statements with constant text joined and settled branches chosen."""
    out: list = []

    def add(node: object) -> None:
        if isinstance(node, Output) and isinstance(node.value, Const):
            text = _shown(node.value.value)
            if out and isinstance(out[-1], Output) and isinstance(out[-1].value, Const):
                text = out.pop().value.value + text
            if text:
                out.append(Output(Const(text)))
        else:
            out.append(node)

    for node in nodes:
        if isinstance(node, Output):
            add(Output(fold(node.value)))
        elif isinstance(node, If):
            condition, body, otherwise = fold(node.condition), fold_block(node.body), fold_block(node.otherwise)
            if isinstance(condition, Const):
                for inner in body if condition.value else otherwise:
                    add(inner)
            else:
                add(If(condition, body, otherwise))
        elif isinstance(node, For):
            add(For(node.name, fold(node.values), fold_block(node.body)))
        elif isinstance(node, Set):
            add(Set(node.name, fold(node.value)))
        else:
            add(Generation(fold_block(node.body)))
    return tuple(out)


def _value(node: object) -> Callable[[dict], object]:
    if isinstance(node, Const):
        return lambda names, value=node.value: value
    if isinstance(node, Name):
        return lambda names, name=node.name: _field(names, name)
    if isinstance(node, Choice):
        first, second, stop_at = _value(node.first), _value(node.second), node.stop_at

        def choose(names: dict) -> object:
            value = first(names)
            return value if bool(value) == stop_at else second(names)

        return choose
    function, values = node.function, [_value(v) for v in node.values]
    if len(values) == 1:
        only = values[0]
        return lambda names: function(only(names))
    one, two = values
    return lambda names: function(one(names), two(names))


def _block(nodes: tuple) -> Callable[[dict, Rendered], None]:
    steps = [_statement(node) for node in nodes]

    def run(names: dict, out: Rendered) -> None:
        for step in steps:
            step(names, out)

    return steps[0] if len(steps) == 1 else run


def _statement(node: object) -> Callable[[dict, Rendered], None]:
    if isinstance(node, Output):
        value = _value(node.value)
        return lambda names, out: out.add(_shown(value(names)))
    if isinstance(node, Set):
        name, value = node.name, _value(node.value)
        return lambda names, out: names.__setitem__(name, value(names))
    if isinstance(node, If):
        condition, body, otherwise = _value(node.condition), _block(node.body), _block(node.otherwise)
        return lambda names, out: (body if condition(names) else otherwise)(names, out)
    body = _block(node.body)
    if isinstance(node, Generation):

        def mark(names: dict, out: Rendered) -> None:
            start = out.length
            body(names, out)
            out.spans.append((start, out.length))

        return mark
    name, values = node.name, _value(node.values)

    def repeat(names: dict, out: Rendered) -> None:
        items = values(names)
        if not isinstance(items, (list, tuple)):
            raise TemplateError(f"{type(items).__name__} is not a list")
        for i, item in enumerate(items):
            body({**names, name: item, "loop": {"index0": i, "first": i == 0, "last": i == len(items) - 1}}, out)

    return repeat


def compile_template(template: str, filters: dict[str, Callable] | None = None) -> Callable[[dict], Rendered]:
    """A function that renders the template with the variables given to it.
    Names that a loop body sets end with that pass of the loop."""
    run = _block(fold_block(parse(template, filters)))

    def render(names: dict) -> Rendered:
        out = Rendered()
        run(dict(names), out)
        return out

    return render
