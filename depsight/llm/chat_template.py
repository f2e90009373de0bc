"""A sandboxed template language for conversations, compiled to Python closures.

Templates hold text, ``{{ value }}``, ``{% for x in y %}``, ``{% if %}`` with
``elif`` and ``else``, and ``{% generation %}``, whose output is what a model
is trained on. Values are names, ``a.b`` or ``a['b']`` lookups in mappings,
strings, numbers, ``==``, ``!=``, ``+``, ``and``, ``or``, ``not`` and
``| filter``. Nothing else of Python can be reached from a template.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
LEXEME = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|(\w+)|(==|!=|[-+|.()\[\]]))")
ESCAPED = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """A template that does not parse, or a filter it names that does not exist."""


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator, lookup or filter on operands."""
    kind: str
    parts: tuple


@dataclass(frozen=True)
class Emit:
    value: Any


@dataclass(frozen=True)
class Loop:
    name: str
    values: Any
    body: tuple


@dataclass(frozen=True)
class Choice:
    """(condition, body) pairs; the first that holds is rendered."""
    arms: tuple


@dataclass(frozen=True)
class Trained:
    body: tuple


OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "not": lambda a: not a,
    "+": lambda a, b: a + b if isinstance(a, (int, float)) and isinstance(b, (int, float)) else f"{a}{b}",
    "get": lambda a, b: a.get(b, "") if isinstance(a, Mapping) else "",
}


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            if not (m := LEXEME.match(source, at)):
                raise TemplateError(f"unexpected {source[at:at + 10]!r} in {source!r}")
            self.tokens.append((m.lastindex, m.group(m.lastindex)))
            at = m.end()
        self.at = 0

    def peek(self) -> str | None:
        kind, text = self.tokens[self.at] if self.at < len(self.tokens) else (0, None)
        return text if kind in (3, 4) else None

    def take(self, wanted: str | None = None) -> tuple[int, str]:
        if self.at >= len(self.tokens) or wanted is not None and self.peek() != wanted:
            raise TemplateError(f"expected {wanted or 'a value'}")
        self.at += 1
        return self.tokens[self.at - 1]

    def whole(self):
        value = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return value

    def _chain(self, operators: tuple[str, ...], below: Callable):
        left = below()
        while (op := self.peek()) in operators:
            self.take()
            left = Apply(op, (left, below()))
        return left

    def either(self):
        return self._chain(("or",), lambda: self._chain(("and",), self.negated))

    def negated(self):
        if self.peek() == "not":
            self.take()
            return Apply("not", (self.negated(),))
        return self._chain(("==", "!="), lambda: self._chain(("+",), self.filtered))

    def filtered(self):
        value = self.value()
        while (op := self.peek()) in ("|", ".", "["):
            self.take()
            if op == "|":
                value = Apply("filter", (self.take()[1], value))
            elif op == ".":
                value = Apply("get", (value, Const(self.take()[1])))
            else:
                value = Apply("get", (value, self.either()))
                self.take("]")
        return value

    def value(self):
        kind, text = self.take()
        if kind == 1:
            return Const(re.sub(r"\\(.)", lambda m: ESCAPED.get(m[1], m[1]), text[1:-1], flags=re.S))
        if kind == 2:
            return Const(int(text))
        if text == "(":
            inner = self.either()
            self.take(")")
            return inner
        if kind == 3 and text not in ("and", "or", "not", "in"):
            return Name(text)
        raise TemplateError(f"unexpected {text!r}")


def parse(source: str) -> tuple:
    """The syntax tree of a template: a tuple of nodes."""
    pieces, at = [], 0
    for m in TAG.finditer(source):
        pieces += [("text", source[at:m.start()]), ("value", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    pieces.append(("text", source[at:]))
    feed = iter(pieces)

    def block(*ends: str) -> tuple[tuple, str]:
        nodes = []
        for kind, content in feed:
            word, _, rest = content.partition(" ") if kind == "tag" else ("", "", "")
            if kind == "text":
                nodes.append(Emit(Const(content)))
            elif kind == "value":
                nodes.append(Emit(_Expression(content).whole()))
            elif word in ends:
                return tuple(nodes), content
            elif word == "for":
                if not (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.S)):
                    raise TemplateError(f"cannot read {content!r}")
                nodes.append(Loop(m[1], _Expression(m[2]).whole(), block("endfor")[0]))
            elif word == "if":
                arms, condition = [], _Expression(rest).whole()
                while True:
                    body, end = block("elif", "else", "endif")
                    arms.append((condition, body))
                    if end == "endif":
                        break
                    condition = Const(True) if end == "else" else _Expression(end.partition(" ")[2]).whole()
                nodes.append(Choice(tuple(arms)))
            elif word == "generation":
                nodes.append(Trained(block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected {content!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return tuple(nodes), ""
    return block()[0]


def fold(node, filters: Mapping[str, Callable]):
    """The same tree with constant parts worked out and neighbouring text joined."""
    if isinstance(node, tuple):
        out = []
        for child in (fold(n, filters) for n in node):
            if isinstance(child, tuple):
                out.extend(child)
            elif isinstance(child, Emit) and isinstance(child.value, Const):
                text = str(child.value.value)
                if out and isinstance(out[-1], Emit) and isinstance(out[-1].value, Const):
                    text = out.pop().value.value + text
                if text:
                    out.append(Emit(Const(text)))
            else:
                out.append(child)
        return tuple(out)
    if isinstance(node, Emit):
        return Emit(fold(node.value, filters))
    if isinstance(node, Loop):
        return Loop(node.name, fold(node.values, filters), fold(node.body, filters))
    if isinstance(node, Trained):
        return Trained(fold(node.body, filters))
    if isinstance(node, Choice):
        arms = []
        for condition, body in ((fold(c, filters), fold(b, filters)) for c, b in node.arms):
            if isinstance(condition, Const) and not condition.value:
                continue
            arms.append((condition, body))
            if isinstance(condition, Const):
                break
        return () if not arms else arms[0][1] if isinstance(arms[0][0], Const) else Choice(tuple(arms))
    if isinstance(node, Apply):
        parts = tuple(p if isinstance(p, str) else fold(p, filters) for p in node.parts)
        if node.kind == "filter" and parts[0] not in filters:
            raise TemplateError(f"no filter {parts[0]!r}")
        made = Apply(node.kind, parts)
        fixed = all(isinstance(p, (str, Const)) for p in parts)
        return Const(_value(made, filters)({})) if fixed else made
    return node


def _value(node, filters: Mapping[str, Callable]) -> Callable[[dict], Any]:
    if isinstance(node, Const):
        return lambda env, value=node.value: value
    if isinstance(node, Name):
        return lambda env, name=node.name: env.get(name, "")
    if node.kind == "filter":
        return lambda env, f=filters[node.parts[0]], value=_value(node.parts[1], filters): f(value(env))
    parts = [_value(p, filters) for p in node.parts]
    if node.kind == "and":
        return lambda env: parts[0](env) and parts[1](env)
    if node.kind == "or":
        return lambda env: parts[0](env) or parts[1](env)
    apply = OPERATORS[node.kind]
    return lambda env: apply(*[p(env) for p in parts])


def _render(node, filters: Mapping[str, Callable], trained: bool) -> Callable[[dict], Iterator[tuple[str, bool]]]:
    if isinstance(node, tuple):
        steps = [_render(n, filters, trained) for n in node]

        def sequence(env):
            for step in steps:
                yield from step(env)
        return sequence
    if isinstance(node, Emit):
        value = _value(node.value, filters)

        def emit(env):
            yield str(value(env)), trained
        return emit
    if isinstance(node, Trained):
        return _render(node.body, filters, True)
    if isinstance(node, Choice):
        arms = [(_value(c, filters), _render(b, filters, trained)) for c, b in node.arms]

        def choose(env):
            for condition, body in arms:
                if condition(env):
                    yield from body(env)
                    return
        return choose
    values, body = _value(node.values, filters), _render(node.body, filters, trained)

    def loop(env):
        items = iter(values(env))
        after, index = next(items, loop), 0
        while after is not loop:
            item, after = after, next(items, loop)
            yield from body({**env, node.name: item, "loop": {"first": not index, "last": after is loop, "index": index + 1}})
            index += 1
    return loop


def compile_template(source: str, filters: Mapping[str, Callable] = {}) -> Callable[[Mapping[str, Any]], Iterable[tuple[str, bool]]]:
    """A function from variables to the rendered (text, is trained on) pieces, made one by one.

    A loop reads its values as it goes, so a conversation of any length is
    rendered in the memory of one turn.
    """
    run = _render(fold(parse(source), filters), filters, False)
    return lambda variables: run(dict(variables))
