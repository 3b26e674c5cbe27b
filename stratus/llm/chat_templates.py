"""A small, safe template language for chat formats.

``{{ value }}`` writes a value, ``{% for message in messages %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}`` steer, and what ``{% generation %}`` encloses is
what a model is trained to write. Values are strings, whole numbers, names, the
fields of a message or ``loop`` (first, last, index), joined by + == != and or
not, and passed through named filters by ``|``. Nothing else can be reached.

A template is parsed into a tree, parts that don't depend on the messages are
folded into text, and the rest becomes Python closures. Messages are read one by
one, so a conversation of any length is rendered in little memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

Scope = dict[str, Any]
Value = Callable[[Scope], Any]
Filters = dict[str, Callable[[str], str]]
Piece = tuple[str, bool]  # text, and whether the model is trained on it
Block = Callable[[Scope], Iterator[Piece]]

_PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[-+|.()\[\]]))""")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template isn't in the language above."""


class _Expression:
    """Parses one expression into ("const", value) or ("code", closure)."""

    def __init__(self, source: str, filters: Filters):
        self.filters, self.tokens, at = filters, [], 0
        source = source.strip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] != 1 and self.tokens[self.at][1] in wanted:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def whole(self) -> tuple[str, Any]:
        found = self.either()
        if self.at != len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return found

    def fold(self, make: Callable[..., Any], *parts: tuple[str, Any]) -> tuple[str, Any]:
        if all(kind == "const" for kind, _ in parts):
            return "const", make(*[value for _, value in parts])
        codes = [_code(p) for p in parts]
        return "code", lambda scope: make(*[c(scope) for c in codes])

    def either(self) -> tuple[str, Any]:
        left = self.both()
        while self.take("or"):
            left = self.fold(lambda a, b: a or b, left, self.both())
        return left

    def both(self) -> tuple[str, Any]:
        left = self.negated()
        while self.take("and"):
            left = self.fold(lambda a, b: a and b, left, self.negated())
        return left

    def negated(self) -> tuple[str, Any]:
        return self.fold(lambda a: not a, self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple[str, Any]:
        left = self.added()
        sign = self.take("==", "!=")
        return self.fold((lambda a, b: a == b) if sign == "==" else (lambda a, b: a != b), left, self.added()) if sign else left

    def added(self) -> tuple[str, Any]:
        left = self.filtered()
        while self.take("+"):
            left = self.fold(lambda a, b: a + b, left, self.filtered())
        return left

    def filtered(self) -> tuple[str, Any]:
        left = self.single()
        while self.take("|"):
            kind, name = self.tokens[self.at] if self.at < len(self.tokens) else (0, "")
            if kind != 3 or name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            self.at += 1
            left = self.fold(self.filters[name], left)
        return left

    def single(self) -> tuple[str, Any]:
        if self.take("("):
            found = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return found
        if self.at == len(self.tokens):
            raise TemplateError("missing value")
        kind, token = self.tokens[self.at]
        self.at += 1
        if kind == 1:
            return "const", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.DOTALL)
        if kind == 2:
            return "const", int(token)
        if kind != 3:
            raise TemplateError(f"unexpected {token!r}")
        keys = []
        while sign := self.take(".", "["):
            keys.append(self.single_key(sign))
        return "code", lambda scope: _look_up(scope, token, keys)

    def single_key(self, sign: str) -> str:
        kind, token = self.tokens[self.at] if self.at < len(self.tokens) else (0, "")
        self.at += 1
        if kind != (3 if sign == "." else 1) or (sign == "[" and not self.take("]")):
            raise TemplateError(f"unexpected {token!r}")
        return token if sign == "." else token[1:-1]


def _look_up(scope: Scope, name: str, keys: list[str]) -> Any:
    value = scope.get(name)
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _code(part: tuple[str, Any]) -> Value:
    kind, value = part
    return value if kind == "code" else lambda scope: value


def _written(value: Any) -> str:
    return "" if value is None else str(value)


class _Parser:
    def __init__(self, source: str, filters: Filters):
        self.parts, self.filters, self.at = [p for p in _PARTS.split(source) if p], filters, 0

    def expression(self, source: str) -> tuple[str, Any]:
        return _Expression(source, self.filters).whole()

    def block(self, *ends: str) -> tuple[Block, str]:
        """What comes up to one of the ``ends`` tags, and that tag's content."""
        nodes: list[str | Block] = []
        while self.at < len(self.parts):
            part = self.parts[self.at]
            self.at += 1
            if part.startswith("{{"):
                kind, value = self.expression(part[2:-2])
                nodes.append(_written(value) if kind == "const" else lambda scope, value=value: iter([(_written(value(scope)), False)]))
            elif part.startswith("{%"):
                tag = part[2:-2].strip()
                if tag.split(" ")[0] in ends:
                    return _sequence(nodes), tag
                nodes.append(self.tag(tag))
            else:
                nodes.append(part)
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return _sequence(nodes), ""

    def tag(self, tag: str) -> Block:
        if tag == "generation":
            body, _ = self.block("endgeneration")
            return lambda scope: ((text, True) for text, _ in body(scope))
        if loop := re.fullmatch(r"for (\w+) in messages", tag):
            body, _ = self.block("endfor")
            return lambda scope: _each(body, loop[1], scope)
        if tag.startswith("if "):
            return self.choice(tag[3:])
        raise TemplateError(f"unknown tag {tag!r}")

    def choice(self, condition: str) -> Block:
        kind, test = self.expression(condition)
        then, end = self.block("elif", "else", "endif")
        other: Block = lambda scope: iter(())
        if end.startswith("elif "):
            other = self.choice(end[5:])
        elif end == "else":
            other, _ = self.block("endif")
        if kind == "const":
            return then if test else other
        return lambda scope: then(scope) if test(scope) else other(scope)


def _sequence(nodes: list[str | Block]) -> Block:
    """One closure for a list of texts and closures; neighbouring texts are joined beforehand."""
    merged: list[str | Block] = []
    for node in nodes:
        if isinstance(node, str) and merged and isinstance(merged[-1], str):
            merged[-1] += node
        else:
            merged.append(node)

    def run(scope: Scope) -> Iterator[Piece]:
        for node in merged:
            if isinstance(node, str):
                yield node, False
            else:
                yield from node(scope)

    return run


def _each(body: Block, name: str, scope: Scope) -> Iterator[Piece]:
    messages, index = iter(scope["messages"]), 0
    message = next(messages, None)
    while message is not None:
        following = next(messages, None)
        index += 1
        yield from body(scope | {name: message, "loop": {"index": index, "first": index == 1, "last": following is None}})
        message = following


def compile_template(source: str, filters: Filters) -> Callable[[Iterable[dict[str, Any]]], Iterator[Piece]]:
    """A function from messages to the pieces of the formatted text."""
    block, _ = _Parser(source, filters).block()
    return lambda messages: (piece for piece in block({"messages": messages}) if piece[0])
