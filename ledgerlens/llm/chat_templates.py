"""A small template language for chat formats, compiled to Python closures.

Templates come from model publishers, so they are parsed and never evaluated as
Python. A template is text with

* ``{{ expression }}``, which writes a value;
* ``{% if e %} ... {% elif e %} ... {% else %} ... {% endif %}``;
* ``{% for name in e %} ... {% endfor %}``, with ``loop.index``, ``loop.first`` and ``loop.last``;
* ``{% generation %} ... {% endgeneration %}`` around what the model is to learn to write.

Expressions know string and number literals, names, ``a.field``, ``a['field']``,
``+``, ``==``, ``!=``, ``not``, ``and``, ``or``, brackets and the filters ``trim``, ``upper``,
``lower`` and ``escape``. Unknown names and fields are empty. Parts that don't depend on
the input are computed once, when the template is compiled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any


class TemplateError(ValueError):
    """The template isn't valid."""


@dataclass
class Rendered:
    """Pieces of output, and which of them the model learns to write."""

    pieces: list[str] = field(default_factory=list)
    learnt: list[bool] = field(default_factory=list)
    learning: bool = False

    def write(self, text: str) -> None:
        if text:
            self.pieces.append(text)
            self.learnt.append(self.learning)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def spans(self) -> list[tuple[int, int]]:
        """Learnt ranges of the text, one per learnt piece."""
        out, at = [], 0
        for piece, learnt in zip(self.pieces, self.learnt, strict=True):
            if learnt:
                out.append((at, at + len(piece)))
            at += len(piece)
        return out


Scope = dict[str, Any]
Filters = Mapping[str, Callable[[str], str]]


@dataclass(frozen=True)
class Node:
    """A node of the syntax tree: its kind, and its parts."""

    kind: str
    parts: tuple = ()


_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKENS = re.compile(r"""\s*(?:(?P<text>'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)"""
                     r"""|(?P<sign>==|!=|[+.|()\[\]]))""", re.S)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class _Expression:
    """Reads one expression by recursive descent."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        while source[at:].strip():
            token = _TOKENS.match(source, at)
            if not token:
                raise TemplateError(f"can't read {source[at:].strip()!r}")
            self.tokens.append((token.lastgroup, token[token.lastgroup]))
            at = token.end()
        self.at = 0

    def whole(self) -> Node:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r} in {self.source!r}")
        return node

    def take(self, *values: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] in ("name", "sign") and self.tokens[self.at][1] in values:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def need(self, kind: str, value: str | None = None) -> str:
        if self.at < len(self.tokens) and self.tokens[self.at][0] == kind and value in (None, self.tokens[self.at][1]):
            self.at += 1
            return self.tokens[self.at - 1][1]
        raise TemplateError(f"{value or kind} expected in {self.source!r}")

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", (node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.joined()
        while sign := self.take("==", "!="):
            node = Node(sign, (node, self.joined()))
        return node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("+", (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.value()
        while self.take("|"):
            node = Node("filter", (self.need("name"), node))
        return node

    def value(self) -> Node:
        if self.take("("):
            node = self.either()
            self.need("sign", ")")
        elif self.at < len(self.tokens) and self.tokens[self.at][0] in ("text", "number"):
            kind, token = self.tokens[self.at]
            self.at += 1
            node = Node("constant", (int(token) if kind == "number" else
                                     re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S),))
        else:
            node = Node("name", (self.need("name"),))
        while sign := self.take(".", "["):
            if sign == ".":
                node = Node("field", (node, Node("constant", (self.need("name"),))))
            else:
                node = Node("field", (node, self.either()))
                self.need("sign", "]")
        return node


def parse(template: str) -> Node:
    """Read a template into a syntax tree."""
    root: list[Node] = []
    stack: list[tuple[str, list]] = [("template", root)]
    at = 0

    def close(*kinds: str) -> list:
        if stack[-1][0] not in kinds:
            raise TemplateError(f"{{% end{kinds[0]} %}} without its beginning")
        return stack.pop()[1]

    for tag in _TAGS.finditer(template):
        body = stack[-1][1] if stack[-1][0] != "if" else stack[-1][1][-1][1]
        if tag.start() > at:
            body.append(Node("constant", (template[at:tag.start()],)))
        at = tag.end()
        if tag[1] is not None:
            body.append(_Expression(tag[1]).whole())
            continue
        word, _, rest = tag[2].strip(" -\n\t").partition(" ")
        if word == "if":
            stack.append(("if", [(_Expression(rest).whole(), [])]))
        elif word in ("elif", "else"):
            if stack[-1][0] != "if":
                raise TemplateError(f"{word} outside of an if")
            stack[-1][1].append((_Expression(rest).whole() if word == "elif" else Node("constant", (True,)), []))
        elif word == "for":
            name, _, source = rest.partition(" in ")
            if not name.strip().isidentifier() or not source.strip():
                raise TemplateError(f"can't read for {rest!r}")
            stack.append(("for", [Node("loop", (name.strip(), _Expression(source).whole()))]))
        elif word == "generation":
            stack.append(("generation", []))
        elif word in ("endif", "endfor", "endgeneration"):
            parts = close(word.removeprefix("end"))
            if word == "endif":
                node = Node("if", tuple((test, Node("all", tuple(inside))) for test, inside in parts))
            elif word == "endfor":
                node = Node("for", (*parts[0].parts, Node("all", tuple(parts[1:]))))
            else:
                node = Node("generation", (Node("all", tuple(parts)),))
            (stack[-1][1] if stack[-1][0] != "if" else stack[-1][1][-1][1]).append(node)
        else:
            raise TemplateError(f"unknown tag {word!r}")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]} isn't closed")
    if at < len(template):
        root.append(Node("constant", (template[at:],)))
    return Node("all", tuple(root))


def _as_text(value: Any) -> str:
    return "" if value is None else str(value)


_OPERATIONS: dict[str, Callable[..., Any]] = {
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else _as_text(a) + _as_text(b),
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "not": lambda a: not a,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b,
    "field": lambda a, b: a.get(b) if isinstance(a, Mapping) else None,
}


def fold(node: Node, filters: Filters) -> Node:
    """Compute what doesn't depend on the input, drop branches never taken and join neighbouring constants."""
    if node.kind in _OPERATIONS or node.kind == "filter":
        parts = tuple(fold(part, filters) if isinstance(part, Node) else part for part in node.parts)
        if node.kind == "filter" and parts[0] not in filters:
            raise TemplateError(f"unknown filter {parts[0]!r}")
        if all(not isinstance(part, Node) or part.kind == "constant" for part in parts):
            values = [part.parts[0] if isinstance(part, Node) else part for part in parts]
            value = filters[values[0]](_as_text(values[1])) if node.kind == "filter" else _OPERATIONS[node.kind](*values)
            return Node("constant", (value,))
        return Node(node.kind, parts)
    if node.kind == "all":
        out: list[Node] = []
        for part in (fold(part, filters) for part in node.parts):
            for inner in part.parts if part.kind == "all" else (part,):
                if inner.kind == "constant" and out and out[-1].kind == "constant":
                    inner = Node("constant", (_as_text(out.pop().parts[0]) + _as_text(inner.parts[0]),))
                out.append(inner)
        return Node("all", tuple(out))
    if node.kind == "if":
        branches = []
        for test, body in ((fold(test, filters), fold(body, filters)) for test, body in node.parts):
            if test.kind != "constant" or test.parts[0]:
                branches.append((test, body))
            if test.kind == "constant" and test.parts[0]:
                break
        if not branches or branches[0][0].kind == "constant":
            return branches[0][1] if branches else Node("all")
        return Node("if", tuple(branches))
    return Node(node.kind, tuple(fold(part, filters) if isinstance(part, Node) else part for part in node.parts))


def _value_of(node: Node, filters: Filters) -> Callable[[Scope], Any]:
    if node.kind == "constant":
        constant = node.parts[0]
        return lambda scope: constant
    if node.kind == "name":
        name = node.parts[0]
        return lambda scope: scope.get(name)
    if node.kind == "filter":
        change, inner = filters[node.parts[0]], _value_of(node.parts[1], filters)
        return lambda scope: change(_as_text(inner(scope)))
    operation, values = _OPERATIONS[node.kind], [_value_of(part, filters) for part in node.parts]
    if len(values) == 1:
        return lambda scope: operation(values[0](scope))
    return lambda scope: operation(values[0](scope), values[1](scope))


def _writer_of(node: Node, filters: Filters) -> Callable[[Scope, Rendered], None]:
    if node.kind == "all":
        writers = [_writer_of(part, filters) for part in node.parts]

        def write_all(scope: Scope, out: Rendered) -> None:
            for write in writers:
                write(scope, out)

        return write_all
    if node.kind == "if":
        branches = [(_value_of(test, filters), _writer_of(body, filters)) for test, body in node.parts]

        def write_branch(scope: Scope, out: Rendered) -> None:
            for test, write in branches:
                if test(scope):
                    write(scope, out)
                    return

        return write_branch
    if node.kind == "for":
        name, items, body = node.parts[0], _value_of(node.parts[1], filters), _writer_of(node.parts[2], filters)

        def write_each(scope: Scope, out: Rendered) -> None:
            values = items(scope) or ()
            for k, item in enumerate(values):
                body({**scope, name: item, "loop": {"index": k + 1, "first": k == 0, "last": k == len(values) - 1}}, out)

        return write_each
    if node.kind == "generation":
        body = _writer_of(node.parts[0], filters)

        def write_learnt(scope: Scope, out: Rendered) -> None:
            before, out.learning = out.learning, True
            body(scope, out)
            out.learning = before

        return write_learnt
    value = _value_of(node, filters)
    return lambda scope, out: out.write(_as_text(value(scope)))


def compile_template(template: str, escape: Callable[[str], str] = str) -> Callable[..., Rendered]:
    """Compile a template to a function of its variables. ``escape`` is what the filter of that name does."""
    filters: Filters = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "escape": escape}
    write = _writer_of(fold(parse(template), filters), filters)

    def render(**variables: Any) -> Rendered:
        out = Rendered()
        write(variables, out)
        return out

    return render
