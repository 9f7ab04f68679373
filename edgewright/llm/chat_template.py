"""Chat formatting with a small, sandboxed template language.

A template is text with ``{{ value }}``, ``{% for x in list %}``, ``{% if %}`` / ``{% else %}`` and
``{% generation %}``, each block closed by ``{% end... %}``. It is parsed into a tree, constant
parts are folded, and each node becomes a Python closure. What a generation block emits is the part
of the output that a model is trained on; its place is returned with the text.

Expressions are literals, names, fields, comparisons, ``and``, ``or``, ``not``, ``+`` and filters
(``text | escape``). They reach nothing but the values given to the template.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable
from dataclasses import dataclass, field

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_FOR = re.compile(r"for\s+([A-Za-z]\w*)\s+in\s+(.+)", re.DOTALL)
_COMPARE = {
    ast.Eq: lambda a, b: a == b, ast.NotEq: lambda a, b: a != b,
    ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b,
}


class TemplateError(ValueError):
    """The template has a tag or an expression that the language does not have."""


@dataclass
class Output:
    """Rendered pieces, their total length, and the spans of generated text."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


Render = Callable[[dict, Output], None]
Value = Callable[[dict], object]


@dataclass
class Constant:
    """A folded expression: callable like any other, with its value known beforehand."""

    value: object

    def __call__(self, names: dict) -> object:
        return self.value


def _expression(node: ast.AST, filters: dict[str, Callable]) -> Value:
    """Closure of an expression, or its value as a ``Constant`` when it depends on no name."""
    def fold(run: Value, *parts: Value) -> Value:
        return Constant(run({})) if all(isinstance(part, Constant) for part in parts) else run

    match node:
        case ast.Constant(value=str() | int() | bool() | None as value):
            return Constant(value)
        case ast.Name(id=name):
            return lambda names: names.get(name)
        case ast.Attribute(value=owner, attr=key) | ast.Subscript(value=owner, slice=ast.Constant(value=key)):
            of = _expression(owner, filters)
            return lambda names: (of(names) or {}).get(key)
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
            value, run = _expression(left, filters), filters[name]
            return fold(lambda names: run(value(names)), value)
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            a, b = _expression(left, filters), _expression(right, filters)
            return fold(lambda names: a(names) + b(names), a, b)
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            value = _expression(operand, filters)
            return fold(lambda names: not value(names), value)
        case ast.BoolOp(op=kind, values=[first, *rest]):
            a = _expression(first, filters)
            b = _expression(rest[0] if len(rest) == 1 else ast.BoolOp(kind, rest), filters)
            if isinstance(kind, ast.And):
                return fold(lambda names: a(names) and b(names), a, b)
            return fold(lambda names: a(names) or b(names), a, b)
        case ast.Compare(left=left, ops=[kind], comparators=[right]) if type(kind) in _COMPARE:
            a, b, run = _expression(left, filters), _expression(right, filters), _COMPARE[type(kind)]
            return fold(lambda names: run(a(names), b(names)), a, b)
    raise TemplateError(f"not allowed in an expression: {ast.unparse(node)}")


def _parse(source: str, filters: dict[str, Callable]) -> Value:
    try:
        return _expression(ast.parse(source.strip(), mode="eval").body, filters)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source.strip()}") from error


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _tree(tokens: list[str], filters: dict[str, Callable], block: str = "") -> tuple[list[tuple], str]:
    """Nodes up to the tag that ends the block, and that tag. Consumes the tokens, last first."""
    nodes: list[tuple] = []

    def add_text(text: str) -> None:
        if nodes and nodes[-1][0] == "text":
            nodes[-1] = ("text", nodes[-1][1] + text)
        elif text:
            nodes.append(("text", text))

    while tokens:
        token = tokens.pop()
        if token.startswith("{{"):
            value = _parse(token[2:-2], filters)
            if isinstance(value, Constant):
                add_text(_text(value.value))
            else:
                nodes.append(("value", value))
        elif not token.startswith("{%"):
            add_text(token)
        else:
            tag = token[2:-2].strip()
            if block and tag in (f"end{block}", "else" if block == "if" else f"end{block}"):
                return nodes, tag
            if loop := _FOR.fullmatch(tag):
                body, _ = _tree(tokens, filters, "for")
                nodes.append(("for", loop[1], _parse(loop[2], filters), body))
            elif tag.startswith("if "):
                test = _parse(tag[3:], filters)
                yes, end = _tree(tokens, filters, "if")
                no = _tree(tokens, filters, "if")[0] if end == "else" else []
                if isinstance(test, Constant):
                    nodes += yes if test.value else no
                else:
                    nodes.append(("if", test, yes, no))
            elif tag == "generation":
                nodes.append(("generation", _tree(tokens, filters, "generation")[0]))
            else:
                raise TemplateError(f"unknown or misplaced tag: {tag}")
    if block:
        raise TemplateError(f"{block} is not closed")
    return nodes, ""


def _closure(node: tuple) -> Render:
    match node:
        case "text", text:
            return lambda names, out: out.add(text)
        case "value", value:
            return lambda names, out: out.add(_text(value(names)))
        case "for", name, items, body:
            run = _sequence(body)

            def loop(names: dict, out: Output) -> None:
                for item in items(names) or ():
                    run({**names, name: item}, out)
            return loop
        case "if", test, yes, no:
            run_yes, run_no = _sequence(yes), _sequence(no)
            return lambda names, out: (run_yes if test(names) else run_no)(names, out)
        case "generation", body:
            run_body = _sequence(body)

            def mark(names: dict, out: Output) -> None:
                start = out.length
                run_body(names, out)
                out.spans.append((start, out.length))
            return mark
    raise TemplateError(f"unknown node: {node[0]}")


def _sequence(nodes: list[tuple]) -> Render:
    steps = [_closure(node) for node in nodes]

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)
    return run


def compile_template(source: str, filters: dict[str, Callable]) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function from the template's values to the text and the spans of generated text in it."""
    render = _sequence(_tree(_TAG.split(source)[::-1], filters)[0])

    def run(**names: object) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        render(names, out)
        return "".join(out.pieces), out.spans
    return run
