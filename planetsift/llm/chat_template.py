"""Chat formatting with a small, sandboxed template language.

A template is parsed into a syntax tree, constant parts are folded, and every node
becomes a Python closure.  Templates see the values they are given and the named
filters, nothing else: no attributes of Python objects, no calls, no imports.

    {{ turn.text | escape }}               a value, through filters
    {% for turn in turns %}..{% endfor %}  with loop.first and loop.index
    {% if a == 'x' %}..{% elif b %}..{% else %}..{% endif %}
    {% generation %}..{% endgeneration %}  text that the model is trained on

Expressions have strings, names, ``==``, ``!=``, ``not``, ``and``, ``or``, ``+`` and
parentheses.

``escape`` puts a backslash before backslashes and control strings, so a text can't
end its own turn, and ``read_turns`` gets every role and text back.

Null roles and texts are empty; turns without a number come last and equal numbers
are ordered by role and text; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "### ", ": ", "</turn>"
TEMPLATE = (
    "{% for turn in turns %}### {{ turn.role | escape_role }}: "
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
_TEXT_CONTROLS = re.compile(r"\\|###|</turn>")
_ROLE_CONTROLS = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.S)
FILTERS: dict[str, Callable[[str], str]] = {
    "escape": lambda s: _TEXT_CONTROLS.sub(r"\\\g<0>", s),
    "escape_role": lambda s: _ROLE_CONTROLS.sub(r"\\\g<0>", s),
    "trim": str.strip,
    "upper": str.upper,
}
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([A-Za-z_][\w.]*)|(==|!=|[+|()]))")

Piece = tuple[str, bool]


class TemplateError(ValueError):
    pass


class _Expression:
    """Recursive descent from ``or`` down to single values.  Nodes are tuples."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append(m.group(1) or m.group(2) or m.group(3))
            at = m.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and (not wanted or self.tokens[self.at] in wanted):
            self.at += 1
            return self.tokens[self.at - 1]
        return None

    def whole(self):
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at]!r}")
        return node

    def either(self):
        node = self.both()
        while self.take("or"):
            node = ("or", node, self.both())
        return node

    def both(self):
        node = self.negated()
        while self.take("and"):
            node = ("and", node, self.negated())
        return node

    def negated(self):
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self):
        node = self.joined()
        while op := self.take("==", "!="):
            node = (op, node, self.joined())
        return node

    def joined(self):
        node = self.filtered()
        while self.take("+"):
            node = ("+", node, self.filtered())
        return node

    def filtered(self):
        token = self.take()
        if token == "(":
            node = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
        elif token and token[0] in "'\"":
            node = ("text", token[1:-1])
        elif token and (token[0].isalpha() or token[0] == "_"):
            node = ("name", *token.split("."))
        else:
            raise TemplateError("a value is missing")
        while self.take("|"):
            name = self.take()
            if name not in FILTERS:
                raise TemplateError(f"no such filter: {name}")
            node = ("filter", name, node)
        return node


_OPERATIONS = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: str(a) + str(b),
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


def _fold(node):
    """Constant parts of an expression become ``("text", value)``."""
    kind = node[0]
    if kind in ("text", "name"):
        return node
    if kind == "filter":
        inner = _fold(node[2])
        return ("text", FILTERS[node[1]](str(inner[1]))) if inner[0] == "text" else ("filter", node[1], inner)
    parts = [_fold(x) for x in node[1:]]
    if all(x[0] == "text" for x in parts):
        values = [x[1] for x in parts]
        return ("text", not values[0] if kind == "not" else _OPERATIONS[kind](*values))
    return (kind, *parts)


def _value(node) -> Callable[[dict], object]:
    kind = node[0]
    if kind == "text":
        return lambda scope, v=node[1]: v
    if kind == "name":

        def look_up(scope, path=node[1:]):
            for part in path:
                scope = scope.get(part, "") if isinstance(scope, dict) else ""
            return "" if scope is None else scope

        return look_up
    if kind == "filter":
        return lambda scope, f=FILTERS[node[1]], x=_value(node[2]): f(str(x(scope)))
    if kind == "not":
        return lambda scope, x=_value(node[1]): not x(scope)
    a, b = _value(node[1]), _value(node[2])
    if kind == "and":
        return lambda scope: a(scope) and b(scope)
    if kind == "or":
        return lambda scope: a(scope) or b(scope)
    return lambda scope, f=_OPERATIONS[kind]: f(a(scope), b(scope))


def parse(source: str) -> list:
    """The syntax tree of a template."""
    root: list = []
    stack: list[tuple[str, list]] = [("", root)]
    branches: list[list] = []
    at = 0

    def close(*kinds: str):
        if stack[-1][0] not in kinds:
            raise TemplateError(f"{kinds[0]} isn't open")
        return stack.pop()

    for tag in _TAG.finditer(source):
        if tag.start() > at:
            stack[-1][1].append(("text", source[at : tag.start()]))
        at = tag.end()
        if tag.group(1) is not None:
            stack[-1][1].append(("value", _fold(_Expression(tag.group(1)).whole())))
            continue
        word, _, rest = tag.group(2).strip().partition(" ")
        if word == "for":
            m = re.fullmatch(r"(\w+) in ([\w.]+)", rest.strip())
            if not m:
                raise TemplateError(f"not a loop: {rest}")
            body: list = []
            stack[-1][1].append(("for", m.group(1), ("name", *m.group(2).split(".")), body))
            stack.append(("for", body))
        elif word == "if":
            branches.append([])
            stack[-1][1].append(("if", branches[-1]))
            branches[-1].append((_fold(_Expression(rest).whole()), []))
            stack.append(("if", branches[-1][-1][1]))
        elif word in ("elif", "else"):
            close("if")
            branches[-1].append((_fold(_Expression(rest).whole()) if word == "elif" else ("text", True), []))
            stack.append(("if", branches[-1][-1][1]))
        elif word == "generation":
            body = []
            stack[-1][1].append(("generation", body))
            stack.append(("generation", body))
        elif word in ("endfor", "endif", "endgeneration"):
            close(word[3:])
            if word == "endif":
                branches.pop()
        else:
            raise TemplateError(f"no such tag: {word}")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]} isn't closed")
    if at < len(source):
        root.append(("text", source[at:]))
    return root


def _closure(nodes: list, trained: bool) -> Callable[[dict], Iterator[Piece]]:
    steps: list = []
    for node in nodes:
        if node[0] == "value" and node[1][0] == "text":
            node = ("text", str(node[1][1]))
        if node[0] == "text":
            if steps and isinstance(steps[-1], str):
                steps[-1] += node[1]
            else:
                steps.append(node[1])
        elif node[0] == "value":
            steps.append(lambda scope, x=_value(node[1]): iter([(str(x(scope)), trained)]))
        elif node[0] == "generation":
            steps.append(_closure(node[1], True))
        elif node[0] == "if":
            steps.append(_choice([(_value(c), _closure(body, trained)) for c, body in node[1]]))
        else:
            steps.append(_loop(node[1], _value(node[2]), _closure(node[3], trained)))

    def render(scope: dict) -> Iterator[Piece]:
        for step in steps:
            if isinstance(step, str):
                yield step, trained
            else:
                yield from step(scope)

    return render


def _choice(branches):
    def render(scope):
        for condition, body in branches:
            if condition(scope):
                yield from body(scope)
                return

    return render


def _loop(name, items, body):
    def render(scope):
        for i, item in enumerate(items(scope)):
            yield from body(scope | {name: item, "loop": {"first": i == 0, "index": i + 1}})

    return render


def compile_template(source: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from values to the text and the spans that are trained on."""
    render = _closure(parse(source), False)

    def run(values: dict) -> tuple[str, list[tuple[int, int]]]:
        parts, spans, at = [], [], 0
        for piece, trained in render(values):
            if trained and piece:
                spans.append((at, at + len(piece)))
            parts.append(piece)
            at += len(piece)
        return "".join(parts), spans

    return run


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation formatted with ``TEMPLATE``."""
    turns, at = [], 0
    while at < len(formatted):
        m = _TURN.match(formatted, at)
        if not m:
            raise ValueError(f"no turn at {at}")
        turns.append((unescape(m.group(1)), unescape(m.group(2))))
        at = m.end()
    return turns


def format_conversations(rows: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """(conv_id, formatted, trained) from rows (conv_id, turn, role, text);
    ``trained`` holds the start and end of each span under the loss mask."""
    parse(template)
    kind = rows.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", F.col("turn").asc_nulls_last(), "role", "text"]
    ordered = rows.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(*order)

    def read(batches):
        render = compile_template(template)
        turns = (t for b in batches for t in zip(b.column(0).to_pylist(), b.column(2).to_pylist(), b.column(3).to_pylist()))
        out = []
        for conv, own in groupby(turns, key=lambda t: t[0]):
            text, spans = render({"turns": ({"role": role or "", "text": text or ""} for _, role, text in own)})
            out.append({"conv_id": conv, "formatted": text, "trained": [{"start": a, "end": b} for a, b in spans]})
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("conv_id", _arrow(kind)), ("formatted", pa.string()), ("trained", spans)])
    return ordered.mapInArrow(read, f"conv_id {kind}, formatted string, trained array<struct<start: long, end: long>>")


def _arrow(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def conversation_digests(rows: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: the turns, and
    the text under the loss mask."""
    formatted = format_conversations(rows)
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches):
        import hashlib

        digest = lambda s: hashlib.sha256(s.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = read_turns(text)
                trained = "".join(unescape(text[s["start"] : s["end"]]) for s in row["trained"])
                all_turns = "".join(f"{role}\n{said}\n" for role, said in turns)
                out.append((row["conv_id"], len(turns), digest(all_turns), len(trained), digest(trained), len(text)))
            columns = [list(c) for c in zip(*out)] or [[]] * 6
            types = [_arrow(kind), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.mapInArrow(
        read,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
