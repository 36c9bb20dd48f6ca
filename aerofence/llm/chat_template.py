"""Chat formatting with compiled templates.

A template is text with ``{{ expression }}`` and ``{% statement %}``: for, if/elif/else and
generation, which marks what a model is trained to write. It is parsed into a syntax tree,
constant parts are folded, and the rest becomes Python closures that render a conversation.

Templates are sandboxed: expressions can look up names, keys and positions in the data,
compare, combine and apply the listed filters, and nothing else. They follow Python's
precedence, so a filter after ``|`` applies to the whole sum before it.
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofence.llm.common import text_slices

# Strings that tokenizers of chat models treat as control tokens.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
            "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>")

CHAT = """{% for m in messages %}<|turn|>{{ m.role | escape }}<|text|>{% if m.role == 'assistant' %}\
{% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text | escape }}{% endif %}<|end|>{% endfor %}"""
CHAT_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le,
            ast.Gt: operator.gt, ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}
_CONTROL_START = re.compile(f"(?=(?:{'|'.join(map(re.escape, CONTROLS))}))(.)", re.DOTALL)


def escape(text: str) -> str:
    """Break control strings inside a text with a backslash after their first character.

    Backslashes of the text itself are doubled, so that ``unescape`` gives the text back.
    """
    return _CONTROL_START.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\(\\?)", r"\1", text)


FILTERS: dict[str, Callable] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}


class TemplateError(ValueError):
    """A template that is malformed or uses what the sandbox does not offer."""


class _Constant:
    """An expression whose value is known when the template is compiled."""

    def __init__(self, value):
        self.value = value

    def __call__(self, data):
        return self.value


def _folded(function: Callable, *parts: Callable) -> Callable:
    """``function`` of the parts' values; computed now if all parts are constant."""
    if all(isinstance(p, _Constant) for p in parts):
        return _Constant(function(*[p.value for p in parts]))
    return lambda data: function(*[p(data) for p in parts])


def _look_up(value, key):
    if not isinstance(value, (dict, list, str)):
        raise TemplateError(f"{type(value).__name__} has no parts")
    return value.get(key) if isinstance(value, dict) else value[key]


def _expression(node: ast.AST) -> Callable:
    """The closure for an expression's syntax tree."""
    match node:
        case ast.Constant(value=str() | int() | float() | None as value):
            return _Constant(value)
        case ast.Name(id=name):
            return lambda data: data.get(name)
        case ast.Attribute(value=value, attr=name):
            return _folded(_look_up, _expression(value), _Constant(name))
        case ast.Subscript(value=value, slice=key):
            return _folded(_look_up, _expression(value), _expression(key))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return _folded(FILTERS[name], _expression(left))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _folded(operator.add, _expression(left), _expression(right))
        case ast.UnaryOp(op=ast.Not(), operand=value):
            return _folded(operator.not_, _expression(value))
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
            return _folded(_COMPARE[type(op)], _expression(left), _expression(right))
        case ast.BoolOp(op=op, values=values):
            parts, stop = [_expression(v) for v in values], isinstance(op, ast.Or)

            def first(data):
                for part in parts:
                    value = part(data)
                    if bool(value) == stop:
                        break
                return value

            return _Constant(first(None)) if all(isinstance(p, _Constant) for p in parts) else first
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _parse_expression(source: str) -> Callable:
    try:
        return _expression(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"cannot read {source.strip()!r}") from error


_MARK = re.compile(r"\{\{(.*?)\}\}|\{%-?\s*(\w+)\s*(.*?)\s*-?%\}", re.DOTALL)


def _parse(source: str) -> list:
    """The syntax tree: strings, expressions, and tuples for statements with their bodies."""
    root: list = []
    stack: list[tuple[str, list]] = [("", root)]
    at = 0

    def close(kind: str) -> None:
        if stack.pop()[0] != kind or not stack:
            raise TemplateError(f"end of {kind} without its start")

    for mark in _MARK.finditer(source):
        body = stack[-1][1]
        body.append(source[at:mark.start()])
        at = mark.end()
        if mark[2] is None:
            body.append(_parse_expression(mark[1]))
        elif mark[2] == "for" and (head := re.fullmatch(r"(\w+)\s+in\s+(.+)", mark[3], re.DOTALL)):
            stack.append(("for", []))
            body.append(("for", head[1], _parse_expression(head[2]), stack[-1][1]))
        elif mark[2] == "if":
            stack.append(("if", []))
            body.append(("if", [(_parse_expression(mark[3]), stack[-1][1])]))
        elif mark[2] in ("elif", "else"):
            close("if")
            stack.append(("if", []))
            test = _parse_expression(mark[3]) if mark[2] == "elif" else _Constant(True)
            stack[-2][1][-1][1].append((test, stack[-1][1]))
        elif mark[2] == "generation":
            stack.append(("generation", []))
            body.append(("generation", stack[-1][1]))
        elif mark[2] in ("endfor", "endif", "endgeneration"):
            close(mark[2][3:])
        else:
            raise TemplateError(f"unknown statement {mark[0]!r}")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]} is not closed")
    root.append(source[at:])
    return root


def _fold(body: list) -> list:
    """Join neighbouring constant texts and keep only the branches that can be reached."""
    flat: list = []
    for node in body:
        if isinstance(node, _Constant):
            node = str(node.value)
        elif isinstance(node, tuple) and node[0] == "if":
            branches = []
            for test, part in node[1]:
                if not isinstance(test, _Constant) or test.value:
                    branches.append((test, _fold(part)))
                if isinstance(test, _Constant) and test.value:
                    break
            if branches and isinstance(branches[0][0], _Constant):
                flat += branches[0][1]
                continue
            node = ("if", branches)
        elif isinstance(node, tuple):
            node = (*node[:-1], _fold(node[-1]))
        flat.append(node)
    joined: list = []
    for node in flat:
        if isinstance(node, str) and joined and isinstance(joined[-1], str):
            joined[-1] += node
        elif node != "":
            joined.append(node)
    return joined


def _generate(body: list) -> Callable[[dict, list, bool], None]:
    """One closure that appends the rendered pieces, each with whether it is generated."""
    steps: list[Callable[[dict, list, bool], None]] = []
    for node in body:
        if isinstance(node, str):
            steps.append(lambda data, out, on, text=node: out.append((text, on)))
        elif callable(node):
            steps.append(lambda data, out, on, value=node: out.append((str(value(data)), on)))
        elif node[0] == "for":
            def loop(data, out, on, name=node[1], items=node[2], inner=_generate(node[3])):
                values = items(data) or []
                for i, value in enumerate(values):
                    state = {"index": i + 1, "first": i == 0, "last": i == len(values) - 1}
                    inner({**data, name: value, "loop": state}, out, on)
            steps.append(loop)
        elif node[0] == "generation":
            steps.append(lambda data, out, on, inner=_generate(node[1]): inner(data, out, True))
        else:
            def choose(data, out, on, branches=[(test, _generate(part)) for test, part in node[1]]):
                for test, inner in branches:
                    if test(data):
                        return inner(data, out, on)
            steps.append(choose)

    def run(data: dict, out: list, on: bool) -> None:
        for step in steps:
            step(data, out, on)

    return run


def compile_template(source: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from data to the rendered text and its generated spans (start, end)."""
    run = _generate(_fold(_parse(source)))

    def render(data: dict) -> tuple[str, list[tuple[int, int]]]:
        out: list[tuple[str, bool]] = []
        run(data, out, False)
        spans, at = [], 0
        for text, on in out:
            if on and text:
                spans.append((at, at + len(text)))
            at += len(text)
        return "".join(text for text, _ in out), spans

    return render


def format_conversations(conversations: DataFrame, template: str = CHAT, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` text and generated ``spans``.

    Turns are ordered by turn number (null first), then role and text; repeated rows are
    repeated turns. A null role or text is empty. Rows without a conversation id form one
    conversation. A conversation becomes one text, so it has to fit into a task's memory.
    """
    compile_template(template)  # a faulty template fails here rather than in every task
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    whole = conversations.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("messages"))
    kind = conversations.schema[id_col].dataType.simpleString()

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = compile_template(template)
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                done = [apply({"messages": m}) for m in rows.column("messages").to_pylist()]
                spans = [[{"start": a, "end": b} for a, b in s] for _, s in done]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array([t for t, _ in done], pa.string()),
                                                  pa.array(spans, spans_type)], ["id", "formatted", "spans"])

    return whole.mapInArrow(render, f"id {kind}, formatted string, spans array<struct<start:bigint,end:bigint>>") \
        .withColumnRenamed("id", id_col)


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a text formatted with ``CHAT``."""
    return [(unescape(role), unescape(text)) for role, text in CHAT_TURN.findall(formatted)]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations with ``CHAT`` and describe what can be read back from the output.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_chars`` and
    ``loss_sha256`` the unescaped texts under the generation mask.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in batches:
            for rows, texts in text_slices(batch, "formatted"):
                found = []
                for text, spans in zip(texts, rows.column("spans").to_pylist()):
                    turns = read_chat(text)
                    loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                    whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                    found.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                                  hashlib.sha256(loss.encode()).hexdigest(), len(text)))
                yield pa.RecordBatch.from_arrays([rows.column("conv_id"), *map(pa.array, zip(*found))], names)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return format_conversations(conversations).mapInArrow(
        describe, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
