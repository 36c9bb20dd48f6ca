"""Secret scans: patterns for known forms, and a token-efficiency test for random strings.

A tokenizer's vocabulary has pieces for what people write, so ordinary words and names take
several characters a token, while random strings fall apart into short pieces. Long strings
with few characters a token are reported, unless they are digests or identifiers of a known
form. What the patterns find is always reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofence.llm.common import text_slices
from aerofence.llm.tokenizer import encoding, read_ranks

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6

# A string that may be random: long, of the characters of encoded keys, in one piece.
STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
MAX_CHARS_PER_TOKEN = 2.0
# Digests (MD5 to SHA-512, also in capitals), UUIDs, plain numbers and dates, and short words of
# one case or in camel case joined by separators, as in file and variable names. Longer words
# take few tokens anyway.
KNOWN = re.compile(r"""(?:(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
    |[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}
    |[0-9+/_=-]+
    |(?-i:(?:(?:[A-Z]{1,8}|[A-Z]?[a-z]{1,8}(?:[A-Z][a-z]{2,7})*)[0-9]{0,4}(?:[/_=-]+|$))+))""", re.VERBOSE | re.IGNORECASE)
# Vocabularies have few pieces in capitals, so words in capitals are judged in lower case.
CAPITALS = re.compile(r"[A-Z+/_=-]+")


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of every match of the patterns, in code points."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def random_spans(text: str, encode, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Long strings outside ``taken``, which is ordered by start, that take too many tokens for their length."""
    found, at, covered = [], 0, 0
    for m in STRING.finditer(text):
        # The furthest end of all spans that start before this string ends.
        while at < len(taken) and taken[at][0] < m.end():
            covered = max(covered, taken[at][2])
            at += 1
        if covered > m.start() or KNOWN.fullmatch(m[0]):
            continue
        if len(m[0]) < MAX_CHARS_PER_TOKEN * len(encode(m[0].lower() if CAPITALS.fullmatch(m[0]) else m[0])):
            found.append((m.start(), 3, m.end()))
    return found


def _spans_of(texts: list[str], ranks: bytes) -> list[list[dict]]:
    encode, result = encoding(ranks).encode_ordinary, []
    for text in texts:
        known = known_spans(text)
        spans = sorted(known + random_spans(text, encode, known))
        result.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans])
    return result


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPAN_SCHEMA = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None) -> DataFrame:
    """One row per row of ``docs``: its id and ``spans`` (kind, start, end in code points).

    Spans are ordered by start, then kind, ends exclusive. Null and empty texts have none.
    Repeated rows give repeated rows; other columns are ignored.
    """
    content = read_ranks(ranks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(_spans_of(texts, content), SPAN_TYPE)],
                                                 ["id", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(scan, f"id {kind}, spans {SPAN_SCHEMA}").withColumnRenamed("id", id_col)


def redact(text: str, spans: list[dict]) -> str:
    """``text`` with every span replaced by its kind in square brackets; overlaps count once."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join(parts) + text[at:]


def redact_secrets(docs: DataFrame, text_col: str = "text", ranks: str | None = None) -> DataFrame:
    """``docs`` with the secrets in its texts replaced by ``[kind]``; all rows and columns stay.

    A null text stays null.
    """
    content = read_ranks(ranks)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            for rows, texts in text_slices(batch, text_col):
                held = rows.column(at).is_valid().to_pylist()
                new = [redact(x, s) if ok else None for x, s, ok in zip(texts, _spans_of(texts, content), held)]
                yield rows.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
