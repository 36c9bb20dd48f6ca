"""Helpers shared by the corpus operations: materializing, checked broadcasts, text slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofence.operators.broadcast import materialize

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Largest table shipped to every executor: two million narrow rows, some tens of megabytes.
BROADCAST_ROWS = 2_000_000

__all__ = ["WORD", "BROADCAST_ROWS", "bind", "fingerprint", "materialize", "text_slices", "with_small"]


def with_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if it holds at most ``max_rows`` rows.

    Give a materialized table: its rows are counted here. A larger one is returned as it
    is, so that its join shuffles instead.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def fingerprint(text: Column) -> tuple[Column, Column]:
    """128 bits that stand for a whole text."""
    return F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Array lambdas are not covered by common-subexpression elimination, so an expensive
    value used several times in one is bound as the variable of a one-element transform.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def text_slices(batch: pa.RecordBatch, column: str, max_chars: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Consecutive slices of ``batch`` of about ``max_chars`` characters, with their texts.

    Keeps memory bounded however long the texts are; a null text is an empty one. A slice
    holds one row at least.
    """
    texts = batch.column(column)
    start, size, held = 0, 0, []
    for value in texts:
        held.append(value.as_py() or "")
        size += len(held[-1])
        if size >= max_chars:
            yield batch.slice(start, len(held)), held
            start, size, held = start + len(held), 0, []
    if held:
        yield batch.slice(start, len(held)), held
