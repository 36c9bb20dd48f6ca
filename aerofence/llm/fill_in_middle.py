"""Fill-in-the-middle examples: texts cut at two random places and put into another order.

A model learns to fill gaps from texts whose middle comes last. The cuts are drawn in units
(characters or words) from a digest of the document's id, so that every run gives the same
examples. To cut at unit k without walking through the text, its UTF-8 bytes are taken in
blocks of fixed size. A Fenwick tree over the blocks holds how many units and characters start
in each; descending it by powers of two finds the block of a cut, and only that block is
searched for the byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofence.llm.common import text_slices

BLOCK_BYTES = 4096
# Control strings before the text's beginning, its end and its middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
# Of 100 texts, how many are cut, and of 100 cut ones, how many start with their end.
CUT_PERCENT, SPM_PERCENT = 90, 20

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _char_starts(data: np.ndarray, before: int) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _word_starts(data: np.ndarray, before: int) -> np.ndarray:
    inside = ~_SPACE[data]
    return inside & np.append(_SPACE[before], ~inside[:-1])


UNITS = {"chars": _char_starts, "words": _word_starts}


class BlockIndex:
    """Finds the byte at which a unit starts, and how many characters lie before it."""

    def __init__(self, data: bytes, unit: str = "chars", block: int = BLOCK_BYTES):
        self.data, self.block, self.starts = np.frombuffer(data, np.uint8), block, UNITS[unit]
        blocks = -(-len(data) // block)
        counts = np.zeros((blocks, 2), np.int64)
        for i in range(blocks):
            counts[i] = [marks.sum() for marks in self._marks(i)]
        self.units, self.chars = (int(n) for n in counts.sum(axis=0))
        # Node i of the tree holds the sum of the blocks i - (i & -i) to i - 1.
        sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(counts, axis=0)])
        node = np.arange(blocks + 1)
        self.tree = (sums - sums[node - (node & -node)]).tolist()

    def _marks(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Where units and where characters start in a block."""
        start = block * self.block
        data = self.data[start:start + self.block]
        # The byte before the text counts as white space.
        return self.starts(data, int(self.data[start - 1]) if start else 0x20), _char_starts(data, 0)

    def locate(self, k: int) -> tuple[int, int]:
        """Byte and character offset of unit ``k`` (from 0): the text's start for 0, its end after the last unit."""
        if k <= 0:
            return 0, 0
        if k >= self.units:
            return len(self.data), self.chars
        at, units, chars = 0, 0, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            if at + step < len(self.tree) and units + self.tree[at + step][0] <= k:
                at += step
                units += self.tree[at][0]
                chars += self.tree[at][1]
        unit_marks, char_marks = self._marks(at)
        byte = int(np.flatnonzero(unit_marks)[k - units])
        return at * self.block + byte, chars + int(char_marks[:byte].sum())


def draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers below 2 ** 32 that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearrange(data: bytes, drawn: list[int], unit: str = "chars") -> tuple[int, str, int | None, int | None, bytes]:
    """Units of a text, the form of its example, characters of beginning and middle, and the example."""
    index = BlockIndex(data, unit)
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not data or any(m in data for m in marks) or drawn[2] % 100 >= CUT_PERCENT:
        return index.units, PLAIN, None, None, data
    (cut, before), (end, upto) = (index.locate(k) for k in sorted(d % (index.units + 1) for d in drawn[:2]))
    parts = [marks[0] + data[:cut], marks[1] + data[end:], marks[2] + data[cut:end]]
    form = SPM if drawn[3] % 100 < SPM_PERCENT else PSM
    if form == SPM:
        parts[:2] = parts[1::-1]
    return index.units, form, before, upto - before, b"".join(parts)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "chars",
                   seed: int = 1) -> DataFrame:
    """One row per row of ``docs``: its id, ``n`` (units of its text), ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    A tenth of the texts stays as it is (``plain``, with null lengths), as do empty texts and those that
    contain a control string. Of the others most are written as beginning, end, middle
    (``psm``), a fifth as end, beginning, middle (``spm``). ``unit`` is ``chars`` (code points) or
    ``words``, of which each takes the white space after it. A null text counts as an empty
    one. Rows with the same id are cut by the same draws, those without an id too; repeated rows
    give repeated rows, and other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                found = [rearrange(x.encode(), draws(seed, i), unit) for i, x in zip(rows.column("id").to_pylist(), texts)]
                n, form, prefix, middle, output = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(cut, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string") \
        .withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The original text of an example."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")

    def part(place: int) -> Column:
        return F.element_at(parts, place)

    return F.when(form == PSM, F.concat(part(2), part(4), part(3))) \
        .when(form == SPM, F.concat(part(3), part(4), part(2))).otherwise(output)
