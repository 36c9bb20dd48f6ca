"""Alignment of two tokenizers' tokens: which tokens of one cover the same bytes as which of the other.

Both tokenizations of a text spell the same bytes, so every token has a byte range. The start
of each token is looked up among the other side's starts (``merge_asof``), which gives the
token that covers it; both directions together give all overlapping pairs. Where two tokens
end at the same byte, both tokenizations can be cut: such ends divide a text into groups,
and link the two tokens that end there. Links counted over all documents tell which token of
one vocabulary usually stands for a token of the other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofence.llm.common import materialize, text_slices, with_small
from aerofence.llm.tokenizer import encode, encoding, read_ranks
from aerofence.session import new_subdir

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
DEFAULT_PIECES = "piece_bpe_32k.model"
# Byte offsets within a text take the lower bits of a position, the text's number the upper ones.
OFFSET_BITS = 40

LINK_TYPE = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())]))
SCHEMA = "n_a long, n_b long, n_overlaps long, n_groups long, groups string, links array<struct<a:int,b:int,n:int>>"


class _Side:
    """A vocabulary: the bytes of each token, and its id as text with the marks that can follow it."""

    def __init__(self, tokens: list[bytes], inner: str, last: str):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.written = np.array([f"{i}{mark}" for mark in (inner, last) for i in range(len(tokens))], object)

    def spells(self, ids: list[int], data: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == data

    def names(self, ids: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        return self.written[ids + len(self.tokens) * is_last]


@lru_cache(maxsize=1)
def _sides(ranks: bytes, pieces: bytes) -> tuple[_Side, _Side, sentencepiece.SentencePieceProcessor]:
    encoder, processor = encoding(ranks), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    a = [encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]
    b = [bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
         for i, piece in enumerate(processor.id_to_piece(list(range(processor.get_piece_size()))))]
    return _Side(a, ",", "|"), _Side(b, ",", ";"), processor


def _overlaps(a_starts: np.ndarray, b_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens, as row numbers, whose ranges overlap."""
    a = pd.DataFrame({"at": a_starts, "a": np.arange(len(a_starts))})
    b = pd.DataFrame({"at": b_starts, "b": np.arange(len(b_starts))})
    at_a = pd.merge_asof(a, b, on="at")
    at_b = pd.merge_asof(b, a, on="at")
    # Tokens that start together have found each other twice.
    again = a_starts[at_b["a"].to_numpy()] == b_starts
    return np.append(at_a["a"], at_b["a"][~again]), np.append(at_a["b"], at_b["b"][~again])


def _ranges(side: _Side, ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, text numbers, and keyed starts and ends of the tokens of several texts."""
    counts = [len(x) for x in ids]
    flat = np.fromiter(chain.from_iterable(ids), np.int64, sum(counts))
    text = np.repeat(np.arange(len(ids)), counts)
    ends = np.cumsum(side.lengths[flat])
    before = np.append(0, ends)[np.cumsum([0, *counts[:-1]])] if ids else ends
    ends = ends - np.repeat(before, counts) + (text << OFFSET_BITS)
    return flat, text, ends - side.lengths[flat], ends


def _align(texts: list[str], ranks: bytes, pieces: bytes) -> pa.RecordBatch:
    side_a, side_b, processor = _sides(ranks, pieces)
    ids_a = [encode(ranks, f" {x}") if x else [] for x in texts]
    ids_b = processor.encode(texts, num_threads=1)
    for i, text in enumerate(texts):
        data = f" {text}".encode()
        if not (text and side_a.spells(ids_a[i], data) and side_b.spells(ids_b[i], data)):
            ids_a[i] = ids_b[i] = []
    a, text_a, a_starts, a_ends = _ranges(side_a, ids_a)
    b, text_b, b_starts, b_ends = _ranges(side_b, ids_b)
    over_a, over_b = _overlaps(a_starts, b_starts)
    together = a_ends[over_a] == b_ends[over_b]
    link_a, link_b = over_a[together], over_b[together]

    def per_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(text_a[rows], minlength=len(texts))

    # Tokens written group by group: those of a, then those of b.
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[link_a], last_b[link_b] = 1, 1
    a_done, b_done = np.append(0, np.flatnonzero(last_a) + 1), np.append(0, np.flatnonzero(last_b) + 1)
    names = np.empty(len(a) + len(b), object)
    names[np.arange(len(a)) + b_done[np.cumsum(last_a) - last_a]] = side_a.names(a, last_a)
    names[np.arange(len(b)) + a_done[np.cumsum(last_b) - last_b + 1]] = side_b.names(b, last_b)
    cuts = np.cumsum([0, *(len(x) + len(y) for x, y in zip(ids_a, ids_b))])
    groups = ["".join(names[s:e])[:-1] for s, e in zip(cuts, cuts[1:])]

    # Distinct links of each text: its number and both ids in one integer.
    width_a, width_b = len(side_a.tokens), len(side_b.tokens)
    links, times = np.unique((text_a[link_a] * width_a + a[link_a]) * width_b + b[link_b], return_counts=True)
    held = np.bincount(links // (width_a * width_b), minlength=len(texts))
    structs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (links // width_b % width_a, links % width_b, times)],
                                         fields=list(LINK_TYPE.value_type))
    return pa.RecordBatch.from_arrays(
        [pa.array([len(x) for x in ids_a], pa.int64()), pa.array([len(x) for x in ids_b], pa.int64()),
         pa.array(per_text(over_a)), pa.array(per_text(link_a)), pa.array(groups, pa.string()),
         pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(held)).astype(np.int32)), structs)],
        ["n_a", "n_b", "n_overlaps", "n_groups", "groups", "links"])


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None,
                 pieces: str | None = None) -> DataFrame:
    """One row per row of ``docs``: its id and how the tokens of its text align.

    ``ranks`` is a rank file (side a), ``pieces`` a model of pieces (side b) that puts a space
    before each text; a gets the same space. ``n_a`` and ``n_b`` count tokens, ``n_overlaps``
    pairs of tokens that share a byte, ``n_groups`` the bytes at which tokens of both sides
    end. ``groups`` lists the ids between them, as in ``a1,a2|b1;a3|b2,b3``. ``links`` holds
    the pairs of ids that end together, and how often (``n``).

    Texts that are null or empty, or that one side cannot spell exactly, have no tokens: zeros,
    an empty string and no links. Repeated rows give repeated rows; other columns are ignored.
    """
    content = read_ranks(ranks, DEFAULT_RANKS)
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECES), "rb") as file:
        model = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                found = _align(texts, content, model)
                yield pa.RecordBatch.from_arrays([rows.column("id"), *found.columns], ["id", *found.schema.names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(align, f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_col)


def link_counts(aligned: DataFrame) -> DataFrame:
    """One row per pair of ids linked anywhere: ``a, b, count``, and ``best``: no other ``a`` has more links with ``b``."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def link_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` with what all documents together say about the links of each.

    Instead of ``links`` there are ``n_links``, ``n_best`` (links to the most frequent partner of
    their ``b``, ties included) and ``count_sum`` (the links' counts over all documents, added
    up). The alignment is written to the shared folder once, since it is read twice.
    """
    path = f"{new_subdir(aligned.sparkSession, 'token-links')}/table"
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = aligned.sparkSession.read.parquet(path)
    counts = materialize(link_counts(stored))
    kept = [c for c in aligned.columns if c != "links"]
    links = stored.select("_row", F.inline("links"))
    sums = links.join(with_small(counts), ["a", "b"]).groupBy("_row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return stored.join(sums, "_row", "left").select(
        *kept, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")))
