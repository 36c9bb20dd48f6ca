"""Log probabilities of texts by partial matching (PPM), and by single words for comparison.

The model predicts each byte from the five before it. Where those were never followed by that
byte in training, it escapes to the last four, then three, and so on. The chance to escape is estimated
from how many different bytes have followed (method D), and bytes that the longer context could
have given are excluded from the shorter ones.

The trie of contexts is a table: a row per run of six bytes, with the nearest byte of
its context first, so that sorted rows lie as in the trie. All texts are counted, and each
distinct run gets its log probability once. Scoring a text then adds up table entries. The most frequent runs and words, up to
a fixed number, are sent to the workers; the rare others are joined by a shuffle.

Texts are compared as sequences of words, so letters A to Z are taken in lower case and white space
as one space after each word. A last symbol ends every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofence.llm.common import materialize

# Bytes of context. A run is its context and the byte that follows.
ORDER = 5
# Runs or words sent to every worker (16 bytes each).
SENT_ROWS = 2_000_000
# Text read at once. Its words and arrays take about 80 times as much.
SLICE_BYTES = 1 << 20
# Runs held before they are counted.
COUNTED_RUNS = 1 << 22
# A run and the number of its text share one integer, so a slice has no more texts than this.
TEXT_BITS = 8 * (7 - ORDER) - 1
# The symbol after a text's last word. As white space it is in no word.
END = b"\n"
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


class _Texts(NamedTuple):
    """Runs and words of several texts, each with the number of its text."""

    runs: np.ndarray
    run_text: np.ndarray
    words: np.ndarray
    word_text: np.ndarray


def _cut(text: bytes) -> Iterator[tuple[bytes, bool]]:
    """A long text's parts, cut at white space, and whether each is the last."""
    start = 0
    while len(text) - start > SLICE_BYTES and (space := WHITE_SPACE.search(text, start + SLICE_BYTES)):
        yield text[start:space.start()], False
        start = space.start()
    yield text[start:], True


def _keys(number: list[int], data: list[bytes], words: list[list[bytes]]) -> _Texts:
    """``data`` are contexts of the first bytes to predict, then these bytes."""
    joined = np.frombuffer(b"".join(data), np.uint8)
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    runs = np.zeros(len(joined) - ORDER, np.int64)
    for back in range(1, ORDER + 1):
        runs <<= 8
        runs |= joined[ORDER - back:-back]
    runs <<= 8
    runs |= joined[ORDER:]
    # Runs that reach into the next part are none.
    whole = np.ones(len(joined), bool)
    whole[np.cumsum(sizes)[:, None] - np.arange(1, ORDER + 1)] = False
    counts = np.fromiter(map(len, words), np.int64, len(words))
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, counts.sum()) >> np.uint64(1)
    return _Texts(runs[whole[:-ORDER]], np.repeat(number, sizes - ORDER), keys.view(np.int64), np.repeat(number, counts))


def _read(texts: list[bytes | None]) -> Iterator[_Texts]:
    """The texts' runs and words; a long text's come in several parts."""
    number, data, words, size = [], [], [], 0
    for at, text in enumerate(texts):
        context = END * ORDER
        for part, last in _cut(text or b""):
            own = part.lower().split()
            number.append(at)
            data.append(context + b" ".join([*own, END if last else b""]))
            words.append([*own, END] if last else own)
            context, size = data[-1][-ORDER:], size + len(part)
            if size >= SLICE_BYTES:
                yield _keys(number, data, words)
                number, data, words, size = [], [], [], 0
    if number:
        yield _keys(number, data, words)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    start, size, held = 0, 0, []
    for value in batch.column("text"):
        held.append(value.as_py())
        size += len(held[-1] or b"")
        if size >= SLICE_BYTES or len(held) == 1 << TEXT_BITS:
            yield batch.slice(start, len(held)), held
            start, size, held = start + len(held), 0, []
    if held:
        yield batch.slice(start, len(held)), held


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # By whether they are words, and whether they are from training texts.
    held: dict[tuple[bool, bool], list[np.ndarray]] = {kind: [] for kind in product((False, True), repeat=2)}

    def counted() -> Iterator[pa.RecordBatch]:
        for (word, training), parts in held.items():
            if parts:
                keys = np.concatenate(parts)
                parts.clear()
                keys, total = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), word)), pa.array(keys), pa.array(total * training), pa.array(total)],
                    ["word", "key", "trained", "total"])

    size = 0
    for batch in batches:
        for rows, texts in _slices(batch):
            learned = rows.column("training").to_numpy(zero_copy_only=False)
            for found in _read(texts):
                for word, keys, text in ((False, found.runs, found.run_text), (True, found.words, found.word_text)):
                    known = learned[text]
                    held[word, True].append(keys[known])
                    held[word, False].append(keys[~known])
                size += len(found.runs)
                if size >= COUNTED_RUNS:
                    yield from counted()
                    size = 0
    yield from counted()


def run_log_probabilities(keys: np.ndarray, trained: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The log10 probability of each run's last byte after its context.

    ``keys`` are sorted and hold all runs of the contexts' last two bytes that occur; ``trained``
    counts them in training. ``near[c, s]`` counts byte s after byte c in all training texts.
    """
    symbol, last = keys & 0xFF, keys >> 8 * ORDER
    result, open_rows = np.zeros(len(keys)), np.ones(len(keys), bool)

    def predict(count: np.ndarray, total: np.ndarray, distinct: np.ndarray) -> None:
        """Settle rows whose byte has followed this context; the others escape, if there is anything to escape from."""
        found = open_rows & (count > 0)
        result[found] += np.log10((2 * count[found] - 1) / (2 * total[found]))
        open_rows[found] = False
        missed = open_rows & (distinct > 0)
        result[missed] += np.log10(distinct[missed] / (2 * total[missed]))

    # Of the context one byte longer: which of its bytes have followed (first row of each), and its number.
    followed, context = np.empty(0, np.int64), np.zeros(len(keys), np.int64)
    for order in range(ORDER, -1, -1):
        if order > 1:
            own = np.cumsum(np.diff(keys >> 8 * (ORDER - order + 1), prepend=-1) != 0) - 1
            _, first, pair = np.unique(own << 8 | symbol, return_index=True, return_inverse=True)
            count = np.bincount(pair, trained)[pair]
            first = first[count[first] > 0]
            total, distinct = np.bincount(own[first], count[first], len(keys)), np.bincount(own[first], minlength=len(keys))
        elif order == 1:
            own, count = last, near[last, symbol]
            total, distinct = near.sum(axis=1), (near > 0).sum(axis=1)
        else:
            own, count = np.zeros(len(keys), np.int64), near.sum(axis=0)[symbol]
            total, distinct = near.sum(keepdims=True)[0], (near.sum(axis=0) > 0).sum(keepdims=True)
        if order == 0:
            # What follows a single byte is known from the table, whatever rows are here.
            excluded, excluded_distinct = ((near > 0) * near.sum(axis=0)).sum(axis=1)[last], (near > 0).sum(axis=1)[last]
        else:
            size = len(keys)
            excluded = np.bincount(context[followed], count[followed], size)[context]
            excluded_distinct = np.bincount(context[followed], minlength=size)[context]
        predict(count, total[own] - excluded, distinct[own] - excluded_distinct)
        if order > 1:
            followed, context = first, own
    unseen = 256 - (near.sum(axis=0) > 0).sum()
    result[open_rows] -= np.log10(max(unseen, 1))
    return result


def _run_values(counts: DataFrame) -> DataFrame:
    """``key, value, total`` for all runs: the trie is dealt out by the two nearest bytes of context."""
    pairs = counts.where("trained > 0").groupBy(F.shiftright("key", 8 * ORDER).alias("c"), F.col("key").bitwiseAND(0xFF).alias("s")) \
        .agg(F.sum("trained").alias("n")).toArrow()  # 65,536 rows at most
    near = np.zeros((256, 256), np.int64)
    near[pairs["c"].to_numpy(), pairs["s"].to_numpy()] = pairs["n"].to_numpy()

    def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def scored(part: pd.DataFrame) -> pd.DataFrame:
            value = run_log_probabilities(part["key"].to_numpy(), part["trained"].to_numpy(), near)
            return pd.DataFrame({"key": part["key"], "value": value, "total": part["total"]})

        held: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            branch = batch["key"].to_numpy() >> 8 * (ORDER - 1)
            # A branch is complete once another one starts.
            if held and held[0]["key"].iloc[0] >> 8 * (ORDER - 1) == branch[-1]:
                held.append(batch)
                continue
            cut = int(np.searchsorted(branch, branch[-1]))
            if held or cut:
                yield scored(pd.concat([*held, batch[:cut]]))
            held = [batch[cut:]]
        if held:
            yield scored(pd.concat(held))

    return counts.repartition(F.shiftright("key", 8 * (ORDER - 1))).sortWithinPartitions("key") \
        .mapInPandas(values, "key long, value double, total long")


def _split(values: DataFrame, max_rows: int) -> tuple[tuple[np.ndarray, np.ndarray], DataFrame]:
    """The most frequent entries as sorted arrays of at most ``max_rows``, and the table of the others."""
    size = F.floor(F.log2("total"))
    least, held = 64, 0
    for row in values.groupBy(size.alias("size")).agg(F.count("*").alias("rows")).orderBy(F.desc("size")).collect():  # 64 rows at most
        held += row.rows
        if held > max_rows:
            break
        least = row.size
    often = values.where(size >= least).select("key", "value").toArrow().sort_by("key")
    return (often["key"].to_numpy(), often["value"].to_numpy()), values.where(size < least).select("key", "value")


class _Sums:
    """Per text: the sum of its keys' values in a table, how many are above ``floor``, and the keys that the table lacks."""

    def __init__(self, table: tuple[np.ndarray, np.ndarray], texts: int, floor: float) -> None:
        self.table, self.floor = table, floor
        self.value, self.known = np.zeros(texts), np.zeros(texts, np.int64)
        self.lacking: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, text: np.ndarray) -> None:
        """Sorted keys are found faster."""
        table, texts = self.table, len(self.value)
        at = np.minimum(np.searchsorted(table[0], keys), max(len(table[0]) - 1, 0))
        found = table[0][at] == keys if len(table[0]) else np.zeros(len(keys), bool)
        value = table[1][at[found]]
        self.value += np.bincount(text[found], value, texts)
        self.known += np.bincount(text[found][value > self.floor], minlength=texts)
        self.lacking.append((keys[~found], text[~found]))

    def others(self) -> pa.Array:
        keys, text = map(np.concatenate, zip(*self.lacking))
        ends = np.cumsum(np.bincount(text, minlength=len(self.value)))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(keys[np.argsort(text, kind="stable")]))


def _score(batches: Iterator[pa.RecordBatch], by_word: tuple[np.ndarray, np.ndarray], by_run: tuple[np.ndarray, np.ndarray],
           floor: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in _slices(batch):
            words, runs = _Sums(by_word, len(texts), floor), _Sums(by_run, len(texts), 0)
            n_tokens = np.zeros(len(texts), np.int64)
            for found in _read(texts):
                n_tokens += np.bincount(found.word_text, minlength=len(texts))
                order = np.argsort(found.words)
                words.add(found.words[order], found.word_text[order])
                both = np.sort(found.runs << TEXT_BITS | found.run_text)
                runs.add(both >> TEXT_BITS, both & (1 << TEXT_BITS) - 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(n_tokens), pa.array(words.known), pa.array(words.value), pa.array(runs.value),
                 words.others(), runs.others()],
                ["id", "n_tokens", "n_known", "word_score", "score", "words", "runs"])


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                sent_rows: int = SENT_ROWS) -> DataFrame:
    """One row per row of ``docs``: its id and the log10 probabilities of its text, learned where ``training`` is true.

    ``n_tokens`` counts words and one end; ``n_known`` those that training texts contain, which hold
    ``train_tokens`` in all. ``word_score`` rates the tokens singly by their counts plus one,
    ``score`` is that of the model. Null and empty texts are an end alone. Without any training
    text all bytes are equally likely. A null condition is false. Repeated rows count each time and give repeated
    rows; other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    counts = materialize(given.select("text", "training").mapInArrow(_count, "word boolean, key long, trained long, total long")
                         .groupBy("word", "key").agg(F.sum("trained").alias("trained"), F.sum("total").alias("total")))
    size = counts.where("word and trained > 0").agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count("*")).first()
    train_tokens, vocabulary = size
    floor = -float(np.log10(train_tokens + vocabulary + 1))
    words = counts.where("word").select("key", (F.log10(F.col("trained") + 1) + floor).alias("value"), "total")
    runs = materialize(_run_values(counts.where("not word").drop("word")))
    often_words, rare_words = _split(words, sent_rows)
    often_runs, rare_runs = _split(runs, sent_rows)
    sent = spark.sparkContext.broadcast((often_words, often_runs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _score(batches, *sent.value, floor)

    kind = docs.schema[id_col].dataType.simpleString()
    # Row numbers are fixed by writing them down.
    scored = materialize(given.mapInArrow(score, f"id {kind}, n_tokens long, n_known long, word_score double, score double, "
                                                 "words array<long>, runs array<long>")
                         .withColumn("row", F.monotonically_increasing_id()))
    for name, total, rare in (("words", "word_score", rare_words), ("runs", "score", rare_runs)):
        value = F.col("value")
        more = scored.select("row", F.explode(name).alias("key")).join(rare, "key").groupBy("row") \
            .agg(F.sum(value).alias("more"), F.count(F.when(value > floor, 1)).alias("more_known"))
        scored = scored.join(more, "row", "left").withColumn(total, F.col(total) + F.coalesce("more", F.lit(0.0)))
        if name == "words":
            scored = scored.withColumn("n_known", F.col("n_known") + F.coalesce("more_known", F.lit(0)))
        scored = scored.drop("more", "more_known")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                         "word_score", "score")
