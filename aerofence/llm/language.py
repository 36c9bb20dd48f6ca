"""Language identification with hyperdimensional profiles of letter trigrams.

Every letter has a random vector of signs. A trigram's vector binds its letters' vectors,
each shifted by its place, by multiplication; a text's vector bundles (adds up) those of its
trigrams, and a language's prototype those of its training texts. The language with the
largest cosine wins.

Bundling is linear, so a text's dot product with a prototype is the sum of its trigrams' dot
products. These are computed once, which makes a text cost one lookup per trigram whatever
the dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofence.llm.common import text_slices

DIMENSION = 4096
# Letters fall into 31 symbols: a to z, and five for accented ones. Letters of other scripts
# are spread over all. Symbol 0 is the gap between words.
SYMBOLS = 32
TRIGRAMS = SYMBOLS ** 3
UNKNOWN = "und"
# Cosines are counted in steps of this size when limits are learned.
SCORE_STEPS = 200
# Share of labelled texts that may fall under the limit of their length.
MAX_LOST = 0.02
# Share of texts that must lie under the score taken as the highest in a foreign language.
FOREIGN_SHARE = 0.98


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of every code point: letters by their lower case, everything else 0."""
    table = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = ord(char.lower()[0])
            table[code] = lower - 96 if lower < 128 else 27 + lower % 5 if lower < 0x250 else 1 + lower % 31
    return table


def trigram_counts(text: str) -> np.ndarray | None:
    """How often each trigram of symbols occurs, gaps run together; None without a letter."""
    symbols = _symbols()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = symbols > 0
    if not keep.any():
        return None
    keep[1:] |= keep[:-1]
    symbols = np.concatenate(([0], symbols[keep], [0]))
    return np.bincount((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], minlength=TRIGRAMS)


def trigram_vectors(seed: int = 5) -> Iterator[np.ndarray]:
    """The vectors of all trigrams, in blocks of ``SYMBOLS`` squared with the same first letter."""
    letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSION))
    second, first = np.roll(letters, 1, axis=1), np.roll(letters, 2, axis=1)
    pairs = (second[:, None] * letters[None]).reshape(-1, DIMENSION)
    for vector in first:
        yield pairs * vector


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The summed trigram shares of each language's texts, from all rows with a language.

    Every task sums its own texts, so that only one row per task, language and trigram is
    shuffled. Rows with a null language or no letter are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                for lang, text in zip(rows.column("lang").to_pylist(), texts):
                    counts = trigram_counts(text)
                    if counts is not None:
                        sums[lang] = sums.get(lang, 0) + counts / np.sqrt(counts @ counts)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])],
                                             ["lang", "trigram", "weight"])

    rows = docs.where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sums = rows.mapInArrow(count, "lang string, trigram long, weight double") \
        .groupBy("lang", "trigram").agg(F.sum("weight").alias("weight"))
    profiles: dict[str, np.ndarray] = {}
    # One row per language and trigram: bounded by the trigrams there are, not by the texts.
    for part in sums.toArrow().to_batches():
        for lang, trigram, weight in zip(*(part.column(i).to_pylist() for i in range(3))):
            profiles.setdefault(lang, np.zeros(TRIGRAMS))[trigram] = weight
    return dict(sorted(profiles.items()))


def trigram_scores(profiles: dict[str, np.ndarray]) -> np.ndarray:
    """Dot products of every trigram's vector with every language's unit prototype.

    The letters' vectors are bound and bundled here: once for the prototypes, once for the
    dot products.
    """
    weights = np.stack(list(profiles.values())).astype(np.float32)
    prototypes = np.zeros((len(weights), DIMENSION), np.float32)
    step = SYMBOLS * SYMBOLS
    for i, vectors in enumerate(trigram_vectors()):
        part = weights[:, i * step:(i + 1) * step]
        if part.any():
            prototypes += part @ vectors.astype(np.float32)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    return np.concatenate([vectors.astype(np.float32) @ prototypes.T for vectors in trigram_vectors()])


def _cosines(counts: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """A text's cosine with every language."""
    used = np.flatnonzero(counts)
    # The vectors of different trigrams are nearly orthogonal.
    return counts[used] @ scores[used] / np.sqrt(DIMENSION * float(counts[used] @ counts[used]))


def _length_class(counts: np.ndarray) -> int:
    """Texts of a class differ in length by less than a factor of two."""
    return int(counts.sum()).bit_length()


def score_limits(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text", lang_col: str = "lang") -> np.ndarray:
    """The least cosine of a text in a learned language, by length class.

    Learned from the labelled documents, each whole and cut to one shorter length. Their
    best cosine with a language other than their own shows how a text scores whose language
    was not learned. Other languages may score higher, so the limit lies a third of the way from the highest
    of those to the median of the best cosines, or lower if more than ``MAX_LOST`` of the labelled
    texts would be lost.
    Very short texts score low in any language, so most of them pass.
    """
    names, classes = list(profiles), 64
    shared = docs.sparkSession.sparkContext.broadcast(trigram_scores(profiles))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, classes, SCORE_STEPS + 1), np.int64)
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                for lang, text in zip(rows.column("lang").to_pylist(), texts):
                    for part in (text, text[:8 << len(text) % 8]):
                        counts = trigram_counts(part)
                        if counts is None or lang not in names:
                            continue
                        cosine = np.clip(_cosines(counts, shared.value), 0, 1)
                        other = np.delete(cosine, names.index(lang)).max(initial=0)
                        for kind, score in enumerate((cosine.max(), other)):
                            seen[kind, _length_class(counts), int(score * SCORE_STEPS)] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen.ravel()[used])], ["place", "texts"])

    rows = docs.where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    seen = np.zeros(2 * classes * (SCORE_STEPS + 1))
    for row in rows.mapInArrow(count, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts")).collect():
        seen[row.place] = row.texts
    best, other = seen.reshape(2, classes, -1)
    filled = np.flatnonzero(best.sum(axis=1))
    if not len(filled):
        return np.zeros(classes)
    shares = [np.cumsum(kind[filled], axis=1) / kind[filled].sum(axis=1, keepdims=True) for kind in (best, other)]
    low, median = ((shares[0] > share).argmax(axis=1) for share in (MAX_LOST, 0.5))
    high = (shares[1] >= FOREIGN_SHARE).argmax(axis=1) + 1
    limits = np.minimum(low, high + np.maximum(median - high, 0) / 3) / SCORE_STEPS
    # Lengths that no labelled text has take the limit of the nearest one.
    return limits[np.abs(np.arange(classes)[:, None] - filled).argmin(axis=1)]


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[str | Column],
                      text_col: str = "text", limits: np.ndarray | None = None) -> DataFrame:
    """The columns ``keep`` of every row, ``lang_pred`` and ``score`` (cosine, 0 to 1).

    A text that is null or has no letter is ``und`` with score 0, as are all texts if no
    language was learned. With ``limits`` (see ``score_limits``) a text that scores less
    than the limit of its length is ``und`` too. Equal cosines go to the first language by name.
    """
    names = list(profiles)
    shared = docs.sparkSession.sparkContext.broadcast(trigram_scores(profiles)) if names else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "_text"):
                langs, scores = [], []
                for text in texts:
                    counts = trigram_counts(text) if names else None
                    if counts is None:
                        langs.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    cosine = _cosines(counts, shared.value)
                    best = int(np.argmax(cosine))
                    known = limits is None or cosine[best] >= limits[_length_class(counts)]
                    langs.append(names[best] if known else UNKNOWN)
                    scores.append(float(min(1.0, max(0.0, cosine[best]))))
                rows = rows.drop_columns(["_text"])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(langs), pa.array(scores)],
                                                 [*rows.schema.names, "lang_pred", "score"])

    kept = docs.select(*keep)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return docs.select(*keep, F.col(text_col).alias("_text")) \
        .mapInArrow(predict, f"{fields}, lang_pred string, score double")
