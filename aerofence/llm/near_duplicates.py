"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Every distinct text becomes a set of word shingles. Each shingle sends arrivals of
a Poisson process with its weight as rate to random registers; a register keeps the shingle
that arrives first, so two texts agree in a register with the probability Jaccard
similarity of their sets. All shingles of a text weigh the same, however often it repeats them: so this is
the similarity that the exact check measures. Arrivals stop once they come later than every register's first.
Runs of registers form bands; texts that share a band are candidates, and a link needs an
exact Jaccard similarity of the shingle sets. Classes are the connected components.

A bucket of n texts is never turned into all its pairs. Its most typical member is compared
with the rest first, which joins a group of copies at once. Members that stay apart are
then compared with the rest in turn, until the bucket is one component or every pair in
different components has been compared. Pairs that cannot be similar by the numbers of their
shingles, and of those that no other text has, are left out before they are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofence.llm.common import BROADCAST_ROWS, fingerprint, materialize, text_slices, with_small
from aerofence.llm.graph import components
from aerofence.llm.shingles import mix, shingle_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 25 bands of 7 registers: a pair at 0.8 shares a band with probability 0.997, one at 0.4 with 0.04.
BANDS, ROWS = 25, 7
REGISTERS = BANDS * ROWS

_STEP = np.uint64(0x9E3779B97F4A7C15)
_ROW_FACTORS = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_SALT = mix(np.arange(101, 101 + BANDS, dtype=np.uint64))


def signature(shingles: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The first shingle to arrive in each register (ProbMinHash of a weighted set).

    ``shingles`` are distinct 64-bit hashes. Arrivals are drawn in blocks; a shingle drops
    out once its latest arrival is later than the slowest register's first.
    """
    first = np.full(registers, np.inf)
    winner = np.zeros(registers, np.uint64)
    alive, rate, time = shingles, weights, np.zeros(len(shingles))
    # About as many arrivals as fill all registers, and a few more for the slower shingles.
    expected, drawn = registers * (np.log(registers) + 1) / len(shingles), 0
    while len(alive):
        block = int(np.ceil(expected + np.sqrt(expected)))
        turns = np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * _STEP
        drawn += block
        bits = mix(turns[:, None] + alive)
        waits = -np.log(((bits >> np.uint64(12)) + 0.5) * 2.0 ** -52)
        times = time + np.cumsum(waits, axis=0) / rate
        time = times[-1]
        register = ((bits & np.uint64(0xFFF)) % np.uint64(registers)).astype(np.int64).ravel()
        times, before = times.ravel(), first.copy()
        np.minimum.at(first, register, times)
        won = np.flatnonzero((times == first[register]) & (times < before[register]))
        winner[register[won]] = alive[won % len(alive)]
        going = time < first.max()
        alive, rate, time, expected = alive[going], rate[going], time[going], 1
    return winner


def band_keys(text: str) -> np.ndarray | None:
    """The band hashes of a text, or None if it has no word."""
    shingles = np.unique(shingle_hashes(text, SHINGLE_WORDS))
    if not len(shingles):
        return None
    registers = signature(shingles, np.ones(len(shingles))).reshape(BANDS, ROWS)
    return mix((mix(registers) * _ROW_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_SALT).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch, "text"):
            keys = pa.array([band_keys(x) for x in texts], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("h1"), rows.column("h2"), keys],
                                             ["id", "h1", "h2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch, "text"):
            sets = pa.array([np.unique(shingle_hashes(x, SHINGLE_WORDS)).view(np.int64) for x in texts],
                            pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([rows.column("node"), sets], ["node", "shingles"])


def _hashed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), *fingerprint(text))


def _links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets have at least the given Jaccard similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(left, "a").join(right, "b") \
        .where(shared >= similarity * (F.size("sa") + F.size("sb") - shared)).select("a", "b")


def _linked_classes(texts: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """``node, label`` for texts that have near duplicates among the other texts."""
    bands = texts.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = materialize(bands.join(shared, "band"))
    # How typical a text is of its group: the sizes of its buckets, which copies of a common
    # original reduce and the original itself does not.
    typical = materialize(members.groupBy("node").agg(F.sum("members").alias("typical")))
    sought = materialize(texts.join(typical, "node", "left_semi").select("node", "id", "h1", "h2", "bands"))
    found = docs.join(with_small(sought.select("node", F.col("id").alias("first_id"), "h1", "h2")), ["h1", "h2"]) \
        .where(F.col("id").eqNullSafe(F.col("first_id"))).select("node", "text")
    sets = found.mapInArrow(_sets, "node long, shingles array<long>").dropDuplicates(["node"])
    sets = materialize(sets.withColumn("n", F.size("shingles")))
    # Shingles that no other candidate has count against every pair of their text.
    own = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle") \
        .agg(F.count("*").alias("texts"), F.min("node").alias("node")).where("texts = 1").groupBy("node").agg(F.count("*").alias("own"))
    sizes = sets.select("node", "n").join(own, "node", "left").fillna(0, ["own"])

    open_buckets = materialize(members.join(typical, "node").join(sizes, "node").select("band", "node", "typical", "n", "own"))
    labels = None
    pivots_each = 1
    while True:
        state = open_buckets.withColumn("label", F.col("node"))
        if labels is not None:
            state = open_buckets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        spread = state.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                           F.max_by("label", F.struct("typical", "node")).alias("main"),
                                           F.min("n").alias("least_n")) \
            .where("low < high").select("band", "main", "least_n")
        # A text that could not reach the similarity even with the smallest text of its bucket is done.
        hopeful = F.col("n") - F.col("own") >= similarity * F.greatest(F.col("n"), F.col("least_n") + F.col("own"))
        state = materialize(state.join(spread, "band").where(hopeful))
        if state.isEmpty():
            return labels if labels is not None else components(texts.select(F.col("node").alias("a"), F.col("node").alias("b")))
        # The first turn takes the most typical member, later ones members outside its component.
        apart = state if labels is None else state.where("label <> main")
        rank = Window.partitionBy("band").orderBy(F.desc("typical"), F.desc("node"))
        pivots = materialize(apart.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= pivots_each)
                             .select("band", F.col("node").alias("pivot"), F.col("label").alias("pivot_label"),
                                     F.col("n").alias("pivot_n"), F.col("own").alias("pivot_own")))
        # The most that two texts can share, and the least that they hold together.
        close = F.least(F.col("n") - F.col("own"), F.col("pivot_n") - F.col("pivot_own")) \
            >= similarity * F.greatest(F.col("n") + F.col("pivot_own"), F.col("pivot_n") + F.col("own"))
        near = (F.col("label") != F.col("pivot_label")) & close
        if labels is not None:
            # A pair meets once, in the least band that it shares.
            bands = sought.select("node", "bands")
            # A row holds as much as one of BANDS narrow rows.
            state_bands = state.join(with_small(bands, BROADCAST_ROWS // BANDS), "node")
            pivots_bands = pivots.join(with_small(bands.toDF("pivot", "pivot_bands"), BROADCAST_ROWS // BANDS), "pivot")
            common = F.array_intersect("bands", "pivot_bands")
            pairs = state_bands.join(pivots_bands, "band").where(near & (F.col("band") == F.array_min(common)))
        else:
            pairs = state.join(pivots, "band").where(near)
        pairs = pairs.select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")).distinct()
        new = materialize(_links(pairs, sets, similarity))
        if labels is None or not new.isEmpty():
            links = new if labels is None else new.unionByName(labels.toDF("a", "b"))
            labels = components(links)
        open_buckets = state.select("band", "node", "typical", "n", "own") \
            .join(pivots.select("band", F.col("pivot").alias("node")), ["band", "node"], "left_anti")
        pivots_each *= 8


def _classes(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """One row per distinct text: ``h1, h2, class_id, first_id, copies``."""
    hashed = _hashed(docs, id_col, text_col)
    signed = hashed.mapInArrow(_sign, "id long, h1 long, h2 long, bands array<long>")
    texts = signed.groupBy("h1", "h2").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                           F.first("bands").alias("bands"))
    # Node numbers are fixed by writing them down.
    texts = materialize(texts.withColumn("node", F.monotonically_increasing_id()))
    labels = _linked_classes(texts, hashed, similarity)
    texts = texts.drop("bands").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    classes = texts.groupBy("label").agg(F.min("id").alias("class_id"),
                                         F.min_by(F.struct("h1", "h2"), F.struct(F.col("id").isNull(), "id", "node"))
                                         .alias("kept"), F.sum("copies").alias("class_size"))
    return materialize(texts.join(classes, "label")
                       .select("h1", "h2", "class_id", "class_size",
                               (F.struct("h1", "h2") == F.col("kept")).alias("kept"), F.col("id").alias("first_id")))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` (least id of its class), ``class_size``.

    A null text counts as an empty one. Texts that are equal are of one class, also those
    without any word; other texts are linked at the given similarity of their five-word
    shingles (a text of fewer words is one shingle). Repeated rows give repeated rows. A
    class whose rows all have a null id has a null ``class_id``. Other columns are ignored.
    """
    classes = _classes(docs, id_col, text_col, similarity).select("h1", "h2", "class_id", "class_size")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), *fingerprint(text))
    return rows.join(classes, ["h1", "h2"]).select(id_col, "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class: the one with the least id (nulls last).

    Columns are unchanged. Of repeated rows with that id and text one stays.
    """
    kept = _classes(docs, id_col, text_col, similarity).where("kept") \
        .select(F.col("h1").alias("_kept_h1"), F.col("h2").alias("_kept_h2"), F.col("first_id").alias("_kept_id"))
    h1, h2 = fingerprint(F.coalesce(F.col(text_col), F.lit("")))
    same = (F.col("_h1") == F.col("_kept_h1")) & (F.col("_h2") == F.col("_kept_h2")) \
        & F.col(id_col).cast("long").eqNullSafe(F.col("_kept_id"))
    rows = docs.withColumns({"_h1": h1, "_h2": h2}).join(with_small(kept), same, "left_semi")
    return rows.dropDuplicates(["_h1", "_h2"]).select(*docs.columns)
