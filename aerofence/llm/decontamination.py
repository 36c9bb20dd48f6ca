"""Benchmark decontamination: short test items found inside long documents.

A document holds an item if it contains at least a given share of the item's word shingles.
Comparing whole sets would drown an item of thirty shingles in a document of thousands, so
the search is by containment. Items are partitioned by size, and each size class has a
MinHash sketch (the item's shingles with the least hashes) just long enough that whatever
holds the share must hold a shingle of the sketch. Documents that hold one are candidates;
the exact containment of the item's shingles decides. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofence.llm.common import fingerprint, materialize, with_small

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def _shingles(df: DataFrame, text: Column, size: int, *keep: str) -> DataFrame:
    """``df``'s columns ``keep`` and one row per shingle of ``text`` with its ``hash``.

    Words are runs of letters and digits in lower case. Texts of fewer than ``size`` words
    have no shingle.
    """
    words = df.select(*keep, F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+").alias("_words"))
    count = F.greatest(F.size("_words") - (size - 1), F.lit(0))
    names = [f"w{i}" for i in range(size)]
    runs = words.select(*keep, F.inline(F.arrays_zip(*[F.slice("_words", F.lit(i + 1), count) for i in range(size)]))
                        .alias(*names))
    # Splitting leaves an empty string before leading and after trailing separators.
    return runs.where((F.col(names[0]) != "") & (F.col(names[-1]) != "")).select(*keep, F.xxhash64(*names).alias("hash"))


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The shingles ``item, hash`` by which items are searched, from ``item, hash, n``.

    An item of n shingles is contained if at most ``(1 - containment) * n`` are missing, so
    one more than that many of its shingles cannot all be missing. Upper bounds of the size
    classes are powers of two; all items of a class take the number that its largest possible item needs.
    """
    largest = F.pow(F.lit(2), F.ceil(F.log2("n")))
    needed = F.floor(F.lit(1 - containment) * largest + 1e-9) + 1
    order = Window.partitionBy("item").orderBy("hash")
    return items.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= needed).select("item", "hash")


def _contaminated_texts(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """Texts that hold an item, by their fingerprints: ``h1, h2, item, containment``."""
    items = _shingles(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")),
                      F.col("text"), SHINGLE_WORDS, "item").distinct()
    items = materialize(items.withColumn("n", F.count("*").over(Window.partitionBy("item"))))
    sketches = materialize(item_sketches(items, containment))
    texts = docs.select(*fingerprint(F.col(text_col)), F.col(text_col).alias("text"))
    suspects = materialize(_shingles(texts, F.col("text"), SHINGLE_WORDS, "h1", "h2")
                           .join(with_small(sketches), "hash").select("h1", "h2").distinct())
    held = _shingles(texts.join(with_small(suspects), ["h1", "h2"], "left_semi"), F.col("text"), SHINGLE_WORDS, "h1", "h2") \
        .join(with_small(items), "hash").distinct()
    found = held.groupBy("h1", "h2", "item", "n").agg(F.count("*").alias("held")) \
        .where(F.col("held") >= containment * F.col("n") - 1e-9)
    return materialize(found.select("h1", "h2", "item", (F.col("held") / F.col("n")).alias("containment")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       **options) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ``id_col, item_id, containment``.

    Null and empty texts hold nothing. Items of fewer than five words are too short to tell
    from ordinary phrases and match nothing. Every text is searched by itself, also where
    rows share an id or have none; a pair of id and item is given once, with the largest
    containment. Rows that repeat an item's id count as one item. Other columns are ignored.
    """
    found = _contaminated_texts(docs, benchmark, text_col, **options)
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), *fingerprint(F.col(text_col)))
    return rows.join(with_small(found), ["h1", "h2"]).groupBy("doc", "item").agg(F.max("containment").alias("containment")) \
        .select(F.col("doc").alias(id_col), F.col("item").alias("item_id"), "containment")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; columns are unchanged."""
    found = _contaminated_texts(docs, benchmark, text_col, **options) \
        .select(F.col("h1").alias("_found_h1"), F.col("h2").alias("_found_h2")).distinct()
    h1, h2 = fingerprint(F.col(text_col))
    return docs.join(with_small(materialize(found)), (h1 == F.col("_found_h1")) & (h2 == F.col("_found_h2")), "left_anti")
