"""Mixing document sources to target weights by weighted sampling without replacement.

Every source gets a target size in words. The mix takes whole epochs of a source as often
as they fit, then part of one more. For that part each document draws an exponential key
whose rate is its quality weight (Efraimidis-Spirakis), and documents are taken in order of
their keys until the budget is used up. The document at the boundary gives only the words
still missing, so a source's total is its target exactly, rounded to a word.

Only sizes and keys are sorted: they are summed by source and key range first, and the
prefix sums of single documents are formed inside the one range that holds the boundary.
The documents themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofence.llm.common import WORD, materialize, with_small

MAX_REPEATS = 3
# Documents that share a key range on average.
RANGE_DOCUMENTS = 5_000


def word_count(text: Column) -> Column:
    """Number of words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_quality(text: Column, size: Column) -> Column:
    """A simple quality weight: 1 at six characters a word, less for shorter and longer words."""
    ratio = F.length(text) / F.greatest(size, F.lit(1)) / 7
    return F.coalesce(1 / (1 + F.abs(F.log(F.greatest(ratio, F.lit(0.01))))), F.lit(1.0))


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for ``sources`` (one row per ``source``) by code point, null last."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((order - 1) % 3 + 1).cast("double"))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Targets share the sum of all sizes by weight. None exceeds ``max_repeats`` times its
    source's size; what is above is shared again by weight among the rest. With the sources
    ordered by the share at which they reach their limit, the limited ones come first.
    """
    limit = F.lit(max_repeats) * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) \
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    # The first source below its limit sets the share of all later ones; theirs would be less.
    level = F.max(F.when(F.col("share") * F.col("weight") <= limit, F.col("share"))).over(everything)
    shared = sources.withColumn("share", share).withColumn("level", level)
    return shared.withColumn("target", F.least(limit.cast("double"), F.coalesce("level", F.lit(float("inf")))
                                               * F.col("weight"))).drop("share", "level")


def _boundaries(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's fractional epoch ends: one row per source.

    ``cut_key`` is the key of the boundary document and ``cut_share`` the share of it taken.
    """
    plans = targets.withColumn("epochs", F.when(F.col("source_size") > 0,
                                                F.floor(F.round("target") / F.col("source_size"))).otherwise(0)) \
        .withColumn("budget", F.round("target").cast("long") - F.col("epochs") * F.col("source_size")) \
        .withColumn("ranges", F.ceil(F.col("documents") / RANGE_DOCUMENTS))
    plans = materialize(plans)
    same = F.col("source").eqNullSafe(F.col("_source"))
    small = with_small(plans.select(F.col("source").alias("_source"), "ranges", "budget"))
    # Keys are spread evenly enough over ranges of exp(-key).
    ranged = rows.join(small, same).drop("_source") \
        .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * F.col("ranges")))
    sums = ranged.groupBy("source", "range", "budget").agg(F.sum("size").alias("size"))
    by_range = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut_ranges = sums.withColumn("before", F.coalesce(F.sum("size").over(by_range), F.lit(0))) \
        .where("before < budget and before + size >= budget") \
        .select(F.col("source").alias("_source"), F.col("range").alias("_range"), "before")
    cut_ranges = materialize(cut_ranges)
    # Equal keys (repeated rows) share what is left for them.
    keys = ranged.join(with_small(cut_ranges), same & (F.col("range") == F.col("_range"))) \
        .groupBy("source", "budget", "before", "key").agg(F.sum("size").alias("size"))
    by_key = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = keys.withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(by_key), F.lit(0))) \
        .where("before < budget and before + size >= budget") \
        .select(F.col("source").alias("_source"), F.col("key").alias("cut_key"),
                ((F.col("budget") - F.col("before")) / F.col("size")).alias("cut_share"))
    return plans.join(cuts, same, "left").select("source", "source_size", "target", "epochs", "cut_key", "cut_share")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights=cyclic_weights, quality=plain_quality, max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """``docs`` with what the mix takes of each document.

    Adds ``size`` (words), ``source_size``, ``target`` (of its source), ``epochs`` (how often
    the whole document is taken), ``part`` (leading words taken once more) and ``taken``
    (all words, repeats counted). A column of ``docs`` with such a name is replaced.

    ``weights`` adds ``weight`` to a table of one row per ``source``; ``quality`` gives a
    document's weight from its text and size. A null source is a source, a null text has no
    words. Keys come from a hash of id and text: reruns agree, and repeated rows are taken
    alike. A source without words has target 0.
    """
    size = word_count(F.col(text_col))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11) + 0.5) / float(1 << 53)
    key = -F.log(uniform) / F.greatest(quality(F.col(text_col), F.col("_size")), F.lit(1e-6))
    sized = docs.withColumn("_size", size).withColumn("_key", key)
    rows = materialize(sized.select(F.col(source_col).alias("source"), F.col("_size").alias("size"),
                                    F.col("_key").alias("key")))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    cuts = materialize(_boundaries(rows, source_targets(weights(totals), max_repeats)))
    cuts = with_small(cuts.select(*[F.col(c).alias(f"_cut_{c}") for c in cuts.columns]))
    part = F.when(F.col("_key") < F.col("_cut_cut_key"), F.col("_size")) \
        .when(F.col("_key") == F.col("_cut_cut_key"), F.round(F.col("_size") * F.col("_cut_cut_share"))) \
        .otherwise(0).cast("long")
    added = {"size": F.col("_size"), "source_size": F.col("_cut_source_size"), "target": F.col("_cut_target"),
             "epochs": F.col("_cut_epochs"), "part": part}
    added["taken"] = added["epochs"] * added["size"] + part
    kept = [F.col(c) for c in docs.columns if c not in added]
    return sized.join(cuts, F.col(source_col).eqNullSafe(F.col("_cut_source"))) \
        .select(*kept, *[value.alias(name) for name, value in added.items()])
