"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofence.llm.common import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Re-link the neighbours of every node to the least node next to it.

    The large step moves the neighbours above the node, the small step the node itself and
    the neighbours below it.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if large:
        both = both.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    moved = both.join(least, "node")
    if large:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")) \
            .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the least node of its component: columns ``node, label``.

    ``links`` has long columns ``a, b``. The least node itself is not listed. All work is
    grouping and joining; the number of steps grows with the logarithm of the longest path.
    """
    current = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        current = materialize(_star(_star(current, large=True), large=False))
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = state
