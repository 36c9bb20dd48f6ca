"""Token totals for every context limit from one exact histogram of document lengths.

Documents are encoded and counted by length. The suffix sums of that histogram answer, for
each length L that occurs: how many documents and tokens are in documents of L tokens or
more, which quantile L is, and how many tokens remain if every document is cut at L.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofence.llm.common import materialize, text_slices
from aerofence.llm.tokenizer import encode, read_ranks

# Lengths that are summed by one task; the sums of whole blocks are few.
BLOCK = 4096


def count_tokens(docs: DataFrame, text_col: str = "text", ranks: str | None = None) -> DataFrame:
    """One column ``n_tokens`` with the encoded length of every row's text (null: 0)."""
    content = read_ranks(ranks)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array([len(encode(content, x)) for x in texts], pa.int64())], ["n_tokens"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(lengths, "n_tokens long")


def length_histogram(docs: DataFrame, text_col: str = "text", ranks: str | None = None) -> DataFrame:
    """One row per encoded length that occurs, with totals over all documents.

    ``n_tokens``; ``documents`` of that length; ``documents_from`` and ``tokens_from``: in
    documents of at least that length; ``quantile``: share of documents of at most that
    length; ``truncated_tokens``: all tokens if every document is cut at that length. Null
    and empty texts have length 0. Repeated rows count each time; an empty table gives no row.
    """
    counts = materialize(count_tokens(docs, text_col, ranks).groupBy("n_tokens").agg(F.count("*").alias("documents"))
                         .withColumn("tokens", F.col("n_tokens") * F.col("documents"))
                         .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    blocks = blocks.select("block", F.coalesce(F.sum("d").over(above), F.lit(0)).alias("documents_above"),
                           F.coalesce(F.sum("t").over(above), F.lit(0)).alias("tokens_above"),
                           F.sum("d").over(Window.partitionBy()).alias("all_documents"),
                           F.sum("t").over(Window.partitionBy()).alias("all_tokens"))
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    return counts.join(F.broadcast(blocks), "block") \
        .withColumn("documents_from", F.sum("documents").over(inside) + F.col("documents_above")) \
        .withColumn("tokens_from", F.sum("tokens").over(inside) + F.col("tokens_above")) \
        .select("n_tokens", "documents", "documents_from", "tokens_from",
                (1 - (F.col("documents_from") - F.col("documents")) / F.col("all_documents")).alias("quantile"),
                (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from"))
                .alias("truncated_tokens"))
