"""From raw documents to a training mix, in stages that can each be stored and resumed.

Every stage takes the documents its predecessor kept. Run the whole with ``run``; each
stage's result is written to the session's shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofence.llm import decontamination, language, mixing, near_duplicates, secrets
from aerofence.llm.common import WORD
from aerofence.session import new_subdir
from aerofence.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text reads like one of the languages of the labelled documents.

    ``lang`` becomes the predicted language. Texts without letters go. Without any labelled
    document nothing can be told, and only those go.
    """
    columns = docs.columns
    profiles = language.train(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Numbered columns cannot clash with those that are added.
    numbered = {name: f"_{i}" for i, name in enumerate(columns)}
    found = language.identify_language(docs, profiles, [F.col(f"`{c}`").alias(n) for c, n in numbered.items()],
                                       limits=language.score_limits(docs, profiles))
    return found.where(F.col("lang_pred") != language.UNKNOWN) \
        .select(*[F.col("lang_pred" if c == "lang" else n).alias(c) for c, n in numbered.items()])


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def free_of_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by their kind; ``n_chars`` follows the text."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts of a mix by source weights, one row for each time that a document is taken.

    ``copy`` counts a document's rows from 1. Where only a part of a document is taken, the
    text ends after its leading ``part`` words; ``n_chars`` follows the text. The other
    columns of the mix are those of the whole document.
    """
    mix = mixing.mix_sources(docs).where("taken > 0")
    times = F.col("epochs") + F.when(F.col("part") > 0, 1).otherwise(0)
    rows = mix.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), times.cast("long"))))
    words = F.regexp_extract_all("text", F.lit(rf"(?s)[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = (F.col("copy") > F.col("epochs")) & (F.col("part") < F.col("size"))
    rows = rows.withColumn("text", F.when(cut, F.array_join(F.slice(words, F.lit(1), F.col("part").cast("int")), ""))
                           .otherwise(F.col("text")))
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rows


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_texts),
    ("benchmarks", free_of_benchmarks),
    ("secrets", free_of_secrets),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the mix."""
    docs, out = read_table(spark, folder, "documents"), new_subdir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
