"""The corpus operations over a folder of tables: one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofence.llm import (decontamination, fill_in_middle, language, mixing, near_duplicates, page_text, quality, secrets,
                           text_scoring, token_alignment, token_counts, warc)
from aerofence.session import new_subdir
from aerofence.sources.tables import read_table


def mix_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents by source weights 1, 2, 3, ... takes of each document."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "epochs", "part")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and how much of it they hold."""
    return decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_main_text(read_table(spark, folder, "pages"))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    return token_counts.length_histogram(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the pattern matches, and all spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"), count("random"))


def held_out(doc_id: Column) -> Column:
    """Documents kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is held out of training."""
    docs = read_table(spark, folder, "documents")
    profiles = language.train(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_language(docs, profiles, ["doc_id", held_out(F.col("doc_id")).alias("held_out")])
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, distribution distances and the verdict for every document."""
    return quality.quality_rules(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from newly written web archives."""
    return warc.archive_round_trip(read_table(spark, folder, "pages"), new_subdir(spark, "archives"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how usual its links are."""
    aligned = token_alignment.align_tokens(read_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.link_support(aligned.withColumn("groups_sha256", digest).drop("groups"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document; a seventh of the documents is held out of training."""
    left_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = text_scoring.score_texts(read_table(spark, folder, "documents"), ~left_out)
    return scores.select("doc_id", left_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         F.col("word_score").alias("base_score"), "score")


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle example and of the text restored from it."""
    examples = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(text, 256).alias("restored_sha256"))
