"""Quality rules: fixed limits, and divergence from the language's usual distributions.

A document is profiled by two histograms, one of character classes and one of common words.
Each is compared with the mean histogram of the documents of its language by the
Jensen-Shannon distance (0: the same, 1: nothing in common). Short texts have rough
histograms, so the distances only count from a minimum length on. Everything is DataFrame
functions; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofence.llm.common import materialize, with_small

# The most frequent words of English, German, French and Spanish; some are shared.
COMMON_WORDS = (
    "the of and to in a is that for it as was with be by on "
    "der die und den von zu das mit sich des auf für ist im dem nicht "
    "de la le et les en un du une que est pour qui dans par sur "
    "el y los se del las por con no su para es al lo"
).split()

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Distances above which a document does not read like its language. The distance of common
# words grows for short texts, hence its own minimum length.
MAX_CHARACTER_DISTANCE = 0.24
MAX_WORD_DISTANCE = 0.3
MIN_WORDS_FOR_COMMON_WORDS = 150


def _add_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words covered by windows of three that occur more than once.

    ``_windows`` holds the windows' hashes. Each hash gives up its highest bits for its
    position; once sorted, equal windows are next to each other. Texts without a repeated
    window, most of them, skip all that. Each step is a column of its own, so that none is
    computed twice.
    """
    bits = F.ceil(F.log2(F.size("_windows") + 1)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1

    def both(a: Column, b: Column) -> Column:
        return F.when(F.call_function("shiftrightunsigned", a.bitwiseXOR(b), F.col("_bits")) == 0,
                      F.array(a.bitwiseAND(F.col("_mask")), b.bitwiseAND(F.col("_mask"))))

    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda h, i: F.call_function("shiftleft", h, F.col("_bits")).bitwiseOR(i.cast("long")))
    follow = F.size("_placed") - 1
    pairs = F.zip_with(F.slice("_placed", F.lit(1), follow), F.slice("_placed", F.lit(2), follow), both)
    covered = F.array_union(F.array_union("_starts", F.transform("_starts", lambda p: p + 1)),
                            F.transform("_starts", lambda p: p + 2))
    return rows.withColumn("_bits", bits).withColumn("_mask", mask) \
        .withColumn("_placed", F.when(repeats, F.sort_array(placed))) \
        .withColumn("_starts", F.array_distinct(F.flatten(F.array_compact(pairs)))) \
        .withColumn("n_repeat_words", F.when(F.col("_starts").isNull(), 0).otherwise(F.size(covered)).cast("long"))


def _profiles(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """The counts behind all rules, one row per row of ``docs``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    word = F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(F.col(id_col), F.col(lang_col).alias("_lang"), text.alias("_text")) \
        .withColumn("_words", word).withColumn("_lines", lines)
    count = F.greatest(F.size("_words") - 2, F.lit(0))
    triples = F.arrays_zip(*[F.slice("_words", F.lit(i + 1), count) for i in range(3)])
    rows = rows.select(
        id_col, "_lang", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(triples, lambda t: F.xxhash64(t)).alias("_windows"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).alias("_upper"),
        F.regexp_count("_text", F.lit(r"[0-9]")).alias("_digits"),
        F.regexp_count("_text", F.lit(r"[.,;:!?'\"()/_-]")).alias("_marks"),
        F.filter("_words", lambda w: w.isin(COMMON_WORDS)).alias("_common"))
    other = F.col("word_chars") - F.col("n_symbols") - F.col("_upper") - F.col("_digits") - F.col("_marks")
    classes = [F.greatest(other, F.lit(0)), "n_symbols", "_upper", "_digits", "_marks"]
    common = [F.size("_common") - F.size(F.array_remove("_common", w)) for w in dict.fromkeys(COMMON_WORDS)]
    return _add_repeated_words(rows).select(
        id_col, "_lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.array(*classes).cast("array<int>").alias("_characters"),
        F.array(*common, F.col("n_words") - F.size("_common")).cast("array<int>").alias("_word_counts"))


def _shares(counts: Column) -> Column:
    total = F.greatest(F.aggregate(counts, F.lit(0.0), lambda s, x: s + x), F.lit(1e-9))
    return F.transform(counts, lambda x: x / total)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, between 0 and 1."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: its counts, distances and the verdict ``kept``.

    ``base_failed`` is true for texts under 50 words or with more than half of their words in
    repeated windows of three words. Other texts are kept unless a distance exceeds its
    limit. Null texts count as empty ones. Documents without a language are compared with
    each other. Other columns are ignored.
    """
    rows = materialize(_profiles(docs, id_col, text_col, lang_col))
    long = rows.where(F.col("n_words") >= MIN_WORDS)
    means = {}
    for name in ("_characters", "_word_counts"):
        shares = long.select("_lang", F.posexplode(_shares(F.col(name))).alias("bin", "share"))
        mean = shares.groupBy("_lang", "bin").agg(F.avg("share").alias("share"))
        means[name] = mean.groupBy(F.col("_lang").alias("_of")).agg(
            F.transform(F.sort_array(F.collect_list(F.struct("bin", "share"))), lambda x: x["share"]).alias(f"{name}_mean"))
    references = means["_characters"].join(means["_word_counts"].withColumnRenamed("_of", "_of2"),
                                           F.col("_of").eqNullSafe(F.col("_of2"))).drop("_of2")
    judged = rows.join(with_small(materialize(references)), F.col("_lang").eqNullSafe(F.col("_of")), "left")
    judged = judged.withColumn("character_distance", jensen_shannon(_shares(F.col("_characters")), F.col("_characters_mean"))) \
        .withColumn("word_distance", jensen_shannon(_shares(F.col("_word_counts")), F.col("_word_counts_mean")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    diverges = (F.col("character_distance") > MAX_CHARACTER_DISTANCE) \
        | ((F.col("n_words") >= MIN_WORDS_FOR_COMMON_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE))
    return judged.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"),
                         (~base_failed & ~F.coalesce(diverges, F.lit(False))).alias("kept"),
                         "character_distance", "word_distance")
