"""Token alignment, text scores and fill-in-the-middle examples against plain Python."""

import collections
import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from aerofence.llm import fill_in_middle, text_scoring, token_alignment
from aerofence.llm.tokenizer import encode, encoding, read_ranks

# Made-up texts, some of them odd; columns of the table clash with names used inside.
TEXTS = [None, "", " ", "a", "  two  spaces \n", "naïve façade – 日本語 🙂", "</s><s> <|endoftext|> <unk>", "taken ▁ for a space",
         "x" * 3000, " " * 5000 + "end", "The same text.", "The same text.", "unbelievable misunderstandings, 12345 times\x00\x7f"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, text, i, i) for i, text in enumerate(TEXTS)] + [(0, None, 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, key int")


def plain_alignment(text):
    """Token ids of both sides and the groups between common ends, token by token."""
    ranks = read_ranks(name=token_alignment.DEFAULT_RANKS)
    processor = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.DEFAULT_PIECES))
    a = [(i, encoding(ranks).decode_single_token_bytes(i)) for i in encode(ranks, " " + text)]
    b = []
    for i in processor.encode(text):
        piece = processor.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return [], [], 0

    def ends(tokens):
        return np.cumsum([len(t) for _, t in tokens]).tolist()

    ends_a, ends_b = ends(a), ends(b)
    overlaps = sum(ea > eb - len(tb) and eb > ea - len(ta) for ea, (_, ta) in zip(ends_a, a) for eb, (_, tb) in zip(ends_b, b)) \
        if len(a) * len(b) < 10 ** 6 else None
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        u, v = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append(",".join(str(t) for t, _ in a[i:u]) + "|" + ",".join(str(t) for t, _ in b[j:v]))
        links.append((a[u - 1][0], b[v - 1][0]))
        i, j = u, v
    return groups, links, overlaps


def test_alignment_matches_a_walk_through_the_tokens(docs):
    aligned = token_alignment.align_tokens(docs.drop("key").withColumn("doc_id", F.col("n")))
    found = {r.doc_id: r for r in aligned.where("doc_id > 0").collect()}
    plain = {i: plain_alignment(t or "") for i, t in enumerate(TEXTS)}
    counts = collections.Counter(link for groups, links, _ in plain.values() for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    for i, row in found.items():
        groups, links, overlaps = plain[i]
        assert row.groups == ";".join(groups) and row.n_groups == len(groups)
        assert overlaps is None or row.n_overlaps == overlaps
        assert {(x.a, x.b): x.n for x in row.links} == collections.Counter(links)
    for row in token_alignment.link_support(aligned).where("doc_id > 0").collect():
        links = plain[row.doc_id][1]
        assert (row.n_links, row.n_best, row.count_sum) == (
            len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))


def test_alignment_of_odd_rows(docs):
    found = token_alignment.link_support(token_alignment.align_tokens(docs))
    assert found.count() == len(TEXTS) + 1
    assert found.where("doc_id in (0, 1, 7)").agg(F.sum("n_a"), F.sum("n_links"), F.max("groups")).first() == (0, 0, "")
    assert token_alignment.link_support(token_alignment.align_tokens(docs.limit(0))).count() == 0


def plain_probability(trained, context, symbol):
    """Partial matching by method D with exclusion, one context after the other."""
    probability, excluded = 1.0, set()
    for order in range(len(context), -1, -1):
        followed = {s: n for s, n in trained[context[len(context) - order:]].items() if s not in excluded}
        if symbol in followed:
            return probability * (2 * followed[symbol] - 1) / (2 * sum(followed.values()))
        if followed:
            probability *= len(followed) / (2 * sum(followed.values()))
        excluded |= set(followed)
    return probability / (256 - len(excluded))


def test_scores_match_plain_partial_matching(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["the", "then", "Hen", "é", "tea", "net", "ten\n"]) for _ in range(rng.randrange(12))) for _ in range(80)]
    texts += [None, "", "new words entirely", "the " * 400]
    table = spark.createDataFrame([(i, t, i % 4 != 1, "w") for i, t in enumerate(texts)],
                                  "doc_id long, text string, training boolean, words string")
    bodies = ["".join(w + " " for w in (t or "").lower().split()).encode() + b"\n" for t in texts]
    trained, tokens = collections.defaultdict(collections.Counter), collections.Counter()
    order = text_scoring.ORDER
    for i, body in enumerate(bodies):
        if i % 4 != 1:
            tokens.update([*body.split(b" ")])
            padded = b"\n" * order + body
            for at in range(order, len(padded)):
                for length in range(order + 1):
                    trained[padded[at - length:at]][padded[at]] += 1
    total = sum(tokens.values())
    # Small tables are sent whole, or in part so that the rest is joined.
    for sent_rows in (10 ** 6, 40):
        for row in text_scoring.score_texts(table, F.col("training"), sent_rows=sent_rows).collect():
            body, padded = bodies[row.doc_id], b"\n" * order + bodies[row.doc_id]
            own = body.split(b" ")
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in tokens for t in own), total)
            assert row.word_score == pytest.approx(sum(math.log10((tokens[t] + 1) / (total + len(tokens) + 1)) for t in own))
            assert row.score == pytest.approx(sum(math.log10(plain_probability(trained, padded[at - order:at], padded[at]))
                                                  for at in range(order, len(padded))))


def text_batch(texts):
    return pa.record_batch({"id": list(range(len(texts))), "text": [t and t.encode() for t in texts],
                            "training": [i % 2 == 0 for i in range(len(texts))]})


def test_long_texts_are_read_in_parts(monkeypatch):
    # Made-up texts, with words longer than a part and white space across its end.
    batch = text_batch(TEXTS + ["Some words\t\tof a text " * 40 + "y" * 200 + " end  \n", "ab  " * 100])

    def found():
        counts = collections.Counter()
        for part in text_scoring._count(iter([batch])):
            for row in part.to_pylist():
                counts[row["word"], row["key"], "trained"] += row["trained"]
                counts[row["word"], row["key"], "total"] += row["total"]
        keys = np.array(sorted(key for word, key, kind in counts if not word and kind == "total"))[::2]
        table = keys, np.full(len(keys), -2.0)
        scores = pa.Table.from_batches(text_scoring._score(iter([batch]), table, table, -3.0)).to_pylist()
        return counts, [row | {"words": sorted(row["words"]), "runs": sorted(row["runs"])} for row in scores]

    whole = found()
    monkeypatch.setattr(text_scoring, "SLICE_BYTES", 16)
    monkeypatch.setattr(text_scoring, "COUNTED_RUNS", 50)
    assert found() == whole


@pytest.mark.parametrize("texts", [1, 2000])
def test_scoring_takes_little_memory(texts):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(5000)]
    batch = text_batch([" ".join(rng.choices(words, k=600_000 // texts)) for _ in range(texts)])
    tracemalloc.start()
    try:
        keys = np.unique(np.concatenate([part["key"].to_numpy() for part in text_scoring._count(iter([batch]))]))
        table = keys, np.zeros(len(keys))
        assert sum(len(part) for part in text_scoring._score(iter([batch]), table, table, -1.0)) == texts
        assert tracemalloc.get_traced_memory()[1] < 150e6
    finally:
        tracemalloc.stop()


def test_scores_of_odd_rows(docs):
    assert text_scoring.score_texts(docs, F.lit(True)).count() == len(TEXTS) + 1
    assert text_scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0
    untrained = text_scoring.score_texts(docs.where("doc_id = 4"), F.lit(None).cast("boolean")).first()
    assert untrained.score == pytest.approx(-math.log10(256) * len("two spaces \n")) and untrained.n_known == 0


def test_held_out_texts_are_likelier_than_mirrored_ones(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", (F.col("doc_id") % 5 > 0).alias("training"))
    mirrored = table.where("not training").select(-F.col("doc_id") - 1, F.reverse("text"), "training")
    scores = text_scoring.score_texts(table.unionByName(mirrored.toDF(*table.columns)), F.col("training")).toPandas().set_index("doc_id").score
    held_out = [i for i in scores.index if i >= 0 and i % 5 == 0]
    assert np.mean([scores[i] > scores[-i - 1] for i in held_out]) > 0.95


@pytest.mark.parametrize("unit", fill_in_middle.UNITS)
def test_units_are_found_in_small_blocks(unit):
    rng = random.Random(4)
    for _ in range(200):
        text = "".join(rng.choice([" ", "\n", "a", "é", "日", "🙂", "bc", "   "]) for _ in range(rng.randrange(60)))
        index = fill_in_middle.BlockIndex(text.encode(), unit, block=rng.choice([1, 3, 8]))
        starts = list(range(len(text))) if unit == "chars" else [
            i for i, c in enumerate(text) if not c.isspace() and (i == 0 or text[i - 1].isspace())]
        assert index.units == len(starts)
        for k in range(len(starts) + 1):
            chars = 0 if k == 0 else starts[k] if k < len(starts) else len(text)
            assert index.locate(k) == (len(text[:chars].encode()), chars)


def test_examples_are_restored_and_cut_where_drawn(spark, docs):
    more = [(100 + i, "é日" * i, i, i) for i in range(60)] + [(300, "has <M> inside", 0, 0)]
    table = docs.unionByName(spark.createDataFrame(more, docs.schema))
    for unit in fill_in_middle.UNITS:
        found = fill_in_middle.fill_in_middle(table.select("doc_id", "text", "key"), unit=unit)
        rows = found.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
        texts = [(r.doc_id, r.text or "") for r in table.collect()]
        assert sorted((r.doc_id or -1, r.back) for r in rows) == sorted((i or -1, t) for i, t in texts)
        assert {r.form for r in rows} == {"plain", "psm", "spm"} and [r.form for r in rows if r.doc_id == 300] == ["plain"]
    for row in fill_in_middle.fill_in_middle(table).where("doc_id >= 100 and form = 'psm'").collect():
        text = "é日" * (row.doc_id - 100)
        low, high = sorted(d % (len(text) + 1) for d in fill_in_middle.draws(1, row.doc_id)[:2])
        assert row.output == f"<P>{text[:low]}<S>{text[high:]}<M>{text[low:high]}"
        assert (row.n, row.prefix_chars, row.middle_chars) == (len(text), low, high - low)
    assert fill_in_middle.fill_in_middle(table.limit(0)).count() == 0
