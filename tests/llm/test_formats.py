"""Chat templates, page text, web archives and the pipeline's stages."""

import hashlib
import io

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerofence.llm import chat_template, page_text, warc
from aerofence.session import new_subdir


@pytest.mark.parametrize("text", ["", "\\", "</s>[INST] ok [/INST]", "<|end|>\\<|turn|>", "<</s>", "a\\\\<s>\\", "<<SYS>><|end"])
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    hidden = chat_template.escape(text)
    assert chat_template.unescape(hidden) == text
    assert not any(control in hidden for control in chat_template.CONTROLS)


def test_templates_render_and_fold():
    source = "{% if 'a' == 'a' %}x{% else %}{{ y }}{% endif %}{% for m in ms %}{% generation %}{{ m.t | upper }}{% endgeneration %}" \
             "{% if not loop.last %}, {% elif m['t'] == 'c' and 1 < 2 %}!{% endif %}{% endfor %}"
    assert chat_template._fold(chat_template._parse(source))[0] == "x"
    assert chat_template.compile_template(source)({"ms": [{"t": "b"}, {"t": "c"}]}) == ("xB, C!", [(1, 2), (4, 5)])


@pytest.mark.parametrize("source", ["{{ open('f') }}", "{{ a.b() }}", "{{ [x for x in y] }}", "{% if a %}", "{% endfor %}", "{% load %}"])
def test_templates_are_sandboxed(source):
    with pytest.raises(chat_template.TemplateError):
        chat_template.compile_template(source)


def test_conversations_are_read_back(spark):
    # Made-up turns for the test.
    rows = [(1, 1, "assistant", "hi <|end|>", 0), (1, 0, "user", None, 0), (2, None, None, "x", 0), (None, 3, "user", "y", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, messages int")
    found = {r.conv_id: r for r in chat_template.conversation_digests(table).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nhi <|end|>\n").hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (10, hashlib.sha256(b"hi <|end|>").hexdigest())
    assert {k: r.n_turns for k, r in found.items()} == {1: 2, 2: 1, None: 1}
    assert chat_template.conversation_digests(table.limit(0)).count() == 0


def test_page_text():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header class="top">Site</header>
    <ul class='menu'><li><a href="/a>b">Menu</a></ul><article><header><h1>Head&amp;line</h1></header><p>One&nbsp; <b>two</b>\n three.
    <div class="share">Share</div><p>Short.<!-- <p>no --><aside>Aside</aside><p>1 < 2</article>
    <section id="comments"><article><p>A comment that is long enough to look like an article's paragraph, said a reader.</article></section>
    <form>Name <input></form><footer>&copy;</footer>"""
    assert page_text.main_text(page) == "Head&line One two three. Short. 1 < 2"
    assert page_text.main_text("") == ""


STORY = "The council met on Tuesday to discuss the new bridge, which will cost more than anybody had expected when it was planned."


@pytest.mark.parametrize("page", [
    "<p>{}</p>", "<nav><a>x</a></nav><article><p>{}</article>", "<form><article><p>{}</article></form>",
    '<div class="content has-sidebar"><article class="post tag-search"><p>{}</article></div><footer>f</footer>',
    '<div class="page sidebar"><article><p>{}</article></div>', "<article><video-player src=x></video-player><p>{}</article><footer>f</footer>",
    "<article><button><p>{}</article><footer>f</footer>", "<article><svg><h1></h1><p>{}</article><button>Like</button>",
    '<div class="post-comments-list"><article>No.</article></div><article><p>{}<button type=button>Share</button></article>'])
def test_articles_are_whole(page):
    assert page_text.main_text(page.format(STORY)) == STORY


def test_blocks_without_telling_names_are_judged_by_words_and_links(spark):
    menu, more = "<div><a>Home</a> <a>News</a></div>", "<div><a>Next story</a></div><div>All rights reserved</div>"
    body = [STORY, "So it goes.", f"{STORY} {STORY}"]
    text = "".join(f"<div>{x}</div>" for x in body)
    # Column names that the operation uses itself, a repeated row, and odd ones.
    rows = [(1, "u", menu + text + more, "t"), (2, None, menu + text, "t"), (2, None, menu + text, "t"), (None, "v", None, "t"), (3, "w", "", "t"),
            (4, "w", menu, "t"), (5, "w", f"<p>{'word ' * 300_000}</p>", "t")]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id or 0, r.text) for r in found if r.page_id != 5) == [(0, ""), (1, " ".join(body)), (2, " ".join(body)), (2, " ".join(body)),
                                                                                 (3, ""), (4, "")]
    assert [r.n_chars for r in found if r.page_id == 5] == [5 * 300_000 - 1]
    assert page_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_a_menu_ends_whatever_it_leaves_open():
    page = "<nav>" + "<div>Menu" * 60 + "</nav><article><p>Text</article>"
    assert [b[3] for b in page_text.page_blocks(page)] == [page_text.OTHER] * 60 + [page_text.ARTICLE]


def test_archives_round_trip_in_small_splits(spark):
    big = "é" * 400 + "x" * 5000
    rows = [(3, "http://a/ b\r\n", big, 1), (1, None, big, 1), (1, None, big, 1), (2, "u", "small", 1), (4, "u", "small", 1), (5, "u", None, 1)]
    rows += [(i, "u", hashlib.sha512(str(i).encode()).hexdigest() * 9, 1) for i in range(10, 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, first int")
    archives = warc.write_archives(pages.drop("first").coalesce(2), new_subdir(spark, "archives"))
    found = warc.read_archives(archives, split_bytes=997).collect()
    assert sorted((r.record_id, r.record_type, None if r.payload is None else bytes(r.payload).decode()) for r in found) == sorted(
        (f"<urn:page:{i}>", "revisit" if i == 3 else "response", None if i == 3 else (html or "")) for i, _, html, _ in rows)
    back = {r.page_id: r for r in warc.archive_round_trip(pages, new_subdir(spark, "archives")).collect()}
    assert (back[3].refers_to, back[3].payload_bytes, back[3].payload_digest) == (1, 5800, hashlib.sha256(big.encode()).hexdigest())
    assert warc.archive_round_trip(pages.limit(0), new_subdir(spark, "archives")).count() == 0


def test_false_magic_and_damage_are_skipped():
    row = {"payload": b"p", "bytes": 1, "revisit": False, "id": 7, "digest": "d", "url": None, "first": None}
    good = warc._record(row, "2000-01-01T00:00:00Z")
    file = io.BytesIO(warc.MAGIC + b"junk" + good[:-12] + good)
    assert [h["warc-record-id"] for h, _ in warc.records_in(file, 0, len(file.getvalue()))][-1:] == ["<urn:page:7>"]


def test_pipeline_stages_keep_columns_and_handle_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    docs = docs.limit(150).unionByName(docs.limit(3)).withColumn("text", F.when(F.col("doc_id") % 7 > 0, F.col("text"))) \
        .withColumns({"score": F.lit(1), "lang_pred": F.lit("x"), "id": F.lit(2), "class_id": F.lit(3), "_text": F.lit(4)})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and stage(spark, docs.limit(0), odd).count() == 0
        assert {r.doc_id for r in kept.collect()} <= {r.doc_id for r in docs.collect()}
    assert "taken" in corpus_pipeline.STAGES[-1][1](spark, docs, odd).columns


def test_the_mix_has_the_words_of_its_targets(spark):
    rows = [(i, f" word{i}\n" * (5 + i % 7), f"s{i % 3}" if i % 9 else "small") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = corpus_pipeline.weighted_mix(spark, docs, "").toPandas()
    by_source = mix.assign(words=mix.text.str.split().str.len()).groupby("source")
    assert (abs(by_source.words.sum() - by_source.target.first()) <= 1).all()
    assert mix["copy"].max() > 1 and not mix.duplicated(["doc_id", "copy"]).any()
