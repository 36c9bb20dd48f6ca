"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is cut into blocks at its block elements. Each block is described by its number of
words, its link density (share of words inside links), the same of the blocks before and
after it, and whether the nearest element that names its part of the page is an article or
a surrounding part such as a menu. A decision tree, grown from a few labelled pages, tells
which blocks belong to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofence.llm.common import text_slices

# Comments, elements whose content is not text of the page, tags, and other markup. Scripts and the like hide all
# text up to their end. Other elements without an end hide nothing: a part of the article inside them, or a
# second one of their name, shows that the first was never closed.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(script|style|iframe|textarea|title)(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)
    |<(?:(?:button|select)(?=[\s/>])[^>]*>(?:[^<]|<(?!/?(?:button|select|p|div|h[1-6]|article|section|main)[\s/>]))*+</(?:button|select)\s*>
     |(noscript|template|svg|object|math|canvas|audio|video)(?=[\s/>])[^>]*(?<!/)>
      (?:[^<]|<(?!/?(?:\2|h[1-6]|article|section|main)[\s/>]))*+</\2\s*>)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>
    |</?[a-zA-Z][^>]*>
    |<[!?][^>]*>""", re.VERBOSE | re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements inside a line of text; all others end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr img".split())
# Elements that hold a part of the page and are closed explicitly.
CONTAINERS = set("article main nav header footer aside form section div ul ol dl table menu dialog figure details".split())
ARTICLE_ELEMENTS = {"article", "main"}
AROUND_ELEMENTS = {"nav", "footer", "aside", "menu", "dialog"}
# Words in class, id and role attributes that name parts around the article.
AROUND_NAMES = set(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs byline "
    "consent cookie cookies copyright disclaimer feedback footer form gdpr legal login menu modal nav "
    "navbar navigation newsletter notice notification pager pagination popup promo promotion "
    "respond search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar "
    "topbar widget widgets".split())
# The same for parts that hold articles of their own, such as readers' comments.
OTHER_ARTICLES = set("comment comments discussion recommended related replies reply".split())
ARTICLE_NAMES = {"article", "main", "post", "entry", "story"}
# Words that say nothing about the part when joined to one of the above, as in "site-footer".
PLACE_WORDS = set("area bar block bottom box container element global header inner item left link links list meta msg outer "
                  "page panel post primary right row secondary section site small text top unit wrap wrapper".split())
KNOWN_WORDS = AROUND_NAMES | OTHER_ARTICLES | ARTICLE_NAMES | PLACE_WORDS
# Parts of a page: the article, a part around it, and one that holds other articles.
ARTICLE, UNNAMED, AROUND, OTHER = 1, 0, -1, -2

# Invented pages for growing the tree: a block that starts with + belongs to the article.
LABELLED_PAGES = (
    """<nav><ul><li><a>Home</a><li><a>News</a><li><a>Weather report</a></ul></nav><article><h1>+River rises again</h1>
    <p>+The river rose by two metres over night and flooded the lower town before anybody could close the gates.
    <p>+Nobody was hurt.<p>+The mayor said that the <a>gates</a> would be repaired before the next season starts.
    <ul><li>+Two roads are closed<li>+Buses go round</ul><p>+<a>A full map</a></article>
    <aside><p>The five best boats you can buy this summer, tested by our readers</aside><footer>(c) River News</footer>""",
    """<div class=header>The Daily Example</div><div class=ad>Buy now and save on all our garden chairs this week</div>
    <article><p>+Short.<p>+Bread needs flour, water, salt and time, and of these time matters most.</article>
    <section class=comments><p>I have baked this bread every week since the spring and my family loves it, thank you
    so much for writing it down.<p>Great!</section><form>Your name and your comment</form>""",
    """<div><a>Start</a> <a>Contact</a> <a>About us</a></div><div>+How to tie a knot</div><div>+Take the end of the rope
    in your right hand and lay it over the standing part so that it forms a loop of the size you need.</div>
    <div>+Then pull.</div><div>+Pass the end through the loop from below, round the standing part and back down again,
    then pull everything tight.</div><div><a>Previous</a> <a>Next</a></div><div>All rights reserved</div>""",
    """<div><a>Log in</a></div><div><a>Cheap flights</a> <a>Hotels</a> <a>Cars</a></div><p>+The old lighthouse on the
    island was built by hand from local stone and has guided ships for more than two hundred years.</p><p>+It is open
    to visitors from May, and the <a>ferry</a> takes about twenty minutes from the harbour on a calm day.</p>
    <div><a>Ten places to see before the winter comes</a></div><div><a>Why lighthouses still matter to sailors</a></div>
    <div>Imprint</div>""",
    """<main><h2>+Answer</h2><p>+Yes.<p>+<a>See the rules</a><p>+Every player draws one card, and the one with the highest
    card begins the first round of the game.</main><div class=cookie-notice><p>We use cookies to make this site work and
    to learn how visitors use it, and you can change your choice at any time.<p>Accept</div>""",
    """<div class=banner>Our spring sale ends on Sunday</div><p>+Bees find their way home by the sun, by landmarks and by smell,
    and young bees practise on short flights in front of the hive before they leave it.</p><p>+Rain keeps them in.</p>
    <p>+On warm days a strong hive sends out thousands of bees, which visit the flowers of a whole valley until dusk.</p>
    <div class=sidebar><p>Our readers have sent us hundreds of pictures of their gardens, and the best of them will be shown
    in the town hall for the whole month of June.<p>Subscribe to our letter about gardens and get a packet of seeds for free
    with the first issue, as long as stocks last and only inside the country.</div>
    <div id=comments><p>We had a swarm in our chimney last year and the fire brigade came to take it away, which took them
    the whole afternoon.<p>My grandfather kept bees behind the house all his life and was never stung more than once in any
    summer, or so he said.</div>""",
    # Pages that end with the article, and some that hold little else.
    """<div><a>Start</a> <a>Archive</a></div><div>+The first snow</div><div>+It fell early this year and stayed on the roofs until
    noon, while the children were already out with their sledges.</div><div>+By evening it was gone.</div>""",
    """<p>+A single paragraph is all that this page has to say about the old mill by the river and its last miller.</p>""",
    """<p>+A short note.</p>""",
    """<div><a>Home</a></div><p>+The library is closed on Monday because the heating is being repaired, and books can be returned on
    Tuesday without a fee.</p>""",
    """<div><a>Home</a> <a>Recipes</a></div><p>+Peel the apples, cut them into thin slices and lay them on the dough in rows that
    overlap a little.</p><p>+Bake for forty minutes.</p><p>+Let the cake cool down before you cut it, or the slices will fall apart on the
    plate.</p><p>+Enjoy!</p>""",
    """<article><p>+Only this.</article>""",
)


def page_blocks(html: str) -> list[tuple[str, int, int, int]]:
    """Text, words, words inside links, and part of every block."""
    blocks: list[tuple[str, int, int, int]] = []
    stack: list[tuple[str, int]] = []
    opened = dict.fromkeys(CONTAINERS, 0)
    pieces: list[str] = []
    linked: list[str] = []
    part = at = 0
    in_link = False

    def end_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append((text, text.count(" ") + 1, len(unescape(" ".join(linked)).split()), part))
        pieces.clear()
        linked.clear()

    def add(text: str) -> None:
        pieces.append(text)
        if in_link:
            linked.append(text)

    for mark in _MARKUP.finditer(html):
        closing, tag, attributes = mark[3], mark[4], mark[5]
        if mark.start() > at:
            add(html[at:mark.start()])
        at = mark.end()
        name = (tag or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not closing
        if name in INLINE:
            continue
        end_block()
        in_link = False
        if name not in CONTAINERS:
            continue
        if not closing:
            stack.append((name, part))
            opened[name] += 1
            part = _part_of(name, attributes, part)
        elif opened[name]:
            while stack:
                open_name, part = stack.pop()
                opened[open_name] -= 1
                if open_name == name:
                    break
    add(html[at:])
    end_block()
    return blocks


def _part_of(name: str, attributes: str, outer: int) -> int:
    """The part of the page that an element starts, or the one around it.

    A name counts as a whole: "site-footer" is a footer, but "has-sidebar" is no sidebar.
    """
    if outer == OTHER:
        return OTHER
    given = "".join(" " + "".join(m) for m in _NAMES.findall(attributes)).lower().split() if attributes else []
    words = [set(re.split(r"[^a-z]+", x)) - {""} for x in given]

    def named(known: set[str]) -> bool:
        return any(w & known and w <= KNOWN_WORDS for w in words)

    if name in AROUND_ELEMENTS or named(OTHER_ARTICLES):
        return OTHER
    if name in ARTICLE_ELEMENTS:
        return ARTICLE
    if name == "form" or named(AROUND_NAMES):
        return AROUND
    if outer == UNNAMED and named(ARTICLE_NAMES):
        return ARTICLE
    # An article's own header holds its headline.
    if outer == UNNAMED and (name == "header" or named({"header", "masthead"})):
        return AROUND
    return outer


def block_features(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    """One row per block: words, link density, both of its neighbours (-1 where there is none), and its part."""
    words = np.array([-1, *(b[1] for b in blocks), -1], float)
    density = np.array([-1, *(min(1.0, b[2] / b[1]) for b in blocks), -1], float)
    return np.column_stack([words[1:-1], density[1:-1], words[:-2], density[:-2], words[2:], density[2:],
                            np.array([max(b[3], AROUND) for b in blocks], float)])


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 5):
    """A decision tree by Gini impurity: ``(feature, limit, below, above)``, or the share of true labels."""
    if depth == 0 or y.all() or not y.any():
        return float(y.mean())
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] < limit
            impurity = sum(side.sum() * y[side].mean() * (1 - y[side].mean()) for side in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, limit, low)
    if best is None:
        return float(y.mean())
    _, feature, limit, low = best
    return feature, limit, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def classify(tree, x: np.ndarray) -> np.ndarray:
    """Whether the tree takes each row of features for article text."""
    if isinstance(tree, float):
        return np.full(len(x), tree >= 0.5)
    feature, limit, below, above = tree
    low = x[:, feature] < limit
    result = np.empty(len(x), bool)
    result[low], result[~low] = classify(below, x[low]), classify(above, x[~low])
    return result


@lru_cache(maxsize=1)
def article_tree():
    """The tree grown from the labelled pages."""
    pages = [page_blocks(page) for page in LABELLED_PAGES]
    return grow_tree(np.concatenate([block_features(p) for p in pages]), np.array([b[0][0] == "+" for p in pages for b in p]))


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by spaces."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    return " ".join(b[0] for b, kept in zip(blocks, classify(article_tree(), block_features(blocks))) if kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id and url, the article's ``text`` and its length ``n_chars``.

    Null and empty html give an empty text, as does a page without an article. Repeated rows
    give repeated rows; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "html"):
                found = [main_text(x) for x in texts]
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("url"), pa.array(found, pa.string()),
                                                  pa.array(map(len, found), pa.int64())], ["id", "url", "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")) \
        .mapInArrow(extract, f"id {kind}, url string, text string, n_chars long").withColumnRenamed("id", id_col)
