"""The verdict of the quality rules, against plain Python."""

import math
import random
import re

import pytest

from aerofence.llm import quality


def distance(p, q):
    def part(a, b):
        return a * math.log2(2 * a / (a + b)) if a else 0.0
    return math.sqrt(max(sum(part(a, b) + part(b, a) for a, b in zip(p, q)) / 2, 0))


def shares(counts):
    return [c / sum(counts) for c in counts]


def means(rows):
    return [sum(column) / len(rows) for column in zip(*rows)]


def test_each_language_is_judged_by_its_own_distributions(spark):
    """Texts made up in two languages; one text of each is written in rare words only, one in capitals."""
    rng, docs = random.Random(8), []
    for lang in ("xa", None):
        usual = quality.COMMON_WORDS[:25] if lang else quality.COMMON_WORDS[25:50]
        for i in range(40):
            words = [rng.choice(usual) if i != 7 and rng.random() < 0.6 else f"{lang}{'' if rng.random() < 0.9 else '.'}" + "z" * rng.randrange(90)
                     for _ in range(rng.choice([60, 200, 300]) if i != 7 else 400)]
            text = " ".join(words)
            docs.append((len(docs), text.upper() if i == 9 else text, lang))
    found = {r.doc_id: r for r in quality.quality_rules(spark.createDataFrame(docs, "doc_id long, text string, lang string")).collect()}

    for lang in ("xa", None):
        texts = {i: text for i, text, of in docs if of == lang}
        characters, common = {}, {}
        for i, text in texts.items():
            words, joined = text.split(), text.replace(" ", "")
            kinds = [len(re.findall(kind, joined)) for kind in (r"[#*$%&|<>]", "[A-ZÜ]", "[0-9]", r"[.,;:!?'\"()/_-]")]
            characters[i] = shares([len(joined) - sum(kinds), *kinds])
            counts = [words.count(w) for w in dict.fromkeys(quality.COMMON_WORDS)]
            common[i] = shares([*counts, len(words) - sum(counts)])
        for i, text in texts.items():
            by_characters, by_words = (distance(h[i], means(list(h.values()))) for h in (characters, common))
            assert found[i].character_distance == pytest.approx(by_characters, abs=1e-6)
            assert found[i].word_distance == pytest.approx(by_words, abs=1e-6)
            diverges = by_characters > quality.MAX_CHARACTER_DISTANCE or (
                len(text.split()) >= quality.MIN_WORDS_FOR_COMMON_WORDS and by_words > quality.MAX_WORD_DISTANCE)
            assert found[i].kept == (not found[i].base_failed and not diverges)
    assert not any(found[i].kept for i in (7, 9, 47, 49)) and sum(r.kept for r in found.values()) > 60
