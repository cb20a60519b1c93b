import re
import zlib
from collections import Counter

import numpy as np
import pytest

from meterflow.llm import spelling


def edits(word, letters):
    """All texts one inserted, deleted or replaced letter away from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    shorter = {a + b[1:] for a, b in cuts if b}
    longer = {a + c + b for a, b in cuts for c in letters}
    replaced = {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (shorter | longer | replaced) - {word}


def by_brute_force(counts):
    letters = {c for word in counts for c in word}
    near = {word: edits(word, letters) & counts.keys() for word in counts}
    best = {word: min(near[word], key=lambda x: (-counts[x], x), default=None) for word in counts}
    form = {word: b for word, b in best.items() if b and counts[b] >= 10 * counts[word]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {w: (n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def variants(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    return {r[0]: tuple(r)[1:] for r in spelling.spelling_variants(words).select("word", "n", "n_near", "form", "form_n", "root").collect()}


@pytest.fixture()
def counts():
    """Made-up words of few letters, so that many are near each other, with ties and long chains of forms."""
    draw = np.random.default_rng(5)
    words = {"".join(draw.choice(list("aeßtÿ"), draw.integers(7, 11), p=[0.5, 0.3, 0.1, 0.05, 0.05])) for _ in range(1500)}
    counts = {word: int(10 ** draw.uniform(0.4, 5)) for word in sorted(words)}
    return counts | {"abababab": 2, "abababa": 20, "abababac": 20, "ababaaba": 200000, "x" * 3000: 3, "x" * 2999 + "y": 40, "x" * 2998: 7}


def test_variants_equal_brute_force(spark, counts):
    assert variants(spark, counts) == by_brute_force(counts)


def test_blocks_of_many_words_are_cut_without_loss(spark, counts, monkeypatch):
    monkeypatch.setattr(spelling, "STRIPE_WORDS", 20)
    monkeypatch.setattr(spelling, "TILE_WORDS", 8)
    assert variants(spark, counts) == by_brute_force(counts)


def test_words_of_odd_documents(spark, documents):
    texts = [(1, "Straßen straßen STRASSEN, élevées élevées kurz"), (2, None), (None, "straßen " * 40), (2, ""), (2, "A" * 50000), (3, "StraßenĀstraßen")]
    expected = Counter()
    for doc, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            if len(run) >= 7:
                expected[run] += 1
    assert {r["word"]: r["n"] for r in spelling.count_words(documents(texts)).collect()} == expected


def test_letters_are_lost_at_the_place_of_the_checksum(spark, documents):
    found = {r["word"] for r in spelling.count_words(documents([(1, "abcdefgh")]), slip_every=1).collect()}
    at = zlib.crc32(b"1:abcdefgh") % 8
    assert found == {"abcdefgh"[:at] + "abcdefgh"[at + 1 :]}


def test_no_words(spark, documents):
    assert spelling.spelling_variants(spelling.count_words(documents([]))).collect() == []
